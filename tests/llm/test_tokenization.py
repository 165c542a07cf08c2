import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swathbook.llm.piece_codec import decode, decode_tokens, encode, encode_texts
from swathbook.llm.piece_model import load_model
from swathbook.llm.queries import sentencepiece_tokens, token_counts
from tests.builders import make_df

TEXTS = [
    "Hello, world!",
    "  two spaces\tand a tab\r\n",
    "naïve 東京 🦦 \x00 <s> <0x41>",
    "def f(x):\n" + " " * 47 + "return x ** 2  # " + "=" * 75,
    "x" + "a" * 120_000,
    "".join(random.Random(1).choices("ACGT", k=60_000)),
    "word " * 100_000,
    " ",
    "",
]


@pytest.fixture(scope="module")
def model():
    return load_model()


def write_unigram_model(path, scores, byte_fallback=True):
    """Write a SentencePiece unigram model with a synthetic vocabulary, encoding the protobuf fields manually."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    byte_pieces = [
        encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256) if byte_fallback
    ]
    pieces = [
        encode_piece("<unk>", 0, 2),
        *byte_pieces,
        *(encode_piece(text, score, 1) for text, score in scores.items()),
    ]
    trainer_spec = encode_field(2, b"\x18\x01\x98\x02" + bytes([byte_fallback]))
    path.write_bytes(
        b"".join(pieces) + trainer_spec + encode_field(3, encode_field(1, b"identity"))
    )
    return str(path)


@settings(deadline=None, max_examples=60, database=None)
@given(st.lists(st.text() | st.text(" \n=-.aet▁é"), min_size=1, max_size=20))
def test_encoding_and_decoding_match_sentencepiece(model, texts):
    token_ids = encode_texts(model, pa.array(texts))
    assert token_ids.to_pylist() == model.processor.encode(texts)
    assert decode_tokens(model, token_ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_rejects_model_without_byte_fallback(tmp_path):
    with pytest.raises(ValueError, match="byte fallback"):
        load_model(
            write_unigram_model(
                tmp_path / "lossy.model", {"a": -1}, byte_fallback=False
            )
        )
