"""SentencePiece encoding and decoding, using a Viterbi search vectorised over words of equal length."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, arrow_udf, col

from swathbook.llm.arrays import binary_array, list_array, sizes_to_offsets, slices
from swathbook.llm.frames import pack_rows, make_text_udf, unpack_rows
from swathbook.llm.piece_model import (
    LONG_WORD_THRESHOLD,
    NO_PIECE,
    Lattice,
    PieceModel,
    PreTokens,
    init_frontier,
    pretokenize,
    utf8_sizes,
)

# Each distinct word is encoded once per slice, so larger slices are faster but use more memory.
SLICE_BYTES = 8 * 1024**2
DECODE_BATCH_TOKENS = 500_000


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text).

    Requires no shuffle and adds no BOS or EOS tokens. An empty text has no tokens, and a null text gives null in all
    three columns. The round trip fails when the model's normalisation changes the text, and for U+2581, which
    SentencePiece cannot distinguish from a space.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        token_ids = encode_texts(model, texts)
        round_trip = pc.equal(decode_tokens(model, token_ids), texts)
        return pa.StructArray.from_arrays(
            [token_ids, round_trip], ["token_ids", "round_trip"]
        )

    encode_udf = make_text_udf(
        encode_batch, "token_ids array<int>, round_trip boolean", SLICE_BYTES
    )
    return unpack_rows(
        pack_rows(docs, encoded=encode_udf("text")),
        token_ids=col("encoded.token_ids"),
        n_tokens=array_size("encoded.token_ids").cast("long"),
        round_trip=col("encoded.round_trip"),
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``text`` column.

    A null list gives null. Control tokens produce no text, null or out-of-vocabulary ids decode as the unknown piece,
    and invalid UTF-8 bytes become U+FFFD.
    """

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in batches:
            yield decode_tokens(model, token_ids)

    return unpack_rows(pack_rows(df, text=decode_udf("token_ids")), text=col("text"))


def encode_texts(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    """Encode a batch of texts as token ids, using byte fallback for out-of-vocabulary characters."""
    words = pretokenize(model, texts)
    character_sizes = utf8_sizes(words.characters)
    character_starts = sizes_to_offsets(character_sizes)
    pieces = _find_best_paths(model, words)

    ids_by_byte = np.full(len(words.data), NO_PIECE, np.int32)
    ids_by_byte[character_starts[:-1]] = pieces
    needs_fallback = np.repeat(pieces == model.processor.unk_id(), character_sizes)
    ids_by_byte[needs_fallback] = model.byte_ids[words.data[needs_fallback]]
    is_token = ids_by_byte != NO_PIECE

    ids_by_word = list_array(
        sizes_to_offsets(is_token)[character_starts[words.offsets]],
        ids_by_byte[is_token],
    )
    ordered_ids = ids_by_word.take(words.sequence)
    return list_array(
        ordered_ids.offsets.to_numpy()[words.bounds],
        ordered_ids.values,
        texts.is_null(),
    )


def _find_best_paths(model: PieceModel, words: PreTokens) -> np.ndarray:
    """Return the best-path piece ending at each character of the distinct words, or ``NO_PIECE`` if there is none."""
    lattice = Lattice(model)
    lengths = np.diff(words.offsets)
    last_piece, backpointer = np.empty((2, len(words.characters)), np.int32)
    path_pieces = np.full(len(words.characters), NO_PIECE, np.int32)
    for _, span in words.long_words():
        path_pieces[span] = lattice.best_path(words.characters[span])
    for length in np.unique(lengths[lengths <= LONG_WORD_THRESHOLD]):
        starts = words.offsets[:-1][lengths == length]
        frontier = init_frontier(len(starts))
        for position in range(length):
            indices = starts + position
            frontier, backpointer[indices] = lattice.advance(
                frontier, words.characters[indices]
            )
            last_piece[indices] = frontier.pieces[:, -1]

        indices = starts + length - 1
        while len(indices):
            path_pieces[indices] = last_piece[indices]
            indices = indices - backpointer[indices]
            in_bounds = indices >= starts
            indices = indices[in_bounds]
            starts = starts[in_bounds]
    return path_pieces


def decode_tokens(model: PieceModel, token_ids: pa.ListArray) -> pa.StringArray:
    """Decode a batch of token id lists, stripping the leading space (dummy prefix) that the model adds."""
    dummy_prefix = b"" if model.processor.normalize("a") == "a" else b" "
    token_counts = pc.list_value_length(token_ids).fill_null(0).to_numpy()
    texts = []
    for batch_slice in slices(token_counts, DECODE_BATCH_TOKENS):
        ids = token_ids[batch_slice].flatten().fill_null(NO_PIECE).to_numpy()
        pieces = model.surfaces.take(
            np.where(
                (ids >= 0) & (ids < len(model.surfaces)), ids, model.processor.unk_id()
            )
        )
        text_bytes = binary_array(
            pieces.offsets.to_numpy()[sizes_to_offsets(token_counts[batch_slice])],
            pieces.values.to_numpy(),
        )
        texts += [
            text.removeprefix(dummy_prefix).decode(errors="replace")
            for text in text_bytes.to_pylist()
        ]
    return pa.array(
        texts, pa.string(), mask=token_ids.is_null().to_numpy(zero_copy_only=False)
    )
