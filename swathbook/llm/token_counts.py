"""Token counting without materializing tokens: dynamic programming over a trie scores each shared prefix once."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from swathbook.llm.arrays import sizes_to_offsets
from swathbook.llm.frames import pack_rows, make_text_udf, unpack_rows
from swathbook.llm.piece_model import (
    NO_PIECE,
    Lattice,
    PieceModel,
    PreTokens,
    init_frontier,
    pretokenize,
    utf8_sizes,
)

# One trie holds the distinct pre-tokens of this much text.
SLICE_BYTES = 8 * 1024**2

_CODE_POINTS = 0x110000


def count_tokens(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``n_tokens``, the length of each text's encoding, and ``n_pretokens``, its number of pre-tokens.

    No shuffle is needed. Both counts are zero for null and empty texts.
    """

    def count_batch(texts: pa.Array) -> pa.Array:
        words = pretokenize(model, texts)
        token_offsets = sizes_to_offsets(
            _count_tokens_per_word(model, words)[words.sequence]
        )[words.bounds]
        return pa.StructArray.from_arrays(
            [np.diff(token_offsets), np.diff(words.bounds)], ["tokens", "pretokens"]
        )

    counts = make_text_udf(count_batch, "tokens long, pretokens long", SLICE_BYTES)(
        "text"
    )
    return unpack_rows(
        pack_rows(docs, counts=counts),
        n_tokens=col("counts.tokens"),
        n_pretokens=col("counts.pretokens"),
    )


def _count_tokens_per_word(model: PieceModel, words: PreTokens) -> np.ndarray:
    """Return the token count of each distinct word, read from its terminal trie node.

    The words are inserted one level at a time. A node inherits its ancestors' forward scores and token counts from
    its parent, so only the deepest level is kept in memory.
    """
    lattice = Lattice(model)
    tokens_per_word = np.zeros(len(words.offsets) - 1, np.int64)
    for word_idx, span in words.long_words():
        tokens_per_word[word_idx] = _count_piece_tokens(
            model, lattice.best_path(words.characters[span]), words.characters[span]
        ).sum()

    word_idx = np.flatnonzero(tokens_per_word == 0)
    positions = words.offsets[word_idx]
    nodes = np.zeros_like(word_idx)
    frontier = init_frontier(1)
    counts = np.zeros((1, 1), np.int32)
    while len(word_idx):
        edges, nodes = np.unique(
            nodes * _CODE_POINTS + words.characters[positions], return_inverse=True
        )
        parents, characters = np.divmod(edges, _CODE_POINTS)
        frontier, backpointers = lattice.advance(
            frontier.take(parents), characters.astype(np.uint32)
        )

        added_tokens = _count_piece_tokens(model, frontier.pieces[:, -1], characters)
        node_counts = (counts[parents, -backpointers] + added_tokens).astype(np.int32)
        counts = np.column_stack([counts[parents], node_counts])[
            :, -frontier.pieces.shape[1] :
        ]

        is_word_end = positions + 1 == words.offsets[word_idx + 1]
        tokens_per_word[word_idx[is_word_end]] = node_counts[nodes[is_word_end]]
        word_idx = word_idx[~is_word_end]
        positions = positions[~is_word_end] + 1
        nodes = nodes[~is_word_end]
    return tokens_per_word


def _count_piece_tokens(
    model: PieceModel, pieces: np.ndarray, last_characters: np.ndarray
) -> np.ndarray:
    """Count one token per piece, or one per UTF-8 byte for an out-of-vocabulary character (byte fallback)."""
    return np.where(
        pieces == model.processor.unk_id(),
        utf8_sizes(last_characters),
        pieces != NO_PIECE,
    )
