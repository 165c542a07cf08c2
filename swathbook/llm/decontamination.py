"""Benchmark contamination detection using approximate string matching with a pigeonhole filter.

An item that allows ``k`` edits is split into ``k + 1`` segments, so any match must contain one segment exactly. Only
the words around each exact hit are then verified, using Myers' bit-parallel edit distance (J. ACM, 1999).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    sort_array,
    struct,
)

from swathbook.llm.arrays import (
    SortedKeys,
    sizes_to_offsets,
    tokenize_words,
    rolling_hashes,
    hash_words,
)
from swathbook.llm.frames import (
    DOCUMENT_KEY,
    pack_with_document_key,
    stage_and_free_shuffles,
    make_text_udf,
    unpack_rows,
)

_MATCHES_TYPE = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())]))


@dataclass(frozen=True)
class MatchSettings:
    """Settings for matching benchmark items against documents.

    Texts are compared as alphanumeric words, ignoring case and punctuation. An item of ``n`` words matches any span
    within ``floor(error_rate * n)`` word insertions, deletions or substitutions. Null items are skipped, as are
    items shorter than ``min_words`` words, which can occur in clean text by chance.

    Items are sent to tasks in blocks of about ``block_characters`` characters; each block requires one corpus scan.
    """

    error_rate: float = 0.2
    min_words: int = 5
    block_characters: int = 8_000_000

    def __post_init__(self):
        if not 0 <= self.error_rate < 1 or self.min_words < 1:
            raise ValueError(
                "the error rate must be at least 0 and below 1, and an item needs at least one word"
            )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Add ``contaminated`` and ``matches``, a sorted array of each matched ``item_id`` and its minimum ``distance``.

    ``benchmark`` has an integer ``item_id`` and a ``text``; items with the same id, including null, are reported once.
    Null and empty documents are never flagged, and an empty benchmark flags none. Duplicate rows get the same result.
    """
    docs = pack_with_document_key(docs)
    by_item = _find_matches(docs, benchmark, settings).groupBy(*DOCUMENT_KEY, "item_id")
    min_distances = by_item.agg(F.min("distance").alias("least"))
    match = struct("item_id", col("least").alias("distance"))
    doc_matches = min_distances.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list(match)).alias("matches")
    )
    return unpack_rows(
        docs.join(doc_matches, DOCUMENT_KEY, "left"),
        contaminated=isnotnull("matches"),
        matches=coalesce("matches", array()),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag and return the rest unchanged."""
    docs = pack_with_document_key(docs)
    return unpack_rows(
        docs.join(_find_matches(docs, benchmark, settings), DOCUMENT_KEY, "left_anti")
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    block_results = []
    for items in _iter_item_blocks(benchmark, settings.block_characters):
        search_udf = make_text_udf(
            ItemIndex(items, settings).search,
            "array<struct<item_id: long, distance: int>>",
        )
        doc_matches = docs.select(
            *DOCUMENT_KEY, search_udf("row.text").alias("matches")
        )
        block_results.append(
            stage_and_free_shuffles(
                doc_matches.select(*DOCUMENT_KEY, inline("matches")).distinct()
            )
        )
    return reduce(DataFrame.union, block_results)


def _iter_item_blocks(
    benchmark: DataFrame, block_characters: int
) -> Iterator[list[tuple[int, str]]]:
    """Yield benchmark items in blocks of bounded size. Always yields at least one block, which may be empty."""
    block, num_chars = [], 0
    items = benchmark.select(col("item_id").cast("long"), "text").where(
        isnotnull("text")
    )
    for item_id, text in items.distinct().toLocalIterator():
        if num_chars >= block_characters:
            yield block
            block, num_chars = [], 0
        block.append((item_id, text))
        num_chars += len(text)
    yield block


class ItemIndex:
    """An inverted index of benchmark item segments, keyed by word count and hash."""

    def __init__(self, items: Sequence[tuple[int, str]], settings: MatchSettings):
        self._items = []
        self._pieces = defaultdict(dict)
        for (item_id, _), words in zip(
            items, tokenize_words(pa.array([text for _, text in items], pa.string()))
        ):
            if len(words) < settings.min_words:
                continue
            hashes, max_edits = hash_words([words]), int(
                settings.error_rate * len(words)
            )
            for start, end in pairwise(
                len(words) * i // (max_edits + 1) for i in range(max_edits + 2)
            ):
                key = int(rolling_hashes(hashes[start:end], end - start)[0])
                self._pieces[end - start].setdefault(key, []).append(
                    (len(self._items), start)
                )
            self._items.append((item_id, hashes, max_edits))
        self._keys = {
            size: np.array(sorted(segments), np.uint64)
            for size, segments in self._pieces.items()
        }

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the item id and edit distance of every match in each text."""
        word_lists = tokenize_words(texts)
        hashes = hash_words(word_lists)
        text_offsets = sizes_to_offsets([len(words) for words in word_lists])
        matches = [[] for _ in word_lists]
        for (text_idx, item_idx), candidate_starts in self._hits(
            hashes, text_offsets
        ).items():
            item_id, pattern, max_edits = self._items[item_idx]
            for start, end in _merge_candidate_ranges(
                candidate_starts, before=max_edits, after=len(pattern) + max_edits
            ):
                window = hashes[
                    max(start, text_offsets[text_idx]) : min(
                        end, text_offsets[text_idx + 1]
                    )
                ]
                distance = min_substring_edit_distance(
                    pattern.tolist(), window.tolist()
                )
                if distance <= max_edits:
                    matches[text_idx].append((item_id, distance))
        return pa.array(matches, _MATCHES_TYPE)

    def _hits(
        self, hashes: np.ndarray, text_offsets: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Map each (text, item) index pair to the candidate start positions implied by exact segment matches."""
        hits = defaultdict(set)
        for size, keys in self._keys.items():
            positions, key_indices = SortedKeys(keys).find(rolling_hashes(hashes, size))
            text_indices = np.searchsorted(text_offsets, positions, side="right") - 1
            for text_idx, position, key in zip(
                text_indices.tolist(), positions.tolist(), keys[key_indices].tolist()
            ):
                for item_idx, offset in self._pieces[size][key]:
                    hits[text_idx, item_idx].add(position - offset)
        return hits


def _merge_candidate_ranges(
    positions: set[int], before: int, after: int
) -> list[list[int]]:
    """Build a range around each position and merge overlaps, so that no word is verified twice."""
    ranges = []
    for position in sorted(positions):
        if ranges and position - before <= ranges[-1][1]:
            ranges[-1][1] = position + after
        else:
            ranges.append([position - before, position + after])
    return ranges


def min_substring_edit_distance(pattern: Sequence, text: Sequence) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of the text.

    Each column of the distance matrix is stored as two bit vectors marking its positive and negative vertical deltas.
    """
    symbol_masks = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (
            (match_mask & vert_pos) + vert_pos ^ vert_pos | match_mask
        ) & full_mask
        horiz_pos = vert_neg | (diag_zero | vert_pos) ^ full_mask
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row) - (horiz_neg >> last_row)
        min_distance = min(min_distance, distance)
        vert_neg = horiz_pos << 1 & diag_zero
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
    return min_distance
