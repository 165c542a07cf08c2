"""SimHash near-duplicate detection using an inverted index of fingerprint bytes with count filtering.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` byte positions. Single-byte posting lists
would pair every fingerprint with 1 in 32 of all others, so the index is partitioned first. One half of the
fingerprint must contain at least half of the matching bytes, so each such choice of positions (an *anchor* mask)
groups fingerprints into buckets (*cells*) by their masked value. Within a cell, the posting lists of the remaining
(position, byte) keys give each candidate pair's match count.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    format_string,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from swathbook.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    slices,
    to_utf8_bytes,
)
from swathbook.llm.frames import (
    DOCUMENT_KEY,
    join_salted,
    pack_with_document_key,
    collect_salts,
    stage_and_free_shuffles,
    make_text_udf,
    unpack_rows,
    with_salt,
)
from swathbook.operators.components import local_connected_components, with_components

SEED = 42
BLOCK_ROWS = 256

_TILE_KEYS = ["anchor", "cell", "tile"]
_MAX_PAIRS_PER_BATCH = 500_000


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add each row's ``fingerprint`` (16 hex digits) and ``component_id`` (the minimum ``doc_id`` in its cluster).

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in more than half of
    the XXH64 shingle hashes, counting duplicates; a text shorter than a shingle is treated as one shingle. Clusters are
    the connected components formed by linking fingerprints within Hamming distance ``max_distance``.

    Texts without words, including nulls, get fingerprint zero and are clustered as usual. Duplicate rows are preserved.
    A row with a null id still connects other rows, and a cluster with only null ids has a null ``component_id``.

    Identical fingerprints are indexed once. A cell with more than ``block_rows`` fingerprints is split into blocks that
    are compared pairwise, which does not affect the result. Tasks emit spanning trees rather than all matching pairs.
    """
    docs = pack_with_document_key(docs)
    clusters = _compute_clusters(docs, shingle_words, max_distance, block_rows)
    return unpack_rows(
        docs.join(clusters, DOCUMENT_KEY),
        fingerprint=format_string("%016x", "fingerprint"),
        component_id=col("first.doc_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per cluster from :func:`cluster_near_duplicates`: the one with the lowest id, nulls last."""
    docs = pack_with_document_key(docs)
    representatives = stage_and_free_shuffles(
        _compute_clusters(docs, shingle_words, max_distance, BLOCK_ROWS)
        .select("first.*")
        .distinct()
    )
    ranked = docs.withColumn(
        "copy",
        row_number().over(Window.partitionBy(*DOCUMENT_KEY).orderBy("row.doc_id")),
    )
    return unpack_rows(
        ranked.where("copy = 1").join(representatives, DOCUMENT_KEY, "left_semi")
    )


def _compute_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int, block_rows: int
) -> DataFrame:
    """Return each document's key and ``fingerprint``, with its cluster representative's key and id as ``first``."""
    if shingle_words < 1 or not 0 <= max_distance <= 6:
        raise ValueError(
            "a shingle needs at least one word, and the distance must be from 0 to 6 bits"
        )
    fingerprint_udf = make_text_udf(
        partial(fingerprints, shingle_words=shingle_words), "long"
    )
    fingerprinted = stage_and_free_shuffles(
        docs.select(
            *DOCUMENT_KEY,
            "row.doc_id",
            fingerprint_udf("row.text").alias("fingerprint"),
        ).distinct()
    )
    fingerprinted = with_salt(fingerprinted, *DOCUMENT_KEY)
    min_document = F.min(struct(*DOCUMENT_KEY, "doc_id")).alias("least")
    distinct_fingerprints = stage_and_free_shuffles(
        fingerprinted.groupBy("fingerprint").agg(min_document, collect_salts())
    )

    edges = build_fingerprint_edges(distinct_fingerprints, max_distance, block_rows)
    nodes = stage_and_free_shuffles(
        with_salt(
            with_components(
                distinct_fingerprints.withColumn("node", col("fingerprint")), edges
            ),
            "node",
        )
    )
    representatives = nodes.groupBy("component").agg(
        F.min("least").alias("first"), collect_salts()
    )
    fingerprint_clusters = join_salted(nodes, representatives, ["component"]).select(
        "fingerprint", "first", "salts"
    )
    return join_salted(fingerprinted, fingerprint_clusters, ["fingerprint"]).drop(
        "doc_id"
    )


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute SimHash fingerprints for a batch of texts, as signed 64-bit integers."""
    shingle_counts, shingles = [], []
    for text in to_utf8_bytes(texts):
        words = text.lower().split()
        shingle_size = min(shingle_words, len(words))
        shingle_counts.append(len(words) - shingle_size + 1 if words else 0)
        shingles.append(
            map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
        )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, chain.from_iterable(shingles), repeat(SEED)),
        np.uint64,
    )

    shingle_counts = np.array(shingle_counts)
    nonempty_rows = np.flatnonzero(shingle_counts)
    starts = sizes_to_offsets(shingle_counts)[nonempty_rows]
    result = np.zeros(len(shingle_counts), np.uint64)
    for bit in np.arange(64, dtype=np.uint64):
        votes = np.add.reduceat(hashes >> bit & np.uint64(1), starts)
        result[nonempty_rows] |= (2 * votes > shingle_counts[nonempty_rows]).astype(
            np.uint64
        ) << bit
    return pa.array(result.view(np.int64))


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, max_distance: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Build ``fingerprint`` edges ``(a, b)`` that give the same components as all pairs within ``max_distance``."""
    anchor_bytes = (8 - max_distance + 1) // 2
    anchor_positions = [
        positions
        for half in (range(4), range(4, 8))
        for positions in combinations(half, anchor_bytes)
    ]
    anchors = np.array(
        [
            sum(0xFF << 8 * position for position in positions)
            for positions in anchor_positions
        ],
        np.uint64,
    )
    members = distinct_fingerprints.select(
        "fingerprint", explode(lit(anchors.view(np.int64))).alias("anchor")
    )
    members = members.withColumn("cell", col("fingerprint").bitwiseAND(col("anchor")))

    block_counts = members.groupBy("anchor", "cell").agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    num_blocks = coalesce("blocks", lit(1))
    block_id = pmod(xxhash64("fingerprint"), num_blocks)
    other_block_id = col("other")
    tiled = (
        members.join(
            stage_and_free_shuffles(block_counts.where("blocks > 1")),
            ["anchor", "cell"],
            "left",
        )
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .where((block_id != other_block_id) | (num_blocks == 1))
        .select(
            "fingerprint",
            "anchor",
            "cell",
            (
                least(block_id, other_block_id) * num_blocks
                + greatest(block_id, other_block_id)
            ).alias("tile"),
        )
    )
    sorted_by_tile = tiled.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)
    return sorted_by_tile.mapInArrow(
        partial(_compute_spanning_edges, max_distance=max_distance), "a long, b long"
    )


def _compute_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for members in _rebatch_by_tile(batches):
        values = members["fingerprint"].to_numpy()
        anchors = members["anchor"].to_numpy()
        tile_ids = np.cumsum(_find_tile_starts(members))
        nodes, roots = local_connected_components(
            *_find_close_pairs(values, anchors, tile_ids, max_distance)
        )
        yield pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _find_tile_starts(members: pa.RecordBatch) -> np.ndarray:
    return run_starts(*(members[name].to_numpy() for name in _TILE_KEYS))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows to bound the number of pairs per batch, splitting only at tile boundaries."""
    pending = []
    for batch in batches:
        members = pa.concat_batches([*pending, batch])
        tile_offsets = np.flatnonzero(_find_tile_starts(members))
        for tile_slice in slices(np.diff(tile_offsets) ** 2, _MAX_PAIRS_PER_BATCH):
            yield members[
                tile_offsets[tile_slice.start] : tile_offsets[tile_slice.stop]
            ]
        pending = [members[tile_offsets[-1] :]]
    yield from pending


def _find_close_pairs(
    values: np.ndarray, anchors: np.ndarray, tile_ids: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count matching bytes for pairs within each tile, apply the count filter, then verify the Hamming distance."""
    is_non_anchor = anchors.view(np.uint8).reshape(-1, 8) == 0
    rows, positions = np.nonzero(is_non_anchor)
    posting_keys = (tile_ids[rows] * 8 + positions) * 256 + values.view(
        np.uint8
    ).reshape(-1, 8)[rows, positions]
    order = np.argsort(posting_keys, kind="stable")
    posting_keys = posting_keys[order]
    rows = rows[order]

    next_indices = np.arange(1, len(posting_keys) + 1)
    candidate_counts = (
        np.searchsorted(posting_keys, posting_keys, side="right") - next_indices
    )
    pair_keys = (
        np.repeat(rows, candidate_counts) * len(values)
        + rows[concat_ranges(next_indices, candidate_counts)]
    )
    unique_pair_keys, match_counts = np.unique(pair_keys, return_counts=True)

    left_rows, right_rows = np.divmod(unique_pair_keys, len(values))
    passes_count_filter = (
        match_counts >= is_non_anchor.sum(axis=1)[left_rows] - max_distance
    )
    a = values[left_rows[passes_count_filter]]
    b = values[right_rows[passes_count_filter]]
    within_distance = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
    return a[within_distance], b[within_distance]
