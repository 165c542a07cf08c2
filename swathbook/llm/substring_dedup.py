"""Substring deduplication against earlier documents, using relative Lempel-Ziv parsing.

Every document is split into reference blocks, and all blocks are indexed by the hashes of their word n-grams. The index
gives each document its candidate blocks from earlier documents. Those are joined in, and the document is factorized
greedily against their actual words; the long factors are its duplicate spans.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract_all,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from swathbook.llm.arrays import (
    byte_lengths,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    slices,
    to_utf8_bytes,
    rolling_hashes,
    hash_words,
)
from swathbook.llm.frames import (
    SLICE_BYTES,
    join_salted,
    let,
    pack_rows,
    collect_salts,
    stage_and_free_shuffles,
    unpack_rows,
    with_salt,
)

_MAX_TASKS = 2**18
# A block id stores the block's position in the text in these low bits, and the text's part (salt) in the high bits.
_POSITION_BITS = 32
_ENTRY_COLUMNS = ["window", "owner", "owner_block"]
_CANDIDATE_COLUMNS = ["doc_id", "part", "source_id", "block"]
_PACKED_SCHEMA = "shard int, " + ", ".join(
    f"{name} array<long>" for name in _ENTRY_COLUMNS + _CANDIDATE_COLUMNS
)
_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_DEDUP_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("words", pa.int64()), ("spans", pa.list_(_SPAN_TYPE))]
)


@dataclass(frozen=True)
class IndexSizes:
    """Partitioning settings for the index. They affect performance only, never results.

    A reference block holds the n-grams that start within ``block_words`` words. An index shard holds the entries for
    ``shard_bytes`` of text, about a million. One shuffle splits entries at most ``fan_out`` ways. Rows that
    share an id are salted into parts of about ``part_rows`` rows.
    """

    block_words: int = 64
    shard_bytes: int = 6 * 1024**2
    fan_out: int = 2**15
    part_rows: int = 8


def split_words(text: str | Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, sizes: IndexSizes = IndexSizes()
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Matching uses the original input, and repeats within one
    id are kept. Every row is returned, with its remaining ``text``, ``n_words``, ``n_removed`` and
    ``removed_words``: the merged, zero-based, end-exclusive ranges. A word is removed with its trailing whitespace.
    A null text stays null and has no words. A null id is neither earlier nor later than any other, so such a row is
    neither deduplicated nor used as a reference. Duplicate rows get the same result.

    Matches are verified against the actual words, so a 64-bit hash collision can only miss an isolated match.
    """
    if min_words < 1:
        raise ValueError("a passage needs at least one word")
    docs = pack_rows(
        docs, doc_id=col("doc_id").cast("long"), text=make_valid_utf8("text")
    )
    docs = _salt_skewed_ids(docs, sizes.part_rows)
    texts = docs.select("doc_id", "part", "text").dropna()
    candidates = with_salt(
        stage_and_free_shuffles(_find_candidate_blocks(texts, min_words, sizes)),
        "doc_id",
        "part",
    )
    blocks = stage_and_free_shuffles(
        _extract_reference_blocks(texts, candidates, min_words, sizes.block_words)
    )
    blocks_by_doc = join_salted(candidates, blocks, ["source_id", "block"]).groupBy(
        "doc_id", "part"
    )
    references = stage_and_free_shuffles(
        blocks_by_doc.agg(array_join(collect_set("words"), "\n").alias("reference"))
    )

    @arrow_udf("text string, words long, spans array<struct<start: int, end: int>>")
    def deduplicate(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for text, reference in batches:
            for rows in slices(
                byte_lengths(text) + byte_lengths(reference), SLICE_BYTES
            ):
                yield pa.array(
                    map(
                        partial(_deduplicate_text, size=min_words),
                        to_utf8_bytes(text[rows]),
                        to_utf8_bytes(reference[rows]),
                    ),
                    _DEDUP_RESULT_TYPE,
                )

    with_references = docs.drop("text").join(references, ["doc_id", "part"], "left")
    spans = col("parsed.spans")
    return unpack_rows(
        with_references.withColumn(
            "parsed", deduplicate(make_valid_utf8("row.text"), "reference")
        ),
        text=coalesce("parsed.text", "row.text"),
        n_words=col("parsed.words"),
        n_removed=aggregate(
            spans, lit(0), lambda total, span: total + span["end"] - span["start"]
        ).cast("long"),
        removed_words=spans,
    )


def _salt_skewed_ids(docs: DataFrame, part_rows: int) -> DataFrame:
    """Add a ``part`` salt that spreads out ids with many rows. It is 0 for all other ids, which compresses well."""
    part_counts = (
        docs.select("doc_id")
        .dropna()
        .groupBy("doc_id")
        .agg(F.ceil(count("*") / part_rows).alias("parts"))
    )
    part = coalesce(pmod(xxhash64("text"), "parts"), lit(0))
    return (
        docs.join(
            stage_and_free_shuffles(part_counts.where("parts > 1")), "doc_id", "left"
        )
        .withColumn("part", part)
        .drop("parts")
    )


def _find_candidate_blocks(texts: DataFrame, size: int, sizes: IndexSizes) -> DataFrame:
    """Find the ``(source_id, block)`` pairs covering all n-grams a ``(doc_id, part)`` shares with earlier documents.

    The index is sharded by n-gram hash. Entries are shuffled as packed arrays, which are far smaller than rows as
    long as they are well filled; so if there are more shards than the fan-out, the shuffle runs in several stages.
    An n-gram that repeats within a slice of text is reduced map-side, so a passage shared by a third of all documents
    reaches its shard only once per slice.
    """
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        ceil(text_bytes / sizes.shard_bytes),
    )
    strides = [1]
    while strides[0] * sizes.fan_out < num_shards:
        strides.insert(0, strides[0] * sizes.fan_out)

    def build_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(byte_lengths(batch["text"]), sizes.shard_bytes):
                yield _pack_shards(
                    *_reduce_to_earliest(
                        _build_index_entries(batch[rows], size, sizes.block_words)
                    ),
                    num_shards,
                    strides[0],
                )

    def reshard(
        batches: Iterator[pa.RecordBatch], stride: int
    ) -> Iterator[pa.RecordBatch]:
        return (
            _pack_shards(
                _unpack_columns(batch, _ENTRY_COLUMNS),
                _unpack_columns(batch, _CANDIDATE_COLUMNS),
                num_shards,
                stride,
            )
            for batch in batches
        )

    # Row order determines which block a candidate refers to and which packed row holds it. To keep task retries
    # consistent with the first attempt, rows are sorted deterministically and candidates are written as they arrive.
    packed = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        build_index, _PACKED_SCHEMA
    )
    for stride in strides[1:]:
        rebalanced = packed.hint("rebalance", "shard").sortWithinPartitions(
            *packed.columns
        )
        packed = rebalanced.mapInArrow(partial(reshard, stride=stride), _PACKED_SCHEMA)
    by_shard = packed.repartitionById(min(num_shards, _MAX_TASKS), "shard").groupBy(
        "shard"
    )
    return stage_and_free_shuffles(
        by_shard.applyInArrow(
            _resolve_shard_candidates,
            ", ".join(f"{name} long" for name in _CANDIDATE_COLUMNS),
        )
    ).distinct()


def _resolve_shard_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's candidates. Entries are reduced each time they double, which bounds both memory and work."""
    reduced, pending = np.empty((len(_ENTRY_COLUMNS), 0), np.int64), []
    for batch in batches:
        yield pa.record_batch(
            list(_unpack_columns(batch, _CANDIDATE_COLUMNS)), _CANDIDATE_COLUMNS
        )
        if sum(entries.size for entries in pending) > reduced.size:
            (reduced, candidates), pending = (
                _reduce_to_earliest(np.hstack([reduced, *pending])),
                [],
            )
            yield pa.record_batch(list(candidates), _CANDIDATE_COLUMNS)
        pending.append(_unpack_columns(batch, _ENTRY_COLUMNS))
    yield pa.record_batch(
        list(_reduce_to_earliest(np.hstack([reduced, *pending]))[1]), _CANDIDATE_COLUMNS
    )


def _build_index_entries(
    docs: pa.RecordBatch, size: int, block_words: int
) -> np.ndarray:
    """Return the hash, document id and block id of every n-gram, as the three rows of a matrix."""
    hashes = [hash_words([text.split()]) for text in to_utf8_bytes(docs["text"])]
    word_counts = np.array([len(doc_hashes) for doc_hashes in hashes])
    ngram_counts = (word_counts - size + 1).clip(min=0)
    ngram_hashes = rolling_hashes(np.concatenate(hashes), size)[
        concat_ranges(sizes_to_offsets(word_counts)[:-1], ngram_counts)
    ]
    block_positions = (
        concat_ranges(np.zeros_like(ngram_counts), ngram_counts) // block_words
    )
    block_ids = (
        np.repeat(docs["part"].to_numpy() << _POSITION_BITS, ngram_counts)
        + block_positions
    )
    return np.stack(
        [
            ngram_hashes.view(np.int64),
            np.repeat(docs["doc_id"].to_numpy(), ngram_counts),
            block_ids,
        ]
    )


def _reduce_to_earliest(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one entry per n-gram from its earliest document, and the candidates linking later documents to these.

    Every other part of that id also keeps an entry, since it needs its own candidate if an earlier id is found.
    """
    ngram_hashes, doc_ids, block_ids = entries
    parts = block_ids >> _POSITION_BITS
    doc_order = np.argsort(doc_ids, kind="stable")
    # Dictionary codes are assigned in order of appearance, so a new highest code marks a first occurrence.
    codes = pc.dictionary_encode(ngram_hashes[doc_order]).indices.to_numpy()
    first_occurrences = doc_order[run_starts(np.maximum.accumulate(codes))]
    sources = first_occurrences[codes]
    is_later_doc = doc_ids[doc_order] != doc_ids[sources]
    other_parts = doc_order[~is_later_doc & (parts[doc_order] != parts[sources])]
    other_parts = other_parts[
        np.unique(
            [ngram_hashes[other_parts], parts[other_parts]], axis=1, return_index=True
        )[1]
    ]
    duplicates = doc_order[is_later_doc]
    sources = sources[is_later_doc]
    candidates = np.stack(
        [doc_ids[duplicates], parts[duplicates], doc_ids[sources], block_ids[sources]]
    )
    return entries[:, np.concatenate([first_occurrences, other_parts])], np.compress(
        run_starts(*candidates), candidates, axis=1
    )


def _pack_shards(
    entries: np.ndarray, candidates: np.ndarray, num_shards: int, stride: int
) -> pa.RecordBatch:
    """Pack one row per non-empty group of ``stride`` shards. Candidates can go to any shard and are spread evenly."""
    targets = (entries[0] >> 16) % num_shards // stride
    order = np.argsort(targets.astype(np.min_scalar_type(num_shards)), kind="stable")
    starts = np.flatnonzero(run_starts(targets[order]))
    candidate_offsets = np.linspace(0, candidates.shape[1], len(starts) + 1).astype(int)
    columns = [
        list_array(np.append(starts, len(order)), values[order]) for values in entries
    ]
    columns += [list_array(candidate_offsets, values) for values in candidates]
    return pa.record_batch(
        [targets[order[starts]].astype(np.int32), *columns],
        ["shard", *_ENTRY_COLUMNS, *_CANDIDATE_COLUMNS],
    )


def _unpack_columns(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    return np.stack([batch[name].flatten().to_numpy() for name in names])


def _extract_reference_blocks(
    texts: DataFrame, candidates: DataFrame, size: int, block_words: int
) -> DataFrame:
    """Extract the ``words`` of each candidate block, extended to the end of its last n-gram."""
    blocks = candidates.groupBy("source_id", "block").agg(collect_salts())
    part = shiftright("block", _POSITION_BITS).alias("part")
    requested_blocks = blocks.groupBy("source_id", part).agg(
        collect_list(struct("block", "salts")).alias("wanted")
    )

    def extract_blocks(words: Column) -> Column:
        def get_block_text(block_id: Column) -> Column:
            start = (block_id % 2**_POSITION_BITS * block_words + 1).cast("int")
            return array_join(F.slice(words, start, block_words + size - 1), " ")

        return transform(
            "wanted",
            lambda request: request.withField(
                "words", get_block_text(request["block"])
            ),
        )

    sources = texts.withColumnRenamed("doc_id", "source_id").join(
        requested_blocks, ["source_id", "part"]
    )
    extracted = sources.select(
        "source_id", inline(let(split_words("text"), extract_blocks))
    )
    return extracted.dropDuplicates(["source_id", "block", "words"])


def _deduplicate_text(
    text: bytes, reference: bytes, size: int
) -> tuple[bytes | None, int, list[tuple[int, int]]]:
    """Return the text without its duplicate spans (None if it has none), its original word count, and the spans."""
    words = text.split()
    spans = []
    for start, end in _find_long_factors(words, reference, size) if reference else ():
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end))
    return _remove_spans(text, spans) if spans else None, len(words), spans


def _find_long_factors(
    words: list[bytes], blocks: bytes, size: int
) -> Iterator[tuple[int, int]]:
    """Factorize words greedily against reference blocks (one per line) and yield factors of at least ``size`` words.

    A factor starts at an n-gram found in the blocks and extends while the words match. Parsing then resumes at
    the first n-gram that crosses the factor's boundary, since another block may hold an overlapping match.
    """
    # An empty sentinel word separates the blocks, so that no factor extends into the next block.
    reference = blocks.replace(b"\n", b"  ").split(b" ")
    reference_hashes = rolling_hashes(hash_words([reference]), size)
    order = np.argsort(reference_hashes)
    ngram_hashes = rolling_hashes(hash_words([words]), size)
    sources = order[
        np.searchsorted(reference_hashes[order], ngram_hashes).clip(max=len(order) - 1)
    ]

    resume_at = 0
    for start in np.flatnonzero(reference_hashes[sources] == ngram_hashes).tolist():
        if start < resume_at:
            continue
        end, offset = start, int(sources[start]) - start
        limit = min(len(words), len(reference) - offset)
        while end < limit and words[end] == reference[end + offset]:
            end += 1
        if end - start >= size:
            yield start, end
            resume_at = end - size + 1


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == 32) | ((data >= 9) & (data <= 13))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    boundaries = [0, *word_starts[np.ravel(spans)].tolist(), len(text)]
    return b"".join(text[start:end] for start, end in list(pairwise(boundaries))[::2])
