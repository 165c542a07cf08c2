"""Approximate nearest neighbour search: cross-polytope LSH generates candidates, which are ranked by exact distance."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from swathbook.llm.cross_polytope import CrossPolytopes
from swathbook.llm.frames import (
    join_salted,
    collect_salts,
    stage_and_free_shuffles,
    with_salt,
)
from swathbook.operators.columns import conform_to_schema
from swathbook.operators.ordering import first_per_group, top_n_per_group

_SCORES_SCHEMA = "query_id long, vec_id long, score double"
_BUCKETS_SCHEMA = "buckets array<long>"
_PAIRS_SCHEMA = pa.schema(
    dict(
        query_id="int64",
        vec_id="int64",
        score="double",
        query_row="int64",
        member_row="int64",
    )
)
_MAX_BLOCK_ELEMENTS = 2_000_000
_PROBE_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class IndexSettings:
    """Layout and tuning settings for the LSH index.

    Each of the ``tables`` has about ``bucket_rows`` vectors per bucket. The probe count per table is the smallest that
    reaches ``target_recall`` against a brute-force search of all vectors, measured on at most ``sample_rows`` queries.
    The centre is the median of at most ``sample_rows`` vectors. Within a bucket, vectors and queries are compared in
    shards of about ``shard_rows`` rows each.
    """

    tables: int = 4
    bucket_rows: int = 512
    target_recall: float = 0.96
    sample_rows: int = 256
    shard_rows: int = 2048
    seed: int = 7


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours: ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. The score is the Euclidean
    distance in double precision, and ties go to the smaller id. A query never matches its own id or a vector of a
    different dimension. Rows are dropped if their id is null, or their vector is null, zero, or has a null or
    non-finite component. Rows that share an id are deduplicated, keeping the minimum distance.

    A query whose buckets hold fewer than ``k`` vectors is retried with more probes until it has ``k`` neighbours or
    all eligible vectors. Every distinct vector is indexed, but duplicates only under the ids that can win the
    tie-break, which bounds the number of copies that a query is compared with.
    """
    vectors = _limit_duplicate_vectors(_filter_valid_vectors(vectors), k)
    queries = stage_and_free_shuffles(_filter_valid_vectors(queries).distinct())
    index = CrossPolytopes.draw(
        _estimate_centre(vectors, settings.sample_rows),
        settings.tables,
        vectors.count() / settings.bucket_rows,
        settings.seed,
    )
    members = _with_buckets(vectors, index, probes=1)
    probes = _tune_probe_count(
        index,
        members,
        _sample(queries, settings.sample_rows),
        k,
        settings.target_recall,
    )

    neighbours = _search_buckets(
        members, _with_buckets(queries, index, probes), k, settings.shard_rows
    )
    while (
        probes < index.buckets_per_table
        and not (
            queries := _find_incomplete_queries(queries, neighbours, members, k)
        ).isEmpty()
    ):
        probes *= _PROBE_GROWTH_FACTOR
        retry_neighbours = _search_buckets(
            members, _with_buckets(queries, index, probes), k, settings.shard_rows
        )
        neighbours = neighbours.join(retry_neighbours, "query_id", "left_anti").union(
            retry_neighbours
        )
    return neighbours


def measure_recall(
    neighbours: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    sample_rows: int = 1024,
) -> float:
    """Return the recall@k of ``neighbours`` on at most ``sample_rows`` queries, or 1 if the ground truth is empty."""
    ground_truth = _brute_force_search(
        _filter_valid_vectors(vectors),
        _sample(_filter_valid_vectors(queries), sample_rows),
        k,
    )
    hits = ground_truth.join(
        neighbours.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(coalesce(avg(coalesce("hit", lit(0))), lit(1.0))).first()[0]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    return df.select(col("vec_id").cast("long"), "embedding").where(
        isnotnull("vec_id") & is_finite & is_nonzero
    )


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids of each distinct vector; the extra one allows for the query's own id.

    Duplicates have the same buckets and distances, and ties go to the smaller id, so no other copy can appear in a
    result. Frequent vectors are identified by hash, and only those are ranked.
    """
    salted_df = with_salt(vectors.withColumn("hash", xxhash64("embedding")), "vec_id")
    hash_counts = salted_df.groupBy("hash").agg(
        count("*").alias("copies"), collect_salts()
    )
    frequent_hashes = stage_and_free_shuffles(hash_counts.where(col("copies") > k + 1))
    frequent_df, infrequent_df = (
        join_salted(salted_df, frequent_hashes, ["hash"], how).drop("hash")
        for how in ("left_semi", "left_anti")
    )
    return infrequent_df.union(
        stage_and_free_shuffles(
            top_n_per_group(
                frequent_df.distinct(), ["embedding"], ["vec_id"], k + 1
            ).drop("position")
        )
    )


def _sample(df: DataFrame, size: int) -> pa.Table:
    return df.orderBy(xxhash64("vec_id"), "vec_id", "embedding").limit(size).toArrow()


def _group_by_dimension(
    batch: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and embedding matrix for each distinct embedding dimension."""
    dimensions = pc.list_value_length(batch["embedding"]).to_numpy()
    for dimension in np.unique(dimensions):
        row_indices = np.flatnonzero(dimensions == dimension)
        yield row_indices, pc.list_flatten(
            batch["embedding"].take(row_indices)
        ).to_numpy().astype(float).reshape(-1, dimension)


def _estimate_centre(vectors: DataFrame, sample_rows: int) -> np.ndarray:
    """Return the median of the sampled vectors with the most common dimension.

    Centring prevents vectors far from the origin from all hashing to the same bucket.
    """
    matrices = [
        matrix for _, matrix in _group_by_dimension(_sample(vectors, sample_rows))
    ]
    return np.median(max(matrices, key=len, default=np.zeros((1, 1))), axis=0)


def _brute_force_search(members: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact neighbours of a bounded query set in one scan, with the ``query_row`` and their ``buckets``."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = _compute_top_k(queries, pa.table(batch), k)
            buckets = batch["buckets"].take(nearest["member_row"])
            yield from nearest.drop_columns("member_row").append_column(
                "buckets", buckets
            ).to_batches()

    candidates = conform_to_schema(members, _BUCKETS_SCHEMA).mapInArrow(
        search_batches, f"{_SCORES_SCHEMA}, query_row long, {_BUCKETS_SCHEMA}"
    )
    return _rank_neighbours(candidates, k)


def _tune_probe_count(
    index: CrossPolytopes,
    members: DataFrame,
    queries: pa.Table,
    k: int,
    target_recall: float,
) -> int:
    """Return the minimum number of probes per table that reaches ``target_recall`` on the queries."""
    ground_truth = _brute_force_search(members, queries, k).toArrow()
    neighbour_buckets = np.array(ground_truth["buckets"].to_pylist())
    required_hits = ceil(min(target_recall, 1) * len(ground_truth))
    probes_to_hit = []
    max_probes = 1
    while len(probes_to_hit) < required_hits:
        probes_to_hit, max_probes = [], 4 * max_probes
        for row_indices, matrix in _group_by_dimension(
            queries.take(ground_truth["query_row"])
        ):
            for block in _iter_row_blocks(
                len(row_indices), max_probes * 2 * len(index.centre)
            ):
                is_hit = (
                    index.probes(matrix[block], max_probes)
                    == neighbour_buckets[row_indices[block], :, None]
                ).any(axis=1)
                probes_to_hit += (
                    is_hit.argmax(axis=1)[is_hit.any(axis=1)] + 1
                ).tolist()
    return sorted(probes_to_hit)[required_hits - 1] if required_hits else 1


def _iter_row_blocks(n_rows: int, elements_per_row: int) -> Iterator[slice]:
    block_size = max(1, _MAX_BLOCK_ELEMENTS // elements_per_row)
    return (slice(start, start + block_size) for start in range(0, n_rows, block_size))


def _with_buckets(df: DataFrame, index: CrossPolytopes, probes: int) -> DataFrame:
    """Add a ``buckets`` column with the first ``probes`` buckets of each hash table, and stage the result."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices, matrix in _group_by_dimension(batch):
                for block in _iter_row_blocks(
                    len(row_indices), probes * 2 * len(index.centre)
                ):
                    buckets = index.probes(matrix[block], probes)
                    bucket_lists = pa.FixedSizeListArray.from_arrays(
                        buckets.ravel(), buckets[0].size
                    )
                    yield batch.take(row_indices[block]).append_column(
                        "buckets", bucket_lists.cast(pa.list_(pa.int64()))
                    )

    return stage_and_free_shuffles(
        df.mapInArrow(assign_buckets, f"{df.schema.toDDL()}, {_BUCKETS_SCHEMA}")
    )


def _search_buckets(
    members: DataFrame, queries: DataFrame, k: int, shard_rows: int
) -> DataFrame:
    """Rank the ``k`` nearest members of each query's probed buckets, and stage the result."""

    def rerank(shard_pair: pa.Table) -> pa.Table:
        nearest = _compute_top_k(
            shard_pair.filter(shard_pair["is_query"]),
            shard_pair.filter(pc.invert(shard_pair["is_query"])),
            k,
        )
        return nearest.drop_columns(["query_row", "member_row"])

    shard_pairs = _build_shard_pairs(members, queries, shard_rows).groupBy(
        "bucket", "member_shard", "query_shard"
    )
    return stage_and_free_shuffles(
        _rank_neighbours(shard_pairs.applyInArrow(rerank, _SCORES_SCHEMA), k)
    )


def _find_incomplete_queries(
    queries: DataFrame, neighbours: DataFrame, members: DataFrame, k: int
) -> DataFrame:
    """Return the queries with fewer than ``k`` neighbours for which more vectors of the same dimension exist."""
    dimension = F.size("embedding").alias("length")
    neighbour_counts = neighbours.groupBy(col("query_id").alias("vec_id")).agg(
        count("*").alias("found")
    )
    incomplete_df = (
        queries.select("*", dimension)
        .join(neighbour_counts, "vec_id", "left")
        .where(coalesce("found", lit(0)) < k)
    )
    return stage_and_free_shuffles(
        incomplete_df.join(
            members.groupBy(dimension).agg(count("*").alias("all")), "length"
        )
        .join(
            members.groupBy("vec_id", dimension).agg(count("*").alias("own")),
            ["vec_id", "length"],
            "left",
        )
        .fillna(0, ["found", "own"])
        .where(col("found") < col("all") - col("own"))
        .select(*queries.columns)
    )


def _build_shard_pairs(
    members: DataFrame, queries: DataFrame, shard_rows: int
) -> DataFrame:
    """Union and shard both sides per bucket, replicating rows so that each member/query shard pair occurs once."""
    is_query = col("is_query")
    combined_df = members.withColumn("is_query", lit(False)).union(
        queries.withColumn("is_query", lit(True))
    )
    combined_df = combined_df.withColumn("bucket", explode("buckets")).drop("buckets")
    shard_counts = combined_df.groupBy("bucket").agg(
        F.ceil(count_if(~is_query) / shard_rows).alias("member_shards"),
        F.ceil(count_if(is_query) / shard_rows).alias("query_shards"),
    )
    combined_df = combined_df.join(
        stage_and_free_shuffles(
            shard_counts.where("member_shards > 1 OR query_shards > 1")
        ),
        "bucket",
        "left",
    )
    for side, is_this_side in (("member", ~is_query), ("query", is_query)):
        n_shards = greatest(f"{side}_shards", lit(1))
        assigned_shard = array(pmod(xxhash64("vec_id"), n_shards))
        all_shards = sequence(lit(0), n_shards - 1)
        combined_df = combined_df.withColumn(
            f"{side}_shard",
            explode(when(is_this_side, assigned_shard).otherwise(all_shards)),
        )
    return combined_df.drop("member_shards", "query_shards")


def _compute_top_k(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` nearest distinct ids for each query row, excluding self-matches.

    The columns are ``query_id``, ``vec_id``, ``score``, ``query_row`` and ``member_row``.
    """
    query_ids = queries["vec_id"].to_numpy()
    member_ids = members["vec_id"].to_numpy()
    # Over-fetch to compensate for the self-match and duplicate ids, which are dropped below.
    n_candidates = k + 1 + len(member_ids) - len(np.unique(member_ids))
    members_by_dimension = {
        member_matrix.shape[1]: (member_indices, member_matrix)
        for member_indices, member_matrix in _group_by_dimension(members)
    }
    results = [_PAIRS_SCHEMA.empty_table()]
    for query_indices, query_matrix in _group_by_dimension(queries):
        if query_matrix.shape[1] not in members_by_dimension:
            continue
        member_indices, member_matrix = members_by_dimension[query_matrix.shape[1]]
        for block in _iter_row_blocks(len(query_indices), len(member_indices)):
            query_rows, member_rows, scores = _shortlist_candidates(
                query_matrix[block], member_matrix, n_candidates
            )
            query_rows = query_indices[block][query_rows]
            member_rows = member_indices[member_rows]
            pairs = pd.DataFrame(
                dict(
                    zip(
                        _PAIRS_SCHEMA.names,
                        [
                            query_ids[query_rows],
                            member_ids[member_rows],
                            scores,
                            query_rows,
                            member_rows,
                        ],
                    )
                )
            )
            sorted_pairs = pairs[pairs.query_id != pairs.vec_id].sort_values(
                ["score", "vec_id"]
            )
            nearest = (
                sorted_pairs.drop_duplicates(["query_row", "vec_id"])
                .groupby("query_row")
                .head(k)
            )
            results.append(
                pa.Table.from_pandas(nearest, _PAIRS_SCHEMA, preserve_index=False)
            )
    return pa.concat_tables(results)


def _shortlist_candidates(
    queries: np.ndarray, members: np.ndarray, n_candidates: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index pairs that may be in each query's top ``n_candidates``, with their exact distances.

    Ranking by matrix product is fast but rounds differently, so all pairs within its error of the cutoff are kept.
    """
    query_sq_norms = (queries**2).sum(axis=1, keepdims=True)
    member_sq_norms = (members**2).sum(axis=1)
    approx_scores = member_sq_norms - 2 * queries @ members.T
    tolerance = 1e-12 * (query_sq_norms + member_sq_norms)
    cutoff_index = min(n_candidates, len(members)) - 1
    query_rows, member_rows = np.nonzero(
        ~(
            approx_scores - tolerance
            > np.partition(approx_scores + tolerance, cutoff_index, axis=1)[
                :, cutoff_index, None
            ]
        )
    )
    sq_distances = [
        np.cumsum(
            (queries[query_rows[block]] - members[member_rows[block]]) ** 2, axis=1
        )[:, -1].copy()
        for block in _iter_row_blocks(len(query_rows), members.shape[1])
    ]
    return query_rows, member_rows, np.sqrt(np.concatenate(sq_distances))


def _rank_neighbours(scores: DataFrame, k: int) -> DataFrame:
    """Deduplicate candidates by id and rank the ``k`` nearest for each query."""
    ranked = top_n_per_group(
        first_per_group(scores, ["query_id", "vec_id"], ["score"]),
        ["query_id"],
        ["score", "vec_id"],
        k,
    )
    return ranked.select("query_id", col("position").alias("rank"), *scores.columns[1:])
