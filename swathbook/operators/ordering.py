"""Ranking and running aggregates for groups too large for a single task.

A standard window function sends a whole group to one task. These operators give the same results on skewed data,
where a single tile, day or satellite accounts for most of the rows.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    first,
    floor,
    from_json,
    get,
    lit,
    log1p,
    row_number,
    signum,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from swathbook.operators.staging import stage

SortOrder = Sequence[Column | str]

_SLICES_PER_E_FOLD = 256
_SAMPLES_PER_RANGE = 100


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based ``position``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows per group.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).where(col("position") <= n)


def first_per_group(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row of each group; see :func:`top_n_per_group`."""
    return top_n_per_group(df, keys, order, 1).drop("position")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    slice_by: Column,
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates to the ordered rows of each group.

    ``sums`` cover the rows up to and including the current one, ``maxima`` the preceding rows, and ``totals``
    are sums over the whole group. A sum of ones is a row number; the maximum of the ordering column is its lag.

    ``slice_by`` splits a group into slices and must be non-decreasing in ``order``, such as a timestamp's hour.
    Each slice is aggregated, the partial aggregates are accumulated per group, and each slice then starts from
    a seed row holding the aggregates of all preceding slices. Input rows are only windowed within one slice.
    """
    sums, maxima, totals = sums or {}, maxima or {}, totals or {}
    slice_keys = [*keys, "_slice"]
    sliced = df.withColumns({"_slice": slice_by, **sums, **maxima, **totals})
    agg_funcs = {
        name: F.max if name in maxima else F.sum for name in (*sums, *maxima, *totals)
    }

    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    seed_rows = (
        sliced.groupBy(*slice_keys)
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        .withColumns(
            {
                name: agg_func(name).over(
                    all_slices if name in totals else preceding_slices
                )
                for name, agg_func in agg_funcs.items()
            }
        )
    )

    slice_window = Window.partitionBy(*slice_keys).orderBy("_is_row", *order)
    cumulative_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_frame = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sliced.withColumn("_is_row", lit(True))
        .unionByName(
            seed_rows.withColumn("_is_row", lit(False)), allowMissingColumns=True
        )
        .withColumns(
            {name: F.sum(name).over(cumulative_frame) for name in sums}
            | {name: F.max(name).over(preceding_frame) for name in maxima}
            | {name: first(name).over(cumulative_frame) for name in totals}
        )
        .where("_is_row")
        .drop("_slice", "_is_row")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    slice_by: Column,
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group; see :func:`with_running_aggregates`."""
    return with_running_aggregates(df, keys, order, slice_by, sums={output_col: lit(1)})


def with_range_slices(df: DataFrame, order: SortOrder, output_col: str) -> DataFrame:
    """Add a slice number by range partitioning, for sort orders that have no natural slice key.

    The range boundaries are sampled, so the result is staged to ensure that every later read sees the same slices.
    """
    return stage(
        df.repartitionByRange(*order).withColumn(output_col, spark_partition_id())
    )


def partition_by_range(
    df: DataFrame, order: SortOrder, num_ranges: int, row_count: int
) -> DataFrame:
    """Partition about ``row_count`` rows into contiguous, evenly sized ranges of an ascending sort order.

    ``repartitionByRange`` recomputes every column of every row for sampling; this computes only the sort columns.
    The source partition ID breaks ties, so even duplicate rows can be split across partitions.
    """
    sort_key = struct(*order, spark_partition_id())
    sample = df.select(sort_key.alias("place")).sample(
        min(1.0, num_ranges * _SAMPLES_PER_RANGE / row_count), seed=0
    )
    sampled_keys = sort_array(collect_list("place"))
    quantiles = F.filter(
        sampled_keys,
        lambda _, i: i.cast("bigint") * num_ranges % count("*") < num_ranges,
    )
    # Embed the lower bounds of the ranges as a constant so that they are not copied into each row.
    bounds = from_json(
        lit(sample.agg(to_json(quantiles)).first()[0]),
        ArrayType(sample.schema["place"].dataType),
    )
    steps = lit([2**power for power in reversed(range(num_ranges.bit_length()))])

    def bisect(key: Column) -> Column:
        return aggregate(
            steps,
            lit(0),
            lambda i, step: when(get(bounds, i + step) <= key, i + step).otherwise(i),
        )

    bucketed = df.withColumn("_range", transform(array(sort_key), bisect)[0])
    return bucketed.repartitionById(num_ranges, "_range").drop("_range")


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Callable[[Column], Column]],
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per group with exact order statistics, such as the median, of its non-null values.

    Each function in ``ranks`` maps the group size to a 1-based rank; fractional ranks round up. ``counts`` adds
    the number of values matching each condition. Duplicate values are counted before the shuffle, and the
    distinct values are ranked in log-scale slices.
    """
    value = col(value_col)
    tie_count = col("_ties")
    ranked = with_running_aggregates(
        df.where(value.isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_ties")),
        keys,
        [value_col],
        floor(signum(value) * log1p(F.abs(value)) * _SLICES_PER_E_FOLD),
        sums={"_last_rank": tie_count},
        totals={"_size": tie_count},
    )
    return ranked.groupBy(*keys).agg(
        *(
            F.min(when(col("_last_rank") >= rank_func(col("_size")), value)).alias(name)
            for name, rank_func in ranks.items()
        ),
        *(
            F.sum(tie_count * condition.cast("int")).alias(name)
            for name, condition in (counts or {}).items()
        ),
    )
