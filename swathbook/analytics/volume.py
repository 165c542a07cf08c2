"""Metrics for published data volume, publication latency and archive growth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    try_divide,
)

from swathbook.functions.text import lookup_value
from swathbook.functions.times import (
    HOUR,
    to_micros,
    micros_between,
    month_number,
    format_month,
)
from swathbook.operators.ordering import order_statistics
from swathbook.operators.staging import materialize_summary
from swathbook.schemas import FILE_KEYS

LATENCY_SLA_HOURS = {"PT3H": 3, "PT12H": 12, "PT24H": 24, "PT48H": 48, "P1M": 720}
SIZE_QUANTILES = {"p50_bytes": 0.5, "p90_bytes": 0.9, "p99_bytes": 0.99}
FORECAST_MONTHS = 6

_SIZE_COLUMN = "assets.product.file_size"
_QUANTILE_ACCURACY = 10_000


def compute_monthly_volume(items: DataFrame) -> DataFrame:
    """Aggregate item counts and product bytes per dataset and month, with a running byte total per dataset."""
    monthly_stats = items.groupBy(*FILE_KEYS).agg(
        count("*").alias("items"),
        count_if(isnull(_SIZE_COLUMN)).alias("unsized_items"),
        count_if(~col("odata_found")).alias("csv_only_items"),
        coalesce(F.sum(_SIZE_COLUMN), lit(0)).alias("total_bytes"),
        F.max(_SIZE_COLUMN).alias("largest_bytes"),
    )
    return monthly_stats.withColumn(
        "cumulative_bytes",
        F.sum("total_bytes").over(Window.partitionBy("dataset").orderBy("file_month")),
    )


def count_items_by_month(items: DataFrame, months: Sequence[str]) -> DataFrame:
    """Count items per dataset for each of ``months``, including zero counts, and in total across those months."""
    month_col = col("file_month")
    counts_by_month = map_from_arrays(
        array(*map(lit, months)),
        array(*(count_if(month_col == month) for month in months)),
    )
    dataset_counts = items.groupBy("dataset").agg(
        counts_by_month.alias("counts"),
        count_if(month_col.isin(*months)).alias("range_items"),
    )
    return dataset_counts.select(
        "dataset", explode("counts").alias("file_month", "items"), "range_items"
    )


def compute_size_quantiles(items: DataFrame) -> DataFrame:
    """Estimate product size quantiles per collection, using mergeable sketches with a rank error of 0.01%."""
    quantiles = percentile_approx(
        _SIZE_COLUMN, list(SIZE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        items.where(isnotnull("collection") & isnotnull(_SIZE_COLUMN))
        .groupBy("collection")
        .agg(
            count("*").alias("items"),
            F.min(_SIZE_COLUMN).alias("min_bytes"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(SIZE_QUANTILES)
            ),
            F.max(_SIZE_COLUMN).alias("max_bytes"),
        )
    )


def compute_publication_latency(items: DataFrame) -> DataFrame:
    """Compute exact quantiles of sensing-to-publication latency in hours, and count items that missed their SLA."""
    group_keys = ["dataset", "product_timeliness"]
    latencies = items.select(
        *group_keys, micros_between("end_datetime", "published").alias("latency")
    )
    sla_micros = lookup_value(
        col("product_timeliness"),
        {code: to_micros(hours * HOUR) for code, hours in LATENCY_SLA_HOURS.items()},
    )
    ranks = {
        "median_hours": lambda n: n / 2,
        "p95_hours": lambda n: n * 19 / 20,
        "max_hours": lambda n: n,
    }
    count_conditions = {"items": lit(True), "late_items": col("latency") > sla_micros}
    return order_statistics(
        latencies, group_keys, "latency", ranks, count_conditions
    ).select(
        *group_keys,
        "items",
        *((col(name) / to_micros(HOUR)).alias(name) for name in ranks),
        "late_items",
    )


def forecast_volume_trend(
    items: DataFrame, horizon: int = FORECAST_MONTHS
) -> DataFrame:
    """Fit a linear trend to each dataset's monthly bytes and extrapolate it for ``horizon`` months.

    The regression covers the archive's full month range. Months without data have volume 0 and contribute nothing
    to the least-squares sums, so they do not need to be filled in.
    """
    volume = coalesce(F.sum(col(_SIZE_COLUMN).cast("decimal(20,0)")), lit(0)).alias(
        "volume"
    )
    volumes = materialize_summary(
        items.groupBy(*FILE_KEYS)
        .agg(volume)
        .withColumn("month", month_number("file_month"))
    )
    min_month, max_month = (
        lit(bound).cast("bigint")
        for bound in volumes.agg(F.min("month"), F.max("month")).first()
    )
    num_months = max_month - min_month + 1

    # Twice the offset from the midpoint month is an integer, which keeps the sum exact.
    weighted_sum = F.sum(
        col("volume") * (2 * col("month") - min_month - max_month)
    ).cast("double")
    slope = coalesce(
        try_divide(6 * weighted_sum, num_months * (num_months * num_months - 1)),
        lit(0.0),
    )
    trends = volumes.groupBy("dataset").agg(
        slope.alias("slope_bytes"),
        (F.sum("volume").cast("double") / num_months).alias("mean"),
    )
    forecast = col("mean") + col("slope_bytes") * (
        col("month") - (min_month + max_month) / 2
    )
    return trends.withColumn(
        "month", explode(sequence(max_month + 1, max_month + horizon))
    ).select(
        "dataset",
        format_month(col("month")).alias("forecast_month"),
        "slope_bytes",
        greatest(forecast, lit(0.0)).alias("forecast_bytes"),
    )
