"""Streaming jobs over newly published items.

Reprocessed items arrive months after their sensing time and must still be included, so only the pairing stream,
which targets recent data, uses a watermark.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    to_date,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from swathbook.analytics import search
from swathbook.analytics.coincidence import build_radar_windows
from swathbook.analytics.datasets import (
    OPTICAL_LEVEL_2,
    RADAR_GROUND_RANGE,
    filter_scenes,
)
from swathbook.functions import boxes
from swathbook.functions.times import (
    DAY,
    MINUTE,
    to_micros,
    micros_between,
    time_bucket,
    to_utc_ntz,
)
from swathbook.operators.joins import CELL, PERIOD, SpatioTemporalGrid, in_search_window
from swathbook.operators.staging import stage
from swathbook.streaming.outputs import Outputs, UpsertTable

SESSION_GAP = MINUTE
PAIRING_CLOUD_LIMIT = 20
PAIRING_WATERMARK_DELAY = timedelta(days=31)

_ORBIT_KEYS = ["platform", "sat_absolute_orbit"]
_GRID_KEYS = [PERIOD, *CELL, "_shard"]
_PAIRING_GRID = SpatioTemporalGrid(cell_degrees=10, period=4 * DAY)


def start_daily_stats(items: DataFrame, outputs: Outputs) -> list[StreamingQuery]:
    """Maintain item counts, time ranges and total bytes per collection and sensing date in ``daily_stats``."""
    stats = (
        items.dropna(subset=["collection", "datetime"])
        .groupBy("collection", to_date(to_utc_ntz("datetime")).alias("sensing_date"))
        .agg(
            count("*").alias("items"),
            F.min("datetime").alias("first_datetime"),
            F.max("datetime").alias("last_datetime"),
            coalesce(F.sum("assets.product.file_size"), lit(0)).alias("total_bytes"),
        )
    )
    return [
        outputs.start_batches(
            stats, "daily_stats", get_daily_stats_table(outputs).write
        )
    ]


def get_daily_stats_table(outputs: Outputs) -> UpsertTable:
    """Return the output table of :func:`start_daily_stats`."""
    return outputs.upsert_table("daily_stats", ["collection", "sensing_date"])


def start_sessions(items: DataFrame, outputs: Outputs) -> list[StreamingQuery]:
    """Sessionize radar slices into continuous acquisitions in ``sessions``; a late slice may merge two sessions.

    The output table serves as the state. Spark's session windows would have to either drop late rows or rewrite
    all sessions after each batch, whereas this rewrites only the orbits affected by the batch.
    """
    table = get_sessions_table(outputs)

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        # Slices in the same gap-sized time bucket always share a session, so pre-aggregate them before windowing.
        spans = _merge_spans(
            batch_df.withColumn("span", time_bucket("session_start", SESSION_GAP))
        )
        if table.has_batch_before(batch_id):
            spans = spans.unionByName(
                table.read(before=batch_id).join(spans, _ORBIT_KEYS, "left_semi")
            )
        table.write(_sessionize_spans(spans), batch_id)

    slices = filter_scenes(items, RADAR_GROUND_RANGE, *_ORBIT_KEYS, "datetime").select(
        *_ORBIT_KEYS,
        col("datetime").alias("session_start"),
        col("datetime").alias("last_start"),
        col("end_datetime").alias("session_end"),
        lit(1).alias("items"),
    )
    return [outputs.start_batches(slices, "sessions", upsert_sessions)]


def get_sessions_table(outputs: Outputs) -> UpsertTable:
    """Return the output table of :func:`start_sessions`."""
    return outputs.upsert_table("sessions", _ORBIT_KEYS)


def _merge_spans(spans: DataFrame) -> DataFrame:
    merged = spans.groupBy(*_ORBIT_KEYS, "span").agg(
        F.min("session_start").alias("session_start"),
        F.max("last_start").alias("last_start"),
        F.max("session_end").alias("session_end"),
        F.sum("items").alias("items"),
    )
    return merged.drop("span")


def _sessionize_spans(spans: DataFrame) -> DataFrame:
    orbit_window = Window.partitionBy(*_ORBIT_KEYS).orderBy("session_start")
    previous_max_start = F.max("last_start").over(
        orbit_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens",
        micros_between(previous_max_start, "session_start") > to_micros(SESSION_GAP),
    )
    return _merge_spans(
        flagged.withColumn("span", count_if("opens").over(orbit_window))
    )


def _assign_to_shard(
    scenes: DataFrame, grid: SpatioTemporalGrid, num_shards: int
) -> DataFrame:
    shard = pmod(F.hash("id", "datetime"), lit(num_shards))
    return grid.with_cells(grid.with_period(scenes), "bbox").withColumn("_shard", shard)


def _replicate_across_shards(
    windows: DataFrame, grid: SpatioTemporalGrid, num_shards: int
) -> DataFrame:
    shard = explode(sequence(lit(0), lit(num_shards - 1)))
    return grid.with_cells(grid.with_periods(windows), "area").withColumn(
        "_shard", shard
    )


class AreaAlerts:
    """Emits one alert for each pair of saved area search and matching item."""

    SCHEMA = "search_id bigint, id string, datetime timestamp, dataset string"

    def __init__(self, searches: DataFrame):
        self._windows = stage(search.build_search_windows(searches))

    def start(self, items: DataFrame, outputs: Outputs) -> list[StreamingQuery]:
        """Start appending to ``alerts``. Deduplication state never expires, as items can be redelivered at any time."""
        scenes = items.where(isnotnull("id")).select(
            "dataset", "id", "datetime", "bbox", "eo_cloud_cover"
        )
        num_shards = outputs.shards("alerts")
        alerts = (
            _assign_to_shard(scenes, search.SEARCH_GRID, num_shards)
            .join(
                _replicate_across_shards(self._windows, search.SEARCH_GRID, num_shards),
                ["dataset", *_GRID_KEYS],
            )
            .where(
                in_search_window()
                & search.matches_search_filters()
                & SpatioTemporalGrid.is_first_shared_cell("bbox", "area")
            )
            .select("search_id", "id", "datetime", "dataset")
            .dropDuplicates(["search_id", "id", "datetime"])
        )
        return [outputs.start_appending(alerts, "alerts")]

    @classmethod
    def read(cls, outputs: Outputs) -> DataFrame:
        """Read the alerts emitted so far."""
        return outputs.appended("alerts", cls.SCHEMA)


def start_coincident_pairs(items: DataFrame, outputs: Outputs) -> list[StreamingQuery]:
    """Append overlapping radar and low-cloud optical scenes at most a day apart to ``pairs``; either may arrive first.

    Items must arrive in publication order. Those published more than ``PAIRING_WATERMARK_DELAY`` after sensing are
    left to the batch analysis, which lets the stream-stream join evict older scenes from its state.
    """
    on_time_items = items.where(
        micros_between("datetime", "published").between(
            0, to_micros(PAIRING_WATERMARK_DELAY)
        )
    )
    low_cloud_items = on_time_items.where(col("eo_cloud_cover") < PAIRING_CLOUD_LIMIT)
    num_shards = outputs.shards("pairs")
    optical = _assign_to_shard(
        _get_deduplicated_scenes(low_cloud_items, OPTICAL_LEVEL_2),
        _PAIRING_GRID,
        num_shards,
    )
    radar = _replicate_across_shards(
        build_radar_windows(
            _get_deduplicated_scenes(on_time_items, RADAR_GROUND_RANGE), DAY
        ),
        _PAIRING_GRID,
        num_shards,
    )

    # Spark uses the interval bounds for state eviction; they include a margin for daylight saving time.
    join_condition = (
        expr(
            "datetime >= radar_datetime - INTERVAL 26 HOURS AND datetime <= radar_datetime + INTERVAL 26 HOURS"
        )
        & (F.abs(micros_between("radar_datetime", "datetime")) <= to_micros(DAY))
        & boxes.overlaps(col("bbox"), col("area"))
        & SpatioTemporalGrid.is_first_shared_cell("bbox", "area")
    )
    # Recompute the optical timestamp to strip its watermark; deduplication supports only one event-time column.
    optical_time = timestamp_micros(unix_micros("datetime"))
    pairs = (
        optical.join(radar, _GRID_KEYS)
        .where(join_condition)
        .select(
            "radar_id",
            "radar_datetime",
            col("id").alias("optical_id"),
            optical_time.alias("optical_datetime"),
        )
        .dropDuplicates()
    )
    return [outputs.start_appending(pairs, "pairs")]


def _get_deduplicated_scenes(items: DataFrame, dataset: str) -> DataFrame:
    """Return a dataset's scenes with the pairing watermark applied, deduplicated to avoid join fan-out."""
    columns = ("id", "datetime", "bbox")
    watermark_delay = f"{(PAIRING_WATERMARK_DELAY + DAY).days} days"
    return (
        filter_scenes(items, dataset, *columns)
        .select(*columns)
        .withWatermark("datetime", watermark_delay)
        .dropDuplicates()
    )


def coincident_pairs(outputs: Outputs) -> DataFrame:
    """Read the output of :func:`start_coincident_pairs`."""
    return outputs.appended(
        "pairs",
        "radar_id string, radar_datetime timestamp, optical_id string, optical_datetime timestamp",
    )
