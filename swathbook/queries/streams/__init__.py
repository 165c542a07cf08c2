"""Streaming queries that replay a table's history in several batches and return the resulting output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from swathbook.analytics.datasets import OPTICAL_LEVEL_2, RADAR_GROUND_RANGE
from swathbook.operators.staging import new_temp_path
from swathbook.queries import create_archive
from swathbook.schemas import DAY_KEYS
from swathbook.sources.tables import PREVIOUS_STORE_TABLES, Tables
from swathbook.streaming import catalogue, items
from swathbook.streaming.outputs import Outputs
from swathbook.streaming.replay import StartStreams, replay


def _create_outputs(spark: SparkSession) -> Outputs:
    return Outputs(spark, new_temp_path(spark, "stream"))


def _replay_items(
    published: DataFrame, columns: list[str], start: StartStreams
) -> Outputs:
    outputs = _create_outputs(published.sparkSession)
    replay(
        published.select("published", "dataset", "datetime", *columns),
        unix_seconds("published"),
        outputs,
        start,
    )
    return outputs


def stream_catalogue_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert catalogue chunks into a new day store in arrival order, and read the store back."""
    archive = create_archive(spark, folder, ignored=PREVIOUS_STORE_TABLES)
    ingest = catalogue.CatalogueIngest(archive)
    replay(
        archive.tables.read("landed_csv"),
        unix_seconds("landed_at"),
        _create_outputs(spark),
        ingest.start,
        deliveries=3,
    )
    return archive.days.read_own().select(
        *DAY_KEYS,
        "generation",
        "id",
        "name",
        "odata_found",
        "content_start",
        "modification_date"
    )


def stream_first_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate a stream of catalogue lines, keeping the first line per file and ID."""
    outputs = _create_outputs(spark)
    lines = (
        Tables(spark, folder)
        .read("catalogue_rows")
        .select("file_key", "id", *catalogue.LINE_COLUMNS)
    )
    replay(lines, col("line_id"), outputs, catalogue.start_first_lines)
    return catalogue.get_first_lines_table(outputs).read()


def stream_record_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest record for each product from a stream of record pages."""
    outputs = _create_outputs(spark)
    replay(
        Tables(spark, folder).pages(),
        unix_seconds("fetched_at"),
        outputs,
        catalogue.start_record_upserts,
    )
    return catalogue.get_latest_records_table(outputs).read()


def stream_collection_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate counts and temporal extents per collection and sensing date from a stream of items."""
    outputs = _replay_items(
        Tables(spark, folder).items(), ["collection", "assets"], items.start_daily_stats
    )
    return items.get_daily_stats_table(outputs).read()


def stream_acquisition_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Group a stream of radar slices into continuous acquisition sessions."""
    radar_items = (
        Tables(spark, folder).items().where(col("dataset") == RADAR_GROUND_RANGE)
    )
    outputs = _replay_items(
        radar_items,
        ["platform", "sat_absolute_orbit", "end_datetime"],
        items.start_sessions,
    )
    return items.get_sessions_table(outputs).read()


def stream_area_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert per saved area search and matching item in the stream."""
    tables = Tables(spark, folder)
    alerts = items.AreaAlerts(tables.searches("area"))
    return alerts.read(
        _replay_items(tables.items(), ["id", "bbox", "eo_cloud_cover"], alerts.start)
    )


def stream_coincident_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Join streamed radar scenes to nearly cloud-free optical scenes once both are published."""
    scenes = (
        Tables(spark, folder)
        .items()
        .where(col("dataset").isin(RADAR_GROUND_RANGE, OPTICAL_LEVEL_2))
    )
    return items.coincident_pairs(
        _replay_items(
            scenes, ["id", "bbox", "eo_cloud_cover"], items.start_coincident_pairs
        )
    )
