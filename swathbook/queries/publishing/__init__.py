"""Queries for building STAC items and publishing them in monthly files."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, map_entries

from swathbook.archive import Archive
from swathbook.archive.changed_days import read_day_list
from swathbook.functions.names import data_file_key
from swathbook.operators import listings, products, stac
from swathbook.operators.staging import materialize_summary
from swathbook.plans import map_layout, stac_json, sync
from swathbook.queries import TODAY, create_archive
from swathbook.schemas import FILE_KEYS
from swathbook.sources.rules import Source
from swathbook.sources.tables import (
    PREVIOUS_PUBLICATION_TABLES,
    PREVIOUS_STORE_TABLES,
    Tables,
)

# Default source for bootstrapping a new archive.
BOOTSTRAP_SOURCE = Source(record_url="https://records.example/v2")

_REFRESH_COLUMNS = (*FILE_KEYS, "items", "built_items", "csv_only_items", "total_bytes")
_RELEASE_COLUMNS = ("last_updated", "file_bytes", "listed_bytes", "etag")


def _read_publishable_products(tables: Tables) -> DataFrame:
    return products.filter_publishable(
        products.filter_latest_generation(tables.read("day_products")), tables.platforms
    )


def _read_products_with_file_keys(tables: Tables) -> DataFrame:
    return products.with_file_keys(
        _read_publishable_products(tables), tables.bucket_rules
    )


def _select_product_fields(df: DataFrame, **fields: Column) -> DataFrame:
    """Select the stored row's key columns, followed by ``fields`` aliased to their keyword names."""
    key_columns = {
        "source_platform": col("platform"),
        "sensing_day": col("sensing_day"),
        "source_id": col("id"),
    }
    return stac.select_fields(df, key_columns | fields)


def stac_collection_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's STAC collection and whether its dataset was used as a fallback."""
    tables = Tables(spark, folder)
    df = stac.with_collections(
        _read_products_with_file_keys(tables), tables.read("upstream_collections")
    )
    return _select_product_fields(
        df,
        dataset=col("dataset"),
        collection=col("collection"),
        fallback=col("fallback"),
    )


def stac_platform_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's constellation, platform, instruments and orbit."""
    tables = Tables(spark, folder)
    fields = stac.platform_fields(tables.platforms)
    return _select_product_fields(
        _read_publishable_products(tables),
        constellation=fields["constellation"],
        platform=fields["platform"],
        designator=fields["sat:platform_international_designator"],
        instruments=fields["instruments"],
        sat_orbit_state=fields["sat:orbit_state"],
        sat_absolute_orbit=fields["sat:absolute_orbit"],
        sat_relative_orbit=fields["sat:relative_orbit"],
        sat_orbit_cycle=fields["sat:orbit_cycle"],
    )


def stac_product_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's type and timeliness."""
    fields = stac.product_fields()
    return _select_product_fields(
        _read_publishable_products(Tables(spark, folder)),
        product_type=fields["product:type"],
        product_timeliness=fields["product:timeliness"],
        timeliness_category=fields["product:timeliness_category"],
    )


def stac_processing_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's processing level, time, facility, version and software."""
    fields = stac.processing_fields()
    software = get(map_entries(fields["processing:software"]), 0)
    return _select_product_fields(
        _read_publishable_products(Tables(spark, folder)),
        processing_level=fields["processing:level"],
        processing_datetime=fields["processing:datetime"],
        processing_facility=fields["processing:facility"],
        processing_version=fields["processing:version"],
        software_name=software["key"],
        software_version=software["value"],
    )


def stac_radar_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return each radar product's mode, polarisations, beams, ascending node time and datatake."""
    fields = stac.radar_fields() | stac.acquisition_fields()
    return _select_product_fields(
        _read_publishable_products(Tables(spark, folder)).where(
            col("mission") == stac.RADAR
        ),
        instrument_mode=fields["sar:instrument_mode"],
        frequency_band=fields["sar:frequency_band"],
        center_frequency=fields["sar:center_frequency"],
        observation_direction=fields["sar:observation_direction"],
        polarizations=fields["sar:polarizations"],
        anx_datetime=fields["sat:anx_datetime"],
        beam_ids=fields["sar:beam_ids"],
        datatake_id=fields["eopf:datatake_id"],
        instrument_configuration_id=fields["eopf:instrument_configuration_id"],
    )


def stac_optical_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return each optical product's cloud cover, tile, resolution and datatake."""
    fields = stac.optical_fields() | stac.acquisition_fields()
    return _select_product_fields(
        _read_publishable_products(Tables(spark, folder)).where(
            col("mission").isin(stac.OPTICAL, stac.OCEAN_LAND)
        ),
        eo_cloud_cover=fields["eo:cloud_cover"],
        grid_code=fields["grid:code"],
        gsd=fields["gsd"],
        datatake_id=fields["eopf:datatake_id"],
        datastrip_id=fields["eopf:datastrip_id"],
        instrument_mode=fields["eopf:instrument_mode"],
    )


def stac_assets_links(spark: SparkSession, folder: str) -> DataFrame:
    """Write each item's nested assets and links to ``assets_and_links`` and return them as flattened columns."""
    archive = create_archive(spark, folder)
    output_table = archive.snapshots("assets_and_links")
    output_table.replace(
        _select_product_fields(
            _read_publishable_products(archive.tables), **stac.asset_fields()
        )
    )
    return output_table.read().selectExpr(
        "source_platform",
        "sensing_day",
        "source_id",
        "assets.product.href AS product_href",
        "assets.product.`file:size` AS product_file_size",
        "assets.product.title AS product_title",
        "assets.product.type AS product_media_type",
        "assets.product.roles AS product_roles",
        "assets.thumbnail.href AS thumbnail_href",
        "assets.thumbnail.title AS thumbnail_title",
        "assets.thumbnail.type AS thumbnail_media_type",
        "assets.thumbnail.roles AS thumbnail_roles",
        "get(links, 0).rel AS link_rel",
        "get(links, 0).type AS link_media_type",
        "get(links, 0).href AS link_href",
    )


def product_row_order(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each publishable product's row position within its day and its monthly file."""
    return products.compute_row_positions(
        _read_products_with_file_keys(Tables(spark, folder))
    )


def progressive_map_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Write the monthly files in coarse-to-fine order and report which rows belong to each level of detail."""
    archive = create_archive(spark, folder)
    return map_layout.write_map_layers(
        archive.tables.items(),
        map_layout.MapLayers(spark, f"{archive.root}/map_layers"),
    )


def stac_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the published items as newline-delimited STAC Item JSON and read the lines back."""
    archive = create_archive(spark, folder)
    return stac_json.export_items(
        archive.tables.items(), archive.snapshots("stac_json")
    )


def _read_public_files(archive: Archive) -> DataFrame:
    """Scan the public folder and return each file's current statistics, URL and month ``version``."""
    grouped = archive.public.read(with_files=True).groupBy(
        *FILE_KEYS, "object_key", "file_bytes"
    )
    file_stats = grouped.agg(
        count("*").alias("items"), F.max("updated").alias("last_updated")
    )
    with_versions = file_stats.join(
        archive.public.manifest().select("object_key", "version"), "object_key", "left"
    )
    return materialize_summary(
        with_versions.withColumn(
            "url", listings.build_url(listings.BASE_URL, "object_key")
        )
    )
