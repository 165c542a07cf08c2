"""Analytical queries over the published items."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from swathbook.analytics import (
    audit,
    baselines,
    clear_sky,
    coincidence,
    coverage,
    covered_area,
    interferometry,
    orbit_files,
    scene_cover,
    search,
    tiles,
    volume,
)
from swathbook.sources.tables import Tables

FIRST_HALF_OF_2024 = ("2024-01", "2024-02", "2024-03", "2024-04", "2024-05", "2024-06")


def area_time_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the items that match each area search."""
    tables = Tables(spark, folder)
    return search.area_time_search(tables.items(), tables.searches("area"))


def footprint_area_search(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how much of each search area is covered by each matching item's footprint."""
    tables = Tables(spark, folder)
    return search.search_by_footprint(tables.items(), tables.searches("area"))


def greedy_scene_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Select a small set of scenes covering each search area, using greedy set cover."""
    tables = Tables(spark, folder)
    return scene_cover.compute_greedy_scene_cover(
        tables.items(), tables.searches("area")
    )


def features_at_point(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first items at each clicked map point and a count of the remaining matches."""
    tables = Tables(spark, folder)
    return search.find_features_at_point(tables.items(), tables.searches("point"))


def item_id_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each requested item ID in its expected month and in all other months."""
    tables = Tables(spark, folder)
    return search.look_up_item_ids(tables.items(), tables.searches("id"))


def scenes_per_tile_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count cloud-free scenes per tile and year."""
    return tiles.count_clear_scenes_per_tile_year(Tables(spark, folder).items())


def revisit_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the interval between consecutive cloud-free observations of each tile."""
    return tiles.compute_revisit_intervals(Tables(spark, folder).items())


def tile_revisit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each tile's revisit frequency and wait time for a cloud-free observation."""
    return tiles.summarise_tile_revisits(Tables(spark, folder).items())


def least_cloudy_scenes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three least cloudy scenes per tile and month."""
    return tiles.get_least_cloudy_scenes(Tables(spark, folder).items())


def clear_mosaic_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Find contiguous regions of tiles that have a cloud-free scene, per month."""
    return tiles.find_clear_mosaic_regions(Tables(spark, folder).items())


def clear_sky_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the clear-sky probability of each observation from 2024 onwards, training on earlier data."""
    return clear_sky.predict_holdout(Tables(spark, folder).items())


def orbit_stacks(spark: SparkSession, folder: str) -> DataFrame:
    """Group radar scenes into time-ordered stacks by orbit and location."""
    return interferometry.build_orbit_stacks(Tables(spark, folder).items())


def interferogram_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of overlapping radar scenes with a short temporal baseline."""
    return interferometry.interferogram_pairs(Tables(spark, folder).items())


def interferogram_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components formed by short-baseline pairs."""
    return interferometry.find_interferogram_networks(Tables(spark, folder).items())


def coincident_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pair radar and optical scenes acquired within a day of each other whose bounding boxes overlap."""
    return coincidence.coincident_pairs(Tables(spark, folder).items())


def coincident_footprints(spark: SparkSession, folder: str) -> DataFrame:
    """Pair radar and optical scenes acquired within a day of each other whose exact footprints intersect."""
    return coincidence.coincident_footprints(Tables(spark, folder).items())


def nearest_radar_scene(spark: SparkSession, folder: str) -> DataFrame:
    """Find the radar scene nearest in time to each cloudy optical scene."""
    return coincidence.nearest_radar_scene(Tables(spark, folder).items())


def baseline_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find acquisitions published under more than one processing baseline."""
    return baselines.find_baseline_changes(Tables(spark, folder).items())


def latest_baseline_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest processing version of each acquisition."""
    return baselines.get_latest_baseline_items(Tables(spark, folder).items())


def missing_level2_scenes(spark: SparkSession, folder: str) -> DataFrame:
    """Find optical acquisitions that have no level-2 product."""
    return baselines.find_missing_level2_scenes(Tables(spark, folder).items())


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of more than a day in each satellite's acquisitions."""
    return coverage.find_coverage_gaps(Tables(spark, folder).items())


def footprint_density_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Count the items covering each cell of a five-degree grid, per dataset."""
    return coverage.compute_footprint_density(Tables(spark, folder).items())


def approx_distinct_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct product and tile counts per dataset by month, by year and overall."""
    return coverage.estimate_distinct_coverage(Tables(spark, folder).items())


def approx_covered_area(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the area of the union of each monthly file's footprints."""
    return covered_area.estimate_covered_area(Tables(spark, folder).items())


def monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Sum product bytes per dataset and month, with a running total."""
    return volume.compute_monthly_volume(Tables(spark, folder).items())


def approx_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate product size quantiles per collection."""
    return volume.compute_size_quantiles(Tables(spark, folder).items())


def publication_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Compare sensing-to-publication latency with the products' timeliness targets."""
    return volume.compute_publication_latency(Tables(spark, folder).items())


def volume_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each dataset's volume for the next six months using linear regression."""
    return volume.forecast_volume_trend(Tables(spark, folder).items())


def month_range_count(
    spark: SparkSession, folder: str, months: Sequence[str] = FIRST_HALF_OF_2024
) -> DataFrame:
    """Count items per dataset for each of the given months."""
    return volume.count_items_by_month(Tables(spark, folder).items(), months)


def orbit_file_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match each radar scene to the most precise orbit file covering its time range."""
    return orbit_files.match_orbit_files(Tables(spark, folder).items())


def published_item_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the published items against the files' data contract and return each violation."""
    tables = Tables(spark, folder)
    return audit.find_item_violations(
        tables.items(), tables.read("upstream_collections")
    )
