"""Estimate the probability that a tile is cloud-free at a given time of year.

Cloud cover depends on latitude and season, with local deviations. The model is a smoothed table of clear-sky rates
by latitude band and calendar month, plus a per-tile offset. Both are shrunk towards their parent level, more
strongly for small samples. Both are computed from simple sums, so fitting takes two aggregations.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    floor,
    lit,
    month,
)

from swathbook.analytics.datasets import OPTICAL_LEVEL_2, is_clear, filter_scenes
from swathbook.functions import boxes
from swathbook.functions.times import to_utc_ntz
from swathbook.operators.staging import materialize_summary, stage

TRAINING_END = datetime(2024, 1, 1, tzinfo=UTC)
BAND_DEGREES = 5
DEFAULT_CLEAR_RATE = 0.5

# Prior strength: the weight of the parent-level estimate, as a pseudo-count of views.
ZONE_PRIOR_VIEWS = 5
TILE_PRIOR_VIEWS = 20

# Smoothing kernel weights, keyed by the offset from a view's own band or month.
_BAND_WEIGHTS = {-2: 0.15, -1: 0.6, 0: 1.0, 1: 0.6, 2: 0.15}
_MONTH_WEIGHTS = {-2: 0.2, -1: 0.7, 0: 1.0, 1: 0.7, 2: 0.2}

_ZONE_KEY = ["band", "month"]


def get_tile_views(items: DataFrame) -> DataFrame:
    """Return one row per tile and timestamp with ``is_clear``, latitude ``band`` and zero-based calendar ``month``."""
    latitude = boxes.clamp(boxes.centre(col("bbox"))[1], -90, 90)
    return (
        filter_scenes(
            items, OPTICAL_LEVEL_2, "grid_code", "datetime", "bbox", "eo_cloud_cover"
        )
        .groupBy("grid_code", "datetime")
        .agg(
            bool_or(is_clear()).alias("is_clear"),
            floor(F.min(latitude) / BAND_DEGREES).alias("band"),
        )
        .withColumn("month", month(to_utc_ntz("datetime")) - 1)
    )


@dataclass(frozen=True)
class ClearSkyModel:
    """Clear-sky model with an overall rate, a ``zone_share`` per band and month, and a ``tile_offset`` per tile."""

    overall_share: float
    zones: DataFrame
    tiles: DataFrame

    @classmethod
    def fit(cls, views: DataFrame) -> "ClearSkyModel":
        """Fit the model to the output of :func:`get_tile_views`."""
        label = col("is_clear").cast("int")
        (overall_rate,) = views.agg(
            coalesce(avg(label), lit(DEFAULT_CLEAR_RATE))
        ).first()
        zones = materialize_summary(_estimate_zone_clear_rates(views, overall_rate))
        offset = F.sum(label - col("zone_share")) / (count("*") + TILE_PRIOR_VIEWS)
        return cls(
            overall_rate,
            zones,
            materialize_summary(
                views.join(zones, _ZONE_KEY)
                .groupBy("grid_code")
                .agg(offset.alias("tile_offset"))
            ),
        )

    def predict(self, views: DataFrame) -> DataFrame:
        """Add ``clear_probability``, which depends only on a view's tile, band and month."""
        probability = coalesce("zone_share", lit(self.overall_share)) + coalesce(
            "tile_offset", lit(0.0)
        )
        return (
            views.join(self.zones, _ZONE_KEY, "left")
            .join(self.tiles, "grid_code", "left")
            .select(
                *views.columns,
                boxes.clamp(probability, 0.0, 1.0).alias("clear_probability")
            )
        )


def _explode_neighbour_weights(weights: dict[int, float], *aliases: str) -> Column:
    return explode(
        create_map(*(lit(part) for entry in weights.items() for part in entry))
    ).alias(*aliases)


def _estimate_zone_clear_rates(views: DataFrame, overall_rate: float) -> DataFrame:
    weight = col("band_weight") * col("month_weight")
    weighted_clear, weighted_views = (
        F.sum(weight * col(name)) for name in ("clear", "views")
    )
    clear_rate = (weighted_clear + overall_rate * ZONE_PRIOR_VIEWS) / (
        weighted_views + ZONE_PRIOR_VIEWS
    )
    return (
        views.groupBy(*_ZONE_KEY)
        .agg(count("*").alias("views"), count_if("is_clear").alias("clear"))
        .select(
            "*", _explode_neighbour_weights(_BAND_WEIGHTS, "band_step", "band_weight")
        )
        .select(
            "*",
            _explode_neighbour_weights(_MONTH_WEIGHTS, "month_step", "month_weight"),
        )
        .groupBy(
            expr("band + band_step AS band"),
            expr("pmod(month + month_step, 12) AS month"),
        )
        .agg(clear_rate.alias("zone_share"))
    )


def predict_holdout(
    items: DataFrame, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Fit on the views before ``training_end`` and return predictions and actual labels for the remaining views."""
    views = stage(get_tile_views(items))
    is_training = col("datetime") < training_end
    predictions = ClearSkyModel.fit(views.where(is_training)).predict(
        views.where(~is_training)
    )
    return predictions.select("grid_code", "datetime", "is_clear", "clear_probability")
