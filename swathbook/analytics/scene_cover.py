"""Select a small set of scenes that covers a search area, using greedy set cover on an 8 by 8 grid.

The cells a scene covers are encoded as a 64-bit mask. Only the best scene per mask can be selected, and bounding
boxes produce at most 1,296 distinct masks, so deduplicating by mask leaves a short candidate list regardless of
how many scenes match. Greedy selection then runs within a single row per search.

Only ids published with multiple bounding boxes can make the list longer. If a search has too many candidates for
one row, its scenes are selected one at a time by aggregation until the remaining deduplicated candidates fit.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    isnotnull,
    isnull,
    lit,
    row_number,
    shiftleft,
    struct,
    transform,
    when,
)

from swathbook.analytics.search import join_area_searches
from swathbook.operators.staging import stage

GRID_SIZE = 8
NUM_CELLS = GRID_SIZE * GRID_SIZE
CANDIDATES_PER_ROW = 5_000


def compute_greedy_scene_cover(
    items: DataFrame, searches: DataFrame, candidates_per_row: int = CANDIDATES_PER_ROW
) -> DataFrame:
    """For each area search, repeatedly select the id that adds the most cells, breaking ties by lowest cloud cover."""
    candidates = stage(
        _deduplicate_by_mask(
            _build_coverage_masks(
                join_area_searches(items.where(isnotnull("id")), searches)
            )
        )
    )
    picks = []
    while not (
        large_search_picks := stage(
            _pick_next_for_large_searches(candidates, candidates_per_row)
        )
    ).isEmpty():
        picks.append(large_search_picks)
        uncovered_mask = _uncovered_cells(
            col("cells"), coalesce("pick.covered", lit(0))
        )
        remaining = candidates.join(large_search_picks, "search_id", "left").withColumn(
            "cells", uncovered_mask
        )
        candidates = stage(_deduplicate_by_mask(remaining))

    candidate_lists = candidates.groupBy("search_id").agg(
        collect_list(struct("cells", "merit")).alias("candidates")
    )
    picks.append(
        candidate_lists.select(
            "search_id", explode(_run_greedy_selection(col("candidates"))).alias("pick")
        )
    )

    # A later pick never scores better than an earlier one, so sorting by score recovers the selection order.
    pick_window = Window.partitionBy("search_id").orderBy("pick")
    new_cells = -col("pick.minus_gain")
    return reduce(DataFrame.union, picks).select(
        "search_id",
        row_number().over(pick_window).alias("pick_no"),
        "pick.merit.id",
        new_cells.alias("new_cells"),
        F.sum(new_cells).over(pick_window).cast("int").alias("covered_cells"),
    )


def _build_coverage_masks(matches: DataFrame) -> DataFrame:
    """Compute the ``cells`` bitmask and the ``merit`` tie-breaker (lower is better) for each search and id."""
    tie_breaker = struct(isnull("cloud").alias("cloud_unknown"), "cloud", "id")
    return (
        matches.withColumn("one_row", _build_axis_mask(lit(1).cast("bigint"), "x", 1))
        .withColumn("cells", _build_axis_mask(col("one_row"), "y", GRID_SIZE))
        .groupBy("search_id", "id")
        .agg(bit_or("cells").alias("cells"), F.min("eo_cloud_cover").alias("cloud"))
        .select("search_id", "cells", tie_breaker.alias("merit"))
    )


def _build_axis_mask(pattern: Column, axis: str, stride: int) -> Column:
    """Repeat the bit pattern for each grid row or column whose centre lies within the scene's bounding box."""
    area_min, area_max, scene_min, scene_max = (
        col(f"{box}.{axis}{bound}")
        for box in ("area", "bbox")
        for bound in ("min", "max")
    )
    cell_size = (area_max - area_min) / GRID_SIZE

    def shift_if_covered(index: int) -> Column:
        centre = area_min + cell_size * (index + 0.5)
        return when(
            centre.between(scene_min, scene_max), shiftleft(pattern, index * stride)
        ).otherwise(0)

    return reduce(
        lambda mask, bits: mask.bitwiseOR(bits), map(shift_if_covered, range(GRID_SIZE))
    )


def _deduplicate_by_mask(candidates: DataFrame) -> DataFrame:
    return (
        candidates.where("cells != 0")
        .groupBy("search_id", "cells")
        .agg(F.min("merit").alias("merit"))
    )


def _uncovered_cells(mask: Column, covered_mask: Column) -> Column:
    return mask.bitwiseAND(bitwise_not(covered_mask))


def _score_candidate(mask: Column, tie_breaker: Column, covered_mask: Column) -> Column:
    """Score a candidate as a struct of negated marginal gain, tie-breaker and resulting coverage. Lower is better."""
    negated_gain = -bit_count(_uncovered_cells(mask, covered_mask))
    return struct(
        negated_gain.alias("minus_gain"),
        tie_breaker.alias("merit"),
        mask.bitwiseOR(covered_mask).alias("covered"),
    )


def _pick_next_for_large_searches(
    candidates: DataFrame, max_candidates: int
) -> DataFrame:
    best_score = F.min(_score_candidate(col("cells"), col("merit"), lit(0)))
    searches = candidates.groupBy("search_id").agg(
        best_score.alias("pick"), count("*").alias("candidates")
    )
    return searches.where(col("candidates") > max_candidates).drop("candidates")


def _run_greedy_selection(candidates: Column) -> Column:
    """Repeatedly select the best-scoring candidate until none covers a new cell."""

    def get_best_score(covered_mask: Column) -> Column:
        return array_min(
            transform(
                candidates,
                lambda candidate: _score_candidate(
                    candidate["cells"], candidate["merit"], covered_mask
                ),
            )
        )

    def pick_next(picks: Column, _: Column) -> Column:
        last_pick = element_at(picks, -1)
        return when(last_pick["minus_gain"] == 0, picks).otherwise(
            array_append(picks, get_best_score(last_pick["covered"]))
        )

    picks = aggregate(
        F.slice(candidates, 2, NUM_CELLS), array(get_best_score(lit(0))), pick_next
    )
    return F.filter(picks, lambda pick: pick["minus_gain"] < 0)
