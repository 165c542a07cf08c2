"""Tests for the query plan properties needed to scale to very large tables."""

import re
from datetime import timedelta

import pytest

from swathbook.analytics import tiles
from swathbook.analytics.search import search_by_footprint
from swathbook.operators import joins, staging
from swathbook.queries import analysis
from swathbook.sources.filesystem import FileSystem
from tests import builders as b
from tests.plain_geometry import point_wkb

JOIN_QUERIES = [
    "area_time_search",
    "coincident_pairs",
    "coincident_footprints",
    "nearest_radar_scene",
    "interferogram_pairs",
]


@pytest.fixture
def verbose_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


def test_cell_join_inputs_exclude_geometry(spark, odd_folder, monkeypatch):
    original_join = joins.balanced_join
    join_inputs = []
    monkeypatch.setattr(
        joins,
        "balanced_join",
        lambda *args: join_inputs.extend(args[:2]) or original_join(*args),
    )
    analysis.coincident_footprints(spark, odd_folder)
    assert join_inputs and all(
        "binary" not in df.schema.simpleString() for df in join_inputs
    )


def test_area_search_joins_one_row_per_item_regardless_of_bbox_size(spark, monkeypatch):
    original_join = joins.balanced_join
    join_inputs = []
    monkeypatch.setattr(
        joins,
        "balanced_join",
        lambda *args: join_inputs.append(args[0]) or original_join(*args),
    )
    bboxes = [
        b.make_bbox(-1, -1, 1, 1),
        b.make_bbox(-20, -75, 29, 75),
        b.make_bbox(-180, 0, 180, 2),
    ]
    items = [
        b.item(str(n), bbox=bbox, geometry=point_wkb(0, 0))
        for n, bbox in enumerate(bboxes)
    ]
    time_range = {
        "time_from": b.at(b.NOON),
        "time_to": b.at(b.NOON) + timedelta(days=1),
    }
    searches = [
        dict(
            search_id=1,
            dataset="sentinel-2-l2a",
            **time_range,
            **b.make_bbox(0, 0, 1, 1)
        )
    ]
    search_by_footprint(
        b.make_table_df(spark, "published_items", items),
        b.make_table_df(spark, "searches", searches),
    )
    assert [df.count() for df in join_inputs] == [len(items)]


def test_staged_table_is_deleted_on_context_exit(spark):
    with staging.staged(spark.range(3)) as staged_df:
        path, *_ = staged_df.inputFiles()
        assert staged_df.count() == 3
    assert not FileSystem(spark, path).exists(path)
