"""Tests that skew-safe operators match their naive equivalents on every code path."""

import random
import re
from datetime import timedelta

import pytest

from swathbook.analytics import interferometry
from swathbook.operators import attributes, staging
from swathbook.sources.record_pages import parse_deduplicated_records
from tests import builders as b


@pytest.fixture
def shuffling_spark(spark):
    """Return a session with auto-broadcast and partition coalescing disabled, to mimic large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_spanning_edges_stay_sparse_for_frequently_revisited_frame(spark):
    track = dict(sat_relative_orbit=1, sar_instrument_mode="IW")
    scenes = [
        b.item(
            str(n),
            "sentinel-1-slc",
            datetime=b.at(b.NOON) + timedelta(hours=n),
            **track
        )
        for n in range(1000)
    ]
    scenes_df = b.make_table_df(spark, "published_items", scenes).select(
        "id", "datetime", "bbox", *track
    )
    assert interferometry.build_spanning_edges(scenes_df).count() < 10 * len(scenes)


def test_collect_bounded_raises_when_row_limit_exceeded(spark):
    with pytest.raises(ValueError, match="more than 3 rules"):
        staging.collect_bounded(spark.range(4), 3, "rules")
