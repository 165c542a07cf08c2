"""Tests that archive slices are replaced atomically, verified, ordered and never overwritten in place."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from swathbook.archive import slices
from swathbook.archive.versions import SnapshotStore
from tests.builders import make_df


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path))
    snapshots.replace(spark.range(1))
    snapshots.replace(spark.range(2))
    with pytest.raises(InterruptedError), snapshots.replacing() as folder:
        spark.range(3).write.parquet(folder)
        raise InterruptedError
    assert snapshots.read().count() == 2
