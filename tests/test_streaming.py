"""Test streaming queries with late, duplicate and out-of-order data, restarting after each delivery."""

from dataclasses import replace
from pathlib import Path

import pytest
from swathbook.schemas import TABLE_SCHEMAS
from swathbook.streaming import items
from swathbook.streaming.outputs import Outputs, await_queries
from tests import builders as b

NOON = b.at(b.NOON)


@pytest.fixture
def outputs(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.shuffle.partitions", "2"
    )  # Limit the number of state stores
    return Outputs(session, str(tmp_path))


def land_and_run_streams(outputs, start_queries, table_name, rows):
    """Append rows to the source directory, run the streaming queries to completion, and return them."""
    source_path = f"{outputs.root}/inbox"
    b.make_table_df(outputs.spark, table_name, rows).write.mode("append").parquet(
        source_path
    )
    queries = start_queries(
        outputs.spark.readStream.schema(TABLE_SCHEMAS[table_name]).parquet(source_path),
        outputs,
    )
    await_queries(queries)
    return queries


def delete_last_commit(outputs, checkpoint_name):
    """Delete the latest checkpoint commit to simulate a failure between writing a batch and committing it."""
    commits_dir = Path(outputs.root, "checkpoints", checkpoint_name, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.glob(f"*{last_batch_id}*"):
        path.unlink()


def test_restart_preserves_initial_shard_and_state_partition_counts(outputs):
    def make_scenes(dataset):
        return [
            b.item(str(i), dataset, published=NOON, eo_cloud_cover=0.0)
            for i in range(6)
        ]

    initial = replace(outputs, shards_per_cell=5, state_partitions=3)
    restarted = replace(outputs, shards_per_cell=1)
    land_and_run_streams(
        initial,
        items.start_coincident_pairs,
        "published_items",
        make_scenes("sentinel-2-l2a"),
    )
    land_and_run_streams(
        restarted,
        items.start_coincident_pairs,
        "published_items",
        make_scenes("sentinel-1-grd"),
    )
    assert items.coincident_pairs(outputs).count() == 36
    assert len(list(Path(outputs.root).glob("checkpoints/pairs/state/0/[0-9]*"))) == 3
