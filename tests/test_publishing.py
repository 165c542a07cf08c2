"""Tests for publishing, conversion, indexing, exports and scheduled refreshes."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from swathbook.operators.listings import get_data_files
from swathbook.plans import downloads
from swathbook.queries.statements import statement
from tests import builders as b

GRD = dict(product_type="IW_GRDH_1S")


def read_published_file(archive, dataset):
    (path,) = Path(archive.root).glob(f"published/data/*/dataset={dataset}/*/*.parquet")
    return pq.ParquetFile(path).read()


def test_slim_copy_replaces_previous_snapshot(make_archive):
    archive = make_archive(
        published_items=[b.item("a"), b.item("a"), b.item("b", "other")]
    )
    for _ in range(2):
        slim_df = downloads.write_slim_copy(
            archive.items(), "sentinel-2-l2a", archive.snapshots("light")
        )
    assert (slim_df.columns, slim_df.count()) == (list(downloads.SLIM_COLUMNS), 2)
