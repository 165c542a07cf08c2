"""Tests for reading CSV chunks, record pages, raw file directories and Parquet files with schema drift."""

import hashlib
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from swathbook.operators import catalogue
from swathbook.sources.rules import Platform, Platforms
from swathbook.sources.tables import Tables
from tests import builders as b

PLATFORMS = Platforms(Platform(**row) for row in b.PLATFORMS)


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def test_listing_is_empty_when_no_dump_files_match_filter(spark, tmp_path):
    write(tmp_path / "catalogue_rows" / b.make_file_key(), b.make_csv_text([b.line(1)]))
    dump_df = Tables(spark, str(tmp_path)).dump(col("platform") == "S2A")
    assert catalogue.get_current_listing(dump_df, PLATFORMS).isEmpty()


def test_rejects_unknown_missions():
    with pytest.raises(ValueError, match="sentinel-9"):
        PLATFORMS.only(missions=["sentinel-9"])
