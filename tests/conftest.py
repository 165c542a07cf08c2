import os
from pathlib import Path

import pytest

from swathbook.archive import Archive
from swathbook.session import build_session
from swathbook.sources.tables import Tables
from tests import odd_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables(seed=1)
    )


@pytest.fixture
def make_archive(spark, tmp_path_factory):
    """Return a factory that builds archives from rows. They share one root per test to simulate successive job runs."""
    root = str(tmp_path_factory.mktemp("archive"))

    def build_archive(**tables):
        return Archive(
            Tables(spark, write_tables(tmp_path_factory.mktemp("tables"), **tables)),
            root,
        )

    return build_archive
