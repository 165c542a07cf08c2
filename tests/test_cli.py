"""End-to-end CLI tests, from raw downloads to export."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from swathbook import cli
from tests import builders as b


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    (tmp_path / "tables").mkdir()
    for name, rows in (("platforms", b.PLATFORMS), ("bucket_rules", b.BUCKET_RULES)):
        pq.write_table(
            b.make_arrow_table(name, rows), tmp_path / "tables" / f"{name}.parquet"
        )
    return lambda *args: cli.main(
        [*args, "--tables", f"{tmp_path}/tables", "--archive", f"{tmp_path}/archive"]
    )


def test_builds_and_exports_catalogue_from_raw_files(run, tmp_path, capsys):
    downloads = {
        f"landed_csv/{b.make_file_key()}": b.make_csv_text(
            [b.line(1, bbox_wkt="POINT (1 2)")]
        ),
        f"landed_csv/{b.make_file_key(day='20240502')}": b.make_csv_text(
            [b.line(2)], ["Name"]
        ),
        "product_pages/id/S1A/1.json": json.dumps(
            {"value": [b.record(1, b.attribute("productType", "IW_GRDH_1S"))]}
        ),
    }
    for relative_path, text in downloads.items():
        path = tmp_path / "tables" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)

    assert run("backfill", "--mission", "sentinel-1") == 1
    assert "no_id_column" in capsys.readouterr().out
    assert run("publish") == 0
    assert (
        run(
            "index",
            "--base-url",
            "https://host.example",
            "--report",
            f"{tmp_path}/report",
        )
        == 0
    )
    assert (
        run(
            "export",
            "--into",
            f"{tmp_path}/site",
            "--mission",
            "sentinel-1",
            "--map-order",
        )
        == 0
    )
    assert (
        run(
            "sql",
            "SELECT id, bbox.xmin, files FROM sentinel_1_grd JOIN datasets USING (dataset)",
        )
        == 0
    )
    assert "|product-1|1.0 |1    |" in capsys.readouterr().out

    assert pq.read_table(tmp_path / "report")["folder_url"].to_pylist() == [
        "https://host.example/sentinel-1-grd.parquet/"
    ]
    (export_path,) = Path(tmp_path, "site").glob(
        "*/sentinel-1-grd.parquet/2024-05.parquet"
    )
    assert pq.read_table(export_path, columns=["id", "level"]).to_pylist() == [
        {"id": "product-1", "level": 0}
    ]


def test_rejects_malformed_day_argument(run, capsys):
    with pytest.raises(SystemExit):
        run("backfill", "--day", "2024-05-01")
    assert "--day" in capsys.readouterr().err
