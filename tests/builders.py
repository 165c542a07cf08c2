"""Builders for small synthetic test inputs."""

import hashlib
import json
import uuid
from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from swathbook.schemas import CSV_COLUMNS, TABLE_SCHEMAS

TODAY = date(2025, 2, 10)
NOON = "2024-05-01T12:00:00.000"

PLATFORMS = [
    dict(
        platform=name,
        mission=mission,
        stac_name=stac_name,
        designator=f"0000-{name}",
        launch_day=launch_day,
        exclude_regex=regex,
    )
    for name, mission, stac_name, launch_day, regex in [
        ("S1A", "sentinel-1", "sentinel-1a", "20140403", "_TRIAL$"),
        ("S1C", "sentinel-1", "sentinel-1c", "20241205", "_TRIAL$"),
        ("S2A", "sentinel-2", "sentinel-2a", None, None),
        ("S3A", "sentinel-3", "sentinel-3a", None, None),
        ("S5P", "sentinel-5p", "sentinel-5p", None, None),
    ]
]
BUCKET_RULES = [
    dict(rule_no=rule_no, like_pattern=pattern, bucket_name=bucket)
    for rule_no, pattern, bucket in [
        (3, "S2MSI2A%", "l2a"),
        (2, "%GRD%", "grd"),
        (1, "AUX_%", "aux"),
        (4, "OL_%", "olci"),
    ]
]


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        rows, to_arrow_schema(DataType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def make_table_df(spark, table_name, rows):
    """Create a DataFrame with the named table's schema, filling missing columns with nulls."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def write_tables(folder, **tables):
    tables = {"platforms": PLATFORMS, "bucket_rules": BUCKET_RULES, **tables}
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def at(iso_timestamp):
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def make_uuid(number):
    return str(uuid.UUID(int=number))


def make_file_key(platform="S1A", day="20240501", generation="20250201"):
    return f"{platform}/{day[:4]}/{day[4:6]}/{platform}_{day}_EO_catalogue_{generation}.csv"


def make_csv_text(records, headers=tuple(CSV_COLUMNS), newline="\n"):
    def escape_field(value):
        text = value or ""
        return '"' + text.replace('"', '""') + '"' if set(text) & set(';"') else text

    rows = [
        headers,
        *(
            [escape_field(row.get(CSV_COLUMNS[header])) for header in headers]
            for row in records
        ),
    ]
    return "".join(";".join(row) + newline for row in rows)


def piece(piece_id, key, text, **overrides):
    md5 = hashlib.md5(text.encode()).hexdigest()
    return (
        dict(
            piece_id=piece_id,
            file_key=key,
            listed_md5=md5,
            landed_at=at(NOON),
            csv_text=text,
        )
        | overrides
    )


def line(number, **overrides):
    return (
        dict(
            id=make_uuid(number),
            name=f"product-{number}",
            content_start=NOON,
            modification_date=NOON,
        )
        | overrides
    )


def dump(rows_by_file):
    """Build ``catalogue_rows`` records from a mapping of file keys to CSV rows."""
    all_rows = [
        dict(row, file_key=key) for key, rows in rows_by_file.items() for row in rows
    ]
    return [dict(row, line_id=line_id) for line_id, row in enumerate(all_rows)]


def attribute(name, value, value_type="String"):
    return {"Name": name, "Value": value, "ValueType": value_type}


def record(number, *attributes, **overrides):
    fields = {
        "ModificationDate": NOON + "Z",
        "ContentDate": {"Start": NOON + "Z"},
        "Attributes": list(attributes),
    }
    return {"Id": make_uuid(number), "Name": f"product-{number}", **fields, **overrides}


def page(page_id, records, lookup_kind="day", platform="S1A"):
    text = records if isinstance(records, str) else json.dumps({"value": records})
    return dict(
        page_id=page_id,
        lookup_kind=lookup_kind,
        platform=platform,
        fetched_at=at(NOON),
        json_text=text,
    )


def stored(number, platform="S1A", day="20240501", **overrides):
    partition = dict(platform=platform, sensing_day=day, generation="20250101")
    timestamps = dict(content_start=at(NOON), modification_date=at(NOON))
    return (
        dict(
            id=make_uuid(number),
            name=f"product-{number}",
            odata_found=True,
            **partition,
            **timestamps,
        )
        | overrides
    )


def make_id_row(number, platform="S1A", day="20240501"):
    return dict(
        name=f"product-{number}",
        modification_date=NOON,
        platform=platform,
        sensing_day=day,
    )


def make_bbox(xmin, ymin, xmax, ymax):
    return dict(xmin=xmin, ymin=ymin, xmax=xmax, ymax=ymax)


def item(item_id, dataset="sentinel-2-l2a", **overrides):
    return (
        dict(
            id=item_id,
            dataset=dataset,
            file_month="2024-05",
            datetime=at(NOON),
            bbox=make_bbox(0, 0, 1, 1),
        )
        | overrides
    )


def make_bucket_object(dataset, month, etag='"a"', listing="current", size=10):
    return dict(
        object_key=f"{dataset}.parquet/{month}.parquet",
        listing=listing,
        size_bytes=size,
        etag=etag,
        last_modified=at(NOON),
    )


def make_days_with_conflicting_types():
    """Build one day for three platforms: two with conflicting orbit number types and one with a different attribute."""
    attributes = {
        "S1A": attribute("orbitNumber", 7.0, "Integer"),
        "S2A": attribute("orbitNumber", "unknown"),
        "S3A": attribute("novel", 1.5, "Double"),
    }
    return dict(
        landed_csv=[
            piece(n, make_file_key(platform), make_csv_text([line(n)]))
            for n, platform in enumerate(attributes)
        ],
        product_pages=[
            page(1, [record(n, attr) for n, attr in enumerate(attributes.values())])
        ],
    )
