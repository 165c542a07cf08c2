"""Helpers for DataFrames with data-dependent columns and schema drift between files."""

import zlib
from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, lit, to_json
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from swathbook.functions.text import parse_double
from swathbook.functions.times import format_iso_timestamp, parse_time


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so that it is not inlined into each filter on it."""
    return explode(array(expr))


def disambiguate_column_names(
    names: Iterable[str], reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Map names to case-insensitively unique column names, as Spark and most other readers require.

    Given ``datatakeID`` and ``datatakeId``, the first in code point order is unchanged. The other gets a suffix
    hashed from its own name only, so the result is consistent across runs.
    """
    used = {name.lower() for name in reserved}
    columns = {}
    for name in sorted(names):
        columns[name] = (
            f"{name}_{zlib.crc32(name.encode()):08x}" if name.lower() in used else name
        )
        used.add(columns[name].lower())
    return columns


def group_compatible_schemas(
    schemas: Sequence[Mapping[str, Hashable]],
) -> list[list[int]]:
    """Group schemas (column name to type mappings) that can be merged, and return the indexes in each group.

    Schemas that differ only in which columns they have are compatible, which keeps the number of groups small.
    They conflict if they give a column different types, or if its name differs in case.
    """
    groups: list[tuple[dict, list[int]]] = []
    for index, schema in enumerate(schemas):
        fields = {name.lower(): (name, data_type) for name, data_type in schema.items()}
        for merged_fields, members in groups:
            if all(
                merged_fields.get(name, field) == field
                for name, field in fields.items()
            ):
                merged_fields.update(fields)
                members.append(index)
                break
        else:
            groups.append((fields, [index]))
    return [members for _, members in groups]


def _cast_to_string(field: StructField) -> Column:
    value = col(quoted(field.name))
    if isinstance(field.dataType, TimestampType):
        return format_iso_timestamp(value)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return to_json(value)
    return value.cast("string")


def union_with_type_widening(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union by column name, filling missing columns with null and widening conflicting types to string.

    Spark's own union would cast strings to the numeric type and fail, and ``mergeSchema`` rejects such files.
    """
    column_types = defaultdict(set)
    for df in dfs:
        for field in df.schema:
            column_types[field.name].add(field.dataType.simpleString())
    conflicts = {
        name for name, types in column_types.items() if len(types - {"void"}) > 1
    }
    renames = {
        name: column
        for name, column in disambiguate_column_names(column_types).items()
        if name != column
    }

    def align_schema(df: DataFrame) -> DataFrame:
        if conflicts.isdisjoint(df.columns) and renames.keys().isdisjoint(df.columns):
            return df
        exprs = [
            _cast_to_string(field) if field.name in conflicts else quoted(field.name)
            for field in df.schema
        ]
        return df.select(*exprs).toDF(*(renames.get(name, name) for name in df.columns))

    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(align_schema, dfs),
    )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Add or cast columns to match a DDL ``schema``, preserving any extra columns.

    Missing columns are added as typed nulls. Columns of another type, such as those widened to string, are cast,
    with null for invalid values. Casts to an integer type truncate toward zero.
    """
    existing_fields = {field.name: field for field in df.schema}
    updates = {}
    for field in DataType.fromDDL(schema):
        existing = existing_fields.get(field.name)
        if existing is None:
            updates[field.name] = lit(None).cast(field.dataType)
        elif existing.dataType.simpleString() != field.dataType.simpleString():
            updates[field.name] = _cast_field(existing, field.dataType)
    return df.withColumns(updates) if updates else df


def _cast_field(field: StructField, target_type: DataType) -> Column:
    value = col(quoted(field.name))
    is_string = isinstance(field.dataType, StringType)
    if isinstance(target_type, StringType):
        return _cast_to_string(field)
    if is_string and isinstance(target_type, TimestampType):
        return parse_time(value)
    if is_string and isinstance(target_type, DoubleType):
        return parse_double(value)
    if is_string and isinstance(target_type, IntegralType):
        return coalesce(
            value.try_cast(target_type), parse_double(value).try_cast(target_type)
        )
    return value.try_cast(target_type)


def create_literal_table(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame from tuples. The optimizer knows its size, and reading it needs no Python worker."""
    fields = DataType.fromDDL(schema)
    records = [dict(zip(fields.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(fields)), fields
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that joins with it are pruned from the plan."""
    return (
        spark.range(0)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )
