"""Convert the schemaless attribute lists of product records to typed rows or typed columns.

The functions operate on the output of :func:`with_attributes`.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    get,
    isnotnull,
    lit,
    map_filter,
    map_from_arrays,
    reverse,
    size,
    try_element_at,
    when,
)

from swathbook.functions.json_text import (
    is_tagged_number,
    parse_object_array,
    value_to_text,
    strip_number_tags,
)
from swathbook.functions.text import lookup_value, parse_double
from swathbook.functions.times import parse_time
from swathbook.operators.columns import disambiguate_column_names
from swathbook.operators.staging import materialize_summary
from swathbook.schemas import FOOTPRINT_COLUMNS, PRODUCT_COLUMNS

# The column type for each declared ValueType; any other falls back to string.
VALUE_TYPES = {
    "Integer": "bigint",
    "Double": "double",
    "Boolean": "boolean",
    "DateTimeOffset": "timestamp",
}
STRING_TYPE = "string"

RESERVED_COLUMNS = (*PRODUCT_COLUMNS, *FOOTPRINT_COLUMNS)
COLLISION_PREFIX = "attr_"


@dataclass(frozen=True, order=True)
class AttributeColumn:
    """The output column name and type for one attribute."""

    attribute: str
    name: str
    data_type: str


def with_attributes(records: DataFrame) -> DataFrame:
    """Add the maps ``attributes`` and ``attribute_types``, from each name in ``record`` to its value and ValueType.

    Entries without a name are dropped. For duplicate names, the last entry is kept.
    """

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return (entry["Name"] != "") & (
            array_position("_names_backwards", entry["Name"])
            == size("_names_backwards") - index
        )

    return (
        records.withColumn(
            "_entries",
            parse_object_array(
                col("record.Attributes"), "Name string, Value string, ValueType string"
            ),
        )
        .withColumn("_names_backwards", reverse("_entries.Name"))
        .withColumn("_entries", F.filter("_entries", is_last_occurrence))
        .withColumn("attributes", map_from_arrays("_entries.Name", "_entries.Value"))
        .withColumn(
            "attribute_types", map_from_arrays("_entries.Name", "_entries.ValueType")
        )
        .drop("_entries", "_names_backwards")
    )


def cast_attribute_value(value: Column, data_type: str) -> Column:
    """Cast an attribute value to ``data_type``, or null on failure. Numbers are truncated toward zero for integers."""
    if data_type == "bigint":
        truncated = strip_number_tags(value).try_cast("double").try_cast("bigint")
        return when(is_tagged_number(value), truncated).otherwise(
            value.try_cast("bigint")
        )
    if data_type == "double":
        return parse_double(strip_number_tags(value))
    if data_type == "boolean":
        return value.rlike(r"(?i)\Atrue\z")
    if data_type == "timestamp":
        return parse_time(value)
    return value_to_text(value)


def resolve_types(products: DataFrame, group_keys: Collection[str] = ()) -> DataFrame:
    """Resolve one ``data_type`` per attribute and group: the declared type, or string if records ``conflict``."""
    declared_types = collect_set(
        coalesce(lookup_value(col("value_type"), VALUE_TYPES), lit(STRING_TYPE))
    )
    has_conflict = size(declared_types) > 1
    # For a plain explode, Spark would build the map a second time just to test whether it is empty.
    return (
        products.select(
            *group_keys,
            explode_outer("attribute_types").alias("attribute", "value_type"),
        )
        .where(isnotnull("attribute"))
        .groupBy(*group_keys, "attribute", "value_type")
        .count()
        .groupBy(*group_keys, "attribute")
        .agg(
            when(has_conflict, STRING_TYPE)
            .otherwise(get(declared_types, 0))
            .alias("data_type"),
            has_conflict.alias("conflict"),
            F.sum("count").alias("records"),
        )
    )


def build_type_registry(products: DataFrame) -> DataFrame:
    """Return the column name and type of every attribute in each platform's records."""
    attribute = col("attribute")
    prefix = when(attribute.isin(*RESERVED_COLUMNS), COLLISION_PREFIX).otherwise("")
    column_name = concat(prefix, attribute)
    return resolve_types(products, ["platform"]).select(
        "platform",
        "attribute",
        column_name.alias("column_name"),
        "data_type",
        "conflict",
        "records",
    )


def explode_typed_attributes(products: DataFrame) -> DataFrame:
    """Explode to one row per product and attribute, with the value in the column for its per-platform resolved type."""
    types = materialize_summary(
        resolve_types(products, ["platform"]).select(
            "platform", "attribute", "data_type"
        )
    )
    entries = products.select(
        "id", "platform", explode("attributes").alias("attribute", "value")
    )
    values = (
        when(
            col("data_type") == data_type, cast_attribute_value(col("value"), data_type)
        ).alias(f"{data_type}_value")
        for data_type in (STRING_TYPE, *VALUE_TYPES.values())
    )
    return entries.join(types, ["platform", "attribute"]).select(
        "id", "attribute", "data_type", *values
    )


def collect_attribute_types(products: DataFrame) -> dict[str, str]:
    """Collect each attribute's resolved type across all products, for a single wide table."""
    return dict(
        resolve_types(products).select("attribute", "data_type").toLocalIterator()
    )


def plan_columns(
    types: Mapping[str, str],
    reserved: Collection[str] = RESERVED_COLUMNS,
    standard: Mapping[str, tuple[str, str]] | None = None,
) -> list[AttributeColumn]:
    """Plan one column for each attribute and its resolved type, sorted by attribute.

    An attribute keeps its name unless that name is ``reserved``. An attribute in ``standard`` uses the standard
    column name, and falls back to string if its resolved type differs from the standard type.
    """
    standard = standard or {}
    used_names = {*reserved, *(name for name, _ in standard.values())}
    prefixed = {
        attribute: COLLISION_PREFIX + attribute
        for attribute in types
        if attribute in used_names
    }
    unreserved = (
        attribute
        for attribute in types
        if attribute not in used_names and attribute not in standard
    )
    names = prefixed | disambiguate_column_names(
        unreserved, [*used_names, *prefixed.values()]
    )
    columns = []
    for attribute, data_type in types.items():
        name, expected_type = standard.get(attribute) or (names[attribute], data_type)
        columns.append(
            AttributeColumn(
                attribute,
                name,
                expected_type if expected_type == data_type else STRING_TYPE,
            )
        )
    return sorted(columns)


def project_attributes(columns: Collection[AttributeColumn]) -> list[Column]:
    """Return the planned columns as a projection. Unlike a pivot, it needs no shuffle."""
    return list(map(_attribute_value, columns))


@lru_cache(maxsize=1_000)
def _attribute_value(column: AttributeColumn) -> Column:
    # The lambda keeps this wide projection out of whole-stage codegen; the code would be too long for the JVM to compile.
    values = map_filter("attributes", lambda _, value: isnotnull(value))
    return cast_attribute_value(
        try_element_at(values, lit(column.attribute)), column.data_type
    ).alias(column.name)
