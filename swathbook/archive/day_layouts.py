"""Resolve the attribute schema of each stored day, and group compatible days so they can be written together."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from swathbook import schemas
from swathbook.archive.slices import VERSION_COLUMN
from swathbook.operators import attributes
from swathbook.operators.columns import (
    group_compatible_schemas,
    disambiguate_column_names,
)

LEADING_COLUMNS = (*schemas.ORIGIN_COLUMNS, *schemas.PRODUCT_COLUMNS)

_RESERVED_COLUMNS = (
    *LEADING_COLUMNS,
    *schemas.FOOTPRINT_COLUMNS,
    "sensing_month",
    VERSION_COLUMN,
)


class DayLayout(NamedTuple):
    """The attribute schema shared by days with the same ``key``.

    ``types`` maps every attribute column to its data type, and ``built`` lists the columns built from new attributes.
    """

    key: int
    types: dict[str, str]
    built: list[attributes.AttributeColumn]


def build_day_layout(
    key: int, new_attributes: Mapping[str, str], stored_columns: Mapping[str, str]
) -> DayLayout:
    """Merge new attributes and stored columns into a day layout, falling back to string on type conflicts."""
    types = {
        name: data_type
        for name, data_type in stored_columns.items()
        if name not in _RESERVED_COLUMNS
    }
    planned_columns = attributes.plan_columns(
        new_attributes, _RESERVED_COLUMNS, schemas.STANDARD_ATTRIBUTES
    )
    # Rename new attributes that differ from a stored column only by case, to avoid a name collision.
    renames = disambiguate_column_names(
        (column.name for column in planned_columns if column.name not in types), types
    )
    planned_columns = [
        replace(column, name=renames.get(column.name, column.name))
        for column in planned_columns
    ]
    for column in planned_columns:
        types_match = types.get(column.name, column.data_type) == column.data_type
        types[column.name] = column.data_type if types_match else attributes.STRING_TYPE
    return DayLayout(
        key,
        types,
        [replace(column, data_type=types[column.name]) for column in planned_columns],
    )


def group_compatible_layouts(layouts: Sequence[DayLayout]) -> list[list[DayLayout]]:
    """Group layouts so that each column has a single data type and source attribute within a group."""
    constraints = [
        {f"type of {name}": data_type for name, data_type in layout.types.items()}
        | {f"source of {column.name}": column.attribute for column in layout.built}
        for layout in layouts
    ]
    return [
        [layouts[index] for index in group]
        for group in group_compatible_schemas(constraints)
    ]
