"""Conversion and conditional helpers for string columns. Invalid input yields null rather than an error."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    concat,
    create_map,
    lit,
    nullif,
    regexp_extract,
    try_element_at,
    when,
)

NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
SIZE_UNITS = ("KB", "MB", "GB", "TB")


def non_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match of ``pattern``; null if there is no match or the group is empty."""
    return non_empty(regexp_extract(text, pattern, group))


def parse_double(text: Column) -> Column:
    """Parse a string as a double. Extra formats that Java accepts, such as ``1d`` and ``NaN``, yield null."""
    return when(text.rlike(rf"\A\s*{NUMBER_PATTERN}\s*\z"), text).try_cast("double")


def case_when(cases: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Return the value of the first case whose condition is true, otherwise ``default``."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    if case_expr is None:
        return lit(None).cast("string") if default is None else lit(default)
    return case_expr if default is None else case_expr.otherwise(default)


def lookup_value(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up ``key`` in a small mapping, returning null if it is missing."""
    return try_element_at(
        create_map(*(lit(element) for entry in mapping.items() for element in entry)),
        key,
    )


def format_size(size: Column) -> Column:
    """Format a byte count as a human-readable string, such as ``1023 B`` or ``1.2 KB``, rounding half to even."""
    decimal_size = size.cast("decimal(20,0)")
    cases = []
    for power, unit in enumerate(SIZE_UNITS, start=1):
        scaled = bround(decimal_size / 1024**power, 1).cast("string")
        cases.append((size >= 1024**power, concat(scaled, lit(f" {unit}"))))
    return case_when(reversed(cases), concat(size.cast("string"), lit(" B")))
