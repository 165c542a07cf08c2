"""Lossless JSON handling on top of ``from_json``.

Spark re-serializes nested values that are read as strings: ``1.50`` becomes ``1.5``, ``1e-05`` becomes ``1.0E-5``
and emoji are escaped. The number ``7.5`` also becomes indistinguishable from the string ``"7.5"``. Floating-point
numbers are therefore encoded as *tagged* strings before parsing, and restored where they are used.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    from_json,
    get,
    get_json_object,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    startswith,
    transform,
    when,
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_NUMBER_TAG = "\x7fnumber:"
_STRING = r'"[^"\\]*(?:\\.[^"\\]*)*+"'
_INTEGER = r"(?!-0)-?\d++(?![.eE])"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# \G anchors each match to the end of the previous one, so a match never starts inside a string.
_UP_TO_NEXT_FRACTION = rf'\G((?:[^"\d-]+|{_STRING}|{_INTEGER})*+)({_NUMBER})'
_ESCAPE_OR_PLAIN_RUN = r"\\uD[89AB]..\\uD[C-F]..|\\u....|\\.|[^\\]++"


def tag_numbers(document: Column | str) -> Column:
    """Replace every JSON number that Spark would reformat with a tagged string."""
    return regexp_replace(document, _UP_TO_NEXT_FRACTION, f'$1"{_NUMBER_TAG}$2"')


def is_tagged_number(value: Column) -> Column:
    """Check whether a parsed value was originally a floating-point number rather than a string."""
    return startswith(value, lit(_NUMBER_TAG))


def strip_number_tags(text: Column) -> Column:
    """Remove number tags from parsed text, leaving the numbers as plain strings."""
    return replace(text, lit(_NUMBER_TAG))


def _restore_numbers(nested_json: Column) -> Column:
    return regexp_replace(nested_json, f'"{_NUMBER_TAG}({_NUMBER})"', "$1")


def value_to_text(value: Column) -> Column:
    """Convert a parsed value to text. Strings are unchanged; other types use their JSON representation."""
    return strip_number_tags(_restore_numbers(value))


def compact_json(nested_json: Column) -> Column:
    """Return a parsed array or object as minified JSON, with original number formatting and no unnecessary escapes."""

    def normalize_escape(token: Column) -> Column:
        is_surrogate_pair = token.startswith("\\uD") & (length(token) == 12)
        character = get_json_object(concat(lit('"'), token, lit('"')), "$")
        return (
            when(is_surrogate_pair, character)
            .when(token.startswith("\\u"), lower(token))
            .otherwise(token)
        )

    text = _restore_numbers(nested_json)
    tokens = regexp_extract_all(text, lit(_ESCAPE_OR_PLAIN_RUN), 0)
    return when(
        nested_json.contains("\\u"), array_join(transform(tokens, normalize_escape), "")
    ).otherwise(text)


def parse_json_elements(elements: Column, fields_ddl: str) -> Column:
    """Parse each JSON string in an array separately, so a type mismatch in one does not affect the others."""
    return transform(elements, lambda element: from_json(element, fields_ddl))


def parse_object_array(text: Column, fields_ddl: str) -> Column:
    """Parse a JSON array of objects into structs, falling back to per-element parsing only if it has invalid elements."""
    parsed_array = from_json(text, f"array<struct<{fields_ddl}>>")
    return coalesce(
        parsed_array, parse_json_elements(from_json(text, "array<string>"), fields_ddl)
    )


def find_first(elements: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first array element that matches ``predicate``, or null."""
    return get(F.filter(elements, predicate), 0)
