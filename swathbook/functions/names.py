"""Naming conventions for catalogue files, registry tags, products and published files."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    lit,
    regexp_replace,
    replace,
    rlike,
    substring,
    substring_index,
    translate,
    url_decode,
    when,
)

from swathbook.functions.text import regexp_extract_or_null, non_empty

CATALOGUE_LABEL = "EO_catalogue"

# File extensions stripped from a product name to derive its item ID.
PRODUCT_EXTENSIONS = ("SAFE", "SEN3", "nc", "NC", "zip", "EOF", "TGZ", "tgz")

CSV_EXTENSION_PATTERN = r"\.(?i:csv)\z"

_DAY_TAG_PATTERN = r"(S\d[A-Z0-9]*)_(\d{8})"
_DATA_FILE_KEY_PATTERN = r"\A([^/]+)\.parquet/(\d{4}-\d\d)\.parquet\z"
_UUID_PATTERN = r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def _extract_groups(
    text: Column | str, pattern: str, *group_names: str
) -> dict[str, Column]:
    return {
        name: regexp_extract_or_null(text, pattern, group)
        for group, name in enumerate(group_names, start=1)
    }


def _generation_pattern(label: str) -> str:
    return rf"_{re.escape(label)}_(\d{{8}})"


def parse_catalogue_key(
    file_key: Column | str, label: str = CATALOGUE_LABEL
) -> dict[str, Column]:
    """Extract ``platform``, ``sensing_day`` and ``generation`` from a catalogue file key; null for other keys."""
    pattern = rf"(?:\A|/){_DAY_TAG_PATTERN}{_generation_pattern(label)}{CSV_EXTENSION_PATTERN}"
    return _extract_groups(file_key, pattern, "platform", "sensing_day", "generation")


def parse_tag(tag: Column | str, label: str) -> dict[str, Column]:
    """Extract ``platform``, ``sensing_day`` and ``generation`` from a registry tag. Day tags have no generation."""
    return _extract_groups(
        tag,
        rf"\A{_DAY_TAG_PATTERN}(?:{_generation_pattern(label)})?\z",
        "platform",
        "sensing_day",
        "generation",
    )


def parse_data_file_key(object_key: Column | str) -> dict[str, Column]:
    """Extract ``dataset`` and ``file_month`` from a published monthly file key; null for other keys."""
    return _extract_groups(object_key, _DATA_FILE_KEY_PATTERN, "dataset", "file_month")


def stem(file_key: Column | str) -> Column:
    """Return the last path segment without its ``.csv`` extension."""
    return regexp_replace(substring_index(file_key, "/", -1), CSV_EXTENSION_PATTERN, "")


def artifact_path(file_key: Column | str) -> Column:
    """Return the key of the daily artifact built from a catalogue file."""
    return regexp_replace(file_key, CSV_EXTENSION_PATTERN, ".parquet")


def day_tag(platform: Column | str, day: Column | str) -> Column:
    """Build the tag that always points to a day's latest artifact."""
    return concat(platform, lit("_"), day)


def day_dir(platform: Column | str, day: Column | str) -> Column:
    """Build the ``<platform>/<YYYY>/<MM>`` directory path for a day's files."""
    return concat(
        platform, lit("/"), substring(day, 1, 4), lit("/"), substring(day, 5, 2)
    )


def catalogue_name(
    platform: Column | str, day: Column | str, generation: Column | str, label: str
) -> Column:
    """Build the catalogue file name for a day and generation, which is also that generation's tag."""
    return concat(day_tag(platform, day), lit(f"_{label}_"), generation)


def data_file_key(dataset: Column | str, month: Column | str) -> Column:
    """Build the object key of a dataset's published monthly file."""
    return concat(dataset, lit(".parquet/"), month, lit(".parquet"))


def dataset_mission(dataset: Column | str) -> Column:
    """Return the part of a dataset name before the last hyphen, or the whole name if it has no hyphen."""
    return regexp_replace(dataset, r"-[^-]*\z", "")


def dataset_bucket(dataset: Column | str) -> Column:
    """Return the part of a dataset name after the last hyphen, or null if it has no hyphen."""
    return when(contains(dataset, lit("-")), substring_index(dataset, "-", -1))


def view_name(dataset: Column | str) -> Column:
    """Return the SQL view name for a dataset."""
    return translate(dataset, "-", "_")


def item_id(product_name: Column | str) -> Column:
    """Return the product name without its file extension."""
    return regexp_replace(product_name, rf"\.(?:{'|'.join(PRODUCT_EXTENSIONS)})\z", "")


def extract_month_from_id(identifier: Column | str) -> Column:
    """Extract ``YYYY-MM`` from the first timestamp in an item ID, or return null if it has none."""
    pattern = r"_(\d{4})(\d\d)\d\dT\d{6}"
    return concat(
        regexp_extract_or_null(identifier, pattern, 1),
        lit("-"),
        regexp_extract_or_null(identifier, pattern, 2),
    )


def is_uuid(text: Column | str) -> Column:
    """Check whether a string is a UUID, the only ID format that supports single-record lookups."""
    return rlike(text, lit(_UUID_PATTERN))


def uri_to_path(uri: Column | str) -> Column:
    """Decode the percent-encoded URI that Spark reports for a row's source file."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def to_s3_uri(path: Column | str) -> Column:
    """Normalize a storage path to an ``s3://`` URI. CSV paths include the scheme; record paths start with a slash."""
    return concat(lit("s3://"), regexp_replace(path, r"\A(?:s3://|/)", ""))


def first_s3_uri(*paths: Column | str) -> Column:
    """Return the S3 URI of the first path that is neither null nor empty."""
    return to_s3_uri(coalesce(*map(non_empty, paths)))
