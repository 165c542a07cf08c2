"""Column expressions built from the rule tables.

Rules are configuration, with one row per satellite or product family. Inlining them as literals in the query plan
avoids a join, and each pattern is compiled once rather than for every row.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from swathbook.functions.names import CATALOGUE_LABEL
from swathbook.functions.text import case_when, lookup_value
from swathbook.operators.staging import collect_bounded

MAX_RULES = 1_000
OTHER_BUCKET = "other"


class UnknownPlatformError(ValueError):
    """Raised when a requested mission or satellite is not defined in the rules."""


@dataclass(frozen=True)
class Source:
    """Catalogue source configuration: the ``label`` in its file names, its record service URL and its STAC API URL."""

    label: str = CATALOGUE_LABEL
    record_url: str = "https://catalogue.example/odata/v1"
    upstream_url: str = "https://catalogue.example/stac"


@dataclass(frozen=True)
class Platform:
    """A satellite. Days before ``launch_day`` and products whose name matches ``exclude_regex`` are excluded."""

    platform: str
    mission: str
    stac_name: str
    designator: str
    launch_day: str | None = None
    exclude_regex: str | None = None


class Platforms:
    """The catalogue's satellites and the ``label`` that identifies their files.

    The expressions reference the ``platform``, ``sensing_day`` and ``name`` columns.
    """

    def __init__(self, platforms: Iterable[Platform], label: str = CATALOGUE_LABEL):
        self.label = label
        self._platforms = sorted(platforms, key=lambda entry: entry.platform)

    @classmethod
    def from_table(cls, df: DataFrame, label: str = CATALOGUE_LABEL) -> "Platforms":
        """Load platforms from a table whose columns are the fields of :class:`Platform`."""
        return cls(
            (
                Platform(**row.asDict())
                for row in collect_bounded(df, MAX_RULES, "platforms")
            ),
            label,
        )

    @property
    def missions(self) -> list[str]:
        """The sorted mission names."""
        return sorted(self._grouped("mission"))

    def only(
        self, missions: Sequence[str] = (), platforms: Sequence[str] = ()
    ) -> "Platforms":
        """Filter the satellites by mission and platform name; an empty filter matches all."""
        unknown = (set(missions) - set(self.missions)) | (
            set(platforms) - set(self._grouped("platform"))
        )
        if unknown:
            raise UnknownPlatformError(
                f"unknown mission or platform: {', '.join(sorted(unknown))}"
            )
        selected = (
            entry
            for entry in self._platforms
            if (not missions or entry.mission in missions)
            and (not platforms or entry.platform in platforms)
        )
        return Platforms(selected, self.label)

    def is_known(self) -> Column:
        """Return whether the row's platform is in this collection."""
        return col("platform").isin([entry.platform for entry in self._platforms])

    def mission(self) -> Column:
        """Return the mission of the row's platform, or null for an unknown platform."""
        return case_when(
            (col("platform").isin(names), value)
            for value, names in self._grouped("mission").items()
        )

    def is_before_launch(self) -> Column:
        """Return whether the row's sensing day precedes its platform's launch; never null."""
        launch_days = self._grouped("launch_day").items()
        cases = (
            (col("platform").isin(names), col("sensing_day") < day)
            for day, names in launch_days
        )
        return case_when(cases, default=False)

    def is_excluded(self) -> Column:
        """Return whether the row's name matches its platform's exclusion pattern; never null."""
        patterns = self._grouped("exclude_regex").items()
        cases = (
            (col("platform").isin(names) & col("name").rlike(pattern), True)
            for pattern, names in patterns
        )
        return case_when(cases, default=False)

    def designator(self, stac_name: Column) -> Column:
        """Look up a satellite's international designator by its STAC name."""
        return lookup_value(
            stac_name, {entry.stac_name: entry.designator for entry in self._platforms}
        )

    def _grouped(self, field: str) -> dict[str, list[str]]:
        """Group platform names by the value of ``field``, skipping nulls."""
        groups = defaultdict(list)
        for entry in self._platforms:
            if (value := getattr(entry, field)) is not None:
                groups[value].append(entry.platform)
        return groups


class BucketRules:
    """Ordered ``(pattern, bucket)`` rules that group product types into buckets for publication."""

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self._rules = list(rules)

    @classmethod
    def from_table(cls, df: DataFrame) -> "BucketRules":
        """Load rules from a table with ``rule_no``, ``like_pattern`` and ``bucket_name`` columns."""
        rows = sorted(
            collect_bounded(df, MAX_RULES, "bucket rules"), key=lambda row: row.rule_no
        )
        return cls((row.like_pattern, row.bucket_name) for row in rows)

    def bucket(self, product_type: Column) -> Column:
        """Return the bucket of the first matching rule. Only ``%`` and ``_`` are special characters in a pattern."""
        cases = (
            (product_type.like(pattern.replace("\\", "\\\\")), bucket)
            for pattern, bucket in self._rules
        )
        return case_when(cases, OTHER_BUCKET)
