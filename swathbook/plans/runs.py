"""Types shared by all jobs: the scope of a run and its result."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from swathbook.functions.times import year_of_day
from swathbook.sources.rules import Platforms

# The source regenerates roughly the last month of files every day.
RECENT_DAYS = 31


@dataclass(frozen=True)
class RunScope:
    """Filters that select the days a job processes (all by default). Days use the ``YYYYMMDD`` format."""

    today: date
    missions: Sequence[str] = ()
    platforms: Sequence[str] = ()
    years: Sequence[str] = ()
    recent_days: int | None = None
    day: str | None = None
    before: str | None = None

    @property
    def has_whole_years(self) -> bool:
        """Whether the scope covers the selected years in full, so a day without a file can be treated as deleted."""
        return self.recent_days is None and self.day is None and self.before is None

    def is_recent(self, lookback_days: int = RECENT_DAYS) -> Column:
        """Return a predicate for rows whose ``sensing_day`` is at most ``lookback_days`` before today."""
        return (
            col("sensing_day") >= f"{self.today - timedelta(days=lookback_days):%Y%m%d}"
        )

    def covers(self, platforms: Platforms) -> Column:
        """Return a predicate for rows whose ``platform`` and ``sensing_day`` are in scope."""
        in_scope = platforms.only(self.missions, self.platforms).is_known()
        if self.years:
            in_scope &= year_of_day("sensing_day").isin(*self.years)
        if self.recent_days is not None:
            in_scope &= self.is_recent(self.recent_days)
        if self.day:
            in_scope &= col("sensing_day") == self.day
        if self.before:
            in_scope &= col("sensing_day") < self.before
        return in_scope


@dataclass(frozen=True)
class RunResult:
    """The result of a run. Failed files or days are isolated, recorded in ``failures`` and retried on the next run.

    ``built`` holds the products that the run built and stored.
    """

    report: DataFrame
    failures: Sequence[DataFrame] = ()
    built: Sequence[DataFrame] = ()

    @property
    def failed(self) -> int:
        """The number of files and days that failed."""
        return sum(df.count() for df in self.failures)
