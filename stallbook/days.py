"""Utilities for run dates, date ranges and date filters.

Lists of dates, optionally with counts, are the only data that jobs collect to the driver for control flow.
Their size is bounded by the number of calendar days, regardless of row count.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# Spark's maximum sketch size. Memory grows only with the distinct dates seen, and counts are exact up to this many.
DAY_SKETCH_SIZE = 1_000_000


def shift(day: date, offset: int) -> date:
    """Shift `day` by `offset` days, clamping to `date.min` and `date.max`."""
    return date.fromordinal(min(max(day.toordinal() + offset, 1), date.max.toordinal()))


def expand_days(days: Iterable[date], before: int = 0, after: int = 0) -> set[date]:
    """Expand each date in `days` to include the preceding `before` days and the following `after` days."""
    return {shift(day, offset) for day in days for offset in range(-before, after + 1)}


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `first` to `last`. Omitting a bound leaves that end open."""

    first: date = date.min
    last: date = date.max

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def of(cls, run_date: date) -> Self:
        """Create a range covering a single run date."""
        return cls(run_date, run_date)

    def __contains__(self, day: date | None) -> bool:
        return day is not None and self.first <= day <= self.last

    @property
    def is_closed(self) -> bool:
        """Whether both bounds are set."""
        return self.first > date.min and self.last < date.max

    def days(self) -> list[date]:
        """List every date in the range, which must be closed."""
        if not self.is_closed:
            raise ValueError("an open range has no list of days")
        return [
            shift(self.first, offset)
            for offset in range((self.last - self.first).days + 1)
        ]

    def with_lookback(self, n_days: int) -> Self:
        """Return a copy of the range that starts `n_days` earlier."""
        return type(self)(shift(self.first, -n_days), self.last)

    def covers(self, column: str) -> Column:
        """Build a range filter on `column` that supports predicate pushdown."""
        return F.col(column).between(day_literal(self.first), day_literal(self.last))


ALL_DAYS = DateRange()


def day_literal(day: date) -> Column:
    """Build a date literal. Unlike `F.lit`, this supports every date from `date.min` to `date.max`."""
    return F.expr(f"DATE '{day}'")


def days_before(day: date, column: str = "dt") -> Column:
    """Return the number of days from `column` to `day`; negative if `column` is later."""
    return F.datediff(day_literal(day), column)


def is_in_days(column: str, days: Iterable[date | None]) -> Column:
    """Build an IN filter on a date column that supports predicate pushdown. None in `days` matches null."""
    day_set = set(days)
    literals = ", ".join(f"DATE '{day}'" for day in sorted(day_set - {None}))
    predicate = F.expr(f"{column} IN ({literals})") if literals else F.lit(False)
    return predicate | F.col(column).isNull() if None in day_set else predicate


def map_day_to_number(column: str, values_by_day: Mapping[date, float]) -> Column:
    """Look up a date column in `values_by_day`, returning null for unmapped dates."""
    entries = ", ".join(
        f"DATE '{day}', {value}D" for day, value in values_by_day.items()
    )
    return F.expr(f"map({entries})")[F.col(column)]


def collect_distinct_days(df: DataFrame, column: str = "dt") -> list[date]:
    """Collect the distinct non-null dates in `column`, in ascending order."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())


def observe_day_counts(
    df: DataFrame, column: str = "dt"
) -> tuple[DataFrame, Callable[[], Counter[date]]]:
    """Return `df` with an observation of row counts per date, and a function to get them after the next action."""
    observation = Observation()
    size = F.lit(DAY_SKETCH_SIZE)

    def get_counts() -> Counter[date]:
        try:
            return Counter(dict(observation.get["days"]))
        except Py4JJavaError:
            # Spark prunes empty branches from the plan and reports no metrics for them.
            return Counter()

    return (
        df.observe(
            observation,
            F.call_function("approx_top_k", F.col(column), size, size).alias("days"),
        ),
        get_counts,
    )


def get_latest_day(df: DataFrame, column: str = "dt") -> date | None:
    """Return the latest date in `column`, or None if it has no dates."""
    return df.agg(F.max(column)).first()[0]
