"""The set of dates that a job processes. Single-day runs and long backfills use the same query plan."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import UTC, date, datetime, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from funnelmill.errors import InvalidParameter
from funnelmill.session import single_row_df

Day = date | str


def as_day(value: Day) -> date:
    """Convert a date or ISO date string to a date. Reject anything else, including timestamps."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    try:
        return date.fromisoformat(value)
    except (TypeError, ValueError):
        raise InvalidParameter(
            f"{value!r} is not a date; write it as YYYY-MM-DD"
        ) from None


class Days:
    """Distinct dates in ascending order, not necessarily contiguous."""

    def __init__(self, days: Iterable[Day]):
        self._days = sorted({as_day(day) for day in days})

    @classmethod
    def between(cls, first_day: Day, last_day: Day) -> Days:
        """Return every date from ``first_day`` to ``last_day``, inclusive."""
        first, last = as_day(first_day), as_day(last_day)
        if last < first:
            raise InvalidParameter(
                f"the range ends on {last}, before it starts on {first}"
            )
        return cls(
            first + timedelta(days=offset) for offset in range((last - first).days + 1)
        )

    @classmethod
    def before(cls, today: Day | None, count: int) -> Days:
        """Return the last ``count`` days, ending yesterday. If ``today`` is None, use the current UTC date."""
        if isinstance(count, bool) or not isinstance(count, int) or count < 1:
            raise InvalidParameter(
                f"the number of days must be a positive whole number, not {count!r}"
            )
        today = datetime.now(UTC).date() if today is None else as_day(today)
        return cls.between(today - timedelta(days=count), today - timedelta(days=1))

    @classmethod
    def found_in(cls, df: DataFrame, column: str = "metric_date") -> Days:
        """Return the distinct non-null dates in a date or timestamp column. Collects only one row per date."""
        distinct_dates = df.select(col(column).cast("date")).dropna().distinct()
        return cls(day for (day,) in distinct_dates.collect())

    def __iter__(self) -> Iterator[date]:
        return iter(self._days)

    def __len__(self) -> int:
        return len(self._days)

    def __sub__(self, other: Days) -> Days:
        return Days(set(self) - set(other))

    def __repr__(self) -> str:
        return (
            f"Days({len(self)} from {self.first} to {self.last})" if self else "Days()"
        )

    @property
    def first(self) -> date:
        return self._days[0]

    @property
    def last(self) -> date:
        return self._days[-1]

    def by_month(self) -> list[Days]:
        return [
            Days(days)
            for _, days in groupby(self, key=lambda day: (day.year, day.month))
        ]

    def span(self, lookback: int = 0) -> Days:
        """Return the contiguous range from ``lookback`` days before the first date through the last date."""
        return Days.between(self.first - timedelta(days=lookback), self.last)

    def hold(self, column: str = "metric_date") -> Column:
        """Check whether a date or timestamp falls on one of these dates. The range bounds are pushed down to the scan."""
        return expr(self.condition(column))

    def condition(self, column: str) -> str:
        """Return the ``hold`` predicate as a SQL string."""
        if not self:
            return "false"
        in_range = f"date({column}) BETWEEN DATE'{self.first}' AND DATE'{self.last}'"
        has_gaps = len(self) <= (self.last - self.first).days
        return (
            f"{in_range} AND date({column}) IN ({self._literals()})"
            if has_gaps
            else in_range
        )

    def each(self) -> Column:
        """Return a ``metric_date`` column that explodes each row into one row per date."""
        return expr(
            f"explode(CAST(array({self._literals()}) AS ARRAY<DATE>)) AS metric_date"
        )

    def as_frame(self, spark: SparkSession) -> DataFrame:
        """Build a date spine with one row per date, so dates without data still appear in the result."""
        return single_row_df(spark).select(self.each())

    def _literals(self) -> str:
        return ", ".join(f"DATE'{day}'" for day in self)
