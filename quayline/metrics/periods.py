"""Reporting periods and the relative date windows that metrics can be evaluated over."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Period length for each grain, as a SQL interval.
GRAINS = {
    "day": "1 DAY",
    "week": "7 DAYS",
    "month": "1 MONTH",
    "quarter": "3 MONTHS",
    "year": "1 YEAR",
}
_GRAIN_MONTHS = {"month": 1, "quarter": 3, "year": 12}


class Span(Enum):
    """A date window ending on a period's last day. Values are SQL templates for its start, given the period bounds."""

    PERIOD = "{first}"
    YEAR_TO_DATE = "trunc({last}, 'year')"
    TWELVE_MONTHS = "add_months(date_add({last}, 1), -12)"
    THIRTEEN_WEEKS = "date_sub({last}, 90)"
    SEVEN_DAYS = "date_sub({last}, 6)"


# Maximum lookback of each span, in months before the month of its end date.
_MONTHS_SPANNED = {
    Span.PERIOD: 0,
    Span.YEAR_TO_DATE: 11,
    Span.TWELVE_MONTHS: 12,
    Span.THIRTEEN_WEEKS: 4,
    Span.SEVEN_DAYS: 1,
}


@dataclass(frozen=True)
class Timeframe:
    """A span anchored to the reporting period, optionally shifted back by ``months_back`` months."""

    span: Span = Span.PERIOD
    months_back: int = 0

    @property
    def label(self) -> str:
        return f"{self.span.name.lower()}_{self.months_back}"

    def bounds(self, start: str, end: str) -> tuple[str, str]:
        """Return SQL expressions for the timeframe's inclusive start and end dates, given those of the period."""
        if self.months_back:
            shifted_end = f"add_months({end}, -{self.months_back})"
            # Preserve month-end alignment when a multi-day period is shifted into a longer month.
            end = f"IF({start} < {end} AND {end} = last_day({end}), last_day({shifted_end}), {shifted_end})"
            start = f"add_months({start}, -{self.months_back})"
        return self.span.value.format(first=start, last=end), end


CURRENT_TIMEFRAME = Timeframe()


@dataclass(frozen=True)
class TimeAxis:
    """The time axis of a query: an optional ``grain`` and an optional inclusive date range."""

    grain: str | None = None
    between: tuple[date, date] | None = None

    def __post_init__(self) -> None:
        if self.grain is not None and self.grain not in GRAINS:
            raise ValueError(
                f"unknown period: {self.grain!r}; choose from {', '.join(GRAINS)}"
            )
        if self.between and self.between[0] > self.between[1]:
            raise ValueError(f"the date range ends before it starts: {self.between}")

    @property
    def keys(self) -> list[str]:
        """The period key column, such as ``["month_start"]``, or an empty list if there is no grain."""
        return [f"{self.grain}_start"] if self.grain else []

    def assign(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``day`` is within the axis and add the period key column."""
        if self.between:
            df = df.where(F.col("day").between(*self.between))
        if self.grain:
            df = df.where("day IS NOT NULL").withColumn(
                *self.keys, self._period_of_day()
            )
        return df

    def is_own_period(self, timeframe: Timeframe) -> bool:
        """Return whether a timeframe always matches one axis period, so its aggregates only need to be shifted."""
        if (
            self.between
            or timeframe.span != Span.PERIOD
            or self.grain not in _GRAIN_MONTHS
        ):
            return timeframe == CURRENT_TIMEFRAME
        return timeframe.months_back % _GRAIN_MONTHS[self.grain] == 0

    def reach(self, timeframes: Sequence[Timeframe]) -> tuple[date, date] | None:
        """Return the date range to scan, including the lookback for ``timeframes``, or None if unbounded."""
        lookback_months = max(
            (
                timeframe.months_back + _MONTHS_SPANNED[timeframe.span]
                for timeframe in timeframes
            ),
            default=0,
        )
        if not (self.between and lookback_months):
            return self.between
        start, end = self.between
        year, month = divmod(
            max(start.year * 12 + start.month - 1 - lookback_months, 12), 12
        )
        return date(year, month + 1, 1), end

    def days(self, timeframe: Timeframe) -> Column:
        """Return the number of calendar days in each result row's timeframe."""
        start, end = timeframe.bounds(*self._ends())
        return F.expr(f"datediff({end}, {start}) + 1")

    def bridge(self, df: DataFrame, timeframes: Sequence[Timeframe]) -> DataFrame:
        """Build a bridge table that maps each ``day`` to every period and ``timeframe`` covering it.

        Includes the timeframe's ``first_day``. The table's size depends on the calendar, not the input row count.
        """
        start, end = self._ends()
        if self.grain:
            (key,) = self.keys
            months_ahead = 13 + max(timeframe.months_back for timeframe in timeframes)
            period_sequence = f"sequence({key}, add_months({key}, {months_ahead}), INTERVAL {GRAINS[self.grain]})"
            input_periods_df = df.select(self._period_of_day().alias(key)).distinct()
            periods_df = (
                input_periods_df.selectExpr(f"explode({period_sequence}) AS {key}")
                .distinct()
                .where(f"{start} <= {end}")
            )
        else:
            periods_df = df.sparkSession.range(1, numPartitions=1)
        stack_args = ", ".join(
            "'{}', {}, {}".format(timeframe.label, *timeframe.bounds(start, end))
            for timeframe in timeframes
        )
        return periods_df.selectExpr(
            *self.keys,
            f"stack({len(timeframes)}, {stack_args}) AS (timeframe, first_day, last_day)",
        ).selectExpr(
            *self.keys,
            "timeframe",
            "first_day",
            "explode(sequence(first_day, last_day)) AS day",
        )

    def _period_of_day(self) -> Column:
        return F.col("day") if self.grain == "day" else F.trunc("day", self.grain)

    def _ends(self) -> tuple[str, str]:
        """Return SQL expressions for the start and end dates of a row's period, clamped to the date range."""
        limits = [f"DATE'{day}'" for day in self.between or ()]
        if not self.grain:
            return limits[0], limits[1]
        (start,) = self.keys
        end = f"date_sub({start} + INTERVAL {GRAINS[self.grain]}, 1)"
        return (
            (f"greatest({start}, {limits[0]})", f"least({end}, {limits[1]})")
            if limits
            else (start, end)
        )
