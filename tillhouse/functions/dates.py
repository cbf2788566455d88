"""Date and date key helpers. Timestamps are NTZ, so the session time zone never affects results."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    current_date,
    datediff,
    dayofmonth,
    lit,
    month,
    trunc,
    when,
    year,
)

PERIODS = ("week", "month", "quarter", "year")


def day_of(column: str) -> Column:
    return col(column).cast("date")


def month_of(column: str) -> Column:
    """Truncate `column` to the first day of the month."""
    return trunc(day_of(column), "month")


def period_of(column: str, period: str) -> Column:
    """Truncate `column` to the first day of the week (Monday), month, quarter or year."""
    if period not in PERIODS:
        raise ValueError(f"the period must be one of {PERIODS}, not {period!r}")
    return trunc(day_of(column), period)


def month_number(day: Column) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return year(day) * 12 + month(day)


def is_midnight(column: str) -> Column:
    return col(column) == day_of(column).cast("timestamp_ntz")


def date_key(day: Column) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def date_parts(day: Column) -> list[Column]:
    """Split a date into `day`, `month` and `year` columns."""
    return [
        dayofmonth(day).alias("day"),
        month(day).alias("month"),
        year(day).alias("year"),
    ]


def days_since(day: Column, as_of: date | None = None) -> Column:
    """Return the number of calendar days from `day` to `as_of`, which defaults to today."""
    return datediff(current_date() if as_of is None else lit(as_of), day)


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range for which the warehouse has date keys."""

    first_day: date
    last_day: date

    @property
    def day_count(self) -> int:
        return max((self.last_day - self.first_day).days + 1, 0)

    def covers(self, day: Column) -> Column:
        # Dates before the year 1000, used by empty calendars, must be passed to the JVM as strings.
        bounds = [
            lit(bound.isoformat()).cast("date")
            for bound in (self.first_day, self.last_day)
        ]
        return day.between(*bounds)

    def key(self, day: Column) -> Column:
        """Compute the date key without a join, returning null for dates outside the calendar."""
        return when(self.covers(day), date_key(day))

    def extended_to(self, other: "Calendar") -> "Calendar":
        """Return the smallest calendar that covers both date ranges."""
        if not self.day_count or not other.day_count:
            return self if self.day_count else other
        return Calendar(
            min(self.first_day, other.first_day), max(self.last_day, other.last_day)
        )


def date_key_within(day: Column, calendar: Calendar | None) -> Column:
    """Return the date key, or null if `calendar` is provided and `day` falls outside it."""
    return calendar.key(day) if calendar else date_key(day)


# Date range and accounting close date for the standard reports.
REPORTING_CALENDAR = Calendar(date(2023, 1, 1), date(2024, 12, 31))
CLOSING_DAY = date(2025, 1, 15)
