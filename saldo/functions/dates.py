"""Reporting periods, and UTC date and hour helpers independent of the session time zone."""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def day_literal(day: date) -> Column:
    """Build a SQL literal for a date taken from the data.

    ``lit`` uses Java's legacy calendar, which rejects a mistyped year such as 0218.
    """
    return F.expr(f"DATE '{day}'")


def is_in_dates(date_col: str, dates: Iterable[date]) -> Column:
    """Check whether a date column matches any of the given dates."""
    return F.col(date_col).isin([day_literal(day) for day in dates])


@dataclass(frozen=True, order=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"a period cannot end on {self.last}, before its start {self.first}"
            )

    @classmethod
    def month_of(cls, day: date) -> Period:
        """Return the calendar month containing ``day``."""
        days_in_month = calendar.monthrange(day.year, day.month)[1]
        return cls(day.replace(day=1), day.replace(day=days_in_month))

    @property
    def eve(self) -> date:
        """The day before the period, whose closing balances are the period's opening balances."""
        return self.first - timedelta(days=1)

    @property
    def days(self) -> list[date]:
        """All dates in the period, in ascending order."""
        return [
            self.first + timedelta(days=n)
            for n in range((self.last - self.first).days + 1)
        ]

    def contains(self, date_col: str) -> Column:
        """Check whether the date column falls within the period."""
        return F.col(date_col).between(day_literal(self.first), day_literal(self.last))


def month_starts_of_quarter(day: date) -> list[date]:
    """Return the first day of each month in the calendar quarter containing ``day``."""
    first_month = day.month - (day.month - 1) % 3
    return [date(day.year, first_month + offset, 1) for offset in range(3)]


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def _truncate_micros(timestamp_col: Column | str, unit_micros: int) -> Column:
    micros = F.unix_micros(timestamp_col)
    return micros - F.pmod(micros, F.lit(unit_micros))


def utc_day(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = _truncate_micros(timestamp_col, MICROS_PER_DAY) / MICROS_PER_DAY
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_hour(timestamp_col: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(_truncate_micros(timestamp_col, MICROS_PER_HOUR))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND
