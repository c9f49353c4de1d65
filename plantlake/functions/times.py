"""Helpers for timestamps, date keys and reporting periods. All times are UTC."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only formats the source uses. Spark's cast is more lenient: it accepts "2025" as a timestamp.
_DATE = r"^(?!0000)\d{4}-\d\d-\d\d"
DATE_PATTERN = _DATE + r"\z"
TIME_PATTERN = _DATE + r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?Z?\z"


def readable_time(text: str) -> Column:
    """Parse a string column or SQL expression as a timestamp; null if malformed or invalid."""
    parsed = f"try_cast(replace({text}, 'Z') AS timestamp)"
    return F.expr(f"if({text} RLIKE r'{TIME_PATTERN}', {parsed}, NULL)")


def readable_date(text: str) -> Column:
    """Parse a string column or SQL expression as a yyyy-MM-dd date; null if invalid."""
    return F.expr(f"if({text} RLIKE r'{DATE_PATTERN}', try_cast({text} AS date), NULL)")


def utc_day(timestamp_col: str) -> Column:
    """Return a timestamp's UTC date. Epoch math is several times faster than time zone rules."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds(`{timestamp_col}`) / 86400)))"
    )


def utc_hour(timestamp_col: str) -> Column:
    """Return a timestamp's UTC hour (0-23)."""
    return F.expr(f"int(pmod(unix_seconds(`{timestamp_col}`), 86400) div 3600)")


def date_key(date_col: Column | str) -> Column:
    """Convert a date column to an integer yyyyMMdd date key."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def date_to_key(day: date) -> int:
    """Convert a Python date to an integer yyyyMMdd date key."""
    return day.year * 10000 + day.month * 100 + day.day


def key_to_date(key: str = "date_sk") -> Column:
    """Convert a date key to a date without joining the date dimension."""
    return F.expr(
        f"make_date(int({key} div 10000), int({key} div 100 % 100), {key} % 100)"
    )


def fiscal_period(date_col: Column | str) -> Column:
    """Return a fiscal quarter label such as FY2025-Q1. The fiscal year is the calendar year."""
    return F.format_string("FY%d-Q%d", F.year(date_col), F.quarter(date_col))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return ``end - start`` as a fractional number of ``unit`` intervals."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_micros(unit)


def time_bucket_start(epoch_micros: Column, bucket_width: timedelta) -> Column:
    """Round epoch microseconds down to the start of the enclosing time bucket."""
    return epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(bucket_width)))


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first_day`` to ``last_day``."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"The period ends on {self.last_day}, before {self.first_day}."
            )

    @classmethod
    def of_year(cls, year: int) -> Period:
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def starting(cls, first_day: date, days: int) -> Period:
        return cls(first_day, first_day + timedelta(days=days - 1))

    @property
    def days(self) -> list[date]:
        num_days = (self.last_day - self.first_day).days + 1
        return [self.first_day + timedelta(days=offset) for offset in range(num_days)]

    def covers(self, time_col: Column | str) -> Column:
        """Check whether a date or timestamp falls within the period."""
        return F.to_date(time_col).between(self.first_day, self.last_day)

    def key_for(self, time_col: Column | str) -> Column:
        """Return the date key for a date or timestamp, or null if it is outside the period."""
        return F.when(self.covers(time_col), date_key(F.to_date(time_col)))

    def covers_key(self, key: str = "date_sk") -> Column:
        """Check whether a date key falls within the period."""
        return F.col(key).between(
            date_to_key(self.first_day), date_to_key(self.last_day)
        )

    def covers_text(self, text: str) -> Column:
        """Check whether a timestamp string, assumed to be valid, falls within the period.

        Valid timestamps start with the date, so this needs no parsing and pushes down to the scan.
        """
        exclusive_end = self.last_day + timedelta(days=1)
        return (F.col(text) >= self.first_day.isoformat()) & (
            F.col(text) < exclusive_end.isoformat()
        )


# Range of the date dimension. Timestamps outside it come from clock resets or extreme clock drift.
CALENDAR = Period(date(2020, 1, 1), date(2030, 12, 31))
