"""Level, period grain, week labels and reporting-key parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from qualiscope.functions.util import col_of


def level_of(focus_level) -> Column:
    """The integer level of a focus-level code: its first character.

    A first character that is not a digit gives null.
    """
    first = F.substring(col_of(focus_level), 1, 1)
    return F.when(first.rlike("^[0-9]$"), first.cast("int"))


def at_level(focus_level, level: int) -> Column:
    """Predicate equal to level_of(focus_level) == level.

    Written as a prefix test so it can be pushed into the Parquet scan.
    """
    return col_of(focus_level).startswith(str(int(level)))


def grain(period_start, period_end) -> Column:
    """'daily', 'weekly', 'open' (no end) or 'other'."""
    start, end = F.to_date(col_of(period_start)), F.to_date(col_of(period_end))
    return (
        F.when(col_of(period_end).isNull(), F.lit("open"))
        .when(end == start, F.lit("daily"))
        .when(F.datediff(end, start) == 6, F.lit("weekly"))
        .otherwise(F.lit("other"))
    )


def week_label(day) -> Column:
    """``YYYY-Www`` with Sunday-first weeks; days before the first Sunday are week 00."""
    d = col_of(day)
    week = F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("int")
    return F.format_string("%04d-W%02d", F.year(d), week)


def local_timestamp(value: dt.datetime) -> Column:
    """A zone-less (timestamp_ntz) literal for a wall-clock date and time.

    Built from text, so neither the Python process's time zone nor the
    session's enters the value; the cast of a literal folds to a literal,
    so comparisons with it still reach the Parquet scan.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def day_start(value) -> Column:
    """Midnight of a date as a zone-less timestamp literal."""
    return local_timestamp(dt.datetime.combine(as_date(value), dt.time()))


def day_last_second(value) -> Column:
    """23:59:59 of a date as a zone-less timestamp literal."""
    return local_timestamp(dt.datetime.combine(as_date(value), dt.time(23, 59, 59)))


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def key_part(key, index: int) -> Column:
    """1-based comma-separated part of a reporting key, '' when absent."""
    return F.split_part(col_of(key), F.lit(","), F.lit(index))


def key_parts3(key) -> tuple[Column, Column, Column]:
    """First three parts of a key, untrimmed; all null under three parts."""
    parts = F.split(col_of(key), ",", -1)
    ok = F.size(parts) >= 3
    return tuple(F.when(ok, F.get(parts, i)) for i in range(3))
