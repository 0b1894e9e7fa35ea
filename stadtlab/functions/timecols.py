"""Parsing of the landed time stamps and calendar parts. All times are wall-clock (timestamp_ntz)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Traffic hour stamps: exactly YYYY-MM-DDTHH:MM:SS.
HOUR_STAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Air-quality stamps: exactly YYYY-MM-DDTHH:MM.
MINUTE_STAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_hour_stamp(c: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` naming a real date and time, else NULL (empty, 'n/a', 24:00, 30 Feb)."""
    col = _col(c)
    return F.when(col.rlike(HOUR_STAMP_PATTERN), col.try_cast("timestamp_ntz"))


def parse_minute_stamp(c: Column | str) -> Column:
    """``YYYY-MM-DDTHH:MM`` as wall-clock time, else NULL."""
    col = _col(c)
    return F.when(col.rlike(MINUTE_STAMP_PATTERN), col.try_cast("timestamp_ntz"))


def wall_clock(c: Column | str) -> Column:
    """Cut the text at the first '+', parse the rest as wall-clock time; the offset is dropped, not applied."""
    return F.substring_index(_col(c), "+", 1).try_cast("timestamp_ntz")


def hour_label(ts: Column | str) -> Column:
    """'HH:00' label of a wall-clock time, whatever the session's time zone."""
    return F.concat(F.lpad(F.hour(_col(ts)).cast("string"), 2, "0"), F.lit(":00"))


def month_start(ts: Column | str) -> Column:
    """First day of the time's month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def ntz(value: dt.date | dt.datetime) -> Column:
    """A wall-clock timestamp literal (timestamp_ntz), comparable with the parsed time columns."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def within(ts: str | Column, start: dt.date | dt.datetime, end: dt.date | dt.datetime) -> Column:
    """Half-open range ``start <= ts < end`` on a wall-clock column (a plain, pushable comparison)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return (col >= ntz(start)) & (col < ntz(end))


def season(ts_or_day: str | Column) -> Column:
    """'summer' for June to August, 'winter' for December to February, else NULL."""
    col = F.col(ts_or_day) if isinstance(ts_or_day, str) else ts_or_day
    m = F.month(col)
    return F.when(m.isin(6, 7, 8), F.lit("summer")).when(m.isin(12, 1, 2), F.lit("winter"))
