"""Calendar helpers that read instants in UTC whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeloom.functions.text import ColumnOrName, _col

_SECONDS_PER_DAY = 86400


def utc_date(ts: ColumnOrName) -> Column:
    """UTC calendar date of an instant (an evening US order falls on the next day)."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(_SECONDS_PER_DAY)).cast("int"))


def utc_month(ts: ColumnOrName) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def month_of(date: ColumnOrName) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(date), "month")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """(end − start) in hours, from whole microseconds."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))).cast("double") / F.lit(3_600_000_000.0)
