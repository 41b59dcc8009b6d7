"""Typing of export text: a value that does not follow the grammar becomes NULL.

Each cast is guarded by an explicit grammar so the result never depends on a
cast's leniency (ANSI mode is on, so an unguarded cast of bad text would fail
the whole job):

* integer: optional sign and digits, surrounding spaces ignored;
* decimal: optional sign, digits, optional point and up to 9 decimals;
* instant: ``YYYY-MM-DD HH:MM:SS`` plus a space and an offset ``+HHMM`` or
  ``+HH:MM``; impossible calendar dates give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeloom.functions.text import ColumnOrName, _col

MONEY_TYPE = "decimal(38,9)"

_INTEGER = r"^\s*[+-]?[0-9]+\s*\z"
_DECIMAL = r"^\s*[+-]?[0-9]+(\.[0-9]{0,9})?\s*\z"
_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{2}:?[0-9]{2}\z"
_ASCII_SPACES = "\t\n\x0b\x0c\r "


def to_long(c: ColumnOrName) -> Column:
    """Text to bigint, NULL when not an integer or out of range."""
    col = _col(c)
    return F.when(col.rlike(_INTEGER), F.btrim(col, F.lit(_ASCII_SPACES)).try_cast("bigint"))


def to_decimal(c: ColumnOrName) -> Column:
    """Text to decimal(38,9), NULL when not a plain decimal or out of range."""
    col = _col(c)
    return F.when(col.rlike(_DECIMAL), F.btrim(col, F.lit(_ASCII_SPACES)).try_cast(MONEY_TYPE))


def to_instant(c: ColumnOrName) -> Column:
    """Text with a UTC offset to a timestamp (instant), NULL when invalid."""
    col = _col(c)
    compact = F.regexp_replace(col, r"([+-][0-9]{2}):([0-9]{2})$", "$1$2")
    return F.when(col.rlike(_INSTANT), F.try_to_timestamp(compact, F.lit("yyyy-MM-dd HH:mm:ss Z")))
