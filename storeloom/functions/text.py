"""Text normalization: Unicode-aware trimming, key normalization and slugs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# The Unicode White_Space characters (tabs, line breaks, no-break and ideographic
# spaces ...); Spark's plain TRIM only removes the ASCII space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: ColumnOrName) -> Column:
    """Remove surrounding Unicode whitespace; NULL stays NULL, blank becomes ''."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def norm(c: ColumnOrName) -> Column:
    """Trimmed and lower-cased: the normal form of emails and SKUs."""
    return F.lower(utrim(c))


def is_blank(c: ColumnOrName) -> Column:
    """True when NULL or empty after trimming."""
    col = _col(c)
    return col.isNull() | (utrim(col) == F.lit(""))


def blank_to_null(c: ColumnOrName) -> Column:
    """Trim, then turn an empty result into NULL."""
    return F.nullif(utrim(c), F.lit(""))


def slug(c: ColumnOrName) -> Column:
    """``norm(name)`` with every run of characters outside a-z0-9 replaced by '_'.

    Edge underscores are kept and non-ASCII letters are lost: 'Tee (Large)'
    becomes 'tee_large_' and 'Café Tee' becomes 'caf_tee'.
    """
    return F.regexp_replace(norm(c), r"[^a-z0-9]+", "_")
