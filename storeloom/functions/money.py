"""Exact money arithmetic on decimal(38,9).

Spark widens decimal results and, past 38 digits, gives up scale: bigint ×
decimal(38,9) would keep only 6 decimals and decimal(38,9) − decimal(38,9)
only 8. These helpers work on narrower parts, so results keep all 9 decimals.
A result of more than 28 whole digits is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeloom.functions.text import ColumnOrName, _col

MONEY = "decimal(38,9)"
_PART = "decimal(37,9)"


def money_mul(quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """quantity × price as an exact decimal(38,9)."""
    q, p = _col(quantity).cast("decimal(20,0)"), _col(price).cast(MONEY)
    part = F.pmod(p, F.lit(1).cast("decimal(1,0)"))
    units = F.try_multiply(q, F.floor(p)).try_cast(_PART)
    billionths = F.try_multiply(q, part.cast("decimal(10,9)")).try_cast(_PART)
    return F.try_add(units, billionths).try_cast(MONEY)


def money_sub(a: ColumnOrName, b: ColumnOrName) -> Column:
    """a − b as an exact decimal(38,9)."""
    return (_col(a).try_cast("decimal(37,9)") - _col(b).try_cast("decimal(37,9)")).cast(MONEY)


def money_round(c: ColumnOrName, digits: int = 2) -> Column:
    """Round half away from zero, kept as decimal(38,9)."""
    return F.round(_col(c), digits).cast(MONEY)


def rounded_mean(total: str, count: str, digits: int = 2) -> Column:
    """``total / count`` rounded half away from zero to ``digits`` decimals, exactly.

    ``total`` names a decimal(38,9) sum and ``count`` the number of values
    summed. The quotient is formed from whole billionths by integer division,
    so no intermediate rounding can move a mean lying near a half unit.
    NULL when nothing was counted.
    """
    unit = 10 ** (9 - digits)
    nanos = f"CAST(`{total}` * 1000000000 AS DECIMAL(38,0))"
    units = f"((2 * abs({nanos}) + `{count}` * {unit}) div (`{count}` * {2 * unit}))"
    signed = f"CASE WHEN {nanos} < 0 THEN -{units} ELSE {units} END"
    return F.expr(
        f"CASE WHEN `{count}` > 0 THEN "
        f"CAST(CAST({signed} AS DECIMAL(36,0)) / {10 ** digits} AS DECIMAL(38,9)) END"
    )
