"""Building blocks for the DuckDB reference SQL that tests compare each model with.

The reference queries restate each model's rules independently in plain SQL
over the raw export views (``order_export``, ``product_export``,
``customer_export``). Upstream models become CTEs, so each reference query is
one self-contained statement.
"""

from __future__ import annotations

from collections.abc import Sequence

from storeloom.config import GENERIC_SKUS

# chr() codes of the Unicode White_Space characters.
_WHITESPACE_CODES = (9, 10, 11, 12, 13, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288)
WS = " || ".join(f"chr({c})" for c in _WHITESPACE_CODES)
ASCII_WS = " || ".join(f"chr({c})" for c in (9, 10, 11, 12, 13, 32))
_ASCII_CLASS = r"[\t\n\x0B\f\r ]"


def quote_list(values: Sequence[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


GENERIC = quote_list(GENERIC_SKUS)


def utrim(e: str) -> str:
    return f"trim({e}, {WS})"


def norm(e: str) -> str:
    return f"lower({utrim(e)})"


def blank(e: str) -> str:
    return f"({e} IS NULL OR {utrim(e)} = '')"


def slug(e: str) -> str:
    return f"regexp_replace({norm(e)}, '[^a-z0-9]+', '_', 'g')"


def to_long(e: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({e}, '{_ASCII_CLASS}*[+-]?[0-9]+{_ASCII_CLASS}*') "
        f"THEN TRY_CAST(trim({e}, {ASCII_WS}) AS BIGINT) END"
    )


def to_decimal(e: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({e}, '{_ASCII_CLASS}*[+-]?[0-9]+([.][0-9]{{0,9}})?{_ASCII_CLASS}*') "
        f"THEN TRY_CAST(trim({e}, {ASCII_WS}) AS DECIMAL(38,9)) END"
    )


def to_instant(e: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{2}:?[0-9]{2}"
    compact = f"regexp_replace({e}, '([+-][0-9]{{2}}):([0-9]{{2}})$', '\\1\\2')"
    return (
        f"CASE WHEN regexp_full_match({e}, '{pattern}') "
        f"THEN try_strptime({compact}, '%Y-%m-%d %H:%M:%S %z') END"
    )


def utc_date(e: str) -> str:
    return f"CAST(timezone('UTC', {e}) AS DATE)"


def utc_month(e: str) -> str:
    return f"CAST(date_trunc('month', {utc_date(e)}) AS DATE)"


def usable_sku(sku: str) -> str:
    return f"({norm(sku)} <> '' AND {norm(sku)} NOT IN ({GENERIC}))"


def product_key(sku: str, name: str) -> str:
    return (
        f"CASE WHEN {sku} IS NOT NULL AND {usable_sku(sku)} THEN 'SKU|' || {norm(sku)} "
        f"ELSE 'NAME|' || {slug(name)} END"
    )


def money_mul(q: str, p: str) -> str:
    return f"CAST(CAST({q} AS DECIMAL(19,0)) * {p} AS DECIMAL(38,9))"


def round2(e: str) -> str:
    return f"CAST(round({e}, 2) AS DECIMAL(38,9))"


def avg_round2(e: str) -> str:
    """Mean of a decimal(38,9) expression rounded half away from zero to cents, exactly."""
    nanos = f"sum(CAST({e} * 1000000000 AS HUGEINT))"
    n = f"count({e})"
    return (
        f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(CAST(sign({nanos}) * "
        f"((2 * abs({nanos}) + {n} * 10000000) // (2 * {n} * 10000000)) AS DECIMAL(36,0)) * 0.01 "
        f"AS DECIMAL(38,9)) END"
    )


def with_views(views: Sequence[tuple[str, str]], final: str) -> str:
    """One statement: the views as CTEs in dependency order, then the final SELECT."""
    ctes = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in views)
    return f"WITH {ctes}\n{final}"
