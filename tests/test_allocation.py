"""Shares of order amounts against exact fractions, on invented lines."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

from storeloom.plans.allocation import order_amounts_by_line

SCHEMA = """order_number string, sku string, product_name string, quantity long, lineitem_price decimal(38,9),
lineitem_discount decimal(38,9), order_shipping decimal(38,9), order_taxes decimal(38,9), refunded_amount decimal(38,9)"""


def _cents(value: Fraction) -> int:
    whole = int(abs(value) * 100 + Fraction(1, 2))
    return whole if value >= 0 else -whole


def test_shares_are_exact_and_add_up(spark):
    rng, rows = random.Random(3), []
    for order in range(60):
        # Some orders are free, some huge, and some have no refund; lines may lack quantity or price.
        scale = [1, 0, 10**9][order % 3]
        amounts = [Decimal(rng.randint(0, 10**7)) / 100 * (scale or 1), Decimal("-7.005"), None if order % 2 else Decimal("0.05")]
        for line in range(rng.randint(1, 9)):
            price = Decimal(rng.randint(0, 10**6)) / 1000 * scale
            rows.append((f"#{order}", f"s{line:02}", None, rng.choice([1, 2, None]), price, rng.choice([None, Decimal(3)]) if scale else None, *amounts))
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {(r.order_number, r.sku): r for r in order_amounts_by_line(table).collect()}
    assert len(found) == len(rows)
    for order in {r[0] for r in rows}:
        lines = [r for r in rows if r[0] == order]
        revenue = [Fraction((r[3] or 0) * r[4] - (r[5] or 0)) if r[3] is not None else Fraction(0) for r in lines]
        weights = [max(x, 0) for x in revenue]
        weights = weights if sum(weights) else [1] * len(lines)
        for at, name in enumerate(("shipping", "taxes", "refund"), start=6):
            for k, line in enumerate(lines):
                share = found[order, line[1]][name]
                if line[at] is None:
                    assert share is None
                    continue
                upto = [_cents(Fraction(line[at]) * Fraction(sum(weights[:n]), sum(weights))) for n in (k, k + 1)]
                assert share == Decimal(upto[1] - upto[0]) / 100
    assert order_amounts_by_line(table.limit(0)).count() == 0
