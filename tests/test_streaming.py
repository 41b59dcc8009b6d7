"""Streaming ingest and daily revenue over invented export files arriving in two waves."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from storeloom.plans.staging import stg_order_items
from storeloom.sources.exports import ORDER_EXPORT_COLUMNS, raw_schema, write_export
from storeloom.streaming import ingest_order_lines, refused_files, run_daily_revenue


def _rows(spec):
    out = []
    for name, created, cancelled, qty, price, day in spec:
        rec = {c: None for c in ORDER_EXPORT_COLUMNS}
        rec.update(name=name, created_at=created, cancelled_at=cancelled, lineitem_quantity=qty,
                   lineitem_price=price, exported_at=dt.datetime(2024, 5, day), billing_city="")
        out.append(tuple(rec[c] for c in ORDER_EXPORT_COLUMNS))
    return out


# Invented order lines: #2 is cancelled by a late line, #3 moves to a later day.
WAVE1 = [
    ("#1", "2024-05-01 10:00:00 +0000", None, "2", "5.00", 1),
    ("#1", None, None, "1", "3.00", 1),
    ("#2", "2024-05-01 12:00:00 +0000", None, "1", "9.00", 1),
    ("#3", "2024-05-01 23:00:00 +0000", None, "1", "4.00", 1),
    ("#4", "not a date", None, "1", "1.00", 1),
]
WAVE2 = [
    ("#2", None, "2024-05-03 08:00:00 +0000", "1", "9.00", 3),
    ("#3", "2024-05-02 01:00:00 +0000", None, "x", "4.00", 3),
    ("#5", "2024-05-02 09:00:00 -0800", None, "3", "2.50", 3),
    ("#5", "2024-05-02 09:00:00 -0800", None, "3", "2.50", 3),
]


def _arrive(spark, rows, inbox, tag):
    df = spark.createDataFrame(_rows(rows), raw_schema("order_export"))
    staging = f"{inbox}-{tag}"
    df.coalesce(1).write.parquet(staging)
    os.makedirs(inbox, exist_ok=True)
    for name in os.listdir(staging):
        if name.endswith(".parquet"):
            os.replace(os.path.join(staging, name), os.path.join(inbox, f"{tag}-{name}"))


def test_ingest_survives_restart(spark, scratch):
    inbox, table, ckpt = str(scratch / "in"), str(scratch / "lines"), str(scratch / "ckpt")
    _arrive(spark, WAVE1, inbox, "a")
    assert ingest_order_lines(spark, inbox, table, ckpt).count() == len(WAVE1)
    _arrive(spark, WAVE2, inbox, "b")
    ingest_order_lines(spark, inbox, table, ckpt)
    got = ingest_order_lines(spark, inbox, table, ckpt)
    expected = stg_order_items(spark.createDataFrame(_rows(WAVE1 + WAVE2), raw_schema("order_export")), keep_exported_at=True)
    got = got.select(*expected.columns)
    assert got.count() == len(WAVE1 + WAVE2)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def _reasons(spark, table):
    return {os.path.basename(r.path): r.reason for r in refused_files(spark, table).collect()}


def test_unfit_files_go_to_quarantine_and_the_stream_goes_on(spark, scratch):
    inbox, table, ckpt = str(scratch / "in"), str(scratch / "lines"), str(scratch / "ckpt")
    _arrive(spark, WAVE1, inbox, "a")
    part = spark.createDataFrame(_rows(WAVE2), raw_schema("order_export"))
    # Made up for the test: an export without two columns, one with typed quantities, two broken files.
    for tag, frame in (
        ("short", part.drop("lineitem_sku", "total")),
        ("typed", part.withColumn("lineitem_quantity", part.lineitem_quantity.try_cast("int"))),
    ):
        frame.coalesce(1).write.parquet(f"{inbox}-{tag}")
        [name] = [n for n in os.listdir(f"{inbox}-{tag}") if n.endswith(".parquet")]
        os.replace(f"{inbox}-{tag}/{name}", f"{inbox}/{tag}.parquet")
    [whole] = [n for n in os.listdir(inbox) if n.startswith("a-")]
    content = (scratch / "in" / whole).read_bytes()
    (scratch / "in" / "cut.parquet").write_bytes(content[: len(content) // 2])
    (scratch / "in" / "damaged.parquet").write_bytes(content[:4] + b"\xff" * 400 + content[404:])
    assert ingest_order_lines(spark, inbox, table, ckpt).count() == len(WAVE1)
    reasons = _reasons(spark, table)
    assert set(reasons) == {"short.parquet", "typed.parquet", "cut.parquet", "damaged.parquet"}
    assert reasons["short.parquet"] == "missing or of another type: total, lineitem_sku"
    assert reasons["typed.parquet"] == "missing or of another type: lineitem_quantity"
    _arrive(spark, WAVE2, inbox, "b")
    assert ingest_order_lines(spark, inbox, table, ckpt).count() == len(WAVE1 + WAVE2)
    assert len(_reasons(spark, table)) == 4


def test_csv_files_with_another_header_go_to_quarantine(spark, scratch):
    inbox, table, ckpt = str(scratch / "in"), str(scratch / "lines"), str(scratch / "ckpt")
    write_export(spark.createDataFrame(_rows(WAVE1), raw_schema("order_export")).coalesce(1), inbox, "order_export")
    (scratch / "in" / "other.csv").write_text("Name,Total\n#9,1.00\n")
    assert ingest_order_lines(spark, inbox, table, ckpt, file_format="csv").count() == len(WAVE1)
    assert _reasons(spark, table) == {"other.csv": "other header: name, total"}


def test_daily_revenue_follows_late_lines(spark, scratch):
    inbox, deltas, ckpt = str(scratch / "in"), str(scratch / "deltas"), str(scratch / "ckpt")
    _arrive(spark, WAVE1, inbox, "a")
    first = {r.order_date: (r.orders, r.gross_revenue) for r in run_daily_revenue(spark, inbox, deltas, ckpt).collect()}
    assert first == {
        dt.date(2024, 5, 1): (3, Decimal("26.000000000")),
        None: (1, Decimal("1.000000000")),
    }
    _arrive(spark, WAVE2, inbox, "b")
    final = {r.order_date: (r.orders, r.gross_revenue) for r in run_daily_revenue(spark, inbox, deltas, ckpt).collect()}
    assert final == {
        dt.date(2024, 5, 1): (1, Decimal("13.000000000")),
        dt.date(2024, 5, 2): (2, Decimal("19.000000000")),
        None: (1, Decimal("1.000000000")),
    }
