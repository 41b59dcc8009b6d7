"""Incremental batch merge: equals applying batches from scratch, survives reruns and stops."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from storeloom.plans.history import order_change_history, order_states, update_history
from storeloom.plans.incremental import BATCH, OrderLineStore, apply_order_batches
from storeloom.plans.staging import stg_order_items
from storeloom.sources.exports import ORDER_EXPORT_COLUMNS
from storeloom.sources.tables import Warehouse


def _raw(spark, rows):
    # Invented export rows: (order, sku, quantity, financial status, export day).
    data = []
    for name, sku, qty, status, day in rows:
        rec = {c: None for c in ORDER_EXPORT_COLUMNS}
        rec.update(name=name, lineitem_sku=sku, lineitem_quantity=qty, financial_status=status,
                   exported_at=dt.datetime(2024, 1, day))
        data.append(tuple(rec[c] for c in ORDER_EXPORT_COLUMNS))
    schema = ", ".join(f"{c} timestamp" if c == BATCH else f"{c} string" for c in ORDER_EXPORT_COLUMNS)
    return spark.createDataFrame(data, schema)


ROWS = [
    ("#1", "A", "1", "paid", 1), ("#1", "B", "2", "paid", 1),
    ("#2", "C", "1", "paid", 1), ("#2", "C", "1", "paid", 1),
    ("#1", "A", "1", "refunded", 3),
    ("#3", "D", "5", "paid", 2), ("#3", "D", "5", "paid", 2),
    ("#2", "C", "1", "voided", 4), ("#4", "E", "x", None, 4),
]


def _expected(spark):
    staged = stg_order_items(_raw(spark, ROWS), keep_exported_at=True)
    latest = F.max(BATCH).over(Window.partitionBy("order_number"))
    return staged.withColumn("__latest", latest).where(F.col(BATCH) == F.col("__latest")).drop("__latest")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_matches_from_scratch_in_any_chunking(spark, scratch):
    expected = _expected(spark)
    raw = _raw(spark, ROWS)
    for i, chunk in enumerate([None, 1, 2]):
        got = apply_order_batches(spark, raw, str(scratch / f"s{i}"), orders_per_part=2, batches_per_commit=chunk)
        assert _same(got.select(*expected.columns), expected)


def test_late_old_batch_and_rerun(spark, scratch):
    expected = _expected(spark)
    root = str(scratch / "late")
    newer = [r for r in ROWS if r[4] != 1]
    apply_order_batches(spark, _raw(spark, newer), root, orders_per_part=2)
    apply_order_batches(spark, _raw(spark, ROWS), root, orders_per_part=2)
    got = apply_order_batches(spark, _raw(spark, ROWS), root, orders_per_part=2)
    assert _same(got.select(*expected.columns), expected)


def test_a_stop_before_the_marker_changes_nothing(spark, scratch, monkeypatch):
    expected = _expected(spark)
    root, raw = str(scratch / "stop"), _raw(spark, ROWS)
    before = apply_order_batches(spark, raw.where(F.dayofmonth(BATCH) < 4), root, orders_per_part=2).collect()

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
        stopped.setattr(Warehouse, "commit", stop)
        apply_order_batches(spark, raw, root, orders_per_part=2)
    assert sorted(map(str, OrderLineStore(spark, root).lines().collect())) == sorted(map(str, before))
    got = apply_order_batches(spark, raw, root, orders_per_part=2)
    assert _same(got.select(*expected.columns), expected)


def test_rows_added_to_an_applied_batch(spark, scratch):
    expected, root = _expected(spark), str(scratch / "added")
    apply_order_batches(spark, _raw(spark, ROWS[:-1]), root, orders_per_part=2)
    got = apply_order_batches(spark, _raw(spark, ROWS), root, orders_per_part=2)
    assert _same(got.select(*expected.columns), expected)


def test_replaced_export_starts_afresh(spark, scratch):
    expected, root = _expected(spark), str(scratch / "replaced")
    apply_order_batches(spark, _raw(spark, [("#9", "Z", "1", "paid", 9)]), root, orders_per_part=2)
    got = apply_order_batches(spark, _raw(spark, ROWS), root, orders_per_part=2, complete=True)
    assert _same(got.select(*expected.columns), expected)


def test_a_batch_writes_only_the_parts_of_its_orders(spark, scratch):
    root, raw = str(scratch / "parts"), _raw(spark, ROWS)
    apply_order_batches(spark, raw.where(F.dayofmonth(BATCH) < 4), root, orders_per_part=2)
    store = OrderLineStore(spark, root, orders_per_part=2)
    before = {p.part: p.commit for p in store.parts().collect()}
    apply_order_batches(spark, raw, root, orders_per_part=2)
    after = {p.part: p.commit for p in store.parts().collect()}
    assert set(before) == {0, 1} and set(after) == {0, 1, 2}
    assert after[0] == before[0] and after[1] != before[1]


def test_empty_export(spark, scratch):
    assert apply_order_batches(spark, _raw(spark, ROWS).limit(0), str(scratch / "empty")).isEmpty()


def test_rebuilds_orders_and_facts_from_merged_lines(spark, scratch):
    from storeloom.plans.incremental import rebuild_from_lines

    root = str(scratch / "rebuild")
    apply_order_batches(spark, _raw(spark, ROWS), root, orders_per_part=2)
    tables = rebuild_from_lines(OrderLineStore(spark, root, orders_per_part=2))
    orders = {r.order_number: r for r in tables["fct_orders"].collect()}
    assert orders["#1"].financial_status == "refunded" and orders["#1"].line_item_count == 1
    assert orders["#2"].financial_status == "voided" and orders["#2"].line_item_count == 1
    assert orders["#3"].line_item_count == 2
    assert tables["fct_order_items"].count() == 5


def test_history_takes_late_batches_and_rewrites_only_their_orders(spark, scratch):
    rows = [*ROWS, ("#1", "A", "1", "paid", 5), ("#9", "F", "1", "paid", 6), ("#9", "F", "1", "paid", 7)]
    expected = order_change_history(order_states(stg_order_items(_raw(spark, rows), keep_exported_at=True)))
    root = str(scratch / "history")
    # Day 3 comes last and separates two equal states of the first order.
    for day in (5, 1, 6, 2, 4, 7, 3):
        before = {p.part: p.commit for p in OrderLineStore(spark, root, 2).parts().collect()}
        batch = [r for r in rows if r[4] == day]
        got = update_history(spark, _raw(spark, batch), root, orders_per_part=2)
        after = {p.part: p.commit for p in OrderLineStore(spark, root, 2).parts().collect()}
        touched = {int(r[0][1:]) // 2 for r in batch}
        assert {p for p in after if after[p] != before.get(p)} == touched
    assert _same(got, expected)
    assert _same(update_history(spark, _raw(spark, rows), root, orders_per_part=2), expected)
    fewer = [r for r in rows if r[4] != 3]
    afresh = update_history(spark, _raw(spark, fewer), root, orders_per_part=2, complete=True)
    assert _same(afresh, order_change_history(order_states(stg_order_items(_raw(spark, fewer), keep_exported_at=True))))
    assert update_history(spark, _raw(spark, rows).limit(0), str(scratch / "none")).count() == 0


def test_orders_in_a_new_part_alone(spark, scratch):
    rows = [("#1", "A", "1", "paid", 1), ("#90", "B", "1", "paid", 2)]
    got = apply_order_batches(spark, _raw(spark, rows), str(scratch / "new"), orders_per_part=2, batches_per_commit=1)
    assert {r.order_number for r in got.collect()} == {"#1", "#90"}
