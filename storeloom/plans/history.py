"""Orders as the export batches showed them over time, and lines doubled by a file landed twice."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeloom.functions.dates import utc_month
from storeloom.functions.money import MONEY, money_mul, money_sub
from storeloom.operators.grain import nest_columns, unnest_columns
from storeloom.plans.incremental import BATCH, ORDERS_PER_PART, OrderLineStore, describe_batches
from storeloom.plans.sqltext import money_mul as sql_money_mul
from storeloom.plans.sqltext import utc_month as sql_month
from storeloom.plans.sqltext import with_views
from storeloom.plans.staging import ORDER_LINE_COLUMNS, STAGED_ORDER_LINES_WITH_EXPORT_BODY, stg_order_items
from storeloom.session import checkpoint_root
from storeloom.sources.exports import ORDER_EXPORT_COLUMNS

#: Fields whose change makes a new version of an order.
WATCHED = ("financial_status", "fulfillment_status", "cancelled_at_ts", "order_total", "refunded_amount")


def order_states(order_lines: DataFrame) -> DataFrame:
    """Each order as one export batch shows it: the maximum of each header field over its lines."""
    fields = [F.max(c).alias(c) for c in (*WATCHED, "created_at_ts", "currency")]
    return order_lines.groupBy("order_number", BATCH).agg(*fields)


def order_change_history(states: DataFrame) -> DataFrame:
    """One row per version of an order, with the time from which and until which the exports showed it.

    A state that equals the one before it in all watched fields adds no version; a
    return to earlier values does.
    """
    in_time = Window.partitionBy("order_number").orderBy(BATCH)
    shown = F.struct(*WATCHED)
    versions = states.withColumn("before", F.lag(shown).over(in_time)).where(~shown.eqNullSafe(F.col("before")))
    until = F.lead(BATCH).over(in_time)
    return versions.select(
        "order_number",
        F.col(BATCH).alias("valid_from"),
        until.alias("valid_to"),
        F.row_number().over(in_time).cast("bigint").alias("version"),
        until.isNull().alias("is_current"),
        *WATCHED,
    )


def update_history(
    spark: SparkSession, raw_orders: DataFrame, root: str, orders_per_part: int = ORDERS_PER_PART, complete: bool = False
) -> DataFrame:
    """Add the export batches that the stored history lacks, older ones too, and return the whole history.

    ``raw_orders`` holds whole batches. Only the parts that their orders are in are read and
    written again: ``states`` keeps what each batch showed, so that a batch which arrives late finds
    its place between others, and ``history`` the versions. If ``raw_orders`` is ``complete`` and an
    added batch has changed or gone, the history starts afresh.
    """
    checkpoint_root(spark)
    store = OrderLineStore(spark, root, orders_per_part)
    batches = describe_batches(raw_orders).checkpoint()
    afresh = complete and not store.applied().join(batches, batches.columns, "left_anti").isEmpty()
    if not afresh:
        batches = batches.join(store.applied(), batches.columns, "left_anti").checkpoint()
    if not batches.isEmpty():
        commit = f"c-{uuid.uuid4().hex}"
        # One small row per export, so the list of batches fits every task.
        lines = stg_order_items(raw_orders, keep_exported_at=True).join(F.broadcast(batches.select(BATCH)), BATCH, "left_semi")
        new = order_states(lines).withColumn("part", store.part_of()).withColumn("fresh", F.lit(True))
        touched = new.select("part").distinct().checkpoint()
        old = None if afresh else store.stored(store.parts().join(touched, "part", "left_semi"), "states")
        if old is not None:
            new = new.unionByName(old.drop("commit").withColumn("fresh", F.lit(False)))
        shown = F.max_by(F.struct(*WATCHED, "created_at_ts", "currency"), "fresh").alias("shown")
        states = new.groupBy("part", "order_number", BATCH).agg(shown).select("part", "order_number", BATCH, "shown.*")
        store.write(states.hint("rebalance", "part"), commit, "states")
        written = touched.withColumn("commit", F.lit(commit))
        history = order_change_history(store.stored(written, "states"))
        store.write(history.withColumn("part", store.part_of()).hint("rebalance", "part"), commit, "history")
        store.record(touched, commit, batches, afresh)
    stored = store.stored(store.parts(), "history")
    empty = order_change_history(order_states(stg_order_items(raw_orders.limit(0), keep_exported_at=True)))
    return empty if stored is None else stored.select(*empty.columns)


def revenue_revisions_by_month(states: DataFrame) -> DataFrame:
    """Net revenue of each order month and currency, as known at the end of each month of exports.

    Every order adds its latest state of a month and takes back the one before it, so
    running sums of these changes give what was known. ``revision`` is the difference
    from the row before. A month in which no order of the group was exported has no row.
    """
    live = F.col("cancelled_at_ts").isNull()
    zero = F.lit(0).cast(MONEY)
    net = money_sub(F.coalesce("order_total", zero), F.coalesce("refunded_amount", zero))
    group = F.struct(utc_month("created_at_ts").alias("order_month"), "currency")
    state = F.struct(group.alias("group"), live.cast("int").alias("orders"), F.when(live, net).otherwise(zero).alias("net"))
    monthly = states.groupBy("order_number", utc_month(BATCH).alias("known_month")).agg(
        F.max_by(state, BATCH).alias("now"), F.collect_set(group).alias("groups")
    )
    before = F.lag("now").over(Window.partitionBy("order_number").orderBy("known_month"))

    def change(group: Column, orders: Column, net: Column, shown: int) -> Column:
        return F.struct(
            group["order_month"].alias("order_month"), group["currency"].alias("currency"),
            orders.cast("bigint").alias("orders"), net.cast(MONEY).alias("net"), F.lit(shown).alias("shown"),
        )

    now, old = F.col("now"), F.col("before")
    changes = F.concat(
        F.transform("groups", lambda g: change(g, F.lit(0), zero, 1)),
        F.array(change(now["group"], now["orders"], now["net"], 1)),
        F.when(old.isNotNull(), F.array(change(old["group"], -old["orders"], -old["net"], 0))).otherwise(F.array()),
    )
    moved = monthly.withColumn("before", before).select("known_month", F.inline(changes))
    totals = moved.groupBy("order_month", "currency", "known_month").agg(
        F.sum("orders").alias("orders"), F.sum("net").alias("net"), F.max("shown").alias("shown")
    )
    in_time = Window.partitionBy("order_month", "currency").orderBy("known_month")
    known = totals.select(
        "order_month", "currency", "known_month", "shown",
        F.sum("orders").over(in_time).alias("orders"),
        F.sum("net").over(in_time).cast(MONEY).alias("net_revenue"),
    ).where("shown = 1").drop("shown")
    return known.withColumn("revision", money_sub("net_revenue", F.lag("net_revenue").over(in_time)))


def judge_copies(raw_orders: DataFrame) -> DataFrame:
    """The different rows of each order's latest batch, with ``copies`` and the order's ``verdict``.

    Copies are equal in every exported column. A file landed twice doubles lines, and so
    does a customer who buys the same thing on two lines; the order's subtotal tells them
    apart:

    * ``unchecked``: the order has no subtotal
    * ``complete``: all rows add up to it
    * ``repaired``: the rows add up to it when each set of copies counts once
    * ``differs``: neither does
    """
    # Whole rows are shuffled and sorted once, by order and then by all columns; every window below needs no more.
    # A struct equals another one with a null in the same place, so rows without order number meet too.
    fields = {"fields": [c for c in raw_orders.columns if c not in ("name", "email", "vendor", BATCH) and not c.startswith("lineitem_")]}
    rows = nest_columns(raw_orders, fields).withColumn("order", F.struct("name")).drop("name").repartition("order")
    of_order = Window.partitionBy("order")
    copies = Window.partitionBy("order", *[c for c in rows.columns if c != "order"]).orderBy(BATCH)
    every = copies.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    different = rows.withColumns({"copies": F.count(F.lit(1)).over(every), "copy": F.row_number().over(copies)}).where("copy = 1")
    counted = different.withColumn("latest", F.max(BATCH).over(of_order)).where(F.col(BATCH) == F.col("latest"))
    counted = unnest_columns(counted, fields).withColumn("name", F.col("order.name"))
    lines = stg_order_items(counted, keep_exported_at=True, also=("copies", "order"))
    zero = F.lit(0).cast(MONEY)
    gross = money_mul("quantity", "lineitem_price")
    amount = F.coalesce(money_sub(gross, F.coalesce("lineitem_discount", zero)), zero)
    sums = lines.withColumns({
        "subtotal": F.max("order_subtotal").over(of_order),
        "all_rows": F.sum(money_mul("copies", amount)).over(of_order),
        "once": F.sum(amount).over(of_order),
    })
    verdict = (
        F.when(F.col("subtotal").isNull(), "unchecked")
        .when(F.col("all_rows") == F.col("subtotal"), "complete")
        .when(F.col("once") == F.col("subtotal"), "repaired")
        .otherwise("differs")
    )
    return sums.withColumn("verdict", verdict).drop("order", "subtotal", "all_rows", "once")


def _repeated(lines: DataFrame, times: Column) -> DataFrame:
    repeats = F.explode(F.sequence(F.lit(1).cast("bigint"), times)).alias("copy")
    return lines.select(*ORDER_LINE_COLUMNS, BATCH, "verdict", repeats).drop("copy")


def repaired_order_lines(judged: DataFrame) -> DataFrame:
    """Each row as often as it counts: once in repaired orders, else with all its copies."""
    return _repeated(judged, F.when(F.col("verdict") == "repaired", 1).otherwise(F.col("copies")).cast("bigint"))


def removed_order_lines(judged: DataFrame) -> DataFrame:
    """The copies that :func:`repaired_order_lines` leaves out."""
    return _repeated(judged.where("verdict = 'repaired' AND copies > 1"), F.col("copies") - 1)


def orders_off_subtotal(judged: DataFrame) -> DataFrame:
    """Orders whose lines do not add up to their subtotal, with or without copies."""
    return judged.where("verdict = 'differs'").select("order_number", BATCH).distinct()


_STATES = [
    ("lines", STAGED_ORDER_LINES_WITH_EXPORT_BODY),
    ("states", f"""SELECT order_number, exported_at, {', '.join(f'max({c}) AS {c}' for c in (*WATCHED, 'created_at_ts', 'currency'))}
FROM lines GROUP BY 1, 2"""),
]
# Versions of each order: states that differ from the one before.
ORDER_CHANGES_SQL = with_views(_STATES, f"""
SELECT order_number, exported_at AS valid_from, lead(exported_at) OVER w AS valid_to,
  row_number() OVER w AS version, lead(exported_at) OVER w IS NULL AS is_current, {', '.join(WATCHED)}
FROM (SELECT *, row_number() OVER v = 1 {' '.join(f'OR {c} IS DISTINCT FROM lag({c}) OVER v' for c in WATCHED)} AS changed
  FROM states WINDOW v AS (PARTITION BY order_number ORDER BY exported_at))
WHERE changed WINDOW w AS (PARTITION BY order_number ORDER BY exported_at)""")
# For each month of exports, every order's latest state until then, summed.
REVENUE_REVISIONS_SQL = with_views([
    *_STATES,
    ("dated", f"""SELECT *, {sql_month('created_at_ts')} AS order_month, {sql_month('exported_at')} AS known_month FROM states"""),
    ("known", """SELECT m.known_month, d.* EXCLUDE (known_month)
FROM (SELECT DISTINCT known_month FROM dated) m JOIN dated d ON d.known_month <= m.known_month
QUALIFY row_number() OVER (PARTITION BY m.known_month, order_number ORDER BY exported_at DESC) = 1"""),
    ("totals", """SELECT g.order_month, g.currency, g.known_month, count(k.order_number) AS orders,
  CAST(coalesce(sum(coalesce(k.order_total, 0) - coalesce(k.refunded_amount, 0)), 0) AS DECIMAL(38,9)) AS net_revenue
FROM (SELECT DISTINCT order_month, currency, known_month FROM dated) g LEFT JOIN known k
  ON k.known_month = g.known_month AND k.order_month IS NOT DISTINCT FROM g.order_month
  AND k.currency IS NOT DISTINCT FROM g.currency AND k.cancelled_at_ts IS NULL AND k.order_number IS NOT NULL
GROUP BY 1, 2, 3"""),
], """SELECT *, CAST(net_revenue - lag(net_revenue) OVER (PARTITION BY order_month, currency ORDER BY known_month)
  AS DECIMAL(38,9)) AS revision FROM totals""")
_AMOUNT = f"coalesce({sql_money_mul('quantity', 'lineitem_price')} - coalesce(lineitem_discount, 0), 0)"
# Rows of the latest batch, numbered among their copies; repaired orders keep the first of each.
REPAIRED_LINES_SQL = with_views([
    ("latest", "SELECT * FROM order_export QUALIFY exported_at = max(exported_at) OVER (PARTITION BY name)"),
    ("numbered", f"SELECT *, row_number() OVER (PARTITION BY {', '.join(ORDER_EXPORT_COLUMNS)}) AS copy FROM latest"),
    ("lines", STAGED_ORDER_LINES_WITH_EXPORT_BODY.replace("FROM order_export", ", copy FROM numbered")),
    ("sums", f"""SELECT order_number, max(order_subtotal) AS subtotal, sum({_AMOUNT}) AS all_rows,
  sum({_AMOUNT}) FILTER (copy = 1) AS once FROM lines GROUP BY 1"""),
], """SELECT l.* EXCLUDE (copy), CASE WHEN subtotal IS NULL THEN 'unchecked' WHEN all_rows = subtotal THEN 'complete'
  WHEN once = subtotal THEN 'repaired' ELSE 'differs' END AS verdict
FROM lines l JOIN sums s ON l.order_number = s.order_number WHERE verdict <> 'repaired' OR copy = 1""")
