"""Incremental merge of order export batches into the stored staged-line table.

A batch is the set of export rows sharing one ``exported_at``. Applying a
batch replaces every stored line of the orders it contains, so after all
batches the table holds, per order, exactly the lines of its latest batch.

Lines are kept in parts by order number. Numbers count up, so a batch touches the
newest part and those of a few late orders. A commit:

1. merges the pending batches with the parts that their orders fall into, keeping each
   order's newest batch (new rows win a tie) and numbering its lines while they are together;
2. writes those parts as new files, leaving the old ones as they are;
3. writes which commit holds each part, and which batches are applied;
4. sets one marker, from which on readers see all of this.

A stop before the marker changes nothing that readers see, and a rerun does the same
work again. A batch is known by its time and content, so rows that arrive later for it
are applied too. The result equals applying all batches from scratch in export-time
order, whatever order they arrive in.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeloom.operators.grain import nest_columns, unnest_columns
from storeloom.plans.marts import LINE_FIELDS, fct_orders, keyed_lines, line_order
from storeloom.plans.staging import ORDER_LINE_COLUMNS, stg_order_items, stg_orders
from storeloom.session import checkpoint_root
from storeloom.sources.tables import Warehouse

BATCH = "exported_at"
#: Order numbers that share a part; a part of a million orders takes about half a gigabyte.
ORDERS_PER_PART = 1_000_000
#: Slices of a part, each merged by one task.
SLICES_PER_PART = 100
_STATE = "state"
_DERIVED = "derived"
_BATCH_SCHEMA = f"{BATCH} timestamp, rows bigint, content decimal(38,0)"
_PART_SCHEMA = "part bigint, commit string"


class OrderLineStore:
    """The merged order lines in parts, and the batches applied to them."""

    def __init__(self, spark: SparkSession, root: str, orders_per_part: int = ORDERS_PER_PART):
        self.spark = spark
        self.root = root.rstrip("/")
        self.orders_per_part = orders_per_part
        self.versions = Warehouse(spark, self.root)

    def _state(self, name: str, schema: str) -> DataFrame:
        version = self.versions.latest_version(_STATE)
        return self.versions.read(name, version) if version else self.spark.createDataFrame([], schema)

    def parts(self) -> DataFrame:
        """Which commit holds the current lines of each part."""
        return self._state("parts", _PART_SCHEMA)

    def applied(self) -> DataFrame:
        """Time, row count and content sum of each applied batch."""
        return self._state("batches", _BATCH_SCHEMA)

    def stored(self, parts: DataFrame, table: str = "lines") -> DataFrame | None:
        """The rows of ``parts``, a short list; other parts and replaced files are not read. None without parts."""
        path = f"{self.root}/{table}"
        folders = [f"{path}/commit={p.commit}/part={p.part}" for p in parts.collect()]
        return self.spark.read.option("basePath", path).parquet(*folders) if folders else None

    def write(self, rows: DataFrame, commit: str, table: str = "lines") -> None:
        """Write whole parts as new files, which readers see once :meth:`record` names the commit."""
        rows.withColumn("commit", F.lit(commit)).write.mode("append").partitionBy("commit", "part").parquet(f"{self.root}/{table}")

    def record(self, written: DataFrame, commit: str, batches: DataFrame, afresh: bool) -> None:
        """Make the parts ``written`` by a commit current, and its batches applied; ``afresh`` forgets all others."""
        written = written.withColumn("commit", F.lit(commit))
        if not afresh:
            written = self.parts().join(written, "part", "left_anti").unionByName(written)
            batches = self.applied().join(batches, BATCH, "left_anti").unionByName(batches)
        version = f"{_STATE}/{self.versions.new_run()}"
        self.versions.write(version, "parts", written)
        self.versions.write(version, "batches", batches)
        self.versions.commit(version)

    def lines(self) -> DataFrame:
        """The merged staged lines, in staged-line column order plus the batch time."""
        return self.stored(self.parts()).select(*ORDER_LINE_COLUMNS, BATCH)

    def part_of(self) -> Column:
        return F.coalesce(F.floor(_number() / self.orders_per_part), F.lit(-1)).cast("bigint").alias("part")

    def slice_of(self) -> Column:
        """Neighbouring orders of a part share a slice; those without a number are dealt over many."""
        orders = max(1, self.orders_per_part // SLICES_PER_PART)
        return F.coalesce(F.floor(_number() / orders), F.pmod(F.xxhash64("order_number"), F.lit(1000))).cast("bigint")


def _number() -> Column:
    return F.regexp_extract("order_number", r"(\d+)", 1).try_cast("bigint")


def describe_batches(raw_orders: DataFrame) -> DataFrame:
    """Each batch's time, row count and the sum of its rows' hashes, whatever their order."""
    content = F.sum(F.xxhash64(*sorted(raw_orders.columns)).cast("decimal(20,0)")).cast("decimal(38,0)")
    return raw_orders.groupBy(BATCH).agg(F.count(F.lit(1)).alias("rows"), content.alias("content"))


def commit_batches(store: OrderLineStore, staged: DataFrame, batches: DataFrame, afresh: bool = False) -> None:
    """Merge the staged rows of ``batches`` (as :func:`describe_batches` returns them) and record them.

    With ``afresh`` they replace all that the store holds.
    """
    commit = f"c-{uuid.uuid4().hex}"
    # One small row per export, so the list of batches fits every task.
    new = staged.join(F.broadcast(batches.select(BATCH)), BATCH, "left_semi").withColumn("part", store.part_of())
    rows = new.withColumn("fresh", F.lit(True))
    touched = new.select("part").distinct()
    old = None if afresh else store.stored(store.parts().join(touched, "part", "left_semi"))
    if old is not None:
        rows = rows.unionByName(old.drop("commit", "order_item_number").withColumn("fresh", F.lit(False)))
    # Whole lines are shuffled and sorted once. The newest ones of an order come first, so their numbers count from 1.
    packed = nest_columns(rows, LINE_FIELDS).withColumn("slice", store.slice_of()).repartition("slice")
    age = F.struct(BATCH, "fresh")
    lines = Window.partitionBy("slice", "order_number").orderBy(F.desc(BATCH), F.desc("fresh"), *line_order(packed))
    newest = F.first(age).over(lines.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = packed.withColumns({"newest": newest, "order_item_number": F.row_number().over(lines).cast("bigint")})
    merged = unnest_columns(numbered.where(age == F.col("newest")), LINE_FIELDS)
    store.write(merged.drop("fresh", "newest", "slice"), commit)
    store.record(touched, commit, batches, afresh)


def apply_order_batches(
    spark: SparkSession,
    raw_orders: DataFrame,
    root: str,
    orders_per_part: int = ORDERS_PER_PART,
    batches_per_commit: int | None = None,
    complete: bool = False,
) -> DataFrame:
    """Apply every pending export batch, in export-time order, and return the merged lines.

    ``raw_orders`` holds whole batches, new ones at least. If it is ``complete``, holding
    every batch there is, and an applied batch has changed or gone, the store starts
    afresh. With ``batches_per_commit`` the batches are committed in chunks of that
    many (oldest first), so a long backlog is applied in resumable steps.
    """
    store = OrderLineStore(spark, root, orders_per_part)
    checkpoint_root(spark)
    staged = stg_order_items(raw_orders, keep_exported_at=True)
    batches = describe_batches(raw_orders).checkpoint()
    same = batches.columns
    afresh = complete and not store.applied().join(batches, same, "left_anti").isEmpty()
    while True:
        pending = batches if afresh else batches.join(store.applied(), same, "left_anti")
        chunk = pending.orderBy(BATCH).limit(batches_per_commit) if batches_per_commit else pending
        chunk = chunk.checkpoint()
        if chunk.isEmpty():
            return staged.limit(0) if store.parts().isEmpty() else store.lines()
        commit_batches(store, staged, chunk, afresh)
        afresh = False


def rebuild_from_lines(store: OrderLineStore) -> dict[str, DataFrame]:
    """Rebuild the staged orders and both facts from the merged lines, replacing the previous ones together.

    Returns the stored tables read back.
    """
    lines = store.stored(store.parts())
    version = f"{_DERIVED}/{store.versions.new_run()}"
    orders = store.versions.write(version, "stg_orders", stg_orders(lines))
    tables = {
        "stg_orders": orders,
        "fct_order_items": store.versions.write(version, "fct_order_items", keyed_lines(lines)),
        "fct_orders": store.versions.write(version, "fct_orders", fct_orders(orders)),
    }
    store.versions.commit(version)
    return tables


def store_root_for(spark: SparkSession, tables_dir: str) -> str:
    """A store folder under the shared checkpoint folder, one per input folder."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/order_line_store/{digest}"


def _merged_lines_sql() -> str:
    from storeloom.plans.sqltext import with_views
    from storeloom.plans.staging import STAGED_ORDER_LINES_WITH_EXPORT_BODY

    return with_views([("lines", STAGED_ORDER_LINES_WITH_EXPORT_BODY)], """
SELECT * EXCLUDE (latest) FROM (
  SELECT *, max(exported_at) OVER (PARTITION BY order_number) AS latest FROM lines)
WHERE exported_at = latest""")


# Per order, exactly the staged lines of its latest export batch.
MERGED_LINES_SQL = _merged_lines_sql()
