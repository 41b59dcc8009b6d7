"""Daily uncancelled order and gross revenue totals, kept current as export files stream in.

An order's date and cancellation come from its header (the maximum creation
and cancel time over all of its lines, whenever they arrive), so a late line
can move an order to another day and a late cancellation removes it. The stream
therefore keeps running totals per order, in the RocksDB state store, and reports
every order that changed. What micro-batch ``n`` reports goes to a folder of its own,
replaced whole if the batch is run again after a failure, and each order counts as last
reported. Nothing is dropped for lateness, so order state is kept without timeout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeloom.functions.dates import utc_date
from storeloom.functions.money import MONEY, money_mul
from storeloom.plans.staging import stg_order_items
from storeloom.streaming.ingest import order_export_stream


def start_daily_revenue(
    spark: SparkSession,
    source_dir: str,
    orders_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Start the stream that writes each changed order's running totals under ``orders_path``."""
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", "").endswith("RocksDBStateStoreProvider"):
        spark.conf.set(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    lines = stg_order_items(order_export_stream(spark, source_dir, max_files_per_trigger, file_format))
    orders = lines.where(F.col("order_number").isNotNull()).groupBy("order_number").agg(
        F.max("created_at_ts").alias("created_at_ts"),
        F.max("cancelled_at_ts").alias("cancelled_at_ts"),
        F.sum(money_mul("quantity", "lineitem_price")).cast(MONEY).alias("gross_revenue"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{orders_path}/batch_id={batch_id}")

    writer = orders.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.outputMode("update").start()


def daily_revenue_totals(spark: SparkSession, orders_path: str) -> DataFrame:
    """Current totals per day, from what each order last reported."""
    reported = spark.read.parquet(orders_path)
    last = F.max_by(F.struct("created_at_ts", "cancelled_at_ts", "gross_revenue"), "batch_id").alias("last")
    live = reported.groupBy("order_number").agg(last).select("last.*").where(F.col("cancelled_at_ts").isNull())
    return live.groupBy(utc_date("created_at_ts").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("gross_revenue").cast(MONEY).alias("gross_revenue")
    )


def run_daily_revenue(
    spark: SparkSession,
    source_dir: str,
    orders_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Process everything that has arrived, wait for it, and return the daily totals."""
    query = start_daily_revenue(
        spark, source_dir, orders_path, checkpoint_path, max_files_per_trigger, file_format=file_format
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return daily_revenue_totals(spark, orders_path)
