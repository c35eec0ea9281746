"""Streamed order headers: merged into an orders table, and live daily revenue.

Copies of an order are identical rows, so they share ``order_time`` and with it
the order date.  The merged orders table is therefore partitioned by order date,
and a batch looks for ids it already holds only in the dates the batch touches:
the work per batch follows the batch, not the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from retailflow.schemas import SCHEMAS
from retailflow.sources.files import path_exists
from retailflow.streaming import versions
from retailflow.streaming.sources import read_stream, run_to_end, start

ORDER_COLUMNS = [f.name for f in SCHEMAS["order_headers"].fields]
DAY = "order_date"
# Revenue is kept exact in the daily table and turned into double on output.
REVENUE = T.DecimalType(38, 2)


def insert_new_orders(spark: SparkSession, batch: DataFrame, target: str,
                      batch_id: int) -> DataFrame:
    """Append the batch's orders whose id ``target`` does not hold yet.

    Returns the rows this batch appended.  ``target`` is laid out as
    ``order_date=<day>/batch_id=<n>``: the batch's distinct order dates (a
    handful of calendar days) name the only folders that are listed and read,
    earlier batches are taken by a batch filter, and a replayed batch rewrites
    exactly its own folders.
    """
    # The batch is read twice, which takes fewer tasks than keeping its distinct orders:
    # adaptive execution doesn't merge the small partitions of what is kept.
    dated = batch.withColumn(DAY, F.to_date("order_time"))
    days = [r[DAY] for r in dated.select(DAY).distinct().collect()]
    fresh = dated.dropDuplicates(["order_id"])
    held = versions.read_keyed(spark, target, DAY, days)
    if held is not None:
        earlier = held.filter(F.col(versions.BATCH) < batch_id).select("order_id")
        fresh = fresh.join(earlier, "order_id", "left_anti")
    # Rebalance by day: few files per day, with a hot day split by adaptive execution.
    rows = fresh.select(*ORDER_COLUMNS, DAY).hint("rebalance", DAY)
    versions.write_keyed_batch(rows, target, DAY, batch_id)
    written = versions.read_keyed(spark, target, DAY, days, str(batch_id))
    if written is None:
        return spark.createDataFrame([], SCHEMAS["order_headers"]).withColumn(
            DAY, F.to_date("order_time"))
    return written.drop(versions.BATCH)


def merge_order_batches(spark: SparkSession, landing: str, target: str, checkpoint: str,
                        max_files: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Upsert streamed headers into an orders table keyed by ``order_id``.

    Rows of one order are identical, so an upsert reduces to inserting ids not yet
    held; a restart or a replayed batch adds no duplicates.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        insert_new_orders(spark, batch, target, batch_id)

    stream = read_stream(spark, landing, "order_headers", max_files)
    return start(stream.writeStream.foreachBatch(step), checkpoint, trigger)


def read_orders(spark: SparkSession, target: str) -> DataFrame:
    """The merged orders table."""
    return spark.read.parquet(target).select(*ORDER_COLUMNS)


def daily_store_revenue_stream(spark: SparkSession, landing: str, target: str,
                               checkpoint: str, max_files: int = 10,
                               trigger: dict | None = None) -> StreamingQuery:
    """Keep orders and revenue per store (text as stored) and order date current.

    Each batch inserts its new orders into an orders table kept under
    ``<target>/_orders`` (so every order id counts once, however late or often
    it arrives) and totals the days it touched anew from there.  Both tables are laid
    out by day and a batch reads and replaces only its own days, so the work follows
    the batch, not the history, no streaming state grows with the number of orders,
    and a replayed batch gives the same totals.
    """
    orders_table = f"{target.rstrip('/')}/_orders"

    def step(batch: DataFrame, batch_id: int) -> None:
        new = insert_new_orders(spark, batch, orders_table, batch_id)
        days = [r[DAY] for r in new.select(DAY).distinct().collect()]
        held = versions.read_keyed(spark, orders_table, DAY, days)
        if held is not None:
            totals = (held.groupBy("store_id", DAY)
                      .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(REVENUE).alias("revenue")))
            versions.replace_parts(totals.hint("rebalance", DAY), target, DAY)

    stream = read_stream(spark, landing, "order_headers", max_files)
    return start(stream.writeStream.foreachBatch(step), checkpoint, trigger)


def read_daily_revenue(spark: SparkSession, target: str) -> DataFrame:
    """The current daily table; revenue as double."""
    columns = f"store_id string, orders bigint, revenue {REVENUE.simpleString()}, {DAY} date"
    daily = (spark.read.schema(columns).parquet(target) if path_exists(spark, target)
             else spark.createDataFrame([], columns))
    return daily.select("store_id", DAY, "orders", F.col("revenue").cast("double").alias("revenue"))


def run_merge_order_batches(spark: SparkSession, landing: str, target: str, checkpoint: str,
                            max_files: int = 10) -> DataFrame:
    """Merge everything now in ``landing``, stop, and return the orders table."""
    run_to_end(merge_order_batches(spark, landing, target, checkpoint, max_files))
    return read_orders(spark, target)


def run_daily_store_revenue_stream(spark: SparkSession, landing: str, target: str,
                                   checkpoint: str, max_files: int = 10) -> DataFrame:
    """Process everything now in ``landing``, stop, and return the daily revenue."""
    run_to_end(daily_store_revenue_stream(spark, landing, target, checkpoint, max_files))
    return read_daily_revenue(spark, target)
