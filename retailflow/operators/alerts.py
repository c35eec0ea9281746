"""Alert messages: from report rows to JSON messages on an append-only outbox.

A message is a JSON object of string fields (by default ``store_id``, ``email``
and ``note``); a NULL value becomes ''.  The outbox is a Parquet dataset of
``(alert_id, created_at, body)``.  ``alert_id`` is a digest of the run time and
the body, so repeating a run with the same run time adds no message.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.functions.columns import timestamp_ntz
from retailflow.schemas import SCHEMAS
from retailflow.sources.files import path_exists

MESSAGE_FIELDS = ("store_id", "email", "note")
MESSAGE_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in MESSAGE_FIELDS])

# Note of the one-off contact test message.
TEST_NOTE = "Test message from Lambda"
# Default note of a low-stock message.
LOW_STOCK_NOTE = "Low stock alert"


def build_alerts(rows: DataFrame, note: str | Column = LOW_STOCK_NOTE,
                 fields: tuple[str, ...] = ("store_id", "email")) -> DataFrame:
    """One JSON message per input row, in column ``body``.

    Each field is cast to text, NULL becomes '' and ``note`` (text or a column
    expression) is added last.  An empty input gives no message.
    """
    note_col = note if isinstance(note, Column) else F.lit(note)
    values = [F.coalesce(F.col(f).cast("string"), F.lit("")).alias(f) for f in fields]
    values.append(F.coalesce(note_col.cast("string"), F.lit("")).alias("note"))
    return rows.select(F.to_json(F.struct(*values)).alias("body"))


def parse_alerts(messages: DataFrame) -> DataFrame:
    """The message fields parsed back from ``body``."""
    return (messages.select(F.from_json("body", MESSAGE_SCHEMA).alias("m"))
            .select(*[F.col(f"m.{f}").alias(f) for f in MESSAGE_FIELDS]))


def with_alert_ids(messages: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Outbox rows: ``alert_id`` = first 32 hex digits of sha256(run time | body)."""
    stamp = run_time.isoformat(sep=" ", timespec="microseconds")
    return messages.select(
        F.substring(F.sha2(F.concat(F.lit(stamp + "|"), F.col("body")), 256), 1, 32)
        .alias("alert_id"),
        timestamp_ntz(run_time).alias("created_at"),
        "body")


def ensure_outbox(spark: SparkSession, outbox: str) -> None:
    """Create an empty outbox dataset at ``outbox`` if none is there."""
    if not path_exists(spark, outbox):
        spark.createDataFrame([], SCHEMAS["alert_outbox"]).write.mode("append").parquet(outbox)


def enqueue_alerts(spark: SparkSession, messages: DataFrame, outbox: str,
                   run_time: dt.datetime) -> DataFrame:
    """Append messages to the outbox, skipping ids this run time already wrote.

    Only outbox rows created at ``run_time`` can clash, and that filter is pushed
    to the outbox scan, so a rerun reads a sliver of the outbox, not all of it.
    Returns the messages given here as stored in the outbox, not those of other jobs.
    The report behind the messages is worked out once: they are stored before they are
    queued, and read back from there.
    """
    ensure_outbox(spark, outbox)
    stamp = timestamp_ntz(run_time)
    rows = with_alert_ids(messages, run_time).checkpoint()
    already = (spark.read.schema(SCHEMAS["alert_outbox"]).parquet(outbox)
               .filter(F.col("created_at") == stamp).select("alert_id").distinct())
    fresh = rows.join(already, "alert_id", "left_anti")
    fresh.write.mode("append").parquet(outbox)
    return (spark.read.schema(SCHEMAS["alert_outbox"]).parquet(outbox)
            .filter(F.col("created_at") == stamp)
            .join(rows.select("alert_id"), "alert_id", "left_semi"))


def store_contacts(store_managers: DataFrame, limit: int = 1) -> DataFrame:
    """The ``limit`` contacts with the smallest store ids (ties: smallest email, NULL last)."""
    return (store_managers.orderBy(F.col("store_id").asc(), F.col("email").asc_nulls_last())
            .limit(limit))


def with_contacts(rows: DataFrame, store_managers: DataFrame) -> DataFrame:
    """Each row once per contact row of its store, or once with NULL email."""
    return rows.join(store_managers.select("store_id", "email"), "store_id", "left")


def low_stock_note() -> Column:
    """Names the SKU, its status and its stock."""
    return F.format_string("%s %s (%s): %s in stock, restock threshold %s",
                           F.col("stock_status"), F.col("sku_id"),
                           F.coalesce(F.col("item_name"), F.lit("")),
                           F.col("current_stock"), F.col("restock_threshold"))


def weekend_risk_note() -> Column:
    """Names the SKU, its stock and last weekend's average daily units."""
    return F.format_string("Stock risk for %s: %s in stock, last weekend sold %.1f a day",
                           F.col("sku_id"), F.col("current_stock"), F.col("avg_weekend_qty"))


def revenue_shortfall_note() -> Column:
    """States the revenue, the target and the shortfall."""
    return F.format_string("Revenue %.2f is %.2f short of the daily target %.2f",
                           F.col("revenue"), F.col("shortfall"), F.col("daily_target"))
