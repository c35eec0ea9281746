"""Live stock state: newest reading per store and SKU, and the alerts it implies.

Only a newer reading (by ``log_time``, then ``id``) replaces the held one, so a
reading that arrives late never overwrites a newer one, whatever the batch order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailflow.functions.columns import reading_struct
from retailflow.operators.inventory import alerts_for_readings
from retailflow.streaming import versions
from retailflow.streaming.sources import read_stream, run_to_end, start

KEY = ("store_id", "sku_id")
_PAYLOAD = ("current_stock", "restock_threshold")
SNAPSHOT_COLUMNS = ("store_id", "sku_id", "id", "log_time", "current_stock", "restock_threshold")


def _newest_per_key(readings: DataFrame) -> DataFrame:
    return (readings.groupBy(*KEY).agg(F.max(reading_struct(*_PAYLOAD)).alias("_r"))
            .select(*KEY, *[F.col(f"_r.{c}").alias(c) for c in SNAPSHOT_COLUMNS[2:]]))


def newest_reading_state(readings: DataFrame) -> DataFrame:
    """Streaming state: one newest reading per store (not NULL) and SKU.

    The state holds one row per key, so it is bounded without a watermark.
    """
    return _newest_per_key(readings.filter(F.col("store_id").isNotNull()))


def stock_snapshot_merge(spark: SparkSession, landing: str, target: str, checkpoint: str,
                         max_files: int = 10, trigger: dict | None = None,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Upsert streamed readings into a table of the newest reading per store and SKU.

    The newest readings are the stream's state.  After each batch the table, as large
    as the number of store and SKU pairs, is written whole, to two folders in turn.
    """
    state = newest_reading_state(read_stream(spark, landing, "stock_logs", max_files))
    writer = state.writeStream.outputMode("complete").foreachBatch(
        lambda table, batch_id: versions.write_version(table, target, batch_id))
    return start(writer, checkpoint, trigger, spark=spark, state_partitions=state_partitions)


def low_stock_alerts_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                            menu_skus: DataFrame, store_managers: DataFrame,
                            low_factor: Decimal | str = Decimal("1.2"), max_files: int = 10,
                            trigger: dict | None = None,
                            state_partitions: int | None = None) -> StreamingQuery:
    """The low-stock alert job over readings as they arrive.

    Per batch, the keys the batch touched are re-judged against the static menu
    and contacts and their alerts replace the held ones in the alert table (a key
    that is no longer low drops out).  Alerts that differ from the held ones are
    emitted to ``<target>/_emitted/batch_id=<n>``, the alert history a dispatcher
    can consume; a late reading that loses to the held one emits nothing.
    """
    def step(changed: DataFrame, batch_id: int) -> None:
        # Written once, as the batch comes out of the state and is used several times.
        versions.write_version(changed, f"{target.rstrip('/')}/_changes", batch_id)
        changed = versions.read_version(spark, f"{target.rstrip('/')}/_changes")
        alerts = alerts_for_readings(changed, menu_skus, store_managers, low_factor)
        held = versions.read_version(spark, target, before=batch_id)
        fresh = alerts
        if held is not None:
            same = [alerts[c].eqNullSafe(held[c]) for c in alerts.columns]
            fresh = alerts.join(held, same, "left_anti")
        versions.write_batch(fresh, emitted_path(target), batch_id)
        if held is not None:
            keys = changed.select(*KEY)
            alerts = held.join(keys, list(KEY), "left_anti").unionByName(alerts)
        versions.write_version(alerts, target, batch_id)

    state = newest_reading_state(read_stream(spark, landing, "stock_logs", max_files))
    writer = state.writeStream.outputMode("update").foreachBatch(step)
    return start(writer, checkpoint, trigger, spark=spark, state_partitions=state_partitions)


def emitted_path(target: str) -> str:
    """Folder of the alerts each batch emitted, one ``batch_id=<n>`` folder per batch."""
    return f"{target.rstrip('/')}/_emitted"


def read_emitted(spark: SparkSession, target: str) -> DataFrame:
    """Every emitted alert with the batch that emitted it."""
    return spark.read.parquet(emitted_path(target))


def run_stock_snapshot_merge(spark: SparkSession, landing: str, target: str,
                             checkpoint: str, max_files: int = 10,
                             state_partitions: int | None = None) -> DataFrame:
    """Merge everything now in ``landing``, stop, and return the newest readings."""
    run_to_end(stock_snapshot_merge(spark, landing, target, checkpoint, max_files,
                                    state_partitions=state_partitions))
    return versions.read_version(spark, target)


def run_low_stock_alerts_stream(spark: SparkSession, landing: str, target: str,
                                checkpoint: str, menu_skus: DataFrame,
                                store_managers: DataFrame, max_files: int = 10,
                                state_partitions: int | None = None) -> DataFrame:
    """Process everything now in ``landing``, stop, and return the current alerts."""
    run_to_end(low_stock_alerts_stream(spark, landing, target, checkpoint, menu_skus,
                                       store_managers, max_files=max_files,
                                       state_partitions=state_partitions))
    return versions.read_version(spark, target)
