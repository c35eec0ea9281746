"""Alert jobs: build, dispatch and judge messages, over a folder of raw extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators import alerts as al
from retailflow.operators import inventory as inv
from retailflow.operators import sales
from retailflow.session import run_folder
from retailflow.sources.tables import read_table
from retailflow.streaming import outbox as relay
from retailflow.streaming.outbox import judge_messages, write_split

AS_OF = "2024-01-30"


def _low_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    return inv.low_stock_alerts(read_table(spark, source_dir, "stock_logs"),
                                read_table(spark, source_dir, "menu_skus"),
                                read_table(spark, source_dir, "store_managers"))


def _run_time() -> dt.datetime:
    return dt.datetime.now().replace(tzinfo=None)


def dispatch(spark: SparkSession, rows: DataFrame, note: F.Column, outbox: str,
             run_time: dt.datetime) -> DataFrame:
    """Queue one message per row on ``outbox``; return the run's messages parsed back."""
    stored = al.enqueue_alerts(spark, al.build_alerts(rows, note), outbox, run_time)
    return al.parse_alerts(stored)


def build_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One low-stock message per alert row, parsed back from its JSON."""
    return al.parse_alerts(al.build_alerts(_low_stock(spark, source_dir)))


def store_contact_alert(spark: SparkSession, source_dir: str,
                        outbox: str | None = None) -> DataFrame:
    """Queue a test message for the first store contact."""
    contact = al.store_contacts(read_table(spark, source_dir, "store_managers"))
    outbox = outbox or f"{run_folder(spark, 'store_contact_alert')}/outbox"
    return dispatch(spark, contact, F.lit(al.TEST_NOTE), outbox, _run_time())


def low_stock_alert_dispatch(spark: SparkSession, source_dir: str,
                             outbox: str | None = None,
                             run_time: dt.datetime | None = None) -> DataFrame:
    """Queue one message per critical or low SKU for its store's contact."""
    outbox = outbox or f"{run_folder(spark, 'low_stock_alert_dispatch')}/outbox"
    return dispatch(spark, _low_stock(spark, source_dir), al.low_stock_note(), outbox,
                    run_time or _run_time())


def weekend_risk_alert_dispatch(spark: SparkSession, source_dir: str,
                                outbox: str | None = None,
                                run_time: dt.datetime | None = None, as_of: str = AS_OF) -> DataFrame:
    """Queue one message per store, SKU and contact at risk of running out."""
    risk = inv.weekend_stock_risk(read_table(spark, source_dir, "order_headers"),
                                  read_table(spark, source_dir, "order_lines"),
                                  read_table(spark, source_dir, "stock_logs"), as_of)
    rows = al.with_contacts(risk, read_table(spark, source_dir, "store_managers"))
    outbox = outbox or f"{run_folder(spark, 'weekend_risk_alert_dispatch')}/outbox"
    return dispatch(spark, rows, al.weekend_risk_note(), outbox, run_time or _run_time())


def revenue_target_alert_dispatch(spark: SparkSession, source_dir: str,
                                  outbox: str | None = None,
                                  run_time: dt.datetime | None = None, as_of: str = AS_OF) -> DataFrame:
    """Queue one message per store and contact short of its revenue target."""
    short = sales.revenue_target_alerts(read_table(spark, source_dir, "order_headers"),
                                        read_table(spark, source_dir, "store_targets"), as_of)
    rows = al.with_contacts(short, read_table(spark, source_dir, "store_managers"))
    outbox = outbox or f"{run_folder(spark, 'revenue_target_alert_dispatch')}/outbox"
    return dispatch(spark, rows, al.revenue_shortfall_note(), outbox, run_time or _run_time())


def split_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every outbox message; write valid ones and the dead-letter table."""
    judged = judge_messages(read_table(spark, source_dir, "alert_outbox")).checkpoint()
    out = run_folder(spark, "split_alerts")
    write_split(judged, f"{out}/valid", f"{out}/dead_letters")
    return (spark.read.parquet(f"{out}/valid")
            .unionByName(spark.read.parquet(f"{out}/dead_letters")))


def alert_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages and unreadable messages per day and store of the alert outbox."""
    return relay.alert_monitor(read_table(spark, source_dir, "alert_outbox"))
