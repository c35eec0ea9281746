"""The whole nightly run: curated datasets, reports, alerts and their delivery."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from retailflow.operators import sales
from retailflow.operators.curation import exact_money
from retailflow.plans import alerts, publishing
from retailflow.session import run_folder
from retailflow.sources.curated import CURATED
from retailflow.streaming.outbox import relay_to_parquet

AS_OF = "2024-01-16"
PARALLEL_WRITES = 4


def business_reports(curated: dict[str, DataFrame], as_of: str) -> dict[str, DataFrame]:
    """The seven business reports over the curated datasets."""
    items, orders = curated["items"], curated["orders"]
    return {
        "top_skus_per_store": sales.top_skus_per_store(orders, items, curated["skus"], as_of),
        "category_revenue": sales.category_revenue(items),
        "high_discount_orders": sales.high_discount_orders(items),
        "hourly_revenue": sales.hourly_revenue(orders, as_of),
        "running_revenue": sales.running_revenue(orders),
        "high_value_customers": sales.high_value_customers(orders, as_of),
        "most_discounted_products": sales.most_discounted_products(items),
    }


def nightly_run(spark: SparkSession, source_dir: str, as_of: str = AS_OF, run_time: str | None = None,
                target: str | None = None) -> DataFrame:
    """Curate, write the reports, queue the alerts and publish them, all under ``target``.

    ``curated`` and ``reports`` hold one dataset per name, replaced by each run.  Alerts
    go to ``outbox`` and from there to ``topic``; messages are known by run time (by
    default the end of the reporting day) and text, so a run that is repeated, or
    resumed after a failure, queues and publishes only what is missing.  Each step reads
    what the steps before it have written.  Without a ``target`` each run has a new folder.

    Returns ``kind, name, row_count`` per dataset, report and alert job.
    """
    base = (target or run_folder(spark, "nightly_run")).rstrip("/")
    stamp = dt.datetime.fromisoformat(run_time or f"{as_of} 23:59:59")
    done = [("dataset", row["table_name"], row["row_count"])
            for row in publishing.curate_tables(spark, source_dir, f"{base}/curated").collect()]
    curated = {name: exact_money(spark.read.parquet(f"{base}/curated/{name}")) for name in CURATED}

    def write(report: tuple[str, DataFrame]) -> tuple[str, str, int]:
        name, rows = report
        path = f"{base}/reports/{name}"
        rows.write.mode("overwrite").parquet(path)
        return "report", name, spark.read.schema(rows.schema).parquet(path).count()

    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        done += pool.map(write, business_reports(curated, as_of).items())

    outbox = f"{base}/outbox"
    dispatches: dict[str, Callable[[], DataFrame]] = {
        "low_stock_alert_dispatch": lambda: alerts.low_stock_alert_dispatch(spark, source_dir, outbox, stamp),
        "weekend_risk_alert_dispatch": lambda: alerts.weekend_risk_alert_dispatch(spark, source_dir, outbox, stamp, as_of),
        "revenue_target_alert_dispatch": lambda: alerts.revenue_target_alert_dispatch(spark, source_dir, outbox, stamp, as_of),
    }
    done += [("alert", name, dispatch().count()) for name, dispatch in dispatches.items()]
    relay_to_parquet(spark, outbox, f"{base}/topic", f"{base}/dead_letters", f"{base}/relay_progress")
    return spark.createDataFrame(done, "kind string, name string, row_count bigint")
