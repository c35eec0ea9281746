"""Curation runs, table registration and query export over a folder of raw extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.schemas import SOURCE_TABLES
from retailflow.session import run_folder
from retailflow.sources.curated import CURATED, write_curated
from retailflow.sources import files, incremental
from retailflow.sources.tables import read_table, read_tables, table_path

CURATION_INPUTS = ("menu_skus", "promo_codes", "order_headers", "order_lines", "stock_logs",
                   "store_managers")
DATABASE = "retail"
# Ranges that read_source_table cuts a table into: at least so many, and of about so many rows.
LEAST_RANGES, RANGE_ROWS = 8, 1_000_000
# Ends of the runs that incremental_curation makes; the last one takes in all the rest.
ARRIVAL_RUNS = (dt.datetime(2023, 12, 1), dt.datetime(2024, 1, 1), None)
# The column whose sum is reported per curated dataset.
AMOUNTS = {"orders": "order_total", "items": "item_total", "inventory": "stock_value"}

# Report exported by export_query_result: revenue per category over curated lines.
EXPORT_SQL = ("SELECT category, sum(item_total) AS revenue, count(*) AS line_rows "
              "FROM {database}.items GROUP BY category ORDER BY revenue DESC")

# Views over the raw extracts: newest readings with their stock status, and order lines with
# their order and menu item.
VIEWS = {
    "low_inventory_view": """
SELECT r.store_id, r.sku_id, m.item_name, m.category, r.current_stock, r.restock_threshold, r.log_time,
       CASE WHEN r.current_stock <= r.restock_threshold THEN 'CRITICAL'
            WHEN r.current_stock <= r.restock_threshold * 1.2 THEN 'LOW' ELSE 'NORMAL' END AS stock_status
FROM {stock_logs} r
JOIN (SELECT store_id, sku_id, max(log_time) AS newest FROM {stock_logs} GROUP BY store_id, sku_id) n
  ON r.store_id = n.store_id AND r.sku_id = n.sku_id AND r.log_time = n.newest
JOIN {menu_skus} m ON r.sku_id = m.sku_id""",
    "order_analytics_view": """
SELECT o.order_id, o.customer_id, o.store_id, o.order_time, dayofweek(o.order_time) AS day_of_week,
       hour(o.order_time) AS hour_of_day, o.total_amount, l.sku_id, m.item_name, m.category, l.quantity,
       l.unit_price, l.discount_code, l.discount_amount,
       CAST(l.quantity * l.unit_price - l.discount_amount AS DOUBLE) AS item_total
FROM {order_headers} o JOIN {order_lines} l ON o.order_id = l.order_id JOIN {menu_skus} m ON l.sku_id = m.sku_id""",
}


def curate_tables(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Build and write the six curated datasets; one row count per dataset.

    A later run to the same ``target`` replaces them; without one, each run has a new folder.
    """
    sources = read_tables(spark, source_dir, CURATION_INPUTS)
    return write_curated(spark, sources, target or f"{run_folder(spark, 'curate_tables')}/curated")


def incremental_curation(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Build the curated datasets in three runs, each from the rows that arrived since the last.

    Returns ``run, table_name, row_count, amount`` after each run.  With a ``target`` that
    finished runs have filled, only what they lack is taken in.
    """
    sources = read_tables(spark, source_dir, CURATION_INPUTS)
    base = target or f"{run_folder(spark, 'incremental_curation')}/curated"
    report = []
    for run, until in enumerate(ARRIVAL_RUNS, 1):
        incremental.curate_arrivals(spark, sources, base, until)
        for name in CURATED:
            amount = F.sum(F.col(AMOUNTS[name]).cast("decimal(21,2)")) if name in AMOUNTS else F.lit(None)
            row = incremental.read_curated(spark, base, name).agg(F.count(F.lit(1)).alias("rows"), amount.cast("double").alias("amount")).first()
            report.append((run, name, row["rows"], row["amount"]))
    return spark.createDataFrame(report, "run int, table_name string, row_count bigint, amount double")


def _register(spark: SparkSession, source_dir: str, database: str, target: str | None = None) -> DataFrame:
    base = target or run_folder(spark, "register_tables")
    write_curated(spark, read_tables(spark, source_dir, CURATION_INPUTS), f"{base}/curated")
    tables = {n: f"{base}/curated/{n}" for n in CURATED}
    paths = {n: f"parquet.`{table_path(source_dir, n)}`" for n in SOURCE_TABLES}
    views = {name: text.format(**paths) for name, text in VIEWS.items()}
    return files.register_tables(spark, database, f"{base}/{database}.db", tables, views)


def register_tables(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Curate, then make the six datasets and two analytic views queryable by name."""
    return _register(spark, source_dir, DATABASE, target)


def export_query_result(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curate and register, run a report over the registered tables, store it as CSV.

    Returns the stored CSV read back (all text, with its header).
    """
    _register(spark, source_dir, DATABASE)
    out = f"{run_folder(spark, 'export_query_result')}/result"
    files.export_query(spark, EXPORT_SQL.format(database=DATABASE), out)
    return spark.read.option("header", True).csv(out)


def read_source_table(spark: SparkSession, source_dir: str, num_partitions: int | None = None) -> DataFrame:
    """Catalogue the order lines extract and read it back in full, in even ranges of ``id``.

    num_partitions: number of ranges; by default as many as keep a range near RANGE_ROWS rows.
    """
    lines = read_table(spark, source_dir, "order_lines")
    lines.createOrReplaceTempView("source_order_lines")
    bounds = lines.agg(F.min("id").alias("least"), F.max("id").alias("most"), F.count(F.lit(1)).alias("rows")).first()
    ranges = int(num_partitions or max(LEAST_RANGES, -(-bounds["rows"] // RANGE_ROWS)))
    return files.read_source_table(spark, "source_order_lines", "id", bounds["least"] or 0, (bounds["most"] or 0) + 1, ranges)
