"""Stock jobs over a folder of raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.columns import day_start
from retailflow.operators import curation as cur
from retailflow.operators import forecast, sales, stockouts
from retailflow.operators import inventory as inv
from retailflow.sources.tables import read_table

AS_OF = "2024-01-30"
# First day of the forecast: the last full week before the end of the extracts.
FORECAST_FROM = "2024-01-24"


def latest_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings at the newest log time of each store and SKU, ties kept."""
    return inv.latest_inventory(read_table(spark, source_dir, "stock_logs"))


def low_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest stock with item details and CRITICAL / LOW / NORMAL status."""
    return inv.low_inventory(read_table(spark, source_dir, "stock_logs"),
                             read_table(spark, source_dir, "menu_skus"))


def low_stock_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Critical and low stock per store and SKU, addressed to the store's contact."""
    return inv.low_stock_alerts(read_table(spark, source_dir, "stock_logs"),
                                read_table(spark, source_dir, "menu_skus"),
                                read_table(spark, source_dir, "store_managers"))


def low_stock_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store contact, the number of critical and of low SKUs."""
    return inv.low_stock_digest(low_stock_alerts(spark, source_dir))


def weekend_stock_risk(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Pairs whose stock is below last weekend's average daily units."""
    return inv.weekend_stock_risk(read_table(spark, source_dir, "order_headers"),
                                  read_table(spark, source_dir, "order_lines"),
                                  read_table(spark, source_dir, "stock_logs"), as_of)


def latest_stock_value_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store: stocked SKUs, units and list-price value at the newest readings."""
    skus = cur.clean_skus(read_table(spark, source_dir, "menu_skus"))
    return inv.latest_stock_value_by_store(read_table(spark, source_dir, "stock_logs"), skus)


def stock_snapshot_history(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """End-of-day stock per store and SKU, carried forward up to the reporting date."""
    return inv.stock_snapshot_history(read_table(spark, source_dir, "stock_logs"), as_of)


def stock_cover_days(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Days of stock cover per store and SKU at the reporting date (last seven days' sales)."""
    return inv.stock_cover_days(read_table(spark, source_dir, "order_headers"),
                                read_table(spark, source_dir, "order_lines"),
                                read_table(spark, source_dir, "stock_logs"), as_of)


def stock_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each change of stock between two readings beside the units sold in between."""
    return stockouts.stock_reconciliation(read_table(spark, source_dir, "order_headers"),
                                          read_table(spark, source_dir, "order_lines"),
                                          read_table(spark, source_dir, "stock_logs"))


def stockout_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each store ran out of each item and when it was back in stock."""
    return stockouts.stockout_periods(read_table(spark, source_dir, "stock_logs"))


def demand_forecast(spark: SparkSession, source_dir: str, as_of: str = FORECAST_FROM, days: int = 7) -> DataFrame:
    """Expected units per store, SKU and day for the week from ``as_of`` on."""
    headers = read_table(spark, source_dir, "order_headers").filter(F.col("order_time") < day_start(as_of))
    units = sales.daily_sku_units(headers, read_table(spark, source_dir, "order_lines"))
    return forecast.demand_forecast(units, as_of, int(days))


def stockout_lost_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue each store lost on each item while it was out of stock."""
    return stockouts.stockout_lost_sales(stock_reconciliation(spark, source_dir),
                                         cur.clean_skus(read_table(spark, source_dir, "menu_skus")))


def restock_thresholds(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Restock thresholds that cover a day's sales on 95% of days, beside those in use."""
    headers = read_table(spark, source_dir, "order_headers").filter(F.col("order_time") < day_start(as_of))
    return stockouts.restock_thresholds(sales.daily_sku_units(headers, read_table(spark, source_dir, "order_lines")),
                                        read_table(spark, source_dir, "stock_logs"),
                                        cur.clean_skus(read_table(spark, source_dir, "menu_skus")), as_of)
