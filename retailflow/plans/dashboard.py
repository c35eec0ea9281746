"""Dashboard, basket and customer jobs over a folder of raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.operators import curation as cur
from retailflow.operators import customers, dashboard
from retailflow.sources.tables import read_table


def kpi_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, customers, units and net sales by day, store and category, with all totals."""
    return dashboard.kpi_dashboard(read_table(spark, source_dir, "order_headers"),
                                   read_table(spark, source_dir, "order_lines"),
                                   cur.clean_skus(read_table(spark, source_dir, "menu_skus")))


def items_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of menu items that share a basket, with support, confidence and lift."""
    return dashboard.items_bought_together(read_table(spark, source_dir, "order_lines"),
                                           read_table(spark, source_dir, "menu_skus"))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of each first-order week who order again in later weeks."""
    return customers.customer_retention(read_table(spark, source_dir, "order_headers"))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer scored by how recently, how often and for how much they ordered."""
    return customers.customer_segments(read_table(spark, source_dir, "order_headers"))


def promotion_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, sales, discount, new and returning customers per promotion code."""
    return customers.promotion_performance(read_table(spark, source_dir, "order_headers"),
                                           read_table(spark, source_dir, "order_lines"))
