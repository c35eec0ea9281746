"""Data-quality and whole-table jobs over a folder of raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators import quality as q
from retailflow.operators.curation import clean_discounts, clean_skus
from retailflow.schemas import SOURCE_TABLES
from retailflow.session import run_folder
from retailflow.sources.curated import load_tables
from retailflow.sources.tables import read_table, read_tables

# Deletions applied by propagate_deletes: orders before this date, a retired code
# and a SKU (refused while anything names it).
DELETE_ORDERS_BEFORE = "2023-11-08"
DELETE_CODES = ("RAIN4",)
DELETE_SKUS = ("SKU0001",)


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows stored in each of the five source tables."""
    return q.table_row_counts(read_tables(spark, source_dir, SOURCE_TABLES))


def orders_with_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders that have at least one line."""
    return q.orders_with_items(read_table(spark, source_dir, "order_headers"),
                               read_table(spark, source_dir, "order_lines"))


def inventory_log_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings per store for the first five stores."""
    return q.inventory_log_counts(read_table(spark, source_dir, "stock_logs"))


def column_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ruled column, rows breaking its NOT NULL rule or its length limit."""
    return q.all_column_violations(read_tables(spark, source_dir, SOURCE_TABLES))


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary-key values that are NULL or repeated, per source table."""
    return q.all_duplicate_keys(read_tables(spark, source_dir, SOURCE_TABLES))


def orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows whose foreign key matches no parent row."""
    return q.all_orphan_rows(read_tables(spark, source_dir, SOURCE_TABLES))


def propagate_deletes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines left after deleting early orders, a retired code and a used SKU."""
    outcome = q.propagate_deletes(read_tables(spark, source_dir, SOURCE_TABLES),
                                  DELETE_ORDERS_BEFORE, DELETE_CODES, DELETE_SKUS)
    return outcome.order_lines


def quarantine_invalid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge every order line; write clean and quarantined lines; return id and reason.

    Both tables come from one pass, as the folders ``clean=true`` and ``clean=false``.
    """
    t = read_tables(spark, source_dir, SOURCE_TABLES)
    judged = q.quarantine_invalid_rows(t["order_lines"], t["order_headers"], t["menu_skus"],
                                       t["promo_codes"])
    out = f"{run_folder(spark, 'quarantine_invalid_rows')}/order_lines"
    (judged.withColumn("clean", F.col("reason").isNull())
     .write.mode("errorifexists").partitionBy("clean").parquet(out))
    return spark.read.parquet(out).select("id", "reason")


def load_source_extracts(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Validate and load the five extracts, parents first, each all or nothing."""
    return load_tables(spark, source_dir, target or run_folder(spark, "load_source_extracts"))


def curation_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which order lines curation keeps, drops or counts twice, per entry date."""
    return q.curation_audit(read_table(spark, source_dir, "order_lines"),
                            clean_skus(read_table(spark, source_dir, "menu_skus")),
                            clean_discounts(read_table(spark, source_dir, "promo_codes")))
