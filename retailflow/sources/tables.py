"""Reading the raw extracts.

Each table is one Parquet dataset named after the table under a source folder.
Reads are lazy: columns and filters chosen later reach the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    """Where extract ``name`` lives under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw extract as a DataFrame."""
    return spark.read.parquet(table_path(source_dir, name))


def read_tables(spark: SparkSession, source_dir: str,
                names: Iterable[str]) -> dict[str, DataFrame]:
    """Several raw extracts, keyed by table name."""
    return {n: read_table(spark, source_dir, n) for n in names}
