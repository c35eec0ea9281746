"""Intermediate tables of the corpus jobs, in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from retailflow.session import run_folder


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage: what follows reads the files, also after an executor is lost.
    """
    spark = table.sparkSession
    path = run_folder(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
