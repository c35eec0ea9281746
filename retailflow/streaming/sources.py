"""Streaming reads of a landing folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from retailflow.schemas import SCHEMAS

# Run until the files present at start are processed, then stop.
AVAILABLE_NOW = {"availableNow": True}


def read_stream(spark: SparkSession, folder: str, table: str,
                max_files: int = 10) -> DataFrame:
    """A table's landing folder as a stream, at most ``max_files`` files per batch.

    Files are taken in arrival (modification time) order with the table's declared
    schema, so no inference runs and a file with another layout fails loudly.
    """
    return (spark.readStream.schema(SCHEMAS[table])
            .option("maxFilesPerTrigger", max_files).parquet(folder))


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
          name: str | None = None, spark: SparkSession | None = None,
          state_partitions: int | None = None) -> StreamingQuery:
    """Start a query with its checkpoint and trigger (default: process what is there).

    ``state_partitions`` sets how many partitions a stateful query keeps its state
    in.  A query works on its own copy of the session from the moment it starts,
    so the setting is applied only around the start and the caller's session is
    left as it was; a restart from an existing checkpoint keeps the count stored
    there.
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))
    if name:
        writer = writer.queryName(name)
    if spark is None or state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def run_to_end(query: StreamingQuery) -> None:
    """Block until the query stops; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
