"""Tables that a stream writes batch by batch, safe to replay.

* Append tables have one ``batch_id=<n>`` folder per batch with the rows it added
  (merged orders, published messages).  A replayed batch rewrites its own folder.
* Small keyed tables (newest stock, current alerts) are written whole after each batch,
  to two folders in turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.utils import AnalysisException

from retailflow.sources.files import path_exists

BATCH = "batch_id"
# Set in the rows of a table version, but not in the one that ends it.
ROW = "_is_row"
# Folder value Spark uses for a NULL partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def batch_path(path: str, batch_id: int) -> str:
    """The folder of one batch."""
    return f"{path.rstrip('/')}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int,
                partition_by: tuple[str, ...] = ()) -> None:
    """Write (or on replay, rewrite) the folder of one batch."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(path, batch_id))


def versions(spark: SparkSession, path: str) -> dict[int, str]:
    """The folders of a two-version table by the batch that wrote them."""
    found = {}
    for slot in range(2):
        folder = f"{path.rstrip('/')}/slot={slot}"
        if path_exists(spark, folder):
            batch = spark.read.parquet(folder).agg(F.max(BATCH)).first()[0]
            if batch is not None:
                found[batch] = folder
    return found


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a whole small table after batch ``batch_id``, in place of the version before the last.

    The version that the batch built on stays as it is, so a batch that fails can be
    replayed from it, and never more than two versions exist.  Every version ends with a
    row that holds only the batch number, so an empty table is known by it too.
    """
    spark = df.sparkSession
    earlier = [batch for batch in versions(spark, path) if batch < batch_id]
    kept = versions(spark, path)[max(earlier)] if earlier else ""
    slot = 1 if kept.endswith("slot=0") else 0
    last = spark.createDataFrame([(batch_id,)], f"{BATCH} bigint")
    (df.withColumn(BATCH, F.lit(batch_id).cast("bigint")).withColumn(ROW, F.lit(True))
     .unionByName(last, allowMissingColumns=True)
     .write.mode("overwrite").parquet(f"{path.rstrip('/')}/slot={slot}"))


def read_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest version, or the newest from before a batch; None if there is none."""
    found = {batch: folder for batch, folder in versions(spark, path).items() if before is None or batch < before}
    if not found:
        return None
    return spark.read.parquet(found[max(found)]).filter(ROW).drop(BATCH, ROW)


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """All rows of an append table."""
    return spark.read.parquet(path).drop(BATCH)


def write_keyed_batch(df: DataFrame, path: str, key: str, batch_id: int) -> None:
    """Write one batch into ``<path>/<key>=<value>/batch_id=<n>`` folders.

    Dynamic partition overwrite replaces only the (value, batch) folders this
    batch writes, so a replay rewrites exactly its own rows.
    """
    (df.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(key, BATCH).parquet(path))


def read_keyed(spark: SparkSession, path: str, key: str, values: list,
               batch_glob: str = "*") -> DataFrame | None:
    """Rows of a keyed batch table under the given key values only.

    Only the named ``<key>=<value>`` folders are listed, never the whole table.
    Returns None when none of them exists yet.
    """
    names = sorted({NULL_PARTITION if v is None else str(v) for v in values})
    if not names:
        return None
    pattern = f"{path.rstrip('/')}/{key}={{{','.join(names)}}}/{BATCH}={batch_glob}"
    try:
        return spark.read.option("basePath", path).parquet(pattern)
    except AnalysisException:
        return None


def replace_parts(df: DataFrame, path: str, key: str) -> None:
    """Replace the ``<path>/<key>=<value>`` folders of the key values that ``df`` holds."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(key).parquet(path))
