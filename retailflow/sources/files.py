"""CSV extracts, published Parquet datasets, JDBC tables and the catalog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from retailflow.schemas import SCHEMAS


def read_csv_table(spark: SparkSession, path: str, table: str, multi_line: bool = False) -> DataFrame:
    """Read a headed CSV extract and bind its columns by header name to ``table``'s types.

    Every field is read as text and then cast by name, so the file's column order
    does not matter and a file may hold a subset of the columns (in declared
    order on output).  An empty field is NULL; a value that does not fit its type
    fails the read.  A quote inside a quoted field is doubled.  multi_line: whether
    fields may hold line breaks; such a file is read by a single task.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("mode", "FAILFAST").option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).option("escape", '"')
           .option("multiLine", multi_line).csv(path))
    present = set(raw.columns)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                        for f in SCHEMAS[table].fields if f.name in present])


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV dataset; NULL and '' both become an empty field.

    Surrounding spaces are kept (Spark's CSV writer trims them unless told not
    to) and timestamps keep their microseconds.  An existing ``path`` is an
    error: nothing already there is replaced.
    """
    (df.write.mode("errorifexists").option("header", True).option("emptyValue", "").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))


def publish_parquet(tables: Mapping[str, DataFrame], base_path: str) -> dict[str, str]:
    """Replace each dataset in full, one folder per table under ``base_path``."""
    paths = {}
    for name, df in tables.items():
        path = f"{base_path.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                properties: Mapping[str, str] | None = None) -> None:
    """Append rows to a relational table in batches of ``batch_size`` rows.

    Spark's JDBC writer creates the table when absent and commits per partition,
    so each executor task streams its rows in ``batch_size`` inserts.
    """
    (df.write.mode("append").option("batchsize", batch_size)
     .jdbc(url, table, properties=dict(properties or {})))


def read_source_table(spark: SparkSession, name: str, column: str | None = None, lower_bound: int = 0,
                      upper_bound: int = 0, num_partitions: int = 1, url: str | None = None,
                      properties: Mapping[str, str] | None = None) -> DataFrame:
    """Full parallel scan of a source table, in ``num_partitions`` ranges of a whole-number ``column``.

    The ranges divide the numbers from ``lower_bound`` to ``upper_bound`` evenly; rows
    outside the bounds belong to the first or last range and rows without a number to the
    first.  Bounds and count never change which rows are read.

    With ``url`` the table is read from a relational database, one query per range.
    Otherwise it comes from the session catalog: files are scanned in parallel anyway, and
    the rows are dealt out so that each partition of the result is one range.  Without a
    ``column`` the catalogued table is read as it is stored.
    """
    if url is not None:
        return spark.read.jdbc(url, name, column=column, lowerBound=lower_bound, upperBound=upper_bound,
                               numPartitions=num_partitions, properties=dict(properties or {}))
    table = spark.table(name)
    if column is None:
        return table
    width = max(-(-(upper_bound - lower_bound) // num_partitions), 1)
    number = F.floor((F.col(column).cast("decimal(38,0)") - F.lit(lower_bound)) / F.lit(width))
    within = F.greatest(F.lit(0), F.least(F.lit(num_partitions - 1), F.coalesce(number, F.lit(0)))).cast("int")
    return table.repartitionById(num_partitions, within)


def register_tables(spark: SparkSession, database: str, location: str,
                    tables: Mapping[str, str], views: Mapping[str, str]) -> DataFrame:
    """Create ``database`` if absent and make tables and views queryable by name.

    ``tables`` maps a name to a Parquet folder, registered as an external table in
    the database (re-pointed if it already exists); ``views`` maps a name to the
    SQL text of a view, kept in the database and worked out when read.  Running it again gives the same names and no error.
    Returns ``table_name, is_view`` per registered name.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_quoted(location)}")
    for name, path in tables.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` USING parquet "
                  f"LOCATION {_quoted(path)}")
        spark.sql(f"ALTER TABLE `{database}`.`{name}` SET LOCATION {_quoted(path)}")
        spark.sql(f"REFRESH TABLE `{database}`.`{name}`")
    for name, text in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {text}")
    rows = [(n, False) for n in tables] + [(n, True) for n in views]
    return spark.createDataFrame(rows, "table_name string, is_view boolean")


def _quoted(text: str) -> str:
    """A SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def export_query(spark: SparkSession, sql: str, out_path: str) -> str:
    """Run ``sql`` over the registered tables and store the result as headed CSV.

    Errors are not swallowed: a bad statement, an existing ``out_path`` or a
    failed write raises.
    """
    result = spark.sql(sql)
    write_csv(result, out_path)
    return out_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet dataset can be read at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
