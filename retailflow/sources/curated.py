"""Publishing the curated datasets and loading validated extracts."""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from retailflow.operators import curation as cur
from retailflow.operators.quality import apply_defaults, violating_rows
from retailflow.schemas import SCHEMAS, SOURCE_TABLES
from retailflow.sources.files import path_exists, read_csv_table
from retailflow.sources.tables import table_path

CURATED = ("skus", "discounts", "items", "orders", "inventory", "stores")

log = logging.getLogger(__name__)


def write_curated(spark: SparkSession, sources: dict[str, DataFrame], base_path: str,
                  keep_undiscounted: bool = False, parallel_writes: int = 4) -> DataFrame:
    """The whole curation run: replace the six curated datasets under ``base_path``.

    Datasets that do not depend on each other are written as concurrent Spark
    jobs (up to ``parallel_writes`` at a time), so small dimension writes do not
    wait behind the large ones.  ``items`` is written before ``orders`` and the
    order totals are computed from the written copy, so the order-line lineage
    (scan, clean, two joins) runs once.  Returns ``table_name, row_count`` read
    back from the written datasets.
    """
    base = base_path.rstrip("/")
    paths = {n: f"{base}/{n}" for n in CURATED}
    skus = cur.clean_skus(sources["menu_skus"])
    discounts = cur.clean_discounts(sources["promo_codes"])
    items = cur.curated_items(sources["order_lines"], skus, discounts, keep_undiscounted)
    inventory = cur.value_inventory(cur.clean_inventory(sources["stock_logs"]), skus)

    def write(name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(paths[name])

    def write_orders() -> None:
        write("items", cur.published(items))
        # Line values carry exactly two decimals, so the written doubles convert
        # back to the same decimals and the order totals stay exact sums.
        written = spark.read.parquet(paths["items"]).select(
            "order_id",
            F.col("item_total").cast(T.DecimalType(21, 2)).alias("item_total"),
            F.col("line_discount_amount").cast(T.DecimalType(5, 2))
            .alias("line_discount_amount"))
        totals = cur.order_totals(written)
        orders = cur.attach_order_totals(cur.clean_orders(sources["order_headers"]), totals)
        write("orders", cur.published(orders))

    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        pending = [pool.submit(write_orders),
                   pool.submit(write, "inventory", cur.published(inventory)),
                   pool.submit(write, "skus", cur.published(skus)),
                   pool.submit(write, "discounts", cur.published(discounts)),
                   pool.submit(write, "stores", sources["store_managers"])]
        for done in pending:
            done.result()
    return curated_counts(spark, base)


def curated_counts(spark: SparkSession, base_path: str) -> DataFrame:
    """``table_name, row_count`` of the six curated datasets (Parquet footers only)."""
    out = None
    for n in CURATED:
        c = (spark.read.parquet(f"{base_path.rstrip('/')}/{n}")
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count"))
        out = c if out is None else out.unionByName(c)
    return out


def load_tables(spark: SparkSession, source_dir: str, target_dir: str,
                names: tuple[str, ...] = SOURCE_TABLES, fmt: str = "parquet",
                load_time: dt.datetime | None = None) -> DataFrame:
    """Load the extracts, parents first, each all or nothing.

    Each extract is read with its declared schema (``fmt="parquet"``:
    ``<table>.parquet``; ``fmt="csv"``: a headed ``<table>.csv`` bound by column
    name, with absent columns filled with the table's defaults: load time, no
    discount, a unique row id).  It is then validated (required columns, length
    limits, repeated keys, references to parents that loaded); only a table with
    no violating row is written, to a new folder ``<target_dir>/<table>``.  A
    rejected, unreadable or missing table does not stop the others; rows that refer to
    a table that did not load are violations.  Returns
    ``table_name, status, row_count``.
    """
    load_time = load_time or dt.datetime.now().replace(tzinfo=None)
    loaded: dict[str, DataFrame] = {}
    report = []
    for name in names:
        parents = {p: loaded.get(p, spark.createDataFrame([], SCHEMAS[p]))
                   for p in SOURCE_TABLES if p != name}
        out = f"{target_dir.rstrip('/')}/{name}"
        rows = None
        try:
            df = _read_extract(spark, source_dir, name, fmt, load_time)
            if df is None:
                log.warning("extract %s is missing; not loaded", name)
                report.append((name, "rejected", None))
                continue
            # Ids filled in from defaults must be written once: validate the stored copy.
            staged = df.checkpoint() if fmt == "csv" else df
            rows = staged.count()
            clean = violating_rows(staged, name, parents).limit(1).count() == 0
            if clean:
                staged.write.mode("errorifexists").parquet(out)
        except (PySparkException, Py4JJavaError) as error:
            log.warning("extract %s can't be read; not loaded: %s", name, str(error).splitlines()[0])
            report.append((name, "rejected", rows))
            continue
        if clean:
            loaded[name] = spark.read.parquet(out)
            report.append((name, "loaded", rows))
        else:
            log.warning("extract %s breaks a declared rule; not loaded", name)
            report.append((name, "rejected", rows))
    return spark.createDataFrame(report, "table_name string, status string, row_count bigint")


def _read_extract(spark: SparkSession, source_dir: str, name: str, fmt: str,
                  load_time: dt.datetime) -> DataFrame | None:
    base = source_dir.rstrip("/")
    if fmt == "parquet":
        path = table_path(source_dir, name)
        return spark.read.schema(SCHEMAS[name]).parquet(path) if path_exists(spark, path) else None
    if fmt == "csv":
        try:
            raw = read_csv_table(spark, f"{base}/{name}.csv", name)
            raw.schema
        except AnalysisException:
            return None
        return apply_defaults(raw, name, load_time)
    raise ValueError(f"unknown extract format {fmt!r}")
