"""Keep the curated datasets up to date from newly arrived rows only.

Each run takes in the rows that arrived since the run before and leaves the six datasets as a
full curation of all rows so far would write them.  Rows only ever go to folders of their own
run, and the days of orders that a run touches are built anew from these, so a run that failed
half-way can be repeated.  A change of the menu or of the promotion codes applies to new rows;
curate in full to apply it to old ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.columns import timestamp_ntz
from retailflow.operators import curation as cur
from retailflow.sources.files import path_exists
from retailflow.streaming.versions import replace_parts

RUN, DAY = "run", "order_date"
# Taken as the end of a run without one.
NO_END = dt.datetime(9999, 1, 1)


def finished_runs(spark: SparkSession, base_path: str) -> list[dt.datetime]:
    """The ends of all finished runs, in order."""
    path = f"{base_path}/_runs"
    if not path_exists(spark, path):
        return []
    return [row["until"] for row in spark.read.parquet(path).orderBy(RUN).collect()]


def read_curated(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """A curated dataset as a full curation writes it."""
    return spark.read.parquet(f"{base_path}/{name}").drop(RUN, DAY)


def curate_arrivals(spark: SparkSession, sources: dict[str, DataFrame], base_path: str,
                    until: dt.datetime | None = None, line_delay: dt.timedelta = dt.timedelta(days=1)) -> None:
    """Take in orders and stock readings that arrived before ``until``, and lines up to ``line_delay`` earlier.

    Rows of earlier runs are not read from the sources again; the arrival range is pushed to
    the scans.  Repeating a finished run does nothing.  Menu, codes and contacts are replaced.

    Orders are laid out by day.  A run rewrites the days that have new orders or whose orders
    have new lines.  It looks for the latter among the orders of earlier runs, from the ids alone.
    Lines are added up per order before they meet the orders of these days.
    """
    base, until = base_path.rstrip("/"), until or NO_END
    ends = finished_runs(spark, base)
    if ends and ends[-1] >= until:
        return
    run = len(ends) + 1

    def arrived(name: str, delay: dt.timedelta = dt.timedelta()) -> DataFrame:
        rows = sources[name]
        if ends:
            rows = rows.filter(F.col("created_at") >= timestamp_ntz(ends[-1] - delay))
        return rows if until == NO_END else rows.filter(F.col("created_at") < timestamp_ntz(until - delay))

    skus, discounts = cur.clean_skus(sources["menu_skus"]), cur.clean_discounts(sources["promo_codes"])
    for name, rows in (("skus", cur.published(skus)), ("discounts", cur.published(discounts)), ("stores", sources["store_managers"])):
        rows.write.mode("overwrite").parquet(f"{base}/{name}")
    items = cur.curated_items(arrived("order_lines", line_delay), skus, discounts)
    inventory = cur.value_inventory(cur.clean_inventory(arrived("stock_logs")), skus)
    headers = cur.clean_orders(arrived("order_headers")).withColumn(DAY, F.to_date("order_time"))
    for name, rows in (("items", cur.published(items)), ("inventory", cur.published(inventory)), ("_headers", headers)):
        rows.write.mode("overwrite").parquet(f"{base}/{name}/{RUN}={run}")

    lines = cur.exact_money(spark.read.parquet(f"{base}/items"))
    orders = spark.read.parquet(f"{base}/_headers")
    is_new = F.col(RUN) == run
    touched = orders.filter(is_new)
    if ends:
        late = lines.filter(is_new).select("order_id").distinct()
        touched = touched.unionByName(orders.filter(~is_new).join(late, "order_id", "left_semi"))
    days = [row[DAY] for row in touched.select(DAY).distinct().collect()]
    rebuilt, totals = orders.filter(F.col(DAY).isin(days)), cur.order_totals(lines)
    rows = cur.published(cur.attach_order_totals(rebuilt, totals)).withColumn(DAY, F.to_date("order_time"))
    replace_parts(rows.hint("rebalance", DAY), f"{base}/orders", DAY)

    (spark.createDataFrame([(until,)], "until timestamp_ntz")
     .write.mode("overwrite").parquet(f"{base}/_runs/{RUN}={run}"))
