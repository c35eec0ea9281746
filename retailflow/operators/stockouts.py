"""What happened between stock readings: sales, deliveries, losses and stock-outs.

A reading counts when its store and stock are known; of several at one time for a
store and SKU, the one with the greatest id counts.  Work on a store and SKU is done
day by day first and only daily results meet in one task, so that a busy pair doesn't
hold up the others.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.columns import as_double, store_number
from retailflow.operators.inventory import newest_readings
from retailflow.operators.sales import distinct_lines

PAIR = ("store_id", "sku_id")
# Losses below this many units are rounding errors.
LEAST_LOSS = 1e-6


def stock_readings(stock_logs: DataFrame) -> DataFrame:
    """One reading ``(store_id, sku_id, at, day, stock)`` per store, SKU and time."""
    return (stock_logs.filter(F.col("store_id").isNotNull() & F.col("current_stock").isNotNull())
            .groupBy(*PAIR, F.col("log_time").alias("at"))
            .agg(F.max(F.struct("id", "current_stock"))["current_stock"].alias("stock"))
            .withColumn("day", F.to_date("at")))


def timed_sales(order_headers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Units sold per store, SKU and order time; identical repeated rows count once."""
    headers = order_headers.select("order_id", "order_time", "store_id").distinct()
    return (distinct_lines(order_lines).select("order_id", "sku_id", "quantity")
            .join(headers, "order_id", "inner")
            .groupBy(store_number("store_id").alias("store_id"), "sku_id", F.col("order_time").alias("at"))
            .agg(F.sum("quantity").alias("units"))
            .filter(F.col("store_id").isNotNull())
            .withColumn("day", F.to_date("at")))


def stock_reconciliation(order_headers: DataFrame, order_lines: DataFrame, stock_logs: DataFrame) -> DataFrame:
    """Each change of stock between two readings beside the units sold in between.

    One row per reading with an earlier one for its store and SKU.  Sales after the
    earlier reading and up to the later one count.  ``unexplained`` is what sales
    don't explain: positive for a delivery, negative for a loss.

    Readings and sales are merged into one timeline, on which sales add up through
    each day.  The difference of that sum between two readings is what was sold
    between them; across days the totals of the days are added.
    """
    events = (stock_readings(stock_logs).withColumn("is_reading", F.lit(True))
              .unionByName(timed_sales(order_headers, order_lines).withColumn("is_reading", F.lit(False)),
                           allowMissingColumns=True))
    in_order = Window.partitionBy(*PAIR, "day").orderBy("at", "is_reading")
    so_far = F.coalesce(F.sum("units").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0))
    marks = (events.withColumn("sold", so_far)
             .withColumn("closes_day", F.lead("at").over(in_order).isNull())
             .filter(F.col("is_reading") | F.col("closes_day"))
             .checkpoint())

    reading = F.struct("at", "stock", "sold")
    within = (marks.filter("is_reading")
              .withColumn("before", F.lag(reading).over(Window.partitionBy(*PAIR, "day").orderBy("at")))
              .filter(F.col("before").isNotNull())
              .select(*PAIR, "before", reading.alias("now")))

    days = marks.groupBy(*PAIR, "day").agg(
        F.max(F.when(F.col("closes_day"), F.col("sold"))).alias("day_units"),
        F.min(F.when(F.col("is_reading"), reading)).alias("first"),
        F.max(F.when(F.col("is_reading"), reading)).alias("last"))
    earlier_days = (Window.partitionBy(*PAIR).orderBy("day").rowsBetween(Window.unboundedPreceding, -1))

    def overall(side: str) -> F.Column:
        """A reading with all units sold up to it, earlier days too."""
        return F.when(F.col(side).isNotNull(), F.struct(
            F.col(f"{side}.at").alias("at"), F.col(f"{side}.stock").alias("stock"),
            (F.col(f"{side}.sold") + F.col("earlier_units")).alias("sold")))

    across = (days.withColumn("earlier_units", F.coalesce(F.sum("day_units").over(earlier_days), F.lit(0)))
              .withColumn("before", F.last(overall("last"), ignorenulls=True).over(earlier_days))
              .filter(F.col("first").isNotNull() & F.col("before").isNotNull())
              .select(*PAIR, "before", overall("first").alias("now")))

    units = F.col("now.sold") - F.col("before.sold")
    return within.unionByName(across).select(
        *PAIR, F.col("before.at").alias("from_time"), F.col("now.at").alias("to_time"),
        F.col("before.stock").alias("previous_stock"), F.col("now.stock").alias("current_stock"),
        units.alias("units_sold"), (F.col("now.stock") - F.col("before.stock") + units).alias("unexplained"))


def stockout_periods(stock_logs: DataFrame) -> DataFrame:
    """When each store ran out of each item and when it was back in stock.

    A stock-out is a longest run of readings without stock.  ``back_at`` is the next
    reading, NULL while the item is still out.

    Runs are found within each day first; runs of the same kind that follow each other
    are then joined, so a pair's readings shrink to its changes before they meet.
    """
    def runs(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        """Merge neighbouring rows ``(since, is_out, readings)`` of the same kind."""
        in_order = Window.partitionBy(*keys).orderBy("since")
        changed = ~F.col("is_out").eqNullSafe(F.lag("is_out").over(in_order))
        return (rows.withColumn("_changed", changed.cast("int"))
                .withColumn("_run", F.sum("_changed").over(in_order))
                .groupBy(*keys, "_run")
                .agg(F.min("since").alias("since"), F.first("is_out").alias("is_out"), F.sum("readings").alias("readings")))

    readings = stock_readings(stock_logs).select(
        *PAIR, "day", F.col("at").alias("since"), (F.col("stock") <= 0).alias("is_out"), F.lit(1).alias("readings"))
    merged = runs(runs(readings, (*PAIR, "day")), PAIR)
    back = F.lead("since").over(Window.partitionBy(*PAIR).orderBy("since"))
    return (merged.withColumn("back_at", back).filter("is_out")
            .select(*PAIR, F.col("since").alias("out_from"), "back_at", "readings"))


def stockout_lost_sales(changes: DataFrame, skus: DataFrame) -> DataFrame:
    """Estimate the units and revenue each store lost on each item while it was out of stock.

    ``changes`` comes from :func:`stock_reconciliation`, ``skus`` is the clean menu.  From a
    reading without stock to the next reading an item is out of stock.  Lost are the units
    that would have sold at the rate of the time in stock, less those that sold anyway;
    unknown (NULL) for an item that was never in stock.
    """
    is_out = F.col("previous_stock") <= 0
    hours = F.timestamp_diff("MICROSECOND", "from_time", "to_time") / F.lit(3.6e9)
    pairs = (changes.groupBy(*PAIR)
             .agg(*[F.coalesce(F.sum(F.when(kind, value)), F.lit(0)).alias(name) for name, kind, value in (
                 ("hours_out", is_out, hours), ("hours_in", ~is_out, hours),
                 ("units_out", is_out, F.col("units_sold")), ("units_in", ~is_out, F.col("units_sold")))])
             .filter("hours_out > 0"))
    lost = F.try_divide(F.col("units_in").cast("double"), "hours_in") * F.col("hours_out") - F.col("units_out")
    return (pairs.join(skus.select("sku_id", "price"), "sku_id", "inner")
            .withColumn("lost_units", F.when(lost < LEAST_LOSS, 0.0).otherwise(lost))
            .select(*PAIR, "hours_out", "hours_in", "units_out", "units_in", "lost_units",
                    (F.col("lost_units") * as_double("price")).alias("lost_revenue")))


def restock_thresholds(daily_units: DataFrame, stock_logs: DataFrame, skus: DataFrame, as_of: dt.date | str,
                       days: int = 56, share: float = 0.95) -> DataFrame:
    """A restock threshold per store and item that covers a day's sales on most days, beside the one in use.

    ``daily_units`` is the sales series.  The threshold is the smallest whole number that
    sales don't exceed on at least ``share`` of the ``days`` dates before ``as_of``; dates
    without sales count as 0.  Pairs with sales on these dates or any reading are listed.

    Only the few highest days can exceed a threshold, so a pair's days are ranked and the
    first one below the cut is taken.
    """
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    exceeding = days - math.ceil(days * share - 1e-9)
    recent = daily_units.filter(
        F.col("store_id").isNotNull() & (F.col("order_date") >= F.lit(as_of - dt.timedelta(days=days)))
        & (F.col("order_date") < F.lit(as_of)))
    highest = F.sort_array(F.collect_list(F.greatest(F.coalesce("units", F.lit(0)), F.lit(0))), asc=False)
    sold = recent.groupBy(*PAIR).agg(F.coalesce(F.get(highest, F.lit(exceeding)), F.lit(0)).alias("recommended_threshold"))
    current = newest_readings(stock_logs).select(*PAIR, F.col("restock_threshold").alias("current_threshold"))
    return (sold.join(current, list(PAIR), "full")
            .join(skus.select("sku_id"), "sku_id", "left_semi")
            .select(*PAIR, F.coalesce("recommended_threshold", F.lit(0)).cast("bigint").alias("recommended_threshold"),
                    "current_threshold"))
