"""Sales reports over curated orders and lines, and the billing rule.

Windows such as "the last seven days" start at midnight ``days`` before ``as_of``
and have no upper bound, so later rows count too.  ``as_of`` is an explicit date
rather than the current date, which makes every report reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.columns import as_double, day_start, store_number


def recent_orders(orders: DataFrame, as_of: dt.date | str, days: int) -> DataFrame:
    """Orders at or after midnight ``days`` before ``as_of``; pushed to the scan."""
    return orders.filter(F.col("order_time") >= day_start(as_of, -days))


def recent_sku_sales(orders: DataFrame, items: DataFrame, as_of: dt.date | str,
                     days: int = 7) -> DataFrame:
    """Units per store (text as stored) and SKU over recent orders.

    Each recent order row joins its curated items; a repeated order row counts its
    items once per copy.
    """
    recent = recent_orders(orders, as_of, days).select("order_id", "store_id")
    return (items.select("order_id", "sku_id", "quantity")
            .join(recent, "order_id", "inner")
            .groupBy("store_id", "sku_id")
            .agg(F.sum("quantity").cast("bigint").alias("qty")))


def top_skus_per_store(orders: DataFrame, items: DataFrame, skus: DataFrame,
                       as_of: dt.date | str, days: int = 7, k: int = 5) -> DataFrame:
    """The ``k`` best-selling SKUs per store by units, ties by SKU, with item names.

    ``row_number() <= k`` plans as a WindowGroupLimit, so each map task keeps at
    most ``k`` rows per store before the shuffle.  The name is looked up after the
    cut, on at most ``k`` rows per store.
    """
    sales = recent_sku_sales(orders, items, as_of, days)
    rank = Window.partitionBy("store_id").orderBy(F.col("qty").desc(), F.col("sku_id").asc())
    top = sales.withColumn("_rank", F.row_number().over(rank)).filter(F.col("_rank") <= k)
    return (top.join(skus.select("sku_id", "item_name"), "sku_id", "inner")
            .orderBy("store_id", "_rank")
            .select("store_id", "sku_id", "item_name", "qty"))


def category_revenue(items: DataFrame) -> DataFrame:
    """All-time revenue, discount given and gross sales per category (NULL is a group).

    ``gross_sales`` sums ``item_total + discount_amount`` row by row, so a line with
    a NULL discount adds nothing to it.
    """
    return (items.groupBy("category")
            .agg(F.sum("item_total").alias("revenue"),
                 F.sum("discount_amount").alias("discount_given"),
                 F.sum(F.col("item_total") + F.col("discount_amount")).alias("gross_sales"))
            .orderBy(F.col("revenue").desc_nulls_last(), "category")
            .select("category", as_double("revenue").alias("revenue"),
                    as_double("discount_given").alias("discount_given"),
                    as_double("gross_sales").alias("gross_sales")))


def high_discount_orders(items: DataFrame, min_pct: float = 30) -> DataFrame:
    """Orders whose line discounts exceed ``min_pct`` percent of their gross value.

    The percentage is rounded to 2 places before the comparison, so 30.004 is out;
    an order with a zero total or a NULL discount has no percentage and is left out.
    """
    per_order = (items.groupBy("order_id")
                 .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("total"),
                      F.sum("discount_amount").alias("discount")))
    hundredths = F.expr(
        "CASE WHEN total = 0 OR discount IS NULL THEN NULL ELSE "
        "sign(discount) * sign(total) * "
        "((abs(discount) * 20000 + abs(total)) div (abs(total) * 2)) END")
    return (per_order.withColumn("_pct", hundredths)
            .filter(F.col("_pct") > F.lit(min_pct) * 100)
            .orderBy(F.col("_pct").desc(), "order_id")
            .select("order_id", as_double("total").alias("total"),
                    as_double("discount").alias("discount"),
                    (F.col("_pct") / F.lit(100)).cast("double").alias("discount_pct")))


def hourly_revenue(orders: DataFrame, as_of: dt.date | str, days: int = 7,
                   approximate: bool = False) -> DataFrame:
    """Distinct orders and revenue per hour of day over recent orders.

    Revenue sums every row, so a repeated order row adds its amount again.  With
    ``approximate`` the distinct count is a HyperLogLog++ estimate (1% relative
    standard deviation) instead of an exact distinct aggregate.
    """
    count = (F.approx_count_distinct("order_id", rsd=0.01) if approximate
             else F.countDistinct("order_id"))
    return (recent_orders(orders, as_of, days)
            .groupBy(F.hour("order_time").alias("order_hour"))
            .agg(count.cast("bigint").alias("total_orders"),
                 F.sum("total_amount").alias("total_revenue"))
            .orderBy("order_hour")
            .select("order_hour", "total_orders",
                    as_double("total_revenue").alias("total_revenue")))


def running_revenue(orders: DataFrame) -> DataFrame:
    """Daily revenue per store (text as stored) with its all-time running total.

    The window runs over one store's dates after aggregation, so its partitions are
    as large as the number of trading days, not the number of orders.
    """
    daily = (orders.groupBy("store_id", F.to_date("order_time").alias("order_date"))
             .agg(F.sum("total_amount").alias("daily_revenue")))
    running = (Window.partitionBy("store_id").orderBy("order_date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (daily.withColumn("running_total", F.sum("daily_revenue").over(running))
            .orderBy("store_id", "order_date")
            .select("store_id", "order_date",
                    as_double("daily_revenue").alias("daily_revenue"),
                    as_double("running_total").alias("running_total")))


def high_value_customers(orders: DataFrame, as_of: dt.date | str, days: int = 30,
                         min_orders: int = 5, min_spent: float = 500) -> DataFrame:
    """Customers with at least ``min_orders`` order rows and ``min_spent`` spent recently.

    Rows, not distinct orders, are counted.  '' and NULL are customers of their own.
    """
    return (recent_orders(orders, as_of, days)
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("total_amount").alias("total_spent"))
            .filter((F.col("total_orders") >= min_orders)
                    & (F.col("total_spent") >= F.lit(min_spent)))
            .orderBy(F.col("total_spent").desc(), "customer_id")
            .select("customer_id", "total_orders",
                    as_double("total_spent").alias("total_spent")))


def most_discounted_products(items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` SKUs with the most discount money; NULL totals rank last, ties by SKU."""
    return (items.groupBy("sku_id", "item_name")
            .agg(F.sum("discount_amount").alias("total_discount"))
            .orderBy(F.col("total_discount").desc_nulls_last(), "sku_id",
                     F.col("item_name").asc_nulls_last())
            .limit(k)
            .select("sku_id", "item_name", as_double("total_discount").alias("total_discount")))


def order_analytics(order_headers: DataFrame, order_lines: DataFrame,
                    menu_skus: DataFrame) -> DataFrame:
    """One wide row per (header, line, menu item) match on raw values.

    ``item_total`` is the net line value (quantity x price - discount), possibly
    negative.  ``total_amount`` repeats on every line of an order, so never sum it
    here.
    """
    menu = menu_skus.select("sku_id", "item_name", "category")
    lines = order_lines.select("order_id", "sku_id", "quantity", "unit_price",
                               "discount_code", "discount_amount")
    return (order_headers.join(lines, "order_id", "inner")
            .join(menu, "sku_id", "inner")
            .select("order_id", "customer_id", "store_id", "order_time",
                    F.dayofweek("order_time").alias("day_of_week"),
                    F.hour("order_time").alias("hour_of_day"),
                    "total_amount", "sku_id", "item_name", "category", "quantity",
                    "unit_price", "discount_code", "discount_amount",
                    as_double(F.col("quantity") * F.col("unit_price")
                              - F.col("discount_amount")).alias("item_total")))


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines with identical repeated rows (same ``id``) kept once.

    ``dropDuplicates`` is a sort aggregate on ``id``: copies collapse map-side
    before the shuffle, so even a line copied a million times costs one row per
    map task, and the shuffle key is the unique ``id``.
    """
    return order_lines.dropDuplicates(["id"])


def distinct_orders(order_headers: DataFrame) -> DataFrame:
    """Order headers with identical repeated rows (same ``order_id``) kept once."""
    return order_headers.dropDuplicates(["order_id"])


def billed_order_totals(order_lines: DataFrame) -> DataFrame:
    """The billing rule: per order, the sum over lines of max(qty x price - discount, 0).

    A NULL discount counts as 0 and a line with NULL quantity or price adds 0.
    Identical repeated rows count once; orphan orders are included.
    """
    net = (F.col("quantity") * F.col("unit_price")
           - F.coalesce(F.col("discount_amount"), F.lit(0)))
    line_value = F.coalesce(F.greatest(net, F.lit(0)), F.lit(0))
    return (distinct_lines(order_lines)
            .groupBy("order_id")
            .agg(F.round(F.sum(line_value), 2).alias("billed_total")))


def billing_mismatch_orders(order_headers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders whose stored total is NULL or differs from what their lines bill to.

    An order with no line bills to 0.  Both sides come out of aggregates keyed by
    ``order_id``, so the join needs no further shuffle.
    """
    headers = distinct_orders(order_headers).select("order_id", "store_id", "total_amount")
    billed = billed_order_totals(order_lines)
    joined = (headers.join(billed, "order_id", "left")
              .withColumn("billed_total", F.coalesce("billed_total", F.lit(0))))
    return (joined.filter(F.col("total_amount").isNull()
                          | (F.col("total_amount") != F.col("billed_total")))
            .select("order_id", "store_id", as_double("total_amount").alias("total_amount"),
                    as_double("billed_total").alias("billed_total"),
                    as_double(F.col("total_amount") - F.col("billed_total")).alias("difference")))


def daily_sku_units(order_headers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Units and line count per order date, store (as integer) and SKU.

    Identical repeated rows of either table count once; copies are collapsed by
    map-side partial aggregation before any shuffle.  Headers are made distinct on
    all columns used, not by order alone, so that the join deals them out anew and
    adaptive execution can split an order that holds very many lines.
    """
    headers = order_headers.select("order_id", "order_time", "store_id").distinct()
    lines = distinct_lines(order_lines).select("order_id", "sku_id", "quantity")
    return (lines.join(headers, "order_id", "inner")
            .groupBy(F.to_date("order_time").alias("order_date"),
                     store_number("store_id").alias("store_id"), "sku_id")
            .agg(F.sum("quantity").cast("bigint").alias("units"),
                 F.count(F.lit(1)).alias("lines")))


def revenue_on_day(order_headers: DataFrame, day: dt.date | str) -> DataFrame:
    """Revenue per store (as integer) on one calendar day, identical rows once."""
    on_day = order_headers.filter((F.col("order_time") >= day_start(day))
                                  & (F.col("order_time") < day_start(day, 1)))
    return (distinct_orders(on_day)
            .groupBy(store_number("store_id").alias("store_id"))
            .agg(F.sum("total_amount").alias("revenue")))


def revenue_target_alerts(order_headers: DataFrame, store_targets: DataFrame,
                          as_of: dt.date | str) -> DataFrame:
    """Stores whose revenue on ``as_of`` fell short of their daily target.

    A store with a target and no orders that day has revenue 0.
    """
    targets = store_targets.filter(F.col("daily_target").isNotNull()) \
        .select("store_id", "daily_target")
    revenue = F.coalesce(F.col("revenue"), F.lit(0))
    return (targets.join(revenue_on_day(order_headers, as_of), "store_id", "left")
            .withColumn("revenue", revenue)
            .filter(F.col("revenue") < F.col("daily_target"))
            .select("store_id", as_double("revenue").alias("revenue"),
                    as_double("daily_target").alias("daily_target"),
                    as_double(F.col("daily_target") - F.col("revenue")).alias("shortfall")))


def daily_target_attainment(order_headers: DataFrame, store_targets: DataFrame) -> DataFrame:
    """Per store with a target and each day it sold: revenue against the daily target.

    Revenue counts identical repeated header rows once and reads the header's
    store text as an integer.  ``attainment`` is revenue / target as a double
    (NULL for a zero target); ``met`` compares the exact amounts.
    """
    daily = (distinct_orders(order_headers)
             .groupBy(store_number("store_id").alias("store_id"),
                      F.to_date("order_time").alias("order_date"))
             .agg(F.sum("total_amount").alias("revenue")))
    targets = (store_targets.filter(F.col("daily_target").isNotNull())
               .select("store_id", "daily_target"))
    revenue = F.coalesce(F.col("revenue"), F.lit(0))
    return (daily.join(targets, "store_id", "inner")
            .select("store_id", "order_date", as_double(revenue).alias("revenue"),
                    as_double("daily_target").alias("daily_target"),
                    F.try_divide(revenue.cast("double"), F.col("daily_target").cast("double"))
                    .alias("attainment"),
                    (revenue >= F.col("daily_target")).alias("met")))
