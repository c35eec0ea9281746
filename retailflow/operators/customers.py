"""Customers over time: who comes back, how they rate, and what promotion codes win.

A NULL or empty ``customer_id`` is no customer; ids are compared as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.columns import as_double, nonblank
from retailflow.operators.dashboard import line_value
from retailflow.operators.sales import distinct_lines, distinct_orders


def customer_retention(order_headers: DataFrame) -> DataFrame:
    """How many customers of each first-order week order again in later weeks.

    Weeks run from Monday to Sunday and are named by their Monday.  A customer's
    cohort is the week of their first order.  Rows with ``weeks_since`` 0 hold the
    whole cohort, so a week without returning customers has no row.

    Orders are first reduced to one row per customer and week; only these, at most
    one per calendar week, meet in a customer's window.
    """
    week = F.to_date(F.date_trunc("week", F.to_date("order_time")))
    active = (order_headers.filter(nonblank("customer_id"))
              .select("customer_id", week.alias("week")).distinct())
    first = F.min("week").over(Window.partitionBy("customer_id"))
    counts = (active.withColumn("cohort_week", first)
              .groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_week"))
    return (counts.withColumn("cohort_size", size)
            .withColumn("retention", F.col("active_customers") / F.col("cohort_size")))


def customer_segments(order_headers: DataFrame) -> DataFrame:
    """Score every customer from 1 to 5 by how recently, how often and for how much they ordered.

    A score tells in which fifth a customer is: 1 + five times the share of customers
    with a strictly lower value, rounded down, so equal values get equal scores.
    Identical repeated rows count once.

    Each value's place is found among the distinct values, with the number of customers
    that have each.  Distinct values are sorted over all partitions, so no task holds all
    customers.
    """
    customers = (distinct_orders(order_headers.filter(nonblank("customer_id")))
                 .groupBy("customer_id")
                 .agg(F.max("order_time").alias("last_order"), F.count(F.lit(1)).alias("orders"),
                      F.coalesce(F.sum("total_amount"), F.lit(0)).alias("spent"))
                 .checkpoint())
    total = customers.count()
    scored = customers
    for value, score in (("last_order", "recency_score"), ("orders", "frequency_score"), ("spent", "spend_score")):
        scored = scored.join(_scores(customers, value, total).withColumnRenamed("score", score), value, "inner")
    return scored.select("customer_id", "last_order", "orders", as_double("spent").alias("spent"),
                         "recency_score", "frequency_score", "spend_score")


def _scores(customers: DataFrame, value: str, total: int) -> DataFrame:
    """The score of each distinct value.

    Sorted partitions are counted first; the number of customers before each partition,
    one number a partition, then completes the counts within it.
    """
    counts = (customers.groupBy(value).agg(F.count(F.lit(1)).alias("having"))
              .repartitionByRange(value).withColumn("part", F.spark_partition_id()).checkpoint())
    parts = counts.groupBy("part").agg(F.sum("having").alias("in_part"))
    in_order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("part", F.coalesce(F.sum("in_part").over(in_order), F.lit(0)).alias("before_part"))
    lower = F.coalesce(F.sum("having").over(Window.partitionBy("part").orderBy(value)
                                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (counts.withColumn("lower", lower).join(before, "part", "inner")
            .select(value, (1 + F.floor((F.col("lower") + F.col("before_part")) * 5 / F.lit(total))).cast("int").alias("score")))


def promotion_performance(order_headers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Per promotion code: orders, sales, discount given, new customers won and how many came back.

    A customer is new to a code when their first order has a line with it, and has
    returned when they ordered again at all.  Codes are compared as exact text.
    Identical repeated rows count once.

    Lines are reduced to one row per order and code, and customers to one row each,
    before they meet.
    """
    headers = distinct_orders(order_headers).select(
        "order_id", "order_time", F.when(nonblank("customer_id"), F.col("customer_id")).alias("customer_id"))
    used = (distinct_lines(order_lines).filter(nonblank("discount_code"))
            .groupBy("order_id", "discount_code")
            .agg(F.sum(line_value()).alias("net_sales"),
                 F.sum(F.coalesce("discount_amount", F.lit(0))).alias("discount_given")))
    first = (headers.filter(F.col("customer_id").isNotNull())
             .groupBy("customer_id")
             .agg(F.min(F.struct("order_time", "order_id"))["order_id"].alias("first_order"), F.count(F.lit(1)).alias("all_orders"))
             .select(F.col("first_order").alias("order_id"), "all_orders"))

    joined = used.join(headers, "order_id", "inner").join(first, "order_id", "left")
    per_customer = (joined.groupBy("discount_code", "customer_id")
                    .agg(F.count(F.lit(1)).alias("orders"), F.sum("net_sales").alias("net_sales"),
                         F.sum("discount_given").alias("discount_given"),
                         F.count_if(F.col("all_orders").isNotNull()).alias("new"), F.count_if(F.col("all_orders") > 1).alias("returned")))
    return (per_customer.groupBy("discount_code")
            .agg(F.sum("orders").alias("orders"), as_double(F.sum("net_sales")).alias("net_sales"),
                 as_double(F.sum("discount_given")).alias("discount_given"), F.count("customer_id").alias("customers"),
                 F.sum("new").alias("new_customers"), F.sum("returned").alias("returned_customers")))
