"""Business figures over orders: totals at every level, and items bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.columns import as_double, nonblank, store_number
from retailflow.operators.sales import distinct_lines, distinct_orders

# Category of lines whose SKU, or whose SKU's category, is not on the menu.
UNKNOWN_CATEGORY = "unknown"
# Store of orders whose store text is no number; NULL would read as a total.
UNKNOWN_STORE = -1
DIMENSIONS = ("order_date", "store_id", "category")


def line_value() -> Column:
    """What a line bills to: quantity x price less discount, at least 0; NULL quantity or price gives 0."""
    net = (F.col("quantity") * F.col("unit_price")
           - F.coalesce(F.col("discount_amount"), F.lit(0)))
    return F.coalesce(F.greatest(net, F.lit(0)), F.lit(0))


def customer_marks() -> dict[tuple[str, ...], str]:
    """For each level, the dimensions that it keeps, the column that marks one row per customer and group.

    Levels that are read from the same order of rows follow each other.
    """
    turned = [DIMENSIONS[k:] + DIMENSIONS[:k] for k in range(len(DIMENSIONS))]
    levels = [DIMENSIONS, (), *[order[:size] for order in turned for size in (2, 1)]]
    return {level: "_".join(("first", *level)) for level in levels}


def with_customer_marks(facts: DataFrame) -> DataFrame:
    """Add the columns of ``customer_marks`` to rows that are distinct in the dimensions and ``customer_id``.

    The rows of a customer meet in one task; there are at most as many as days, stores and
    categories combine to.  Rows without a customer have no marks and are spread over all tasks.
    Each row is sorted in three orders, so the number of tasks is given and adaptive execution
    doesn't merge them.
    """
    tasks = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    person = ["customer_id", "_alone"]
    rows = (facts.withColumn("_alone", F.when(F.col("customer_id").isNull(), F.xxhash64(*DIMENSIONS)))
            .repartition(tasks, *person))
    for level, mark in customer_marks().items():
        start = DIMENSIONS.index(level[0]) if level else 0
        rest = [name for name in DIMENSIONS[start:] + DIMENSIONS[:start] if name not in level]
        first = F.row_number().over(Window.partitionBy(*person, *level).orderBy(*rest)) == 1 if rest else F.lit(True)
        rows = rows.withColumn(mark, (first & F.col("customer_id").isNotNull()).cast("int"))
    return rows


def kpi_dashboard(order_headers: DataFrame, order_lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Orders, customers, units and net sales by day, store and category, with every level of totals.

    One row per occurring combination of the three dimensions and of each subset of
    them, down to the grand total; NULL marks a dimension that is totalled over.
    Orders and customers are counted afresh at each level.  ``skus`` is the clean
    menu.  Identical repeated rows of orders and lines count once.

    Orders are cut down to their day and store number before repeated ones are removed, which
    shuffles them.  Lines are summed up per order and category, then per day, store, category and
    customer.  One row of each order is marked, so orders are counted by adding up:
    marks where categories are totalled over, rows elsewhere.  Customers are counted
    alike (see ``customer_marks``).  So all figures add up, and the eight levels are
    worked out from one row per day, store and category, however many customers there are.
    """
    menu = skus.filter(F.col("category").isNotNull()).select("sku_id", "category")
    headers = distinct_orders(order_headers.select(
        "order_id", F.when(nonblank("customer_id"), F.col("customer_id")).alias("customer_id"),
        F.to_date("order_time").alias("order_date"),
        F.coalesce(store_number("store_id"), F.lit(UNKNOWN_STORE)).alias("store_id")))
    per_order = (distinct_lines(order_lines)
                 .join(menu, "sku_id", "left")
                 .groupBy("order_id", F.coalesce("category", F.lit(UNKNOWN_CATEGORY)).alias("category"))
                 .agg(F.sum("quantity").alias("units"), F.sum(line_value()).alias("net_sales")))
    first = F.min("category").over(Window.partitionBy("order_id")) == F.col("category")
    facts = (per_order.join(headers, "order_id", "inner")
             .withColumn("marked", first.cast("int"))
             .groupBy(*DIMENSIONS, "customer_id")
             .agg(F.count(F.lit(1)).alias("rows"), F.sum("marked").alias("marked"),
                  F.sum("units").alias("units"), F.sum("net_sales").alias("net_sales")))
    marks = customer_marks()
    sums = ["rows", "marked", "units", "net_sales", *marks.values()]
    daily = with_customer_marks(facts).groupBy(*DIMENSIONS).agg(*[F.sum(name).alias(name) for name in sums])
    orders = F.when(F.grouping("category") == 1, F.sum("marked")).otherwise(F.sum("rows"))
    customers = F.coalesce(*[F.when(F.grouping_id() == sum(4 >> k for k, name in enumerate(DIMENSIONS) if name not in level), F.sum(mark))
                             for level, mark in marks.items()])
    return (daily.cube(*DIMENSIONS)
            .agg(orders.alias("orders"), customers.alias("customers"),
                 F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
                 as_double(F.sum("net_sales")).alias("net_sales")))


def baskets(order_lines: DataFrame, menu_skus: DataFrame) -> DataFrame:
    """Per order, the sorted set ``skus`` of its menu items with a quantity above 0.

    Partial sets are built before the shuffle, so an order with very many lines
    sends each SKU once per task.  A set is never larger than the menu.
    """
    return (order_lines.filter(F.col("quantity") > 0)
            .join(menu_skus.select("sku_id"), "sku_id", "left_semi")
            .groupBy("order_id").agg(F.sort_array(F.collect_set("sku_id")).alias("skus")))


def items_bought_together(order_lines: DataFrame, menu_skus: DataFrame) -> DataFrame:
    """Pairs of menu items that share a basket, with support, confidence and lift.

    Every basket lists its pairs itself, those of an item with itself too: they count
    the baskets that hold the item, and a pair without items counts all baskets.
    Pairs are counted before the shuffle, which carries at most one row per pair of
    menu items and task.
    """
    items = F.concat(F.array(F.lit(None).cast("string")), "skus")
    pairs = (baskets(order_lines, menu_skus).select("skus", F.posexplode(items).alias("at", "sku_a"))
             .select("sku_a", F.explode(F.when(F.col("at") == 0, F.array(F.lit(None).cast("string")))
                                        .otherwise(F.slice("skus", F.col("at"), F.size("skus")))).alias("sku_b")))
    counts = pairs.groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("baskets")).checkpoint()
    every = counts.filter(F.col("sku_a").isNull()).first()
    single = counts.filter(F.col("sku_a") == F.col("sku_b"))
    total = F.lit(float(every["baskets"] if every else 0))
    return (counts.filter(F.col("sku_a") != F.col("sku_b"))
            .join(single.select("sku_a", F.col("baskets").alias("_a")), "sku_a", "inner")
            .join(single.select("sku_b", F.col("baskets").alias("_b")), "sku_b", "inner")
            .select("sku_a", "sku_b", "baskets", (F.col("baskets") / total).alias("support"),
                    (F.col("baskets") / F.col("_a")).alias("confidence_a"),
                    (F.col("baskets") / F.col("_b")).alias("confidence_b"),
                    (F.col("baskets") / F.col("_a") / (F.col("_b") / total)).alias("lift")))
