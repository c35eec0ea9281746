"""Sales and curation jobs over a folder of raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.operators import curation as cur
from retailflow.operators import sales
from retailflow.sources.tables import read_table

AS_OF = "2024-01-30"


def _items(spark: SparkSession, source_dir: str, keep_undiscounted: bool = False) -> DataFrame:
    skus = cur.clean_skus(read_table(spark, source_dir, "menu_skus"))
    discounts = cur.clean_discounts(read_table(spark, source_dir, "promo_codes"))
    return cur.curated_items(read_table(spark, source_dir, "order_lines"), skus, discounts,
                             keep_undiscounted)


def _orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated order headers without the line totals, for reports that do not use them."""
    return cur.clean_orders(read_table(spark, source_dir, "order_headers"))


def curated_skus(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean menu as published."""
    return cur.published(cur.clean_skus(read_table(spark, source_dir, "menu_skus")))


def curated_discounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean promotion codes as published."""
    return cur.published(cur.clean_discounts(read_table(spark, source_dir, "promo_codes")))


def curated_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated order lines as published."""
    return cur.published(_items(spark, source_dir))


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order, curated line totals and code discounts."""
    return cur.published(cur.order_totals(_items(spark, source_dir)))


def curated_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated order headers with line totals and weekday, as published."""
    totals = cur.order_totals(_items(spark, source_dir))
    return cur.published(cur.attach_order_totals(_orders(spark, source_dir), totals))


def curated_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated stock readings valued at list price, as published."""
    skus = cur.clean_skus(read_table(spark, source_dir, "menu_skus"))
    inventory = cur.clean_inventory(read_table(spark, source_dir, "stock_logs"))
    return cur.published(cur.value_inventory(inventory, skus))


def recent_sku_sales(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Units per store and SKU over the seven days before the reporting date."""
    return sales.recent_sku_sales(_orders(spark, source_dir), _items(spark, source_dir), as_of)


def top_skus_per_store(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The five best-selling SKUs per store over the last seven days, with names."""
    skus = cur.clean_skus(read_table(spark, source_dir, "menu_skus"))
    return sales.top_skus_per_store(_orders(spark, source_dir), _items(spark, source_dir),
                                    skus, as_of)


def category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time revenue, discount and gross sales per menu category."""
    return sales.category_revenue(_items(spark, source_dir))


def high_discount_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders discounted by more than 30 percent of their gross value."""
    return sales.high_discount_orders(_items(spark, source_dir))


def hourly_revenue(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Distinct orders and revenue per hour of day over the last seven days."""
    return sales.hourly_revenue(_orders(spark, source_dir), as_of)


def hourly_revenue_approx(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """As hourly_revenue, with an approximate distinct order count."""
    return sales.hourly_revenue(_orders(spark, source_dir), as_of, approximate=True)


def running_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue per store with its running total."""
    return sales.running_revenue(_orders(spark, source_dir))


def high_value_customers(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Customers with at least five orders and 500 spent in the last thirty days."""
    return sales.high_value_customers(_orders(spark, source_dir), as_of)


def most_discounted_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten SKUs that received the most discount money."""
    return sales.most_discounted_products(_items(spark, source_dir))


def order_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row per order line with header and menu details."""
    return sales.order_analytics(read_table(spark, source_dir, "order_headers"),
                                 read_table(spark, source_dir, "order_lines"),
                                 read_table(spark, source_dir, "menu_skus"))


def billed_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order, what its lines bill to under the billing rule."""
    billed = sales.billed_order_totals(read_table(spark, source_dir, "order_lines"))
    return billed.selectExpr("order_id", "cast(billed_total as double) as billed_total")


def billing_mismatch_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose stored total differs from what their lines bill to."""
    return sales.billing_mismatch_orders(read_table(spark, source_dir, "order_headers"),
                                         read_table(spark, source_dir, "order_lines"))


def daily_sku_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and lines per day, store and SKU."""
    return sales.daily_sku_units(read_table(spark, source_dir, "order_headers"),
                                 read_table(spark, source_dir, "order_lines"))


def revenue_target_alerts(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Stores short of their daily revenue target on the reporting date."""
    return sales.revenue_target_alerts(read_table(spark, source_dir, "order_headers"),
                                       read_table(spark, source_dir, "store_targets"), as_of)


def daily_target_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store and trading day, revenue against the store's daily target."""
    return sales.daily_target_attainment(read_table(spark, source_dir, "order_headers"),
                                         read_table(spark, source_dir, "store_targets"))
