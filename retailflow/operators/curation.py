"""Curation: clean the raw extracts and build the six curated datasets.

The curated model is

* ``skus``       menu with trimmed lower-case names and categories
* ``discounts``  promotion codes, trimmed, with the amount renamed
* ``items``      valid discounted order lines joined to skus and discounts
* ``orders``     order headers with their curated line totals and weekday name
* ``inventory``  stock readings valued at list price
* ``stores``     store contacts, unchanged

Money stays decimal inside these frames so sums are exact and independent of row
order; :func:`published` turns it into doubles when a dataset is written out.

By design, curated ``items`` keep only lines that carry a known promotion code
(``keep_undiscounted=False``); pass ``keep_undiscounted=True`` to keep every valid
line, with a line discount of 0 where no code matched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.functions.columns import nonblank

# Curated columns that hold money and are written out as double.
_PUBLISHED_DOUBLES = ("price", "unit_price", "item_total", "line_discount_amount",
                      "order_total", "total_discount_amount", "stock_value")


def clean_skus(menu_skus: DataFrame) -> DataFrame:
    """Menu rows with a non-empty key; names and categories lower-cased and trimmed.

    ``trim`` strips spaces only, so tabs and other white space stay.  Repeated keys
    are not merged.
    """
    return (menu_skus
            .filter(nonblank("sku_id"))
            .select("sku_id",
                    F.trim(F.lower("item_name")).alias("item_name"),
                    F.trim(F.lower("category")).alias("category"),
                    "price"))


def clean_discounts(promo_codes: DataFrame) -> DataFrame:
    """Promotion codes that are neither NULL nor '' (checked before trimming), trimmed.

    Codes equal after trimming all stay; case is kept.
    """
    return (promo_codes
            .filter(nonblank("discount_code"))
            .select(F.trim("discount_code").alias("discount_code"),
                    F.col("discount_amount").alias("line_discount_amount")))


def clean_order_items(order_lines: DataFrame, keep_undiscounted: bool = False) -> DataFrame:
    """Order lines with order, SKU and (unless ``keep_undiscounted``) code present,
    and non-NULL, non-zero quantity and unit price; adds the gross ``item_total``."""
    cond = (nonblank("order_id") & nonblank("sku_id")
            & F.col("quantity").isNotNull() & (F.col("quantity") != 0)
            & F.col("unit_price").isNotNull() & (F.col("unit_price") != 0))
    if not keep_undiscounted:
        cond = cond & nonblank("discount_code")
    return (order_lines.filter(cond)
            .withColumn("item_total", F.col("quantity") * F.col("unit_price")))


def attach_skus(lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Inner join to the clean menu on the exact SKU; unknown SKUs drop out.

    The menu is a small dimension: Spark broadcasts it when its size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
    """
    return lines.join(skus.select("sku_id", "item_name", "category", "price"),
                      "sku_id", "inner")


def attach_discounts(lines: DataFrame, discounts: DataFrame,
                     keep_undiscounted: bool = False) -> DataFrame:
    """Join to the clean codes on the exact (untrimmed) line code.

    A line matching k code rows appears k times.  With ``keep_undiscounted`` the
    join is a left join and an unmatched line gets a line discount of 0.
    """
    codes = discounts.select("discount_code", "line_discount_amount")
    if not keep_undiscounted:
        return lines.join(codes, "discount_code", "inner")
    return (lines.join(codes, "discount_code", "left")
            .withColumn("line_discount_amount",
                        F.coalesce("line_discount_amount",
                                   F.lit(0).cast(T.DecimalType(5, 2)))))


def curated_items(order_lines: DataFrame, skus: DataFrame, discounts: DataFrame,
                  keep_undiscounted: bool = False) -> DataFrame:
    """Curated order lines (decimal money)."""
    lines = clean_order_items(order_lines, keep_undiscounted)
    joined = attach_discounts(attach_skus(lines, skus), discounts, keep_undiscounted)
    return joined.select("id", "order_id", "sku_id", "quantity", "unit_price",
                         "discount_code", "discount_amount", "created_at", "item_total",
                         "item_name", "category", "price", "line_discount_amount")


def order_totals(items: DataFrame) -> DataFrame:
    """Per order: the sum of line totals and of the codes' discount amounts.

    Partial sums are taken map-side before the shuffle on ``order_id``.
    """
    return (items.groupBy("order_id")
            .agg(F.sum("item_total").alias("order_total"),
                 F.sum("line_discount_amount").alias("total_discount_amount")))


def clean_orders(order_headers: DataFrame) -> DataFrame:
    """Order headers with a non-empty id and the English weekday name of the order date.

    Repeated rows stay repeated.
    """
    return (order_headers.filter(nonblank("order_id"))
            .withColumn("day_of_week", F.date_format(F.to_date("order_time"), "EEEE")))


def attach_order_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join: an order with no curated line keeps NULL totals, not zero."""
    return (orders.join(totals, "order_id", "left")
            .select("order_id", "customer_id", "store_id", "order_time", "total_amount",
                    "created_at", "order_total", "total_discount_amount", "day_of_week"))


def clean_inventory(stock_logs: DataFrame, keep_zero: bool = False) -> DataFrame:
    """Readings with a SKU and a store and a non-NULL stock, zero stock dropped unless
    ``keep_zero``; negative stock stays.  ``current_stock`` becomes ``stock_qty``."""
    cond = nonblank("sku_id") & F.col("store_id").isNotNull() & F.col("current_stock").isNotNull()
    if not keep_zero:
        cond = cond & (F.col("current_stock") != 0)
    return stock_logs.filter(cond).withColumnRenamed("current_stock", "stock_qty")


def value_inventory(inventory: DataFrame, skus: DataFrame) -> DataFrame:
    """Every reading with the list price and its stock value (stock x price)."""
    return (inventory.join(skus.select("sku_id", "price"), "sku_id", "inner")
            .withColumn("stock_value", F.col("stock_qty") * F.col("price"))
            .select("id", "log_time", "store_id", "sku_id", "stock_qty",
                    "restock_threshold", "created_at", "price", "stock_value"))


def published(df: DataFrame) -> DataFrame:
    """The frame as written out: curated money columns as double, others unchanged."""
    return df.select([F.col(c).cast("double").alias(c) if c in _PUBLISHED_DOUBLES
                      else F.col(c) for c in df.columns])


def exact_money(df: DataFrame) -> DataFrame:
    """A published dataset with its money columns as decimals again.

    Amounts have two decimals, so the doubles convert back without loss.
    """
    return df.select([F.col(c).cast(T.DecimalType(21, 2)).alias(c) if c in _PUBLISHED_DOUBLES
                      else F.col(c) for c in df.columns])
