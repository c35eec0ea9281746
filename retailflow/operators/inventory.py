"""Stock reports over the raw stock readings.

Readings are levels, not deltas.  "Newest" means the greatest ``log_time``; when
one reading per store and SKU is needed, the greatest ``id`` breaks a tie.  Alerts
read the raw readings rather than curated inventory, which drops zero stock.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.columns import (
    CRITICAL,
    LOW,
    NORMAL,
    as_double,
    day_start,
    reading_struct,
    stock_status,
    store_number,
)
from retailflow.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small
from retailflow.operators.sales import distinct_lines

_READING_COLS = ("id", "log_time", "store_id", "sku_id", "current_stock",
                 "restock_threshold", "created_at")


def latest_inventory(stock_logs: DataFrame, keep_ties: bool = True,
                     broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Readings at the newest ``log_time`` of each store (not NULL) and SKU.

    With ``keep_ties`` every reading at that time is returned, identical copies
    included: the newest time per key comes from an aggregate with map-side
    partial maxima, and the readings are then filtered against that key table,
    broadcast when its row count allows.  No reading is shuffled to a task by its
    key, so even a key whose newest readings are a third of the table spreads
    over all tasks.  Without ties, one reading per key (highest ``id``) comes
    from a struct ``max``.
    """
    logs = stock_logs.filter(F.col("store_id").isNotNull())
    if not keep_ties:
        return newest_readings(logs)
    newest = (logs.groupBy("store_id", "sku_id")
              .agg(F.max("log_time").alias("log_time")))
    newest = broadcast_if_small(newest, broadcast_max_rows)
    return logs.join(newest, ["store_id", "sku_id", "log_time"], "inner").select(*_READING_COLS)


def newest_readings(stock_logs: DataFrame) -> DataFrame:
    """One reading per store (not NULL) and SKU: greatest ``log_time``, then ``id``.

    A sort aggregate of ``max(struct(log_time, id, ...))``: partial maxima are
    taken map-side, so key skew costs one row per key per map task.
    """
    payload = [c for c in _READING_COLS if c not in ("id", "log_time", "store_id", "sku_id")]
    return (stock_logs.filter(F.col("store_id").isNotNull())
            .groupBy("store_id", "sku_id")
            .agg(F.max(reading_struct(*payload)).alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) if c not in ("store_id", "sku_id")
                      else F.col(c) for c in _READING_COLS]))


def low_inventory(stock_logs: DataFrame, menu_skus: DataFrame,
                  low_factor: Decimal | str = Decimal("1.2")) -> DataFrame:
    """Latest readings (ties kept) with item details and CRITICAL / LOW / NORMAL status."""
    menu = menu_skus.select("sku_id", "item_name", "category")
    return (latest_inventory(stock_logs, keep_ties=True)
            .join(menu, "sku_id", "inner")
            .select("store_id", "sku_id", "item_name", "category", "current_stock",
                    "restock_threshold", "log_time",
                    stock_status("current_stock", "restock_threshold", low_factor)
                    .alias("stock_status")))


def alerts_for_readings(readings: DataFrame, menu_skus: DataFrame, store_managers: DataFrame,
                        low_factor: Decimal | str = Decimal("1.2")) -> DataFrame:
    """CRITICAL and LOW readings with item details, addressed to the store's contacts.

    A store without a contact keeps its alert with a NULL email; a store with two
    contact rows gets two rows.
    """
    menu = menu_skus.select("sku_id", "item_name", "category")
    contacts = store_managers.select("store_id", "email")
    return (readings.join(menu, "sku_id", "inner")
            .withColumn("stock_status",
                        stock_status("current_stock", "restock_threshold", low_factor))
            .filter(F.col("stock_status") != F.lit(NORMAL))
            .join(contacts, "store_id", "left")
            .select("store_id", "sku_id", "item_name", "category", "current_stock",
                    "restock_threshold", "log_time", "stock_status", "email"))


def low_stock_alerts(stock_logs: DataFrame, menu_skus: DataFrame, store_managers: DataFrame,
                     low_factor: Decimal | str = Decimal("1.2")) -> DataFrame:
    """Critical and low stock per store and SKU at the newest reading, with contacts."""
    return alerts_for_readings(newest_readings(stock_logs), menu_skus, store_managers,
                               low_factor)


def low_stock_digest(alerts: DataFrame) -> DataFrame:
    """Per store and contact (NULL email is a group): critical and low SKU counts."""
    return (alerts.groupBy("store_id", "email")
            .agg(F.count_if(F.col("stock_status") == F.lit(CRITICAL)).alias("critical_skus"),
                 F.count_if(F.col("stock_status") == F.lit(LOW)).alias("low_skus")))


def last_weekend(as_of: dt.date | str) -> tuple[dt.date, dt.date]:
    """Saturday and Sunday of the weekend ending on the last Sunday before ``as_of``."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    sunday = as_of - dt.timedelta(days=as_of.weekday() + 1)
    return sunday - dt.timedelta(days=1), sunday


def weekend_units(order_headers: DataFrame, order_lines: DataFrame,
                  as_of: dt.date | str) -> DataFrame:
    """Units sold per store (as integer) and SKU over last weekend; copies count once.

    The weekend is a time range on the bare ``order_time`` column, so it is pushed
    to the header scan.  Lines are joined to that small slice first and only the
    joined lines are de-duplicated (copies of a line join identically).
    """
    saturday, _ = last_weekend(as_of)
    headers = (order_headers
               .filter((F.col("order_time") >= day_start(saturday))
                       & (F.col("order_time") < day_start(saturday, 2)))
               .select("order_id", "order_time", "store_id").distinct()
               .select("order_id", store_number("store_id").alias("store_id")))
    lines = order_lines.select("id", "order_id", "sku_id", "quantity")
    return (lines.join(headers, "order_id", "inner")
            .transform(distinct_lines)
            .groupBy("store_id", "sku_id")
            .agg(F.sum("quantity").alias("units")))


def weekend_stock_risk(order_headers: DataFrame, order_lines: DataFrame,
                       stock_logs: DataFrame, as_of: dt.date | str,
                       cover_days: int = 1) -> DataFrame:
    """Store and SKU pairs whose newest stock is below last weekend's average daily units.

    ``avg_weekend_qty`` is weekend units / 2, even if one day had no sales.
    """
    units = (weekend_units(order_headers, order_lines, as_of)
             .withColumn("avg_weekend_qty", F.col("units") / F.lit(2.0)))
    stock = newest_readings(stock_logs).select("store_id", "sku_id", "current_stock")
    return (stock.join(units, ["store_id", "sku_id"], "inner")
            .filter(F.col("current_stock") < F.col("avg_weekend_qty") * F.lit(cover_days))
            .select("store_id", "sku_id", "current_stock",
                    as_double("avg_weekend_qty").alias("avg_weekend_qty")))


def latest_stock_value_by_store(stock_logs: DataFrame, skus: DataFrame) -> DataFrame:
    """Per store: SKUs counted, units and list-price value at the newest readings.

    ``skus`` is the clean menu; readings of SKUs not on it are not counted.
    """
    return (newest_readings(stock_logs)
            .join(skus.select("sku_id", "price"), "sku_id", "inner")
            .groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("skus"),
                 F.sum("current_stock").cast("bigint").alias("stock_units"),
                 F.sum(F.col("current_stock") * F.col("price")).alias("stock_value"))
            .select("store_id", "skus", "stock_units",
                    as_double("stock_value").alias("stock_value")))


def stock_snapshot_history(stock_logs: DataFrame, end_date: dt.date | str) -> DataFrame:
    """End-of-day stock per store (not NULL) and SKU over time, up to ``end_date``.

    One row per pair and day with readings: the stock at the end of ``first_day``
    holds until ``last_day``, the day before the pair's next reading (or ``end_date``).

    The reading that closes a day is the newest before the next midnight
    (greatest ``log_time``, then ``id``); readings after ``end_date`` are not
    read.  Each pair keeps one row per day with readings (a struct ``max``), then
    each such row spans the days until the pair's next reading day; the window
    that finds that next day holds at most one row per calendar day of a pair,
    however many readings the pair has.  There are never more rows than readings.
    """
    if isinstance(end_date, str):
        end_date = dt.date.fromisoformat(end_date)
    logs = stock_logs.filter(F.col("store_id").isNotNull()
                             & (F.col("log_time") < day_start(end_date, 1)))
    daily = (logs.groupBy("store_id", "sku_id", F.to_date("log_time").alias("log_date"))
             .agg(F.max(reading_struct("current_stock", "restock_threshold")).alias("_r")))
    next_day = F.lead("log_date").over(Window.partitionBy("store_id", "sku_id").orderBy("log_date"))
    until = F.coalesce(F.date_sub(next_day, 1), F.lit(end_date))
    return (daily.withColumn("_until", until)
            .select("store_id", "sku_id", F.col("log_date").alias("first_day"),
                    F.col("_until").alias("last_day"),
                    F.col("_r.current_stock").alias("current_stock"),
                    F.col("_r.restock_threshold").alias("restock_threshold")))


def stock_cover_days(order_headers: DataFrame, order_lines: DataFrame, stock_logs: DataFrame,
                     as_of: dt.date | str, days: int = 7) -> DataFrame:
    """Days of stock cover per store and SKU: newest stock over recent daily sales.

    ``avg_daily_units`` is the units sold over the ``days`` calendar days before
    ``as_of`` (identical repeated rows once, header store read as an integer),
    divided by ``days``; pairs that sold nothing then are not listed.
    ``cover_days`` is ``current_stock / avg_daily_units``, NULL when the average
    is not positive or the stock is unknown.
    """
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    headers = (order_headers
               .filter((F.col("order_time") >= day_start(as_of, -days))
                       & (F.col("order_time") < day_start(as_of)))
               .select("order_id", "order_time", "store_id").distinct()
               .select("order_id", store_number("store_id").alias("store_id")))
    units = (order_lines.select("id", "order_id", "sku_id", "quantity")
             .join(headers, "order_id", "inner")
             .transform(distinct_lines)
             .groupBy("store_id", "sku_id")
             .agg((F.sum("quantity") / F.lit(float(days))).alias("avg_daily_units")))
    stock = newest_readings(stock_logs).select("store_id", "sku_id", "current_stock")
    cover = F.when(F.col("avg_daily_units") > 0,
                   F.col("current_stock") / F.col("avg_daily_units"))
    return (stock.join(units, ["store_id", "sku_id"], "inner")
            .select("store_id", "sku_id", "current_stock", "avg_daily_units",
                    cover.alias("cover_days")))
