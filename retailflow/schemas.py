"""Declared schemas and integrity rules of the source tables.

The operational database declares keys, NOT NULL columns, text length limits and
foreign keys.  Spark's Parquet tables enforce none of these, so the rules are kept
here as data and checked by the jobs in :mod:`retailflow.operators.quality`.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
CODE_MONEY = T.DecimalType(5, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "menu_skus": _schema(
        ("sku_id", T.StringType()), ("item_name", T.StringType()),
        ("category", T.StringType()), ("price", MONEY), ("created_at", TS)),
    "promo_codes": _schema(
        ("discount_code", T.StringType()), ("discount_amount", CODE_MONEY),
        ("created_at", TS)),
    "order_headers": _schema(
        ("order_id", T.StringType()), ("customer_id", T.StringType()),
        ("store_id", T.StringType()), ("order_time", TS),
        ("total_amount", MONEY), ("created_at", TS)),
    "order_lines": _schema(
        ("id", T.LongType()), ("order_id", T.StringType()), ("sku_id", T.StringType()),
        ("quantity", T.IntegerType()), ("unit_price", MONEY),
        ("discount_code", T.StringType()), ("discount_amount", MONEY),
        ("created_at", TS)),
    "stock_logs": _schema(
        ("id", T.LongType()), ("log_time", TS), ("store_id", T.IntegerType()),
        ("sku_id", T.StringType()), ("current_stock", T.IntegerType()),
        ("restock_threshold", T.IntegerType()), ("created_at", TS)),
    "store_managers": _schema(("store_id", T.IntegerType()), ("email", T.StringType())),
    "store_targets": _schema(
        ("store_id", T.IntegerType()), ("daily_target", MONEY), ("updated_at", TS)),
    "alert_outbox": _schema(
        ("alert_id", T.StringType()), ("created_at", TS), ("body", T.StringType())),
}

# The five tables of the operational database, parents before children.
SOURCE_TABLES = ("menu_skus", "promo_codes", "order_headers", "order_lines", "stock_logs")

# NOT NULL columns of each source table (row ids are generated, so not listed).
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "menu_skus": ("sku_id", "item_name", "category", "price"),
    "promo_codes": ("discount_code", "discount_amount"),
    "order_headers": ("order_id", "customer_id", "store_id", "order_time", "total_amount"),
    "order_lines": ("order_id", "sku_id", "quantity", "unit_price"),
    "stock_logs": ("log_time", "store_id", "sku_id", "current_stock", "restock_threshold"),
}

# Text length limits in characters (VARCHAR(n)).
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "menu_skus": {"sku_id": 50, "item_name": 255, "category": 100},
    "promo_codes": {"discount_code": 50},
    "order_headers": {"order_id": 50, "customer_id": 75, "store_id": 10},
    "order_lines": {"order_id": 50, "sku_id": 50, "discount_code": 50},
    "stock_logs": {"sku_id": 50},
}

# Primary key of each source table.
PRIMARY_KEYS: dict[str, str] = {
    "menu_skus": "sku_id",
    "promo_codes": "discount_code",
    "order_headers": "order_id",
    "order_lines": "id",
    "stock_logs": "id",
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("order_lines", "order_id", "order_headers", "order_id"),
    ("order_lines", "sku_id", "menu_skus", "sku_id"),
    ("order_lines", "discount_code", "promo_codes", "discount_code"),
    ("stock_logs", "sku_id", "menu_skus", "sku_id"),
)


def ruled_columns(table: str) -> list[str]:
    """Columns of ``table`` that carry a NOT NULL rule or a length limit, in schema order."""
    ruled = set(REQUIRED_COLUMNS.get(table, ())) | set(LENGTH_LIMITS.get(table, {}))
    return [f.name for f in SCHEMAS[table].fields if f.name in ruled]
