"""Column expressions shared by the operators (all JVM-side built-ins)."""

from retailflow.functions.columns import (
    as_double,
    day_start,
    nonblank,
    reading_struct,
    stock_status,
    store_number,
    timestamp_ntz,
)

__all__ = [
    "as_double",
    "day_start",
    "nonblank",
    "reading_struct",
    "stock_status",
    "store_number",
    "timestamp_ntz",
]
