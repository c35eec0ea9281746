"""Column expressions used across the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stock status labels, most urgent first.
CRITICAL, LOW, NORMAL = "CRITICAL", "LOW", "NORMAL"


def nonblank(c: str | Column) -> Column:
    """True when the text is neither NULL nor the empty string."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != F.lit(""))


def as_double(c: str | Column) -> Column:
    """Money is summed as decimal and converted to double only on output."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double")


def day_start(day: dt.date | str, offset_days: int = 0) -> Column:
    """Midnight of ``day + offset_days`` as a TIMESTAMP_NTZ literal.

    Comparing the bare timestamp column with this literal lets the filter reach the
    Parquet scan as a pushed predicate.
    """
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    start = dt.datetime.combine(day + dt.timedelta(days=offset_days), dt.time())
    return timestamp_ntz(start)


def timestamp_ntz(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal with exactly this wall-clock time.

    Built from text, so neither the Python process's zone nor the session zone
    shifts it (a naive ``datetime`` literal would be read in the local zone).
    """
    return F.lit(value.isoformat(sep=" ", timespec="microseconds")).cast("timestamp_ntz")


def store_number(c: str | Column) -> Column:
    """Order headers carry the store as text ('17', '  17'); read it as an integer.

    Surrounding spaces are ignored; text that is not a number gives NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(c).try_cast("int")


def stock_status(stock: str | Column, threshold: str | Column,
                 low_factor: Decimal | str | float = Decimal("1.2")) -> Column:
    """CRITICAL at or below the restock threshold, LOW at or below threshold x factor.

    The factor is a decimal literal, so the comparison is exact.  A NULL stock or
    threshold gives NORMAL.
    """
    stock = F.col(stock) if isinstance(stock, str) else stock
    threshold = F.col(threshold) if isinstance(threshold, str) else threshold
    factor = F.lit(Decimal(str(low_factor)))
    return (F.when(stock <= threshold, F.lit(CRITICAL))
            .when(stock <= threshold * factor, F.lit(LOW))
            .otherwise(F.lit(NORMAL)))


def reading_struct(*payload: str) -> Column:
    """A stock reading ordered by (log_time, id) for ``max``: the newest reading wins.

    ``max`` over this struct is a sort aggregate with a map-side partial step, so even a store and SKU holding a large share of all readings reduces to
    one row per map task before the shuffle.
    """
    return F.struct(F.col("log_time"), F.col("id"), *[F.col(c) for c in payload])
