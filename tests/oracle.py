"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("menu_skus", "promo_codes", "store_managers", "store_targets", "order_headers",
          "order_lines", "stock_logs", "alert_outbox")


def data_dir(scale: str) -> str:
    """Folder of one data size (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = normalised(spark_rows), normalised(duck_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in Spark: {only_a}\nonly in SQL: {only_b}"


def _is_number(v) -> bool:
    return isinstance(v, (float, decimal.Decimal)) and not (isinstance(v, float) and math.isnan(v))


def close_rows(spark_rows, duck_rows) -> bool:
    """Multiset equality where numbers may differ by float rounding (1e-9 relative).

    Rows are grouped by their non-numeric values and matched in numeric order
    within each group.
    """
    def split(rows):
        groups = {}
        for r in rows:
            key = tuple("#" if _is_number(v) else _norm(v) for v in r)
            groups.setdefault(key, []).append(
                tuple(float(v) for v in r if _is_number(v)))
        return {k: sorted(v) for k, v in groups.items()}

    a, b = split(spark_rows), split(duck_rows)
    if a.keys() != b.keys() or any(len(a[k]) != len(b[k]) for k in a):
        return False
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
               for k in a for ra, rb in zip(a[k], b[k]) for x, y in zip(ra, rb))


def same_rows(df, source_dir: str, sql: str) -> tuple[bool, str]:
    """Multiset equality of a DataFrame and a statement, numbers to float precision."""
    cols, duck = duckdb_rows(source_dir, sql)
    got = [tuple(r) for r in df.collect()]
    if list(df.columns) != cols:
        return False, f"columns differ: {df.columns} vs {cols}"
    ok = normalised(got) == normalised(duck) or close_rows(got, duck)
    return ok, "" if ok else diff(got, duck) + f"\ncounts {len(got)} vs {len(duck)}"
