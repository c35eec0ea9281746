"""Integrity checks and whole-table jobs that replace the database's guarantees.

The operational database enforces keys, NOT NULL columns, length limits and foreign
keys on insert.  Parquet enforces none, so these jobs find the rows that would
break them, apply deletions with the declared referential rules, and gate appends
that must be all or nothing.  Each check is one pass over a table; nothing is
collected to the driver except the outcome of an all-or-nothing decision.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.functions.columns import day_start, timestamp_ntz
from retailflow.schemas import (
    FOREIGN_KEYS,
    LENGTH_LIMITS,
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
    SCHEMAS,
    SOURCE_TABLES,
    ruled_columns,
)

log = logging.getLogger(__name__)


def table_row_counts(tables: dict[str, DataFrame],
                     names: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    """``table_name, row_count`` per table, repeated rows included."""
    counts = [tables[n].agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def orders_with_items(order_headers: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Number of distinct header order ids that appear on at least one line.

    Both sides are reduced to distinct ids by map-side partial aggregation before
    the join, so an order with very many lines costs one row per map task.
    """
    ids = order_headers.select("order_id").distinct()
    with_lines = order_lines.select("order_id").distinct()
    return (ids.join(with_lines, "order_id", "inner")
            .agg(F.count(F.lit(1)).alias("orders_with_items")))


def inventory_log_counts(stock_logs: DataFrame, limit: int = 5) -> DataFrame:
    """Readings per store for the ``limit`` smallest non-NULL store ids."""
    return (stock_logs.filter(F.col("store_id").isNotNull())
            .groupBy("store_id").agg(F.count(F.lit(1)).alias("log_count"))
            .orderBy("store_id").limit(limit))


def column_violations(df: DataFrame, table: str) -> DataFrame:
    """Per ruled column: rows breaking its NOT NULL rule and rows over its length limit.

    One aggregate pass over the table computes every count; the single result row
    is then unpivoted into one row per column.  Length is in characters.
    """
    required = set(REQUIRED_COLUMNS.get(table, ()))
    limits = LENGTH_LIMITS.get(table, {})
    cols = ruled_columns(table)
    aggs = []
    for c in cols:
        nulls = F.count_if(F.col(c).isNull()) if c in required else F.lit(0).cast("bigint")
        longs = (F.count_if(F.char_length(c) > limits[c]) if c in limits
                 else F.lit(0).cast("bigint"))
        aggs += [nulls.alias(f"{c}__null"), longs.alias(f"{c}__long")]
    one_row = df.agg(*aggs)
    per_column = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.col(f"{c}__null").cast("bigint").alias("null_rows"),
                 F.col(f"{c}__long").cast("bigint").alias("long_rows")) for c in cols]))
    return (one_row.select(per_column.alias("v"))
            .select(F.lit(table).alias("table_name"), "v.column_name", "v.null_rows",
                    "v.long_rows"))


def all_column_violations(tables: dict[str, DataFrame],
                          names: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    """Column rule violations of every source table, one row per ruled column."""
    out = None
    for n in names:
        v = column_violations(tables[n], n)
        out = v if out is None else out.unionByName(v)
    return out


def duplicate_keys(df: DataFrame, table: str, key: str | None = None) -> DataFrame:
    """Key values that are NULL or held by more than one row, with their row counts.

    Counting per key is a hash aggregate with map-side partial counts.
    """
    key = key or PRIMARY_KEYS[table]
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col(key).isNull() | (F.col("row_count") > 1))
            .select(F.lit(table).alias("table_name"),
                    F.col(key).cast("string").alias("key_value"), "row_count"))


def all_duplicate_keys(tables: dict[str, DataFrame],
                       names: tuple[str, ...] = SOURCE_TABLES) -> DataFrame:
    """NULL or repeated primary-key values of every source table."""
    out = None
    for n in names:
        d = duplicate_keys(tables[n], n)
        out = d if out is None else out.unionByName(d)
    return out


def orphan_rows(child: DataFrame, parent: DataFrame, child_table: str, column: str,
                parent_column: str | None = None) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent value (exact text).

    A left-anti join against the parent's keys, whose copies do no harm, so adaptive
    execution can split a key that holds very many rows; NULL is never an orphan.
    """
    parent_keys = parent.select(F.col(parent_column or column).alias("_key"))
    return (child.filter(F.col(column).isNotNull())
            .join(parent_keys, F.col(column) == F.col("_key"), "left_anti")
            .select(F.lit(f"{child_table}.{column}").alias("reference"),
                    F.col("id").alias("row_id"), F.col(column).alias("key_value")))


def all_orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan child rows of all four declared references."""
    out = None
    for child, col, parent, pcol in FOREIGN_KEYS:
        o = orphan_rows(tables[child], tables[parent], child, col, pcol)
        out = o if out is None else out.unionByName(o)
    return out


@dataclass
class DeletionOutcome:
    """Tables after a deletion, and the SKUs whose deletion was refused."""

    order_headers: DataFrame
    order_lines: DataFrame
    promo_codes: DataFrame
    menu_skus: DataFrame
    refused_skus: list[str] = field(default_factory=list)


def propagate_deletes(tables: dict[str, DataFrame], orders_before: dt.date | str | None = None,
                      codes: tuple[str, ...] = (), skus: tuple[str, ...] = ()) -> DeletionOutcome:
    """Delete with the declared referential rules.

    * deleting an order cascades to its lines;
    * deleting a promotion code sets it to NULL on lines and keeps their amount;
    * deleting a SKU that any line or stock reading names is refused.

    ``orders_before`` deletes every order with ``order_time`` before that midnight.
    The SKU check is the one action: it asks which of the named SKUs are in use.
    """
    headers, lines = tables["order_headers"], tables["order_lines"]
    promo, menu = tables["promo_codes"], tables["menu_skus"]
    if orders_before is not None:
        gone = F.col("order_time") < day_start(orders_before)
        deleted_ids = headers.filter(gone).select("order_id")
        headers = headers.filter(~gone | F.col("order_time").isNull())
        lines = (lines.join(deleted_ids, "order_id", "left_anti")
                 .select(*tables["order_lines"].columns))
    if codes:
        hit = F.col("discount_code").isin(list(codes))
        lines = lines.withColumn("discount_code",
                                 F.when(hit, F.lit(None).cast("string"))
                                 .otherwise(F.col("discount_code")))
        promo = promo.filter(~hit | F.col("discount_code").isNull())
    refused: list[str] = []
    if skus:
        wanted = list(skus)
        used = (tables["order_lines"].select("sku_id").filter(F.col("sku_id").isin(wanted))
                .unionByName(tables["stock_logs"].select("sku_id")
                             .filter(F.col("sku_id").isin(wanted)))
                .distinct())
        refused = sorted(r.sku_id for r in used.collect())
        if refused:
            log.warning("refused to delete SKUs still named by lines or stock readings: %s",
                        ", ".join(refused))
        allowed = [s for s in wanted if s not in refused]
        if allowed:
            menu = menu.filter(~F.col("sku_id").isin(allowed))
    return DeletionOutcome(headers, lines, promo, menu, refused)


# Reasons a line is quarantined, in the order they are checked.
REPEATED_ROW, MISSING_VALUE, UNKNOWN_ORDER, UNKNOWN_SKU, UNKNOWN_CODE = (
    "repeated_row", "missing_value", "unknown_order", "unknown_sku", "unknown_code")


# Copies of one line generated per task when the repeated copies are written out.
COPY_CHUNK = 100_000


def quarantine_invalid_rows(order_lines: DataFrame, order_headers: DataFrame,
                            menu_skus: DataFrame, promo_codes: DataFrame,
                            copy_chunk: int = COPY_CHUNK) -> DataFrame:
    """Every order line with ``reason``: NULL for a clean row, else the first failure.

    Among identical copies (same ``id``) one copy is judged on its values and the
    others are ``repeated_row``.  Copies are counted by a hash aggregate on ``id``
    (map-side partial counts), so a group of copies never meets in one task; the
    repeated copies are then generated back in chunks of ``copy_chunk`` rows,
    spread over tasks by a shuffle on (id, chunk).  Lines with unknown orders are
    found by an anti join on the raw headers, which can split a hot order, and
    joined back by ``id``; the menu and code lookups are small dimensions.
    """
    cols = order_lines.columns
    payload = [c for c in cols if c != "id"]
    distinct = (order_lines.groupBy("id")
                .agg(*[F.first(c).alias(c) for c in payload],
                     F.count(F.lit(1)).alias("_copies")))
    unknown = (distinct.select("id", "order_id").join(order_headers.select("order_id"), "order_id", "left_anti")
               .select(F.col("id").alias("_id")).withColumn("_unknown", F.lit(True)))
    skus = menu_skus.select("sku_id").distinct().withColumn("_sku", F.lit(True))
    codes = (promo_codes.select("discount_code").filter(F.col("discount_code").isNotNull())
             .distinct().withColumn("_code", F.lit(True)))
    checked = (distinct.join(unknown, F.col("id").eqNullSafe(F.col("_id")), "left")
               .join(skus, "sku_id", "left")
               .join(codes, "discount_code", "left"))
    missing = (F.col("order_id").isNull() | F.col("sku_id").isNull()
               | F.col("quantity").isNull() | F.col("unit_price").isNull())
    reason = (F.when(missing, F.lit(MISSING_VALUE))
              .when(F.col("_unknown"), F.lit(UNKNOWN_ORDER))
              .when(F.col("_sku").isNull(), F.lit(UNKNOWN_SKU))
              .when(F.col("discount_code").isNotNull() & F.col("_code").isNull(),
                    F.lit(UNKNOWN_CODE)))
    judged = checked.select(*cols, reason.alias("reason"))

    extra = distinct.filter(F.col("_copies") > 1)
    last_chunk = F.floor((F.col("_copies") - 2) / F.lit(copy_chunk))
    chunks = (extra.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk)))
              .repartition("id", "_chunk"))
    first_copy = F.col("_chunk") * copy_chunk + 2
    last_copy = F.least(F.col("_copies"), (F.col("_chunk") + 1) * copy_chunk + 1)
    repeated = (chunks.withColumn("_copy", F.explode(F.sequence(first_copy, last_copy)))
                .select(*cols, F.lit(REPEATED_ROW).alias("reason")))
    return judged.unionByName(repeated)


@dataclass
class AppendOutcome:
    """The table after an all-or-nothing append, whether the append happened, and
    the clashing keys (``table_name, key_value, row_count``; empty when appended)."""

    table: DataFrame
    appended: bool
    clashes: DataFrame


def append_discount_codes(promo_codes: DataFrame, new_codes: DataFrame) -> AppendOutcome:
    """Add codes all or nothing: refused when the result would hold a NULL code or
    the same code twice (exact text).

    The decision is one existence check (``limit(1)``) on the clashing keys; the
    keys themselves stay a lazy DataFrame for reporting.
    """
    cols = ["discount_code", "discount_amount"]
    combined = promo_codes.select(*cols).unionByName(new_codes.select(*cols))
    clashes = duplicate_keys(combined, "promo_codes", "discount_code")
    if clashes.limit(1).count() > 0:
        log.warning("refused to append promotion codes: the result would hold a NULL or "
                    "repeated code")
        return AppendOutcome(promo_codes.select(*cols), False, clashes)
    return AppendOutcome(combined, True, clashes)


# Promotion codes seeded by the operational database, worth 10 to 35 off a line.
SEEDED_CODES = (
    ("WELCOME10", "10.00"),
    ("STUDENT15", "15.00"),
    ("FAMILY20", "20.00"),
    ("WEEKEND25", "25.00"),
    ("LOYALTY30", "30.00"),
    ("BULK35", "35.00"),
)


def seeded_codes(spark: SparkSession) -> DataFrame:
    """The seeded promotion codes as a two-column table (a handful of rows)."""
    schema = T.StructType([T.StructField("discount_code", T.StringType()),
                           T.StructField("discount_amount", T.DecimalType(5, 2))])
    return spark.createDataFrame([(c, Decimal(a)) for c, a in SEEDED_CODES], schema)


def apply_defaults(df: DataFrame, table: str, load_time: dt.datetime,
                   first_id: int = 1) -> DataFrame:
    """Add the columns a table declares but ``df`` lacks, with the table's defaults.

    ``created_at`` is the load time, ``discount_code`` NULL, a line's
    ``discount_amount`` 0.00, and a missing ``id`` a unique bigint of at least
    ``first_id`` (unique, not consecutive).  Present columns keep their values.
    """
    schema = SCHEMAS[table]
    out = df
    for f in schema.fields:
        if f.name in df.columns:
            continue
        if f.name == "created_at":
            value = timestamp_ntz(load_time)
        elif f.name == "id":
            value = F.monotonically_increasing_id() + F.lit(first_id)
        elif f.name == "discount_amount" and table == "order_lines":
            value = F.lit(Decimal("0.00"))
        else:
            value = F.lit(None)
        out = out.withColumn(f.name, value.cast(f.dataType))
    return out.select(*[f.name for f in schema.fields])


def violating_rows(df: DataFrame, table: str, loaded_parents: dict[str, DataFrame]) -> DataFrame:
    """Rows of ``table`` that break a declared rule, for the all-or-nothing load.

    Rules: NULL in a required column or the key, text over its limit, a repeated
    key, or a non-NULL reference absent from a parent that loaded.
    """
    key = PRIMARY_KEYS[table]
    required = set(REQUIRED_COLUMNS[table]) | {key}
    bad = F.lit(False)
    for c in required:
        bad = bad | F.col(c).isNull()
    for c, n in LENGTH_LIMITS[table].items():
        bad = bad | (F.char_length(c) > n)
    flagged = df.filter(bad).select(key)
    repeated = (df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") > 1).select(key))
    out = flagged.unionByName(repeated)
    for child, col, parent, pcol in FOREIGN_KEYS:
        if child == table and parent in loaded_parents:
            orphans = orphan_rows(df, loaded_parents[parent], child, col, pcol)
            out = out.unionByName(orphans.select(F.col("row_id").cast(df.schema[key].dataType)
                                                 .alias(key)))
    return out


def curation_audit(order_lines: DataFrame, skus: DataFrame, discounts: DataFrame) -> DataFrame:
    """Per entry date, which order lines curation keeps, drops or counts twice, and their value.

    Every stored line has one outcome, the first that applies: ``missing_value``,
    ``no_code``, ``unknown_sku``, ``unknown_code`` or ``kept``.  A kept line gives one
    curated line for each match in the clean menu and codes.  ``skus`` and ``discounts``
    are the clean tables; both are first reduced to the number of rows per key.
    """
    def matches(table: DataFrame, key: str, name: str) -> DataFrame:
        return table.groupBy(key).agg(F.count(F.lit(1)).alias(name))

    def missing(name: str) -> Column:
        return F.col(name).isNull() | (F.col(name) == F.lit("" if name.endswith("_id") else 0))

    value = F.coalesce(F.col("quantity") * F.col("unit_price"), F.lit(0))
    outcome = (F.when(missing("order_id") | missing("sku_id") | missing("quantity") | missing("unit_price"), "missing_value")
               .when(F.col("discount_code").isNull() | (F.col("discount_code") == ""), "no_code")
               .when(F.col("of_sku").isNull(), "unknown_sku").when(F.col("of_code").isNull(), "unknown_code").otherwise("kept"))
    copies = F.when(F.col("outcome") == "kept", F.col("of_sku") * F.col("of_code")).otherwise(0)
    return (order_lines.join(matches(skus, "sku_id", "of_sku"), "sku_id", "left")
            .join(matches(discounts.select(F.col("discount_code")), "discount_code", "of_code"), "discount_code", "left")
            .select(F.to_date("created_at").alias("entry_date"), outcome.alias("outcome"), value.alias("value"), "of_sku", "of_code")
            .withColumn("copies", copies)
            .groupBy("entry_date", "outcome")
            .agg(F.count(F.lit(1)).alias("source_lines"), F.sum("value").cast("double").alias("source_value"),
                 F.sum("copies").alias("curated_lines"), F.sum(F.col("value") * F.col("copies")).cast("double").alias("curated_value")))
