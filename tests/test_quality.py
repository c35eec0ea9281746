"""Integrity checks, deletions, all-or-nothing appends and defaults."""

import datetime as dt
from decimal import Decimal as D

import pytest

from retailflow.operators import quality as q
from retailflow.schemas import SCHEMAS
from retailflow.sources.curated import load_tables
from tests.fixture_rows import ROWS, frames


@pytest.fixture(scope="module")
def t(spark):
    return frames(spark)


def test_column_violations_counts_nulls_and_long_text(spark):
    long_name = "x" * 256
    menu = spark.createDataFrame(
        [("S1", long_name, None, D("1.00"), None), ("S2", "ok", "c", None, None)],
        SCHEMAS["menu_skus"])
    got = {(r.column_name): (r.null_rows, r.long_rows)
           for r in q.column_violations(menu, "menu_skus").collect()}
    assert got == {"sku_id": (0, 0), "item_name": (0, 1), "category": (1, 0), "price": (1, 0)}


def test_column_violations_has_21_rules(t):
    assert q.all_column_violations(t).count() == 21


def test_duplicate_keys_reports_null_and_repeats(t):
    got = sorted((r.table_name, r.key_value, r.row_count)
                 for r in q.all_duplicate_keys(t).collect())
    assert got == [("promo_codes", None, 1)]


def test_orphan_rows(t):
    got = sorted(tuple(r) for r in q.all_orphan_rows(t).collect())
    assert got == [("order_lines.discount_code", 3, "D10"),
                   ("order_lines.sku_id", 7, "S9")]


def test_propagate_deletes_cascades_nulls_and_refuses(t):
    outcome = q.propagate_deletes(t, "2024-01-23", codes=("D5",), skus=("S2", "S3"))
    assert outcome.refused_skus == ["S2"]
    assert outcome.menu_skus.count() == 3          # S3 is not on the menu; S2 refused
    lines = {r.id: r for r in outcome.order_lines.collect()}
    assert 3 not in lines                          # O2 was before the cut
    assert lines[1].discount_code is None and lines[1].discount_amount == D("5.00")
    assert len(lines) == 6


def test_quarantine_reasons(spark, t):
    lines = t["order_lines"].unionByName(t["order_lines"].filter("id = 1"))
    # made-up faulty lines: unknown order, missing SKU, unknown code
    extra = spark.createDataFrame(
        [(8, "O9", "S1", 1, D("1.00"), None, D("0.00"), None),
         (9, "O1", None, 1, D("1.00"), None, D("0.00"), None),
         (10, "O1", "S1", 1, D("1.00"), "NOPE", D("1.00"), None)], SCHEMAS["order_lines"])
    judged = q.quarantine_invalid_rows(lines.unionByName(extra), t["order_headers"],
                                       t["menu_skus"], t["promo_codes"]).collect()
    reasons = sorted((r.id, r.reason) for r in judged if r.reason)
    assert reasons == [(1, "repeated_row"), (3, "unknown_code"), (7, "unknown_sku"),
                       (8, "unknown_order"), (9, "missing_value"), (10, "unknown_code")]
    assert len(judged) == 11


def test_append_discount_codes_all_or_nothing(spark, t):
    clean = t["promo_codes"].filter("discount_code is not null")
    ok = q.append_discount_codes(clean, q.seeded_codes(spark))
    assert ok.appended and ok.table.count() == 8
    refused = q.append_discount_codes(t["promo_codes"], q.seeded_codes(spark))
    assert not refused.appended
    assert [r.key_value for r in refused.clashes.collect()] == [None]
    assert refused.table.count() == 3
    clash = spark.createDataFrame([("D5", D("1.00"))], "discount_code string, discount_amount decimal(5,2)")
    assert [r.key_value for r in q.append_discount_codes(clean, clash).clashes.collect()] == ["D5"]


def test_apply_defaults_fills_only_absent_columns(spark, t):
    bare = t["order_lines"].drop("id", "discount_code", "created_at")
    load = dt.datetime(2024, 2, 1)
    out = q.apply_defaults(bare.repartition(3), "order_lines", load, first_id=100).collect()
    assert len(out) == 7
    assert len({r.id for r in out}) == 7 and min(r.id for r in out) >= 100
    assert {r.created_at for r in out} == {load}
    assert {r.discount_code for r in out} == {None}
    assert sorted(r.discount_amount for r in out) == sorted(x[6] for x in ROWS["order_lines"])
    no_amount = q.apply_defaults(bare.drop("discount_amount"), "order_lines", load).collect()
    assert {r.discount_amount for r in no_amount} == {D("0.00")}


def test_load_tables_loads_clean_parents_and_rejects_orphans(spark, t, scratch):
    src = f"{scratch}/src"
    t["menu_skus"].filter("sku_id <> ''").write.parquet(f"{src}/menu_skus.parquet")
    t["promo_codes"].filter("discount_code is not null").write.parquet(f"{src}/promo_codes.parquet")
    t["order_headers"].write.parquet(f"{src}/order_headers.parquet")
    t["order_lines"].write.parquet(f"{src}/order_lines.parquet")  # has orphans
    # stock_logs is missing on purpose
    report = {r.table_name: (r.status, r.row_count)
              for r in load_tables(spark, src, f"{scratch}/out").collect()}
    assert report == {"menu_skus": ("loaded", 2), "promo_codes": ("loaded", 2),
                      "order_headers": ("loaded", 4), "order_lines": ("rejected", 7),
                      "stock_logs": ("rejected", None)}
    assert spark.read.parquet(f"{scratch}/out/menu_skus").count() == 2


def test_quarantine_generates_many_copies_exactly(spark, t):
    line = t["order_lines"].filter("id = 4")
    copies = line
    for _ in range(9):
        copies = copies.unionByName(line)
    judged = q.quarantine_invalid_rows(copies.repartition(4), t["order_headers"],
                                       t["menu_skus"], t["promo_codes"], copy_chunk=3).collect()
    assert len(judged) == 10
    assert sorted(r.reason or "" for r in judged) == [""] + ["repeated_row"] * 9
    assert {r.quantity for r in judged} == {1}


def test_load_tables_from_csv_extracts_fills_defaults(spark, t, scratch):
    from retailflow.sources.files import write_csv

    src = f"{scratch}/csv"
    write_csv(t["menu_skus"].filter("sku_id <> ''").drop("created_at"), f"{src}/menu_skus.csv")
    write_csv(t["promo_codes"].filter("discount_code is not null").drop("created_at"),
              f"{src}/promo_codes.csv")
    write_csv(t["order_headers"].drop("created_at"), f"{src}/order_headers.csv")
    lines = t["order_lines"].filter("sku_id <> 'S9' and (discount_code is null or discount_code = 'D5')")
    write_csv(lines.drop("id", "created_at"), f"{src}/order_lines.csv")
    load = dt.datetime(2024, 2, 1)
    report = {r.table_name: (r.status, r.row_count)
              for r in load_tables(spark, src, f"{scratch}/out", fmt="csv", load_time=load).collect()}
    assert report["menu_skus"] == ("loaded", 2)
    assert report["order_lines"] == ("loaded", lines.count())
    assert report["stock_logs"] == ("rejected", None)
    stored = spark.read.parquet(f"{scratch}/out/order_lines").collect()
    assert len({r.id for r in stored}) == len(stored)
    assert {r.created_at for r in stored} == {load}


def test_refusals_are_reported_in_the_log(spark, t, caplog):
    with caplog.at_level("WARNING", logger="retailflow.operators.quality"):
        q.propagate_deletes(t, skus=("S1",))
        q.append_discount_codes(t["promo_codes"], q.seeded_codes(spark))
    text = caplog.text
    assert "refused to delete SKUs" in text and "S1" in text
    assert "refused to append promotion codes" in text
