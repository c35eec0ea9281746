"""Operators on the hand-checked fixture: boundaries, ties, NULLs and copies."""

import datetime as dt

from pyspark.sql import functions as F

import pytest

from retailflow.operators import curation as cur
from retailflow.operators import inventory as inv
from retailflow.operators import quality as q
from retailflow.operators import sales
from tests.fixture_rows import frames

AS_OF = "2024-01-30"


@pytest.fixture(scope="module")
def t(spark):
    return frames(spark)


@pytest.fixture(scope="module")
def curated(t):
    skus = cur.clean_skus(t["menu_skus"])
    discounts = cur.clean_discounts(t["promo_codes"])
    items = cur.curated_items(t["order_lines"], skus, discounts)
    return skus, discounts, items


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_clean_skus(curated):
    skus, _, _ = curated
    assert rows(skus, "sku_id", "item_name", "category") == [
        ("S1", "alpha pie", "mains"), ("S2", "beta soda", "drinks")]


def test_attach_discounts_drops_undiscounted_unless_asked(t, curated):
    skus, discounts, items = curated
    assert items.count() == 4
    kept = cur.curated_items(t["order_lines"], skus, discounts, keep_undiscounted=True)
    assert kept.count() == 5
    assert rows(kept.filter("id = 2"), "line_discount_amount") == [(0,)]


def test_attach_order_totals_keeps_null_totals(t, curated):
    _, _, items = curated
    orders = cur.attach_order_totals(cur.clean_orders(t["order_headers"]), cur.order_totals(items))
    got = {r.order_id: (r.order_total, r.total_discount_amount) for r in orders.collect()}
    assert got == {"O1": (20, 5), "O2": (4, 10), "O3": (22, 10), "O4": (None, None)}
    assert rows(orders.filter("order_id = 'O3'"), "day_of_week") == [("Saturday",)]


def test_value_inventory(t, curated):
    skus, _, _ = curated
    valued = cur.value_inventory(cur.clean_inventory(t["stock_logs"]), skus)
    assert rows(valued, "id", "stock_value") == [(1, 500), (2, 100), (4, 130), (5, 120)]
    with_zero = cur.value_inventory(cur.clean_inventory(t["stock_logs"], keep_zero=True), skus)
    assert with_zero.count() == 5


def test_order_analytics(t):
    wide = sales.order_analytics(t["order_headers"], t["order_lines"], t["menu_skus"])
    assert wide.count() == 6
    assert rows(wide.filter("order_id = 'O2'"), "item_total") == [(-6.0,)]
    assert set(rows(wide.filter("order_id = 'O3'"), "day_of_week")) == {(7,)}


def test_low_inventory_status_boundaries(t):
    got = rows(inv.low_inventory(t["stock_logs"], t["menu_skus"]),
               "store_id", "sku_id", "current_stock", "stock_status")
    assert got == [(1, "S1", 10, "CRITICAL"), (1, "S2", 0, "CRITICAL"),
                   (2, "S1", 12, "LOW"), (2, "S1", 13, "NORMAL")]


def test_latest_inventory_ties(t):
    assert rows(inv.latest_inventory(t["stock_logs"]), "id") == [(2,), (3,), (4,), (5,)]
    assert rows(inv.latest_inventory(t["stock_logs"], keep_ties=False), "id") == [(2,), (3,), (5,)]


def test_top_skus_per_store_ties_and_window_edges(t, curated):
    skus, _, items = curated
    orders = cur.clean_orders(t["order_headers"])
    top = sales.top_skus_per_store(orders, items, skus, AS_OF)
    assert [tuple(r) for r in top.collect()] == [("1", "S1", "alpha pie", 3),
                                                 ("1", "S2", "beta soda", 3)]
    top1 = sales.top_skus_per_store(orders, items, skus, AS_OF, k=1)
    assert [r.sku_id for r in top1.collect()] == ["S1"]


def test_category_revenue(curated):
    _, _, items = curated
    got = [tuple(r) for r in sales.category_revenue(items).collect()]
    assert got == [("mains", 30.0, 10.0, 40.0), ("drinks", 16.0, 15.0, 31.0)]


def test_high_discount_orders_rounds_before_comparing(curated):
    _, _, items = curated
    got = [tuple(r) for r in sales.high_discount_orders(items).collect()]
    assert got == [("O2", 4.0, 10.0, 250.0), ("O3", 22.0, 10.0, 45.45)]
    assert "O1" not in [r.order_id for r in sales.high_discount_orders(items, 25).collect()]


def test_hourly_revenue(t):
    orders = cur.clean_orders(t["order_headers"])
    assert [tuple(r) for r in sales.hourly_revenue(orders, AS_OF).collect()] == [
        (0, 1, 25.0), (12, 2, 21.0)]


def test_high_value_customers(t):
    orders = cur.clean_orders(t["order_headers"])
    assert sales.high_value_customers(orders, AS_OF).count() == 0
    got = sales.high_value_customers(orders, AS_OF, min_orders=2, min_spent=25)
    assert [tuple(r) for r in got.collect()] == [("C1", 2, 25.0)]


def test_running_revenue(t):
    got = [(r.store_id, r.running_total)
           for r in sales.running_revenue(cur.clean_orders(t["order_headers"])).collect()]
    assert got == [("1", 0.0), ("1", 25.0), ("1", 37.0), ("2", 9.0)]


def test_most_discounted_products(curated):
    _, _, items = curated
    got = [(r.sku_id, r.total_discount) for r in sales.most_discounted_products(items).collect()]
    assert got == [("S2", 15.0), ("S1", 10.0)]


def test_billed_order_totals(t):
    got = dict(rows(sales.billed_order_totals(t["order_lines"]), "order_id", "billed_total"))
    assert got == {"O1": 25, "O2": 0, "O3": 12}


def test_billed_totals_count_identical_copies_once(spark, t):
    doubled = t["order_lines"].unionByName(t["order_lines"].filter("id = 1"))
    got = dict(rows(sales.billed_order_totals(doubled), "order_id", "billed_total"))
    assert got["O1"] == 25


def test_orders_with_items(t):
    assert q.orders_with_items(t["order_headers"], t["order_lines"]).first()[0] == 3


def test_weekend_stock_risk(t):
    got = [tuple(r) for r in inv.weekend_stock_risk(
        t["order_headers"], t["order_lines"], t["stock_logs"], AS_OF).collect()]
    assert got == [(1, "S2", 0, 1.5)]


def test_low_stock_alerts_keep_stores_without_contact(t):
    got = rows(inv.low_stock_alerts(t["stock_logs"], t["menu_skus"], t["store_managers"]),
               "store_id", "sku_id", "current_stock", "stock_status", "email")
    assert got == [(1, "S1", 10, "CRITICAL", "one@example.com"),
                   (1, "S2", 0, "CRITICAL", "one@example.com"),
                   (2, "S1", 12, "LOW", None)]


def test_revenue_target_alerts(t):
    got = rows(sales.revenue_target_alerts(t["order_headers"], t["store_targets"], AS_OF),
               "store_id", "revenue", "shortfall")
    assert got == [(1, 0.0, 30.0), (2, 0.0, 5.0)]


def test_daily_sku_units(t):
    got = rows(sales.daily_sku_units(t["order_headers"], t["order_lines"]),
               "order_date", "store_id", "sku_id", "units", "lines")
    day = dt.date.fromisoformat
    assert got == [(day("2024-01-22"), 1, "S2", 1, 1), (day("2024-01-23"), 1, "S1", 3, 2),
                   (day("2024-01-27"), 1, "S1", 1, 1), (day("2024-01-27"), 1, "S2", 3, 2),
                   (day("2024-01-27"), 1, "S9", 1, 1)]


def test_last_weekend():
    assert inv.last_weekend("2024-01-30") == (dt.date(2024, 1, 27), dt.date(2024, 1, 28))
    assert inv.last_weekend("2024-01-28") == (dt.date(2024, 1, 20), dt.date(2024, 1, 21))


def test_results_do_not_depend_on_partitioning(spark, t, curated):
    skus, _, items = curated
    orders = cur.clean_orders(t["order_headers"])
    base = sales.top_skus_per_store(orders, items, skus, AS_OF).collect()
    spread = sales.top_skus_per_store(orders.repartition(7), items.repartition(5), skus, AS_OF)
    assert spread.collect() == base


def test_stock_snapshot_history_carries_forward(t):
    history = inv.stock_snapshot_history(t["stock_logs"], "2024-01-30")
    assert history.count() <= t["stock_logs"].count()
    days = history.selectExpr("explode(sequence(first_day, last_day)) log_date", "*")
    got = rows(days, "log_date", "store_id", "sku_id", "current_stock")
    day = dt.date.fromisoformat
    assert got == [(day("2024-01-28"), 1, "S1", 50), (day("2024-01-29"), 1, "S1", 10),
                   (day("2024-01-29"), 1, "S2", 0), (day("2024-01-29"), 2, "S1", 12),
                   (day("2024-01-30"), 1, "S1", 10), (day("2024-01-30"), 1, "S2", 0),
                   (day("2024-01-30"), 2, "S1", 12)]
    assert inv.stock_snapshot_history(t["stock_logs"], "2024-01-28").count() == 1


def test_approximate_hourly_orders_within_five_percent(spark, sf001):
    from retailflow.plans import sales as jobs
    exact = {r.order_hour: r.total_orders for r in jobs.hourly_revenue(spark, sf001).collect()}
    approx = {r.order_hour: r.total_orders
              for r in jobs.hourly_revenue_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_discount_percentage_rounds_exactly_half_away_from_zero(spark):
    import random
    from decimal import ROUND_HALF_UP
    from decimal import Decimal as D

    from retailflow.schemas import SCHEMAS

    rng = random.Random(7)
    lines, expected = [], {}
    for n in range(400):
        order = f"O{n}"
        rows = [(rng.choice([-1, 1, 2, 3, 40]), D(rng.randint(1, 3000)) / 100,
                 D(rng.randint(0, 1500)) / 100) for _ in range(rng.randint(1, 4))]
        total = sum(q * p for q, p, _ in rows)
        discount = sum(d for _, _, d in rows)
        if total != 0:
            pct = (discount * 100 / total).quantize(D("0.01"), rounding=ROUND_HALF_UP)
            if pct > 30:
                expected[order] = float(pct)
        for i, (q, p, d) in enumerate(rows):
            lines.append((n * 10 + i, order, "S1", q, p, "D5", d, None))
    items = spark.createDataFrame(lines, SCHEMAS["order_lines"]).withColumn(
        "item_total", F.col("quantity") * F.col("unit_price"))
    got = {r.order_id: r.discount_pct for r in sales.high_discount_orders(items).collect()}
    assert got == expected


def test_time_windows_ignore_the_session_time_zone(spark, t):
    from retailflow.functions.columns import day_start

    orders = cur.clean_orders(t["order_headers"])
    before = sales.hourly_revenue(orders, AS_OF).collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        literal = spark.range(1).select(day_start(AS_OF, -7).alias("t")).first().t
        assert literal == dt.datetime(2024, 1, 23)
        assert sales.hourly_revenue(orders, AS_OF).collect() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_stock_cover_days(t):
    got = rows(inv.stock_cover_days(t["order_headers"], t["order_lines"], t["stock_logs"], AS_OF),
               "store_id", "sku_id", "current_stock", "avg_daily_units", "cover_days")
    assert got == [(1, "S1", 10, 4 / 7, 10 / (4 / 7)), (1, "S2", 0, 3 / 7, 0.0)]
