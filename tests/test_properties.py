"""Whole-table identities that must hold on any data."""

import math

from pyspark.sql import functions as F

from retailflow.operators import curation as cur
from retailflow.plans import alerts, sales
from retailflow.sources.tables import read_table


def test_last_running_total_is_store_revenue(spark, odd):
    running = sales.running_revenue(spark, odd)
    last = {r.store_id: r.running_total for r in
            running.groupBy("store_id").agg(F.max_by("running_total", "order_date")
                                            .alias("running_total")).collect()}
    orders = cur.clean_orders(read_table(spark, odd, "order_headers"))
    revenue = {r.store_id: r.total for r in
               orders.groupBy("store_id").agg(F.sum("total_amount").cast("double").alias("total"))
               .collect()}
    assert last.keys() == revenue.keys()
    for store, total in revenue.items():
        assert (total is None and last[store] is None) or math.isclose(last[store], total,
                                                                        abs_tol=1e-6)


def test_category_revenue_sums_to_order_totals(spark, odd):
    categories = sales.category_revenue(spark, odd).agg(F.sum("revenue")).first()[0]
    # per order, not per header row: repeated headers repeat their totals
    orders = sales.order_totals(spark, odd).agg(F.sum("order_total")).first()[0]
    assert math.isclose(categories, orders, rel_tol=1e-9)


def test_split_alerts_keeps_every_message_once(spark, odd):
    split = alerts.split_alerts(spark, odd)
    stored = read_table(spark, odd, "alert_outbox")
    assert split.count() == stored.count()
    assert split.drop("is_valid").exceptAll(stored).count() == 0
