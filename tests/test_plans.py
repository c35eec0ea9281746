"""Physical plans: pushed filters, pruned scans, map-side top-k, no Python in hot paths."""

import contextlib
import io

import pytest

from retailflow.plans import inventory, sales


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_recent_window_is_pushed_to_the_scan(spark, sf001):
    text = plan(sales.hourly_revenue(spark, sf001))
    assert "GreaterThanOrEqual(order_time,2024-01-23T00:00)" in text
    assert "ReadSchema: struct<order_id:string,order_time:timestamp_ntz,total_amount:decimal(10,2)>" in text


def test_weekend_range_is_pushed_to_the_scan(spark, sf001):
    text = plan(inventory.weekend_stock_risk(spark, sf001))
    assert "GreaterThanOrEqual(order_time,2024-01-27T00:00)" in text
    assert "LessThan(order_time,2024-01-29T00:00)" in text


def test_top_k_is_cut_before_the_shuffle(spark, sf001):
    text = plan(sales.top_skus_per_store(spark, sf001))
    assert "WindowGroupLimit" in text and ", Partial" in text


def test_latest_readings_filter_against_a_checked_broadcast(spark, sf001):
    text = plan(inventory.latest_inventory(spark, sf001))
    assert "BroadcastHashJoin" in text and "Window" not in text


def test_newest_reading_is_a_partial_aggregate(spark, sf001):
    text = plan(inventory.low_stock_alerts(spark, sf001))
    assert "partial_max(" in text


@pytest.mark.parametrize("job", [sales.top_skus_per_store, sales.category_revenue,
                                 sales.high_discount_orders, sales.order_analytics,
                                 sales.billing_mismatch_orders, inventory.low_inventory,
                                 inventory.weekend_stock_risk])
def test_no_python_evaluation(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_billing_pre_aggregates_before_each_shuffle(spark, sf001):
    text = plan(sales.billed_order_totals(spark, sf001))
    assert "REPARTITION_BY_COL" not in text
    assert "partial_first(" in text and "partial_sum(" in text
