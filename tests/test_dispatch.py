"""End-to-end alert runs over the hand-checked fixture written as extracts."""

import datetime as dt
import json

import pytest

from retailflow.plans import alerts
from tests.fixture_rows import frames

RUN = dt.datetime(2024, 1, 30, 7, 0)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("extracts"))
    for name, df in frames(spark).items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_low_stock_dispatch_one_message_per_alert_and_rerun_adds_nothing(spark, source, scratch):
    outbox = f"{scratch}/outbox"
    got = alerts.low_stock_alert_dispatch(spark, source, outbox, RUN).collect()
    assert sorted((r.store_id, r.email) for r in got) == [
        ("1", "one@example.com"), ("1", "one@example.com"), ("2", "")]
    assert all(("CRITICAL" in r.note or "LOW" in r.note) and "S" in r.note for r in got)
    alerts.low_stock_alert_dispatch(spark, source, outbox, RUN)
    stored = spark.read.parquet(outbox).collect()
    assert len(stored) == 3
    assert {json.loads(r.body)["store_id"] for r in stored} == {"1", "2"}
    assert {r.created_at for r in stored} == {RUN}


def test_weekend_risk_dispatch_addresses_every_contact(spark, source, scratch):
    got = alerts.weekend_risk_alert_dispatch(spark, source, f"{scratch}/o", RUN).collect()
    assert [(r.store_id, r.email) for r in got] == [("1", "one@example.com")]
    assert "S2" in got[0].note


def test_revenue_dispatch_states_the_shortfall(spark, source, scratch):
    got = sorted(alerts.revenue_target_alert_dispatch(spark, source, f"{scratch}/o", RUN).collect())
    assert [(r.store_id, r.email) for r in got] == [("1", "one@example.com"), ("2", "")]
    assert "30.00" in got[0].note and "5.00" in got[1].note


def test_contact_test_message(spark, source, scratch):
    got = alerts.store_contact_alert(spark, source, f"{scratch}/o").collect()
    assert [tuple(r) for r in got] == [("1", "one@example.com", "Test message from Lambda")]


def test_no_contact_appends_nothing(spark, scratch):
    empty = f"{scratch}/extracts"
    spark.createDataFrame([], "store_id int, email string").write.parquet(
        f"{empty}/store_managers.parquet")
    assert alerts.store_contact_alert(spark, empty, f"{scratch}/o").count() == 0
    assert spark.read.parquet(f"{scratch}/o").count() == 0
