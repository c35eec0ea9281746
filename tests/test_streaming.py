"""Streaming jobs over landing folders built batch by batch in the tests."""

import datetime as dt
import os
import time
from decimal import Decimal as D

import pytest
from pyspark.errors import StreamingQueryException

from retailflow.operators import inventory as inv
from retailflow.schemas import SCHEMAS
from retailflow.streaming import orders, outbox, stock, versions
from retailflow.streaming.sources import run_to_end


def land(spark, folder, table, rows):
    """Append one file of rows to a landing folder (one micro-batch with max_files=1)."""
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.02)


def ts(text):
    return dt.datetime.fromisoformat(text)


T0 = ts("2024-01-01 00:00:00")


def reading(i, when, store, sku, stock_, threshold=10):
    return (i, ts(when), store, sku, stock_, threshold, T0)


def snapshot_rows(df):
    return sorted((r.store_id, r.sku_id, r.id, r.current_stock) for r in df.collect())


def test_stock_snapshot_merge_late_rows_restart_and_replay(spark, scratch):
    landing, target, ck = f"{scratch}/in", f"{scratch}/snap", f"{scratch}/ck"
    land(spark, landing, "stock_logs", [reading(1, "2024-01-02 10:00", 1, "A", 5),
                                         reading(2, "2024-01-02 10:00", 1, "B", 7),
                                         reading(3, "2024-01-02 10:00", None, "A", 9)])
    land(spark, landing, "stock_logs", [reading(4, "2024-01-03 10:00", 1, "A", 6),
                                         reading(5, "2024-01-01 10:00", 1, "B", 99)])  # late, older
    got = stock.run_stock_snapshot_merge(spark, landing, target, ck, max_files=1)
    assert snapshot_rows(got) == [(1, "A", 4, 6), (1, "B", 2, 7)]
    # restart with nothing new: nothing changes
    assert snapshot_rows(stock.run_stock_snapshot_merge(spark, landing, target, ck, 1)) == \
        [(1, "A", 4, 6), (1, "B", 2, 7)]
    # a tie on log_time goes to the higher id; new keys are inserted
    land(spark, landing, "stock_logs", [reading(6, "2024-01-03 10:00", 1, "A", 8),
                                         reading(7, "2024-01-03 09:00", 2, "A", 1)])
    got = stock.run_stock_snapshot_merge(spark, landing, target, ck, 1)
    assert snapshot_rows(got) == [(1, "A", 6, 8), (1, "B", 2, 7), (2, "A", 7, 1)]


def test_table_versions(spark, scratch):
    """A replayed batch builds on the version before it; an empty table is a version too."""
    table = lambda *rows: spark.createDataFrame([(x,) for x in rows], "a int")
    read = lambda **when: sorted(r.a for r in versions.read_version(spark, f"{scratch}/t", **when).collect())
    assert versions.read_version(spark, f"{scratch}/t") is None
    versions.write_version(table(1, 2), f"{scratch}/t", 0)
    for _ in range(2):
        assert read(before=1) == [1, 2]
        versions.write_version(table(), f"{scratch}/t", 1)
        assert read() == []
    for batch in (2, 5, 7):
        versions.write_version(table(batch), f"{scratch}/t", batch)
        assert read() == [batch]
    assert read(before=7) == [5]


def test_versions_stay_few_after_many_batches(spark, scratch):
    """Made-up readings and orders; the newest readings take twenty batches, the others five."""
    menu = spark.createDataFrame([("A", "Pie", "mains", D("1.00"), T0)], SCHEMAS["menu_skus"])
    contacts = spark.createDataFrame([(1, "one@x")], SCHEMAS["store_managers"])
    for k in range(20):
        land(spark, f"{scratch}/in", "stock_logs", [reading(k, f"2024-01-05 10:{k:02}", 1, "A", k % 3)])
        land(spark, f"{scratch}/orders", "order_headers", [header(f"O{k}", f"2024-01-0{1 + k % 2} 10:00", "1.00")])
    newest = stock.run_stock_snapshot_merge(spark, f"{scratch}/in", f"{scratch}/snap", f"{scratch}/ck1", 1, state_partitions=1)
    assert snapshot_rows(newest) == [(1, "A", 19, 1)]
    stock.run_low_stock_alerts_stream(spark, f"{scratch}/in", f"{scratch}/alerts", f"{scratch}/ck2", menu, contacts, 4, state_partitions=1)
    daily = orders.run_daily_store_revenue_stream(spark, f"{scratch}/orders", f"{scratch}/daily", f"{scratch}/ck3", 4)
    assert sorted(tuple(r) for r in daily.collect()) == [("1", dt.date(2024, 1, day), 10, 10.0) for day in (1, 2)]
    folders = lambda name: sorted(x for x in os.listdir(f"{scratch}/{name}") if "=" in x)
    assert folders("snap") == folders("alerts") == folders("alerts/_changes") == ["slot=0", "slot=1"]
    assert folders("daily") == ["order_date=2024-01-01", "order_date=2024-01-02"]
    assert all(name.startswith(("part-", ".part-")) for name in os.listdir(f"{scratch}/daily/order_date=2024-01-01"))


def test_low_stock_alerts_stream_equals_batch(spark, scratch):
    # made-up menu, contacts and readings
    menu = spark.createDataFrame([("A", "Pie", "mains", D("1.00"), T0),
                                  ("B", "Soda", "drinks", D("1.00"), T0)], SCHEMAS["menu_skus"])
    contacts = spark.createDataFrame([(1, "one@x"), (1, "uno@x")], SCHEMAS["store_managers"])
    batches = [
        [reading(1, "2024-01-02 10:00", 1, "A", 5), reading(2, "2024-01-02 10:00", 1, "B", 50),
         reading(3, "2024-01-02 10:00", 2, "A", 11)],
        [reading(4, "2024-01-03 10:00", 1, "A", 40),      # A recovers: alert removed
         reading(5, "2024-01-03 10:00", 1, "B", 3),       # B becomes critical
         reading(6, "2024-01-01 10:00", 2, "A", 100)],    # late and older: ignored
    ]
    landing = f"{scratch}/in"
    for rows in batches:
        land(spark, landing, "stock_logs", rows)
    got = stock.run_low_stock_alerts_stream(spark, landing, f"{scratch}/alerts", f"{scratch}/ck",
                                            menu, contacts, max_files=1)
    every = spark.createDataFrame([r for b in batches for r in b], SCHEMAS["stock_logs"])
    expected = inv.low_stock_alerts(every, menu, contacts)
    key = ("store_id", "sku_id", "email", "current_stock", "stock_status")
    assert sorted(tuple(r[c] for c in key) for r in got.collect()) == \
        sorted(tuple(r[c] for c in key) for r in expected.collect())
    assert sorted(tuple(r[c] for c in key) for r in got.collect()) == [
        (1, "B", "one@x", 3, "CRITICAL"), (1, "B", "uno@x", 3, "CRITICAL"),
        (2, "A", None, 11, "LOW")]
    emitted = sorted((r.batch_id, r.store_id, r.sku_id, r.stock_status)
                     for r in stock.read_emitted(spark, f"{scratch}/alerts").collect())
    # batch 1 re-touched (2, A) with an older reading: nothing new to emit for it
    assert emitted == [(0, 1, "A", "CRITICAL"), (0, 1, "A", "CRITICAL"), (0, 2, "A", "LOW"),
                       (1, 1, "B", "CRITICAL"), (1, 1, "B", "CRITICAL")]


def header(order_id, when, amount, store="1"):
    return (order_id, "C1", store, ts(when), amount if amount is None else D(amount), T0)


def test_merge_order_batches_restart_adds_no_duplicates(spark, scratch):
    landing, target, ck = f"{scratch}/in", f"{scratch}/orders", f"{scratch}/ck"
    land(spark, landing, "order_headers", [header("O1", "2024-01-02 10:00", "5.00"),
                                            header("O1", "2024-01-02 10:00", "5.00")])
    land(spark, landing, "order_headers", [header("O2", "2024-01-02 11:00", "6.00"),
                                            header("O1", "2024-01-02 10:00", "5.00")])
    got = orders.run_merge_order_batches(spark, landing, target, ck, max_files=1)
    assert sorted(r.order_id for r in got.collect()) == ["O1", "O2"]
    land(spark, landing, "order_headers", [header("O2", "2024-01-02 11:00", "6.00"),
                                            header("O3", "2024-01-03 11:00", None)])
    got = orders.run_merge_order_batches(spark, landing, target, ck, max_files=1)
    assert sorted(r.order_id for r in got.collect()) == ["O1", "O2", "O3"]


def test_small_batch_takes_few_tasks(spark, scratch):
    """The tasks of a batch follow its rows, however many shuffle partitions the session has."""
    rows = [(f"o{k}", None, "1", ts("2024-01-02 10:00"), D("1.00"), T0) for k in range(40)]
    batch = spark.createDataFrame(rows, SCHEMAS["order_headers"]).repartition(4)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "150")
    spark.sparkContext.setJobGroup("small batch", "count its tasks")
    try:
        assert orders.insert_new_orders(spark, batch, f"{scratch}/orders", 0).count() == 40
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup("small batch") for stage in tracker.getJobInfo(job).stageIds}
    found = [tracker.getStageInfo(stage) for stage in stages]
    assert found and max(info.numTasks for info in found if info) < 150


def test_daily_store_revenue_counts_each_order_once_and_updates_late_days(spark, scratch):
    landing, target, ck = f"{scratch}/in", f"{scratch}/daily", f"{scratch}/ck"
    land(spark, landing, "order_headers", [header("O1", "2024-01-02 10:00", "5.00"),
                                            header("O2", "2024-01-03 10:00", None)])
    land(spark, landing, "order_headers", [header("O1", "2024-01-02 10:00", "5.00"),   # copy
                                            header("O3", "2024-01-02 23:00", "2.50")])  # late
    got = orders.run_daily_store_revenue_stream(spark, landing, target, ck, max_files=1)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("1", dt.date(2024, 1, 2), 2, 7.5), ("1", dt.date(2024, 1, 3), 1, None)]
    land(spark, landing, "order_headers", [header("O4", "2024-01-03 12:00", "1.00")])
    got = orders.run_daily_store_revenue_stream(spark, landing, target, ck, max_files=1)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("1", dt.date(2024, 1, 2), 2, 7.5), ("1", dt.date(2024, 1, 3), 2, 1.0)]


def message(i, body):
    return (f"{i:032x}", T0, body)


def test_relay_replays_after_sink_failure_and_delivers_once(spark, scratch):
    # made-up outbox messages, some malformed on purpose
    landing = f"{scratch}/outbox"
    land(spark, landing, "alert_outbox", [message(1, '{"a": 1}'), message(2, "{'bad': 1}"),
                                          message(1, '{"a": 1}')])
    land(spark, landing, "alert_outbox", [message(3, "[1, 2]"), message(4, "")])
    topic = outbox.ParquetTopic(spark, f"{scratch}/topic")
    calls = {"n": 0}

    def flaky(messages, batch_id):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("topic unavailable")
        topic(messages, batch_id)

    dead, ck = f"{scratch}/dead", f"{scratch}/ck"
    with pytest.raises(StreamingQueryException):
        run_to_end(outbox.relay_alerts(spark, landing, flaky, dead, ck, max_files=1))
    run_to_end(outbox.relay_alerts(spark, landing, flaky, dead, ck, max_files=1))
    got = sorted((r.alert_id[-1], r.subject, r.body) for r in topic.read().collect())
    assert got == [("1", outbox.RELAY_SUBJECT, '{"a": 1}'), ("3", outbox.RELAY_SUBJECT, "[1, 2]")]
    dead_rows = sorted(r.alert_id[-1] for r in versions.read_appended(spark, dead).collect())
    assert dead_rows == ["2", "4"]
    # restart with nothing new delivers nothing again
    run_to_end(outbox.relay_alerts(spark, landing, topic, dead, ck, max_files=1))
    assert topic.read().count() == 2


def test_consume_alerts_reads_every_copy_once(spark, scratch):
    landing = f"{scratch}/outbox"
    for i in range(3):
        land(spark, landing, "alert_outbox", [message(i, "{}"), message(i, "{}")])
    run_to_end(outbox.consume_alerts(spark, landing, f"{scratch}/sink", f"{scratch}/ck",
                                     max_files=2))
    assert spark.read.parquet(f"{scratch}/sink").count() == 6


def test_low_stock_alerts_stream_resumes_state_after_restart(spark, scratch):
    # made-up menu, contact and readings
    menu = spark.createDataFrame([("A", "Pie", "mains", D("1.00"), T0)], SCHEMAS["menu_skus"])
    contacts = spark.createDataFrame([(1, "one@x")], SCHEMAS["store_managers"])
    landing, target, ck = f"{scratch}/in", f"{scratch}/alerts", f"{scratch}/ck"
    land(spark, landing, "stock_logs", [reading(1, "2024-01-05 10:00", 1, "A", 50)])
    got = stock.run_low_stock_alerts_stream(spark, landing, target, ck, menu, contacts, 1)
    assert got.count() == 0
    # after the restart an older low reading arrives: the held newer reading wins
    land(spark, landing, "stock_logs", [reading(2, "2024-01-04 10:00", 1, "A", 1)])
    got = stock.run_low_stock_alerts_stream(spark, landing, target, ck, menu, contacts, 1)
    assert got.count() == 0
    land(spark, landing, "stock_logs", [reading(3, "2024-01-06 10:00", 1, "A", 2)])
    got = stock.run_low_stock_alerts_stream(spark, landing, target, ck, menu, contacts, 1)
    assert [(r.current_stock, r.stock_status, r.email) for r in got.collect()] == [
        (2, "CRITICAL", "one@x")]


def test_state_partitions_leave_the_session_unchanged(spark, scratch):
    # made-up menu, contact and reading
    menu = spark.createDataFrame([("A", "Pie", "mains", D("1.00"), T0)], SCHEMAS["menu_skus"])
    contacts = spark.createDataFrame([(1, "one@x")], SCHEMAS["store_managers"])
    land(spark, f"{scratch}/in", "stock_logs", [reading(1, "2024-01-05 10:00", 1, "A", 1)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    got = stock.run_low_stock_alerts_stream(spark, f"{scratch}/in", f"{scratch}/a", f"{scratch}/ck",
                                            menu, contacts, 1, state_partitions=3)
    assert got.count() == 1
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_relay_runs_continuously(spark, scratch):
    # made-up outbox messages
    landing = f"{scratch}/outbox"
    land(spark, landing, "alert_outbox", [message(1, '{"a": 1}')])
    topic = outbox.ParquetTopic(spark, f"{scratch}/topic")
    query = outbox.relay_alerts(spark, landing, topic, f"{scratch}/dead", f"{scratch}/ck",
                                max_files=1, trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        assert [r.body for r in topic.read().collect()] == ['{"a": 1}']
        land(spark, landing, "alert_outbox", [message(2, "[]"), message(1, '{"a": 1}')])
        query.processAllAvailable()
        assert sorted(r.body for r in topic.read().collect()) == ['[]', '{"a": 1}']
    finally:
        query.stop()
