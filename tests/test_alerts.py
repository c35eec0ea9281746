"""Messages: JSON building, validity judgement, idempotent enqueue."""

import datetime as dt
import json

from pyspark.sql import functions as F

from retailflow.operators import alerts as al
from retailflow.schemas import SCHEMAS
from retailflow.streaming.outbox import alert_monitor, judge_messages, split_alerts

# Made-up outbox bodies covering each kind of good and bad message.
BODIES = [
    '{"store_id": "1", "email": "a@example.com", "note": "x"}',
    '  {"store_id": 7, "email": null, "note": "padded"}  ',
    '{"a": 1, "a": 2}',                       # repeated field: valid
    '{"x": NaN}', 'Infinity', '-Infinity',    # non-finite numbers: valid
    '[1, 2, 3]', '"just text"', '42', 'null', 'true',
    '{"note": "caf\\u00e9"}', '{"note": "café"}',
    "{'store_id': '1'}",                      # single-quoted
    '{"store_id": "1", "email": ',            # truncated
    '{"a": 1} trailing',                      # two values
    '', '   ', None, 'nan', '{"a": 1,}',
]


def outbox_rows(spark, bodies):
    t = dt.datetime(2024, 1, 30, 9, 0)
    return spark.createDataFrame(
        [(f"{i:032x}", t, b) for i, b in enumerate(bodies)], SCHEMAS["alert_outbox"])


# One answer for each of BODIES.
VALID = [True, True, True, True, True, True, True, True, True, True, True, True, True,
         False, False, False, False, False, False, False, False]


def test_validity_of_bodies(spark):
    judged = judge_messages(outbox_rows(spark, BODIES)).orderBy("alert_id").collect()
    assert [r.is_valid for r in judged] == VALID


def test_long_numbers_and_deep_nesting_are_valid(spark):
    deep = 20_000
    bodies = ["9" * 5000, "[" * deep + "]" * deep, '{"a": ' * deep + "1" + " }" * deep,
              "[" * deep + '1, {"b": [2]}, "]"' + "]" * deep,
              "[" * deep + "]" * (deep - 1), "[" * deep + "1 2" + "]" * deep, '{"a": ' * deep + "1" + "]" * deep,
              "[" * deep + "1," + "]" * deep, "[" * deep + "]" * deep + "]"]
    judged = judge_messages(outbox_rows(spark, bodies)).orderBy("alert_id").collect()
    assert [r.is_valid for r in judged] == [True] * 4 + [False] * 5


def test_jobs_that_share_an_outbox_get_their_own_messages(spark, scratch):
    run, box = dt.datetime(2024, 1, 30, 9, 0), f"{scratch}/shared"
    for _ in range(2):
        for name in ("a", "b"):
            sent = al.enqueue_alerts(spark, spark.createDataFrame([(name,)], "body string"), box, run)
            assert [r.body for r in sent.collect()] == [name]
    assert spark.read.parquet(box).count() == 2


def test_split_keeps_every_row_once(spark):
    messages = outbox_rows(spark, BODIES + BODIES[:3])   # repeated rows included
    valid, dead = split_alerts(messages)
    assert valid.count() + dead.count() == messages.count()
    assert dead.filter(F.col("body").isNull()).count() == 1


def test_build_alerts_round_trip(spark):
    # made-up contacts
    rows = spark.createDataFrame([(1, "a@example.com"), (22, None)], "store_id int, email string")
    bodies = [r.body for r in al.build_alerts(rows, "Low stock alert").collect()]
    assert [json.loads(b) for b in bodies] == [
        {"store_id": "1", "email": "a@example.com", "note": "Low stock alert"},
        {"store_id": "22", "email": "", "note": "Low stock alert"}]
    parsed = al.parse_alerts(al.build_alerts(rows)).collect()
    assert [tuple(r) for r in parsed] == [("1", "a@example.com", "Low stock alert"),
                                          ("22", "", "Low stock alert")]


def test_empty_input_gives_no_message(spark):
    rows = spark.createDataFrame([], "store_id int, email string")
    assert al.build_alerts(rows).count() == 0


def test_enqueue_is_idempotent_per_run_time(spark, scratch):
    # made-up contacts
    rows = spark.createDataFrame([(1, "a@example.com"), (2, None)], "store_id int, email string")
    outbox = f"{scratch}/outbox"
    run = dt.datetime(2024, 1, 30, 9, 0)
    first = al.enqueue_alerts(spark, al.build_alerts(rows), outbox, run)
    assert first.count() == 2
    al.enqueue_alerts(spark, al.build_alerts(rows), outbox, run)
    assert spark.read.parquet(outbox).count() == 2
    al.enqueue_alerts(spark, al.build_alerts(rows), outbox, run + dt.timedelta(hours=1))
    stored = spark.read.parquet(outbox)
    assert stored.count() == 4
    assert stored.select("alert_id").distinct().count() == 4
    assert all(len(r.alert_id) == 32 for r in stored.collect())


def test_queued_messages_are_read_back_without_their_report(spark, scratch):
    # made-up contacts, one of them twice
    contacts = spark.createDataFrame([(1, "a@example.com"), (2, None), (2, None)], "store_id int, email string")
    contacts.write.parquet(f"{scratch}/contacts")
    report = spark.read.parquet(f"{scratch}/contacts")
    run = dt.datetime(2024, 1, 30, 9, 0)
    for rows, count in ((report, 3), (report, 3), (report.filter("store_id > 2"), 0)):
        sent = al.enqueue_alerts(spark, al.build_alerts(rows), f"{scratch}/outbox", run)
        assert sent.count() == count
        assert sent.inputFiles() and not [file for file in sent.inputFiles() if "/contacts/" in file]
    assert spark.read.parquet(f"{scratch}/outbox").count() == 3


def test_store_contacts_order_nulls_last(spark):
    # made-up contacts
    contacts = spark.createDataFrame([(3, "c@x"), (2, None), (2, "b@x")],
                                     "store_id int, email string")
    assert tuple(al.store_contacts(contacts).first()) == (2, "b@x")


def test_monitor_reads_one_field_of_any_body(spark):
    """The bodies are made up to show every kind of store and of broken message."""
    deep = '{"a": ' + "[" * 3000 + '{"store_id": 1}' + "]" * 3000 + ', "store_id": 8}'
    day, next_day = dt.datetime(2024, 1, 1, 23, 59), dt.datetime(2024, 1, 2)
    bodies = {
        7: ['{"store_id": "7"}', ' {"x": {"store_id": 1}, "store_id": 007.0, "store_id": 7}'.replace("007.0", "1"), '{"\\u0073tore_id": 7, "n": NaN}',
            '{"store_id": "0000007"}'],
        8: [deep],
        None: ['{"store_id": 1.0}', '{"store_id": -1}', '{"store_id": "1 "}', '{"store_id": "1234567890"}', '{"store_id": "٣"}', '{"store_id": [1]}',
               '{"store_id": 3, "store_id": null}', "[1, 2]", "null", "12", '"store_id"', '{"Store_id": 1}', '{"store_id": true}'],
    }
    broken = [None, "", "  ", "{'store_id': 1}", '{"store_id": 1} x', deep[:-1]]
    rows = [(f"{store}-{k}", day, body) for store, found in bodies.items() for k, body in enumerate(found)]
    rows += [(f"broken-{k}", day, body) for k, body in enumerate(broken)] + [("next", next_day, bodies[7][0])]
    table = spark.createDataFrame(rows * 2, SCHEMAS["alert_outbox"])
    found = {(r["alert_date"].day, r["store_id"]): (r["alerts"], r["invalid"]) for r in alert_monitor(table).collect()}
    assert found == {(1, 7): (4, 0), (1, 8): (1, 0), (1, None): (13 + 6, 6), (2, 7): (1, 0)}
