"""The nightly run writes everything once, however often it is repeated."""

from collections import Counter

from retailflow.plans import nightly, sales
from retailflow.sources.curated import CURATED


def test_repeated_runs_queue_and_publish_nothing_twice(spark, odd, scratch):
    first = {(r["kind"], r["name"]): r["row_count"] for r in nightly.nightly_run(spark, odd, target=scratch).collect()}
    queued, published = (spark.read.parquet(f"{scratch}/{name}").count() for name in ("outbox", "topic"))
    assert Counter(kind for kind, _ in first) == {"dataset": 6, "report": 7, "alert": 3}
    assert {name for kind, name in first if kind == "dataset"} == set(CURATED)
    assert queued == published > 0

    again = {(r["kind"], r["name"]): r["row_count"] for r in nightly.nightly_run(spark, odd, target=scratch).collect()}
    assert again == first
    assert [spark.read.parquet(f"{scratch}/{name}").count() for name in ("outbox", "topic")] == [queued, published]

    for (kind, name), rows in first.items():
        if kind == "report":
            report = spark.read.parquet(f"{scratch}/reports/{name}")
            job = getattr(sales, name)
            direct = job(spark, odd, as_of=nightly.AS_OF) if "as_of" in job.__code__.co_varnames else job(spark, odd)
            assert report.count() == rows
            assert Counter(map(tuple, report.collect())) == Counter(map(tuple, direct.collect())), name
