"""Curating arrivals run by run gives what a full curation of the same rows gives."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from retailflow.plans import publishing
from retailflow.schemas import SCHEMAS
from retailflow.sources import incremental
from retailflow.sources.curated import CURATED, write_curated
from retailflow.sources.tables import read_tables


def rows_of(table):
    return Counter(map(tuple, table.select(*sorted(table.columns)).collect()))


def test_runs_equal_full_curations(spark, odd, scratch):
    sources = read_tables(spark, odd, publishing.CURATION_INPUTS)
    delay = dt.timedelta(days=1)
    for number, until in enumerate((dt.datetime(2023, 12, 1), None)):
        incremental.curate_arrivals(spark, sources, f"{scratch}/kept", until)
        so_far = dict(sources)
        if until:
            for name in ("order_headers", "stock_logs", "order_lines"):
                limit = until - delay if name == "order_lines" else until
                so_far[name] = sources[name].filter(F.col("created_at") < F.lit(str(limit)).cast("timestamp_ntz"))
        write_curated(spark, so_far, f"{scratch}/full{number}")
        for name in CURATED:
            kept, full = incremental.read_curated(spark, f"{scratch}/kept", name), spark.read.parquet(f"{scratch}/full{number}/{name}")
            assert kept.columns == full.columns
            assert rows_of(kept) == rows_of(full), (number, name)

    before = {name: rows_of(incremental.read_curated(spark, f"{scratch}/kept", name)) for name in ("orders", "items")}
    incremental.curate_arrivals(spark, sources, f"{scratch}/kept")
    assert incremental.finished_runs(spark, f"{scratch}/kept") == [dt.datetime(2023, 12, 1), incremental.NO_END]
    assert {name: rows_of(incremental.read_curated(spark, f"{scratch}/kept", name)) for name in before} == before


def test_totals_take_in_late_and_early_lines_in_one_pass(spark, scratch, monkeypatch):
    """All rows are made up: O1 comes twice and gets a late line, O2 has none, O3's line comes before it."""
    november, december = dt.datetime(2023, 11, 5), dt.datetime(2023, 12, 5)
    price = Decimal("10.00")
    rows = {
        "menu_skus": [("S1", "Pie", "Mains", price, november)],
        "promo_codes": [("D5", Decimal("5.00"), november)],
        "order_headers": [("O1", None, "1", november, price, november)] * 2 + [
            ("O2", "C1", "1", november + dt.timedelta(days=1), None, november), ("O3", "C1", "2", december, price, december)],
        "order_lines": [(number, order, sku, 1, price, "D5", None, came) for number, order, sku, came in (
            (1, "O1", "S1", november), (2, "O3", "S1", november), (3, None, "S1", november), (4, "O1", "S1", december), (5, "O2", None, december))],
        "stock_logs": [], "store_managers": [(1, None)],
    }
    sources = {name: spark.createDataFrame(found, SCHEMAS[name]) for name, found in rows.items()}
    written, write = [], incremental.replace_parts

    def replace_parts(orders, path, key):
        written.append(orders)
        write(orders, path, key)

    monkeypatch.setattr(incremental, "replace_parts", replace_parts)
    for until, totals in ((dt.datetime(2023, 12, 1), {("O1", 10.0): 2, ("O2", None): 1}),
                          (None, {("O1", 20.0): 2, ("O2", None): 1, ("O3", 10.0): 1})):
        incremental.curate_arrivals(spark, sources, f"{scratch}/kept", until)
        orders = incremental.read_curated(spark, f"{scratch}/kept", "orders")
        assert Counter(map(tuple, orders.select("order_id", "order_total").collect())) == totals
        plan = written[-1]._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [") == 2, "headers and lines are each read once"
