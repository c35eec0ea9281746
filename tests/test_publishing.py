"""Curation runs: the written datasets are exactly the curated results."""

from collections import Counter

from retailflow.plans import publishing, sales
from retailflow.sources.curated import CURATED, write_curated
from retailflow.sources.tables import read_tables


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_written_datasets_equal_the_curated_jobs(spark, odd, scratch):
    sources = read_tables(spark, odd, publishing.CURATION_INPUTS)
    counts = {r.table_name: r.row_count
              for r in write_curated(spark, sources, f"{scratch}/curated").collect()}
    assert set(counts) == set(CURATED)
    written = {n: spark.read.parquet(f"{scratch}/curated/{n}") for n in CURATED}
    expected = {"skus": sales.curated_skus(spark, odd),
                "discounts": sales.curated_discounts(spark, odd),
                "items": sales.curated_items(spark, odd),
                "orders": sales.curated_orders(spark, odd),
                "inventory": sales.curated_inventory(spark, odd),
                "stores": sources["store_managers"]}
    for name, df in expected.items():
        assert written[name].columns == df.columns, name
        assert multiset(written[name]) == multiset(df), name
        assert counts[name] == df.count(), name


def test_rerun_replaces_each_dataset(spark, odd, scratch):
    sources = read_tables(spark, odd, publishing.CURATION_INPUTS)
    first = multiset(write_curated(spark, sources, f"{scratch}/c"))
    second = multiset(write_curated(spark, sources, f"{scratch}/c"))
    assert first == second
    assert spark.read.parquet(f"{scratch}/c/items").count() == dict(first.elements())["items"]


def test_ranges_of_a_source_table_grow_in_number(spark, odd, monkeypatch):
    monkeypatch.setattr(publishing, "RANGE_ROWS", 10)
    lines = read_tables(spark, odd, ["order_lines"])["order_lines"]
    found = publishing.read_source_table(spark, odd)
    assert found.rdd.getNumPartitions() == max(8, -(-lines.count() // 10)) > 8
    assert multiset(found) == multiset(lines)
