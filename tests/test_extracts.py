"""Extracts with awkward fields, and extracts that can't be read."""

import os

from retailflow.plans import publishing, sales
from retailflow.sources.curated import load_tables
from retailflow.sources.files import read_csv_table


def test_quotes_commas_and_line_breaks_read_back(spark, scratch):
    path = f"{scratch}/menu.csv"
    with open(path, "w") as file:
        file.write('item_name,sku_id\n"12"" pie",S1\n"ham, egg",S2\n"two\nlines",S3\n"a ""b"", c",S4\n')
    rows = read_csv_table(spark, path, "menu_skus", multi_line=True).collect()
    assert [(r.sku_id, r.item_name) for r in rows] == [("S1", '12" pie'), ("S2", "ham, egg"), ("S3", "two\nlines"), ("S4", 'a "b", c')]


def test_an_unreadable_extract_does_not_stop_the_others(spark, scratch):
    source = f"{scratch}/extracts"
    os.makedirs(source)
    with open(f"{source}/menu_skus.csv", "w") as file:
        file.write("sku_id,item_name,category,price,created_at\nS1,pie,pizza,abc,2024-01-01 00:00:00\n")
    with open(f"{source}/promo_codes.csv", "w") as file:
        file.write("discount_code,discount_amount,created_at\nTEN,1.00,2024-01-01 00:00:00\n")
    report = load_tables(spark, source, f"{scratch}/loaded", ("menu_skus", "promo_codes"), "csv").collect()
    assert [(r.table_name, r.status) for r in report] == [("menu_skus", "rejected"), ("promo_codes", "loaded")]
    # A Parquet file whose price is text.
    spark.sql("select 'S1' sku_id, 'pie' item_name, 'pizza' category, 'abc' price, current_timestamp() created_at") \
        .write.parquet(f"{source}/menu_skus.parquet")
    spark.sql("select 'TEN' discount_code, cast(1 as decimal(5,2)) discount_amount, timestamp_ntz'2024-01-01 00:00:00' created_at") \
        .write.parquet(f"{source}/promo_codes.parquet")
    report = load_tables(spark, source, f"{scratch}/again", ("menu_skus", "promo_codes")).collect()
    assert [(r.table_name, r.status) for r in report] == [("menu_skus", "rejected"), ("promo_codes", "loaded")]


def test_views_are_in_the_database(spark, sf001):
    publishing.register_tables(spark, sf001)
    for name, direct in (("order_analytics_view", sales.order_analytics(spark, sf001)),):
        view = spark.table(f"{publishing.DATABASE}.{name}")
        assert view.columns == direct.columns
        assert view.count() == direct.count()
        assert view.exceptAll(direct).count() == 0
    assert spark.table(f"{publishing.DATABASE}.low_inventory_view").count() > 0


def test_another_reporting_date_and_target(spark, sf001, scratch):
    assert sales.hourly_revenue(spark, sf001, as_of="2023-12-01").count() > 0
    for _ in range(2):
        counts = publishing.curate_tables(spark, sf001, target=f"{scratch}/curated").collect()
    assert {r.table_name: r.row_count for r in counts}["items"] == spark.read.parquet(f"{scratch}/curated/items").count()
