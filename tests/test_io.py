"""CSV round trips, catalog registration and query export."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from retailflow.schemas import SCHEMAS
from retailflow.sources import files


def test_csv_round_trip_binds_by_name(spark, scratch):
    # made-up order lines with padded codes, NULLs and microsecond timestamps
    rows = [(1, "O1", "S1", 2, D("10.50"), " HOUSE5 ", D("5.00"), dt.datetime(2024, 1, 2, 3, 4, 5, 678901)),
            (2, "O1", "S2", None, None, None, None, None),
            (3, "O2", "S1", -1, D("0.00"), "", D("0.00"), dt.datetime(2024, 1, 2))]
    df = spark.createDataFrame(rows, SCHEMAS["order_lines"])
    path = f"{scratch}/lines_csv"
    files.write_csv(df.select(*reversed(df.columns)), path)
    back = files.read_csv_table(spark, path, "order_lines")
    assert back.schema == SCHEMAS["order_lines"]
    expected = [r if r[5] != "" else (*r[:5], None, *r[6:]) for r in rows]
    assert sorted(tuple(r) for r in back.collect()) == sorted(expected)


def test_csv_subset_of_columns(spark, scratch):
    path = f"{scratch}/subset"
    spark.createDataFrame([("O1", "S1")], "sku_id string, order_id string") \
        .write.option("header", True).csv(path)
    back = files.read_csv_table(spark, path, "order_lines")
    assert back.columns == ["order_id", "sku_id"]


def test_register_tables_is_repeatable(spark, scratch):
    data = f"{scratch}/it's skus"
    spark.createDataFrame([("S1", 1.0)], "sku_id string, price double").write.parquet(data)
    for _ in range(2):
        out = files.register_tables(spark, "test_registry", f"{scratch}/db",
                                    {"skus": data}, {"some_view": "SELECT count(*) AS x FROM test_registry.skus"})
        assert sorted(tuple(r) for r in out.collect()) == [("skus", False), ("some_view", True)]
    assert spark.sql("select count(*) from test_registry.skus").first()[0] == 1
    assert spark.sql("select x from test_registry.some_view").first()[0] == 1


def test_export_query_writes_csv_and_raises_on_error(spark, scratch):
    out = files.export_query(spark, "select 1 as a, 'x' as b", f"{scratch}/export")
    back = spark.read.option("header", True).csv(out).collect()
    assert [tuple(r) for r in back] == [("1", "x")]
    with pytest.raises(AnalysisException):
        files.export_query(spark, "select * from no_such_table", f"{scratch}/bad")


def test_export_never_replaces_an_existing_path(spark, scratch):
    out = files.export_query(spark, "select 1 as a", f"{scratch}/once")
    with pytest.raises(AnalysisException):
        files.export_query(spark, "select 2 as a", out)
    assert [r.a for r in spark.read.option("header", True).csv(out).collect()] == ["1"]


def test_read_source_table_from_the_catalog(spark):
    rows = [(1, "O1"), (1, "O1"), (2, None)]
    spark.createDataFrame(rows, "id bigint, order_id string").createOrReplaceTempView("lines_src")
    got = [tuple(r) for r in files.read_source_table(spark, "lines_src").collect()]
    assert sorted(got, key=repr) == sorted(rows, key=repr)


@pytest.mark.parametrize("bounds", [(0, 10, 4), (3, 4, 1), (-5, 10 ** 12, 3), (7, 2, 5), (0, 0, 2)])
def test_ranges_of_a_source_table_never_change_its_rows(spark, bounds):
    rows = [(k, f"O{k}") for k in (1, 1, 2, 5, 9, 10, 11, -3, 2 ** 62, None)]
    spark.createDataFrame(rows, "id bigint, order_id string").repartition(3).createOrReplaceTempView("lines_src")
    table = files.read_source_table(spark, "lines_src", "id", *bounds)
    assert sorted(map(tuple, table.collect()), key=repr) == sorted(rows, key=repr)
    low, high, count = bounds
    parts = {r["id"]: r["part"] for r in table.withColumn("part", F.spark_partition_id()).collect() if r["id"] is not None}
    assert set(parts.values()) <= set(range(count))
    assert [parts[k] for k in sorted(parts)] == sorted(parts.values())
    if bounds == (0, 10, 4):
        assert parts == {-3: 0, 1: 0, 2: 0, 5: 1, 9: 3, 10: 3, 11: 3, 2 ** 62: 3}


def test_publish_parquet_replaces_each_dataset(spark, scratch):
    first = files.publish_parquet({"a": spark.range(3), "b": spark.range(2)}, scratch)
    assert spark.read.parquet(first["a"]).count() == 3
    files.publish_parquet({"a": spark.range(1)}, scratch)
    assert spark.read.parquet(first["a"]).count() == 1
    assert spark.read.parquet(first["b"]).count() == 2
