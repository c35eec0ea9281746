"""One order that holds most lines must not land in one task."""

import contextlib
import datetime as dt

import pytest

from retailflow.operators import quality, sales
from retailflow.schemas import SCHEMAS

HOT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture()
def hot(spark, scratch):
    lines = spark.range(60_000).selectExpr(
        "id", "if(id % 10 < 8, 'O1', concat('O', id % 500)) order_id", "concat('S', id % 7) sku_id", "cast(1 as int) quantity",
        "cast(2 as decimal(10,2)) unit_price", "cast(null as string) discount_code", "cast(0 as decimal(10,2)) discount_amount",
        "timestamp_ntz'2024-01-02 00:00:00' created_at")
    lines.select(SCHEMAS["order_lines"].names).repartition(12).write.parquet(f"{scratch}/lines")
    heads = [(f"O{k}", "C", str(k % 5), dt.datetime(2024, 1, 1 + k % 20), None, dt.datetime(2024, 1, 30)) for k in range(450)]
    spark.createDataFrame(heads, SCHEMAS["order_headers"]).write.parquet(f"{scratch}/heads")
    before = {k: spark.conf.get(k) for k in HOT_SETTINGS}
    for k, v in HOT_SETTINGS.items():
        spark.conf.set(k, v)
    yield spark.read.parquet(f"{scratch}/heads"), spark.read.parquet(f"{scratch}/lines")
    for k, v in before.items():
        spark.conf.set(k, v)


def final_plan(result):
    result.collect()
    with contextlib.suppress(Exception):
        return result._jdf.queryExecution().executedPlan().toString()


def test_daily_units_split_a_hot_order(hot):
    heads, lines = hot
    result = sales.daily_sku_units(heads, lines)
    assert "skew=true" in final_plan(result)
    known = lines.join(heads.select("order_id"), "order_id").count()
    assert sum(r.units for r in result.collect()) == known


def test_orphans_split_a_hot_order(hot):
    heads, lines = hot
    result = quality.orphan_rows(lines, heads, "order_lines", "order_id")
    assert "skew=true" in final_plan(result)
    assert result.count() == lines.filter("cast(substring(order_id, 2) as int) >= 450").count()
