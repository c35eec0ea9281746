"""The forecast beats the plain weekday average and never looks ahead."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from retailflow.operators.forecast import demand_forecast
from retailflow.plans import inventory, sales
from tests import oracle

AS_OF = dt.date(2024, 1, 24)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_error_is_below_that_of_the_weekday_average(spark, scale):
    source = oracle.data_dir(scale)
    units = defaultdict(int)
    for row in sales.daily_sku_units(spark, source).collect():
        units[row["store_id"], row["sku_id"], row["order_date"]] = row["units"] or 0
    rows = inventory.demand_forecast(spark, source).collect()
    pairs = {(store, sku) for store, sku, day in units if day < AS_OF}
    assert {(r["store_id"], r["sku_id"], r["forecast_date"]) for r in rows} == {
        (*pair, AS_OF + dt.timedelta(days=k)) for pair in pairs for k in range(7)}
    assert len(rows) == 7 * len(pairs) and all(r["forecast_units"] >= 0 for r in rows)
    ours = plain = expected = sold = 0.0
    for store, sku, day, guess in rows:
        real = units.get((store, sku, day), 0)
        weeks = [units.get((store, sku, day - dt.timedelta(weeks=k)), 0) for k in range(1, 6)
                 if AS_OF - dt.timedelta(weeks=4) <= day - dt.timedelta(weeks=k) < AS_OF]
        ours += (guess - real) ** 2
        plain += (sum(weeks) / len(weeks) - real) ** 2
        expected, sold = expected + guess, sold + real
    assert math.sqrt(ours) <= 0.95 * math.sqrt(plain)
    assert abs(expected - sold) <= 0.15 * sold + 100


def series(spark, rows):
    return spark.createDataFrame(rows, "order_date date, store_id int, sku_id string, units long")


def test_later_sales_and_short_histories(spark):
    monday = dt.date(2024, 1, 1)
    rows = [(monday + dt.timedelta(days=k), 1, sku, n) for k in range(14) for sku, n in (("A", 10), ("B", 1))]
    rows += [(monday, 2, "C", None), (monday - dt.timedelta(days=400), 3, "D", 50), (monday, None, "A", -2)]
    later = [(monday + dt.timedelta(days=14), 1, "A", 900), (monday + dt.timedelta(days=15), 9, "Z", 900)]
    as_of = monday + dt.timedelta(days=14)
    found = sorted(map(tuple, demand_forecast(series(spark, rows), as_of).collect()), key=str)
    assert found == sorted(map(tuple, demand_forecast(series(spark, rows + later), as_of).collect()), key=str)
    week = {(store, sku): units for store, sku, day, units in found}
    assert len(found) == 7 * 5 and all(units >= 0 for units in week.values())
    assert week[1, "A"] == pytest.approx(10, rel=0.05) and week[2, "C"] == week[3, "D"] == 0
    assert demand_forecast(series(spark, []), as_of).count() == 0
