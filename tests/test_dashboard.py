"""The dashboard's orders: odd stores and customers, copies, and what is shuffled of them."""

import datetime as dt
from decimal import Decimal

from retailflow.operators.dashboard import kpi_dashboard
from retailflow.schemas import SCHEMAS


def test_orders_are_cut_down_to_day_and_store_before_the_shuffle(spark):
    at, price = dt.datetime(2024, 1, 5, 9, 30), Decimal("2.00")
    stores = {"O1": (" 7 ", "C1"), "O2": ("x", ""), "O3": (None, None), "O4": ("7", "C1")}
    heads = [(order, customer, store, at, price, at) for order, (store, customer) in stores.items()] * 2
    lines = [(number, order, "S1", 1, price, None, None, at) for number, order in enumerate(stores)] * 2
    found = kpi_dashboard(spark.createDataFrame(heads, SCHEMAS["order_headers"]), spark.createDataFrame(lines, SCHEMAS["order_lines"]),
                          spark.createDataFrame([("S1", "Pie", "mains", price, at)], SCHEMAS["menu_skus"]))
    per_store = {row["store_id"]: (row["orders"], row["customers"], row["units"], row["net_sales"])
                 for row in found.filter("order_date is not null and category is not null").collect()}
    assert per_store == {7: (2, 1, 2, 4.0), -1: (2, 0, 2, 4.0), None: (4, 1, 4, 8.0)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "first(order_date#" in plan and "first(order_time#" not in plan
