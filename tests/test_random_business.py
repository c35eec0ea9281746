"""Dashboard, baskets, retention and stock movements against plain Python on small random tables.

The rows are made up: few stores, SKUs and times, so that ties, copies and gaps are common.
"""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations, product

import pytest

from retailflow.operators import curation, customers, dashboard, stockouts
from retailflow.schemas import SCHEMAS

T0 = dt.datetime(2023, 12, 28)
MENU = [("A", "Pie", " Mains", Decimal("5.00"), T0), ("B", "Soda", "DRINKS", Decimal("2.00"), T0), ("C", "Dip", None, Decimal("1.00"), T0)]


def drawn(seed):
    draw = random.Random(seed)

    def some(*values):
        return draw.choice(values)

    headers = [(f"O{k}", some("c1", "c2", "c3", "", None), some("1", " 2", "2"), T0 + dt.timedelta(hours=draw.randrange(24 * 40)),
                Decimal(draw.randrange(50)), T0) for k in range(60)]
    lines = [(k, f"O{draw.randrange(64)}", some("A", "A", "B", "C", "X"), some(0, 1, 2, 3, -1, None), some(None, Decimal("3.50")),
              some(None, "D"), some(None, Decimal("0.00"), Decimal("4.00")), T0) for k in range(200)]
    logs = [(k, T0 + dt.timedelta(hours=draw.randrange(40) * 24 + draw.choice([0, 1, 5])), some(1, 2, None), some("A", "B"),
             some(None, 0, 0, -1, 4, 9), 3, T0) for k in range(160)]
    return {name: [*rows, *draw.sample(rows, 15)] for name, rows in
            (("order_headers", headers), ("order_lines", lines), ("stock_logs", logs))}


@pytest.fixture(scope="module", params=[1, 2])
def tables(request, spark):
    rows = drawn(request.param) | {"menu_skus": MENU}
    return rows, {name: spark.createDataFrame(found, SCHEMAS[name]) for name, found in rows.items()}


def joined(rows):
    """Distinct lines with their order: (order, customer, store, time, line)."""
    orders = {h[0]: h for h in rows["order_headers"]}
    return [(orders[x[1]][0], orders[x[1]][1], int(orders[x[1]][2]), orders[x[1]][3], x) for x in set(rows["order_lines"]) if x[1] in orders]


def test_dashboard_counts_afresh_at_each_level(tables):
    rows, frames = tables
    groups = defaultdict(list)
    for order, customer, store, time, line in joined(rows):
        category = {"A": "mains", "B": "drinks"}.get(line[2], "unknown")
        value = line[3] * line[4] - (line[6] or 0) if line[3] is not None and line[4] is not None else 0
        for keep in product((True, False), repeat=3):
            key = tuple(x if kept else None for x, kept in zip((time.date(), store, category), keep))
            groups[key].append((order, customer, line[3] or 0, max(value, 0)))
    expected = {key: (len({x[0] for x in found}), len({x[1] for x in found if x[1]}), sum(x[2] for x in found), float(sum(x[3] for x in found)))
                for key, found in groups.items()}
    found = dashboard.kpi_dashboard(frames["order_headers"], frames["order_lines"], curation.clean_skus(frames["menu_skus"])).collect()
    assert len(found) == len(expected)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == expected


def test_levels_are_worked_out_from_rows_without_customers(tables):
    """Rows are repeated for each level only once customers are counted, so memory doesn't grow with customers."""
    frames = tables[1]
    found = dashboard.kpi_dashboard(frames["order_headers"], frames["order_lines"], curation.clean_skus(frames["menu_skus"]))
    repeated = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line]
    assert repeated and not any("customer_id" in line for line in repeated)


def test_baskets(tables):
    rows, frames = tables
    held = defaultdict(set)
    for line in rows["order_lines"]:
        if (line[3] or 0) > 0 and line[2] in "ABC":
            held[line[1]].add(line[2])
    n = len(held)
    expected = {}
    for a, b in combinations("ABC", 2):
        both, with_a, with_b = (sum(want <= basket for basket in held.values()) for want in ({a, b}, {a}, {b}))
        if both:
            expected[a, b] = (both, both / n, both / with_a, both / with_b, both / with_a / (with_b / n))
    found = dashboard.items_bought_together(frames["order_lines"], frames["menu_skus"]).collect()
    assert {tuple(r)[:2]: pytest.approx(tuple(r)[2:]) for r in found} == expected
    assert dashboard.items_bought_together(frames["order_lines"].limit(0), frames["menu_skus"]).count() == 0


def test_retention(tables):
    rows, frames = tables
    weeks = defaultdict(set)
    for _, customer, _, time, *_ in rows["order_headers"]:
        if customer:
            weeks[customer].add(time.date() - dt.timedelta(days=time.weekday()))
    active = defaultdict(int)
    for found in weeks.values():
        for week in found:
            active[min(found), (week - min(found)).days // 7] += 1
    expected = {(cohort, k): (n, active[cohort, 0], n / active[cohort, 0]) for (cohort, k), n in active.items()}
    found = customers.customer_retention(frames["order_headers"]).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected


def readings(rows):
    """Per store and SKU, the stock at each time with a reading, in order."""
    newest = {}
    for reading in rows["stock_logs"]:
        if reading[2] is not None and reading[4] is not None:
            newest[reading[2], reading[3], reading[1]] = max(newest.get((reading[2], reading[3], reading[1]), (-1, 0)), (reading[0], reading[4]))
    pairs = defaultdict(list)
    for (store, sku, time), (_, stock) in sorted(newest.items()):
        pairs[store, sku].append((time, stock))
    return pairs


def test_stock_changes_are_explained_by_sales(tables):
    rows, frames = tables
    sold = joined(rows)
    expected = {}
    for (store, sku), found in readings(rows).items():
        for (since, before), (until, now) in zip(found, found[1:]):
            units = sum(line[3] or 0 for _, _, at, time, line in sold if (at, line[2]) == (store, sku) and since < time <= until)
            expected[store, sku, since, until] = (before, now, units, now - before + units)
    found = stockouts.stock_reconciliation(frames["order_headers"], frames["order_lines"], frames["stock_logs"]).collect()
    assert len(found) == len(expected)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found} == expected


def test_stockouts(tables):
    rows, frames = tables
    expected = set()
    for pair, found in readings(rows).items():
        out = []
        for time, stock in [*found, (None, 1)]:
            if stock <= 0:
                out.append(time)
            elif out:
                expected.add((*pair, out[0], time, len(out)))
                out = []
    found = stockouts.stockout_periods(frames["stock_logs"]).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    late = stockouts.stockout_periods(frames["stock_logs"].orderBy("log_time", ascending=False))
    assert {tuple(r) for r in late.collect()} == expected
