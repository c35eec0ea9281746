"""Newest-reading operators against plain Python on random readings with ties and copies."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from retailflow.operators import inventory as inv
from retailflow.schemas import SCHEMAS

T0 = dt.datetime(2024, 1, 1)

reading = st.tuples(
    st.integers(1, 6),                       # id (repeats make copies below)
    st.integers(0, 3),                       # minutes after T0: many ties
    st.sampled_from([1, 2, None]),           # store, sometimes NULL
    st.sampled_from(["A", "B"]),             # SKU
    st.one_of(st.none(), st.integers(-2, 30)),
)


def as_rows(draw_rows):
    rows, by_id = [], {}
    for i, minute, store, sku, stock in draw_rows:
        # a repeated id repeats the whole row, as in the extracts
        row = by_id.setdefault(i, (i, T0 + dt.timedelta(minutes=minute), store, sku, stock, 10, T0))
        rows.append(row)
    return rows


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(reading, min_size=1, max_size=25))
def test_newest_and_latest_match_brute_force(spark, draws):
    rows = as_rows(draws)
    df = spark.createDataFrame(rows, SCHEMAS["stock_logs"])
    keyed = [r for r in rows if r[2] is not None]
    keys = {(r[2], r[3]) for r in keyed}
    newest_time = {k: max(r[1] for r in keyed if (r[2], r[3]) == k) for k in keys}

    ties = sorted(r for r in keyed if r[1] == newest_time[(r[2], r[3])])
    got_ties = sorted(tuple(r) for r in inv.latest_inventory(df).collect())
    assert got_ties == ties

    one = {k: max((r for r in keyed if (r[2], r[3]) == k), key=lambda r: (r[1], r[0]))
           for k in keys}
    got_one = sorted(tuple(r) for r in inv.newest_readings(df).collect())
    assert got_one == sorted(one.values())
    assert sorted(tuple(r) for r in inv.latest_inventory(df, keep_ties=False).collect()) == got_one
