"""Billing and quarantine against plain Python on random order lines with copies."""

import datetime as dt
from decimal import ROUND_HALF_UP
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from retailflow.operators import quality as q
from retailflow.operators import sales
from retailflow.schemas import SCHEMAS

T0 = dt.datetime(2024, 1, 1)

line = st.tuples(
    st.integers(1, 8),                                          # id; repeats are copies
    st.sampled_from(["O1", "O2", "O9", None]),                  # O9 has no header
    st.sampled_from(["S1", "S2", "SX", None]),                  # SX is not on the menu
    st.one_of(st.none(), st.integers(-1, 5)),
    st.one_of(st.none(), st.integers(0, 2000).map(lambda c: D(c) / 100)),
    st.sampled_from([None, "D5", "NOPE", ""]),
    st.one_of(st.none(), st.integers(0, 1500).map(lambda c: D(c) / 100)),
)


def as_rows(draws):
    rows, by_id = [], {}
    for i, order, sku, qty, price, code, disc in draws:
        # a repeated id repeats the whole row, as in the extracts
        rows.append(by_id.setdefault(i, (i, order, sku, qty, price, code, disc, T0)))
    return rows


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=1, max_size=20))
def test_billing_and_quarantine_match_brute_force(spark, draws):
    rows = as_rows(draws)
    lines = spark.createDataFrame(rows, SCHEMAS["order_lines"])

    billed = {}
    for _, order, _, qty, price, _, disc, _ in {r[0]: r for r in rows}.values():
        value = D(0) if qty is None or price is None else max(qty * price - (disc or D(0)), D(0))
        billed[order] = billed.get(order, D(0)) + value
    expected = {o: float(v.quantize(D("0.01"), rounding=ROUND_HALF_UP)) for o, v in billed.items()}
    got = {r.order_id: float(r.billed_total) for r in sales.billed_order_totals(lines).collect()}
    assert got == expected

    headers = spark.createDataFrame([("O1", "C", "1", T0, D("1.00"), T0),
                                     ("O2", "C", "1", T0, D("1.00"), T0)], SCHEMAS["order_headers"])
    menu = spark.createDataFrame([("S1", "a", "b", D("1.00"), T0), ("S2", "a", "b", D("1.00"), T0)],
                                 SCHEMAS["menu_skus"])
    codes = spark.createDataFrame([("D5", D("5.00"), T0), ("", D("0.00"), T0)], SCHEMAS["promo_codes"])
    seen, want = set(), []
    for i, order, sku, qty, price, code, _, _ in rows:
        if i in seen:
            reason = "repeated_row"
        elif order is None or sku is None or qty is None or price is None:
            reason = "missing_value"
        elif order not in ("O1", "O2"):
            reason = "unknown_order"
        elif sku not in ("S1", "S2"):
            reason = "unknown_sku"
        elif code is not None and code not in ("D5", ""):
            reason = "unknown_code"
        else:
            reason = None
        seen.add(i)
        want.append((i, reason))
    judged = q.quarantine_invalid_rows(lines, headers, menu, codes, copy_chunk=2).collect()
    assert sorted((r.id, r.reason or "") for r in judged) == sorted((i, r or "") for i, r in want)
