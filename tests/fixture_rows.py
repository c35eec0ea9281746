"""A small hand-checked data set with boundaries, ties, NULLs and copies.

All values are made up for the tests.  The reporting date is 2024-01-30, a
Tuesday; its seven-day window opens at 2024-01-23 00:00 and last weekend is
27-28 January.
"""

import datetime as dt
from decimal import Decimal as D

from retailflow.schemas import SCHEMAS


def ts(text):
    return dt.datetime.fromisoformat(text)


T0 = ts("2024-01-01 00:00:00")

ROWS = {
    "menu_skus": [
        ("S1", " Alpha Pie ", "Mains", D("10.00"), T0),
        ("S2", "Beta Soda", " DRINKS", D("4.00"), T0),
        ("", "Blank", "Mains", D("1.00"), T0),                   # empty key
    ],
    "promo_codes": [
        ("D5", D("5.00"), T0),
        (" D10 ", D("10.00"), T0),                               # matches only after trimming
        (None, D("0.00"), T0),
    ],
    "order_headers": [
        ("O1", "C1", "1", ts("2024-01-23 00:00:00"), D("25.00"), T0),   # first instant of window
        ("O2", "C1", "1", ts("2024-01-22 23:59:59"), D("0.00"), T0),    # one second too early
        ("O3", "C2", "1", ts("2024-01-27 12:00:00"), D("12.00"), T0),   # Saturday
        ("O4", "C2", "2", ts("2024-02-01 12:30:00"), D("9.00"), T0),    # after as_of, no lines
    ],
    "order_lines": [
        (1, "O1", "S1", 2, D("10.00"), "D5", D("5.00"), T0),
        (2, "O1", "S1", 1, D("10.00"), None, D("0.00"), T0),            # undiscounted
        (3, "O2", "S2", 1, D("4.00"), "D10", D("10.00"), T0),           # discount above price
        (4, "O3", "S1", 1, D("10.00"), "D5", D("5.00"), T0),
        (5, "O3", "S2", 3, D("4.00"), "D5", D("5.00"), T0),
        (6, "O3", "S2", 0, D("4.00"), "D5", D("5.00"), T0),             # zero quantity
        (7, "O3", "S9", 1, D("3.00"), "D5", D("5.00"), T0),             # unknown SKU
    ],
    "stock_logs": [
        (1, ts("2024-01-28 08:00:00"), 1, "S1", 50, 10, T0),            # superseded
        (2, ts("2024-01-29 08:00:00"), 1, "S1", 10, 10, T0),            # at the threshold
        (3, ts("2024-01-29 08:00:00"), 1, "S2", 0, 10, T0),             # stock-out
        (4, ts("2024-01-29 08:00:00"), 2, "S1", 13, 10, T0),
        (5, ts("2024-01-29 08:00:00"), 2, "S1", 12, 10, T0),            # ties with 4; 1.2 x threshold
    ],
    "store_managers": [
        (1, "one@example.com"),                                         # store 2 has no contact
    ],
    "store_targets": [
        (1, D("30.00"), T0),
        (2, D("5.00"), T0),
        (3, None, T0),
    ],
}


def frames(spark):
    return {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in ROWS.items()}
