"""Price lists against a search of all price rows at each instant."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from metercraft.operators.prices import price_list, with_listed_price
from metercraft.sources.tables import PERIOD_SCHEMA

START = dt.datetime(2026, 1, 1)


def day(n):
    return None if n is None else START + dt.timedelta(days=n)


def periods(spark, rows):
    """Rows of (price, first day, day it ends, day entered), numbered in order."""
    data = [(i, "s", "e", "w", None if p is None else Decimal(p), day(a), day(b), day(at)) for i, (p, a, b, at) in enumerate(rows)]
    return spark.createDataFrame(data, PERIOD_SCHEMA)


def listed(df):
    return sorted(((row.valid_from, row.valid_to, int(row.unit_cost)) for row in df.collect()), key=lambda row: row[0])


@pytest.mark.parametrize(
    "rows,expected",
    [
        # Entered later, in the middle of a period that has no end.
        ([(5, 0, None, 0), (7, 3, 6, 1)], [(0, 3, 5), (3, 6, 7), (6, None, 5)]),
        # Two periods that meet at one price; then a gap.
        ([(5, 0, 2, 0), (5, 2, 4, 3), (5, 6, 8, 0)], [(0, 4, 5), (6, 8, 5)]),
        # Entered at the same time: the later row counts. Empty, reversed and unpriced rows say nothing.
        ([(5, 0, 9, 0), (0, 0, 9, 0), (8, 4, 4, 5), (8, 6, 2, 5), (None, 1, 2, 5)], [(0, 9, 0)]),
        ([], []),
    ],
)
def test_price_list_by_hand(spark, rows, expected):
    assert listed(price_list(periods(spark, rows))) == [(day(a), day(b), p) for a, b, p in expected]


def test_price_list_of_a_key_with_many_periods(spark):
    draw = random.Random(3)
    rows = []
    for i in range(300):
        begin = draw.randrange(400)
        rows.append((draw.randrange(4), begin, None if i % 50 == 0 else begin + draw.randrange(60), draw.randrange(50)))
    prices = price_list(periods(spark, rows)).persist()
    schema = "subscription_id string, event_name string, workflow_name string, event_time timestamp"
    days = spark.createDataFrame([("s", "e", "w", day(n)) for n in range(-1, 470)], schema)
    got = {row.event_time: row.price for row in with_listed_price(days, prices).collect()}
    for n in range(-1, 470):
        valid = [(at, i, p) for i, (p, a, b, at) in enumerate(rows) if a <= n and (b is None or b > n)]
        assert got[day(n)] == (max(valid)[2] if valid else None)
    stretches = listed(prices)
    assert all(a[1] < b[0] or (a[1] == b[0] and a[2] != b[2]) for a, b in zip(stretches, stretches[1:]))
