"""Surges and drops against a subscription's own past weeks."""

import datetime as dt

from pyspark.sql import functions as F

from metercraft.plans.usage import unusual_weeks

MONDAY = dt.date(2026, 1, 5)


def found(spark, weeks, factor=2, clock="2027-01-01"):
    rows = [(name, MONDAY + dt.timedelta(weeks=week), n) for name, week, n in weeks]
    counts = spark.createDataFrame(rows, "subscription_id string, week_start date, event_count long")
    out = unusual_weeks(counts, F.lit(clock).cast("timestamp"), factor).collect()
    return {(r[0], (r[1] - MONDAY).days // 7, *r[2:]) for r in out}


def test_surges_drops_and_silence(spark):
    steady = [(name, week, 10 + week % 2) for name in ("surge", "drop", "edge", "silent") for week in range(8)]
    weeks = steady + [("surge", 8, 23), ("drop", 8, 4), ("edge", 8, 22), ("edge", 9, 5), ("young", 0, 1), ("young", 7, 99)]
    # "edge" has exactly twice the most in week 8 and half the least in week 9, which is neither.
    assert found(spark, weeks) == {
        ("surge", 8, "surge", 23, 10, 11),
        ("surge", 9, "drop", 0, 10, 23),
        ("drop", 8, "drop", 4, 10, 11),
        ("drop", 9, "drop", 0, 4, 11),
        ("edge", 10, "drop", 0, 5, 22),
        ("silent", 8, "drop", 0, 10, 11),
    }


def test_old_silence_wrong_clocks_and_open_weeks(spark):
    # Made up: one event about a thousand years early, then one after a long silence.
    weeks = [("far", -52_000, 1), ("far", 0, 3)]
    assert found(spark, weeks) == {("far", 0, "surge", 3, 0, 0)}
    assert found(spark, weeks, clock="2026-01-12") == {("far", 0, "surge", 3, 0, 0)}
    assert found(spark, weeks, clock="2026-01-11 23:59:59") == set()
    assert found(spark, []) == set()
