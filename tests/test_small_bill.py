"""A worked bill: month boundary, repeated id, case-sensitive billable names."""

import datetime as dt

from helpers import messages, ms
from pyspark.sql import functions as F

from metercraft.operators import billing as OB

CATALOG_ROWS = [("StructureStarted", "Structure", "started", True), ("Heartbeat", None, None, False)]


def catalog(spark):
    return spark.createDataFrame(CATALOG_ROWS, "event_name string, family string, phase string, billable boolean")


def test_small_bill(spark):
    times = [
        ("a", "StructureStarted", dt.datetime(2016, 7, 31, 23, 50)),
        ("a", "StructureStarted", dt.datetime(2016, 7, 31, 23, 55)),
        ("b", "StructureStarted", dt.datetime(2016, 7, 31, 23, 59, 59, 999000)),
        ("c", "StructureStarted", dt.datetime(2016, 8, 1, 0, 0)),
        ("d", "structurestarted", dt.datetime(2016, 8, 1, 0, 1)),
    ]
    lines = [f"{i},{name},wf,u,s1,c,{ms(at)}" for i, name, at in times]
    df = messages(spark, lines, times=[at for _, _, at in times])
    bill = OB.window_bill(OB.billable_events(df, catalog(spark)))
    rows = {r.entity_key: (r.cost, r.ids, r.event_count) for r in bill.collect()}
    assert rows == {
        "2016-07-31 23:50:00.00007-2016,s1,StructureStarted,wf": (3150.0, "a,a,b", 3),
        "2016-08-01 00:00:00.00008-2016,s1,StructureStarted,wf": (1050.0, "c", 1),
    }


def test_ids_sort_by_code_point(spark):
    at = dt.datetime(2026, 1, 5, 10, 1)
    lines = [f"{i},StructureStarted,wf,u,s,c,{ms(at)}" for i in ["9", "10", "B", "a", ""]]
    df = messages(spark, lines)
    bill = OB.window_bill(OB.billable_events(df, catalog(spark))).first()
    assert bill.ids == ",10,9,B,a" and bill.event_count == 5


def test_out_of_range_timestamp_is_not_billed(spark):
    df = messages(spark, ["x,StructureStarted,wf,u,s,c,9223372036854775807", "y,StructureStarted,wf,u,s,c,-1"])
    bill = OB.window_bill(OB.billable_events(df, catalog(spark))).collect()
    assert len(bill) == 1
    assert bill[0].window_start == dt.datetime(1969, 12, 31, 23, 50)


def test_merge_of_disjoint_parts_equals_whole(spark):
    at = dt.datetime(2026, 1, 5, 10, 1)
    lines = [f"id{i},StructureStarted,wf{i % 2},u,s{i % 3},c,{ms(at) + i * 60_000}" for i in range(40)]
    df = messages(spark, lines)
    events = OB.billable_events(df, catalog(spark))
    whole = OB.window_bill(events)
    even = OB.window_bill(events.where(F.col("message_id") % 2 == 0))
    odd = OB.window_bill(events.where(F.col("message_id") % 2 == 1))
    merged = OB.merge_records(
        odd.select("entity_key", "billing_cycle_id", "subscription_id", "event_name", "workflow_name", "cost", "ids"),
        even,
    )
    got = {r.entity_key: (sorted(r.ids.split(",")), r.cost) for r in merged.collect()}
    want = {r.entity_key: (sorted(r.ids.split(",")), r.cost) for r in whole.collect()}
    assert got == want


def test_predicate_and_cycle_rule_extension_points(spark):
    at = dt.datetime(2026, 1, 31, 23, 55)
    lines = [f"{i},StructureStarted,wf,u,{sub},c,{ms(at)}" for i, sub in [("a", "s1"), ("b", "s2"), ("c", "s1")]]
    df = messages(spark, lines)
    events = OB.billable_events(df, catalog(spark), predicate=F.col("subscription_id") == "s1")
    bill = OB.window_bill(events, cycle_rule=lambda t: F.date_format(F.date_add(F.to_date(t), 1), "MM-yyyy"))
    rows = [(r.subscription_id, r.billing_cycle, r.ids) for r in bill.collect()]
    assert rows == [("s1", "02-2026", "a,c")]


def test_zoned_bill_splits_a_window_across_local_months(spark):
    # 18:12 and 18:17 UTC on 31 January fall in one UTC window but on both sides of
    # midnight in a zone 5 hours 45 minutes ahead of UTC.
    times = [dt.datetime(2026, 1, 31, 18, 12), dt.datetime(2026, 1, 31, 18, 17)]
    lines = [f"{i},StructureStarted,wf,u,s1,c,{ms(at)}" for i, at in zip("ab", times)]
    df = messages(spark, lines, times=times)
    bill = OB.zoned_window_bill(OB.billable_events(df, catalog(spark)), "Asia/Kathmandu")
    rows = sorted((r.billing_cycle, r.billing_cycle_id, r.ids) for r in bill.collect())
    assert rows == [
        ("01-2026", "2026-01-31 23:55:00.00001-2026", "a"),
        ("02-2026", "2026-01-31 23:55:00.00002-2026", "b"),
    ]


def test_merging_ledgers_of_disjoint_messages(spark):
    from metercraft.streaming.jobs import merge_ledgers

    at = dt.datetime(2026, 1, 5, 10, 1)
    lines = [f"id{i % 7},StructureStarted,wf{i % 2},u,s{i % 3},c,{ms(at) + i * 90_000}" for i in range(30)]
    df = messages(spark, lines)
    events = OB.billable_events(df, catalog(spark))
    whole = OB.window_bill(events)
    early = OB.window_bill(events.where(F.col("message_id") <= 12))
    late = OB.window_bill(events.where(F.col("message_id") > 12))
    columns = ["window_start", "subscription_id", "event_name", "workflow_name", "entity_key", "event_count", "cost", "ids"]
    got = {tuple(r) for r in merge_ledgers(early, late).select(*columns).collect()}
    assert got == {tuple(r) for r in whole.select(*columns).collect()}
