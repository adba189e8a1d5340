"""Jobs that keep everything in tables: many micro-batches and restarts give what one batch run gives."""

import datetime as dt
from decimal import Decimal

from helpers import exchanges
from pyspark.sql import functions as F
from test_streaming import FILES, as_set, batch_ledger, catalog, minute, write_file

from metercraft.__main__ import main
from metercraft.operators import billing as OB
from metercraft.plans.lateness import revisions_of
from metercraft.plans.ledger import snapshot_diff
from metercraft.plans.usage import peaks_of
from metercraft.sources.tables import LEDGER_SCHEMA, PERIOD_SCHEMA, SUBSCRIPTION_SCHEMA
from metercraft.streaming import service as S
from metercraft.streaming.jobs import StreamPaths


def test_service_started_twice_loses_and_repeats_nothing(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    names = str(tmp_path / "catalog")
    catalog(spark).write.parquet(names)
    command = ["serve", "--source", f"{source}/*", "--catalog", names, "--out", out, "--prefix", "test"]
    for files in ((0, 1), (2, 3)):
        for i in files:
            write_file(spark, source, i, FILES[i])
        assert main(command) == 0
    tables = {name: f"{out}/tables/test_{name}" for name in ("MeteredEvent", "BillingRecord", "Invoice", "Ledger", "Rejects")}
    assert as_set(S.read_stored(spark, tables["Ledger"], S.BILL_SCHEMA)) == as_set(batch_ledger(spark, source))
    totals = {r.output: (r.records, r.cost) for r in S.control_totals(spark, tables).collect()}
    # Nine messages parse, each sent in a 2-minute window of its own; two come too late for the ledger.
    assert totals == {
        "MeteredEvent": (9, None),
        "Rejects": (1, None),
        "BillingRecord": (9, 9 * 1050.0),
        "Invoice": (3, 7 * 1050.0),
        "Ledger": (3, 7 * 1050.0),
    }


def test_events_dealt_by_bill_are_billed_and_revised_without_another_shuffle(spark):
    rows = [("s1", "StructureStarted", "wf", name, minute(at), minute(at)) for name, at in (("a", 1), ("b", 5), ("c", 15))]
    events = spark.createDataFrame(rows, "subscription_id string, event_name string, workflow_name string, id string, event_time timestamp, message_time timestamp")
    events = events.withColumn("timestamp_ms", F.unix_millis("event_time"))
    windowed = S.by_bill(OB.with_window(events, 10 * 60_000))
    ledger, revisions = OB.accepted_bills(windowed, 10 * 60_000), revisions_of(windowed)
    short = OB.short_bills(S.by_bill(OB.with_short_window(events)))
    assert sorted(row.ids for row in ledger.collect()) == ["a,b", "c"]
    assert sorted((row.revision, row.ids) for row in revisions.collect()) == [(1, "a"), (1, "c"), (2, "a,b")]
    assert sorted(row.ids for row in short.collect()) == ["a", "b", "c"]
    for bills in (ledger, revisions, short):
        assert exchanges(bills) == 1


def test_events_have_the_price_of_their_own_time(spark, tmp_path):
    source = str(tmp_path / "in")
    write_file(spark, source, 0, [(1, "a", 1, 1), (2, "b", 5, 5), (3, "c", 15, 15), (4, "d", 25, 25)])

    def period(number, cost, start, end, entered):
        until = None if end is None else minute(end)
        return (number, "s1", "StructureStarted", "wf", cost and Decimal(cost), minute(start), until, minute(entered))

    periods = spark.createDataFrame(
        [
            period(1, "10", 0, 5, 0),
            period(2, "-3", 5, 20, 0),
            period(3, "7", 10, 20, 0),
            period(4, None, 0, None, 50),
            period(5, "99", 30, 20, 50),
        ],
        PERIOD_SCHEMA,
    )
    paths = StreamPaths(str(tmp_path / "tables"), str(tmp_path / "checkpoints"))
    table = S.rated_ledger(spark, f"{source}/*", catalog(spark), periods, paths)
    bills = {r.ids: (r.priced_events, r.cost) for r in S.read_stored(spark, table, S.RATED_BILL_SCHEMA).collect()}
    assert bills == {"a,b": (2, 7.0), "c": (1, 7.0), "d": (0, 1050.0)}


def test_alert_moves_when_an_earlier_message_comes_late(spark, tmp_path):
    source = str(tmp_path / "in")
    paths = StreamPaths(str(tmp_path / "tables"), str(tmp_path / "checkpoints"))

    def alerts():
        table = S.spend_alerts(spark, f"{source}/*", catalog(spark), paths, limit=2100.0)
        return [(r.reached_at, r.event_count) for r in S.read_stored(spark, table, S.ALERT_SCHEMA).collect()]

    write_file(spark, source, 0, [(1, "a", 1, 1)])
    assert alerts() == []
    write_file(spark, source, 1, [(2, "b", 5, 5), (3, "c", 5, 5), (4, "d", 6, 6)])
    assert alerts() == [(minute(5), 3)]
    write_file(spark, source, 2, [(5, "e", 2, 2), (1, "a", 1, 1)])
    assert alerts() == [(minute(2), 2)]


def test_cycles_start_on_the_last_day_of_short_months(spark, tmp_path):
    source = str(tmp_path / "in")
    day = 24 * 60
    # T0 is 5 January; opened on the 31st, so cycles start on 31 January and 28 February.
    write_file(spark, source, 0, [(1, "a", 25 * day, 25 * day), (2, "b", 26 * day, 26 * day), (3, "c", 54 * day, 54 * day)])
    opened = dt.datetime(2025, 8, 31, 12)
    subscriptions = spark.createDataFrame([("s1", "t", None, "active", opened, None)], SUBSCRIPTION_SCHEMA)
    paths = StreamPaths(str(tmp_path / "tables"), str(tmp_path / "checkpoints"))
    table = S.subscription_cycle_invoices(spark, f"{source}/*", catalog(spark), subscriptions, paths, zone="UTC")
    rows = S.read_stored(spark, table, S.CYCLE_INVOICE_SCHEMA).collect()
    assert {(r.cycle_start, r.event_count) for r in rows} == {
        (dt.date(2025, 12, 31), 1),
        (dt.date(2026, 1, 31), 1),
        (dt.date(2026, 2, 28), 1),
    }


def test_snapshots_compare_ids_as_bags(spark):
    def ledger(**records):
        return spark.createDataFrame([(k, "", "", "", "", c, i) for k, (c, i) in records.items()], LEDGER_SCHEMA)

    nan = float("nan")
    old = ledger(same=(1.0, "a,b,a"), order=(nan, "a,b"), repeat=(2.0, "a,a,b"), cost=(None, None), gone=(1.0, "x,"))
    new = ledger(same=(1.0, "a,b,a"), order=(nan, "b,,a"), repeat=(2.0, "a,c,b"), cost=(0.0, ""), fresh=(None, None))
    rows = {r.entity_key: (r.change, r.ids_added, r.ids_removed) for r in snapshot_diff(old, new).collect()}
    assert rows == {
        "repeat": ("changed", 1, 1),
        "cost": ("changed", 0, 0),
        "gone": ("removed", 0, 1),
        "fresh": ("added", 0, 0),
    }


def test_a_run_that_ends_as_another_starts_is_not_open_with_it(spark):
    runs = [("s", minute(0), minute(10)), ("s", minute(10), minute(3000)), ("s", minute(2000), minute(2001))]
    frame = spark.createDataFrame(runs, "subscription_id string, started_at timestamp, ended_at timestamp")
    assert [tuple(r) for r in peaks_of(frame).collect()] == [("s", dt.datetime(2026, 1, 1), 3, 2, minute(2000))]
