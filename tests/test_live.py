"""Live billing without streaming state: many micro-batches, restarts and repeated ones give what one run gives."""

import json
import os
import re

import pytest
from helpers import exchanges, ms
from test_streaming import FILES, as_set, batch_ledger, catalog, minute, write_file

from metercraft.config import BillingSettings
from metercraft.operators import billing as OB
from metercraft.sources.keyed import KeyedTable
from metercraft.sources.tables import LEDGER_SCHEMA, MESSAGE_SCHEMA
from metercraft.streaming import live as L
from metercraft.streaming import tiers
from metercraft.streaming.jobs import StreamPaths
from metercraft.streaming.message_ids import MessageIds
from metercraft.streaming.outcomes import message_outcomes
from metercraft.streaming.source import read_text_stream


def forget_last_commit(checkpoint):
    """As after a crash between writing a micro-batch and noting that it is done."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_ledger_over_many_small_batches(spark, tmp_path):
    source = str(tmp_path / "in")
    paths = StreamPaths(str(tmp_path / "tables"), str(tmp_path / "checkpoints"))

    def run():
        return L.billing_job(spark, f"{source}/*", catalog(spark), paths, max_files_per_trigger=1)

    for i, rows in enumerate(FILES):
        write_file(spark, source, i, rows)
    run()
    # Made up: one event a file for one key, and a copy of a message of the first file.
    for i in range(4, 9):
        write_file(spark, source, i, [(20 + i, f"k{i}", 31, 31), (1, "a", 1, 1)])
    tables = run()
    expected = as_set(batch_ledger(spark, source))
    assert as_set(L.read_ledger(spark, tables["ledger"])) == expected
    forget_last_commit(paths.checkpoint("billing"))
    run()
    assert as_set(L.read_ledger(spark, tables["ledger"])) == expected
    changes = L.ledger_changes(spark, tables["ledger"]).collect()
    assert {row.ids for row in L.read_ledger(spark, tables["ledger"]).collect()} == {
        ",".join(sorted(row.added_ids for row in changes if row.window_start == start)) for start in {row.window_start for row in changes}
    }
    assert [(row.cost_before, row.cost_after) for row in sorted(changes, key=lambda row: row.batch_id) if row.added_ids in ("k4", "k5")] == [(0.0, 1050.0), (1050.0, 2100.0)]
    late = {row.id: row.lateness_ms for row in spark.read.parquet(tables["late"]).collect()}
    assert late == {"f": 11 * 60_000, "h": 30 * 60_000}
    assert spark.read.parquet(tables["archive"]).count() == 9 + 5
    assert [row.line for row in spark.read.parquet(tables["quarantine"]).collect()] == ["x,y"]


@pytest.mark.parametrize("last", [0, 6, 7, 8, 63, 64, 200, 600])
def test_tiers_hold_each_batch_once_in_few_folders(last):
    held, folders = [], tiers.folders_up_to("t", last)
    for name in folders:
        size, end = map(int, re.findall(r"=(\d+)", name))
        # A merge at its last micro-batch made this folder.
        assert (end + 1) % size == 0
        held += range(end - size + 1, end + 1)
    assert held == list(range(last + 1))
    assert len(folders) <= 7 * 4


def test_windows_that_span_months_are_refused():
    with pytest.raises(ValueError):
        BillingSettings(window_ms=7 * 60_000)


def test_short_window_bill_is_exported_once(spark, tmp_path):
    source = str(tmp_path / "in")
    paths = StreamPaths(str(tmp_path / "tables"), str(tmp_path / "checkpoints"))
    write_file(spark, source, 0, [(1, "a", 1, 2)])
    write_file(spark, source, 1, [(2, "b", 1, 3), (1, "a", 1, 2), (3, "c", 1, 4)])
    tables = L.short_window_job(spark, f"{source}/*", paths, max_files_per_trigger=1)
    exported = spark.read.parquet(tables["export"]).select("SubscriptionId", "Cost", "Ids").collect()
    assert sorted(map(tuple, exported)) == [("s1", 1050.0, "c"), ("s1", 2100.0, "a,b")]


def test_messages_are_shuffled_once_to_find_copies(spark, tmp_path):
    rows = [(n, "x", minute(n), minute(n), None) for n in (1, 2, 2, 3)]
    once = MessageIds(spark, str(tmp_path / "ids"), 4).in_buckets(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    assert sorted(row.message_id for row in once.collect()) == [1, 2, 3]
    assert exchanges(once) == 1


def test_short_window_bills_grow_with_later_batches_and_new_days(spark, tmp_path):
    source, day = str(tmp_path / "in"), 24 * 60
    paths = StreamPaths(str(tmp_path / "tables"), str(tmp_path / "checkpoints"))
    write_file(spark, source, 0, [(1, "a", 1, 2), (2, "b", 1, 9)])
    write_file(spark, source, 1, [(3, "c", 1, day + 2)])
    write_file(spark, source, 2, [(4, "d", 1, 3), (5, "e", 1, day + 2), (6, "f", 1, 2 * day)])
    tables = L.short_window_job(spark, f"{source}/*", paths, max_files_per_trigger=1)
    forget_last_commit(paths.checkpoint("short_bills"))
    L.short_window_job(spark, f"{source}/*", paths, max_files_per_trigger=1)
    for table, ids in (("ledger", "ids"), ("export", "Ids")):
        assert sorted(row[ids] for row in spark.read.parquet(tables[table]).collect()) == ["a,d", "b", "c,e", "f"]


def test_stored_message_ids_are_not_shuffled(spark, tmp_path):
    def messages(*numbers):
        return spark.createDataFrame([(n, "x", minute(n), minute(n), None) for n in numbers], MESSAGE_SCHEMA)

    ids = MessageIds(spark, str(tmp_path / "ids"), 4)
    for batch_id in (0, 0):
        rows = ids.in_buckets(messages(1, 2, 2, 3))
        assert {row.message_id for row in ids.unseen(rows, batch_id).collect()} == {1, 2, 3}
        ids.add(rows, batch_id)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fresh = ids.unseen(ids.in_buckets(messages(3, 4, 1)), 1)
        assert {row.message_id for row in fresh.collect()} == {4}
        plan = fresh._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Bucketed: true" in plan
    # What follows the new messages' own part of the plan reads the table.
    assert "FileScan" in plan.rsplit("Scan ExistingRDD", 1)[1] and "Exchange" not in plan.rsplit("Scan ExistingRDD", 1)[1]


def test_upsert_rewrites_only_touched_slices(spark, tmp_path):
    def bills(*rows):
        return spark.createDataFrame([(key, "c", "s", "e", "w", cost, ids) for key, cost, ids in rows], LEDGER_SCHEMA)

    table = KeyedTable(spark, str(tmp_path / "ledger"), LEDGER_SCHEMA, "entity_key", slices=16)
    table.write(bills(*((f"k{i}", 1.0, "old") for i in range(100)), (None, None, None)), 0, lambda stored, new: new)
    before = table.newest()
    for _ in range(2):
        table.write(bills(("k7", 2.0, "new"), ("k100", 3.0, "new")), 1, OB.upsert_records)
        got = {row.entity_key: (row.cost, row.ids) for row in table.read().collect()}
        assert len(got) == table.read().count() == 102
        assert got["k7"] == (2.0, "new") and got["k100"] == (3.0, "new") and got["k8"] == (1.0, "old") and got[None] == (None, None)
    after = table.newest()
    assert 1 <= sum(after[part] != before.get(part) for part in after) <= 2


def test_text_messages_without_ids(spark, tmp_path):
    source = tmp_path / "sent"
    source.mkdir()
    paths = StreamPaths(str(tmp_path / "tables"), str(tmp_path / "checkpoints"))

    def send(name, *messages):
        (source / name).write_text("\n".join(json.dumps({"payload": text, "attributes": given}) for text, given in messages))

    def run():
        return L.billing_job(spark, read_text_stream(spark, str(source), max_files_per_trigger=1), catalog(spark), paths, with_ids=False)

    def event(name, at):
        return f"{name},StructureStarted,wf,u,s1,c,{ms(minute(at))}"

    # Made up: a text sent twice at one time, a line break, and messages without a usable time.
    time = {"timestamp_ms": str(ms(minute(2)))}
    send("a.json", (event("a", 1), time), (event("a", 1), time), ("x,\ny", time))
    run()
    send("b.json", (event("a", 1), time), (event("b", 1), {}), (event("c", 1), {"timestamp_ms": "soon"}))
    (source / "c.json").write_text("{not an object\n")
    for _ in range(2):
        tables = run()
        assert [(row.event_count, row.ids) for row in L.read_ledger(spark, tables["ledger"]).collect()] == [(3, "a,a,a")]
        rejected = sorted((row.reason, row.line) for row in spark.read.parquet(tables["quarantine"]).collect())
        assert rejected == [
            ("no_message_time", event("b", 1)), ("no_message_time", event("c", 1)), ("too_few_fields", "x,\ny"), ("too_few_fields", "{not an object")
        ]
        forget_last_commit(paths.checkpoint("billing"))


def test_stored_ledger_takes_each_event_once(spark, tmp_path):
    source = str(tmp_path / "in")
    paths = StreamPaths(str(tmp_path / "tables"), str(tmp_path / "checkpoints"))
    for i, rows in enumerate(FILES):
        write_file(spark, source, i, rows)
    write_file(spark, source, 4, [(20, "", 1, 1), (21, "z", 1, 2)])
    key = next(row.entity_key for row in batch_ledger(spark, source).collect() if "a" in row.ids)
    # Made up: a record that gains events, with a stray comma, and one that doesn't, with a wrong cost.
    stored = spark.createDataFrame([(key, "old", "s0", "e", "w", 1.0, "q,,a"), ("k", "c", "s", "e", "w", 7.0, "x,,")], LEDGER_SCHEMA)
    for _ in range(2):
        table = L.stored_ledger_job(spark, f"{source}/*", catalog(spark), stored, paths, max_files_per_trigger=1)
        got = {row.entity_key: row for row in L.read_carried_ledger(spark, table).collect()}
        assert (got["k"].cost, got["k"].ids, got["k"].billing_cycle_id) == (7.0, "x,,", "c")
        assert (got[key].cost, got[key].ids, got[key].subscription_id) == (9450.0, ",a,a,b,d,e,i,q,z", "s1")
        forget_last_commit(paths.checkpoint("stored_ledger"))


def test_corrections_and_costs_on_time_add_up_to_the_bills(spark, tmp_path):
    source = str(tmp_path / "in")
    paths = StreamPaths(str(tmp_path / "tables"), str(tmp_path / "checkpoints"))
    for i, rows in enumerate(FILES):
        write_file(spark, source, i, rows)
    write_file(spark, source, 4, [(20, "k", 7, 12), (21, "l", 7, 8), (22, "far", 9000, 8)])
    for _ in range(2):
        tables = message_outcomes(spark, f"{source}/*", catalog(spark), paths, max_files_per_trigger=1)
        outcomes = spark.read.parquet(tables["outcomes"])
        assert outcomes.count() == 13
        found = {row.id: row.outcome for row in outcomes.where("id IS NOT NULL").collect()}
        assert found == dict(a="on_time", b="on_time", c="on_time", d="late", e="late", f="dropped", g="on_time", h="dropped", i="on_time", k="late", l="on_time", far="skewed")
        assert [row.id for row in spark.read.parquet(tables["skewed"]).collect()] == ["far"]
        assert {row.id for row in spark.read.parquet(tables["dropped"]).collect()} == {"f", "h"}
        changes = sorted((row.batch_id, row.cost_before, row.cost_after) for row in spark.read.parquet(tables["corrections"]).collect())
        assert changes == [(1, 2100.0, 3150.0), (2, 3150.0, 4200.0), (4, 6300.0, 7350.0)]
        forget_last_commit(paths.checkpoint("outcomes"))
