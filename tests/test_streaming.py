"""Streaming jobs over several micro-batches, with a restart and a replayed batch."""

import datetime as dt
import os
import time

from helpers import T0, ms
from pyspark.sql import functions as F

from metercraft.operators import billing as OB
from metercraft.sources.tables import MESSAGE_SCHEMA
from metercraft.streaming import jobs as J
from metercraft.plans.lateness import compact_revisions

CATALOG = [("StructureStarted", "Structure", "started", True), ("StructureEnded", "Structure", "ended", True)]


def catalog(spark):
    return spark.createDataFrame(CATALOG, "event_name string, family string, phase string, billable boolean")


def minute(n):
    return T0 + dt.timedelta(minutes=n)


# (message_id, id, event minute, message minute): message times rise file by file except for
# the late and redelivered rows; made up for the test.
FILES = [
    [(1, "a", 1, 1), (2, "b", 2, 2)],
    [(3, "c", 15, 15), (4, "d", 3, 16), (1, "a", 1, 1)],
    [(5, "e", 4, 19), (6, "f", 5, 21), (7, "g", 20, 22)],
    [(8, "h", 6, 40), (9, "i", 1, -30), (10, "bad line", 0, 41), (7, "g", 20, 22)],
]


def write_file(spark, folder, index, rows):
    data = []
    for mid, eid, ev, msg in rows:
        line = "x,y" if eid == "bad line" else f"{eid},StructureStarted,wf,u,s1,c,{ms(minute(ev))}"
        data.append((mid, line, minute(msg), minute(msg), None))
    spark.createDataFrame(data, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part{index}"))


def batch_ledger(spark, folder):
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(os.path.join(folder, "*"))
    return OB.accepted_window_bill(OB.billable_events(messages, catalog(spark)), 10 * 60_000)


def as_set(df):
    cols = ["window_start", "subscription_id", "event_name", "workflow_name", "event_count", "cost", "ids"]
    return {tuple(r) for r in df.select(*cols).collect()}


def test_ledger_survives_restart_and_replay(spark, tmp_path):
    source = str(tmp_path / "in")
    paths = J.StreamPaths(str(tmp_path / "tables"), str(tmp_path / "checkpoints"))
    for i in (0, 1):
        write_file(spark, source, i, FILES[i])
    glob = os.path.join(source, "*")
    revisions = J.ledger_job(spark, glob, catalog(spark), paths, max_files_per_trigger=1)
    first = as_set(J.current_ledger(spark, revisions))
    for i in (2, 3):
        write_file(spark, source, i, FILES[i])
    J.ledger_job(spark, glob, catalog(spark), paths, max_files_per_trigger=1)
    expected = as_set(batch_ledger(spark, source))
    assert as_set(J.current_ledger(spark, revisions)) == expected
    assert first != expected
    # Forget the last commit: the batch is planned and written again, and nothing changes.
    commits = paths.checkpoint("ledger") + "/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    J.ledger_job(spark, glob, catalog(spark), paths, max_files_per_trigger=1)
    assert as_set(J.current_ledger(spark, revisions)) == expected
    ids = {r.ids for r in J.current_ledger(spark, revisions).collect()}
    # f arrives at 10:21, after its window closed at 10:20; i arrives early and counts.
    assert ids == {"a,b,d,e,i", "c", "g"}


def test_archive_and_quarantine_once_per_message(spark, tmp_path):
    source = str(tmp_path / "in")
    paths = J.StreamPaths(str(tmp_path / "tables"), str(tmp_path / "checkpoints"))
    for i, rows in enumerate(FILES):
        write_file(spark, source, i, rows)
    glob = os.path.join(source, "*")
    archive = J.archive_job(spark, glob, paths, max_files_per_trigger=2)
    quarantine = J.quarantine_job(spark, glob, paths, max_files_per_trigger=2)
    assert spark.read.parquet(archive).count() == 9
    assert spark.read.parquet(quarantine).count() == 1
    assert J.parse_error_total(spark, quarantine).first().parse_errors == 1


def test_final_bills_emit_each_key_once(spark, tmp_path):
    source = str(tmp_path / "in")
    paths = J.StreamPaths(str(tmp_path / "tables"), str(tmp_path / "checkpoints"))
    for i, rows in enumerate(FILES):
        write_file(spark, source, i, rows)
    glob = os.path.join(source, "*")
    final = J.final_bills_job(spark, glob, catalog(spark), paths, max_files_per_trigger=1, input_ended=True)
    rows = J.read_final_bills(spark, final)
    keys = rows.groupBy("window_start", "subscription_id", "event_name", "workflow_name").count()
    assert keys.where(F.col("count") > 1).count() == 0
    assert as_set(rows) == as_set(batch_ledger(spark, source))


def test_compaction_is_idempotent(spark, tmp_path):
    history = spark.createDataFrame(
        [
            (minute(0), "s", "E", "w", minute(2), 1, 1, 1050.0, "a"),
            (minute(0), "s", "E", "w", minute(4), 2, 2, 2100.0, "a,b"),
        ],
        "window_start timestamp, subscription_id string, event_name string, workflow_name string, "
        "bucket_start timestamp, revision bigint, event_count bigint, cost double, ids string",
    )
    once = compact_revisions(history)
    again = compact_revisions(history.unionByName(history.where(F.col("revision") == 2)))
    assert once.collect() == again.collect()
    assert once.first().ids == "a,b"


def test_final_bills_wait_for_the_clock(spark, tmp_path):
    source = str(tmp_path / "in")
    paths = J.StreamPaths(str(tmp_path / "tables"), str(tmp_path / "checkpoints"))
    for i, rows in enumerate(FILES[:3]):
        write_file(spark, source, i, rows)
    glob = os.path.join(source, "*")
    final = J.final_bills_job(
        spark, glob, catalog(spark), paths, max_files_per_trigger=1, clock_delay_ms=0
    )
    emitted = spark.read.parquet(final["bills"])
    # Only the 10:00 window has closed (10:20) by the last message time, 10:22.
    assert {r.window_start for r in emitted.collect()} == {minute(0)}


def test_bounded_state_ledger_matches_when_horizon_covers_clocks(spark, tmp_path):
    source = str(tmp_path / "in")
    paths = J.StreamPaths(str(tmp_path / "tables"), str(tmp_path / "checkpoints"))
    for i, rows in enumerate(FILES):
        write_file(spark, source, i, rows)
    glob = os.path.join(source, "*")
    revisions = J.ledger_job(spark, glob, catalog(spark), paths, max_files_per_trigger=1, state_horizon="2 hours")
    assert as_set(J.current_ledger(spark, revisions)) == as_set(batch_ledger(spark, source))


def test_snapshot_then_newer_revisions_equal_full_read(spark, tmp_path):
    source = str(tmp_path / "in")
    paths = J.StreamPaths(str(tmp_path / "tables"), str(tmp_path / "checkpoints"))
    glob = os.path.join(source, "*")
    for i in (0, 1):
        write_file(spark, source, i, FILES[i])
    revisions = J.ledger_job(spark, glob, catalog(spark), paths, max_files_per_trigger=1)
    snapshot = J.snapshot_ledger(spark, revisions, str(tmp_path / "snapshot"))
    for i in (2, 3):
        write_file(spark, source, i, FILES[i])
    J.ledger_job(spark, glob, catalog(spark), paths, max_files_per_trigger=1)
    full = as_set(J.current_ledger(spark, revisions))
    assert as_set(J.current_ledger(spark, revisions, snapshot_path=snapshot)) == full
    again = J.snapshot_ledger(spark, revisions, str(tmp_path / "snapshot2"), previous_snapshot=snapshot)
    assert as_set(spark.read.parquet(again)) == full


def test_final_bills_take_late_messages_after_a_restart(spark, tmp_path):
    source = str(tmp_path / "in")
    paths = J.StreamPaths(str(tmp_path / "tables"), str(tmp_path / "checkpoints"))
    glob = os.path.join(source, "*")

    def run(**more):
        return J.final_bills_job(spark, glob, catalog(spark), paths, max_files_per_trigger=1, clock_delay_ms=0, **more)

    write_file(spark, source, 0, [(1, "a", 1, 2)])
    write_file(spark, source, 1, [(2, "b", 239, 240)])
    published = spark.read.parquet(run()["bills"])
    assert [(r.window_start, r.ids) for r in published.collect()] == [(minute(0), "a")]
    # Sent at 10:03, read four hours behind the clock, when its bill was long published.
    write_file(spark, source, 2, [(3, "c", 2, 3)])
    tables = run()
    assert J.corrected_events(spark, tables) == 1
    assert spark.read.parquet(tables["bills"]).where(F.col("ids") != "a").count() == 0
    final = J.read_final_bills(spark, run(input_ended=True))
    assert {(r.window_start, r.ids, r.event_count) for r in final.collect()} == {(minute(0), "a,c", 2), (minute(230), "b", 1)}


def test_skew_bound_leaves_out_clocks_far_ahead(spark, tmp_path):
    source = str(tmp_path / "in")
    paths = J.StreamPaths(str(tmp_path / "tables"), str(tmp_path / "checkpoints"))
    # Made-up rows: k's sender clock runs two days ahead of its message time.
    write_file(spark, source, 0, [(1, "a", 1, 1), (2, "k", 2 * 24 * 60, 2)])
    glob = os.path.join(source, "*")
    revisions = J.ledger_job(
        spark, glob, catalog(spark), paths, state_horizon="1 hour", skew_bound_ms=24 * 60 * 60_000
    )
    assert {r.ids for r in J.current_ledger(spark, revisions).collect()} == {"a"}


def test_ledger_reports_lateness_metric(spark, tmp_path):
    from pyspark.sql.streaming import StreamingQueryListener

    seen = []

    class Collect(StreamingQueryListener):
        def onQueryStarted(self, event):
            pass

        def onQueryProgress(self, event):
            metrics = event.progress.observedMetrics
            if "lateness" in metrics:
                seen.append(metrics["lateness"])

        def onQueryIdle(self, event):
            pass

        def onQueryTerminated(self, event):
            pass

    source = str(tmp_path / "in")
    paths = J.StreamPaths(str(tmp_path / "tables"), str(tmp_path / "checkpoints"))
    for i, rows in enumerate(FILES):
        write_file(spark, source, i, rows)
    listener = Collect()
    spark.streams.addListener(listener)
    try:
        J.ledger_job(spark, os.path.join(source, "*"), catalog(spark), paths, max_files_per_trigger=1)
        # Progress events reach listeners asynchronously; give the last ones a moment.
        for _ in range(50):
            if sum(m["accepted"] + m["dropped_late"] for m in seen) >= 9:
                break
            time.sleep(0.2)
    finally:
        spark.streams.removeListener(listener)
    # f (10:21 for a window closing 10:20) and h (10:40 for 10:20) arrive too late.
    assert sum(m["dropped_late"] for m in seen) == 2
    assert sum(m["accepted"] for m in seen) == 7
