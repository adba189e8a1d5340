"""Output tables: declared column order and types, created on first write, appended afterwards."""

from helpers import messages

from metercraft.operators import parse as OP
from metercraft.sources import sinks


def test_archive_table_appends(spark, tmp_path):
    # Made-up lines: one with a leading plus and padding, one negative.
    df = messages(spark, ["a,E,wf,u,s,c, +0042", "b,E,,u,s,,-7"])
    rows = sinks.archive_rows(OP.parse_events(df))
    root = str(tmp_path)
    path = sinks.append_table(rows, root, "acct", sinks.ARCHIVE)
    assert path.endswith("acct_MeteredEvent")
    sinks.append_table(rows, root, "acct", sinks.ARCHIVE)
    table = spark.read.parquet(path)
    assert table.columns == ["Id", "EventName", "WorkflowName", "UserName", "SubscriptionId", "CorrelationId", "Timestamp"]
    assert {f.dataType.simpleString() for f in table.schema.fields} == {"string"}
    assert sorted(r.Timestamp for r in table.collect()) == ["-7", "-7", "42", "42"]


def test_invoice_layout(spark):
    df = spark.createDataFrame(
        [("s", "E", "w", 2100.0, "a,b", 2)],
        "subscription_id string, event_name string, workflow_name string, cost double, ids string, revision int",
    ).selectExpr("*", "timestamp'2026-01-05 10:20:00' AS window_start")
    out = sinks.invoice_rows(df)
    assert sinks.schema_ddl(sinks.invoice_spec()).startswith("SubscriptionId string, EventName string")
    row = out.first()
    assert out.columns[-2:] == ["WindowStart", "Revision"]
    assert row.WindowStart == "2026-01-05 10:20:00.000" and row.Revision == 2
