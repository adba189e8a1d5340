"""Physical plans: pruned scans, pushed filters, no Python evaluation, one exchange per grouping."""

import os

from metercraft.plans import bills, lateness


def explain(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_flagship_plan(spark, data_root):
    df = bills.backfill_bill(spark, os.path.join(data_root, "sf0.01"))
    plan = explain(spark, df)
    assert "EvalPython" not in plan
    assert "ReadSchema: struct<message_id:bigint,line:string>" in plan
    # One exchange keeps one row per message, one groups the bill; the catalog is broadcast.
    assert plan.count("Arguments: hashpartitioning") == 2, plan
    assert "BroadcastHashJoin" in plan


def test_arrival_cut_reaches_the_scan(spark, data_root):
    df = lateness.ledger_as_of(spark, os.path.join(data_root, "sf0.01"))
    plan = explain(spark, df)
    assert "PushedFilters: [IsNotNull(message_time), LessThan(message_time," in plan, plan
