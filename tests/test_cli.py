"""The command line lists every job with its description and runs one."""

import os

from metercraft.__main__ import jobs, main


def test_every_job_is_listed_with_a_description():
    found = jobs()
    for name in ("backfill_bill", "billing_job", "rated_bill", "ledger_reconcile", "approx_active_users"):
        assert name in found
    assert all((fn.__doc__ or "").strip() for fn in found.values())


def test_run_writes_the_result(spark, data_root, tmp_path):
    out = str(tmp_path / "bill")
    assert main(["run", "count_only_bill", "--data", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
