"""Writing the current bills over the stored ledger twice changes nothing more."""

import os

from metercraft.operators import billing as OB
from metercraft.plans import lateness
from metercraft.sources.tables import Tables


def test_repeated_upsert_changes_nothing(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    new = lateness.live_ledger(spark, data_dir)
    once = OB.upsert_records(Tables(spark, data_dir).stored_ledger(), new)
    again = OB.upsert_records(once, new)
    assert sorted(once.collect(), key=str) == sorted(again.collect(), key=str)
