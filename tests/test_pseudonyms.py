"""Names leave the older archive rows, and users stay countable."""

import datetime as dt
import os

from metercraft.operators.pseudonyms import with_pseudonyms
from metercraft.plans.stages import archive_pseudonym_job, event_archive

FIRST, LATER = (dt.datetime(2026, month, 1, tzinfo=dt.timezone.utc) for month in (3, 5))


def at(when, shift=0):
    return str(int(when.timestamp() * 1000) + shift)


def test_names_before_the_cutoff(spark, tmp_path):
    # Names and secrets are made up for the test.
    rows = [("Ann", at(FIRST, -1)), ("Ann", at(FIRST, -1)), ("ann", "-5"), ("Ann ", "+7"), ("", "0"), (None, "0"), ("Ann", at(FIRST)), ("Bo", at(LATER)), ("Bo", "x")]
    archive = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "Id int, UserName string, Timestamp string")

    def names(table):
        return [row.UserName for row in table.orderBy("Id").collect()]

    once = with_pseudonyms(archive, FIRST, "open sesame")
    assert "open sesame" not in once._jdf.queryExecution().toString()
    once.write.parquet(str(tmp_path / "once"))
    first = names(spark.read.parquet(str(tmp_path / "once")))
    assert first[0] == first[1] and len({*first[:4], "Ann", "ann", "Ann "}) == 6
    assert first[4:] == ["", None, "Ann", "Bo", "Bo"]
    later = names(with_pseudonyms(spark.read.parquet(str(tmp_path / "once")), LATER, "open sesame"))
    assert later == [*first[:6], first[0], "Bo", "Bo"]
    assert set(first[:4]).isdisjoint(names(with_pseudonyms(archive, FIRST, "another"))[:4])


def test_only_old_names_change(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    before, after = event_archive(spark, folder), archive_pseudonym_job(spark, folder)
    assert before.columns == after.columns
    assert before.drop("UserName").exceptAll(after.drop("UserName")).isEmpty() and before.count() == after.count()
    limit = f"Timestamp >= {at(FIRST)}"
    assert before.where(limit).exceptAll(after.where(limit)).isEmpty()
    old = f"Timestamp < {at(FIRST)} AND UserName != ''"
    users = [sorted(row[0] for row in table.where(old).groupBy("UserName").count().select("count").collect()) for table in (before, after)]
    assert users[0] and users[0] == users[1]
    assert before.select("UserName").intersect(after.where(old).select("UserName")).isEmpty()
