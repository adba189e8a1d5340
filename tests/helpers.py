"""Small message tables built inside tests."""

import datetime as dt

from metercraft.sources.tables import MESSAGE_SCHEMA

T0 = dt.datetime(2026, 1, 5, 10, 0, 0)


def messages(spark, lines, times=None):
    """A message table with one row per line; message times default to one second apart."""
    rows = []
    for i, line in enumerate(lines):
        at = times[i] if times else T0 + dt.timedelta(seconds=i)
        rows.append((i + 1, line, at, at, None))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def ms(when: dt.datetime) -> int:
    return int(when.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def exchanges(df) -> int:
    """How often the rows of a DataFrame are shuffled on their way."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.rsplit("== Initial Plan ==", 1)[-1].count("Exchange ")
