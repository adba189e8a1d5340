"""Stand-ins for people's names in archived events, which keep usage per user countable."""

from __future__ import annotations

import datetime as dt
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BODY, MARK = 64, 16


def with_pseudonyms(archive: DataFrame, cutoff: dt.datetime, secret: str) -> DataFrame:
    """Archive rows with each ``UserName`` replaced whose event is older than ``cutoff``.

    A pseudonym is a hash of the exact name that needs the secret, so equal names
    have equal ones in every run. It ends in a mark that only the secret gives, by
    which a later run knows it and leaves it as it is. Null and empty names
    stay, as do rows whose ``Timestamp`` is not a number.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    # A subquery keeps the key out of printed plans and event logs.
    key = archive.sparkSession.createDataFrame([(sha256(secret.encode()).hexdigest(),)], "key string").scalar()

    def keyed(text: Column, use: str) -> Column:
        inner = F.sha2(F.concat(key, F.lit(use), text), 256)
        return F.sha2(F.concat(key, F.lit(use), inner), 256)

    def mark(body: Column) -> Column:
        return F.left(keyed(body, "mark"), F.lit(MARK))

    name = F.col("UserName")
    replaced = (F.length(name) == BODY + MARK) & (F.substring(name, BODY + 1, MARK) == mark(F.left(name, F.lit(BODY))))
    body = keyed(name, "name")
    old = F.col("Timestamp").try_cast("bigint") < int(cutoff.timestamp() * 1000)
    return archive.withColumn("UserName", F.when(old & (name != "") & ~replaced, F.concat(body, mark(body))).otherwise(name))
