"""Approximate reports stay within their stated error bounds of the exact answers."""

import math
import os

import pytest

from compare import duck_connection
from metercraft.plans import streams, usage
from metercraft.plans.parsed_sql import PARSED_MESSAGES_CTE


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("estimator", [usage.approx_active_users, streams.approx_active_users_stream])
def test_active_user_estimates(spark, data_root, dataset, estimator):
    data_dir = os.path.join(data_root, dataset)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in usage.active_users(spark, data_dir).collect()}
    approx = {(r[0], r[1]): (r[2], r[3]) for r in estimator(spark, data_dir).collect()}
    assert exact.keys() == approx.keys()
    errors = []
    for key, (users, events) in exact.items():
        estimate, approx_events = approx[key]
        assert approx_events == events
        if users <= 20:
            assert estimate == users, key
        errors.append(abs(estimate - users) / users)
    assert max(errors) <= 0.10
    assert sum(e <= 0.04 for e in errors) >= 0.95 * len(errors)


def test_user_sketches_merge(spark, data_root):
    from pyspark.sql import functions as F

    data_dir = os.path.join(data_root, "sf0.01")
    events = usage._monthly_users(usage._tables(spark, data_dir))
    keys = ["subscription_id", "billing_cycle"]
    parts = usage.user_sketches(events.withColumn("part", F.pmod(F.hash("user_name"), F.lit(3))), [*keys, "part"])
    merged = usage.merge_user_sketches(parts.drop("part"), keys).select(
        *keys, F.hll_sketch_estimate("users_sketch").alias("estimate")
    )
    exact = {(r[0], r[1]): r[2] for r in usage.active_users(spark, data_dir).collect()}
    for r in merged.collect():
        assert abs(r.estimate - exact[(r[0], r[1])]) <= 0.10 * exact[(r[0], r[1])]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_delay_quantiles_within_rank_band(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    con = duck_connection(data_dir)
    delays = con.sql(
        PARSED_MESSAGES_CTE
        + "SELECT subscription_id, list((epoch_us(message_time) - timestamp_ms * 1000) / 1e6) FROM timed GROUP BY 1"
    ).fetchall()
    exact = {sub: sorted(values) for sub, values in delays}
    late = dict(
        con.sql(
            PARSED_MESSAGES_CTE
            + "SELECT subscription_id, avg((message_time >= window_end + INTERVAL 10 MINUTE)::INT) FROM windowed GROUP BY 1"
        ).fetchall()
    )
    for row in usage.arrival_delay_quantiles(spark, data_dir).collect():
        if row.subscription_id in late:
            assert abs(row.late_share - late[row.subscription_id]) < 1e-12
        else:
            assert row.late_share is None
        values = exact[row.subscription_id]
        n = len(values)
        assert row.n == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= got <= values[hi - 1], (row.subscription_id, q)
