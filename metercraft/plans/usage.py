"""Usage analytics over parsed events: users, names, subscriptions, delays and workflow runs.

Distinct counts run as two-level aggregates (first per group and value, then
per group) or as Spark's distinct-aggregate rewrite, both combining on the map
side, so a subscription with a large share of traffic is never gathered in one
task. Approximate figures use mergeable sketches (HyperLogLog for distinct
users, the quantile summary of ``percentile_approx`` for delays).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metercraft.config import DEFAULTS, BillingSettings
from metercraft.functions import billing as B
from metercraft.functions import timecols as TC
from metercraft.operators import billing as OB
from metercraft.operators import parse as OP
from metercraft.plans.parsed_sql import PARSED_MESSAGES_CTE
from metercraft.session import use_utc
from metercraft.sources.tables import Tables


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, data_dir)


def _in_range(t: Tables, columns: tuple[str, ...]) -> DataFrame:
    return OB.in_range_events(t.messages(), columns=columns)


def user_monthly_usage(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Billable and free events per subscription, user and billing month (chargeback view)."""
    t = _tables(spark, data_dir)
    events = _in_range(t, ("subscription_id", "user_name", "event_name", "timestamp_ms"))
    events = OB.flag_billable(events, t.catalog())
    per_user = events.groupBy(
        "subscription_id", "user_name", TC.billing_cycle(F.col("event_time")).alias("billing_cycle")
    ).agg(F.count_if("billable").alias("billable_events"), F.count_if(~F.col("billable")).alias("free_events"))
    return per_user.withColumn("billable_cost", B.cost(F.col("billable_events"), settings.unit_cost))


USER_MONTHLY_USAGE_SQL = (
    PARSED_MESSAGES_CTE
    + """
SELECT subscription_id, user_name, strftime(event_time, '%m-%Y') AS billing_cycle,
       count(*) FILTER (WHERE event_name IN (SELECT event_name FROM event_catalog WHERE billable))::BIGINT
           AS billable_events,
       count(*) FILTER (WHERE event_name NOT IN (SELECT event_name FROM event_catalog WHERE billable))::BIGINT
           AS free_events,
       (count(*) FILTER (WHERE event_name IN (SELECT event_name FROM event_catalog WHERE billable)) * 1050.0)::DOUBLE
           AS billable_cost
FROM timed GROUP BY 1, 2, 3
"""
)


def fold_name(name: Column) -> Column:
    """An event name without any white space and in lower case, for variant matching."""
    return F.lower(F.regexp_replace(name, r"(?U)\s+", ""))


def variant_forms(catalog: DataFrame) -> DataFrame:
    """Folded spellings that point at a billable name: the name itself and, for
    names ending in Started or Ended, the shortened Start or End form."""
    names = OB.billable_names(catalog).distinct()
    shortened = F.regexp_replace(F.col("event_name"), "(Start|End)ed$", "$1")
    forms = names.select(fold_name(F.col("event_name")).alias("folded"), F.col("event_name").alias("matched_name"))
    short = names.where(F.col("event_name").rlike("(Started|Ended)$")).select(
        fold_name(shortened).alias("folded"), F.col("event_name").alias("matched_name")
    )
    return forms.unionByName(short).distinct()


def billable_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event names that miss billing only through case, spacing or spelling."""
    t = _tables(spark, data_dir)
    rows = OP.parsed_rows(t.messages()).select("message_id", "message_time", "event_name", "subscription_id")
    rows = rows.join(OB.billable_names(t.catalog()), on="event_name", how="left_anti")
    candidates = rows.withColumn("folded", fold_name(F.col("event_name"))).join(
        variant_forms(t.catalog()), on="folded", how="inner"
    )
    events = OP.one_per_message(candidates)
    return events.groupBy("event_name", "subscription_id").agg(
        F.any_value("matched_name").alias("matched_name"),
        F.count(F.lit(1)).alias("events"),
        F.min("message_time").alias("first_seen"),
        F.max("message_time").alias("last_seen"),
    )


BILLABLE_NAME_VARIANTS_SQL = (
    PARSED_MESSAGES_CTE
    + r"""
, b AS (SELECT event_name FROM event_catalog WHERE billable),
forms AS (
    SELECT lower(regexp_replace(event_name, '\s+', '', 'g')) AS folded, event_name AS matched_name FROM b
    UNION
    SELECT lower(regexp_replace(regexp_replace(event_name, '(Start|End)ed$', '\1'), '\s+', '', 'g')),
           event_name FROM b WHERE regexp_matches(event_name, '(Started|Ended)$')
)
SELECT e.event_name, e.subscription_id, any_value(f.matched_name) AS matched_name, count(*)::BIGINT AS events,
       min(e.message_time) AS first_seen, max(e.message_time) AS last_seen
FROM events e JOIN forms f ON lower(regexp_replace(e.event_name, '\s+', '', 'g')) = f.folded
WHERE e.event_name NOT IN (SELECT event_name FROM b)
GROUP BY e.event_name, e.subscription_id
"""
)


def unknown_subscriptions(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Usage from subscription ids missing in the register, with what it would cost."""
    t = _tables(spark, data_dir)
    rows = OP.parsed_rows(t.messages()).select(
        "message_id", "message_time", "subscription_id", "user_name", "event_name", "timestamp_ms"
    )
    rows = rows.join(t.subscriptions().select("subscription_id"), on="subscription_id", how="left_anti")
    events = OB.flag_billable(OP.one_per_message(rows), t.catalog())
    chargeable = F.col("billable") & TC.in_billable_range(F.col("timestamp_ms"))
    per_user = events.groupBy("subscription_id", "user_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(chargeable).alias("billable_events"),
        F.min("message_time").alias("first_seen"),
        F.max("message_time").alias("last_seen"),
    )
    per_sub = per_user.groupBy("subscription_id").agg(
        F.sum("events").alias("events"),
        F.sum("billable_events").alias("billable_events"),
        F.count(F.lit(1)).alias("users"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return per_sub.select(
        "subscription_id",
        "events",
        "billable_events",
        B.cost(F.col("billable_events"), settings.unit_cost).alias("billable_cost"),
        "users",
        "first_seen",
        "last_seen",
    )


UNKNOWN_SUBSCRIPTIONS_SQL = (
    PARSED_MESSAGES_CTE
    + """
, f AS (
    SELECT *, event_name IN (SELECT event_name FROM event_catalog WHERE billable)
              AND timestamp_ms BETWEEN -62135596800000 AND 253402300799999 AS chargeable
    FROM events WHERE subscription_id NOT IN (SELECT subscription_id FROM subscriptions)
)
SELECT subscription_id, count(*)::BIGINT AS events, count(*) FILTER (WHERE chargeable)::BIGINT AS billable_events,
       (count(*) FILTER (WHERE chargeable) * 1050.0)::DOUBLE AS billable_cost,
       count(DISTINCT user_name)::BIGINT AS users, min(message_time) AS first_seen, max(message_time) AS last_seen
FROM f GROUP BY subscription_id
"""
)


def usage_after_close(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Billable usage of subscriptions outside their open period (before opening or after closing)."""
    t = _tables(spark, data_dir)
    events = OB.billable_events(t.messages(), t.catalog(), columns=("subscription_id", "timestamp_ms"))
    subs = t.subscriptions().select("subscription_id", "status", "opened_at", "closed_at")
    joined = events.join(subs, on="subscription_id", how="inner")
    before = F.col("event_time") < F.col("opened_at")
    after = F.col("closed_at").isNotNull() & (F.col("event_time") >= F.col("closed_at"))
    per_sub = joined.where(before | after).groupBy("subscription_id").agg(
        F.any_value("status").alias("status"),
        F.any_value("opened_at").alias("opened_at"),
        F.any_value("closed_at").alias("closed_at"),
        F.count_if(before).alias("before_open"),
        F.count_if(after).alias("after_close"),
    )
    return per_sub.withColumn(
        "cost", B.cost(F.col("before_open") + F.col("after_close"), settings.unit_cost)
    )


USAGE_AFTER_CLOSE_SQL = (
    PARSED_MESSAGES_CTE
    + """
, j AS (
    SELECT b.subscription_id, s.status, s.opened_at AT TIME ZONE 'UTC' AS opened_at,
           s.closed_at AT TIME ZONE 'UTC' AS closed_at, b.event_time
    FROM billable b JOIN subscriptions s USING (subscription_id)
)
SELECT subscription_id, any_value(status) AS status, any_value(opened_at) AS opened_at,
       any_value(closed_at) AS closed_at,
       count(*) FILTER (WHERE event_time < opened_at)::BIGINT AS before_open,
       count(*) FILTER (WHERE closed_at IS NOT NULL AND event_time >= closed_at)::BIGINT AS after_close,
       (count(*) * 1050.0)::DOUBLE AS cost
FROM j WHERE event_time < opened_at OR (closed_at IS NOT NULL AND event_time >= closed_at)
GROUP BY subscription_id
"""
)


def daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events and distinct users per subscription and event name, billable or free."""
    t = _tables(spark, data_dir)
    events = _in_range(t, ("subscription_id", "event_name", "user_name", "timestamp_ms"))
    per_user = events.groupBy(
        F.to_date("event_time").alias("day"), "subscription_id", "event_name", "user_name"
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("day", "subscription_id", "event_name").agg(
        F.sum("n").alias("events"), F.count(F.lit(1)).alias("users")
    )


DAILY_USAGE_SQL = (
    PARSED_MESSAGES_CTE
    + """
SELECT CAST(event_time AS DATE) AS day, subscription_id, event_name, count(*)::BIGINT AS events,
       count(DISTINCT user_name)::BIGINT AS users
FROM timed GROUP BY 1, 2, 3
"""
)


def free_event_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume of events that are not charged, by exact name and billing month."""
    t = _tables(spark, data_dir)
    events = _in_range(t, ("subscription_id", "event_name", "user_name", "timestamp_ms"))
    free = events.join(OB.billable_names(t.catalog()), on="event_name", how="left_anti")
    per_name = free.groupBy("event_name", TC.billing_cycle(F.col("event_time")).alias("billing_cycle")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("subscription_id").alias("subscriptions"),
        F.count_distinct("user_name").alias("users"),
    )
    catalog_names = t.catalog().select("event_name").distinct().withColumn("in_catalog", F.lit(True))
    flagged = per_name.join(catalog_names, on="event_name", how="left")
    return flagged.select(
        "event_name",
        "billing_cycle",
        "events",
        "subscriptions",
        "users",
        F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog"),
    )


FREE_EVENT_USAGE_SQL = (
    PARSED_MESSAGES_CTE
    + """
SELECT event_name, strftime(event_time, '%m-%Y') AS billing_cycle, count(*)::BIGINT AS events,
       count(DISTINCT subscription_id)::BIGINT AS subscriptions, count(DISTINCT user_name)::BIGINT AS users,
       event_name IN (SELECT event_name FROM event_catalog) AS in_catalog
FROM timed
WHERE event_name NOT IN (SELECT event_name FROM event_catalog WHERE billable)
GROUP BY 1, 2
"""
)


def window_event_counts(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Events and distinct subscriptions per 10-minute event-time window and event name."""
    t = _tables(spark, data_dir)
    events = OB.with_window(_in_range(t, ("subscription_id", "event_name", "timestamp_ms")), settings.window_ms)
    per_sub = events.groupBy("window_start", "event_name", "subscription_id").agg(F.count(F.lit(1)).alias("n"))
    per_name = per_sub.groupBy("window_start", "event_name").agg(
        F.sum("n").alias("events"), F.count(F.lit(1)).alias("subscriptions")
    )
    return OB.flag_billable(per_name, t.catalog()).select(
        "window_start", "event_name", "events", "subscriptions", "billable"
    )


WINDOW_EVENT_COUNTS_SQL = (
    PARSED_MESSAGES_CTE
    + """
SELECT make_timestamp((timestamp_ms - ((timestamp_ms % 600000) + 600000) % 600000) * 1000) AS window_start,
       event_name, count(*)::BIGINT AS events, count(DISTINCT subscription_id)::BIGINT AS subscriptions,
       event_name IN (SELECT event_name FROM event_catalog WHERE billable) AS billable
FROM timed GROUP BY 1, 2
"""
)


def _monthly_users(t: Tables) -> DataFrame:
    events = _in_range(t, ("subscription_id", "user_name", "timestamp_ms"))
    return events.select(
        "subscription_id", TC.billing_cycle(F.col("event_time")).alias("billing_cycle"), "user_name"
    )


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact monthly active users per subscription, all event names counted."""
    events = _monthly_users(_tables(spark, data_dir))
    per_user = events.groupBy("subscription_id", "billing_cycle", "user_name").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("subscription_id", "billing_cycle").agg(
        F.count(F.lit(1)).alias("users"), F.sum("n").alias("events")
    )


ACTIVE_USERS_SQL = (
    PARSED_MESSAGES_CTE
    + """
SELECT subscription_id, strftime(event_time, '%m-%Y') AS billing_cycle,
       count(DISTINCT user_name)::BIGINT AS users, count(*)::BIGINT AS events
FROM timed GROUP BY 1, 2
"""
)

# HyperLogLog precision: 2^14 buckets, about 0.8% relative standard error.
USER_SKETCH_LG_K = 14


def user_sketches(events: DataFrame, keys: list[str]) -> DataFrame:
    """Mergeable distinct-user sketches and exact event counts per group.

    Names get a one-character prefix so the empty user name is counted as a
    user like any other.
    """
    return events.groupBy(*keys).agg(
        F.hll_sketch_agg(F.concat(F.lit("u"), F.col("user_name")), USER_SKETCH_LG_K).alias("users_sketch"),
        F.count(F.lit(1)).alias("events"),
    )


def merge_user_sketches(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Combine sketches of parts of the input into the sketch of the whole."""
    return sketches.groupBy(*keys).agg(
        F.hll_union_agg("users_sketch").alias("users_sketch"), F.sum("events").alias("events")
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate monthly active users per subscription from HyperLogLog sketches."""
    keys = ["subscription_id", "billing_cycle"]
    sketches = user_sketches(_monthly_users(_tables(spark, data_dir)), keys)
    return sketches.select(
        *keys, F.hll_sketch_estimate("users_sketch").alias("users_estimate"), F.col("events").cast("bigint")
    )


def arrival_delay_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000, settings: BillingSettings = DEFAULTS
) -> DataFrame:
    """Approximate quantiles of how long events take to reach the stream, per subscription.

    ``percentile_approx`` keeps a mergeable quantile summary per subscription
    with rank error at most 1/accuracy, combined on the map side.
    """
    t = _tables(spark, data_dir)
    events = OB.with_window(
        _in_range(t, ("subscription_id", "event_name", "timestamp_ms")), settings.window_ms
    )
    events = OB.flag_billable(events, t.catalog())
    delay = (F.unix_micros("message_time") - F.col("timestamp_ms") * 1000) / F.lit(1_000_000.0)
    late = F.col("message_time") >= TC.plus_ms(F.col("window_end"), settings.lateness_ms)
    per_sub = events.groupBy("subscription_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.count_if("billable").alias("billable"),
        F.count_if(F.col("billable") & late).alias("late"),
    )
    return per_sub.select(
        "subscription_id",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
        F.when(F.col("billable") > 0, F.col("late") / F.col("billable")).alias("late_share"),
    )


def _phased(t: Tables) -> DataFrame:
    events = _in_range(t, ("subscription_id", "correlation_id", "event_name", "timestamp_ms"))
    phases = t.catalog().where(F.col("phase").isin("started", "ended")).select("event_name", "family", "phase")
    return events.where(F.col("correlation_id") != "").join(phases, on="event_name", how="inner")


def _runs(t: Tables) -> DataFrame:
    phased = _phased(t)
    started = F.col("phase") == "started"
    return phased.groupBy("subscription_id", "correlation_id", "family").agg(
        F.min(F.when(started, F.col("event_time"))).alias("started_at"),
        F.max(F.when(~started, F.col("event_time"))).alias("ended_at"),
        F.count_if(started).alias("starts"),
        F.count_if(~started).alias("ends"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def workflow_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of a workflow step paired by correlation id, with how long each took."""
    runs = _runs(_tables(spark, data_dir))
    paired = runs.where((F.col("starts") > 0) & (F.col("ends") > 0))
    return paired.select(
        "subscription_id",
        "correlation_id",
        "family",
        "started_at",
        "ended_at",
        (TC.millis(F.col("ended_at")) - TC.millis(F.col("started_at"))).alias("duration_ms"),
        "starts",
        "ends",
    )


RUNS_CTE = """
, phased AS (
    SELECT t.*, c.family, c.phase FROM timed t JOIN event_catalog c USING (event_name)
    WHERE c.phase IN ('started', 'ended') AND t.correlation_id <> ''
),
runs AS (
    SELECT subscription_id, correlation_id, family,
           min(event_time) FILTER (WHERE phase = 'started') AS started_at,
           max(event_time) FILTER (WHERE phase = 'ended') AS ended_at,
           count(*) FILTER (WHERE phase = 'started')::BIGINT AS starts,
           count(*) FILTER (WHERE phase = 'ended')::BIGINT AS ends,
           count(*)::BIGINT AS events, min(event_time) AS first_event_time, max(event_time) AS last_event_time
    FROM phased GROUP BY ALL
)
"""

WORKFLOW_DURATIONS_SQL = (
    PARSED_MESSAGES_CTE
    + RUNS_CTE
    + """
SELECT subscription_id, correlation_id, family, started_at, ended_at,
       (epoch_ms(ended_at) - epoch_ms(started_at))::BIGINT AS duration_ms, starts, ends
FROM runs WHERE starts > 0 AND ends > 0
"""
)


def unpaired_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workflow runs with a Started but no Ended event, or the reverse."""
    runs = _runs(_tables(spark, data_dir))
    one_sided = runs.where((F.col("starts") == 0) | (F.col("ends") == 0))
    return one_sided.select(
        "subscription_id",
        "correlation_id",
        "family",
        F.when(F.col("ends") == 0, F.lit("ended")).otherwise(F.lit("started")).alias("missing"),
        (F.col("starts") + F.col("ends")).alias("events"),
        "first_event_time",
        "last_event_time",
    )


UNPAIRED_RUNS_SQL = (
    PARSED_MESSAGES_CTE
    + RUNS_CTE
    + """
SELECT subscription_id, correlation_id, family, CASE WHEN ends = 0 THEN 'ended' ELSE 'started' END AS missing,
       events, first_event_time, last_event_time
FROM runs WHERE starts = 0 OR ends = 0
"""
)


def duration_billing(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Charge workflow steps by run time instead of per event.

    Runs are Started/Ended pairs of a step family sharing a correlation id (as
    in ``workflow_durations``). Each run with a non-negative duration is billed
    per started minute at the unit price; runs whose end precedes their start
    are counted but not charged. One row per subscription, step family and
    billing month of the run's start.
    """
    runs = workflow_durations(spark, data_dir)
    billable = F.col("duration_ms") >= 0
    minutes = F.when(billable, F.ceil(F.col("duration_ms") / F.lit(60_000.0))).otherwise(F.lit(0)).cast("bigint")
    per_cycle = runs.groupBy(
        "subscription_id", "family", TC.billing_cycle(F.col("started_at")).alias("billing_cycle")
    ).agg(
        F.count_if(billable).alias("runs"),
        F.count_if(~billable).alias("negative_runs"),
        F.sum(F.when(billable, F.col("duration_ms")).otherwise(F.lit(0))).alias("run_ms"),
        F.sum(minutes).alias("billed_minutes"),
    )
    return per_cycle.withColumn("cost", B.cost(F.col("billed_minutes"), settings.unit_cost))


DURATION_BILLING_SQL = (
    PARSED_MESSAGES_CTE
    + RUNS_CTE
    + """
, d AS (
    SELECT subscription_id, family, started_at, epoch_ms(ended_at) - epoch_ms(started_at) AS duration_ms
    FROM runs WHERE starts > 0 AND ends > 0
)
SELECT subscription_id, family, strftime(started_at, '%m-%Y') AS billing_cycle,
       count(*) FILTER (WHERE duration_ms >= 0)::BIGINT AS runs,
       count(*) FILTER (WHERE duration_ms < 0)::BIGINT AS negative_runs,
       coalesce(sum(duration_ms) FILTER (WHERE duration_ms >= 0), 0)::BIGINT AS run_ms,
       coalesce(sum(ceil(duration_ms / 60000.0)) FILTER (WHERE duration_ms >= 0), 0)::BIGINT AS billed_minutes,
       (coalesce(sum(ceil(duration_ms / 60000.0)) FILTER (WHERE duration_ms >= 0), 0) * 1050.0)::DOUBLE AS cost
FROM d GROUP BY 1, 2, 3
"""
)


def peak_open_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most workflow runs each subscription had open at once in each month."""
    return peaks_of(workflow_durations(spark, data_dir).where(F.col("duration_ms") > 0))


def peaks_of(runs: DataFrame) -> DataFrame:
    """Per subscription and month, the runs started and the most that were open at the start of one.

    Starts count up and ends count down. Whole days are added up first and
    carried into the running count of each day, so that a busy subscription is split by day.
    """
    changes = runs.select("subscription_id", F.inline(F.array(
        F.struct(F.col("started_at").alias("at"), F.lit(1).alias("starts"), F.lit(1).alias("n")),
        F.struct(F.col("ended_at").alias("at"), F.lit(0).alias("starts"), F.lit(-1).alias("n")),
    )))
    instants = changes.groupBy("subscription_id", F.to_date("at").alias("day"), "at").agg(
        F.sum("starts").alias("starts"), F.sum("n").alias("n")
    )
    days = instants.groupBy("subscription_id", "day").agg(F.sum("n").alias("day_n"))
    before = Window.partitionBy("subscription_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("subscription_id", "day", F.coalesce(F.sum("day_n").over(before), F.lit(0)).alias("carried"))
    within = Window.partitionBy("subscription_id", "day").orderBy("at")
    opened = instants.withColumn("n", F.sum("n").over(within)).join(carried, ["subscription_id", "day"])
    starts = opened.where(F.col("starts") > 0).withColumn("open", F.col("n") + F.col("carried"))
    peak = F.max(F.struct("open", (-F.unix_micros("at")).alias("earliest")))
    months = starts.groupBy("subscription_id", TC.month_start(F.col("at")).alias("month_start")).agg(
        F.sum("starts").alias("runs"), peak.alias("peak")
    )
    return months.select(
        "subscription_id",
        "month_start",
        "runs",
        F.col("peak.open").alias("peak_runs"),
        F.timestamp_micros(-F.col("peak.earliest")).alias("peak_at"),
    )


PEAK_OPEN_RUNS_SQL = (
    PARSED_MESSAGES_CTE
    + RUNS_CTE
    + """
, timed_runs AS (SELECT * FROM runs WHERE starts > 0 AND ends > 0 AND ended_at > started_at),
open_runs AS (
    SELECT a.subscription_id, a.started_at, a.correlation_id, a.family, count(*) AS n
    FROM timed_runs a JOIN timed_runs b
      ON b.subscription_id = a.subscription_id AND b.started_at <= a.started_at AND b.ended_at > a.started_at
    GROUP BY ALL
)
SELECT subscription_id, date_trunc('month', started_at) AS month_start, count(*)::BIGINT AS runs,
       max(n)::BIGINT AS peak_runs, arg_min(started_at, (-n, started_at)) AS peak_at
FROM open_runs GROUP BY 1, 2
"""
)


PAST_WEEKS = 8


def unusual_usage_weeks(spark: SparkSession, data_dir: str, factor: float = 2) -> DataFrame:
    """Weeks in which a subscription's billable events left the range of its eight weeks before."""
    t = _tables(spark, data_dir)
    events = OB.billable_events(t.messages(), t.catalog())
    counts = events.groupBy("subscription_id", F.to_date(F.date_trunc("week", "event_time")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("event_count")
    )
    return unusual_weeks(counts, t.messages().agg(F.max("message_time")).scalar(), factor)


def unusual_weeks(counts: DataFrame, clock: Column, factor: float = 2) -> DataFrame:
    """Surges above ``factor`` times the most, and drops below the least divided by it, of the past eight weeks.

    ``counts`` has the weeks with events, one row each; others count as zero. Only
    weeks that ended by ``clock`` are judged, and only where the subscription is old
    enough. An empty week can be a drop only if the week before had events, so
    one row after each week stands for all of them, however long a silence or
    however far off a wrong clock.
    """
    if factor < 1:
        raise ValueError("the factor must be at least 1")
    after = counts.select("subscription_id", F.date_add("week_start", 7).alias("week_start"), F.lit(0).cast("bigint").alias("event_count"))
    weeks = counts.unionByName(after).groupBy("subscription_id", "week_start").agg(F.sum("event_count").alias("event_count"))
    weeks = weeks.withColumn("day", F.unix_date("week_start"))
    every = Window.partitionBy("subscription_id").orderBy("day")
    past = every.rangeBetween(-7 * PAST_WEEKS, -7)
    # A week without a row had no events.
    least = F.when(F.count("day").over(past) == PAST_WEEKS, F.min("event_count").over(past)).otherwise(0)
    compared = weeks.select(
        "subscription_id",
        "week_start",
        "event_count",
        least.alias("past_least"),
        F.coalesce(F.max("event_count").over(past), F.lit(0)).alias("past_most"),
        (F.col("day") - F.first("day").over(every) >= 7 * PAST_WEEKS).alias("old_enough"),
    )
    kind = F.when(F.col("event_count") > F.lit(factor) * F.col("past_most"), "surge").when(
        F.lit(factor) * F.col("event_count") < F.col("past_least"), "drop"
    )
    judged = compared.where(F.col("old_enough") & (F.date_add("week_start", 7).cast("timestamp") <= clock))
    return judged.withColumn("kind", kind).where("kind IS NOT NULL").select(
        "subscription_id", "week_start", "kind", "event_count", "past_least", "past_most"
    )


UNUSUAL_USAGE_WEEKS_SQL = (
    PARSED_MESSAGES_CTE
    + """
, weekly AS (
    SELECT subscription_id, CAST(date_trunc('week', event_time) AS DATE) AS week_start, count(*) AS n
    FROM billable GROUP BY 1, 2
),
candidates AS (
    SELECT DISTINCT subscription_id, CAST(week_start + 7 * k AS DATE) AS week_start
    FROM weekly, (SELECT unnest(range(0, 10))::INTEGER AS k)
),
compared AS (
    SELECT c.subscription_id, c.week_start, coalesce(any_value(now.n), 0) AS n,
           min(coalesce(past.n, 0)) AS least, max(coalesce(past.n, 0)) AS most
    FROM candidates c CROSS JOIN (SELECT unnest(range(1, 9))::INTEGER AS back)
    LEFT JOIN weekly now ON now.subscription_id = c.subscription_id AND now.week_start = c.week_start
    LEFT JOIN weekly past ON past.subscription_id = c.subscription_id AND past.week_start = c.week_start - 7 * back
    GROUP BY 1, 2
)
SELECT subscription_id, week_start, CASE WHEN n > 2 * most THEN 'surge' ELSE 'drop' END AS kind,
       n::BIGINT AS event_count, least::BIGINT AS past_least, most::BIGINT AS past_most
FROM compared JOIN (SELECT subscription_id, min(week_start) AS first_week FROM weekly GROUP BY 1) USING (subscription_id)
WHERE week_start - 56 >= first_week AND (n > 2 * most OR 2 * n < least)
  AND week_start + 7 <= (SELECT max(message_time AT TIME ZONE 'UTC') FROM usage_lines)
"""
)
