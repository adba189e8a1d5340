"""Negotiated prices: rated bills, unpriced usage and rate-table validation.

A price applies to a (subscription, event name, workflow) key. The rate table
is first reduced to one price per key (latest ``updated_at``, then highest
``rate_id``) and only then joined to bills that are already aggregated, so the
join sees one row per bill key rather than one per event. Spark broadcasts the
reduced rate table when its statistics say it is small and shuffles it
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metercraft.config import DEFAULTS, BillingSettings
from metercraft.functions import billing as B
from metercraft.functions import timecols as TC
from metercraft.operators import billing as OB
from metercraft.operators.prices import price_list, with_period_prices
from metercraft.plans.parsed_sql import ACCEPTED_CTE, PARSED_MESSAGES_CTE
from metercraft.session import use_utc
from metercraft.sources.tables import Tables

KEYS = OB.KEY_COLUMNS


def current_rates(rate_cards: DataFrame) -> DataFrame:
    """One price per key: rows with a null key field or null price are ignored; the
    latest ``updated_at`` wins, then the highest ``rate_id``."""
    usable = rate_cards.where(
        F.col("subscription_id").isNotNull()
        & F.col("event_name").isNotNull()
        & F.col("workflow_name").isNotNull()
        & F.col("unit_cost").isNotNull()
    )
    chosen = usable.groupBy(*KEYS).agg(
        F.max_by(F.struct("rate_id", "unit_cost"), F.struct("updated_at", "rate_id")).alias("r")
    )
    return chosen.select(*KEYS, F.col("r.rate_id").alias("rate_id"), F.col("r.unit_cost").alias("unit_cost"))


def apply_rates(bill: DataFrame, rates: DataFrame, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Price aggregated bill rows from the rate table, falling back to the default price."""
    priced = bill.join(rates, on=list(KEYS), how="left")
    unit = F.coalesce(F.col("unit_cost"), F.lit(settings.unit_cost).cast(B.PRICE_TYPE))
    return priced.withColumn("unit_cost", unit).withColumn("cost", B.priced_cost(F.col("event_count"), unit))


RATED_BILL_COLUMNS = (
    "window_start",
    "subscription_id",
    "event_name",
    "workflow_name",
    "billing_cycle",
    "entity_key",
    "event_count",
    "rate_id",
    "unit_cost",
    "cost",
    "ids",
)


def _billable(spark: SparkSession, data_dir: str) -> tuple[Tables, DataFrame]:
    use_utc(spark)
    t = Tables(spark, data_dir)
    return t, OB.billable_events(t.messages(), t.catalog())


def rated_bill(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """The 10-minute bill priced per key from the rate table."""
    t, events = _billable(spark, data_dir)
    bill = OB.window_bill(events, settings).drop("cost")
    return apply_rates(bill, current_rates(t.rate_cards()), settings).select(*RATED_BILL_COLUMNS)


CURRENT_RATES_CTE = """
, rates AS (
    SELECT subscription_id, event_name, workflow_name,
           arg_max(rate_id, (updated_at, rate_id)) AS rate_id,
           arg_max(unit_cost, (updated_at, rate_id)) AS unit_cost
    FROM rate_cards
    WHERE subscription_id IS NOT NULL AND event_name IS NOT NULL AND workflow_name IS NOT NULL
      AND unit_cost IS NOT NULL
    GROUP BY ALL
)
"""

RATED_BILL_SQL = (
    PARSED_MESSAGES_CTE
    + CURRENT_RATES_CTE
    + r"""
, bill AS (
    SELECT window_start, subscription_id, event_name, workflow_name,
           strftime(window_start, '%m-%Y') AS billing_cycle,
           strftime(window_start, '%Y-%m-%d %H:%M:%S.%g') || strftime(window_start, '%m-%Y') || ','
               || subscription_id || ',' || event_name || ',' || workflow_name AS entity_key,
           count(*)::BIGINT AS event_count, string_agg(id, ',' ORDER BY id) AS ids
    FROM windowed GROUP BY window_start, subscription_id, event_name, workflow_name
)
SELECT b.window_start, b.subscription_id, b.event_name, b.workflow_name, b.billing_cycle, b.entity_key,
       b.event_count, r.rate_id, coalesce(r.unit_cost, 1050.0000)::DECIMAL(18,4) AS unit_cost,
       (coalesce(r.unit_cost, 1050.0000) * b.event_count)::DOUBLE AS cost, b.ids
FROM bill b LEFT JOIN rates r USING (subscription_id, event_name, workflow_name)
"""
)


def unpriced_usage(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Billable usage per key that no rate row prices, so it is billed at the default price."""
    t, events = _billable(spark, data_dir)
    per_key = events.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    priced_keys = current_rates(t.rate_cards()).select(*KEYS)
    unpriced = per_key.join(priced_keys, on=list(KEYS), how="left_anti")
    return unpriced.select(
        *KEYS,
        "event_count",
        B.cost(F.col("event_count"), settings.unit_cost).alias("default_cost"),
        "first_event_time",
        "last_event_time",
    )


UNPRICED_USAGE_SQL = (
    PARSED_MESSAGES_CTE
    + CURRENT_RATES_CTE
    + """
SELECT subscription_id, event_name, workflow_name, count(*)::BIGINT AS event_count,
       (count(*) * 1050.0)::DOUBLE AS default_cost, min(event_time) AS first_event_time,
       max(event_time) AS last_event_time
FROM billable b
WHERE NOT EXISTS (SELECT 1 FROM rates r WHERE r.subscription_id = b.subscription_id
                  AND r.event_name = b.event_name AND r.workflow_name = b.workflow_name)
GROUP BY subscription_id, event_name, workflow_name
"""
)


def rate_card_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate rows with problems: missing or negative price, unknown event or
    subscription, missing workflow, conflicting price or tied entry time."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    rates = t.rate_cards()
    names = OB.billable_names(t.catalog()).distinct().withColumn("_known_event", F.lit(True))
    subs = t.subscriptions().select("subscription_id").distinct().withColumn("_known_sub", F.lit(True))
    flagged = rates.join(names, on="event_name", how="left").join(subs, on="subscription_id", how="left")
    key_ok = F.col("subscription_id").isNotNull() & F.col("event_name").isNotNull() & F.col("workflow_name").isNotNull()
    by_key = Window.partitionBy(*KEYS)
    by_key_time = Window.partitionBy(*KEYS, "updated_at")
    conflict = (
        key_ok
        & F.col("unit_cost").isNotNull()
        & (F.min("unit_cost").over(by_key) != F.max("unit_cost").over(by_key))
    )
    tie = key_ok & (F.count(F.lit(1)).over(by_key_time) > 1)
    checks = [
        ("conflict", conflict),
        ("negative_cost", F.col("unit_cost") < 0),
        ("null_cost", F.col("unit_cost").isNull()),
        ("null_workflow", F.col("workflow_name").isNull()),
        ("tie", tie),
        ("unknown_event", F.col("_known_event").isNull()),
        ("unknown_subscription", F.col("_known_sub").isNull()),
    ]
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda p: p.isNotNull()
    )
    out = flagged.select("rate_id", *KEYS, F.array_sort(problems).alias("problems"))
    return out.where(F.size("problems") > 0)


RATE_CARD_CHECK_SQL = """
WITH r AS (
    SELECT *,
           subscription_id IS NOT NULL AND event_name IS NOT NULL AND workflow_name IS NOT NULL AS key_ok,
           min(unit_cost) OVER (PARTITION BY subscription_id, event_name, workflow_name) AS lo,
           max(unit_cost) OVER (PARTITION BY subscription_id, event_name, workflow_name) AS hi,
           count(*) OVER (PARTITION BY subscription_id, event_name, workflow_name, updated_at) AS same_time
    FROM rate_cards
),
p AS (
    SELECT rate_id, subscription_id, event_name, workflow_name,
           list_sort(list_filter([
               CASE WHEN unit_cost IS NULL THEN 'null_cost' END,
               CASE WHEN unit_cost < 0 THEN 'negative_cost' END,
               CASE WHEN event_name IS NULL OR event_name NOT IN
                    (SELECT event_name FROM event_catalog WHERE billable) THEN 'unknown_event' END,
               CASE WHEN subscription_id IS NULL OR subscription_id NOT IN
                    (SELECT subscription_id FROM subscriptions) THEN 'unknown_subscription' END,
               CASE WHEN workflow_name IS NULL THEN 'null_workflow' END,
               CASE WHEN key_ok AND unit_cost IS NOT NULL AND lo <> hi THEN 'conflict' END,
               CASE WHEN key_ok AND same_time > 1 THEN 'tie' END
           ], lambda x: x IS NOT NULL)) AS problems
    FROM r
)
SELECT * FROM p WHERE len(problems) > 0
"""


def rate_change_delta(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """How negotiated prices change each subscription's monthly bill against the default price."""
    t, events = _billable(spark, data_dir)
    bill = OB.window_bill(events, settings, with_ids=False).drop("cost")
    rated = apply_rates(bill, current_rates(t.rate_cards()), settings)
    exact = F.col("unit_cost").cast(B.PRICE_TYPE) * F.col("event_count").cast("decimal(20,0)")
    per_cycle = rated.groupBy("subscription_id", "billing_cycle").agg(
        F.sum("event_count").alias("event_count"),
        F.sum(F.when(F.col("rate_id").isNotNull(), F.col("event_count")).otherwise(0)).alias("priced_events"),
        F.sum(exact).alias("rated_exact"),
    )
    default_cost = B.cost(F.col("event_count"), settings.unit_cost)
    return per_cycle.select(
        "subscription_id",
        "billing_cycle",
        "event_count",
        "priced_events",
        default_cost.alias("default_cost"),
        F.col("rated_exact").cast("double").alias("rated_cost"),
        (F.col("rated_exact").cast("double") - default_cost).alias("delta"),
    )


RATE_CHANGE_DELTA_SQL = (
    "SELECT subscription_id, billing_cycle, sum(event_count)::BIGINT AS event_count, "
    "sum(CASE WHEN rate_id IS NOT NULL THEN event_count ELSE 0 END)::BIGINT AS priced_events, "
    "(sum(event_count) * 1050.0)::DOUBLE AS default_cost, sum(cost)::DOUBLE AS rated_cost, "
    "(sum(cost) - sum(event_count) * 1050.0)::DOUBLE AS delta FROM ("
    + RATED_BILL_SQL
    + ") GROUP BY subscription_id, billing_cycle"
)

RATED_MONTHLY_COLUMNS = (
    "month_start",
    "billing_cycle",
    "subscription_id",
    "event_name",
    "workflow_name",
    "event_count",
    "rate_id",
    "unit_cost",
    "cost",
)


def rated_monthly_invoice(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Monthly invoice lines priced from the rate table, as sent to customers."""
    t, events = _billable(spark, data_dir)
    monthly = OB.month_bill(events, settings, with_ids=False).drop("cost")
    return apply_rates(monthly, current_rates(t.rate_cards()), settings).select(*RATED_MONTHLY_COLUMNS)


RATED_MONTHLY_INVOICE_SQL = (
    PARSED_MESSAGES_CTE
    + CURRENT_RATES_CTE
    + r"""
, m AS (
    SELECT date_trunc('month', event_time) AS month_start, strftime(date_trunc('month', event_time), '%m-%Y')
           AS billing_cycle, subscription_id, event_name, workflow_name, count(*)::BIGINT AS event_count
    FROM billable GROUP BY 1, 2, subscription_id, event_name, workflow_name
)
SELECT m.month_start, m.billing_cycle, m.subscription_id, m.event_name, m.workflow_name, m.event_count,
       r.rate_id, coalesce(r.unit_cost, 1050.0000)::DECIMAL(18,4) AS unit_cost,
       (coalesce(r.unit_cost, 1050.0000) * m.event_count)::DOUBLE AS cost
FROM m LEFT JOIN rates r USING (subscription_id, event_name, workflow_name)
"""
)


def rated_ledger(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """The live ledger (events accepted within the lateness) priced per key from the rate table."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    events = OB.billable_events(t.messages(), t.catalog())
    ledger = OB.accepted_window_bill(events, settings.lateness_ms, settings).drop("cost")
    return apply_rates(ledger, current_rates(t.rate_cards()), settings).select(*RATED_BILL_COLUMNS)


RATED_LEDGER_SQL = RATED_BILL_SQL.replace(
    "FROM windowed GROUP BY window_start, subscription_id, event_name, workflow_name",
    "FROM windowed WHERE message_time < window_end + INTERVAL 10 MINUTE\n"
    "    GROUP BY window_start, subscription_id, event_name, workflow_name",
)


def price_correction_job(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """What customers are owed or owe for events billed before their price was entered."""
    t, events = _billable(spark, data_dir)
    billed = OB.accepted(OB.with_window(events, settings.window_ms), settings.lateness_ms)
    priced = with_period_prices(
        billed.select("message_id", "message_time", "event_time", *KEYS),
        t.rate_periods(),
        {"billed": F.col("entered_at") <= F.col("message_time"), "correct": F.lit(True)},
    )
    default = F.lit(settings.unit_cost).cast(B.PRICE_TYPE)
    both = priced.select(
        TC.billing_cycle(F.col("event_time")).alias("billing_cycle"),
        *KEYS,
        F.coalesce("billed", default).alias("billed"),
        F.coalesce("correct", default).alias("correct"),
    )
    sums = both.where("billed != correct").groupBy("billing_cycle", *KEYS).agg(
        F.count(F.lit(1)).alias("corrected_events"), F.sum("billed").alias("billed"), F.sum("correct").alias("correct")
    )
    return sums.select(
        "billing_cycle",
        *KEYS,
        "corrected_events",
        F.col("billed").cast("double").alias("billed_cost"),
        F.col("correct").cast("double").alias("correct_cost"),
        (F.col("correct") - F.col("billed")).cast("double").alias("adjustment"),
    )


# The price row of an event `a` that was entered last among those valid at its time.
PERIOD_PRICE_SQL = """
    SELECT arg_max(p.unit_cost, (p.entered_at, p.period_id)) FROM rate_periods p
    WHERE p.subscription_id = a.subscription_id AND p.event_name = a.event_name
      AND p.workflow_name = a.workflow_name AND p.unit_cost IS NOT NULL
      AND p.valid_from <= timezone('UTC', a.event_time)
      AND (p.valid_to IS NULL OR p.valid_to > timezone('UTC', a.event_time))"""

PRICE_CORRECTION_JOB_SQL = (
    PARSED_MESSAGES_CTE
    + ACCEPTED_CTE
    + f""", priced AS (
    SELECT a.*, coalesce(({PERIOD_PRICE_SQL}), 1050.0000) AS correct,
           coalesce(({PERIOD_PRICE_SQL} AND p.entered_at <= timezone('UTC', a.message_time)), 1050.0000) AS billed
    FROM accepted a
)
SELECT strftime(event_time, '%m-%Y') AS billing_cycle, subscription_id, event_name, workflow_name,
       count(*)::BIGINT AS corrected_events, sum(billed)::DOUBLE AS billed_cost, sum(correct)::DOUBLE AS correct_cost,
       (sum(correct) - sum(billed))::DOUBLE AS adjustment
FROM priced WHERE billed <> correct GROUP BY ALL
"""
)


def effective_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The negotiated price of each key from when to when, after corrections and overlaps are resolved."""
    use_utc(spark)
    return price_list(Tables(spark, data_dir).rate_periods())


# Looks up the price at each instant at which a period of the key begins or ends.
EFFECTIVE_PRICE_LIST_SQL = """
WITH edges AS (
    SELECT DISTINCT subscription_id, event_name, workflow_name, unnest([valid_from, valid_to]) AS instant
    FROM rate_periods WHERE unit_cost IS NOT NULL AND workflow_name IS NOT NULL
),
priced AS (
    SELECT e.*, (
        SELECT arg_max(p.unit_cost, (p.entered_at, p.period_id)) FROM rate_periods p
        WHERE p.subscription_id = e.subscription_id AND p.event_name = e.event_name
          AND p.workflow_name = e.workflow_name AND p.unit_cost IS NOT NULL
          AND p.valid_from <= e.instant AND (p.valid_to IS NULL OR p.valid_to > e.instant)) AS unit_cost
    FROM edges e WHERE instant IS NOT NULL
),
changed AS (
    SELECT * FROM priced QUALIFY unit_cost IS DISTINCT FROM
        lag(unit_cost) OVER (PARTITION BY subscription_id, event_name, workflow_name ORDER BY instant)
),
listed AS (
    SELECT subscription_id, event_name, workflow_name, instant AS valid_from,
           lead(instant) OVER (PARTITION BY subscription_id, event_name, workflow_name ORDER BY instant) AS valid_to,
           unit_cost
    FROM changed
)
SELECT * FROM listed WHERE unit_cost IS NOT NULL
"""
