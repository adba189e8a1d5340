"""The stored ledger: merge, upsert, validation, change reports and statements.

The ledger holds one current billing record per key text. These jobs compare
or combine it with freshly computed bills through full outer joins on the key
text, and summarise the live ledger per subscription and month. Summaries
aggregate already-aggregated ledger rows, so their shuffles are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metercraft.config import DEFAULTS, BillingSettings
from metercraft.functions import billing as B
from metercraft.functions import timecols as TC
from metercraft.operators import billing as OB
from metercraft.operators import parse as OP
from metercraft.plans.bills import backfill_bill
from metercraft.plans.lateness import LIVE_LEDGER_SQL, late_dropped, live_ledger
from metercraft.plans.parsed_sql import PARSED_MESSAGES_CTE, WINDOW_BILL_SELECT
from metercraft.session import new_work_dir, use_utc
from metercraft.sources import sinks
from metercraft.sources.keyed import KeyedTable
from metercraft.sources.tables import LEDGER_SCHEMA, Tables

STORED_COLUMNS = (
    "entity_key",
    "billing_cycle_id",
    "subscription_id",
    "event_name",
    "workflow_name",
    "cost",
    "ids",
)


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return Tables(spark, data_dir).stored_ledger()


def merge_records(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Add stored ids to the new bill of the same key and reprice; stored keys without news pass through."""
    stored = _stored(spark, data_dir)
    return OB.merge_records(stored, backfill_bill(spark, data_dir, settings), settings)


MERGE_RECORDS_SQL = (
    PARSED_MESSAGES_CTE
    + ", src AS (SELECT * FROM windowed), new AS ("
    + WINDOW_BILL_SELECT
    + r"""
), stored_items AS (
    SELECT entity_key,
           list_filter(string_split(coalesce(ids, ''), ','), lambda x: x <> '') AS items
    FROM ledger_entities
)
SELECT coalesce(n.entity_key, s.entity_key) AS entity_key,
       CASE WHEN n.entity_key IS NOT NULL THEN n.billing_cycle_id ELSE s.billing_cycle_id END AS billing_cycle_id,
       CASE WHEN n.entity_key IS NOT NULL THEN n.subscription_id ELSE s.subscription_id END AS subscription_id,
       CASE WHEN n.entity_key IS NOT NULL THEN n.event_name ELSE s.event_name END AS event_name,
       CASE WHEN n.entity_key IS NOT NULL THEN n.workflow_name ELSE s.workflow_name END AS workflow_name,
       CASE WHEN n.entity_key IS NOT NULL
            THEN ((len(string_split(n.ids, ',')) + coalesce(len(si.items), 0)) * 1050.0)::DOUBLE
            ELSE s.cost END AS cost,
       CASE WHEN n.entity_key IS NOT NULL
            THEN array_to_string(list_concat(string_split(n.ids, ','), coalesce(si.items, [])), ',')
            ELSE s.ids END AS ids
FROM new n
FULL OUTER JOIN ledger_entities s ON n.entity_key = s.entity_key
LEFT JOIN stored_items si ON si.entity_key = s.entity_key
"""
)


def stored_ledger_merge_job(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Refresh the stored ledger from the message table and write it as a new snapshot.

    The stored ledger is only read; the merged ledger goes to a new folder and
    is returned as read back from there.
    """
    merged = merge_records(spark, data_dir, settings)
    path = new_work_dir(spark, "ledger-snapshot")
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*STORED_COLUMNS)


STORED_LEDGER_MERGE_JOB_SQL = MERGE_RECORDS_SQL


def ledger_upsert(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Write the current bill of every key over the stored ledger, replacing records by key text.

    The ledger is brought into a table of its own in slices by key; the upsert
    rewrites the slices that the new bills fall in, and the result is read back.
    """
    ledger = KeyedTable(spark, new_work_dir(spark, "keyed-ledger"), LEDGER_SCHEMA, "entity_key")
    ledger.write(_stored(spark, data_dir).select(*STORED_COLUMNS), 0, lambda stored, new: stored.unionByName(new))
    ledger.write(live_ledger(spark, data_dir, settings).select(*STORED_COLUMNS), 1, OB.upsert_records)
    return ledger.read()


LEDGER_UPSERT_SQL = (
    "WITH new AS ("
    + LIVE_LEDGER_SQL
    + """)
SELECT coalesce(n.entity_key, s.entity_key) AS entity_key,
       CASE WHEN n.entity_key IS NOT NULL THEN n.billing_cycle_id ELSE s.billing_cycle_id END AS billing_cycle_id,
       CASE WHEN n.entity_key IS NOT NULL THEN n.subscription_id ELSE s.subscription_id END AS subscription_id,
       CASE WHEN n.entity_key IS NOT NULL THEN n.event_name ELSE s.event_name END AS event_name,
       CASE WHEN n.entity_key IS NOT NULL THEN n.workflow_name ELSE s.workflow_name END AS workflow_name,
       CASE WHEN n.entity_key IS NOT NULL THEN n.cost ELSE s.cost END AS cost,
       CASE WHEN n.entity_key IS NOT NULL THEN n.ids ELSE s.ids END AS ids
FROM new n FULL OUTER JOIN ledger_entities s ON n.entity_key = s.entity_key
"""
)

# A window label, yyyy-MM-dd HH:mm:ss.SSS, followed by a billing month, MM-yyyy.
CYCLE_ID_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}[0-9]{2}-[0-9]{4}\z"


def check_entities(stored: DataFrame, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Problems of each stored record, as a sorted list; records without problems are left out."""
    expected_key = B.entity_key(
        F.col("billing_cycle_id"), F.col("subscription_id"), F.col("event_name"), F.col("workflow_name")
    )
    label = F.substring("billing_cycle_id", 1, 23)
    parsed_label = F.try_to_timestamp(label, F.lit(TC.LABEL_FORMAT))
    cycle_ok = (
        F.col("billing_cycle_id").rlike(CYCLE_ID_PATTERN)
        & parsed_label.isNotNull()
        & (F.date_format(parsed_label, TC.LABEL_FORMAT) == label)
        & (F.substring("billing_cycle_id", 24, 7) == F.date_format(parsed_label, TC.CYCLE_FORMAT))
    )
    pieces = F.split(F.col("ids"), ",", -1)
    items = F.filter(pieces, lambda x: x != "")
    present = F.col("ids").isNotNull() & (F.col("ids") != "")
    item_count = F.when(present, F.size(items)).otherwise(F.lit(0))
    checks = [
        ("bad_cycle", ~F.coalesce(cycle_ok, F.lit(False))),
        ("cost_mismatch", F.col("cost").isNotNull() & (F.col("cost") != item_count * F.lit(float(settings.unit_cost)))),
        ("empty_item", present & F.array_contains(pieces, "")),
        ("key_mismatch", F.col("entity_key") != expected_key),
        ("missing_cost", F.col("cost").isNull()),
        ("missing_ids", ~present),
        ("repeated_id", present & (F.size(items) != F.size(F.array_distinct(items)))),
    ]
    problems = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda p: p.isNotNull())
    out = stored.select("entity_key", F.array_sort(problems).alias("problems"))
    return out.where(F.size("problems") > 0)


def ledger_entity_check(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Validate stored billing records: key text, cycle label, id list and cost."""
    return check_entities(_stored(spark, data_dir), settings)


LEDGER_ENTITY_CHECK_SQL = r"""
WITH e AS (
    SELECT *,
           ids IS NOT NULL AND ids <> '' AS present,
           string_split(ids, ',') AS pieces,
           list_filter(string_split(ids, ','), lambda x: x <> '') AS items,
           try_strptime(substr(billing_cycle_id, 1, 23), '%Y-%m-%d %H:%M:%S.%g') AS lbl
    FROM ledger_entities
),
p AS (
    SELECT entity_key, list_sort(list_filter([
        CASE WHEN entity_key <> billing_cycle_id || ',' || subscription_id || ',' || event_name || ','
                  || workflow_name THEN 'key_mismatch' END,
        CASE WHEN NOT coalesce(regexp_full_match(billing_cycle_id,
                  '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}[0-9]{2}-[0-9]{4}')
                  AND lbl IS NOT NULL
                  AND strftime(lbl, '%Y-%m-%d %H:%M:%S.%g') = substr(billing_cycle_id, 1, 23)
                  AND substr(billing_cycle_id, 24) = strftime(lbl, '%m-%Y'), false)
             THEN 'bad_cycle' END,
        CASE WHEN NOT present THEN 'missing_ids' END,
        CASE WHEN present AND list_contains(pieces, '') THEN 'empty_item' END,
        CASE WHEN present AND len(items) <> len(list_distinct(items)) THEN 'repeated_id' END,
        CASE WHEN cost IS NULL THEN 'missing_cost' END,
        CASE WHEN cost IS NOT NULL AND cost <> 1050.0 * (CASE WHEN present THEN len(items) ELSE 0 END)
             THEN 'cost_mismatch' END
    ], lambda x: x IS NOT NULL)) AS problems
    FROM e
)
SELECT * FROM p WHERE len(problems) > 0
"""


def ledger_change_report(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Which keys the new bill adds, changes or leaves as they are against the stored ledger."""
    stored = _stored(spark, data_dir).select(
        "entity_key", F.col("cost").alias("old_cost"), F.col("ids").alias("old_ids"), F.lit(True).alias("_old")
    )
    new = live_ledger(spark, data_dir, settings).select(
        "entity_key", F.col("cost").alias("new_cost"), F.col("ids").alias("new_ids"), F.lit(True).alias("_new")
    )
    joined = new.join(stored, on="entity_key", how="full_outer")
    same = (F.col("old_cost") == F.col("new_cost")) & (F.col("old_ids") == F.col("new_ids"))
    change = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("kept"))
        .when(F.coalesce(same, F.lit(False)), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return joined.select("entity_key", change.alias("change"), "old_cost", "new_cost", "old_ids", "new_ids")


LEDGER_CHANGE_REPORT_SQL = (
    "WITH new AS ("
    + LIVE_LEDGER_SQL
    + """)
SELECT coalesce(n.entity_key, s.entity_key) AS entity_key,
       CASE WHEN s.entity_key IS NULL THEN 'added'
            WHEN n.entity_key IS NULL THEN 'kept'
            WHEN coalesce(s.cost = n.cost AND s.ids = n.ids, false) THEN 'same'
            ELSE 'changed' END AS change,
       s.cost AS old_cost, n.cost AS new_cost, s.ids AS old_ids, n.ids AS new_ids
FROM new n FULL OUTER JOIN ledger_entities s ON n.entity_key = s.entity_key
"""
)


def statement_of(ledger: DataFrame) -> DataFrame:
    """Per subscription, month and event name, plus a total row per subscription and month."""
    return ledger.groupingSets(
        [["subscription_id", "billing_cycle", "event_name"], ["subscription_id", "billing_cycle"]],
        "subscription_id",
        "billing_cycle",
        "event_name",
    ).agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("event_count").alias("event_count"),
        F.sum("cost").alias("cost"),
    )


def monthly_statement(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """What each subscription is charged per billing month by the live ledger, in total and by event name."""
    return statement_of(live_ledger(spark, data_dir, settings))


MONTHLY_STATEMENT_SQL = (
    "SELECT subscription_id, billing_cycle, event_name, count(*)::BIGINT AS windows, "
    "sum(event_count)::BIGINT AS event_count, sum(cost)::DOUBLE AS cost FROM ("
    + LIVE_LEDGER_SQL
    + ") GROUP BY GROUPING SETS ((subscription_id, billing_cycle, event_name), (subscription_id, billing_cycle))"
)


def _monthly_totals(spark: SparkSession, data_dir: str, settings: BillingSettings) -> DataFrame:
    ledger = live_ledger(spark, data_dir, settings)
    return ledger.groupBy("subscription_id", "billing_cycle").agg(
        F.sum("event_count").alias("event_count"), F.sum("cost").alias("cost")
    )


def subscription_month_summary(
    spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS
) -> DataFrame:
    """Monthly totals per subscription with the customer's tidied name, plan and status."""
    totals = _monthly_totals(spark, data_dir, settings)
    subs = Tables(spark, data_dir).subscriptions().select(
        "subscription_id",
        F.regexp_replace(F.regexp_replace("tenant_name", r"(?U)^\s+|\s+\z", ""), r"(?U)\s+", " ").alias("tenant_name"),
        "plan",
        "status",
    )
    joined = totals.join(subs, on="subscription_id", how="left")
    return joined.select("subscription_id", "billing_cycle", "tenant_name", "plan", "status", "event_count", "cost")


SUBSCRIPTION_MONTH_SUMMARY_SQL = (
    "WITH l AS ("
    + LIVE_LEDGER_SQL
    + r"""), t AS (
    SELECT subscription_id, billing_cycle, sum(event_count)::BIGINT AS event_count, sum(cost)::DOUBLE AS cost
    FROM l GROUP BY ALL
)
SELECT t.subscription_id, t.billing_cycle,
       regexp_replace(regexp_replace(s.tenant_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS tenant_name,
       s.plan, s.status, t.event_count, t.cost
FROM t LEFT JOIN subscriptions s USING (subscription_id)
"""
)

TOP_COUNT = 10
TOP_SPREAD = 64


def top_subscriptions(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """The ten subscriptions charged most in each billing month, with their share of the month.

    Ranking runs in two steps: the top ten within each of a fixed number of
    hash slices of subscriptions, then the top ten among those candidates, so
    no task has to rank every subscription of a month at once.
    """
    totals = _monthly_totals(spark, data_dir, settings)
    month_total = totals.groupBy("billing_cycle").agg(F.sum("cost").alias("month_cost"))
    order = [F.col("cost").desc(), F.col("subscription_id").asc()]
    sliced = totals.withColumn("_slice", F.pmod(F.hash("subscription_id"), F.lit(TOP_SPREAD)))
    local = sliced.withColumn(
        "_r", F.row_number().over(Window.partitionBy("billing_cycle", "_slice").orderBy(*order))
    ).where(F.col("_r") <= TOP_COUNT)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("billing_cycle").orderBy(*order)))
    top = ranked.where(F.col("rank") <= TOP_COUNT).join(month_total, on="billing_cycle")
    return top.select(
        "billing_cycle",
        F.col("rank").cast("int").alias("rank"),
        "subscription_id",
        "cost",
        "event_count",
        (F.col("cost") / F.col("month_cost")).alias("share"),
    )


TOP_SUBSCRIPTIONS_SQL = (
    "WITH l AS ("
    + LIVE_LEDGER_SQL
    + """), t AS (
    SELECT subscription_id, billing_cycle, sum(event_count)::BIGINT AS event_count, sum(cost)::DOUBLE AS cost
    FROM l GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY billing_cycle ORDER BY cost DESC, subscription_id) AS rank,
           sum(cost) OVER (PARTITION BY billing_cycle) AS month_cost
    FROM t
)
SELECT billing_cycle, rank::INTEGER AS rank, subscription_id, cost, event_count, (cost / month_cost)::DOUBLE AS share
FROM r WHERE rank <= 10
"""
)


def workflow_cost_share(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Which workflows drive each subscription's monthly charge, ranked by cost."""
    ledger = live_ledger(spark, data_dir, settings)
    per_wf = ledger.groupBy("subscription_id", "billing_cycle", "workflow_name").agg(
        F.sum("event_count").alias("event_count"), F.sum("cost").alias("cost")
    )
    group = Window.partitionBy("subscription_id", "billing_cycle")
    total = F.sum("cost").over(group)
    return per_wf.select(
        "subscription_id",
        "billing_cycle",
        "workflow_name",
        "event_count",
        "cost",
        F.when(total != 0, F.col("cost") / total).alias("share"),
        F.row_number().over(group.orderBy(F.col("cost").desc(), F.col("workflow_name").asc())).cast("int").alias(
            "rank"
        ),
    )


WORKFLOW_COST_SHARE_SQL = (
    "WITH l AS ("
    + LIVE_LEDGER_SQL
    + """), w AS (
    SELECT subscription_id, billing_cycle, workflow_name, sum(event_count)::BIGINT AS event_count,
           sum(cost)::DOUBLE AS cost
    FROM l GROUP BY ALL
)
SELECT subscription_id, billing_cycle, workflow_name, event_count, cost,
       CASE WHEN sum(cost) OVER (PARTITION BY subscription_id, billing_cycle) <> 0
            THEN cost / sum(cost) OVER (PARTITION BY subscription_id, billing_cycle) END AS share,
       row_number() OVER (PARTITION BY subscription_id, billing_cycle ORDER BY cost DESC, workflow_name)::INTEGER
           AS rank
FROM w
"""
)


def ledger_reconcile(spark: SparkSession, data_dir: str, settings: BillingSettings = DEFAULTS) -> DataFrame:
    """Reconcile archive, ledger and late drops per subscription and month.

    Three independent aggregates (archive rows of billable events, ledger rows,
    and dropped events) are joined on subscription and month; ``gap`` must be 0.
    Each branch filters before removing copies, so only billable rows are
    shuffled by ``message_id``.
    """
    use_utc(spark)
    t = Tables(spark, data_dir)
    billable_rows = OB.billable_filter(OP.parsed_rows(t.messages()), t.catalog())
    archive = sinks.archive_rows(OP.one_per_message(billable_rows))
    ts = F.col("Timestamp").cast("bigint")
    archived = (
        archive.where(TC.in_billable_range(ts))
        .select(F.col("SubscriptionId").alias("subscription_id"), TC.billing_cycle(F.timestamp_millis(ts)).alias("billing_cycle"))
        .groupBy("subscription_id", "billing_cycle")
        .agg(F.count(F.lit(1)).alias("archived_billable"))
    )
    ledger = (
        live_ledger(spark, data_dir, settings)
        .groupBy("subscription_id", "billing_cycle")
        .agg(F.sum("event_count").alias("ledger_events"), F.sum("cost").alias("ledger_cost"))
    )
    dropped = (
        late_dropped(spark, data_dir, settings)
        .select("subscription_id", TC.billing_cycle(F.col("event_time")).alias("billing_cycle"))
        .groupBy("subscription_id", "billing_cycle")
        .agg(F.count(F.lit(1)).alias("dropped"))
    )
    keys = ["subscription_id", "billing_cycle"]
    joined = archived.join(ledger, on=keys, how="full_outer").join(dropped, on=keys, how="full_outer")
    a = F.coalesce(F.col("archived_billable"), F.lit(0))
    le = F.coalesce(F.col("ledger_events"), F.lit(0))
    d = F.coalesce(F.col("dropped"), F.lit(0))
    return joined.select(
        *keys,
        a.alias("archived_billable"),
        le.alias("ledger_events"),
        d.alias("dropped"),
        (a - le - d).alias("gap"),
        F.coalesce(F.col("ledger_cost"), F.lit(0.0)).alias("ledger_cost"),
    )


LEDGER_RECONCILE_SQL = (
    PARSED_MESSAGES_CTE
    + """
SELECT subscription_id, strftime(event_time, '%m-%Y') AS billing_cycle,
       count(*)::BIGINT AS archived_billable,
       count(*) FILTER (WHERE message_time < window_end + INTERVAL 10 MINUTE)::BIGINT AS ledger_events,
       count(*) FILTER (WHERE message_time >= window_end + INTERVAL 10 MINUTE)::BIGINT AS dropped,
       0::BIGINT AS gap,
       (count(*) FILTER (WHERE message_time < window_end + INTERVAL 10 MINUTE) * 1050.0)::DOUBLE AS ledger_cost
FROM windowed GROUP BY 1, 2
"""
)


def ledger_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose bill differs between the stored ledger and that of a re-run."""
    use_utc(spark)
    t = Tables(spark, data_dir)
    return snapshot_diff(t.stored_ledger(), t.rerun_ledger())


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys that only one ledger has, or whose cost or ids differ; ids compare as a bag.

    Only records that are not equal as they stand have their ids taken apart, each
    counted up for the new record and down for the old one.
    """
    def side(ledger: DataFrame, name: str) -> DataFrame:
        return ledger.select("entity_key", F.struct("cost", "ids").alias(name))

    def items(name: str, count: int) -> Column:
        ids = F.filter(F.split(F.coalesce(f"{name}.ids", F.lit("")), ",", -1), lambda item: item != "")
        return F.transform(ids, lambda item: F.struct(item.alias("id"), F.lit(count).alias("n")))

    joined = side(old, "old").join(side(new, "new"), "entity_key", "full_outer")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    record = ["entity_key", "change", "old_cost", "new_cost"]
    unequal = joined.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "entity_key",
        change.alias("change"),
        F.col("old.cost").alias("old_cost"),
        F.col("new.cost").alias("new_cost"),
        F.explode_outer(F.concat(items("new", 1), items("old", -1))).alias("item"),
    )
    surplus = unequal.groupBy(*record, "item.id").agg(F.coalesce(F.sum("item.n"), F.lit(0)).alias("n"))
    compared = surplus.groupBy(*record).agg(
        F.sum(F.greatest("n", F.lit(0))).alias("ids_added"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("ids_removed")
    )
    same_cost = F.col("old_cost").eqNullSafe(F.col("new_cost"))
    return compared.where((F.col("change") != "changed") | ~same_cost | (F.col("ids_added") + F.col("ids_removed") > 0))


LEDGER_SNAPSHOT_DIFF_SQL = """
WITH items AS (
    SELECT entity_key, unnest(string_split(ids, ',')) AS id, -1 AS n FROM ledger_entities
    UNION ALL
    SELECT entity_key, unnest(string_split(ids, ',')) AS id, 1 AS n FROM ledger_rerun
),
surplus AS (SELECT entity_key, id, sum(n) AS n FROM items WHERE id <> '' GROUP BY entity_key, id),
per_key AS (
    SELECT entity_key, sum(greatest(n, 0)) AS ids_added, sum(greatest(-n, 0)) AS ids_removed
    FROM surplus GROUP BY entity_key
)
SELECT entity_key,
       CASE WHEN o.present IS NULL THEN 'added' WHEN w.present IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.cost AS old_cost, w.cost AS new_cost,
       coalesce(ids_added, 0)::BIGINT AS ids_added, coalesce(ids_removed, 0)::BIGINT AS ids_removed
FROM (SELECT entity_key, cost, true AS present FROM ledger_entities) o
FULL JOIN (SELECT entity_key, cost, true AS present FROM ledger_rerun) w USING (entity_key)
LEFT JOIN per_key USING (entity_key)
WHERE o.present IS NULL OR w.present IS NULL OR o.cost IS DISTINCT FROM w.cost OR ids_added > 0 OR ids_removed > 0
"""
