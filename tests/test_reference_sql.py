"""Every query equals its DuckDB restatement over the same tables."""

import os

import pytest

from compare import assert_same, duck_connection
from metercraft.plans import bills, ingest, lateness, ledger, rates, stages, streams, usage

CASES = [
    (bills.backfill_bill, bills.WINDOW_BILL_SQL),
    (bills.count_only_bill, bills.COUNT_ONLY_BILL_SQL),
    (bills.distinct_id_bill, bills.DISTINCT_ID_BILL_SQL),
    (bills.zoned_billing_cycle, bills.ZONED_BILLING_CYCLE_SQL),
    (bills.short_window_billing, bills.SHORT_WINDOW_BILLING_SQL),
    (bills.billing_export, bills.BILLING_EXPORT_SQL),
    (bills.monthly_invoice, bills.MONTHLY_INVOICE_SQL),
    (bills.peak_windows, bills.PEAK_WINDOWS_SQL),
    (bills.invoice_line_ids, bills.INVOICE_LINE_IDS_SQL),
    (ingest.parse_events, ingest.PARSE_EVENTS_SQL),
    (ingest.reject_lines, ingest.REJECT_LINES_SQL),
    (ingest.parse_error_count, ingest.PARSE_ERROR_COUNT_SQL),
    (ingest.billable_filter, ingest.BILLABLE_FILTER_SQL),
    (ingest.redelivered_messages, ingest.REDELIVERED_MESSAGES_SQL),
    (ingest.quarantine_summary, ingest.QUARANTINE_SUMMARY_SQL),
    (ingest.hourly_intake, ingest.HOURLY_INTAKE_SQL),
    (ingest.out_of_range_timestamps, ingest.OUT_OF_RANGE_TIMESTAMPS_SQL),
    (ingest.clock_skew_quarantine, ingest.CLOCK_SKEW_QUARANTINE_SQL),
    (ingest.duplicate_event_ids, ingest.DUPLICATE_EVENT_IDS_SQL),
    (lateness.closed_windows, lateness.CLOSED_WINDOWS_SQL),
    (lateness.live_ledger, lateness.LIVE_LEDGER_SQL),
    (lateness.bill_revisions, lateness.BILL_REVISIONS_SQL),
    (lateness.early_bills, lateness.EARLY_BILLS_SQL),
    (lateness.late_adjustments, lateness.LATE_ADJUSTMENTS_SQL),
    (lateness.late_dropped, lateness.LATE_DROPPED_SQL),
    (lateness.late_event_report, lateness.LATE_EVENT_REPORT_SQL),
    (lateness.ledger_as_of, lateness.LEDGER_AS_OF_SQL),
    (lateness.invoice_export, lateness.INVOICE_EXPORT_SQL),
    (lateness.ledger_compaction, lateness.LEDGER_COMPACTION_SQL),
    (lateness.bills_revised_after, lateness.BILLS_REVISED_AFTER_SQL),
    (rates.rated_bill, rates.RATED_BILL_SQL),
    (rates.unpriced_usage, rates.UNPRICED_USAGE_SQL),
    (rates.rate_card_check, rates.RATE_CARD_CHECK_SQL),
    (rates.rate_change_delta, rates.RATE_CHANGE_DELTA_SQL),
    (rates.rated_monthly_invoice, rates.RATED_MONTHLY_INVOICE_SQL),
    (rates.rated_ledger, rates.RATED_LEDGER_SQL),
    (ledger.merge_records, ledger.MERGE_RECORDS_SQL),
    (ledger.stored_ledger_merge_job, ledger.STORED_LEDGER_MERGE_JOB_SQL),
    (ledger.ledger_upsert, ledger.LEDGER_UPSERT_SQL),
    (ledger.ledger_entity_check, ledger.LEDGER_ENTITY_CHECK_SQL),
    (ledger.ledger_change_report, ledger.LEDGER_CHANGE_REPORT_SQL),
    (ledger.monthly_statement, ledger.MONTHLY_STATEMENT_SQL),
    (ledger.subscription_month_summary, ledger.SUBSCRIPTION_MONTH_SUMMARY_SQL),
    (ledger.top_subscriptions, ledger.TOP_SUBSCRIPTIONS_SQL),
    (ledger.workflow_cost_share, ledger.WORKFLOW_COST_SHARE_SQL),
    (ledger.ledger_reconcile, ledger.LEDGER_RECONCILE_SQL),
    (usage.user_monthly_usage, usage.USER_MONTHLY_USAGE_SQL),
    (usage.billable_name_variants, usage.BILLABLE_NAME_VARIANTS_SQL),
    (usage.unknown_subscriptions, usage.UNKNOWN_SUBSCRIPTIONS_SQL),
    (usage.usage_after_close, usage.USAGE_AFTER_CLOSE_SQL),
    (usage.daily_usage, usage.DAILY_USAGE_SQL),
    (usage.free_event_usage, usage.FREE_EVENT_USAGE_SQL),
    (usage.window_event_counts, usage.WINDOW_EVENT_COUNTS_SQL),
    (usage.active_users, usage.ACTIVE_USERS_SQL),
    (usage.workflow_durations, usage.WORKFLOW_DURATIONS_SQL),
    (usage.unpaired_runs, usage.UNPAIRED_RUNS_SQL),
    (usage.duration_billing, usage.DURATION_BILLING_SQL),
    (streams.ingest_stream, streams.INGEST_STREAM_SQL),
    (streams.archive_job, streams.ARCHIVE_JOB_SQL),
    (streams.quarantine_job, streams.QUARANTINE_JOB_SQL),
    (streams.billing_job, streams.BILLING_JOB_SQL),
    (streams.short_window_job, streams.SHORT_WINDOW_JOB_SQL),
    (streams.monthly_invoice_job, streams.MONTHLY_INVOICE_JOB_SQL),
    (streams.final_bills_stream, streams.FINAL_BILLS_STREAM_SQL),
    (streams.backfill_then_stream, streams.BACKFILL_THEN_STREAM_SQL),
    (streams.metering_service_job, streams.METERING_SERVICE_JOB_SQL),
    (streams.rated_ledger_job, streams.RATED_LEDGER_JOB_SQL),
    (streams.subscription_cycle_invoice_job, streams.SUBSCRIPTION_CYCLE_INVOICE_JOB_SQL),
    (streams.spend_alert_job, streams.SPEND_ALERT_JOB_SQL),
    (streams.stored_ledger_stream_job, streams.STORED_LEDGER_STREAM_JOB_SQL),
    (streams.message_outcome_job, streams.MESSAGE_OUTCOME_JOB_SQL),
    (rates.price_correction_job, rates.PRICE_CORRECTION_JOB_SQL),
    (rates.effective_price_list, rates.EFFECTIVE_PRICE_LIST_SQL),
    (ledger.ledger_snapshot_diff, ledger.LEDGER_SNAPSHOT_DIFF_SQL),
    (usage.peak_open_runs, usage.PEAK_OPEN_RUNS_SQL),
    (usage.unusual_usage_weeks, usage.UNUSUAL_USAGE_WEEKS_SQL),
    (stages.event_time, stages.EVENT_TIME_SQL),
    (stages.tumbling_window, stages.TUMBLING_WINDOW_SQL),
    (stages.billing_key, stages.BILLING_KEY_SQL),
    (stages.group_event_ids, stages.GROUP_EVENT_IDS_SQL),
    (stages.rate_usage, stages.RATE_USAGE_SQL),
    (stages.event_archive, stages.EVENT_ARCHIVE_SQL),
    (stages.append_table, stages.APPEND_TABLE_SQL),
    (stages.map_columns, stages.MAP_COLUMNS_SQL),
    (stages.map_window_columns, stages.MAP_WINDOW_COLUMNS_SQL),
]

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("query,sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
def test_query_equals_reference_sql(spark, data_root, dataset, query, sql):
    data_dir = os.path.join(data_root, dataset)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{dataset} is not present")
    assert_same(query(spark, data_dir), duck_connection(data_dir), sql)
