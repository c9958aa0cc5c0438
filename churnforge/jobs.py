"""Named jobs over an input folder of raw feeds.

Every function takes ``(spark, base)`` where ``base`` is a folder holding
the raw feeds as ``<feed>.parquet``, builds the warehouse tables it needs
(planned once per session and folder) and returns the job's DataFrame.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from churnforge.plans import (
    approx, descriptive, diagnostic, generators, incremental, model, monthly, predictive,
    prescriptive, publish, quality, risk, scoring, snapshot, training,
)
from churnforge.plans.warehouse import Warehouse
from churnforge.schemas import FEEDS
from churnforge.sources.feeds import feed_path, read_csv, stored_schemas, write_csv
from churnforge.sources.store import TableStore, scratch_path
from churnforge.streaming import feeds as streaming


#: The evening before the extract day: what a fresh warehouse is filled with before it is refreshed.
FIRST_MARK = dt.datetime(2026, 5, 31, 22, tzinfo=dt.timezone.utc)


def _wh(spark: SparkSession, base: str) -> Warehouse:
    return Warehouse.open(spark, base)


# -- landing, cleaning, dimensions -------------------------------------------

def land_subscriber_extract(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return w.current


def land_subscriber_csv(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Export the subscriber extract as CSV files under ``root`` (a fresh folder when not given), and land those."""
    path = os.path.join(root or scratch_path(spark, "extract"), "subscribers.csv")
    write_csv(_wh(spark, base).feed("subscriber_raw"), path)
    return read_csv(spark, path, FEEDS["subscriber_raw"])


def clean_subscribers(spark: SparkSession, base: str) -> DataFrame:
    return _wh(spark, base).clean


def build_dim_customers(spark: SparkSession, base: str) -> DataFrame:
    return _wh(spark, base).dim


def usage_engagement_score(spark: SparkSession, base: str) -> DataFrame:
    return _wh(spark, base).usage_scores


def apply_survey_engagement(spark: SparkSession, base: str) -> DataFrame:
    return _wh(spark, base).engagement


# -- event facts ---------------------------------------------------------------

def build_complaint_themes(spark: SparkSession, base: str) -> DataFrame:
    return _wh(spark, base).themes


def load_support_tickets(spark: SparkSession, base: str) -> DataFrame:
    return _wh(spark, base).tickets


def load_payment_attempts(spark: SparkSession, base: str) -> DataFrame:
    return _wh(spark, base).payments


def quarantined_subscribers(spark: SparkSession, base: str) -> DataFrame:
    return _wh(spark, base).quarantined_subscribers


def quarantined_tickets(spark: SparkSession, base: str) -> DataFrame:
    return _wh(spark, base).quarantined_tickets


def quarantined_payments(spark: SparkSession, base: str) -> DataFrame:
    return _wh(spark, base).quarantined_payments


def quarantine_log(spark: SparkSession, base: str) -> DataFrame:
    return _wh(spark, base).quarantine_log


def publish_warehouse(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Store every warehouse table and quarantine under ``root`` (a fresh folder when not given); their rows."""
    return publish.row_counts(publish.publish(spark, base, root or scratch_path(spark, "warehouse")))


def rebuild_warehouse(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Build all tables anew on what ``root`` keeps from earlier runs; their rows and rejected records."""
    return publish.rebuild_warehouse(spark, base, root or scratch_path(spark, "warehouse"))


def refresh_warehouse(spark: SparkSession, base: str, root: str | None = None, mark: dt.datetime = FIRST_MARK) -> DataFrame:
    """Take newly arrived rows into the warehouse under ``root``; how each table grew.

    Without ``root``, a fresh warehouse is filled with the rows from before ``mark`` first.
    """
    if root is None:
        root = scratch_path(spark, "warehouse")
        publish.publish(spark, base, root, before=dict.fromkeys(FEEDS, int(mark.timestamp()) * 1_000_000))
    return publish.refresh_warehouse(spark, base, root)


def load_survey_replies(spark: SparkSession, base: str) -> DataFrame:
    return _wh(spark, base).surveys


def dedupe_usage_daily(spark: SparkSession, base: str) -> DataFrame:
    return _wh(spark, base).usage_current


def rollup_usage_monthly(spark: SparkSession, base: str) -> DataFrame:
    return _wh(spark, base).usage_monthly


def build_engagement_monthly(spark: SparkSession, base: str) -> DataFrame:
    return _wh(spark, base).engagement_monthly


def latest_churn_predictions(spark: SparkSession, base: str) -> DataFrame:
    return predictive.latest_churn_predictions(_wh(spark, base).feed("churn_prediction"))


# -- snapshot -----------------------------------------------------------------

def build_snapshot_spine(spark: SparkSession, base: str) -> DataFrame:
    return _wh(spark, base).spine


def snapshot_engagement_trend(spark: SparkSession, base: str) -> DataFrame:
    return _wh(spark, base).trend


def snapshot_risk_scores(spark: SparkSession, base: str) -> DataFrame:
    return _wh(spark, base).risk_scores


def risk_tier_fixed(spark: SparkSession, base: str) -> DataFrame:
    return snapshot.risk_tier_fixed(_wh(spark, base).risk_scores)


def risk_tier_decile(spark: SparkSession, base: str) -> DataFrame:
    return snapshot.risk_tier_decile(_wh(spark, base).risk_scores)


def snapshot_restatements(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Store the risk tiers as published on the extract day and as they are with all late rows, and compare the two versions."""
    w = _wh(spark, base)
    store = TableStore(spark, root or scratch_path(spark, "restatements"))
    day = incremental.day_start_micros(w.as_of)
    on_time = Warehouse(spark, base, w.as_of, before=dict.fromkeys(("usage_daily", "support_ticket", "payment_attempt"), day))
    store.write(snapshot.risk_tier_decile(on_time.risk_scores), "risk_tiers")
    published = TableStore(spark, store.root, max(store.versions()))
    store.write(snapshot.risk_tier_decile(w.risk_scores), "risk_tiers")
    return snapshot.snapshot_restatements(published.read("risk_tiers"), store.read("risk_tiers"))


def build_customer_monthly_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return _wh(spark, base).snapshot


# -- descriptive --------------------------------------------------------------

def churn_rate(spark: SparkSession, base: str) -> DataFrame:
    return descriptive.churn_rate(_wh(spark, base).clean)


def cohort_churn(spark: SparkSession, base: str) -> DataFrame:
    return descriptive.cohort_churn(_wh(spark, base).clean)


def churn_by_month(spark: SparkSession, base: str) -> DataFrame:
    return descriptive.churn_by_month(_wh(spark, base).dim)


def churn_by_contract_type(spark: SparkSession, base: str) -> DataFrame:
    return descriptive.churn_by_contract_type(_wh(spark, base).clean)


def churn_by_risk_tier(spark: SparkSession, base: str) -> DataFrame:
    return descriptive.churn_by_risk_tier(_wh(spark, base).clean)


def churn_by_contract_and_tenure(spark: SparkSession, base: str) -> DataFrame:
    return descriptive.churn_by_contract_and_tenure(_wh(spark, base).clean)


def arpu_stats_by_status(spark: SparkSession, base: str) -> DataFrame:
    return descriptive.arpu_stats_by_status(_wh(spark, base).clean)


def fee_by_status(spark: SparkSession, base: str) -> DataFrame:
    return descriptive.fee_by_status(_wh(spark, base).clean)


def arpu_band_by_status(spark: SparkSession, base: str) -> DataFrame:
    return descriptive.arpu_band_by_status(_wh(spark, base).clean)


def lost_mrr_by_contract(spark: SparkSession, base: str) -> DataFrame:
    return descriptive.lost_mrr_by_contract(_wh(spark, base).clean)


def tenure_at_churn_distribution(spark: SparkSession, base: str) -> DataFrame:
    return descriptive.tenure_at_churn_distribution(_wh(spark, base).clean)


def tenure_at_churn_summary(spark: SparkSession, base: str) -> DataFrame:
    return descriptive.tenure_at_churn_summary(_wh(spark, base).clean)


def early_churn_share(spark: SparkSession, base: str) -> DataFrame:
    return descriptive.early_churn_share(_wh(spark, base).clean)


def arpu_churned_vs_retained(spark: SparkSession, base: str) -> DataFrame:
    return descriptive.arpu_churned_vs_retained(_wh(spark, base).clean)


def arpu_quintile_churn(spark: SparkSession, base: str) -> DataFrame:
    return descriptive.arpu_quintile_churn(_wh(spark, base).clean)


def churn_by_fee_bucket(spark: SparkSession, base: str) -> DataFrame:
    return descriptive.churn_by_fee_bucket(_wh(spark, base).clean)


def early_churn_by_month(spark: SparkSession, base: str) -> DataFrame:
    return descriptive.early_churn_by_month(_wh(spark, base).clean)


def base_distribution_sets(spark: SparkSession, base: str) -> DataFrame:
    return descriptive.base_distribution_sets(_wh(spark, base).clean)


def arpu_by_segment_rank(spark: SparkSession, base: str) -> DataFrame:
    return descriptive.arpu_by_segment_rank(_wh(spark, base).clean)


def revenue_concentration(spark: SparkSession, base: str) -> DataFrame:
    return descriptive.revenue_concentration(_wh(spark, base).clean)


def cities_per_country(spark: SparkSession, base: str) -> DataFrame:
    return descriptive.cities_per_country(_wh(spark, base).clean)


# -- diagnostic ---------------------------------------------------------------

def engagement_by_status(spark: SparkSession, base: str) -> DataFrame:
    return diagnostic.engagement_by_status(_wh(spark, base).clean_engaged)


def earliest_band_profile(spark: SparkSession, base: str) -> DataFrame:
    return diagnostic.earliest_band_profile(_wh(spark, base).clean_engaged)


def base_profile_by_churn(spark: SparkSession, base: str) -> DataFrame:
    return diagnostic.base_profile_by_churn(_wh(spark, base).clean_engaged)


def engagement_before_churn(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return diagnostic.engagement_before_churn(w.engagement_monthly, w.dim)


def engagement_drop_customers(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return diagnostic.engagement_drop_customers(w.engagement_monthly, w.clean)


def usage_last_3_months(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return diagnostic.usage_last_3_months(w.usage_monthly, w.dim)


def login_decline_before_churn(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return diagnostic.login_decline_before_churn(w.usage_monthly, w.dim)


def ticket_stats_by_status(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return diagnostic.ticket_stats_by_status(w.tickets, w.clean)


def churned_complaint_themes(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return diagnostic.churned_complaint_themes(w.tickets, w.clean, w.themes)


def tickets_before_churn(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return diagnostic.tickets_before_churn(w.tickets, w.dim)


def theme_churn_rank(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return diagnostic.theme_churn_rank(w.tickets, w.clean, w.themes)


def location_ticket_profile(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return diagnostic.location_ticket_profile(w.clean, w.tickets)


def payment_failure_rate_by_status(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return diagnostic.payment_failure_rate_by_status(w.payments, w.clean)


def failure_timing_windows(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return diagnostic.failure_timing_windows(w.payments, w.dim)


def failure_contribution_by_status(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return diagnostic.failure_contribution_by_status(w.payments, w.clean)


def last_failure_to_churn(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return diagnostic.last_failure_to_churn(w.payments, w.dim)


def late_failure_share(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return diagnostic.late_failure_share(w.payments, w.dim)


def survey_scores_by_status(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return diagnostic.survey_scores_by_status(w.surveys, w.clean)


def survey_response_mix_churned(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return diagnostic.survey_response_mix_churned(w.surveys, w.clean)


def last_survey_to_churn(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return diagnostic.last_survey_to_churn(w.surveys, w.dim)


def churn_driver_gaps(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return diagnostic.churn_driver_gaps(w.clean_engaged, w.payments)


# -- risk ----------------------------------------------------------------------

def monthly_churn_trend(spark: SparkSession, base: str) -> DataFrame:
    return risk.monthly_churn_trend(_wh(spark, base).snapshot)


def churn_trend_projection(spark: SparkSession, base: str) -> DataFrame:
    return risk.churn_trend_projection(risk.monthly_churn_trend(_wh(spark, base).snapshot))


def engagement_change_3_rows(spark: SparkSession, base: str) -> DataFrame:
    return risk.engagement_change_3_rows(_wh(spark, base).snapshot)


def snapshot_status_summary(spark: SparkSession, base: str) -> DataFrame:
    return risk.snapshot_status_summary(_wh(spark, base).snapshot)


def top_risky_active(spark: SparkSession, base: str) -> DataFrame:
    return risk.top_risky_active(_wh(spark, base).latest_snapshot)


def mrr_by_risk_tier(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return risk.mrr_by_risk_tier(w.latest_snapshot, w.clean)


def risk_concentration_deciles(spark: SparkSession, base: str) -> DataFrame:
    return risk.risk_concentration_deciles(_wh(spark, base).snapshot)


def active_tenure_windows(spark: SparkSession, base: str) -> DataFrame:
    return risk.active_tenure_windows(_wh(spark, base).clean)


def revenue_at_risk(spark: SparkSession, base: str) -> DataFrame:
    return risk.revenue_at_risk(_wh(spark, base).clean)


def segment_overrepresentation(spark: SparkSession, base: str) -> DataFrame:
    return risk.segment_overrepresentation(_wh(spark, base).clean)


# -- predictive ----------------------------------------------------------------

def top_predicted_churners(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return predictive.top_predicted_churners(w.latest_predictions, w.clean)


def leading_model_features(spark: SparkSession, base: str) -> DataFrame:
    return predictive.leading_model_features(_wh(spark, base).feed("churn_prediction"))


def model_vs_composite_rank(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return predictive.model_vs_composite_rank(w.latest_snapshot, w.latest_predictions)


def predicted_risk_by_segment_contract(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return predictive.predicted_risk_by_segment_contract(w.clean_engaged, w.latest_predictions)


def prediction_coverage(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return predictive.prediction_coverage(w.clean, w.feed("churn_prediction"))


# -- prescriptive --------------------------------------------------------------

def intervention_priorities(spark: SparkSession, base: str) -> DataFrame:
    return prescriptive.intervention_priorities(_wh(spark, base).clean_engaged)


def early_tenure_triggers(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return prescriptive.early_tenure_triggers(w.clean_engaged, w.payments)


def outreach_list(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return prescriptive.outreach_list(w.clean, w.latest_predictions)


def retention_roi(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return prescriptive.retention_roi(w.clean, w.latest_predictions)


def theme_playbook(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return prescriptive.theme_playbook(w.tickets, w.clean, w.themes)


def early_warning_cutoffs(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return prescriptive.early_warning_cutoffs(w.clean_engaged, w.tickets, w.as_of)


def early_warning_actions(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return prescriptive.early_warning_actions(w.clean_engaged, w.tickets, w.latest_predictions, w.as_of)


# -- quality -------------------------------------------------------------------

def _feeds(w: Warehouse, names=None) -> dict[str, DataFrame]:
    return {name: w.feed(name) for name in (names or FEEDS)}


def reconcile_row_counts(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return quality.reconcile_row_counts(w.feed("subscriber_raw"), w.clean, w.dim)


def check_duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_duplicate_keys(_feeds(_wh(spark, base)))


def profile_categorical_values(spark: SparkSession, base: str) -> DataFrame:
    return quality.profile_categorical_values(_wh(spark, base).feed("subscriber_raw"))


def check_value_ranges(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_value_ranges(_wh(spark, base).feed("subscriber_raw"))


def check_fact_coverage(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return quality.check_fact_coverage(w.clean, w.tickets, w.payments)


def feed_coverage(spark: SparkSession, base: str) -> DataFrame:
    return quality.feed_coverage(_feeds(_wh(spark, base), quality.EVENT_FEEDS))


def check_referential_integrity(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return quality.check_referential_integrity(_feeds(w, quality.EVENT_FEEDS), w.feed("subscriber_raw"))


def check_schema_contract(spark: SparkSession, base: str) -> DataFrame:
    stored = {name: stored_schemas(spark, base, name) for name in FEEDS}
    return quality.check_schema_contract(spark, stored)


# -- approximate usage statistics ------------------------------------------------

def approx_distinct_active_seats(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_distinct_active_seats(_wh(spark, base).feed("usage_daily"))


def approx_session_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_session_quantiles(_wh(spark, base).usage_current)


# -- stand-in facts --------------------------------------------------------------

def derive_payment_attempts(spark: SparkSession, base: str) -> DataFrame:
    return generators.derive_payment_attempts(_wh(spark, base).clean)


def derive_surveys(spark: SparkSession, base: str) -> DataFrame:
    return generators.derive_surveys(_wh(spark, base).clean)


def simulate_support_tickets(spark: SparkSession, base: str) -> DataFrame:
    return generators.simulate_support_tickets(_wh(spark, base).clean)


def simulate_usage_monthly(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return generators.simulate_usage_monthly(w.clean, w.dim, w.as_of)




# -- month by month ------------------------------------------------------------------

def calendar_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Daily calendar over all dates of the feeds, stored as a table."""
    return _wh(spark, base).calendar


def mrr_movements(spark: SparkSession, base: str) -> DataFrame:
    return monthly.mrr_movements(_wh(spark, base).dim)


def cohort_retention_curve(spark: SparkSession, base: str) -> DataFrame:
    return monthly.cohort_retention_curve(_wh(spark, base).dim)


def snapshot_tier_migration(spark: SparkSession, base: str) -> DataFrame:
    return monthly.snapshot_tier_migration(_wh(spark, base).snapshot.filter("risk_tier IS NOT NULL"))


def ticket_backlog_by_month(spark: SparkSession, base: str) -> DataFrame:
    return monthly.ticket_backlog_by_month(_wh(spark, base).tickets)


def failed_payment_recovery(spark: SparkSession, base: str) -> DataFrame:
    return monthly.failed_payment_recovery(_wh(spark, base).payments)


def check_null_leaks(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return monthly.check_null_leaks([
        ("clean_subscribers", w.clean, "complaint_type"), ("build_dim_customers", w.dim, "customer_status"),
        ("build_customer_monthly_snapshot", w.snapshot, "customer_status"), ("load_support_tickets", w.tickets, "theme_id"),
    ])


def check_score_ranges(spark: SparkSession, base: str) -> DataFrame:
    return monthly.check_score_ranges(_wh(spark, base).risk_scores)


# -- streams ---------------------------------------------------------------------

def _stream(spark: SparkSession, base: str, root: str | None, feed: str, sink_of, table_of, name: str) -> DataFrame:
    """Merge what is new in a feed into the store under ``root``, which a later call goes on from (fresh when not given)."""
    root = root or scratch_path(spark, name)
    store = TableStore(spark, os.path.join(root, "tables"))
    streaming.run_feed_stream(spark, feed_path(base, feed), feed, sink_of(store), os.path.join(root, "checkpoint"))
    return table_of(store)


def stream_usage_daily_upsert(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return _stream(spark, base, root, "usage_daily", streaming.UsageSink, streaming.usage_daily_table, "usage-upsert")


def stream_usage_monthly_rollup(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return _stream(
        spark, base, root, "usage_daily", lambda store: streaming.UsageSink(store, monthly=True),
        streaming.usage_monthly_table, "usage-monthly",
    )


def stream_ticket_counts_monthly(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return _stream(spark, base, root, "support_ticket", streaming.TicketCountSink, streaming.ticket_counts_table, "ticket-counts")


def stream_failed_payments_monthly(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return _stream(
        spark, base, root, "payment_attempt", streaming.PaymentCountSink, streaming.payment_counts_table, "payment-counts"
    )


# -- incremental merges ----------------------------------------------------------

def merge_subscriber_extract(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Upsert every extract of the subscriber feed into the customer dimension under ``root`` (fresh when not given)."""
    store = TableStore(spark, root or scratch_path(spark, "customer-dim"))
    incremental.merge_subscriber_extract(store, _wh(spark, base).feed("subscriber_raw"))
    return incremental.customer_dim_table(store)


def incremental_ticket_merge(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Merge the tickets that are new since the last call with ``root`` into the fact there, in up to three batches."""
    w = _wh(spark, base)
    raw = w.feed("support_ticket")
    store = TableStore(spark, root or scratch_path(spark, "ticket-merge"))
    for cut in incremental.ingestion_cuts(raw, [0.5, 0.9]) + [None]:
        incremental.merge_new_tickets(store, raw, w.clean, cut)
    return incremental.ticket_fact_table(store)


def refresh_snapshot_months(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Bring the snapshot under ``root`` up to date with all rows that came since the last call.

    The first call builds it from the rows ingested by the extract day and refreshes it with every later row.
    """
    w = _wh(spark, base)
    store = TableStore(spark, root or scratch_path(spark, "snapshot-refresh"))
    refresher = incremental.SnapshotRefresher(
        store, w.dim, w.clean, w.feed("usage_daily"), w.feed("support_ticket"), w.feed("payment_attempt"), w.as_of,
    )
    if not store.exists(incremental.SNAPSHOT_TABLE):
        refresher.build(incremental.day_start_micros(w.as_of))
    refresher.refresh()
    return refresher.table()


# -- model -------------------------------------------------------------------------

MODEL_VERSION = "churn-logit-v1"


def build_churn_training_set(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Store past features and outcomes of all customers under ``root`` (a fresh folder when not given), by cut-off."""
    w = _wh(spark, base)
    rows = training.build_churn_training_set(w.spine, w.dim, w.usage_current, w.tickets, w.payments, w.surveys, w.as_of)
    store = TableStore(spark, root or scratch_path(spark, "training"))
    store.write(rows, "churn_training_set", "cutoff_date")
    return store.read("churn_training_set")


def prediction_accuracy(spark: SparkSession, base: str) -> DataFrame:
    w = _wh(spark, base)
    return scoring.prediction_accuracy(w.feed("churn_prediction"), w.dim, w.as_of)


def model_score_drift(spark: SparkSession, base: str) -> DataFrame:
    return scoring.model_score_drift(_wh(spark, base).feed("churn_prediction"))


def train_churn_model(spark: SparkSession, base: str) -> DataFrame:
    """Train the churn model on the warehouse features and append this run's scores to a fresh log."""
    w = _wh(spark, base)
    store = TableStore(spark, scratch_path(spark, "churn-model"))
    features = model.customer_features(w.clean, w.tickets, w.payments, w.surveys, w.engagement_monthly)
    scored_at = dt.datetime(w.as_of.year, w.as_of.month, w.as_of.day, tzinfo=dt.timezone.utc)
    return model.train_churn_model(store, features, MODEL_VERSION, scored_at, w.feed("churn_prediction"))
