"""Incremental merges equal full rebuilds, whatever the batch order, sizes and repeats; the churn model's scores."""

import datetime as dt
import random
import uuid

import pytest
from pyspark.sql import functions as F

from churnforge.plans import incremental, model
from churnforge.plans.warehouse import Warehouse
from churnforge.sources.store import TableStore, scratch_path

from tests.conftest import data_dir


def same_rows(a, b):
    a = a.select(*b.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def fresh_store(spark, name):
    return TableStore(spark, scratch_path(spark, f"{name}-{uuid.uuid4().hex[:6]}"))


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_extract_merge_any_order_and_repeats(spark, sf):
    w = Warehouse(spark, data_dir(sf))
    raw = w.feed("subscriber_raw")
    times = sorted(r[0] for r in raw.select("extracted_at").distinct().collect())
    random.Random(7).shuffle(times)
    # Merge the extracts a few at a time in shuffled order, then merge some of them again.
    store = fresh_store(spark, "dim")
    chunks = [times[i:i + 50] for i in range(0, len(times), 50)]
    for chunk in chunks + chunks[:1]:
        incremental.merge_subscriber_extract(store, raw.filter(F.col("extracted_at").isin(chunk)))
    got = incremental.customer_dim_table(store)
    assert got.count() == got.select("customer_id").distinct().count()
    assert same_rows(got.drop("last_extracted_at"), w.dim)
    latest = raw.groupBy("customer_id").agg(F.max("extracted_at").alias("last_extracted_at"))
    assert same_rows(got.select("customer_id", "last_extracted_at"), latest)


def test_extract_merge_keeps_newer_row(spark):
    w = Warehouse(spark, data_dir("sf0.001"))
    raw = w.feed("subscriber_raw")
    store = fresh_store(spark, "dim-order")
    incremental.merge_subscriber_extract(store, raw)
    before = sorted(incremental.customer_dim_table(store).collect())
    # An older extract of a customer (made up for the test: a year earlier, other age) must not win.
    old = raw.limit(3).withColumn("extracted_at", F.col("extracted_at") - F.expr("INTERVAL 365 DAYS")).withColumn(
        "age", F.lit(55)
    )
    incremental.merge_subscriber_extract(store, old)
    assert sorted(incremental.customer_dim_table(store).collect()) == before


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_ticket_merge_in_batches_equals_full_load(spark, sf):
    w = Warehouse(spark, data_dir(sf))
    raw = w.feed("support_ticket")
    store = fresh_store(spark, "tickets")
    cuts = incremental.ingestion_cuts(raw, [0.2, 0.5, 0.8])
    marks = []
    for cut in cuts + [None]:
        marks.append(incremental.merge_new_tickets(store, raw, w.clean, cut))
    # Rerunning after everything is processed finds nothing and changes nothing.
    assert incremental.merge_new_tickets(store, raw, w.clean) is None
    got = incremental.ticket_fact_table(store)
    assert same_rows(got.drop("theme_id"), w.tickets.drop("theme_id"))
    themes = store.read(incremental.THEME_TABLE)
    assert themes.count() == themes.select("theme_name").distinct().count()
    named = got.join(themes, got.theme_id == themes.theme_id, "left")
    assert named.filter(F.col("complaint_type").isNotNull() & (F.col("complaint_type") != F.col("theme_name"))).count() == 0


def test_ticket_merge_rerun_of_batch_changes_nothing(spark):
    w = Warehouse(spark, data_dir("sf0.001"))
    raw = w.feed("support_ticket")
    store = fresh_store(spark, "tickets-rerun")
    incremental.merge_new_tickets(store, raw, w.clean)
    first = incremental.ticket_fact_table(store)
    first_rows = first.collect()
    # A failure before the mark was written: the same batch runs again.
    store.set_mark(incremental.TICKET_MARK, 0)
    incremental.merge_new_tickets(store, raw, w.clean)
    assert sorted(incremental.ticket_fact_table(store).collect()) == sorted(first_rows)


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_snapshot_refresh_equals_full_rebuild(spark, sf):
    w = Warehouse(spark, data_dir(sf))
    store = fresh_store(spark, "snapshot")
    refresher = incremental.SnapshotRefresher(
        store, w.dim, w.clean, w.feed("usage_daily"), w.feed("support_ticket"), w.feed("payment_attempt"), w.as_of,
    )
    refresher.build(incremental.day_start_micros(dt.date(2025, 6, 1)))
    upto = incremental.day_start_micros(dt.date(2026, 1, 1))
    refresher.refresh(upto)
    refresher.refresh()
    assert refresher.refresh() is None
    assert same_rows(refresher.table(), w.snapshot)


def test_churn_model_scores(spark):
    w = Warehouse(spark, data_dir("sf0.01"))
    store = fresh_store(spark, "model")
    features = model.customer_features(w.clean, w.tickets, w.payments, w.surveys, w.engagement_monthly)
    log = w.feed("churn_prediction")
    scored_at = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    rows = model.train_churn_model(store, features, "test-v1", scored_at, log)
    active = w.clean.filter(F.col("customer_status") == "Active").select("customer_id")
    assert same_rows(rows.select("customer_id"), active)
    assert rows.filter(
        (F.col("churn_probability_30d") > F.col("churn_probability_60d"))
        | (F.col("churn_probability_60d") > F.col("churn_probability_90d"))
        | (F.col("churn_probability_30d") < 0) | (F.col("churn_probability_90d") > 1)
    ).count() == 0
    # The tier never falls as the 90-day probability rises.
    order = {"Low": 0, "Medium": 1, "High": 2}
    pairs = sorted((r["churn_probability_90d"], order[r["predicted_risk_tier"]]) for r in rows.collect())
    assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))
    ids = rows.select("prediction_id")
    assert ids.distinct().count() == rows.count()
    assert rows.agg(F.min("prediction_id")).first()[0] > log.agg(F.max("prediction_id")).first()[0]
    parsed = rows.select(F.from_json("top_features", "map<string,double>").alias("m"))
    assert parsed.filter(F.col("m").isNull() | (F.size("m") > 5)).count() == 0
    assert parsed.select(F.explode("m")).filter(F.col("value") < 0).count() == 0
    metrics = model.model_metrics(store).first()
    assert metrics["holdout_auc"] >= metrics["rule_tier_auc"]
    assert model.load_model(store, "test-v1") is not None
