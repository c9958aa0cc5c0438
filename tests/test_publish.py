"""The stored warehouse: complete versions, lasting theme ids, new rows, and quarantines that account for every row left out."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from churnforge.plans import publish
from churnforge.plans.warehouse import Warehouse
from churnforge.schemas import FEEDS
from churnforge.sources.store import TableStore, scratch_path
from tests.conftest import data_dir


def ids(df, key):
    return {r[0] for r in df.select(key).distinct().collect()}


def test_rebuild_keeps_ids_takes_new_rows_and_switches_at_the_end(spark, feeds, monkeypatch):
    root = scratch_path(spark, "warehouse")
    first = publish.rebuild_warehouse(spark, feeds, root).collect()
    assert [r["table_name"] for r in first] == list(publish.TABLES)
    assert {r["table_name"] for r in first if r["quarantined_records"] is not None} == {n for n in publish.LOADED_FEED}
    store = TableStore(spark, root)
    themes = {r["theme_name"]: r["theme_id"] for r in store.read("build_complaint_themes").collect()}
    tickets = store.read("load_support_tickets").count()

    # A made-up ticket whose theme comes first in the alphabet, and one of a customer that nobody knows.
    feed = spark.read.schema(FEEDS["support_ticket"]).parquet(os.path.join(feeds, "support_ticket.parquet"))
    known = store.read("build_dim_customers").first()["customer_id"]
    new = feed.limit(2).withColumn("ticket_id", 10**12 + F.monotonically_increasing_id()).withColumn("complaint_type", F.lit(" aaa access"))
    new = new.withColumn("customer_id", F.when(F.col("ticket_id") == 10**12, known).otherwise("nobody"))
    new.coalesce(1).write.mode("append").parquet(os.path.join(feeds, "support_ticket.parquet"))

    # A run that stops before its last table changes nothing for readers.
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "snapshot", property(lambda w: 1 / 0))
        with pytest.raises(ZeroDivisionError):
            publish.publish(spark, feeds, root)
    assert store.versions() == [1] and store.read("load_support_tickets").count() == tickets

    publish.publish(spark, feeds, root)
    again = {r["theme_name"]: r["theme_id"] for r in store.read("build_complaint_themes").collect()}
    assert again == themes | {"Aaa Access": max(themes.values()) + 1}
    assert store.read("load_support_tickets").count() == tickets + 1
    assert store.read("quarantine_log").filter(f"record_id = '{10**12 + 1}'").first()["broken_column"] == "customer_id"
    assert TableStore(spark, root, version=1).read("load_support_tickets").count() == tickets
    assert [p for p in store.read("build_customer_monthly_snapshot").inputFiles() if "snapshot_month=" not in p] == []


def test_every_record_is_loaded_or_logged(spark):
    w = Warehouse(spark, data_dir("odd"))
    log = w.quarantine_log.filter("broken_column = 'customer_id'")
    for feed, fact, key in [("support_ticket", w.tickets, "ticket_id"), ("payment_attempt", w.payments, "payment_id"), ("survey_reply", w.surveys, "survey_id")]:
        logged = {int(r) for r in ids(log.filter(F.col("feed") == feed), "record_id")}
        assert not logged & ids(fact, key)
        assert logged | ids(fact, key) == ids(w.feed(feed), key)


def test_refreshing_ends_where_a_rebuild_does(spark, feeds):
    root, whole = scratch_path(spark, "warehouse"), scratch_path(spark, "warehouse")
    mark = int(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    store = publish.publish(spark, feeds, root, before=dict.fromkeys(FEEDS, mark))
    first = store.read("build_complaint_themes").collect()
    grown = {r["table_name"]: r for r in publish.refresh_warehouse(spark, feeds, root).collect()}
    full = publish.publish(spark, feeds, whole)
    for name in (*publish.TABLES, "quarantine_log"):
        got, want = store.read(name), full.read(name)
        if "theme_id" in want.columns:
            got, want = got.drop("theme_id"), want.drop("theme_id")
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty(), name
    assert set(first) <= set(store.read("build_complaint_themes").collect())
    assert all(r["rows_after"] == r["rows_before"] + r["inserted_rows"] - r["deleted_rows"] for r in grown.values())
    assert grown["load_support_tickets"]["inserted_rows"] > 0

    versions = store.versions()
    again = publish.refresh_warehouse(spark, feeds, root).collect()
    assert store.versions() == versions and {(r["inserted_rows"], r["deleted_rows"]) for r in again} == {(0, 0)}
