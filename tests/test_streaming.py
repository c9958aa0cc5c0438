"""Streams over small hand-made feeds: batches in any order, a stop and restart, and a replayed file."""

import datetime as dt
from decimal import Decimal
import os
import tempfile

from pyspark.sql import functions as F

from churnforge import schemas
from churnforge.plans.usage import dedupe_usage_daily
from churnforge.sources.store import TableStore
from churnforge.streaming import feeds as streaming

T0 = dt.datetime(2024, 1, 1, 8, tzinfo=dt.timezone.utc)
D = dt.date


def usage_rows():
    # Made-up seat usage: a restated seat-day, an exact copy, a late row and an older version arriving last.
    return [
        [("c1", 1, D(2024, 1, 5), 3, 1, 10.0, T0), ("c1", 2, D(2024, 1, 5), 1, None, None, T0)],
        [("c1", 1, D(2024, 1, 5), 7, 2, 12.5, T0 + dt.timedelta(days=1)), ("c2", 9, D(2024, 2, 1), 4, 4, 4.0, T0)],
        [("c2", 9, D(2024, 2, 1), 4, 4, 4.0, T0), ("c1", 1, D(2023, 11, 30), 2, 0, 1.0, T0 + dt.timedelta(days=90))],
        [("c1", 1, D(2024, 1, 5), 1, 1, 1.0, T0 - dt.timedelta(days=1))],
    ]


def write_batches(spark, folder, batches, schema, first=0):
    for i, rows in enumerate(batches, start=first):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"batch-{i}"))


def stream_once(spark, source, feed, sink, checkpoint):
    streaming.run_feed_stream(spark, source, feed, sink, checkpoint, max_files_per_trigger=1)


def test_usage_upsert_restart_and_replay(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, checkpoint = os.path.join(root, "in"), os.path.join(root, "ckpt")
    store = TableStore(spark, os.path.join(root, "tables"))
    batches = usage_rows()
    write_batches(spark, source, batches[:2], schemas.USAGE_DAILY)
    stream_once(spark, os.path.join(source, "batch-*"), "usage_daily", streaming.UsageSink(store, monthly=True), checkpoint)
    # Restart from the checkpoint after more files arrive, one of them a copy of an earlier batch.
    write_batches(spark, source, batches[2:], schemas.USAGE_DAILY, first=2)
    write_batches(spark, source, batches[:1], schemas.USAGE_DAILY, first=4)
    stream_once(spark, os.path.join(source, "batch-*"), "usage_daily", streaming.UsageSink(store, monthly=True), checkpoint)

    everything = spark.createDataFrame([r for b in batches for r in b], schemas.USAGE_DAILY)
    want = {tuple(r) for r in dedupe_usage_daily(everything).collect()}
    got = {tuple(r) for r in streaming.usage_daily_table(store).collect()}
    assert got == want
    monthly = {(r.customer_id, r.usage_month): r for r in streaming.usage_monthly_table(store).collect()}
    assert monthly[("c1", D(2024, 1, 1))].monthly_logins == 8
    assert monthly[("c1", D(2024, 1, 1))].avg_session_time == 12.5
    assert monthly[("c1", D(2023, 11, 1))].monthly_logins == 2
    assert monthly[("c2", D(2024, 2, 1))].features_used == 4


def test_sink_replay_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, os.path.join(root, "tables"))
    sink = streaming.TicketCountSink(store)
    rows = [(1, "c1", D(2024, 3, 3), "Billing", None, True, T0), (2, "c1", D(2024, 3, 9), "Billing", Decimal("2.50"), None, T0),
            (1, "c1", D(2024, 3, 3), "Billing", None, True, T0)]
    batch = spark.createDataFrame(rows, schemas.SUPPORT_TICKET)
    sink(batch, 0)
    sink(batch, 0)
    counts = [tuple(r) for r in streaming.ticket_counts_table(store).collect()]
    assert counts == [("c1", D(2024, 3, 1), 2, 1, 1)]


def test_payment_counts(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, os.path.join(root, "tables"))
    sink = streaming.PaymentCountSink(store)
    rows = [(1, "c1", D(2024, 3, 3), 10, " FAILED", T0), (2, "c1", D(2024, 3, 6), 10, "success", T0),
            (3, "c1", D(2024, 4, 3), 10, None, T0)]
    sink(spark.createDataFrame(rows, schemas.PAYMENT_ATTEMPT.simpleString().replace("amount:decimal(10,2)", "amount:int"))
         .withColumn("amount", F.col("amount").cast("decimal(10,2)")), 0)
    got = sorted((r.payment_month, r.attempts, r.failed, float(r.failed_amount)) for r in streaming.payment_counts_table(store).collect())
    assert got == [(D(2024, 3, 1), 2, 1, 10.0), (D(2024, 4, 1), 1, 0, 0.0)]
