"""Streaming sinks for the usage, ticket and payment feeds, and the runner that drives them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge import schemas
from churnforge.plans.usage import DAILY_KEY, usage_by_month
from churnforge.sources import files
from churnforge.sources.store import TableStore
from churnforge.streaming.merge import insert_absent, replace_keys, upsert_latest

DAILY_TABLE = "usage_daily_current"
MONTHLY_TABLE = "usage_monthly_stream"
TICKET_TABLE = "ticket_ids"
TICKET_COUNT_TABLE = "ticket_counts_monthly"
PAYMENT_TABLE = "payment_ids"
PAYMENT_COUNT_TABLE = "failed_payments_monthly"


class UsageSink:
    """Upserts daily seat usage (latest version per seat and day); optionally maintains monthly rollups."""

    def __init__(self, store: TableStore, monthly: bool = False):
        self.store = store
        self.monthly = monthly

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with self.store.together():
            self._merge(batch)

    def _merge(self, batch: DataFrame) -> None:
        rows = batch.withColumn("usage_month", F.trunc("usage_date", "MM"))
        upsert_latest(self.store, DAILY_TABLE, rows, DAILY_KEY, "ingested_at", "usage_month")
        if self.monthly:
            touched = rows.select("customer_id", "usage_month").distinct()
            daily = self.store.read(DAILY_TABLE).join(touched, ["customer_id", "usage_month"], "left_semi")
            replace_keys(self.store, MONTHLY_TABLE, usage_by_month(daily), ["customer_id", "usage_month"], "usage_month")


class TicketCountSink:
    """Keeps each ticket id once and recomputes the counts of the customer-months it touches."""

    def __init__(self, store: TableStore):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with self.store.together():
            self._merge(batch)

    def _merge(self, batch: DataFrame) -> None:
        rows = batch.withColumn("ticket_month", F.trunc("ticket_date", "MM"))
        insert_absent(self.store, TICKET_TABLE, rows, ["ticket_id"], "ticket_month")
        touched = rows.select("customer_id", "ticket_month").distinct()
        tickets = self.store.read(TICKET_TABLE).join(touched, ["customer_id", "ticket_month"], "left_semi")
        counts = tickets.groupBy("customer_id", "ticket_month").agg(
            F.count_distinct("ticket_id").alias("ticket_count"),
            F.count_distinct(F.when(F.col("escalated"), F.col("ticket_id"))).alias("escalated_count"),
            F.count_distinct(F.when(F.col("resolution_time_hours").isNull(), F.col("ticket_id"))).alias("unresolved_count"),
        )
        replace_keys(self.store, TICKET_COUNT_TABLE, counts, ["customer_id", "ticket_month"], "ticket_month")


class PaymentCountSink:
    """Keeps each payment id once and recomputes attempts and failures of the customer-months it touches."""

    def __init__(self, store: TableStore):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        with self.store.together():
            self._merge(batch)

    def _merge(self, batch: DataFrame) -> None:
        rows = batch.withColumn("payment_month", F.trunc("payment_date", "MM"))
        insert_absent(self.store, PAYMENT_TABLE, rows, ["payment_id"], "payment_month")
        touched = rows.select("customer_id", "payment_month").distinct()
        payments = self.store.read(PAYMENT_TABLE).join(touched, ["customer_id", "payment_month"], "left_semi")
        is_failed = F.lower(F.trim(F.col("status"))) == "failed"
        counts = payments.groupBy("customer_id", "payment_month").agg(
            F.count_distinct("payment_id").alias("attempts"),
            F.count_distinct(F.when(is_failed, F.col("payment_id"))).alias("failed"),
            F.coalesce(F.sum(F.when(is_failed, F.col("amount"))), F.lit(0)).cast("decimal(20,2)").alias("failed_amount"),
        )
        replace_keys(self.store, PAYMENT_COUNT_TABLE, counts, ["customer_id", "payment_month"], "payment_month")


def _is_folder(spark: SparkSession, path: str) -> bool:
    # A glob of feed folders or files is read as given.
    return any(ch in path for ch in "*?[{") or files.is_folder(spark, path)


def run_feed_stream(spark: SparkSession, source: str, feed: str, sink, checkpoint_location: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Read ``source`` (a folder of feed files, or one file) as a stream until all available data is merged."""
    reader = spark.readStream.schema(schemas.FEEDS[feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not _is_folder(spark, source):
        # A single file: watch its folder for that file name.
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    query = (
        reader.parquet(source).writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def usage_daily_table(store: TableStore) -> DataFrame:
    return store.read(DAILY_TABLE).select(*[f.name for f in schemas.USAGE_DAILY.fields])


def usage_monthly_table(store: TableStore) -> DataFrame:
    return store.read(MONTHLY_TABLE).select(
        "customer_id", "usage_month", "monthly_logins", "weekly_active_days", "avg_session_time", "features_used"
    )


def ticket_counts_table(store: TableStore) -> DataFrame:
    return store.read(TICKET_COUNT_TABLE).select(
        "customer_id", "ticket_month", "ticket_count", "escalated_count", "unresolved_count"
    )


def payment_counts_table(store: TableStore) -> DataFrame:
    return store.read(PAYMENT_COUNT_TABLE).select("customer_id", "payment_month", "attempts", "failed", "failed_amount")
