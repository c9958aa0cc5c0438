"""The stored warehouse: all tables and quarantines as one version under a folder the caller names.

A rebuild writes every table anew, from the feeds as they are and from what the
version before it keeps for good (the ids of complaint themes).  A refresh takes
in only the rows that arrived since the last run.  Either way readers see the
new version once all of it is there, and earlier versions stay readable.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.plans import landing, usage
from churnforge.plans.snapshot import AS_OF, KEY
from churnforge.plans.warehouse import Warehouse
from churnforge.schemas import ARRIVAL_COLUMN, FEEDS
from churnforge.sources.store import TableStore
from churnforge.streaming.merge import upsert_latest

#: Stored tables with their keys, in the order in which they build on each other.
TABLES = {
    "calendar_dimension": ["date_key"],
    "land_subscriber_extract": ["customer_id"],
    "clean_subscribers": ["customer_id"],
    "build_dim_customers": ["customer_id"],
    "build_complaint_themes": ["theme_name"],
    "load_support_tickets": ["ticket_id"],
    "load_payment_attempts": ["payment_id"],
    "load_survey_replies": ["survey_id"],
    "dedupe_usage_daily": usage.DAILY_KEY,
    "rollup_usage_monthly": ["customer_id", "usage_month"],
    "build_engagement_monthly": ["customer_id", "usage_month"],
    "build_customer_monthly_snapshot": KEY,
}
#: The feed that a table loads, where its records may be rejected.
LOADED_FEED = {
    "land_subscriber_extract": "subscriber_raw",
    "load_support_tickets": "support_ticket",
    "load_payment_attempts": "payment_attempt",
    "load_survey_replies": "survey_reply",
}
QUARANTINES = {"support_ticket": "quarantined_tickets", "payment_attempt": "quarantined_payments", "survey_reply": "quarantined_surveys"}


class _Refreshed(Warehouse):
    """The warehouse in a store, with the feed rows that arrived after the store's marks taken in.

    Customers, events and seat usage are merged, and usage is summed up again
    for the months that changed.  What depends on all rows (quartiles, deciles,
    the latest extract's values) is derived anew from the stored tables, which
    are far smaller than the feeds.
    """

    def feed(self, name: str) -> DataFrame:
        mark = self.store.mark(name)
        rows = super().feed(name)
        return rows if mark is None else rows.filter(F.col(ARRIVAL_COLUMN[name]) > F.timestamp_micros(F.lit(mark)))

    def _stored_days(self) -> list[DataFrame]:
        return [self.store.read("calendar_dimension").select("date_key")]

    def _records(self, feed: str) -> DataFrame:
        # A rejected record gets another chance, as its customer may be known by now.
        return self.feed(feed).unionByName(self.store.read(QUARANTINES[feed]).select(*FEEDS[feed].names))

    def _fact(self, name: str, rows: DataFrame, key: str) -> DataFrame:
        self.store.append(rows.join(self.store.read(name).select(key), key, "left_anti").select(*rows.columns), name)
        return self.store.read(name)

    @cached_property
    def current(self) -> DataFrame:
        name = "land_subscriber_extract"
        return self._table(name, landing.land_subscriber_extract(self.store.read(name).unionByName(self.feed("subscriber_raw"))))

    @cached_property
    def usage_current(self) -> DataFrame:
        rows = self.feed("usage_daily").withColumn("usage_month", F.trunc("usage_date", "MM"))
        upsert_latest(self.store, "dedupe_usage_daily", rows, usage.DAILY_KEY, "ingested_at", "usage_month")
        return self.store.read("dedupe_usage_daily").drop("usage_month")

    @cached_property
    def usage_months(self) -> DataFrame:
        self.usage_current
        touched = self.feed("usage_daily").select(F.trunc("usage_date", "MM").alias("usage_month")).distinct()
        daily = self.store.read("dedupe_usage_daily").join(F.broadcast(touched), "usage_month", "left_semi")  # a row for each month
        self.store.replace_partitions(usage.usage_by_month(daily.drop("usage_month")), "usage_months", "usage_month")
        return self.store.read("usage_months")


def _store_all(w: Warehouse) -> None:
    """Store every table of ``w`` as one version, with how far each feed has been taken in."""
    with w.store.together():
        newest = {name: w.feed(name).agg(F.max(F.unix_micros(ARRIVAL_COLUMN[name]))).first()[0] for name in FEEDS}
        if isinstance(w, _Refreshed) and not any(newest.values()):
            return
        # Each is stored when it is first asked for.
        built = [w.calendar, w.current, w.clean, w.dim, w.themes, w.tickets, w.payments, w.surveys]
        built += [w.usage_current, w.usage_monthly, w.engagement_monthly, w.snapshot, w.quarantine_log]
        w.store.write(w.quarantined_subscribers, "quarantined_subscribers")
        for name, mark in newest.items():
            if mark is not None:
                w.store.set_mark(name, mark)


def publish(spark: SparkSession, base: str, root: str, as_of: dt.date = AS_OF, before: dict[str, int] | None = None) -> TableStore:
    """Store all tables and quarantines of the feeds in ``base`` as the next version under ``root``."""
    w = Warehouse(spark, base, as_of, TableStore(spark, root), before)
    _store_all(w)
    return w.store


def row_counts(store: TableStore) -> DataFrame:
    """(table_name, n_rows) of the stored tables and quarantines."""
    names = (*TABLES, "build_snapshot_spine", "quarantine_log", "quarantined_subscribers", *QUARANTINES.values())
    return store.spark.createDataFrame([(name, store.read(name).count()) for name in names], "table_name string, n_rows long")


def rebuild_warehouse(spark: SparkSession, base: str, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Publish a new version; (table_name, row_count, quarantined_records) of each of its tables.

    ``quarantined_records`` counts the rejected or flagged records of the feed that a table loads.
    """
    store = publish(spark, base, root, as_of)
    records = store.read("quarantine_log").select("feed", "record_id").distinct().groupBy("feed").count()
    rejected = dict(records.toPandas().itertuples(index=False))  # at most a row for each feed
    rows = [(name, store.read(name).count(), int(rejected.get(LOADED_FEED[name], 0)) if name in LOADED_FEED else None) for name in TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count long, quarantined_records long")


def refresh_warehouse(spark: SparkSession, base: str, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Take the rows that are new since the last run into the tables under ``root``, which ``publish`` has filled.

    Returns (table_name, rows_before, inserted_rows, deleted_rows, rows_after),
    rows being told apart by the table's key.  A run that stops leaves the
    tables as they were, and the next one takes in the same rows.
    """
    store = TableStore(spark, root)
    before = TableStore(spark, root, max(store.versions()))
    _store_all(_Refreshed(spark, base, as_of, store))
    rows = []
    for name, key in TABLES.items():
        # Keys are only compared where the versions differ: a month without new rows is the same files in both.
        old, new = before.read(name, besides=store).select(*key), store.read(name, besides=before).select(*key)
        kept = old.join(new, key, "left_semi").count()
        rows.append((name, before.read(name).count(), new.count() - kept, old.count() - kept, store.read(name).count()))
    return spark.createDataFrame(rows, "table_name string, rows_before long, inserted_rows long, deleted_rows long, rows_after long")
