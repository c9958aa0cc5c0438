"""The warehouse over one input folder: raw feeds to every derived table, built lazily.

``Warehouse.open(spark, base)`` returns one object per session, folder and
state of the feeds.  The shared tables (cleaned customers, facts, monthly usage,
the snapshot) are stored as parquet once, on first use; every question then
reads the columns that it needs from them instead of deriving them anew.  With a
lasting store, what an earlier run stored there is built upon.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.functions.dates import utc_date
from churnforge.operators.dedupe import latest_per_key
from churnforge.plans import cleaning, facts, landing, monthly, snapshot, usage
from churnforge.schemas import ARRIVAL_COLUMN, EVENT_DATE_COLUMN, FEEDS
from churnforge.sources import files
from churnforge.sources.feeds import feed_path, read_feed
from churnforge.sources.store import TableStore, scratch_path

_OPEN: dict[tuple, "Warehouse"] = {}


class Warehouse:
    """Lazily built tables of the churn warehouse over the raw feeds in ``base``."""

    def __init__(self, spark: SparkSession, base: str, as_of: dt.date = snapshot.AS_OF, store: TableStore | None = None,
                 before: dict[str, int] | None = None):
        """Tables go to ``store``, monthly ones by month; without it, to a folder of this session's own.

        ``before`` leaves out a feed's rows that arrived at a time or later (epoch microseconds, by feed).
        """
        self.spark = spark
        self.base = base
        self.as_of = as_of
        self.before = before or {}
        self.lasting = store is not None
        self.store = store or TableStore(spark, scratch_path(spark, "warehouse"))

    def _table(self, name: str, df: DataFrame, month: str | None = None, placed: bool = False) -> DataFrame:
        """A shared table, stored once and read back; ``placed`` if a month's rows lie together already."""
        self.store.write(df, name, month if self.lasting else None, placed)
        return self.store.read(name)

    @classmethod
    def open(cls, spark: SparkSession, base: str, as_of: dt.date = snapshot.AS_OF) -> "Warehouse":
        """The warehouse over the feeds as they are now; new rows in a feed make a new one."""
        state = tuple(files.content(spark, feed_path(base, name)) for name in FEEDS)
        key = (id(spark), base, as_of, state)
        if key not in _OPEN:
            _OPEN[key] = cls(spark, base, as_of)
        return _OPEN[key]

    def feed(self, name: str) -> DataFrame:
        rows = read_feed(self.spark, self.base, name)
        return rows.filter(F.col(ARRIVAL_COLUMN[name]) < F.timestamp_micros(F.lit(self.before[name]))) if name in self.before else rows

    @cached_property
    def calendar(self) -> DataFrame:
        """One row per day over the span of all dates in the feeds."""
        dates = [self.feed("subscriber_raw").select("signup_date")]
        for name, day in EVENT_DATE_COLUMN.items():
            column = F.col(day) if dict(self.feed(name).dtypes)[day] == "date" else utc_date(F.col(day))
            dates.append(self.feed(name).select(column))
        return self._table("calendar_dimension", monthly.calendar_dimension(dates + self._stored_days()))

    def _stored_days(self) -> list[DataFrame]:
        """Dates that the calendar spans besides those of the feeds."""
        return []

    def _records(self, feed: str) -> DataFrame:
        """The records of an event feed to load."""
        return self.feed(feed)

    def _fact(self, name: str, rows: DataFrame, key: str) -> DataFrame:
        """A stored table of events, one row for each ``key``."""
        return self._table(name, rows)

    # -- customers -------------------------------------------------------
    @cached_property
    def current(self) -> DataFrame:
        return self._table("land_subscriber_extract", landing.land_subscriber_extract(self.feed("subscriber_raw")))

    @cached_property
    def quarantined_subscribers(self) -> DataFrame:
        """Current customer rows that break value rules, with the rules' names."""
        return landing.rule_breaking(self.current)

    @cached_property
    def clean(self) -> DataFrame:
        return self._table("clean_subscribers", cleaning.clean_subscribers(self.current))

    @cached_property
    def dim(self) -> DataFrame:
        return self._table("build_dim_customers", cleaning.build_dim_customers(self.clean))

    @cached_property
    def usage_scores(self) -> DataFrame:
        return cleaning.usage_engagement_score(self.clean)

    # -- event facts -----------------------------------------------------
    @cached_property
    def themes(self) -> DataFrame:
        name = "build_complaint_themes"
        known = self.store.read(name) if self.store.exists(name) else None
        return self._table(name, facts.build_complaint_themes(self.feed("support_ticket"), known))

    @cached_property
    def loaded_tickets(self) -> tuple[DataFrame, DataFrame]:
        return facts.load_support_tickets(self._records("support_ticket"), self.clean, self.themes)

    @cached_property
    def loaded_payments(self) -> tuple[DataFrame, DataFrame]:
        return facts.load_payment_attempts(self._records("payment_attempt"), self.clean)

    @cached_property
    def loaded_surveys(self) -> tuple[DataFrame, DataFrame]:
        return facts.load_survey_replies(self._records("survey_reply"), self.clean)

    @cached_property
    def tickets(self) -> DataFrame:
        return self._fact("load_support_tickets", self.loaded_tickets[0], "ticket_id")

    @cached_property
    def payments(self) -> DataFrame:
        return self._fact("load_payment_attempts", self.loaded_payments[0], "payment_id")

    @cached_property
    def surveys(self) -> DataFrame:
        return self._fact("load_survey_replies", self.loaded_surveys[0], "survey_id")

    @cached_property
    def quarantined_tickets(self) -> DataFrame:
        """Tickets that the fact leaves out, with the reason."""
        return self._table("quarantined_tickets", self.loaded_tickets[1])

    @cached_property
    def quarantined_payments(self) -> DataFrame:
        """Payment attempts of unknown customers or without a valid status, with the reason."""
        return self._table("quarantined_payments", self.loaded_payments[1])

    @cached_property
    def quarantined_surveys(self) -> DataFrame:
        """Survey answers that the fact leaves out, with the reason."""
        return self._table("quarantined_surveys", self.loaded_surveys[1])

    @cached_property
    def quarantine_log(self) -> DataFrame:
        """Every record that the loads reject or flag, by the column that is wrong."""
        log = facts.quarantine_log(self.quarantined_subscribers, self.quarantined_tickets, self.quarantined_payments, self.quarantined_surveys)
        return self._table("quarantine_log", log)

    @cached_property
    def engagement(self) -> DataFrame:
        """Final per-customer engagement (survey mean, else usage-based) with its source."""
        return self._table("apply_survey_engagement", facts.apply_survey_engagement(self.clean, self.surveys, self.usage_scores))

    @cached_property
    def clean_engaged(self) -> DataFrame:
        """Cleaned customers with the final engagement score."""
        return self._table("customers_with_engagement", facts.clean_with_engagement(self.clean, self.engagement))

    # -- usage -----------------------------------------------------------
    @cached_property
    def usage_current(self) -> DataFrame:
        rows, feed = self.feed("usage_daily"), read_feed(self.spark, self.base, "usage_daily")
        if not self.lasting:  # read once, so not worth storing
            return usage.dedupe_usage_daily(rows, feed)
        return self._table("dedupe_usage_daily", usage.dedupe_usage_by_month(rows, feed), "usage_month", placed=True).drop("usage_month")

    @cached_property
    def usage_months(self) -> DataFrame:
        """Usage by customer and month, without what depends on other months or tables."""
        months = usage.usage_by_month(self.usage_current)
        return self._table("usage_months", months, "usage_month") if self.lasting else months

    @cached_property
    def usage_monthly(self) -> DataFrame:
        return self._table("rollup_usage_monthly", usage.rollup_usage_monthly(self.usage_months, self.clean), "usage_month")

    @cached_property
    def engagement_monthly(self) -> DataFrame:
        return self._table("build_engagement_monthly", usage.build_engagement_monthly(self.usage_monthly), "usage_month", placed=True)

    # -- snapshot --------------------------------------------------------
    @cached_property
    def spine(self) -> DataFrame:
        rows = snapshot.build_snapshot_spine(self.dim, self.as_of)
        return self._table("build_snapshot_spine", rows, "snapshot_month") if self.lasting else rows

    @cached_property
    def trend(self) -> DataFrame:
        return snapshot.snapshot_engagement_trend(self.spine, self.engagement_monthly)

    @cached_property
    def risk_scores(self) -> DataFrame:
        return self._table("snapshot_risk_scores", snapshot.snapshot_risk_scores(self.spine, self.trend, self.tickets, self.payments))

    @cached_property
    def snapshot(self) -> DataFrame:
        rows = snapshot.assemble_snapshot(self.spine, self.trend, self.risk_scores, self.clean)
        return self._table("build_customer_monthly_snapshot", rows, "snapshot_month")

    @cached_property
    def latest_snapshot(self) -> DataFrame:
        """Each customer's snapshot row of their greatest month."""
        return self._table("latest_snapshot", latest_per_key(self.snapshot, ["customer_id"], ["snapshot_month"]))

    # -- model scores ----------------------------------------------------
    @cached_property
    def latest_predictions(self) -> DataFrame:
        """Each customer's latest model score (greatest scored_at, then prediction_id)."""
        return self._table("latest_churn_predictions", latest_per_key(self.feed("churn_prediction"), ["customer_id"], ["scored_at", "prediction_id"]))

    def active(self, df: DataFrame | None = None) -> DataFrame:
        base = self.clean if df is None else df
        return base.filter(F.col("customer_status") == "Active")
