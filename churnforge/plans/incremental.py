"""Incremental maintenance of warehouse tables as new rows arrive.

Three merges, each safe to rerun after a failure:

* ``merge_subscriber_extract`` upserts subscriber extracts into a stored
  customer dimension.  Keeping each customer's row of greatest
  ``extracted_at`` is associative and commutative, so any number of extracts
  merge in one set-wise step, in any order, and a repeated extract changes
  nothing.  The table is partitioned by a hash bucket of ``customer_id`` so a
  small extract rewrites only the buckets it touches.
* ``merge_new_tickets`` adds the ticket rows ingested after a stored mark to
  the ticket fact: new complaint themes first, then tickets whose id is not
  yet present, unknown customers to a quarantine, and finally the mark.
* ``SnapshotRefresher`` keeps the customer monthly snapshot equal to a full
  rebuild while recomputing only the (customer, month) rows that late usage,
  ticket or payment rows can change, and rewriting only their month
  partitions.  Decile tiers depend on every row and are applied when the
  table is read.

Marks say how far a feed has been taken in and change together with the tables,
so a run that stops half way is repeated as if it had never begun.
They hold microseconds since the epoch, compared through a folded
timestamp literal so the filter still reaches the parquet scan and no
session or driver time zone enters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.operators.dedupe import latest_per_key
from churnforge.plans import cleaning, facts, snapshot, usage
from churnforge.sources.store import TableStore, materialize
from churnforge.streaming.merge import insert_absent, replace_keys, upsert_latest

CUSTOMER_BUCKETS = 64
DIM_TABLE = "dim_customers"
THEME_TABLE = "complaint_themes"
TICKET_FACT_TABLE = "fact_support_tickets"
TICKET_QUARANTINE_TABLE = "quarantine_support_tickets"
TICKET_MARK = "tickets"
SNAPSHOT_TABLE = "snapshot_rows"
SNAPSHOT_MARK = "snapshot"

# A late event at month m changes that month and the trailing windows of the three following months.
AFFECTED_MONTHS_AFTER = 3

# Seat usage of a customer is looked up in so many parts, as one customer may have a tenth of all rows.
SEAT_PARTS = 16


# -- marks -----------------------------------------------------------------------

def micros_literal(micros: int) -> F.Column:
    return F.timestamp_micros(F.lit(int(micros)))


def ingested_between(rows: DataFrame, after: int | None, upto: int | None) -> DataFrame:
    """Rows with ``after < ingested_at <= upto`` in epoch microseconds (either bound may be open)."""
    if after is not None:
        rows = rows.filter(F.col("ingested_at") > micros_literal(after))
    if upto is not None:
        rows = rows.filter(F.col("ingested_at") <= micros_literal(upto))
    return rows


def day_start_micros(day: dt.date) -> int:
    """Epoch microseconds of midnight UTC starting ``day``."""
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return int(start.timestamp()) * 1_000_000


def max_ingested(rows: DataFrame) -> int | None:
    """Greatest ingestion time of ``rows`` in epoch microseconds (a one-row aggregate)."""
    return rows.agg(F.max(F.unix_micros("ingested_at")).alias("m")).first()["m"]


# -- customer dimension upsert ------------------------------------------------------

def customer_bucket(customer_id: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(customer_id), F.lit(CUSTOMER_BUCKETS)).cast("int")


def extract_dim_rows(raw: DataFrame) -> DataFrame:
    """Dimension rows of the extract rows: one per customer (greatest extracted_at) with that time."""
    current = latest_per_key(raw, ["customer_id"], ["extracted_at"])
    return cleaning.clean_rows(current).select(
        *cleaning.dim_customer_columns(), F.col("extracted_at").alias("last_extracted_at")
    )


def merge_subscriber_extract(store: TableStore, raw: DataFrame) -> None:
    """Upsert one or more subscriber extracts into the stored customer dimension.

    Inserts new customers, overwrites a customer when the incoming row is
    newer than the stored one, never deletes.
    """
    rows = extract_dim_rows(raw).withColumn("customer_bucket", customer_bucket(F.col("customer_id")))
    upsert_latest(store, DIM_TABLE, rows, ["customer_id"], "last_extracted_at", "customer_bucket")


def customer_dim_table(store: TableStore) -> DataFrame:
    columns = cleaning.DIM_CUSTOMER_COLUMNS + ["last_extracted_at"]
    return store.read(DIM_TABLE).select(*columns)


# -- ticket fact merge ----------------------------------------------------------

def merge_new_tickets(store: TableStore, tickets_raw: DataFrame, clean: DataFrame,
                      upto: int | None = None) -> int | None:
    """Merge the tickets ingested after the stored mark (and at or before ``upto``).

    Returns the new mark, or None when no rows were waiting.
    """
    mark = store.mark(TICKET_MARK)
    batch = materialize(ingested_between(tickets_raw, mark, upto))
    new_mark = max_ingested(batch)
    if new_mark is None:
        return None
    with store.together():
        existing = store.read(THEME_TABLE) if store.exists(THEME_TABLE) else None
        store.write(facts.build_complaint_themes(batch, existing), THEME_TABLE)
        fact, quarantine = facts.load_support_tickets(batch, clean, store.read(THEME_TABLE))
        for table, rows in ((TICKET_FACT_TABLE, fact), (TICKET_QUARANTINE_TABLE, quarantine.drop("ingested_at"))):
            by_month = rows.withColumn("ticket_month", F.trunc("ticket_date", "MM"))
            insert_absent(store, table, by_month, ["ticket_id"], "ticket_month")
        store.set_mark(TICKET_MARK, new_mark)
    return new_mark


def ticket_fact_table(store: TableStore) -> DataFrame:
    return store.read(TICKET_FACT_TABLE).select(*facts.TICKET_COLUMNS)


def ingestion_cuts(rows: DataFrame, fractions: list[float]) -> list[int]:
    """Ingestion times (epoch microseconds) splitting ``rows`` near the given fractions."""
    micros = rows.select(F.unix_micros("ingested_at").cast("double").alias("t"))
    return sorted({int(c) for c in micros.approxQuantile("t", fractions, 0.001)})


# -- snapshot refresh -------------------------------------------------------------

def snapshot_rows(dim: DataFrame, clean: DataFrame, usage_raw: DataFrame, tickets_raw: DataFrame,
                  payments_raw: DataFrame, as_of: dt.date = snapshot.AS_OF, usage_feed: DataFrame | None = None) -> DataFrame:
    """Snapshot rows before the decile tier, from raw usage (rows of ``usage_feed``), ticket and payment rows."""
    months = usage.usage_by_month(usage.dedupe_usage_daily(usage_raw, usage_feed))
    engagement = usage.build_engagement_monthly(usage.rollup_usage_monthly(months, clean))
    tickets = facts.load_support_tickets(tickets_raw, clean, facts.build_complaint_themes(tickets_raw))[0]
    payments = facts.load_payment_attempts(payments_raw, clean)[0]
    spine = snapshot.build_snapshot_spine(dim, as_of)
    trend = snapshot.snapshot_engagement_trend(spine, engagement)
    scores = snapshot.snapshot_risk_scores(spine, trend, tickets, payments)
    status = clean.select("customer_id", "customer_status")
    rows = spine.join(trend, snapshot.KEY, "left").join(scores, snapshot.KEY, "left").join(status, "customer_id", "left")
    return rows.select(*[c for c in snapshot.SNAPSHOT_COLUMNS if c != "risk_tier"])


def affected_keys(events: list[tuple[DataFrame, str]]) -> DataFrame:
    """(customer, month) keys that late events can change: the event month and the months after it."""
    parts = [
        rows.select(
            "customer_id",
            F.explode(F.sequence(
                F.trunc(date_col, "MM"), F.add_months(F.trunc(date_col, "MM"), AFFECTED_MONTHS_AFTER),
                F.expr("INTERVAL 1 MONTH"),
            )).alias("snapshot_month"),
        )
        for rows, date_col in events
    ]
    keys = parts[0]
    for p in parts[1:]:
        keys = keys.unionByName(p)
    return keys.where(F.col("snapshot_month").isNotNull()).distinct()


def usage_of(usage_raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Usage rows of ``customers``; a large customer's seats are dealt over ``SEAT_PARTS`` tasks."""
    parts = customers.select("customer_id", F.explode(F.sequence(F.lit(0), F.lit(SEAT_PARTS - 1))).alias("__part"))
    part = F.pmod(F.hash("seat_id"), F.lit(SEAT_PARTS))
    return usage_raw.withColumn("__part", part).join(parts, ["customer_id", "__part"], "left_semi").select(*usage_raw.columns)


class SnapshotRefresher:
    """The customer monthly snapshot kept in a store, refreshed from late rows."""

    def __init__(self, store: TableStore, dim: DataFrame, clean: DataFrame, usage_raw: DataFrame,
                 tickets_raw: DataFrame, payments_raw: DataFrame, as_of: dt.date = snapshot.AS_OF):
        self.store = store
        self.dim, self.clean, self.as_of = dim, clean, as_of
        self.feeds = {"usage": usage_raw, "tickets": tickets_raw, "payments": payments_raw}

    def _rows(self, upto: int | None, customers: DataFrame | None = None) -> DataFrame:
        feeds = {k: ingested_between(v, None, upto) for k, v in self.feeds.items()}
        dim = self.dim
        if customers is not None:
            feeds = {k: usage_of(v, customers) if k == "usage" else v.join(customers, "customer_id", "left_semi") for k, v in feeds.items()}
            dim = dim.join(customers, "customer_id", "left_semi")
        return snapshot_rows(dim, self.clean, feeds["usage"], feeds["tickets"], feeds["payments"], self.as_of, self.feeds["usage"])

    def build(self, mark: int) -> None:
        """Full build from the rows ingested at or before ``mark``."""
        with self.store.together():
            self.store.write(self._rows(mark), SNAPSHOT_TABLE, "snapshot_month")
            self.store.set_mark(SNAPSHOT_MARK, mark)

    def refresh(self, upto: int | None = None) -> int | None:
        """Recompute the rows touched by rows ingested after the stored mark; returns the new mark."""
        mark = self.store.mark(SNAPSHOT_MARK)
        late = {k: materialize(ingested_between(v, mark, upto)) for k, v in self.feeds.items()}
        marks = [m for m in (max_ingested(df) for df in late.values()) if m is not None]
        if not marks:
            return None
        new_mark = max(marks)
        keys = materialize(affected_keys([
            (late["usage"], "usage_date"), (late["tickets"], "ticket_date"), (late["payments"], "payment_date"),
        ]))
        customers = keys.select("customer_id").distinct()
        recomputed = materialize(self._rows(new_mark, customers).join(keys, snapshot.KEY, "left_semi"))
        with self.store.together():
            replace_keys(self.store, SNAPSHOT_TABLE, recomputed, snapshot.KEY, "snapshot_month")
            self.store.set_mark(SNAPSHOT_MARK, new_mark)
        return new_mark

    def table(self) -> DataFrame:
        """The stored rows with decile tiers over all of them."""
        rows = self.store.read(SNAPSHOT_TABLE)
        return snapshot.with_decile_tier(rows).select(*snapshot.SNAPSHOT_COLUMNS)
