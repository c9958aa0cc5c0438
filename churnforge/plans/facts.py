"""Event facts: complaint themes, tickets, payment attempts and survey answers.

Each loader drops repeated rows of the feed (copies share the event id),
keeps only events of known customers (a semi join) and returns the rows it
set aside as a quarantine, so nothing is silently lost.

Rejected rows are few and copies are equal, so a quarantine drops copies only
after the known customers' rows are gone, and never has to compare a whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnforge.functions.numeric import round_div
from churnforge.functions.text import normalise_theme, word_initcap
from churnforge.operators.dedupe import one_per_key
from churnforge.plans.landing import landing_rules

TICKET_COLUMNS = [
    "ticket_id", "customer_id", "ticket_date", "complaint_type",
    "resolution_time_hours", "escalated", "theme_id",
]
PAYMENT_COLUMNS = ["payment_id", "customer_id", "payment_date", "amount", "status"]
SURVEY_COLUMNS = [
    "survey_id", "customer_id", "survey_date", "csat_score", "nps_score",
    "survey_response", "engagement_score",
]


def build_complaint_themes(tickets_raw: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Theme dimension: existing themes keep their ids; newly seen names are added once.

    New ids continue after the largest existing id, in name order, so a rerun
    over the same tickets adds nothing.
    """
    seen = tickets_raw.select(normalise_theme(F.col("complaint_type")).alias("theme_name")).where(
        F.col("theme_name").isNotNull()
    ).distinct()
    if existing is None:
        existing = seen.sparkSession.createDataFrame([], "theme_id BIGINT, theme_name STRING, theme_group STRING")
    new = seen.join(existing.select("theme_name"), "theme_name", "left_anti")
    base = existing.agg(F.coalesce(F.max("theme_id"), F.lit(0)).alias("__base"))
    # The dimension is small (one row per distinct theme); ids are numbered in name order.
    numbered = new.crossJoin(F.broadcast(base)).select(
        (F.col("__base") + F.row_number().over(Window.orderBy("theme_name"))).cast("bigint").alias("theme_id"),
        "theme_name",
        F.lit(None).cast("string").alias("theme_group"),
    )
    return existing.select("theme_id", "theme_name", "theme_group").unionByName(numbered)


def _of_unknown(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Events, copies included, whose customer is not among ``customers``."""
    return events.join(customers, "customer_id", "left_anti").withColumn("quarantine_reason", F.lit("unknown customer"))


def load_support_tickets(tickets_raw: DataFrame, clean: DataFrame, themes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ticket fact (one row per ticket of a known customer, theme attached) and its quarantine."""
    customers = clean.select("customer_id")
    known = one_per_key(tickets_raw, "ticket_id").join(customers, "customer_id", "left_semi")
    quarantine = _of_unknown(tickets_raw, customers).dropDuplicates(["ticket_id"])
    named = known.withColumn("complaint_type", normalise_theme(F.col("complaint_type")))
    fact = named.join(
        themes.select(F.col("theme_name").alias("complaint_type"), "theme_id"), "complaint_type", "left"
    )
    return fact.select(*TICKET_COLUMNS), quarantine


def payment_status(col: F.Column) -> F.Column:
    """'Failed' / 'Success' from a status text compared trimmed and ignoring case; anything else null."""
    s = F.lower(F.trim(col))
    return F.when(s == "failed", F.lit("Failed")).when(s == "success", F.lit("Success"))


def load_payment_attempts(payments_raw: DataFrame, clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Payment fact (one row per attempt of a known customer, status normalised) and its quarantine."""
    customers = clean.select("customer_id")
    known = one_per_key(payments_raw, "payment_id").join(customers, "customer_id", "left_semi")
    status = payment_status(F.col("status"))
    bad_status = payments_raw.filter(status.isNull()).join(customers, "customer_id", "left_semi").withColumn("quarantine_reason", F.lit("bad status"))
    quarantine = _of_unknown(payments_raw, customers).unionByName(bad_status).dropDuplicates(["payment_id"])
    return known.withColumn("status", status).select(*PAYMENT_COLUMNS), quarantine


def survey_engagement(csat: F.Column, nps: F.Column) -> F.Column:
    """round(((csat - 1) / 4 * 100 + (nps + 100) / 200 * 100) / 2, 2), formed exactly as an integer over 4."""
    numerator = (csat * F.lit(10) - F.lit(10)).cast("long") * F.lit(5) + nps.cast("long") + F.lit(100)
    return round_div(numerator, F.lit(4), 2, precision=5)


def load_survey_replies(surveys_raw: DataFrame, clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Survey fact (one row per answer of a known customer, with a 0-100 engagement score) and its quarantine."""
    customers = clean.select("customer_id")
    quarantine = _of_unknown(surveys_raw, customers).dropDuplicates(["survey_id"])
    return one_per_key(surveys_raw, "survey_id").join(customers, "customer_id", "left_semi").select(
        "survey_id", "customer_id", "survey_date", "csat_score", "nps_score",
        word_initcap(F.col("survey_response")).alias("survey_response"),
        survey_engagement(F.col("csat_score"), F.col("nps_score")).alias("engagement_score"),
    ), quarantine


def quarantine_log(subscribers: DataFrame, tickets: DataFrame, payments: DataFrame, surveys: DataFrame) -> DataFrame:
    """(feed, record_id, broken_column, customer_id) of every record in the quarantines of the four loads.

    Events of customers that no extract names have ``customer_id`` as the broken
    column.  Payments without a valid status and customers whose values break a
    rule are loaded, but listed too.
    """
    def faulty(feed: str, rows: DataFrame, record: str, faults: list[tuple[str, F.Column]]) -> DataFrame:
        broken = F.filter(F.array(*(F.when(fault, F.lit(column)) for column, fault in faults)), lambda c: c.isNotNull())
        return rows.select(F.lit(feed).alias("feed"), F.col(record).cast("string").alias("record_id"), F.explode(broken).alias("broken_column"), "customer_id")

    unknown = ("customer_id", F.col("quarantine_reason") == "unknown customer")
    bad_status = ("status", payment_status(F.col("status")).isNull())
    return (
        faulty("subscriber_raw", subscribers, "customer_id", landing_rules())
        .union(faulty("support_ticket", tickets, "ticket_id", [unknown]))
        .union(faulty("payment_attempt", payments, "payment_id", [unknown, bad_status]))
        .union(faulty("survey_reply", surveys, "survey_id", [unknown]))
    )


def apply_survey_engagement(clean: DataFrame, surveys: DataFrame, usage_scores: DataFrame) -> DataFrame:
    """Per customer: mean survey engagement when surveyed, else the usage-based score."""
    per_customer = surveys.groupBy("customer_id").agg(
        round_div(F.sum("engagement_score"), F.count("engagement_score"), 2, num_scale=2, precision=5).alias("__survey")
    )
    joined = (
        clean.select("customer_id")
        .join(per_customer.withColumn("__answered", F.lit(True)), "customer_id", "left")
        .join(usage_scores.withColumnRenamed("engagement_score", "__usage"), "customer_id", "left")
    )
    answered = F.col("__answered").isNotNull()
    return joined.select(
        "customer_id",
        F.when(answered, F.col("__survey")).otherwise(F.col("__usage")).cast("decimal(5,2)").alias("engagement_score"),
        F.when(answered, F.lit("survey")).otherwise(F.lit("usage")).alias("source"),
    )


def clean_with_engagement(clean: DataFrame, engagement: DataFrame) -> DataFrame:
    """The cleaned customers with their final engagement score attached."""
    return clean.join(engagement.select("customer_id", "engagement_score"), "customer_id", "left")
