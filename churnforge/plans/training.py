"""Features of customers as they were known at a past date, and whether they left soon after."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnforge.plans.snapshot import AS_OF
from churnforge.plans.usage import daily_to_customer_days

#: Days of events before the cut-off that features look at, and days after it in which a loss counts.
DAYS = 90
KEY = ["customer_id", "cutoff_date"]


def _in_window(events: DataFrame, day: str) -> DataFrame:
    """Events by customer and every cut-off (a month start) that has their day in the ``DAYS`` before it."""
    next_month = F.add_months(F.trunc(day, "MM"), 1)
    cutoffs = F.sequence(next_month, F.trunc(F.date_add(day, DAYS), "MM"), F.expr("INTERVAL 1 MONTH"))
    return events.filter(F.col(day).isNotNull()).withColumn("cutoff_date", F.explode(cutoffs))


def _latest_by_month(events: DataFrame, day: str, value: F.Column, name: str) -> DataFrame:
    """The greatest ``value`` of every customer and month, from the cut-off on which it is known."""
    return events.groupBy("customer_id", F.add_months(F.trunc(day, "MM"), 1).alias("cutoff_date")).agg(F.max(value).alias(name))


def build_churn_training_set(spine: DataFrame, dim: DataFrame, usage_current: DataFrame, tickets: DataFrame,
                             payments: DataFrame, surveys: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """One row per customer and month start at which they were subscribed, if the ``DAYS`` after it are over by ``as_of``.

    Features use events before the cut-off only, so a model trained on them
    knows no more than it will when it is applied.
    """
    cutoff = F.col("cutoff_date")
    dates = dim.select("customer_id", "signup_date", "churn_date")
    rows = spine.select("customer_id", F.col("snapshot_month").alias("cutoff_date"), F.col("tenure_months_at_snapshot").alias("tenure_months"))
    subscribed = (F.col("signup_date") <= cutoff) & (F.col("churn_date").isNull() | (F.col("churn_date") > cutoff))
    rows = rows.join(dates, "customer_id").filter(subscribed & (F.date_add(cutoff, DAYS) <= F.lit(as_of)))

    days = daily_to_customer_days(usage_current)
    usage = _in_window(days, "usage_date").groupBy(*KEY).agg(F.sum("logins").alias("logins_90d"), F.count("*").alias("active_days_90d"))
    raised = _in_window(tickets, "ticket_date").groupBy(*KEY).agg(F.count("*").alias("tickets_90d"))
    failed = _in_window(payments.filter("status = 'Failed'"), "payment_date").groupBy(*KEY).agg(F.count("*").alias("failed_payments_90d"))

    # What was last seen stays known: it is carried on to later cut-offs of the customer.
    answer = F.struct("survey_date", "survey_id", "csat_score")
    last_used = _latest_by_month(days, "usage_date", F.col("usage_date"), "last_used")
    last_answer = _latest_by_month(surveys.filter("csat_score IS NOT NULL"), "survey_date", answer, "last_answer")
    so_far = Window.partitionBy("customer_id").orderBy("cutoff_date")
    known = last_used.join(last_answer, KEY, "full").join(rows.select(*KEY), KEY, "full")
    known = known.select(*KEY, F.max("last_used").over(so_far).alias("last_used"), F.max("last_answer").over(so_far).alias("last_answer"))

    for part in (usage, raised, failed, known):
        rows = rows.join(part, KEY, "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return rows.select(
        *KEY,
        "tenure_months",
        count("logins_90d"),
        count("active_days_90d"),
        F.date_diff("cutoff_date", "last_used").alias("days_since_usage"),
        count("tickets_90d"),
        count("failed_payments_90d"),
        F.col("last_answer.csat_score").alias("last_csat_score"),
        F.coalesce(F.col("churn_date") <= F.date_add(cutoff, DAYS), F.lit(False)).alias("churned_90d"),
    )
