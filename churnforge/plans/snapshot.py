"""Customer x month snapshot: spine, engagement trend, trailing risk scores and tiers.

Trailing windows are written as equi-joins (events expanded to the month
starts that see them, a range frame over each customer's own months), so no
step is a range join over facts.  The decile tier ranks all snapshot rows; as
the scores have few different values, counting them settles nearly all rows,
and only those at the borders between deciles are put in order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnforge.functions.dates import full_months_between, month_index
from churnforge.operators.ranking import with_ntile_by_counts
from churnforge.operators.windows import months_seeing_event
from churnforge.plans.cleaning import CALENDAR_END, CALENDAR_START
from churnforge.sources.store import materialize

AS_OF = dt.date(2026, 6, 1)
KEY = ["customer_id", "snapshot_month"]

SNAPSHOT_COLUMNS = [
    "customer_id", "snapshot_month", "tenure_months_at_snapshot", "engagement_score_current",
    "engagement_score_3mo_avg", "engagement_score_trend", "ticket_volume_score",
    "payment_failure_score", "composite_risk_score", "risk_tier", "customer_status",
]


def build_snapshot_spine(dim: DataFrame, as_of: dt.date = AS_OF,
                         calendar_start: dt.date = CALENDAR_START, calendar_end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per customer and month start from the signup month to churn (or ``as_of``), within the calendar."""
    first = F.greatest(F.trunc("signup_date", "MM"), F.lit(calendar_start))
    last_day = F.least(F.coalesce(F.col("churn_date"), F.lit(as_of)), F.lit(calendar_end))
    last = F.trunc(last_day, "MM")
    months = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>")
    )
    spine = dim.select("customer_id", "signup_date", F.explode(months).alias("snapshot_month"))
    return spine.select(
        "customer_id",
        "snapshot_month",
        full_months_between(F.col("snapshot_month"), F.col("signup_date")).cast("int").alias("tenure_months_at_snapshot"),
    )


def engagement_with_trailing_mean(engagement: DataFrame) -> DataFrame:
    """Each engagement month with the mean of the customer's scores 1-3 calendar months earlier."""
    w = Window.partitionBy("customer_id").orderBy(month_index(F.col("usage_month"))).rangeBetween(-3, -1)
    return engagement.select(
        "customer_id",
        F.col("usage_month").alias("snapshot_month"),
        F.col("engagement_score").alias("engagement_score_current"),
        F.avg(F.col("engagement_score").cast("double")).over(w).alias("engagement_score_3mo_avg"),
    )


def snapshot_engagement_trend(spine: DataFrame, engagement: DataFrame) -> DataFrame:
    """Spine rows with current engagement, trailing three-month mean and their difference."""
    trailing = engagement_with_trailing_mean(engagement)
    joined = spine.select(*KEY).join(trailing, KEY, "left")
    return joined.select(
        *KEY,
        F.col("engagement_score_current").cast("decimal(6,2)").alias("engagement_score_current"),
        "engagement_score_3mo_avg",
        (F.col("engagement_score_current").cast("double") - F.col("engagement_score_3mo_avg")).alias("engagement_score_trend"),
    )


def trailing_event_counts(events: DataFrame, date_col: str, name: str) -> DataFrame:
    """Events per customer and month start m, counting dates from m minus 3 months to m inclusive."""
    expanded = events.select("customer_id", F.explode(months_seeing_event(F.col(date_col))).alias("snapshot_month"))
    return expanded.groupBy(*KEY).agg(F.count(F.lit(1)).alias(name))


def composite_risk(engagement: F.Column, ticket_score: F.Column, failure_score: F.Column) -> F.Column:
    """round(0.35*(100 - engagement or 50) + 0.30*ticket + 0.35*failure, 2) in exact decimals."""
    e = F.coalesce(engagement.cast("decimal(6,2)"), F.lit(50).cast("decimal(6,2)"))
    raw = (
        (F.lit(100) - e) * F.lit(35) + ticket_score.cast("decimal(10,0)") * F.lit(30) + failure_score.cast("decimal(10,0)") * F.lit(35)
    ) / F.lit(100)
    return F.round(raw.cast("decimal(20,4)"), 2).cast("decimal(6,2)")


def snapshot_risk_scores(spine: DataFrame, trend: DataFrame, tickets: DataFrame, payments: DataFrame) -> DataFrame:
    """Ticket, failed-payment and composite risk scores per snapshot row."""
    tickets_3m = trailing_event_counts(tickets, "ticket_date", "ticket_count")
    failures_3m = trailing_event_counts(payments.filter(F.col("status") == "Failed"), "payment_date", "failure_count")
    joined = (
        spine.select(*KEY)
        .join(trend.select(*KEY, "engagement_score_current"), KEY, "left")
        .join(tickets_3m, KEY, "left")
        .join(failures_3m, KEY, "left")
    )
    ticket_score = F.least(F.lit(100), F.coalesce(F.col("ticket_count"), F.lit(0)) * 10).cast("int")
    failure_score = F.least(F.lit(100), F.coalesce(F.col("failure_count"), F.lit(0)) * 20).cast("int")
    scored = joined.select(
        *KEY, "engagement_score_current",
        ticket_score.alias("ticket_volume_score"),
        failure_score.alias("payment_failure_score"),
    )
    return scored.select(
        *KEY, "ticket_volume_score", "payment_failure_score",
        composite_risk(F.col("engagement_score_current"), F.col("ticket_volume_score"), F.col("payment_failure_score")).alias(
            "composite_risk_score"
        ),
    )


def fixed_tier(score: F.Column) -> F.Column:
    """'high' >= 70, 'medium' >= 40, else 'low'; null stays null."""
    return F.when(score >= 70, "high").when(score >= 40, "medium").when(score.isNotNull(), "low")


def risk_tier_fixed(scores: DataFrame) -> DataFrame:
    """Fixed cut-off tier per snapshot row."""
    return scores.select(*KEY, "composite_risk_score", fixed_tier(F.col("composite_risk_score")).alias("risk_tier"))


def decile_tier(decile: F.Column) -> F.Column:
    return F.when(decile == 10, "high").when(decile >= 7, "medium").otherwise("low")


def with_decile_tier(rows: DataFrame) -> DataFrame:
    """Decile of the composite score over all rows (score, customer, month order) and its tier.

    Rows with a null score keep a null decile and tier.  ``rows`` are read three times.
    """
    ranked = with_ntile_by_counts(rows, "composite_risk_score", KEY, 10, "risk_decile")
    return ranked.withColumn("risk_tier", F.when(F.col("risk_decile").isNotNull(), decile_tier(F.col("risk_decile"))))


def risk_tier_decile(scores: DataFrame) -> DataFrame:
    """Decile tier per snapshot row with a score."""
    ranked = with_decile_tier(materialize(scores.select(*KEY, "composite_risk_score")))
    return ranked.filter(F.col("risk_decile").isNotNull()).select(*KEY, "composite_risk_score", "risk_decile", "risk_tier")


def snapshot_restatements(published: DataFrame, current: DataFrame) -> DataFrame:
    """Customer-months whose risk score or tier differs between two versions of the tiers."""
    of = lambda tiers, name: tiers.select(*KEY, F.col("composite_risk_score").alias(f"{name}_score"), F.col("risk_tier").alias(f"{name}_tier"))
    both = of(published, "published").join(of(current, "current"), KEY, "full")
    same = F.col("published_score").eqNullSafe(F.col("current_score")) & F.col("published_tier").eqNullSafe(F.col("current_tier"))
    return both.filter(~same).select(*KEY, "published_score", "current_score", "published_tier", "current_tier")


def assemble_snapshot(spine: DataFrame, trend: DataFrame, scores: DataFrame, clean: DataFrame) -> DataFrame:
    """Spine + trend + scores + current status, then the decile tier over all rows."""
    status = clean.select("customer_id", "customer_status")
    rows = (
        spine.join(trend, KEY, "left")
        .join(scores, KEY, "left")
        .join(status, "customer_id", "left")
    )
    tiered = with_decile_tier(materialize(rows))
    return tiered.select(*SNAPSHOT_COLUMNS)


def build_customer_monthly_snapshot(dim: DataFrame, clean: DataFrame, engagement: DataFrame,
                                    tickets: DataFrame, payments: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """The customer monthly snapshot fact."""
    spine = build_snapshot_spine(dim, as_of)
    trend = snapshot_engagement_trend(spine, engagement)
    scores = snapshot_risk_scores(spine, trend, tickets, payments)
    return assemble_snapshot(spine, trend, scores, clean)
