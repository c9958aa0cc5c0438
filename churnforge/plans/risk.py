"""Risk questions over the monthly snapshot and the rule-based tiers of the cleaned customers."""

from __future__ import annotations



from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnforge.functions.numeric import mean_rounded, pct, round_div, round_half_away
from churnforge.operators.ranking import rank_within_top, with_ntile
from churnforge.operators.shares import with_share_of_total, with_totals
from churnforge.plans.stats import churned, count_if

def active() -> F.Column:
    """Customer status is Active."""
    return F.col("customer_status") == "Active"


def monthly_churn_trend(snapshot: DataFrame) -> DataFrame:
    """Churned share of snapshot rows per month, quarter, 3-month moving average and month-over-month change."""
    monthly = snapshot.groupBy("snapshot_month").agg(
        F.count(F.lit(1)).alias("total_customers"), count_if(churned()).alias("churned_customers")
    )
    rate = F.lit(100.0) * F.col("churned_customers") / F.col("total_customers")
    # One row per calendar month: the windows run over the grouped months only.
    w = Window.orderBy("snapshot_month")
    with_rate = monthly.withColumn("__rate", rate)
    return with_rate.select(
        "snapshot_month",
        F.trunc("snapshot_month", "quarter").alias("quarter_start"),
        "total_customers",
        "churned_customers",
        pct(F.col("churned_customers"), F.col("total_customers")).alias("monthly_churn_rate_pct"),
        round_half_away(F.avg("__rate").over(w.rowsBetween(-2, 0)), 2, 10).alias("churn_rate_3mo_moving_avg"),
        round_half_away(F.col("__rate") - F.lag("__rate").over(w), 2, 10).alias("mom_change_pp"),
    )


def churn_trend_projection(trend: DataFrame, horizons: tuple[int, int] = (3, 6)) -> DataFrame:
    """Least-squares line of the monthly churned share on month number, projected ahead."""
    numbered = trend.select(
        F.col("monthly_churn_rate_pct").cast("double").alias("y"),
        F.row_number().over(Window.orderBy("snapshot_month")).cast("double").alias("x"),
    )
    fit = numbered.agg(
        F.regr_slope("y", "x").alias("monthly_trend_slope_pp"),
        F.regr_intercept("y", "x").alias("trend_intercept"),
        F.max("x").alias("__max_x"),
    )
    near, far = horizons

    def project(h: int) -> F.Column:
        return round_half_away(
            F.col("trend_intercept") + F.col("monthly_trend_slope_pp") * (F.col("__max_x") + F.lit(h)), 2, 10
        )

    return fit.select(
        "monthly_trend_slope_pp", "trend_intercept",
        project(near).alias("projected_churn_rate_next_quarter"),
        project(far).alias("projected_churn_rate_in_2_quarters"),
    )


def engagement_change_3_rows(snapshot: DataFrame) -> DataFrame:
    """Average engagement change over three snapshot rows, by status."""
    w = Window.partitionBy("customer_id").orderBy("snapshot_month")
    rows = snapshot.withColumn("__earlier", F.lag("engagement_score_current", 3).over(w)).filter(
        F.col("__earlier").isNotNull()
    )
    change = F.when(F.col("engagement_score_current").isNotNull(), F.col("engagement_score_current") - F.col("__earlier"))
    return rows.groupBy("customer_status").agg(
        mean_rounded(F.col("engagement_score_current"), 2, num_scale=2, precision=10).alias("avg_current_engagement"),
        mean_rounded(F.col("__earlier"), 2, num_scale=2, precision=10).alias("avg_engagement_3mo_earlier"),
        mean_rounded(change, 2, num_scale=2, precision=10).alias("avg_3mo_change"),
        round_half_away(F.avg("engagement_score_trend"), 2, 10).alias("avg_trend_field"),
    )


def snapshot_status_summary(snapshot: DataFrame) -> DataFrame:
    """Rows, customers and churn rate per snapshot risk tier."""
    agg = snapshot.groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("snapshot_rows"),
        F.count_distinct("customer_id").alias("distinct_customers"),
        count_if(churned()).alias("churned_rows"),
        F.count_distinct(F.when(churned(), F.col("customer_id"))).alias("churned_customers"),
        mean_rounded(F.col("composite_risk_score"), 2, num_scale=2, precision=10).alias("avg_score"),
    )
    return agg.select(
        "risk_tier", "snapshot_rows", "distinct_customers", "churned_rows", "churned_customers",
        pct(F.col("churned_rows"), F.col("snapshot_rows")).alias("churn_rate_pct"), "avg_score",
    )


def top_risky_active(latest_snapshot: DataFrame, k: int = 100) -> DataFrame:
    """The k active customers with the highest composite score in their latest snapshot month."""
    active_rows = latest_snapshot.filter(active())
    top = rank_within_top(
        active_rows, k, [F.col("composite_risk_score").desc_nulls_last()], [F.col("customer_id").asc()], "risk_rank"
    )
    return top.select(
        "customer_id", "snapshot_month", "composite_risk_score", "risk_tier", "engagement_score_current",
        "ticket_volume_score", "payment_failure_score", F.col("risk_rank").cast("int"),
    )


def mrr_by_risk_tier(latest_snapshot: DataFrame, clean: DataFrame) -> DataFrame:
    """Active monthly recurring revenue by the tier of each customer's latest snapshot."""
    active_rows = latest_snapshot.filter(active()).select("customer_id", "risk_tier")
    joined = active_rows.join(clean.select("customer_id", "monthly_fee"), "customer_id")
    grouped = joined.groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("monthly_fee").cast("long").alias("mrr_in_tier")
    )
    return with_share_of_total(grouped, "mrr_in_tier", "pct_of_total_mrr")


def risk_concentration_deciles(snapshot: DataFrame) -> DataFrame:
    """Share of composite risk held by each decile of active customers in the latest month."""
    latest = snapshot.agg(F.max("snapshot_month").alias("__latest"))
    rows = snapshot.join(F.broadcast(latest), F.col("snapshot_month") == F.col("__latest")).filter(active())
    order = [F.col("composite_risk_score").desc_nulls_last(), F.col("customer_id").asc()]
    ranked = with_ntile(rows.select("customer_id", "composite_risk_score"), order, 10, "risk_decile")
    deciles = ranked.groupBy("risk_decile").agg(
        F.count(F.lit(1)).alias("customers_in_decile"), F.sum("composite_risk_score").alias("__sum")
    )
    running = deciles.withColumn(
        "__running", F.sum("__sum").over(Window.orderBy("risk_decile").rowsBetween(Window.unboundedPreceding, 0))
    )
    totals = with_totals(running, {"__all": "__sum"})
    # Shares of decimal sums: scale to whole hundredths so the ratio rounds exactly.

    def share(c: str) -> F.Column:
        return round_div(F.col(c) * F.lit(10000), F.col("__all") * F.lit(100), 2, precision=10)

    return totals.select(
        "risk_decile", "customers_in_decile",
        F.col("__sum").cast("decimal(20,2)").alias("total_risk_score_in_decile"),
        share("__sum").alias("pct_of_total_risk_score"),
        share("__running").alias("cumulative_pct_of_risk"),
    )


# Tenure windows of active customers in approximate days (tenure_months * 30): (low, high, label).
TENURE_WINDOWS = [(0, 30, "0-30 days"), (31, 60, "31-60 days"), (61, 90, "61-90 days"), (91, 180, "91-180 days")]
TENURE_WINDOW_REST = "180+ days"


def active_tenure_windows(clean: DataFrame) -> DataFrame:
    """Active customers per tenure window with the share in the rule-based High tier."""
    days = F.col("tenure_months") * 30
    label = None
    for lo, hi, name in TENURE_WINDOWS:
        cond = days.between(lo, hi)
        label = F.when(cond, name) if label is None else label.when(cond, name)
    label = label.otherwise(TENURE_WINDOW_REST)
    agg = clean.filter(active()).groupBy(label.alias("tenure_window")).agg(
        F.count(F.lit(1)).alias("active_customers_in_window"),
        count_if(F.col("risk_tier") == "High").alias("high_risk_count"),
    )
    return agg.withColumn("pct_high_risk", pct(F.col("high_risk_count"), F.col("active_customers_in_window")))


def revenue_at_risk(clean: DataFrame) -> DataFrame:
    """Monthly and annual revenue expected to be lost from active High-tier customers."""
    high = F.col("risk_tier") == "High"
    agg = clean.agg(
        count_if(high & active()).alias("high_risk_active_customers"),
        F.coalesce(F.sum(F.when(high & active(), F.col("monthly_fee"))), F.lit(0)).cast("long").alias("current_mrr_at_risk"),
        count_if(high & churned()).alias("__high_churned"),
        count_if(high).alias("__high"),
    )
    rate = round_div(F.col("__high_churned"), F.col("__high"), 4, precision=10)
    return agg.withColumn("high_risk_historical_churn_rate", rate).select(
        "high_risk_active_customers", "current_mrr_at_risk", "high_risk_historical_churn_rate",
        F.round(F.col("current_mrr_at_risk") * F.col("high_risk_historical_churn_rate"), 2).cast("decimal(24,2)").alias(
            "expected_mrr_loss_next_period"
        ),
        F.round(F.col("current_mrr_at_risk") * F.col("high_risk_historical_churn_rate") * 12, 2).cast("decimal(24,2)").alias(
            "expected_annualized_revenue_loss"
        ),
    )


def segment_overrepresentation(clean: DataFrame, min_n: int = 15) -> DataFrame:
    """Segment x contract x country groups of active customers with High-tier and base shares."""
    grouped = clean.filter(active()).groupBy("customer_segment", "contract_type", "country").agg(
        F.count(F.lit(1)).alias("active_customers"),
        count_if(F.col("risk_tier") == "High").alias("high_risk_customers"),
    ).filter(F.col("active_customers") >= min_n)
    totals = with_totals(grouped, {"__active": "active_customers", "__high": "high_risk_customers"})
    return totals.select(
        "customer_segment", "contract_type", "country", "active_customers", "high_risk_customers",
        pct(F.col("high_risk_customers"), F.col("active_customers")).alias("pct_high_risk"),
        pct(F.col("active_customers"), F.col("__active")).alias("pct_of_active_base"),
        pct(F.col("high_risk_customers"), F.col("__high")).alias("pct_of_all_high_risk"),
    )


