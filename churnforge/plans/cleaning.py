"""Cleaned customers, the customer and date dimensions, and usage-based engagement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.functions.numeric import round_div
from churnforge.functions.text import word_initcap, yes_flag

# Text columns normalised by word capitalisation.
TEXT_COLUMNS = [
    "gender", "country", "city", "customer_segment", "signup_channel",
    "contract_type", "payment_method", "survey_response",
]

# Bucket ladders: (upper bound inclusive, label); a value above every bound or null takes the last label.
TENURE_BUCKETS = [(6, "0-6 months"), (12, "7-12 months"), (24, "13-24 months"), (36, "25-36 months"), (None, "37+ months")]
LOGIN_RECENCY_BUCKETS = [(3, "0-3 days"), (7, "4-7 days"), (14, "8-14 days"), (30, "15-30 days"), (None, "31+ days")]
REVENUE_BANDS = [(20, "Low"), (50, "Mid"), (None, "High")]

CLEAN_COLUMNS = [
    "customer_id", "gender", "age", "country", "city", "customer_segment", "tenure_months",
    "signup_channel", "contract_type", "monthly_logins", "weekly_active_days", "avg_session_time",
    "features_used", "usage_growth_rate", "last_login_days_ago", "monthly_fee", "total_revenue",
    "payment_method", "payment_failures", "discount_applied", "price_increase_last_3m",
    "support_tickets", "avg_resolution_time", "complaint_type", "has_complaint_was_null",
    "csat_score", "escalations", "email_open_rate", "marketing_click_rate", "nps_score",
    "survey_response", "referral_count", "churn", "signup_date", "tenure_bucket",
    "login_recency_bucket", "revenue_band", "payment_risk_flag", "low_csat_flag", "low_login_flag",
    "inactive_30d_flag", "risk_tier", "revenue_outlier_flag", "customer_status", "tenure_band",
    "tenure_at_churn", "arpu",
]

DIM_CUSTOMER_COLUMNS = [
    "customer_id", "gender", "age", "country", "city", "customer_segment", "signup_channel",
    "contract_type", "payment_method", "signup_date", "tenure_months", "monthly_fee",
    "total_revenue", "discount_applied", "price_increase_last_3m", "churn", "churn_date",
    "customer_status", "arpu",
]

CALENDAR_START = dt.date(2021, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)


def ladder(col: F.Column, steps) -> F.Column:
    """First label whose inclusive upper bound holds the value; the last label otherwise."""
    expr = None
    for bound, label in steps:
        if bound is None:
            return expr.otherwise(F.lit(label)) if expr is not None else F.lit(label)
        expr = F.when(col <= bound, F.lit(label)) if expr is None else expr.when(col <= bound, F.lit(label))
    return expr


def customer_status(churn: F.Column) -> F.Column:
    return F.when(churn == 1, F.lit("Churned")).otherwise(F.lit("Active"))


def rule_risk_tier() -> F.Column:
    """Rule-based risk tier of a cleaned customer, first match wins."""
    tenure, logins = F.col("tenure_months"), F.col("monthly_logins")
    recency, csat, failures = F.col("last_login_days_ago"), F.col("csat_score"), F.col("payment_failures")
    return (
        F.when((tenure <= 6) & ((logins <= 5) | (recency > 30)), "Critical")
        .when((csat <= 2) | (failures >= 1), "High")
        .when(tenure <= 6, "Elevated")
        .otherwise("Baseline")
    )


def clean_rows(current: DataFrame) -> DataFrame:
    """Row-wise cleaning of landed rows: text, flags, buckets, tiers, status (every input column kept)."""
    df = current
    for c in TEXT_COLUMNS:
        df = df.withColumn(c, word_initcap(F.col(c)))
    complaint = F.trim(F.col("complaint_type"))
    no_complaint = complaint.isNull() | (complaint == "")
    df = (
        df.withColumn("discount_applied", yes_flag(F.col("discount_applied")))
        .withColumn("price_increase_last_3m", yes_flag(F.col("price_increase_last_3m")))
        .withColumn("has_complaint_was_null", no_complaint)
        .withColumn("complaint_type", F.when(no_complaint, F.lit("No Complaint")).otherwise(complaint))
        .withColumn("tenure_bucket", ladder(F.col("tenure_months"), TENURE_BUCKETS))
        .withColumn("login_recency_bucket", ladder(F.col("last_login_days_ago"), LOGIN_RECENCY_BUCKETS))
        .withColumn("revenue_band", ladder(F.col("monthly_fee"), REVENUE_BANDS))
        .withColumn("payment_risk_flag", F.col("payment_failures") >= 1)
        .withColumn("low_csat_flag", F.col("csat_score") <= 2)
        .withColumn("low_login_flag", F.col("monthly_logins") <= 5)
        .withColumn("inactive_30d_flag", F.col("last_login_days_ago") > 30)
        .withColumn("risk_tier", rule_risk_tier())
        .withColumn("customer_status", customer_status(F.col("churn")))
        .withColumn("tenure_at_churn", F.when(F.col("churn") == 1, F.col("tenure_months")))
        .withColumn("arpu", F.col("total_revenue").cast("decimal(12,2)"))
    )
    return df.withColumn("tenure_band", F.col("tenure_bucket"))


def clean_subscribers(current: DataFrame) -> DataFrame:
    """Cleaned customer table from the landed current rows (one per customer)."""
    df = clean_rows(current)
    # Interpolated quartiles of revenue over all customers: a one-row aggregate broadcast back.
    quartiles = current.agg(F.percentile(F.col("total_revenue"), F.array(F.lit(0.25), F.lit(0.75))).alias("__q"))
    q1, q3 = F.col("__q")[0], F.col("__q")[1]
    iqr = q3 - q1
    outlier = (F.col("total_revenue") < q1 - F.lit(1.5) * iqr) | (F.col("total_revenue") > q3 + F.lit(1.5) * iqr)
    df = df.crossJoin(F.broadcast(quartiles)).withColumn("revenue_outlier_flag", outlier)
    return df.select(*CLEAN_COLUMNS)


def churn_date(signup: F.Column, tenure: F.Column, churn: F.Column) -> F.Column:
    """Signup plus tenure calendar months (day clamped to month end) for churned customers."""
    return F.when(churn == 1, F.add_months(signup, tenure))


def build_dim_customers(clean: DataFrame) -> DataFrame:
    """Customer dimension: churn date, status and revenue per customer."""
    return clean.select(*dim_customer_columns())


def dim_customer_columns() -> list:
    """Select list of the customer dimension over cleaned rows."""
    return [
        "customer_id", "gender", "age", "country", "city", "customer_segment", "signup_channel",
        "contract_type", "payment_method", "signup_date", "tenure_months",
        F.col("monthly_fee").cast("decimal(10,2)").alias("monthly_fee"),
        F.col("total_revenue").cast("decimal(12,2)").alias("total_revenue"),
        F.coalesce(F.col("discount_applied"), F.lit(False)).alias("discount_applied"),
        F.coalesce(F.col("price_increase_last_3m"), F.lit(False)).alias("price_increase_last_3m"),
        F.col("churn").cast("int").alias("churn"),
        churn_date(F.col("signup_date"), F.col("tenure_months"), F.col("churn")).alias("churn_date"),
        customer_status(F.col("churn")).alias("customer_status"),
        F.round(F.col("total_revenue").cast("decimal(12,2)"), 2).cast("decimal(12,2)").alias("arpu"),
    ]


def build_dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Daily calendar with year, month, month name, quarter, day of week (0 = Sunday) and weekend flag."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date_key")
    )
    dow = F.dayofweek("date_key") - 1
    return days.select(
        "date_key",
        F.year("date_key").alias("year"),
        F.month("date_key").alias("month"),
        F.date_format("date_key", "MMMM").alias("month_name"),
        F.quarter("date_key").alias("quarter"),
        dow.alias("day_of_week"),
        dow.isin(0, 6).alias("is_weekend"),
    )


def usage_engagement_score(clean: DataFrame) -> DataFrame:
    """Engagement 0-100 from the extract's logins, features, session time and recency.

    score = min(logins,30)/30*35 + min(features,20)/20*35 + min(session,120)/120*20
    + (30 - min(recency,30))/30*10.  least() skips nulls, so a null input counts
    as its cap and a null recency gives 0 points; negatives are not clipped.
    The sum is formed exactly as an integer over 60000 before rounding.
    """
    logins = F.coalesce(F.least(F.col("monthly_logins"), F.lit(30)), F.lit(30)).cast("long")
    features = F.coalesce(F.least(F.col("features_used"), F.lit(20)), F.lit(20)).cast("long")
    session = F.coalesce(F.least(F.col("avg_session_time"), F.lit(120)), F.lit(120))
    session_units = (session * F.lit(10000)).cast("decimal(38,0)")
    recency_points = F.coalesce((F.lit(30) - F.least(F.col("last_login_days_ago"), F.lit(30))).cast("long"), F.lit(0))
    numerator = (
        logins * F.lit(70000) + features * F.lit(105000) + recency_points * F.lit(20000)
    ).cast("decimal(38,0)") + session_units
    return clean.select("customer_id", round_div(numerator, F.lit(60000), 2, precision=5).alias("engagement_score"))
