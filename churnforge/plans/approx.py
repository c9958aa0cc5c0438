"""Approximate usage statistics for the largest feed.

Sketches merge map-side and across partitions, so a hot customer-month
with thousands of seats costs one small sketch per task instead of a
shuffle of every (seat, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 12
QUANTILE_ACCURACY = 10_000


def approx_distinct_active_seats(usage_raw: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct active seats per customer and month (HLL sketch; exact for small counts)."""
    active_rows = usage_raw.filter(F.col("login_count") > 0)
    return active_rows.groupBy("customer_id", F.trunc("usage_date", "MM").alias("usage_month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("seat_id", lg_k)).alias("active_seats")
    )


def active_seat_sketches(usage_raw: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Mergeable seat sketches per customer and month, for incremental or rolled-up counts."""
    active_rows = usage_raw.filter(F.col("login_count") > 0)
    return active_rows.groupBy("customer_id", F.trunc("usage_date", "MM").alias("usage_month")).agg(
        F.hll_sketch_agg("seat_id", lg_k).alias("seat_sketch")
    )


def approx_session_quantiles(usage_current: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, p90 and p99 of daily session minutes per month, with exact seat-day counts."""
    rows = usage_current.filter(F.col("session_duration").isNotNull())
    agg = rows.groupBy(F.trunc("usage_date", "MM").alias("usage_month")).agg(
        F.count(F.lit(1)).alias("seat_days"),
        F.percentile_approx("session_duration", [0.5, 0.9, 0.99], accuracy).alias("__q"),
    )
    return agg.select(
        "usage_month", "seat_days",
        F.col("__q")[0].alias("p50_session_minutes"),
        F.col("__q")[1].alias("p90_session_minutes"),
        F.col("__q")[2].alias("p99_session_minutes"),
    )
