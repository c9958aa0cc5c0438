"""Aggregate expressions shared by the analytic questions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge.functions.numeric import mean_rounded, pct, round_half_away

def churned() -> Column:
    """Customer status is Churned."""
    return F.col("customer_status") == "Churned"


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true (null counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def exact_median(col: Column, scale: int = 0, out_scale: int = 2, precision: int = 20) -> Column:
    """Interpolated median of values with ``scale`` decimals, exact, rounded half away from zero.

    Values are scaled to integers first so the interpolated middle is a whole
    or half unit, which a double holds exactly.
    """
    scaled = (col * F.lit(10**scale)).cast("long") if scale else col.cast("long")
    mid = F.percentile(scaled, F.lit(0.5)).cast("decimal(38,1)")
    value = mid * F.lit(Decimal(1).scaleb(-scale)) if scale else mid
    return F.round(value, out_scale).cast(f"decimal({precision},{out_scale})")


def churn_counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("total_customers"), count_if(churned()).alias("churned")]


def churn_rate_by(clean: DataFrame, cols: list[str]) -> DataFrame:
    """Customers, churned customers and churn rate (percent) per group of ``cols``."""
    grouped = clean.groupBy(*cols).agg(*churn_counts())
    return grouped.withColumn("churn_rate_pct", pct(F.col("churned"), F.col("total_customers")))


def summary_stats(col: str, prefix: str, scale: int = 0) -> list[Column]:
    """Mean, interpolated median, min, max and sample stddev of an integer/decimal column, rounded to 2."""
    c = F.col(col)
    return [
        mean_rounded(c, 2, num_scale=scale).alias(f"avg_{prefix}"),
        exact_median(c, scale).alias(f"median_{prefix}"),
        round_half_away(F.min(c), 2).alias(f"min_{prefix}"),
        round_half_away(F.max(c), 2).alias(f"max_{prefix}"),
        round_half_away(F.stddev_samp(c.cast("double")), 2).alias(f"stddev_{prefix}"),
    ]
