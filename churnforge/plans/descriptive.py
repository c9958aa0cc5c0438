"""Descriptive churn questions over the cleaned customers and the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnforge.functions.numeric import mean_rounded, pct, round_div, round_half_away
from churnforge.operators.ranking import with_ntile
from churnforge.operators.shares import with_running_share, with_share_of_total
from churnforge.plans.stats import churned, churn_rate_by, count_if, exact_median, summary_stats


def churn_rate(clean: DataFrame) -> DataFrame:
    """Overall churn: total, churned and active customers and the churn rate in percent."""
    agg = clean.agg(F.count(F.lit(1)).alias("total_customers"), count_if(churned()).alias("churned_customers"))
    return agg.select(
        "total_customers",
        "churned_customers",
        (F.col("total_customers") - F.col("churned_customers")).alias("active_customers"),
        pct(F.col("churned_customers"), F.col("total_customers")).alias("churn_rate_pct"),
    )


def cohort_churn(clean: DataFrame) -> DataFrame:
    """Churn rate of each monthly signup cohort."""
    grouped = clean.groupBy(F.trunc("signup_date", "MM").alias("signup_cohort")).agg(
        F.count(F.lit(1)).alias("cohort_size"), count_if(churned()).alias("churned")
    )
    return grouped.withColumn("cohort_churn_rate_pct", pct(F.col("churned"), F.col("cohort_size")))


def churn_by_month(dim: DataFrame) -> DataFrame:
    """Customers lost in each calendar month."""
    churned_rows = dim.filter(F.col("churn_date").isNotNull() & (F.col("customer_status") == "Churned"))
    return churned_rows.groupBy(F.trunc("churn_date", "MM").alias("churn_month")).agg(
        F.count(F.lit(1)).alias("customers_churned")
    )


def churn_by_contract_type(clean: DataFrame) -> DataFrame:
    return churn_rate_by(clean, ["contract_type"]).select("contract_type", "total_customers", "churned", "churn_rate_pct")


def churn_by_risk_tier(clean: DataFrame) -> DataFrame:
    return churn_rate_by(clean, ["risk_tier"]).select("risk_tier", "total_customers", "churned", "churn_rate_pct")


def churn_by_contract_and_tenure(clean: DataFrame) -> DataFrame:
    return churn_rate_by(clean, ["contract_type", "tenure_bucket"]).select(
        "contract_type", "tenure_bucket", "total_customers", "churn_rate_pct"
    )


def arpu_stats_by_status(clean: DataFrame) -> DataFrame:
    """Revenue-per-customer mean, median, min, max and sample stddev by status."""
    return clean.groupBy("customer_status").agg(F.count(F.lit(1)).alias("customers"), *summary_stats("arpu", "arpu", 2))


def fee_by_status(clean: DataFrame) -> DataFrame:
    """Monthly fee statistics of churned (1) versus retained (0) customers."""
    return clean.groupBy("churn").agg(F.count(F.lit(1)).alias("customers"), *summary_stats("monthly_fee", "fee"))


# Revenue bands of the arpu distribution (labels use an en dash, U+2013).
ARPU_BANDS = [(20, "Under $20"), (40, "$20–$39.99"), (60, "$40–$59.99")]
ARPU_BAND_TOP = "$60+"


def arpu_band(col: F.Column) -> F.Column:
    expr = None
    for bound, label in ARPU_BANDS:
        expr = F.when(col < bound, label) if expr is None else expr.when(col < bound, label)
    return expr.otherwise(ARPU_BAND_TOP)


def arpu_band_by_status(clean: DataFrame) -> DataFrame:
    """Customers per revenue band and status."""
    return clean.groupBy(arpu_band(F.col("arpu")).alias("arpu_band"), "customer_status").agg(
        F.count(F.lit(1)).alias("customers")
    )


def lost_mrr_by_contract(clean: DataFrame) -> DataFrame:
    """Churned customers, total and average revenue lost per contract type."""
    return clean.filter(churned()).groupBy("contract_type").agg(
        F.count(F.lit(1)).alias("churned_customers"),
        F.sum("arpu").cast("decimal(22,2)").alias("total_lost_mrr"),
        mean_rounded(F.col("arpu"), 2, num_scale=2).alias("avg_arpu_lost"),
    )


def tenure_at_churn_distribution(clean: DataFrame) -> DataFrame:
    """Churned customers per tenure bucket with share and cumulative share (buckets by smallest tenure)."""
    grouped = clean.filter(churned()).groupBy("tenure_bucket").agg(
        F.count(F.lit(1)).alias("churned_customers"), F.min("tenure_months").alias("__min_tenure")
    )
    shared = with_share_of_total(grouped, "churned_customers", "pct_of_all_churn")
    running = with_running_share(
        shared, "churned_customers", [F.col("__min_tenure").asc_nulls_last()], "cumulative_pct", frame="range"
    )
    return running.select("tenure_bucket", "churned_customers", "pct_of_all_churn", "cumulative_pct")


def tenure_at_churn_summary(clean: DataFrame) -> DataFrame:
    """Average and median tenure at churn, one decimal."""
    churned_rows = clean.filter(churned())
    return churned_rows.agg(
        mean_rounded(F.col("tenure_months"), 1, precision=10).alias("avg_tenure_at_churn"),
        exact_median(F.col("tenure_months"), 0, 1, 10).alias("median_tenure_at_churn"),
    )


def early_churn_share(clean: DataFrame) -> DataFrame:
    """Churned within six months of tenure and their share of all churn."""
    churned_rows = clean.filter(churned())
    agg = churned_rows.agg(count_if(F.col("tenure_months") <= 6).alias("churned_within_6mo"), F.count(F.lit(1)).alias("total_churned"))
    return agg.withColumn("pct_early_churn", pct(F.col("churned_within_6mo"), F.col("total_churned")))


def arpu_churned_vs_retained(clean: DataFrame) -> DataFrame:
    """Revenue per customer of churned vs retained, with median minus mean."""
    mean = F.sum("arpu") / F.count("arpu")
    agg = clean.groupBy("churn").agg(
        F.count(F.lit(1)).alias("customer_count"),
        mean_rounded(F.col("arpu"), 2, num_scale=2).alias("avg_arpu"),
        exact_median(F.col("arpu"), 2).alias("median_arpu"),
        round_half_away(F.stddev_samp(F.col("arpu").cast("double")), 2).alias("arpu_stddev"),
        F.percentile((F.col("arpu") * 100).cast("long"), F.lit(0.5)).alias("__median_cents"),
        F.sum("arpu").alias("__sum"),
        F.count("arpu").alias("__n"),
    )
    # median - mean = (median_cents * n / 100 - sum) / n, formed exactly.
    median_cents = F.col("__median_cents").cast("decimal(38,1)")
    diff_num = median_cents * F.col("__n") - F.col("__sum") * F.lit(100)
    skew = round_div(diff_num * F.lit(10), F.col("__n") * F.lit(1000), 2, precision=20)
    return agg.select("churn", "customer_count", "avg_arpu", "median_arpu", "arpu_stddev",
                      skew.alias("median_minus_mean_skew_check"))


def arpu_quintile_churn(clean: DataFrame) -> DataFrame:
    """Churn rate across five equal-count revenue quintiles (arpu ascending, nulls last, then customer)."""
    order = [F.col("arpu").asc_nulls_last(), F.col("customer_id").asc()]
    ranked = with_ntile(clean.select("customer_id", "arpu", "churn"), order, 5, "arpu_quintile")
    agg = ranked.groupBy("arpu_quintile").agg(
        F.min("arpu").alias("min_arpu"),
        F.max("arpu").alias("max_arpu"),
        F.count(F.lit(1)).alias("total_customers"),
        count_if(F.col("churn") == 1).alias("churned_customers"),
    )
    return agg.withColumn("churn_rate_pct", pct(F.col("churned_customers"), F.col("total_customers")))


# Monthly fee buckets: (exclusive upper bound, label); the last label takes the rest and nulls.
FEE_BUCKETS = [
    (20, "1. Low ($0-19.99)"),
    (40, "2. Mid-Low ($20-39.99)"),
    (60, "3. Mid ($40-59.99)"),
    (80, "4. Mid-High ($60-79.99)"),
]
FEE_BUCKET_TOP = "5. High ($80+)"


def fee_bucket(col: F.Column) -> F.Column:
    expr = None
    for bound, label in FEE_BUCKETS:
        expr = F.when(col < bound, label) if expr is None else expr.when(col < bound, label)
    return expr.otherwise(FEE_BUCKET_TOP)


def churn_by_fee_bucket(clean: DataFrame) -> DataFrame:
    """Churn rate and mean fee in five monthly-fee buckets."""
    agg = clean.groupBy(fee_bucket(F.col("monthly_fee")).alias("arpu_bucket")).agg(
        F.count(F.lit(1)).alias("total_customers"),
        count_if(F.col("churn") == 1).alias("churned_customers"),
        mean_rounded(F.col("monthly_fee"), 2).alias("avg_arpu_in_bucket"),
    )
    return agg.select("arpu_bucket", "total_customers", "churned_customers",
                      pct(F.col("churned_customers"), F.col("total_customers")).alias("churn_rate_pct"),
                      "avg_arpu_in_bucket")


def early_churn_by_month(clean: DataFrame) -> DataFrame:
    """Churned customers per tenure month within the first six months, share among early churners."""
    early = clean.filter(churned() & (F.col("tenure_months") <= 6))
    grouped = early.groupBy(F.col("tenure_months").alias("tenure_month")).agg(F.count(F.lit(1)).alias("churned_customers"))
    return with_share_of_total(grouped, "churned_customers", "pct_of_total_churn")


# Grouping sets of the base distribution: (label, grouping columns).
BASE_SETS = [
    ("segment", ["customer_segment"]),
    ("gender", ["gender"]),
    ("country", ["country"]),
    ("country_city", ["country", "city"]),
]


def base_distribution_sets(clean: DataFrame) -> DataFrame:
    """Customer counts by segment, gender, country and country+city in one result, with shares.

    One scan and one aggregation: each customer is expanded to one row per
    grouping set (a set label plus the set's columns, others null), so a
    null data value still forms its own group, then grouped once.
    """
    dims = ["customer_segment", "gender", "country", "city"]
    sets = F.array(*[
        F.struct(F.lit(label).alias("grouping_set"),
                 *[(F.col(d) if d in cols else F.lit(None).cast("string")).alias(d) for d in dims])
        for label, cols in BASE_SETS
    ])
    expanded = clean.select(F.explode(sets).alias("s")).select("s.*")
    grouped = expanded.groupBy("grouping_set", *dims).agg(F.count(F.lit(1)).alias("customer_count"))
    return with_share_of_total(grouped, "customer_count", "pct_of_total_base")


def arpu_by_segment_rank(clean: DataFrame) -> DataFrame:
    """Revenue per customer statistics per segment, ranked by unrounded mean."""
    agg = clean.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        mean_rounded(F.col("arpu"), 2, num_scale=2).alias("avg_arpu"),
        exact_median(F.col("arpu"), 2).alias("median_arpu"),
        round_half_away(F.stddev_samp(F.col("arpu").cast("double")), 2).alias("arpu_stddev"),
        round_half_away(F.min("arpu"), 2).alias("min_arpu"),
        round_half_away(F.max("arpu"), 2).alias("max_arpu"),
        (F.sum("arpu") / F.count("arpu")).alias("__mean"),
    )
    # One row per segment: the ranking window runs over the grouped result only.
    ranked = agg.withColumn("segment_arpu_rank", F.rank().over(Window.orderBy(F.col("__mean").desc_nulls_last())))
    return ranked.drop("__mean")


def revenue_concentration(clean: DataFrame) -> DataFrame:
    """Revenue share, cumulative share (ties together) and rank per segment."""
    grouped = clean.groupBy("customer_segment").agg(F.sum("total_revenue").cast("long").alias("segment_revenue"))
    order = [F.col("segment_revenue").desc_nulls_last()]
    shared = with_share_of_total(grouped, "segment_revenue", "pct_of_total_revenue")
    running = with_running_share(shared, "segment_revenue", order, "cumulative_pct_of_revenue", frame="range")
    return running.withColumn("revenue_rank", F.rank().over(Window.orderBy(*order)))


def cities_per_country(clean: DataFrame) -> DataFrame:
    """Distinct cities per country and whether every country has the same number."""
    grouped = clean.groupBy("country").agg(
        F.count_distinct("city").alias("distinct_cities"), F.count(F.lit(1)).alias("customers")
    )
    bounds = grouped.agg(F.min("distinct_cities").alias("__lo"), F.max("distinct_cities").alias("__hi"))
    return grouped.crossJoin(F.broadcast(bounds)).select(
        "country", "distinct_cities", "customers", (F.col("__lo") == F.col("__hi")).alias("all_equal")
    )
