"""Diagnostic questions: engagement, tickets, payments and surveys of churned vs active customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnforge.functions.dates import calendar_month_diff, months_part_of_age
from churnforge.functions.numeric import mean_rounded, pct, round_div
from churnforge.operators.shares import with_share_of_total
from churnforge.plans.stats import churned, count_if, exact_median

def failed() -> F.Column:
    """Payment attempt status is Failed."""
    return F.col("status") == "Failed"


def _status(clean: DataFrame) -> DataFrame:
    return clean.select("customer_id", "customer_status")


def _churned_dim(dim: DataFrame) -> DataFrame:
    return dim.filter((F.col("churn") == 1) & F.col("churn_date").isNotNull()).select("customer_id", "churn_date")


# -- engagement ------------------------------------------------------------

def engagement_by_status(clean_engaged: DataFrame) -> DataFrame:
    """Mean final engagement score of churned vs active customers."""
    return clean_engaged.groupBy("customer_status").agg(
        mean_rounded(F.col("engagement_score"), 2, num_scale=2, precision=10).alias("avg_engagement_score"),
        F.count(F.lit(1)).alias("customers"),
    )


def earliest_band_profile(clean_engaged: DataFrame) -> DataFrame:
    """Profile of churned customers in the two tenure bands where churn starts earliest."""
    churned_rows = clean_engaged.filter(churned())
    bands = (
        churned_rows.filter(F.col("tenure_at_churn").isNotNull())
        .groupBy("tenure_band").agg(F.min("tenure_at_churn").alias("__first"))
        .orderBy(F.col("__first").asc(), F.col("tenure_band").asc_nulls_last())
        .limit(2)
        .select("tenure_band")
    )
    chosen = churned_rows.join(F.broadcast(bands), "tenure_band", "left_semi")
    return chosen.groupBy("tenure_band").agg(
        F.count(F.lit(1)).alias("churned"),
        mean_rounded(F.col("engagement_score"), 2, num_scale=2, precision=10).alias("avg_engagement_score_churned"),
        mean_rounded(F.col("monthly_logins"), 2, precision=10).alias("avg_monthly_logins_churned"),
        mean_rounded(F.col("features_used"), 2, precision=10).alias("avg_features_used_churned"),
        mean_rounded(F.col("support_tickets"), 2, precision=10).alias("avg_tickets_churned"),
        mean_rounded(F.col("csat_score"), 2, num_scale=1, precision=10).alias("avg_csat_churned"),
    )


def base_profile_by_churn(clean_engaged: DataFrame) -> DataFrame:
    """Average engagement, tickets and failures over the base, churned and retained (one scan)."""
    populations = [("all", F.lit(True)), ("churned", F.col("churn") == 1), ("retained", F.col("churn") == 0)]
    aggs = []
    for name, cond in populations:
        aggs += [
            mean_rounded(F.when(cond, F.col("engagement_score")), 2, num_scale=2, precision=10).alias(f"{name}_eng"),
            mean_rounded(F.when(cond, F.col("support_tickets")), 2, precision=10).alias(f"{name}_tickets"),
            mean_rounded(F.when(cond, F.col("payment_failures")), 2, precision=10).alias(f"{name}_failures"),
        ]
    aggs += [
        exact_median(F.col("engagement_score"), 2, 2, 10).alias("all_median"),
        pct(count_if(F.col("payment_failures") > 0), F.count(F.lit(1))).alias("all_any_failure"),
    ]
    one = clean_engaged.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("population"),
            F.col(f"{name}_eng").alias("avg_engagement_score"),
            (F.col("all_median") if name == "all" else F.lit(None).cast("decimal(10,2)")).alias("median_engagement_score"),
            F.col(f"{name}_tickets").alias("avg_support_tickets"),
            F.col(f"{name}_failures").alias("avg_payment_failures"),
            (F.col("all_any_failure") if name == "all" else F.lit(None).cast("decimal(10,2)")).alias(
                "pct_customers_with_any_failure"
            ),
        )
        for name, _ in populations
    ])
    return one.select(F.explode(rows).alias("r")).select("r.*")


def engagement_before_churn(engagement_monthly: DataFrame, dim: DataFrame) -> DataFrame:
    """Mean monthly engagement of churned customers by usage month and churn date."""
    joined = engagement_monthly.join(_churned_dim(dim), "customer_id")
    return joined.groupBy("usage_month", "churn_date").agg(
        mean_rounded(F.col("engagement_score"), 2, num_scale=2, precision=10).alias("avg_engagement_score"),
        F.count_distinct("customer_id").alias("customers"),
    ).select(
        "usage_month", "churn_date",
        calendar_month_diff(F.col("churn_date"), F.col("usage_month")).cast("int").alias("months_before_churn"),
        "avg_engagement_score", "customers",
    )


def engagement_drop_customers(engagement_monthly: DataFrame, clean: DataFrame) -> DataFrame:
    """Customers by status whose latest monthly engagement is at least 30% below their first."""
    per_customer = engagement_monthly.groupBy("customer_id").agg(
        F.min_by("engagement_score", "usage_month").alias("first"),
        F.max_by("engagement_score", "usage_month").alias("latest"),
    )
    # (latest - first) / first <= -0.30  <=>  latest <= 0.7 * first, for first > 0 (exact decimals).
    dropped = per_customer.filter((F.col("first") > 0) & (F.col("latest") * 10 <= F.col("first") * 7))
    return dropped.join(_status(clean), "customer_id").groupBy("customer_status").agg(
        F.count(F.lit(1)).alias("customers_with_engagement_drop")
    )


def usage_last_3_months(usage_monthly: DataFrame, dim: DataFrame) -> DataFrame:
    """Mean logins, features and recency in each customer's last three usage months, by churn."""
    joined = usage_monthly.join(dim.select("customer_id", "churn", "churn_date"), "customer_id")
    kept = joined.filter((F.col("churn") != 1) | (F.col("usage_month") <= F.col("churn_date")))
    w = Window.partitionBy("customer_id").orderBy(F.col("usage_month").desc())
    last3 = kept.withColumn("months_back", F.row_number().over(w)).filter(F.col("months_back") <= 3)
    return last3.groupBy("churn", "months_back").agg(
        mean_rounded(F.col("monthly_logins"), 2).alias("avg_monthly_logins"),
        mean_rounded(F.col("features_used"), 2).alias("avg_features_used"),
        mean_rounded(F.col("last_login_days_ago"), 2).alias("avg_last_login_days_ago"),
    ).select(F.col("churn").cast("int"), F.col("months_back").cast("int"), "avg_monthly_logins",
             "avg_features_used", "avg_last_login_days_ago")


def login_decline_before_churn(usage_monthly: DataFrame, dim: DataFrame) -> DataFrame:
    """Mean monthly logins of churned customers by months before churn (months part of the age, capped at 12)."""
    joined = usage_monthly.join(_churned_dim(dim), "customer_id").filter(F.col("usage_month") <= F.col("churn_date"))
    months = F.least(F.lit(12), months_part_of_age(F.col("churn_date"), F.col("usage_month"))).cast("int")
    return joined.groupBy(months.alias("months_before_churn")).agg(
        mean_rounded(F.col("monthly_logins"), 2).alias("avg_logins"),
        F.count(F.lit(1)).alias("data_points"),
    )


# -- tickets ---------------------------------------------------------------

def ticket_stats_by_status(tickets: DataFrame, clean: DataFrame) -> DataFrame:
    """Ticket volume, escalation rate and resolution time by customer status."""
    joined = tickets.join(_status(clean), "customer_id")
    agg = joined.groupBy("customer_status").agg(
        F.count_distinct("ticket_id").alias("total_tickets"),
        F.count_distinct("customer_id").alias("customers_with_tickets"),
        count_if(F.col("escalated")).alias("__escalated"),
        mean_rounded(F.col("resolution_time_hours"), 2, num_scale=2, precision=10).alias("avg_resolution_hours"),
    )
    return agg.select(
        "customer_status", "total_tickets", "customers_with_tickets",
        round_div(F.col("total_tickets"), F.col("customers_with_tickets"), 2).alias("avg_tickets_per_customer"),
        pct(F.col("__escalated"), F.col("total_tickets")).alias("escalation_rate_pct"),
        "avg_resolution_hours",
    )


def churned_complaint_themes(tickets: DataFrame, clean: DataFrame, themes: DataFrame) -> DataFrame:
    """Themes of churned customers' tickets with counts and share."""
    churned_rows = clean.filter(churned()).select("customer_id")
    themed = tickets.filter(F.col("theme_id").isNotNull()).join(churned_rows, "customer_id", "left_semi")
    grouped = themed.join(themes.select("theme_id", "theme_name"), "theme_id").groupBy("theme_name").agg(
        F.count(F.lit(1)).alias("ticket_count")
    )
    return with_share_of_total(grouped, "ticket_count", "pct_of_churned_tickets")


def tickets_before_churn(tickets: DataFrame, dim: DataFrame) -> DataFrame:
    """Churned customers with tickets in the 90 days up to churn, and those tickets."""
    joined = tickets.join(_churned_dim(dim), "customer_id").filter(
        F.col("ticket_date").between(F.date_sub(F.col("churn_date"), 90), F.col("churn_date"))
    )
    return joined.agg(
        F.count_distinct("customer_id").alias("customers_with_pre_churn_tickets"),
        F.count(F.lit(1)).alias("tickets_in_last_90_days"),
    )


def theme_churn_rank(tickets: DataFrame, clean: DataFrame, themes: DataFrame) -> DataFrame:
    """Themes ranked by the churn rate of the customers who raised them."""
    joined = tickets.filter(F.col("theme_id").isNotNull()).join(_status(clean), "customer_id")
    agg = joined.groupBy("theme_id").agg(
        F.count_distinct("customer_id").alias("customers_with_ticket_type"),
        F.count_distinct(F.when(churned(), F.col("customer_id"))).alias("of_which_churned"),
    )
    rate = F.col("of_which_churned") / F.col("customers_with_ticket_type")
    ranked = agg.withColumn("__rate", rate).join(themes, "theme_id")
    # One row per theme: the rank runs over the grouped result.
    ranked = ranked.withColumn("risk_rank", F.rank().over(Window.orderBy(F.col("__rate").desc())))
    return ranked.select(
        "theme_group", "theme_name", "customers_with_ticket_type", "of_which_churned",
        pct(F.col("of_which_churned"), F.col("customers_with_ticket_type")).alias("churn_rate_among_ticket_holders"),
        F.col("risk_rank").cast("int"),
    )


def location_ticket_profile(clean: DataFrame, tickets: DataFrame, min_customers: int = 20) -> DataFrame:
    """Per country and city with enough customers: tickets, churn rate and most common complaint type."""
    per_customer = tickets.groupBy("customer_id").agg(F.count(F.lit(1)).alias("__tickets"))
    base = clean.select("customer_id", "country", "city", "customer_status").join(per_customer, "customer_id", "left")
    loc = base.groupBy("country", "city").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.coalesce(F.sum("__tickets"), F.lit(0)).cast("long").alias("total_tickets"),
        count_if(churned()).alias("__churned"),
    ).filter(F.col("customer_count") >= min_customers)
    typed = tickets.filter(F.col("complaint_type").isNotNull()).join(
        clean.select("customer_id", "country", "city"), "customer_id"
    )
    modes = typed.groupBy(F.col("country").alias("m_country"), F.col("city").alias("m_city")).agg(
        F.mode("complaint_type", True).alias("most_common_complaint_type")
    )
    cond = F.col("country").eqNullSafe(F.col("m_country")) & F.col("city").eqNullSafe(F.col("m_city"))
    joined = loc.join(modes, cond, "left")
    return joined.select(
        "country", "city", "customer_count", "total_tickets",
        round_div(F.col("total_tickets"), F.col("customer_count"), 2).alias("tickets_per_customer"),
        pct(F.col("__churned"), F.col("customer_count")).alias("churn_rate_pct"),
        "most_common_complaint_type",
    )


# -- payments --------------------------------------------------------------

def payment_failure_rate_by_status(payments: DataFrame, clean: DataFrame) -> DataFrame:
    """Attempt failure rate of churned vs active customers."""
    agg = payments.join(_status(clean), "customer_id").groupBy("customer_status").agg(
        F.count(F.lit(1)).alias("total_attempts"), count_if(failed()).alias("failed_attempts")
    )
    return agg.withColumn("failure_rate_pct", pct(F.col("failed_attempts"), F.col("total_attempts")))


# Failure timing windows: (days before churn at most, label); older failures take the last label.
FAILURE_WINDOWS = [
    (30, "1. Within last 30 days"),
    (90, "2. 31-90 days before"),
    (180, "3. 91-180 days before"),
]
FAILURE_WINDOW_OLDEST = "4. 180+ days before"


def failure_timing_windows(payments: DataFrame, dim: DataFrame) -> DataFrame:
    """Failed payments of churned customers by how long before churn they happened."""
    joined = payments.filter(failed()).join(_churned_dim(dim), "customer_id")
    d = F.datediff(F.col("churn_date"), F.col("payment_date"))
    label = None
    for bound, name in FAILURE_WINDOWS:
        label = F.when(d <= bound, name) if label is None else label.when(d <= bound, name)
    label = label.otherwise(FAILURE_WINDOW_OLDEST)
    recent = joined.withColumn("__d", d).filter(F.col("__d") >= 0)
    return recent.groupBy(label.alias("failure_window")).agg(
        F.count(F.lit(1)).alias("failed_payment_count"),
        F.count_distinct("customer_id").alias("distinct_customers"),
        mean_rounded(F.col("__d"), 1, precision=10).alias("avg_days_before_churn"),
    )


def failure_contribution_by_status(payments: DataFrame, clean: DataFrame) -> DataFrame:
    """Attempts, failures and share of paying customers with any failure, by status."""
    agg = payments.join(_status(clean), "customer_id").groupBy("customer_status").agg(
        F.count(F.lit(1)).alias("total_payment_attempts"),
        count_if(failed()).alias("failed_attempts"),
        F.count_distinct("customer_id").alias("distinct_customers"),
        F.count_distinct(F.when(failed(), F.col("customer_id"))).alias("customers_with_at_least_one_failure"),
    )
    return agg.select(
        "customer_status", "total_payment_attempts", "failed_attempts",
        pct(F.col("failed_attempts"), F.col("total_payment_attempts")).alias("failure_rate_pct"),
        "distinct_customers", "customers_with_at_least_one_failure",
        pct(F.col("customers_with_at_least_one_failure"), F.col("distinct_customers")).alias("pct_customers_with_failure"),
    )


def last_failure_to_churn(payments: DataFrame, dim: DataFrame) -> DataFrame:
    """Days from each churned customer's last failed payment to churn."""
    churned_rows = dim.filter(F.col("churn") == 1).select("customer_id", "churn_date")
    last = payments.filter(failed()).groupBy("customer_id").agg(F.max("payment_date").alias("last_failed_payment_date"))
    joined = last.join(churned_rows, "customer_id")
    return joined.select(
        "customer_id", "last_failed_payment_date", "churn_date",
        F.datediff(F.col("churn_date"), F.col("last_failed_payment_date")).alias("days_between_failure_and_churn"),
    )


def late_failure_share(payments: DataFrame, dim: DataFrame) -> DataFrame:
    """Share of churned customers with a failed payment in the 30 days up to churn."""
    churned_rows = dim.filter(F.col("churn") == 1).select("customer_id", "churn_date")
    late = (
        payments.filter(failed()).join(churned_rows, "customer_id")
        .filter(F.col("payment_date").between(F.date_sub(F.col("churn_date"), 30), F.col("churn_date")))
        .select("customer_id").distinct()
    )
    total = churned_rows.agg(F.count(F.lit(1)).alias("total_churned"))
    with_late = late.agg(F.count(F.lit(1)).alias("churned_with_late_failure"))
    return total.crossJoin(with_late).withColumn(
        "pct_churned_with_late_payment_failure", pct(F.col("churned_with_late_failure"), F.col("total_churned"))
    )


# -- surveys ---------------------------------------------------------------

def survey_scores_by_status(surveys: DataFrame, clean: DataFrame) -> DataFrame:
    """Answer counts and mean CSAT / NPS by status."""
    return surveys.join(_status(clean), "customer_id").groupBy("customer_status").agg(
        F.count(F.lit(1)).alias("survey_responses"),
        mean_rounded(F.col("csat_score"), 2, num_scale=1, precision=10).alias("avg_csat_score"),
        mean_rounded(F.col("nps_score"), 2, precision=10).alias("avg_nps_score"),
    )


def survey_response_mix_churned(surveys: DataFrame, clean: DataFrame) -> DataFrame:
    """Mix of survey response labels of churned customers."""
    churned_rows = clean.filter(churned()).select("customer_id")
    grouped = surveys.join(churned_rows, "customer_id", "left_semi").groupBy("survey_response").agg(
        F.count(F.lit(1)).alias("responses")
    )
    return with_share_of_total(grouped, "responses", "pct_of_churned_responses")


def last_survey_to_churn(surveys: DataFrame, dim: DataFrame) -> DataFrame:
    """Days from each churned customer's last survey answer to churn."""
    churned_rows = dim.filter(F.col("churn") == 1).select("customer_id", "churn_date")
    last = surveys.groupBy("customer_id").agg(F.max("survey_date").alias("last_survey_date"))
    return last.join(churned_rows, "customer_id").select(
        "customer_id", "last_survey_date", "churn_date",
        F.datediff(F.col("churn_date"), F.col("last_survey_date")).alias("days_between_survey_and_churn"),
    )


# -- driver comparison -------------------------------------------------------

# Drivers compared between churned and retained: (label, column, decimal places of the column).
DRIVERS = [
    ("ARPU (price)", "arpu", 2),
    ("Engagement score", "engagement_score", 2),
    ("Support tickets", "support_tickets", 0),
    ("CSAT score", "csat_score", 1),
]
FAILED_PAYMENT_DRIVER = "% customers with a failed payment"


def _mean_gap(col: str, scale: int) -> tuple[F.Column, F.Column, F.Column]:
    """Rounded churned mean, rounded retained mean and the exactly rounded gap of their unrounded values."""
    c = F.col(col)
    count = lambda churned: F.count(F.when(F.col("churn") == churned, c)).cast("decimal(18,0)")
    sc, nc = F.sum(F.when(F.col("churn") == 1, c)), count(1)
    sr, nr = F.sum(F.when(F.col("churn") == 0, c)), count(0)
    unit = 10**scale
    churned_rows = round_div(sc, nc, 2, num_scale=scale)
    retained = round_div(sr, nr, 2, num_scale=scale)
    # sc/nc - sr/nr = (sc*nr - sr*nc) / (nc*nr)
    num = ((sc * F.lit(unit)).cast("decimal(38,0)") * nr - (sr * F.lit(unit)).cast("decimal(38,0)") * nc)
    gap = round_div(num, nc * nr * F.lit(unit), 2)
    return churned_rows, retained, gap


def churn_driver_gaps(clean_engaged: DataFrame, payments: DataFrame) -> DataFrame:
    """Five drivers compared between churned and retained customers, ordered by absolute gap."""
    aggs = []
    for i, (_, col, scale) in enumerate(DRIVERS):
        c, r, g = _mean_gap(col, scale)
        aggs += [c.alias(f"c{i}"), r.alias(f"r{i}"), g.alias(f"g{i}")]
    means = clean_engaged.agg(*aggs)
    failures = failure_contribution_by_status(payments, clean_engaged).agg(
        F.max(F.when(F.col("customer_status") == "Churned", F.col("pct_customers_with_failure"))).alias("fc"),
        F.max(F.when(F.col("customer_status") == "Active", F.col("pct_customers_with_failure"))).alias("fr"),
    )
    rows = [
        F.struct(F.lit(label).alias("driver"), F.col(f"c{i}").alias("avg_value_churned"),
                 F.col(f"r{i}").alias("avg_value_retained"), F.col(f"g{i}").alias("gap"))
        for i, (label, _, _) in enumerate(DRIVERS)
    ]
    rows.append(F.struct(
        F.lit(FAILED_PAYMENT_DRIVER).alias("driver"),
        F.col("fc").cast("decimal(20,2)").alias("avg_value_churned"),
        F.col("fr").cast("decimal(20,2)").alias("avg_value_retained"),
        (F.col("fc") - F.col("fr")).cast("decimal(20,2)").alias("gap"),
    ))
    table = means.crossJoin(failures).select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    # Five rows: the rank runs over them only.
    return table.withColumn("gap_rank", F.rank().over(Window.orderBy(F.abs(F.col("gap")).desc_nulls_last())).cast("int"))
