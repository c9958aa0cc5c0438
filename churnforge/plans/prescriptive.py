"""Prescriptive questions: which interventions, for whom, and at what return."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnforge.functions.numeric import pct, round_div
from churnforge.operators.ranking import rank_within_top, rows_ranked_at_most
from churnforge.plans.predictive import scored_active
from churnforge.plans.snapshot import AS_OF
from churnforge.plans.stats import churned, count_if

def active() -> F.Column:
    """Customer status is Active."""
    return F.col("customer_status") == "Active"

# Interventions per driver; the relative gap decides their priority.
ENGAGEMENT_INTERVENTION = ("Engagement score", "Customer Retention Engagement Programs")
CSAT_INTERVENTION = ("CSAT score", "Proactive support outreach")
TICKETS_INTERVENTION = ("Support tickets", "Proactive support outreach")
BILLING_INTERVENTION = (
    "% customers with a failed payment",
    "Reduce Billing Friction Through Dunning and Timely Card-Update Reminders",
)


def _gap_row(label, action, col: str, scale: int, retained_minus_churned: bool) -> F.Column:
    c = F.col(col)
    count = lambda churned: F.count(F.when(F.col("churn") == churned, c)).cast("decimal(18,0)")
    sc, nc = F.sum(F.when(F.col("churn") == 1, c)), count(1)
    sr, nr = F.sum(F.when(F.col("churn") == 0, c)), count(0)
    unit = F.lit(10**scale)
    s_c, s_r = (sc * unit).cast("decimal(38,0)"), (sr * unit).cast("decimal(38,0)")
    # raw = mean_R - mean_C = (sR*nC - sC*nR) / (nR*nC); pct = 100 * raw / mean_R = 100*(sR*nC - sC*nR) / (nC*sR)
    num = s_r * nc - s_c * nr
    if not retained_minus_churned:
        num = -num
    raw = round_div(num, nr * nc * unit, 2)
    rel = F.when(s_r != 0, round_div(num * F.lit(100), F.abs(s_r) * nc, 2) * F.signum(s_r).cast("decimal(1,0)"))
    return F.struct(
        F.lit(label).alias("driver"), F.lit(action).alias("recommended_intervention"),
        raw.cast("decimal(20,2)").alias("raw_gap"), rel.cast("decimal(20,2)").alias("pct_gap_vs_retained"),
    )


def intervention_priorities(clean_engaged: DataFrame, failed_payment_gap: Decimal = Decimal("9.62"),
                            failed_payment_base: Decimal = Decimal("38.18")) -> DataFrame:
    """Four retention interventions ranked by the relative churned-vs-retained gap of their driver."""
    gap_cents = int(failed_payment_gap * 100)
    base_cents = int(failed_payment_base * 100)
    billing = F.struct(
        F.lit(BILLING_INTERVENTION[0]).alias("driver"), F.lit(BILLING_INTERVENTION[1]).alias("recommended_intervention"),
        F.lit(failed_payment_gap).cast("decimal(20,2)").alias("raw_gap"),
        round_div(F.lit(gap_cents * 100), F.lit(base_cents), 2).alias("pct_gap_vs_retained"),
    )
    rows = clean_engaged.agg(F.array(
        _gap_row(*ENGAGEMENT_INTERVENTION, "engagement_score", 2, True),
        _gap_row(*CSAT_INTERVENTION, "csat_score", 1, True),
        _gap_row(*TICKETS_INTERVENTION, "support_tickets", 0, False),
        billing,
    ).alias("rows"))
    table = rows.select(F.explode("rows").alias("r")).select("r.*")
    order = F.abs(F.col("pct_gap_vs_retained")).desc_nulls_first()
    return table.withColumn("priority_rank", F.rank().over(Window.orderBy(order)).cast("int"))


# Early-tenure triggers in priority order.
TRIGGER_PAYMENT = "Trigger: Payment retry + card-update reminder"
TRIGGER_ONBOARDING = "Trigger: Onboarding check-in / engagement nudge"
TRIGGER_SUPPORT = "Trigger: Proactive support outreach"
TRIGGER_MONITOR = "Monitor: No acute risk factor detected"


def early_tenure_triggers(clean_engaged: DataFrame, payments: DataFrame, max_tenure: int = 6) -> DataFrame:
    """One intervention trigger per active customer in the first six months."""
    means = clean_engaged.agg(
        F.sum("engagement_score").alias("__eng_sum"), F.count("engagement_score").alias("__eng_n"),
        F.sum("csat_score").alias("__csat_sum"), F.count("csat_score").alias("__csat_n"),
    )
    failed = payments.filter(F.col("status") == "Failed").select("customer_id").distinct().withColumn("__failed", F.lit(1))
    early = clean_engaged.filter(active() & (F.col("tenure_months") <= max_tenure))
    joined = early.join(failed, "customer_id", "left").crossJoin(F.broadcast(means))
    has_failed = F.coalesce(F.col("__failed"), F.lit(0))
    # score < mean  <=>  score * n < sum, exactly.
    low_engagement = F.col("engagement_score") * F.col("__eng_n") < F.col("__eng_sum")
    low_csat = F.col("csat_score") * F.col("__csat_n") < F.col("__csat_sum")
    trigger = (
        F.when(has_failed == 1, TRIGGER_PAYMENT)
        .when(low_engagement, TRIGGER_ONBOARDING)
        .when(low_csat, TRIGGER_SUPPORT)
        .otherwise(TRIGGER_MONITOR)
    )
    return joined.select(
        "customer_id", "tenure_months", F.col("engagement_score").cast("decimal(5,2)"), "csat_score",
        has_failed.cast("int").alias("has_failed_payment"), trigger.alias("recommended_intervention"),
    )


def expected_revenue_at_risk(clean: DataFrame, latest: DataFrame) -> DataFrame:
    """Active scored accounts with probability x revenue (unrounded and rounded)."""
    rows = scored_active(clean.select("customer_id", "customer_status", "arpu"), latest)
    product = F.col("churn_probability_90d") * F.col("arpu")
    return rows.withColumn("__risk", product).withColumn(
        "expected_revenue_at_risk", F.round(product, 2).cast("decimal(20,2)")
    )


def outreach_list(clean: DataFrame, latest: DataFrame, k: int = 50) -> DataFrame:
    """The k active accounts with the highest expected revenue at risk."""
    rows = expected_revenue_at_risk(clean, latest)
    top = rank_within_top(
        rows, k, [F.col("expected_revenue_at_risk").desc_nulls_first()], [F.col("customer_id").asc()],
        "outreach_priority_rank",
    )
    return top.select(
        "customer_id", "churn_probability_90d", "predicted_risk_tier", "arpu", "expected_revenue_at_risk",
        F.col("outreach_priority_rank").cast("int"),
    )


def _campaign(rows: DataFrame, name: str, cost: int, success: Decimal) -> DataFrame:
    agg = rows.agg(
        F.count(F.lit(1)).alias("accounts_targeted"),
        F.coalesce(F.sum("expected_revenue_at_risk"), F.lit(0)).cast("decimal(24,2)").alias("total_revenue_at_risk"),
    )
    saved_exact = F.col("total_revenue_at_risk") * F.lit(success)
    cost_total = F.col("accounts_targeted") * F.lit(cost)
    success_scale = max(0, -success.as_tuple().exponent)
    roi = round_div(saved_exact - cost_total, cost_total, 2, num_scale=2 + success_scale, precision=24)
    return agg.select(
        F.lit(name).alias("strategy"), "accounts_targeted", "total_revenue_at_risk",
        F.round(saved_exact, 2).cast("decimal(24,2)").alias("estimated_revenue_saved"),
        cost_total.cast("long").alias("estimated_campaign_cost"),
        roi.alias("estimated_roi_multiple"),
    )


TARGETED_STRATEGY = "Targeted (Top 100 highest-risk)"
BROAD_STRATEGY = "Broad-based campaign (All active customers)"


def retention_roi(clean: DataFrame, latest: DataFrame, n: int = 100, targeted_cost: int = 100,
                  targeted_success: Decimal = Decimal("0.35"), broad_cost: int = 5,
                  broad_success: Decimal = Decimal("0.05")) -> DataFrame:
    """Expected return of a targeted campaign on the top-n risk accounts versus a broad one."""
    rows = expected_revenue_at_risk(clean, latest)
    targeted = rows_ranked_at_most(rows, F.col("__risk"), n)
    return _campaign(targeted, TARGETED_STRATEGY, targeted_cost, targeted_success).unionByName(
        _campaign(rows, BROAD_STRATEGY, broad_cost, broad_success)
    )


# Playbook recommendations (em dash, U+2014).
PLAYBOOK_BUILD = "Build dedicated playbook — high volume AND elevated churn risk"
PLAYBOOK_MONITOR = "Monitor — elevated churn risk but low volume, watch for growth"
PLAYBOOK_STANDARD = "Standard handling — high volume but not disproportionately churn-linked"
PLAYBOOK_NONE = "No dedicated playbook needed"


def theme_playbook(tickets: DataFrame, clean: DataFrame, themes: DataFrame, min_customers: int = 100,
                   lift: Decimal = Decimal("1.3")) -> DataFrame:
    """Whether each complaint theme justifies a dedicated playbook, from volume and churn lift."""
    status = clean.select("customer_id", "customer_status")
    themed = tickets.filter(F.col("theme_id").isNotNull()).join(status, "customer_id").join(
        themes.select("theme_id", "theme_name"), "theme_id"
    )
    agg = themed.groupBy("theme_name").agg(
        F.count_distinct("customer_id").alias("customers_affected"),
        F.count(F.lit(1)).alias("total_tickets"),
        F.count_distinct(F.when(churned(), F.col("customer_id"))).alias("churned_customers_affected"),
    )
    baseline = clean.agg(pct(count_if(F.col("churn") == 1), F.count(F.lit(1))).alias("baseline_churn_rate"))
    joined = agg.withColumn(
        "churn_rate_within_theme", pct(F.col("churned_customers_affected"), F.col("customers_affected"))
    ).crossJoin(F.broadcast(baseline))
    elevated = F.col("churn_rate_within_theme") > F.col("baseline_churn_rate") * F.lit(lift)
    volume = F.col("customers_affected") >= min_customers
    rec = (
        F.when(volume & elevated, PLAYBOOK_BUILD)
        .when(elevated, PLAYBOOK_MONITOR)
        .when(volume, PLAYBOOK_STANDARD)
        .otherwise(PLAYBOOK_NONE)
    )
    return joined.select(
        "theme_name", "customers_affected", "total_tickets", "churned_customers_affected",
        "churn_rate_within_theme", "baseline_churn_rate",
        (F.col("churn_rate_within_theme") - F.col("baseline_churn_rate")).cast("decimal(10,2)").alias("churn_rate_lift_pp"),
        rec.alias("recommendation"),
    )


def engagement_bin(score: F.Column) -> F.Column:
    """Ten equal bins over [0, 100): 1..10; 11 at or above 100; 0 below 0."""
    return F.when(score < 0, 0).when(score >= 100, 11).otherwise(F.floor(score / 10) + 1).cast("int")


def tickets_last_90_days(clean: DataFrame, tickets: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Tickets per customer dated on or after as_of minus 90 days (0 when none)."""
    recent = tickets.filter(F.col("ticket_date") >= F.date_sub(F.lit(as_of), 90)).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("tickets_90d")
    )
    return clean.select("customer_id", "customer_status").join(recent, "customer_id", "left").withColumn(
        "tickets_90d", F.coalesce(F.col("tickets_90d"), F.lit(0)).cast("long")
    )


def early_warning_cutoffs(clean_engaged: DataFrame, tickets: DataFrame, as_of: dt.date = AS_OF,
                          lift: Decimal = Decimal("1.5"), min_n: int = 20) -> DataFrame:
    """Data-driven engagement and 90-day ticket cut-offs where churn reaches lift x baseline."""
    baseline = clean_engaged.agg(pct(count_if(churned()), F.count(F.lit(1))).alias("overall_churn_rate_pct"))
    threshold = F.col("overall_churn_rate_pct") * F.lit(lift)

    bins = clean_engaged.filter(F.col("engagement_score").isNotNull()).groupBy(
        engagement_bin(F.col("engagement_score")).alias("bin")
    ).agg(pct(count_if(churned()), F.count(F.lit(1))).alias("rate"))
    eng_cut = bins.crossJoin(F.broadcast(baseline)).filter(F.col("rate") >= threshold).agg(
        (F.max("bin") * 10).cast("int").alias("engagement_score_cutoff")
    )

    counts = tickets_last_90_days(clean_engaged, tickets, as_of)
    ticket_bins = counts.groupBy("tickets_90d").agg(
        F.count(F.lit(1)).alias("customers"), pct(count_if(churned()), F.count(F.lit(1))).alias("rate")
    )
    ticket_cut = ticket_bins.crossJoin(F.broadcast(baseline)).filter(
        (F.col("rate") >= threshold) & (F.col("customers") >= min_n)
    ).agg(F.min("tickets_90d").cast("long").alias("ticket_count_cutoff"))
    return baseline.crossJoin(eng_cut).crossJoin(ticket_cut)


# What an account may need, how that is measured, and what to do about it.
NEEDS = {
    "a reason to come back": ("last_login_days_ago", "write what is new since the last visit"),
    "more of the product": ("20 - least(features_used, 20)", "show three features that similar accounts use"),
    "solved tickets": ("tickets_90d", "agree a date for every open ticket"),
    "a senior answer": ("escalations", "have an engineer report back on the escalation"),
    "a payment that works": ("payment_failures", "offer another way to pay"),
    "to be heard": ("5 - csat_score", "call about the rating"),
    "quicker support": ("avg_resolution_time", "name one person to turn to"),
    "a fitting plan": ("monthly_fee", "compare the plan with what is used"),
}


def early_warning_actions(clean_engaged: DataFrame, tickets: DataFrame, latest: DataFrame, as_of: dt.date = AS_OF,
                          lift: Decimal = Decimal("1.5"), min_n: int = 20, probability: Decimal = Decimal("0.7"), k: int = 200) -> DataFrame:
    """The ``k`` active customers with a breached trigger whose loss would cost most, with what to do for each.

    Triggers are an engagement or a number of recent tickets at which customers
    leave far more often than on average, and a high score of the churn model.
    The action answers the need in which an account exceeds the average active
    customer most.  The expected loss is revenue times the model's probability,
    or the overall churn rate for accounts without a score.
    """
    counts = tickets_last_90_days(clean_engaged, tickets, as_of).select("customer_id", "tickets_90d")
    accounts = clean_engaged.filter(active()).join(counts, "customer_id")
    measures = [F.expr(measure).cast("double").alias(f"need{i}") for i, (measure, _) in enumerate(NEEDS.values())]
    accounts = accounts.select("customer_id", "engagement_score", "tickets_90d", "arpu", *measures)
    means = accounts.agg(*(F.avg(f"need{i}").alias(f"mean{i}") for i in range(len(NEEDS))))
    signals = (
        accounts.join(latest.select("customer_id", "churn_probability_90d"), "customer_id", "left")
        .crossJoin(F.broadcast(early_warning_cutoffs(clean_engaged, tickets, as_of, lift, min_n)))
        .crossJoin(F.broadcast(means))
    )
    breached = F.concat_ws(
        ", ",
        F.when(F.col("engagement_score") <= F.col("engagement_score_cutoff"), "engagement"),
        F.when(F.col("tickets_90d") >= F.col("ticket_count_cutoff"), "tickets"),
        F.when(F.col("churn_probability_90d") >= F.lit(probability), "churn model"),
    )
    # Rounded, so that the order in which means are added up doesn't decide between two needs.
    excess = [
        F.struct(F.round(F.coalesce(F.col(f"need{i}") / F.nullif(f"mean{i}", F.lit(0.0)), F.lit(0.0)), 6).alias("times_average"), F.lit(need).alias("need"), F.lit(action).alias("action"))
        for i, (need, (_, action)) in enumerate(NEEDS.items())
    ]
    chance = F.coalesce("churn_probability_90d", F.col("overall_churn_rate_pct") / 100)
    listed = signals.select(
        "customer_id",
        F.round(chance * F.col("arpu"), 2).cast("decimal(20,2)").alias("expected_loss"),
        breached.alias("trigger_reason"),
        F.array_max(F.array(*excess)).alias("most"),
    ).filter("trigger_reason <> ''")
    top = listed.orderBy(F.desc("expected_loss"), "customer_id").limit(k)
    return top.select("customer_id", "expected_loss", "trigger_reason", "most.need", "most.times_average", F.col("most.action").alias("prescribed_action"))
