"""Month-by-month views of the base: revenue bridge, retention curves, tier moves, backlog and payment recovery."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnforge.functions.numeric import pct, round_div
from churnforge.plans.snapshot import AS_OF

ONE_MONTH = "INTERVAL 1 MONTH"


def _month(day: str | Column) -> Column:
    return F.trunc(day, "MM")


def _months(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first, last, F.expr(ONE_MONTH)))


def calendar_dimension(dates: list[DataFrame]) -> DataFrame:
    """One row per day from the earliest to the latest of all ``dates`` (frames of one date column)."""
    ends = None
    for frame in dates:
        day = F.col(frame.columns[0])
        found = frame.agg(F.min(day).alias("first"), F.max(day).alias("last"))
        ends = found if ends is None else ends.union(found)
    span = ends.agg(F.min("first").alias("first"), F.max("last").alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("date_key"))
    weekday = F.dayofweek("date_key") - 1
    return days.select(
        "date_key",
        F.year("date_key").alias("year"),
        F.month("date_key").alias("month"),
        F.date_format("date_key", "MMMM").alias("month_name"),
        F.quarter("date_key").alias("quarter"),
        weekday.alias("day_of_week"),
        weekday.isin(0, 6).alias("is_weekend"),
    )


def mrr_movements(dim: DataFrame) -> DataFrame:
    """Opening, new, churned and closing monthly recurring revenue of every month."""
    fee, none = F.col("monthly_fee"), F.lit(0).cast("decimal(10,2)")
    moves = dim.select(_month("signup_date").alias("month"), fee.alias("joined"), none.alias("lost"), F.lit(1).alias("new"), F.lit(0).alias("gone")).union(
        dim.filter("churn_date IS NOT NULL").select(_month("churn_date"), none, fee, F.lit(0), F.lit(1))
    )
    sums = moves.groupBy("month").agg(*(F.sum(c).alias(c) for c in ("joined", "lost", "new", "gone")))
    months = sums.agg(F.min("month").alias("a"), F.max("month").alias("b")).select(_months(F.col("a"), F.col("b")).alias("month"))
    full = months.join(sums, "month", "left").fillna(0)
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row a month
    money = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(20,2)")
    closing = full.withColumn("closing_mrr", money(F.sum(F.col("joined") - F.col("lost")).over(so_far)))
    opening = money(F.lag("closing_mrr").over(Window.orderBy("month")))
    return closing.withColumn("opening_mrr", opening).select(
        "month",
        "opening_mrr",
        money(F.col("joined")).alias("new_mrr"),
        money(F.col("lost")).alias("churned_mrr"),
        "closing_mrr",
        F.col("new").alias("new_customers"),
        F.col("gone").alias("churned_customers"),
        pct(F.col("lost") * 100, F.col("opening_mrr") * 100, precision=20).alias("churned_mrr_pct"),
    )


def cohort_retention_curve(dim: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Share of each signup month's customers still subscribed after n months, for every n that all could reach."""
    cohort = _month("signup_date").alias("signup_cohort")
    months = F.months_between(_month(F.lit(as_of)), "signup_cohort").cast("int")
    sizes = dim.groupBy(cohort).agg(F.count("*").alias("cohort_size")).filter(months > 0)
    grid = sizes.withColumn("months_since_signup", F.explode(F.sequence(F.lit(0), months - 1)))
    left_at = F.greatest("tenure_months", F.lit(0)).alias("months_since_signup")
    losses = dim.filter("churn = 1").groupBy(cohort, left_at).agg(F.count("*").alias("lost"))
    so_far = Window.partitionBy("signup_cohort").orderBy("months_since_signup")
    kept = F.col("cohort_size") - F.sum(F.coalesce("lost", F.lit(0))).over(so_far)
    rows = grid.join(losses, ["signup_cohort", "months_since_signup"], "left").withColumn("retained", kept)
    return rows.select(
        "signup_cohort", "months_since_signup", "cohort_size", "retained", pct(F.col("retained"), F.col("cohort_size")).alias("retention_pct")
    )


def snapshot_tier_migration(tiers: DataFrame) -> DataFrame:
    """Customers by their risk tier in a month and in the month before."""
    now = tiers.select("customer_id", "snapshot_month", F.col("risk_tier").alias("to_tier"))
    before = tiers.select("customer_id", F.add_months("snapshot_month", 1).alias("snapshot_month"), F.col("risk_tier").alias("from_tier"))
    moves = now.join(before, ["customer_id", "snapshot_month"]).groupBy("snapshot_month", "from_tier", "to_tier").agg(F.count("*").alias("customers"))
    step = lambda tier: F.when(F.col(tier) == "low", 1).when(F.col(tier) == "medium", 2).otherwise(3)
    total = F.sum("customers").over(Window.partitionBy("snapshot_month", "from_tier"))
    return moves.select(
        "*", pct(F.col("customers"), total).alias("pct_of_from_tier"), (step("to_tier") - step("from_tier")).alias("tier_steps")
    )


def ticket_backlog_by_month(tickets: DataFrame) -> DataFrame:
    """Tickets, open tickets and the running backlog of every complaint theme (null is one) and month."""
    counts = tickets.groupBy("complaint_type", _month("ticket_date").alias("ticket_month")).agg(
        F.count("*").alias("tickets"),
        F.count_if(F.col("resolution_time_hours").isNull()).alias("open_tickets"),
        F.count_if("escalated").alias("escalated"),
    )
    last = counts.agg(F.max("ticket_month").alias("last"))
    themes = counts.groupBy("complaint_type").agg(F.min("ticket_month").alias("first")).crossJoin(F.broadcast(last))
    grid = themes.select(F.col("complaint_type").alias("theme"), _months(F.col("first"), F.col("last")).alias("of_month"))
    same = F.col("theme").eqNullSafe(F.col("complaint_type")) & (F.col("of_month") == F.col("ticket_month"))
    rows = grid.join(counts, same, "left").fillna(0, ["tickets", "open_tickets", "escalated"])
    backlog = F.sum("open_tickets").over(Window.partitionBy("theme").orderBy("of_month"))
    return rows.select(
        F.col("of_month").alias("ticket_month"),
        F.col("theme").alias("complaint_type"),
        "tickets",
        "open_tickets",
        backlog.alias("open_backlog"),
        pct(F.col("escalated"), F.col("tickets")).alias("escalation_rate_pct"),
    )


def failed_payment_recovery(payments: DataFrame, days: int = 14) -> DataFrame:
    """Failed charges per month, and how many a successful attempt made good within ``days``.

    A failure within ``days`` of an earlier one is a retry of it, not a new one.
    """
    order = Window.partitionBy("customer_id").orderBy("payment_date", "payment_id")
    dated = lambda status: F.when(F.col("status") == status, F.col("payment_date"))
    before = F.last(dated("Failed"), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first(dated("Success"), ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing))
    failures = payments.withColumn("before", before).withColumn("wait", F.date_diff(after, "payment_date"))
    failures = failures.filter((F.col("status") == "Failed") & F.coalesce(F.date_diff("payment_date", "before") > days, F.lit(True)))
    good = F.coalesce(F.col("wait") <= days, F.lit(False))
    return failures.groupBy(_month("payment_date").alias("failure_month")).agg(
        F.count("*").alias("failures"),
        F.count_if(good).alias("recovered"),
        pct(F.count_if(good), F.count("*")).alias("recovery_rate_pct"),
        round_div(F.sum(F.when(good, F.col("wait"))), F.count_if(good), 2, precision=10).alias("avg_days_to_recovery"),
        F.coalesce(F.sum(F.when(~good, F.col("amount"))), F.lit(0)).cast("decimal(20,2)").alias("uncollected_amount"),
    )


def check_null_leaks(columns: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Filled and null rows of each (table name, table, column)."""
    result = None
    for name, table, column in columns:
        counts = table.agg(F.count("*").alias("total_rows"), F.count(column).alias("populated_rows"))
        row = counts.select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "*", (F.col("total_rows") - F.col("populated_rows")).alias("null_rows"))
        result = row if result is None else result.union(row)
    return result


def check_score_ranges(scores: DataFrame) -> DataFrame:
    """Range, mean and number of different values of each snapshot risk score."""
    names = ["ticket_volume_score", "payment_failure_score", "composite_risk_score"]
    values = scores.select(F.explode(F.array(*(F.struct(F.lit(c).alias("score_name"), F.col(c).cast("decimal(10,2)").alias("score")) for c in names))).alias("s"))
    # Few values differ, so they are counted before anything else.
    counts = values.select("s.*").groupBy("score_name", "score").agg(F.count("*").alias("n"))
    total = F.sum(F.col("score") * 100 * F.col("n"))
    return counts.groupBy("score_name").agg(
        F.sum("n").alias("total_rows"),
        F.min("score").alias("min_score"),
        round_div(total, F.sum(F.when(F.col("score").isNotNull(), F.col("n"))) * 100, 2, precision=10).alias("avg_score"),
        F.max("score").alias("max_score"),
        F.count("score").alias("distinct_values"),
    )
