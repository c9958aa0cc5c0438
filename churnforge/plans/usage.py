"""Daily seat usage: current rows, monthly rollup and monthly engagement.

The daily feed is the largest table and one enterprise account can hold a
large share of it.  Every step groups on keys that include the seat or the
day before reaching the (customer, month) grain, and all aggregates combine
map-side, so the hot account is spread over many tasks until it is a few
rows per month.

All rows cross the network once, gathered by a few seats of a customer: a seat has
at most a row a day, so no task gets too many, and the days of these seats are
summed to months on the spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnforge.functions.numeric import pct, round_div
from churnforge.operators.dedupe import latest_per_key

DAILY_KEY = ["customer_id", "seat_id", "usage_date"]

#: Seats of a customer with neighbouring numbers that are gathered together: all of most customers, few of a large one.
SEATS_TOGETHER = 64

# Session minutes are summed as decimals (the value as written, to the microminute) so the
# monthly mean rounds exactly rather than by the order of a floating-point sum.
SESSION_DECIMAL = "decimal(24,6)"

MONTHLY_COLUMNS = [
    "customer_id", "usage_month", "monthly_logins", "weekly_active_days", "avg_session_time",
    "features_used", "usage_growth_rate", "last_login_days_ago",
]


def with_seat_ids(daily: DataFrame) -> DataFrame:
    """Add ``seat_ids``, which numbers the groups of seats that are gathered together."""
    return daily.withColumn("seat_ids", F.expr(f"seat_id div {SEATS_TOGETHER}"))


def dedupe_usage_daily(usage_raw: DataFrame, within: DataFrame | None = None) -> DataFrame:
    """One current row per (customer, seat, day): the latest ingested version.

    ``within`` is the feed that ``usage_raw`` is taken from, where that is quicker to count.
    """
    rows = with_seat_ids(usage_raw)
    return latest_per_key(rows, [*DAILY_KEY, "seat_ids"], ["ingested_at"], gather=["customer_id", "seat_ids"], within=within).drop("seat_ids")


def dedupe_usage_by_month(usage_raw: DataFrame, within: DataFrame | None = None) -> DataFrame:
    """Like ``dedupe_usage_daily``, with each row's ``usage_month`` and the rows of a month in few parts."""
    rows = with_seat_ids(usage_raw).withColumn("usage_month", F.trunc("usage_date", "MM"))
    keys = [*DAILY_KEY, "seat_ids", "usage_month"]
    latest = latest_per_key(rows, keys, ["ingested_at"], gather=["customer_id", "seat_ids"], within=within, partition="usage_month")
    return latest.drop("seat_ids")


def daily_to_customer_days(daily: DataFrame) -> DataFrame:
    """Per customer and day: login, feature and session sums over seats (partial, combinable)."""
    return daily.groupBy("customer_id", "usage_date").agg(
        F.sum("login_count").alias("logins"),
        F.sum("feature_usage_count").alias("features"),
        F.sum(F.col("session_duration").cast(SESSION_DECIMAL)).alias("session_sum"),
        F.count("session_duration").alias("session_n"),
    )


def usage_by_month(daily_current: DataFrame) -> DataFrame:
    """Monthly usage per customer from current seat-days (no growth or recency yet)."""
    month = F.trunc("usage_date", "MM")
    # Each day of the month is a bit, so the days with any seat active can be combined like sums.
    active_days = F.bit_count(F.bit_or(F.expr("shiftleft(1L, dayofmonth(usage_date))")))
    monthly = daily_current.groupBy("customer_id", month.alias("usage_month")).agg(
        F.sum("login_count").alias("monthly_logins"),
        active_days.alias("active_days"),
        F.sum(F.col("session_duration").cast(SESSION_DECIMAL)).alias("session_sum"),
        F.count("session_duration").alias("session_n"),
        F.coalesce(F.sum("feature_usage_count"), F.lit(0)).alias("features_used"),
    )
    days_in_month = F.dayofmonth(F.last_day("usage_month"))
    weekly = F.least(round_div(F.col("active_days") * F.lit(7), days_in_month, 2), F.lit(7))
    return monthly.select(
        "customer_id",
        "usage_month",
        F.col("monthly_logins").cast("long").alias("monthly_logins"),
        weekly.cast("double").alias("weekly_active_days"),
        round_div(F.col("session_sum"), F.col("session_n"), 2, num_scale=6).cast("double").alias("avg_session_time"),
        F.col("features_used").cast("long").alias("features_used"),
    )


def with_growth_rate(monthly: DataFrame) -> DataFrame:
    """Month-over-month login growth against exactly the previous calendar month."""
    w = Window.partitionBy("customer_id").orderBy("usage_month")
    prev_month = F.lag("usage_month").over(w)
    prev_logins = F.lag("monthly_logins").over(w)
    is_prev = prev_month == F.add_months(F.col("usage_month"), -1)
    prev = F.when(is_prev & (prev_logins != 0), prev_logins)
    growth = pct(F.col("monthly_logins") - prev, prev, 2, precision=20).cast("double")
    return monthly.withColumn("usage_growth_rate", growth)


def rollup_usage_monthly(months: DataFrame, clean: DataFrame) -> DataFrame:
    """Monthly usage per customer with growth and the customer's last-login recency."""
    monthly = with_growth_rate(months)
    recency = clean.select("customer_id", "last_login_days_ago")
    return monthly.join(recency, "customer_id", "left").select(*MONTHLY_COLUMNS)


def engagement_score_expr() -> F.Column:
    """Weighted 0-100 monthly engagement, exact decimal arithmetic, never null.

    Capped terms skip a null input (count as 100); a null recency gives 0.
    """
    logins = F.coalesce(F.least(F.lit(100), F.col("monthly_logins") * 5), F.lit(100)).cast("decimal(20,2)")
    active_rows = F.coalesce(
        F.least(F.lit(100).cast("decimal(20,2)"), F.col("weekly_active_days").cast("decimal(10,2)") * F.lit(143) / F.lit(10)),
        F.lit(100),
    ).cast("decimal(20,4)")
    features = F.coalesce(F.least(F.lit(100), F.col("features_used") * 10), F.lit(100)).cast("decimal(20,2)")
    session = F.coalesce(
        F.least(F.lit(100).cast("decimal(20,2)"), F.col("avg_session_time").cast("decimal(20,2)")), F.lit(100)
    ).cast("decimal(20,2)")
    recency = F.coalesce(F.greatest(F.lit(0), F.lit(100) - F.col("last_login_days_ago") * 3), F.lit(0)).cast("decimal(20,2)")
    raw = (
        logins * F.lit(30) + active_rows * F.lit(20) + features * F.lit(20) + session * F.lit(15) + recency * F.lit(15)
    ) / F.lit(100)
    clamped = F.least(F.lit(100).cast("decimal(20,4)"), F.greatest(F.lit(0).cast("decimal(20,4)"), raw.cast("decimal(20,4)")))
    return F.round(clamped, 2).cast("decimal(6,2)")


def build_engagement_monthly(monthly: DataFrame) -> DataFrame:
    """Monthly engagement fact: the usage rollup plus a weighted 0-100 score."""
    return monthly.withColumn("engagement_score", engagement_score_expr())
