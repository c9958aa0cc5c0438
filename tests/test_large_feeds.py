"""Feeds with many keys or one very large customer: what is shuffled, compared and held by one task stays small."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from churnforge.operators import dedupe
from churnforge.plans import facts, incremental, quality, usage
from churnforge.schemas import FEEDS
from churnforge.sources.store import materialize

DAY = dt.date(2026, 3, 1)
TIME = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def steps(df):
    """Lines of the physical plan from the result down to the tables."""
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


@pytest.fixture()
def shuffled_joins(spark):
    """Joins as large tables get them."""
    names = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def seat_days(spark):
    rows = [("big", seat, DAY + dt.timedelta(day), 2, None if day else 3, 1.5, TIME) for seat in range(40) for day in range(3)]
    rows += [("big", 1, DAY, 7, 3, 1.5, TIME + dt.timedelta(1)), ("small", 1, DAY, 1, None, None, TIME), ("small", 1, DAY, 1, None, None, TIME)]
    return spark.createDataFrame(rows, FEEDS["usage_daily"])


def test_seat_days_are_shuffled_once(spark):
    months = usage.usage_by_month(usage.dedupe_usage_daily(seat_days(spark)))
    plan = steps(months)
    shuffles = [k for k, line in enumerate(plan) if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 2  # seat-days, then months
    assert not any("Aggregate" in line for line in plan[shuffles[-1]:])  # none holds its input before the first one
    got = {r["customer_id"]: (r["monthly_logins"], float(r["weekly_active_days"]), r["avg_session_time"], r["features_used"]) for r in months.collect()}
    assert got == {"big": (245, 0.68, 1.5, 120), "small": (1, 0.23, None, 0)}


def test_a_customers_seats_are_summed_together(spark):
    current = usage.dedupe_usage_daily(seat_days(spark))
    assert current.filter("customer_id = 'big'").select(F.spark_partition_id()).distinct().count() == 1


def test_seat_days_are_stored_from_where_they_are_compared(spark):
    rows = seat_days(spark)
    stored = usage.dedupe_usage_by_month(rows)
    assert sum("Exchange" in line for line in steps(stored)) == 1
    assert stored.drop("usage_month").exceptAll(usage.dedupe_usage_daily(rows)).count() == 0 and stored.count() == 121


def test_more_seat_days_are_gathered_in_more_parts(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "ROWS_PER_PART", 10)
    rows = seat_days(spark)
    some = rows.filter("customer_id = 'small'")
    for current, days in ((usage.dedupe_usage_daily(rows), 121), (usage.dedupe_usage_daily(some, rows), 1)):
        assert any(re.search(r"Exchange hashpartitioning\(customer_id.*, seat_id.*, 13\)", line) for line in steps(current))
        assert current.count() == days


def test_growth_rates_run_as_compiled_code(spark, capsys, shuffled_joins):
    """The JVM compiles no method of more than 8,000 bytes, and runs it many times slower; a job adds some to these."""
    clean = spark.createDataFrame([("big", 3)], "customer_id string, last_login_days_ago int")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        months = materialize(usage.usage_by_month(seat_days(spark)))
        usage.rollup_usage_monthly(months, clean).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 6000


def test_only_rejected_payments_are_compared(spark):
    rows = [(k, "known" if k % 5 else "nobody", DAY, 10, None if k % 7 == 0 else "Success", TIME) for k in range(50)] * 2
    feed = spark.createDataFrame(rows, "payment_id long, customer_id string, payment_date date, amount int, status string, ingested_at timestamp")
    rejected = facts.load_payment_attempts(feed, spark.createDataFrame([("known",)], "customer_id string"))[1]
    plan = steps(rejected)
    joins = [k for k, line in enumerate(plan) if "Join" in line]
    assert not any("Aggregate" in line for line in plan[joins[0]:])
    want = {(k, "bad status" if k % 5 else "unknown customer") for k in range(50) if k % 5 == 0 or k % 7 == 0}
    assert sorted((r["payment_id"], r["quarantine_reason"]) for r in rejected.collect()) == sorted(want)


def test_orphans_are_counted_before_the_join(spark, shuffled_joins):
    feed = spark.createDataFrame([("big",)] * 90 + [("gone",)] * 5 + [("lost",)], "customer_id string")
    found = quality.check_referential_integrity(dict.fromkeys(quality.EVENT_FEEDS, feed), spark.createDataFrame([("big",), ("big",)], "customer_id string"))
    assert not any("LeftAnti" in line for line in steps(found))
    assert {tuple(r)[1:] for r in found.collect()} == {(6, 2)} and found.count() == len(quality.EVENT_FEEDS)


def test_a_large_customer_is_looked_up_in_parts(spark, shuffled_joins):
    rows = seat_days(spark)
    found = incremental.usage_of(rows, spark.createDataFrame([("big",)], "customer_id string"))
    assert found.exceptAll(rows.filter("customer_id = 'big'")).count() == 0 and found.count() == 121
    assert found.select(F.spark_partition_id()).distinct().count() > 3
