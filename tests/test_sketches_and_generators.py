"""Approximate sketches against exact answers; stand-in generators against brute force and their stated bounds."""

import calendar
import datetime as dt
import os
import shutil
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from churnforge import jobs
from churnforge.plans import approx
from churnforge.plans.warehouse import Warehouse

from tests.conftest import data_dir


def add_months(day, n):
    """Calendar months added, day clamped to the month's end."""
    if day is None or n is None:
        return None
    y, m = divmod(day.month - 1 + n, 12)
    y, m = day.year + y, m + 1
    return dt.date(y, m, min(day.day, calendar.monthrange(y, m)[1]))


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_distinct_seats_within_error(spark, sf):
    usage = Warehouse(spark, data_dir(sf)).feed("usage_daily")
    got = approx.approx_distinct_active_seats(usage)
    exact = usage.filter(F.col("login_count") > 0).groupBy(
        "customer_id", F.trunc("usage_date", "MM").alias("usage_month")
    ).agg(F.count_distinct("seat_id").alias("exact"))
    joined = exact.join(got, ["customer_id", "usage_month"], "full_outer").collect()
    assert all(r["exact"] is not None and r["active_seats"] is not None for r in joined)
    assert all(r["active_seats"] == r["exact"] for r in joined if r["exact"] <= 100)
    within = sum(abs(r["active_seats"] - r["exact"]) <= 0.05 * r["exact"] for r in joined)
    assert within >= 0.95 * len(joined)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_session_quantiles_rank_error(spark, sf):
    current = Warehouse(spark, data_dir(sf)).usage_current
    got = approx.approx_session_quantiles(current)
    values = current.filter(F.col("session_duration").isNotNull()).select(
        F.trunc("usage_date", "MM").alias("usage_month"), F.col("session_duration").alias("v")
    )
    counts = values.groupBy("usage_month").agg(F.count(F.lit(1)).alias("n"))
    assert sorted((r[0], r[1]) for r in got.select("usage_month", "seat_days").collect()) == sorted(
        (r[0], r[1]) for r in counts.collect()
    )
    for q, col in [(0.5, "p50_session_minutes"), (0.9, "p90_session_minutes"), (0.99, "p99_session_minutes")]:
        picked = got.select("usage_month", "seat_days", F.col(col).alias("p"))
        ranks = values.join(picked, "usage_month").groupBy("usage_month", "seat_days", "p").agg(
            F.sum((F.col("v") < F.col("p")).cast("int")).alias("lt"),
            F.sum((F.col("v") <= F.col("p")).cast("int")).alias("le"),
            F.max((F.col("v") == F.col("p")).cast("int")).alias("is_input"),
        )
        for r in ranks.collect():
            assert r["is_input"] == 1
            target, n = q * r["seat_days"], r["seat_days"]
            gap = max(r["lt"] + 1 - target, target - r["le"], 0)
            # One rank step is allowed where 1 percent of the month is less than a whole row.
            assert gap <= max(0.01 * n, 1), (r, q)


def test_schema_contract_sees_one_file_that_departs(spark, feeds, tmp_path):
    assert jobs.check_schema_contract(spark, feeds).count() == 0
    # A made-up broken file of tickets: one column dropped, one added, one of another type.
    tickets = os.path.join(feeds, "support_ticket.parquet")
    rows = spark.read.parquet(tickets).limit(5).drop("escalated")
    broken = rows.withColumn("agent_note", F.lit("x")).withColumn("ticket_id", F.col("ticket_id").cast("string"))
    broken.coalesce(1).write.parquet(str(tmp_path / "broken"))
    shutil.copy(next((tmp_path / "broken").glob("*.parquet")), os.path.join(tickets, "second file.parquet"))
    issues = {(r["column_name"].lower(), r["issue"], r["declared_type"], r["actual_type"]) for r in
              jobs.check_schema_contract(spark, feeds).collect()}
    assert issues == {
        ("escalated", "missing", "boolean", None),
        ("agent_note", "extra", None, "string"),
        ("ticket_id", "type", "bigint", "string"),
    }


def survey_score(csat, nps):
    if csat is None or nps is None:
        return None
    exact = ((Decimal(csat) - 1) * 25 + Decimal(nps + 100) / 2) / 2
    return exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
