"""Column helpers on small hand-made rows, including nulls, month ends and ties."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from churnforge.functions import (
    full_months_between, months_part_of_age, pct, round_div, utc_date, word_initcap, yes_flag,
)
from churnforge.functions.text import normalise_theme
from churnforge.operators.windows import months_seeing_event


def test_word_initcap(spark):
    rows = [(" month-to-month ",), ("SMB  ",), ("john o'neil",), ("",), (None,), ("été-ÉLAN",), ("2nd tier",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(word_initcap(F.col("v"))).collect()]
    assert got == ["Month-To-Month", "Smb", "John O'Neil", "", None, "Été-Élan", "2nd Tier"]


def test_yes_flag_is_exact_after_trim(spark):
    df = spark.createDataFrame([(" Yes",), ("yes",), ("No ",), (None,)], "v string")
    assert [r[0] for r in df.select(yes_flag(F.col("v"))).collect()] == [True, False, False, None]


def test_theme_name_drops_blank_and_notes(spark):
    note = "customer called twice about the invoice and asked for a callback from a manager today"
    df = spark.createDataFrame([(" billing ",), ("   ",), (None,), (note,)], "v string")
    assert [r[0] for r in df.select(normalise_theme(F.col("v"))).collect()] == ["Billing", None, None, None]


def test_full_months_between(spark):
    d = dt.date
    rows = [(d(2024, 2, 29), d(2024, 1, 31)), (d(2024, 3, 1), d(2024, 1, 31)), (d(2024, 1, 1), d(2024, 1, 15)),
            (d(2025, 3, 15), d(2024, 1, 15)), (d(2023, 12, 1), d(2024, 1, 15))]
    df = spark.createDataFrame(rows, "a date, b date")
    got = [r[0] for r in df.select(full_months_between(F.col("a"), F.col("b"))).collect()]
    assert got == [0, 1, 0, 14, -1]


def test_months_part_of_age(spark):
    d = dt.date
    df = spark.createDataFrame([(d(2025, 3, 1), d(2024, 1, 1)), (d(2024, 1, 31), d(2024, 1, 1))], "a date, b date")
    assert [r[0] for r in df.select(months_part_of_age(F.col("a"), F.col("b"))).collect()] == [2, 0]


def test_round_div_is_exact_half_away_from_zero(spark):
    rows = [(1, 8), (1, 32), (-1, 32), (2, 3), (0, 5), (5, 0), (None, 3)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(round_div(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [Decimal("0.13"), Decimal("0.03"), Decimal("-0.03"), Decimal("0.67"), Decimal("0.00"), None, None]
    pcts = [r[0] for r in df.select(pct(F.col("n"), F.col("d"))).collect()]
    assert pcts[:2] == [Decimal("12.50"), Decimal("3.13")]


def test_round_div_of_decimals(spark):
    df = spark.createDataFrame([(Decimal("10.005"), 1)], "n decimal(10,3), d long")
    assert df.select(round_div(F.col("n"), F.col("d"), 2, num_scale=3)).first()[0] == Decimal("10.01")


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    assert df.select(utc_date(F.col("t"))).first()[0] == dt.date(2024, 1, 1)


def test_months_seeing_event_matches_inclusive_window(spark):
    """Brute force: month m sees date e when m - 3 months <= e <= m, over every day of two years."""
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(730)]
    df = spark.createDataFrame([(x,) for x in days], "e date")
    got = {r[0]: set(r[1]) for r in df.select("e", months_seeing_event(F.col("e"))).collect()}
    months = [dt.date(y, m, 1) for y in range(2022, 2026) for m in range(1, 13)]

    def minus3(m):
        y, mo = divmod(m.year * 12 + m.month - 1 - 3, 12)
        return dt.date(y, mo + 1, 1)

    for e in days:
        assert got[e] == {m for m in months if minus3(m) <= e <= m}
