"""Distributed ranking and dedupe operators against plain window functions / brute force."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from churnforge.operators import (
    latest_per_key, rank_within_top, rows_ranked_at_most, values_strictly_greater, with_global_row_number, with_ntile,
)


def scores(spark, n=1003):
    # Many ties, a hot value holding a third of the rows, and some nulls.
    rows = [(f"c{i:05d}", None if i % 97 == 0 else (5 if i % 3 == 0 else i % 17)) for i in range(n)]
    return spark.createDataFrame(rows, "id string, score int").repartition(7)


def test_global_row_number_matches_row_number(spark):
    df = scores(spark)
    order = [F.col("score").asc_nulls_last(), F.col("id").asc()]
    got = {r["id"]: r["rn"] for r in with_global_row_number(df, order, "rn").collect()}
    want = {r["id"]: r["rn"] for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect()}
    assert got == want


def test_ntile_matches_window_ntile(spark):
    df = scores(spark)
    for k in (5, 10, 7):
        order = [F.col("score").desc_nulls_last(), F.col("id").asc()]
        got = {r["id"]: r["b"] for r in with_ntile(df, order, k, "b").collect()}
        want = {r["id"]: r["b"] for r in df.select("id", F.ntile(k).over(Window.orderBy(*order)).alias("b")).collect()}
        assert got == want


def test_rank_within_top_matches_rank(spark):
    df = scores(spark)
    order = [F.col("score").desc_nulls_first()]
    got = [(r["id"], r["rk"]) for r in rank_within_top(df, 50, order, [F.col("id").asc()], "rk").collect()]
    full = df.select("id", "score", F.rank().over(Window.orderBy(*order)).alias("rk"))
    want = [(r["id"], r["rk"]) for r in full.orderBy(*order, "id").limit(50).collect()]
    assert got == want


def test_rows_ranked_at_most_keeps_ties(spark):
    df = scores(spark)
    for n in (1, 5, 11, 60, 5000):
        got = sorted(r["id"] for r in rows_ranked_at_most(df, F.col("score"), n).collect())
        ranked = df.select("id", F.rank().over(Window.orderBy(F.col("score").desc_nulls_first())).alias("rk"))
        want = sorted(r["id"] for r in ranked.filter(F.col("rk") <= n).collect())
        assert got == want


def test_values_strictly_greater(spark):
    df = scores(spark)
    targets = df.filter(F.col("id").isin("c00000", "c00001", "c00016", "c00097"))
    got = {r["id"]: r["g"] for r in values_strictly_greater(df, "score", targets, "score", "g").collect()}
    rows = df.collect()

    def greater(v):
        return sum(1 for r in rows if (r["score"] is None and v is not None) or (None not in (r["score"], v) and r["score"] > v))

    assert got == {r["id"]: greater(r["score"]) for r in targets.collect()}


def test_latest_per_key_both_paths(spark):
    rows = [("a", 1, 10, "x"), ("a", 3, None, "y"), ("a", 3, None, "y"), ("b", 2, 7, None), ("c", 1, 1, "z")]
    df = spark.createDataFrame(rows, "k string, t int, v int, s string")
    wide = {tuple(r) for r in latest_per_key(df, ["k"], ["t"]).collect()}
    assert wide == {("a", 3, None, "y"), ("b", 2, 7, None), ("c", 1, 1, "z")}
    narrow = {tuple(r) for r in latest_per_key(df.drop("s"), ["k"], ["t"]).collect()}
    assert narrow == {("a", 3, None), ("b", 2, 7), ("c", 1, 1)}
