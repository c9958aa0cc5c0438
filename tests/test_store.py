"""Table versions, merges that stop half way, lossless CSV files and exact selection."""

import datetime as dt
from decimal import Decimal
import random

import pytest

from churnforge.operators.ranking import with_ntile_by_counts
from churnforge.operators.selection import lower_median
from churnforge.sources import files
from churnforge.sources.feeds import read_csv, write_csv
from churnforge.sources.store import TableStore, scratch_path
from churnforge.streaming.merge import insert_absent, upsert_latest


@pytest.fixture
def store(spark):
    return TableStore(spark, scratch_path(spark, "store"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_merge_that_stops_changes_nothing_and_can_be_repeated(spark, store, monkeypatch):
    month = lambda m: dt.date(2024, m, 1)
    table = lambda values: spark.createDataFrame(values, "id long, v int, month date")
    upsert_latest(store, "t", table([(1, 1, month(1)), (2, 1, month(1)), (3, 1, month(2))]), ["id"], "v", "month")
    before = rows(store.read("t"))

    # The job ends after the new files are written and before they are named.
    with monkeypatch.context() as patch:
        patch.setattr(files, "write_text", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upsert_latest(store, "t", table([(2, 5, month(1))]), ["id"], "v", "month")
    assert rows(store.read("t")) == before == rows(TableStore(spark, store.root).read("t"))

    with pytest.raises(ZeroDivisionError):
        with store.together():
            insert_absent(store, "t", table([(9, 9, month(3))]), ["id"], "month")
            store.set_mark("m", 7)
            assert store.read("t").count() == 4 and store.mark("m") == 7
            1 / 0
    assert rows(store.read("t")) == before and store.mark("m") is None

    upsert_latest(store, "t", table([(2, 5, month(1)), (1, 0, month(1))]), ["id"], "v", "month")
    assert rows(store.read("t")) == [(1, 1, month(1)), (2, 5, month(1)), (3, 1, month(2))]
    assert rows(TableStore(spark, store.root, version=1).read("t")) == before
    with pytest.raises(ValueError, match="earlier version"):
        TableStore(spark, store.root, version=1).set_mark("m", 1)


def test_versions_are_told_apart_by_the_months_that_changed(spark, store):
    table = lambda values: spark.createDataFrame(values, "id long, v int, month date")
    upsert_latest(store, "t", table([(k, 1, dt.date(2024, 1 + k % 3, 1)) for k in range(6)]), ["id"], "v", "month")
    upsert_latest(store, "t", table([(1, 5, dt.date(2024, 2, 1))]), ["id"], "v", "month")
    before = TableStore(spark, store.root, version=1)
    assert [r[:2] for r in rows(before.read("t", besides=store))] == [(1, 1), (4, 1)]
    assert [r[:2] for r in rows(store.read("t", besides=before))] == [(1, 5), (4, 1)]
    assert store.read("t", besides=store).count() == 0 and store.read("t").count() == 6


def test_tables_without_rows_and_appends(spark, store):
    empty = spark.createDataFrame([], "id long, month date")
    store.write(empty, "by_month", "month")
    store.write(empty, "plain")
    assert store.read("by_month").schema == store.read("plain").schema and store.read("by_month").count() == 0
    for n in (1, 2):
        store.append(spark.range(n), "log")
    assert rows(store.read("log")) == [(0,), (0,), (1,)] and store.tables() == ["by_month", "log", "plain"]


def test_csv_files_keep_every_value(spark):
    texts = ["", " ", "  a ", None, 'q"uo"te', '"', '""', "back\\slash\\", "\\", '\\"', "a,b", "line\nbreak", "cr\rx", "crlf\r\ny", "\n", "é漢😀", "\\N", "null", "#c", "x\u0000y"]
    at = dt.datetime(2026, 3, 29, 1, 30, 0, 123456, dt.timezone.utc)
    values = [(t, i or None, Decimal("-0.0001") * i, dt.date(1999, 1, 1 + i), at) for i, t in enumerate(texts)]
    table = spark.createDataFrame(values, "t string, i int, d decimal(10,4), day date, at timestamp")
    path = scratch_path(spark, "csv")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        write_csv(table, path)
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        back = read_csv(spark, path, table.schema)
        assert back.exceptAll(table).isEmpty() and table.exceptAll(back).isEmpty() and back.schema == table.schema
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("kind, value", [("int", "3.5"), ("int", ""), ("decimal(10,4)", "1.23456"), ("date", "soon"), ("smallint", "70000")])
def test_csv_values_of_another_type_fail(spark, kind, value):
    path = scratch_path(spark, "csv")
    write_csv(spark.createDataFrame([("a", value)], "k string, v string"), path)
    wanted = spark.createDataFrame([], f"k string, v {kind}").schema
    with pytest.raises(Exception, match=r"v is no"):
        read_csv(spark, path, wanted).collect()


def test_median_and_buckets_without_sorting(spark):
    draw = random.Random(3)
    groups = {"a": [draw.randrange(-(2**63), 2**63) for _ in range(40)], "b": [5, -5, 5, 7], "c": [-1]}
    table = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in [*vs, None]], "g string, v long")
    assert rows(lower_median(table, "g", "v")) == [(g, sorted(vs)[(len(vs) - 1) // 2]) for g, vs in groups.items()]

    values = [(i, draw.choice([None, 1, 1, 1, 2, 3])) for i in range(97)]
    got = rows(with_ntile_by_counts(spark.createDataFrame(values, "id int, v int"), "v", ["id"], 10, "decile").filter("v IS NOT NULL").select("v", "id", "decile"))
    small, more = divmod(len(got), 10)
    assert [d for *_, d in got] == [k + 1 for k in range(10) for _ in range(small + (k < more))]
