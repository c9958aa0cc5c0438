"""Secret scans: known forms of credentials, and random strings told by Markov models.

Three patterns find credentials by their form.  Beyond them, long runs of
letters and digits are judged by two character Markov models, one of random
strings and one of ordinary identifiers: a run is a secret if it is likelier
random by a margin.  The models are tables of character pairs that enter the
scan as one constant, so a scan is a single pass of column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_VALUE = "[A-Za-z0-9+/_.=-]+"
#: Kinds in the order in which spans at one place are listed.
ASSIGN, ACCESS, HEX, RANDOM = "assign", "access", "hex", "random"
ASSIGN_PATTERN = rf"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({_VALUE})"""
ACCESS_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_PATTERN = "[0-9a-f]{24,}"
#: Runs that the models judge; a mere number is no credential.
RUN_PATTERN = "(?![0-9]+(?![A-Za-z0-9+/_-]))[A-Za-z0-9+/_-]{16,}"

#: Characters that the models know; every other one counts as the same.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"
_N = len(ALPHABET) + 1
#: Pairs that a character's overall share counts for.
LEAN = 10.0


def _found(text: Column, pattern: str, kind: str, rank: int, keep: Callable[[Column], Column] | None = None) -> Column:
    """Matches of a pattern as an array of (start, rank, end, kind, value), positions in code points."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    span = lambda start, value: F.struct(
        start.cast("int").alias("start"),
        F.lit(rank).alias("rank"),
        (start + F.length(value)).cast("int").alias("end"),
        F.lit(kind).alias("kind"),
        value.alias("value"),
    )
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        here = F.array(span(start, pair["value"]))
        found = here if keep is None else F.when(keep(pair["value"]), here).otherwise(none)
        return F.struct((start + F.length(pair["value"])).alias("at"), F.concat(state["spans"], found).alias("spans"))

    pairs = F.zip_with(gaps, matches, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    pairs = F.filter(pairs, lambda p: p["value"].isNotNull())  # the last gap has no match behind it
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def known_secrets(text: Column) -> Column:
    """Spans of the three known forms, in order.

    A value that follows the name of a secret needs 6 characters, an access key
    20 and a hexadecimal string 24.
    """
    long_enough = lambda match: F.length(F.regexp_extract(match, ASSIGN_PATTERN, 2)) >= 6
    return F.array_sort(
        F.concat(
            _found(text, ASSIGN_PATTERN, ASSIGN, 0, long_enough),
            _found(text, ACCESS_PATTERN, ACCESS, 1),
            _found(text, HEX_PATTERN, HEX, 2),
        )
    )


def labelled_runs(docs: DataFrame, text_col: str = "text", sample: int = 20_000) -> DataFrame:
    """(value, secret) to train on: runs of the corpus, labelled by whether a known form covers them.

    At most ``sample`` different ones of either label, taken in the order of a
    hash; a value counts once however often the corpus repeats it.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = F.transform(
        F.filter(known_secrets(text), lambda s: s["end"] > s["start"]),
        lambda s: F.when(s["kind"] == ASSIGN, F.regexp_extract(s["value"], ASSIGN_PATTERN, 2)).otherwise(s["value"]),
    )
    named = lambda values, secret: F.transform(values, lambda v: F.struct(v.alias("value"), F.lit(secret).alias("secret")))
    words = F.regexp_extract_all(text, F.lit("(?<![A-Za-z0-9+/_.=-])[A-Za-z_-]{12,}(?![A-Za-z0-9+/_=-])"), F.lit(0))
    rows = docs.select(F.explode(F.concat(named(known, True), named(words, False))).alias("row")).select("row.*").distinct()
    order = F.xxhash64("value")
    return rows.filter("secret").orderBy(order).limit(sample).union(rows.filter("NOT secret").orderBy(order).limit(sample))


def _pairs(value: Column) -> Column:
    """Codes of the neighbouring characters of a string."""
    letters = F.split(value, "")
    codes = F.transform(letters, lambda c: F.instr(F.lit(ALPHABET), c))
    return F.transform(F.sequence(F.lit(1), F.size(codes) - 1), lambda i: F.element_at(codes, i) * _N + F.element_at(codes, i + 1))


def train_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio (random over ordinary) of every pair of characters, given the first.

    ``samples`` has value and secret; without any, both models are even and the ratios are 0.
    """
    pairs = samples.filter("length(value) > 1").select("secret", F.explode(_pairs(F.col("value"))).alias("pair"))
    counts = {(r["secret"], r["pair"]): r["n"] for r in pairs.groupBy("secret", "pair").agg(F.count("*").alias("n")).collect()}
    table = lambda secret: [[counts.get((secret, a * _N + b), 0) for b in range(_N)] for a in range(_N)]
    random, ordinary = _log_model(table(True)), _log_model(table(False))
    return [x - y for x, y in zip(random, ordinary, strict=True)]


def _log_model(counts: list[list[int]]) -> list[float]:
    """Log-probability of each character after each other one, leaning on how common it is where pairs are few."""
    total = sum(map(sum, counts))
    common = [(sum(row[b] for row in counts) + 0.5) / (total + 0.5 * _N) for b in range(_N)]
    return [math.log((n + LEAN * p) / (sum(row) + LEAN)) for row in counts for n, p in zip(row, common, strict=True)]


def random_runs(text: Column, ratios: list[float], margin: float = 12.0) -> Column:
    """Spans of runs that are likelier random than ordinary by ``margin`` in log-likelihood."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    score = lambda value: F.aggregate(_pairs(value), F.lit(0.0), lambda total, pair: total + F.get(table, pair))
    return _found(text, RUN_PATTERN, RANDOM, 3, lambda value: score(value) > margin)


def find_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text") -> DataFrame:
    """``docs`` with ``secrets``, an array of (start, rank, end, kind, value) in order.

    Holds all known forms, and the random runs that none of them touches.
    Positions are code points, ends exclusive.  A null or empty text has none;
    repeated rows are answered alike; a column named secrets is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # One column at a time, so that no scan is repeated.
    scanned = docs.withColumn("__known", known_secrets(text)).withColumn("__random", random_runs(text, ratios))
    apart = lambda run: ~F.exists("__known", lambda s: (s["start"] < run["end"]) & (run["start"] < s["end"]))
    spans = F.when(F.size("__random") == 0, F.col("__known")).otherwise(
        F.array_sort(F.concat("__known", F.filter("__random", apart)))
    )
    return scanned.withColumn("secrets", spans).drop("__known", "__random")
