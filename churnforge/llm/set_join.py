"""Exact joins of similar sets by prefix filtering.

A set is an array of 32-bit tokens, the rarest first.  Two sets whose Jaccard
similarity reaches a bound share one of their first tokens, so sets are joined
on those prefixes.  Their sizes, the places of the shared token and small
bitmaps of the sets bound how similar a pair can be and drop nearly all other
pairs within the join; the rest are verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Counters that tokens share; more than one token in a counter only blurs the order by rarity.
COUNTERS = 1 << 18


def counter_of(tokens: np.ndarray) -> np.ndarray:
    return (tokens & np.uint64(COUNTERS - 1)).astype(np.int64)


def total_counts(partial: DataFrame) -> np.ndarray:
    """Add up (counter, n) of all tasks: a table of fixed size."""
    found = partial.groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"]] = found["n"]
    return counts


def counted(counts: np.ndarray) -> pa.RecordBatch:
    some = np.flatnonzero(counts)
    return pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["counter", "n"])


def _tokens(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().view(np.uint32).astype(np.uint64)


def rarest_first(sets: DataFrame) -> DataFrame:
    """``sets`` (node, tokens), each with its tokens in the order of how rare they are in all sets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            counts += np.bincount(counter_of(_tokens(batch.column("tokens"))), minlength=COUNTERS)
        yield counted(counts)

    rarity = total_counts(sets.select("tokens").mapInArrow(count, "counter long, n long"))

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            token, sizes = _tokens(lists), lists.value_lengths().to_numpy()
            ranked = token[np.lexsort((token, rarity[counter_of(token)], np.repeat(np.arange(len(sizes)), sizes)))]
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            ordered = pa.ListArray.from_arrays(pa.array(ends), pa.array(ranked.astype(np.uint32).view(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("node"), ordered], ["node", "tokens"])

    return sets.select("node", "tokens").mapInArrow(order, "node long, tokens array<int>")


def _least_common(a: Column, b: Column, similarity: float) -> Column:
    """How many tokens two sets of these sizes share at least, if they are similar enough."""
    return F.ceil((a + b) * (similarity / (1 + similarity)) - 1e-9)


def with_shared(sets: DataFrame) -> DataFrame:
    """Add ``shared``: how many tokens of a set are in any other one.

    Sets that derive from one text by many different edits have few enough in
    common with all others to be left out of a join.
    """
    owners = sets.select("node", F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n"), F.min("node").alias("node"))
    alone = owners.filter("n = 1").groupBy("node").agg(F.count("*").alias("alone"))
    return sets.join(alone, "node", "left").select("*", (F.size("tokens") - F.coalesce("alone", F.lit(0))).alias("shared")).drop("alone")


def _mark(word: int, words: int) -> Column:
    """Part ``word`` of a set's bitmap: a bit is set where an odd number of its tokens fall on it."""
    place = f"shiftrightunsigned(t, {27 - words.bit_length()})"
    return F.expr(f"aggregate(tokens, 0L, (a, t) -> IF(shiftrightunsigned({place}, 6) = {word}, a ^ shiftleft(1L, {place}), a))")


def with_marks(sets: DataFrame, words: int = 1) -> DataFrame:
    """Add a bitmap of each set, in ``words`` (a power of two) longs ``mark0``...

    Bitmaps tell sets apart as long as similar ones may differ in fewer tokens
    than about half their bits: one long for lines, more for texts.
    """
    return sets.select("*", *(_mark(k, words).alias(f"mark{k}") for k in range(words)))


def leading(sets: DataFrame, similarity: float) -> DataFrame:
    """``sets`` with their ``size`` and the ``first`` tokens on which they are joined, in place of all tokens."""
    size = F.coalesce(F.size("tokens"), F.lit(0))
    length = (size - F.ceil(size * similarity - 1e-9) + 1).cast("int")
    rest = [c for c in sets.columns if c != "tokens"]
    return sets.select(*rest, size.alias("size"), F.slice("tokens", F.lit(1), length).alias("first"))


def by_token(heads: DataFrame) -> DataFrame:
    """A row for each ``first`` token of a set: the ``token`` and its place ``at``."""
    return heads.select("*", F.posexplode("first").alias("at", "token")).drop("first")


def may_match(columns: list[str], similarity: float) -> Column:
    """Whether two prefix rows of one token (the other's columns named ``o_``) may come from similar sets.

    Two sets are found by the first token that they share: what they have in
    common then lies at or behind its place in both.  Where rows have
    ``shared``, it bounds their similarity too.
    """
    x, y, i, j = map(F.col, ("size", "o_size", "at", "o_at"))
    common = F.least(x - i, y - j)
    if "shared" in columns:
        common = F.least(common, "shared", "o_shared")
    # Every bit in which two bitmaps differ takes a token that only one of the sets has.
    marks = [c for c in columns if c.startswith("mark")]
    differing = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"o_{c}"))) for c in marks), F.lit(0))
    least = _least_common(x, y, similarity)
    return (common >= least) & (F.least(x, y) >= F.greatest(x, y) * similarity - 1e-9) & (differing <= x + y - 2 * least)


def as_others(rows: DataFrame) -> DataFrame:
    """``rows`` as the other side of a join on ``token``."""
    return rows.select("token", *(F.col(c).alias(f"o_{c}") for c in rows.columns if c != "token"))


def possible_pairs(some: DataFrame, others: DataFrame, similarity: float) -> DataFrame:
    """(node, other) of prefixes that share a token and may be similar enough; where both have a ``group``, only across groups."""
    apart = F.col("group") != F.col("o_group") if "group" in some.columns else F.col("node") != F.col("o_node")
    pairs = some.join(as_others(others), "token").filter(may_match(some.columns, similarity) & apart)
    return pairs.select("node", F.col("o_node").alias("other")).distinct()


def verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (node, other) whose sets are similar enough, with the other columns of both (``o_`` for the other's)."""
    others = sets.toDF(*("other" if c == "node" else f"o_{c}" for c in sets.columns))
    both = pairs.join(sets, "node").join(others, "other")
    common = F.size(F.array_intersect("tokens", "o_tokens"))
    alike = common >= _least_common(F.size("tokens"), F.size("o_tokens"), similarity)
    return both.filter(alike).drop("tokens", "o_tokens")
