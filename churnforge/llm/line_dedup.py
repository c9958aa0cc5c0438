"""Removal of near-duplicate lines by an exact set-similarity join.

A line is the set of its words, ordered by rarity.  Lines that share one of
their rarest words are compared, as far as their lengths and the word's places
allow for a match.

Lines of one text edited a thousand times would make a million pairs.  So each
line is first compared with the earliest line under each of its prefix words,
which settles such groups, and only lines without a match there are joined with
all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnforge.llm.set_join import (
    COUNTERS,
    as_others,
    by_token,
    counted,
    counter_of,
    leading,
    may_match,
    total_counts,
    verified,
)
from churnforge.llm.words import LETTERS, Words, find_words, mix, signed, slices
from churnforge.sources.store import materialize, materialize_columns

#: Parts of a line's bitmap, a long each: together they tell lines of up to some 200 words apart.
MARKS = ["mark0", "mark1"]
#: Lines are joined on one such part of their words at a time.
TOKEN_PARTS = 2


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for part in slices(batch):
            words = find_words(part.column("text"), LETTERS, lower=True)
            counts += np.bincount(counter_of(words.hashes >> np.uint64(32)), minlength=COUNTERS)
    yield counted(counts)


def _line_of(words: Words) -> np.ndarray:
    """Number of each word's line in its text."""
    breaks = np.flatnonzero(words.data == 0x0A)
    before = np.searchsorted(breaks, words.start)
    some = np.flatnonzero(words.counts)
    opening = np.zeros(len(words.counts), np.int64)
    opening[some] = np.searchsorted(breaks, words.origin[some])
    return before - opening[words.text]


def _rarest_first(counts: np.ndarray):
    """A one-to-one mapping of 32-bit tokens after which the rarest are the least."""
    rank = np.empty(COUNTERS, np.uint64)
    rank[np.argsort(counts, kind="stable")] = np.arange(COUNTERS, dtype=np.uint64)
    bits = COUNTERS.bit_length() - 1
    return lambda tokens: rank[counter_of(tokens)] << np.uint64(32 - bits) | tokens >> np.uint64(bits)


def _lines(counts: np.ndarray | None):
    """(id, text_hash, line, node) of every line with words; lines of equal words, in any order, share a node.

    Given the ``counts`` of words, their tokens come along, each once and the
    rarest first, with a bitmap of them in ``MARKS``: a bit is set where an odd
    number of tokens fall on it.
    """
    ranked = None if counts is None else _rarest_first(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), LETTERS, lower=True)
                line = _line_of(words)
                new = np.ones(len(line), bool)
                new[1:] = (line[1:] != line[:-1]) | (words.text[1:] != words.text[:-1])
                first = np.flatnonzero(new)
                token = words.hashes >> np.uint64(32)
                # A line's hash is the sum of its words', which has no order.
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(token + np.uint64(1)), dtype=np.uint64)])
                columns = [
                    *part.select(["id", "text_hash"]).take(pa.array(words.text[first])).columns,
                    pa.array(line[first].astype(np.int32)),
                    signed(mix(sums[np.append(first[1:], len(line))] - sums[first]) if len(first) else sums[:0]),
                ]
                names = ["id", "text_hash", "line", "node"]
                if ranked:
                    keys = np.cumsum(new).astype(np.uint64) << np.uint64(32) | ranked(token)
                    keys.sort()
                    fresh = np.ones(len(keys), bool)
                    fresh[1:] = keys[1:] != keys[:-1]
                    keys = keys[fresh]
                    starts = np.searchsorted(keys >> np.uint64(32), np.arange(1, len(first) + 2, dtype=np.uint64))
                    tokens = keys.astype(np.uint32)
                    columns.append(pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(tokens.view(np.int32))))
                    bit = np.uint64(1) << (keys & np.uint64(63))
                    part_of = tokens >> 6 & len(MARKS) - 1
                    for k in range(len(MARKS)):
                        columns.append(signed(np.bitwise_xor.reduceat(np.where(part_of == k, bit, np.uint64(0)), starts[:-1])))
                    names += ["tokens", *MARKS]
                yield pa.RecordBatch.from_arrays(columns, names)

    return run


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, dropped = batch.column("text"), batch.column("dropped")
        kept, n_lines, n_removed = [], [], []
        for row in range(batch.num_rows):
            text, gone = texts[row].as_py(), set(dropped[row].as_py() or ())
            lines = text.split("\n") if text is not None else []
            n_lines.append(len(lines))
            n_removed.append(len(gone))
            kept.append("\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(n_lines, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
            ["id", "n_lines", "n_removed", "kept_text"],
        )


def similar_earlier(sets: DataFrame, similarity: float) -> DataFrame:
    """(node) of every set that has a similar one at an earlier place.

    ``sets`` has node, place (a struct that begins with none and id), tokens,
    rarest first, and marks.
    """

    def candidates(heads: DataFrame, pairs_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
        # One part of the tokens after the other, so that the rows of one part at a time take disk.
        parts = (by_token(heads).filter(F.pmod("token", F.lit(TOKEN_PARTS)) == k).repartition("token") for k in range(TOKEN_PARTS))
        found = [materialize(pairs_of(rows).select("node", F.col("o_node").alias("other")).distinct()) for rows in parts]
        return reduce(DataFrame.union, found).distinct()

    def later(pairs: DataFrame) -> DataFrame:
        some = pairs.select(F.explode(F.array("node", "other")).alias("node")).distinct()
        few = materialize(sets.select("node", "place", "tokens").join(some, "node", "left_semi"))
        last = F.when(F.col("o_place") < F.col("place"), F.col("node")).otherwise(F.col("other"))
        return materialize(verified(pairs, few, similarity).select(last.alias("node")).distinct())

    def with_earliest(rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in ("none", "id", "token")]
        first = F.min(F.struct("none", "id", *rest)).over(Window.partitionBy("token"))
        both = rows.select(*rest, first.alias("first")).select(*rest, *(F.col(f"first.{c}").alias(f"o_{c}") for c in rest))
        return both.filter(may_match(rows.columns, similarity) & (F.col("node") != F.col("o_node")))

    def with_others(rows: DataFrame) -> DataFrame:
        once = F.when(F.col("settled"), False).otherwise(F.col("o_settled") | (F.col("node") < F.col("o_node")))
        return rows.join(as_others(rows), "token").filter(once & may_match(rows.columns, similarity))

    # One shuffle serves both sides of a join as long as both read the same columns and none may be null:
    # else Spark filters nulls on one side only, and shuffles twice.
    known = [F.coalesce(c, F.lit(0)).alias(c) for c in ("node", *MARKS)]
    heads = leading(sets.select(*known, "place.none", "place.id", "tokens"), similarity)
    settled = later(candidates(heads, with_earliest))

    flagged = heads.drop("none", "id").join(settled.withColumn("settled", F.lit(True)), "node", "left").withColumn("settled", F.col("settled").isNotNull())
    return settled.union(later(candidates(materialize_columns(flagged), with_others))).distinct()


def remove_similar_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8
) -> DataFrame:
    """(id, n_lines, n_removed, kept_text) for every row of ``docs``.

    A line is removed if an earlier one, in the same document or one with a
    smaller id, has a set of words with a Jaccard similarity of at least
    ``similarity``.  Words are runs of letters and digits in lower case, told
    apart by 32-bit hashes.  Lines without words stay.  A null text has no
    lines and stays null; documents without id come last; repeated rows of a
    document are answered alike.
    """
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    counts = total_counts(source.select("text").mapInArrow(_count_words, "counter long, n long"))

    place = F.struct(F.col("id").isNull().alias("none"), "id", "text_hash", "line")
    plain = f"id {kind}, text_hash long, line int, node long"
    lines = source.mapInArrow(_lines(counts), f"{plain}, tokens array<int>, {', '.join(f'{m} long' for m in MARKS)}")
    sets = materialize_columns(lines.groupBy("node").agg(F.min(place).alias("place"), *(F.first(c).alias(c) for c in ("tokens", *MARKS))))
    later = similar_earlier(sets, similarity).withColumn("similar", F.lit(True))
    firsts = sets.select("node", "place").join(later, "node", "left")

    again = source.mapInArrow(_lines(None), plain).withColumn("own", place)
    dropped = again.join(firsts, "node").filter("similar OR own <> place").groupBy("id", "text_hash")
    dropped = materialize(dropped.agg(F.collect_set("line").alias("dropped")).toDF("__id", "__hash", "dropped"))
    same = F.col("id").eqNullSafe(F.col("__id")) & (F.col("text_hash") == F.col("__hash"))
    marked = source.join(dropped, same, "left").select("id", "text", "dropped")
    return marked.mapInArrow(_without_lines, f"id {kind}, n_lines long, n_removed long, kept_text string")
