"""Near-duplicate documents by DartMinHash signatures and banded joining.

A text is a weighted set: its word shingles, each weighing as often as it
occurs.  Hashed darts are thrown at the plane of weight and rank above every
shingle; those that land within a shingle's weight count, and each coordinate
of the signature keeps the dart of least rank.  Darts are thrown strip by
strip of rank and only until every coordinate has one, so a long text costs
little more than one hash a word.  Two texts agree in a coordinate with the
probability of their weighted Jaccard similarity.

Texts that agree in a band of coordinates share a bucket and are compared
exactly.  First each text meets one pivot of its bucket: the text that shares
most buckets with others, which in a group of edited copies is the one they
derive from.  Links make groups.  A text whose pivot is in another group may
still be like a third text of the bucket; such texts are joined with those of
other groups on their rarest shingles.  So no bucket is gathered or expanded into
all of its pairs, and no link that decides on a class is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge.llm.components import connected_components
from churnforge.llm.rows import take_copies
from churnforge.llm.set_join import (
    by_token,
    leading,
    possible_pairs,
    rarest_first,
    verified,
    with_marks,
    with_shared,
)
from churnforge.llm.words import LETTERS, RunHashes, Words, find_words, mix, signed, slices
from churnforge.sources.store import materialize

_EMPTY = np.uint64(2**64 - 1)
_STEP = np.uint64(0xD1342543DE82EF95)


def weighted_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, unit) of every shingle occurrence; the nth occurrence in a text has its own unit.

    Sets of units have the Jaccard similarity of the texts' weighted shingles.
    """
    text, start, end = words.windows(width)
    shingle = words.runs.of(start, end)
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    fresh = np.ones(len(text), bool)
    fresh[1:] = (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])
    at = np.arange(len(text))
    seen = (at - np.maximum.accumulate(np.where(fresh, at, 0))).astype(np.uint64)
    return text, mix(shingle + seen * _STEP)


@cache
def _dart_counts(length: float) -> np.ndarray:
    """Cumulative Poisson probabilities of the number of darts on a strip of that length."""
    most = int(length + 12 * math.sqrt(length) + 12)
    return np.cumsum([math.exp(n * math.log(length) - length - math.lgamma(n + 1)) for n in range(most)])


def dart_signatures(text: np.ndarray, units: np.ndarray, n_texts: int, coordinates: int) -> np.ndarray:
    """The least dart of each coordinate (n_texts x coordinates) for texts that have units."""
    least = np.full(n_texts * coordinates, _EMPTY)
    low, high, strip = 0.0, 1 / 16, 0
    while len(units):
        cells = mix(units ^ mix(np.full(1, strip + 1, np.uint64)))
        count = np.searchsorted(_dart_counts(high - low), (cells >> np.uint64(11)) * 2.0**-53, side="right")
        hit = np.flatnonzero(count)
        count = count[hit]
        cell = np.repeat(hit, count)
        nth = (np.arange(len(cell)) - np.repeat(np.cumsum(count) - count, count)).astype(np.uint64)
        dart = mix(cells[cell] ^ mix(nth + np.uint64(1)))
        rank = low + (high - low) * (dart >> np.uint64(32)) * 2.0**-32
        value = ((rank * 2.0**18).astype(np.uint64) << np.uint64(32)) | (dart & np.uint64(0xFFFFFFFF))
        coordinate = (mix(dart) % np.uint64(coordinates)).astype(np.int64)
        np.minimum.at(least, text[cell] * coordinates + coordinate, value)
        open_ = (least.reshape(n_texts, coordinates) == _EMPTY).any(axis=1)[text]
        text, units = text[open_], units[open_]
        low, high, strip = high, high * 2, strip + 1
    return least.reshape(n_texts, coordinates)


def _profiles(width: int, coordinates: int, rows: int):
    """Of each text: its identity (equal for equal words) and one hash per band; none without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), LETTERS, lower=True)
                n = part.num_rows
                signature = dart_signatures(*weighted_shingles(words, width), n, coordinates)
                ends = np.arange(0, n * coordinates + 1, rows)
                bands = RunHashes(signature.ravel()).of(ends[:-1], ends[1:]).reshape(n, -1)
                bands = mix(bands + np.arange(bands.shape[1], dtype=np.uint64))
                some = np.flatnonzero(words.counts)
                node = words.runs.of(words.first[:-1], words.first[1:])[some]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(some) + 1, dtype=np.int32) * bands.shape[1]), signed(bands[some].ravel())
                )
                kept = part.select(["id", "text_hash"]).take(pa.array(some))
                yield pa.RecordBatch.from_arrays([*kept.columns, signed(node), lists], ["id", "text_hash", "node", "bands"])

    return run


def _unit_sets(width: int):
    """The weighted shingles of each text as 32-bit tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), LETTERS, lower=True)
                text, units = weighted_shingles(words, width)
                ends = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                values = pa.array((units >> np.uint64(32)).astype(np.uint32).view(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), pa.ListArray.from_arrays(pa.array(ends), values)], ["node", "tokens"]
                )

    return run


def _wordless(text_col: str) -> Column:
    return ~F.coalesce(text_col, F.lit("")).rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    similarity: float = 0.8,
    coordinates: int = 120,
    rows: int = 5,
) -> DataFrame:
    """Group of every document that has words: (id, text_hash, component), one row per row of ``docs``.

    Words are runs of letters and digits in lower case; documents are linked
    when their weighted ``width``-word shingles have a Jaccard similarity of at
    least ``similarity``, and a group is all that links join.  A text of fewer
    words is one shingle.  ``component`` depends on texts alone, so documents
    that share an id or have none are told apart.  ``text_hash`` is xxhash64 of
    the text.  With 24 bands of 5, a pair at 0.8 shares a bucket with a
    probability above 0.9999.
    """
    source = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text")
    )
    id_type = source.schema["id"].dataType.simpleString()
    profiles = materialize(
        source.mapInArrow(
            _profiles(width, coordinates, rows), f"id {id_type}, text_hash long, node long, bands array<long>"
        )
    )
    # One row per different sequence of words; exact copies take part through it.
    nodes = profiles.groupBy("node").agg(F.first("bands").alias("bands"))
    slots = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = slots.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    slots = materialize(slots.join(shared, "bucket"))
    crowd = slots.groupBy("node").agg(F.sum("n").alias("crowd"))
    slots = slots.drop("n").join(crowd, "node")

    one = F.min(F.struct(F.col("id").isNull(), F.col("id").alias("id"), F.col("text_hash").alias("hash"))).alias("one")
    wanted = profiles.join(crowd, "node", "left_semi").groupBy("node").agg(one).select("node", F.col("one.id").alias("__id"), "one.hash")
    texts = source.join(wanted, F.col("id").eqNullSafe(F.col("__id")) & (F.col("text_hash") == F.col("hash"))).select("node", "text")
    sets = materialize(texts.mapInArrow(_unit_sets(width), "node long, tokens array<int>").dropDuplicates(["node"]))

    pivots = slots.groupBy("bucket").agg(F.max_by("node", F.struct("crowd", "node")).alias("other"))
    met = materialize(slots.join(pivots, "bucket").filter("node <> other").select("bucket", "node", "other"))
    links = materialize(verified(met.select("node", "other").distinct(), sets, similarity))

    # What is left to find are links between groups, at texts whose pivot is in another group.
    groups = sets.select("node").join(connected_components(links.toDF("a", "b")), "node", "left")
    groups = materialize(groups.select("node", F.coalesce("component", "node").alias("group")))
    far = met.join(groups, "node").join(groups.toDF("other", "o_group"), "other").filter("group <> o_group")
    far = materialize(far.select("bucket", "node").distinct())
    around = slots.join(far.select("bucket").distinct(), "bucket", "left_semi").select("node").distinct()
    near = materialize(with_shared(rarest_first(sets.join(around, "node", "left_semi"))))
    tokens = materialize(by_token(leading(with_marks(near.join(groups, "node"), 8), similarity)))
    rest = tokens.join(far.select("node").distinct(), "node", "left_semi")
    links = materialize(links.union(verified(possible_pairs(rest, tokens, similarity), sets, similarity)))
    member = (
        profiles.select("id", "text_hash", "node")
        .join(connected_components(links.toDF("a", "b")), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    return materialize(member.select("id", "text_hash", "component"))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Class of every document: (id, text_hash, class_id), one row per row of ``docs``.

    Classes are those of ``near_duplicate_groups``, which takes the same
    options; ``class_id`` is the least id in the class.  Documents without words
    (null and empty texts too) stand alone: their class is their own id.
    Repeated rows and repeated ids each keep their row; ``text_hash`` tells rows
    with the same id apart.
    """
    member = near_duplicate_groups(docs, id_col, text_col, **options)
    least = member.groupBy("component").agg(F.min("id").alias("class_id"))
    classes = member.join(least, "component").select("id", "text_hash", "class_id")
    alone = docs.filter(_wordless(text_col)).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(id_col).alias("class_id")
    )
    return classes.union(alone)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that of the least id, then text hash.

    A document without an id is taken only where none of its group has one.
    Documents without words all stay; the columns of ``docs`` are unchanged.
    """
    member = near_duplicate_groups(docs, id_col, text_col, **options)
    same = member.groupBy("component", "id", "text_hash").agg(F.count("*").alias("n_rows"))
    row = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash", "n_rows")
    stay = same.groupBy("component").agg(F.min(row).alias("row"))
    plan = materialize(stay.select("row.id", "row.text_hash", F.lit(1).alias("copies"), "row.n_rows"))
    return take_copies(docs, plan, id_col, text_col).union(docs.filter(_wordless(text_col)))
