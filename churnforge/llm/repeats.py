"""Removal of passages that repeat across documents, by hashes of anchored windows.

A passage of ``width`` words is a repeat if another document has it too.  No
suffix tree or array is built; equal passages meet by their hashes, and each
step leaves out what can't be a repeat:

1. Every passage of ``width`` words holds an anchor, a short run of words chosen
   by its hash alone, so equal passages have it at the same place.  Passages are
   parted by that anchor; one that a single document has is no repeat.
2. Neighbouring passages with one anchor are one stretch.  Where stretches are
   equal to their ends, all of their passages are repeats.
3. Only where stretches with one anchor differ, the passages of one document of
   each are taken apart and compared one by one.

What is kept of a passage is its hash and its least document, so groups of any
size are aggregates and none is gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.llm.words import VISIBLE, Words, find_words, signed, slices
from churnforge.sources.store import materialize

#: Words in an anchor.
ANCHOR = 10


def _stretches(words: Words, width: int) -> tuple[np.ndarray, ...]:
    """(text, anchor, first passage, last passage) of runs of passages with the same anchor."""
    text, start, _ = words.windows(width, short=False)
    if not len(start):
        return text, start, start, start
    n = len(words.start)
    at = np.arange(n - ANCHOR + 1)
    # Least hash, the first one of equals; the sliding minimum doubles its reach.
    least = (words.runs.of(at, at + ANCHOR) >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    reach, wanted = 1, width - ANCHOR + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[: len(least) - step], least[step:])
        reach += step
    anchor = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    return text[first], anchor[first], start[first], start[last]


def _suffixes(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), VISIBLE)
                text, anchor, low, high = _stretches(words, width)
                keys = part.select(["id", "text_hash"]).take(pa.array(text))
                own = words.first[text]
                yield pa.RecordBatch.from_arrays(
                    [
                        *keys.columns,
                        pa.array((low - own).astype(np.int32)),
                        pa.array((high - own).astype(np.int32)),
                        signed(words.runs.of(anchor, anchor + ANCHOR)),
                        signed(words.runs.of(low, high + width)),
                    ],
                    ["id", "text_hash", "low", "high", "anchor", "stretch"],
                )

    return run


def _passages(width: int):
    """Every passage of the given runs of passages, with the hash of its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), VISIBLE)
                runs = part.column("runs")
                text = np.repeat(np.arange(part.num_rows), runs.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                low, high = (runs.flatten().field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
                n = high - low + 1
                at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - low, n)
                text = np.repeat(text, n)
                start = at + words.first[text]
                keys = part.select(["id", "text_hash"]).take(pa.array(text))
                yield pa.RecordBatch.from_arrays(
                    [*keys.columns, pa.array(at.astype(np.int32)), signed(words.runs.of(start, start + width))],
                    ["id", "text_hash", "at", "passage"],
                )

    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words in their spans; what is left is joined by single spaces."""
    for batch in batches:
        for part in slices(batch):
            words = find_words(part.column("text"), VISIBLE)
            spans = part.column("spans")
            text = np.repeat(np.arange(part.num_rows), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            low, end = (spans.flatten().field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
            n_words = len(words.start)
            cover = np.zeros(n_words + 1, np.int64)
            np.add.at(cover, low + words.first[text], 1)
            np.add.at(cover, end + words.first[text], -1)
            kept = np.flatnonzero(np.cumsum(cover[:-1]) == 0)
            last = np.ones(len(kept), bool)
            last[:-1] = words.text[kept][1:] != words.text[kept][:-1]
            # A word takes the byte behind it along, as the space to the next one.
            edges = np.zeros(len(words.data) + 2, np.int8)
            edges[words.start[kept]] = 1
            ends = words.end[kept] + ~last
            edges[ends] -= 1
            data = words.data.copy()
            data[words.end[kept[~last]]] = 0x20
            inside = np.cumsum(edges[: len(data)], dtype=np.int8) > 0
            sizes = np.bincount(words.text[kept], ends - words.start[kept], part.num_rows).astype(np.int64)
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
            result = pa.LargeStringArray.from_buffers(part.num_rows, pa.py_buffer(offsets), pa.py_buffer(data[inside]))
            removed = words.counts - np.bincount(words.text[kept], minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(words.counts.astype(np.int64)), pa.array(removed.astype(np.int64)), result.cast(pa.string())],
                ["id", "n_words", "n_removed", "kept_text"],
            )


def repeated_spans(source: DataFrame, width: int) -> DataFrame:
    """(id, text_hash, low, end): runs of words that an earlier document also has, ends exclusive.

    ``source`` has id, text_hash and text.
    """
    kind = source.schema["id"].dataType.simpleString()
    # Read twice: finding the stretches again costs less than storing them.
    suffixes = source.mapInArrow(_suffixes(width), f"id {kind}, text_hash long, low int, high int, anchor long, stretch long")
    stretches = materialize(
        suffixes.groupBy("anchor", "stretch").agg(F.min("id").alias("least"), F.count("*").alias("n"))
    )
    branching = stretches.groupBy("anchor").agg(F.count("*").alias("branches")).filter("branches > 1")
    nodes = stretches.join(branching, "anchor", "left").filter("n > 1 OR branches > 1")
    found = materialize(
        suffixes.join(nodes.select("stretch", "least", "branches"), "stretch").select(
            "id", "text_hash", "low", "high", "branches", (F.col("id") > F.col("least")).alias("later")
        )
    )
    whole = found.filter("later").select("id", "text_hash", "low", (F.col("high") + width).alias("end"))

    runs = found.filter("NOT later AND branches > 1").groupBy("id", "text_hash").agg(F.collect_set(F.struct("low", "high")).alias("runs"))
    # A left join, as for the removal: so both read the same shuffle of the texts.
    texts = source.join(runs, ["id", "text_hash"], "left").select("id", "text_hash", "text", "runs")
    passages = texts.mapInArrow(_passages(width), f"id {kind}, text_hash long, at int, passage long")
    deep = passages.groupBy("passage").agg(F.min("id").alias("least"), F.max("id").alias("most")).filter("least < most")
    parts = passages.join(deep, "passage").filter("id > least").select("id", "text_hash", F.col("at").alias("low"), (F.col("at") + width).alias("end"))
    return whole.union(parts)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 50) -> DataFrame:
    """(id, n_words, n_removed, kept_text) for every row of ``docs``.

    Words stand between white space.  A word is removed if a passage of
    ``width`` words around it also starts in a document with a smaller id, in
    the documents as they are given.  ``kept_text`` has the other words with
    single spaces between them.  A null text has no words.  Documents without
    id lose nothing and take nothing from others; rows with equal ids don't
    count as earlier than each other.
    """
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    spans = repeated_spans(source, width).groupBy("id", "text_hash").agg(F.collect_list(F.struct("low", "end")).alias("spans"))
    marked = source.join(spans, ["id", "text_hash"], "left").select("id", "text", "spans")
    return marked.mapInArrow(_remove, f"id {kind}, n_words long, n_removed long, kept_text string")
