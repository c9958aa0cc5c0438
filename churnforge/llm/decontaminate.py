"""Benchmark decontamination: passages of benchmark items inside documents.

A set join with prefix filtering.  The records are windows of item words, their
tokens are short word shingles.  A document that contains a whole window has
all of its shingles, so one of them is prefix enough: the one that is rarest in
the corpus.  Only where that shingle occurs is a window tried, if the text has
room for it there, and its words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.llm.words import LETTERS, find_words, signed, slices

#: Words in a token of the join.
SHINGLE = 3


def _item_windows(width: int):
    """Of each item: its windows, with the hashes of their words and of their shingles in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), LETTERS, lower=True)
                text, start, end = words.windows(width)
                tokens = np.maximum(end - start - SHINGLE + 1, 1)
                ends = np.concatenate([[0], np.cumsum(tokens)])
                first = np.arange(ends[-1]) - np.repeat(ends[:-1], tokens) + np.repeat(start, tokens)
                token = words.runs.of(first, np.minimum(first + SHINGLE, np.repeat(end, tokens)))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("item").take(pa.array(text)),
                        pa.array((end - start).astype(np.int32)),
                        signed(words.runs.of(start, end)),
                        pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), signed(token)),
                    ],
                    ["item", "length", "window", "tokens"],
                )

    return run


def _count_tokens(known: np.ndarray, widths: list[int]):
    """How often a task's documents hold each of the ``known`` tokens (sorted)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(known), np.int64)
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), LETTERS, lower=True)
                for width in widths:
                    _, start, end = words.windows(width, short=False)
                    token = words.runs.of(start, end)
                    at = np.minimum(np.searchsorted(known, token), len(known) - 1)
                    counts += np.bincount(at[known[at] == token], minlength=len(known))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["token", "n"])

    return run


@dataclass
class _Index:
    """Item windows by their rarest token; arrays are in the order of ``prefix``."""

    prefix: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    window: np.ndarray
    item: np.ndarray
    names: list[str]
    widths: list[int]


def _index(windows: DataFrame, docs: DataFrame) -> _Index:
    table = windows.toArrow().combine_chunks()
    column = lambda name: table.column(name).combine_chunks()
    length, window = column("length").to_numpy(), column("window").to_numpy().view(np.uint64)
    lists = column("tokens")
    token = lists.flatten().to_numpy().view(np.uint64)
    sizes = np.maximum(length - SHINGLE + 1, 1)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    offset = np.arange(len(token)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    known, code = np.unique(token, return_inverse=True)
    widths = sorted({int(x) for x in np.minimum(length, SHINGLE)})
    counts = np.zeros(len(known), np.int64)
    if len(known):
        found = docs.mapInArrow(_count_tokens(known, widths), "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
        found = found.toPandas()  # at most a row for each token of the block
        counts[found["token"]] = found["n"]
    order = np.lexsort((offset, token, counts[code], owner))
    rarest = order[np.searchsorted(owner[order], np.arange(len(sizes)))]
    order = np.argsort(token[rarest], kind="stable")
    names, item = np.unique(np.array(column("item").to_pylist(), object), return_inverse=True)
    return _Index(
        token[rarest][order], offset[rarest][order], length[order].astype(np.int64), window[order], item[order], list(names), widths
    )


def _probe(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: _Index = shared.value
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), LETTERS, lower=True)
                hits, items = [np.zeros(0, np.int64)], [np.zeros((0, 2), np.int64)]
                for width in index.widths:
                    text, start, end = words.windows(width, short=False)
                    token = words.runs.of(start, end)
                    low = np.searchsorted(index.prefix, token, side="left")
                    found = np.flatnonzero(index.prefix[np.minimum(low, len(index.prefix) - 1)] == token)
                    low, n = low[found], np.searchsorted(index.prefix, token[found], side="right") - low[found]
                    row = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
                    text, start = np.repeat(text[found], n), np.repeat(start[found], n) - index.offset[row]
                    room = (start >= words.first[text]) & (start + index.length[row] <= words.first[text + 1])
                    text, start, row = text[room], start[room], row[room]
                    same = words.runs.of(start, start + index.length[row]) == index.window[row]
                    text, start, row = text[same], start[same], row[same]
                    length = index.length[row]
                    hits.append(np.arange(length.sum()) - np.repeat(np.cumsum(length) - length - start, length))
                    items.append(np.stack([text, index.item[row]], axis=1))
                hit = np.unique(np.concatenate(hits))
                item = np.unique(np.concatenate(items), axis=0)
                texts = np.arange(part.num_rows + 1)
                lists = lambda rows, values: pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(rows, texts).astype(np.int32)), values
                )
                inside = words.text[hit]
                yield pa.RecordBatch.from_arrays(
                    [
                        *part.select(["id", "text_hash"]).columns,
                        pa.array(words.counts.astype(np.int64)),
                        lists(inside, pa.array((hit - words.first[inside]).astype(np.int32))),
                        lists(item[:, 0], pa.array([index.names[i] for i in item[:, 1]], pa.string())),
                    ],
                    ["id", "text_hash", "n_words", "hits", "items"],
                )

    return run


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    width: int = 10,
    block: int = 250_000,
) -> DataFrame:
    """(id, text_hash, n_words, hits, items) for every row of ``docs``.

    Words are runs of letters and digits, ASCII letters in lower case.  A
    window is ``width`` consecutive words of an item, or all words of a shorter
    one.  ``hits`` are the positions of document words inside any occurrence of
    a window and ``items`` the sorted names of the items they come from (an
    item without an id is named by the empty string).  Null and empty texts
    have no words and no hits; an empty benchmark hits nothing; repeated rows
    are answered alike.  ``text_hash`` is xxhash64 of the text.

    About ``block`` windows at a time are held in memory; a larger benchmark
    takes one more pass over the documents for each further block.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    named = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), "text")
    windows = named.mapInArrow(_item_windows(width), "item string, length int, window long, tokens array<long>")
    blocks = max(1, -(-windows.count() // block))
    kind = source.schema["id"].dataType.simpleString()
    found = []
    for k in range(blocks):
        mine = windows.filter(F.pmod(F.col("window"), F.lit(blocks)) == k) if blocks > 1 else windows
        shared = spark.sparkContext.broadcast(_index(mine, source.select("text")))
        found.append(
            source.mapInArrow(_probe(shared), f"id {kind}, text_hash long, n_words long, hits array<int>, items array<string>")
        )
    if blocks == 1:
        return found[0]
    rest = reduce(DataFrame.union, found[1:]).filter("size(items) > 0").groupBy("id", "text_hash")
    rest = rest.agg(F.flatten(F.collect_set("hits")).alias("more_hits"), F.flatten(F.collect_set("items")).alias("more_items"))
    rest = rest.toDF("__id", "__hash", "more_hits", "more_items")
    both = found[0].join(rest, F.col("id").eqNullSafe(F.col("__id")) & (F.col("text_hash") == F.col("__hash")), "left")
    merged = lambda a, b: F.array_sort(F.array_distinct(F.when(F.col(b).isNull(), F.col(a)).otherwise(F.concat(a, b)))).alias(a)
    return both.select("id", "text_hash", "n_words", merged("hits", "more_hits"), merged("items", "more_items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that hold a window of a benchmark item; columns and repeated rows stay."""
    found = find_contamination(docs, benchmark, id_col, text_col, **options).filter("size(hits) > 0")
    dirty = found.select(F.col("text_hash").alias("__hash")).distinct()
    return docs.join(dirty, F.xxhash64(text_col) == F.col("__hash"), "left_anti")
