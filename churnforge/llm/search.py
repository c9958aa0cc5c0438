"""Ranked lexical search: the documents that match each query best, exactly.

Every task indexes its documents in blocks.  Documents whose length gives the
same normaliser form a stratum, and a stratum's postings of a term stand in the
order of how often a document has it, so what one occurrence count is worth is
computed once per stratum.  The worth of a term's last posting bounds all
others.  A query visits strata in the order of those bounds and stops where
nothing can reach its best documents any more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnforge.llm.words import LETTERS, Words, find_words, signed, slices

#: Postings that a task indexes at once; a block ends with the slice of text that reaches them.
BLOCK_POSTINGS = 1 << 22

#: Groups that rank a query's finds of all tasks before the last ranking.
GROUPS = 64

_NO_ID = (1 << 63) - 1


@dataclass
class _Queries:
    """A block of queries: the terms of query i are ``vocabulary[term[first[i]:first[i + 1]]]``."""

    names: pa.Array
    vocabulary: np.ndarray
    term: np.ndarray
    first: np.ndarray


@dataclass
class _Corpus:
    """Documents with a term, all their terms, and the weight of each query term."""

    documents: int
    terms: int
    weight: np.ndarray


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = find_words(part.column("text"), LETTERS, lower=True)
            yield pa.RecordBatch.from_arrays([part.column("name").take(pa.array(words.text)), signed(words.hashes)], ["name", "term"])


def _read_queries(pairs: DataFrame) -> _Queries:
    table = pairs.toArrow().combine_chunks()
    names = table.column("name").combine_chunks()
    runs = names.dictionary_encode("encode")
    query = runs.indices.to_numpy()
    vocabulary, term = np.unique(table.column("term").to_numpy().view(np.uint64), return_inverse=True)
    order = np.argsort(query, kind="stable")
    return _Queries(runs.dictionary, vocabulary, term[order], np.searchsorted(query[order], np.arange(len(runs.dictionary) + 1)))


def _postings(words: Words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, occurrences) of the texts' words that are in the vocabulary."""
    at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
    known = vocabulary[at] == words.hashes
    pair, times = np.unique(words.text[known] * len(vocabulary) + at[known], return_counts=True)
    return *np.divmod(pair, len(vocabulary)), times


def _count(shared):
    """(term, n): in how many documents each term is; -1 counts documents with any term, -2 all their terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value.vocabulary
        counts, documents, terms = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), LETTERS, lower=True)
                counts += np.bincount(_postings(words, vocabulary)[1], minlength=len(vocabulary))
                documents += int((words.counts > 0).sum())
                terms += len(words.start)
        some = np.flatnonzero(counts)
        rows = np.concatenate([some, [-1, -2]]), np.concatenate([counts[some], [documents, terms]])
        yield pa.RecordBatch.from_arrays([*map(pa.array, rows)], ["term", "n"])

    return run


def _read_corpus(counts: DataFrame, size: int) -> _Corpus:
    found = dict(counts.groupBy("term").agg(F.sum("n")).toPandas().itertuples(index=False))  # at most a row per query term
    n = found.pop(-1, 0)
    weight = [math.floor(1000 * math.log((2 * n + 2) / (2 * found.get(term, 0) + 1))) for term in range(size)]
    return _Corpus(n, found.pop(-2, 0), np.array(weight, np.int64))


class _Index:
    """Postings of a block of documents by stratum, term and occurrences."""

    def __init__(self, ids: np.ndarray, normaliser: np.ndarray, doc: np.ndarray, term: np.ndarray, times: np.ndarray, n_terms: int):
        self.ids, self.n_terms = ids, n_terms
        strata, stratum = np.unique(normaliser, return_inverse=True)
        self.strata = len(strata)
        lists = stratum[doc] * n_terms + term
        order = np.lexsort((times, lists))
        self.doc, lists, times = doc[order], lists[order], times[order]
        # One occurrence count is worth the same in all of a stratum.
        most = int(times.max(initial=0)) + 1
        kinds, kind = np.unique(lists // n_terms * most + times, return_inverse=True)
        stratum_of, count = np.divmod(kinds, most)
        self.worth = ((1_000_000_000 * count) // (1000 * count + 20 * strata[stratum_of]))[kind]
        self.lists, self.start = np.unique(lists, return_index=True)
        self.end = np.append(self.start[1:], len(lists))

    def find(self, terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best (scores, ids) of ``best`` and this block's documents for one query."""
        wanted = np.arange(self.strata)[:, None] * self.n_terms + terms
        at = np.minimum(np.searchsorted(self.lists, wanted), len(self.lists) - 1)
        there = self.lists[at] == wanted
        bound = (np.where(there, self.worth[self.end[at] - 1], 0) * weights).sum(axis=1)
        visits = np.argsort(-bound, kind="stable")
        visits = visits[bound[visits] > 0]
        done, step = 0, 4
        while done < len(visits) and (len(best[0]) < k or bound[visits[done]] >= best[0][-1]):
            now, done, step = visits[done : done + step], done + step, 2 * step
            used, weight = at[now][there[now]], np.broadcast_to(weights, at.shape)[now][there[now]]
            start, size = self.start[used], self.end[used] - self.start[used]
            row = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
            scores = np.zeros(len(self.ids), np.int64)
            np.add.at(scores, self.doc[row], self.worth[row] * np.repeat(weight, size))
            found = np.flatnonzero(scores >= max(1, best[0][-1] if len(best[0]) == k else 1))
            scores, ids = np.concatenate([best[0], scores[found]]), np.concatenate([best[1], self.ids[found]])
            first = np.lexsort((ids, -scores))[:k]
            best = scores[first], ids[first]
        return best


def _search(shared, corpus: _Corpus, k: int, block_postings: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: _Queries = shared.value
        nothing = np.zeros(0, np.int64)
        best = [(nothing, nothing)] * len(queries.names)

        def search(block: list[tuple[np.ndarray, ...]]) -> None:
            ids, length, doc, term, times = map(np.concatenate, zip(*block))
            normaliser = 50 + 50 * length * corpus.documents // corpus.terms
            if not len(doc):
                return
            index = _Index(ids, normaliser, doc, term, times, len(queries.vocabulary))
            for i, (first, last) in enumerate(zip(queries.first, queries.first[1:])):
                terms = queries.term[first:last]
                best[i] = index.find(terms, corpus.weight[terms], best[i], k)

        block, docs, postings = [], 0, 0
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), LETTERS, lower=True)
                doc, term, times = _postings(words, queries.vocabulary)
                block.append((part.column("id").to_numpy(), words.counts, doc + docs, term, times))
                docs, postings = docs + part.num_rows, postings + len(doc)
                if postings >= block_postings:
                    search(block)
                    block, docs, postings = [], 0, 0
        if block:
            search(block)
        name = np.repeat(np.arange(len(best)), [len(scores) for scores, _ in best])
        scores, ids = (np.concatenate([nothing, *(b[j] for b in best)]) for j in (0, 1))
        yield pa.RecordBatch.from_arrays([queries.names.take(pa.array(name)), pa.array(ids), pa.array(scores)], ["name", "id", "score"])

    return run


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
    block: int = 250_000,
    block_postings: int = BLOCK_POSTINGS,
) -> DataFrame:
    """(query, rank, id, score): the ``k`` best documents of every query, best first from rank 1.

    Terms are runs of letters and digits, ASCII letters in lower case, told
    apart by 64-bit hashes.  A query's different terms add up, each by its
    rarity times a worth that grows with its occurrences in the document and
    falls with the document's length.  Equal scores stand by id, and documents
    without any of the terms are left out.

    Ids of documents are integers (null comes last).  Null and empty texts have
    no terms; rows of one query id are one query; repeated documents are ranked
    one by one; other columns are ignored.  About ``block`` terms of queries are held in
    memory at a time; more take further passes over the documents.
    """
    spark = docs.sparkSession
    source = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(text_col).alias("text"))
    named = queries.select(F.col(query_id_col).alias("name"), F.col(query_text_col).alias("text"))
    kind = named.schema["name"].dataType.simpleString()
    pairs = named.mapInArrow(_query_terms, f"name {kind}, term long").distinct()
    blocks = max(1, -(-pairs.count() // block))
    found = spark.createDataFrame([], f"name {kind}, id long, score long")
    for number in range(blocks):
        mine = _read_queries(pairs.filter(F.pmod(F.xxhash64("name"), F.lit(blocks)) == number))
        if not len(mine.vocabulary):
            continue
        shared = spark.sparkContext.broadcast(mine)
        corpus = _read_corpus(source.select("text").mapInArrow(_count(shared), "term long, n long"), len(mine.vocabulary))
        if corpus.terms:
            found = found.union(source.mapInArrow(_search(shared, corpus, k, block_postings), f"name {kind}, id long, score long"))
    best_first = (F.desc("score"), F.asc("id"))
    in_group = Window.partitionBy("name", F.pmod(F.xxhash64("id"), F.lit(GROUPS))).orderBy(*best_first)
    found = found.withColumn("rank", F.row_number().over(in_group)).filter(F.col("rank") <= k)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("name").orderBy(*best_first))).filter(F.col("rank") <= k)
    return found.select(F.col("name").alias("query"), "rank", F.nullif("id", F.lit(_NO_ID)).alias("id"), "score")
