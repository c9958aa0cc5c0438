"""Quality rules: text statistics and a likelihood ratio against a trusted sample.

Words and word pairs of all documents are hashed into buckets and counted
twice: over the whole corpus and over trusted documents.  A document's score
is the mean over its n-grams of log(trusted share / corpus share) of their
buckets; one threshold, fitted on labelled documents that the counts didn't
trust, decides on every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.llm.words import VISIBLE, RunHashes, Words, find_words, mix, slices

BUCKETS = 1 << 17
#: Characters that seldom stand in prose.
SYMBOLS = "#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))

_TRUSTED, _GOOD, _BAD = 1, 2, 3


@dataclass
class QualityModel:
    """Log-likelihood ratio of every bucket, and the least score that is kept."""

    ratios: np.ndarray
    threshold: float


def _ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every word and every pair of neighbours."""
    text, start, end = words.windows(2, short=False)
    grams = np.concatenate([words.hashes, words.runs.of(start, end)])
    return np.concatenate([words.text, text]), (grams % np.uint64(BUCKETS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket counts of a whole task: over its documents and over the trusted ones."""
    corpus, trusted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for part in slices(batch):
            text, bucket = _ngrams(find_words(part.column("text"), VISIBLE))
            role = part.column("role").to_numpy(zero_copy_only=False)
            corpus += np.bincount(bucket, minlength=BUCKETS)
            trusted += np.bincount(bucket[role[text] == _TRUSTED], minlength=BUCKETS)
    some = np.flatnonzero(corpus)
    yield pa.RecordBatch.from_arrays(
        [pa.array(some), pa.array(corpus[some]), pa.array(trusted[some])], ["bucket", "corpus", "trusted"]
    )


def _scores(words: Words, ratios: np.ndarray) -> np.ndarray:
    text, bucket = _ngrams(words)
    n = len(words.counts)
    return np.bincount(text, ratios[bucket], n) / np.maximum(np.bincount(text, minlength=n), 1)


def _score(ratios: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                score = _scores(find_words(part.column("text"), VISIBLE), ratios)
                yield pa.RecordBatch.from_arrays([part.column("role"), pa.array(score)], ["role", "score"])

    return run


def _best_threshold(good: np.ndarray, bad: np.ndarray, loss: float) -> float:
    """The cut that rejects most of ``bad``, a lost good document counting ``loss`` times.

    It lies in the middle of the gap between the scores on its two sides;
    without bad examples nothing is rejected.
    """
    if not len(bad):
        return -np.inf
    scores = np.unique(np.concatenate([good, bad]))
    cuts = np.concatenate([[-np.inf], (scores[:-1] + scores[1:]) / 2, scores[-1:] + 1e-9 if not len(good) else []])
    caught = np.searchsorted(np.sort(bad), cuts) / len(bad)
    lost = np.searchsorted(np.sort(good), cuts) / max(len(good), 1)
    return float(cuts[np.argmax(caught - loss * lost)])


def train_quality_model(
    docs: DataFrame, labels: DataFrame, sample: int = 20_000, loss_of_good: float = 20.0
) -> QualityModel:
    """Count n-grams over all of ``docs`` and fit the threshold on labelled ones.

    ``labels`` has doc_id, quality (1 good, 0 bad) and toxic; ``sample`` bounds
    the labelled documents used, taken in the order of a hash.  Half of the
    good ones that are not toxic are the trusted corpus, the other half and the
    bad ones fit the threshold.  Without any labels every score is kept.
    """
    hashed = F.xxhash64("doc_id")
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    role = F.when(good & (F.pmod(hashed, F.lit(2)) == 0), _TRUSTED).when(good, _GOOD).when(F.col("quality") == 0, _BAD)
    known = (
        labels.select("doc_id", role.alias("role"))
        .filter("doc_id IS NOT NULL AND role IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("role").alias("role"))
        .orderBy(F.xxhash64(F.col("doc_id"), F.lit(1)), "doc_id")
        .limit(sample)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id", "left").select("text", F.coalesce("role", F.lit(0)).alias("role"))
    counts = (
        texts.mapInArrow(_count, "bucket long, corpus long, trusted long")
        .groupBy("bucket")
        .agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted"))
        .toPandas()
    )  # at most BUCKETS rows
    corpus, trusted = np.ones(BUCKETS), np.ones(BUCKETS)
    corpus[counts["bucket"]] += counts["corpus"]
    trusted[counts["bucket"]] += counts["trusted"]
    ratios = np.log(trusted / trusted.sum()) - np.log(corpus / corpus.sum())
    fitted = texts.filter(F.col("role").isin(_GOOD, _BAD)).mapInArrow(_score(ratios), "role int, score double").toPandas()
    scores = fitted["score"].to_numpy()
    threshold = _best_threshold(scores[fitted["role"] == _GOOD], scores[fitted["role"] == _BAD], loss_of_good)
    return QualityModel(ratios, threshold)


def _per_text(words: Words, at: np.ndarray, weight: np.ndarray | None = None) -> np.ndarray:
    return np.bincount(at, weight, len(words.counts)).astype(np.int64)


def _repeated(text: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value occurs again in its text, and whether it did so before."""
    key = mix(value + mix(text.astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    often, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    often[order[1:][same]] = often[order[:-1][same]] = later[order[1:][same]] = True
    return often, later


def _statistics(texts: pa.Array, window: int, ratios: np.ndarray) -> dict[str, np.ndarray]:
    words = find_words(texts, VISIBLE)
    lines = find_words(texts, np.arange(256) != 0x0A)
    data = words.data
    edge = np.searchsorted(lines.start, words.start, side="right") - 1  # the line of each word
    worded = np.unique(edge)
    _, later = _repeated(lines.text[worded], lines.hashes[worded])
    text, start, end = words.windows(window, short=False)
    often, _ = _repeated(text, words.runs.of(start, end))
    cover = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(cover, start[often], 1)
    np.add.at(cover, end[often], -1)
    covered = np.flatnonzero(np.cumsum(cover[:-1]) > 0)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # bytes that begin a character
    symbols = np.flatnonzero(_IS_SYMBOL[data])  # each lies in a word
    return {
        "n_words": words.counts.astype(np.int64),
        "word_chars": _per_text(words, words.text, chars[words.end] - chars[words.start]),
        "n_symbols": _per_text(words, words.text[np.searchsorted(words.start, symbols, side="right") - 1]),
        "n_dup_lines": _per_text(words, lines.text[worded[later]]),
        "n_repeat_words": _per_text(words, words.text[covered]),
        "score": _scores(words, ratios),
    }


def judge_quality(
    docs: DataFrame, model: QualityModel, min_words: int = 20, max_repeated: int = 30, window: int = 8
) -> DataFrame:
    """``docs`` with their text statistics, ``score``, ``base_failed`` and ``kept``.

    Words stand between white space.  ``word_chars`` counts their characters,
    ``n_symbols`` the characters of ``SYMBOLS``, ``n_dup_lines`` lines with a
    word that equal an earlier line, ``n_repeat_words`` the words in
    ``window``-word windows that the text holds more than once.  A document
    fails the base rules with under ``min_words`` words or over
    ``max_repeated`` percent repeated ones (null and empty texts have no word
    and so fail), else its score decides.  Columns of ``docs`` with the names
    of new ones are replaced; every row is judged by itself, repeated ones alike.
    """
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"]
    base = docs.drop(*new, "base_failed", "kept")
    shared = docs.sparkSession.sparkContext.broadcast(model.ratios)  # a fixed number of buckets

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = _statistics(part.column("text"), window, shared.value)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *(pa.array(found[c]) for c in new)], [*part.schema.names, *new]
                )

    kinds = ", ".join(f"{c} {'double' if c == 'score' else 'long'}" for c in new)
    plain = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in base.schema)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (
        base.mapInArrow(run, f"{plain}, {kinds}")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= model.threshold))
    )
