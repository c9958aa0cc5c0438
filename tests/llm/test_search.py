"""Ranked search against scoring every document for every query; all texts are made up."""

import math
import re
from collections import Counter

import pytest

from churnforge.llm.search import search_documents
from tests.llm.rows import WORDS, documents, odd_texts, prose

TERMS = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERMS.findall(text or "")]


def _ranked(rows, queries, k):
    counts = [(i, Counter(_terms(t))) for i, t in rows]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for name in dict(queries):
        scores = []
        for i, c in counts:
            m = 50 + (50 * sum(c.values()) * n) // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in {t for q, x in queries if q == name for t in _terms(x)} if c[t])
            scores += [(-score, i is None, i, score)] if score else []
        found += [(name, rank, row[2], row[3]) for rank, row in enumerate(sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:k], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("k, block, postings", [(50, 250_000, 1 << 22), (3, 40, 100)])
def test_ranks_equal_scoring_everything(spark, k, block, postings):
    rows = [(i, t if not t or len(t) < 50_000 else t[:9000]) for i, t in odd_texts()]
    rows += [(100 + i, prose(i, 5 + i * i % 90, WORDS[: 30 + i])) for i in range(150)] + [(400 + i, "one same text") for i in range(9)]
    queries = [(1, prose(3, 12, WORDS[:40])), (2, "same ONE one"), (3, None), (4, "unheard-of"), (2, "TEXT"), (5, prose(7, 30, WORDS[:170])), (6, "")]
    table = spark.createDataFrame(queries, "item_id long, text string")
    found = [tuple(r) for r in search_documents(documents(spark, rows), table, k, block=block, block_postings=postings).collect()]
    assert sorted(found, key=str) == _ranked(rows, queries, k)


def test_empty_tables(spark):
    docs, queries = documents(spark, odd_texts()), spark.createDataFrame([("a", "one")], "item_id string, text string")
    assert search_documents(docs.limit(0), queries).count() == 0
    assert search_documents(docs, queries.limit(0)).count() == 0
