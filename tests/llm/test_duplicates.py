"""Near-duplicate documents and lines, against plain comparisons of all pairs."""

import random
import re
from collections import Counter
from itertools import combinations

from churnforge.llm import line_dedup
from churnforge.llm.line_dedup import remove_similar_lines
from churnforge.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from tests.llm.rows import WORDS, documents, edited, odd_texts, prose

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _shingles(text, width=5):
    words = WORD.findall((text or "").lower())
    return Counter(tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1) if words else 0))


def _similarity(a, b):
    union = (a | b).total()
    return (a & b).total() / union if union else 0.0


def _classes(rows, similarity=0.8):
    sets = [_shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(range(len(rows)), 2):
        if _similarity(sets[a], sets[b]) >= similarity:
            root[find(a)] = find(b)
    least = {}
    for k, (i, _) in enumerate(rows):
        least[find(k)] = min(least.get(find(k), i), i)
    return sorted((i, least[find(k)]) for k, (i, _) in enumerate(rows))


def test_classes_equal_those_of_all_pairs(spark):
    rows = [(i, t) for i, t in odd_texts() if i is not None and len(t or "") < 50_000]
    bases = [prose(100 + k, 80 + 40 * k) for k in range(6)]
    rows += [(100 * k + n + 100, edited(base, n, 1 + n % 3)) for k, base in enumerate(bases) for n in range(8)]
    rows += [(1000 + k, prose(500 + k, 30)) for k in range(40)]
    found = near_duplicate_classes(documents(spark, rows)).collect()
    assert sorted((r["id"], r["class_id"]) for r in found) == _classes(rows)


def test_one_document_of_each_class_stays(spark):
    rows = odd_texts()
    docs = documents(spark, rows)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    texts = [r["text"] for r in left.collect()]
    base = rows[0][1]
    assert sum(_similarity(_shingles(t), _shingles(base)) >= 0.8 for t in texts) == 1
    assert len([t for t in texts if t and len(t) > 50_000]) == 1 and "One." in texts
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_under_one_id_or_none_all_stay(spark):
    rows = [(i, prose(700 + k, 40)) for k, i in enumerate([None] * 8 + [5] * 4 + [6])]
    copies = [(None, rows[12][1]), (None, rows[0][1]), (7, rows[8][1])]
    wordless = [(None, None), (None, ""), (5, "..."), (5, None)]
    left = drop_near_duplicates(documents(spark, rows + copies + wordless)).collect()
    assert sorted(((r["doc_id"], r["text"]) for r in left), key=str) == sorted(rows + wordless, key=str)


def _kept_lines(rows, similarity=0.8):
    seen, result = [], []
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        kept = []
        for line in (text or "").split("\n"):
            words = set(WORD.findall("".join(c.lower() if c < "\x7f" else c for c in line)))
            if not words or not any(len(words & x) >= similarity * len(words | x) - 1e-9 for x in seen):
                kept.append(line)
            if words:
                seen.append(words)
        result.append((i, None if text is None else "\n".join(kept)))
    return sorted(result, key=str)


def test_lines_equal_those_of_all_pairs(spark):
    rows = [(i, t) for i, t in odd_texts() if i not in (7, 8, None) and len(t or "") < 50_000]
    base = prose(7, 300)
    rows += [(50 + n, edited(base, n, 12)) for n in range(12)] + [(80, "a b c d e\nb a c d\ne d c b a f\n\nA, b; c!"), (81, "c b a\na b c d e f g")]
    got = remove_similar_lines(documents(spark, rows)).collect()
    assert sorted(((r["id"], r["kept_text"]) for r in got), key=str) == _kept_lines(rows)


def test_lines_of_odd_and_empty_tables(spark):
    rows = odd_texts()
    got = remove_similar_lines(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    assert len({r["kept_text"] for r in got if r["id"] == 7}) == 1
    assert all(r["kept_text"] is None for r in got if r["id"] == 2)
    assert remove_similar_lines(documents(spark, rows).limit(0)).count() == 0


def test_long_lines_that_differ_are_not_compared(spark, monkeypatch):
    compared = []

    def counting(pairs, *rest, verified=line_dedup.verified):
        compared.append(pairs.count())
        return verified(pairs, *rest)

    monkeypatch.setattr(line_dedup, "verified", counting)
    lines = [" ".join(random.Random(k).sample(WORDS, 150)) for k in range(60)]
    got = remove_similar_lines(documents(spark, list(enumerate(lines)))).collect()
    assert sorted(r["kept_text"] for r in got) == sorted(lines)
    assert compared and sum(compared) == 0
