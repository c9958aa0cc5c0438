"""Benchmark passages and repeated passages, against plain Python."""

import re

import pytest

from churnforge.llm.decontaminate import drop_contaminated, find_contamination
from churnforge.llm.repeats import remove_repeats
from tests.llm.rows import documents, edited, odd_texts, prose

LETTERS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
VISIBLE = re.compile(r"[^\x20\x09-\x0D]+")


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def _contamination(text, items, width=10):
    words = LETTERS.findall(_lower(text))
    hit, found = set(), set()
    for name, item in items:
        own = LETTERS.findall(_lower(item))
        for k in range(max(1, len(own) - width + 1) if own else 0):
            window = own[k : k + width]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(name or "")
    return len(words), sorted(hit), sorted(found)


@pytest.mark.parametrize("block", [250_000, 20])
def test_contamination_equals_plain_search(spark, block):
    passage = prose(20, 25)
    items = [("b2", passage), ("b1", "Two words"), ("b10", passage), (None, prose(21, 12)), ("e", ""), ("n", None), ("l", prose(22, 11))]
    rows = odd_texts() + [
        (20, prose(23, 40) + " " + passage.upper() + ", " + prose(24, 9)),
        (21, " ".join(passage.split()[:10])), (22, " ".join(passage.split()[:9])), (23, "two, words! two-words"),
        (24, prose(21, 12) + " " + prose(21, 12)), (25, prose(22, 11) + passage),
    ]
    rows = [(i, t if not t or len(t) < 50_000 else t[:9000]) for i, t in rows]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = find_contamination(documents(spark, rows), benchmark, block=block).collect()
    got = sorted((r["id"] or -1, r["n_words"], list(r["hits"]), list(r["items"])) for r in found)
    assert got == sorted((i or -1, *map(lambda x: x, _contamination(t, items))) for i, t in rows)
    left = drop_contaminated(documents(spark, rows), benchmark, block=block)
    assert sorted(r["doc_id"] or -1 for r in left.collect()) == sorted(i or -1 for i, t in rows if not _contamination(t, items)[1])


def test_contamination_of_empty_tables(spark):
    docs, none = documents(spark, odd_texts()), spark.createDataFrame([], "item_id string, text string")
    assert {(len(r["hits"]), len(r["items"])) for r in find_contamination(docs, none).collect()} == {(0, 0)}
    item = spark.createDataFrame([("a", "some text")], none.schema)
    assert find_contamination(docs.limit(0), item).count() == 0


def _without_repeats(rows, width):
    texts = [VISIBLE.findall(t or "") for _, t in rows]
    first = {}
    for (i, _), words in zip(rows, texts):
        for k in range(len(words) - width + 1):
            key = tuple(words[k : k + width])
            if i is not None:
                first[key] = min(first.get(key, i), i)
    result = []
    for (i, _), words in zip(rows, texts):
        gone = set()
        for k in range(len(words) - width + 1):
            if i is not None and first[tuple(words[k : k + width])] < i:
                gone |= set(range(k, k + width))
        result.append((i or -1, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(result)


@pytest.mark.parametrize("width", [50, 12])
def test_repeats_equal_plain_search(spark, width):
    shared, other = prose(30, 70), prose(31, 55)
    rows = odd_texts() + [
        (40, prose(32, 30) + " " + shared + " " + prose(33, 30)), (41, shared), (42, prose(34, 5) + " " + shared + " " + other),
        (43, other + " " + other), (44, " ".join(shared.split()[:49]) + " end"), (45, " ".join(shared.split()[3:53])),
        (46, edited(prose(35, 400), 1, 4)), (47, edited(prose(35, 400), 2, 4)), (48, edited(prose(35, 400), 3, 4)),
        (49, "again and " * 80), (50, "so again and " + "again and " * 60), (51, "a " * 300), (52, "b " + "a " * 200),
    ]
    got = remove_repeats(documents(spark, rows), width=width).collect()
    assert sorted((r["id"] or -1, r["n_words"], r["n_removed"], r["kept_text"]) for r in got) == _without_repeats(rows, width)


def test_repeats_of_an_empty_table(spark):
    assert remove_repeats(documents(spark, odd_texts()).limit(0)).count() == 0
