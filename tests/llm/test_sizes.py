"""Source mixing and sharding, against their stated laws."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from churnforge.llm.mixing import mix_sources, mixed_documents
from churnforge.llm.sharding import assign_shards, number_in_shards
from tests.llm.rows import documents, odd_texts, prose


def _targets(sizes):
    """Shares by weight, what a full source can't take dealt out again until none is over its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    target, rest, open_ = dict.fromkeys(order, 0.0), float(sum(sizes.values())), set(order)
    while rest > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        share = {s: rest * weight[s] / total for s in open_}
        rest = 0.0
        for s in share:
            target[s] += share[s]
        for s in list(open_):
            if target[s] >= 3 * sizes[s]:
                rest += target[s] - 3 * sizes[s]
                target[s] = 3.0 * sizes[s]
                open_.discard(s)
    return target


def _corpus():
    rows = [(100 + k, prose(k, 40 + k % 90)) for k in range(600)] + [(9000 + k, prose(3, 80)) for k in range(200)]
    return odd_texts() + rows


def test_mix_meets_its_targets(spark):
    docs = documents(spark, _corpus())
    source = {(r["doc_id"], r["text"]): r["source"] for r in docs.collect() if r["doc_id"] and r["doc_id"] >= 100}
    small = docs.filter("doc_id >= 100")
    got = mix_sources(small, block=8).collect()
    assert len(got) == small.count()
    sizes, taken, targets = Counter(), Counter(), {}
    by_id = {k[0]: v for k, v in source.items()}
    for r in got:
        s = by_id[r["id"]]
        sizes[s] += r["size"]
        taken[s] += r["taken"]
        targets[s] = r["target"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    for s, target in _targets(sizes).items():
        assert targets[s] == pytest.approx(target)
        assert taken[s] == pytest.approx(target, rel=0.02)
    again = mix_sources(small.repartition(7), block=8).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))


def test_small_sources_meet_their_targets(spark):
    docs = documents(spark, [(k, prose(k, 70 if k < 300 else 400)) for k in range(400)])
    docs = docs.withColumn("source", F.when(F.col("doc_id") < 300, F.format_string("s%03d", "doc_id")).otherwise("t"))
    got = mix_sources(docs).filter("source_size = 70").collect()
    assert len(got) == 300
    assert all(r["taken"] == pytest.approx(r["target"], rel=0.1) for r in got)


def test_mix_of_odd_and_empty_tables(spark):
    docs = documents(spark, odd_texts())
    got = mix_sources(docs).collect()
    assert len(got) == len(odd_texts())
    assert all(r["taken"] == 0 for r in got if r["size"] == 0) and all(r["taken"] <= 3 * r["size"] for r in got)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mix_sources(docs.limit(0)).count() == 0 and mixed_documents(docs.limit(0)).count() == 0


def test_shards_are_even_and_slots_have_no_gaps(spark):
    docs = documents(spark, _corpus())
    n = docs.count()
    got = number_in_shards(assign_shards(docs, 7), n).collect()
    assert len(got) == n
    size, slots = Counter(), defaultdict(list)
    for r in got:
        if (r["doc_id"] or 0) != 9:
            size[r["shard"]] += len((r["text"] or "").encode()) + 16
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    even = number_in_shards(assign_shards(docs.filter("doc_id >= 100"), 7), n).collect()
    size = Counter()
    for r in even:
        size[r["shard"]] += len(r["text"].encode()) + 16
    assert len(size) == 7 and max(size.values()) - min(size.values()) < 0.06 * max(size.values())
    again = number_in_shards(assign_shards(docs.filter("doc_id >= 100").repartition(9), 7), n).collect()
    key = lambda r: (r["doc_id"], r["text"], r["shard"], r["slot"])
    assert sorted(map(key, even)) == sorted(map(key, again))
    assert assign_shards(docs.limit(0), 7).count() == 0


def test_equal_texts_share_a_shard_unless_they_fill_one(spark):
    rows = [(k, prose(k, 30)) for k in range(300)] + [(300 + k, prose(k % 40, 30)) for k in range(120)] + [(500 + k, "one and the same") for k in range(900)]
    got = number_in_shards(assign_shards(documents(spark, rows).withColumn("slot", F.lit("x")), 6), len(rows)).collect()
    shards = {}
    for r in got:
        shards.setdefault(r["text"], set()).add(r["shard"])
    assert len(shards.pop("one and the same")) > 1 and {len(s) for s in shards.values()} == {1}
    assert sorted(r["slot"] for r in got if r["shard"] == 0) == list(range(sum(r["shard"] == 0 for r in got)))
