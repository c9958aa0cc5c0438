"""Shards of near equal bytes by k-d tree partitioning of document metadata.

The tree starts with all documents and all shards.  Each node is split along
the dimension in which its documents spread widest, at the weighted median of
their bytes (or where the shards to either side divide them), until a node has
one shard.  Medians are found by histograms of a 48-bit key, 16 bits a pass, so
no node is sorted or gathered.  The finished tree is one expression over the
columns of a document: sharding itself moves no data.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnforge.llm.rows import hashed_run, with_sum_before
from churnforge.sources.store import materialize

#: Bits of a key that one histogram resolves, and histograms for a whole key.
_BITS, _PASSES = 16, 3


def document_bytes(text_col: str = "text", overhead: int = 16) -> Column:
    """Stored size of a document: UTF-8 bytes of its text (null: none) and a fixed overhead."""
    return (F.coalesce(F.octet_length(text_col), F.lit(0)) + overhead).cast("long")


def _number_of(column: Column, low: str | None, high: str | None) -> Column:
    """A string as a number in the same order, from the bytes after what all values share."""
    shared = len(os.path.commonprefix([(low or "").encode(), (high or "").encode()]))
    after = F.substring(F.encode(F.coalesce(column, F.lit("")), "UTF-8"), shared + 1, 6)
    return F.conv(F.rpad(F.hex(after), 12, "0"), 16, 10).cast("double")


@dataclass
class Node:
    """Shards ``first`` to ``last`` - 1; once split, keys in ``dimension`` up to ``cut`` go to node ``left``, others to ``right``."""

    first: int
    last: int
    left: int
    right: int
    dimension: int = 0
    cut: int = -1


def _key(dimension: Column) -> Column:
    """Order along a dimension (20 bits), within it by text, then by document."""
    low = F.shiftleft(F.pmod("__crc", F.lit(1 << 12)), 16) + F.pmod("__shuffle", F.lit(1 << 16))
    return F.shiftleft(dimension, 28) + low


def _leaf(tree: list[Node], dimensions: list[str], depth: int) -> Column:
    """The node without children that a document is in, by ``depth`` steps down from the root."""
    table = lambda field: F.array(*(F.lit(getattr(node, field)).cast("long") for node in tree))
    dimension, cut, left, right = map(table, ("dimension", "cut", "left", "right"))
    keys = F.array(*(_key(F.col(c)) for c in dimensions))

    def down(node: Column, _: Column) -> Column:
        key = F.get(keys, F.get(dimension, node).cast("int"))
        return F.when(key <= F.get(cut, node), F.get(left, node)).otherwise(F.get(right, node)).cast("int")

    return F.aggregate(F.array_repeat(F.lit(0), depth), F.lit(0), down)


def _weighted_cuts(points: DataFrame, shares: DataFrame) -> dict[int, int]:
    """For every node the least key up to which its documents hold the share of its bytes."""
    state = shares.withColumn("prefix", F.lit(0).cast("long")).withColumn("before", F.lit(0).cast("long"))
    for step in range(_PASSES):
        shift = _BITS * (_PASSES - 1 - step)
        state = state.toDF("node", "share", "prefix", "before")
        bins = (
            points.withColumn("bin", F.expr(f"shiftright(key, {shift})"))
            .join(F.broadcast(state), "node")  # a row for each node
            .filter(F.expr(f"shiftright(bin, {_BITS})") == F.col("prefix"))
            .groupBy("node", "share", "before", "bin")
            .agg(F.sum("size").alias("size"))
        )
        upto = F.col("before") + F.sum("size").over(Window.partitionBy("node").orderBy("bin"))
        reached = bins.withColumn("upto", upto).filter("upto >= share").groupBy("node", "share")
        found = reached.agg(F.min(F.struct("bin", F.expr("upto - size AS before"))).alias("cut"))
        rows = found.select("node", "share", "cut.bin", "cut.before").collect()
        if not rows:
            return {}
        state = points.sparkSession.createDataFrame(rows, "node int, share double, prefix long, before long")
    return {row[0]: row[2] for row in rows}


def _with_groups(docs: DataFrame, shards: int, text_col: str, labels: tuple[str, ...]) -> DataFrame:
    """Add ``__group`` to documents whose text occurs again: the place of the group's least row, and whether it may be cut.

    Only groups of more bytes than a shard should have may be.
    """
    size = document_bytes(text_col)
    text = F.xxhash64(text_col)
    groups = docs.groupBy(text.alias("__text")).agg(F.count("*").alias("n"), F.sum(size).alias("size"), F.min(F.struct(*labels)).alias("place"))
    target = (docs.agg(F.sum(size)).first()[0] or 0) / shards
    groups = groups.filter("n > 1").select("__text", F.struct("place", (F.col("size") > target).alias("cut")).alias("__group"))
    return docs.withColumn("__text", text).join(materialize(groups), "__text", "left").drop("__text")


def _coordinates(docs: DataFrame, text_col: str, labels: tuple[str, ...]) -> dict[str, Column]:
    """Where a document lies: each dimension scaled to 20 bits, and what orders documents at the same place."""
    grouped = F.col("__group").isNotNull()
    size = document_bytes(text_col)
    both = lambda values: [f(x).alias(f"{n}_{c}") for c, x in values.items() for n, f in (("low", F.min), ("high", F.max))]
    ends = docs.agg(F.count("*"), *both({c: F.col(c) for c in labels})).first()
    label = lambda c: F.when(grouped, F.col(f"__group.place.{c}")).otherwise(F.col(c))
    raw = {c: _number_of(label(c), ends[f"low_{c}"], ends[f"high_{c}"]) for c in labels} | {"length": F.log2(size)}
    extent = docs.agg(*both(raw)).first()
    places = {}
    for i, (c, x) in enumerate(raw.items()):
        low, high = extent[f"low_{c}"] or 0.0, extent[f"high_{c}"] or 0.0
        places[f"__d{i}"] = ((x - low) * (((1 << 20) - 1) / (high - low)) if high > low else F.lit(0)).cast("long")
    crc = F.crc32(F.encode(F.coalesce(text_col, F.lit("")), "UTF-8"))
    row = F.xxhash64(*(c for c in docs.columns if c != "__group"))
    return places | {"__size": size, "__crc": crc, "__shuffle": F.when(grouped & ~F.col("__group.cut"), F.xxhash64(text_col)).otherwise(row)}


def assign_shards(
    docs: DataFrame, shards: int, text_col: str = "text", labels: tuple[str, ...] = ("source", "lang")
) -> DataFrame:
    """``docs`` with ``shard``, 0 to ``shards`` - 1, of near equal bytes.

    Dimensions are the string columns ``labels`` (null as the empty string) and
    the length of the text (null: none).  Equal texts share a shard: they lie
    where the least of their rows does.  Only where they are more than a shard's
    bytes are they cut, by a hash of the whole row; rows equal in every column
    stay together even then.  A column named shard is replaced.
    """
    docs = _with_groups(docs.drop("shard"), shards, text_col, labels)
    columns = _coordinates(docs, text_col, labels)
    names = [c for c in columns if c.startswith("__d")]
    points = materialize(docs.select(*(x.alias(c) for c, x in columns.items())))
    tree, open_, depth = [Node(0, shards, 0, 0)], [0] if shards > 1 else [], 0
    while open_:
        placed = points.withColumn("node", _leaf(tree, names, depth))
        spread = placed.groupBy("node").agg(F.sum("__size").alias("size"), *((F.max(c) - F.min(c)).alias(c) for c in names))
        found = {row["node"]: row for row in spread.collect()}  # a row for each node
        some = [i for i in open_ if i in found]
        for i in some:
            tree[i].dimension = max(range(len(names)), key=lambda d: found[i][names[d]])
        if some:
            widest = F.array(*(F.lit(node.dimension) for node in tree))
            key = F.get(F.array(*(_key(F.col(c)) for c in names)), F.get(widest, F.col("node")))
            share = lambda node: ((node.first + node.last) // 2 - node.first) / (node.last - node.first)
            shares = [(i, float(found[i]["size"]) * share(tree[i])) for i in some]
            keyed = placed.select("node", key.alias("key"), F.col("__size").alias("size"))
            for i, cut in _weighted_cuts(keyed, docs.sparkSession.createDataFrame(shares, "node int, share double")).items():
                tree[i].cut = cut
        split, open_, depth = open_, [], depth + 1
        for i in split:
            node, middle = tree[i], (tree[i].first + tree[i].last) // 2
            node.left, node.right = len(tree), len(tree) + 1
            tree += [Node(node.first, middle, node.left, node.left), Node(middle, node.last, node.right, node.right)]
            open_ += [k for k in (node.left, node.right) if tree[k].last - tree[k].first > 1]
    shard = F.get(F.array(*(F.lit(node.first) for node in tree)), _leaf(tree, names, depth))
    return docs.withColumns(columns).withColumn("shard", shard).drop(*columns, "__group")


def number_in_shards(sharded: DataFrame, n_rows: int) -> DataFrame:
    """Add ``slot``: 0, 1, ... without gaps in every shard, in the order of a hash; a column of that name is replaced."""
    sharded = sharded.drop("slot")
    ordered = sharded.withColumn("__order", F.xxhash64(*sharded.columns, F.lit(7)))
    return with_sum_before(ordered, "shard", hashed_run("__order", n_rows), "__order", F.lit(1), "slot").drop("__order")
