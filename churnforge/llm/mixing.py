"""Mixing sources to target weights with a low-discrepancy schedule.

The documents of each source are shuffled and laid end to end, and that line
of words is cut into equal blocks.  The mix is a schedule of slots.  Slot t
draws the source into whose share of [0, 1) the fraction of t times the golden
ratio falls, so every stretch of the schedule holds each source in about its
share; the nth slot of a source takes its nth block, starting over when all
are taken.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnforge.llm.rows import RUN_ROWS, hashed_run, take_copies, with_sum_before
from churnforge.sources.store import materialize

_GOLDEN = (math.sqrt(5) - 1) / 2
_STRIDE = 2**20
#: Slots that a source's target fills at least, where it has as many words.
_LEAST_SLOTS = 64


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Add ``weight``: 1, 2, ... ``cycle`` and again, over the sources in code point order, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", (F.pmod(rank - 1, F.lit(cycle)) + 1).cast("double"))


def target_sizes(sources: DataFrame, most: int) -> DataFrame:
    """Add ``target``: the sum of all ``source_size`` dealt out by ``weight``, none over ``most`` times its own.

    What a full source can't take goes to the others by weight.  Sources fill
    up in the order of room per weight, so the level at which the rest stop
    follows from running sums.
    """
    room = F.col("source_size") * most
    order = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) / (
        F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    )
    leveled = sources.withColumn("__level", level)
    # The first source that doesn't fill up has the highest level of all that don't.
    final = F.max(F.when(room >= F.col("__level") * F.col("weight"), F.col("__level"))).over(everything)
    return leveled.withColumn("target", F.least(room, F.coalesce(final, F.lit(0)) * F.col("weight")).cast("double")).drop("__level")


def schedule(sources: DataFrame) -> DataFrame:
    """(slot, source_no, block, pass): which block of which source each slot takes.

    ``sources`` has source_no, target, block_size and n_blocks.
    """
    everything = Window.partitionBy()
    slots = F.col("target") / F.col("block_size")
    upto = F.sum(slots).over(Window.orderBy("source_no"))
    shares = materialize(
        sources.filter("target > 0")
        .withColumn("n_slots", F.sum(slots).over(everything))
        .withColumn("low", (upto - slots) / F.col("n_slots"))
        .withColumn("high", F.lead("low", 1, 2.0).over(Window.orderBy("source_no")))
        .withColumn("cells", F.count("*").over(everything))
    )
    total = math.ceil(shares.agg(F.max("n_slots")).first()[0] or 0)
    # Shares and points meet in cells of [0, 1), as many as there are sources.
    cell = lambda x: F.least(F.floor(x * F.col("cells")), F.col("cells") - 1)
    cells = shares.withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high"))))).drop("n_slots", "cells")
    # Whole strides apart, so that fractions stay exact in long schedules.
    point = F.expr(f"id DIV {_STRIDE}") * (_STRIDE * _GOLDEN % 1) + (F.col("id") % _STRIDE + 0.5) * _GOLDEN
    n_cells = shares.count()
    points = sources.sparkSession.range(total).select(
        F.col("id").alias("slot"), (point - F.floor(point)).alias("point")
    ).withColumn("cell", F.least(F.floor(F.col("point") * n_cells), F.lit(n_cells - 1)))
    drawn = points.join(cells, "cell").filter("point >= low AND point < high")
    ranked = with_sum_before(drawn, "source_no", F.expr(f"slot DIV {RUN_ROWS}"), "slot", F.lit(1), "nth")
    return ranked.selectExpr(
        "slot", "source_no", "nth % n_blocks AS block", "nth DIV n_blocks AS pass"
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    most: int = 3,
    block: int = 64,
) -> DataFrame:
    """How many words of every document the mix takes, repeats counted.

    Returns (id, text_hash, size, source_size, target, taken), one row per row
    of ``docs``.  ``size`` is the number of words between white space (null
    text: 0, of which nothing is taken).  Sources weigh 1, 2, 3 and again in
    code point order, a null source last and one like the others; their
    targets share the size of the whole corpus, and nothing is taken more than
    ``most`` times.  Blocks hold about ``block`` words however large the corpus
    is, and fewer in small sources, so that these meet their targets too.  The
    order is a hash, so reruns agree.
    """
    words = F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    base = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(source_col).alias("source"), words.alias("size")
    )
    base = materialize(base.withColumn("shuffle", F.xxhash64("id", "text_hash", F.lit(42))))
    sources = base.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    sources = target_sizes(cyclic_weights(sources), most)
    fine = F.ceil(F.least("source_size", "target") / _LEAST_SLOTS)
    size = F.greatest(F.lit(1), F.least(F.lit(block), fine))
    even = F.ceil(F.col("source_size") / F.greatest(F.lit(1), F.round(F.col("source_size") / size)))
    sources = materialize(
        sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("block_size", F.greatest(F.lit(1), even))
        .withColumn("n_blocks", F.ceil(F.col("source_size") / F.col("block_size")))
    )
    n_rows = sources.agg(F.sum("n")).first()[0] or 0
    times = schedule(sources).filter(F.col("pass") < most).groupBy("source_no", "block").agg(F.count("*").alias("times"))

    own = sources.select(F.col("source").alias("__source"), "source_no", "source_size", "target", "block_size")
    placed = base.join(own, F.col("source").eqNullSafe(F.col("__source")))
    placed = with_sum_before(placed, "source_no", hashed_run("shuffle", n_rows), "shuffle", F.col("size"), "start")
    result = ["id", "text_hash", "size", "source_size", "target"]
    blocks = F.expr("sequence(start DIV block_size, (start + size - 1) DIV block_size)")
    pieces = placed.filter("size > 0").withColumn("block", F.explode(blocks))
    overlap = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * F.col("block_size")) - F.greatest(
        F.col("start"), F.col("block") * F.col("block_size")
    )
    # A document with words is known by where it starts in the line of its source.
    taken = (
        pieces.join(times, ["source_no", "block"], "left")
        .groupBy("source_no", "start", *result)
        .agg(F.sum(overlap * F.coalesce("times", F.lit(0))).alias("taken"))
    )
    none = placed.filter("size = 0").select(*result, F.lit(0).cast("long").alias("taken"))
    return taken.select(*result, "taken").union(none)


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mix in whole documents: each row as often as its words are taken, rounded.

    The columns of ``docs`` are unchanged.  Equal rows (same id and text) are
    taken as often as all of them together; documents without words are not taken.
    """
    mix = mix_sources(docs, id_col, text_col, **options).filter("size > 0")
    plan = mix.groupBy("id", "text_hash").agg(
        F.sum(F.round(F.col("taken") / F.col("size"))).alias("copies"), F.count("*").alias("n_rows")
    )
    return take_copies(docs, materialize(plan.filter("copies > 0")), id_col, text_col)
