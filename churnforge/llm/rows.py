"""Helpers over rows: running sums without gathering a group, and decisions carried back to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a group that one task orders at once.
RUN_ROWS = 4096


def hashed_run(shuffle: str, n_rows: int) -> Column:
    """Runs of about ``RUN_ROWS`` rows by the remainder of a hash, where a table has ``n_rows``."""
    return F.pmod(F.col(shuffle), F.lit(max(1, n_rows // RUN_ROWS)))


def with_sum_before(df: DataFrame, group: str, run: Column, order: str, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before each one in its group.

    Rows stand in the order of ``run``, then of column ``order``.  Runs are
    summed apart, so they cut a group of any size into pieces for many tasks.
    """
    parts = df.withColumn("__run", run).withColumn("__value", value.cast("long"))
    before = Window.partitionBy(group).orderBy("__run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        parts.groupBy(group, "__run")
        .agg(F.sum("__value").alias("__sum"))
        .select(F.col(group).alias("__group"), F.col("__run").alias("__of"), F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__offset"))
    )
    inside = Window.partitionBy(group, "__run").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = parts.withColumn("__sum", F.sum("__value").over(inside) - F.col("__value"))
    joined = summed.join(offsets, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__run") == F.col("__of")))
    return joined.withColumn(name, F.col("__offset") + F.col("__sum")).select(*df.columns, name)


def take_copies(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document as often as ``plan`` says, in the columns of ``docs``.

    ``plan`` has one row (id, text_hash, copies, n_rows) for each document to
    take, ``text_hash`` being xxhash64 of the text; it is read more than once.
    ``n_rows`` rows of ``docs`` are that same document, and count as one here.
    """
    plan = plan.toDF("__id", "__hash", "__copies", "__n")
    same = F.col(id_col).eqNullSafe(F.col("__id")) & (F.xxhash64(text_col) == F.col("__hash"))
    taken = docs.join(plan.filter("__n = 1"), same)
    repeated = plan.filter("__n > 1")
    if not repeated.isEmpty():
        taken = taken.union(docs.join(repeated, same).dropDuplicates(["__id", "__hash"]))
    return taken.withColumn("__copy", F.explode(F.expr("sequence(1, int(__copies))"))).select(*docs.columns)
