"""Exact selection of the n-th value without sorting or holding a column.

Values are 64-bit integers.  Counting them by their highest 16 bits tells which
of at most 65,536 ranges holds the wanted one; only values in that range are counted by the
next 16 bits, and after four rounds the value is known.  No task ever holds more than the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BITS = 16


def nth_value(df: DataFrame, group: str, value: str, nth: Column) -> DataFrame:
    """(group, value): for each group the ``nth`` smallest value, counted from 1; nulls don't count.

    ``nth`` may use ``n``, the number of the group's values.  ``df`` is read
    five times.  Groups are few enough for a broadcast, and none is null.
    """
    # With its sign bit turned, a value's bits order like the value.
    bits = df.filter(F.col(value).isNotNull()).select(group, F.col(value).cast("long").bitwiseXOR(F.lit(-(1 << 63))).alias("__bits"))
    found = bits.groupBy(group).agg(F.count("*").alias("n")).select(group, nth.cast("long").alias("__left"), F.lit(0).cast("long").alias("__known"))
    for shift in range(64 - _BITS, -1, -_BITS):
        rows = bits.join(F.broadcast(found), group)
        if shift < 64 - _BITS:
            rows = rows.filter(F.shiftrightunsigned("__bits", shift + _BITS) == F.col("__known"))
        part = F.shiftrightunsigned("__bits", shift)
        counts = rows.groupBy(group, "__left", part.alias("__known")).agg(F.count("*").alias("__n"))
        up_to = F.sum("__n").over(Window.partitionBy(group).orderBy("__known"))
        counts = counts.withColumn("__up_to", up_to).filter((F.col("__up_to") >= F.col("__left")) & (F.col("__up_to") - F.col("__n") < F.col("__left")))
        found = counts.select(group, (F.col("__left") - F.col("__up_to") + F.col("__n")).alias("__left"), "__known")
    return found.select(group, F.col("__known").bitwiseXOR(F.lit(-(1 << 63))).alias(value))


def lower_median(df: DataFrame, group: str, value: str) -> DataFrame:
    """(group, value): the middle value of each group, the smaller one where two are in the middle."""
    return nth_value(df, group, value, F.floor((F.col("n") + 1) / 2))
