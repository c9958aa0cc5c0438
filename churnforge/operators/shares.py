"""Shares of a total over grouped results.

Totals are a one-row aggregate cross-joined back (broadcast of one row),
so no window without a partition key runs over the data.  Running shares
order a grouped result, whose size is bounded by the grouping's domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnforge.functions.numeric import pct


def with_totals(df: DataFrame, sums: dict[str, str]) -> DataFrame:
    """Attach one-row sums over all rows: ``{new_name: column}``."""
    total = df.agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    return df.crossJoin(F.broadcast(total))


def with_share_of_total(df: DataFrame, col: str, name: str, scale: int = 2) -> DataFrame:
    """``name`` = round(100 * col / sum(col) over all rows, scale) for integer counts."""
    return with_totals(df, {"__total": col}).withColumn(name, pct(F.col(col), F.col("__total"), scale)).drop("__total")


def with_running_share(df: DataFrame, col: str, order: list[Column], name: str, frame: str = "range") -> DataFrame:
    """``name`` = round(100 * running sum of col in ``order`` / total, 2); peers count together with a range frame."""
    w = Window.orderBy(*order)
    w = w.rangeBetween(Window.unboundedPreceding, 0) if frame == "range" else w.rowsBetween(Window.unboundedPreceding, 0)
    running = df.withColumn("__running", F.sum(col).over(w))
    return with_totals(running, {"__total": col}).withColumn(name, pct(F.col("__running"), F.col("__total"))).drop(
        "__running", "__total"
    )
