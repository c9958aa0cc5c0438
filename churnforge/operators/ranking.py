"""Global ordering operators that never funnel all rows into one task.

``with_global_row_number`` numbers rows in a total order: the rows are range
partitioned on the order columns (so a hot value is split across partitions
by the tie-break columns), sorted within each partition, tagged with their
position, and materialised in the shared checkpoint folder so sampled range
bounds and positions are fixed.  Per-partition row counts (one row per
partition, a size bounded by the partition count) give each partition's
offset, which is broadcast back.

Top-k reports use ``rank_within_top``: a distributed top-k followed by a rank
over at most k rows (the rank of a row in a prefix equals its global rank).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnforge.sources.store import materialize

_PART = "__part"
_POS = "__pos"


def with_global_row_number(df: DataFrame, order: list[Column], name: str = "row_number", total: str | None = None) -> DataFrame:
    """Add a 1-based row number in ``order`` (which must be a total order), plus optionally the row total."""
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = materialize(
        ordered.select("*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_POS))
    )
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
        F.sum("__n").over(Window.partitionBy()).alias("__total"),
    )
    # Position within the partition: monotonically_increasing_id packs the partition index above bit 33.
    local = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    numbered = tagged.join(F.broadcast(offsets), _PART).withColumn(name, F.col("__offset") + local + F.lit(1))
    cols = df.columns + [name] + ([total] if total else [])
    if total:
        numbered = numbered.withColumn(total, F.col("__total"))
    return numbered.select(*cols)


def ntile_of(row_number: Column, total: Column, buckets: int) -> Column:
    """NTILE(buckets) of a row by its number: the first total mod buckets buckets hold one row more."""
    q = F.floor(total / F.lit(buckets))
    r = total - q * F.lit(buckets)
    big = r * (q + F.lit(1))
    bucket = F.when(row_number <= big, F.floor((row_number - 1) / (q + 1)) + 1).otherwise(r + F.floor((row_number - big - 1) / q) + 1)
    return bucket.cast("int")


def with_ntile(df: DataFrame, order: list[Column], buckets: int, name: str) -> DataFrame:
    """NTILE(buckets) in ``order`` (which must be a total order)."""
    numbered = with_global_row_number(df, order, "__rn", total="__cnt")
    return numbered.withColumn(name, ntile_of(F.col("__rn"), F.col("__cnt"), buckets)).drop("__rn", "__cnt")


def with_ntile_by_counts(df: DataFrame, value: str, ties: list[str], buckets: int, name: str) -> DataFrame:
    """NTILE(buckets) by ``value``, then by ``ties``, where ``value`` has few thousand different values at most.

    Counting the rows of each value tells the bucket of all values but those at
    a border, so only their rows are put in order.  Rows without a value get
    none.  ``df`` is read three times and should be a stored table.
    """
    before = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)  # one row for each value
    so_far = lambda n: F.coalesce(F.sum(n).over(before), F.lit(0))
    counts = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count("*").alias("__n"))
    counts = counts.select(value, "__n", so_far("__n").alias("__before"), F.sum("__n").over(Window.partitionBy()).alias("__all"))
    bucket = lambda number: ntile_of(number, F.col("__all"), buckets)
    counts = counts.withColumn("__first", bucket(F.col("__before") + 1)).withColumn("__border", bucket(F.col("__before") + F.col("__n")) != F.col("__first"))
    counts = counts.withColumn("__border_before", so_far(F.when(F.col("__border"), F.col("__n"))))
    placed = df.join(F.broadcast(counts), value, "left").select(*df.columns, "__first", "__border", "__before", "__border_before", "__all")
    inside = placed.filter("__border IS NOT TRUE").select(*df.columns, F.col("__first").alias(name))
    ordered = with_global_row_number(placed.filter("__border"), [F.col(c).asc() for c in (value, *ties)], "__rn")
    number = F.col("__before") + F.col("__rn") - F.col("__border_before")
    return inside.unionByName(ordered.select(*df.columns, bucket(number).alias(name)))


def rank_within_top(df: DataFrame, k: int, rank_order: list[Column], tie_break: list[Column], name: str) -> DataFrame:
    """The first ``k`` rows by ``rank_order`` then ``tie_break``, with RANK() by ``rank_order``."""
    top = df.orderBy(*rank_order, *tie_break).limit(k)
    ranked = top.withColumn(name, F.rank().over(Window.orderBy(*rank_order)))
    return ranked.orderBy(*rank_order, *tie_break)


def rows_ranked_at_most(df: DataFrame, value: Column, n: int) -> DataFrame:
    """Rows whose RANK() by ``value`` descending (nulls greatest) is at most ``n``; ties kept.

    Rank <= n exactly when the value is at least the n-th largest value, so
    only one scalar, from a distributed top-n, is broadcast back.
    """
    v = value.alias("__v")
    nth = df.select(v).orderBy(F.col("__v").desc_nulls_first()).limit(n)
    cut = nth.agg(
        F.min("__v").alias("__cut"),
        F.count(F.lit(1)).alias("__taken"),
        F.count("__v").alias("__nonnull"),
    )
    joined = df.crossJoin(F.broadcast(cut))
    # Nulls sort first, so the n-th value is null only when the top n hold no value at all; then
    # only nulls qualify.  Fewer than n rows means every row qualifies.
    keep = (
        (F.col("__taken") < F.lit(n))
        | value.isNull()
        | ((F.col("__nonnull") > 0) & (value >= F.col("__cut")))
    )
    return joined.filter(keep).drop("__cut", "__taken", "__nonnull")


def values_strictly_greater(population: DataFrame, value: str, targets: DataFrame, target_value: str, name: str) -> DataFrame:
    """For each target row, how many population rows have a strictly greater ``value`` (null greatest).

    The population is first reduced to a histogram of distinct values
    (combined map-side); the few target rows are broadcast against it.
    """
    hist = population.groupBy(F.col(value).alias("__hv")).agg(F.count(F.lit(1)).alias("__hn"))
    t = targets.withColumn("__tid", F.monotonically_increasing_id())
    t = materialize(t)
    tv = F.col(target_value)
    greater = (F.col("__hv").isNull() & tv.isNotNull()) | (F.col("__hv") > tv)
    matched = hist.join(F.broadcast(t.select("__tid", tv.alias(target_value))), greater, "inner")
    counts = matched.groupBy("__tid").agg(F.sum("__hn").alias(name))
    return t.join(counts, "__tid", "left").withColumn(name, F.coalesce(F.col(name), F.lit(0))).drop("__tid")
