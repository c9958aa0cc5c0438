"""Latest row per key.

Written as an aggregate (``max_by`` on the ordering) rather than a
``row_number`` window: the aggregate combines map-side, so a key with many
versions never lands whole in one sort buffer and only one row per key and
task crosses the shuffle.  When every carried column and the ordering are
fixed-width, each column gets its own ``max_by`` so Spark can use a hash
aggregate; otherwise the row travels as one struct (a sort-based aggregate).
Rows tied on the ordering must be identical (copies), as the feeds promise.

Where nearly every key has a single row, combining before the shuffle saves
nothing and only holds whole input files in memory.  Such rows are gathered by
their key first and compared once, in more parts the more rows there are, so
that each part fits in a task's memory.  For a table stored by month or another
partition, its rows are gathered in that order, so that they are written from
where they are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FIXED_WIDTH = (
    T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
    T.DateType, T.TimestampType, T.TimestampNTZType,
)

#: Rows that one task compares, where they are gathered first.
ROWS_PER_PART = 500_000


def _fixed_width(dtype: T.DataType) -> bool:
    return isinstance(dtype, _FIXED_WIDTH) or (isinstance(dtype, T.DecimalType) and dtype.precision <= 18)


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` of a table whose rows with equal keys are copies, most keys having one row."""
    return df.repartition(key).dropDuplicates([key])


def parts_for(df: DataFrame) -> int:
    """In how many parts to gather ``df``, so that each has about ``ROWS_PER_PART`` rows at most."""
    return max(df.count() // ROWS_PER_PART + 1, df.sparkSession.sparkContext.defaultParallelism)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str | Column], gather: list[str] | None = None,
                   within: DataFrame | None = None, partition: str | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple (later columns break ties).

    ``gather`` is for tables where most keys have one row: those of the ``keys`` by which rows are brought together first.
    Rows are counted for that; ``within`` is a table that holds them all and is quicker to count.
    With ``partition``, one of the ``keys``, each of its values ends in few parts.
    """
    groups = list(keys)
    if gather:
        parts = parts_for(df if within is None else within)
        if partition:
            place = F.xxhash64(*gather)
            df = df.repartitionByRange(parts, partition, place)
            # This changes no group, and tells Spark that rows of equal keys are in one part already.
            groups.append(place.alias("_place"))
        else:
            df = df.repartition(parts, *gather)
    rest = [c for c in df.columns if c not in keys]
    types = {f.name: f.dataType for f in df.schema.fields}
    single = len(order) == 1 and isinstance(order[0], str)
    if single and all(_fixed_width(types[c]) for c in rest):
        by = order[0]
        picked = df.groupBy(*groups).agg(*[
            (F.max(c) if c == by else F.max_by(c, by)).alias(c) for c in rest
        ])
        return picked.select(*df.columns)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ordering = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)])
    picked = df.groupBy(*groups).agg(F.max_by(F.struct(*rest), ordering).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)
