"""Partition-scoped merges into parquet tables, the building block of the streaming sinks.

Only the partitions holding the incoming keys are read (a semi join on the
partition column lets dynamic partition pruning skip the rest) and only
those partitions are written anew.  The store shows a merge to readers once it
is complete, so a stop within one loses nothing and it can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.operators.dedupe import latest_per_key
from churnforge.sources.store import TableStore


def _touched(store: TableStore, table: str, rows: DataFrame, partition: str) -> DataFrame | None:
    if not store.exists(table):
        return None
    months = rows.select(partition).distinct()
    return store.read(table).join(F.broadcast(months), partition, "left_semi")


def upsert_latest(store: TableStore, table: str, rows: DataFrame, keys: list[str], order: str, partition: str) -> None:
    """Merge ``rows`` keeping, per key, the row with the greatest ``order`` (older versions never win)."""
    existing = _touched(store, table, rows, partition)
    merged = rows if existing is None else existing.unionByName(rows.select(*existing.columns))
    latest = latest_per_key(merged, keys + [partition], [order], gather=keys, partition=partition)
    store.replace_partitions(latest, table, partition, placed=True)


def insert_absent(store: TableStore, table: str, rows: DataFrame, keys: list[str], partition: str) -> None:
    """Add the rows whose key is not yet in the table (one row per key)."""
    rows = rows.repartition(*keys).dropDuplicates(keys)
    existing = _touched(store, table, rows, partition)
    if existing is None:
        store.replace_partitions(rows, table, partition)
        return
    new = rows.select(*existing.columns).join(existing.select(*keys), keys, "left_anti")
    store.replace_partitions(existing.unionByName(new), table, partition)


def replace_keys(store: TableStore, table: str, rows: DataFrame, keys: list[str], partition: str) -> None:
    """Replace the rows of the keys present in ``rows``; other rows of those partitions stay."""
    existing = _touched(store, table, rows, partition)
    if existing is None:
        store.replace_partitions(rows, table, partition)
        return
    kept = existing.join(rows.select(*keys), keys, "left_anti")
    store.replace_partitions(kept.unionByName(rows.select(*existing.columns)), table, partition)
