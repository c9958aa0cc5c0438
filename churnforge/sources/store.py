"""Where the warehouse writes its tables, and lineage cuts.

A ``TableStore`` keeps parquet tables under a root (on a cluster, shared
storage) in versions.  Writes only ever add folders.  What a table consists of
is said by the newest file in ``versions``, which is put there last and in one
step: a job that stops half way changes nothing for readers, and running it
again starts from the tables as they were.  Month-grained facts are partitioned
by month, so merges write only the months they touch and share the rest with
the version before.

Lineage is cut with reliable checkpoints in the folder the session names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import copy
import json
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnforge.sources import files


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Reads ``spark.checkpoint.dir`` (or the folder already set on the
    SparkContext).  On a cluster a job that needs it fails clearly when
    neither is set; a local-mode session gets a private folder instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for checkpoints")
        # A single-machine session has no shared storage: a private folder of this process will do.
        configured = tempfile.mkdtemp(prefix="churnforge-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries run within free their shuffle files as they end."""
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly one evaluation (range bounds,
    generated ids) and before overwriting a table the plan reads from.  The
    shuffle files behind ``df`` are freed once it is stored, so a job of many
    steps needs disk for its largest step, not for all of them.
    """
    checkpoint_dir(df.sparkSession)
    with _shuffles_freed(df.sparkSession):
        return df.select("*").checkpoint(eager=True)


def materialize_columns(df: DataFrame) -> DataFrame:
    """Like ``materialize``, for large tables: compressed, and later steps read only the columns that they need."""
    spark = df.sparkSession
    path = scratch_path(spark, "columns")
    with _shuffles_freed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint folder for one run's tables."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


#: Column that Spark finds in the folder names of a table's writes; readers don't see it.
_WRITE = "__write"


class TableStore:
    """Parquet tables under one root folder, written by one job at a time and read by any number.

    Besides tables a store keeps marks: numbers by name that say how far a feed
    has been taken in.  They change in the same step as the tables do.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        """Open the store at ``root``: its latest version at every read, or for good the one that is given."""
        self.spark = spark
        self.root = root
        self.version = version
        self._staged: dict | None = None

    # -- versions -----------------------------------------------------------
    def versions(self) -> list[int]:
        """Numbers of all complete versions, ascending."""
        names = files.names(self.spark, os.path.join(self.root, "versions"))
        return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json"))

    def _state(self) -> dict:
        if self._staged is not None:
            return self._staged
        number = self.version or max(self.versions(), default=0)
        if not number:
            return {"tables": {}, "marks": {}}
        return json.loads(files.read_text(self.spark, self._version_path(number)))

    def _version_path(self, number: int) -> str:
        return os.path.join(self.root, "versions", f"{number:010d}.json")

    @contextmanager
    def together(self) -> Iterator[None]:
        """Everything written within becomes visible to others at once, at the end, or not at all.

        The job itself reads what it has written so far.
        """
        if self._staged is not None:  # part of a larger step
            yield
            return
        if self.version:
            raise ValueError("an earlier version can't be changed")
        before = self._state()
        number = max(self.versions(), default=0) + 1
        self._staged = copy.deepcopy(before)
        try:
            yield
            if self._staged != before:
                files.write_text(self.spark, self._version_path(number), json.dumps(self._staged))
        finally:
            self._staged = None

    # -- marks --------------------------------------------------------------
    def mark(self, name: str) -> int | None:
        return self._state()["marks"].get(name)

    def set_mark(self, name: str, mark: int) -> None:
        with self.together():
            self._staged["marks"][name] = int(mark)

    # -- tables -------------------------------------------------------------
    def tables(self) -> list[str]:
        return sorted(self._state()["tables"])

    def exists(self, name: str) -> bool:
        return name in self._state()["tables"]

    def read(self, name: str, besides: "TableStore | None" = None) -> DataFrame:
        """A table, or what is stored of it ``besides`` the files that it shares with another version of the store."""
        table = self._state()["tables"][name]
        schema = StructType.fromJson(table["schema"])
        shared = set(besides._state()["tables"][name]["folders"]) if besides else ()
        folders = [folder for folder in table["folders"] if folder not in shared]
        if not folders:
            return self.spark.createDataFrame([], schema)
        base = os.path.join(self.root, name)
        reader = self.spark.read.schema(schema).option("basePath", base)
        return reader.parquet(*(os.path.join(base, folder) for folder in folders)).select(*schema.names)

    def _add(self, df: DataFrame, name: str, partition: str | None, placed: bool = False) -> list[str]:
        """Write ``df`` into a folder of its own and name the folders that hold its rows."""
        write = f"{_WRITE}={uuid.uuid4().hex}"
        path = os.path.join(self.root, name, write)
        if not partition:
            df.write.parquet(path)
            return [write]
        # Rebalancing gathers the rows of a partition in few files, and still splits a large one over tasks.
        rows = df if placed else df.hint("rebalance", partition)
        rows.write.partitionBy(partition).parquet(path)
        return [f"{write}/{folder}" for folder in files.names(self.spark, path) if folder.startswith(f"{partition}=")]

    def write(self, df: DataFrame, name: str, partition: str | None = None, placed: bool = False) -> None:
        """Replace a whole table.  Rows are ``placed`` if each partition's lie in few parts of ``df`` already."""
        with self.together():
            folders = self._add(df, name, partition, placed)
            self._staged["tables"][name] = {"schema": df.schema.jsonValue(), "folders": folders}

    def append(self, df: DataFrame, name: str) -> None:
        """Add rows to a table without partitions."""
        with self.together():
            table = self._staged["tables"].setdefault(name, {"schema": df.schema.jsonValue(), "folders": []})
            table["folders"] = table["folders"] + self._add(df, name, None)

    def replace_partitions(self, df: DataFrame, name: str, partition: str, placed: bool = False) -> None:
        """Replace the partitions that ``df`` has rows of; the others stay.  For ``placed`` see ``write``."""
        with self.together():
            table = self._staged["tables"].setdefault(name, {"schema": df.schema.jsonValue(), "folders": []})
            new = self._add(df, name, partition, placed)
            value = lambda folder: folder.rpartition("/")[2]
            replaced = set(map(value, new))
            table["folders"] = [folder for folder in table["folders"] if value(folder) not in replaced] + new
