"""The corpus pipeline: from raw documents to shards of a training mix.

Each stage takes (spark, docs, folder) and returns the documents it keeps in
the columns of ``documents``; the last adds their shard and slot.  ``folder``
holds the other tables (``labels``, ``benchmark``).  All stages take null and
empty texts, repeated rows and empty tables as their operators define.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnforge.llm.decontaminate import drop_contaminated
from churnforge.llm.jobs import SHARDS, read_table
from churnforge.llm.mixing import mixed_documents
from churnforge.llm.near_dedup import drop_near_duplicates
from churnforge.llm.quality import judge_quality, train_quality_model
from churnforge.llm.sharding import assign_shards, number_in_shards
from churnforge.sources.store import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    model = train_quality_model(docs, read_table(spark, folder, "labels"))
    return judge_quality(docs, model).filter("kept").select(*docs.columns)


def keep_different(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every class of near duplicates."""
    return drop_near_duplicates(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their shard and their slot in it."""
    return number_in_shards(assign_shards(docs, SHARDS), docs.count())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_different),
    ("benchmark decontamination", keep_unseen),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each on what the one before it stored."""
    docs = read_table(spark, folder, "documents")
    root = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
