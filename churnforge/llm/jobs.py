"""Corpus jobs: each applies one operator to the tables of a folder, taking (spark, folder).

The folder holds ``documents``, ``benchmark``, ``labels``, ``pages`` and
``conversations`` as parquet tables.  Results carry digests of texts in place
of the texts themselves; the operators return the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.llm import chat, mixing, secrets, sharding
from churnforge.llm.byte_bpe import decode_tokens, encode_texts, read_ranks
from churnforge.llm.decontaminate import find_contamination
from churnforge.llm.line_dedup import remove_similar_lines
from churnforge.llm.main_text import extract_main_text
from churnforge.llm.near_dedup import near_duplicate_classes
from churnforge.llm.quality import judge_quality, train_quality_model
from churnforge.llm.repair import repair_conversations
from churnforge.llm.repeats import remove_repeats
from churnforge.llm.search import search_documents
from churnforge.sources.feeds import feed_path

SHARDS = 40

#: The vocabulary that documents are encoded with.
RANKS = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(feed_path(folder, name))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Of every document, how many words stand in 10-word passages of benchmark items, and of which items."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = F.size("hits").cast("long")
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of near equal bytes and its slot there."""
    docs = read_table(spark, folder, "documents")
    size = sharding.document_bytes("text")
    crc = F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
    sharded = sharding.assign_shards(docs, SHARDS)
    rows = sharded.select("doc_id", size.alias("size"), crc.alias("text_crc32"), F.lit("bytes").alias("law"), "shard")
    return sharding.number_in_shards(rows, docs.count()).withColumn("grown_shard", F.lit(None).cast("int"))


def formatted_conversations(messages: DataFrame) -> DataFrame:
    """Conversations formatted for training, described by what is read back from the result."""
    formatted = chat.format_conversations(messages)
    text = chat.formatted_text(F.col("segments"))
    read = formatted.select("conv_id", "in_order", text.alias("text"), chat.learned_text(F.col("segments")).alias("learned"))
    read = read.withColumn("turns", chat.read_turns(F.col("text")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "in_order",
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    mix = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mix.withColumnRenamed("id", "doc_id").drop("text_hash")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 50-word passages that an earlier document has."""
    kept = remove_repeats(read_table(spark, folder, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page."""
    text = extract_main_text(read_table(spark, folder, "pages"))
    return text.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to train on."""
    docs = read_table(spark, folder, "documents")
    judged = judge_quality(docs, train_quality_model(docs, read_table(spark, folder, "labels")))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials."""
    docs = read_table(spark, folder, "documents")
    ratios = secrets.train_models(secrets.labelled_runs(docs))
    found = secrets.find_secrets(docs.select("doc_id", "text"), ratios)
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    count = lambda kind: F.size(of(kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = (secrets.ASSIGN, secrets.ACCESS, secrets.HEX)
    return found.select(
        "doc_id", *map(count, known), F.sha2(listed(of(*known)), 256).alias("base_sha256"), listed("secrets").alias("spans")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    classes = near_duplicate_classes(read_table(spark, folder, "documents"))
    return classes.select(F.col("id").alias("doc_id"), "class_id")


def documents_without_similar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that are similar to an earlier one."""
    kept = remove_similar_lines(read_table(spark, folder, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_lines", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repaired_conversations(messages: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, cost and edits of every conversation of ``conv_ids``, also of those that have no messages left."""
    found = repair_conversations(messages)
    turns = F.array_join(F.transform("turns", lambda t: F.concat_ws(":", t["role"], t["text"])), "\n")
    found = found.select("*", F.sha2(turns, 256).alias("repaired_sha256")).withColumnRenamed("conv_id", "__id").drop("turns")
    every = conv_ids.select("conv_id").distinct().join(found, F.col("conv_id").eqNullSafe(F.col("__id")), "left").drop("__id")
    counts = [f.name for f in every.schema if f.dataType.simpleString() == "bigint" and f.name != "conv_id"]
    filled = every.fillna(0, counts).fillna({"audit": ""})
    return filled.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))


def tokenised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids, and the text that they decode to."""
    ranks = read_ranks(RANKS)
    decoded = decode_tokens(encode_texts(read_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        F.col("id").alias("doc_id"),
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    found = search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
