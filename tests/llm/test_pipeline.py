"""The corpus pipeline from documents to shards, on a small folder of made-up texts."""

import corpus_pipeline
from tests.llm.rows import documents, edited, prose

PASSAGE = " ".join(prose(900, 12).split())


def _folder(spark, path, rows):
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("item", PASSAGE), ("none", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, 1, 0) for i in range(10)] + [(200 + k, 0, 0) for k in range(5)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    clean = [(i, prose(800 + i, 120)) for i in range(20)]
    copies = [(100, clean[3][1]), (101, edited(clean[4][1], 1, 1))]
    leaked = [(110, f"{prose(850, 60)} {PASSAGE} {prose(851, 60)}")]
    poor = [(200 + k, "buy now " * 40) for k in range(5)] + [(210, "Too short."), (211, None), (212, "")]
    folder = _folder(spark, tmp_path, clean + copies + leaked + poor)
    result = corpus_pipeline.run(spark, folder)
    columns = spark.read.parquet(f"{folder}/documents.parquet").columns
    assert result.columns == [*columns, "shard", "slot"]
    rows = result.collect()
    assert {r["doc_id"] for r in rows} <= {i for i, _ in clean}
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
    assert {r["doc_id"] for r in docs.collect()} == {i for i, _ in clean}


def test_no_documents_give_no_shards(spark, tmp_path):
    folder = _folder(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, folder).count() == 0
