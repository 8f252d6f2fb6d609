"""The whole corpus pipeline on a few made-up documents, and on empty tables."""

from __future__ import annotations

import corpus_pipeline
from conftest import ODD_TEXTS
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string"


def _write(spark, folder, documents, benchmark):
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_every_stage_takes_effect(spark, prose, scratch):
    item = " ".join(prose(30, 900))
    texts = [" ".join(prose(80, i)) for i in range(10)]
    texts += [texts[3], f"{texts[4]} {item}" + " ".join(prose(200, 50)), " ".join(prose(50, 60)) + " write to a@b.example"] + ODD_TEXTS
    rows = [(i, t, "x" if i < 10 else None, None, None, "clash") for i, t in enumerate(texts)] + [(None, texts[0], "x", "s", 1, "clash")]
    rows += [rows[5], *[(None, " ".join(prose(80, 70)), None, None, None, "clash")] * 2]
    _write(spark, scratch, rows, [(1, item), (2, None), (3, texts[0].split()[0])])
    docs, sizes = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        assert docs.columns == list(corpus_pipeline.COLUMNS)
        sizes.append(docs.count())
    ids = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert set(range(10)) | {12, None} <= ids and not ids & {10, 11, 13, 14, 15}
    assert docs.where("doc_id is null").count() == docs.where("doc_id = 5").count() == 1
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3]
    assert docs.where("doc_id = 12").first()["text"].endswith("write to <EMAIL>")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == ids
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0


def test_empty_tables(spark, scratch):
    _write(spark, scratch, [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_texts_are_not_shuffled_to_leave_out_benchmark_items(spark, prose, scratch):
    texts = [" ".join(prose(40, i)) for i in range(5)]
    _write(spark, scratch, [(i, t, None, None, None, "") for i, t in enumerate(texts)], [(1, texts[2])])
    kept = corpus_pipeline.without_benchmark(spark, spark.read.parquet(f"{scratch}/documents.parquet"), scratch)
    assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
    assert {r["doc_id"] for r in kept.collect()} == {0, 1, 3, 4}
