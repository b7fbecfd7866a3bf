"""The corpus pipeline on made-up documents and on tables with odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from stockroom.llm.tokens import word_encoder


def test_pipeline(spark, tmp_path):
    leak = "which of these eleven words of the benchmark item comes last here"
    a = " ".join(f"alpha{i} beta" for i in range(300))
    texts = {
        1: a, 2: a.replace(" ", "\n"), 3: a.upper(), 4: "one clean document of its own", 5: None, 6: "12 34 !!", 7: f"before {leak} after", 8: "une autre phrase",
    }
    rows = [(i, t, "en", "s", 1) for i, t in texts.items()] + [(4, texts[4], "en", "s", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in got} == {1, 4, 8}
    encoder = word_encoder("word_bpe_49k.json")
    for doc in (1, 4, 8):
        ids = b"".join(r.ids for r in sorted((r for r in got if r.doc_id == doc), key=lambda r: r.start))
        assert np.frombuffer(ids, "<u4").tolist() == np.frombuffer(encoder.encode(texts[doc]), "<u4").tolist() + [2]


def test_rows_without_an_id_of_their_own(spark, tmp_path):
    leak = "which of these eleven words of the benchmark item comes last here"
    spark.createDataFrame([(0, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"before {leak} after"), (None, "a clean text"), (7, leak), (7, "another clean text"), (8, "the last one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert sorted(r.text for r in left.collect()) == ["a clean text", "another clean text", "the last one"]

    long = " ".join(f"alpha{i} beta" for i in range(300))
    rows = [(None, long), (None, long.upper()), (None, "a text of its own"), (5, "one more text"), (5, "and yet another, quite different")]
    for first in (None, 3):
        docs = spark.createDataFrame([*rows, (first, long + "!")], "doc_id long, text string").repartition(3)
        left = corpus_pipeline.distinct_contents(spark, docs, str(tmp_path)).collect()
        assert len(left) == 4 and [r.doc_id for r in left if "alpha" in r.text.lower()] == [first]
    docs = spark.createDataFrame([(None, "a b"), (None, "ab"), (4, "x y"), (2, "x\ny"), (2, "z")], "doc_id long, text string")
    left = corpus_pipeline.distinct_texts(spark, docs, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, "a b"), (2, "x\ny"), (2, "z")]


def test_clashing_columns_and_missing_languages(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    rows = [(i, f"the cat and the dog {i}", "en") for i in range(40)] + [(i, f"der Hund und die Katze {i}", "de") for i in range(40, 80)]
    rows += [(100, "the dog and the cat", None), (101, "die Katze und der Hund", None), (102, "12 34", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    clashing = ["_file", "_index", "_number", "_row", "doc", "number", "file", "index", "found", "a.b"]
    docs = docs.select("*", *[F.col("doc_id").alias(c) for c in clashing])
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", *clashing]
    left = {r.doc_id: r for r in docs.collect()}
    assert left[100].lang == "en" and left[101].lang == "de" and 102 not in left
    assert all(r["_row"] == i and r["a.b"] == i for i, r in left.items())


def test_pipeline_on_odd_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:4]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns and 0 < left.count() <= docs.count()
        docs = left
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
