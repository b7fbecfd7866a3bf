"""Language identification: codewords, accuracy on held-out documents, odd texts."""

import os
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom.llm import language


@pytest.mark.parametrize("n", [2, 3, 4, 9, 40])
def test_codewords_lie_apart(n):
    code = language.codewords(n)
    apart = [int((a != b).sum()) for i, a in enumerate(code) for b in code[:i]]
    assert min(apart) >= len(code[0]) // 3 and min(apart) >= 2
    assert (np.abs(code.sum(axis=0)) < n).all()


def test_accuracy_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    got = language.document_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right, n = got.where("lang IS NOT NULL AND lang_pred != 'und'").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 150 and right > 0.97


def test_odd_texts(spark):
    rows = [(i, t, lang, 0.5) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 20)]
    odd = [(100, None, "en", 0.1), (101, "", None, 0.1), (102, "12 _ $$!", "de", 0.1), (103, "日本語", None, 0.1), (None, "the dog", None, 0.1), (None, "the dog", None, 0.1), (104, "the cat " * 30_000, None, 0.1)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score double")
    got = language.document_languages(docs).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    found = {r.doc_id: r.lang_pred for r in got}
    assert [found[i] for i in (100, 101, 102, None, 104)] == ["und", "und", "und", "en", "en"] and found[103] in ("en", "de")
    assert [found[i] for i in range(40)] == ["en", "de"] * 20


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "..", None)], "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang_pred for r in language.document_languages(docs).collect()} == {1: None, 2: "und"}
    assert language.document_languages(docs.limit(0)).count() == 0
    one = docs.withColumn("lang", F.lit("en"))
    assert {r.lang_pred for r in language.document_languages(one.where("doc_id = 1")).collect()} <= {"en", None}


def plain_counts(text):
    """Three-byte sequences of a text, counted one by one."""
    line = "".join(c if c.isascii() and c.isalpha() or not c.isascii() else " " for c in text.lower())
    data = (" " + " ".join(line.split(" ")) + " ").encode()
    data = b" " + b" ".join(data.split()) + b" "
    counts = np.zeros(language.FEATURES)
    for i in range(len(data) - 2):
        code = int.from_bytes(data[i : i + 3], "big")
        counts[(code * 2_654_435_761 % 2**32) >> 18] += 1
    return counts


def test_classifiers_equal_a_plain_evaluation():
    texts = {"de": ["der Hund und die Katze", "die Straße ist naß"], "en": ["the cat and the dog"], "fr": ["le chien où es-tu 42"]}
    pairs = [(t, lang) for lang, ts in texts.items() for t in ts]
    model = language.fit([t for t, _ in pairs], [lang for _, lang in pairs])
    share = {}
    for lang, ts in texts.items():
        total = sum(plain_counts(t) for t in ts) + 0.5
        share[lang] = total / total.sum()
    for bit in range(model.code.shape[1]):
        ones = np.mean([share[x] for x, c in zip(model.languages, model.code[:, bit]) if c > 0], axis=0)
        zeros = np.mean([share[x] for x, c in zip(model.languages, model.code[:, bit]) if c < 0], axis=0)
        assert np.allclose(model.weights[:, bit], np.log(ones / zeros))
    assert [model.predict(t)[0] for t, _ in pairs] == [lang for _, lang in pairs]


def test_fitting_takes_little_memory():
    texts = [f"word{i} another {i}" for i in range(2_000)]
    tracemalloc.start()
    language.fit(texts, [f"l{i % 4}" for i in range(2_000)])
    assert tracemalloc.get_traced_memory()[1] < 20 << 20
    tracemalloc.stop()


def test_a_dirty_language_column_is_learned_in_part(spark):
    rows = [(f"the cat {i}", "en") for i in range(30)] + [(f"der Hund {i}", "de") for i in range(20)] + [("x", f"?{i}") for i in range(40)]
    assert language.learn(spark.createDataFrame(rows, "text string, lang string"), most_languages=2).languages == ["de", "en"]
