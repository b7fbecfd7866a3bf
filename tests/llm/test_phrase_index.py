"""Benchmark passages against a brute-force search on made-up documents."""

import hashlib
import random
import re

import pytest

from stockroom.llm import phrase_index

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow(docs, items, size):
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            n = min(size, len(p))
            grams = {tuple(p[i : i + n]) for i in range(len(p) - n + 1)} if n else set()
            for i in range(len(w) - n + 1):
                if n and tuple(w[i : i + n]) in grams:
                    hit |= set(range(i, i + n))
                    found.add("" if item is None else str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc, len(w), len(hit), len(found), digest, bool(hit)))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard,block", [(40, 6), (1_000_000, 1_000_000)])
def test_contamination(spark, monkeypatch, shard, block):
    monkeypatch.setattr(phrase_index, "SHARD_WORDS", shard)
    r = random.Random(1)
    vocabulary = ["a", "the", "of", "x1", "Été", "ÉTÉ", "日本", "dog", "cat", "it"]
    items = [(i, " ".join(r.choices(vocabulary, k=r.choice([0, 1, 3, 4, 9])))) for i in range(12)]
    items += [(3, "the dog-the cat. of"), (None, "cat cat cat dog dog"), (50, None), (51, "...")]
    docs = [(i, r.choice([" ", "-", "\n", ", "]).join(r.choices(vocabulary, k=r.randint(0, 60)))) for i in range(50)]
    docs += [(60, None), (61, ""), (7, "repeated the dog the cat of"), (7, "repeated the dog the cat of"), (None, "it it it"), (62, "cat " * 20_000)]
    frame = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, n_words int, shard int")
    got = phrase_index.contamination(frame, spark.createDataFrame(items, "item_id long, text string"), size=4, block_words=block)
    assert sorted((tuple(x)[:6] for x in got.collect()), key=str) == slow(docs, items, 4)


def test_proximity(spark):
    item = "one two three four five six seven eight nine ten"
    docs = [(1, item), (2, item.replace("five", "five and")), (3, item.replace("three ", "")), (4, " ".join(reversed(item.split()))), (5, item.replace("ten", "last"))]
    got = phrase_index.contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([("q", item)], "item_id string, text string"))
    assert {r.doc_id: (r.n_items, r.n_near) for r in got.collect()} == {1: (1, 0), 2: (0, 1), 3: (0, 0), 4: (0, 0), 5: (0, 0)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r.contaminated) for r in phrase_index.contamination(docs, items).collect()] == [(2, 0, False)]
    assert phrase_index.contamination(docs.limit(0), docs.toDF("item_id", "text")).count() == 0
