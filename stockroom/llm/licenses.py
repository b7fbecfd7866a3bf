"""License notices in texts: fixed phrases, and templates found by a set-similarity join.

A text is cut into overlapping blocks of words. A template counts as found where a block
holds at least THRESHOLD of its distinct words, so notices with changed, added or missing
words are found too. The join is exact. Words are ordered from the rarest in the corpus to
the most frequent; a block that holds enough of a template must hold one of the template's
rarest few words (the prefix), must hold enough words at all (length), and must have enough
of them left from the first shared one on (position). Only pairs that pass all three are
compared in full.

Everything runs as Spark SQL expressions; no text or word leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import read_table, stored

THRESHOLD = 0.8

# Label of each phrase whose words must stand in this order.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Telling sentences of license notices and their labels. Up to four words, all must be there.
TEMPLATES = {
    "apache license": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "the person who associated a work with this deed has dedicated the work to the public domain": "cc0",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by": "gpl",
    "under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation": "mit",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "no part of this publication may be reproduced distributed or transmitted in any form or by any means": "reserved",
}

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_KELVIN = "K"  # the only other character that becomes an ASCII letter in lower case
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """A text's words: digits, letters (A-Z in lower case) and all characters beyond ASCII."""
    lower = F.when(F.contains(text, F.lit(_KELVIN)), F.translate(text, _UPPER, _UPPER.lower())).otherwise(F.lower(text))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), _BETWEEN_WORDS), "")


def places_of(phrase: str, words: Column) -> Column:
    """Where the words of ``phrase`` stand one after the other, counted from 0."""
    parts = phrase.split()

    def stands(i: Column) -> Column:
        found = F.lit(True)
        for k, part in enumerate(parts):
            found = found & (F.get(words, i + k) == part)
        return found

    every = F.lit(True)
    for part in parts:
        every = every & F.array_contains(words, part)
    none = F.array().cast("array<int>")
    # Most texts lack one of the words and are not searched any further.
    return F.when(every, F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.coalesce(stands(i), F.lit(False)))).otherwise(none)


def _words(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def _from_rarest(words: DataFrame, vocabulary: list[str]) -> list[str]:
    """``vocabulary`` by the number of texts with each word. The templates bound its size."""
    present = words.select(F.explode(F.array_intersect(_words(vocabulary), "words")).alias("word"))
    texts = {r.word: r["count"] for r in present.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda w: (texts.get(w, 0), w))


def _prefixes(spark: SparkSession, templates: dict[str, str], ordered: list[str], threshold: float) -> DataFrame:
    """Per template and word of its prefix: how many words a block must share, the words, and
    how many of them come after this one."""
    rows = []
    for template, label in sorted(templates.items()):
        own = sorted(set(template.split()), key=ordered.index)
        needed = needed_words(len(own), threshold)
        for place, word in enumerate(own[: len(own) - needed + 1]):
            rows.append((word, template, label, own, needed, len(own) - place - 1))
    return spark.createDataFrame(rows, "word string, template string, label string, own array<string>, needed int, after int")


def needed_words(size: int, threshold: float) -> int:
    """The least number of a template's ``size`` words that reaches the threshold."""
    return next(n for n in range(size + 1) if n >= size * threshold - 1e-9)


def template_matches(texts: DataFrame, templates: dict[str, str] = TEMPLATES, threshold: float = THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """``texts`` (words and further columns) with a column row instead of words, and all
    matches as row, block (its first word), template, label and share, of the template's
    distinct words in the block.

    Blocks are twice as long as the longest template and start every half a block, so a
    passage of a template's length lies whole in one of them."""
    vocabulary = sorted({w for t in templates for w in t.split()})
    ordered = _from_rarest(texts, vocabulary)
    prefixes = _prefixes(texts.sparkSession, templates, ordered, threshold)
    rare = _words(sorted({r.word for r in prefixes.select("word").collect()}))
    half = max((len(t.split()) for t in templates), default=1)

    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(half))
    cut = F.transform(
        starts, lambda i: F.struct(i.alias("block"), F.array_intersect(_words(ordered), F.slice("words", i + 1, F.lit(2 * half))).alias("held"))
    )
    blocks = F.when(F.arrays_overlap("words", rare), F.filter(cut, lambda b: F.arrays_overlap(b["held"], rare)))
    rows = stored(
        texts.withColumns({"blocks": blocks, "row": F.monotonically_increasing_id()}).drop("words"), "license-blocks"
    )
    # Words of a block, rarest first, with their place among them.
    held = rows.select("row", F.explode("blocks").alias("b")).select("row", "b.block", "b.held", F.posexplode("b.held").alias("place", "word"))
    left = F.least(F.size("held") - F.col("place") - 1, F.col("after"))
    candidates = held.join(prefixes, "word").where((F.size("held") >= F.col("needed")) & (left + 1 >= F.col("needed")))
    shared = F.size(F.array_intersect("own", "held"))
    found = candidates.where(shared >= F.col("needed")).select(
        "row", "block", "template", "label", (shared / F.size("own")).alias("share")
    )
    return rows.drop("blocks"), found.distinct()


def license_scan(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES, threshold: float = THRESHOLD
) -> DataFrame:
    """License notices in every row of ``docs`` (doc_id, text): doc_id, n_words; n_base, the
    number of places with one of ``phrases``, first_word and last_word, the first and last of
    them, base_labels; labels, those of the templates found as well; and score, the greatest
    share of a template in one block, 1 where a phrase stands.

    Labels are sorted and joined by commas. A null text counts as empty: no words, no labels,
    score 0. Repeated rows, and rows without doc_id, give a row each."""
    words = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    names = list(phrases)
    placed = words.withColumns({f"_at{i}": places_of(p, F.col("words")) for i, p in enumerate(names)})
    none = F.array().cast("array<int>")
    places = F.concat(none, *[F.col(f"_at{i}") for i in range(len(names))])
    labels = F.array(*[F.when(F.size(f"_at{i}") > 0, F.lit(phrases[p])) for i, p in enumerate(names)]).cast("array<string>")
    texts = placed.select(
        "doc_id",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        F.array_sort(F.array_distinct(F.array_compact(labels))).alias("_base"),
    )
    rows, matches = template_matches(texts, templates, threshold)
    found = matches.groupBy("row").agg(F.collect_set("label").alias("_more"), F.max("share").alias("_share"))
    every = F.array_sort(F.array_union("_base", F.coalesce("_more", F.array().cast("array<string>"))))
    return rows.join(stored(found, "license-labels"), "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("_base", ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("_share", F.lit(0.0))).alias("score"),
    )


def license_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return license_scan(read_table(spark, tables_dir, "documents"))
