"""License notices against a plain search through every block."""

import math
import random
import re

from stockroom.llm import licenses as lic

NOTICE = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(doc_id, text):
    w = words(text)
    places, base = [], set()
    for phrase, label in lic.PHRASES.items():
        p = phrase.split()
        at = [i for i in range(len(w)) if w[i : i + len(p)] == p]
        places += at
        base |= {label} if at else set()
    half = max(len(t.split()) for t in lic.TEMPLATES)
    labels, best = set(base), 1.0 if places else 0.0
    for start in range(0, len(w), half):
        block = set(w[start : start + 2 * half])
        for template, label in lic.TEMPLATES.items():
            own = set(template.split())
            if len(own & block) >= math.ceil(0.8 * len(own) - 1e-9):
                labels.add(label)
                best = max(best, len(own & block) / len(own))
    ends = (min(places), max(places)) if places else (None, None)
    return (doc_id, len(w), len(places), *ends, ",".join(sorted(base)), ",".join(sorted(labels)), best)


def scan(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, row string")
    got = lic.license_scan(docs)
    assert got.columns == ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    return sorted(map(tuple, got.collect()), key=str)


def test_equals_a_search_through_every_block(spark):
    rng = random.Random(5)
    pool = sorted({w for t in lic.TEMPLATES for w in t.split()}) + ["Wald", "été", "x1", "İ", "worK"]
    texts = [None, "", " .,\n", "All rights reserved", "CC-BY cc by! Cc,BY nc", "all rights\x00reserved", "ALL RIGHTS RESERVEDé"]
    texts += [NOTICE, NOTICE.replace("hereby ", "").replace("copy", "Kopie"), "x " * 13 + NOTICE, "under the mıt license"]
    for template in lic.TEMPLATES:
        for share in (0.6, 0.75, 0.8, 0.85, 1.0):
            kept = [w for w in template.split() if rng.random() < share]
            texts.append(" ".join(["wort"] * rng.randrange(60) + kept + ["wort"] * rng.randrange(60)))
    texts += [" ".join(rng.choices(pool, k=rng.randrange(1, 300))) for _ in range(60)]
    texts += ["general public license " * 20_000]
    rows = [(i, t, "another", "column") for i, t in enumerate(texts)]
    rows += [(None, "cc by", "a", "b"), (3, "All rights reserved", "a", "b"), (3, "All rights reserved", "a", "b")]
    assert scan(spark, rows) == sorted((brute_force(i, t) for i, t, *_ in rows), key=str)


def test_changed_notices_are_found(spark):
    changed = NOTICE.replace("free of charge", "without any charge").replace("Permission", "A permission")
    ((*_, base, labels, score),) = scan(spark, [(1, "Some words. " + changed, None, None)])
    assert (base, labels) == ("", "mit") and 0.8 <= score < 1


def test_empty_table(spark):
    assert scan(spark, []) == []


def test_no_python_on_the_way(spark):
    docs = spark.createDataFrame([(1, NOTICE)], "doc_id long, text string")
    texts = docs.select(lic.words_of(docs.text).alias("words"))
    for df in (lic.license_scan(docs), *lic.template_matches(texts)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "InArrow" not in plan and "Cartesian" not in plan and "NestedLoop" not in plan
