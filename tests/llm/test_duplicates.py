"""Duplicate detection against brute force on small made-up tables."""

import hashlib
import random
import re

import pytest
import xxhash

from stockroom.llm import chunk_dedup, simhash
from stockroom.operators.components import connected_components

SCHEMA = "doc_id long, text string, fingerprint string, row int"


def frame(spark, rows):
    """Documents with further columns that are named like results."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)


def reachable(nodes, linked):
    """Least node reachable from each node, by repeated relaxation."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


@pytest.mark.parametrize("seed", range(3))
def test_components(spark, seed):
    r = random.Random(seed)
    links = [(r.randrange(60), r.randrange(60)) for _ in range(35)] + [(100 + i, 101 + i) for i in range(20)] + [(200, 300 + i) for i in range(30)]
    got = {x.id: x.component for x in connected_components(spark.createDataFrame(links + [(None, 4), (5, 5)], "a long, b long")).collect()}
    want = reachable({n for link in links for n in link}, links)
    assert {n: c for n, c in want.items() if n in got} == got
    assert all(n in got for a, b in links if a != b for n in (a, b))


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def slow_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_texts(seed=3):
    r = random.Random(seed)
    vocabulary = ["".join(r.choices("abcdéÄ", k=r.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(r.choices(vocabulary, k=r.randint(0, 80))) for _ in range(60)]
    for text in texts[:20]:
        words = text.split()
        for _ in range(4):  # chains of single changes
            if words:
                words[r.randrange(len(words))] = r.choice(vocabulary)
            texts.append("\t ".join(words).upper() if r.random() < 0.3 else " ".join(words))
    return texts + ["", None, " \n", "one", "one", "One two", "\x1f x\xa0y z", "w " * 40_000]


@pytest.mark.parametrize("tile", [3, 2048])
def test_near_duplicates(spark, tile, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", tile)
    rows = [(3 * i + 1, t) for i, t in enumerate(near_texts())] + [(4, "repeated row"), (4, "repeated row"), (2, "one")]
    prints = {}
    for i, t in rows:
        prints.setdefault(slow_simhash(t), []).append(i)
    linked = [(prints[a][0], i) for a in prints for b in prints if bin(a ^ b).count("1") <= 2 for i in prints[b]]
    want = reachable({i for i, _ in rows}, linked)
    got = simhash.near_duplicates(frame(spark, rows + [(None, "one"), (None, "alone without id")]).repartition(5)).collect()
    assert len(got) == len(rows) + 2
    ids = {}
    for r in got:
        if r.doc_id is not None and r.doc_id != 4:
            ids[r.doc_id] = r.component_id
    # doc 4 has two texts, so its components are those of either text
    if len({want[4]}) == 1:
        assert {i: c for i, c in want.items() if i != 4} == ids
    assert {(r.doc_id, r.fingerprint) for r in got if r.doc_id} == {(i, f"{slow_simhash(t):016x}") for i, t in rows}
    assert sorted(str(r.component_id) for r in got if r.doc_id is None) == sorted([str(want[2]), "None"])


def test_tiles_miss_no_link(spark):
    """Fingerprints around a few centres, so that counts differ within the radius."""
    r = random.Random(5)
    centres = [r.getrandbits(64) for _ in range(5)]
    prints = sorted({c ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64)) for c in centres for _ in range(60)} | {0, 2**64 - 1, 1, 2**63})
    signed = [(p - 2**64 if p >= 2**63 else p, i) for i, p in enumerate(prints)]
    got = {tuple(sorted(x)) for x in simhash.links(spark.createDataFrame(signed, "print long, id long"), 2).collect()}
    assert got == {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints)) if (prints[i] ^ prints[j]).bit_count() <= 2}


def test_empty_table(spark):
    empty = frame(spark, [])
    assert simhash.near_duplicates(empty).count() == 0
    assert chunk_dedup.exact_duplicates(empty).count() == 0


def test_exact_duplicates(spark):
    r = random.Random(2)
    long = " ".join("".join(r.choices("abcdefgé", k=r.randint(1, 9))) for _ in range(40_000))
    rows = [
        (1, "a b"), (2, "ab"), (3, " a\tb\r\n"), (9, "a\u00a0b"), (10, None), (11, ""), (12, " \x0b\x0c"), (20, long), (21, long.replace(" ", "\n\n")),
        (22, long[:-1]), (23, "x" * 100_000), (24, "x " * 100_000), (25, "x" * 99_999), (30, "same"), (30, "same"), (None, "same"), (None, "alone"),
    ]
    got = chunk_dedup.exact_duplicates(frame(spark, rows).repartition(4)).collect()
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i is None, i))
    want = []
    for text, members in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        want += [(i, min(members)[2], len(members), digest) for _, _, i in members]
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == sorted(want, key=str)
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_equal_stretches_are_cut_alike():
    r = random.Random(4)
    shared = r.randbytes(200_000)
    one, other = (set(_chunks(r.randbytes(n) + shared)) for n in (7, 5_001))
    assert len(one & other) > 0.8 * len(one)
    data = r.randbytes(3_000_000)
    assert b"".join(_chunks(data)) == data
    assert all(chunk_dedup.LEAST <= len(c) <= chunk_dedup.GREATEST for c in _chunks(data)[:-1])


def _chunks(data):
    ends = chunk_dedup.cuts(data)
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def test_one_identifier_for_two_chunks_fails(spark):
    with pytest.raises(ValueError):
        chunk_dedup.verify(spark.createDataFrame([(b"i", b"x"), (b"i", b"y")], "chunk_id binary, chunk binary"))
