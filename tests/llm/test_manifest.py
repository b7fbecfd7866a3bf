"""The manifest against a plain evaluation of the tree in memory."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from stockroom.llm import manifest as m


def plain_tree(nodes):
    """Root, and per node its siblings with their side, level by level."""
    paths = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        next_nodes, next_below = [], []
        for a in range(0, len(nodes), 8):
            run = nodes[a : a + 8]
            for k in range(len(run)):
                for i in below[a + k]:
                    paths[i].append((run[:k], run[k + 1 :]))
            next_nodes.append(sha256("".join(run).encode()).hexdigest())
            next_below.append(sum(below[a : a + 8], []))
        nodes, below = next_nodes, next_below
    return nodes[0], paths


def plain_manifest(rows):
    groups = {}
    for group, i, leaf, claimed in rows:
        groups.setdefault(group, []).append((i is not None, i or 0, leaf, claimed))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([leaf for *_, leaf, _ in sorted(groups[g])]) for g in names]
    root, tops = plain_tree([subroot for subroot, _ in trees])
    out = []
    for name, (subroot, paths), top in zip(names, trees, tops):
        for (known, i, leaf, claimed), path in zip(sorted(groups[name]), paths):
            folded, proof = claimed, ""
            for left, right in path + top:
                folded = sha256("".join([*left, folded, *right]).encode()).hexdigest()
                proof += "".join(left + right)
            out.append((i if known else None, leaf, subroot, root, sha256(proof.encode()).hexdigest(), folded, folded == root))
    return out


def leaf(*values):
    return sha256(repr(values).encode()).hexdigest()


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_equals_the_plain_tree(spark, levels):
    rows = []
    for group, n in [(None, 3), ("", 1), ("a", 8), ("b", 9), ("c", 513), ("é", 65), *[(f"g{i}", 1) for i in range(70)]]:
        rows += [(group, i * 3, leaf(group, i), leaf(group, i) if i % 3 else leaf("changed", i)) for i in range(n)]
    rows += [("c", None, leaf(1), leaf(1)), ("c", None, leaf(1), leaf(1)), ("c", 3, leaf(2), leaf(2))]  # repeated and missing ids
    df = spark.createDataFrame(rows, "group string, id long, leaf string, claimed string").repartition(7)
    got = m.manifest(df.withColumn("place", F.lit("another column")), levels)
    assert got.columns == ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]

    def key(r):
        return tuple(map(str, r))

    assert sorted(map(tuple, got.collect()), key=key) == sorted(plain_manifest(rows), key=key)


def test_small_tables(spark):
    schema = "group string, id long, leaf string, claimed string"
    assert m.manifest(spark.createDataFrame([], schema)).collect() == []
    (one,) = m.manifest(spark.createDataFrame([("a", 1, leaf(1), leaf(1))], schema)).collect()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.verified
    assert one.proof_sha256 == sha256(b"").hexdigest()


def test_row_digests_keep_values_apart(spark):
    rows = spark.createDataFrame([(1, "é", None), (None, "", "x"), (1, "1:x", "y"), (1, "1", ":xy")], "a long, b string, c string")
    got = [r[0] for r in rows.select(m.row_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [sha256(s.encode()).hexdigest() for s in ("1:12:é-", "-0:1:x", "1:13:1:x1:y", "1:11:13::xy")]
