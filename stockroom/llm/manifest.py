"""A Merkle manifest of a table: one digest for all rows, and a proof for each row.

Rows of one group form a tree: every FANOUT consecutive digests become the digest of
their concatenation until one remains, and the groups' digests form the top tree in the
same way. A row's proof is the list of the other digests on its way to the root.

Trees are evaluated by time-forward processing. Nodes are labelled in the order in which
they can be computed, a parent right after its last child. Digests travel as messages in a
priority queue ordered by label, so every node finds those of its children at its head.
The queue's outer part is Spark's sorted shuffle, which spills to disk: it hands messages
from task to task, 8**4 nodes of one tree to a chunk. Within a chunk the queue never holds
more than a few messages for each level. A sweep in the opposite order then takes proof
suffixes from the root down to the rows. A tree of any size needs one pass up and one
down for every four levels, and no group's rows meet in one task.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.tables import bound_batches, stored
from stockroom.operators.prefix import running_total

FANOUT = 8
CHUNK_LEVELS = 4
_ROWS_AT_ONCE = 512

_NODE = {"tree": pa.int64(), "place": pa.int64(), "size": pa.int64(), "digest": pa.string()}
_SUFFIX = {"tree": pa.int64(), "place": pa.int64(), "suffix": pa.string()}
_SEALED = {"tree": pa.int64(), "id": pa.int64(), "leaf": pa.string(), "proof_sha256": pa.string(), "folded_root": pa.string()}


def digest(*parts: str) -> str:
    """SHA-256 of the parts' concatenation, as lower-case hexadecimal text."""
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its length in UTF-8, a colon and the value; a null
    as a dash. Different rows so never give the same bytes."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


# -- within a chunk --------------------------------------------------------------------


def _levels(size: int, most: int) -> int:
    """How often a tree of ``size`` nodes is grouped in one pass: until one node is left, and
    ``most`` times at most."""
    levels = 0
    while size > 1 and levels < most:
        size, levels = -(-size // FANOUT), levels + 1
    return levels


def sweep_up(digests: Sequence[str], levels: int) -> list[list[list[str]]]:
    """The runs of equal parents on every level above a chunk's ``digests``; the last level
    has one run with one digest, the chunk's own."""
    runs: list[list[list[str]]] = [[] for _ in range(levels + 1)]
    queue: list[tuple[int, int, int, str]] = []  # a node's last row, its level, a child's place and digest
    last = len(digests) - 1

    def deliver(row: int, level: int, value: str) -> None:
        if level == levels:
            runs[level].append([value])
            return
        width = FANOUT ** (level + 1)
        heapq.heappush(queue, (min((row // width + 1) * width - 1, last), level, row, value))

    for row, value in enumerate(digests):
        deliver(row, 0, value)
        while queue and queue[0][0] == row:  # all children's messages are there: compute the node
            level, run = queue[0][1], []
            while queue and queue[0][:2] == (row, level):
                run.append(heapq.heappop(queue)[3])
            runs[level].append(run)
            deliver(row, level + 1, digest(*run))
    return runs


def sweep_down(runs: list[list[list[str]]], suffix: str) -> list[str]:
    """For each digest of the lowest level the way to the root: per level its siblings to
    the left, a bar and those to the right, levels parted by slashes."""
    suffixes = [suffix]
    for level in reversed(runs[:-1]):
        suffixes = [
            f"{''.join(run[:i])}|{''.join(run[i + 1:])}/{above}" for run, above in zip(level, suffixes) for i in range(len(run))
        ]
    return suffixes


def fold(value: str, suffix: str) -> str:
    """The root that ``value`` leads to with the siblings of ``suffix``."""
    for level in suffix.split("/")[:-1]:
        left, _, right = level.partition("|")
        value = digest(left, value, right)
    return value


def _in_chunks(nodes: DataFrame, levels: int, sweep: Callable, fields: dict, above: DataFrame | None = None) -> DataFrame:
    """The rows that ``sweep`` makes of each chunk: its nodes, their runs over ``levels``
    levels and, going down, the way from the chunk to the root. That message is sorted in
    front of the chunk's nodes."""

    def swept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(list(fields.items()))
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, group in groupby(rows, key=lambda r: (r["tree"], r["chunk"])):
            chunk = list(group)
            suffix = chunk.pop(0)["suffix"] if chunk[0]["place"] is None else ""
            runs = sweep_up([n["digest"] for n in chunk], _levels(chunk[0]["size"], levels))
            made = sweep(chunk, runs, suffix)
            while held := list(islice(made, _ROWS_AT_ONCE)):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    sent = nodes.withColumn("chunk", F.floor(F.col("place") / FANOUT**levels))
    if above is not None:
        sent = sent.unionByName(above.select("tree", F.col("place").alias("chunk"), "suffix"), allowMissingColumns=True)
    ordered = sent.repartition("tree", "chunk").sortWithinPartitions("tree", "chunk", F.col("place").asc_nulls_first())
    names = {pa.int64(): "long", pa.string(): "string"}
    return ordered.mapInArrow(swept, ", ".join(f"{name} {names[kind]}" for name, kind in fields.items()))


# -- over all chunks -------------------------------------------------------------------


def _risen(chunk: list[dict], runs: list, above: str) -> Iterator[tuple]:
    """The chunk's digest as a node of the next pass."""
    size = chunk[0]["size"]
    for _ in runs[1:]:
        size = -(-size // FANOUT)
    yield chunk[0]["tree"], chunk[0]["chunk"], size, runs[-1][0][0]


def _descended(chunk: list[dict], runs: list, above: str) -> Iterator[tuple]:
    """The way to the root of every node."""
    for node, suffix in zip(chunk, sweep_down(runs, above)):
        yield node["tree"], node["place"], suffix


def _sealed(chunk: list[dict], runs: list, above: str) -> Iterator[tuple]:
    """Proof of every row, and the root that its claimed digest leads to. The ways to the
    root are hashed here and never leave their task."""
    for node, suffix in zip(chunk, sweep_down(runs, above)):
        proof = digest(suffix.replace("|", "").replace("/", ""))
        yield node["tree"], node["id"], node["digest"], proof, fold(node["claimed"], suffix)


def _roots(nodes: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """The nodes of all passes, from the rows' digests up, and each tree's root (place 0)."""
    passes = [nodes]
    while True:
        top = stored(_in_chunks(passes[-1], levels, _risen, _NODE), "manifest-nodes")
        if not top.where("size > 1").limit(1).count():
            return passes, top
        passes.append(top)


def manifest(rows: DataFrame, levels: int = CHUNK_LEVELS) -> DataFrame:
    """Seal ``rows`` (group, id, a whole number, leaf and claimed) and verify what they claim.

    ``leaf`` is a row's digest when the manifest is made (see ``row_digest``) and
    ``claimed`` the digest it shows later. A group's rows are taken by ascending id, groups
    in ascending order of their bytes, nulls first in both. Rows with the same id are taken
    by leaf, so that the order of the input never matters; copies are leaves of their own.

    Returns per row: id, leaf, subroot (of its group), root, proof_sha256 (of all digests
    that prove it, from the leaf's siblings up, left to right), folded_root (what ``claimed``
    leads to with these) and verified, whether that is the root. An empty table gives an
    empty result. ``levels`` is how many levels of a tree one pass covers."""
    bound_batches(rows.sparkSession)
    kept = stored(rows.select("group", "id", "leaf", "claimed"), "manifest-leaves")
    sizes = kept.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    # Groups are numbered in order, also when there are very many.
    numbered = running_total(sizes.withColumn("_one", F.lit(1)), "_one", [F.col("group").asc_nulls_first()], out="_upto")
    trees = stored(numbered.select("group", (F.col("_upto") - 1).alias("tree"), "size"), "manifest-trees")
    ordered = [F.col("id").asc_nulls_first(), F.col("leaf").asc(), F.col("claimed").asc()]
    with_tree = kept.join(trees, kept["group"].eqNullSafe(trees["group"])).drop("group").withColumn("_one", F.lit(1))
    placed = running_total(with_tree, "_one", ordered, ["tree"], out="_upto")
    leaves = placed.select(
        F.col("tree").cast("long").alias("tree"), (F.col("_upto") - 1).cast("long").alias("place"), "size", F.col("leaf").alias("digest"), "claimed", F.col("id").cast("long").alias("id")
    )
    leaves = stored(leaves, "manifest-places")

    passes, subroots = _roots(leaves.select("tree", "place", "size", "digest"), levels)
    groups = trees.count()
    tops, top = _roots(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(groups).cast("long").alias("size"), "digest"), levels)
    found = top.first()
    root = found.digest if found else None

    above = top.select("tree", "place", F.lit("").alias("suffix"))
    for nodes in reversed(tops):
        above = stored(_in_chunks(nodes, levels, _descended, _SUFFIX, above), "manifest-suffixes")
    above = above.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "suffix")
    for nodes in reversed(passes[1:]):
        above = stored(_in_chunks(nodes, levels, _descended, _SUFFIX, above), "manifest-suffixes")
    proofs = _in_chunks(leaves, levels, _sealed, _SEALED, above)
    return proofs.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree").select(
        "id", "leaf", "subroot", F.lit(root).cast("string").alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == F.lit(root)).alias("verified"),
    )
