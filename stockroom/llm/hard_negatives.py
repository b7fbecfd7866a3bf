"""Hard negatives for contrastive training, from vectors in Hilbert-curve order.

Vectors are laid out along a Hilbert curve and stored as Parquet blocks, each with the
least and greatest value it holds in every dimension. From these, interval arithmetic
bounds the scores that an anchor can reach in a block. A search first meets the bounds
alone and then reads only the blocks in which some anchor's window of scores can hold a
row that counts. What is found is exact, whatever the bounds rule out: close vectors make
narrow blocks that few anchors need, scattered ones make wide blocks that all must read.

Anchors and blocks meet in groups of bounded size, so neither side has to fit anywhere
as a whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.tables import bound_batches, stored
from stockroom.operators.prefix import running_total

ANCHOR_EVERY = 50
POSITIVES = 5
NEGATIVES = 3
# A negative scores between these shares of its positive's score, in percent.
LEAST_PERCENT = 50
MOST_PERCENT = 95
SCALE = 256

BLOCK_ROWS = 2048
# Anchors and blocks that meet in one group: 16 MB of each at 64 dimensions.
GROUP_ANCHORS = 131_072
GROUP_BLOCKS = 64
GROUP_ZONES = 8_192
_ANCHORS_AT_ONCE = 512

# Whole-number components stay below this, so that scores are exact.
COMPONENT_LIMIT = 1 << 26
_CURVE_BITS = 2  # of each dimension, for the place on the curve
_ANY = 1 << 62

_ROW = "place binary, vec_id long, label long, vector binary"
_BLOCK = "block long, low binary, high binary, ids binary, labels binary, vectors binary"
_ANCHOR = "block long, number int, vec_id long, label long, vector binary, floors array<long>, ceilings array<long>"
_FOUND = "anchor long, window int, vec_id long, score long"


# -- the curve -------------------------------------------------------------------------


def curve_places(vectors: np.ndarray, bits: int = _CURVE_BITS) -> np.ndarray:
    """Each row's place on a Hilbert curve through all dimensions, as bytes that sort in
    curve order. A row counts by its direction, cut into 2**bits steps per dimension."""
    length = np.sqrt((vectors.astype(float) ** 2).sum(axis=1, keepdims=True) / vectors.shape[1])
    steps = np.floor((vectors / np.where(length > 0, length, 1) / 4 + 0.5) * (1 << bits))
    return curve_places_of_steps(np.clip(steps, 0, (1 << bits) - 1).astype(np.uint8), bits)


def curve_places_of_steps(steps: np.ndarray, bits: int) -> np.ndarray:
    """Places on the curve of rows given as whole numbers below 2**bits."""
    n, dims = steps.shape
    x = steps.T.copy()
    # Undo the turns of the smaller cubes, from the largest down, then the Gray code.
    for bit in reversed(range(1, bits)):
        top, below = np.uint8(1 << bit), np.uint8((1 << bit) - 1)
        for i in range(dims):
            turned = (x[i] & top) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & below).astype(np.uint8)
            x[0] ^= np.where(turned, below, swap).astype(np.uint8)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flips = np.zeros(n, np.uint8)
    for bit in reversed(range(1, bits)):
        flips ^= np.where(x[-1] & (1 << bit), np.uint8((1 << bit) - 1), np.uint8(0))
    x ^= flips
    planes = [(x >> np.uint8(bit)) & np.uint8(1) for bit in reversed(range(bits))]
    return np.packbits(np.concatenate(planes), axis=0).T.copy()


# -- blocks ----------------------------------------------------------------------------


def _width(vectors: np.ndarray) -> np.dtype:
    return np.dtype("<i2" if np.abs(vectors).max(initial=0) < 1 << 15 else "<i4")


def _vectors(packed: bytes, rows: int, dims: int) -> np.ndarray:
    """``rows`` vectors packed as 16- or 32-bit numbers; the length tells which."""
    return np.frombuffer(packed, "<i2" if len(packed) == 2 * rows * dims else "<i4").reshape(rows, dims)


def _placed(rows: DataFrame, dims: int, scale: int) -> DataFrame:
    """Usable rows with whole-number components and their place on the curve."""

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(batch), dims)
            whole = np.floor(values * scale)
            fits = np.flatnonzero((np.abs(whole) < COMPONENT_LIMIT).all(axis=1))
            whole = whole[fits].astype(np.int64)
            kept = batch.take(pa.array(fits))
            yield pa.RecordBatch.from_pydict(
                {
                    "place": pa.array([p.tobytes() for p in curve_places(whole)], pa.binary()),
                    "vec_id": kept["vec_id"],
                    "label": kept["label"],
                    "vector": pa.array([v.astype(_width(v)).tobytes() for v in whole], pa.binary()),
                }
            )

    return rows.mapInArrow(placed, _ROW)


def blocks_in_curve_order(rows: DataFrame, dims: int) -> DataFrame:
    """Rows of ``_placed`` as blocks of up to BLOCK_ROWS neighbours on the curve, with the
    least and greatest value of every dimension. Exact copies of a row count once."""

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        last = None

        def block() -> pa.RecordBatch:
            vectors = np.array([_vectors(v, 1, dims)[0] for _, _, v in held], np.int64)
            width = _width(vectors)
            columns = {
                "block": pa.array([0], pa.int64()),
                "low": [vectors.min(axis=0).astype("<i4").tobytes()],
                "high": [vectors.max(axis=0).astype("<i4").tobytes()],
                "ids": [np.array([i for i, _, _ in held], "<i8").tobytes()],
                "labels": [np.array([label for _, label, _ in held], "<i8").tobytes()],
                "vectors": [vectors.astype(width).tobytes()],
            }
            held.clear()
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            for row in zip(batch["vec_id"].to_pylist(), batch["label"].to_pylist(), batch["vector"].to_pylist()):
                if row != last:
                    held.append(row)
                    last = row
                if len(held) == BLOCK_ROWS:
                    yield block()
        if held:
            yield block()

    order = ["place", "vec_id", "label", "vector"]
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return dealt.mapInArrow(packed, _BLOCK).withColumn("block", F.monotonically_increasing_id())


# -- searching -------------------------------------------------------------------------


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products, in the fastest type that holds them."""
    greatest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    if greatest < 1 << 24:
        return a.astype(np.float32) @ b.astype(np.float32).T
    return a.astype(float) @ b.astype(float).T if greatest < 1 << 53 else a.astype(np.int64) @ b.astype(np.int64).T


def _bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each vector can reach in each block."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return _product(up, low) + _product(down, high), _product(up, high) + _product(down, low)


class _Best:
    """The first ``keep`` rows of each window so far: greatest score first, then least id.

    A window is a row of ``floors`` and ``ceilings``; its floor rises once it is full."""

    def __init__(self, floors: np.ndarray, ceilings: np.ndarray, keep: int):
        self.floors, self.ceilings, self.keep = floors.copy(), ceilings, keep
        self.found = np.zeros((0, 3), np.int64)  # window's number, -score, id

    def add(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in ``scores`` and ``ids`` of rows met by ``anchors`` (numbers)."""
        windows = self.floors.shape[1]
        inside = (scores[:, None] >= self.floors[anchors]) & (scores[:, None] <= self.ceilings[anchors])
        row, window = np.nonzero(inside)
        if not len(row):
            return
        new = np.stack([anchors[row] * windows + window, -scores[row], ids[row]], axis=1)
        touched = np.isin(self.found[:, 0], new[:, 0])
        merged = np.concatenate([self.found[touched], new])
        merged = merged[np.lexsort((merged[:, 2], merged[:, 1], merged[:, 0]))]
        starts = np.flatnonzero(np.diff(merged[:, 0], prepend=-1))
        rank = np.arange(len(merged)) - np.repeat(starts, np.diff([*starts, len(merged)]))
        last = merged[rank == self.keep - 1]
        self.floors.reshape(-1)[last[:, 0]] = -last[:, 1]
        self.found = np.concatenate([self.found[~touched], merged[rank < self.keep]])


def _meet(best: _Best, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, block: dict, dims: int, same: bool) -> None:
    """Compare the anchors whose windows can hold rows of ``block`` with its rows."""
    other_ids, other_labels = np.frombuffer(block["ids"], "<i8"), np.frombuffer(block["labels"], "<i8")
    others = _vectors(block["vectors"], len(other_ids), dims)
    low, high = (np.frombuffer(block[c], "<i4")[None, :] for c in ("low", "high"))
    for start in range(0, len(ids), _ANCHORS_AT_ONCE):
        part = np.arange(start, min(start + _ANCHORS_AT_ONCE, len(ids)))
        least, most = _bounds(vectors[part], low, high)
        part = part[((most >= best.floors[part]) & (least <= best.ceilings[part])).any(axis=1)]
        if not len(part):
            continue
        scores = _product(vectors[part], others)
        lowest, highest = (w[:, None].astype(scores.dtype) for w in (best.floors[part].min(axis=1), best.ceilings[part].max(axis=1)))
        inside = (scores >= lowest) & (scores <= highest)
        a, b = np.nonzero(inside)
        fits = ((labels[part[a]] == other_labels[b]) == same) & (ids[part[a]] != other_ids[b])
        a, b = a[fits], b[fits]
        best.add(part[a], scores[a, b].astype(np.int64), other_ids[b])


def _anchors_of(table: pa.Table, dims: int) -> tuple[np.ndarray, ...]:
    """Ids, labels, vectors, floors and ceilings of a group's anchors."""
    vectors = np.array([_vectors(v, 1, dims)[0] for v in table["vector"].to_pylist()], np.int64).reshape(-1, dims)
    floors, ceilings = (
        np.array(table[c].to_pylist(), np.int64).reshape(table.num_rows, -1) for c in ("floors", "ceilings")
    )
    return table["vec_id"].to_numpy(), table["label"].to_numpy(), vectors, floors, ceilings


def anchors_with_floors(blocks: DataFrame, dims: int, every: int, positives: int) -> DataFrame:
    """The rows of ``blocks`` whose vec_id ``every`` divides. Each has one window, without
    a ceiling; its floor is what the anchor's own block already offers, so that the search
    for positives can pass over blocks from the start."""

    def seeded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids, labels = np.frombuffer(block["ids"], "<i8"), np.frombuffer(block["labels"], "<i8")
                vectors = _vectors(block["vectors"], len(ids), dims)
                chosen = np.flatnonzero(ids % every == 0)
                best = _Best(np.full((len(chosen), 1), -_ANY), np.full((len(chosen), 1), _ANY), positives)
                _meet(best, vectors[chosen], ids[chosen], labels[chosen], block, dims, same=True)
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": pa.array([block["block"]] * len(chosen), pa.int64()),
                        "number": pa.array(np.arange(len(chosen)), pa.int32()),
                        "vec_id": pa.array(ids[chosen]),
                        "label": pa.array(labels[chosen]),
                        "vector": pa.array([vectors[i].tobytes() for i in chosen], pa.binary()),
                        "floors": pa.array(best.floors.tolist(), pa.list_(pa.int64())),
                        "ceilings": pa.array(best.ceilings.tolist(), pa.list_(pa.int64())),
                    }
                )

    return blocks.mapInArrow(seeded, _ANCHOR)


def _numbered_anchors(anchors: DataFrame) -> DataFrame:
    """``anchors`` with a number of their own (anchor), in curve order, and the tile of
    GROUP_ANCHORS neighbours that they belong to."""
    counts = anchors.groupBy("block").agg(F.count(F.lit(1)).alias("_n"))
    before = running_total(counts, "_n", [F.col("block").asc()], out="_before", include_current=False)
    number = (F.col("_before") + F.col("number")).alias("anchor")
    numbered = anchors.join(before.drop("_n"), "block").select(number, "vec_id", "label", "vector", "floors", "ceilings")
    return numbered.withColumn("tile", F.floor(F.col("anchor") / GROUP_ANCHORS))


def _cogrouped(left: DataFrame, right: DataFrame, keys: list[str], function, schema: str) -> DataFrame:
    """Groups of both sides. Their number of tasks is fixed: the work of a group has little
    to do with its bytes, by which Spark would otherwise put many groups into one task."""
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    apart = left.select(*[F.col(c).alias(c) for c in left.columns])  # both sides can stem from one table
    one, other = (side.repartition(tasks, *keys).groupBy(*keys) for side in (apart, right))
    return one.cogroup(other).applyInArrow(function, schema)


def _each(n: int) -> Column:
    """A row for every whole number below ``n``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def needed_blocks(anchors: DataFrame, zones: DataFrame, dims: int) -> DataFrame:
    """Pairs (tile, block) in which the bounds leave room for a row in some anchor's
    windows. ``zones`` has the blocks' bounds without their rows."""

    def chosen(left: pa.Table, right: pa.Table) -> pa.Table:
        needed = np.zeros(right.num_rows, bool)
        if left.num_rows and right.num_rows:
            _, _, vectors, floors, ceilings = _anchors_of(left, dims)
            low, high = (np.array([np.frombuffer(z, "<i4") for z in right[c].to_pylist()]) for c in ("low", "high"))
            for i in range(0, len(vectors), _ANCHORS_AT_ONCE):
                part = slice(i, i + _ANCHORS_AT_ONCE)
                least, most = _bounds(vectors[part], low[~needed], high[~needed])
                room = np.zeros(least.shape, bool)
                for window in range(floors.shape[1]):
                    room |= (most >= floors[part, window, None]) & (least <= ceilings[part, window, None])
                needed[np.flatnonzero(~needed)] = room.any(axis=0)
        return right.select(["tile", "block"]).filter(pa.array(needed))

    tiles = anchors.agg(F.coalesce(F.max("tile"), F.lit(-1))).first()[0] + 1
    if not tiles:
        return zones.select(F.lit(0).cast("long").alias("tile"), "block").limit(0)
    parts = -(-zones.count() // GROUP_ZONES)
    part = F.pmod(F.xxhash64("block"), F.lit(parts)).alias("part")
    right = zones.select(_each(tiles).alias("tile"), part, "block", "low", "high")
    left = anchors.withColumn("part", _each(parts))
    return _cogrouped(left, right, ["tile", "part"], chosen, "tile long, block long")


def first_in_windows(anchors: DataFrame, blocks: DataFrame, dims: int, keep: int, same: bool) -> DataFrame:
    """For each anchor and window (its place in floors and ceilings) the first ``keep`` rows
    with scores in it, of the anchor's label or (``same`` false) of others: anchor, window,
    vec_id, score and rank, by falling score, then by vec_id."""

    def compared(left: pa.Table, right: pa.Table) -> pa.Table:
        found = np.zeros((0, 3), np.int64)
        windows = 1
        if left.num_rows and right.num_rows:
            ids, labels, vectors, floors, ceilings = _anchors_of(left, dims)
            windows = floors.shape[1]
            best = _Best(floors, ceilings, keep)
            for i in range(right.num_rows):
                _meet(best, vectors, ids, labels, right.slice(i, 1).to_pylist()[0], dims, same)
            found = best.found
        return pa.table(
            {
                "anchor": left["anchor"].to_numpy()[found[:, 0] // windows] if len(found) else pa.array([], pa.int64()),
                "window": pa.array(found[:, 0] % windows, pa.int32()),
                "vec_id": pa.array(found[:, 2]),
                "score": pa.array(-found[:, 1]),
            }
        )

    spark = anchors.sparkSession
    pairs = stored(needed_blocks(anchors, blocks.select("block", "low", "high"), dims), "needed-blocks")
    # Small inputs are spread over the cluster too, large ones cut into groups of fixed size.
    parts = max(2 * spark.sparkContext.defaultParallelism, -(-blocks.count() // GROUP_BLOCKS))
    part = F.pmod(F.xxhash64("block", F.lit(1)), F.lit(parts)).alias("part")
    read = pairs.select("tile", part, "block")
    left = anchors.join(read.select("tile", "part").distinct(), "tile")
    found = stored(_cogrouped(left, read.join(blocks, "block"), ["tile", "part"], compared, _FOUND), "window-rows")
    order = Window.partitionBy("anchor", "window").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


# -- hard negatives --------------------------------------------------------------------


def _usable(rows: DataFrame) -> Column:
    values = F.col("vector")
    odd = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return F.col("vec_id").isNotNull() & F.col("label").isNotNull() & values.isNotNull() & ~odd


def hard_negatives(
    rows: DataFrame,
    every: int = ANCHOR_EVERY,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    most_percent: int = MOST_PERCENT,
    scale: int = SCALE,
) -> DataFrame:
    """Negatives that score nearly as high as an anchor's positives.

    ``rows`` has vec_id, label and vector (an array of numbers). A component x counts as
    floor(scale * x), a score is the inner product with the anchor, and higher scores come
    first, then smaller vec_ids. Anchors are the rows whose vec_id ``every`` divides; their
    positives are the first rows of the same label. Per anchor and positive the result has
    the first rows of other labels that score between ``least_percent`` and ``most_percent``
    of the positive: anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.

    Rows without id, label or vector, and those with a null, infinite or NaN component,
    take no part; nor do vectors of another length than most have, or with components of
    COMPONENT_LIMIT / scale and more. Exact copies of a row count once. Rows that share a
    vec_id but differ are rows of their own, though never each other's positive or negative.
    Anchors without positives, or positives without negatives, have no rows; an empty table
    gives an empty result."""
    bound_batches(rows.sparkSession)
    usable = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"))
    usable = usable.where(_usable(usable))
    lengths = usable.groupBy(F.size("vector").alias("dims")).count()
    most = lengths.where("dims > 0").orderBy(F.col("count").desc(), F.col("dims").desc()).first()
    dims = most.dims if most else 1
    placed = stored(_placed(usable.where(F.size("vector") == dims), dims, scale), "curve-places")
    blocks = stored(blocks_in_curve_order(placed, dims), "curve-blocks")
    anchors = stored(_numbered_anchors(stored(anchors_with_floors(blocks, dims, every, positives), "anchors")), "anchor-tiles")

    near = first_in_windows(anchors, blocks, dims, positives, same=True)
    near = stored(near.select("anchor", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), "rank"), "positives")

    # Whole scores n with least * p <= 100 * n <= most * p; none if the positive scores below zero.
    floor = F.ceil(F.col("positive_score") * least_percent / F.lit(100).cast("decimal(3,0)")).cast("long")
    ceiling = F.floor(F.col("positive_score") * most_percent / F.lit(100).cast("decimal(3,0)")).cast("long")
    windows = F.array_sort(F.collect_list(F.struct("rank", floor.alias("floor"), ceiling.alias("ceiling"))))
    wanted = near.groupBy("anchor").agg(windows.alias("_windows"))
    # Every anchor of a group has as many windows; those that are missing hold no score.
    filled = [F.get("_windows", F.lit(i)) for i in range(positives)]
    hunting = anchors.drop("floors", "ceilings").join(wanted, "anchor").withColumns(
        {
            "floors": F.array(*[F.coalesce(w["floor"], F.lit(_ANY)) for w in filled]),
            "ceilings": F.array(*[F.coalesce(w["ceiling"], F.lit(-_ANY)) for w in filled]),
        }
    )
    hunting = stored(hunting.select(*anchors.columns), "anchor-windows")
    hard = first_in_windows(hunting, blocks, dims, negatives, same=False).select(
        "anchor", (F.col("window") + 1).alias("_positive"), F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"), F.col("rank").cast("int").alias("rank")
    )
    named = near.withColumnRenamed("rank", "_positive").join(anchors.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor")
    return hard.join(named, ["anchor", "_positive"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
