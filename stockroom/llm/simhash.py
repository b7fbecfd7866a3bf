"""Near duplicates by SimHash fingerprints and tiled exact comparison.

A document's fingerprint has a bit set where more than half of its word shingles'
hashes have it; documents link when their fingerprints differ in few bits. Equal
fingerprints collapse first. The distinct ones are sorted into tiles by the number
of bits set in each of their four 16-bit words. Two fingerprints within the radius
also have counts within the radius (summed over the words), so only such tiles are
compared, fingerprint by fingerprint with exclusive-or and bit counts. All links
within the radius are found; a tile holds a bounded number of fingerprints, however
many share its counts.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import read_table, stored
from stockroom.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42

# Fingerprints in a tile: 32 KB with the ids, and up to 2 MB while two are compared.
TILE = 2048
_ROWS_AT_ONCE = 128
_SHINGLES_AT_ONCE = 65_536

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_WORDS = 4  # 16-bit words of a fingerprint
_PRINT = np.dtype([("print", "<u8"), ("id", "<i8")])


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: words are lower-cased (A-Z) and parted by ASCII white
    space, shingles joined by spaces and hashed with XXH64; fewer words make one
    shingle, none give 0."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[shingle_words - 1 :] if len(words) >= shingle_words else ends[-1:]
    digest, seed = xxhash.xxh64_intdigest, SEED
    hashes = np.fromiter(
        (digest(line[a:b], seed) for a, b in zip(starts.tolist(), last.tolist())), np.uint64, len(last)
    )
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _SHINGLES_AT_ONCE):
        part = hashes[i : i + _SHINGLES_AT_ONCE]
        bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a long) of every row of ``docs``."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py() or b"", shingle_words) for t in batch["text"]]
            signed = np.array(prints, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "fingerprint": pa.array(signed)})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(hashed, "doc_id long, fingerprint long")


def _counts(print_: str) -> list:
    """Bits set in each 16-bit word."""
    return [F.bit_count(F.shiftrightunsigned(print_, 16 * i).bitwiseAND(F.lit(65535))) for i in range(_WORDS)]


def _steps(radius: int) -> list[tuple[int, ...]]:
    """Differences of counts that the radius allows, one of each pair of opposites."""
    every = itertools.product(range(-radius, radius + 1), repeat=_WORDS)
    return [s for s in every if sum(map(abs, s)) <= radius and s >= (0,) * _WORDS]


def tiles(prints: DataFrame) -> DataFrame:
    """Distinct fingerprints (print, id) packed into tiles of equal counts: counts, tile
    (its number) and prints. Rows are dealt by ranges, which part even a crowded count."""

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: list = []
        held: list[np.ndarray] = []
        for batch in batches:
            rows = np.empty(len(batch), _PRINT)
            rows["print"] = batch["print"].to_numpy().view(np.uint64)
            rows["id"] = batch["id"].to_numpy()
            keys = batch["counts"].to_numpy()
            cuts = np.flatnonzero(np.diff(keys)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]):
                for i in range(a, b, TILE):
                    counts.append(int(keys[a]))
                    held.append(rows[i : min(i + TILE, b)])
        if held:
            yield pa.RecordBatch.from_pydict(
                {"counts": pa.array(counts, pa.int64()), "prints": pa.array([h.tobytes() for h in held], pa.binary())}
            )

    key = sum((c.cast("long") * 100**i for i, c in enumerate(_counts("print"))), F.lit(0).cast("long"))
    keyed = prints.withColumn("counts", key)
    dealt = keyed.repartitionByRange("counts", "print").sortWithinPartitions("counts", "print")
    return dealt.mapInArrow(packed, "counts long, prints binary").withColumn("tile", F.monotonically_increasing_id())


def links(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """All pairs (a, b) of ids whose fingerprints differ in up to ``radius`` bits."""

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, other, same in zip(batch["prints"], batch["others"], batch["same"].to_pylist()):
                left = np.frombuffer(one.as_buffer(), _PRINT)
                right = np.frombuffer(other.as_buffer(), _PRINT)
                for i in range(0, len(left), _ROWS_AT_ONCE):
                    part = left[i : i + _ROWS_AT_ONCE]
                    near = np.bitwise_count(part["print"][:, None] ^ right["print"][None, :]) <= radius
                    x, y = np.nonzero(np.triu(near, i + 1) if same else near)
                    if len(x):
                        yield pa.RecordBatch.from_pydict({"a": pa.array(part["id"][x]), "b": pa.array(right["id"][y])})

    packed = stored(tiles(prints), "simhash-tiles")
    steps = F.array(*[F.lit(sum(d * 100**i for i, d in enumerate(s))).cast("long") for s in _steps(radius)])
    reach = packed.withColumn("step", F.explode(steps)).select(
        (F.col("counts") + F.col("step")).alias("counts"), "step", "tile", "prints"
    )
    others = packed.select("counts", F.col("tile").alias("other"), F.col("prints").alias("others"))
    pairs = reach.join(others, "counts").where("step != 0 OR tile <= other")
    return pairs.select("prints", "others", (F.col("tile") == F.col("other")).alias("same")).mapInArrow(
        compared, "a long, b long"
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """Per row of ``docs``: doc_id, fingerprint (16 hexadecimal digits) and component_id,
    the least doc_id reachable over links, its own included.

    A null text counts as empty, and texts without words share the fingerprint 0.
    Repeated rows share their component. Rows without a doc_id link nothing; their
    component is that of documents with the same fingerprint, null if there are none."""
    rows = stored(fingerprints(docs, shingle_words), "simhash-prints")
    classes = stored(
        rows.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("id")).where("id IS NOT NULL"),
        "simhash-classes",
    )
    linked = connected_components(links(classes, radius))
    component = F.coalesce("component", "id").alias("component_id")
    found = stored(classes.join(linked, "id", "left").select(F.col("print").alias("fingerprint"), component), "simhash-components")
    return rows.join(found, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_duplicate_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents: three-word shingles, two bits."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
