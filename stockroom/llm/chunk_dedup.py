"""Exact duplicates by recipes of content-defined chunks.

Each text, without its white space, is cut where a rolling hash of the last 32 bytes
is small, so equal stretches are cut alike wherever they stand. A chunk's identifier
is its SHA-256; chunks are deduplicated on identifier and content, which verifies that
an identifier stands for one content only. A text's recipe is the ordered list of its
identifiers. Texts are equal when their recipes are, so grouping them moves a few
bytes per document, however long it is.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import read_table, stored
from stockroom.session import fresh_dir, remove_folder

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Bytes of a chunk: a cut is looked for from the least on and forced at the greatest.
LEAST = 1024
MEAN = 4096
GREATEST = 16_384

_ID_BYTES = 32
_SLICE = 1 << 20  # bytes hashed at once
_BATCH_BYTES = 4 << 20
_GEAR = np.frombuffer(hashlib.shake_128(b"chunks").digest(1024), "<u4")


def candidates(data: bytes) -> np.ndarray:
    """Positions after which ``data`` may be cut: one in MEAN on average, each decided
    by the 32 bytes before it."""
    found, limit = [], np.uint32(2**32 // MEAN)
    for at in range(0, len(data), _SLICE):
        start = max(0, at - 31)
        rolling = _GEAR[np.frombuffer(data, np.uint8, min(len(data), at + _SLICE) - start, start)]
        for width in (1, 2, 4, 8, 16):
            rolling[width:] += rolling[:-width] << np.uint32(width)
        ends = np.flatnonzero(rolling < limit) + start + 1
        found.append(ends[ends > at])
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def cuts(data: bytes) -> list[int]:
    """The end of each chunk of ``data``."""
    if len(data) <= LEAST:
        return [len(data)] if data else []
    places, out, start = candidates(data).tolist(), [], 0
    while start < len(data):
        i = bisect_left(places, start + LEAST)
        end = min(places[i] if i < len(places) else len(data), start + GREATEST, len(data))
        out.append(end)
        start = end
    return out


def recipes(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, chars (code points of the text), text_sha256 (of the
    text without white space), recipe (the chunks' identifiers, joined) and chunks."""
    fields = pa.schema(
        [("doc_id", pa.int64()), ("chars", pa.int64()), ("text_sha256", pa.string()), ("recipe", pa.binary()), ("chunks", pa.list_(pa.binary()))]
    )

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), fields.types)], schema=fields)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for doc, chars, text in zip(batch["doc_id"].to_pylist(), batch["chars"].to_pylist(), batch["text"]):
                data = text.as_py().translate(None, WHITE_SPACE)
                ends = cuts(data)
                chunks = [data[a:b] for a, b in zip([0, *ends], ends)]
                digests = [hashlib.sha256(c).digest() for c in chunks]
                whole = digests[0].hex() if len(digests) == 1 else hashlib.sha256(data).hexdigest()
                rows.append((doc, chars, whole, b"".join(digests), chunks))
                held += len(data)
                if held >= _BATCH_BYTES:
                    yield batch_of(rows)
                    rows, held = [], 0
        if rows:
            yield batch_of(rows)

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.length(text).cast("long").alias("chars"), text.cast("binary").alias("text"))
    return rows.mapInArrow(cut, "doc_id long, chars long, text_sha256 string, recipe binary, chunks array<binary>")


def distinct_chunks(found: DataFrame) -> DataFrame:
    """The chunk store of ``found`` recipes: every chunk_id with its chunk, once."""
    each = found.select("recipe", F.posexplode("chunks").alias("i", "chunk"))
    chunk_id = F.expr(f"substring(recipe, i * {_ID_BYTES} + 1, {_ID_BYTES})")
    return each.select(chunk_id.alias("chunk_id"), "chunk").distinct()


def verify(chunks: DataFrame) -> None:
    """Fail if an identifier stands for two different chunks."""
    twice = chunks.groupBy("chunk_id").count().where("count > 1").limit(1).count()
    if twice:
        raise ValueError("two different chunks share an identifier")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are once white space (space, tab to carriage return) is
    deleted; a null text counts as empty. Of equal texts the one with the most code
    points stays, then that with the least doc_id (rows without one come last), and of
    repeated rows just one."""
    spark = docs.sparkSession
    path = fresh_dir(spark, "chunks")
    recipes(docs).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    found = spark.read.parquet(path)
    verify(distinct_chunks(found))
    rows = stored(found.drop("chunks"), "recipes")
    remove_folder(spark, path)

    order = F.struct((-F.col("chars")).alias("c"), F.col("doc_id").isNull().alias("n"), "doc_id", "row")
    groups = rows.groupBy("recipe").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = stored(groups.select("recipe", F.col("first.doc_id").alias("keep"), F.col("first.row").alias("keep_row"), "size"), "recipe-groups")
    grouped = F.col("size").isNotNull()
    return rows.join(shared, "recipe", "left").select(
        "doc_id",
        F.when(grouped, F.col("keep")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1).cast("long")).alias("group_size"),
        F.when(grouped, F.col("row") == F.col("keep_row")).otherwise(True).alias("kept"),
        "text_sha256",
    )


def exact_duplicate_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts over all documents, and which document of each stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
