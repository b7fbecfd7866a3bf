"""Training sequences of power-of-two length that never cross documents.

A document of n tokens is cut by the binary digits of n: whole sequences of the
greatest length first, then one piece for each further digit that is 1. Every piece
is a training sequence of its own, so nothing is padded and no sequence mixes two
documents; a batch takes its sequences from one bucket of equal lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import read_table
from stockroom.llm.tokens import id_bytes, word_encoder

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096

# Token ids, or else rows, sent from Python at once.
BATCH_TOKENS = 500_000
BATCH_ROWS = 2_000

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"
_ARROW = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())]
)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ARROW.types)], schema=_ARROW)


def binary_lengths(n: int, longest: int) -> list[int]:
    """The lengths of the pieces of ``n`` tokens: powers of two, greatest first."""
    out = [longest] * (n // longest)
    rest = n % longest
    while rest:
        out.append(1 << (rest.bit_length() - 1))
        rest -= out[-1]
    return out


def pack(
    docs: DataFrame,
    longest: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    tokenizer: str = TOKENIZER,
    folder: str | None = None,
) -> DataFrame:
    """One row per sequence: doc_id, start (tokens of the document before it),
    length, doc_tokens, ids (little-endian unsigned 32-bit), sequence_id and offset
    (always 0: a sequence holds one piece).

    ``longest`` must be a power of two. A document's tokens are those of its text and
    ``end_id``, so a null or empty text gives one sequence of length 1. Repeated rows
    and null ids are packed like any other row."""
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the sequence length must be a power of two")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer, folder), id_bytes([end_id])
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py()) + end
                total, start = len(ids) // 4, 0
                for n in binary_lengths(total, longest):
                    rows.append((doc, start, n, total, ids[4 * start : 4 * (start + n)]))
                    start += n
                    held += n
                    if held >= BATCH_TOKENS or len(rows) >= BATCH_ROWS:
                        yield _batch(rows)
                        rows, held = [], 0
        if rows:
            yield _batch(rows)

    packed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)
    return packed.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences to one folder per length (``path/length=1024/...``), which a
    training job reads batch by batch in equal lengths."""
    sequences.write.partitionBy("length").parquet(path)


def packed_sequences(docs: DataFrame) -> DataFrame:
    """The sequences of ``docs`` with a CRC-32 of their ids in place of the ids."""
    return pack(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 4096 tokens."""
    return packed_sequences(read_table(spark, tables_dir, "documents"))
