"""Binary token files: one array of token ids with compact document boundaries.

A data set is a folder of files whose name order is ascending doc_id order. A file
is a sequence of blocks, each followed by a line feed:

    4 bytes   TOK1
    u8        bytes of an id: 2 where every id of the vocabulary fits, else 4
    u8        1 if the documents have ids, 0 for a block of documents without one
    u64       number of token ids in the block
    ...       ends of the documents in the id array, Elias-Fano coded
    ...       their doc_ids, Elias-Fano coded (none for documents without one)
    ...       the token ids, little-endian, all documents one after another

A trainer maps a file into memory and finds document i by two boundary look-ups.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm import elias_fano
from stockroom.llm.tables import read_table, stored
from stockroom.llm.tokens import id_bytes, word_encoder
from stockroom.session import fresh_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 1

# A block is closed once it holds this many token ids.
BLOCK_TOKENS = 1_000_000

_MAGIC = b"TOK1"
_HEAD = struct.Struct("<4sBBQ")
_BATCH_ROWS = 50_000


class Block:
    """One block of a token file, starting at byte ``at`` of ``data``."""

    def __init__(self, data: bytes | memoryview, at: int = 0):
        magic, size, has_ids, count = _HEAD.unpack_from(data, at)
        if magic != _MAGIC:
            raise ValueError(f"no token block at byte {at}")
        self.ends = elias_fano.Numbers(data, at + _HEAD.size)
        self.doc_ids = elias_fano.Numbers(data, self.ends.end)
        self.has_ids = bool(has_ids)
        self.ids = np.frombuffer(data, f"<u{size}", count, self.doc_ids.end)
        self.end = self.doc_ids.end + size * count + 1

    def document(self, i: int) -> np.ndarray:
        """The token ids of the block's i-th document."""
        return self.ids[self.ends[i - 1] if i else 0 : self.ends[i]]


def blocks(data: bytes | memoryview) -> Iterator[Block]:
    at = 0
    while at < len(data):
        block = Block(data, at)
        yield block
        at = block.end


def _block(doc_ids: list, texts: list[bytes], size: int) -> bytes:
    ids = np.frombuffer(b"".join(texts), "<u4")
    ends = np.cumsum([len(t) // 4 for t in texts], dtype=np.int64)
    known = doc_ids[0] is not None
    return b"".join(
        [
            _HEAD.pack(_MAGIC, size, known, len(ids)),
            elias_fano.encode(ends),
            elias_fano.encode(np.array(doc_ids if known else [], np.int64)),
            ids.astype(f"<u{size}").tobytes(),
        ]
    )


def write_token_files(
    docs: DataFrame, path: str, end_id: int = END_ID, tokenizer: str = TOKENIZER, folder: str | None = None
) -> None:
    """Encode ``docs`` and write them to ``path`` in ascending doc_id order, documents
    without an id first. Each document ends with ``end_id``; a null text counts as
    empty. Rows that share an id stand together, in any order.

    Spark's text writer copies a string's bytes unchanged, which makes it a writer of
    binary records that commits whole files on any file system."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer, folder), id_bytes([end_id])
        size = 2 if max(end_id + 1, encoder.tokenizer.get_vocab_size()) <= 2**16 else 4
        ids: list = []
        texts: list[bytes] = []
        held = 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                if texts and (held >= 4 * BLOCK_TOKENS or (ids[-1] is None) != (doc is None)):
                    yield pa.RecordBatch.from_pydict({"block": pa.array([_block(ids, texts, size)], pa.binary())})
                    ids, texts, held = [], [], 0
                ids.append(doc)
                texts.append(encoder.encode(text.as_py()) + end)
                held += len(texts[-1])
        if texts:
            yield pa.RecordBatch.from_pydict({"block": pa.array([_block(ids, texts, size)], pa.binary())})

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(F.col("doc_id").asc_nulls_first())
        .sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    )
    ordered.mapInArrow(encoded, "block binary").select(F.col("block").cast("string")).write.text(path, lineSep="\n")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """What the files under ``path`` hold, per document: file (its number), doc_id,
    start (ids of the file before it), n_tokens and ids_crc32, a CRC-32 of its ids as
    little-endian unsigned 32-bit integers."""

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["file"].to_pylist(), batch["content"]):
                before = 0
                for block in blocks(memoryview(content.as_buffer())):
                    ends = block.ends.all()
                    starts = np.concatenate([[0], ends[:-1]])
                    data = memoryview(block.ids.astype("<u4").tobytes())
                    crcs = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                    doc_ids = pa.array(block.doc_ids.all()) if block.has_ids else pa.nulls(len(ends), pa.int64())
                    table = pa.RecordBatch.from_pydict(
                        {
                            "file": pa.array(np.full(len(ends), file)),
                            "doc_id": doc_ids,
                            "start": pa.array(before + starts),
                            "n_tokens": pa.array(ends - starts),
                            "ids_crc32": pa.array(crcs, pa.int64()),
                        }
                    )
                    before += int(ends[-1])
                    for i in range(0, len(table), _BATCH_ROWS):
                        yield table.slice(i, _BATCH_ROWS)

    files = spark.read.format("binaryFile").load(path)
    number = F.regexp_extract("path", r"part-(\d+)", 1).cast("long")
    return files.select(number.alias("file"), "content").mapInArrow(
        documents, "file long, doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def token_file_documents(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files, read them back and return per document: doc_id,
    start (token ids of all documents before it), n_tokens and ids_crc32."""
    path = fresh_dir(docs.sparkSession, "token-files")
    write_token_files(docs, path)
    found = stored(read_token_files(docs.sparkSession, path), "token-file-documents")
    sizes = found.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return found.join(offsets, "file").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_file_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as binary token files, described from what the files hold."""
    return token_file_documents(read_table(spark, tables_dir, "documents"))
