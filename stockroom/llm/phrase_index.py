"""Benchmark passages in a corpus, by a distributed positional inverted index.

The index is cut by documents: each shard lists, for every word in it, the positions
where it stands. Documents are never shuffled, and a frequent word's list is spread
over all shards. To find a phrase, a shard starts from the positions of its rarest
word and keeps those where the other words' lists, moved by their place in the
phrase, agree: exactly, or within a few words for a proximity match. The index is
stored and can be searched for any number of benchmarks, which are read in blocks of
bounded size.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import read_table, stored, wide_rows
from stockroom.session import fresh_dir, remove_folder

WINDOW_WORDS = 10
SLOP = 2

# A shard is closed once it holds this many words.
SHARD_WORDS = 500_000
# Words of the items searched in one pass over the index; they are sent to every task.
BLOCK_WORDS = 1_000_000

# Digits, letters (A-Z lower-cased) and all bytes of other characters make words.
_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
# Shards are megabytes each; a task then holds a few of them while it writes.
_ROW_GROUP_BYTES = 16 << 20
_GAP = 1_000  # positions left free between documents, so that no match crosses them

_SHARD = "doc_ids array<long>, lengths array<long>, words binary, counts binary, positions binary"


def split_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORDS).split()


def _shard(doc_ids: list, numbers: dict[bytes, int], docs: list[np.ndarray]) -> pa.RecordBatch:
    """The lists of all words of some documents, given each document's words by number."""
    lengths = np.array([len(d) for d in docs], np.int64)
    codes = np.concatenate(docs).astype(np.uint64)
    places = np.arange(len(codes), dtype=np.uint64) + np.repeat(np.arange(len(docs), dtype=np.uint64) * _GAP, lengths)
    order = np.sort(codes << np.uint64(40) | places)
    return pa.RecordBatch.from_pydict(
        {
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "lengths": pa.array([lengths], pa.list_(pa.int64())),
            "words": pa.array([b" ".join(numbers)], pa.binary()),
            "counts": pa.array([np.bincount(codes.astype(np.int64), minlength=len(numbers)).astype("<u8").tobytes()], pa.binary()),
            "positions": pa.array([(order & np.uint64(2**40 - 1)).astype("<u4" if int(places[-1] if len(places) else 0) < 2**32 else "<u8").tobytes()], pa.binary()),
        }
    )


def write_index(docs: DataFrame, path: str) -> None:
    """Index the words of ``docs`` (doc_id, text) under ``path``. A null text has none."""

    def indexed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list = []
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                if not ids:
                    numbers: defaultdict = defaultdict(itertools.count().__next__)  # in order of first appearance
                    coded: list[np.ndarray] = []
                    held = 0
                words = split_words(text.as_py())
                ids.append(doc)
                coded.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
                held += len(words)
                if held >= SHARD_WORDS:
                    yield _shard(ids, numbers, coded)
                    ids = []
        if ids:
            yield _shard(ids, numbers, coded)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    rows.mapInArrow(indexed, _SHARD).withColumn("shard", F.monotonically_increasing_id()).write.option(
        "parquet.block.size", _ROW_GROUP_BYTES
    ).parquet(path)


class Phrases:
    """The windows of some items: each ``size`` consecutive words, or a whole item that
    has fewer."""

    def __init__(self, items: list[tuple[str, list[bytes]]], size: int):
        self.ids = [i for i, _ in items]
        known: defaultdict = defaultdict(itertools.count().__next__)
        groups: dict[int, list] = {}
        for number, (_, words) in enumerate(items):
            codes = [known[w] for w in words]
            n = min(size, len(codes))
            groups.setdefault(n, []).extend((number, *codes[i : i + n]) for i in range(len(codes) - n + 1) if n)
        self.words = list(known)
        self.windows = {n: np.array(rows, np.int64) for n, rows in groups.items() if n}


def _matches(lists: list[np.ndarray], slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a phrase starts, given the positions of its words in order, and
    whether each is exact."""
    rarest = sorted(range(len(lists)), key=lambda i: len(lists[i]))
    start = lists[rarest[0]].astype(np.int64) - rarest[0]
    exact = np.ones(len(start), bool)
    for i in rarest[1:]:
        if not len(start):
            break
        there, wanted = lists[i], start + i
        after = np.searchsorted(there, wanted)
        off = np.minimum(
            np.abs(there[np.minimum(after, len(there) - 1)].astype(np.int64) - wanted),
            np.abs(there[np.maximum(after, 1) - 1].astype(np.int64) - wanted),
        )
        near = off <= slop
        start, exact = start[near], (exact & (off == 0))[near]
    return start, exact


def search(index: DataFrame, phrases: Phrases, slop: int = 0) -> DataFrame:
    """Where windows of ``phrases`` stand: shard, doc (its place in the shard), item,
    start and end (words of the document), exact. Overlapping windows of an item that
    match alike make one row. ``slop`` is how many words each word of a proximity match
    may be off its place; 0 finds exact phrases only."""
    shared = index.sparkSession.sparkContext.broadcast(phrases)

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted: Phrases = shared.value
        for batch in batches:
            for row in range(len(batch)):
                part = {name: batch[name][row] for name in ("shard", "lengths", "words", "counts", "positions")}
                counts = np.frombuffer(part["counts"].as_py(), "<u8").astype(np.int64)
                ends = np.cumsum(counts)
                data = part["positions"].as_buffer()
                positions = np.frombuffer(data, "<u4" if not len(ends) or data.size == 4 * ends[-1] else "<u8")
                place = dict(zip(part["words"].as_py().split(b" "), range(len(counts))))
                codes = np.array([place.get(w, -1) for w in wanted.words], np.int64)
                lengths = part["lengths"].values.to_numpy()
                firsts = np.cumsum(lengths) - lengths + np.arange(len(lengths)) * _GAP
                hits = []
                for size, windows in wanted.windows.items():
                    inside = codes[windows[:, 1:]]
                    for w in np.flatnonzero((inside >= 0).all(axis=1)):
                        start, exact = _matches([positions[ends[c] - counts[c] : ends[c]] for c in inside[w]], slop)
                        hits += [(int(windows[w, 0]), bool(e), int(s), int(s) + size) for s, e in zip(start.tolist(), exact)]
                spans: list[list] = []
                for item, exact, start, end in sorted(hits):
                    if spans and spans[-1][:2] == [item, exact] and start <= spans[-1][3]:
                        spans[-1][3] = max(end, spans[-1][3])
                    else:
                        spans.append([item, exact, start, end])
                if spans:
                    item, exact, start, end = (np.array(c) for c in zip(*spans))
                    doc = np.maximum(np.searchsorted(firsts, start, "right") - 1, 0)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "shard": pa.array([part["shard"].as_py()] * len(spans), pa.int64()),
                            "doc": pa.array(doc.astype(np.int32)),
                            "item": pa.array([wanted.ids[i] for i in item], pa.string()),
                            "start": pa.array(np.maximum(start - firsts[doc], 0)),
                            "end": pa.array(np.minimum(end - firsts[doc], lengths[doc])),
                            "exact": pa.array(exact.astype(bool)),
                        }
                    )

    return index.select("shard", "lengths", "words", "counts", "positions").mapInArrow(
        found, "shard long, doc int, item string, start long, end long, exact boolean"
    )


def _parts(words: list[bytes], size: int, most: int) -> Iterator[list[bytes]]:
    """``words`` in parts of about ``most``, which overlap so that each window of ``size``
    words lies in one of them."""
    step = max(1, most - size + 1)
    for start in range(0, max(1, len(words) - size + 1), step):
        yield words[start : start + step + size - 1]


def _blocks(items: DataFrame, size: int, most: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items (item_id, text) in blocks of up to about ``most`` words, and as many items."""
    rows = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), F.col("text").cast("binary"))
    block: list = []
    held = 0
    for row in rows.toLocalIterator():
        for words in _parts(split_words(row.text), size, most):
            if block and held + len(words) + 1 > most:
                yield block
                block, held = [], 0
            block.append((row.id, words))
            held += len(words) + 1
    if block:
        yield block


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, slop: int = SLOP, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_hit (words inside an exact occurrence of a
    window of ``size`` item words), n_items (items with such windows), items_sha256 (of
    their ids, sorted as text and joined by commas), contaminated (n_hit > 0) and n_near
    (items with a proximity match only).

    Null texts have no words, items without words no windows; items that share an id
    count once, and those without one count as the empty id."""
    spark = docs.sparkSession
    path = fresh_dir(spark, "phrase-index")
    write_index(docs, path)
    index = spark.read.parquet(path)
    found = None
    for block in _blocks(items, size, block_words):
        with wide_rows(spark):
            spans = stored(search(index, Phrases(block, size), slop), "phrase-matches")
        found = spans if found is None else found.union(spans)
    rows = index.select("shard", F.posexplode(F.arrays_zip("doc_ids", "lengths")).alias("doc", "d"))
    rows = stored(rows.select("shard", "doc", F.col("d.doc_ids").alias("doc_id"), F.col("d.lengths").alias("n_words")), "phrase-documents")
    remove_folder(spark, path)

    none = F.sha2(F.lit(""), 256)
    if found is None:
        zero = F.lit(0).cast("long")
        return rows.select(
            "doc_id", "n_words", zero.alias("n_hit"), zero.alias("n_items"), none.alias("items_sha256"),
            F.lit(False).alias("contaminated"), zero.alias("n_near"),
        )
    per_doc = found.groupBy("shard", "doc").agg(
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.struct("start", "end")))).alias("spans"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item")))).alias("items"),
        F.collect_set("item").alias("all_items"),
    )
    covered = F.expr(
        "aggregate(spans, named_struct('n', 0L, 'upto', 0L), (a, s) -> named_struct("
        "'n', a.n + greatest(s.end - greatest(s.start, a.upto), 0L), 'upto', greatest(a.upto, s.end)), a -> a.n)"
    )
    hits = per_doc.select(
        "shard", "doc", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        F.size(F.array_except("all_items", "items")).cast("long").alias("n_near"),
    )

    def count(name: str):
        return F.coalesce(name, F.lit(0).cast("long")).alias(name)

    return rows.join(hits, ["shard", "doc"], "left").select(
        "doc_id", "n_words", count("n_hit"), count("n_items"), F.coalesce("items_sha256", none).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"), count("n_near"),
    )


def benchmark_contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
