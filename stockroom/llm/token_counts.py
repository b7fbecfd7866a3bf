"""Number of tokens of each text, without shuffling words.

Lengths of pieces (a word with the space before it) are looked up in two tiers: a
table of frequent pieces, built once and broadcast, and behind it the worker's own
table of further pieces, which the tokenizer library encodes on first sight. The
frequent table comes from a bounded number of texts; it only saves work, since any
piece outside it is encoded where it occurs, so every text is counted whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockroom.llm.tables import read_table
from stockroom.llm.tokens import PieceTable, spaced_pieces, tokenizer_file

TOKENIZER = "byte_bpe_50k.json"
FREQUENT_PIECES = 50_000
SAMPLE_TEXTS = 1_000
SAMPLE_TEXT_CHARS = 20_000
CONTEXT_TOKENS = 512


class LengthTable:
    """Token counts of texts for a byte-level tokenizer that keeps white space."""

    def __init__(self, path: str, frequent: tuple[str, bytes] = ("", b"")):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        names, lengths = frequent
        known = dict(zip(names.split(" "), np.frombuffer(lengths, "<u2").tolist())) if lengths else {}
        self.after_space = PieceTable(lambda piece: self.length(" " + piece), known)

    def length(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def count(self, text: str) -> int:
        first, *rest = spaced_pieces(text)
        return self.length(first) + sum(map(self.after_space.__getitem__, rest))


_tables: dict[tuple, LengthTable] = {}


def length_table(path: str, key: int, frequent: tuple[str, bytes]) -> LengthTable:
    """This Python worker's table for one broadcast."""
    if (path, key) not in _tables:
        _tables.clear()
        _tables[path, key] = LengthTable(path, frequent)
    return _tables[path, key]


def frequent_pieces(
    docs: DataFrame, text: str, path: str, entries: int = FREQUENT_PIECES
) -> tuple[str, bytes]:
    """The most frequent pieces of up to SAMPLE_TEXTS texts and their token counts,
    packed as one string (pieces hold no space here) and 16-bit numbers."""
    sample = docs.select(F.col(text).alias("t")).where(F.length("t") <= SAMPLE_TEXT_CHARS)
    seen: Counter[str] = Counter()
    for row in sample.limit(SAMPLE_TEXTS).collect():
        seen.update(p for p in spaced_pieces(row.t)[1:] if p and " " not in p)
    lengths = LengthTable(path)
    names = [p for p, n in seen.most_common(entries) if n > 1]
    counts = [lengths.length(" " + p) for p in names]
    kept = [(p, n) for p, n in zip(names, counts) if n < 2**16]
    return " ".join(p for p, _ in kept), np.array([n for _, n in kept], "<u2").tobytes()


def count_tokens(
    docs: DataFrame,
    text: str = "text",
    tokenizer: str = TOKENIZER,
    folder: str | None = None,
    entries: int = FREQUENT_PIECES,
):
    """A column expression with the number of tokens of column ``text``.

    Counts are those of the whole text without begin, end or added special tokens.
    A null or empty text has none. ``folder`` defaults to TOKENIZER_DIR as the
    executors see it."""
    known = frequent_pieces(docs, text, tokenizer_file(tokenizer, folder), entries)
    shared = docs.sparkSession.sparkContext.broadcast(known)
    key = id(shared)

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = length_table(tokenizer_file(tokenizer, folder), key, shared.value)
        for batch in batches:
            yield pd.Series([table.count(t) if t else 0 for t in batch], dtype="int64")

    return n_tokens(F.col(text))


def token_counts(
    docs: DataFrame, limit: int = CONTEXT_TOKENS, tokenizer: str = TOKENIZER, folder: str | None = None
) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes (of the text in UTF-8), n_tokens and
    over_limit (more than ``limit`` tokens). A null text counts as empty; repeated
    rows and null ids give rows like any other; an empty table gives none."""
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(docs, "text", tokenizer, folder).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds the context of 512."""
    return token_counts(read_table(spark, tables_dir, "documents"))
