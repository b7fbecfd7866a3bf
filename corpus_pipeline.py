"""From raw documents to training sequences, stage by stage.

Each stage is (name, function); a function takes (spark, docs, tables_dir) and returns
what the next one reads. ``run`` writes every stage's result as Parquet to the shared
work folder and reads it back, so a lost executor or a restart costs one stage at most.

Stages tell rows apart by their place in these files, not by doc_id, which can be missing
or stand in several rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import chunk_dedup, language, packing, phrase_index, simhash
from stockroom.llm.tables import bound_batches, read_table, stored

_ROW_BITS = 38  # of a row's number, for its place in its file

def _numbered(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as doc, all their columns, and number, a whole number of each
    row's own. It tells the place of the row in its Parquet file, so it stays the same each
    time the table is read."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    try:
        places = docs.select(row, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index"))
    except AnalysisException:  # not read from files
        return _numbered(stored(docs, "numbered-documents"))
    files = places.select("file").distinct().coalesce(1)
    numbers = stored(files.withColumn("file_number", F.monotonically_increasing_id()), "document-files")
    number = F.shiftleft("file_number", _ROW_BITS) + F.col("index")
    return places.join(numbers, "file").select("doc", number.alias("number"))


def _by_row(numbered: DataFrame) -> DataFrame:
    """The texts with the number of their row as doc_id."""
    return numbered.select(F.col("number").alias("doc_id"), "doc.text")


def _all_but_first(numbered: DataFrame, groups: DataFrame, *order: Column) -> DataFrame:
    """Of ``groups`` (doc_id, a row's number, and group) the rows to drop so that the first of
    each group by ``order`` stays, then by doc_id (rows without one come last)."""
    place = F.struct(*order, F.col("doc.doc_id").isNull(), "doc.doc_id", "number").alias("place")
    members = stored(groups.toDF("number", "group").join(numbered.select("number", place), "number"), "group-members")
    kept = members.groupBy("group").agg(F.min("place").alias("first")).select("first.number")
    return members.join(stored(kept, "group-firsts"), "number", "left_anti").select(F.col("number").alias("doc_id"))


def _without(numbered: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``numbered`` whose number is not in ``dropped`` (as doc_id), without it. A
    stage drops far fewer documents than it keeps, so these numbers are what is joined."""
    rows = stored(dropped.select(F.col("doc_id").alias("number")), "dropped-documents")
    return numbered.join(rows, "number", "left_anti").select("doc.*")


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: null texts and those without letters.
    Of the others, those without a lang get the one that was found."""
    bound_batches(spark)
    model = language.learn(docs.where(~language.held_out()))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    found = docs.select(row, language.identify(model)["language"].alias("found"))
    columns = [F.coalesce("doc.lang", "found").alias(c) if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns]
    return found.where(~F.col("found").eqNullSafe(language.UNDETERMINED)).select(*columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with equal texts, and of repeated rows, keep one: the longest, then that
    with the least doc_id."""
    numbered = _numbered(docs)
    found = chunk_dedup.exact_duplicates(_by_row(numbered)).where("group_size > 1")
    return _without(numbered, _all_but_first(numbered, found.select("doc_id", "keep_id"), -F.coalesce(F.length("doc.text"), F.lit(0))))


def distinct_contents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of near-duplicate documents keep that with the least doc_id."""
    numbered = _numbered(docs)
    found = simhash.near_duplicates(_by_row(numbered)).select("doc_id", "component_id")
    return _without(numbered, _all_but_first(numbered, found))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    numbered = _numbered(docs)
    found = phrase_index.contamination(_by_row(numbered), read_table(spark, tables_dir, "benchmark"))
    return _without(numbered, found.where("contaminated"))


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into token sequences."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("benchmark passages", without_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``; returns the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
