"""Reading corpus tables and keeping intermediate results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from stockroom.session import fresh_dir, remove_folder


_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def bound_batches(spark: SparkSession) -> None:
    """Unless the session sets it, let Spark hand rows to Python in batches of up to
    BATCH_BYTES. Texts and packed tiles are large, and both sides hold whole batches."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


WIDE_ROWS = 16


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """While this holds, queries that are run have this setting."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def wide_rows(spark: SparkSession):
    """While this holds, Spark reads WIDE_ROWS rows at once from Parquet files. By default
    it puts thousands into one buffer, which rows of megabytes would make very large."""
    return _setting(spark, "spark.sql.parquet.columnarReaderBatchSize", str(WIDE_ROWS))


def filtered_early(spark: SparkSession):
    """While this holds, Spark filters the larger side of a shuffled join by a Bloom filter of
    the smaller side's keys before the shuffle, whatever the size of the larger side. The
    smaller side needs a condition for that, such as a comparison of one of its columns."""
    return _setting(spark, "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", "0")


def brief_shuffles(spark: SparkSession):
    """While this holds, the files of a query's shuffles are removed when the query ends.
    By default they stay until the driver happens to collect its garbage."""
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back.

    Later steps then read the rows instead of computing them again, also after the
    loss of an executor, and a join on them starts from a plain scan, so that
    adaptive execution can broadcast a small side and split a hot key."""
    bound_batches(df.sparkSession)
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    rows = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[rows] = path
    return rows


def discard(*frames: DataFrame) -> None:
    """Remove the files of ``frames``, which ``stored`` returned, once no later step reads them."""
    for rows in frames:
        remove_folder(rows.sparkSession, _folders.pop(rows))
