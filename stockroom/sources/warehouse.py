"""The warehouse sink: one catalog database of Parquet tables.

Stock Spark with Parquet has no MERGE, UPDATE, identity columns or enforced
constraints, so this class offers the few table operations the jobs need and the
jobs build the rest from DataFrames:

* ``create_table`` -- ``CREATE TABLE IF NOT EXISTS ... USING parquet``.
* ``append``       -- insert rows, matched to the table's columns by name.
* ``replace``      -- replace a table's contents with a DataFrame, even one that
  reads the same table: the result is written once, to a folder of its own, and the
  table is then pointed at that folder. The old rows stay untouched until then, so a
  stop at any moment leaves either the old table or the new one, never a part.
* ``truncate``, ``drop``, ``create_view``.

Required (NOT NULL) columns are guarded inside the written column itself, so the
check cannot be pruned away and a violating write fails before any file commits.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom import schemas
from stockroom.session import fresh_name, remove_folder

SCRATCH_SUFFIX = "__next"


class Warehouse:
    """Tables of one database, stored under ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self.location = location
        self._written: set[str] = set()  # folders of table versions made by this object

    # -- namespace and tables -------------------------------------------------

    def create(self) -> Warehouse:
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{where}")
        return self

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def create_table(
        self, table: str, schema: T.StructType, partitioned_by: Iterable[str] = ()
    ) -> None:
        parts = list(partitioned_by)
        clause = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({schemas.ddl(schema)}) "
            f"USING parquet{clause}"
        )

    def table(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{table}")

    def columns(self, table: str) -> list[str]:
        return self.table(table).columns

    def drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def truncate(self, table: str) -> None:
        self.spark.sql(f"TRUNCATE TABLE {self.name(table)}")

    def create_view(self, view: str, sql: str) -> None:
        """A persistent view; it is re-evaluated against the current tables on every read."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {sql}")

    # -- writes ---------------------------------------------------------------

    def _conform(self, table: str, df: DataFrame, required: Iterable[str] = ()) -> DataFrame:
        """Select ``df`` in the table's column order, cast to the table's types,
        with required columns guarded so a NULL fails the write."""
        need = set(required)
        target = self.table(table).schema
        cols = []
        for f in target.fields:
            c = F.col(f.name).cast(f.dataType)
            if f.name in need:
                msg = f"NULL in required column {table}.{f.name}"
                c = F.coalesce(c, F.raise_error(F.lit(msg)).cast(f.dataType))
            cols.append(c.alias(f.name))
        return df.select(*cols)

    def append(self, table: str, df: DataFrame, required: Iterable[str] = ()) -> None:
        self._conform(table, df, required).write.insertInto(self.name(table))

    def overwrite(self, table: str, df: DataFrame, required: Iterable[str] = ()) -> None:
        """Overwrite ``table`` from a DataFrame that does not read ``table``.

        On a partitioned table under dynamic partition overwrite, only the
        partitions present in ``df`` are replaced.
        """
        self._conform(table, df, required).write.insertInto(self.name(table), overwrite=True)

    def replace(self, table: str, df: DataFrame, required: Iterable[str] = ()) -> None:
        """Replace ``table``'s contents with ``df``, which may read ``table`` itself."""
        self.write_scratch(table, df, required)
        self.finish_replace(table)

    def _folder(self, table: str) -> str:
        """Where the catalog says that ``table`` is stored."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}")
        return rows.where("col_name = 'Location'").first()["data_type"]

    def write_scratch(self, table: str, df: DataFrame, required: Iterable[str] = ()) -> None:
        """Write ``df``, conformed to ``table``, as the version that ``finish_replace``
        later makes current. A version left by an unfinished replace is never
        overwritten silently: finish or discard it first."""
        scratch = table + SCRATCH_SUFFIX
        if self.exists(scratch):
            raise RuntimeError(
                f"an earlier replace of {self.database}.{table} did not finish; "
                "call finish_replace or discard_replace first"
            )
        folder = f"{self._folder(table).rsplit('/', 1)[0]}/{fresh_name(table)}"
        conformed = self._conform(table, df, required)
        # A table with a path of its own keeps its files when it is dropped.
        conformed.write.format("parquet").option("path", folder).saveAsTable(f"{self.database}.{scratch}")
        self._written.add(self._folder(scratch))

    def discard_replace(self, table: str) -> None:
        """Forget the version of an unfinished replace of ``table``, leaving ``table`` as
        it is."""
        self.drop(table + SCRATCH_SUFFIX)

    def has_pending_replace(self, table: str) -> bool:
        return self.exists(table + SCRATCH_SUFFIX)

    def finish_replace(self, table: str) -> None:
        """Point ``table`` at its written new version. Safe to repeat. Older versions that
        this object wrote are removed; others stay for whoever cleans the warehouse."""
        scratch = table + SCRATCH_SUFFIX
        old, new = self._folder(table), self._folder(scratch)
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{new}'")
        self.drop(scratch)
        if old in self._written and old != new:
            self._written.remove(old)
            remove_folder(self.spark, old)
