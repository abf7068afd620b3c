"""Reading the forum tables by their declared schema.

A table is one Parquet dataset (a file or a folder of files) named after the
table inside a tables folder.  Reads select the declared columns by name and
cast them to the declared types, so extra columns in the files are ignored
and the rest of the library can rely on the schema.  Nothing is filtered or
trimmed here; de-duplication is a separate, explicit step.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.references import in_parts
from agora.schema import SAVE_LOGS, TABLES, TableSpec


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table inside a tables folder: ``<dir>/<name>.parquet``
    when present, else ``<dir>/<name>``."""
    candidate = os.path.join(tables_dir, f"{name}.parquet")
    if "://" in tables_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(tables_dir, name)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select ``spec``'s columns by name and cast them to its types; a column
    missing from ``df`` becomes a typed NULL."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in spec.schema.fields
        ]
    )


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Full scan of one table with its declared schema."""
    return conform(spark.read.parquet(path), spec)


def distinct_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows repeated exactly count once.

    Where copies always share the key, hashing the key alone replaces hashing
    every column (bodies can run to tens of kilobytes).  A reference is hashed
    along with it: rows then are not partitioned by the key alone, so a later
    join on the key can still split a value that very many rows share."""
    if spec.copies_share_key:
        return df.dropDuplicates([spec.key, *(fk.column for fk in spec.foreign_keys[:1])])
    return df.distinct()


@dataclass
class Forum:
    """The five forum tables (and the save logs) of one tables folder.

    Raw frames are the files as delivered; ``rows`` are the de-duplicated
    rows every query works on.  Everything is lazy: building a Forum starts
    no Spark job.
    """

    spark: SparkSession
    tables_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def raw(self, name: str) -> DataFrame:
        if name not in self._cache:
            spec = TABLES.get(name) or next(s for s in SAVE_LOGS.values() if s.name == name)
            self._cache[name] = read_table(self.spark, table_path(self.tables_dir, name), spec)
        return self._cache[name]

    def rows(self, name: str) -> DataFrame:
        spec = TABLES.get(name) or next(s for s in SAVE_LOGS.values() if s.name == name)
        return distinct_rows(self.raw(name), spec)

    def rows_by_id(self, name: str) -> DataFrame:
        """The same rows, dealt out by id first, for jobs that go on with all
        rows of the largest tables: copies are then found in parts of bounded
        size."""
        return distinct_rows(in_parts(self.raw(name), "id"), TABLES[name])

    def matching(self, name: str, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """The rows that the filter ``keep`` leaves, repeated rows once.

        Copies pass or fail a filter together, so it runs first: it reaches
        the Parquet scan, and only matching rows are shuffled."""
        return distinct_rows(keep(self.raw(name)), TABLES[name])

    def ids(self, name: str) -> DataFrame:
        """Distinct non-NULL ids of a table, as a one-column frame ``id``."""
        return self.raw(name).select("id").where(F.col("id").isNotNull()).distinct()

    @property
    def users(self) -> DataFrame:
        return self.rows("users")

    @property
    def questions(self) -> DataFrame:
        return self.rows("questions")

    @property
    def follows(self) -> DataFrame:
        return self.rows("question_follows")

    @property
    def likes(self) -> DataFrame:
        return self.rows("question_likes")

    @property
    def replies(self) -> DataFrame:
        return self.rows("replies")


def open_forum(spark: SparkSession, tables_dir: str) -> Forum:
    return Forum(spark, tables_dir)
