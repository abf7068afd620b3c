"""Applying save logs: updates of existing rows and inserts with new ids.

A save log row carries ``seq`` (a larger seq is a later save), ``id`` (NULL
for an insert) and the full new values.  Applying a log is a pure
transformation from (base table, log) to the new table; writing it is the
caller's choice.

* Updates: per id, the valid save with the highest seq wins (``max_by`` is
  partially aggregated, so a row saved a million times costs one row per
  map task); ids that are not base rows change nothing.
* Inserts: ids ``M+1, M+2, ...`` in ascending seq, numbered by the
  range-partitioned ``number_rows`` so no task holds all inserts and the
  ids do not depend on how the log was split.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions.ranking import number_rows
from agora.schema import TableSpec
from agora.sources.work import write_round


@dataclass
class SaveResult:
    table: DataFrame      # the resulting table
    inserted: DataFrame   # (seq, id) of every insert
    rejected: DataFrame   # invalid saves with a reason
    valid: DataFrame      # the other saves


def max_id(raw: DataFrame) -> int:
    """Largest non-NULL id of a table, or 0 when there is none."""
    m = raw.agg(F.max("id")).first()[0]
    return int(m) if m is not None else 0


def latest_updates(valid: DataFrame, spec: TableSpec) -> DataFrame:
    """Per id, the values of its highest-seq save."""
    values = [c for c in spec.columns if c != "id"]
    best = valid.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col("seq")).alias("_v")
    )
    return best.select("id", *[F.col(f"_v.{c}").alias(c) for c in values])


def apply_updates(base: DataFrame, valid: DataFrame, spec: TableSpec) -> DataFrame:
    """Base rows with the winning update applied; unknown ids add nothing.

    An update replaces every value, so of the base rows it needs only the ids,
    and rows that no save names are not shuffled."""
    named = write_round(valid.select("id").where(F.col("id").isNotNull()).distinct(), "saved_ids")
    known = base.select("id").join(named, "id")
    updated = latest_updates(valid, spec).join(known, "id")
    return base.join(named, "id", "left_anti").select(*spec.columns).unionByName(updated)


def assign_ids(inserts: DataFrame, start_after: int, spec: TableSpec) -> DataFrame:
    """Inserts with ids ``start_after + 1, ...`` in ascending seq:
    ``(seq, *spec.columns)``."""
    numbered = number_rows(inserts.drop("id"), [F.col("seq")], name="id", start=start_after + 1)
    return numbered.select("seq", *spec.columns)


def split_valid(log: DataFrame, checks: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Split log rows by ``checks`` — ``(reason, column that is true when the
    row is invalid)`` — into valid rows and rejected rows with a reason."""
    reason = F.lit(None).cast("string")
    for why, bad in reversed(checks):
        reason = F.when(bad, F.lit(why)).otherwise(reason)
    tagged = log.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def apply_saves(
    base: DataFrame, log: DataFrame, spec: TableSpec, max_raw_id: int, checks: list[tuple[str, Column]]
) -> SaveResult:
    """Apply a de-duplicated save log to ``base``."""
    valid, rejected = split_valid(log, checks)
    updated = apply_updates(base, valid, spec)
    inserts = assign_ids(valid.where(F.col("id").isNull()), max_raw_id, spec)
    table = updated.unionByName(inserts.select(*spec.columns))
    return SaveResult(table=table, inserted=inserts.select("seq", "id"), rejected=rejected, valid=valid)


def flag_known(log: DataFrame, column: str, ids: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``column`` is non-NULL and names an id in ``ids``."""
    k = ids.select(F.col("id").alias(f"_k_{flag}")).distinct()
    # NULL references skip the join (they would share one hot partition).
    nulls = log.where(F.col(column).isNull()).withColumn(flag, F.lit(False))
    probed = log.where(F.col(column).isNotNull()).join(k, F.col(column) == F.col(f"_k_{flag}"), "left")
    probed = probed.withColumn(flag, F.col(f"_k_{flag}").isNotNull()).drop(f"_k_{flag}")
    return probed.unionByName(nulls)
