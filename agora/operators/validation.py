"""Table-wide integrity checks over the raw forum tables.

Parquet enforces neither keys nor NOT NULL, so each declared rule becomes a
job returning one row per violation: ``(table_name, rule, column_name, id)``.

Reference checks never shuffle the child table itself: they reduce each
reference column to its distinct values (partial aggregation, so a hot
question is one row per part of the table), anti-join those values with the parent
ids, and only then pick the offending child rows with a semi join against
the handful of bad values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.references import in_parts, missing_values
from agora.schema import TABLES

VIOLATION_COLUMNS = ["table_name", "rule", "column_name", "id"]


def _violations(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"),
        F.col("id").cast("bigint").alias("id"),
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_primary_keys(raw: dict[str, DataFrame]) -> DataFrame:
    """Ids held by two or more raw rows, and one row per table with a NULL id."""
    out = []
    for name in TABLES:
        repeated = in_parts(raw[name].select("id"), "id").groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(
            (F.col("_n") > 1) | F.col("id").isNull()
        )
        out.append(_violations(repeated, name, "primary_key", "id"))
    return _union(out)


def check_not_null(raw: dict[str, DataFrame]) -> DataFrame:
    """Raw rows with NULL in a required column; one scan per table."""
    out = []
    for name, spec in TABLES.items():
        missing = F.array_compact(
            F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in spec.required])
        )
        bad = raw[name].where(F.size(missing) > 0).select("id", F.explode(missing).alias("_col"))
        out.append(
            bad.select(
                F.lit(name).alias("table_name"),
                F.lit("not_null").alias("rule"),
                F.col("_col").alias("column_name"),
                F.col("id").cast("bigint").alias("id"),
            )
        )
    return _union(out).distinct()


def dangling_references(child: DataFrame, column: str, parent_ids: DataFrame) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent id.

    ``parent_ids`` is a one-column frame ``id``.  Both joins look values up in
    a hash table of their smaller side, so no task sorts its share of a large
    table."""
    bad = missing_values(child, column, parent_ids).withColumnRenamed(column, "_v")
    return child.join(bad.hint("shuffle_hash"), child[column] == bad["_v"], "left_semi")


def check_foreign_keys(raw: dict[str, DataFrame]) -> DataFrame:
    """Raw rows whose reference names no raw row of the parent table."""
    rows = {name: in_parts(raw[name], "id") for name in TABLES}
    out = []
    for name, spec in TABLES.items():
        for fk in spec.foreign_keys:
            bad = dangling_references(rows[name].select("id", fk.column), fk.column, rows[fk.table].select("id"))
            out.append(_violations(bad, name, "foreign_key", fk.column))
    return _union(out).distinct()


def validate_forum(raw: dict[str, DataFrame]) -> DataFrame:
    """Every violation of every rule, without repeats."""
    return _union([check_primary_keys(raw), check_not_null(raw), check_foreign_keys(raw)]).distinct()


_PK_SQL = """
SELECT '{t}' AS table_name, 'primary_key' AS rule, 'id' AS column_name, id
FROM {t} GROUP BY id HAVING COUNT(*) > 1 OR id IS NULL
"""
CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(_PK_SQL.format(t=t) for t in TABLES)

CHECK_NOT_NULL_SQL = " UNION ".join(
    f"SELECT '{t}' AS table_name, 'not_null' AS rule, '{c}' AS column_name, id FROM {t} WHERE {c} IS NULL"
    for t, spec in TABLES.items()
    for c in spec.required
)

CHECK_FOREIGN_KEYS_SQL = " UNION ".join(
    f"SELECT '{t}' AS table_name, 'foreign_key' AS rule, '{fk.column}' AS column_name, c.id FROM {t} c "
    f"WHERE c.{fk.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {fk.table} p WHERE p.id = c.{fk.column})"
    for t, spec in TABLES.items()
    for fk in spec.foreign_keys
)

VALIDATE_FORUM_SQL = (
    f"SELECT DISTINCT * FROM ({CHECK_PRIMARY_KEYS_SQL} UNION ALL ({CHECK_NOT_NULL_SQL}) "
    f"UNION ALL ({CHECK_FOREIGN_KEYS_SQL}))"
)
