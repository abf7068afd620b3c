"""Lookups and filters on one table.

All of them are filters and take any rows of the table.  Filtering comes
before de-duplication (``Forum.matching``), so the predicate reaches the
Parquet scan and only matching rows are shuffled.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.predicates import ascii_like, equals_value
from agora.schema import TableSpec


def where_equals(rows: DataFrame, spec: TableSpec, conditions: dict[str, Any]) -> DataFrame:
    """Rows where every ``column = value`` holds.

    Raises ``ValueError`` for no conditions or a column the table lacks,
    instead of silently matching everything or nothing."""
    if not conditions:
        raise ValueError(f"where on {spec.name} needs at least one condition")
    unknown = [c for c in conditions if c not in spec.columns]
    if unknown:
        raise ValueError(f"{spec.name} has no column {', '.join(unknown)}")
    out = rows
    for column, value in conditions.items():
        out = out.where(equals_value(column, value, spec.type_of(column)))
    return out


def find_by(rows: DataFrame, spec: TableSpec, **conditions: Any) -> DataFrame:
    """Every row matching all keyword conditions exactly."""
    return where_equals(rows, spec, conditions)


def find_by_id(rows: DataFrame, spec: TableSpec, id_value: Any) -> DataFrame:
    """Primary-key lookup; a miss is an empty frame, not an error."""
    return where_equals(rows, spec, {spec.key: id_value})


def find_user_by_name(users: DataFrame, spec: TableSpec, fname: str, lname: str) -> DataFrame:
    """The matching user of lowest id, compared byte for byte."""
    return where_equals(users, spec, {"fname": fname, "lname": lname}).orderBy(
        F.asc("id"), F.asc("fname"), F.asc("lname")
    ).limit(1)


def where_sql(rows: DataFrame, predicate: str) -> DataFrame:
    """Rows for which a trusted Spark SQL predicate is true.

    The text runs as Spark SQL and may reach other tables or the JVM, so it
    must come from the application, never from end users."""
    return rows.where(F.expr(predicate))


def where_like(rows: DataFrame, column: str, pattern: str) -> DataFrame:
    """Wildcard search folding case for ASCII letters only."""
    return rows.where(ascii_like(column, pattern))


def questions_by_author(questions: DataFrame, author_id: int) -> DataFrame:
    return questions.where(F.col("user_id") == F.lit(author_id))


def replies_by_user(replies: DataFrame, user_id: int) -> DataFrame:
    return replies.where(F.col("user_id") == F.lit(user_id))


def replies_by_question(replies: DataFrame, question_id: int) -> DataFrame:
    """All replies of a question at any depth: every reply carries its
    question, so a thread is one filter and needs no recursion."""
    return replies.where(F.col("question_id") == F.lit(question_id))


FIND_BY_ID_SQL = "SELECT DISTINCT id, fname, lname FROM users WHERE id = 3"

WHERE_EQUALS_SQL = (
    "SELECT DISTINCT id, user_id, question_id FROM question_likes WHERE question_id = 7 AND user_id = 5"
)

FIND_USER_BY_NAME_SQL = """
SELECT id, fname, lname FROM users
WHERE fname = 'Talia' AND lname = 'Brennock'
ORDER BY id, fname, lname LIMIT 1
"""

FIND_BY_SQL = "SELECT DISTINCT id, fname, lname FROM users WHERE fname = 'Talia' AND lname = 'Brennock'"

WHERE_SQL_SQL = "SELECT DISTINCT * FROM replies WHERE parent_id IS NULL"

# DuckDB's LIKE is case-sensitive with no default escape, like the contract;
# the ASCII folding is spelled out with translate on both sides.
WHERE_LIKE_SQL = """
SELECT DISTINCT * FROM questions
WHERE translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%who%'
"""

QUESTIONS_BY_AUTHOR_SQL = "SELECT DISTINCT * FROM questions WHERE user_id = 3"
REPLIES_BY_USER_SQL = "SELECT DISTINCT * FROM replies WHERE user_id = 3"
REPLIES_BY_QUESTION_SQL = "SELECT DISTINCT * FROM replies WHERE question_id = 7"
