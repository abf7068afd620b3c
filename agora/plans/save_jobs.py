"""Jobs that write: loading a validated snapshot and applying save logs.

Each job reads the raw tables of ``tables_dir``, computes its result as a
plan, commits the result tables into a snapshot folder below
``spark.checkpoint.dir`` (see ``agora.sources.snapshots``) and returns the
committed result read back from there.  A rerun with the same inputs finds
the committed tables and writes nothing again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.operators.changes import SaveResult, apply_saves, apply_updates, assign_ids, flag_known, max_id
from agora.operators.loading import LOADED_CTES_SQL, load_summary_rows, load_tables, load_users
from agora.schema import SAVE_LOGS, TABLES
from agora.sources.snapshots import commit_table, committed_path, snapshot_dir
from agora.sources.tables import Forum, open_forum
from agora.sources.work import write_round

LOAD_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("duplicate_rows", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("rows_loaded", T.LongType()),
    ]
)

REFRESH_SUMMARY_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("rows_before", "rows_updated", "rows_inserted", "saves_rejected", "saves_unmatched", "rows_after")]
)


def _raw(f: Forum) -> dict[str, DataFrame]:
    return {name: f.raw(name) for name in TABLES}


def load_forum(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Load the five tables into a new snapshot and quarantine the rest.

    Writes ``<snapshot>/<table>`` for each loaded table, parents first, then
    ``<snapshot>/quarantine`` with ``(table_name, reason, id, row)`` and at last
    ``<snapshot>/summary``, one row of counts per table, which it returns.  A
    snapshot with a summary is complete, and a rerun only reads that."""
    f = open_forum(spark, tables_dir)
    raw = _raw(f)
    folder = snapshot or snapshot_dir(spark, "load_forum", raw)
    if done := committed_path(spark, folder, "summary"):
        return spark.read.parquet(done)
    result = load_tables(raw, keep=lambda rows, name: commit_table(rows, folder, name))
    commit_table(result.rejected, folder, "quarantine")
    counts = load_summary_rows(result, {name: result.loaded[name].count() for name in TABLES})
    return commit_table(spark.createDataFrame(counts, LOAD_SUMMARY_SCHEMA).coalesce(1), folder, "summary")


def read_snapshot(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The forum tables of a complete snapshot.

    Without a summary, which is written last, the snapshot is not published
    yet, and ``FileNotFoundError`` is raised."""
    if not committed_path(spark, folder, "summary"):
        raise FileNotFoundError(f"{folder} holds no complete snapshot")
    return {name: spark.read.parquet(committed_path(spark, folder, name)) for name in TABLES}


def _save_quarantine(rejected: DataFrame, log_name: str) -> DataFrame:
    cols = [c for c in rejected.columns if c not in ("reason",) and not c.startswith("_")]
    return rejected.select(
        F.lit(log_name).alias("log_name"),
        "reason",
        "seq",
        F.to_json(F.struct(*[F.col(c) for c in cols])).alias("row"),
    )


def _commit_save(spark: SparkSession, f: Forum, table: str, res: SaveResult, snapshot: str | None) -> DataFrame:
    log_name = SAVE_LOGS[table].name
    inputs = {**_raw(f), log_name: f.raw(log_name)}
    folder = snapshot or snapshot_dir(spark, f"save_{table}", inputs)
    out = commit_table(res.table, folder, table)
    commit_table(res.inserted, folder, "inserted_ids")
    commit_table(_save_quarantine(res.rejected, log_name), folder, "quarantine")
    return out


def apply_user_saves(f: Forum, users: DataFrame) -> SaveResult:
    checks = [("not_null", F.col("fname").isNull() | F.col("lname").isNull())]
    return apply_saves(users, f.rows("user_saves"), TABLES["users"], max_id(f.raw("users")), checks)


def apply_question_saves(f: Forum, questions: DataFrame, users: DataFrame) -> SaveResult:
    """The authors of saved questions must be among ``users``."""
    log = flag_known(f.rows("question_saves"), "user_id", users, "_user_ok")
    checks = [
        ("not_null", F.col("title").isNull() | F.col("body").isNull() | F.col("user_id").isNull()),
        ("foreign_key", ~F.col("_user_ok")),
    ]
    return apply_saves(questions, write_round(log, "checked_saves"), TABLES["questions"], max_id(f.raw("questions")), checks)


def apply_reply_saves(f: Forum, replies: DataFrame, questions: DataFrame, users: DataFrame) -> SaveResult:
    """Saved replies must name rows of ``questions`` and ``users``, and a
    parent among ``replies`` if any."""
    log = flag_known(f.rows("reply_saves"), "question_id", questions, "_question_ok")
    log = flag_known(log, "user_id", users, "_user_ok")
    log = flag_known(log, "parent_id", replies, "_parent_ok")
    checks = [
        ("not_null", F.col("question_id").isNull() | F.col("user_id").isNull() | F.col("body").isNull()),
        (
            "foreign_key",
            ~F.col("_question_ok") | ~F.col("_user_ok") | (F.col("parent_id").isNotNull() & ~F.col("_parent_ok")),
        ),
    ]
    return apply_saves(replies, write_round(log, "checked_saves"), TABLES["replies"], max_id(f.raw("replies")), checks)


def save_users(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Apply the user save log to the loaded users; returns the new users."""
    f = open_forum(spark, tables_dir)
    return _commit_save(spark, f, "users", apply_user_saves(f, load_users(_raw(f))), snapshot)


def save_questions(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Apply the question save log; saves naming an unknown author are void."""
    f = open_forum(spark, tables_dir)
    loaded = load_tables(_raw(f), names=["users", "questions"]).loaded
    return _commit_save(spark, f, "questions", apply_question_saves(f, loaded["questions"], loaded["users"]), snapshot)


def save_replies(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Apply the reply save log; references must name loaded rows."""
    f = open_forum(spark, tables_dir)
    loaded = load_tables(_raw(f), names=["users", "questions", "replies"]).loaded
    return _commit_save(spark, f, "replies", apply_reply_saves(f, loaded["replies"], loaded["questions"], loaded["users"]), snapshot)


def refresh_forum(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Bring the whole forum up to date: load the raw tables, apply the saves
    of users, questions and replies in turn, and publish all five tables as one
    snapshot.

    Saved questions may name users that were added just before, and saved
    replies such users and questions.  The snapshot also holds
    ``inserted_ids`` (``table_name, seq, id``) and ``quarantine`` (``table_name,
    reason, key, row``, with rows that did not load and invalid saves).  Its
    ``summary`` is written last and returned: one row per table with
    ``rows_before, rows_updated, rows_inserted, saves_rejected,
    saves_unmatched, rows_after``.  Until then ``read_snapshot`` refuses it, and
    a run that was stopped goes on with the tables it had finished."""
    f = open_forum(spark, tables_dir)
    logs = {spec.name: f.raw(spec.name) for spec in SAVE_LOGS.values()}
    folder = snapshot or snapshot_dir(spark, "refresh_forum", {**_raw(f), **logs})
    if done := committed_path(spark, folder, "summary"):
        return spark.read.parquet(done)
    before_dir = snapshot_dir(spark, "load_forum", _raw(f))
    rows_before = {row.table_name: row.rows_loaded for row in load_forum(spark, tables_dir, before_dir).collect()}
    before = read_snapshot(spark, before_dir)

    saved: dict[str, SaveResult] = {"users": apply_user_saves(f, before["users"])}
    after = {"users": commit_table(saved["users"].table, folder, "users")}
    saved["questions"] = apply_question_saves(f, before["questions"], after["users"])
    after["questions"] = commit_table(saved["questions"].table, folder, "questions")
    saved["replies"] = apply_reply_saves(f, before["replies"], after["questions"], after["users"])
    after["replies"] = commit_table(saved["replies"].table, folder, "replies")
    for edges in ("question_follows", "question_likes"):
        after[edges] = commit_table(before[edges], folder, edges)

    inserted = reduce(DataFrame.union, (r.inserted.select(F.lit(t).alias("table_name"), "seq", "id") for t, r in saved.items()))
    commit_table(inserted, folder, "inserted_ids")
    unloaded = spark.read.parquet(committed_path(spark, before_dir, "quarantine")).select("table_name", "reason", F.col("id").alias("key"), "row")
    invalid = (_save_quarantine(r.rejected, SAVE_LOGS[t].name).select(F.col("log_name").alias("table_name"), "reason", F.col("seq").alias("key"), "row") for t, r in saved.items())
    commit_table(reduce(DataFrame.union, invalid, unloaded), folder, "quarantine")
    rows_after = rows_before | {name: after[name].count() for name in saved}
    summary = [(name, rows_before[name], *_save_counts(before[name], saved.get(name)), rows_after[name]) for name in TABLES]
    return commit_table(spark.createDataFrame(summary, REFRESH_SUMMARY_SCHEMA).coalesce(1), folder, "summary")


def _save_counts(before: DataFrame, saved: SaveResult | None) -> tuple[int, int, int, int]:
    """Rows updated and inserted, saves rejected and saves of unknown rows."""
    if saved is None:
        return 0, 0, 0, 0
    known = before.select("id", F.lit(True).alias("known"))
    named = saved.valid.where("id is not null").groupBy("id").agg(F.count("*").alias("saves")).join(known, "id", "left")
    updated, unmatched = named.agg(F.count("known"), F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("saves"))), F.lit(0))).first()
    return updated, saved.valid.where("id is null").count(), saved.rejected.count(), unmatched


def insert_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New consecutive ids for the valid inserts of the user log:
    ``(seq, id, fname, lname)``."""
    f = open_forum(spark, tables_dir)
    inserts = f.rows("user_saves").where(
        F.col("id").isNull() & F.col("fname").isNotNull() & F.col("lname").isNotNull()
    )
    return assign_ids(inserts, max_id(f.raw("users")), TABLES["users"])


def update_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded users with only the update saves applied."""
    f = open_forum(spark, tables_dir)
    base = load_users(_raw(f))
    updates = f.rows("user_saves").where(
        F.col("id").isNotNull() & F.col("fname").isNotNull() & F.col("lname").isNotNull()
    )
    return apply_updates(base, updates, TABLES["users"])


def _save_sql(table: str, loaded: str, valid: str, with_updates: bool = True, with_inserts: bool = True) -> str:
    """DuckDB statement of a save result: loaded base rows with their latest
    valid update, then valid inserts numbered after the raw maximum id."""
    spec = TABLES[table]
    log = SAVE_LOGS[table].name
    values = [c for c in spec.columns if c != "id"]
    pick = ", ".join(
        f"CASE WHEN w.id IS NOT NULL THEN w.{c} ELSE b.{c} END AS {c}" if with_updates else f"b.{c}" for c in values
    )
    parts = [f"SELECT b.id, {pick} FROM {loaded} b LEFT JOIN win w ON w.id = b.id"]
    if with_inserts:
        parts.append(
            f"SELECT (SELECT COALESCE(MAX(id), 0) FROM {table}) + ROW_NUMBER() OVER (ORDER BY seq) AS id, "
            + ", ".join(values)
            + " FROM v WHERE id IS NULL"
        )
    return (
        LOADED_CTES_SQL
        + f""",
s AS (SELECT DISTINCT * FROM {log}),
v AS (SELECT * FROM s WHERE {valid}),
win AS (SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY seq DESC) AS k FROM v WHERE id IS NOT NULL) WHERE k = 1)
"""
        + " UNION ALL ".join(parts)
    )


SAVE_USERS_SQL = _save_sql("users", "lu", "fname IS NOT NULL AND lname IS NOT NULL")
UPDATE_USERS_SQL = _save_sql("users", "lu", "fname IS NOT NULL AND lname IS NOT NULL", with_inserts=False)
SAVE_QUESTIONS_SQL = _save_sql(
    "questions", "lq", "title IS NOT NULL AND body IS NOT NULL AND user_id IN (SELECT id FROM lu)"
)
SAVE_REPLIES_SQL = _save_sql(
    "replies",
    "lr",
    "body IS NOT NULL AND question_id IN (SELECT id FROM lq) AND user_id IN (SELECT id FROM lu) "
    "AND (parent_id IS NULL OR parent_id IN (SELECT id FROM lr))",
)

INSERT_USERS_SQL = """
SELECT seq, (SELECT COALESCE(MAX(id), 0) FROM users) + ROW_NUMBER() OVER (ORDER BY seq) AS id, fname, lname
FROM (SELECT DISTINCT * FROM user_saves) WHERE id IS NULL AND fname IS NOT NULL AND lname IS NOT NULL
"""

_REFRESH_VALID = {
    "users": "fname IS NOT NULL AND lname IS NOT NULL",
    "questions": "title IS NOT NULL AND body IS NOT NULL AND user_id IN (SELECT id FROM users_after)",
    "replies": "body IS NOT NULL AND question_id IN (SELECT id FROM questions_after) AND user_id IN (SELECT id FROM users_after) "
    "AND (parent_id IS NULL OR parent_id IN (SELECT id FROM lr))",
}
_LOADED = {"users": "lu", "questions": "lq", "question_follows": "lf", "replies": "lr", "question_likes": "ll"}
REFRESH_FORUM_SQL = (
    LOADED_CTES_SQL
    + "".join(
        f""",
{t}_all AS (SELECT *, COALESCE({valid}, FALSE) AS valid FROM (SELECT DISTINCT * FROM {SAVE_LOGS[t].name})),
{t}_after AS (SELECT id FROM {_LOADED[t]} UNION ALL
  SELECT (SELECT COALESCE(MAX(id), 0) FROM {t}) + ROW_NUMBER() OVER (ORDER BY seq) FROM {t}_all WHERE valid AND id IS NULL)"""
        for t, valid in _REFRESH_VALID.items()
    )
    + " UNION ALL ".join(
        f"""
SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {loaded}) AS rows_before, """
        + (
            f"""(SELECT COUNT(*) FROM {loaded} WHERE id IN (SELECT id FROM {t}_all WHERE valid)) AS rows_updated,
  (SELECT COUNT(*) FROM {t}_all WHERE valid AND id IS NULL) AS rows_inserted,
  (SELECT COUNT(*) FROM {t}_all WHERE NOT valid) AS saves_rejected,
  (SELECT COUNT(*) FROM {t}_all WHERE valid AND id NOT IN (SELECT id FROM {loaded})) AS saves_unmatched,
  (SELECT COUNT(*) FROM {t}_after) AS rows_after"""
            if t in SAVE_LOGS
            else f"0 AS rows_updated, 0 AS rows_inserted, 0 AS saves_rejected, 0 AS saves_unmatched, (SELECT COUNT(*) FROM {loaded}) AS rows_after"
        )
        for t, loaded in _LOADED.items()
    )
)
