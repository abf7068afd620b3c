"""Streaming jobs: counts, rankings, karma, validation, saves and reply roots
kept current while rows arrive.

Every job runs a Structured Streaming query with an ``availableNow``
trigger: it processes whatever has arrived since its checkpoint, in
micro-batches, then stops; run it again (or on a schedule) to pick up new
files.  The source is a table folder or file (``source``, defaulting to the
table in ``tables_dir``); state and output live below
``spark.checkpoint.dir`` unless ``out`` names another shared folder.  Each
job returns its current result table read back from committed output.

Re-delivered rows are dropped with streaming de-duplication on the row key,
whose state lives in the checkpoint; counts are a streaming aggregation in
update mode, so each micro-batch emits only the questions it changed.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.functions.ranking import number_rows, top_n
from agora.operators.changes import max_id
from agora.operators.loading import load_users
from agora.operators.metrics import karma_ratio
from agora.operators.threads import ROOT, resolve_chains
from agora.schema import SAVE_LOGS, TABLES, times_of
from agora.sources.snapshots import commit_table, fingerprint
from agora.sources.tables import open_forum, table_path
from agora.streaming.common import BatchLog, add_up, drain, read_stream, stream_dir

_COUNT_SCHEMA = T.StructType([T.StructField("question_id", T.LongType()), T.StructField("n", T.LongType())])


def _source(tables_dir: str, table: str, source: str | None) -> str:
    return source or table_path(tables_dir, table)


def stream_edge_counts(
    spark: SparkSession, source: str, table: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Maintain distinct edge rows per question from a stream of edges and
    return the current ``(question_id, n)``."""
    spec = TABLES[table]
    edges = read_stream(spark, source, spec, max_files_per_trigger)
    counts = edges.dropDuplicates(["id"]).groupBy("question_id").agg(F.count(F.lit(1)).alias("n"))
    log = BatchLog(spark, os.path.join(out, "counts"), _COUNT_SCHEMA)
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", os.path.join(out, "checkpoint"))
    drain(spark, writer.foreachBatch(lambda df, batch_id: log.write(df, batch_id)))
    log.compact(lambda rows: rows.groupBy("question_id").agg(F.max_by("n", "batch_id").alias("n"), F.max("batch_id").alias("batch_id")))
    return log.read().groupBy("question_id").agg(F.max_by("n", "batch_id").alias("n"))


def stream_like_counts(
    spark: SparkSession, tables_dir: str, source: str | None = None, out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running like count per question id seen in the stream."""
    out = out or stream_dir(spark, "stream_like_counts", _source(tables_dir, "question_likes", source))
    counts = stream_edge_counts(spark, _source(tables_dir, "question_likes", source), "question_likes", out,
                                max_files_per_trigger)
    return counts.select("question_id", F.col("n").alias("num_likes"))


def stream_follow_counts(
    spark: SparkSession, tables_dir: str, source: str | None = None, out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running follow count per question id seen in the stream."""
    out = out or stream_dir(spark, "stream_follow_counts", _source(tables_dir, "question_follows", source))
    counts = stream_edge_counts(spark, _source(tables_dir, "question_follows", source), "question_follows", out,
                                max_files_per_trigger)
    return counts.select("question_id", F.col("n").alias("num_follows"))


def stream_most_liked(
    spark: SparkSession, tables_dir: str, n: int = 10, source: str | None = None, out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Current top n questions by likes received so far:
    ``(rank, question_id, num_likes)``."""
    out = out or stream_dir(spark, "stream_most_liked", _source(tables_dir, "question_likes", source))
    counts = stream_edge_counts(spark, _source(tables_dir, "question_likes", source), "question_likes", out,
                                max_files_per_trigger)
    known = open_forum(spark, tables_dir).ids("questions").withColumnRenamed("id", "question_id")
    present = counts.join(known, "question_id", "left_semi")
    ranked = top_n(present, [F.desc("n"), F.asc("question_id")], n)
    return ranked.select("rank", "question_id", F.col("n").cast("bigint").alias("num_likes"))


def stream_user_karma(
    spark: SparkSession, tables_dir: str, source: str | None = None, out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Current average karma of every user from the likes received so far.

    The stream maintains likes per question; karma is the per-author
    aggregate of those counts over the (static) questions."""
    out = out or stream_dir(spark, "stream_user_karma", _source(tables_dir, "question_likes", source))
    counts = stream_edge_counts(spark, _source(tables_dir, "question_likes", source), "question_likes", out,
                                max_files_per_trigger)
    f = open_forum(spark, tables_dir)
    per_author = (
        f.questions.select(F.col("id").alias("question_id"), "user_id")
        .join(counts, "question_id", "left")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("questions_asked"), F.coalesce(F.sum("n"), F.lit(0)).alias("likes_received"))
    )
    ids = f.ids("users").withColumnRenamed("id", "user_id")
    return ids.join(per_author, "user_id", "left").select("user_id", karma_ratio().alias("avg_karma"))


_LIKE_SCHEMA = TABLES["question_likes"].schema
_QUARANTINE_SCHEMA = T.StructType(list(_LIKE_SCHEMA.fields) + [T.StructField("reason", T.StringType())])


def stream_validate_likes(
    spark: SparkSession, tables_dir: str, source: str | None = None, out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Admit streamed likes whose user and question exist, once per like id;
    quarantine the others with a reason.  Returns the admitted likes."""
    out = out or stream_dir(spark, "stream_validate_likes", _source(tables_dir, "question_likes", source))
    f = open_forum(spark, tables_dir)
    users = f.ids("users").select(F.col("id").alias("_user"))
    questions = f.ids("questions").select(F.col("id").alias("_question"))
    likes = read_stream(spark, _source(tables_dir, "question_likes", source), TABLES["question_likes"],
                        max_files_per_trigger)
    checked = (
        likes.join(users, F.col("user_id") == F.col("_user"), "left")
        .join(questions, F.col("question_id") == F.col("_question"), "left")
        .withColumn(
            "reason",
            F.when(F.col("_user").isNull(), F.lit("unknown_user")).when(
                F.col("_question").isNull(), F.lit("unknown_question")
            ),
        )
        .drop("_user", "_question")
    )
    admitted = BatchLog(spark, os.path.join(out, "likes"), _LIKE_SCHEMA)
    rejected = BatchLog(spark, os.path.join(out, "quarantine"), _QUARANTINE_SCHEMA)

    # Only admitted ids are remembered, so a like turned away earlier can be
    # admitted when it is delivered again after its user exists.
    valid = checked.where(F.col("reason").isNull()).drop("reason").dropDuplicates(["id"])
    for rows, log, name in ((valid, admitted, "checkpoint"), (checked.where(F.col("reason").isNotNull()), rejected, "checkpoint-quarantine")):
        writer = rows.writeStream.option("checkpointLocation", os.path.join(out, name))
        drain(spark, writer.foreachBatch(lambda df, batch_id, log=log: log.write(df.distinct(), batch_id)))
        log.compact()
    return admitted.read().select("id", "user_id", "question_id")


_USER_CHANGE_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("fname", T.StringType()),
     T.StructField("lname", T.StringType()), T.StructField("seq", T.LongType())]
)


def stream_user_saves(
    spark: SparkSession, tables_dir: str, source: str | None = None, out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply user saves to the loaded users as the save log streams in.

    An update of a loaded user is kept with its seq and the highest seq
    received so far wins, so late, out-of-order saves are handled; updates
    of unknown ids change nothing.  An insert gets the next free id when it
    arrives: ids are consecutive after the largest raw id, in seq order
    within a micro-batch and in arrival order across micro-batches.  Saves
    with a NULL name are quarantined.  Once the users table itself changes, the
    log is applied to it from the start, so no new id meets an old one.
    Returns the current users."""
    out = out or stream_dir(spark, "stream_user_saves", _source(tables_dir, "user_saves", source), tables=(table_path(tables_dir, "users"),))
    f = open_forum(spark, tables_dir)
    base = load_users({"users": f.raw("users")})
    base_ids = base.select(F.col("id").alias("_base"))
    start = max_id(f.raw("users"))
    changes = BatchLog(spark, os.path.join(out, "changes"), _USER_CHANGE_SCHEMA)
    rejected = BatchLog(spark, os.path.join(out, "quarantine"), SAVE_LOGS["users"].schema)
    saves = read_stream(spark, _source(tables_dir, "user_saves", source), SAVE_LOGS["users"],
                        max_files_per_trigger).dropDuplicates(["seq"])

    def sink(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        bad = df.where(F.col("fname").isNull() | F.col("lname").isNull())
        good = df.where(F.col("fname").isNotNull() & F.col("lname").isNotNull())
        updates = good.where(F.col("id").isNotNull()).join(base_ids, F.col("id") == F.col("_base"), "left_semi")
        inserted_so_far = changes.read().where(F.col("batch_id") < batch_id).where(F.col("id") > start)
        top = inserted_so_far.agg(F.max("id")).first()[0]
        offset = max(start, int(top) if top is not None else start)
        inserts = number_rows(good.where(F.col("id").isNull()).drop("id"), [F.col("seq")], "id", offset + 1)
        delta = updates.select("id", "fname", "lname", "seq").unionByName(inserts.select("id", "fname", "lname", "seq"))
        changes.write(delta, batch_id)
        rejected.write(bad, batch_id)
        df.unpersist()

    drain(spark, saves.writeStream.option("checkpointLocation", os.path.join(out, "checkpoint")).foreachBatch(sink))
    changes.compact()
    rejected.compact()
    current = base.select("id", "fname", "lname", F.lit(None).cast("bigint").alias("seq")).unionByName(
        changes.read().select("id", "fname", "lname", "seq")
    )
    latest = current.groupBy("id").agg(
        F.max_by(F.struct("fname", "lname"), F.coalesce(F.col("seq"), F.lit(-(1 << 62)))).alias("_v")
    )
    return latest.select("id", F.col("_v.fname").alias("fname"), F.col("_v.lname").alias("lname"))


_RESOLVED_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("parent_id", T.LongType()),
     T.StructField("root_id", T.LongType()), T.StructField("hops", T.LongType())]
)
_PENDING_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("parent_id", T.LongType())])


def stream_reply_roots(
    spark: SparkSession, tables_dir: str, source: str | None = None, out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep every reply's root and depth current as replies stream in,
    children possibly before their parents.

    A reply whose chain reaches a top-level reply is resolved for good (ids
    and links never change).  The others wait: each micro-batch walks the
    waiting replies plus the new ones by pointer doubling, stopping at
    already resolved parents, so a late ancestor resolves its whole waiting
    subtree at once.  Resolved replies are appended per batch; the waiting
    set is rewritten per batch."""
    out = out or stream_dir(spark, "stream_reply_roots", _source(tables_dir, "replies", source))
    resolved = BatchLog(spark, os.path.join(out, "resolved"), _RESOLVED_SCHEMA)
    waiting = BatchLog(spark, os.path.join(out, "waiting"), _PENDING_SCHEMA)
    replies = read_stream(spark, _source(tables_dir, "replies", source), TABLES["replies"],
                          max_files_per_trigger).select("id", "parent_id").dropDuplicates(["id"])

    def latest_waiting(before: int) -> DataFrame:
        w = waiting.read().where(F.col("batch_id") < before)
        last = w.agg(F.max("batch_id")).first()[0]
        return w.where(F.col("batch_id") == F.lit(last)).select("id", "parent_id") if last is not None else w.select(
            "id", "parent_id")

    def sink(df: DataFrame, batch_id: int) -> None:
        done = resolved.read().where(F.col("batch_id") < batch_id)
        work = latest_waiting(batch_id).unionByName(df.select("id", "parent_id")).dropDuplicates(["id"])
        work = work.join(done.select("id"), "id", "left_anti")
        parents = done.join(work.select(F.col("parent_id").alias("id")).distinct(), "id", "left_semi")
        known = parents.select("id", F.lit(ROOT).alias("state"), "root_id", "hops")
        graph = work.unionByName(parents.select("id", "parent_id"))
        links = work.select(F.col("id").alias("_wid"), F.col("parent_id").alias("_wparent"))
        chains = resolve_chains(graph, known=known).join(links, F.col("id") == F.col("_wid")).select(
            "id", F.col("_wparent").alias("parent_id"), "state", "root_id", "hops"
        )
        chains = chains.persist()
        resolved.write(chains.where(F.col("state") == ROOT).select("id", "parent_id", "root_id", "hops"), batch_id)
        waiting.write(chains.where(F.col("state") != ROOT).select("id", "parent_id"), batch_id)
        chains.unpersist()

    drain(spark, replies.writeStream.option("checkpointLocation", os.path.join(out, "checkpoint")).foreachBatch(sink))
    resolved.compact()
    done = resolved.read().select("id", "root_id", F.col("hops").alias("depth"))
    last = waiting.read().agg(F.max("batch_id")).first()[0]
    rest = waiting.read().where(F.col("batch_id") == F.lit(last)) if last is not None else waiting.read()
    pending = rest.select("id", F.lit(None).cast("bigint").alias("root_id"), F.lit(None).cast("bigint").alias("depth"))
    return done.unionByName(pending.join(done.select("id"), "id", "left_anti"))


# Each count of the summary: its table, the column whose values count once for a
# question, and the rows that have part in it.
_STATS = {
    "num_likes": ("question_likes", "id", "true"), "distinct_likers": ("question_likes", "user_id", "user_id is not null"),
    "num_follows": ("question_follows", "id", "true"), "distinct_followers": ("question_follows", "user_id", "user_id is not null"),
    "num_replies": ("replies", "id", "true"), "num_top_level": ("replies", "id", "parent_id is null"),
}


def _marks(rows: DataFrame, table: str) -> DataFrame:
    """What rows of ``table`` add to the counts: ``stat, key, question_id``.

    These rows are shuffled and remembered, so ``stat`` is the place of the
    count in ``_STATS`` and not its name."""
    marks = [
        F.when(F.expr(counted), F.struct(F.lit(stat).alias("stat"), F.col(key).alias("key")))
        for stat, (source, key, counted) in enumerate(_STATS.values()) if source == table
    ]
    return rows.select("question_id", F.explode(F.array_compact(F.array(*marks))).alias("mark")).select("mark.stat", "mark.key", "question_id")


def stream_question_stats(
    spark: SparkSession, tables_dir: str, sources: dict[str, str] | None = None, out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One summary row per question, kept current while likes, follows and
    replies arrive as three streams.

    The streams are merged into one.  Each row leaves marks: one for itself
    and, for likes and follows, one for its user on that question.  A mark seen
    before is dropped, so rows delivered again count once and every user counts
    once among a question's likers.  The marks are spread by their own keys,
    whatever question they belong to, and each micro-batch writes only what it
    adds to the counts.  The current summary is written as a table below
    ``out`` and returned."""
    paths = {table: _source(tables_dir, table, (sources or {}).get(table)) for table in ("question_likes", "question_follows", "replies")}
    out = out or stream_dir(spark, "stream_question_stats", *paths.values())
    # Spark cannot go on with remembered marks that have other columns; streams
    # that kept such ones below ``out`` start afresh in this folder.
    out = os.path.join(out, "by_stat")
    arrived = reduce(DataFrame.union, (_marks(read_stream(spark, path, TABLES[table], max_files_per_trigger), table) for table, path in paths.items()))
    new = arrived.dropDuplicates(["stat", "key", "question_id"])
    counts = [F.count_if(F.col("stat") == stat).alias(name) for stat, name in enumerate(_STATS)]
    log = BatchLog(spark, os.path.join(out, "changes"), T.StructType([T.StructField(c, T.LongType()) for c in ("question_id", *_STATS)]))
    writer = new.writeStream.option("checkpointLocation", os.path.join(out, "checkpoint"))
    drain(spark, writer.foreachBatch(lambda df, batch_id: log.write(df.groupBy("question_id").agg(*counts), batch_id)))
    log.compact(lambda rows: add_up(rows, ["question_id"]))
    f = open_forum(spark, tables_dir)
    now = f.questions.select(F.col("id").alias("question_id"), "user_id").join(add_up(log.read(), ["question_id"]), "question_id", "left")
    last = log.read().agg(F.max("batch_id")).first()[0]
    state = f"summary-{-1 if last is None else last}-{fingerprint(spark, {'questions': f.raw('questions')})}"
    return commit_table(now.select("question_id", "user_id", *(F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in _STATS)), out, state)


_DAILY_SCHEMA = T.StructType([T.StructField("question_id", T.LongType()), T.StructField("day", T.DateType()), T.StructField("num_likes", T.LongType())])


def stream_daily_likes(
    spark: SparkSession, tables_dir: str, source: str | None = None, out: str | None = None,
    max_files_per_trigger: int | None = None, max_days_late: int = 2,
) -> DataFrame:
    """Likes per question and day, while the times of likes arrive as a stream.

    A like counts for the date on the clock of the user's device.  One that is
    received more than ``max_days_late`` days after the end of that date is
    late: it is written to the table ``late`` below ``out`` and not counted.
    Whether a like is late depends on its own times alone, so neither batches
    nor the order of arrival matter.  Times without a like are ignored until
    they are delivered again with the like present."""
    source = _source(tables_dir, "like_times", source)
    out = out or stream_dir(spark, "stream_daily_likes", source)
    likes = open_forum(spark, tables_dir).raw("question_likes").select("id", "question_id").dropDuplicates(["id"])
    spec = times_of("question_likes")
    timed = read_stream(spark, source, spec, max_files_per_trigger).where("created_at is not null").join(likes, "id").dropDuplicates(["id"])
    day = F.to_date("created_at")
    is_late = F.col("received_at") > F.date_add(day, 1 + max_days_late).cast("timestamp_ntz")
    checked = timed.withColumn("day", day).withColumn("late", F.coalesce(is_late, F.lit(False)))
    counts = BatchLog(spark, os.path.join(out, "counts"), _DAILY_SCHEMA)
    late = BatchLog(spark, os.path.join(out, "late"), T.StructType([*spec.schema.fields, T.StructField("question_id", T.LongType())]))

    def sink(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        counts.write(df.where("not late").groupBy("question_id", "day").agg(F.count("*").alias("num_likes")), batch_id)
        late.write(df.where("late").select("id", "created_at", "received_at", "question_id"), batch_id)
        df.unpersist()

    drain(spark, checked.writeStream.option("checkpointLocation", os.path.join(out, "checkpoint")).foreachBatch(sink))
    counts.compact(lambda rows: add_up(rows, ["question_id", "day"]))
    late.compact()
    return add_up(counts.read(), ["question_id", "day"]).select("question_id", "day", "num_likes")
