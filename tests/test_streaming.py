"""Streaming jobs give the whole-table answer whatever the batching and
arrival order, and resume from their checkpoint without double counting."""

import os
import shutil
import tempfile
from datetime import date, datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from agora.plans import forum_jobs as J
from agora.plans import save_jobs as S
from agora.schema import TABLES, times_of
from agora.sources.tables import open_forum
from agora.streaming import jobs as SJ
from agora.streaming.common import BatchLog
from tests.conftest import write_tables


def split_into_files(df, n, order=None):
    """Write ``df`` as ``n`` files in a fresh folder, one per arrival, in
    the given order."""
    d = tempfile.mkdtemp(prefix="agora-stream-src-")
    chunks = df.withColumn("_k", F.ntile(n).over(Window.orderBy(*(order or [F.col("id")]))))
    for k in range(1, n + 1):
        chunks.where(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(os.path.join(d, f"part{k:03d}"))
    return d


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_like_counts_any_batching_and_restart(spark, data_root):
    sf = f"{data_root}/sf0.001"
    likes = J.scan_question_likes(spark, sf)
    src = split_into_files(likes, 5, order=[F.col("question_id"), F.col("id")])
    out = tempfile.mkdtemp(prefix="agora-stream-out-", dir=spark.conf.get("spark.checkpoint.dir"))
    got = as_set(SJ.stream_like_counts(spark, sf, source=src + "/*", out=out, max_files_per_trigger=1))
    want = {(r.question_id, r.c) for r in likes.dropDuplicates(["id"]).groupBy("question_id")
            .agg(F.count("*").alias("c")).collect()}
    assert got == want
    # A restart with nothing new changes nothing; re-delivered likes count once.
    assert as_set(SJ.stream_like_counts(spark, sf, source=src + "/*", out=out, max_files_per_trigger=1)) == want
    likes.limit(50).coalesce(1).write.parquet(os.path.join(src, "part999"))
    assert as_set(SJ.stream_like_counts(spark, sf, source=src + "/*", out=out, max_files_per_trigger=1)) == want


def test_reply_roots_children_first(spark, data_root):
    sf = f"{data_root}/sf0.001"
    replies = J.scan_replies(spark, sf)
    src = split_into_files(replies, 6, order=[F.desc("id")])
    out = tempfile.mkdtemp(prefix="agora-stream-out-", dir=spark.conf.get("spark.checkpoint.dir"))
    got = as_set(SJ.stream_reply_roots(spark, sf, source=src + "/*", out=out, max_files_per_trigger=1))
    assert got == as_set(J.reply_roots(spark, sf))


def test_validate_likes_and_karma(spark, data_root):
    sf = f"{data_root}/sf0.001"
    likes = J.scan_question_likes(spark, sf)
    src = split_into_files(likes, 3)
    out = tempfile.mkdtemp(prefix="agora-stream-out-", dir=spark.conf.get("spark.checkpoint.dir"))
    admitted = as_set(SJ.stream_validate_likes(spark, sf, source=src + "/*", out=out, max_files_per_trigger=1))
    users = {r.id for r in J.scan_users(spark, sf).collect()}
    questions = {r.id for r in J.scan_questions(spark, sf).collect()}
    want = {tuple(r) for r in likes.distinct().collect() if r.user_id in users and r.question_id in questions}
    assert admitted == want
    out2 = tempfile.mkdtemp(prefix="agora-stream-out-", dir=spark.conf.get("spark.checkpoint.dir"))
    karma = as_set(SJ.stream_user_karma(spark, sf, source=src + "/*", out=out2, max_files_per_trigger=1))
    assert karma == as_set(J.user_average_karma(spark, sf))


def test_user_saves_in_one_batch_match_the_batch_job(spark, data_root):
    sf = f"{data_root}/sf0.001"
    assert as_set(SJ.stream_user_saves(spark, sf)) == as_set(S.save_users(spark, sf))


def test_second_run_resumes_and_admits_late_users(spark):
    # Made-up rows: user 9 is not known yet when their like first arrives.
    d = write_tables(spark, {"users": [(1, "A", "B")], "questions": [(5, "t", "b", 1)], "question_likes": [(1, 1, 5), (2, 9, 5)]})
    assert as_set(SJ.stream_validate_likes(spark, d)) == {(1, 1, 5)}
    assert as_set(SJ.stream_like_counts(spark, d)) == {(5, 2)}
    for name, rows in (("users", [(9, "C", "D")]), ("question_likes", [(2, 9, 5), (3, 1, 5)])):
        spark.createDataFrame(rows, TABLES[name].schema).write.mode("append").parquet(os.path.join(d, name))
    assert as_set(SJ.stream_validate_likes(spark, d)) == {(1, 1, 5), (2, 9, 5), (3, 1, 5)}
    assert as_set(SJ.stream_like_counts(spark, d)) == {(5, 3)}


def write_file(rows, path):
    """One table as a single Parquet file."""
    folder = tempfile.mkdtemp(prefix="agora-stream-file-")
    rows.coalesce(1).write.mode("append").parquet(os.path.join(folder, "t"))
    part = next(n for n in os.listdir(os.path.join(folder, "t")) if n.endswith(".parquet"))
    shutil.copyfile(os.path.join(folder, "t", part), path)


def test_a_replaced_file_is_counted_afresh(spark):
    folder = tempfile.mkdtemp(prefix="agora-stream-src-")
    likes = [(1, 1, 5), (2, 2, 5), (3, 2, 6)]
    path = os.path.join(folder, "question_likes.parquet")
    write_file(spark.createDataFrame(likes, TABLES["question_likes"].schema), path)
    assert as_set(SJ.stream_like_counts(spark, folder)) == {(5, 2), (6, 1)}
    write_file(spark.createDataFrame([*likes[1:], (4, 3, 7), (9, 3, 7)], TABLES["question_likes"].schema), path)
    assert as_set(SJ.stream_like_counts(spark, folder)) == {(5, 1), (6, 1), (7, 2)}


def test_many_batches_are_compacted(spark, data_root):
    likes = J.scan_question_likes(spark, f"{data_root}/sf0.001")
    src = split_into_files(likes, 20, order=[F.xxhash64("id")])
    out = tempfile.mkdtemp(prefix="agora-stream-out-", dir=spark.conf.get("spark.checkpoint.dir"))
    got = as_set(SJ.stream_follow_counts(spark, "", source=src + "/*", out=out, max_files_per_trigger=1))
    assert got == {tuple(r) for r in likes.dropDuplicates(["id"]).groupBy("question_id").count().collect()}
    assert len(BatchLog(spark, os.path.join(out, "counts"), SJ._COUNT_SCHEMA)._committed()) == 1


def test_question_stats_from_three_streams(spark, data_root):
    sf = f"{data_root}/sf0.001"
    tables = {"question_likes": 3, "question_follows": 1, "replies": 4}
    sources = {t: split_into_files(open_forum(spark, sf).raw(t), n, order=[F.xxhash64("id")]) for t, n in tables.items()}
    globs = {t: path + "/*" for t, path in sources.items()}
    out = tempfile.mkdtemp(prefix="agora-stream-out-", dir=spark.conf.get("spark.checkpoint.dir"))
    want = as_set(J.question_stats(spark, sf).select(*SJ.stream_question_stats(spark, sf, globs, out, 1).columns))
    assert as_set(SJ.stream_question_stats(spark, sf, globs, out, 1)) == want
    # Likes delivered again, under their own ids, change nothing.
    open_forum(spark, sf).raw("question_likes").limit(40).coalesce(1).write.parquet(os.path.join(sources["question_likes"], "part999"))
    assert as_set(SJ.stream_question_stats(spark, sf, globs, out, 1)) == want


def test_question_stats_count_marks_of_fixed_width(spark):
    # Made-up rows: a like that comes twice, a user who likes twice, likes without user or id, a reply to an unknown question.
    d = write_tables(spark, {
        "questions": [(7, "t", "b", 1), (7, "t", "b", 1), (8, "t", "b", None)],
        "question_likes": [(1, 5, 7), (1, 5, 7), (2, 5, 7), (3, None, 7), (None, 6, 7), (None, 6, 7), (4, 5, None)],
        "question_follows": [(1, 5, 7), (2, 6, 7)],
        "replies": [(1, 7, None, 5, "x"), (2, 7, 1, 5, "y"), (3, 9, None, 5, "z")],
    })
    assert as_set(SJ.stream_question_stats(spark, d)) == {(7, 1, 4, 2, 2, 2, 2, 1), (8, None, 0, 0, 0, 0, 0, 0)}
    # Every mark is shuffled and remembered, so none may hold a text.
    marks = SJ._marks(open_forum(spark, d).raw("question_likes"), "question_likes")
    assert {kind for _, kind in marks.dtypes} <= {"int", "bigint"}


def test_daily_likes_set_late_ones_aside(spark):
    def at(text):
        return datetime.fromisoformat(text)

    # Made-up times: the second like arrives exactly two days after its day.
    times = [
        (1, at("2024-05-01T23:59:59"), at("2024-05-02T00:00:00")), (2, at("2024-05-01T08:00:00"), at("2024-05-04T00:00:00")),
        (3, at("2024-05-01T08:00:00"), at("2024-05-04T00:00:01")), (4, None, at("2024-05-01T00:00:00")), (5, at("2024-05-02T01:00:00"), at("2024-05-02T00:00:00")),
        (9, at("2024-05-01T08:00:00"), at("2024-05-01T09:00:00")),
    ]
    d = write_tables(spark, {"question_likes": [(k, k, 7) for k in range(1, 6)]})
    table = spark.createDataFrame(times, times_of("question_likes").schema)
    table.where("id < 3").write.parquet(os.path.join(d, "like_times"))
    out = tempfile.mkdtemp(prefix="agora-stream-out-", dir=spark.conf.get("spark.checkpoint.dir"))
    assert as_set(SJ.stream_daily_likes(spark, d, out=out)) == {(7, date(2024, 5, 1), 2)}
    table.where("id > 1").write.mode("append").parquet(os.path.join(d, "like_times"))
    assert as_set(SJ.stream_daily_likes(spark, d, out=out)) == {(7, date(2024, 5, 1), 2), (7, date(2024, 5, 2), 1)}
    late = BatchLog(spark, os.path.join(out, "late"), times_of("question_likes").schema).read()
    assert [r.id for r in late.collect()] == [3]
