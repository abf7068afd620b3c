"""How much attention questions draw, and how soon they are answered."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.ranking import number_rows
from agora.operators.metrics import edge_counts

PARTS = 16


def question_engagement_ranking(questions: DataFrame, likes: DataFrame, follows: DataFrame, replies: DataFrame) -> DataFrame:
    """All questions by their likes, follows and replies together, then by id.

    Ranks are given in parallel over ranges of the order."""
    counts = {"num_likes": likes, "num_follows": follows, "num_replies": replies}
    ids = questions.select(F.col("id").alias("question_id"))
    counted = reduce(lambda q, c: q.join(edge_counts(counts[c], "question_id", c), "question_id", "left"), counts, ids).fillna(0, list(counts))
    ranked = number_rows(counted.withColumn("engagement", reduce(lambda a, b: a + b, map(F.col, counts))), [F.desc("engagement"), F.asc("question_id")])
    return ranked.select(F.col("rank").cast("bigint"), "question_id", *counts, "engagement")


def question_response_times(questions: DataFrame, replies: DataFrame, question_times: DataFrame, reply_times: DataFrame) -> DataFrame:
    """Per question, the first reply by someone other than its author and the
    seconds until then; NULLs where there is none.

    Times come as ``id, created_at``.  Replies dated before their question
    answer nothing.  The replies of each question are dealt to ``PARTS`` parts,
    each with a copy of the question; the earliest answer of each part leaves
    it, so those of a question with very many replies are spread over tasks."""
    asked = questions.select(F.col("id").alias("question_id"), F.col("user_id").alias("author"))
    asked = asked.join(question_times.select(F.col("id").alias("question_id"), F.col("created_at").alias("asked_at")), "question_id")
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    written = replies.select("id", "question_id", "user_id").join(reply_times.select("id", "created_at"), "id").withColumn("part", F.pmod(F.hash("id"), F.lit(PARTS)))
    answers = written.join(asked, ["question_id", "part"]).where((F.col("user_id") != F.col("author")) & (F.col("created_at") >= F.col("asked_at")))
    of_part = answers.groupBy("question_id", "part", "asked_at").agg(F.min(F.struct("created_at", "id")).alias("first"))
    first = of_part.groupBy("question_id", "asked_at").agg(F.min("first").alias("first"))
    seconds = F.timestamp_diff("MICROSECOND", F.col("asked_at"), F.col("first.created_at")) / 1e6
    timed = first.select("question_id", F.col("first.id").alias("first_reply_id"), seconds.alias("wait_seconds"))
    return questions.select(F.col("id").alias("question_id")).join(timed, "question_id", "left")


QUESTION_ENGAGEMENT_RANKING_SQL = """
WITH c AS (
  SELECT q.id AS question_id,
    (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM question_likes) l WHERE l.question_id = q.id) AS num_likes,
    (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM question_follows) f WHERE f.question_id = q.id) AS num_follows,
    (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM replies) r WHERE r.question_id = q.id) AS num_replies
  FROM (SELECT DISTINCT id FROM questions) q
)
SELECT ROW_NUMBER() OVER (ORDER BY num_likes + num_follows + num_replies DESC, question_id) AS rank, *,
  num_likes + num_follows + num_replies AS engagement
FROM c
"""

QUESTION_RESPONSE_TIMES_SQL = """
WITH a AS (
  SELECT q.id AS question_id, r.id, rt.created_at, EPOCH(rt.created_at) - EPOCH(qt.created_at) AS wait
  FROM (SELECT DISTINCT * FROM questions) q
  JOIN (SELECT DISTINCT id, created_at FROM question_times) qt ON qt.id = q.id
  JOIN (SELECT DISTINCT * FROM replies) r ON r.question_id = q.id AND r.user_id <> q.user_id
  JOIN (SELECT DISTINCT id, created_at FROM reply_times) rt ON rt.id = r.id AND rt.created_at >= qt.created_at
),
w AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY question_id ORDER BY created_at, id) AS k FROM a)
SELECT q.id AS question_id, w.id AS first_reply_id, w.wait AS wait_seconds
FROM (SELECT DISTINCT id FROM questions) q LEFT JOIN w ON w.question_id = q.id AND w.k = 1
"""
