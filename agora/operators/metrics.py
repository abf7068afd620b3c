"""Counts, karma and rankings over the follow and like edges.

Every metric first counts edges per question (or per user) and only then
joins: Spark's partial aggregation collapses a hot question's likes on the
map side, so a question holding a tenth of all likes never becomes one huge
shuffle partition.

Inputs are de-duplicated frames (``Forum.rows``): ids are unique in
questions, follows, likes and replies, while a users id may carry several
differently named rows, so user ids are made distinct where they are keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.ranking import top_n


def edge_counts(edges: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per value of ``key``: ``(key, name)``."""
    return edges.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def counts_per_question(questions: DataFrame, edges: DataFrame, name: str) -> DataFrame:
    """Edge count for every question, 0 when it has none; edges of unknown
    questions are dropped.  Returns ``(question_id, name)``."""
    counts = edge_counts(edges, "question_id", name)
    q = questions.select(F.col("id").alias("question_id"))
    return q.join(counts, "question_id", "left").select(
        "question_id", F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    )


def question_num_likes(questions: DataFrame, likes: DataFrame) -> DataFrame:
    return counts_per_question(questions, likes, "num_likes")


def question_num_follows(questions: DataFrame, follows: DataFrame) -> DataFrame:
    return counts_per_question(questions, follows, "num_follows")


def num_likes_for_question(questions: DataFrame, likes: DataFrame, question_id: int) -> DataFrame:
    """One row ``(num_likes)``: likes of one question, 0 if it is unliked or
    unknown."""
    known = questions.where(F.col("id") == F.lit(question_id)).select(F.col("id").alias("question_id"))
    hits = likes.where(F.col("question_id") == F.lit(question_id)).join(known, "question_id", "left_semi")
    return hits.agg(F.count(F.lit(1)).cast("bigint").alias("num_likes"))


def author_karma(questions: DataFrame, likes: DataFrame) -> DataFrame:
    """Per author with questions: ``(user_id, questions_asked, likes_received)``."""
    counts = edge_counts(likes, "question_id", "num_likes").withColumnRenamed("question_id", "id")
    return (
        questions.select("id", "user_id")
        .join(counts, "id", "left")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("questions_asked"),
            F.coalesce(F.sum("num_likes"), F.lit(0)).cast("bigint").alias("likes_received"),
        )
    )


def karma_ratio(likes_received: str = "likes_received", asked: str = "questions_asked"):
    return F.try_divide(F.col(likes_received).cast("double"), F.col(asked).cast("double"))


def user_average_karma(users: DataFrame, questions: DataFrame, likes: DataFrame) -> DataFrame:
    """Average likes per authored question for every user; NULL without
    questions, 0.0 with only unliked ones.  ``(user_id, avg_karma)``."""
    ids = users.select(F.col("id").alias("user_id")).distinct()
    return ids.join(author_karma(questions, likes), "user_id", "left").select(
        "user_id", karma_ratio().alias("avg_karma")
    )


def top_karma_users(users: DataFrame, questions: DataFrame, likes: DataFrame, n: int) -> DataFrame:
    """The n users with the highest karma, users without questions left out.

    Karma is ordered as the exact fraction likes/questions: two different
    fractions with denominators below 10**9 differ by more than 10**-18, so
    ``floor(likes * 10**18 / questions)`` in 38-digit decimals orders them
    exactly where a rounded double could tie."""
    ids = users.select(F.col("id").alias("user_id")).distinct()
    k = author_karma(questions, likes).join(ids, "user_id", "left_semi")
    scaled = F.col("likes_received").cast("decimal(38,0)") * F.lit(10**18).cast("decimal(38,0)")
    keyed = k.withColumn("_key", F.floor(scaled / F.col("questions_asked").cast("decimal(38,0)")))
    ranked = top_n(keyed, [F.desc("_key"), F.asc("user_id")], n)
    return ranked.select(
        "rank", "user_id", karma_ratio().alias("avg_karma"), F.col("questions_asked").cast("bigint")
    )


def most_counted_questions(questions: DataFrame, edges: DataFrame, n: int, count_name: str) -> DataFrame:
    """Top n questions by edge count (descending, then id ascending).  Only
    questions with at least one edge and present in ``questions`` rank.
    Returns ``rank`` followed by the question columns and the count.

    Only ids and counts are ranked; texts are fetched for the winners alone,
    so ``questions`` may hold repeated rows."""
    counts = edge_counts(edges, "question_id", count_name).withColumnRenamed("question_id", "id")
    ranked = top_n(counts.join(questions.select("id"), "id", "left_semi"), [F.desc(count_name), F.asc("id")], n)
    winners = questions.join(ranked, "id").dropDuplicates(["id"])
    return winners.select("rank", "id", "title", "body", "user_id", count_name)


def most_liked_questions(questions: DataFrame, likes: DataFrame, n: int) -> DataFrame:
    return most_counted_questions(questions, likes, n, "num_likes").drop("num_likes")


def most_followed_questions(questions: DataFrame, follows: DataFrame, n: int) -> DataFrame:
    return most_counted_questions(questions, follows, n, "num_follows").drop("num_follows")


def most_replied_questions(questions: DataFrame, replies: DataFrame, n: int) -> DataFrame:
    return most_counted_questions(questions, replies, n, "num_replies").withColumn(
        "num_replies", F.col("num_replies").cast("bigint")
    )


def top_repliers(users: DataFrame, replies: DataFrame, n: int) -> DataFrame:
    """Users by number of replies written, any question or depth."""
    counts = edge_counts(replies, "user_id", "num_replies")
    ids = users.select(F.col("id").alias("user_id")).distinct()
    known = counts.join(ids, "user_id", "left_semi")
    ranked = top_n(known, [F.desc("num_replies"), F.asc("user_id")], n)
    return ranked.select("rank", "user_id", F.col("num_replies").cast("bigint"))


def like_count_histogram(questions: DataFrame, likes: DataFrame) -> DataFrame:
    """How many questions have each like count, zero included."""
    return (
        question_num_likes(questions, likes)
        .groupBy("num_likes")
        .agg(F.count(F.lit(1)).cast("bigint").alias("num_questions"))
    )


# Karma for every user, as DuckDB SQL over the raw tables: the statement the
# tests compare ``user_average_karma`` with.  Likes are counted per question
# in a correlated subquery, a different shape from the Spark plan.
USER_AVERAGE_KARMA_SQL = """
WITH q AS (SELECT DISTINCT * FROM questions),
     l AS (SELECT DISTINCT * FROM question_likes),
     per_q AS (
       SELECT q.id, q.user_id,
              (SELECT COUNT(*) FROM l WHERE l.question_id = q.id) AS n
       FROM q)
SELECT u.id AS user_id,
       CAST(SUM(per_q.n) AS DOUBLE) / NULLIF(COUNT(per_q.id), 0) AS avg_karma
FROM (SELECT DISTINCT id FROM users WHERE id IS NOT NULL) u
LEFT JOIN per_q ON per_q.user_id = u.id
GROUP BY u.id
"""

QUESTION_NUM_LIKES_SQL = """
SELECT q.id AS question_id,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM question_likes) l WHERE l.question_id = q.id) AS num_likes
FROM (SELECT DISTINCT id FROM questions) q
"""

QUESTION_NUM_FOLLOWS_SQL = """
SELECT q.id AS question_id,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM question_follows) f WHERE f.question_id = q.id) AS num_follows
FROM (SELECT DISTINCT id FROM questions) q
"""

NUM_LIKES_FOR_QUESTION_SQL = """
SELECT COUNT(*) AS num_likes FROM (SELECT DISTINCT * FROM question_likes) l
WHERE l.question_id = 7 AND EXISTS (SELECT 1 FROM questions q WHERE q.id = 7)
"""

_TOP_QUESTIONS_SQL = """
WITH c AS (SELECT question_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM {edges}) GROUP BY question_id),
     ranked AS (
       SELECT ROW_NUMBER() OVER (ORDER BY c.n DESC, q.id) AS rank, q.*, c.n
       FROM (SELECT DISTINCT * FROM questions) q JOIN c ON c.question_id = q.id)
SELECT rank, id, title, body, user_id{extra} FROM ranked WHERE rank <= 10
"""
MOST_LIKED_QUESTIONS_SQL = _TOP_QUESTIONS_SQL.format(edges="question_likes", extra="")
MOST_FOLLOWED_QUESTIONS_SQL = _TOP_QUESTIONS_SQL.format(edges="question_follows", extra="")
MOST_REPLIED_QUESTIONS_SQL = _TOP_QUESTIONS_SQL.format(edges="replies", extra=", n AS num_replies")

TOP_REPLIERS_SQL = """
WITH c AS (SELECT user_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM replies) GROUP BY user_id),
     ranked AS (
       SELECT ROW_NUMBER() OVER (ORDER BY n DESC, user_id) AS rank, user_id, n AS num_replies
       FROM c WHERE user_id IN (SELECT id FROM users))
SELECT * FROM ranked WHERE rank <= 10
"""

TOP_KARMA_USERS_SQL = """
WITH q AS (SELECT DISTINCT * FROM questions),
     l AS (SELECT DISTINCT * FROM question_likes),
     k AS (
       SELECT q.user_id, COUNT(*) AS asked,
              SUM((SELECT COUNT(*) FROM l WHERE l.question_id = q.id)) AS got
       FROM q WHERE q.user_id IN (SELECT id FROM users) GROUP BY q.user_id),
     ranked AS (
       SELECT ROW_NUMBER() OVER (ORDER BY CAST(got AS DECIMAL(38,0)) * 1000000000000000000 // asked DESC, user_id)
                AS rank,
              user_id, CAST(got AS DOUBLE) / asked AS avg_karma, asked AS questions_asked
       FROM k)
SELECT * FROM ranked WHERE rank <= 10
"""

LIKE_COUNT_HISTOGRAM_SQL = """
WITH c AS (
  SELECT q.id, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM question_likes) l WHERE l.question_id = q.id) AS n
  FROM (SELECT DISTINCT id FROM questions) q)
SELECT n AS num_likes, COUNT(*) AS num_questions FROM c GROUP BY n
"""
