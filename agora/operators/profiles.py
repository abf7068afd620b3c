"""Per-question and per-user summaries and data-quality reports.

Summaries aggregate each edge table on its own key first and then join the
small per-key results, so every join is between frames hash-partitioned on
the same key and hot questions or users are absorbed by partial
aggregation.  Distinct-user counts shuffle on (question, user) pairs, which
spreads a hot question over all partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.metrics import edge_counts, karma_ratio


def _count_and_distinct(edges: DataFrame, key: str, who: str, n_name: str, d_name: str) -> DataFrame:
    return edges.groupBy(key).agg(
        F.count(F.lit(1)).alias(n_name), F.countDistinct(who).alias(d_name)
    )


def question_stats(questions: DataFrame, follows: DataFrame, replies: DataFrame, likes: DataFrame) -> DataFrame:
    """One row per question: author, like/follow counts with distinct users,
    replies at any depth and top-level replies.  Counts are 0, never NULL."""
    lk = _count_and_distinct(likes, "question_id", "user_id", "num_likes", "distinct_likers")
    fl = _count_and_distinct(follows, "question_id", "user_id", "num_follows", "distinct_followers")
    rp = replies.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("num_replies"),
        F.count(F.when(F.col("parent_id").isNull(), 1)).alias("num_top_level"),
    )
    base = questions.select(F.col("id").alias("question_id"), "user_id")
    out = base.join(lk, "question_id", "left").join(fl, "question_id", "left").join(rp, "question_id", "left")
    counts = ["num_likes", "distinct_likers", "num_follows", "distinct_followers", "num_replies", "num_top_level"]
    return out.select(
        "question_id", "user_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def user_activity(
    users: DataFrame, questions: DataFrame, follows: DataFrame, replies: DataFrame, likes: DataFrame
) -> DataFrame:
    """One row per user id: questions asked, replies written, likes and
    follows given, likes received and karma."""
    ids = users.select(F.col("id").alias("user_id")).distinct()
    received = edge_counts(likes, "question_id", "_n").withColumnRenamed("question_id", "id")
    asked = (
        questions.select("id", "user_id")
        .join(received, "id", "left")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("questions_asked"), F.sum("_n").alias("likes_received"))
    )
    written = edge_counts(replies, "user_id", "replies_written")
    liked = edge_counts(likes, "user_id", "likes_given")
    followed = edge_counts(follows, "user_id", "follows_given")
    out = (
        ids.join(asked, "user_id", "left")
        .join(written, "user_id", "left")
        .join(liked, "user_id", "left")
        .join(followed, "user_id", "left")
    )
    counts = ["questions_asked", "replies_written", "likes_given", "follows_given", "likes_received"]
    filled = out.select("user_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    return filled.withColumn("avg_karma", karma_ratio())


def follower_like_overlap(questions: DataFrame, follows: DataFrame, likes: DataFrame) -> DataFrame:
    """Distinct followers, distinct likers and users doing both, per question."""
    pairs = (
        follows.select("question_id", "user_id", F.lit(1).alias("f"), F.lit(0).alias("l"))
        .unionByName(likes.select("question_id", "user_id", F.lit(0).alias("f"), F.lit(1).alias("l")))
        .groupBy("question_id", "user_id")
        .agg(F.max("f").alias("f"), F.max("l").alias("l"))
    )
    per_q = pairs.groupBy("question_id").agg(
        F.sum("f").alias("followers"), F.sum("l").alias("likers"), F.sum(F.col("f") * F.col("l")).alias("both")
    )
    base = questions.select(F.col("id").alias("question_id"))
    return base.join(per_q, "question_id", "left").select(
        "question_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("followers", "likers", "both")]
    )


def unanswered_questions(questions: DataFrame, replies: DataFrame) -> DataFrame:
    """Questions no reply points at.  The anti join probes distinct replied
    question ids, computed with partial aggregation, not every reply."""
    replied = replies.select(F.col("question_id").alias("id")).distinct()
    return questions.join(replied, "id", "left_anti")


def users_without_questions(users: DataFrame, questions: DataFrame) -> DataFrame:
    authors = questions.select(F.col("user_id").alias("id")).distinct()
    return users.join(authors, "id", "left_anti")


def repeated_pairs(edges: DataFrame, count_name: str) -> DataFrame:
    """(user, question) pairs held by two or more edge rows."""
    return (
        edges.groupBy("user_id", "question_id")
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) >= 2)
    )


def self_likes(questions: DataFrame, likes: DataFrame) -> DataFrame:
    """Likes on the liker's own question.  Joining on (question, user) pairs
    keeps a hot question spread over many partitions."""
    own = questions.select(F.col("id").alias("question_id"), "user_id")
    return likes.join(own, ["question_id", "user_id"], "left_semi").select("id", "user_id", "question_id")


def repeated_user_names(users: DataFrame) -> DataFrame:
    """Exact (fname, lname) pairs shared by two or more user ids."""
    return (
        users.where(F.col("fname").isNotNull() & F.col("lname").isNotNull())
        .groupBy("fname", "lname")
        .agg(F.countDistinct("id").alias("num_users"), F.min("id").alias("first_id"))
        .where(F.col("num_users") >= 2)
    )


QUESTION_STATS_SQL = """
WITH q AS (SELECT DISTINCT * FROM questions),
     l AS (SELECT DISTINCT * FROM question_likes),
     f AS (SELECT DISTINCT * FROM question_follows),
     r AS (SELECT DISTINCT * FROM replies)
SELECT q.id AS question_id, q.user_id,
  (SELECT COUNT(*) FROM l WHERE l.question_id = q.id) AS num_likes,
  (SELECT COUNT(DISTINCT l.user_id) FROM l WHERE l.question_id = q.id) AS distinct_likers,
  (SELECT COUNT(*) FROM f WHERE f.question_id = q.id) AS num_follows,
  (SELECT COUNT(DISTINCT f.user_id) FROM f WHERE f.question_id = q.id) AS distinct_followers,
  (SELECT COUNT(*) FROM r WHERE r.question_id = q.id) AS num_replies,
  (SELECT COUNT(*) FROM r WHERE r.question_id = q.id AND r.parent_id IS NULL) AS num_top_level
FROM q
"""

USER_ACTIVITY_SQL = """
WITH u AS (SELECT DISTINCT id FROM users),
     q AS (SELECT DISTINCT * FROM questions),
     l AS (SELECT DISTINCT * FROM question_likes),
     f AS (SELECT DISTINCT * FROM question_follows),
     r AS (SELECT DISTINCT * FROM replies),
     base AS (
       SELECT u.id AS user_id,
         (SELECT COUNT(*) FROM q WHERE q.user_id = u.id) AS questions_asked,
         (SELECT COUNT(*) FROM r WHERE r.user_id = u.id) AS replies_written,
         (SELECT COUNT(*) FROM l WHERE l.user_id = u.id) AS likes_given,
         (SELECT COUNT(*) FROM f WHERE f.user_id = u.id) AS follows_given,
         (SELECT COUNT(*) FROM l JOIN q ON q.id = l.question_id WHERE q.user_id = u.id) AS likes_received
       FROM u)
SELECT *, CAST(likes_received AS DOUBLE) / NULLIF(questions_asked, 0) AS avg_karma FROM base
"""

FOLLOWER_LIKE_OVERLAP_SQL = """
WITH q AS (SELECT DISTINCT id FROM questions),
     f AS (SELECT DISTINCT question_id, user_id FROM question_follows),
     l AS (SELECT DISTINCT question_id, user_id FROM question_likes)
SELECT q.id AS question_id,
  (SELECT COUNT(*) FROM f WHERE f.question_id = q.id) AS followers,
  (SELECT COUNT(*) FROM l WHERE l.question_id = q.id) AS likers,
  (SELECT COUNT(*) FROM f JOIN l USING (question_id, user_id) WHERE f.question_id = q.id) AS both
FROM q
"""

UNANSWERED_QUESTIONS_SQL = """
SELECT DISTINCT * FROM questions q
WHERE NOT EXISTS (SELECT 1 FROM replies r WHERE r.question_id = q.id)
"""

USERS_WITHOUT_QUESTIONS_SQL = """
SELECT DISTINCT * FROM users u
WHERE NOT EXISTS (SELECT 1 FROM questions q WHERE q.user_id = u.id)
"""

REPEATED_LIKES_SQL = """
SELECT user_id, question_id, COUNT(*) AS num_likes
FROM (SELECT DISTINCT * FROM question_likes) GROUP BY user_id, question_id HAVING COUNT(*) >= 2
"""

REPEATED_FOLLOWS_SQL = """
SELECT user_id, question_id, COUNT(*) AS num_follows
FROM (SELECT DISTINCT * FROM question_follows) GROUP BY user_id, question_id HAVING COUNT(*) >= 2
"""

SELF_LIKES_SQL = """
SELECT DISTINCT l.id, l.user_id, l.question_id FROM question_likes l
WHERE EXISTS (SELECT 1 FROM questions q WHERE q.id = l.question_id AND q.user_id = l.user_id)
"""

REPEATED_USER_NAMES_SQL = """
SELECT fname, lname, COUNT(DISTINCT id) AS num_users, MIN(id) AS first_id
FROM users WHERE fname IS NOT NULL AND lname IS NOT NULL
GROUP BY fname, lname HAVING COUNT(DISTINCT id) >= 2
"""
