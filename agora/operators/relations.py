"""Navigation along foreign keys, answered for a whole set of rows at once.

Each operator takes a ``src`` frame of receiver rows and returns ``src_id``
(the receiver's id) followed by the target table's columns.  To-many steps
are inner joins, to-one steps left joins (a missing target becomes a row of
NULLs).  Passing the whole table is the analytics case; passing one row
answers for one record.

Duplicate follows and likes are legal and repeat in the output: there is no
``distinct`` and no semi join on the edge side.  Hot keys (a question with a
tenth of all likes, an author with thousands of questions) sit on the many
side of each join, where adaptive execution splits skewed partitions; it can
do so because neither side is already partitioned by the join key alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(src: DataFrame, key: str = "id") -> DataFrame:
    """Distinct receiver keys as ``src_id``."""
    # The hash adds nothing to the values, but keeps the distinct ids from being
    # partitioned by id alone, which would rule out splitting a hot id later.
    ids = src.select(F.col(key).alias("src_id"), F.xxhash64(key).alias("_hash")).where(F.col("src_id").isNotNull())
    return ids.distinct().select("src_id")


def to_many(src: DataFrame, target: DataFrame, target_fk: str) -> DataFrame:
    """Every target row whose ``target_fk`` is a receiver id."""
    return _keys(src).join(target, F.col("src_id") == target[target_fk]).select("src_id", *target.columns)


def to_one(src: DataFrame, src_fk: str, target: DataFrame) -> DataFrame:
    """For every receiver (distinct by id), the target rows whose id is its
    ``src_fk``; one row of NULLs when there is none.

    Receivers with a NULL key skip the join: they can match nothing, and
    shuffled on a NULL key they would all land in one partition (every
    top-level reply has a NULL parent)."""
    links = src.select(F.col("id").alias("src_id"), F.col(src_fk).alias("_fk"))
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in target.schema.fields]
    unlinked = links.where(F.col("_fk").isNull()).select("src_id", *nulls)
    linked = links.where(F.col("_fk").isNotNull()).join(target, F.col("_fk") == target["id"], "left")
    return linked.select("src_id", *target.columns).unionByName(unlinked)


def through_edges(src: DataFrame, edges: DataFrame, src_side: str, target_side: str, target: DataFrame) -> DataFrame:
    """Receivers to targets through an edge table: one row per edge whose
    both ends exist."""
    hop = _keys(src).join(
        edges.select(F.col(src_side).alias("_s"), F.col(target_side).alias("_t")), F.col("src_id") == F.col("_s")
    )
    return hop.join(target, F.col("_t") == target["id"]).select("src_id", *target.columns)


def edge_targets(edges: DataFrame, filter_side: str, value: int, target_side: str, target: DataFrame) -> DataFrame:
    """Target rows, one per edge, for the edges whose ``filter_side`` is
    ``value`` (followers of a question, questions a user likes, ...)."""
    picked = edges.where(F.col(filter_side) == F.lit(value)).select(F.col(target_side).alias("_t"))
    return picked.join(target, F.col("_t") == target["id"]).select(*target.columns)


# Single-record joins through follows and likes.
def followers_for_question(users: DataFrame, follows: DataFrame, question_id: int) -> DataFrame:
    return edge_targets(follows, "question_id", question_id, "user_id", users)


def likers_for_question(users: DataFrame, likes: DataFrame, question_id: int) -> DataFrame:
    return edge_targets(likes, "question_id", question_id, "user_id", users)


def followed_questions_for_user(questions: DataFrame, follows: DataFrame, user_id: int) -> DataFrame:
    return edge_targets(follows, "user_id", user_id, "question_id", questions)


def liked_questions_for_user(questions: DataFrame, likes: DataFrame, user_id: int) -> DataFrame:
    return edge_targets(likes, "user_id", user_id, "question_id", questions)


# Set-at-a-time navigation.
def user_authored_questions(users: DataFrame, questions: DataFrame) -> DataFrame:
    return to_many(users, questions, "user_id")


def user_authored_replies(users: DataFrame, replies: DataFrame) -> DataFrame:
    return to_many(users, replies, "user_id")


def question_replies(questions: DataFrame, replies: DataFrame) -> DataFrame:
    return to_many(questions, replies, "question_id")


def reply_children(replies: DataFrame) -> DataFrame:
    """Direct children only; a reply that is its own parent is its own child."""
    return to_many(replies, replies, "parent_id")


def question_author(questions: DataFrame, users: DataFrame) -> DataFrame:
    return to_one(questions, "user_id", users)


def reply_author(replies: DataFrame, users: DataFrame) -> DataFrame:
    return to_one(replies, "user_id", users)


def reply_question(replies: DataFrame, questions: DataFrame) -> DataFrame:
    return to_one(replies, "question_id", questions)


def reply_parent(replies: DataFrame) -> DataFrame:
    """The parent row; NULLs for a top-level reply or a missing parent."""
    return to_one(replies, "parent_id", replies)


def user_followed_questions(users: DataFrame, follows: DataFrame, questions: DataFrame) -> DataFrame:
    return through_edges(users, follows, "user_id", "question_id", questions)


def user_liked_questions(users: DataFrame, likes: DataFrame, questions: DataFrame) -> DataFrame:
    return through_edges(users, likes, "user_id", "question_id", questions)


def question_followers(questions: DataFrame, follows: DataFrame, users: DataFrame) -> DataFrame:
    return through_edges(questions, follows, "question_id", "user_id", users)


def question_likers(questions: DataFrame, likes: DataFrame, users: DataFrame) -> DataFrame:
    return through_edges(questions, likes, "question_id", "user_id", users)


# DuckDB statements stating each result over the raw tables.
_U = "(SELECT DISTINCT * FROM users)"
_Q = "(SELECT DISTINCT * FROM questions)"
_F = "(SELECT DISTINCT * FROM question_follows)"
_L = "(SELECT DISTINCT * FROM question_likes)"
_R = "(SELECT DISTINCT * FROM replies)"

FOLLOWERS_FOR_QUESTION_SQL = f"SELECT u.* FROM {_F} f JOIN {_U} u ON u.id = f.user_id WHERE f.question_id = 7"
LIKERS_FOR_QUESTION_SQL = f"SELECT u.* FROM {_L} l JOIN {_U} u ON u.id = l.user_id WHERE l.question_id = 7"
FOLLOWED_QUESTIONS_FOR_USER_SQL = f"SELECT q.* FROM {_F} f JOIN {_Q} q ON q.id = f.question_id WHERE f.user_id = 5"
LIKED_QUESTIONS_FOR_USER_SQL = f"SELECT q.* FROM {_L} l JOIN {_Q} q ON q.id = l.question_id WHERE l.user_id = 5"
USER_AUTHORED_QUESTIONS_SQL = (
    f"SELECT u.id AS src_id, q.* FROM (SELECT DISTINCT id FROM users) u JOIN {_Q} q ON q.user_id = u.id"
)
USER_AUTHORED_REPLIES_SQL = (
    f"SELECT u.id AS src_id, r.* FROM (SELECT DISTINCT id FROM users) u JOIN {_R} r ON r.user_id = u.id"
)
QUESTION_REPLIES_SQL = (
    f"SELECT q.id AS src_id, r.* FROM (SELECT DISTINCT id FROM questions) q JOIN {_R} r ON r.question_id = q.id"
)
REPLY_CHILDREN_SQL = (
    f"SELECT p.id AS src_id, c.* FROM (SELECT DISTINCT id FROM replies) p JOIN {_R} c ON c.parent_id = p.id"
)
QUESTION_AUTHOR_SQL = (
    f"SELECT q.id AS src_id, u.id, u.fname, u.lname FROM {_Q} q LEFT JOIN {_U} u ON u.id = q.user_id"
)
REPLY_AUTHOR_SQL = f"SELECT r.id AS src_id, u.id, u.fname, u.lname FROM {_R} r LEFT JOIN {_U} u ON u.id = r.user_id"
REPLY_QUESTION_SQL = (
    f"SELECT r.id AS src_id, q.id, q.title, q.body, q.user_id FROM {_R} r LEFT JOIN {_Q} q ON q.id = r.question_id"
)
REPLY_PARENT_SQL = (
    f"SELECT r.id AS src_id, p.id, p.question_id, p.parent_id, p.user_id, p.body "
    f"FROM {_R} r LEFT JOIN {_R} p ON p.id = r.parent_id"
)
USER_FOLLOWED_QUESTIONS_SQL = (
    f"SELECT u.id AS src_id, q.* FROM (SELECT DISTINCT id FROM users) u "
    f"JOIN {_F} f ON f.user_id = u.id JOIN {_Q} q ON q.id = f.question_id"
)
USER_LIKED_QUESTIONS_SQL = (
    f"SELECT u.id AS src_id, q.* FROM (SELECT DISTINCT id FROM users) u "
    f"JOIN {_L} l ON l.user_id = u.id JOIN {_Q} q ON q.id = l.question_id"
)
QUESTION_FOLLOWERS_SQL = (
    f"SELECT q.id AS src_id, u.id, u.fname, u.lname FROM (SELECT DISTINCT id FROM questions) q "
    f"JOIN {_F} f ON f.question_id = q.id JOIN {_U} u ON u.id = f.user_id"
)
QUESTION_LIKERS_SQL = (
    f"SELECT q.id AS src_id, u.id, u.fname, u.lname FROM (SELECT DISTINCT id FROM questions) q "
    f"JOIN {_L} l ON l.question_id = q.id JOIN {_U} u ON u.id = l.user_id"
)
