"""Whole jobs over one tables folder: ``job(spark, tables_dir, **args)``.

Each job opens the forum tables in ``tables_dir`` (de-duplicated where the
operator asks for distinct rows), runs one operator with its arguments and
returns the result DataFrame without acting on it.  The default arguments
are the ones the reports use: question 7 and user 5 are the forum's busiest,
author 3 its most prolific.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.references import in_parts
from agora.operators import engagement, influence, lookups, metrics, profiles, relations, search, similarity, sketches, threads, ties, timelines, validation
from agora.schema import TABLES, times_of
from agora.sources.snapshots import commit_table, snapshot_dir
from agora.sources.tables import open_forum, read_table, table_path


def user_average_karma(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = open_forum(spark, tables_dir)
    return metrics.user_average_karma(f.users, f.questions, f.likes)


def question_num_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = open_forum(spark, tables_dir)
    return metrics.question_num_likes(f.questions, f.likes)


def question_num_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = open_forum(spark, tables_dir)
    return metrics.question_num_follows(f.questions, f.follows)


def num_likes_for_question(spark: SparkSession, tables_dir: str, question_id: int = 7) -> DataFrame:
    f = open_forum(spark, tables_dir)
    questions = f.matching("questions", lambda rows: rows.where(F.col("id") == question_id))
    likes = f.matching("question_likes", lambda rows: rows.where(F.col("question_id") == question_id))
    return metrics.num_likes_for_question(questions, likes, question_id)


def most_liked_questions(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    f = open_forum(spark, tables_dir)
    return metrics.most_liked_questions(f.raw("questions"), f.likes, n)


def most_followed_questions(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    f = open_forum(spark, tables_dir)
    return metrics.most_followed_questions(f.raw("questions"), f.follows, n)


def most_replied_questions(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    f = open_forum(spark, tables_dir)
    return metrics.most_replied_questions(f.raw("questions"), f.replies, n)


def top_repliers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    f = open_forum(spark, tables_dir)
    return metrics.top_repliers(f.users, f.replies, n)


def top_karma_users(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    f = open_forum(spark, tables_dir)
    return metrics.top_karma_users(f.users, f.questions, f.likes, n)


def like_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = open_forum(spark, tables_dir)
    return metrics.like_count_histogram(f.questions, f.likes)


# Scans: every raw row, cast to the declared schema.
def scan_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_forum(spark, tables_dir).raw("users")


def scan_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_forum(spark, tables_dir).raw("questions")


def scan_question_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_forum(spark, tables_dir).raw("question_follows")


def scan_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_forum(spark, tables_dir).raw("replies")


def scan_question_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_forum(spark, tables_dir).raw("question_likes")


# Lookups.
def find_by_id(spark: SparkSession, tables_dir: str, id_value: object = 3) -> DataFrame:
    f = open_forum(spark, tables_dir)
    return f.matching("users", lambda rows: lookups.find_by_id(rows, TABLES["users"], id_value))


def where_equals(spark: SparkSession, tables_dir: str, conditions: dict | None = None) -> DataFrame:
    f = open_forum(spark, tables_dir)
    conds = conditions if conditions is not None else {"question_id": 7, "user_id": 5}
    return f.matching("question_likes", lambda rows: lookups.where_equals(rows, TABLES["question_likes"], conds))


def find_user_by_name(spark: SparkSession, tables_dir: str, fname: str = "Talia", lname: str = "Brennock") -> DataFrame:
    f = open_forum(spark, tables_dir)
    return lookups.find_user_by_name(f.users, TABLES["users"], fname, lname)


def find_by(spark: SparkSession, tables_dir: str, fname: str = "Talia", lname: str = "Brennock") -> DataFrame:
    f = open_forum(spark, tables_dir)
    return f.matching("users", lambda rows: lookups.find_by(rows, TABLES["users"], fname=fname, lname=lname))


def where_sql(spark: SparkSession, tables_dir: str, predicate: str = "parent_id IS NULL") -> DataFrame:
    f = open_forum(spark, tables_dir)
    return f.matching("replies", lambda rows: lookups.where_sql(rows, predicate))


def where_like(spark: SparkSession, tables_dir: str, pattern: str = "%who%") -> DataFrame:
    f = open_forum(spark, tables_dir)
    return f.matching("questions", lambda rows: lookups.where_like(rows, "title", pattern))


def questions_by_author(spark: SparkSession, tables_dir: str, author_id: int = 3) -> DataFrame:
    return open_forum(spark, tables_dir).matching("questions", lambda rows: lookups.questions_by_author(rows, author_id))


def replies_by_user(spark: SparkSession, tables_dir: str, user_id: int = 3) -> DataFrame:
    return open_forum(spark, tables_dir).matching("replies", lambda rows: lookups.replies_by_user(rows, user_id))


def replies_by_question(spark: SparkSession, tables_dir: str, question_id: int = 7) -> DataFrame:
    return open_forum(spark, tables_dir).matching("replies", lambda rows: lookups.replies_by_question(rows, question_id))


# Relationship joins.
def followers_for_question(spark: SparkSession, tables_dir: str, question_id: int = 7) -> DataFrame:
    f = open_forum(spark, tables_dir)
    follows = f.matching("question_follows", lambda rows: rows.where(F.col("question_id") == question_id))
    return relations.followers_for_question(f.users, follows, question_id)


def likers_for_question(spark: SparkSession, tables_dir: str, question_id: int = 7) -> DataFrame:
    f = open_forum(spark, tables_dir)
    likes = f.matching("question_likes", lambda rows: rows.where(F.col("question_id") == question_id))
    return relations.likers_for_question(f.users, likes, question_id)


def followed_questions_for_user(spark: SparkSession, tables_dir: str, user_id: int = 5) -> DataFrame:
    f = open_forum(spark, tables_dir)
    follows = f.matching("question_follows", lambda rows: rows.where(F.col("user_id") == user_id))
    return relations.followed_questions_for_user(f.questions, follows, user_id)


def liked_questions_for_user(spark: SparkSession, tables_dir: str, user_id: int = 5) -> DataFrame:
    f = open_forum(spark, tables_dir)
    likes = f.matching("question_likes", lambda rows: rows.where(F.col("user_id") == user_id))
    return relations.liked_questions_for_user(f.questions, likes, user_id)


def user_authored_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = open_forum(spark, tables_dir)
    return relations.user_authored_questions(f.users, f.questions)


def user_authored_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = open_forum(spark, tables_dir)
    return relations.user_authored_replies(f.users, f.replies)


def question_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = open_forum(spark, tables_dir)
    return relations.question_author(f.questions, f.users)


def question_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = open_forum(spark, tables_dir)
    return relations.question_replies(f.questions, f.replies)


def reply_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = open_forum(spark, tables_dir)
    return relations.reply_author(f.replies, f.users)


def reply_question(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = open_forum(spark, tables_dir)
    return relations.reply_question(f.replies, f.questions)


def reply_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relations.reply_parent(open_forum(spark, tables_dir).replies)


def reply_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relations.reply_children(open_forum(spark, tables_dir).replies)


def user_followed_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = open_forum(spark, tables_dir)
    return relations.user_followed_questions(f.users, f.follows, f.questions)


def user_liked_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = open_forum(spark, tables_dir)
    return relations.user_liked_questions(f.users, f.likes, f.questions)


def question_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = open_forum(spark, tables_dir)
    return relations.question_followers(f.questions, f.follows, f.users)


def question_likers(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = open_forum(spark, tables_dir)
    return relations.question_likers(f.questions, f.likes, f.users)


# Summaries and data-quality reports.
def question_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = open_forum(spark, tables_dir)
    return profiles.question_stats(f.questions, f.follows, f.replies, f.likes)


def question_engagement_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = open_forum(spark, tables_dir)
    return engagement.question_engagement_ranking(f.questions, f.likes, f.follows, f.replies)


def question_response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = open_forum(spark, tables_dir)
    times = [spark.read.parquet(table_path(tables_dir, name)).dropDuplicates(["id"]) for name in ("question_times", "reply_times")]
    return engagement.question_response_times(f.questions, f.replies, *times)


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = open_forum(spark, tables_dir)
    return profiles.user_activity(f.users, f.questions, f.follows, f.replies, f.likes)


def follower_like_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = open_forum(spark, tables_dir)
    return profiles.follower_like_overlap(f.questions, f.follows, f.likes)


def unanswered_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = open_forum(spark, tables_dir)
    return profiles.unanswered_questions(f.questions, f.replies)


def users_without_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = open_forum(spark, tables_dir)
    return profiles.users_without_questions(f.users, f.questions)


def repeated_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.repeated_pairs(open_forum(spark, tables_dir).likes, "num_likes")


def repeated_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.repeated_pairs(open_forum(spark, tables_dir).follows, "num_follows")


def self_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = open_forum(spark, tables_dir)
    return profiles.self_likes(f.questions, f.likes)


def repeated_user_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.repeated_user_names(open_forum(spark, tables_dir).users)


# Integrity checks over the raw tables.
def _raw(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    f = open_forum(spark, tables_dir)
    return {name: f.raw(name) for name in TABLES}


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.check_primary_keys(_raw(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.check_not_null(_raw(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.check_foreign_keys(_raw(spark, tables_dir))


def validate_forum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_forum(_raw(spark, tables_dir))


# Reply threads.
def reply_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.reply_roots(open_forum(spark, tables_dir).replies)


def reply_thread_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.reply_thread_sizes(open_forum(spark, tables_dir).replies)


def reply_thread_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.reply_thread_participants(open_forum(spark, tables_dir).replies)


def question_max_reply_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = open_forum(spark, tables_dir)
    return threads.question_max_reply_depth(f.questions, f.replies)


def reply_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.reply_cycles(open_forum(spark, tables_dir).replies)


def reply_ancestors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.reply_ancestors(open_forum(spark, tables_dir).replies)


def cross_question_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.cross_question_replies(open_forum(spark, tables_dir).replies)


def reply_thread_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.reply_thread_order(open_forum(spark, tables_dir).replies)


# Sketches.
def approx_distinct_likers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_likers(open_forum(spark, tables_dir).raw("question_likes"))


def approx_like_count_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = open_forum(spark, tables_dir)
    return sketches.approx_like_count_percentiles(f.questions, f.likes)


def approx_most_liked_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.heavy_hitter_questions(open_forum(spark, tables_dir).likes)


# Similarity.
def related_questions_by_likers(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    f = open_forum(spark, tables_dir)
    return similarity.related_by_likers(f.raw("questions"), f.raw("question_likes"), n)


def related_questions_by_followers(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The same ranking by shared followers."""
    f = open_forum(spark, tables_dir)
    related = similarity.related_by_likers(f.raw("questions"), f.raw("question_follows"), n)
    return related.withColumnRenamed("common_likers", "common_followers")


def user_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How influential every user is, by the influence of those who like their questions."""
    f = open_forum(spark, tables_dir)
    return influence.user_influence(f.raw("users"), f.questions, f.rows_by_id("question_likes"))


def user_core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How tightly every user is tied into the group of users who answer each other."""
    f = open_forum(spark, tables_dir)
    return ties.user_core_numbers(f.raw("users"), ties.user_ties(f.raw("users"), f.questions, f.replies))


def user_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All users divided into communities that mostly answer each other."""
    f = open_forum(spark, tables_dir)
    return ties.user_communities(f.raw("users"), ties.user_ties(f.raw("users"), f.questions, f.replies))


def _times(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """When the rows of ``table`` were created, once for each id."""
    spec = times_of(table)
    return in_parts(read_table(spark, table_path(tables_dir, spec.name), spec), "id").dropDuplicates(["id"])


def likes_at_reply_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many likes a question had when each of its replies came."""
    f = open_forum(spark, tables_dir)
    times = [_times(spark, tables_dir, t) for t in ("replies", "question_likes")]
    return timelines.likes_at_reply_time(f.replies, f.likes, *times)


def open_threads_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many reply threads were going on at the same time, for every hour."""
    roots = threads.reply_roots(open_forum(spark, tables_dir).replies)
    return timelines.open_threads_by_hour(roots, _times(spark, tables_dir, "replies"))


def user_sessions(spark: SparkSession, tables_dir: str, pause_minutes: int = 30) -> DataFrame:
    """Every visit of every user, with what was done in it."""
    f = open_forum(spark, tables_dir)
    kinds = {"num_questions": "questions", "num_follows": "question_follows", "num_likes": "question_likes", "num_replies": "replies"}
    return timelines.user_sessions({name: (f.rows_by_id(t), _times(spark, tables_dir, t)) for name, t in kinds.items()}, pause_minutes)


def question_search(spark: SparkSession, tables_dir: str, text: str = "Join TABLE error école", n: int = 10) -> DataFrame:
    """The questions that best match some search words.

    The index is written once for a state of the questions; later searches
    only read it."""
    f = open_forum(spark, tables_dir)
    folder = snapshot_dir(spark, "question_search", {"questions": f.raw("questions")})
    lengths = commit_table(search.question_lengths(f.questions), folder, "lengths")
    return search.search(commit_table(search.word_index(f.questions), folder, "words"), lengths, text, n)
