"""Summaries, reports, saves and running counts against results worked out by
hand, and hot keys that must be split."""

import pytest

from agora.plans import forum_jobs as J
from agora.plans import save_jobs as S
from agora.streaming import jobs as SJ
from tests.conftest import write_tables

# Made-up rows with repeated rows, questions and users without anything, and
# references to users 98 and 99, questions 66 and 77 and reply 50, which do not
# exist.
ROWS = {
    "users": [(1, "Ana", "Ito"), (2, "Bo", "Lim"), (3, "Ana", "Ito"), (4, "Di", "Roy"), (4, "Di", "Roy")],
    "questions": [(1, "a", "x", 1), (2, "b", "x", 1), (3, "c", "x", 2), (3, "c", "x", 2), (4, "d", "x", 99)],
    "question_follows": [(1, 1, 3), (1, 1, 3), (2, 2, 3), (3, 2, 3), (4, 3, 1), (5, 4, 77)],
    "question_likes": [(1, 1, 1), (2, 2, 1), (2, 2, 1), (3, 2, 1), (4, 3, 3), (5, 2, 3), (6, 98, 2)],
    "replies": [
        (1, 1, None, 2, "r"), (2, 1, 1, 3, "r"), (3, 1, 50, 2, "r"), (4, 3, None, 1, "r"), (4, 3, None, 1, "r"), (5, 66, None, 4, "r"),
    ],
    "question_saves": [
        (1, 1, "new", "y", 2), (2, None, "added", "z", 1), (3, None, "no author", "z", 99), (4, 2, None, "z", 1), (5, 77, "t", "b", 1),
    ],
}


@pytest.fixture(scope="module")
def forum(spark):
    return write_tables(spark, ROWS)


@pytest.mark.parametrize(
    "job, expected",
    [
        (J.question_num_follows, [(1, 1), (2, 0), (3, 3), (4, 0)]),
        # Author, likes, likers, follows, followers, replies, top-level replies.
        (J.question_stats, [(1, 1, 3, 2, 1, 1, 3, 1), (2, 1, 1, 1, 0, 0, 0, 0), (3, 2, 2, 2, 3, 2, 1, 1), (4, 99, 0, 0, 0, 0, 0, 0)]),
        # Questions, replies, likes and follows given, likes received, karma.
        (J.user_activity, [(1, 2, 1, 1, 1, 4, 2.0), (2, 1, 2, 3, 2, 2, 2.0), (3, 0, 1, 1, 1, 0, None), (4, 0, 1, 0, 1, 0, None)]),
        (J.follower_like_overlap, [(1, 1, 2, 0), (2, 0, 1, 0), (3, 2, 2, 1), (4, 0, 0, 0)]),
        (J.unanswered_questions, [(2, "b", "x", 1), (4, "d", "x", 99)]),
        (J.users_without_questions, [(3, "Ana", "Ito"), (4, "Di", "Roy")]),
        (J.repeated_likes, [(2, 1, 2)]),
        (J.repeated_follows, [(2, 3, 2)]),
        (J.self_likes, [(1, 1, 1), (5, 2, 3)]),
        (J.repeated_user_names, [("Ana", "Ito", 2, 1)]),
        (J.scan_question_follows, ROWS["question_follows"]),
        (S.save_questions, [(1, "new", "y", 2), (2, "b", "x", 1), (3, "c", "x", 2), (5, "added", "z", 1)]),
        (SJ.stream_follow_counts, [(1, 1), (3, 3), (77, 1)]),
        (SJ.stream_most_liked, [(1, 1, 3), (2, 3, 2), (3, 2, 1)]),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_results_worked_out_by_hand(spark, forum, job, expected):
    assert sorted(tuple(r) for r in job(spark, forum).collect()) == expected


def test_most_replied_questions(spark, forum):
    assert [r.id for r in J.most_replied_questions(spark, forum).orderBy("rank").collect()] == [1, 3]


@pytest.fixture(scope="module")
def crowded(spark):
    """Made-up tables in which question 7 and user 3 hold half of all rows."""
    edges = [(k, 3 if k % 4 == 0 else k % 900 + 1, 7 if k % 4 < 2 else k % 900 + 1) for k in range(12_000)]
    return write_tables(
        spark,
        {
            "users": [(k, f"f{k}", "n") for k in range(1, 901)],
            "questions": [(k, f"t{k}", "b", 3 if k % 2 else k) for k in range(1, 901)],
            "question_follows": edges,
            "question_likes": edges,
            "replies": [(k, q, None, u, "r") for k, u, q in edges],
        },
        files_per_table=4,
    )


@pytest.mark.parametrize(
    "job",
    [
        J.question_likers, J.question_followers, J.question_replies, J.reply_question,
        J.user_liked_questions, J.user_followed_questions, J.user_authored_replies, J.user_authored_questions,
        J.question_author, J.reply_author,
    ],
    ids=lambda job: job.__name__,
)
def test_hot_keys_are_split(spark, crowded, job):
    lowered = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {name: spark.conf.get(name, None) for name in lowered}
    try:
        for name, value in lowered.items():
            spark.conf.set(name, value)
        rows = job(spark, crowded)
        rows.collect()
        assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
