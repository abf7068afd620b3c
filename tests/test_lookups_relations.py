"""Lookups, filters and relationship joins on hand-built tables."""

import pytest

from agora.operators import lookups
from agora.plans import forum_jobs as J
from agora.schema import TABLES
from agora.sources.tables import open_forum


def ids(df, col="id"):
    return sorted(r[col] for r in df.collect())


def links(df):
    return sorted((r.src_id, r.id) for r in df.collect())


def test_navigation(spark, seed):
    assert links(J.user_authored_questions(spark, seed)) == [(10, 21), (12, 20), (12, 24), (15, 25)]
    assert links(J.user_authored_replies(spark, seed)) == [(10, 30), (10, 33), (11, 34), (15, 31)]
    assert links(J.question_replies(spark, seed)) == [(20, 34), (24, 30), (24, 31), (24, 33)]
    assert links(J.question_followers(spark, seed)) == [(20, 10), (20, 11), (21, 12), (24, 10), (24, 15)]
    assert links(J.user_followed_questions(spark, seed)) == [(10, 20), (10, 24), (11, 20), (12, 21), (15, 24)]
    assert links(J.question_likers(spark, seed)) == [(21, 11), (21, 15), (25, 10), (25, 11), (25, 12)]
    assert links(J.user_liked_questions(spark, seed)) == [(10, 25), (11, 21), (11, 25), (12, 25), (15, 21)]
    assert links(J.question_author(spark, seed)) == [(20, 12), (21, 10), (24, 12), (25, 15)]
    assert links(J.reply_author(spark, seed)) == [(30, 10), (31, 15), (33, 10), (34, 11)]
    assert links(J.reply_question(spark, seed)) == [(30, 24), (31, 24), (33, 24), (34, 20)]
    assert {r.src_id: r.id for r in J.reply_parent(spark, seed).collect()} == {30: None, 31: 30, 33: 31, 34: None}
    assert links(J.reply_children(spark, seed)) == [(30, 31), (31, 33)]


def test_summaries(spark, seed):
    stats = {r.question_id if "question_id" in r else r.id: r for r in J.question_stats(spark, seed).collect()}
    assert stats[25].num_likes == 3 and stats[20].num_likes == 0 and stats[24].num_replies == 3
    assert ids(J.questions_by_author(spark, seed, author_id=12)) == [20, 24]
    assert ids(J.replies_by_user(spark, seed, user_id=10)) == [30, 33]
    assert ids(J.replies_by_question(spark, seed, question_id=24)) == [30, 31, 33]
    assert ids(J.followed_questions_for_user(spark, seed, user_id=10)) == [20, 24]
    assert [r.id for r in J.unanswered_questions(spark, seed).select(*J.unanswered_questions(spark, seed).columns[:1]).toDF("id").orderBy("id").collect()] == [21, 25]


def test_filters_reach_the_scan(spark, seed):
    for df in (
        J.questions_by_author(spark, seed), J.replies_by_user(spark, seed), J.replies_by_question(spark, seed), J.where_equals(spark, seed),
        J.where_sql(spark, seed), J.likers_for_question(spark, seed), J.liked_questions_for_user(spark, seed), J.num_likes_for_question(spark, seed),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PushedFilters: [Is" in plan and "_id)" in plan.split("PushedFilters: [", 1)[1]


def test_any_report_length_has_one_plan(spark, seed):
    for n in (3, 100_000, 100_001):
        assert [r.id for r in J.most_liked_questions(spark, seed, n=n).orderBy("rank").collect()] == [25, 21]


def test_duplicate_edges_repeat(spark, edge):
    assert ids(J.likers_for_question(spark, edge, question_id=1)) == [2, 2, 3]
    assert ids(J.followers_for_question(spark, edge, question_id=3)) == [4, 4]
    assert ids(J.liked_questions_for_user(spark, edge, user_id=2)) == [1, 1]


def test_children_are_direct_only(spark, edge):
    children = J.reply_children(spark, edge).collect()
    by_parent = {}
    for r in children:
        by_parent.setdefault(r.src_id, []).append(r.id)
    assert sorted(by_parent[1]) == [2, 3] and by_parent[5] == [6]


def test_parent_and_children_are_inverse(spark, data_root):
    sf = f"{data_root}/sf0.01"
    parents = {(r.id, r.src_id) for r in J.reply_parent(spark, sf).where("id IS NOT NULL").collect()}
    children = {(r.src_id, r.id) for r in J.reply_children(spark, sf).collect()}
    assert parents == children


def test_name_lookups(spark, edge):
    assert ids(J.find_user_by_name(spark, edge, fname="Ana", lname="Ito")) == [1]
    assert ids(J.find_by(spark, edge, fname="Ana", lname="Ito")) == [1, 3]


def test_null_equality_and_sql_predicate(spark, edge):
    f = open_forum(spark, edge)
    assert lookups.where_equals(f.replies, TABLES["replies"], {"parent_id": None}).count() == 0
    assert ids(J.where_sql(spark, edge, predicate="parent_id IS NULL")) == [1, 5]


def test_like_folds_ascii_only(spark, edge):
    assert ids(J.where_like(spark, edge, pattern="%WHO%")) == [1, 2]
    assert ids(J.where_like(spark, edge, pattern="école")) == []
    assert ids(J.where_like(spark, edge, pattern="ÉCOLE")) == [4]


def test_value_coercion(spark, edge):
    assert ids(J.find_by_id(spark, edge, id_value="1")) == [1]
    assert ids(J.find_by_id(spark, edge, id_value="abc")) == []
    assert ids(J.find_by_id(spark, edge, id_value=1.5)) == []
    assert ids(J.find_by_id(spark, edge, id_value=1.0)) == [1]
    assert ids(J.find_by_id(spark, edge, id_value=99)) == []


def test_bad_conditions_raise(spark, edge):
    f = open_forum(spark, edge)
    with pytest.raises(ValueError):
        lookups.where_equals(f.users, TABLES["users"], {})
    with pytest.raises(ValueError):
        lookups.where_equals(f.questions, TABLES["questions"], {"author_id": 1})


def test_like_pattern_has_no_escape(spark):
    from tests.conftest import write_tables

    # Made-up titles holding the wildcard and escape characters themselves.
    d = write_tables(spark, {"questions": [(1, "50% off", "x", 1), (2, "a\\b", "x", 1), (3, "a_b", "x", 1)]})
    assert ids(J.where_like(spark, d, pattern="%\\%")) == [2]
    assert ids(J.where_like(spark, d, pattern="50\\%")) == []
    assert ids(J.where_like(spark, d, pattern="a\\b")) == [2]
    assert ids(J.where_like(spark, d, pattern="a_b")) == [2, 3]
    assert ids(J.where_like(spark, d, pattern="50%")) == [1]
