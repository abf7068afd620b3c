"""Counts, karma and rankings on the small and edge-case tables."""

import pytest

from agora.plans import forum_jobs as J


def ids(df, col="id"):
    return sorted(r[col] for r in df.collect())


def test_seed_like_counts(spark, seed):
    got = {r.question_id: r.num_likes for r in J.question_num_likes(spark, seed).collect()}
    assert got == {20: 0, 21: 2, 24: 0, 25: 3}


def test_seed_karma(spark, seed):
    got = {r.user_id: r.avg_karma for r in J.user_average_karma(spark, seed).collect()}
    assert got == {10: 2.0, 11: None, 12: 0.0, 15: 3.0}


def test_seed_top_k(spark, seed):
    assert [r.id for r in J.most_liked_questions(spark, seed, n=1).collect()] == [25]
    assert [r.id for r in J.most_followed_questions(spark, seed, n=3).orderBy("rank").collect()] == [20, 24, 21]


def test_duplicates_count_and_zero_counts(spark, edge):
    got = {r.question_id: r.num_likes for r in J.question_num_likes(spark, edge).collect()}
    assert got == {1: 3, 2: 1, 3: 0, 4: 1, 5: 0}
    assert J.num_likes_for_question(spark, edge, question_id=99).first().num_likes == 0
    assert J.num_likes_for_question(spark, edge, question_id=1).first().num_likes == 3


def test_karma_nulls_and_zero(spark, edge):
    got = {r.user_id: r.avg_karma for r in J.user_average_karma(spark, edge).collect()}
    assert got[1] == pytest.approx(4 / 3)
    assert got[2] == 1.0 and got[3] == 0.0
    assert got[4] is None and got[7] is None


def test_tie_break_and_limits(spark, edge):
    def ranked(df):
        return [r.id for r in df.orderBy("rank").collect()]

    assert ranked(J.most_liked_questions(spark, edge, n=2)) == [1, 2]
    assert ranked(J.most_followed_questions(spark, edge, n=1)) == [3]
    assert ranked(J.most_liked_questions(spark, edge, n=10)) == [1, 2, 4]
    assert ranked(J.most_followed_questions(spark, edge, n=10)) == [3, 4, 5]
    assert ranked(J.most_liked_questions(spark, edge, n=-1)) == [1, 2, 4]
    assert J.most_liked_questions(spark, edge, n=0).count() == 0


def test_top_n_is_prefix_of_top_n_plus_one(spark, data_root):
    sf = f"{data_root}/sf0.001"
    for n in range(1, 12):
        a = [r.id for r in J.most_liked_questions(spark, sf, n=n).orderBy("rank").collect()]
        b = [r.id for r in J.most_liked_questions(spark, sf, n=n + 1).orderBy("rank").collect()]
        assert b[: len(a)] == a


def test_unbounded_ranking_numbers_every_row(spark, data_root):
    sf = f"{data_root}/sf0.001"
    full = J.top_repliers(spark, sf, n=-1).orderBy("rank").collect()
    assert [r["rank"] for r in full] == list(range(1, len(full) + 1))
    counts = [r.num_replies for r in full]
    assert counts == sorted(counts, reverse=True)
    head = J.top_repliers(spark, sf, n=10).orderBy("rank").collect()
    assert [tuple(r) for r in head] == [tuple(r) for r in full[:10]]


def test_like_counts_sum_to_known_likes(spark, data_root):
    sf = f"{data_root}/sf0.01"
    total = J.question_num_likes(spark, sf).groupBy().sum("num_likes").first()[0]
    hist = J.like_count_histogram(spark, sf).collect()
    assert sum(r.num_likes * r.num_questions for r in hist) == total
    assert sum(r.num_questions for r in hist) == J.scan_questions(spark, sf).select("id").distinct().count()


def test_top_karma_orders_exact_fractions(spark, edge):
    got = [(r.user_id, r.avg_karma) for r in J.top_karma_users(spark, edge, n=10).orderBy("rank").collect()]
    assert got[0][0] == 1 and [u for u, _ in got] == [1, 2, 3]
