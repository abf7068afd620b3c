"""User influence against the exact solution of its equations."""

import random

import numpy as np
import pytest

from agora.plans import forum_jobs as J
from tests.conftest import write_tables


def exact(rows: dict) -> dict[int, float]:
    users = sorted({u[0] for u in rows["users"]})
    at = {u: k for k, u in enumerate(users)}
    author = {q[0]: q[3] for q in rows["questions"]}
    n = len(users)
    votes = np.zeros((n, n))
    for _, voter, question in set(rows["question_likes"]):
        if voter in at and author.get(question) in at:
            votes[at[author[question]], at[voter]] += 1
    given = votes.sum(axis=0)
    passed = np.where(given > 0, votes / np.maximum(given, 1), 1 / n)
    return dict(zip(users, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))))


def test_scores_equal_the_exact_solution(spark):
    # Made-up rows: a hot question, self-likes, repeated rows and pairs, an id
    # with two names, and users and questions that do not exist.
    rng = random.Random(3)
    rows = {
        "users": [(k, f"f{k}", "n") for k in range(1, 60)] + [(5, "other", "name")],
        "questions": [(k, "t", "b", rng.choice([1, 2, 3, rng.randint(1, 70)])) for k in range(1, 80)],
        "question_likes": [(k, rng.randint(1, 45) if k % 5 else 99, 7 if k % 3 == 0 else rng.randint(1, 90)) for k in range(600)],
    }
    rows["question_likes"] += rows["question_likes"][:20]
    got = {r.user_id: r.score for r in J.user_influence(spark, write_tables(spark, rows)).collect()}
    want = exact(rows)
    assert got.keys() == want.keys() and sum(got.values()) == pytest.approx(1, abs=1e-6)
    assert all(abs(got[u] - want[u]) <= 1e-3 * want[u] for u in want)


def test_without_likes_all_are_equal(spark):
    forum = write_tables(spark, {"users": [(1, "a", "b"), (2, "c", "d")]})
    assert {r.user_id: r.score for r in J.user_influence(spark, forum).collect()} == {1: 0.5, 2: 0.5}
    assert J.user_influence(spark, write_tables(spark, {})).count() == 0


def test_influence_from_many_parts(spark, monkeypatch):
    from agora.functions import references
    from agora.operators.influence import user_influence

    monkeypatch.setattr(references, "PART_ROWS", 1)
    users = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    questions = spark.createDataFrame([(7, 1), (8, 2)], "id long, user_id long")
    likes = spark.createDataFrame([(1, 2, 7), (2, 3, 7), (3, 1, 8)], "id long, user_id long, question_id long")
    score = {r.user_id: r.score for r in user_influence(users, questions, likes, tolerance=0.5).collect()}
    assert sum(score.values()) == pytest.approx(1) and score[1] > score[2] > score[3]
