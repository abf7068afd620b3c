"""Timelines and search against brute force over made-up rows: one hot
question and user, equal times, pauses of exactly half an hour, missing times."""

import math
import os
import random
import re
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from agora.operators.engagement import question_response_times
from agora.plans import forum_jobs as J
from agora.schema import times_of
from tests.conftest import write_tables

START = datetime(2024, 1, 30, 22)
KINDS = {"questions": 40, "question_follows": 80, "question_likes": 500, "replies": 300}


@pytest.fixture(scope="module")
def forum(spark):
    rng = random.Random(8)
    rows, times = {}, {}
    for table, n in KINDS.items():
        edges = [(k, rng.choice([1, rng.randint(1, 9)]), rng.choice([7, rng.randint(1, 45)])) for k in range(1, n + 1)]
        rows[table] = edges
        # Steps of ten minutes over a few days, around the end of a month.
        times[table] = {k: rng.choice([None] + [START + timedelta(minutes=10 * rng.randint(0, 900)) for _ in range(9)]) for k in range(1, n)}
    tables = {"questions": [(k, "t", "b", u) for k, u, _ in rows["questions"]], **{t: rows[t] for t in ("question_follows", "question_likes")}}
    tables["replies"] = [(k, q, rng.choice([None, k - 1 or None]), u, "x") for k, u, q in rows["replies"]]
    folder = write_tables(spark, {t: r + r[:9] for t, r in tables.items()}, files_per_table=3)
    for table, at in times.items():
        spec = times_of(table)
        spark.createDataFrame([(k, t, START) for k, t in at.items()], spec.schema).write.parquet(os.path.join(folder, spec.name))
    return folder, tables, times


def test_likes_at_reply_time(spark, forum):
    folder, tables, times = forum
    likes = defaultdict(list)
    for k, _, question in tables["question_likes"]:
        if times["question_likes"].get(k):
            likes[question].append(times["question_likes"][k])
    want = set()
    for k, question, *_ in tables["replies"]:
        at = times["replies"].get(k)
        want.add((k, question, at, at and sum(t <= at for t in likes[question])))
    assert {tuple(r) for r in J.likes_at_reply_time(spark, folder).collect()} == want


def test_user_sessions(spark, forum):
    folder, tables, times = forum
    actions = defaultdict(list)
    for kind, table in enumerate(KINDS):
        for row in tables[table]:
            if at := times[table].get(row[0]):
                actions[row[1] if "question_" in table else row[3]].append((at, kind))
    want = set()
    for user, done in actions.items():
        visits = []
        for at, kind in sorted(done):
            if not visits or at - visits[-1][1] > timedelta(minutes=30):
                visits.append([at, at, 0, 0, 0, 0])
            visits[-1][1] = at
            visits[-1][2 + kind] += 1
        want |= {(user, *v) for v in visits}
    assert {tuple(r) for r in J.user_sessions(spark, folder).collect()} == want


def test_open_threads_by_hour(spark, forum):
    folder, tables, times = forum
    parent = {k: p for k, _, p, *_ in tables["replies"]}
    threads = defaultdict(list)
    for k in parent:
        root = k
        while parent[root]:
            root = parent[root]
        if times["replies"].get(k):
            threads[root].append(times["replies"][k])
    spans = [(min(t), max(t)) for t in threads.values()]
    hour, want = min(a for a, _ in spans).replace(minute=0), []
    while hour <= max(b for _, b in spans):
        moments = [hour + timedelta(minutes=m) for m in range(0, 60, 10)]
        after = hour + timedelta(hours=1)
        want.append((hour, sum(a < after and b >= hour for a, b in spans), max(sum(a <= m <= b for a, b in spans) for m in moments)))
        hour = after
    assert sorted(tuple(r) for r in J.open_threads_by_hour(spark, folder).collect()) == want


def test_question_search(spark):
    rng = random.Random(1)
    some = ["join", "Table", "ERROR", "École", "ecole", "x1", "table,table", "日本", "no"]
    texts = [(k, " ".join(rng.choices(some, k=rng.randint(0, 6))) or None, " ".join(rng.choices(some, k=rng.randint(0, 30)))) for k in range(1, 60)]
    folder = write_tables(spark, {"questions": [(*t, 1) for t in texts] + [(*texts[0], 1)]})
    words = {k: [w.lower() for w in re.findall(r"[^\W_]+", f"{a or ''} {b}")] for k, a, b in texts}
    average = sum(map(len, words.values())) / len(words)
    scores = {}
    for word in {"école", "table"}:
        holders = {k: w.count(word) for k, w in words.items() if word in w}
        for k, n in holders.items():
            rarity = math.log(1 + (len(words) - len(holders) + 0.5) / (len(holders) + 0.5))
            scores[k] = scores.get(k, 0) + rarity * 2.2 * n / (n + 0.3 + 0.9 * len(words[k]) / average)
    want = sorted(scores, key=lambda k: (-round(scores[k], 6), k))
    got = J.question_search(spark, folder, "ÉCOLE table Table", n=-1).orderBy("rank").collect()
    assert [r.question_id for r in got] == want and [r.rank for r in got] == list(range(1, len(want) + 1))
    assert [r.score for r in got] == pytest.approx([scores[k] for k in want], abs=2e-6)
    assert [r.question_id for r in J.question_search(spark, folder, "table école", n=3).orderBy("rank").collect()] == want[:3]
    assert J.question_search(spark, folder, "table", n=0).count() == J.question_search(spark, folder, "?!").count() == 0


def test_replies_to_a_hot_question_are_spread(spark):
    """Made-up replies, all to question 7."""
    questions = spark.createDataFrame([(7, 1), (8, 1)], "id bigint, user_id bigint")
    replies = spark.range(1, 2001).selectExpr("id", "if(id > 0, 7L, 8L) AS question_id", "id % 5 AS user_id")
    times = [t.selectExpr("id", f"timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, 0, {s}) AS created_at") for t, s in ((questions, "0"), (replies, "2001 - id"))]
    answers = question_response_times(questions, replies, *times)
    assert {tuple(r) for r in answers.collect()} == {(7, 2000, 1.0), (8, None, None)}
    plan = answers._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"AND \(part#\d+ = part#\d+\)", plan)


def test_visits_from_many_parts(spark, monkeypatch):
    from agora.functions import references
    from agora.sources.tables import open_forum

    monkeypatch.setattr(references, "PART_ROWS", 2)
    # Made-up likes; the last one comes twice.
    d = write_tables(spark, {"question_likes": [(k, 1, 7) for k in (1, 2, 3, 4, 5, 5)]})
    for table in ("questions", "question_follows", "question_likes", "replies"):
        spec = times_of(table)
        rows = [(k, datetime(2024, 5, 1, 10 + 2 * (k > 3), k), datetime(2024, 5, 2)) for k in (1, 2, 3, 4, 5, 5)] if table == "question_likes" else []
        spark.createDataFrame(rows, spec.schema).write.parquet(os.path.join(d, spec.name))
    assert open_forum(spark, d).rows_by_id("question_likes").rdd.getNumPartitions() == 3
    assert sorted(r.num_likes for r in J.user_sessions(spark, d).collect()) == [2, 3]
