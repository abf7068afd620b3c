"""Core numbers and communities against plain Python over the same rows."""

import random
from collections import Counter, defaultdict

import pytest

from agora.plans import forum_jobs as J
from tests.conftest import write_tables


def ties_of(rows: dict) -> Counter:
    users = {u[0] for u in rows["users"]}
    author = {q[0]: q[3] for q in rows["questions"]}
    writer = {r[0]: r[3] for r in rows["replies"]}
    ties = Counter()
    for _, question, parent, user, _ in set(rows["replies"]):
        other = author.get(question) if parent is None else writer.get(parent)
        if other != user and {other, user} <= users:
            ties[min(user, other), max(user, other)] += 1
    return ties


def peeled(ties: Counter) -> dict[int, int]:
    near = defaultdict(set)
    for a, b in ties:
        near[a].add(b)
        near[b].add(a)
    core, k = {}, 0
    while near:
        user = min(near, key=lambda u: len(near[u]))
        k = max(k, len(near[user]))
        core[user] = k
        for other in near.pop(user):
            near[other].discard(user)
    return core


def modularity(ties: Counter, community: dict[int, int]) -> float:
    m = sum(ties.values())
    total = Counter()
    for (a, b), w in ties.items():
        total[community[a]] += w
        total[community[b]] += w
    return sum(w for (a, b), w in ties.items() if community[a] == community[b]) / m - sum((t / (2 * m)) ** 2 for t in total.values())


def greedy(ties: Counter) -> dict[int, int]:
    """Always join the two communities whose union raises modularity most."""
    m = sum(ties.values())
    near, total, community = defaultdict(Counter), Counter(), {}
    for (a, b), w in ties.items():
        near[a][b] += w
        near[b][a] += w
        total[a] += w
        total[b] += w
        community |= {a: a, b: b}
    while True:
        gain, a, b = max(((w / m - total[a] * total[b] / (2 * m * m), a, b) for a in near for b, w in near[a].items() if a < b), default=(0, 0, 0))
        if gain <= 0:
            return community
        for c, w in near.pop(b).items():
            del near[c][b]
            if c != a:
                near[a][c] += w
                near[c][a] += w
        total[a] += total.pop(b)
        community = {u: a if c == b else c for u, c in community.items()}


@pytest.fixture(scope="module", params=["groups", "one crowd"])
def forum(spark, request):
    # Made-up rows: users who mostly answer their own group or anybody, a hot
    # question and writer, repeated rows, an id with two names, replies to
    # missing parents, and users and questions that do not exist.
    rng = random.Random(5)
    near = 12 if request.param == "groups" else 200
    rows = {
        "users": [(k, f"f{k}", "n") for k in range(1, 150)] + [(5, "other", "name")],
        "questions": [(k, "t", "b", rng.randint(1, 140)) for k in range(1, 120)],
        "question_follows": [], "question_likes": [], "replies": [],
    }
    author = {q[0]: q[3] for q in rows["questions"]}
    for k in range(1, 700):
        question = 7 if k % 10 == 0 else rng.randint(1, 121)
        of = author.get(question, 1)
        user = 3 if k % 50 == 0 else max(1, of - of % near + rng.randint(0, min(near, 155) - 1))
        same = [r[0] for r in rows["replies"] if r[1] == question]
        rows["replies"].append((k, question, rng.choice([None, *same[-3:], 9999 if k % 40 == 0 else None]), user, "x"))
    rows["replies"] += rows["replies"][:20]
    return write_tables(spark, rows), rows


def test_core_numbers(spark, forum):
    folder, rows = forum
    ties = ties_of(rows)
    num_ties, core = Counter(u for pair in ties for u in pair), peeled(ties)
    want = {(u, num_ties[u], core.get(u, 0)) for u in {u[0] for u in rows["users"]}}
    got = J.user_core_numbers(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_communities(spark, forum):
    folder, rows = forum
    ties = ties_of(rows)
    got = J.user_communities(spark, folder).collect()
    community = {r.user_id: r.community_id for r in got}
    assert len(got) == len(community) and community.keys() == {u[0] for u in rows["users"]}
    assert modularity(ties, community) >= 0.9 * modularity(ties, greedy(ties))
    # Every community is linked by ties inside it and named by its lowest user.
    linked = {u: u for u in community}
    for _ in community:
        for a, b in ties:
            if community[a] == community[b]:
                linked[a] = linked[b] = min(linked[a], linked[b])
    assert linked == community
    size = Counter(community.values())
    assert all(r.community_size == size[r.community_id] for r in got)


def test_without_replies(spark):
    forum = write_tables(spark, {"users": [(1, "a", "b"), (2, "c", "d")]})
    assert {tuple(r) for r in J.user_core_numbers(spark, forum).collect()} == {(1, 0, 0), (2, 0, 0)}
    assert {tuple(r) for r in J.user_communities(spark, forum).collect()} == {(1, 1, 1), (2, 2, 1)}
