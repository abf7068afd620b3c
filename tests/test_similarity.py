"""Related questions by shared likers, against a brute-force count over
every pair of liker sets."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.types import LongType, StructField, StructType

from agora.operators.similarity import _pack, block_count, related_by_likers
from agora.plans import forum_jobs as J

QUESTIONS = StructType([StructField("id", LongType())])
LIKES = StructType([StructField("id", LongType()), StructField("user_id", LongType()), StructField("question_id", LongType())])


def brute_force(question_ids, like_rows, n=5):
    present = {q for q in question_ids if q is not None}
    likers = defaultdict(set)
    for _, u, q in like_rows:
        if u is not None and q in present:
            likers[q].add(u)
    out = []
    for q in likers:
        pairs = [(len(likers[q] & likers[r]), r) for r in likers if r != q]
        pairs = sorted((p for p in pairs if p[0] >= 1), key=lambda p: (-p[0], p[1]))[:n]
        out += [(q, r, c, k + 1) for k, (c, r) in enumerate(pairs)]
    return sorted(out)


def run(spark, question_ids, like_rows, **kw):
    qs = spark.createDataFrame([(q,) for q in question_ids], QUESTIONS)
    ls = spark.createDataFrame(like_rows, LIKES)
    return sorted(tuple(r) for r in related_by_likers(qs, ls, **kw).collect())


@pytest.fixture(scope="module")
def skewed():
    """Made-up likes: one user likes most questions, a few like many, the
    rest a handful; with repeated likes, a NULL liker, likes on a question
    that does not exist, repeated question rows and a question nobody likes."""
    rng = random.Random(7)
    question_ids = list(range(1, 61)) + [5, 5, 17, None, 200]
    rows = []
    for q in range(1, 56):
        rows.append((len(rows) + 1, 1000, q))
    for u in range(2000, 2004):
        for q in rng.sample(range(1, 61), 25):
            rows.append((len(rows) + 1, u, q))
    for u in range(1, 40):
        for q in rng.sample(range(1, 61), rng.randint(1, 6)):
            rows.append((len(rows) + 1, u, q))
    rows += [(len(rows) + 1, 3, 7), (len(rows) + 2, 3, 7), (len(rows) + 3, None, 7), (len(rows) + 4, 4, 999)]
    return question_ids, rows


@pytest.mark.parametrize(
    "kw",
    [
        {},
        {"pair_degree": 0, "block_size": 7},
        {"pair_degree": 4, "block_size": 16, "heavy_users_per_bucket": 2},
        {"pair_degree": 10**6, "block_size": 1},
    ],
)
def test_matches_brute_force_on_any_split(spark, skewed, kw):
    question_ids, rows = skewed
    assert run(spark, question_ids, rows, **kw) == brute_force(question_ids, rows)


def test_ties_break_by_related_id_and_counts_are_symmetric(spark):
    # Made-up likes: question 1 shares two likers with 3 and one with 2, 4, 5, 6, 7.
    rows = [(1, 10, 1), (2, 10, 3), (3, 11, 1), (4, 11, 3)] + [(5 + i, 20 + i, q) for i, q in enumerate([1, 1, 1, 1, 1])]
    rows += [(20, 20, 7), (21, 21, 6), (22, 22, 5), (23, 23, 4), (24, 24, 2)]
    got = run(spark, [1, 2, 3, 4, 5, 6, 7], rows, pair_degree=1, block_size=2)
    assert got == brute_force([1, 2, 3, 4, 5, 6, 7], rows)
    top = sorted(((r, c, k) for q, r, c, k in got if q == 1), key=lambda t: t[2])
    assert top == [(3, 2, 1), (2, 1, 2), (4, 1, 3), (5, 1, 4), (6, 1, 5)]
    counts = {(q, r): c for q, r, c, _ in got}
    assert all(counts.get((r, q), c) == c for (q, r), c in counts.items())


def test_no_shared_likers_gives_no_rows(spark):
    assert run(spark, [1, 2], [(1, 1, 1), (2, 2, 2)]) == []


def test_job_on_seed_and_edge_tables(spark, seed, edge):
    rows = sorted(tuple(r) for r in J.related_questions_by_likers(spark, seed).collect())
    # User 11 likes questions 21 and 25; the others like one question each.
    assert rows == [(21, 25, 1, 1), (25, 21, 1, 1)]
    # Every liker of the edge tables likes a single question, one of them twice.
    assert J.related_questions_by_likers(spark, edge).collect() == []


def test_blocks_stay_few_with_millions_of_questions():
    # A like travels to as many pairs of blocks as there are blocks.
    assert block_count(3_000_000) <= 10
    assert block_count(18_000_000) <= 18


def test_many_busy_users_are_counted_by_mask_and_by_pairs(spark):
    # Made-up likes: twelve users like most of 40 questions, more than masks hold.
    rng = random.Random(3)
    rows = [(u * 100 + q, u, q) for u in range(1, 13) for q in rng.sample(range(1, 41), 20 + u)]
    assert run(spark, list(range(1, 41)), rows, pair_degree=10) == brute_force(list(range(1, 41)), rows)


def test_likes_travel_in_few_bytes(spark):
    # Made-up likes: 50,000 by 2,000 users; every block is copied once for each other block.
    likes = spark.range(50_000, numPartitions=1).selectExpr("id % 10 as b", "id % 2000 as user_id", "pmod(xxhash64(id), 1000000) as question_id")
    packed = likes.mapInArrow(_pack, "b long, likes binary").collect()
    assert [r["b"] for r in packed] == list(range(10))
    assert sum(len(r["likes"]) for r in packed) < 5 * 50_000
