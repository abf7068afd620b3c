"""Questions related by shared likers.

The number of likers two questions share is one entry of the co-occurrence
matrix ``C = A^T A``, where ``A`` is the 0/1 user-by-question like matrix
(likes de-duplicated).  Only the top ``n`` entries of every row are wanted,
so the job never turns ``C`` into rows:

* The few users who like the most questions would add the square of a very
  long list.  Each question has a mask instead, with one bit for each of
  them, and two questions share as many of these users as their masks share
  bits.  There are few different masks, so the best partners by mask alone
  are found once for each mask.
* The likes of all others are cut into blocks of questions.  Every pair of
  blocks counts the pairs of questions that its users form, with numpy, a
  bounded number at a time.  The number of blocks follows the number of
  questions, in large steps.
* Every block goes to as many tasks as there are blocks, which is most of what
  the job moves.  It therefore travels as Parquet bytes, packed once: sorted
  by user, a like takes a few bytes, where a row of its own takes dozens.
* Every question keeps its top ``n`` in each pair of blocks, so at most ``n``
  rows per question and block leave the task, and a final window keeps the
  overall top ``n``.

Questions go to blocks by a hash of their id, so id gaps or ranges do not
matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.references import in_parts, missing_values
from agora.sources.work import write_round

# Users with more likes than this may be counted by mask.
PAIR_DEGREE = 128
# How many of them are, at most 31: those with the most likes.
HEAVY_USERS_PER_BUCKET = 8
BLOCK_SIZE = 1 << 20
# Enough pairs of blocks to keep a cluster busy.
LEAST_BLOCKS = 10
# Questions whose candidates are ranked in one task.
RANKED_QUESTIONS = 1 << 15
# Pairs counted at once.
COUNT_CHUNK = 1 << 21

_CANDIDATE_SCHEMA = "question_id long, related_id long, common_likers long"


def _liker_edges(questions: DataFrame, likes: DataFrame) -> DataFrame:
    """``(question_id, user_id)`` of the likes on questions that exist,
    repeated ones included."""
    edges = likes.select("question_id", "user_id").where(F.col("question_id").isNotNull() & F.col("user_id").isNotNull())
    # Few likes name no question, so looking these up moves no likes.
    missing = write_round(missing_values(edges, "question_id", questions.select("id")), "missing_values")
    return edges.join(missing, "question_id", "left_anti")


def block_count(n_questions: int, block_size: int = BLOCK_SIZE) -> int:
    return max(LEAST_BLOCKS, math.ceil(n_questions / block_size))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The likes of some users (``b, user_id, question_id``) as one Parquet
    file for each block ``b``."""
    batches = list(batches)
    if not batches:
        return
    likes = pa.Table.from_batches(batches).sort_by([("b", "ascending"), ("user_id", "ascending"), ("question_id", "ascending")])
    blocks, starts = np.unique(likes["b"].to_numpy(), return_index=True)
    for b, lo, hi in zip(blocks, starts, [*starts[1:], len(likes)]):
        file = pa.BufferOutputStream()
        pq.write_table(
            likes.slice(lo, hi - lo).select(["user_id", "question_id"]), file, compression="zstd",
            use_dictionary=False, column_encoding="DELTA_BINARY_PACKED",
        )
        yield pa.record_batch({"b": pa.array([b], pa.int64()), "likes": pa.array([file.getvalue().to_pybytes()], pa.binary())})


def _side(files: list[bytes], heavy: list[int]) -> tuple[np.ndarray, ...]:
    """One side of a pair of blocks: its question ids and their masks, then for
    every like of the other users, sorted by user, the position of its question
    and the user."""
    likes = pa.concat_tables(pq.read_table(pa.BufferReader(f)) for f in files)
    user, question = (likes[c].to_numpy() for c in ("user_id", "question_id"))
    del likes
    ids = np.unique(question)
    at = np.searchsorted(ids, question).astype(np.int32)
    del question
    mask = np.zeros(len(ids), np.int64)
    for k, one in enumerate(heavy):
        mask[at[user == one]] |= 1 << k
    other = np.flatnonzero(~np.isin(user, heavy))
    other = other[np.argsort(user[other], kind="stable")]
    return ids, mask, at[other], user[other]


def _row_tops(one: tuple[np.ndarray, ...], two: tuple[np.ndarray, ...], same: bool, n: int) -> list[tuple[np.ndarray, ...]]:
    """The ``n`` best partners on side ``two`` of every question of side
    ``one``: by shared likers, then by id (positions follow the ids)."""
    (ids1, mask1, at1, user1), (ids2, mask2, at2, user2) = one, two
    order = np.argsort(at1, kind="stable")
    row = at1[order]
    # Where the likes of the same user begin on side two, and how many there are.
    starts = np.searchsorted(user2, user1)
    partners = (np.searchsorted(user2, user1, side="right") - starts).astype(np.int32)[order]
    starts = starts.astype(np.int32)[order]
    del order
    # Likes and pairs before each question.
    likes = np.searchsorted(row, np.arange(len(ids1) + 1))
    pairs = np.concatenate([[0], np.cumsum(partners)])[likes]
    bits = np.int64(max(1, len(ids2) - 1).bit_length())
    most = int(np.diff(likes).max(initial=0)) + 64
    rows_at_once = max(1, (1 << int(62 - bits)) // most)
    tops, lo = [], 0
    while lo < len(ids1):
        hi = max(lo + 1, min(lo + rows_at_once, int(np.searchsorted(pairs, pairs[lo] + COUNT_CHUNK, side="right")) - 1))
        part = slice(likes[lo], likes[hi])
        times = partners[part]
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        cells = np.repeat(row[part] - lo, times) << bits | at2[np.repeat(starts[part], times) + within]
        cells.sort()
        new = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]])) if len(cells) else np.zeros(0, np.int64)
        counts, cells = np.diff(np.append(new, len(cells))), cells[new]
        r, c = cells >> bits, cells & ((1 << bits) - 1)
        counts = counts + np.bitwise_count(mask1[lo + r] & mask2[c])
        ranked = (r * most + (most - 1 - counts)) << bits | c
        if same:
            ranked = ranked[lo + r != c]
        ranked.sort()
        c, key = ranked & ((1 << bits) - 1), ranked >> bits
        r = key // most
        kept = np.arange(len(r)) - np.searchsorted(r, r) < n
        r, c, key = r[kept], c[kept], key[kept]
        tops.append((ids1[lo + r], ids2[c], most - 1 - key % most))
        lo = hi
    return tops


def _block_top(n: int, heavy: list[int]):
    def top_in_block(packed: pa.Table) -> pa.Table:
        b1, b2 = packed["b"][0].as_py(), packed["other"][0].as_py()
        files = {b: [] for b in (b1, b2)}
        for b, likes in zip(packed["b"].to_pylist(), packed["likes"].to_pylist()):
            files[b].append(likes)
        tops = [tuple(np.zeros(0, np.int64) for _ in range(3))]
        if all(files.values()):
            one = _side(files[b1], heavy)
            two = one if b1 == b2 else _side(files[b2], heavy)
            tops += _row_tops(one, two, b1 == b2, n) + ([] if b1 == b2 else _row_tops(two, one, False, n))
        return pa.table({name: np.concatenate(x).astype(np.int64) for name, x in zip(("question_id", "related_id", "common_likers"), zip(*tops))})

    return top_in_block


def _by_mask(masks: DataFrame, n: int) -> DataFrame:
    """For every question of ``masks`` (``question_id, mask``) the ``n`` best
    partners, or one more, by the users in the masks alone."""
    first = Window.partitionBy("mask").orderBy("question_id")
    lowest = masks.withColumn("k", F.row_number().over(first)).where(F.col("k") <= n + 1).select(F.col("mask").alias("other"), F.col("question_id").alias("related_id"))
    best = Window.partitionBy("mask").orderBy(F.desc("common_likers"), "related_id")
    near = (
        masks.select("mask").distinct().join(F.broadcast(lowest), F.col("mask").bitwiseAND(F.col("other")) != 0)
        .withColumn("common_likers", F.bit_count(F.col("mask").bitwiseAND(F.col("other"))).cast("bigint"))
        .withColumn("k", F.row_number().over(best)).where(F.col("k") <= n + 1)
    )
    return masks.join(F.broadcast(near.select("mask", "related_id", "common_likers")), "mask").where("question_id <> related_id").select("question_id", "related_id", "common_likers")


def related_by_likers(
    questions: DataFrame,
    likes: DataFrame,
    n: int = 5,
    block_size: int = BLOCK_SIZE,
    pair_degree: int = PAIR_DEGREE,
    heavy_users_per_bucket: int = HEAVY_USERS_PER_BUCKET,
) -> DataFrame:
    """For every question, the ``n`` other questions sharing the most
    distinct likers with it: ``(question_id, related_id, common_likers,
    rank)``, ranked by shared likers descending then related id ascending,
    pairs sharing no liker left out.  Both questions of a pair must exist in
    ``questions``; likers need not exist in users."""
    edges = _liker_edges(questions, likes)
    n_questions = questions.count()
    blocks = block_count(n_questions, block_size)
    degree = edges.groupBy("user_id").agg(F.count("*").alias("degree")).where(F.col("degree") > pair_degree)
    heavy = [r["user_id"] for r in degree.orderBy(F.desc("degree"), "user_id").limit(heavy_users_per_bucket).collect()]
    bit = F.lit(0)
    for k, user in enumerate(heavy):
        bit = F.when(F.col("user_id") == user, F.lit(1 << k)).otherwise(bit)
    masks = write_round(edges.where(F.col("user_id").isin(heavy)).groupBy("question_id").agg(F.bit_or(bit).alias("mask")), "liker_masks")

    # A user's likes stay together, except those of heavy users.
    dealt = edges.withColumn("b", F.pmod(F.xxhash64("question_id"), F.lit(blocks))).withColumn("spread", F.when(F.col("user_id").isin(heavy), F.col("question_id")))
    packed = write_round(in_parts(dealt, "user_id", "spread").distinct().drop("spread").mapInArrow(_pack, "b long, likes binary"), "packed_likes")
    low, high = F.least("b", "other"), F.greatest("b", "other")
    # Each pair of blocks, little data but much work, is a task of its own.
    pairs = (
        packed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        .withColumn("pair", (F.shiftright(high * (high + 1), 1) + low).cast("int"))
        .repartitionById(blocks * (blocks + 1) // 2, "pair")
    )
    counted = pairs.groupBy("pair").applyInArrow(_block_top(n, heavy), _CANDIDATE_SCHEMA)
    # A pair found by mask alone may also have been counted in full.
    candidates = (
        counted.union(_by_mask(masks, n)).repartition(math.ceil(n_questions / RANKED_QUESTIONS) or 1, "question_id")
        .groupBy("question_id", "related_id").agg(F.max("common_likers").alias("common_likers"))
    )
    w = Window.partitionBy("question_id").orderBy(F.col("common_likers").desc(), F.col("related_id").asc())
    return (
        candidates.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= n)
        .select("question_id", "related_id", "common_likers", "rank")
    )


# Brute-force statement of the same result over the raw tables: every pair
# of distinct liker sets, intersected.
RELATED_QUESTIONS_BY_LIKERS_SQL = """
WITH q AS (SELECT DISTINCT id FROM questions WHERE id IS NOT NULL),
e AS (
  SELECT DISTINCT l.question_id, l.user_id
  FROM question_likes l JOIN q ON l.question_id = q.id
  WHERE l.user_id IS NOT NULL
),
p AS (
  SELECT a.question_id, b.question_id AS related_id, COUNT(*) AS common_likers
  FROM e a JOIN e b ON a.user_id = b.user_id AND a.question_id <> b.question_id
  GROUP BY a.question_id, b.question_id
)
SELECT question_id, related_id, common_likers, rk AS rank FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY question_id ORDER BY common_likers DESC, related_id) AS rk
  FROM p
) WHERE rk <= 5
"""

RELATED_QUESTIONS_BY_FOLLOWERS_SQL = RELATED_QUESTIONS_BY_LIKERS_SQL.replace("question_likes", "question_follows").replace(
    "common_likers", "common_followers"
)
