"""Nearest neighbours by inner product over robust-pruned directed graphs.

The vectors are dealt into shards by their ids.  Each shard is indexed as a
directed graph: a greedy search on the graph so far proposes neighbours for
every new vector, and pruning with relaxed distances keeps those that lead in
different directions.  A query walks every shard with a beam, and the best of
all shards are merged.  Searches and prunings run for many vectors at a time.

Inner products become distances by one more coordinate: a vector x of a shard
with largest norm M gets sqrt(M^2 - |x|^2) and a query gets 0, so the nearest
vectors are those with the largest products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.sources.work import cut_lineage

# Every query visits every shard, so shards are as large as a task can hold;
# they are smaller only while there are fewer of them than tasks.
SHARD_ROWS, LEAST_SHARD_ROWS = 65_536, 8192
QUERY_ROWS = 1024
DEGREE = 32
BEAM = 64
RELAX = 1.2
FAR = np.float32(np.inf)
NO_ID = np.iinfo("int64").min


def beam_search(points: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ``beam`` nearest points found and their squared
    distances, nearest first; missing ones are -1 at infinite distance."""
    rows = np.arange(len(queries))[:, None]
    found = np.full((len(queries), beam), -1)
    dist = np.full((len(queries), beam), FAR)
    done = np.zeros((len(queries), beam), dtype=bool)
    seen = np.zeros((len(queries), len(points) + 1), dtype=bool)
    seen[:, -1] = True  # stands for "no neighbour", index -1
    norms, query_norms = (points**2).sum(axis=1), (queries**2).sum(axis=1)
    found[:, 0], seen[:, start] = start, True
    dist[:, 0] = query_norms + norms[start] - 2 * queries @ points[start]
    width = min(4, beam)
    while True:
        # Expand the nearest few points of each beam that are not yet expanded.
        open_at = np.where(done | (found < 0), FAR, dist)
        active = np.flatnonzero(open_at.min(axis=1) < FAR)
        if not len(active):
            return found, dist
        best = np.argpartition(open_at[active], width - 1, axis=1)[:, :width]
        at = rows[: len(active)]
        usable = open_at[active][at, best] < FAR
        done[active[:, None], best] = True
        near = np.where(usable[..., None], edges[found[active][at, best]], -1).reshape(len(active), -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        new = ~seen[active[:, None], near]
        near[~new] = -1
        seen[active[:, None], near] = True
        gap = query_norms[active, None] + norms[near] - 2 * np.einsum("qnd,qd->qn", points[near], queries[active])
        gap[~new] = FAR
        ids = np.concatenate([found[active], near], axis=1)
        gaps = np.concatenate([dist[active], gap], axis=1)
        over = np.concatenate([done[active], np.zeros_like(new)], axis=1)
        order = np.argsort(gaps, axis=1, kind="stable")[:, :beam]
        found[active], dist[active], done[active] = ids[at, order], gaps[at, order], over[at, order]


def robust_prune(points: np.ndarray, of: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for each point in ``of``: a
    candidate goes once a chosen neighbour is nearer to it, by the factor
    ``RELAX``, than the point itself.  -1 marks an empty place."""
    here = points[of]
    there = points[candidates]
    away = ((there - here[:, None]) ** 2).sum(axis=2)
    away[(candidates < 0) | (candidates == of[:, None])] = FAR
    order = np.argsort(away, axis=1, kind="stable")
    rows = np.arange(len(of))
    candidates, away, there = candidates[rows[:, None], order], away[rows[:, None], order], there[rows[:, None], order]
    norms = (there**2).sum(axis=2)
    between = norms[:, :, None] + norms[:, None] - 2 * there @ there.transpose(0, 2, 1)
    chosen = np.full((len(of), degree), -1)
    left = away < FAR
    for place in range(degree):
        if not left.any():
            break
        first = left.argmax(axis=1)
        chosen[:, place] = np.where(left.any(axis=1), candidates[rows, first], -1)
        left[rows, first] = False
        left &= RELAX**2 * between[rows, first] > away
    return chosen


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM) -> tuple[np.ndarray, int]:
    """Edges of every point, and where searches start.

    The last edge of each point joins all points in a ring, so that every
    point can be reached and a beam as wide as the shard finds all of it."""
    n = len(points)
    order = np.random.default_rng(0).permutation(n)
    start = order[0]
    edges = np.full((n, degree + 1), -1)
    size, at = 256, 0
    while at < n:
        batch = order[at : at + size]
        if at:
            candidates, _ = beam_search(points, edges, start, points[batch], beam)
        else:
            candidates = np.broadcast_to(batch, (len(batch), len(batch)))
        edges[batch, :degree] = robust_prune(points, batch, candidates, degree)
        # Each chosen neighbour gets an edge back, pruned where it has too many.
        source, target = np.repeat(batch, degree), edges[batch, :degree].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by_target = np.argsort(target, kind="stable")
        source, target = source[by_target], target[by_target]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        back = np.full((len(nodes), min(count.max(initial=1), 2 * degree)), -1)
        fits = place < back.shape[1]
        back[np.repeat(np.arange(len(nodes)), count)[fits], place[fits]] = source[fits]
        both = np.concatenate([edges[nodes, :degree], back], axis=1)
        both.sort(axis=1)
        both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
        for part in np.array_split(np.arange(len(nodes)), len(nodes) // 1024 + 1):
            edges[nodes[part], :degree] = robust_prune(points, nodes[part], both[part], degree)
        at += len(batch)
        size = min(2 * size, 1024)
    edges[order, degree] = np.roll(order, -1)
    return edges, int(start)


@dataclass
class Shard:
    ids: np.ndarray  # for each distinct vector its smallest ids, NO_ID beyond them
    vectors: np.ndarray
    points: np.ndarray
    edges: np.ndarray
    start: int

    @staticmethod
    def build(ids: np.ndarray, vectors: np.ndarray, k: int) -> Shard:
        """Equal vectors become one point that keeps its ``k + 1`` smallest
        ids: no query can return more of them."""
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        first = np.flatnonzero(np.r_[True, (vectors[1:] != vectors[:-1]).any(axis=1)])
        group = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(ids)]))
        place = np.arange(len(ids)) - first[group]
        kept = np.full((len(first), min(k + 1, int(place.max()) + 1)), NO_ID)
        fits = place < kept.shape[1]
        kept[group[fits], place[fits]] = ids[fits]
        vectors = vectors[first]
        # Scaled to norms of at most 1, so that 32-bit distances do not overflow.
        square = (vectors**2).sum(axis=1)
        scale = np.sqrt(square.max())
        points = np.c_[vectors / scale, np.sqrt(np.maximum(0, 1 - square / scale**2))].astype("float32")
        return Shard(kept, vectors, points, *build_graph(points))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
        unit = queries / np.sqrt((queries**2).sum(axis=1, keepdims=True))
        found, _ = beam_search(self.points, self.edges, self.start, np.c_[unit, np.zeros(len(unit))].astype("float32"), max(BEAM, 2 * k))
        scores = np.einsum("qnd,qd->qn", self.vectors[found], queries)
        width = self.ids.shape[1]
        ids = np.where((found >= 0)[..., None], self.ids[found], NO_ID).reshape(len(queries), -1)
        scores = np.repeat(scores, width, axis=1)
        scores[(ids == NO_ID) | (ids == query_ids[:, None])] = -np.inf
        order = np.lexsort((ids, -scores))[:, :k]
        at = np.arange(len(queries))[:, None]
        out = pd.DataFrame({
            "query_id": np.repeat(query_ids, order.shape[1]), "vec_id": ids[at, order].ravel(), "score": scores[at, order].ravel()
        })
        return out[out["score"] > -np.inf]


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For every row where ``is_query`` holds, the ``k`` other rows with the
    largest inner product that the beam search finds.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``, nearest first and
    ties to the smaller id; the score is the inner product in double
    precision.  Rows without an id, and vectors that are null, zero or hold a
    null or non-finite component, take no part; rows that repeat an id count
    once; vectors are compared with those of their own length.  A table with no more rows than a beam is searched exactly."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = (
        vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("is_query"))
        .where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
        .dropDuplicates(["id"])
        .withColumn("length", F.size("vector"))
    )
    rows, queries = valid.agg(F.count("*"), F.count_if("is_query")).first()
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards, blocks = max(rows // SHARD_ROWS, min(tasks, rows // LEAST_SHARD_ROWS)) + 1, queries // QUERY_ROWS + 1

    def build(part: pd.DataFrame) -> pd.DataFrame:
        shard = Shard.build(part["id"].to_numpy(), np.stack(part["vector"].to_numpy()), k)
        return pd.DataFrame({
            "length": part["length"].iloc[:1].to_numpy(), "shard": part["shard"].iloc[:1].to_numpy(), "start": [shard.start], "width": [shard.ids.shape[1]],
            "ids": [shard.ids.astype("<i8").tobytes()], "vectors": [shard.vectors.astype("<f8").tobytes()],
            "points": [shard.points.astype("<f4").tobytes()], "edges": [shard.edges.astype("<i4").tobytes()],
        })

    def gather(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({
            "length": part["length"].iloc[:1].to_numpy(), "query_ids": [part["id"].to_numpy("<i8").tobytes()],
            "queries": [np.stack(part["vector"].to_numpy()).astype("<f8").tobytes()],
        })

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                n = row.length
                edges = np.frombuffer(row.edges, "<i4").reshape(-1, DEGREE + 1)
                shard = Shard(
                    np.frombuffer(row.ids, "<i8").reshape(-1, row.width), np.frombuffer(row.vectors, "<f8").reshape(-1, n),
                    np.frombuffer(row.points, "<f4").reshape(-1, n + 1), edges, row.start,
                )
                yield shard.search(np.frombuffer(row.query_ids, "<i8"), np.frombuffer(row.queries, "<f8").reshape(-1, n), k)

    # Partition counts are given, because little data means much work here.
    index = (
        valid.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
        .repartition(shards, "length", "shard").groupBy("length", "shard")
        .applyInPandas(build, "length int, shard bigint, start int, width int, ids binary, vectors binary, points binary, edges binary")
    )
    asked = (
        valid.where("is_query").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
        .groupBy("length", "block").applyInPandas(gather, "length int, query_ids binary, queries binary")
        .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint"))))
    )
    pairs = cut_lineage(index).repartition(shards, "length", "shard").join(asked.repartition(shards, "length", "shard"), ["length", "shard"])
    found = pairs.mapInPandas(search, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
