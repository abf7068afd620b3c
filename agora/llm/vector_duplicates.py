"""Near-duplicate vectors by NN-descent.

Every vector keeps a short list of its nearest neighbours.  The lists start
from vectors that lie on the same side of some random planes.  In each round
the neighbours of a vector, and those that count it among theirs, are compared
with one another, because neighbours of a neighbour tend to be near; the lists
are refined until a round adds hardly any near duplicates to them.

A list that holds nothing but near duplicates is full: there may be more of
them than it has places.  Such lists are enlarged to the whole group that the
links found so far connect, and the group is compared exactly, block by block
inside tasks, so a group of any size is counted in full without a row for each
pair.  At last the links of some vectors are counted against the whole table.
If too many of them had been missed, the lists get twice as long and the
descent goes on.

The descent works on vectors rounded to 8 bits a component, with a little
slack; only exact comparisons in double precision decide about links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.llm.components import components
from agora.llm.near_duplicates import whole_groups
from agora.sources.work import cut_lineage

NEIGHBOURS = 10
TABLES = 8
# Vectors that meet at once while lists are refined, and in exact comparisons.
MEETING = 256
BLOCK = 8192
# Rounding to 8 bits moves a cosine by less than this.
SLACK = 0.02
# Share of near duplicates that the last round of a descent may have added.
SETTLED = 0.01
AUDITED = 200
RECALL = 0.995


def smallest_reachable(linked: np.ndarray, names: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the smallest name that links
    lead to."""
    while True:
        heard = np.where(linked, names, np.iinfo("int64").max).min(axis=1, initial=np.iinfo("int64").max)
        after = np.minimum(names, heard)
        if (after == names).all():
            return names
        names = after


def side_of_planes(nodes: DataFrame, length: int, bits: int, seed: int) -> DataFrame:
    """``centre, id``: for each of ``TABLES`` sets of random planes, vectors of
    one label on the same side of all of them share a centre."""
    planes = np.random.default_rng(seed).normal(size=(length, TABLES * bits)).astype("float32")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            signs = np.frombuffer(b"".join(batch["small"]), "int8").reshape(len(batch), -1) @ planes > 0
            keys = signs.reshape(len(batch), TABLES, bits) @ (1 << np.arange(bits, dtype="int64"))
            yield pd.DataFrame({
                "label": np.repeat(batch["label"].to_numpy(), TABLES), "table": np.tile(np.arange(TABLES), len(batch)),
                "key": keys.ravel(), "id": np.repeat(batch["id"].to_numpy(), TABLES),
            })

    sides = nodes.select("id", "label", "small").mapInPandas(run, "label string, table bigint, key bigint, id bigint")
    return sides.select(F.xxhash64("label", "table", "key").alias("centre"), "id")


def meet(members: DataFrame, nodes: DataFrame, k: int, threshold: float, tasks: int) -> DataFrame:
    """Compare the vectors that share a centre: ``a, b, score`` with the ``k``
    nearest others of each, and a row with the score 2 to the smallest id of
    the group that links connect it to.

    A centre with very many vectors is split into meetings of ``MEETING``."""
    counts = members.groupBy("centre").agg(F.ceil(F.count("*") / MEETING).alias("parts"))
    place = F.xxhash64("centre", F.pmod(F.xxhash64("id", "centre"), "parts"))
    placed = members.join(counts, "centre").select("id", place.alias("place")).join(nodes.select("id", "label", "small"), "id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, "place"):
            if len(group) < 2:
                continue
            ids = group["id"].to_numpy()
            points = np.frombuffer(b"".join(group["small"]), "int8").reshape(len(ids), -1).astype("float32")
            points /= np.sqrt((points**2).sum(axis=1, keepdims=True))
            near = points @ points.T
            near[ids[:, None] == ids] = -2
            width = min(k, len(ids) - 1)
            best = np.argpartition(-near, width - 1, axis=1)[:, :width]
            linked = near >= threshold - SLACK
            names = smallest_reachable(linked, ids) if linked.any() else ids
            other = names != ids
            yield pd.DataFrame({
                "a": np.r_[np.repeat(ids, width), ids[other]], "b": np.r_[ids[best].ravel(), names[other]],
                "score": np.r_[np.take_along_axis(near, best, axis=1).ravel(), np.full(other.sum(), 2.0)],
            })

    met = placed.repartition(tasks, "place").sortWithinPartitions("place").mapInPandas(run, "a bigint, b bigint, score double")
    return met.where("score > -1.5")


def descend(nodes: DataFrame, start: DataFrame, k: int, threshold: float, tasks: int) -> tuple[DataFrame, DataFrame]:
    """Refine neighbour lists from the meetings in ``start`` until they settle.

    Returns the lists ``a, b, score`` and links ``a, b`` between vectors that
    are near duplicates up to ``SLACK``."""
    nearest = Window.partitionBy("a").orderBy(F.desc("score"), "b")
    lists, links, members = None, None, start
    while True:
        found = cut_lineage(meet(members, nodes, k, threshold, tasks))
        new_links = found.where("score = 2").select("a", "b").distinct()
        links = new_links if links is None else links.union(new_links)
        both = found.where("score < 2").withColumn("fresh", F.lit(True))
        if lists is not None:
            both = both.union(lists.select("a", "b", "score", F.lit(False).alias("fresh")))
        merged = both.groupBy("a", "b").agg(F.max("score").alias("score"), F.min("fresh").alias("fresh"))
        lists = cut_lineage(merged.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k).drop("place"))
        # Full lists are left out: they are enlarged in any case.
        near = F.col("score") >= threshold - SLACK
        per_list = lists.where(near).groupBy("a").agg(F.count("*").alias("near"), F.count_if("fresh").alias("fresh")).where(F.col("near") < k)
        known, fresh = per_list.agg(F.coalesce(F.sum("near"), F.lit(0)), F.coalesce(F.sum("fresh"), F.lit(0))).first()
        if members is not start and fresh <= SETTLED * known:
            return lists, links
        members = (
            lists.select(F.col("a").alias("centre"), F.col("b").alias("id")).union(lists.select(F.col("b").alias("centre"), F.col("a").alias("id")))
            .union(nodes.select(F.col("id").alias("centre"), "id")).distinct()
        )


def exact_links(nodes: DataFrame, groups: DataFrame, threshold: float, tasks: int) -> DataFrame:
    """``a, b, links`` for vectors with links inside their group (``id,
    component``): how many rows are linked to ``a``, and a link towards the
    smallest id that can be reached; one row for each block it meets."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = groups.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    every = dealt.select("id", "component", "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other"))
    placed = every.select(
        "id", F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("place"),
        F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2).alias("side"),
    ).join(nodes.select("id", "vector", "copies"), "id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, "place"):
            ids, copies, side = (group[c].to_numpy() for c in ("id", "copies", "side"))
            points = np.stack(group["vector"].to_numpy())
            one, two = (np.flatnonzero(side == s) for s in ((1, 2) if side.any() else (0, 0)))
            links, names, before = np.zeros(len(ids), dtype="int64"), ids.copy(), None
            while before is None or (before != names).any():
                first, before = before is None, names.copy()
                for at in range(0, len(one), 1024):
                    part = one[at : at + 1024]
                    linked = points[part] @ points[two].T >= threshold
                    linked[part[:, None] == two] = False
                    if first:
                        links[part] += linked @ copies[two]
                        if side.any():
                            links[two] += copies[part] @ linked
                    far = np.iinfo("int64").max
                    names[part] = np.minimum(names[part], np.where(linked, names[two], far).min(axis=1, initial=far))
                    names[two] = np.minimum(names[two], np.where(linked.T, names[part], far).min(axis=1, initial=far))
            some = links > 0
            yield pd.DataFrame({"a": ids[some], "b": names[some], "links": links[some]})

    return placed.repartition(tasks, "place").sortWithinPartitions("place").mapInPandas(run, "a bigint, b bigint, links bigint")


def audit(nodes: DataFrame, groups: DataFrame, threshold: float) -> float:
    """Share of the links of ``AUDITED`` vectors that lie inside their groups,
    by comparing these vectors with all others."""
    named = nodes.select("id", "label", "vector").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sample = named.orderBy(F.xxhash64("id"), "id").limit(AUDITED).toPandas()
    if not len(sample):
        return 1.0
    asked = nodes.sparkSession.sparkContext.broadcast(sample)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ask, found, linked_all = asked.value, 0, 0
        for batch in batches:
            for label, rows in batch.groupby("label"):
                mine = ask[ask["label"] == label]
                if len(mine):
                    linked = np.stack(mine["vector"].to_numpy()) @ np.stack(rows["vector"].to_numpy()).T >= threshold
                    linked &= mine["id"].to_numpy()[:, None] != rows["id"].to_numpy()
                    linked_all += int(linked.sum())
                    found += int((linked & (mine["component"].to_numpy()[:, None] == rows["component"].to_numpy())).sum())
        yield pd.DataFrame({"found": [found], "linked": [linked_all]})

    found, linked = named.mapInPandas(run, "found bigint, linked bigint").agg(F.sum("found"), F.sum("linked")).first()
    return found / linked if linked else 1.0


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label") -> DataFrame:
    """Groups of vectors with equal labels and a cosine of ``threshold`` or
    more.

    Returns one row per row of ``vectors``: ``id_col, n_links`` (other vectors
    linked to it directly), ``component_id`` (the smallest id that links lead
    to, its own included) and ``kept`` (whether that is its own).  Vectors
    without a label, and those that are null, zero or hold a null or
    non-finite component, have no links.  Vectors of different lengths are
    never linked.  Rows that repeat an id count as copies of each other; rows
    without an id are left out; other columns are ignored."""
    spark = vectors.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("string").alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    ).where("id is not null")
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    # The length belongs to the label: only equal ones are compared.
    label = F.concat_ws(":", F.size("vector"), "label")
    keyed = cut_lineage(rows.select(
        "id", F.when(usable, label).alias("label"), F.when(usable, F.col("vector")).alias("vector"),
        F.when(usable, F.xxhash64("vector")).alias("x"), F.when(usable, F.xxhash64(F.lit(1), "vector")).alias("y"),
    ))
    classes = keyed.where("label is not null").groupBy("x", "y", "label").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))

    def scale(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units, small = [], []
            for v in batch["vector"]:
                v = v / np.abs(v).max()  # so that no square overflows
                units.append(v / np.sqrt((v**2).sum()))
                small.append(np.rint(v * 127).astype("int8").tobytes())
            yield batch.assign(vector=units, small=small)

    nodes = cut_lineage(classes.mapInPandas(scale, "x bigint, y bigint, label string, id bigint, copies bigint, vector array<double>, small binary"))
    lengths = [r[0] for r in nodes.select(F.size("vector").alias("length")).distinct().collect()]
    n = nodes.count()
    bits, k, seed = max(1, int(np.log2(max(n, 1) / MEETING)) + 1), NEIGHBOURS, 0
    links = None
    while n:
        starts = [side_of_planes(nodes.where(F.size("vector") == length), length, bits, seed) for length in lengths]
        start = starts[0]
        for more in starts[1:]:
            start = start.union(more)
        _, found = descend(nodes, start, k, threshold, tasks)
        links = found if links is None else links.union(found)
        groups = components(links)
        if audit(nodes, groups, threshold) >= RECALL or k >= n:
            break
        k, seed = 2 * k, seed + 1
    if n:
        exact = cut_lineage(exact_links(nodes, groups, threshold, tasks))
        counted = exact.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
        named = nodes.select("x", "y", "label", "id", "copies").join(counted, "id", "left").join(components(exact), "id", "left")
    else:
        named = nodes.select("x", "y", "label", "id", "copies", F.lit(0).alias("links"), F.col("id").alias("component"))
    found = named.select("x", "y", F.coalesce("component", "id").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "label")
    out = keyed.select("id", "x", "y", "label").join(found, ["x", "y", "label"], "left")
    component = F.coalesce("component", "id")
    return out.select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )
