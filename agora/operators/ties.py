"""Who answers whom: ties between users, the forum's core, and communities.

A reply answers the writer of its parent or, at the top of a thread, the
author of its question.  Two users are tied if either ever answered the
other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.components import components
from agora.sources.work import write_round

JOB = "user_communities"
KEPT_GAIN = 0.8
MOVES = 4


def user_ties(users: DataFrame, questions: DataFrame, replies: DataFrame) -> DataFrame:
    """``a, b, weight`` with ``a < b`` for every two tied users who exist;
    the weight is the number of replies, of both together, to the other.

    Replies are counted by writer before each join, so those to one question
    or reply are added up by many tasks."""
    tops = replies.where("parent_id is null").groupBy(F.col("question_id").alias("id"), F.col("user_id").alias("writer")).agg(F.count("*").alias("n"))
    below = replies.where("parent_id is not null").groupBy(F.col("parent_id").alias("id"), F.col("user_id").alias("writer")).agg(F.count("*").alias("n"))
    answers = tops.join(questions.select("id", "user_id"), "id").union(below.join(replies.select("id", "user_id"), "id"))
    pairs = answers.where("writer <> user_id").groupBy(F.least("writer", "user_id").alias("a"), F.greatest("writer", "user_id").alias("b")).agg(F.sum("n").alias("weight"))
    ids = users.select("id").where("id is not null").distinct()
    return pairs.join(ids.withColumnRenamed("id", "a"), "a", "left_semi").join(ids.withColumnRenamed("id", "b"), "b", "left_semi").select("a", "b", "weight")


def _both_ways(ties: DataFrame) -> DataFrame:
    return ties.union(ties.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight"))


def user_core_numbers(users: DataFrame, ties: DataFrame) -> DataFrame:
    """``user_id, num_ties, core_number`` of every user: the largest k for
    which the user belongs to a set whose members are each tied to k others in
    it.

    Every user starts with their number of ties as an upper bound.  In each
    round a bound falls to the largest k such that k of the user's neighbours
    have bounds of k or more; where no bound falls any more, they are the core
    numbers.  Neighbours are counted by their bound first, so a user with very
    many ties is one row for each different bound.  The bounds are joined where
    they lie: broadcast, they would pass through the driver in every round."""
    links = _both_ways(write_round(ties, "user_core_numbers")).select("a", "b").repartition("b").persist()
    bounds = write_round(links.groupBy(F.col("b").alias("id")).agg(F.count("*").alias("num_ties")).withColumn("bound", F.col("num_ties")), "user_core_numbers")
    left, before = bounds.agg(F.sum("bound")).first()[0], None
    highest_first = Window.partitionBy("a").orderBy(F.desc("bound"))
    while left != before:
        heard = links.join(bounds.select(F.col("id").alias("b"), "bound").hint("shuffle_hash"), "b").groupBy("a", "bound").agg(F.count("*").alias("n"))
        reached = heard.withColumn("as_high", F.sum("n").over(highest_first)).groupBy(F.col("a").alias("id")).agg(F.max(F.least("bound", "as_high")).alias("bound"))
        bounds = write_round(bounds.select("id", "num_ties").hint("shuffle_hash").join(reached, "id"), "user_core_numbers")
        left, before = bounds.agg(F.sum("bound")).first()[0], left
    links.unpersist()
    ids = users.select("id").where("id is not null").distinct()
    return ids.join(bounds.hint("shuffle_hash"), "id", "left").select(
        F.col("id").alias("user_id"), F.coalesce("num_ties", F.lit(0)).alias("num_ties"), F.coalesce("bound", F.lit(0)).alias("core_number")
    )


def user_communities(users: DataFrame, ties: DataFrame) -> DataFrame:
    """Communities of users who mostly answer each other: ``user_id,
    community_id`` (its lowest user id), ``community_size``.

    Users start alone.  In rounds, communities join the partner with whom
    modularity rises most, until it rises with none; then single users move to
    the neighbouring community that suits them best, in ``MOVES`` rounds, of
    which the best is kept.  At the end a community whose members are not all
    linked inside it is divided, which only raises modularity.  Users without
    ties are alone."""
    ties = write_round(ties, JOB)
    links = _both_ways(ties)
    strengths = write_round(links.groupBy(F.col("a").alias("id")).agg(F.sum("weight").alias("strength")), JOB)
    double = strengths.agg(F.sum("strength")).first()[0] or 1
    members = strengths.select(F.col("id").alias("user_id"), F.col("id").alias("community"))
    near, sizes = links, strengths
    while True:
        best = write_round(_partners(near, sizes, double), JOB)
        if best.isEmpty():
            break
        names = write_round(_joined(near, best, double), JOB)
        members = write_round(_renamed(members, names, "community"), JOB)
        near = _renamed(_renamed(near, names, "a"), names, "b").where("a <> b")
        near = write_round(near.groupBy("a", "b").agg(F.sum("weight").alias("weight")), JOB)
        sizes = write_round(_renamed(sizes, names, "id").groupBy("id").agg(F.sum("strength").alias("strength")), JOB)
    members = _moved(strengths.join(members.withColumnRenamed("user_id", "id"), "id"), links, double)
    of_a, of_b = (members.select(F.col("id").alias(end), F.col("community").alias(f"of_{end}")) for end in ("a", "b"))
    linked = components(ties.join(of_a, "a").join(of_b, "b").where("of_a = of_b"))
    named = linked.join(linked.groupBy("component").agg(F.count("*").alias("size")), "component")
    ids = users.select(F.col("id")).where("id is not null").distinct()
    return ids.join(named, "id", "left").select(
        F.col("id").alias("user_id"), F.coalesce("component", "id").alias("community_id"), F.coalesce("size", F.lit(1)).alias("community_size")
    )


def _renamed(rows: DataFrame, names: DataFrame, column: str) -> DataFrame:
    """``rows`` with the names in ``column`` replaced where ``names`` (``old,
    new``) has another."""
    found = rows.join(names.withColumnRenamed("old", column), column, "left")
    return found.withColumn(column, F.coalesce("new", column)).drop("new")


def _partners(near: DataFrame, sizes: DataFrame, double: int) -> DataFrame:
    """For each community the one whose joining raises modularity most:
    ``id, strength, gain, partner, partner_strength``; none without a gain."""
    ends = near.join(sizes.select(F.col("id").alias("a"), F.col("strength").alias("of_a")), "a").join(sizes.select(F.col("id").alias("b"), F.col("strength").alias("of_b")), "b")
    gain = F.col("weight") - F.col("of_a") * F.col("of_b") / double
    # Equal gains are told apart by the pair, so that the best pair of all is
    # the choice of both its members.
    pair = F.xxhash64(F.least("a", "b"), F.greatest("a", "b"))
    best = F.max(F.struct(gain.alias("gain"), pair.alias("pair"), F.col("b"), F.col("of_b")))
    return ends.where(gain > 1e-9).groupBy(F.col("a").alias("id"), F.col("of_a").alias("strength")).agg(best.alias("best")).select(
        "id", "strength", "best.gain", F.col("best.b").alias("partner"), F.col("best.of_b").alias("partner_strength")
    )


def _joined(near: DataFrame, best: DataFrame, double: int) -> DataFrame:
    """New names, ``old, new``, for communities that join others.

    Two that choose each other join.  Others who chose one of the two follow,
    if those before them leave at least ``KEPT_GAIN`` of the gain.  They go by
    falling gain, in groups whose strengths are added up first, so that a
    community whom very many follow is no long list in one task."""
    chosen = best.select(F.col("id").alias("partner"), F.col("partner").alias("back"))
    pairs = best.join(chosen, "partner").where("id = back").select("id", F.greatest("id", "partner").alias("root"), (F.col("strength") + F.col("partner_strength")).alias("total"))
    followers = best.join(pairs.select("id"), "id", "left_anti").join(pairs.withColumnRenamed("id", "partner"), "partner")
    followers = followers.withColumn("step", F.floor(F.log2("gain") * 4)).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(64)))
    in_order = Window.partitionBy("root").orderBy(F.desc("step"), "part")
    before = followers.groupBy("root", "step", "part").agg(F.sum("strength").alias("more")).withColumn("more", F.sum("more").over(in_order))
    tied = (
        near.join(followers.select(F.col("id").alias("a"), "root"), "a").join(pairs.select(F.col("id").alias("b"), F.col("root").alias("of_b")), "b")
        .where("root = of_b").groupBy(F.col("a").alias("id")).agg(F.sum("weight").alias("tied"))
    )
    left = F.col("tied") - F.col("strength") * (F.col("total") + F.col("more") - F.col("strength")) / double
    following = followers.join(before, ["root", "step", "part"]).join(tied, "id").where(left >= KEPT_GAIN * F.col("gain"))
    return pairs.where("id <> root").select(F.col("id").alias("old"), F.col("root").alias("new")).union(following.select("id", "root"))


def _moved(members: DataFrame, links: DataFrame, double: int) -> DataFrame:
    """The best division, ``id, community``, among ``members`` (``id, strength,
    community``) and those that rounds of moves lead to.  In each round all
    users choose at once, by the communities as they were before it."""
    placed = links.repartition("b").persist()
    best = kept = None
    for _ in range(MOVES + 1):
        now = members.join(members.groupBy("community").agg(F.sum("strength").alias("total")), "community")
        near = (
            placed.join(now.select(F.col("id").alias("b"), F.col("community").alias("near"), F.col("total").alias("near_total")), "b")
            .groupBy(F.col("a").alias("id"), "near", "near_total").agg(F.sum("weight").alias("weight"))
        )
        own = F.col("near") == F.col("community")
        score = F.col("weight") - F.col("strength") * (F.col("near_total") - F.when(own, F.col("strength")).otherwise(0)) / double
        choice = now.join(near, "id").groupBy("id", "strength", "community", "total").agg(
            F.coalesce(F.max(F.when(own, F.col("weight"))), F.lit(0)).alias("tied"), F.max(F.struct(score.alias("score"), own.alias("own"), F.col("near"))).alias("next")
        )
        # A user without ties in their own community stays only if no other gains.
        alone = -F.col("strength") * (F.col("total") - F.col("strength")) / double
        choice = write_round(choice.withColumn("next", F.when(F.col("next.score") > alone, F.col("next.near")).otherwise(F.col("community"))), JOB)
        quality = choice.agg(F.sum(F.col("tied") / double - F.col("strength") / double * F.col("total") / double)).first()[0]
        if best is None or quality > best:
            best, kept = quality, choice.select("id", "community")
        members = choice.select("id", "strength", F.col("next").alias("community"))
    placed.unpersist()
    return kept
