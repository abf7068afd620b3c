"""How influential users are, by who likes their questions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.references import in_parts
from agora.sources.work import write_round

DAMPING = 0.85


def votes(users: DataFrame, questions: DataFrame, likes: DataFrame) -> DataFrame:
    """``voter, author, share``: the part of a user's likes that goes to the
    questions of each author, among users who exist.

    Likes are counted before each join, so a question or user with very many
    of them is counted by many tasks."""
    ids = users.select("id").where("id is not null").distinct()
    given = likes.groupBy("question_id", F.col("user_id").alias("voter")).agg(F.count("*").alias("n"))
    authors = questions.select(F.col("id").alias("question_id"), F.col("user_id").alias("author"))
    counted = given.join(authors, "question_id").groupBy("voter", "author").agg(F.sum("n").alias("n"))
    for column in ("voter", "author"):
        counted = counted.join(ids.withColumnRenamed("id", column), column, "left_semi")
    totals = counted.groupBy("voter").agg(F.sum("n").alias("total"))
    return counted.join(totals, "voter").select("voter", "author", (F.col("n") / F.col("total")).alias("share"))


def user_influence(users: DataFrame, questions: DataFrame, likes: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """The influence of every user: ``user_id, score``.

    Every like is a vote for the author of the question.  A user passes 85 % of
    their score on to those they vote for, in proportion to the votes; what
    users without votes would pass on, and the other 15 %, goes to all users
    alike.  The scores sum to 1.

    Scores are passed on in rounds until each is within ``tolerance`` of its
    exact value, as a share of it.  If no score changes by more than a share e
    in a round, then in no later one can it gain more than e of itself; and
    after j rounds no more than 0.85**j e / 0.15 is left to move at all, which
    soon is less than e of the smallest possible score.  So the error is at
    most e times that number of rounds."""
    ids = write_round(users.select(F.col("id").alias("user_id")).where("user_id is not null").distinct(), "user_influence")
    n = ids.count()
    if not n:
        return ids.withColumn("score", F.lit(0.0))
    shares = write_round(votes(users, questions, likes), "user_influence")
    rounds = math.log(n / (1 - DAMPING) ** 2) / -math.log(DAMPING)
    # Votes stay where their voters are; only scores move between rounds.
    placed = in_parts(shares, "voter").persist()
    voters = shares.select(F.col("voter").alias("user_id"), F.lit(True).alias("votes")).distinct()
    scores = write_round(ids.join(voters, "user_id", "left").select("user_id", F.col("votes").isNotNull().alias("votes"), F.lit(1.0 / n).alias("score"), F.lit(1.0).alias("change")), "user_influence")
    change = 1.0
    while change > tolerance / (rounds + 2):
        idle = scores.where("not votes").agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
        received = (
            placed.join(scores.select(F.col("user_id").alias("voter"), "score"), "voter")
            .groupBy(F.col("author").alias("user_id")).agg(F.sum(F.col("share") * F.col("score")).alias("received"))
        )
        score = (1 - DAMPING + DAMPING * idle) / n + DAMPING * F.coalesce("received", F.lit(0.0))
        after = scores.join(received, "user_id", "left").select("user_id", "votes", score.alias("score"), (F.abs(score - F.col("score")) / score).alias("change"))
        scores = write_round(after, "user_influence")
        change = scores.agg(F.max("change")).first()[0]
    placed.unpersist()
    return scores.select("user_id", "score")
