"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.sources.work import write_round


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every end of ``edges`` (``a bigint, b bigint``);
    a component is named by its smallest id.

    Each round gives every vertex the smallest name among its neighbours and
    then follows that name once more, so chains shorten quickly.  Rounds are
    kept as tables in the shared work folder."""
    both = write_round(edges.where("a <> b").select("a", "b").union(edges.where("a <> b").select("b", "a")).distinct(), "components")
    names = both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component"))
    while True:
        names = write_round(names, "components")
        heard = (
            both.join(names.select(F.col("id").alias("b"), F.col("component").alias("heard")), "b")
            .groupBy(F.col("a").alias("id")).agg(F.min("heard").alias("heard"))
        )
        nearer = names.join(heard, "id").select("id", "component", F.least("component", "heard").alias("next"))
        further = names.select(F.col("id").alias("next"), F.col("component").alias("further"))
        after = write_round(nearer.join(further, "next").select("id", F.least("next", "further").alias("name"), "component"), "components")
        names = after.select("id", F.col("name").alias("component"))
        if after.where("name <> component").isEmpty():
            return names
