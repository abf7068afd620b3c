"""Approximate answers from mergeable sketches.

* Distinct likers per question use Apache DataSketches HLL sketches
  (``hll_sketch_agg``), merged across map tasks like any partial aggregate.
  With 2**14 buckets the relative standard error is about 0.8%, and while a
  sketch holds few values it keeps them as exact coupons, so small counts
  (up to a few hundred) come out exact.
* Like-count percentiles use ``percentile_approx`` (a Greenwald-Khanna
  summary) over the per-question counts with a rank error of 1/10000.
* Heavy hitters are the questions above a share of all likes.  Counting per
  question with partial aggregation already reduces every map task to one
  row per question it saw, so the counts are exact and the cut sits halfway
  between the share that must be reported and the share that must not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.metrics import edge_counts, question_num_likes

HLL_LG_BUCKETS = 14
PERCENTILE_ACCURACY = 10_000


def approx_distinct_likers(likes: DataFrame) -> DataFrame:
    """``(question_id, distinct_likers)`` for every liked question id.

    Repeated rows do not change a sketch, so the raw table will do."""
    return likes.groupBy("question_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_BUCKETS)).cast("bigint").alias("distinct_likers")
    )


def approx_like_count_percentiles(questions: DataFrame, likes: DataFrame, ps=(0.5, 0.9, 0.99)) -> DataFrame:
    """``(p, value)``: approximate percentiles of likes per question, zero
    included."""
    counts = question_num_likes(questions, likes)
    q = counts.agg(F.percentile_approx("num_likes", list(ps), PERCENTILE_ACCURACY).alias("_v"))
    return q.select(F.posexplode("_v").alias("_i", "value")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in ps]), F.col("_i") + 1).alias("p"),
        F.col("value").cast("bigint"),
    )


def heavy_hitter_questions(likes: DataFrame, report_share: float = 0.001, ignore_share: float = 0.0005) -> DataFrame:
    """Questions holding at least ``report_share`` of all likes, none below
    ``ignore_share``: ``(question_id, est_likes)``."""
    counts = edge_counts(likes, "question_id", "est_likes")
    # One row; the counts below it are shuffled once for both uses.
    total = counts.agg(F.sum("est_likes").alias("total"))
    cut = F.col("total") * ((report_share + ignore_share) / 2)
    return counts.join(F.broadcast(total)).where(F.col("est_likes") >= cut).select(
        "question_id", F.col("est_likes").cast("bigint")
    )
