"""Consecutive numbering and top-n over a total order, without one-task plans.

``row_number()`` over an unpartitioned window moves every row into a single
task.  ``number_rows`` instead range-partitions the rows, numbers them inside
each partition and adds the row count of all earlier partitions; the table of
per-partition counts has one row per partition, so broadcasting it is safe
whatever the data size.  ``top_n`` returns a report of n rows by Spark's
TakeOrderedAndProject, and ranks all rows with ``number_rows``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.sources.work import cut_lineage

# monotonically_increasing_id() puts the partition index in the upper 31 bits
# and the row's position inside the partition in the lower 33 bits.
_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "rank", start: int = 1) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order``.

    ``order`` must be a total order (end it with a unique column); the
    numbering is then independent of how the input was partitioned."""
    staged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # Counting and numbering must see the same partitions, so the ranged rows
    # are materialised once and both steps read them.
    staged = cut_lineage(staged)
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = staged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    return (
        staged.join(F.broadcast(offsets), F.shiftright(staged["_mid"], _ROW_BITS) == offsets["_part"])
        .withColumn(name, F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_ROW_MASK)) + F.lit(start))
        .drop("_mid", "_part", "_off")
    )


def top_n(df: DataFrame, order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """First ``n`` rows of ``order`` with their 1-based rank.

    ``n == 0`` gives no rows.  ``n < 0`` ranks all rows in parallel, which
    needs the shared checkpoint folder; a positive n is the size of a report
    that one task can hold."""
    if n == 0:
        return df.withColumn(name, F.lit(None).cast("bigint")).limit(0)
    if n < 0:
        return number_rows(df, order, name)
    head = df.orderBy(*order).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
