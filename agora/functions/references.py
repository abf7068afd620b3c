"""Which references name no row, found in parts of bounded size.

Ids compress so well that a file of ordinary size holds tens of millions of
them, too many for one task to hold in a hash table.  ``in_parts`` therefore
deals rows out by key into parts of about ``PART_ROWS``: a larger table has
more parts, not larger ones.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_ROWS = 1 << 19


def in_parts(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt out by ``keys``, about ``PART_ROWS`` to a part."""
    return rows.repartition(max(1, math.ceil(rows.count() / PART_ROWS)), *keys)


def missing_values(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The values of ``column`` that are no ``id`` of ``ids``, as a frame with
    that column.

    Large ``rows`` should be dealt out by their own id, so that a value which
    very many of them share is reduced by many tasks, and ``ids`` by id."""
    values = rows.select(column).where(F.col(column).isNotNull()).distinct()
    return values.join(ids.select(F.col("id").alias(column)).hint("shuffle_hash"), column, "left_anti")
