"""agora: set-at-a-time analytics over question-and-answer forum data on Spark.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own column expressions, so Catalyst can push filters into the Parquet scan,
prune columns, aggregate partially before each shuffle and pick join
strategies at run time.

Subpackages:

* ``sources``    -- reading the forum tables by their declared schema, and
                    writing new table snapshots.
* ``functions``  -- column helpers (value coercion, ASCII-folded LIKE).
* ``operators``  -- lookups, relationship joins, metrics, rankings, reply
                    threads, integrity checks, saves and sketches.
* ``plans``      -- whole jobs of the form ``job(spark, tables_dir)`` that
                    read the tables and run one operator with its arguments.
* ``streaming``  -- Structured Streaming versions of the counting, ranking,
                    validation and save jobs.
"""

from agora.schema import TABLES, SAVE_LOGS, TableSpec

__all__ = ["TABLES", "SAVE_LOGS", "TableSpec"]
