import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="agora-tests-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("agora-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", work)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def write_tables(spark, rows: dict[str, list[tuple]], files_per_table: int = 1) -> str:
    """Write small forum tables built by a test into a fresh folder, one
    Parquet folder per table (split into ``files_per_table`` files)."""
    from agora.schema import SAVE_LOGS, TABLES

    d = tempfile.mkdtemp(prefix="agora-fixture-")
    specs = {**TABLES, **{s.name: s for s in SAVE_LOGS.values()}}
    for name, spec in specs.items():
        df = spark.createDataFrame(rows.get(name, []), spec.schema)
        df.repartition(files_per_table).write.parquet(os.path.join(d, name))
    return d


@pytest.fixture(scope="session")
def seed(spark):
    """A small forum without errors, made up for the tests."""
    return write_tables(
        spark,
        {
            "users": [(10, "Ivo", "Maas"), (11, "Lea", "Noor"), (12, "Kai", "Oduya"), (15, "Uma", "Pell")],
            "questions": [(20, "Why rain", "x", 12), (21, "How far", "y", 10), (24, "What now", "z", 12), (25, "Who", "w", 15)],
            "question_follows": [(1, 10, 20), (2, 11, 20), (4, 15, 24), (5, 12, 21), (6, 10, 24)],
            "replies": [(30, 24, None, 10, "p"), (31, 24, 30, 15, "q"), (33, 24, 31, 10, "r"), (34, 20, None, 11, "s")],
            "question_likes": [(7, 11, 25), (8, 11, 21), (9, 15, 21), (12, 10, 25), (13, 12, 25)],
        },
    )


EDGE_ROWS = {
    # Made-up rows with duplicate edges and names, ties, a gap in ids, users
    # without questions, a grandchild reply and a parent under another
    # question.
    "users": [(1, "Ana", "Ito"), (2, "Bo", "O'Neil"), (3, "Ana", "Ito"), (4, "Di", "Roy"), (7, "Cy", "Zed")],
    "questions": [(1, "Who knows", "a", 1), (2, "who else", "b", 1), (3, "Unliked", "c", 1),
                  (4, "École", "d", 2), (5, "Other", "e", 3)],
    "question_follows": [(1, 1, 4), (2, 3, 4), (3, 4, 3), (4, 4, 3), (5, 2, 5)],
    "replies": [(1, 1, None, 2, "a"), (2, 1, 1, 1, "b"), (3, 1, 1, 3, "c"), (4, 1, 2, 2, "d"),
                (5, 4, None, 4, "e"), (6, 2, 5, 1, "f")],
    "question_likes": [(1, 2, 1), (2, 2, 1), (3, 3, 1), (4, 4, 2), (5, 1, 4)],
}


@pytest.fixture(scope="session")
def edge(spark):
    return write_tables(spark, EDGE_ROWS)
