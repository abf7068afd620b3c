"""Integrity checks, loading and saves on made-up tables."""

import os

import pytest

from agora.plans import forum_jobs as J
from agora.plans import save_jobs as S
from tests.conftest import EDGE_ROWS, write_tables


def violations(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_clean_tables_have_no_violations(spark, edge, seed):
    assert J.validate_forum(spark, edge).count() == 0
    assert J.validate_forum(spark, seed).count() == 0


@pytest.mark.parametrize(
    "table,row,expected",
    [
        ("users", (1, "Dup", "Key"), ("users", "primary_key", "id", 1)),
        ("questions", (6, None, "x", 1), ("questions", "not_null", "title", 6)),
        ("question_likes", (6, 1, 99), ("question_likes", "foreign_key", "question_id", 6)),
        ("replies", (7, 1, 99, 1, "x"), ("replies", "foreign_key", "parent_id", 7)),
    ],
)
def test_each_planted_violation_is_found(spark, table, row, expected):
    rows = {k: list(v) for k, v in EDGE_ROWS.items()}
    rows[table].append(row)
    d = write_tables(spark, rows)
    assert violations(J.validate_forum(spark, d)) == [expected]


def test_null_id_and_copies(spark):
    rows = {k: list(v) for k, v in EDGE_ROWS.items()}
    rows["question_likes"] += [(None, 1, 1), (5, 1, 4)]
    d = write_tables(spark, rows)
    got = violations(J.check_primary_keys(spark, d))
    assert ("question_likes", "primary_key", "id", 5) in got
    assert ("question_likes", "primary_key", "id", None) in got


def test_load_propagates_rejection(spark):
    rows = {k: list(v) for k, v in EDGE_ROWS.items()}
    # User 4 appears twice with different names, so it is rejected, and so
    # are its reply 5, reply 6 under it, and follows 3 and 4 by it.
    rows["users"].append((4, "Di", "Other"))
    d = write_tables(spark, rows)
    out = os.path.join(spark.conf.get("spark.checkpoint.dir"), "load-test")
    summary = {r.table_name: tuple(r)[1:] for r in S.load_forum(spark, d, snapshot=out).collect()}
    assert summary["users"] == (6, 0, 2, 4)
    assert summary["replies"] == (6, 0, 2, 4)
    assert summary["question_follows"] == (5, 0, 2, 3)
    for name, (read, dup, rej, loaded) in summary.items():
        assert read == dup + rej + loaded
    again = {r.table_name: tuple(r)[1:] for r in S.load_forum(spark, d, snapshot=out).collect()}
    assert again == summary
    q = spark.read.parquet(os.path.join(out, "quarantine"))
    assert q.where("table_name = 'replies'").count() == 2


def test_save_users_updates_and_inserts(spark):
    rows = {k: list(v) for k, v in EDGE_ROWS.items()}
    rows["user_saves"] = [
        (1, 1, "Ana", "D'Arc"),
        (2, 99, "X", "Y"),
        (20, None, "New", "Later"),
        (10, None, "New", "Earlier"),
        (3, 2, None, "Bad"),
        (5, 2, "Bo", "Second"),
        (4, 2, "Bo", "First"),
        (10, None, "New", "Earlier"),
    ]
    d = write_tables(spark, rows)
    got = {r.id: (r.fname, r.lname) for r in S.save_users(spark, d).collect()}
    assert got[1] == ("Ana", "D'Arc")
    assert got[2] == ("Bo", "Second")
    assert 99 not in got
    assert got[8] == ("New", "Earlier") and got[9] == ("New", "Later")
    assert len(got) == 7
    ins = sorted(tuple(r) for r in S.insert_users(spark, d).collect())
    assert ins == [(10, 8, "New", "Earlier"), (20, 9, "New", "Later")]
    upd = {r.id: (r.fname, r.lname) for r in S.update_users(spark, d).collect()}
    assert len(upd) == 5 and upd[2] == ("Bo", "Second")
    assert {r.id: (r.fname, r.lname) for r in S.save_users(spark, d).collect()} == got


def test_insert_ids_do_not_depend_on_partitioning(spark):
    # Made-up insert saves spread over many files.
    saves = [(seq, None, f"n{seq}", "x") for seq in range(1000, 0, -7)]
    a = write_tables(spark, {"users": [(5, "a", "b")], "user_saves": saves}, files_per_table=1)
    b = write_tables(spark, {"users": [(5, "a", "b")], "user_saves": saves}, files_per_table=7)
    ra = sorted(tuple(r) for r in S.insert_users(spark, a).collect())
    rb = sorted(tuple(r) for r in S.insert_users(spark, b).collect())
    assert ra == rb
    assert [r[1] for r in ra] == list(range(6, 6 + len(saves)))
    assert [r[0] for r in ra] == sorted(r[0] for r in ra)


def test_save_replies_checks_references(spark):
    rows = {k: list(v) for k, v in EDGE_ROWS.items()}
    rows["reply_saves"] = [
        (1, None, 1, 1, 2, "ok"),
        (2, None, 1, 99, 2, "unknown parent"),
        (3, 6, 9, None, 1, "unknown question"),
        (4, 6, 4, 5, 4, "moved"),
    ]
    d = write_tables(spark, rows)
    got = {r.id: tuple(r)[1:] for r in S.save_replies(spark, d).collect()}
    assert got[7] == (1, 1, 2, "ok")
    assert got[6] == (4, 5, 4, "moved")
    assert len(got) == 7


def test_reference_checks_do_not_sort_the_tables(spark):
    from agora.operators.validation import dangling_references

    # Made-up likes; the second names a question that does not exist.
    likes = spark.createDataFrame([(1, 7), (2, 8), (3, None)], "id long, question_id long")
    found = dangling_references(likes, "question_id", spark.createDataFrame([(7,)], "id long"))
    assert [r["id"] for r in found.collect()] == [2]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" in plan


def test_updates_shuffle_no_other_rows(spark):
    from agora.operators.changes import apply_updates
    from agora.schema import TABLES
    from agora.sources.tables import open_forum

    # Made-up saves: one of a known reply, one of an unknown one.
    f = open_forum(spark, write_tables(spark, {**EDGE_ROWS, "reply_saves": [(1, 6, 4, 5, 4, "moved"), (2, 99, 4, 5, 4, "lost")]}))
    after = apply_updates(f.raw("replies"), f.raw("reply_saves"), TABLES["replies"])
    assert sorted(map(tuple, after.collect())) == [*EDGE_ROWS["replies"][:5], (6, 4, 5, 4, "moved")]
    kept = after._jdf.queryExecution().executedPlan().toString().split("BroadcastHashJoin")
    assert any("LeftAnti" in part.split("\n")[0] for part in kept[1:])


def test_checks_in_many_parts(spark, monkeypatch):
    from agora.functions import references
    from agora.operators.validation import validate_forum
    from agora.sources.tables import open_forum

    monkeypatch.setattr(references, "PART_ROWS", 2)
    d = write_tables(spark, {"users": [(k, "a", "b") for k in (1, 2, 3, 4, 4)], "questions": [(7, "t", "b", 1), (8, "t", "b", 9)]})
    f = open_forum(spark, d)
    assert references.in_parts(f.raw("users"), "id").rdd.getNumPartitions() == 3
    found = validate_forum({n: f.raw(n) for n in ("users", "questions", "question_follows", "replies", "question_likes")}).collect()
    assert sorted(tuple(r) for r in found) == [("questions", "foreign_key", "user_id", 8), ("users", "primary_key", "id", 4)]
