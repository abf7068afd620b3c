"""The forum refresh against results worked out by hand."""

import os

import pytest

from agora.plans import save_jobs as S
from agora.sources.snapshots import committed_path
from tests.conftest import write_tables

# Made-up rows: user 4 has no last name, question 8 an unknown author; saves
# add a user, a question by that user and a reply to that question.
ROWS = {
    "users": [(1, "Ana", "Ito"), (2, "Bo", "Lim"), (4, "Di", None)],
    "questions": [(5, "q", "b", 1), (8, "r", "b", 99)],
    "question_follows": [(1, 2, 5), (2, 2, 8)],
    "question_likes": [(1, 1, 5), (1, 1, 5)],
    "replies": [(3, 5, None, 2, "x"), (6, 5, 77, 2, "y")],
    "user_saves": [(1, None, "Cy", "Zed"), (2, 2, "Bob", "Lim"), (3, 2, "Rob", "Lim"), (3, 2, "Rob", "Lim"), (4, 4, "Di", "Roy"), (5, None, None, "x")],
    "question_saves": [(1, None, "new", "b", 5), (2, 5, "q", "b", 2), (3, None, "no author", "b", 4), (4, 8, "r", "b", 1)],
    "reply_saves": [(1, None, 9, None, 5, "to the new question"), (2, None, 5, 3, 1, "z"), (3, None, 5, 7, 1, "parent saved in this run"), (4, 3, 5, None, 1, "w")],
}


def test_saves_see_the_rows_saved_before_them(spark, monkeypatch):
    folder = os.path.join(spark.conf.get("spark.checkpoint.dir"), "refreshed")
    forum = write_tables(spark, ROWS)
    with pytest.raises(FileNotFoundError):
        S.read_snapshot(spark, folder)
    counted, frame = [], type(spark.range(1))
    count = frame.count
    monkeypatch.setattr(frame, "count", lambda rows: counted.extend(rows.inputFiles()) or count(rows))
    summary = {r[0]: tuple(r)[1:] for r in S.refresh_forum(spark, forum, folder).collect()}
    # Likes stay as loaded, and loading has counted them.
    assert any("/users/" in file for file in counted) and not any(f"{folder}/question_likes/" in file for file in counted)
    # Rows before, updated, inserted, saves rejected, saves unmatched, rows after.
    assert summary == {
        "users": (2, 1, 1, 1, 1, 3), "questions": (1, 1, 1, 1, 1, 2), "replies": (1, 1, 2, 1, 0, 3),
        "question_follows": (1, 0, 0, 0, 0, 1), "question_likes": (1, 0, 0, 0, 0, 1),
    }
    tables = {name: sorted(map(tuple, t.collect())) for name, t in S.read_snapshot(spark, folder).items()}
    assert tables["users"] == [(1, "Ana", "Ito"), (2, "Rob", "Lim"), (5, "Cy", "Zed")]
    assert tables["questions"] == [(5, "q", "b", 2), (9, "new", "b", 5)]
    assert tables["replies"] == [(3, 5, None, 1, "w"), (7, 9, None, 5, "to the new question"), (8, 5, 3, 1, "z")]
    ids = spark.read.parquet(committed_path(spark, folder, "inserted_ids")).collect()
    assert sorted(map(tuple, ids)) == [("questions", 1, 9), ("replies", 1, 7), ("replies", 2, 8), ("users", 1, 5)]
    assert spark.read.parquet(committed_path(spark, folder, "quarantine")).count() == 4 + 3


def test_a_stopped_run_goes_on_and_stays_hidden(spark, monkeypatch):
    folder = os.path.join(spark.conf.get("spark.checkpoint.dir"), "stopped")
    forum = write_tables(spark, ROWS)
    write, written = S.commit_table, []

    def stops(rows, to, name):
        if (to, name) == (folder, "replies") and name not in written:
            written.append(name)
            raise RuntimeError("stopped")
        return write(rows, to, name)

    monkeypatch.setattr(S, "commit_table", stops)
    with pytest.raises(RuntimeError):
        S.refresh_forum(spark, forum, folder)
    with pytest.raises(FileNotFoundError):
        S.read_snapshot(spark, folder)
    after = S.refresh_forum(spark, forum, folder).collect()
    assert sorted(after) == sorted(S.refresh_forum(spark, forum).collect())
    assert S.read_snapshot(spark, folder)["users"].count() == 3
