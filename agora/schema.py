"""Declarations of the five forum tables and their three save logs.

Parquet makes every field nullable on read, so the rules a row must obey
(required columns, primary key, references) live here rather than in the
files.  Operators select columns by name and cast them to these types.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ForeignKey:
    column: str
    table: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    required: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)
    key: str = "id"
    # True when two rows with the same key are always exact copies, so
    # de-duplicating on the key alone is the same as on the whole row.
    copies_share_key: bool = False

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def type_of(self, column: str) -> T.DataType:
        return self.schema[column].dataType


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


L, S = T.LongType(), T.StringType()

USERS = TableSpec(
    "users",
    _struct(("id", L), ("fname", S), ("lname", S)),
    required=("fname", "lname"),
)
QUESTIONS = TableSpec(
    "questions",
    _struct(("id", L), ("title", S), ("body", S), ("user_id", L)),
    required=("title", "body", "user_id"),
    foreign_keys=(ForeignKey("user_id", "users"),),
    copies_share_key=True,
)
QUESTION_FOLLOWS = TableSpec(
    "question_follows",
    _struct(("id", L), ("user_id", L), ("question_id", L)),
    required=("user_id", "question_id"),
    foreign_keys=(ForeignKey("user_id", "users"), ForeignKey("question_id", "questions")),
    copies_share_key=True,
)
REPLIES = TableSpec(
    "replies",
    _struct(("id", L), ("question_id", L), ("parent_id", L), ("user_id", L), ("body", S)),
    required=("question_id", "user_id", "body"),
    foreign_keys=(
        ForeignKey("question_id", "questions"),
        ForeignKey("parent_id", "replies"),
        ForeignKey("user_id", "users"),
    ),
    copies_share_key=True,
)
QUESTION_LIKES = TableSpec(
    "question_likes",
    _struct(("id", L), ("user_id", L), ("question_id", L)),
    required=("user_id", "question_id"),
    foreign_keys=(ForeignKey("user_id", "users"), ForeignKey("question_id", "questions")),
    copies_share_key=True,
)

# Parents before children: the order in which a load validates references.
TABLES: dict[str, TableSpec] = {
    t.name: t for t in (USERS, QUESTIONS, QUESTION_FOLLOWS, REPLIES, QUESTION_LIKES)
}


def _save_log(name: str, target: TableSpec) -> TableSpec:
    """A save log: ``seq`` orders the saves, ``id`` NULL means insert."""
    fields = [T.StructField("seq", L, True)] + list(target.schema.fields)
    return TableSpec(
        name,
        T.StructType(fields),
        required=target.required,
        foreign_keys=target.foreign_keys,
        key="seq",
        copies_share_key=True,
    )


SAVE_LOGS: dict[str, TableSpec] = {
    "users": _save_log("user_saves", USERS),
    "questions": _save_log("question_saves", QUESTIONS),
    "replies": _save_log("reply_saves", REPLIES),
}


def times_of(table: str) -> TableSpec:
    """When the rows of ``table`` were created, by the clock of the user's
    device, and when they were received."""
    name = {"questions": "question_times", "question_follows": "follow_times", "question_likes": "like_times", "replies": "reply_times"}[table]
    time = T.TimestampNTZType()
    return TableSpec(name, _struct(("id", L), ("created_at", time), ("received_at", time)), required=("received_at",), copies_share_key=True)
