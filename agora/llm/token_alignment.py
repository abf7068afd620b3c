"""How the tokens of two tokenizers line up over a corpus.

The first tokenizer is a byte-level BPE, the second a SentencePiece BPE.  Both
cut a text into tokens that cover its bytes; where tokens of both end at the
same byte, the two are linked.  How often two ids are linked over the whole
corpus tells which ids stand for each other.

Copies of a text align in the same way, so texts are shuffled first and each
distinct one is tokenised and aligned once; its links count as often as it
occurs.  The measures of each text are then joined to the documents that hold
it.

Of two linked tokens one ends with the other, so there are at most as many
kinds of links as the tokens of both vocabularies have endings, whatever the
size of the corpus.  The table of their counts can therefore be broadcast.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from agora.llm.files import read_local
from agora.sources.work import cut_lineage

# Links that a task holds before it counts them.
HELD_LINKS = 2_000_000
# Ids of the second tokenizer stay below this; a pair of ids is one number.
IDS = 1 << 20
# How byte-level BPE cuts text before it merges.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable characters stand for themselves, the others follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Aligner:
    def __init__(self, byte_bpe: bytes, piece_bpe: bytes):
        vocabulary = Tokenizer.from_str(byte_bpe.decode("utf-8"))
        special = {t.content for t in vocabulary.get_added_tokens_decoder().values()}
        values = byte_values()
        ranks = {bytes(values[c] for c in token): i for token, i in vocabulary.get_vocab().items() if token not in special}
        self.first = tiktoken.Encoding("first", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.first_bytes = {i: token for token, i in ranks.items()}
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_bpe)
        pieces = {i: self.second.id_to_piece(i) for i in range(self.second.get_piece_size())}
        self.second_bytes = {i: bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode("utf-8") for i, p in pieces.items()}
        self.first_lengths, self.second_lengths = (
            np.array([len(found.get(i, b"")) for i in range(1 + max(found))]) for found in (self.first_bytes, self.second_bytes)
        )
        self.size = 1 + max(*self.first_bytes, *self.second_bytes)
        # Each id with what may follow it: "," inside a side, "|" and ";" at its end.
        self.names = [f"{i}{mark}" for mark in ",|;" for i in range(self.size)]

    def align(self, text: str) -> tuple[int, int, str, np.ndarray] | None:
        """The numbers of tokens of either kind, the groups as text, and the
        links as numbers; None where the bytes of the tokens are not a space
        and the text."""
        one = self.first.encode_ordinary(f" {text}")
        two = self.second.encode(text)
        data = f" {text}".encode("utf-8")
        # Byte-level tokens always give the text back; pieces may not.
        if b"".join(map(self.second_bytes.__getitem__, two)) != data:
            return None
        ids_one, ids_two = np.array(one), np.array(two)
        ends_one, ends_two = np.cumsum(self.first_lengths[ids_one]), np.cumsum(self.second_lengths[ids_two])
        at = np.searchsorted(ends_two, ends_one)
        together = ends_two[at] == ends_one
        last_one, last_two = np.flatnonzero(together), at[together]
        # Each group is written with its tokens of the first kind, then those of
        # the second, so a token moves by the tokens of the other kind before it.
        ends = np.zeros(len(two), dtype=bool)
        ends[last_two] = True
        group_one, group_two = np.cumsum(together) - together, np.cumsum(ends) - ends
        written = np.empty(len(one) + len(two), dtype="int64")
        written[np.arange(len(one)) + np.r_[0, last_two + 1][group_one]] = ids_one + self.size * together
        written[np.arange(len(two)) + (last_one + 1)[group_two]] = ids_two + 2 * self.size * ends
        groups = "".join(map(self.names.__getitem__, written.tolist()))[:-1]
        return len(one), len(two), groups, ids_one[last_one] * IDS + ids_two[last_two]


@lru_cache(maxsize=1)
def aligner(byte_bpe: bytes, piece_bpe: bytes) -> Aligner:
    return Aligner(byte_bpe, piece_bpe)


def align_texts(texts: DataFrame, byte_bpe_path: str, piece_bpe_path: str) -> DataFrame:
    """Align each row of ``key, text, copies``.

    Returns two kinds of rows: ``key, n_a, n_b, groups_sha256, links`` for each
    text, and ``pair, n`` for the links that a task has counted."""
    models = texts.sparkSession.sparkContext.broadcast((read_local(byte_bpe_path), read_local(piece_bpe_path)))

    names = {"key": pa.binary(), "n_a": pa.int64(), "n_b": pa.int64(), "groups_sha256": pa.string(), "links": pa.binary(), "pair": pa.int64(), "n": pa.int64()}
    schema = pa.schema(list(names.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(*models.value)
        held: list[tuple[np.ndarray, int]] = []

        def count() -> pa.RecordBatch:
            pairs, at = np.unique(np.concatenate([links for links, _ in held]), return_inverse=True)
            # Whole numbers below 2**53 add up exactly as doubles.
            n = np.bincount(at, np.repeat([float(copies) for _, copies in held], [len(links) for links, _ in held])).astype("int64")
            held.clear()
            empty = [pa.nulls(len(pairs), kind) for kind in list(names.values())[:5]]
            return pa.RecordBatch.from_arrays([*empty, pa.array(pairs), pa.array(n)], schema=schema)

        waiting = 0
        for batch in batches:
            rows = []
            for text, copies in zip(batch.column(1), batch.column(2).to_pylist()):
                found = align.align(text.as_py())
                if found is None:
                    rows.append((0, 0, "", b""))
                    continue
                n_a, n_b, groups, links = found
                rows.append((n_a, n_b, hashlib.sha256(groups.encode()).hexdigest(), links.astype("<i8").tobytes()))
                held.append((links, copies))
                waiting += len(links)
                if waiting >= HELD_LINKS:
                    yield count()
                    waiting = 0
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), list(names.values())[1:5])] if rows else [pa.nulls(0, kind) for kind in list(names.values())[1:5]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, *(pa.nulls(len(rows), pa.int64()) for _ in range(2))], schema=schema)
        if held:
            yield count()

    return texts.select("key", "text", "copies").mapInArrow(run, "key binary, n_a bigint, n_b bigint, groups_sha256 string, links binary, pair bigint, n bigint")


def link_measures(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``
    for each aligned text, by the counts ``pair, n`` of the whole corpus."""
    # As many rows as the vocabularies allow, whatever the corpus.
    table = counts.toPandas().sort_values("pair")
    pairs, n = table["pair"].to_numpy("int64"), table["n"].to_numpy("int64")
    second, at = np.unique(pairs % IDS, return_inverse=True)
    most = np.zeros(len(second), dtype="int64")
    np.maximum.at(most, at, n)
    known = aligned.sparkSession.sparkContext.broadcast((pairs, n, n == most[at]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, is_best = known.value
        for batch in batches:
            measures = np.zeros((3, batch.num_rows), dtype="int64")
            for row, links in enumerate(batch.column("links")):
                found = np.searchsorted(pairs, np.frombuffer(links.as_py(), "<i8"))
                if len(found):
                    measures[:, row] = len(found), is_best[found].sum(), n[found].sum()
            rest = [batch.column(c) for c in ("key", "n_a", "n_b", "groups_sha256")]
            yield pa.RecordBatch.from_arrays([*rest, *map(pa.array, measures)], ["key", "n_a", "n_b", "groups_sha256", "n_links", "n_best", "count_sum"])

    texts = aligned.where("key is not null").select("key", "n_a", "n_b", "groups_sha256", "links")
    measured = texts.mapInArrow(run, "key binary, n_a bigint, n_b bigint, groups_sha256 string, n_links bigint, n_best bigint, count_sum bigint")
    # Tokens never are empty, so exactly one link closes each group.
    return measured.withColumn("n_groups", F.col("n_links"))


def align_tokenizers(docs: DataFrame, byte_bpe_path: str, piece_bpe_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of every text under two tokenizers.

    Returns one row per row of ``docs``: ``id_col, n_a, n_b`` (tokens of
    either kind), ``n_groups`` (stretches between common ends), ``n_links``
    (pairs of tokens that end together), ``n_best`` (links whose pair of ids
    is the most frequent one of its second id, ties included), ``count_sum``
    (how often the linked pairs occur in the corpus, over all links) and
    ``groups_sha256`` (of the ids, written ``a1,a2|b1;a3|b2``).

    Null and empty texts have no tokens, nor have texts whose bytes either
    tokenizer does not give back: zeros and an empty string.  Repeated rows
    count each; other columns are ignored."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    held = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    key = F.unhex(F.sha2("text", 256)).alias("key")
    texts = held.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies")).select(key, "text", "copies")
    aligned = cut_lineage(align_texts(texts, byte_bpe_path, piece_bpe_path))
    counts = aligned.where("pair is not null").groupBy("pair").agg(F.sum("n").alias("n"))
    measures = link_measures(aligned, counts)
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return held.select("id", key).join(measures, "key", "left").select(
        F.col("id").alias(id_col), *(F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in numbers), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")
    )
