"""Packing token sequences into windows of fixed length by minimum bin slack.

Each task tokenises its documents and packs them as it reads.  Whole windows
cut from a long document fill themselves; the remainders wait in a pool of
bounded size.  For every further window a subset-sum search over the multiset
of waiting lengths, held as the bits of one integer, finds the choice that
comes closest to the capacity, and the counts are traced back.  Where slack
is left, one waiting remainder is cut to close it.  What a task holds at its
end is cut into sequences whose lengths are powers of two, which need no
padding.  Nothing is shuffled, and the work grows linearly with the text.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from struct import pack
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from agora.llm.files import read_local

POOL = 4096
REMEMBERED = 300_000
# How the tokenizer cuts lower-case text, and the same for the letters of
# Latin-1 alone; a text with other characters is unusual.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^ \n\ta-z0-9ß-öø-ÿ]+").findall
UNUSUAL = re.compile("[^ -~\n\tÀ-ÖØ-öø-ÿ]").search
# The vocabulary names bytes that are no printable characters from 256 on.
BYTE_NAMES = {b: 256 + k for k, b in enumerate([*range(33), *range(127, 161), 173])}
# Sequences of one task are numbered from its partition index times this.
SEQUENCES = 1 << 40


class Remembered(dict):
    """Ids of short stretches of text, as little-endian 32-bit integers."""

    def __init__(self, ids_of: Callable[[str], list[int]]):
        self.ids_of = ids_of

    def __missing__(self, text: str) -> bytes:
        got = pack(f"<{len(ids := self.ids_of(text))}I", *ids)
        if len(text) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[text] = got
        return got


class TextIds:
    """Ids of texts under a tokenizer that drops white space and joins nothing
    across it.

    Texts of Western European letters are cut here into the pieces that the
    tokenizer's model takes, which are far fewer than the words; other texts,
    and those that may hold a special token, go word by word through the whole
    tokenizer."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        steps = (json.loads(tokenizer)["pre_tokenizer"] or {}).get("pretokenizers", [])
        self.cuts_plainly = SPLIT in [s["pattern"].get("Regex") for s in steps if s["type"] == "Split"]
        self.model = self.tokenizer.model
        self.by_piece = Remembered(self.piece_ids)
        self.by_word = Remembered(lambda w: self.tokenizer.encode(w, add_special_tokens=False).ids)

    def piece_ids(self, piece: str) -> list[int]:
        if not piece.isascii():
            piece = piece.encode("utf-8").decode("latin-1").translate(BYTE_NAMES)
        return [token.id for token in self.model.tokenize(piece)]

    def encode(self, text: str) -> bytes:
        if self.cuts_plainly and "<|" not in text and not UNUSUAL(text):
            return b"".join(map(self.by_piece.__getitem__, PIECES(text.lower())))
        return b"".join(map(self.by_word.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def text_ids(tokenizer: bytes) -> TextIds:
    return TextIds(tokenizer.decode("utf-8"))


def closest_fill(counts: dict[int, int], capacity: int) -> list[int]:
    """The multiset of lengths, at most ``counts`` of each, whose sum is the
    largest not above ``capacity``.

    Bit s of ``reach`` says that sum s can be made.  Longer lengths come
    first, and the search ends as soon as the capacity itself is reached."""
    reach, full = 1, (1 << (capacity + 1)) - 1
    steps: list[tuple[int, int]] = []
    for length in sorted((n for n in counts if n <= capacity), reverse=True):
        steps.append((length, reach))
        for _ in range(min(counts[length], capacity // length)):
            more = reach | (reach << length) & full
            if more == reach:
                break
            reach = more
        if reach >> capacity & 1:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        while not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


class Packer:
    """Packs pieces ``(doc, start, ids, doc_tokens)`` into windows."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.longest: list[int] = []
        self.held = 0
        self.out: list[tuple] = []

    def add(self, doc: int, ids: bytes) -> None:
        tokens, width = len(ids) // 4, 4 * self.capacity
        whole = len(ids) // width * width
        for at in range(0, whole, width):
            self.emit([(doc, at // 4, ids[at : at + width], tokens)])
        if whole < len(ids):
            self.hold((doc, whole // 4, ids[whole:], tokens))
        while self.held > POOL:
            self.fill()

    def hold(self, piece: tuple) -> None:
        length = len(piece[2]) // 4
        if not self.waiting[length]:
            heapq.heappush(self.longest, -length)
        self.waiting[length].append(piece)
        self.held += 1

    def take(self, length: int) -> tuple:
        self.held -= 1
        pieces = self.waiting[length]
        piece = pieces.pop()
        if not pieces:
            del self.waiting[length]
        return piece

    def fill(self) -> None:
        """One window: the longest waiting piece and the closest fill for the
        rest; a last piece is cut where slack is left."""
        while -self.longest[0] not in self.waiting:
            heapq.heappop(self.longest)
        pieces = [self.take(-self.longest[0])]
        room = self.capacity - len(pieces[0][2]) // 4
        for length in closest_fill({n: len(p) for n, p in self.waiting.items()}, room) if room else ():
            pieces.append(self.take(length))
            room -= length
        if room and self.waiting:
            # Every waiting piece is longer than the slack, or it would fit.
            doc, start, ids, tokens = self.take(min(self.waiting))
            pieces.append((doc, start, ids[: 4 * room], tokens))
            self.hold((doc, start + room, ids[4 * room :], tokens))
            room = 0
        if room:
            self.split(pieces)
        else:
            self.emit(pieces)

    def split(self, pieces: list[tuple]) -> None:
        """Sequences of falling powers of two that hold ``pieces`` exactly."""
        left = sum(len(p[2]) // 4 for p in pieces)
        pieces = pieces[::-1]
        while left:
            size = room = 1 << (left.bit_length() - 1)
            part = []
            while room:
                doc, start, ids, tokens = pieces.pop()
                n = min(room, len(ids) // 4)
                part.append((doc, start, ids[: 4 * n], tokens))
                if 4 * n < len(ids):
                    pieces.append((doc, start + n, ids[4 * n :], tokens))
                room -= n
            self.emit(part)
            left -= size

    def emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, tokens in pieces:
            n = len(ids) // 4
            self.out.append((doc, start, n, crc32(ids), tokens, self.sequence, offset, ids))
            offset += n
        self.sequence += 1


def pack_texts(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2,
               id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Token sequences of at most ``capacity`` tokens that hold every text.

    A document is its ids followed by ``end_id``; a null text counts as empty.
    Returns one row per piece: ``id_col, start`` (its document's tokens before
    it), ``length, ids_crc32, doc_tokens, sequence_id, offset`` (its place in
    the sequence) and, with ``keep_ids``, ``ids array<int>``.  Sequences are
    full but for a few at the end of each partition, whose lengths are powers
    of two.  Repeated rows are packed each; other columns are ignored.  The
    tokenizer must drop white space and never join words across it."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_local(tokenizer_path))
    types = [pa.int64()] * 7 + [pa.list_(pa.int32())]
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    if not keep_ids:
        types, names = types[:-1], names[:-1]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows))
        if keep_ids:
            columns[-1] = [np.frombuffer(x, "<u4").astype("int32") for x in columns[-1]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = text_ids(vocabulary.value)
        last = np.array([end_id], "<u4").tobytes()
        packer = Packer(capacity, TaskContext.get().partitionId() * SEQUENCES)
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc, texts.encode(text.as_py() or "") + last)
            if packer.out:
                yield table(packer.out)
                packer.out = []
        while packer.held:
            packer.fill()
        if packer.out:
            yield table(packer.out)

    slim = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    schema = ", ".join(f"{n} bigint" for n in names if n != "ids") + ", ids array<int>" * keep_ids
    return slim.mapInArrow(run, schema).withColumnRenamed("id", id_col)
