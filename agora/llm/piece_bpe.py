"""Exact SentencePiece BPE encoding from a table of prefixes, and decoding.

Merge order decides a BPE encoding, but it need not be replayed.  A sequence
of pieces is the encoding of its text exactly when every two neighbours are
*compatible*: encoding the two joined texts alone gives the two pieces back.
So each prefix of a text has exactly one possible last piece.  An automaton
over the vocabulary lists the pieces ending at every position, the pair test
picks the one that fits the last piece of the text before it, and walking the
table from the end recovers the ids.  The work grows linearly with the text,
whatever its length.

Texts are cut where no piece of the vocabulary can reach across (before a
space and around a line break), and the ids of each stretch are remembered.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from agora.llm.files import read_local

SPACE = "▁"
REMEMBERED = 1_000_000


class Remembered(dict):
    """Ids of short texts seen before, as bytes; starts afresh when full."""

    def __init__(self, ids_of: Callable[[str], list[int]]):
        self.ids_of = ids_of

    def __missing__(self, text: str) -> bytes:
        got = np.array(self.ids_of(text), dtype="<u4").tobytes()
        if len(text) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[text] = got
        return got


class PieceEncoder:
    """Encodes texts as the sentencepiece library does with the same model.

    Takes BPE models with byte fallback and no text normalisation; others
    raise ``ValueError``."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        norm, kinds = proto.normalizer_spec, proto.SentencePiece
        if (
            proto.trainer_spec.model_type != proto.trainer_spec.BPE
            or not proto.trainer_spec.byte_fallback
            or norm.precompiled_charsmap
            or norm.remove_extra_whitespaces
            or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces)
        ):
            raise ValueError("only BPE models with byte fallback and no normalisation are supported")
        self.prefix = SPACE if norm.add_dummy_prefix else ""
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.score = {p.piece: p.score for p in proto.pieces if p.type == kinds.NORMAL}
        self.bytes = [0] * 256
        for i, p in enumerate(proto.pieces):
            if p.type == kinds.BYTE:
                self.bytes[int(p.piece[3:5], 16)] = i
        self.text = {i: piece for piece, i in self.ids.items()}
        self.matches = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.matches.add_word(piece, (i, len(piece)))
        self.matches.make_automaton()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.mark = [np.array([i], "<u4").tobytes() for i in (self.library.bos_id(), self.library.eos_id())]
        reaches_over_space = any(SPACE in p.lstrip(SPACE) for p in self.ids)
        reaches_over_line = any("\n" in p and p != "\n" for p in self.ids)
        self.stretches = None
        if not (reaches_over_space or reaches_over_line):
            self.stretches = re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+").findall
        self.by_stretch = Remembered(self.stretch_ids)
        self.by_word = Remembered(lambda w: self.stretch_ids(w if w[0] == "\n" else SPACE + w))
        self.pairs: dict[tuple[int, int], bool] = {}

    def merge(self, text: str) -> list[str]:
        """Plain BPE by repeated merging; only ever sees one or two pieces."""
        parts = list(text)
        while len(parts) > 1:
            joined = [(-self.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
            if not joined:
                break
            i = min(joined)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def compatible(self, left: int, right: int) -> bool:
        """Whether piece ``right`` may follow ``left``; after 0 (the start of
        the text or a character outside the vocabulary) it must hold alone."""
        parts = [self.text[i] for i in (left, right) if i]
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        fits = self.pairs[left, right] = self.merge("".join(parts)) == parts
        return fits

    def stretch_ids(self, text: str) -> list[int]:
        """Ids of ``text`` by the prefix table: ``last`` holds each prefix's
        last piece, or 0 where that is a character outside the vocabulary."""
        last = [0] * (len(text) + 1)
        known = self.pairs.get
        for stop, (piece, length) in self.matches.iter(text):
            stop += 1
            if not last[stop]:
                left = last[stop - length]
                fits = known((left, piece))
                if fits or fits is None and self.compatible(left, piece):
                    last[stop] = piece
        ids, end = [], len(text)
        while end:
            piece = last[end]
            if piece:
                ids.append(piece)
                end -= len(self.text[piece])
            else:
                end -= 1
                ids.extend(self.bytes[b] for b in reversed(text[end].encode("utf-8")))
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text`` between the begin and the end id."""
        return np.frombuffer(b"".join([self.mark[0], *self.body(text), self.mark[1]]), dtype="<u4")

    def body(self, text: str) -> Iterable[bytes]:
        if not text:
            return ()
        if self.stretches and self.prefix:
            # With single spaces only, each word or line start is a stretch.
            words = text.replace("\n", " \n").split(" ")
            if SPACE not in text and "" not in words:
                return map(self.by_word.__getitem__, words)
        text = self.prefix + text.replace(" ", SPACE)
        return map(self.by_stretch.__getitem__, self.stretches(text) if self.stretches else [text])

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


@lru_cache(maxsize=1)
def encoder(model: bytes) -> PieceEncoder:
    """One encoder for all tasks of a Python worker."""
    return PieceEncoder(model)


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                 keep_ids: bool = False) -> DataFrame:
    """Token ids of every text, and the text they decode to.

    Returns ``id_col, n_tokens, ids_sha256, decoded_sha256`` and, with
    ``keep_ids``, the ids as ``ids array<int>``; hashes are lower-case hex, of
    the ids as little-endian unsigned 32-bit integers and of the decoded text
    in UTF-8.  A null text counts as empty: it has the begin and end ids only.
    Repeated rows are encoded each; other columns are ignored."""
    model = docs.sparkSession.sparkContext.broadcast(read_local(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use = encoder(model.value)
        for batch in batches:
            counts, of_ids, of_text, kept = [], [], [], []
            for text in batch.column(1):
                ids = use.encode(text.as_py() or "")
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(ids.tobytes()).hexdigest())
                of_text.append(hashlib.sha256(use.decode(ids).encode("utf-8")).hexdigest())
                if keep_ids:
                    kept.append(ids.astype("int32"))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())]
            names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if keep_ids:
                columns.append(pa.array(kept, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    slim = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    schema = "id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids
    return slim.mapInArrow(run, schema).withColumnRenamed("id", id_col)
