"""Finding secrets in text: fixed patterns plus a model of random strings.

Three patterns find secrets that have a known form.  Others only look random,
so two Markov models of characters are trained: one of random strings (the
secrets the patterns find, and digests of the document ids written as base64
and hex), one of ordinary identifiers.  The latter are labelled samples, made
by joining words as programmers do (CamelCase, snake_case, paths): the words of
the corpus and some common ones of programs.  A further stretch of identifier
characters counts as a secret where the log-likelihood ratio of the two models
is high enough, both in all and for each character, so that no ordinary name
gets there by its length.
"""

from __future__ import annotations

import hashlib
import re
from base64 import b64encode
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGN_WORDS = re.compile("passw|secret|token|api", re.ASCII | re.IGNORECASE)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SIZE = len(ALPHABET) + 1  # code 0 is any other character
CODES = np.zeros(256, dtype="int64")
CODES[list(ALPHABET.encode())] = np.arange(1, SIZE)
# Shortest stretch worth scoring, the different characters it must hold, and the
# ratios (in nats) that make it a secret: in all, and for each character.
MIN_RANDOM = 20
MIN_CHARACTERS = 8
MIN_RATIO = 2.0
MIN_MEAN_RATIO = 0.05
# Common words in the names that programs use.
PROGRAM_WORDS = (
    "abstract access account action adapter add admin api app apply archive args array asset async attribute auth base batch bean block body "
    "buffer build button cache call category change channel check child class clean client close cluster code collection column command comment "
    "common compare component config connection container content context control convert copy count create current custom data database date "
    "debug default delete descriptor details device directory display document download driver dynamic element email enable encoder entity error "
    "event example exception execute export factory feature field file filter find flag folder format framework function generate get global group "
    "handler hash header height helper history http image import index info init input instance integration interface internal invalid item job "
    "json key label language layout length level library line link list listener load local lock log login manager map master max memory menu "
    "message method model module monitor name network node notification number object operation option order output owner package page parameter "
    "parent parse password"
).split()
CANDIDATE = re.compile(f"[A-Za-z0-9+/_=-]{{{MIN_RANDOM},}}")

LETTERS = re.compile("[A-Za-z]+|[0-9]{1,4}")

Span = tuple[int, int, int]  # start, index of the kind, end


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, in code points, end exclusive."""
    found = []
    # The short search decides quickly that most texts assign nothing.
    if ("=" in text or ":" in text) and ASSIGN_WORDS.search(text):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def transitions(text: str) -> np.ndarray:
    """Counts of each character following another, as a flat table."""
    codes = CODES[np.frombuffer(text.encode("utf-8"), dtype="uint8")]
    return np.bincount(codes[:-1] * SIZE + codes[1:], minlength=SIZE * SIZE)


def identifiers(words: list[str]) -> str:
    """The words joined in the ways that names are made of them."""
    lower = [w.lower() for w in words]
    return " ".join(["".join(map(str.capitalize, words)), *(mark.join(lower) for mark in "_-/ "), "_".join(words).upper()])


def count_transitions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Transition counts over all documents: ``random boolean, pair, n``, at
    most two rows for each pair of characters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, SIZE * SIZE), dtype="int64")
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                text, at, secret, plain = text.as_py() or "", 0, [], []
                for start, _, end in pattern_spans(text):
                    plain.append(text[at:start])
                    secret.append(text[max(at, start) : end].rpartition(" ")[2].strip("\"'"))
                    at = max(at, end)
                digest = hashlib.sha256(str(doc.as_py()).encode()).digest()
                secret += [b64encode(digest).decode().rstrip("="), digest.hex()]
                # Long stretches may be random themselves.
                totals[0] += transitions(identifiers(LETTERS.findall(CANDIDATE.sub(" ", " ".join([*plain, text[at:]])))))
                totals[1] += transitions(" ".join(secret))
        label, pair = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(label == 1), pa.array(pair), pa.array(totals[label, pair])], ["random", "pair", "n"]
        )

    slim = docs.select(F.col(id_col).cast("string"), text_col)
    return slim.mapInArrow(run, "random boolean, pair bigint, n bigint").groupBy("random", "pair").agg(F.sum("n").alias("n"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """For each pair of characters, by how much the model of random strings
    favours the second after the first (in nats; each pair counts once more
    than it was seen)."""
    seen = np.ones((2, SIZE * SIZE))
    for row in counts.collect():  # at most 2 x SIZE x SIZE rows
        seen[int(row["random"]), row["pair"]] += row["n"]
    shuffled = [w for k in (1, 7, 11, 13) for w in PROGRAM_WORDS[::k] + PROGRAM_WORDS[::-k] + ["2", "10", "2024"]]
    common = 1 + transitions(identifiers(shuffled) + f" {ALPHABET[:62]} " * 20)
    inner = np.stack([*seen, common]).reshape(3, SIZE, SIZE)[:, 1:, 1:]  # transitions inside an identifier
    chance = inner / inner.sum(axis=2, keepdims=True)
    ratios = np.zeros((SIZE, SIZE))
    # A name may be made of words of either kind.
    ratios[1:, 1:] = np.log(chance[1]) - np.log((chance[0] + chance[2]) / 2)
    return ratios


def looks_random(stretch: str, ratios: np.ndarray) -> bool:
    codes = CODES[np.frombuffer(stretch.encode("ascii"), dtype="uint8")]
    ratio = ratios[codes[:-1], codes[1:]].sum()
    return ratio >= max(MIN_RATIO, MIN_MEAN_RATIO * len(stretch)) and len(set(stretch)) >= MIN_CHARACTERS


def find_spans(text: str, ratios: np.ndarray) -> list[Span]:
    """Pattern spans, and random-looking stretches that touch none of them."""
    known = pattern_spans(text)
    found, at = list(known), 0
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][2] <= m.start():
            at += 1
        if at < len(known) and known[at][0] < m.end():
            continue
        if looks_random(m[0], ratios):
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every text, after training on all of them.

    Returns ``id_col, n_assign, n_access, n_hex, base_sha256, spans,
    n_random``.  ``spans`` lists ``kind:start:end`` by start, then kind, comma
    separated, in code points with the end exclusive; ``base_sha256`` hashes
    the same list without the kind ``random``.  A null text counts as empty.
    Repeated rows are scanned each; other columns are ignored."""
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(count_transitions(docs, id_col, text_col)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                spans = find_spans(text.as_py() or "", ratios.value)
                kinds = [s[1] for s in spans]
                base = written([s for s in spans if s[1] < 3])
                rows.append((*map(kinds.count, range(4)), hashlib.sha256(base.encode()).hexdigest(), written(spans)))
            counts = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"])
            columns = [pa.array(counts[c], pa.string() if c in ("base_sha256", "spans") else pa.int64()) for c in counts]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", *counts.columns])

    schema = "id bigint, n_assign bigint, n_access bigint, n_hex bigint, n_random bigint, base_sha256 string, spans string"
    found = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)
    return found.select(F.col("id").alias(id_col), "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random")


def redacted(text: str, ratios: np.ndarray, mark: str = "[secret]") -> str:
    """``text`` with every secret replaced; what names an assigned secret stays."""
    parts, at = [], 0
    for start, kind, end in find_spans(text, ratios):
        if kind == 0:
            start = ASSIGN.match(text, start).start(2)
        if end > at:
            parts += [text[at : max(at, start)], mark * (start >= at)]
            at = end
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the secrets in ``text_col`` replaced by ``[secret]``.

    Every row and every other column stays as it is; null stays null."""
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(count_transitions(docs, id_col, text_col)))

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redacted(t, ratios.value), na_action="ignore")

    return docs.withColumn(text_col, clean(F.col(text_col)))
