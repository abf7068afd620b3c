"""A quality classifier learnt from trusted texts and unlabelled web text.

Only texts that were found good are taken as labelled; everything else is a
mixture of good and bad.  With the share of good texts in the corpus (the
class prior) known, the risk on bad texts can be computed from the mixture
less the good part.  Minimising this estimate, kept from falling below zero,
trains an ordinary classifier (positive-unlabelled learning).

The features are language-independent: how often each kind of character
follows another, and a few figures on repetition and word length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds of characters, by byte of the UTF-8 text.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".", ",", "!?", "|", "-_", "'\"", "()[]{}<>", ":;", "/\\@"]
KIND = np.full(256, len(KINDS), dtype="int64")  # all other ASCII characters
KIND[128:] = len(KINDS) + 1
for _number, _bytes in enumerate(KINDS):
    KIND[list(_bytes.encode())] = _number
N_KINDS = len(KINDS) + 2
N_FEATURES = N_KINDS * N_KINDS + 7

# Most texts taken as trusted, and most taken as unlabelled, to fit the model.
SAMPLE = 10_000
ROUNDS = 600


def features(text: str) -> np.ndarray:
    """Figures on one text, each roughly between 0 and 1."""
    kinds = KIND[np.frombuffer(text.encode("utf-8"), dtype="uint8")]
    follows = np.bincount(kinds[:-1] * N_KINDS + kinds[1:], minlength=N_KINDS * N_KINDS) / max(1, len(kinds) - 1)
    words, lines = text.split(), text.split("\n")
    counts = Counter(words)
    n = max(1, len(words))
    most = max(counts.values(), default=0)
    rest = [
        np.log1p(len(words)) / 10,
        len(counts) / n,
        most / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        min(1.0, len(text) / n / 20),
        len(set(lines)) / len(lines),
        float(not words),
    ]
    return np.concatenate([np.sqrt(follows), rest]).astype("float32")


@dataclass
class Classifier:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """How likely each text is good, between 0 and 1."""
        at = np.clip((rows - self.mean) / self.spread, -8, 8) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(at, -30, 30)))


def fit(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = ROUNDS) -> Classifier:
    """Logistic model with the least non-negative estimate of the risk
    ``prior * R(trusted, good) + max(0, R(unlabelled, bad) - prior * R(trusted, bad))``."""
    mean, spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 0.01
    good, mixed = (np.clip((x - mean) / spread, -8, 8).astype("float64") for x in (trusted, unlabelled))
    weights, bias = np.zeros(good.shape[1]), np.log(prior / (1 - prior))
    moment, square = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, rounds + 1):
        at_good, at_mixed = good @ weights + bias, mixed @ weights + bias
        p_good, p_mixed = 1 / (1 + np.exp(-at_good)), 1 / (1 + np.exp(-at_mixed))
        as_bad = np.logaddexp(0, at_mixed).mean() - prior * np.logaddexp(0, at_good).mean()
        pull_good = prior * (p_good - 1) / len(good)
        pull_bad_good, pull_bad_mixed = -prior * p_good / len(good), p_mixed / len(mixed)
        if as_bad < 0:
            # The estimate has fallen below zero, which no risk can: step back.
            pull_good, pull_bad_good, pull_bad_mixed = 0 * pull_good, -pull_bad_good, -pull_bad_mixed
        on_good, on_mixed = pull_good + pull_bad_good, pull_bad_mixed
        slope = np.append(good.T @ on_good + mixed.T @ on_mixed + 1e-3 * weights, on_good.sum() + on_mixed.sum())
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        change = 0.02 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return Classifier(mean, spread, weights, bias)


def feature_rows(docs: DataFrame, text_col: str) -> np.ndarray:
    """Features of a bounded table of texts, on Spark's driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([features(t.as_py() or "").tobytes() for t in batch.column(0)], pa.binary())], ["row"])

    rows = docs.select(F.col(text_col).cast("string")).mapInArrow(run, "row binary").toArrow()["row"].to_pylist()
    return np.frombuffer(b"".join(rows), dtype="float32").reshape(-1, N_FEATURES)


def held_out(id_col: str = "doc_id") -> Column:
    """Rows whose labels are never learnt from: a fifth of them, by id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> Classifier | None:
    """Fit on at most ``sample`` trusted and ``sample`` unlabelled texts, both
    chosen by a hash of their ids.

    The prior is the share of good texts among the labelled ones.  Labels of
    held-out rows and null labels are ignored.  Without any trusted text there
    is nothing to learn, and the result is None."""
    known = labels.where(~held_out(id_col) & F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("good"))
    n, good = known.agg(F.count("*"), F.sum("good")).first()
    if not good:
        return None
    mixed_order = F.xxhash64(F.lit("unlabelled"), F.col(id_col))
    chosen = known.where("good = 1").select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(sample)
    any_ids = docs.select(id_col).orderBy(mixed_order, id_col).limit(sample)
    texts = docs.select(id_col, text_col)
    # Both id lists are bounded by ``sample``.
    trusted = feature_rows(texts.join(F.broadcast(chosen), id_col, "left_semi"), text_col)
    unlabelled = feature_rows(texts.join(F.broadcast(any_ids), id_col, "left_semi"), text_col)
    if not len(trusted):
        return None
    return fit(trusted, unlabelled, prior=min(good / n, 1 - 1 / (n + 2)))


def quality_score(docs: DataFrame, model: Classifier | None, text_col: str = "text") -> Column:
    """Score of every whole text; a null text counts as empty.  Without a
    model every score is 1, so nothing is rejected."""
    use = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if use.value is None or not len(texts):
            return pd.Series(np.ones(len(texts)))
        return pd.Series(use.value.score(np.stack([features(t or "") for t in texts])))

    return score(F.col(text_col).cast("string"))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on ``labels`` and score every document.

    Returns ``id_col, held_out, score, predicted`` (1 where the score reaches
    ``threshold``, else 0).  Repeated rows are scored each; other columns are
    ignored."""
    scored = docs.select(
        id_col, held_out(id_col).alias("held_out"), quality_score(docs, train(docs, labels, id_col=id_col, text_col=text_col), text_col).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
