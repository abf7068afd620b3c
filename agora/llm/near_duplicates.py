"""Joining documents by the Jaccard similarity of their word n-grams.

Texts with the same set of n-grams form one class, and only one text of each
class is compared.  Classes that agree in a whole band of MinHash values are
candidates.  For a candidate pair the values are compared a few at a time; as
soon as the posterior probability that the similarity reaches the threshold
falls below a tolerance, the pair is dropped.  The pairs that are left are
verified exactly on their n-grams.

Pairs never become rows.  The texts of a bucket meet block by block inside a
task, which returns for each text the number of its links and one link to the
group it belongs to.  A bucket of any size is thus spread over many tasks, and
no more rows leave a task than entered it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.components import components
from agora.sources.work import cut_lineage

BANDS, BAND_ROWS = 24, 5
HASHES = BANDS * BAND_ROWS
# Texts of one bucket that meet at once.
BLOCK = 512
# Chance of a pair at the threshold to be pruned, at each comparison.
TOLERANCE = 1e-6
STEP = 20
WORDS = re.compile(r"\w+").findall
REMEMBERED = 200_000

_random = np.random.default_rng(7)
FACTORS = _random.integers(1, 2**63, HASHES, dtype="uint64") * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        got = self[word] = xxhash.xxh64_intdigest(word)
        return got


word_hashes = WordHashes()


def shingles(text: str, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` lower-case words; a
    shorter text is one run, and a text without words has none."""
    words = WORDS(text.lower())
    hashes = np.fromiter(map(word_hashes.__getitem__, words), "uint64", len(words))
    width = min(size, len(hashes))
    if not width:
        return hashes
    runs = np.zeros(len(hashes) - width + 1, dtype="uint64")
    for k in range(width):
        runs = runs * MIX + hashes[k : len(hashes) - width + 1 + k]
    runs ^= runs >> np.uint64(29)
    return np.unique(runs * MIX)


def min_hashes(grams: np.ndarray) -> np.ndarray:
    """16 bits of each of the ``HASHES`` minimal hashes."""
    least = np.full(HASHES, np.iinfo("uint64").max, dtype="uint64")
    for at in range(0, len(grams), 2048):
        part = grams[at : at + 2048, None] * FACTORS
        part ^= part >> np.uint64(32)
        least = np.minimum(least, (part * MIX).min(axis=0))
    return ((least * FACTORS) >> np.uint64(48)).astype("uint16")


def least_matches(threshold: float) -> dict[int, int]:
    """For each number of compared values, the fewest matches with which the
    similarity may still reach ``threshold`` (uniform prior)."""
    grid = (np.arange(20_000) + 0.5) / 20_000
    needed = {}
    for n in range(STEP, HASHES + 1, STEP):
        for m in range(n + 1):
            weight = m * np.log(grid) + (n - m) * np.log1p(-grid)
            weight = np.exp(weight - weight.max())
            if weight[grid >= threshold].sum() >= TOLERANCE * weight.sum():
                needed[n] = m
                break
    return needed


def candidate_pairs(left: np.ndarray, right: np.ndarray, band: int, needed: dict[int, int], same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of two blocks that survive the pruning.  A pair that also
    meets in an earlier band is left to that band."""
    i, j = np.triu_indices(len(left), 1) if same else map(np.ravel, np.indices((len(left), len(right))))
    matches = np.zeros(len(i), dtype="int64")
    for at in range(0, HASHES, STEP):
        equal = left[i, at : at + STEP] == right[j, at : at + STEP]
        matches += equal.sum(axis=1)
        keep = matches >= needed[at + STEP]
        first = at // BAND_ROWS
        for k in range(first, min(band, first + STEP // BAND_ROWS)):
            keep &= ~equal[:, (k - first) * BAND_ROWS : (k - first + 1) * BAND_ROWS].all(axis=1)
        i, j, matches = i[keep], j[keep], matches[keep]
    return i, j


def common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets from two blocks."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    sizes = np.zeros((len(left), len(right)), dtype="float32")
    width = max(1, (8 << 20) // (len(left) + len(right)))
    for at in range(0, len(shared), width):
        part = shared[at : at + width]
        has = [np.stack([np.isin(part, s, assume_unique=True) for s in side]).astype("float32") for side in (left, right)]
        sizes += has[0] @ has[1].T
    return sizes


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The runs of equal ``key`` in sorted batches."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[key].to_numpy()
        cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
        if rest and rest[0][key].iloc[0] != values[0]:
            yield pd.concat(rest)
            rest = []
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            rest.append(batch.iloc[start:end])
            if end < len(batch):
                yield pd.concat(rest) if len(rest) > 1 else rest[0]
                rest = []
    if rest:
        yield pd.concat(rest)


def sketch(docs: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """``id, class_a, class_b`` (128 bits that name the set of n-grams),
    ``grams`` (how many) and the MinHash values of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, counts, values = [], [], []
            for text in batch.column(1):
                grams = shingles(text.as_py() or "", size)
                names.append(xxhash.xxh3_128_digest(grams.tobytes()))
                counts.append(len(grams))
                values.append(min_hashes(grams).tobytes())
            halves = np.frombuffer(b"".join(names), "<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(counts, pa.int64()), pa.array(values, pa.binary())],
                ["id", "class_a", "class_b", "grams", "hashes"],
            )

    slim = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    return slim.mapInArrow(run, "id bigint, class_a bigint, class_b bigint, grams bigint, hashes binary")


def meetings(texts: DataFrame) -> DataFrame:
    """``texts`` dealt to the places where they meet: for every band, texts
    with equal values, in blocks of about ``BLOCK``, each block with each.
    Adds ``place, band, side``."""
    bands = texts.select("id", F.posexplode("bands").alias("band", "value"))
    # Grouping by the band too leaves the join free to split a hot value.
    full = bands.groupBy("value", "band").agg(F.count("*").alias("n")).where("n > 1").select("value", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    met = bands.join(full, "value").withColumn("block", F.pmod(F.xxhash64("id", "value"), "blocks"))
    placed = met.select("id", "band", "value", "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other"))
    place = F.xxhash64("value", F.least("block", "other"), F.greatest("block", "other"))
    return placed.select("id", "band", place.alias("place"), F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2).alias("side"))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, size: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Near-duplicate groups of documents.

    Two documents are linked where the sets of their runs of ``size``
    lower-case words have a Jaccard similarity of ``threshold`` or more.
    Returns one row per document: ``id_col, class_id`` (the smallest id in the
    group that links connect it to, its own if it has none), ``n_links`` (the
    documents linked to it, copies included).  Texts without words, null
    texts among them, are linked to nothing.  Repeated rows count as copies of
    each other; rows without an id are left out; other columns are ignored.

    A linked pair is missed with a chance below 0.0001 at the threshold, far
    less above it; no pair below the threshold is ever linked."""
    needed = least_matches(threshold)
    sketches = cut_lineage(sketch(docs.where(F.col(id_col).isNotNull()), size, id_col, text_col))
    classes = (
        sketches.where("grams > 0").groupBy("class_a", "class_b").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .select("class_a", "class_b", "id", "copies")
    )
    hashes = sketches.select("id", "hashes").dropDuplicates(["id"]).join(classes.select("id", "copies"), "id")
    width = 2 * BAND_ROWS
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(k, F.substring("hashes", k * width + 1, F.lit(width))))
    texts = cut_lineage(hashes.withColumn("bands", bands))

    def prune(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, "place"):
            kept = np.zeros(len(group), dtype=bool)
            for i, j, _ in pairs_of(group):
                kept[i] = kept[j] = True
            if kept.any():
                yield group.loc[kept, ["id", "place", "band", "side"]]

    def pairs_of(group: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        values = np.frombuffer(b"".join(group["hashes"]), "uint16").reshape(-1, HASHES)
        sides, band = group["side"].to_numpy(), int(group["band"].iloc[0])
        one, two = (np.flatnonzero(sides == s) for s in ((1, 2) if sides.any() else (0, 0)))
        i, j = candidate_pairs(values[one], values[two], band, needed, same=not sides.any())
        yield one[i], two[j], band

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, "place"):
            for i, j, _ in pairs_of(group):
                if not len(i):
                    continue
                sets = [np.frombuffer(s, "uint64") for s in group["grams"]]
                left, at_left = np.unique(i, return_inverse=True)
                right, at_right = np.unique(j, return_inverse=True)
                both = common([sets[k] for k in left], [sets[k] for k in right])[at_left, at_right]
                sizes = np.array([len(s) for s in sets])
                linked = both >= threshold * (sizes[i] + sizes[j] - both) - 1e-3
                i, j = i[linked], j[linked]
                if not len(i):
                    continue
                copies, ids = group["copies"].to_numpy(), group["id"].to_numpy()
                links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
                names, before = ids.copy(), None
                while before is None or (before != names).any():
                    before = names.copy()
                    np.minimum.at(names, i, before[j])
                    np.minimum.at(names, j, before[i])
                some = links > 0
                yield pd.DataFrame({"a": ids[some], "b": names[some], "links": links[some].astype("int64")})

    # A fixed count, because few bytes mean much work here and Spark would
    # gather them into few tasks.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def by_place(rows: DataFrame) -> DataFrame:
        return rows.repartition(tasks, "place").sortWithinPartitions("place")

    slim = texts.select("id", "hashes", "copies")
    survivors = cut_lineage(
        by_place(meetings(texts).join(slim.select("id", "hashes"), "id")).mapInPandas(prune, "id bigint, place bigint, band int, side int")
    )
    # Only texts with a surviving partner are read again for their n-grams.
    wanted = survivors.select("id").distinct()
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text")).join(wanted, "id", "left_semi")

    def read_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py() or "", size).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "grams"])

    grams = source.mapInArrow(read_grams, "id bigint, grams binary").dropDuplicates(["id"])
    links = cut_lineage(
        by_place(survivors.join(slim.join(grams, "id"), "id")).mapInPandas(verify, "a bigint, b bigint, links bigint")
    )
    counted = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    grouped = classes.join(counted, "id", "left").join(components(links), "id", "left").select(
        "class_a", "class_b", F.coalesce("component", "id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    out = sketches.select("id", "class_a", "class_b", "grams").join(grouped, ["class_a", "class_b"], "left")
    return out.select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links")
    )
