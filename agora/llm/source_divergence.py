"""How the vocabulary of each source differs from the others of its language.

The corpus is read twice.  The first pass counts the documents of every term
exactly and keeps the terms that enough of them hold.  For these a minimal
perfect hash function is built, in shards of bounded size: it gives each kept
term a slot of its own, from 0 on without gaps, and a stored key tells whether
another term has only strayed into a slot.  The second pass gets the shards by
broadcast and increments dense counters, one for each slot and group of
documents, so no text and no term is shuffled again.

A broadcast holds at most ``BROADCAST`` bytes.  A vocabulary that needs more
shards is counted in several passes.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.sources.work import cut_lineage

# Kept terms of one shard, on average, and bytes of shards broadcast at once.
SHARD_TERMS = 1 << 20
BROADCAST = 96 << 20
# Terms that a task counts before it passes them on, and counters it holds.
HELD_TERMS = 300_000
HELD_SLOTS = 8 << 20
# Terms whose shares are compared at once.
BLOCK = 8192
# Probabilities are whole numbers of billionths.
UNIT = 10**9

# Letters of ASCII in lower case and all other bytes above it are kept.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms_of(text: str) -> list[bytes]:
    """All runs of ASCII letters and of characters beyond ASCII, in UTF-8,
    with A to Z in lower case."""
    return text.encode("utf-8").translate(LETTERS).split()


def hashes(terms: list[bytes]) -> np.ndarray:
    """Two independent 64-bit hashes of each term."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, terms)), "<u8").reshape(-1, 2)


def mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """Another hash of both halves for each level."""
    x = keys[:, 0] + keys[:, 1] * np.uint64(2 * level + 1)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


class PerfectHash:
    """Numbers a fixed set of keys from 0 on, without gaps.

    On each level the keys that are alone in their place of a bit table are
    settled; the others go on to the next, smaller level.  The number of a key
    is the number of set bits before its own."""

    def __init__(self, bits: list[np.ndarray], stored: np.ndarray | None = None):
        self.bits, self.stored = bits, stored
        ends = np.cumsum([0, *(int(b.sum()) for b in bits)])
        # Set bits before each stretch of 64 places.
        self.before = [start + np.r_[0, np.cumsum(b.reshape(-1, 64).sum(axis=1))] for start, b in zip(ends, bits)]

    @staticmethod
    def build(keys: np.ndarray) -> PerfectHash:
        bits, left = [], keys
        while len(left):
            size = (2 * len(left) + 63) // 64 * 64
            at = (mixed(left, len(bits)) % np.uint64(size)).astype("int64")
            alone = np.bincount(at, minlength=size) == 1
            bits.append(alone)
            left = left[~alone[at]]
        found = PerfectHash(bits)
        stored = np.zeros(len(keys), dtype="uint64")
        stored[found.slots(keys)] = keys[:, 1]
        found.stored = stored
        return found

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, or -1 for one that is not in the set."""
        slots, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, bits in enumerate(self.bits):
            at = (mixed(keys[left], level) % np.uint64(len(bits))).astype("int64")
            here = bits[at]
            found, at = left[here], at[here]
            word = at // 64
            inside = bits.reshape(-1, 64)[word] & (np.arange(64) < (at % 64)[:, None])
            slots[found] = self.before[level][word] + inside.sum(axis=1)
            left = left[~here]
        if self.stored is not None:
            known = slots >= 0
            known[known] = self.stored[slots[known]] == keys[known, 1]
            slots[~known] = -1
        return slots

    def pack(self) -> tuple[list[int], bytes, bytes]:
        return [len(b) for b in self.bits], np.packbits(np.concatenate(self.bits)).tobytes(), self.stored.tobytes()

    @staticmethod
    def unpack(sizes: list[int], bits: bytes, stored: bytes) -> PerfectHash:
        every = np.unpackbits(np.frombuffer(bits, "uint8")).astype(bool)
        return PerfectHash(np.split(every[: sum(sizes)], np.cumsum(sizes)[:-1]), np.frombuffer(stored, "<u8"))


def count_documents(docs: DataFrame) -> DataFrame:
    """``lang, term, docs``: in how many rows of ``lang, source, text`` each
    term occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: defaultdict[str, Counter] = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, found in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found.keys(), pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())], ["lang", "term", "docs"]
                )
            counts.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(2)):
                counts[lang].update(set(terms_of(text.as_py())))
                if len(counts[lang]) >= HELD_TERMS:
                    yield from flush()
        yield from flush()

    return docs.mapInArrow(run, "lang string, term string, docs bigint").groupBy("lang", "term").agg(F.sum("docs").alias("docs"))


def number_terms(kept: DataFrame, shards: int, tasks: int) -> DataFrame:
    """``lang, shard, slot, term`` for every kept term; the row of slot 0 also
    holds the perfect hash function of its shard in ``sizes, bits, stored``."""

    def build(part: pd.DataFrame) -> pd.DataFrame:
        keys = hashes([t.encode("utf-8") for t in part["term"]])
        made = PerfectHash.build(keys)
        out = part[["lang", "shard", "term"]].assign(slot=made.slots(keys))
        first = (out["slot"] == 0).to_numpy()
        for name, value in zip(("sizes", "bits", "stored"), made.pack()):
            column = np.full(len(out), None, dtype=object)
            column[np.flatnonzero(first)[0]] = value
            out[name] = column
        return out[["lang", "shard", "slot", "term", "sizes", "bits", "stored"]]

    placed = kept.select("lang", F.pmod(F.xxhash64("term"), F.lit(shards)).alias("shard"), "term")
    return placed.repartition(tasks, "lang", "shard").groupBy("lang", "shard").applyInPandas(
        build, "lang string, shard bigint, slot bigint, term string, sizes array<bigint>, bits binary, stored binary"
    )


def count_again(docs: DataFrame, numbered: DataFrame) -> DataFrame:
    """``lang, source, shard, slot, n``: how often each kept term occurs in
    each group of documents, without zeros."""
    spark = docs.sparkSession
    functions = numbered.where("sizes is not null")
    size = (F.octet_length("bits") + F.octet_length("stored")).alias("size")
    rounds, room = [[]], BROADCAST
    for lang, shard, held in functions.select("lang", "shard", size).orderBy("lang", "shard").collect():  # one row a shard
        if held > room and rounds[-1]:
            rounds.append([])
            room = BROADCAST
        rounds[-1].append((lang, shard))
        room -= held

    def one_pass(chosen: list[tuple[str, int]]) -> DataFrame:
        wanted = spark.createDataFrame(chosen, "lang string, shard bigint")
        packed = [tuple(r) for r in functions.join(F.broadcast(wanted), ["lang", "shard"], "left_semi").select("lang", "shard", "sizes", "bits", "stored").collect()]
        shared = spark.sparkContext.broadcast(packed)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            use = defaultdict(list)
            for lang, shard, *function in shared.value:
                use[lang].append((shard, PerfectHash.unpack(*function)))
            waiting: defaultdict[tuple, Counter] = defaultdict(Counter)
            slots: dict[tuple, np.ndarray] = {}

            def settle(group: tuple) -> None:
                found = waiting.pop(group)
                keys, n = hashes(list(found)), np.fromiter(found.values(), "int64", len(found))
                for shard, function in use[group[0]]:
                    at = function.slots(keys)
                    counters = slots.setdefault((*group, shard), np.zeros(len(function.stored), dtype="int64"))
                    counters[at[at >= 0]] += n[at >= 0]

            def flush() -> Iterator[pa.RecordBatch]:
                for (lang, source, shard), counters in slots.items():
                    at = np.flatnonzero(counters)
                    if len(at):
                        names = [pa.array([x], kind).take(pa.array(np.zeros(len(at), "int64"))) for x, kind in ((lang, pa.string()), (source, pa.string()), (shard, pa.int64()))]
                        yield pa.RecordBatch.from_arrays([*names, pa.array(at), pa.array(counters[at])], ["lang", "source", "shard", "slot", "n"])
                slots.clear()

            for batch in batches:
                for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                    if lang in use:
                        group = (lang, source)
                        waiting[group].update(terms_of(text.as_py()))
                        if len(waiting[group]) >= HELD_TERMS // 10 or len(waiting) > 100:
                            for settled in [group] if len(waiting) <= 100 else list(waiting):
                                settle(settled)
                            if sum(map(len, slots.values())) > HELD_SLOTS:
                                yield from flush()
            for group in list(waiting):
                settle(group)
                if sum(map(len, slots.values())) > HELD_SLOTS:
                    yield from flush()
            yield from flush()

        return docs.mapInArrow(run, "lang string, source string, shard bigint, slot bigint, n bigint")

    return reduce(DataFrame.union, map(one_pass, rounds)).groupBy("lang", "source", "shard", "slot").agg(F.sum("n").alias("n"))


def share(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + floor(UNIT * (count + 1) / total)`` in steps that stay exact."""
    whole, rest = 0, count + 1
    for _ in range(3):
        whole, rest = whole * 1000 + rest * 1000 // total, rest * 1000 % total
    return 1 + whole


def surplus(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def compare_shares(counts: pd.DataFrame, groups: pd.DataFrame, top: int) -> pd.DataFrame:
    """Divergences of all groups of a language over one block of its terms.

    ``counts`` has ``source, term, n`` without zeros, ``groups`` has every
    source with its ``total``.  Returns partial sums for each pair of sources,
    and for each source the terms that set it apart from the language."""
    lang = groups["lang"].iloc[0]
    groups = groups.sort_values("source", ignore_index=True)
    totals, everything = groups["total"].to_numpy("int64"), int(groups["everything"].iloc[0])
    at_source = pd.Series(groups.index, groups["source"])[counts["source"]].to_numpy()
    at_term, terms = pd.factorize(counts["term"])
    n = np.zeros((len(groups), len(terms)), dtype="int64")
    n[at_source, at_term] = counts["n"]
    p = share(n, totals[:, None])
    sums = np.array([surplus(mine, p).sum(axis=1) for mine in p])
    one, two = np.nonzero(~np.eye(len(groups), dtype=bool))
    pairs = pd.DataFrame({"source": groups["source"].to_numpy()[one], "part": "pair", "item": groups["source"].to_numpy()[two], "value": sums[one, two]})
    q = share(n.sum(axis=0), everything)
    source, term = np.nonzero((n > 0) & (p > q))
    value = surplus(p[source, term], q[term])
    own = pd.DataFrame({"source": groups["source"].to_numpy()[source], "part": "term", "item": np.asarray(terms, dtype=object)[term], "value": value})
    # No term beyond the first ``top`` of a block can be among those of all;
    # ties stay for the final order.
    own = own[own.groupby("source")["value"].rank(method="min", ascending=False) <= top]
    return pd.concat([pairs, own]).assign(lang=lang)[["lang", "source", "part", "item", "value"]]


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How far the words of each source diverge from those of other sources
    and of the whole language.

    A language keeps the terms that at least ``min_docs`` of its documents
    hold.  Each source gives a kept term the share ``p = 1 + floor(10**9 *
    (count + 1) / (N + V))``, with N occurrences of V kept terms; so does the
    language as a whole.  The divergence of p from q is ``floor((p - q)**2 /
    q)``.  Returns ``lang, source, part, item, value, rank``:

    * part ``pair``: every other source of the language, with the divergence
      from it summed over all kept terms;
    * part ``term``: the ``top`` kept terms of the source that it uses more
      than the language does, by their divergence from it.

    Ranks start at 1 for each source and part, largest value first, ties in
    the order of the item's UTF-8 bytes.  Null columns count as empty text;
    repeated rows count each; other columns are ignored."""
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slim = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    kept = cut_lineage(count_documents(slim).where(F.col("docs") >= min_docs).select("lang", "term"))
    numbered = cut_lineage(number_terms(kept, kept.count() // SHARD_TERMS + 1, tasks))
    counts = cut_lineage(count_again(slim, numbered))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("kept"))
    used = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = slim.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0, ["n", "kept"])
    language = groups.groupBy("lang").agg((F.sum("n") + F.max("kept")).alias("everything"))
    groups = cut_lineage(groups.withColumn("total", F.col("n") + F.col("kept")).join(language, "lang").select("lang", "source", "total", "everything"))

    block = F.col("slot") - F.col("slot") % BLOCK
    terms = counts.join(numbered.select("lang", "shard", "slot", "term"), ["lang", "shard", "slot"]).withColumn("block", block)
    blocks = numbered.select("lang", "shard", block.alias("block")).distinct().join(groups, "lang")
    keys = ["lang", "shard", "block"]
    parts = terms.repartition(tasks, *keys).groupBy(*keys).cogroup(blocks.repartition(tasks, *keys).groupBy(*keys)).applyInPandas(
        lambda counts, groups: compare_shares(counts, groups, top), "lang string, source string, part string, item string, value bigint"
    )
    parts = cut_lineage(parts)
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    summed = parts.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = others.join(summed, ["lang", "source", "item"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("bigint")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    best = parts.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).union(best.select("lang", "source", "part", "item", "value", "rank"))
