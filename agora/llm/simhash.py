"""SimHash fingerprints of texts, and all fingerprints within a radius.

The hashes of a text's terms (pairs of neighbouring words, weighted by how
often they occur) vote on each of 128 bits.  Similar texts get fingerprints
that differ in few bits.  To find all fingerprints within a Hamming radius,
the bits are dealt into groups, in one of which two such fingerprints differ
in very few bits.  For each group there are several tables, each keyed by
another choice of its bits, so that some table leaves out whichever bits
differ.  Only fingerprints with an equal key are compared.  Everything is
built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.llm.components import components
from agora.sources.work import cut_lineage

BITS = 128
GROUPS = 4
# Of 301 pairs of unequal texts with a Jaccard similarity of 0.8 or more (runs
# of five words), 278 lie within 15 bits, and no pair below 0.5 does.
RADIUS = 15
# Fingerprints of one table entry that are compared at once.
CHUNK = 1024
# Two counters of 32 bits share a number.
LANES = 0x0000000100000001


def terms(text: Column) -> Column:
    """Hashes of all pairs of neighbouring lower-case words, and of the last
    word alone."""
    words = F.filter(F.split(F.lower(F.translate(text, "\n\t\r", "   ")), " "), lambda w: w != "")
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.xxhash64(a, b))


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, high, low``: the fingerprint of each text, 0 without words."""
    voters = texts.select(*keys, F.explode_outer(terms(F.col("text"))).alias("h0")).withColumn("h1", F.xxhash64("h0"))
    votes = [
        F.sum(F.shiftrightunsigned(f"h{half}", i).bitwiseAND(F.lit(LANES))).alias(f"v{half}_{i}") for half in (0, 1) for i in range(32)
    ]
    counted = voters.groupBy(*keys).agg(F.count("h0").alias("n"), *votes)

    def half(k: int) -> Column:
        value = F.lit(0).cast("bigint")
        for i in range(32):
            low, high = F.col(f"v{k}_{i}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"v{k}_{i}", 32)
            for votes_for, bit in ((low, i), (high, i + 32)):
                value = value.bitwiseOR(F.when(votes_for * 2 > F.col("n"), F.lit(1 << bit if bit < 63 else -(1 << 63)).cast("bigint")).otherwise(F.lit(0).cast("bigint")))
        return value

    return counted.select(*keys, half(0).alias("high"), half(1).alias("low"))


def distance(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    return F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))


def written(high: Column, low: Column) -> Column:
    return F.lower(F.concat(*(F.lpad(F.hex(x), 16, "0") for x in (high, low))))


def table_masks(radius: int) -> list[tuple[int, int]]:
    """The bits that key each table, as masks of both halves.

    In one group at most ``radius // GROUPS`` bits differ.  Its bits have
    binary codes with one digit more than that, so some number shares an even
    count of digits with the codes of all bits that differ.  The table of a
    number is keyed by the bits whose codes share an odd count with it."""
    numbers = 2 ** (radius // GROUPS + 1) - 1
    masks = []
    for group in range(GROUPS):
        for number in range(1, numbers + 1):
            mask = sum(1 << bit for k, bit in enumerate(range(group, BITS, GROUPS)) if ((k % numbers + 1) & number).bit_count() % 2)
            masks.append(tuple(half - (half >> 63 << 64) for half in (mask >> 64, mask & (1 << 64) - 1)))
    return masks


def neighbours(prints: DataFrame, radius: int) -> DataFrame:
    """``id, near, outside`` for the distinct fingerprints ``id, high, low,
    copies, name`` that have others within ``radius`` bits: the sum of the
    others' copies, and the smallest name among those named otherwise.

    The fingerprints of a large table entry meet in chunks, each with each,
    and only one row for each leaves the comparison, so an entry may be of any
    size."""
    masks = F.array(*(
        F.struct(F.lit(k).alias("table"), F.lit(high).cast("bigint").alias("high"), F.lit(low).cast("bigint").alias("low"))
        for k, (high, low) in enumerate(table_masks(radius))
    ))
    keyed = prints.select("id", "high", "low", "copies", "name", F.explode(masks).alias("mask")).select(
        "id", "high", "low", "copies", "name", "mask.table",
        F.hash("mask.table", F.col("high").bitwiseAND(F.col("mask.high")), F.col("low").bitwiseAND(F.col("mask.low"))).alias("key"),
    )
    lists = (
        keyed.withColumn("n", F.count("*").over(Window.partitionBy("table", "key"))).where("n > 1")
        .withColumn("chunks", F.ceil(F.col("n") / CHUNK)).withColumn("chunk", F.pmod(F.xxhash64("high", "low"), "chunks"))
        .groupBy("table", "key", "chunks", "chunk").agg(F.collect_list(F.struct("id", "high", "low", "copies", "name")).alias("others"))
    )
    large = lists.where("chunks > 1")
    asking = large.select("table", "key", F.col("others").alias("askers"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1)).alias("chunk"))
    met = (
        lists.where("chunks = 1").select("table", F.explode("others").alias("one"), "others")
        .union(asking.join(large.select("table", "key", "chunk", "others"), ["table", "key", "chunk"]).select("table", F.explode("askers").alias("one"), "others"))
    )

    def apart(a: Column, b: Column) -> Column:
        return distance((a["high"], a["low"]), (b["high"], b["low"]))

    def is_near(other: Column) -> Column:
        one = F.col("one")
        high, low = one["high"].bitwiseXOR(other["high"]), one["low"].bitwiseXOR(other["low"])
        # A pair that agrees in several tables counts in the first of them.
        before = F.exists(masks, lambda m: (m["table"] < F.col("table")) & (high.bitwiseAND(m["high"]) == 0) & (low.bitwiseAND(m["low"]) == 0))
        return (one["id"] != other["id"]) & (apart(one, other) <= radius) & ~before

    def add(total: Column, x: Column) -> Column:
        other = F.when(x["name"] != F.col("one.name"), x["name"])
        return F.struct((total["near"] + x["copies"]).alias("near"), F.least(total["outside"], other).alias("outside"))

    none = F.struct(F.lit(0).cast("bigint").alias("near"), F.lit(None).cast("bigint").alias("outside"))
    found = F.aggregate(F.filter("others", is_near), none, add)
    # Exploding none or one, where a condition would compare everything twice.
    some = F.explode(F.filter(F.array(found), lambda x: x["near"] > 0))
    return met.select("one.id", some.alias("found")).groupBy("id").agg(F.sum("found.near").alias("near"), F.min("found.outside").alias("outside"))


def count_within(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``high, low, n_within, class_id`` for each distinct fingerprint of
    ``prints`` (``id, high, low``): how many rows have a fingerprint within
    ``radius`` bits, itself included, and the smallest id in the group that
    such neighbours connect it to.  ``radius`` is at most 19.

    Groups grow in rounds.  In each, a fingerprint names only one neighbour
    outside its group, and the groups so linked are merged; one without such a
    neighbour takes no part in later rounds."""
    if not 0 <= radius <= 19:
        raise ValueError("radius must be from 0 to 19")
    distinct = cut_lineage(prints.groupBy("high", "low").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    near = found = cut_lineage(neighbours(distinct.withColumn("name", F.col("id")), radius))
    names = near.select("id", F.col("id").alias("name"))
    while not (linked := found.where("outside is not null")).isEmpty():
        links = linked.join(names, "id").groupBy(F.col("name").alias("a")).agg(F.min("outside").alias("b"))
        merged = components(links).withColumnRenamed("id", "name")
        names = cut_lineage(names.join(merged, "name", "left").select("id", F.coalesce("component", "name").alias("name")))
        asking = distinct.join(linked.select("id"), "id").join(names, "id")
        found = cut_lineage(neighbours(asking, radius))
    return distinct.join(near.select("id", "near"), "id", "left").join(names, "id", "left").select(
        "high", "low", (F.col("copies") + F.coalesce("near", F.lit(0))).alias("n_within"), F.coalesce("name", "id").alias("class_id")
    )


def followers(docs: DataFrame) -> DataFrame:
    """For each ``id`` the row it is read after, by falling id: ``reader`` is
    the next larger id (the smallest after the largest), ``reader_chars`` the
    length of its text.

    The ids are dealt out in ranges, so no task sees all of them; only the
    edges of the ranges meet in one place."""
    ranged = cut_lineage(
        docs.select("id", F.char_length("text").cast("bigint").alias("chars")).repartitionByRange("id").withColumn("part", F.spark_partition_id())
    )
    larger = Window.partitionBy("part").orderBy("id")
    inside = ranged.select("id", "part", F.lead(F.struct("id", "chars")).over(larger).alias("reader"))
    edges = ranged.groupBy("part").agg(F.min(F.struct("id", "chars")).alias("least"))
    every = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # One row for each range of ids, whatever the number of documents.
    edges = edges.select("part", F.coalesce(F.lead("least").over(Window.orderBy("part")), F.first("least").over(every)).alias("following"))
    reader = F.coalesce("reader", "following")
    return inside.join(F.broadcast(edges), "part").select("id", reader["id"].alias("reader"), reader["chars"].alias("reader_chars"))


def compare_edits(docs: DataFrame, radius: int = RADIUS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited version, to see how well
    they tell likeness.

    In the edited text the last half is replaced by as much of the start of
    the next document, by falling id (the first one after the last).  Returns
    ``id_col, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next, n_within, class_id``: likenesses are the share of
    equal bits between the text's fingerprint and that of the edited text and
    the next document, ``n_within`` counts the other documents whose
    fingerprints lie within ``radius`` bits, and ``class_id`` is the smallest
    id in the group that such neighbours connect it to.  A null text counts as empty; a
    text without words has a fingerprint of zeros.  Rows that repeat an id
    count once, rows without an id are left out, other columns are ignored."""
    texts = (
        docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .where("id is not null").dropDuplicates(["id"])
    )
    placed = texts.join(followers(texts), "id")
    starts = placed.select(F.col("reader").alias("id"), F.col("id").alias("next_id"), F.substring("text", F.lit(1), F.floor(F.col("reader_chars") / 2).cast("int")).alias("start"))
    chars = F.char_length("text")
    pairs = texts.join(starts, "id").select(
        "id", "next_id", chars.cast("bigint").alias("n_chars"), "text",
        F.concat(F.substring("text", F.lit(1), F.ceil(chars / 2).cast("int")), "start").alias("edited"),
    )
    versions = pairs.select("id", "next_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), F.posexplode(F.array("text", "edited")).alias("version", "text"))
    keys = ["id", "next_id", "n_chars", "edited_sha256"]
    own, edited = F.col("version") == 0, F.col("version") == 1
    prints = cut_lineage(
        fingerprints(versions, [*keys, "version"]).groupBy(*keys)
        .agg(*(F.max(F.when(which, F.col(half))).alias(name + half) for which, name in ((own, ""), (edited, "edited_")) for half in ("high", "low")))
    )
    following = prints.select(F.col("id").alias("next_id"), F.col("high").alias("next_high"), F.col("low").alias("next_low"))
    near = count_within(prints.select("id", "high", "low"), radius)
    here = (F.col("high"), F.col("low"))

    def likeness(name: str) -> Column:
        return 1 - distance(here, (F.col(f"{name}_high"), F.col(f"{name}_low"))) / BITS

    return prints.join(following, "next_id").join(near, ["high", "low"]).select(
        F.col("id").alias(id_col), "n_chars", "edited_sha256", written(*here).alias("fingerprint"),
        written(F.col("edited_high"), F.col("edited_low")).alias("edited_fingerprint"),
        likeness("edited").alias("near_edited"), likeness("next").alias("near_next"), (F.col("n_within") - 1).alias("n_within"), "class_id",
    )
