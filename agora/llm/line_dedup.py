"""Dropping lines that many documents repeat.

Every line has a key: the line without white space at its ends, in lower case
for A to Z.  The long keys are hashed, and the documents that hold each hash
are counted.  Lines whose key is in too many documents are dropped everywhere
but in one of them, and each text is put together again from the rest, in
order.  Only hashes and positions are shuffled until then; everything is built
from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    # For text in ASCII alone, lower() does the same and is much faster.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty one has a single empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def repeated_positions(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """For each ``id, version`` with lines to drop, their positions as bits:
    line i is bit i % 64 of element i / 64 of ``bits``."""
    lines = (
        docs.where("id is not null").select("id", "version", F.posexplode(lines_of(F.col("text"))).alias("at", "line"))
        .where(F.char_length(F.btrim("line", F.lit(WHITE_SPACE))) >= min_chars)
        .withColumn("key", line_key(F.col("line")))
        .select("id", "version", "at", F.char_length("key").alias("chars"), F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b"))
    )
    # Counting each document once comes first, so a line that all documents
    # share is counted by many tasks.  The length, which the key decides, is
    # not part of the join below, so Spark may split such a key there too.
    common = (
        lines.groupBy("a", "b", "chars", "id").agg(F.lit(1).alias("one")).groupBy("a", "b", "chars")
        .agg(F.count("*").alias("docs"), F.max("id").alias("keeper")).where(F.col("docs") >= min_docs).select("a", "b", "keeper")
    )
    dropped = lines.join(common, ["a", "b"]).where("id <> keeper")
    words = dropped.groupBy("id", "version", F.floor(F.col("at") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("at") % 64).cast("int"))).alias("bits")
    )
    by_text = words.groupBy("id", "version").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("found"), F.max("word").alias("last")
    )
    filled = F.transform(F.sequence(F.lit(0), F.col("last")), lambda w: F.coalesce(F.try_element_at("found", w), F.lit(0).cast("bigint")))
    return by_text.select("id", "version", filled.alias("bits"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without lines that at least ``min_docs`` documents hold.

    Only keys of ``min_chars`` code points or more are counted.  The document
    with the largest id among the holders keeps its lines.  All rows and
    columns stay; ``text_col`` holds the remaining lines, and the columns
    ``n_lines`` (before dropping) and ``n_dropped`` are added, or replaced if
    there are any of that name.  A null text becomes an empty one.  Repeated
    rows count as one document; rows without an id lose no lines."""
    version = F.xxhash64(F.col(text_col))
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), version.alias("version"))
    names = [f"_{i}" for i in range(len(docs.columns))]
    text, row_id = (F.col(names[docs.columns.index(c)]) for c in (text_col, id_col))
    every = docs.toDF(*names).withColumn("version", F.xxhash64(text)).withColumn("id", row_id)
    joined = every.join(repeated_positions(slim, min_chars, min_docs), ["id", "version"], "left")
    split = joined.withColumn("lines", lines_of(text))
    kept = F.when(F.col("bits").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda _, i: F.coalesce(F.getbit(F.get("bits", F.floor(i / 64).cast("int")), i % 64), F.lit(0)) == 0)
    )
    done = split.withColumn("kept", kept)
    columns = {c: F.col(n) for c, n in zip(docs.columns, names)}
    columns |= {
        text_col: F.array_join("kept", "\n"), "n_lines": F.size("lines").cast("bigint"), "n_dropped": (F.size("lines") - F.size("kept")).cast("bigint")
    }
    return done.select(*(value.alias(name) for name, value in columns.items()))
