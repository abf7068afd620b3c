"""From raw documents to packed training sequences, in five stages.

Low-quality documents go, lines that many documents repeat are dropped, one
document of each group of near duplicates stays, secrets are blanked out, and
the rest is packed into sequences of tokens.  Each stage works on all that the
one before it kept; its result is written to the shared checkpoint folder and
read again by the next.  Null texts count as empty; every row with a text that
passes the first stage reaches the last, but for near duplicates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.files import vocabulary
from agora.llm.line_dedup import drop_repeated_lines
from agora.llm.near_duplicates import near_duplicates
from agora.llm.packing import pack_texts
from agora.llm.quality import quality_score, train
from agora.llm.secret_scan import redact_secrets
from agora.sources.tables import table_path
from agora.sources.work import new_run_dir

MIN_QUALITY = 0.3


def _with_text_of(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """``changed`` in the columns of ``docs``, with the length of the new text."""
    return changed.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = train(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return docs.where(quality_score(docs, model) >= MIN_QUALITY)


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that many of them repeat."""
    return _with_text_of(drop_repeated_lines(docs), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id.

    Texts without words are near duplicates only of their exact copies; null
    and empty texts are such copies.  Of rows that repeat an id, or that have
    none and the same text, one stays."""
    others = near_duplicates(docs).where("class_id <> doc_id").select("doc_id")
    wordless = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(~F.col("text").rlike(r"(?U)\w"))
    copies = wordless.select("doc_id").join(wordless.groupBy("text").agg(F.min("doc_id").alias("doc_id")), "doc_id", "left_anti")
    kept = docs.join(others.union(copies), "doc_id", "left_anti")
    without_id = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    return kept.withColumn("_text", without_id).dropDuplicates(["doc_id", "_text"]).select(docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with ``[secret]`` in place of each secret."""
    return _with_text_of(redact_secrets(docs), docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each part of every document lies in sequences of 4096 tokens."""
    return pack_texts(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("lines", drop_lines),
    ("near duplicates", keep_one_of_each),
    ("secrets", blank_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
