"""Jobs ``job(spark, tables_dir)`` that run one operator over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.files import vocabulary
from agora.llm.html_text import extract_text
from agora.llm.line_dedup import drop_repeated_lines
from agora.llm.near_duplicates import near_duplicates
from agora.llm.packing import pack_texts
from agora.llm.piece_bpe import encode_texts
from agora.llm.quality import score_quality
from agora.llm.secret_scan import scan_secrets
from agora.llm.simhash import compare_edits
from agora.llm.source_divergence import source_divergence
from agora.llm.token_alignment import align_tokenizers
from agora.llm.vector_duplicates import near_duplicate_vectors
from agora.llm.vector_graph import nearest
from agora.llm.warc import archive_pages
from agora.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and read every record back."""
    return archive_pages(_table(spark, tables_dir, "pages"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document into SentencePiece ids, and decode them."""
    return encode_texts(_table(spark, tables_dir, "documents"), vocabulary("piece_bpe_32k.model"))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses to others, and a digest of the rest."""
    kept = drop_repeated_lines(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets."""
    return scan_secrets(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(_table(spark, tables_dir, "pages"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of every document and of an edited version."""
    return compare_edits(_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each part of every document lies in sequences of 4096 tokens."""
    return pack_texts(_table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"))


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return align_tokenizers(_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))


def diverging_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the words of every source differ from those of its language."""
    return source_divergence(_table(spark, tables_dir, "documents"))


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicate vectors that every vector belongs to."""
    return near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))
