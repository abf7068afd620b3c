"""Full-text search over questions: a word index, and ranked answers from it.

A question scores for every search word it holds: more if it repeats the word,
less if it is long, and more for words that few questions hold (BM25).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.functions.ranking import top_n

# How soon repetitions stop counting, and how much length counts.
REPEATS, LENGTH = 1.2, 0.75


def words(text: Column) -> Column:
    """The runs of letters and digits of any script, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), F.lower)


def question_lengths(questions: DataFrame) -> DataFrame:
    """``question_id, title, length`` in words, title and body together."""
    return questions.select(F.col("id").alias("question_id"), "title", F.size(words(F.concat_ws(" ", "title", "body"))).cast("bigint").alias("length"))


def word_index(questions: DataFrame) -> DataFrame:
    """``word, question_id, times, length``: how often each question holds each
    of its words, and its length.

    Rows are sorted by word, in ranges that split frequent words, so a search
    reads only the parts of the files that hold its words."""
    held = questions.select(F.col("id").alias("question_id"), words(F.concat_ws(" ", "title", "body")).alias("words"))
    found = held.select("question_id", F.size("words").cast("bigint").alias("length"), F.explode("words").alias("word"))
    counts = found.groupBy("word", "question_id", "length").agg(F.count("*").alias("times")).select("word", "question_id", "times", "length")
    return counts.repartitionByRange("word", "question_id").sortWithinPartitions("word", "question_id")


def search(index: DataFrame, lengths: DataFrame, text: str, n: int) -> DataFrame:
    """The ``n`` questions that best match the words of ``text``: ``rank,
    question_id, title, score``; all that hold any of them if n is negative."""
    wanted = index.sparkSession.range(1).select(F.explode(F.array_distinct(words(F.lit(text)))).alias("word"))
    # As many words as the caller typed.
    hits = index.where(F.col("word").isin([r.word for r in wanted.collect()]))
    total, average = lengths.agg(F.count("*"), F.avg("length")).first()
    rarity = hits.groupBy("word").agg(F.log(1 + (total - F.count("*") + 0.5) / (F.count("*") + 0.5)).alias("rarity"))
    often = F.col("times") * (REPEATS + 1) / (F.col("times") + REPEATS * (1 - LENGTH + LENGTH * F.col("length") / F.lit(average or 1.0)))
    scores = hits.join(F.broadcast(rarity), "word").groupBy("question_id").agg(F.round(F.sum(F.col("rarity") * often), 6).alias("score"))
    ranked = top_n(scores, [F.desc("score"), F.asc("question_id")], n)
    return ranked.join(lengths.select("question_id", "title"), "question_id").select(F.col("rank").cast("bigint"), "question_id", "title", "score")


QUESTION_SEARCH_SQL = r"""
WITH q AS (SELECT DISTINCT id, title, body FROM questions),
w AS (SELECT id, title, LIST_TRANSFORM(REGEXP_EXTRACT_ALL(CONCAT_WS(' ', title, body), '[\p{L}\p{N}]+'), lambda x: LOWER(x)) AS words FROM q),
s AS (SELECT UNNEST(['join', 'table', 'error', 'école']) AS word),
c AS (SELECT w.id, w.title, s.word, LEN(w.words) AS len, LEN(LIST_FILTER(w.words, lambda x: x = s.word)) AS tf FROM w, s),
h AS (SELECT *, COUNT(*) OVER (PARTITION BY word) AS df FROM c WHERE tf > 0),
r AS (SELECT id, title, ROUND(SUM(LN(1 + ((SELECT COUNT(*) FROM q) - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 0.3 + 0.9 * len / (SELECT AVG(LEN(words)) FROM w))), 6) AS score
  FROM h GROUP BY id, title)
SELECT ROW_NUMBER() OVER (ORDER BY score DESC, id) AS rank, id AS question_id, title, score FROM r QUALIFY rank <= 10
"""
