"""The documents pipeline on a few made-up rows."""

import random
from collections import Counter

import corpus_pipeline as P
from tests.llm.test_operators import some_texts


def test_one_of_each_group_stays(spark):
    words = " ".join(f"word{k}" for k in range(60))
    rows = [
        (1, words, 3, "z"), (2, words.upper(), 3, "z"), (3, words.replace("word30", "other"), 3, "z"), (4, "something else", 3, "z"),
        (5, "", 3, "z"), (6, None, 3, "z"), (7, "", 3, "z"), (8, "?!", 3, "z"), (9, "?!", 3, "z"), (10, "...", 3, "z"),
        (11, "twice delivered", 3, "z"), (11, "twice delivered", 3, "z"), (None, "no id", 3, "z"), (None, "no id", 3, "z"), (None, "another", 3, "z"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint, class_id string")
    kept = P.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 4, 5, 8, 10, 11, None, None])


def test_clean_documents_reach_the_last_stage(spark, tmp_path):
    rng = random.Random(1)
    vocabulary = sorted({w for t in some_texts()[:40] for w in t.split()})
    texts = {k: ". ".join(" ".join(rng.choices(vocabulary, k=9)).capitalize() for _ in range(6)) + "." for k in range(600)}
    junk = {1000 + k: "!! ".join(rng.choices(vocabulary, k=40)).upper() for k in range(300)}
    rows = [(k, t, "en", "web", len(t)) for k, t in {**texts, **junk}.items()]
    rows.append((5000, texts[3], "en", "web", len(texts[3])))
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(str(tmp_path / "documents"))
    labels = [(k, int(k < 1000)) for k in [*texts, *junk]]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels"))
    packed = {r.doc_id for r in P.run(spark, str(tmp_path)).collect()}
    assert len(packed & texts.keys()) >= 0.95 * len(texts)
    assert len(packed & junk.keys()) <= 0.1 * len(junk) and 5000 not in packed
