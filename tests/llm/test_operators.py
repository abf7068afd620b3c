"""Each operator against a brute-force version, a library or a round trip, on
small made-up rows with nulls, repeats and odd texts."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from agora.llm import simhash as simhash_module
from agora.llm import source_divergence as source_divergence_module
from agora.llm import vector_graph as vector_graph_module
from agora.llm.files import vocabulary
from agora.llm.html_text import extract_text, main_text
from agora.llm.line_dedup import drop_repeated_lines
from agora.llm.near_duplicates import near_duplicates, shingles
from agora.llm.packing import closest_fill, pack_texts
from agora.llm.piece_bpe import encode_texts
from agora.llm.quality import score_quality
from agora.llm.secret_scan import redact_secrets, scan_secrets
from agora.llm.simhash import compare_edits, count_within
from agora.llm.source_divergence import source_divergence
from agora.llm.token_alignment import align_tokenizers, byte_values
from agora.llm.vector_duplicates import near_duplicate_vectors
from agora.llm.vector_graph import nearest
from agora.llm.warc import archive_pages

SHARED = "  This LINE is long enough, and very many documents hold it É \t"


def some_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("aeiourstln", k=rng.randint(1, 9))) for _ in range(400)]
    texts = []
    for k in range(40):
        lines = [" ".join(rng.choices(words, k=rng.randint(3, 30))) for _ in range(rng.randint(1, 8))]
        if k % 3 == 0:
            lines.insert(len(lines) // 2, SHARED.upper() if k % 2 else SHARED)
        texts.append("\n".join(lines))
    for k in range(10):  # near copies
        changed = texts[k].split(" ")
        changed[len(changed) // 2] = "changed"
        texts.append(" ".join(changed))
    odd = [None, "", " ", "\n\n", "a", "two  spaces ", "日本語 🎉\tx", "x" * 5000, " ".join(words * 20), texts[3], texts[3]]
    return texts + odd


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns carry the names of results and of columns used inside.
    rows = [(7 * k + 1, t, k, f"s{k}", "z") for k, t in enumerate(some_texts())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id int, n_lines string, bits string").repartition(3)


@pytest.fixture(scope="module")
def texts():
    return {7 * k + 1: t or "" for k, t in enumerate(some_texts())}


def sha(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_encoding_equals_the_library(docs, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    got = {r.doc_id: r for r in encode_texts(docs, vocabulary("piece_bpe_32k.model"), keep_ids=True).collect()}
    for doc, text in texts.items():
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert got[doc].ids == ids and got[doc].n_tokens == len(ids)
        assert got[doc].ids_sha256 == sha(np.array(ids, "<u4").tobytes())
        assert got[doc].decoded_sha256 == sha(library.decode(ids))


def test_near_duplicates_equal_all_pairs(docs, texts):
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    sets = {d: set(shingles(t).tolist()) for d, t in texts.items()}
    links = {d: [e for e in sets if e != d and sets[d] and len(sets[d] & sets[e]) >= 0.8 * len(sets[d] | sets[e])] for d in sets}
    assert {d: r.n_links for d, r in got.items()} == {d: len(x) for d, x in links.items()}
    for d, linked in links.items():
        assert all(got[e].class_id == got[d].class_id for e in linked)
        assert got[d].class_id <= d and (linked or got[d].class_id == d)


def test_repeated_lines(docs, texts):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for d, t in texts.items():
        for line in t.split("\n"):
            holders[key(line)].add(d)
    for r in drop_repeated_lines(docs).collect():
        lines = texts[r.doc_id].split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == r.doc_id]
        assert (r.text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert r.bits == "z"


def test_secrets(spark):
    # Made-up credentials.
    key, access = "a8Tn2LrR9uOs4NlT7iSL3LrE6tUs", "AKIA" + "Q7" * 8
    rows = [
        (1, f"my Api_Key: '{key}' and {access}."), (2, "é " + "0a1b2c3d" * 3), (3, f"see {key} there"), (4, None),
        (5, "secret: abc token: token:abcdefgh"), (6, "internationalisation understanding of words" * 3),
    ]
    # Enough ordinary words, names and numbers for the models to learn from.
    rows += [(100 + k, f"{t} {(t or '').title()} {7919 * k * k}") for k, t in enumerate(some_texts() * 20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r for r in scan_secrets(docs).collect()}
    assert got[1].spans == f"assign:3:{len(key) + 13},access:{len(key) + 19}:{len(key) + 39}"
    assert got[2].spans == "hex:2:26" and got[2].base_sha256 == sha("hex:2:26")
    assert got[3].spans == f"random:4:{4 + len(key)}" and got[3].base_sha256 == sha("")
    assert got[4].spans == "" and got[5].n_assign == 0 and got[6].spans == ""
    clean = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert clean[1] == "my Api_Key: '[secret]' and [secret]." and clean[4] is None and clean[6] == rows[5][1]


def test_nearest_vectors_of_several_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_graph_module, "SHARD_ROWS", 300)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 12))
    rows = [(k - 700, v.tolist(), "x") for k, v in enumerate(vectors)]  # ids below zero too
    got = defaultdict(dict)
    for r in nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, shard string"), F.col("vec_id") % 20 == 0).collect():
        got[r.query_id][r.rank] = r.vec_id
    assert sorted(got) == list(range(-700, 800, 20)) and all(sorted(ranks) == list(range(1, 21)) for ranks in got.values())
    found = 0
    for q, ranks in got.items():
        scores = vectors @ vectors[q + 700]
        scores[q + 700] = -np.inf
        found += len(set(np.argsort(-scores)[:20] - 700) & set(ranks.values()))
    assert found >= 0.9 * 20 * len(got)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 12)).round(3)
    vectors[100:300] = vectors[100]  # many equal vectors: ties go to small ids
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(2000, None), (2020, [0.0] * 12), (2040, [float("nan")] * 12), (2060, [None] * 12), rows[20], rows[20]]
    got = defaultdict(list)
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    for r in nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        assert r.rank == len(got[r.query_id]) + 1
        assert r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id], abs=1e-12)
        got[r.query_id].append(r.vec_id)
    assert sorted(got) == list(range(0, 900, 20))
    found = 0
    for q, ids in got.items():
        scores = (vectors @ vectors[q]).round(9)
        best = [k for k in np.lexsort((np.arange(900), -scores)) if k != q][:20]
        found += len(set(best) & set(ids))
    assert found >= 0.9 * 20 * len(got)
    few = nearest(table.where("vec_id < 5 or vec_id = 20"), F.col("vec_id") == 20).collect()
    assert sorted(r.vec_id for r in few) == [0, 1, 2, 3, 4]


PAGE = """<html><head><title>T</title><body class="no-sidebar"><nav><a href=1>Home</a></nav><div class="cookie-notice">We use
cookies</div><div class=story><h1>Head</h1><p>A long paragraph &amp; more of it,<br>over   two lines, for the reader to enjoy.</p>
<p>Short.</p><script>var x = "</p>";</script><ul><li>one<li>two</ul><p>Another long paragraph that ends the whole story here.</div>
<div id=comments><p>What a great story this is, I like it so much!</p></div><footer>(c)</footer>"""


def test_main_text(spark):
    story = (
        "Head\nA long paragraph & more of it, over two lines, for the reader to enjoy.\nShort.\none\ntwo\n"
        "Another long paragraph that ends the whole story here."
    )
    rows = [(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "v", "", "x"), (4, "w", "plain text", "x"), (5, "y", "<nav>a</nav>", "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    assert {r.page_id: (r.url, r.text, r.n_chars) for r in extract_text(pages).collect()} == {
        1: ("u", story, len(story)), 2: (None, "", 0), 3: ("v", "", 0), 4: ("w", "plain text", 10), 5: ("y", "", 0),
    }
    assert main_text("<header>x<article><p>Kept &eacute;</p></article>") == "Kept é"


def test_wrappers_named_after_what_they_hold():
    story = "<p>A long paragraph for the reader to enjoy, and more.</p><p>Short.</p>"
    text = "A long paragraph for the reader to enjoy, and more.\nShort."
    side = "<div class=sidebar><ul><li>Other things<li class=share>Share</ul></div>"
    assert main_text(f'<div class="content has-sidebar"><article>{story}</article>{side}</div>') == text
    assert main_text(f'<main><div class="with-comments"><article>{story}</article>{side}</div></main>') == text
    assert main_text(f'<div id="header-wrap">{story}{side}</div>') == text
    assert main_text(f"<div>{story}</div><div class=related><article>Another story</article></div>") == text
    assert main_text(f"{story}<p class=share>Share this<p>End <span class=ad>Buy <span>it</span> now</span>.") == text + "\nEnd\n."


def test_pages_without_an_article_are_kept_whole():
    long = "A long paragraph for the reader to enjoy. " * 20
    page = f"<body><nav>Home</nav><h1>Title</h1><div><p>{long}</p></div><div><p>A last word.</p></div><footer>(c)</footer></body>"
    assert main_text(page) == f"Title\n{long.strip()}\nA last word."


def test_quality_on_held_out_texts(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("aeiourstln", k=rng.randint(2, 9))) for _ in range(300)]
    rows, good = [], {}
    for k in range(800):
        text = ". ".join(" ".join(rng.choices(words, k=12)).capitalize() for _ in range(5)) + "."
        good[k] = int(k % 5 > 0)
        rows.append((k, text if good[k] else text.upper().replace(" ", "!! ")))
    docs = spark.createDataFrame([*rows, (5001, None), (5002, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([*good.items(), (1, None)], "doc_id bigint, quality int")
    got = {r.doc_id: r for r in score_quality(docs, labels).collect()}
    assert all(r.held_out == (crc32(str(d).encode()) % 5 == 0) and 0 <= r.score <= 1 for d, r in got.items())
    held = [d for d in good if got[d].held_out]
    assert sum(got[d].predicted == good[d] for d in held) >= 0.95 * len(held)
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {1.0}


def test_fingerprints(docs, texts):
    got = {r.doc_id: r for r in compare_edits(docs).collect()}
    order = sorted(texts, reverse=True)
    prints = {d: int(r.fingerprint, 16) for d, r in got.items()}
    for d, after in zip(order, order[1:] + order[:1]):
        half = len(texts[d]) // 2
        edited = texts[d][: len(texts[d]) - half] + texts[after][:half]
        assert got[d].edited_sha256 == sha(edited) and got[d].n_chars == len(texts[d])
        assert got[d].near_next == 1 - (prints[d] ^ prints[after]).bit_count() / 128
        near = [e for e, x in prints.items() if (prints[d] ^ x).bit_count() <= 15]
        assert got[d].n_within == len(near) - 1
        assert {got[e].class_id for e in near} == {got[d].class_id} and got[d].class_id <= d
    long = [r for d, r in got.items() if len(texts[d]) > 200]
    assert sum(r.near_edited > r.near_next for r in long) > 0.9 * len(long)


@pytest.mark.parametrize("radius", [3, 8, 15])
def test_fingerprints_within_a_radius(spark, radius, monkeypatch):
    monkeypatch.setattr(simhash_module, "CHUNK", 100)
    rng = random.Random(radius)
    prints = [rng.getrandbits(128) for _ in range(40)]
    for _ in range(500):  # chains of neighbours, and a few that are just too far
        changed = rng.sample(range(128), rng.choice([1, radius, radius, radius + 1]))
        prints.append(rng.choice(prints) ^ sum(1 << b for b in changed))
    # One entry of more fingerprints than are compared at once.
    prints += [prints[0] ^ 1 << a ^ 1 << b for a in range(0, 128, 4) for b in range(2, 40, 4)] + prints[:5]
    names = list(range(len(prints)))
    near = [[j for j, y in enumerate(prints) if (x ^ y).bit_count() <= radius] for x in prints]
    while (after := [min(names[j] for j in js) for js in near]) != names:
        names = after
    signed = [(k, *(h - (h >> 63 << 64) for h in (x >> 64, x & (1 << 64) - 1))) for k, x in enumerate(prints)]
    found = count_within(spark.createDataFrame(signed, "id bigint, high bigint, low bigint"), radius).collect()
    got = {(r.high, r.low): (r.n_within, r.class_id) for r in found}
    assert len(found) == len(set(prints))
    assert [got[high, low] for _, high, low in signed] == [(len(js), name) for js, name in zip(near, names)]


def test_packing(docs, texts):
    assert sum(closest_fill({5: 3, 7: 1, 4: 2}, 16)) == 16 and closest_fill({9: 1}, 8) == []
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in pack_texts(docs, vocabulary("word_bpe_49k.json"), capacity=256, keep_ids=True).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.ids))
        assert r.ids_crc32 == crc32(np.array(r.ids, "<u4").tobytes())
    for d, t in texts.items():
        assert sum((ids for _, ids in sorted(pieces[d])), []) == [*tokenizer.encode(t, add_special_tokens=False).ids, 2]
    sizes = Counter()
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        sizes[end] += 1
        assert end & (end - 1) == 0 and end <= 256
    assert sizes[256] >= len(sequences) - 3 * 8


def test_archives(spark):
    same = "<p>é" + "x" * 100
    rows = [(5, "u", same), (3, None, same), (9, "v w", same), (1, "a", "short"), (2, "a", "short"), (4, "b", None), (6, "c", "a\r\n\r\nb" * 50)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(2)
    folder = os.path.join(spark.conf.get("spark.checkpoint.dir"), "archives")
    got = {r.page_id: r for r in archive_pages(pages, folder).collect()}
    for page, _, html in rows:
        payload = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(payload), sha(payload))
    assert {p: r.refers_to for p, r in got.items()} == {5: 3, 3: None, 9: 3, 1: None, 2: None, 4: None, 6: None}
    assert {r.record_type for p, r in got.items() if p in (5, 9)} == {"revisit"}


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    for result in (
        encode_texts(docs, vocabulary("piece_bpe_32k.model")), near_duplicates(docs), drop_repeated_lines(docs), scan_secrets(docs), compare_edits(docs),
        pack_texts(docs, vocabulary("word_bpe_49k.json")), score_quality(docs, labels), archive_pages(pages), extract_text(pages), nearest(vectors, F.lit(True)),
        align_tokenizers(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")), source_divergence(docs.selectExpr("*", "'' AS lang", "'' AS source")),
        near_duplicate_vectors(vectors.selectExpr("*", "1 AS label")),
    ):
        assert result.count() == 0


def test_names_stay_and_random_keys_are_found(spark):
    # Made-up keys without a known form, one in each text, and ordinary names.
    rng = random.Random(6)
    symbols = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choices(symbols, k=rng.randint(24, 40))) for _ in range(300)]
    names = [
        "AbstractSingletonProxyFactoryBean", "docs/api/v2/reference/users/get-user-by-id/examples", "-" * 30, "=" * 40,
        "user_authentication_token_expiry_seconds", "SPRING_DATASOURCE_HIKARI_MAXIMUM_POOL_SIZE", "blog/2024/05/17/how-to-bake-bread-at-home",
        "internationalisation_of_software", "org/springframework/boot/autoconfigure/SpringBootApplication", symbols,
    ]
    rows = [(k, f"see {x} there") for k, x in enumerate(keys + names)] + [(1000 + k, t) for k, t in enumerate(some_texts())]
    found = {r.doc_id: r.n_random for r in scan_secrets(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert sum(found[k] for k in range(len(keys))) >= 0.95 * len(keys)
    assert not any(found[len(keys) + k] for k in range(len(names)))


LONG = "A long paragraph for the reader to enjoy, and more of it still to come."


@pytest.mark.parametrize(
    "page, text",
    [
        (f"<body><form action=x><nav>Home</nav><article><h1>T</h1><p>{LONG}</article></form>", ["T", LONG]),
        (f"<body><form action=x><nav>Home</nav><div><h1>T</h1><p>{LONG}</div></form>", ["T", LONG]),
        (f'<article><p>{LONG}<div class="social-science"><p>{LONG}</div><p id="search-results">Few.</article>', [LONG, LONG, "Few."]),
        (f"<article><header><h1>T</h1></header><p>{LONG}</article>", ["T", LONG]),
        ("".join(f"<p><a href=x>Menu {i}</a></p>" for i in range(30)) + f"<h1>T</h1><p>{LONG}<p>{LONG}<p>Short.", ["T", LONG, LONG, "Short."]),
        ("<div>" * 50_000 + LONG + "</div>" * 50_000, [LONG]),
    ],
    ids=["form around an article", "form around a page", "names of other words", "header of an article", "links before the text", "deeply nested"],
)
def test_density_chooses_the_text(page, text):
    assert main_text(page) == "\n".join(text)


def test_token_alignment_equals_brute_force(spark, docs, texts):
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    values = byte_values()
    names = {i: bytes(values[c] for c in t) for t, i in tokenizer.get_vocab().items() if all(c in values for c in t)}

    def ends(parts):
        return {int(end): k for k, end in enumerate(np.cumsum([len(p) for p in parts]))}

    more = {9000: "a▁b", 9001: " <|endoftext|> <s>\n\n x"}
    table = docs.union(spark.createDataFrame([(k, t, 0, "", "") for k, t in more.items()], docs.schema))
    links, rows = {}, {}
    for d, text in {**texts, **more}.items():
        a = tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text)
        of_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [pieces.id_to_piece(i)]]
        if b"".join(of_b) != f" {text}".encode() or not text:
            links[d], rows[d] = [], (0, 0, "")
            continue
        at_a, at_b = ends([names[i] for i in a]), ends(of_b)
        cuts = [(at_a[e] + 1, at_b[e] + 1) for e in sorted(at_a.keys() & at_b.keys())]
        links[d] = [(a[i - 1], b[j - 1]) for i, j in cuts]
        groups = (f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}" for (i, j), (k, m) in zip([(0, 0), *cuts], cuts))
        rows[d] = (len(a), len(b), sha(";".join(groups)))
    counts = Counter(pair for found in links.values() for pair in found)
    most = defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    assert not links[9000] and links[9001]
    for r in align_tokenizers(table, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")).collect():
        mine = links[r.doc_id]
        assert (r.n_a, r.n_b, r.groups_sha256) == rows[r.doc_id] and r.n_groups == r.n_links == len(mine)
        assert (r.n_best, r.count_sum) == (sum(counts[p] == most[p[1]] for p in mine), sum(counts[p] for p in mine))


def test_source_divergence_equals_brute_force(spark, monkeypatch):
    # Small bounds, so that several shards, passes and blocks are needed.
    for name, value in (("SHARD_TERMS", 50), ("BROADCAST", 2000), ("BLOCK", 16), ("HELD_TERMS", 40)):
        monkeypatch.setattr(source_divergence_module, name, value)
    rng = random.Random(4)
    rows = [(rng.choice(["en", "de"]), rng.choice(["web", "web", "book", None]), t, "x") for t in some_texts() * 4]
    rows += [("fr", "web", "É é", "x"), ("fr", "book", None, "x"), (None, "alone", "One one ONE", "x")]
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text, _ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        held[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    want = {}
    for lang, docs_of in held.items():
        kept = [w for w, n in docs_of.items() if n >= 3]

        def shares(of):
            total = sum(of[w] for w in kept) + len(kept)
            return [1 + 10**9 * (of[w] + 1) // total for w in kept]

        groups = {s: c for (one, s), c in counts.items() if one == lang}
        p, q = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(o, sum((a - b) ** 2 // b for a, b in zip(p[s], p[o]))) for o in groups if o != s]
            own = [(w, (a - b) ** 2 // b) for w, a, b in zip(kept, p[s], q) if groups[s][w] and a > b]
            for part, found, top in (("pair", pairs, None), ("term", own, 30)):
                for rank, (item, value) in enumerate(sorted(found, key=lambda x: (-x[1], x[0].encode()))[:top], 1):
                    want[lang, s, part, item] = (value, rank)
    table = spark.createDataFrame(rows, "lang string, source string, text string, term string")
    got = source_divergence(table, top=30).collect()
    assert {(r.lang, r.source, r.part, r.item): (r.value, r.rank) for r in got} == want and len(got) == len(want)


def test_near_duplicate_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(700, 16))
    vectors[100:400] = vectors[100] + rng.normal(size=(300, 16)) * 0.25  # a large group of near copies
    vectors[400:430] = vectors[0]
    for k in range(500, 700, 2):
        vectors[k + 1] = vectors[k] * 3 + rng.normal(size=16) * 0.4
    labels = [None if k % 50 == 0 else k % 7 % 2 for k in range(700)]
    rows = [(k, v.tolist(), label, 1) for k, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(800, None, 1, 1), (801, [0.0] * 16, 1, 1), (802, [float("nan")] * 16, 1, 1), (803, [None] * 16, 1, 1), (804, [1.0], 1, 1)]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int, id int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    known = np.array([-1 if x is None else x for x in labels])
    linked = (unit @ unit.T >= 0.93) & (known[:, None] == known) & (known >= 0) & ~np.eye(700, dtype=bool)
    names = np.arange(700)
    while (after := np.minimum(names, np.where(linked, names, 700).min(axis=1))).tolist() != names.tolist():
        names = after
    assert [(got[k].n_links, got[k].component_id, got[k].kept) for k in range(700)] == [(n, c, c == k) for k, (n, c) in enumerate(zip(linked.sum(axis=1), names))]
    assert all((got[k].n_links, got[k].component_id, got[k].kept) == (0, k, True) for k, *_ in odd)
