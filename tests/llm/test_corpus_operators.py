"""Corpus operators against plain versions of themselves, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from paylake.llm import (bpe, classifier, debruijn, packing, pages, perplexity, simhash, suffixes,
                         tables, topk, urlfilter)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts() -> list[str | None]:
    """Made-up texts: nulls, blanks, copies, near copies, shared passages, one long text."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 7))) for _ in range(400)]
    plain = [" ".join(draw.choices(vocabulary, k=draw.randint(60, 220))) for _ in range(25)]
    near = [t.replace(" ", "\n", 1).replace(t.split()[30], "changed", 1) for t in plain[:8]]
    passage = " ".join(draw.choices(vocabulary, k=90))
    shared = [f"{t[:300]} {passage} {t[300:600]}" for t in plain[8:14]]
    return [None, "", " \n\t", "One", "one", "x y", "<|endoftext|> a b", "same word " * 300,
            *plain, *plain[:3], *near, *shared, " ".join(plain[15:25] * 3)]


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(texts(), start=10))


@pytest.fixture(scope="module")
def docs(spark, rows):
    tables.ship_package(spark)
    # Extra columns with names that the operators use themselves.
    return spark.createDataFrame(
        [(i, t, "en" if i % 3 else None, 1, "x") for i, t in rows],
        "doc_id long, text string, lang string, start int, path string").repartition(3)


def operators(docs):
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) AS quality")
    return {
        "near": simhash.near_duplicates(docs), "words": debruijn.remove_repeated_words(docs),
        "bytes": suffixes.remove_repeated_bytes(docs), "ids": bpe.encode_documents(docs, BYTES),
        "rules": perplexity.judge_documents(docs), "score": classifier.score_quality(docs, labels),
        "packed": packing.pack(docs, WORDS)}


def test_empty_table_gives_no_rows(docs):
    assert not any(df.count() for df in operators(docs.limit(0)).values())


def test_near_duplicates(docs, rows):
    def fingerprint(text):
        words = [w for w in WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
        parts = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = {i: fingerprint(t) for i, t in rows}
    group = {i: i for i in marks}
    for _ in marks:  # spread the smallest id along links until nothing changes
        group = {i: min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 4)
                 for i in marks}
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        i: (f"{marks[i]:016x}", group[i]) for i in marks}


def test_split_lists_link_alike():
    draw = np.random.default_rng(1)
    bits = np.unique(np.int64(7) ^ (np.int64(1) << draw.integers(0, 64, 300)))
    left, right = simhash.link_list(bits, 4, 4)
    assert len(left) == len(bits) - 1 and set(left) | set(right) == set(bits)


def test_repeated_words(docs, rows):
    words = {i: WORD.findall(t or "") for i, t in rows}
    first: dict = {}
    for i, w in sorted(words.items()):
        for a in range(len(w) - 12):
            first.setdefault(tuple(w[a:a + 13]), i)
    for r in debruijn.remove_repeated_words(docs).collect():
        w = words[r.doc_id]
        gone = {b for a in range(len(w) - 12) if first[tuple(w[a:a + 13])] < r.doc_id
                for b in range(a, a + 13)}
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
        assert WORD.findall(r.text or "") == [x for b, x in enumerate(w) if b not in gone]
        assert (r.text is None) == (dict(rows)[r.doc_id] is None) and r.path == "x"


@pytest.mark.parametrize("size", [100, 400])
def test_repeated_bytes(docs, rows, size):
    data = {i: (t or "").encode() for i, t in rows}
    count = Counter(d[a:a + size] for d in data.values() for a in range(len(d) - size + 1))
    for r in suffixes.remove_repeated_bytes(docs, size).collect():
        d = data[r.doc_id]
        gone = np.zeros(len(d), bool)
        for a in range(len(d) - size + 1):
            if count[d[a:a + size]] > 1:
                gone[a:a + size] = True
        assert bytes(r.kept) == np.frombuffer(d, np.uint8)[~gone].tobytes()
        assert r.n_removed == gone.sum()


def test_encoding_round_trip(docs, rows):
    library = Tokenizer.from_file(BYTES)
    for r in bpe.encode_documents(docs, BYTES).collect():
        text = dict(rows)[r.doc_id] or ""
        assert r.ids == library.encode(text, add_special_tokens=False).ids
        assert bpe.encoder(BYTES).decode(np.array(r.ids, np.uint32)) == text


def test_packing_places_every_piece_once(docs, rows):
    library = Tokenizer.from_file(WORDS)
    got = packing.pack(docs, WORDS, size=256).toPandas().sort_values(["sequence_id", "offset"])
    sizes = {i: len(library.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in rows}
    assert got.groupby("doc_id")["length"].sum().to_dict() == sizes
    by = got.groupby("sequence_id")["length"]
    assert (by.cumsum() - got["length"] == got["offset"]).all() and by.sum().max() <= 256
    assert by.ngroups <= -(-sum(sizes.values()) // 256) + 1


def test_text_counts(docs, rows):
    for r in perplexity.judge_documents(docs).collect():
        text = dict(rows)[r.doc_id] or ""
        words = WORD.findall(text)
        triples = Counter(zip(words, words[1:], words[2:]))
        again = {b for a in range(len(words) - 2) if triples[tuple(words[a:a + 3])] > 1
                 for b in range(a, a + 3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))
        assert not (r.base_failed and r.kept)


@pytest.mark.parametrize("array_grams", [perplexity.ARRAY_GRAMS, 0])
def test_perplexity_uses_every_ngram_exactly(docs, rows, monkeypatch, array_grams):
    monkeypatch.setattr(perplexity, "ARRAY_GRAMS", array_grams)
    order = perplexity.ORDER
    langs = {i: "en" if i % 3 else None for i, _ in rows}

    def grams(text):
        padded = b" " * (order - 1) + re.sub(r"[ \t-\r]+|(?<=[^ \t-\r])$", " ",
                                                   (text or "").lstrip(" \t\n\v\f\r")).encode()
        return [padded[a:a + order] for a in range(len(padded) - order + 1)]

    counts = [Counter((lang, g) for lang, t in {(langs[i], t) for i, t in rows} for g in grams(t))]
    for _ in range(order - 1):
        counts.insert(0, Counter((lang, g[1:]) for lang, g in counts[0]))
    chance = {}
    for seen in counts:
        n = Counter(seen.values())
        y = n[1] / (n[1] + 2 * n[2]) if all(n[i] for i in (1, 2, 3, 4)) else None
        cut = [0.5, 0.75, 0.9] if y is None else [
            min(max(i - (i + 1) * y * n[i + 1] / n[i], 0.1), 0.95 * i) for i in (1, 2, 3)]
        total, given = Counter(), Counter()
        for (lang, g), c in seen.items():
            total[lang, g[:-1]] += c
            given[lang, g[:-1]] += cut[min(c, 3) - 1]
        for (lang, g), c in seen.items():
            context = lang, g[:-1]
            chance[lang, g] = (c - cut[min(c, 3) - 1] + given[context] * chance.get(
                (lang, g[1:]), 1 / 256)) / total[context]
    for r in perplexity.judge_documents(docs).collect():
        text = dict(rows)[r.doc_id]
        total = -sum(np.log(chance[r.lang, g]) for g in grams(text))
        words = sum(any(c.isalnum() for c in w) for w in WORD.findall(text or ""))
        assert np.log(r.perplexity) == pytest.approx(total / max(words, 1), rel=1e-9)


def test_perplexity_band_rejects_junk(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    tables.ship_package(spark)
    judged = perplexity.judge_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    shares = dict(judged.where("not base_failed").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").groupBy("quality").agg(
        {"*": "count", "kept": "count_if"}).selectExpr(
        "quality", "`count_if(kept)` / `count(1)`").collect())
    assert shares[0] <= 0.1 and shares[1] >= 0.95


def test_copies_leave_the_perplexity_band_alone(spark):
    # Made-up texts: one of them is most of the language's rows.
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 7))) for _ in range(400)]
    plain = [" ".join(draw.choices(vocabulary, k=100)) for _ in range(60)]
    tables.ship_package(spark)
    df = spark.createDataFrame([(i, t, "en") for i, t in enumerate(plain + plain[:1] * 200)],
                               "doc_id long, text string, lang string")
    kept = perplexity.judge_documents(df).where("kept").count()
    assert kept == df.count()


def test_held_out_quality(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = classifier.score_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    right, total = scored.where("held_out").join(labels, "doc_id").selectExpr(
        "sum(int(predicted = quality))", "count(*)").first()
    assert right >= 0.95 * total


def test_top_k_is_exact(spark):
    draw = np.random.default_rng(2)
    vectors = draw.integers(-5, 6, (300, 4))  # small numbers, so that scores tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, []), (None, [1])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = topk.top_k(df, df.where("vec_id % 100 = 0"), 10).collect()
    for q in (0, 100, 200):
        want = sorted((-int(v @ vectors[q]), i) for i, v in enumerate(vectors) if i != q)[:10]
        assert [(-r.score, r.vec_id) for r in sorted(
            (r for r in got if r.query_id == q), key=lambda r: r["rank"])] == want


def test_url_rules(spark):
    rules = {"org/": "allow", "a.org/es/": "block", "com/de/": "block"}
    urls = ["http://x.A.org/es/1", "https://a.org/es", "http://b.com/de/?q", "http://com/de/x#y",
            "http://xcom/de/", "no scheme", "", None, "://a.org/es/", "http://b.net/de/"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in urlfilter.judge_urls(df, rules).collect()}
    assert list(map(got.get, range(len(urls)))) == [
        ("a.org/es/", "block"), ("org/", "allow"), ("com/de/", "block"), ("com/de/", "block"),
        *[(None, "allow")] * 4, ("a.org/es/", "block"), (None, "allow")]


def test_main_text_leaves_page_furniture_out():
    page = """<body><nav><a href=/>Home</a></nav><div id="cookie-notice"><p>Yes, we, use.</p></div>
    <main><h1>Tea &amp; more</h1><p>First <a href=x>link</a>,  then
    text.<p>Second<br>line<form><input>Send</form></main>
    <section class=comments><p>I, for one, disagree, strongly.</p></section><footer>F</footer>"""
    assert pages.main_text(page) == "Tea & more\nFirst link, then text.\nSecond line"
    assert pages.main_text("") == "" and pages.main_text("a < b") == "a < b"


@pytest.mark.parametrize("wrapper", [
    "div class='site has-sidebar'", "div class='content no-sidebar'",
    "article class='post tag-social'", "span class='with-menu'"])
def test_wrappers_keep_their_article(wrapper):
    page = f"""<body><{wrapper}><p>Tea, milk and sugar, in this order.</p><p>Then stir, and wait.</p>
    <div class=share><p>Tell all</p></div></{wrapper.split()[0]}></body>"""
    assert pages.main_text(page) == "Tea, milk and sugar, in this order.\nThen stir, and wait."


def test_short_neighbours_of_the_article_are_kept():
    page = """<body><h1>Tea</h1><div><p>Boil water, wait, pour, stir, and wait again.</p>
    <p>Add milk, sugar, or lemon, as you like.</p></div><div><p>Serve hot.</p></div>
    <div><a href=x>More</a> <a href=y>recipes</a></div><p>Enjoy.</p></body>"""
    assert pages.main_text(page).split("\n") == [
        "Tea", "Boil water, wait, pour, stir, and wait again.",
        "Add milk, sugar, or lemon, as you like.", "Serve hot.", "Enjoy."]


TEA = "<p>Tea, milk and sugar, in this order.</p>"


@pytest.mark.parametrize("page, also", [
    (f"<article>{TEA}{TEA}</article><article><p>A short second one.</p></article>"
     f"<article class=comment>{TEA}</article>", ["A short second one."]),
    (f"<article>{TEA}{TEA}<section id=notice-period><p>Four weeks.</p></section>"
     "<section id=related-work><p>By others.</p></section><div class=related-posts><p>No</p></div>"
     "</article>", ["Four weeks.", "By others."]),
    (f"<article>{TEA}{TEA}<p>Take <math><mi>x</mi><mo>=</mo><mn>1</mn></math>.</p></article>",
     ["Take x=1."]),
    (f"<div>{TEA}{TEA}</div><div><p>See <a href=x>the long guide to tea</a>.</p></div>"
     "<div><a href=x>More</a> <a href=y>recipes</a></div>", ["See the long guide to tea."]),
    (f"<div><div><div>{TEA}{TEA}</div></div><div><div><p>The second part.</p></div></div></div>"
     "<div><p>&copy; Nobody</p></div>", ["The second part."]),
    (f"<form><div>{TEA}{TEA}</div></form>", []),
], ids=["second article", "sections named like notices", "formula", "link in a short section",
        "parts in wrappers", "form around the page"])
def test_all_parts_of_the_article_are_kept(page, also):
    want = ["Tea, milk and sugar, in this order."] * 2 + also
    assert pages.main_text(f"<body>{page}</body>").split("\n") == want


def test_headings_in_the_header_of_an_article():
    page = f"<header>Site</header><article><header><h1>Tea</h1><p>By me</p></header>{TEA}</article>"
    assert pages.main_text(page) == "Tea\nTea, milk and sugar, in this order."


def test_deep_nesting_takes_time_in_proportion():
    def seconds(depth):
        page = "<div>" * depth + "Tea." + "</b></div><li></li>" * depth
        start = time.process_time()
        assert pages.main_text(page) == "Tea."
        return time.process_time() - start
    assert min(seconds(20_000) for _ in range(3)) < 20 * min(seconds(2_000) for _ in range(3))


def test_page_rows_without_html(spark):
    df = spark.createDataFrame([(1, "u", None), (2, None, "<p>a\u00e9</p>")],
                               "page_id long, url string, html string")
    assert sorted(map(tuple, pages.extract_pages(df).collect())) == [
        (1, "u", "", 0), (2, None, "a\u00e9", 2)]
    assert pages.extract_pages(df.limit(0)).count() == 0


def test_digests_follow_the_ids(docs, rows):
    for r in bpe.encoding_digests(docs, BYTES).collect():
        assert r.decoded_sha256 == hashlib.sha256((dict(rows)[r.doc_id] or "").encode()).hexdigest()


def test_counting_ngrams_needs_little_memory():
    # Made-up words; four million bytes of text in one batch.
    text = " ".join(f"word{i % 9973}" for i in range(4000))
    batch = pa.RecordBatch.from_pydict({"text_key": list(range(110)), "lang": ["en"] * 110,
                                        "text": [text] * 110})
    tracemalloc.start()
    try:
        counted = sum(b.column(2).to_numpy().sum() for b in perplexity._count(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counted == 110 * (len(text) + 1)
    assert peak < 100_000_000
