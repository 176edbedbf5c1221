"""Spelling variants, periodic runs and source mixing against plain versions of themselves."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from paylake.llm import mixing, periodic, spelling, tables

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words, least=6, repeats=4):
    found = {}
    for q in range(1, len(words) // repeats + 1):
        i = q
        while i < len(words):
            start = i - q
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            if i - start >= max(least, repeats * q):
                found.setdefault((start, i - start), q)
            i += 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("repeats", [3, 4, 6])
def test_runs_of_random_words(repeats):
    draw = random.Random(repeats)
    for _ in range(3000):
        words = draw.choices("abcd"[:draw.randint(1, 4)], k=draw.randint(0, 50))
        start = draw.randint(0, len(words))
        period = draw.randint(1, 12)
        words = [w if i < start else words[start + (i - start) % period]
                 for i, w in enumerate(words)]
        assert periodic.periodic_runs(words, 6, repeats) == plain_runs(words, 6, repeats)


def test_a_long_text_of_one_word():
    assert periodic.periodic_runs(["no"] * 300_000) == [(0, 300_000, 1)]


def test_collapsed_documents(spark):
    # Made-up texts: null, blank, a run at either end, two overlapping runs, odd blanks.
    texts = [None, "", " \n", "a b c", "x " * 9 + "end", "go\n" + "a  b\t" * 5,
             "a a a a a a b a a a a a a b a a a a a a b a a a a a a b", "é è " * 4]
    tables.ship_package(spark)
    docs = spark.createDataFrame([(i, t, 7, "z") for i, t in [*enumerate(texts), (None, "u " * 8)]],
                                 "doc_id long, text string, start int, runs string")
    got = periodic.collapse_runs(docs).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        text = "u " * 8 if r.doc_id is None else texts[r.doc_id]
        words = WORD.findall(text or "")
        want = plain_runs(words)
        gone = {i for s, n, q in want for i in range(s + q, s + n)}
        assert [tuple(x) for x in r.runs] == want and r.start == 7
        assert WORD.findall(r.text or "") == [w for i, w in enumerate(words) if i not in gone]
        assert (r.text is None) == (text is None) and (want or r.text == text)
    assert periodic.collapse_runs(docs.limit(0)).count() == 0


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("block", [6, 40, 8192])
def test_near_words_in_blocks_of_any_size(spark, block):
    draw = random.Random(block)
    words = sorted({"".join(draw.choices("abé", k=draw.randint(1, 7))) for _ in range(250)}
                   | {"z" * 500, "z" * 501, "z" * 250 + "y" + "z" * 250})
    tables.ship_package(spark)
    got = spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string"), block)
    assert sorted(map(tuple, got.collect())) == sorted(
        (a, b) for a in words for b in words if a != b and one_edit(a, b))


def test_forms_and_roots(spark):
    # Made-up words: a chain of rarer spellings, a tie, and one that is not rare enough.
    counts = {"colour": 24, "color": 12, "colr": 6, "colrs": 3, "Müller": 5, "müllet": 5, "müllen": 2,
              "steer": 3, "steed": 2}
    text = " ".join(f"{w}!" for w, n in counts.items() for _ in range(n))
    tables.ship_package(spark)
    docs = spark.createDataFrame([(1, text), (1, None), (None, ""), (2, "\n")],
                                 "word long, text string")
    got = {r.word: tuple(r)[1:] for r in spelling.group_spellings(docs, 4, 2).collect()}
    assert got == {
        "colour": (None, "colour", 24, 1, None), "color": ("colour", "colour", 12, 2, 24),
        "colr": ("color", "colour", 6, 2, 12), "colrs": ("colr", "colour", 3, 1, 6),
        "müller": (None, "müller", 5, 2, None), "müllet": (None, "müllet", 5, 2, None),
        "müllen": ("müller", "müller", 2, 2, 5), "steer": (None, "steer", 3, 1, None),
        "steed": (None, "steed", 2, 1, None)}
    assert spelling.group_spellings(docs.limit(0)).count() == 0


def test_budgets_are_nearly_met_and_never_exceeded():
    draw = random.Random(4)
    for _ in range(300):
        counts = {draw.randint(1, 60): draw.randint(1, 9) for _ in range(draw.randint(1, 8))}
        budget = draw.randint(0, sum(s * n for s, n in counts.items()))
        taken = mixing.fit_budget(counts, budget)
        total = sum(s * n for s, n in taken.items())
        assert all(0 <= n <= counts[s] for s, n in taken.items())
        assert budget - 2 * max(counts) < total <= budget


def test_knapsack_reaches_the_best_total():
    draw = random.Random(6)
    for _ in range(200):
        items = [(s, draw.randint(1, 3)) for s in draw.sample(range(1, 30), 4)]
        budget = draw.randint(0, 80)
        sums = {0}
        for size, count in items:
            sums = {t + size * n for t in sums for n in range(count + 1)}
        taken = mixing._knapsack(items, budget)
        assert all(n <= dict(items)[s] for s, n in taken.items())
        assert sum(s * n for s, n in taken.items()) == max(t for t in sums if t <= budget)


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANKED", 8)  # so that the documents of one length are ranked in parts
    draw = random.Random(8)
    rows = [(i, "w " * draw.choice([0, 1, 2, 5, 9, 40]), draw.choice(["a", "b", "b", "b", None]), 1)
            for i in range(900)]
    rows += [(None, None, "b", 1), (3, "w w", "only", 1), (3, "w w", "only", 1), (9, "x", "left out", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    weights = spark.createDataFrame([("a", 5), ("b", 1), (None, 2), ("only", 50)],
                                    "source string, weight int")
    tables.ship_package(spark)
    got = mixing.mix_sources(docs, weights).collect()
    assert len(got) == len(rows)
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken == r.size * r.copies and 0 <= r.copies <= 3
    assert taken.pop("left out") == 0 and target.pop("left out") is None
    total = sum(sizes.values()) - sizes["left out"]
    assert target["only"] == 12  # three times its words
    # The rest is shared by weight; no other source is over its limit.
    level = (total - 12 - 3 * sizes["a"]) / 3 if 5 * (total - 12) / 8 > 3 * sizes["a"] else (
        total - 12) / 8
    assert target["b"] == pytest.approx(min(level, 3 * sizes["b"]))
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sorted(map(repr, mixing.mix_sources(docs.repartition(7), weights).collect())) == sorted(
        map(repr, got))
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0
