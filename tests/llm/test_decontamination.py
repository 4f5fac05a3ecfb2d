"""Benchmark passages against a search that compares every position."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from indexlab.llm import decontamination as dc
from indexlab.llm.phrase_index import PhraseIndex, suffix_order


def slow(text: str | None, items: list[tuple[int, str | None]]):
    """Hit words and item ids, by comparing every window with every position."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    split = lambda t: re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, names = split(text), set(), set()
    for item, phrase in items:
        p = split(phrase)
        for window in {tuple(p[i:i + 10]) for i in range(max(1, len(p) - 9))} - {()}:
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    names.add(str(item))
    return len(words), len(hit), sorted(names)


def made_up(seed: int):
    """Invented items and documents that hold parts of them, over few words so that much repeats."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "b", "Çe", "x1", "THE", "of"])
    items = [(i, " ".join(word() for _ in range(rng.choice([1, 4, 9, 10, 11, 25]))))
             for i in range(12)]
    items += [(40, None), (41, " -- "), (3, items[2][1]), (50, items[5][1])]
    docs = []
    for _ in range(40):
        parts = [" ".join(word() for _ in range(rng.randrange(30)))]
        parts.append(rng.choice(items[:12])[1])
        parts.append("other words " * rng.randrange(3))
        docs.append(rng.choice([" ", ", ", "\n"]).join(parts))
    return items, docs + [None, "", "...", docs[0], docs[0], "a " * 3000]


def test_suffix_order_is_exact():
    rng = np.random.default_rng(1)
    for _ in range(30):
        symbols = np.r_[rng.integers(0, 4, rng.integers(1, 80)), 0]
        order = suffix_order(symbols).tolist()
        # zeros are symbols of their own, ordered by position
        key = lambda i: [(s, j if s == 0 else 0) for j, s in enumerate(symbols[i:].tolist(), i)]
        assert order == sorted(range(len(symbols)), key=key)


def test_every_occurrence_is_located():
    rng = np.random.default_rng(2)
    symbols = rng.integers(0, 4, 500)
    phrases = np.array([[0, 0, 1], [0, 2, 3], [1, 2, 1], [3, 3, 3], [0, 0, 9]])
    got = sorted(zip(*(x.tolist() for x in PhraseIndex(symbols, sample=5).locate(phrases))))
    want = [(p, i) for p, row in enumerate(phrases.tolist()) for i in range(500)
            if (w := [s for s in row if s]) == symbols[i:i + len(w)].tolist()]
    assert got == want


@pytest.mark.parametrize("block_chars,shard_words", [(10**9, 10**6), (150, 40)])
def test_matches_brute_force(spark, monkeypatch, block_chars, shard_words):
    monkeypatch.setattr(dc, "BLOCK_CHARS", block_chars)
    monkeypatch.setattr(dc, "SHARD_WORDS", shard_words)
    items, texts = made_up(4)
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)],
                                 "doc_id long, text string, N_WORDS int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, sum(b - a for a, b in r.hit_spans), r.hit_items)
           for r in dc.find_benchmark(docs, bench).collect()}
    assert got == {i: slow(t, items) for i, t in enumerate(texts)}


def test_cut_leaves_the_rest_alone(spark):
    passage = " ".join(f"word{i}" for i in range(14))
    docs = spark.createDataFrame([(1, f"Before it, {passage}. After."), (2, "Clean  text\n"),
                                  (3, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, passage.upper())], "item_id long, text string")
    got = {r.doc_id: r.text for r in dc.cut_benchmark(docs, bench).collect()}
    assert got == {1: "Before it, . After.", 2: "Clean  text\n", 3: None}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert [r.hit_spans for r in dc.find_benchmark(docs, bench).collect()] == [[]]
    assert dc.find_benchmark(docs.limit(0), bench).collect() == []
