"""Toxicity on invented texts; the stand-in insults are made up for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from indexlab.llm import toxicity as tx


def made_up(n: int) -> list[tuple[int, str, int]]:
    rng = random.Random(3)
    rows = []
    for i in range(n):
        words = [f"{rng.choice('bcdfgh')}{rng.choice('aeiou')}{chr(97 + rng.randrange(26))}" for _ in range(60)]
        toxic = rng.random() < 0.15
        for _ in range(rng.randrange(1, 4) if toxic else 0):
            words[rng.randrange(60)] = rng.choice(["zzgrub", "zzwort", "qqmuckel"]) + rng.choice(["", "s", "ish"])
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_accuracy_with_few_labels(spark):
    rows = made_up(3000)
    docs = spark.createDataFrame([r[:2] + (0.5,) for r in rows], "doc_id long, text string, SCORE double")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i % 2], "doc_id long, toxic int")
    weights, bias = tx.fit_toxicity(docs.where(~tx.held_out()), labels.where(~tx.held_out()))
    truth = {i: t for i, _, t in rows}
    out = tx.add_toxicity(docs, weights, bias).where(tx.held_out()).collect()
    caught = [r.predicted for r in out if truth[r.doc_id]]
    wrong = [r.predicted for r in out if not truth[r.doc_id]]
    assert np.mean(caught) > 0.95 and np.mean(wrong) < 0.03
    assert all(0 <= r.score <= 1 for r in out)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (2, 0), (9, 1)], "doc_id long, toxic int")
    for some in (labels, labels.limit(0)):
        weights, bias = tx.fit_toxicity(docs, some)
        assert [r.predicted for r in tx.add_toxicity(docs, weights, bias).collect()] == [0] * 4
    assert tx.add_toxicity(docs.limit(0), {}, 0.0).select(F.count("*")).first()[0] == 0


def test_copies_of_one_text_are_seen():
    rng = np.random.default_rng(0)
    texts = [rng.integers(0, 2**32, 200) for _ in range(5)]
    near = np.r_[texts[0][:190], rng.integers(0, 2**32, 10)]
    assert len(tx.without_copies([*texts, near, texts[3]])) == 5


def test_one_word_that_begins_like_an_insult_is_no_sign():
    alone, several = (tx.text_features(t) for t in ("Stupor is a word", "stupid stupor"))
    start = tx.crc32(b"^stup")
    assert start not in alone and start in several
