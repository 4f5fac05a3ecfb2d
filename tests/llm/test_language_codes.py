"""Language codes on invented languages with letter habits of their own."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from indexlab.llm import language_codes as lc

SYLLABLES = {"aa": "ka lo mi ra tu", "bb": "sch ung ein ver ach", "cc": "ção nho lha sim por",
             "dd": "θα και το να μι", "ee": "wy sze czy prz ow"}


def text(rng: random.Random, lang: str, words: int) -> str:
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(words))


def test_codewords_are_apart():
    for n in (2, 3, 5, 7, 8, 40):
        code = lc.codewords(n)
        assert code.shape[0] == n and set(np.unique(code)) == {-1, 1}
        assert all((a != b).any() for i, a in enumerate(code) for b in code[:i])
    assert lc.codewords(1).shape == (1, 0) and lc.codewords(0).shape == (0, 0)


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, lang := rng.choice(list(SYLLABLES)), rng.randrange(5, 60)), lang, 1) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, Score int")
    model = lc.fit_languages(docs.where(~lc.held_out()))
    out = lc.add_language(docs, model).where(lc.held_out())
    right, n, low, high = out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"),
                                  F.min("score"), F.max("score")).first()
    assert n > 40 and right > 0.97 and 0 <= low <= high <= 1


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, "ka lo", "aa"), (2, "ung ein", "bb"), (3, None, "aa"), (4, "12 -- !", "bb"),
                                  (5, "", None), (6, "ka " * 800_000, None)], "doc_id long, text string, lang string")
    model = lc.fit_languages(docs)
    got = {r.doc_id: r.lang_pred for r in lc.add_language(docs, model).collect()}
    assert got == {1: "aa", 2: "bb", 3: "und", 4: "und", 5: "und", 6: "aa"}
    nothing = lc.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in lc.add_language(docs, nothing).collect()} == {"und"}
    one = lc.fit_languages(docs.where("doc_id = 1"))
    assert [(r.lang_pred, r.score) for r in lc.add_language(docs.where("doc_id = 2"), one).collect()] == [("aa", 1.0)]


def test_a_mixture_is_ambiguous(spark):
    rng = random.Random(2)
    rows = [(text(rng, lang, 50), lang) for lang in SYLLABLES for _ in range(20)]
    model = lc.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    clear, mixed = model.predict(text(rng, "aa", 50)), model.predict(text(rng, "aa", 50) + " " + text(rng, "bb", 40))
    assert clear[0] == "aa" and clear[1] > mixed[1] and {mixed[0], mixed[2]} == {"aa", "bb"}
