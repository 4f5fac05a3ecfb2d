"""Counts against a plain definition, and thresholds that follow their group."""

from __future__ import annotations

import random
import re

from indexlab.llm import quality_rules as qr


def slow_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    word = re.compile(r"[^\x20\x09-\x0D]+")
    words, lines = word.findall(text), text.split("\n")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(bool(word.search(x)) and x in lines[:i] for i, x in enumerate(lines)), len(covered),
            len(re.findall("[A-Z]", text)))


def test_counts_match_their_definition():
    rng = random.Random(1)
    pieces = ["a", "b", "É", "𝒳y", " ", " ", "\n", "\n", "\t", "\x0b", "\x1c", " ", "#", "<", "a b c d e\n"]
    texts = [None, "", "\n\n", " \n ", *("".join(rng.choices(pieces, k=rng.randrange(80))) for _ in range(300))]
    for text in texts:
        assert qr.text_counts(text) == slow_counts(text), repr(text)


def test_long_texts_are_counted_in_pieces(monkeypatch):
    rng = random.Random(4)
    words = [f"w{rng.randrange(300)}" for _ in range(1500)]
    text = " ".join(words[:900] + words[200:260] + words[900:]) + "\n" + "x" * 500 + "\n"
    whole = qr.text_counts(text)
    assert whole == slow_counts(text) and whole[4] >= 120
    for size in (1, 7, 64, 5000):
        monkeypatch.setattr(qr, "PIECE_BYTES", size)
        assert qr.text_counts(text) == whole


def test_thresholds_follow_language_and_source(spark):
    rng = random.Random(2)
    text = lambda marks: " ".join(f"w{rng.randrange(9999)}{'#' * (i < marks)}" for i in range(50))
    rows = [(i, text(0), "en", "prose", "x") for i in range(300)]
    rows += [(i, text(rng.randrange(10, 30)), "en", "code", "x") for i in range(300, 600)]
    rows += [(900, text(25), "en", "prose", "x"), (901, text(25), "en", "code", "x"), (902, None, None, None, "x"),
             (903, text(0), None, None, "x"), (904, "too short", "en", "prose", "x"), (905, "a b c d e " * 9, "en", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string")
    got = {r.doc_id: (r.base_failed, r.kept) for r in qr.judge(docs).collect()}
    assert len(got) == len(rows)
    assert got[900] == (False, False) and got[901] == (False, True) and got[903] == (False, True)
    assert got[902] == got[904] == got[905] == (True, False)
    assert sum(kept for _, kept in got.values()) > 590
    assert qr.keep_good(docs).columns == docs.columns
    assert qr.judge(docs.limit(0)).collect() == []


def test_a_source_full_of_junk_does_not_set_its_own_limit(spark):
    # junk made up for the test: symbols after every word, or capitals only
    rng = random.Random(3)
    text = lambda end="": " ".join(f"w{rng.randrange(9999)}{end}" for _ in range(40))
    rows = [(i, text(), "en", f"s{i % 3}") for i in range(600)]
    rows += [(i, text("#*#") if i % 5 < 3 else text(), "en", "symbols") for i in range(1000, 1300)]
    rows += [(i, text("ABCDEFGH").upper() if i % 5 < 3 else text(), "en", "capitals") for i in range(2000, 2300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in qr.judge(docs).where("kept").collect()}
    assert kept == {i for i, *_ in rows if i < 1000 or i % 5 >= 3}
    # a corpus of one source, with junk in a third of its documents
    alone = docs.where("source = 'symbols' and (doc_id % 5 >= 3 or doc_id % 10 < 2)")
    assert {r.doc_id % 5 for r in qr.judge(alone).where("kept").collect()} == {3, 4}
