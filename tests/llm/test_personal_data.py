"""Spans against a plain search; all names, numbers and addresses are made up."""

from __future__ import annotations

import random
import re

from indexlab.llm import personal_data as pd

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes(kind: str, text: str) -> bool:
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def slow(text: str | None) -> list[tuple[int, int, int]]:
    return sorted((m.start(), pd.KINDS.index(k), m.end()) for k, p in PLAIN.items()
                  for m in re.finditer(p, text or "") if passes(k, m[0]))


def test_base_spans_match_a_plain_search(spark):
    rng = random.Random(1)
    pieces = ["a.b@c.de", "x@y", "@", ".", "..", "-", "_z", "1.2.3.4", "300.1.1.1", "001.02.3.255", "4111 1111 1111 1111",
              "5500-0000-0000-0004", "411111111111", "7", "0", " ", "  ", "+1 (555) 010-9999", "+", "(", ")", "é", "𝒳", "\n", "%"]
    texts = [None, "", *("".join(rng.choices(pieces, k=rng.randrange(1, 14))) for _ in range(1500)),
             "x@y.z " * 300]
    long = {"a" * 200_000: [], "1" * 200_000: [], "a.b@" + "c." * 50_000: [(0, 0, 100_003)], "+1" + "(" * 100_000: []}
    texts += long
    docs = spark.createDataFrame(list(enumerate(texts)), "base long, text string")
    got = {r.base_id: [tuple(s) for s in r.base] for r in pd.find_personal_data(
        docs.withColumnRenamed("base", "base_id"), "base_id").collect()}
    for i, text in enumerate(texts):
        assert got[i] == (long[text] if text in long else slow(text)), (text or "")[:200]


def test_votes_add_spans(spark):
    yes = ["Please call 555 010 9999 today", "write to jo (at) mail (dot) org", "signed Dr. Maria Lopez"]
    no = ["see version 555 010 9999 now", "order 020 7946 0000 again", "+1 555 010 9999"]
    docs = spark.createDataFrame(list(enumerate(yes * 5 + no * 5)), "doc_id long, text string")
    got = {r.doc_id: [yes_no[s.start:s.end] for s in r.added] for r in pd.find_personal_data(docs).collect()
           for yes_no in [(yes * 5 + no * 5)[r.doc_id]]}
    assert [got[i] for i in range(3)] == [["555 010 9999"], ["jo (at) mail (dot) org"], ["Dr. Maria Lopez"]]
    assert all(got[i] == [] for i in range(15, 30))
    assert pd.find_personal_data(docs.limit(0)).collect() == []


def test_secret_values_are_told_from_other_settings(spark):
    # keys and values are made up for the test
    rng = random.Random(4)
    value = lambda n=40: "a1" + "".join(rng.choices("0123456789abcdef", k=n - 2))
    secrets = [(f"x {key}{value()}{end} y", True) for key, end in (
        ('token = "', '"'), ("API_KEY=", ""), ("db.password: ", ""), ("'client_secret': '", "'")) for _ in range(10)]
    others = [(f"x {key}{v} y", False) for key, v in (
        ("commit: ", value()), ("sha256 = ", value(64)), ("Results: ", "astonishing"), ("token = ", "whatever"),
        ("example token = ", "placeholder"), ("see http://", "example.org/a1b2c3d4e5f6g7"), ("at ", value())) for _ in range(10)]
    rows = secrets + others + [("k" * 200_000 + "=" * 200_000, False), ("a=" * 100_000, False)]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")
    for r in pd.find_personal_data(docs).collect():
        text, secret = rows[r.doc_id]
        found = [text[s.start:s.end] for s in r.added]
        assert found == (re.findall("a1[0-9a-f]{38}", text) if secret else []), text[:100]


def test_reliable_labelers_outweigh_a_random_one():
    rng = random.Random(2)
    votes: dict[tuple[int, ...], int] = {}
    for _ in range(5000):
        truth = rng.random() < 0.4
        vote = (int(truth ^ (rng.random() < 0.05)), int(truth ^ (rng.random() < 0.1)), rng.randrange(2))
        votes[vote] = votes.get(vote, 0) + 1
    chance = pd.reliabilities([(0, v, n) for v, n in votes.items()])
    assert chance[0, (1, 1, 0)] > 0.9 and chance[0, (0, 0, 1)] < 0.1
