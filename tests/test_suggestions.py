"""Nearest known texts against a comparison of every pair."""

from __future__ import annotations

import random

from indexlab.operators.suggestions import nearest_known


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_all_nearest_texts_are_found(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("aäbß €", k=rng.randrange(1, 9))) for _ in range(160)]
    known = {(k, w) for k in "pi" for w in rng.sample(words, 50)} | {("p", "Iron ore, any origin"), ("p", "")}
    texts = {(k, w) for k in "pi" for w in words} | {("p", "Iron ore any origin **"), ("p", "zzzzzzzzzzzzzzzzzzzz"), ("x", "alone")}
    want = set()
    for kind, text in texts - known:
        found = [(edits(text, other), other) for k, other in known if k == kind]
        least = min(found, default=(None, None))[0]
        want |= {(kind, text, other, n) for n, other in found if n == least} or {(kind, text, None, None)}
    schema = "kind string, text string"
    got = nearest_known(spark.createDataFrame([*texts, *texts, ("p", None)], schema),
                        spark.createDataFrame([*known, *known, ("i", None)], schema)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_texts_of_one_length_are_compared_by_many_tasks(spark):
    """Texts made up for the test, all equally long."""
    known = spark.range(400).selectExpr("'p' AS kind", "lpad(id, 6, 'x') AS text")
    plan = nearest_known(spark.createDataFrame([("p", "yyyyyy")], "kind string, text string"), known)
    shuffles = plan._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(kind" in shuffles and "_share" in shuffles
    assert plan.count() == 400
