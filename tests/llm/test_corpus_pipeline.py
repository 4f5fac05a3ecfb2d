"""Every stage of the corpus pipeline on made-up documents with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fp string, component_id string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables of 60 plain documents, copies, a repeated passage, benchmark text and odd rows."""
    rng = random.Random(1)
    words = lambda n: " ".join(f"w{rng.randrange(99999)}" for _ in range(n))
    texts = {i: words(120) for i in range(60)}
    question, passage, short = words(15), words(70), words(40)
    texts |= {98: short, 99: short, 100: texts[0], 101: f"{words(80)}\n{passage}", 102: f"{words(90)}\n{passage}",
              103: f"{words(60)} {question} {words(60)}", 104: question, 105: "too short", 106: None, 107: ""}
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else "web", len(t or ""), "x", "y")
            for i, t in texts.items()]
    rows += [rows[1], (None, words(50), None, None, None, None, None)]
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([("q1", question), ("q2", None)], "item_id string, text string").write.parquet(
        str(path / "benchmark.parquet"))
    return str(path), question, passage


def test_stages_take_effect(spark, folder):
    path, question, passage = folder
    docs, kept = spark.read.parquet(f"{path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, path)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        docs = docs.checkpoint()
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    plain = set(range(60)) | {None}
    assert set(kept["quality rules"]) == plain | {98, 99, 100, 101, 102, 103, 104}
    repeats = kept["line dedup"]
    assert passage in repeats[101] and passage not in repeats[102]
    assert repeats[100] == "" and repeats[99] == repeats[98]  # passages under 50 words may repeat
    assert question in kept["near duplicates"][103] and 99 not in kept["near duplicates"]
    last = kept["source mix"]
    assert set(last) == plain | {98, 101, 102, 103} and question not in last[103]
    assert last == kept["benchmark decontamination"]


def test_stages_take_empty_tables(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder[0]).collect() == []
