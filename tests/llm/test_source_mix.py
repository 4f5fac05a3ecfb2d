"""The mix keeps every source within a block of its share."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from indexlab.llm import source_mix as sm


def assert_within_a_block(weights, blocks):
    turns = list(sm.fair_turns(weights, blocks))
    slots, end = [[] for _ in weights], len(turns)
    for slot, source in enumerate(turns):
        slots[source].append(slot)
    total = sum(map(Fraction, weights))
    for weight, own in zip(weights, slots):
        share = Fraction(weight) / total
        for i, slot in enumerate(own):  # the lag is greatest just before and after a source's slot
            assert abs(slot * share - i) < 1 and abs((slot + 1) * share - i - 1) < 1
        assert abs(end * share - len(own)) < 1
    return slots


@settings(max_examples=60, deadline=None)
@given(st.lists(st.floats(0.001, 1000), min_size=1, max_size=30))
def test_every_prefix_is_less_than_a_block_off(weights):
    whole = sum(weights)
    assert_within_a_block(weights, [int(5000 * w / whole) + 1 for w in weights])


def test_large_and_small_weights_keep_their_share_in_a_long_mix():
    weights = [0.5, 0.0001] + [0.4999 / 18] * 18
    slots = assert_within_a_block(weights, [20_000] * 20)
    assert len(slots[0]) == 20_000 and len(slots[1]) in (3, 4, 5)


def test_a_source_without_weight_comes_last(spark, monkeypatch):
    monkeypatch.setattr(sm, "BLOCK_CHARS", 10)
    docs = spark.createDataFrame([(i, "x" * 10, "abc"[i % 3]) for i in range(90)],
                                 "doc_id long, text string, source string")
    out = sm.interleave(docs, {"a": 2, "b": 1, "c": 0}).orderBy("mix_slot", "mix_row").collect()
    assert len(out) == 90 and len({r.mix_slot for r in out}) == 90
    assert {r.source for r in out if r.on_target} == {"a", "b"}
    assert [r.source for r in out[60:]] == ["c"] * 30


@pytest.mark.parametrize("broadcast_slots", [0, 1 << 22])
def test_documents_follow_the_weights(spark, monkeypatch, broadcast_slots):
    """Also with a schedule that is written in several stretches and not broadcast."""
    monkeypatch.setattr(sm, "BLOCK_CHARS", 1000)
    monkeypatch.setattr(sm, "ROW_SLOTS", 7)
    monkeypatch.setattr(sm, "WRITTEN_ROWS", 5)
    monkeypatch.setattr(sm, "BROADCAST_SLOTS", broadcast_slots)
    monkeypatch.setattr(sm, "BUCKET_ROWS", 150)
    rng = random.Random(1)
    rows = [(i, "x" * rng.randrange(50, 150), rng.choice(["a", "a", "a", "b", None]), 1) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_row int")
    out = sm.interleave(docs, {"a": 0.5, "b": 0.3, None: 0.2}).collect()
    assert sorted(r.doc_id for r in out) == list(range(3000))
    assert len({(r.mix_slot, r.mix_row, r.source) for r in out}) == 3000
    on = [r for r in out if r.on_target]
    total = sum(len(r.text) for r in on)
    last = max(r.mix_slot for r in on) + 1
    assert len(on) > 1000 and len({r.mix_slot for r in on}) == last
    for source, weight in (("a", 0.5), ("b", 0.3), (None, 0.2)):
        assert abs(sum(len(r.text) for r in on if r.source == source) / total - weight) < 0.02


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (None, "", None), (4, "y" * 200_000, "b"), (5, "z", "b")],
                                 "doc_id long, text string, source string")
    assert sm.interleave(docs).count() == 5
    assert sm.interleave(docs.limit(0)).collect() == []
