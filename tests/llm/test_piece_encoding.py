"""Encodings equal those of the sentencepiece library, for words, noise and long texts."""

from __future__ import annotations

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from indexlab.llm import piece_encoding as pe


@pytest.fixture(scope="module")
def model() -> bytes:
    return pe.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def ids(coder: pe.PieceEncoder, text: str) -> list[int]:
    return pe.np.frombuffer(coder.encode(text), "<i4").tolist()


ODD = ["", " ", "  two  spaces ", "▁a ▁▁ b", "tab\tline\r\nend\n", "\0 nul", "<s> </s> <unk> <0x41>", "naïve Ünïcode 中文字 😀👩‍👩‍👧",
       "a" * 3000, " " * 777, "▁" * 65, "=" * 501 + "-" * 301, "é​﻿", " x y　z"]


@pytest.mark.parametrize("text", ODD)
def test_odd_texts(model, text):
    coder = pe.encoder(model)
    assert ids(coder, text) == coder.library.encode(text, add_bos=True, add_eos=True)


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60) | st.text("etaoin srhldcu,.;()_-=/*", max_size=200))
def test_any_text(model, text):
    coder = pe.encoder(model)
    assert ids(coder, text) == coder.library.encode(text, add_bos=True, add_eos=True)


def test_pieces_run_together(model):
    """Many joined pieces without a space between, where the longest match is often wrong."""
    coder, rng = pe.encoder(model), random.Random(5)
    pieces = [p for p in coder.ids if not p.startswith(pe.SPACE)]
    for _ in range(200):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 60)))
        assert ids(coder, text) == coder.library.encode(text, add_bos=True, add_eos=True)


def test_tables(spark, model):
    texts = [None, "", "Hello  world", "Hello  world", "x" * 200_000, *ODD]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, IDS string")
    out = pe.decode(pe.encode(docs, model), model)
    library = pe.encoder(model).library
    for r in out.collect():
        want = library.encode(r.text or "", add_bos=True, add_eos=True)
        assert r.ids == want and r.decoded == library.decode(want)
    assert pe.decode(pe.encode(docs.limit(0), model), model).collect() == []
