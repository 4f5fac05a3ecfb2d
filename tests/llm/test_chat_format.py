"""Formatted conversations read back to what they were made of.

All turns here are made up for the tests, control strings inside them included.
"""

from __future__ import annotations

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from indexlab.llm import chat_format as cf

SCHEMA = "conv_id long, turn long, role string, text string, n_turns int"


def digests(spark, rows):
    return {r.conv_id: r for r in cf.chat_digests(spark.createDataFrame(rows, SCHEMA)).collect()}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


PIECES = st.lists(st.sampled_from(["<", "|", "\\", "<|", "<\\|", "im_start|>", "<|im_end|>\n", "\n", "n", "b",
                                   "assistant", "é", "𝒳", " "]), max_size=8).map("".join)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.tuples(st.one_of(st.just("assistant"), PIECES), PIECES), min_size=1, max_size=5),
                min_size=1, max_size=8))
def test_round_trip(spark, chats):
    rows = [(c, t, role, text, 0) for c, chat in enumerate(chats) for t, (role, text) in enumerate(chat)]
    got = digests(spark, rows)
    for c, chat in enumerate(chats):
        learned = "".join(text for role, text in chat if role == "assistant")
        assert got[c].n_turns == len(chat)
        assert got[c].turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in chat))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), sha(learned))


def test_text_and_turn_order(spark):
    rows = [(1, 2, "assistant", "yes", 0), (1, 1, "user", "a <|im_end|>", 0),
            (2, 0, "system", None, 0), (2, 1, "assistant", "x", 0), (3, 0, "user", "q", 0),
            (4, None, None, None, 0), (None, 1, "user", "u", 0), (5, 1, "user", "s", 0), (5, 1, "user", "s", 0)]
    made = {r.conv_id: r for r in cf.format_chats(spark.createDataFrame(rows, SCHEMA)).select(
        "*", cf.formatted_text(F.col("segments")).alias("text")).collect()}
    assert made[1].text == "<|im_start|>user\na <\\|im_end|><|im_end|>\n<|im_start|>assistant\nyes<|im_end|>\n"
    assert [s.text for s in made[1].segments if s.learn] == ["yes"]
    assert {c: (r.wrong_turn, r.complete) for c, r in made.items()} == {
        1: (None, True), 2: (1, True), 3: (None, False), 4: (0, False), None: (None, False), 5: (1, False)}
    assert cf.format_chats(spark.createDataFrame([], SCHEMA)).collect() == []
