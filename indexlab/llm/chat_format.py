"""Format conversations as training text with a loss mask, and read them back.

A template names the markers around a turn and the roles that are learned.  The
order of turns is checked by a finite-state machine over roles.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Markers begin with ``<|``, which never occurs unescaped inside a turn."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)


#: Roles that may follow each state; a role is the next state.
TURN_ORDER = {"": ("system", "user"), "system": ("user",), "user": ("assistant",),
              "assistant": ("user",)}
FINAL_ROLES = ("assistant",)


def escape(text: Column) -> Column:
    """Put one more backslash inside everything that looks like a marker's start."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    r"""Roles end at a line break, so theirs are written ``\n`` and backslashes ``\b``."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def first_wrong_turn(roles: Column) -> Column:
    """Index of the first role that may not stand where it does, null if none."""
    def step(seen: Column, role: Column) -> Column:
        allowed = F.lit(False)
        for state, following in TURN_ORDER.items():
            allowed = allowed | ((seen["state"] == state) & role.isin(*following))
        wrong = F.coalesce(seen["wrong"], F.when(~allowed, seen["n"]))
        return F.struct(role.alias("state"), (seen["n"] + 1).alias("n"), wrong.alias("wrong"))

    start = F.struct(F.lit("").alias("state"), F.lit(0).alias("n"), F.lit(None).cast("int").alias("wrong"))
    return F.aggregate(roles, start, step, lambda seen: seen["wrong"])


def format_chats(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """``(conv_id, segments, wrong_turn, complete)`` from rows of conv_id, turn, role, text.

    ``segments`` holds ``(text, learn)`` parts in order; joined they are the training
    text, and the loss covers the parts with ``learn``.  ``wrong_turn`` is the index of
    the first turn out of order, null if none; ``complete`` tells that the last turn
    may end a conversation.  Null roles and texts are empty; rows with a null turn
    come first; ties and repeated rows are all kept, ordered by role and text.  Rows
    without a conversation id form one conversation.  A conversation is one row.
    """
    part = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(template.start), _escape_role(turn["role"]), F.lit("\n"))
        return F.array(part(head, F.lit(False)),
                       part(escape(turn["text"]), turn["role"].isin(*template.learned)),
                       part(F.lit(template.end), F.lit(False)))

    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                   F.coalesce("text", F.lit("")).alias("text"))
    roles = F.transform("turns", lambda t: t["role"])
    return (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
            .select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                    first_wrong_turn(roles).alias("wrong_turn"),
                    F.element_at(roles, -1).isin(*FINAL_ROLES).alias("complete")))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """What the loss covers, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]),
                                    lambda s: unescape(s["text"])), "")


def read_turns(text: Column, template: Template = Template()) -> Column:
    """The ``(role, text)`` turns of a formatted text."""
    def turn(piece: Column) -> Column:
        line_end = F.instr(piece, "\n")
        body = F.substring(piece, line_end + 1, F.length(piece) - line_end - len(template.end))
        return F.struct(_unescape_role(F.substring(piece, F.lit(1), line_end - 1)).alias("role"),
                        unescape(body).alias("text"))

    pieces = F.split(text, re.escape(template.start), -1)
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def chat_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Sizes and hashes of every conversation, read back from its formatted text."""
    made = format_chats(turns, template).select(
        "conv_id", "wrong_turn", "complete", formatted_text(F.col("segments")).alias("formatted"),
        learned_text(F.col("segments")).alias("learned"))
    read = made.select("*", read_turns(F.col("formatted"), template).alias("turns"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "wrong_turn", "complete")
