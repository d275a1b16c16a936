"""Chat training examples: each assistant turn with everything said before it.

A conversation with n assistant turns becomes n examples. The text of an example holds
all turns up to and including one assistant turn, and only that reply is trainable: it
fills the characters from ``loss_start`` on, ``loss_length`` of them. Turns behind the
last reply belong to no such example; they follow in one more, with nothing trainable,
so every turn can be read back.

A turn is written as ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a
line break. Wherever a text holds a control string, of this template or another common
one, a backslash goes behind its first character, and one more where there are some
already. ``unescaped`` takes one away again, so any text survives.

Turns are moved once, to gather each conversation. The examples are built from the
gathered turns one at a time and never moved, because together they grow with the square
of a conversation's length. As its last example holds all of a conversation, one
conversation has to fit in a task.

Edge cases: a null or empty text is an empty turn, a null role an empty role; turns with
the same number are ordered by role and text, null numbers come first, and repeated rows
are turns of their own; rows with a null conversation id form one conversation; an empty
table gives no examples.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# Strings that tokenizers and chat templates treat as control marks.
CONTROLS = (OPEN, CLOSE, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TRAINED_ROLE = "assistant"

_FIRST = "[" + "".join(sorted({re.escape(c[0]) for c in CONTROLS})) + "]"
_REST = r"(?=\\*(?:" + "|".join(re.escape(c[1:]) for c in CONTROLS) + "))"


def escaped(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, f"({_FIRST}){_REST}", r"$1\\")


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.regexp_replace(text, rf"({_FIRST})\\{_REST}", "$1")


def _role(role: Column) -> Column:
    """A role on one line."""
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _read_role(role: Column) -> Column:
    # A doubled backslash must not join the letter behind it to a line break.
    parts = F.split(unescaped(role), r"\\\\")
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def expand_replies(turns: DataFrame) -> DataFrame:
    """One row per example: conv_id, example (from 1), text, loss_start, loss_length, last.

    ``turns`` has conv_id, turn, role and text. ``last`` marks the example with all turns of
    its conversation. The rows stay partitioned by conv_id.
    """
    blank = F.lit("")
    turn = F.struct("turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    head = lambda t: F.concat(F.lit(OPEN), _role(t["role"]), F.lit("\n"))
    written = F.transform(
        "turns", lambda t: F.struct(head(t).alias("head"), escaped(t["text"]).alias("body"), (t["role"] == TRAINED_ROLE).alias("trained"))
    )
    chats = chats.select("conv_id", written.alias("turns"))
    places = F.sequence(F.lit(1), F.size("turns"))
    ends = F.filter(places, lambda i: (i == F.size("turns")) | F.element_at("turns", i)["trained"])
    examples = chats.select("conv_id", "turns", F.posexplode(ends).alias("example", "n"))
    reply = F.element_at("turns", F.col("n"))
    whole = lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE + "\n"))
    context = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("n") - 1), whole), "")
    length = F.when(reply["trained"], F.length(reply["body"])).otherwise(0)
    return examples.select(
        "conv_id",
        (F.col("example") + 1).alias("example"),
        F.concat(context, whole(reply)).alias("text"),
        (F.length(context) + F.length(reply["head"])).alias("loss_start"),
        length.alias("loss_length"),
        (F.col("n") == F.size("turns")).alias("last"),
    )


def trained_text(example_text: Column, start: Column, length: Column) -> Column:
    """The reply that an example trains, as it was said."""
    return unescaped(F.substring(example_text, start + 1, length))


def read_turns(example_text: Column) -> Column:
    """The turns in an example's text, as an array of (role, text)."""
    # What is before the first mark is empty.
    parts = F.filter(F.split(example_text, re.escape(OPEN)), lambda p, i: i > 0)
    role = lambda p: F.substring_index(p, "\n", 1)
    body = lambda p: F.substring(p, F.length(role(p)) + 2, F.length(p) - F.length(role(p)) - F.lit(len(CLOSE) + 2))
    return F.transform(parts, lambda p: F.struct(_read_role(role(p)).alias("role"), unescaped(body(p)).alias("text")))
