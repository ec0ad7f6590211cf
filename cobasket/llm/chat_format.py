"""Conversations as training examples: one for every assistant reply, with all that was said before it.

A turn of the assistant is written as its text and ``</s>``; any other turn as
``<s>``, its role, ``[INST]``, its text and ``[/INST]``.  Where a text or role
holds one of these marks itself, a backslash goes after the mark's first
character, and marks that have backslashes there already get one more.
Taking one away gives the text back, whatever it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
_MARK = r"(/?(?:s>|INST\]))"
_TURN = r"(?s)<s>.*?\[/INST\]|.*?</s>"


def escape(text: Column) -> Column:
    """``text`` without any mark of the template."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _MARK, "$1$2$3")


def format_turn(role: Column, text: Column) -> Column:
    """One turn in the template."""
    return F.when(role == ASSISTANT, F.concat(escape(text), F.lit("</s>"))).otherwise(
        F.concat(F.lit("<s>"), escape(role), F.lit("[INST]"), escape(text), F.lit("[/INST]")))


def parse_turns(formatted: Column) -> Column:
    """The turns of formatted text as an array of (role, text)."""
    def parse(turn: Column) -> Column:
        other = turn.startswith("<s>")
        role = F.when(other, F.substring_index(F.substring(turn, 4, 1 << 30), "[INST]", 1)).otherwise(ASSISTANT)
        text = F.when(other, F.regexp_extract(turn, r"(?s)\[INST\](.*)\[/INST\]$", 1)).otherwise(reply_text(turn))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))
    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), parse)


def reply_text(reply: Column) -> Column:
    """The text of a formatted reply, still escaped."""
    return F.regexp_replace(reply, "</s>$", "")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """(conv_id, position, context, reply, whole) for each assistant turn of ``conversations``.

    ``context`` holds all turns before it and ``reply`` the turn itself, the
    only part to learn from.  Turns after the last reply make one more example
    whose reply is null, so every turn stands in some example; ``whole`` marks
    the last one of a conversation, which holds all of it.

    Turns are ordered by ``turn``, null first, then by role and text; repeated
    rows are turns of their own.  A null role or text counts as empty, and rows
    without conv_id make one conversation.  Other columns are left out.
    """
    turns = conversations.select(
        "conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text")).alias("said"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    written = whole.select("conv_id", F.transform("said", lambda s: F.struct(
        (s["role"] == ASSISTANT).alias("own"), format_turn(s["role"], s["text"]).alias("turn"))).alias("turns"))
    size = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), size), lambda i: (i == size) | F.get("turns", i - 1)["own"])
    at = F.col("position")
    last = F.get("turns", at - 1)
    return (written.select("conv_id", "turns", F.explode(ends).alias("position"))
            .select("conv_id", "position",
                    F.array_join(F.slice("turns.turn", 1, F.when(last["own"], at - 1).otherwise(at)), "").alias("context"),
                    F.when(last["own"], last["turn"]).alias("reply"), (at == size).alias("whole")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What ``examples`` hold of each conversation: its turns, the text learnt from, and the size.

    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars).
    """
    formatted = F.concat("context", F.coalesce("reply", F.lit("")))
    per_example = examples.select(
        "conv_id", "position", F.length(formatted).alias("chars"),
        F.when(F.col("whole"), parse_turns(formatted)).alias("turns"), unescape(reply_text(F.col("reply"))).alias("learnt"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    found = per_example.select(
        "conv_id", "chars", F.size("turns").alias("n"), F.sha2(F.array_join(said, "").cast("binary"), 256).alias("digest"),
        F.struct("position", "learnt").alias("learnt")).groupBy("conv_id").agg(
        F.max("n").cast("long").alias("n_turns"), F.max("digest").alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("learnt"))["learnt"], "").alias("learnt"),
        F.sum("chars").alias("formatted_chars"))
    return found.select("conv_id", "n_turns", "turns_sha256", F.length("learnt").cast("long").alias("loss_chars"),
                        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
