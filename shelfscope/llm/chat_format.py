"""Conversations as training text, with a loss mask, in Spark expressions only.

A conversation becomes one string of blocks::

    <|turn|>user
    first message<|next|>second message of the same role<|end|>
    <|turn|>assistant
    answer<|end|>

Turns are sorted, adjacent turns of one role share a block, and a marker inside
the block keeps them apart, so that :func:`read_turns` finds every turn again.
Strings that this template or other common ones use for control are escaped
inside messages by one backslash after their first character, which
:func:`unescape` takes away.

Defined results for odd rows: a null text or role is empty, rows without a turn
number come last, rows with equal turn numbers are ordered by role and text, and
repeated rows stay. A conversation's text is one value, so its turns have to fit
in one task, as the string itself does. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, NEXT, END = "<|turn|>", "<|next|>", "<|end|>\n"
CONTROL_TAIL = r"(?=\||/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    """Put a backslash into every control string, also into those that look escaped already."""
    return F.regexp_replace(text, r"([<\[])(\\*+)" + CONTROL_TAIL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*+)" + CONTROL_TAIL, "$1$2")


def format_chats(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``segments``.

    ``segments`` are the consecutive parts of ``formatted`` with a flag for those
    that count towards the loss: the messages of ``loss_role``, without markers.
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    text = F.coalesce(F.col("text"), F.lit(""))
    sorted_turns = F.array_sort(
        F.collect_list(F.struct(F.col("turn").isNull().alias("last"), "turn", role.alias("role"), text.alias("text")))
    )

    def parts(turn: Column, i: Column) -> Column:
        before = F.try_element_at(F.col("turns"), F.when(i > 0, i))
        opening = F.concat(F.lit(TURN), F.url_encode(turn["role"]), F.lit("\n"))
        marker = (
            F.when(i == 0, opening)
            .when(before["role"] == turn["role"], F.lit(NEXT))
            .otherwise(F.concat(F.lit(END), opening))
        )
        return F.array(
            F.struct(marker.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"), (turn["role"] == loss_role).alias("loss")),
        )

    end = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    return (
        turns.select("conv_id", "turn", "role", "text")
        .groupBy("conv_id")
        .agg(sorted_turns.alias("turns"))
        .select("conv_id", F.concat(F.flatten(F.transform("turns", parts)), end).alias("segments"))
        .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")
    )


def read_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into an array of (role, text)."""

    def turns_of(block: Column) -> Column:
        line_end = F.instr(block, "\n")
        role = F.url_decode(F.substr(block, F.lit(1), line_end - 1))
        body = F.substr(block, line_end + 1, F.length(block) - line_end - len(END))
        return F.transform(
            F.split(body, r"<\|next\|>"), lambda x: F.struct(role.alias("role"), unescape(x).alias("text"))
        )

    blocks = F.filter(F.split(formatted, r"<\|turn\|>"), lambda block: block != "")
    return F.flatten(F.transform(blocks, turns_of))


def loss_text(segments: Column) -> Column:
    """All messages under the loss mask, unescaped, with nothing between them."""
    return F.array_join(F.transform(F.filter(segments, lambda x: x["loss"]), lambda x: unescape(x["text"])), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return lengths and digests of what was read."""
    lines = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return (
        format_chats(turns)
        .select("conv_id", read_turns(F.col("formatted")).alias("turns"), loss_text(F.col("segments")).alias("loss"), "formatted")
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
