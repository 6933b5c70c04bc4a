"""Chat formatting: rebuild conversations from event logs and render them for training.

All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks of the template: before the role, between role and text, after the text.
START, MIDDLE, END = "<|start|>", "<|message|>", "<|end|>"
#: What chat templates use as control strings, after a bracket and any backslashes.
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\]|/?SYS>|</?SYS>)"
_ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\]|/?SYS>|</?SYS>)"


def escape(text: Column) -> Column:
    """The text with a backslash inside every control string, so that none is left."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, _ESCAPED, r"$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages ``(conv_id, turn, role, text)`` of a log ``(conv_id, seq, turn, event, role, text)``.

    Events of a message apply in the order of ``seq``: ``delta`` adds to its text, while
    ``message``, ``edit`` and ``regenerate`` start the text anew. So the final text is what
    stands from the last new start on. The role is the last one given. ``delete`` removes the
    message until a later event starts it again. Null texts are empty, an unknown or null
    event starts anew, and events that tie in ``seq`` apply in the order of event and text.
    """
    text = F.coalesce("text", F.lit(""))
    event = F.struct("seq", F.coalesce("event", F.lit("message")).alias("event"), text.alias("text"), "role")
    log = events.groupBy("conv_id", "turn").agg(F.sort_array(F.collect_list(event)).alias("log"))
    starts = F.transform("log", lambda e, i: F.when(e["event"] != "delta", i + 1).otherwise(1))
    log = log.withColumn("live", F.slice("log", F.array_max(starts), F.size("log")))
    log = log.where(F.col("live")[0]["event"] != "delete")
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    return log.select(
        "conv_id",
        "turn",
        F.try_element_at(roles, F.lit(-1)).alias("role"),
        F.array_join(F.transform("live", lambda e: e["text"]), "").alias("text"),
    )


def render_conversations(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``(conv_id, n_turns, segments)`` from ``messages(conv_id, turn, role, text)``.

    ``segments`` is an array of ``(text, loss)``. Joined, the texts are the formatted
    conversation; ``loss`` marks those to train on, the texts of ``trained_role``.

    Messages stand in the order of ``turn``, those without one last; those that tie are ordered
    by role and text, and repeated rows are kept. Null roles and texts are empty. A conversation is one string, so
    its messages meet in one row; nothing else is gathered.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.isnull("turn").alias("unplaced"), "turn", role.alias("role"), text.alias("text"))
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def render(m: Column) -> Column:
        head = F.concat(F.lit(START), escape(m["role"]), F.lit(MIDDLE))
        no = F.lit(False)
        return F.array(segment(head, no), segment(escape(m["text"]), m["role"] == trained_role), segment(F.lit(END), no))

    segments = F.flatten(F.transform("turns", render))
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"), segments.alias("segments"))


def read_conversations(rendered: DataFrame) -> DataFrame:
    """``(conv_id, formatted, turns, trained)`` read back from ``rendered(conv_id, segments)``.

    ``turns`` holds the role and text of each message, found by the marks in the formatted
    text; ``trained`` is all text under the loss mask. Both are unescaped.
    """
    formatted = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    rows = rendered.select("conv_id", formatted.alias("formatted"), F.array_join(trained, "").alias("trained"))
    parts = F.split("formatted", r"\Q" + END + r"\E", -1)
    parts = F.slice(parts, 1, F.size(parts) - 1)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, MIDDLE, 1)
        text = F.substring(part, F.length(role) + len(MIDDLE) + 1, F.length(part))
        return F.struct(
            unescape(F.substring(role, F.lit(len(START) + 1), F.length(role))).alias("role"), unescape(text).alias("text")
        )

    return rows.select("conv_id", "formatted", F.transform(parts, turn).alias("turns"), "trained")
