"""Rebuild chats from event logs and render them for training.

A log tells how each message came about: text streamed in pieces, edits that
replace it, and regenerations that start it anew. Folding the events in order
gives the final messages. A template marks their turns; control strings inside
a text are escaped, so that the turns can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"

#: Kinds of events: append a piece, replace the text, or drop it and go on with the pieces that follow.
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"


def escape(text: Column) -> Column:
    """Break up control strings; ``unescape`` restores the text."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given; also for several escaped texts in a row."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold an event log into one row per message.

    ``events`` has ``conversation``, ``seq``, ``message``, ``kind``, ``role`` and
    ``text``. Returns ``conversation``, ``message``, ``position`` (the first
    ``seq``), ``role`` (of the last event that names one) and ``text``. A null
    text is empty, an unknown or null kind counts as a piece, and events with
    one ``seq`` are taken by kind and text.
    """
    text = F.coalesce("text", F.lit(""))
    event = F.struct("seq", F.coalesce("kind", F.lit(DELTA)).alias("kind"), text.alias("text"), "role")
    starts = F.expr(f"filter(events, e -> e.kind in ('{EDIT}', '{REGENERATE}'))")
    last = F.try_element_at(starts, F.lit(-1))
    pieces = F.filter("events", lambda e: F.col("last").isNull() | (e >= F.col("last")) & (e["kind"] != REGENERATE))
    return (
        events.groupBy("conversation", "message")
        .agg(F.array_sort(F.collect_list(event)).alias("events"))
        .withColumn("last", last)
        .select(
            "conversation",
            "message",
            F.expr("events[0].seq").alias("position"),
            F.expr("try_element_at(filter(events, e -> e.role is not null), -1).role").alias("role"),
            F.array_join(F.transform(pieces, lambda e: e["text"]), "").alias("text"),
        )
    )


def render_chats(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render each conversation's messages in order of their positions.

    Returns ``conversation`` and ``segments``, an array of ``(text, trained)``:
    their texts in a row are the formatted chat, and the loss counts where
    ``trained`` is true, which is the messages of ``trained_role``. A null role
    is written as an empty one. A formatted chat has to fit into a row.
    """
    role = F.coalesce("role", F.lit(""))
    header = F.concat(F.lit(START), F.url_encode(role), F.lit("\n"))
    parts = ((header, F.lit(False)), (escape(F.coalesce("text", F.lit(""))), role == trained_role), (F.lit(END), F.lit(False)))
    turn = F.array(*(F.struct(text.alias("text"), trained.alias("trained")) for text, trained in parts))
    turns = F.array_sort(F.collect_list(F.struct("position", "message", turn.alias("turn"))))
    return messages.groupBy("conversation").agg(turns.alias("turns")).select(
        "conversation", F.flatten(F.transform("turns", lambda t: t["turn"])).alias("segments")
    )


def formatted(segments: Column) -> Column:
    """The whole text of a rendered chat."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse_chat(chat: Column) -> Column:
    """Read the turns of a formatted chat back: an array of ``(role, text)``."""
    turns = F.split(chat, r"<\|im_end\|>\n")
    turns = F.slice(turns, F.lit(1), F.size(turns) - 1)
    head = F.length(F.lit(START))

    def turn(text: Column) -> Column:
        role = F.substring_index(F.substr(text, head + 1), "\n", 1)
        return F.struct(F.url_decode(role).alias("role"), unescape(F.substr(text, head + F.length(role) + 2)).alias("text"))

    return F.transform(turns, turn)
