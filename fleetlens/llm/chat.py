"""Rebuilding conversations from event logs and rendering them for training.

A log holds what a chat client sent while people talked: pieces of streamed
answers, edits, and requests to answer again. Events are dealt out by conversation,
ordered by sequence number, and folded into each turn's final text. The turns are
then rendered with role markers, and marked where a model should learn from them.
All of it is DataFrame functions.

Events (``kind``): ``delta`` adds its text to a turn. ``edit`` replaces what the
turn had so far. ``regenerate`` does too, and drops what later turns had so far,
since they answered the old text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: str | Column) -> Column:
    """Put a backslash into each ``<|`` and double those there are, so no text holds a marker."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: str | Column) -> Column:
    """Undo ``escape``: each backslash stands for the character after it."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(
    events: DataFrame,
    *,
    conversation: str = "conv_id",
    turn: str = "turn",
    seq: str = "seq",
    kind: str = "kind",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """The final text of each turn, as (conversation, turn, role, text).

    A null kind is a ``delta``; null texts and roles are empty; events without a
    number come first, and those with equal numbers are ordered by their text. The
    role is that of the turn's last event. Turns all of whose events were dropped
    by a ``regenerate`` are gone.
    """
    log = events.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(seq).cast("bigint"), F.lit(-(1 << 63))).alias("seq"),
        F.coalesce(kind, F.lit("delta")).alias("kind"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    one_turn = Window.partitionBy("conversation", "turn")
    so_far = Window.partitionBy("conversation").orderBy("turn")
    replaced = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq"))).over(one_turn)
    restarted = F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).over(so_far)
    live = log.repartition("conversation").withColumn("since", F.greatest(replaced, restarted)).where("since is null or seq >= since")
    pieces = F.array_sort(F.collect_list(F.struct("seq", "text", "role")))
    folded = live.groupBy("conversation", "turn").agg(pieces.alias("pieces"))
    return folded.select(
        F.col("conversation").alias(conversation),
        F.col("turn").alias(turn),
        F.element_at("pieces", -1)["role"].alias(role),
        F.array_join(F.col("pieces.text"), "").alias(text),
    )


def render(
    turns: DataFrame,
    *,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    learn_from: tuple[str, ...] = ("assistant",),
) -> DataFrame:
    """One row per conversation: ``formatted`` text and ``loss_mask``.

    Each turn reads ``<|im_start|>role<|im_sep|>text<|im_end|>``, with markers inside
    texts escaped. ``loss_mask`` has one entry per turn, true where a model should
    learn to write the turn's text.
    """
    piece = F.concat(F.lit(START), escape(F.coalesce(role, F.lit(""))), F.lit(SEPARATOR), escape(F.coalesce(text, F.lit(""))), F.lit(END))
    learnt = F.coalesce(F.col(role).isin(*learn_from), F.lit(False))
    rows = turns.select(F.col(conversation).alias("conversation"), F.struct(F.col(turn).alias("turn"), piece.alias("piece"), learnt.alias("learnt")).alias("row"))
    grouped = rows.groupBy("conversation").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    return grouped.select(
        F.col("conversation").alias(conversation),
        F.array_join(F.col("rows.piece"), "").alias("formatted"),
        F.col("rows.learnt").alias("loss_mask"),
    )


def read_turns(formatted: str | Column) -> Column:
    """Read a rendered conversation back, as an array of (role, text)."""
    pieces = F.split(formatted, r"<\|im_end\|>")
    inner = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.split(F.substr(p, F.lit(len(START) + 1)), r"<\|im_sep\|>"))
    return F.transform(inner, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))
