"""Formatting of conversations as training text, in Spark expressions only.

A message is ``<turn:role>text</turn>`` and a line feed.  Adjacent turns of one role make
one message, in which ``<+>`` separates their texts.  Inside texts and roles, ``\\`` is
written ``\\b``, ``<`` is ``\\l`` and ``>`` is ``\\g``: a control string can't occur in them,
and the turns can be read back exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPEN, _NEXT, _CLOSE = "<turn:", "<+>", "</turn>\n"
_ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


def escape(text: Column) -> Column:
    for plain, written in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(_ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``segments`` and ``formatted``.  The segments are the formatted text in
    pieces: ``text``, and ``in_loss``, true for the texts of ``trained_role`` and nothing else.

    Turns are ordered by ``turn``, then role and text; a null ``turn`` comes first.
    Null roles and texts are empty.  Repeated rows are turns of their own; rows without a
    ``conv_id`` make one conversation.  Other columns are left out.  An empty table
    gives an empty one."""
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    ordered = turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("turn")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"))
    turn = F.col("turns")
    # A message starts at each turn whose role differs from the one before.
    starts = F.filter(F.sequence(F.lit(0), F.size(turn) - 1), lambda i: (i == 0) | (F.get(turn, i)["role"] != F.get(turn, i - 1)["role"]))
    spans = F.transform(starts, lambda s, i: F.struct(s.alias("start"), i.alias("number")))
    messages = F.transform("spans", lambda s: F.struct(
        F.get(turn, s["start"])["role"].alias("role"),
        F.slice(turn, s["start"] + 1, F.coalesce(F.get("spans", s["number"] + 1)["start"], F.size(turn)) - s["start"]).alias("turns")))

    def segment(text: Column, in_loss: Column) -> Column:
        return F.struct(text.alias("text"), in_loss.alias("in_loss"))

    def pieces(message: Column) -> Column:
        opening = F.concat(F.lit(_OPEN), escape(message["role"]), F.lit(">"))
        texts = F.transform(message["turns"], lambda t, i: F.array(
            segment(F.when(i == 0, opening).otherwise(F.lit(_NEXT)), F.lit(False)),
            segment(escape(t["text"]), message["role"] == trained_role)))
        return F.concat(F.flatten(texts), F.array(segment(F.lit(_CLOSE), F.lit(False))))

    return (
        ordered.withColumn("spans", spans).withColumn("messages", messages)
        .select("conv_id", F.flatten(F.transform("messages", pieces)).alias("segments"))
        .withColumn("formatted", F.array_join(F.col("segments.text"), ""))
    )


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation."""
    messages = F.slice(F.split(formatted, _CLOSE), F.lit(1), F.size(F.split(formatted, _CLOSE)) - 1)

    def turns(message: Column) -> Column:
        role = F.substring_index(message, ">", 1)
        texts = F.split(F.substr(message, F.char_length(role) + 2), r"<\+>")
        return F.transform(texts, lambda t: F.struct(unescape(F.substr(role, F.lit(len(_OPEN) + 1))).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(messages, turns))


def conversation_digest(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and read the result back: per conversation its turns and the text under the loss mask, as digests."""
    line = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: unescape(s["text"])), "")
    return (
        format_conversations(turns)
        .select("conv_id", read_turns(F.col("formatted")).alias("read"), loss.alias("loss"), "formatted")
        .select(
            "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
            F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
            F.char_length("formatted").cast("long").alias("formatted_chars"))
    )
