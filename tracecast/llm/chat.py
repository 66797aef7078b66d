"""Chat transcripts from event logs, rendered for training with a loss mask.

A chat service stores what happened, not what the user saw in the end: messages
arrive as streamed pieces, get edited and are generated anew.  The log has the
columns ``conv_id``, ``message`` (order of the messages in a conversation),
``seq`` (order of the events in a conversation), ``kind`` and ``text``:

* ``role``: the message's speaker is ``text``;
* ``delta``: ``text`` is appended to the message;
* ``edit``: ``text`` replaces what the message said so far;
* ``regenerate``: what the message said so far is thrown away.

Everything here is made of built-in column functions and runs in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around each turn, and what must never appear unescaped inside a text.

    ``controls`` is a regular expression for control strings without their first
    character, which is one of ``openers``.  Escaping puts a backslash after that
    first character.  Where the text itself has backslashes there, it gets one
    more, so taking one away always restores the text.
    """

    turn_start: str = "<|im_start|>"
    text_start: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    openers: str = r"[<\[]"
    controls: str = r"\||/?s>|</?SYS>>|/?INST\]"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"({self.openers})(\\*)(?={self.controls})", r"$1\\$2")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"({self.openers})\\(\\*)(?={self.controls})", "$1$2")


def fold_messages(events: DataFrame) -> DataFrame:
    """The final messages of each conversation: ``conv_id``, ``message``, ``role``, ``text``.

    Events are dealt out by conversation once; every later step works inside that
    partitioning.  A message's last edit or regeneration hides what came before it.
    A null ``text`` counts as empty, a null ``seq`` comes first, an event of unknown
    or null ``kind`` is ignored, and equal events at one ``seq`` all count.
    """
    rows = events.select("conv_id", "message", "seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    one = F.struct("seq", "kind", "text")
    logs = rows.repartition("conv_id").groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(one)).alias("log"))
    resets = F.transform("log", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i))
    first = F.coalesce(F.array_max(resets), F.lit(0))
    live = F.filter("log", lambda e, i: (i >= F.col("first")) & e["kind"].isin("delta", "edit"))
    roles = F.filter("log", lambda e: e["kind"] == "role")
    return logs.withColumn("first", first).select(
        "conv_id",
        "message",
        F.coalesce(F.try_element_at(roles, F.lit(-1))["text"], F.lit("")).alias("role"),
        F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"),
    )


def render_chats(messages: DataFrame, template: ChatTemplate = ChatTemplate(), trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``turns``.

    ``turns`` is the loss mask: for each turn, in order, its ``length`` in
    ``formatted`` and the part of it that counts for the loss (``loss_start`` from
    the turn's start, ``loss_length``), in characters.  That part is the text of
    ``trained_role`` turns and nothing of the others.  Null roles and texts count as
    empty.  Messages with equal ``message`` numbers are ordered by role and text;
    none is dropped.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    opening = F.concat(F.lit(template.turn_start), template.escape(role), F.lit(template.text_start))
    turn = F.struct("message", role.alias("role"), text.alias("text"), opening.alias("opening"), template.escape(text).alias("body"))
    chats = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("said"))
    blocks = F.transform("said", lambda t: F.concat(t["opening"], t["body"], F.lit(template.turn_end)))
    places = F.transform(
        "said",
        lambda t: F.struct(
            (F.length(t["opening"]) + F.length(t["body"]) + len(template.turn_end)).alias("length"),
            F.length(t["opening"]).alias("loss_start"),
            F.when(t["role"] == trained_role, F.length(t["body"])).otherwise(0).alias("loss_length"),
        ),
    )
    return chats.select("conv_id", F.array_join(blocks, "").alias("formatted"), places.alias("turns"))


def read_chats(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Turn rendered conversations back into texts; adds ``messages`` and ``loss_texts``.

    ``messages`` is an array of ``role`` and ``text``, taken from ``formatted`` alone.
    ``loss_texts`` has what lies under the loss mask, one text per trained turn.
    """
    ended = F.split("formatted", rf"\Q{template.turn_end}\E", -1)
    blocks = F.slice(ended, F.lit(1), F.size(ended) - 1)
    begins, sep = len(template.turn_start), F.lit(template.text_start)

    def message(block: Column) -> Column:
        at = F.locate(template.text_start, block)
        role = F.substr(block, F.lit(begins + 1), at - (begins + 1))
        text = F.substr(block, at + F.length(sep))
        return F.struct(template.unescape(role).alias("role"), template.unescape(text).alias("text"))

    masked = F.filter(F.arrays_zip(F.col("blocks").alias("block"), F.col("turns").alias("turn")), lambda z: z["turn"]["loss_length"] > 0)
    under = F.transform(masked, lambda z: template.unescape(F.substr(z["block"], z["turn"]["loss_start"] + 1, z["turn"]["loss_length"])))
    read = chats.withColumn("blocks", blocks)
    return read.withColumns({"messages": F.transform("blocks", message), "loss_texts": under}).drop("blocks")
