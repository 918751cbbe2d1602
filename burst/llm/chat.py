"""Chats as training text, formatted and read back with Spark expressions only.

A run of turns of one role becomes ``<|role|>``, a line break, the texts
parted by ``<|next|>``, and ``<|end|>`` with a line break.  The characters
that control strings start with are escaped inside roles and texts, so that
no text can pass for a mark of this template or of a tokenizer's own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters and what stands for them inside texts.
ESCAPES = {"&": "&amp;", "<": "&lt;", "[": "&lsqb;", "|": "&vert;"}
NEXT, END = "<|next|>", "<|end|>\n"
PARTS_AT_ONCE = 256


def escape(text: Column) -> Column:
    for plain, safe in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    for plain, safe in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans) of each conversation in ``turns`` (conv_id, turn, role, text).

    ``loss_spans`` are the character ranges (first from 0, end exclusive)
    whose tokens count in training: the texts of ``learned_role``.  Rows
    are ordered by turn, nulls first, then role and text; repeated rows are
    turns of their own.  Null roles and texts are empty.  Rows without a
    conv_id form one conversation.  Other columns are left out.
    """
    text = lambda c: F.coalesce(c, F.lit("")).alias(c)
    own = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("turns"))
    parts = own.select("conv_id", merge_turns(F.col("turns"), learned_role).alias("parts"))
    spans = F.transform(F.filter("parts", lambda p: p["learned"]), lambda p: F.struct((p["until"] - F.length(p["body"])).alias("first"), p["until"].alias("end")))
    whole = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"])), "")
    return parts.select("conv_id", F.concat(whole, F.lit(END)).alias("formatted"), spans.alias("loss_spans"))


def merge_turns(turns: Column, learned_role: str) -> Column:
    """Fold sorted turns into (head, body, until, learned) parts; a turn of the same role as the one before joins its run.

    ``head`` is the marks before a text, ``until`` where the text ends.
    Parts are gathered in short arrays, as adding to an array copies it.
    """
    ready = F.transform(turns, lambda t: F.struct(t["role"].alias("role"), F.concat(F.lit("<|"), escape(t["role"]), F.lit("|>\n")).alias("opening"), escape(t["text"]).alias("body")))
    part = "array<struct<head: string, body: string, until: int, learned: boolean>>"
    start = F.struct(F.lit(None).cast("string").alias("role"), F.lit(0).alias("until"), F.array().cast(f"array<{part}>").alias("full"), F.array().cast(part).alias("parts"))

    def add(done: Column, turn: Column) -> Column:
        head = F.when(done["role"].isNull(), turn["opening"]).when(done["role"] == turn["role"], NEXT).otherwise(F.concat(F.lit(END), turn["opening"]))
        until = done["until"] + F.length(head) + F.length(turn["body"])
        new = F.array(F.struct(head.alias("head"), turn["body"].alias("body"), until.alias("until"), (turn["role"] == learned_role).alias("learned")))
        is_full = F.size(done["parts"]) >= PARTS_AT_ONCE
        full = F.when(is_full, F.concat(done["full"], F.array(done["parts"]))).otherwise(done["full"])
        return F.struct(turn["role"].alias("role"), until.alias("until"), full.alias("full"), F.when(is_full, new).otherwise(F.concat(done["parts"], new)).alias("parts"))

    return F.aggregate(ready, start, add, lambda done: F.flatten(F.concat(done["full"], F.array(done["parts"]))))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted conversation was made from."""
    runs = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda run: run != "")

    def turns(run: Column) -> Column:
        role = unescape(F.regexp_extract(run, r"^<\|([^|]*)\|>\n", 1))
        texts = F.split(F.regexp_replace(run, r"^<\|[^|]*\|>\n", ""), r"<\|next\|>")
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(runs, turns))


def read_learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, one span after the other, unescaped."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["first"] + 1, s["end"] - s["first"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What each formatted conversation says when read back: its turns and its learned text, as digests."""
    done = format_conversations(turns).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
