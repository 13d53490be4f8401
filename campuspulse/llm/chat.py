"""Conversations as one training text each, in SQL expressions only.

The turns of a conversation are collected as structs and sorted; neighbours
with the same role share one block.  The template is

    <|start|>role<|text|>first text<|next|>second text<|end|>

Control strings inside a role or a text get a backslash after their ``<``
(and those that already have backslashes get one more), so reading back undoes
it exactly.  The loss mask lists, for each piece of the formatted text that
begins with a control string, how many characters to skip and how many to
learn; only the assistant's words are learnt.

Defined results: null turns come first, rows with the same turn are ordered by
role and text, and repeated rows stay; a null role or text is empty; rows with
a null conversation id form one conversation; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campuspulse.llm.text import bind

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"
LEARNT_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss_mask`` (``skip`` and ``learn``, in characters) per conversation."""
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.struct(
        F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")).alias("row"))
    sorted_rows = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def pieces(all_rows: Column) -> Column:
        """For each row the control strings and texts it adds, as (mark, text, learnt)."""

        def of_row(row: Column, k: Column) -> Column:
            same = F.coalesce(F.get(all_rows, k - 1)["role"] == row["role"], F.lit(False))
            ends = ~F.coalesce(F.get(all_rows, k + 1)["role"] == row["role"], F.lit(False))

            def piece(mark: Column | str, content: Column, learnt: Column) -> Column:
                return F.struct((F.lit(mark) if isinstance(mark, str) else mark).alias("mark"), content.alias("text"),
                                learnt.alias("learnt"))

            no, nothing = F.lit(False), F.lit("")
            said = piece(F.when(same, NEXT).otherwise(TEXT), escape(row["text"]), row["role"] == LEARNT_ROLE)
            return F.filter(F.array(
                F.when(~same, piece(START, escape(row["role"]), no)), said, F.when(ends, piece(END, nothing, no))),
                lambda p: p.isNotNull())

        return F.flatten(F.transform(all_rows, of_row))

    return sorted_rows.select("conv_id", bind(F.col("rows"), pieces).alias("pieces")).select(
        "conv_id", F.array_join(F.transform("pieces", lambda p: F.concat(p["mark"], p["text"])), "").alias("formatted"),
        F.transform("pieces", lambda p: F.struct(
            (F.length(p["mark"]) + F.when(p["learnt"], 0).otherwise(F.length(p["text"]))).alias("skip"),
            F.when(p["learnt"], F.length(p["text"])).otherwise(0).alias("learn"))).alias("loss_mask"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""

    def of_block(block: Column) -> Column:
        parts = F.split(block, r"<\|(?:start|text|next|end)\|>")  # empty, role, texts, empty
        return bind(parts, lambda p: F.transform(F.slice(p, 3, F.size(p) - 3), lambda text: F.struct(
            unescape(F.get(p, F.lit(1))).alias("role"), unescape(text).alias("text"))))

    return F.flatten(F.transform(F.split(formatted, r"(?=<\|start\|>)"), of_block))


def learnt_text(formatted: Column, loss_mask: Column) -> Column:
    """What lies under the loss mask, with control strings restored."""
    pieces = F.split(formatted, r"(?=<\|(?:start|text|next|end)\|>)")
    under = F.zip_with(pieces, loss_mask, lambda piece, mask: unescape(F.substr(piece, mask["skip"] + 1, mask["learn"])))
    return F.array_join(under, "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and sum up what the formatted texts give back."""
    formatted = format_conversations(turns)
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                            learnt_text(F.col("formatted"), F.col("loss_mask")).alias("learnt"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
