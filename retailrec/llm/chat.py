"""Format conversations as training examples, one per assistant turn.

Each turn is written as ``<|start|>role<|text|>...<|end|>``. An example holds
all turns up to one assistant turn, and only that reply is trainable. Turns
after the last reply form one more example without a trainable part, so the
output keeps every turn.

Control marks begin with ``<|``. Wherever a text has ``<``, any number of
backslashes and ``|``, one backslash is added, so no text can hold a mark;
removing one backslash gives the text back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def training_examples(turns: DataFrame) -> DataFrame:
    """One row per example: conv_id, n_turns, formatted, loss_start, loss_length.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by turn, then
    role and text, nulls first; null roles and texts are empty. loss_start (from
    1) and loss_length, in characters, mark the trainable reply inside
    ``formatted``; both are 0 where there is none. Repeated turns are kept. Null
    conversation ids form one conversation. An empty table gives an empty
    result; other columns are ignored. A conversation is held by one task, which
    writes its examples one after the other.
    """
    rows = turns.select(
        "conv_id",
        F.struct(
            F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
        ).alias("item"),
    )
    talks = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
    written = F.transform(
        "items", lambda t: F.concat(F.lit(START), escape(t["role"]), F.lit(TEXT), escape(t["text"]), F.lit(END))
    )
    reply = F.col("last.role") == "assistant"
    return (
        talks.select("conv_id", "items", written.alias("written"), F.posexplode("items").alias("place", "last"))
        .where(reply | (F.col("place") + 1 == F.size("items")))
        .select(
            "conv_id",
            (F.col("place") + 1).cast("long").alias("n_turns"),
            F.array_join(F.slice("written", F.lit(1), F.col("place") + 1), "").alias("formatted"),
            F.length(escape(F.col("last.text"))).alias("size"),
            reply.alias("reply"),
        )
        .select(
            "conv_id",
            "n_turns",
            "formatted",
            F.when(F.col("reply"), F.length("formatted") - F.length(F.lit(END)) - F.col("size") + 1)
            .otherwise(0).alias("loss_start"),
            F.when(F.col("reply"), F.col("size")).otherwise(0).alias("loss_length"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example, as an array of (role, text)."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        parts = F.split(F.substr(piece, F.lit(len(START) + 1)), r"<\|text\|>")
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))

    return F.transform(pieces, turn)


def trainable_text(formatted: Column, loss_start: Column, loss_length: Column) -> Column:
    """The reply under the loss mask, as it was before formatting."""
    return unescape(F.substr(formatted, loss_start, loss_length))


def digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold once the format is undone.

    turns_sha256 covers role, line feed, text and line feed of every turn of the
    longest example; loss_sha256 and loss_chars cover the trainable texts of all
    examples in order; formatted_chars sums the lengths of all examples.
    """
    turns = F.array_join(
        F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
    )
    reply = trainable_text(F.col("formatted"), F.col("loss_start"), F.col("loss_length"))
    read = examples.select(
        "conv_id", "n_turns", F.sha2(turns, 256).alias("sha"), F.length("formatted").alias("chars"), reply.alias("reply")
    )
    return (
        read.groupBy("conv_id")
        .agg(
            F.max(F.struct("n_turns", "sha")).alias("longest"),
            F.array_sort(F.collect_list(F.struct("n_turns", "reply"))).alias("replies"),
            F.sum("chars").cast("long").alias("formatted_chars"),
        )
        .withColumn("loss", F.array_join("replies.reply", ""))
        .select(
            "conv_id", "longest.n_turns", F.col("longest.sha").alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
        )
    )
