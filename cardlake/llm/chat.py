"""Format conversations as training text, with a loss mask over assistant turns.

Template, per run of turns with one role::

    <|role|>ROLE<|text|>TEXT<|next|>TEXT<|end|>

``<|next|>`` separates merged turns of the same role.  Roles and texts never
contain ``<|``: between the two characters the escape puts one more backslash
than the text has there, so removing one restores the text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"<(\\*)\|"), F.lit(r"<\\$1|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"<\\(\\*)\|"), F.lit("<$1|"))


def _split(text: Column, marker: str) -> Column:
    return F.split(text, marker.replace("|", r"\|"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_runs``.

    ``loss_runs`` has one (skip, take) pair of code-point counts per turn: skip
    so many characters of ``formatted``, then learn so many.  Turns are ordered
    by ``turn``, ties by role and text; repeated rows stay.  Null roles and texts
    count as empty, rows without ``conv_id`` form one conversation, other columns
    are ignored and an empty table gives no rows.
    """
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", escape(F.coalesce("role", F.lit(""))).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text")))).alias("turns"))

    def piece(turn: Column, i: Column) -> Column:
        previous = F.get("turns", i - 1)["role"]
        opening = F.concat(F.when(i > 0, END).otherwise(""), F.lit(ROLE), turn["role"], F.lit(TEXT))
        return F.struct(F.when(previous == turn["role"], NEXT).otherwise(opening).alias("marks"),
                        turn["text"].alias("text"), (turn["role"] == "assistant").alias("learned"))

    pieces = ordered.select("conv_id", F.transform("turns", piece).alias("pieces"))

    def run(p: Column) -> Column:
        marks, text = F.length(p["marks"]), F.length(p["text"])
        return F.struct(F.when(p["learned"], marks).otherwise(marks + text).alias("skip"),
                        F.when(p["learned"], text).otherwise(0).alias("take"))

    return pieces.select(
        "conv_id",
        F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["marks"], p["text"])), ""),
                 F.lit(END)).alias("formatted"),
        F.transform("pieces", run).alias("loss_runs"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) structs that a formatted conversation holds, in order."""
    blocks = F.filter(_split(formatted, END), lambda b: b != "")

    def turns(block: Column) -> Column:
        parts = _split(F.substring(block, len(ROLE) + 1, 2**31 - 1), TEXT)
        return F.transform(_split(parts[1], NEXT), lambda t: F.struct(
            unescape(parts[0]).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_learned(formatted: Column, loss_runs: Column) -> Column:
    """All text under the loss mask, unescaped and joined without separators."""
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<string>").alias("texts"))

    def step(acc: Column, run: Column) -> Column:
        begin = acc["at"] + run["skip"]
        texts = F.when(run["take"] > 0, F.concat(acc["texts"], F.array(
            unescape(F.substring(formatted, begin, run["take"]))))).otherwise(acc["texts"])
        return F.struct((begin + run["take"]).alias("at"), texts.alias("texts"))

    return F.array_join(F.aggregate(loss_runs, start, step)["texts"], "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and return sizes and SHA-256 digests."""
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_learned(F.col("formatted"), F.col("loss_runs")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
