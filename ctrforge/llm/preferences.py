"""Format preference pairs of conversations for training.

A pair is a chosen and a rejected conversation. Their longest common run of
first turns is written once as the prompt; what follows in each is a completion,
with the spans of the assistant's words that carry the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"


def _opening(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))


def _words(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit("\n"))


def _written(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda turn: F.concat(_opening(turn), _words(turn))), "")


def _trained(turns: Column) -> Column:
    """(start, end) of the assistant's words in the written turns, in code points."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + F.char_length(_opening(turn))
        end = start + F.char_length(_words(turn))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == ASSISTANT, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))
    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair from turns (pair_id, chosen boolean, turn, role, text).

    Returns pair_id, shared_turns, prompt, chosen, rejected, chosen_spans and
    rejected_spans. Equal conversations have empty completions; a missing side
    has an empty completion and the prompt is empty. Null roles and texts are
    written as empty. Exactly repeated turns of one side count once; all others
    stay, ordered by turn number, role and text, those without a number last.
    Rows with a null side are left out.
    """
    distinct = (turns.where("chosen is not null").groupBy("pair_id", "turn", "role", "text")
                .agg(F.bool_or("chosen").alias("a"), F.bool_or(~F.col("chosen")).alias("b")))
    turn = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "role", "text", "a", "b")
    pairs = distinct.groupBy("pair_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    parts = F.array_position(F.transform("turns", lambda one: one["a"] & one["b"]), F.lit(False)).cast("int")
    pairs = pairs.withColumn("shared_turns", F.when(parts > 0, parts - 1).otherwise(F.size("turns")))
    later = F.slice("turns", F.col("shared_turns") + 1, F.size("turns"))
    return (pairs.select("pair_id", "shared_turns", F.slice("turns", F.lit(1), F.col("shared_turns")).alias("shared"),
                         F.filter(later, lambda one: one["a"]).alias("a"), F.filter(later, lambda one: one["b"]).alias("b"))
            .select("pair_id", "shared_turns", _written(F.col("shared")).alias("prompt"),
                    _written(F.col("a")).alias("chosen"), _written(F.col("b")).alias("rejected"),
                    _trained(F.col("a")).alias("chosen_spans"), _trained(F.col("b")).alias("rejected_spans")))
