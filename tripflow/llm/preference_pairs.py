"""Format pairs of preferred and rejected conversations for preference training.

The longest run of turns that both conversations begin with is rendered once
as the prompt. What follows is rendered for each as a completion, with the
character ranges that training should learn from: the text of the assistant's
turns and the mark that ends it.

Defined cases: a NULL role counts as ``user`` and a NULL text as empty; a NULL
conversation has no turns; equal conversations have empty completions; without
a common first turn the prompt is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, AFTER_ROLE, STOP = "<|", "|>\n", "<|end|>\n"
TURNS = "array<struct<role:string,text:string>>"


def turns_of(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation with its ``turns`` in order; turns without a number come last."""
    turn = F.struct(F.col("turn").isNull(), "turn", "role", "text")
    ordered = F.array_sort(F.collect_list(turn))
    return conversations.groupBy(id_col).agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _clean(turns: Column) -> Column:
    named = lambda t: F.struct(F.coalesce(t["role"], F.lit("user")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))
    return F.coalesce(F.transform(turns.cast(TURNS), named), F.array().cast(TURNS))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(START), t["role"], F.lit(AFTER_ROLE), t["text"], F.lit(STOP))), "")


def _learned(turns: Column) -> Column:
    """Character ranges ``[start, stop)`` of the assistant's text in the rendered turns."""
    def add(done: Column, t: Column) -> Column:
        start = done["at"] + F.length(t["role"]) + len(START + AFTER_ROLE)
        stop = start + F.length(t["text"]) + len(STOP)
        here = F.array(F.struct(start.alias("start"), stop.alias("stop")))
        return F.struct(stop.alias("at"), F.when(t["role"] == "assistant", F.concat(done["spans"], here)).otherwise(done["spans"]).alias("spans"))

    none = F.array().cast("array<struct<start:int,stop:int>>")
    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])


def format_pairs(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Replace the two arrays of turns by ``n_common`` (turns in the prompt),
    ``prompt``, and ``<name>_completion`` and ``<name>_learned`` for each."""
    others = [c for c in pairs.columns if c not in (chosen, rejected)]
    pairs = pairs.select(*others, _clean(F.col(chosen)).alias("__a"), _clean(F.col(rejected)).alias("__b"))
    a, b = F.col("__a"), F.col("__b")
    shorter = F.least(F.size(a), F.size(b))
    differs = F.array_position(F.transform(F.slice(F.arrays_zip(a.alias("x"), b.alias("y")), 1, F.greatest(shorter, F.lit(1))), lambda z: z["x"] != z["y"]), True)
    common = F.when(differs > 0, differs - 1).otherwise(shorter).cast("int")
    pairs = pairs.withColumn("__n", common)
    rest = lambda turns: F.slice(turns, F.col("__n") + 1, F.greatest(F.size(turns) - F.col("__n"), F.lit(0)))
    return pairs.select(
        *others, F.col("__n").alias("n_common"), _rendered(F.slice(a, F.lit(1), F.col("__n"))).alias("prompt"),
        _rendered(rest(a)).alias(f"{chosen}_completion"), _learned(rest(a)).alias(f"{chosen}_learned"),
        _rendered(rest(b)).alias(f"{rejected}_completion"), _learned(rest(b)).alias(f"{rejected}_learned"),
    )
