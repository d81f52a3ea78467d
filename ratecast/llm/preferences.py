"""Formatting preference data: a shared prompt and two completions.

A preference pair holds a chosen and a rejected conversation.  Their longest common
prefix of turns becomes the prompt, rendered once; what follows becomes the two
completions, in which only the assistant's turns are trained on.

The result has one row per turn, keyed by pair, part and turn.  So a conversation of any
length is formatted by many tasks, and none has to hold it whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAST = (1 << 63) - 1


def rendered(role: Column, text: Column) -> Column:
    """One turn in the chat template; markers inside a text are broken up."""
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.lit("")), F.lit("\n"), plain, F.lit("<|im_end|>\n"))


def format_preferences(turns: DataFrame) -> DataFrame:
    """Prompt and completions of preference pairs.

    ``turns`` has pair_id, side (``chosen`` or ``rejected``), turn, role and text.
    Returns pair_id, part (``prompt``, ``chosen`` or ``rejected``), turn, role, piece (the
    rendered turn) and trained (whether the loss counts it).  Concatenating the pieces of
    a part by turn gives its text.

    A turn is common if both sides have the same roles and texts there; null equals null.
    Repeated rows count once.  Different rows with one turn number stay next to each other.
    Turns without a number come last.  Two equal conversations give a prompt only; a pair
    with one side gives that completion only.  Rows with another side are left out.  An
    empty table gives an empty result, and other columns are ignored.
    """
    placed = turns.where(F.col("side").isin("chosen", "rejected")).select(
        "pair_id", F.coalesce(F.col("turn").cast("long"), F.lit(LAST)).alias("turn"), "role", "text", "side"
    )
    merged = placed.groupBy("pair_id", "turn", "role", "text").agg(
        F.bool_or(F.col("side") == "chosen").alias("chosen"), F.bool_or(F.col("side") == "rejected").alias("rejected")
    )
    differs = F.when(~(F.col("chosen") & F.col("rejected")), F.col("turn"))
    splits = merged.groupBy(F.col("pair_id").alias("pair")).agg(F.min(differs).alias("first_difference"))
    joined = merged.join(splits, F.col("pair_id").eqNullSafe(F.col("pair")))
    common = F.col("first_difference").isNull() | (F.col("turn") < F.col("first_difference"))
    parts = F.when(common, F.array(F.lit("prompt"))).otherwise(
        F.array_compact(
            F.array(F.when(F.col("chosen"), F.lit("chosen")), F.when(F.col("rejected"), F.lit("rejected")))
        )
    )
    return joined.select("pair_id", F.explode(parts).alias("part"), "turn", "role", "text").select(
        "pair_id",
        "part",
        F.when(F.col("turn") < LAST, F.col("turn")).alias("turn"),
        "role",
        rendered(F.col("role"), F.col("text")).alias("piece"),
        ((F.col("part") != "prompt") & F.coalesce(F.col("role") == "assistant", F.lit(False))).alias("trained"),
    )
