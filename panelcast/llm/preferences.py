"""Preference pairs for chat models: one shared prompt and two masked completions.

The prompt is the longest run of turns that the chosen and the rejected conversation begin with alike. It
is rendered once; what follows is rendered for either side, and only the assistant's words are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_BLOCK = 256


def rendered(role: Column, text: Column) -> tuple[Column, Column]:
    """Head and body of a turn; a missing role is rendered as ``unknown``, a missing text as empty."""
    head = F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.lit("unknown")), F.lit("\n"))
    return head, F.concat(F.coalesce(text, F.lit("")), F.lit("<|im_end|>\n"))


def format_preferences(chosen: DataFrame, rejected: DataFrame, key: str = "conv_id") -> DataFrame:
    """Render pairs of conversations given as turn rows (``key``, turn, role, text).

    Returns per pair ``key``, ``block``, ``prompt``, ``chosen``, ``rejected`` and, for both completions,
    ``chosen_trained`` and ``rejected_trained``: the character spans (start, length) of the assistant's
    words and end marks, the only ones with a loss. A conversation has one row for every ``TURN_BLOCK`` turn
    numbers, to be joined in block order, so that no row grows without bound; nearly all have one.

    Equal rows count once. Different rows with the same turn number are rendered in the order of role and
    text, and belong to the prompt only if both sides have all of them. A conversation on one side only has
    an empty completion on the other. Rows without a key or turn number belong to no place in a
    conversation and are collected under a null key or in a null block, all as completions.
    """
    tagged = lambda df, flag: df.select(F.col(key).alias("key"), "turn", "role", "text", F.lit(flag).alias("side"))
    # One row per distinct turn, with the sides it occurs on: 1 chosen, 2 rejected, 3 both.
    turns = (tagged(chosen, 1).unionByName(tagged(rejected, 2))
             .groupBy("key", "turn", "role", "text").agg(F.bit_or("side").alias("side")))
    first = (turns.where("side <> 3").groupBy("key").agg(F.min("turn").alias("differs"))
             .withColumnRenamed("key", "own"))
    head, body = rendered(F.col("role"), F.col("text"))
    placed = (turns.join(first, F.col("key").eqNullSafe(F.col("own")), "left")
              .withColumn("prompt", F.coalesce(F.col("turn") < F.coalesce("differs", F.col("turn") + 1), F.lit(False))
                          & F.col("key").isNotNull())
              .select("key", F.floor(F.col("turn") / TURN_BLOCK).cast("int").alias("block"), "side", "prompt",
                      F.struct("turn", "role", "text", head.alias("head"), body.alias("body")).alias("piece")))

    def pieces(wanted: Column) -> Column:
        return F.array_sort(F.collect_list(F.when(wanted, F.col("piece"))))

    rows = placed.groupBy("key", "block").agg(
        pieces(F.col("prompt")).alias("p"),
        pieces(~F.col("prompt") & F.col("side").bitwiseAND(1).cast("boolean")).alias("c"),
        pieces(~F.col("prompt") & F.col("side").bitwiseAND(2).cast("boolean")).alias("r"))

    def text(parts: str) -> Column:
        return F.array_join(F.transform(parts, lambda t: F.concat(t["head"], t["body"])), "")

    def trained(parts: str) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
        step = lambda done, t: F.struct(
            (done["at"] + F.length(t["head"]) + F.length(t["body"])).alias("at"),
            F.when(t["role"] == "assistant", F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(t["head"])).alias("start"), (F.length(t["body"]) - 1).alias("length")))))
            .otherwise(done["spans"]).alias("spans"))
        return F.aggregate(parts, start, step, lambda done: done["spans"])

    return rows.select(F.col("key").alias(key), "block", text("p").alias("prompt"), text("c").alias("chosen"),
                       text("r").alias("rejected"), trained("c").alias("chosen_trained"), trained("r").alias("rejected_trained"))
