"""Logged chats: keep the longest snapshot of each conversation and render it as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludostat.llm.storage import stored


def with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add to each turn its position, the conversation's length and a hash of all turns so far.

    Each turn's hash is salted with its position, so running sums tell apart any two
    prefixes. Two independent 64-bit sums make an accidental match practically impossible.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.withColumn("position", F.row_number().over(order))
    content = ["position", F.coalesce("role", F.lit("")), F.col("text").isNull(), F.coalesce("text", F.lit(""))]
    hashes = [F.xxhash64(F.lit(seed), *content).cast("decimal(20,0)") for seed in (0, 1)]
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.select(
        "*",
        F.count("*").over(Window.partitionBy("conv_id")).alias("n_turns"),
        *[F.sum(h).over(so_far).alias(f"prefix{k}") for k, h in enumerate(hashes)],
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of the conversations that are no prefix of a longer one; of equal ones the smallest."""
    hashed = stored(
        with_prefix_hashes(turns).select("conv_id", "position", "n_turns", "prefix0", "prefix1"), "prefixes"
    )
    whole = hashed.where("position = n_turns").groupBy("position", "prefix0", "prefix1").agg(F.min("conv_id").alias("conv_id"))
    begun = hashed.where("position < n_turns").select("position", "prefix0", "prefix1").distinct()
    return whole.join(begun, ["position", "prefix0", "prefix1"], "left_anti").select("conv_id")


def rendered_conversations(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation: conv_id, n_turns, text.

    Turns are rendered in turn order between ``<|im_start|>role`` and ``<|im_end|>``; the
    markers' opening inside a turn is spaced out so that no text can forge a turn. Repeated
    rows count once, rows without a conv_id are left out, a null role becomes ``unknown``
    and a null text an empty turn. Other columns are ignored.
    """
    turns = (
        turns.select(
            F.col("conv_id").cast("long").alias("conv_id"),
            F.col("turn").cast("long").alias("turn"),
            F.col("role").cast("string").alias("role"),
            F.col("text").cast("string").alias("text"),
        )
        .where("conv_id is not null")
        .distinct()
    )
    said = F.concat(
        F.lit("<|im_start|>"),
        F.coalesce("role", F.lit("unknown")),
        F.lit("\n"),
        F.replace(F.coalesce("text", F.lit("")), F.lit("<|im_"), F.lit("< |im_")),
        F.lit("<|im_end|>\n"),
    )
    return (
        turns.join(maximal_conversations(turns), "conv_id", "left_semi")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", said.alias("said")))).alias("turns"))
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join("turns.said", "").alias("text"))
    )
