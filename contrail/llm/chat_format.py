"""Collapse of cumulative chat logs, and rendering of what remains.

A chat service that logs the whole history at every reply writes each
conversation many times, once for every turn. Every turn gets a hash of itself
and all turns before it. A conversation whose last hash is the hash of an
inner turn of another is a prefix of that one and is dropped by an anti-join,
as are all but the first of equal conversations. The rest is rendered.

Hashes of prefixes are made distinct before they meet, so a first turn that
very many conversations share is one row. The turns of one conversation are
rendered in parts of bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_TURNS = 1000
_PRIME = (1 << 61) - 1


def _turns(chats: DataFrame) -> DataFrame:
    """Turns in order, each with the hash of the conversation up to it.

    The hash of a prefix is a sum over its turns of a value that depends on
    role, text and place, so Spark adds it up in a running window without keeping the turns.
    """
    turns = chats.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).filter("conv_id is not null")
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.distinct().withColumn("place", F.row_number().over(order))
    value = lambda seed: F.pmod(F.xxhash64(F.lit(seed), "place", "role", "text"), F.lit(_PRIME)).cast("decimal(38,0)")
    return placed.withColumns({"h1": F.sum(value(1)).over(running), "h2": F.sum(value(2)).over(running)})


def maximal_conversations(chats: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``n_logged`` (equal conversations) of those that no other one continues.

    Of equal conversations the smallest ``conv_id`` stays. Repeated rows count
    once; turns without a ``conv_id`` belong to no conversation; NULL roles and texts count as empty; turns
    with the same number are ordered by role and text.
    """
    hashed = _turns(chats).select("conv_id", "place", "h1", "h2")
    last = hashed.groupBy("conv_id").agg(F.max("place").alias("n_turns"))
    ended = hashed.join(last, "conv_id")
    ends, inner = ended.filter("place = n_turns").drop("n_turns"), ended.filter("place < n_turns").drop("n_turns")
    whole = ends.groupBy("h1", "h2", F.col("place").alias("n_turns")).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_logged"))
    prefixes = inner.select("h1", "h2", F.col("place").alias("n_turns")).distinct()
    return whole.join(prefixes, ["h1", "h2", "n_turns"], "left_anti").select("conv_id", "n_turns", "n_logged")


def chat_markup(role: Column, text: Column) -> Column:
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n"))


def render_conversations(chats: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row for each part of each maximal conversation: conv_id, part, n_turns, n_logged and its rendered turns."""
    kept = maximal_conversations(chats)
    turns = _turns(chats).select("conv_id", "place", chat_markup(F.col("role"), F.col("text")).alias("text"))
    part = F.floor((F.col("place") - 1) / part_turns)
    parts = turns.join(kept, "conv_id").groupBy("conv_id", "n_turns", "n_logged", part.alias("part")).agg(F.sort_array(F.collect_list(F.struct("place", "text"))).alias("turns"))
    return parts.select("conv_id", "part", "n_turns", "n_logged", F.array_join("turns.text", "").alias("text"))
