"""Chat logs turned into training texts: snapshots collapse into the longest conversation, which is then rendered.

Chat systems often log a conversation anew after every turn, so most logged conversations are the beginning of a
longer one. Every beginning gets a hash that rolls over its turns; a conversation whose own hash is that of a proper
beginning of another is dropped by an anti-join, and of identical ones the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_TEMPLATE = "<|%s|>\n%s\n"
UNKNOWN_ROLE = "unknown"


def _prefixes(conversations: DataFrame) -> DataFrame:
    """Every turn with its place in its conversation and the hash of the conversation up to it."""
    rows = conversations.where("conv_id is not null").groupBy(
        "conv_id", "turn", F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).agg(F.count("*").alias("n"))
    # A numbered row that comes again was logged twice. Without a number, it may as well have been said twice.
    said = F.when(F.col("turn").isNull(), F.col("n")).otherwise(1)
    turns = rows.withColumn("nth", F.explode(F.sequence(F.lit(1), said))).drop("n", "nth")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.withColumn("place", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Each turn is hashed with its place, so that the order of turns matters to the combined hash.
    return placed.withColumn("prefix", F.bit_xor(F.xxhash64("place", "role", "text")).over(so_far))


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_turns`` of the conversations that are no beginning of another one.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``. Rows without a ``conv_id`` belong to no conversation.
    Repeated rows with a turn number count once, those without one each time; a null role is ``unknown``, a null text
    empty. Turns that share a number, or have none (they come first), are put in order of role and text.
    """
    prefixes = _prefixes(conversations).select("conv_id", "place", "prefix")
    length = F.max("place").over(Window.partitionBy("conv_id"))
    prefixes = prefixes.withColumn("n_turns", length)
    whole = prefixes.where("place = n_turns").groupBy("place", "prefix").agg(F.min("conv_id").alias("conv_id"))
    begun = prefixes.where("place < n_turns").select("place", "prefix").distinct()
    return whole.join(begun, ["place", "prefix"], "left_anti").select("conv_id", F.col("place").alias("n_turns"))


def escape_markers(text: Column) -> Column:
    r"""``text`` with a backslash inside each ``<|`` and ``|>``, so that no message can pass for a turn marker.

    Where backslashes stand there already, one is added: taking one out of each gives the text back.
    """
    return F.regexp_replace(F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|"), r"\|(\\*)>", r"|\\$1>")


def render(conversations: DataFrame, template: str = TURN_TEMPLATE) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``text`` of each maximal conversation, its turns written by ``template``.

    The template takes role and text, both with their markers escaped (see ``escape_markers``). An empty table gives no rows; see ``maximal_conversations`` for odd rows.
    """
    written = F.struct("place", F.format_string(template, escape_markers(F.col("role")), escape_markers(F.col("text"))).alias("text"))
    turns = _prefixes(conversations).join(maximal_conversations(conversations), "conv_id")
    return turns.groupBy("conv_id", "n_turns").agg(F.sort_array(F.collect_list(written)).alias("turns")).select(
        "conv_id", "n_turns", F.array_join("turns.text", "").alias("text"))
