"""What changed between exports: the addresses of customers and the statuses of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyline.model import archive_job, feed_job
from supplyline.operators import sequences
from supplyline.operators.conform import is_clean

ADDRESS = ["customer_street", "customer_city", "customer_state", "customer_country"]


def first_copies(feed: DataFrame, key: str, keep: list[str]) -> DataFrame:
    """``key``, ``source_seq`` and ``keep`` of the feed lines that equal no earlier line in all other columns.

    Lines are compared by a digest, so the shuffle carries a few columns instead of all fifty-three.
    """
    digest = F.sha2(F.to_json(F.struct(*[c for c in feed.columns if c != "source_seq"])), 256)
    return (feed.select(key, digest.alias("_digest"), F.struct("source_seq", *keep).alias("_line"))
            .groupBy(key, "_digest").agg(F.min("_line").alias("_line")).select(key, "_line.*"))


@feed_job
def customer_address_history(feed: DataFrame) -> DataFrame:
    """Every address a customer has had, with the stretch of the export in which it held.

    One row per version: ``version`` from 1, the address, ``valid_from_seq`` (its first line) and ``valid_to_seq`` (the
    first line of the next version, null for the current one). A return to an old address is a new version. Lines with
    a field that fails its type are ignored, and so are copies of earlier lines: a line exported again long after the
    customer moved does not bring the old address back.
    """
    clean = feed.where(is_clean() & F.col("customer_id").isNotNull())
    lines = first_copies(clean, "customer_id", ADDRESS)
    moves = sequences.changes(lines, "customer_id", "source_seq", ADDRESS)
    return sequences.number(moves, "customer_id", "source_seq").select(
        "customer_id", F.col("_number").cast("int").alias("version"), *ADDRESS,
        F.col("source_seq").alias("valid_from_seq"), F.col("_next").alias("valid_to_seq"))


@archive_job
def order_status_transitions(archive: DataFrame) -> DataFrame:
    """Orders exported again with another status, per earlier and later status.

    Lines without a status are passed over. An order counts once for each pair of neighbouring statuses it went through.
    """
    lines = archive.select("order_id", "source_seq", "order_status").where(F.col("order_status").isNotNull())
    moved = sequences.changes(lines, "order_id", "source_seq", ["order_status"]).where(F.col("_before").isNotNull())
    return (moved.groupBy(F.col("_before.order_status").alias("earlier_status"), F.col("order_status").alias("later_status"))
            .agg(F.count_distinct("order_id").alias("orders")))


ORDER_STATUS_TRANSITIONS_SQL = """
SELECT earlier_status, order_status AS later_status, count(DISTINCT order_id) AS orders
FROM (SELECT order_id, order_status, lag(order_status) OVER (PARTITION BY order_id ORDER BY source_seq) AS earlier_status
      FROM feed_archive WHERE order_id IS NOT NULL AND order_status IS NOT NULL)
WHERE earlier_status <> order_status
GROUP BY ALL
"""

