"""Connected components of a graph whose links are rows of a DataFrame.

Links are rewired in rounds towards the smallest id each end knows (alternating large-star and small-star), which
ends after few rounds even for long chains. A round's links are checkpointed in the cluster's shared folder. No
round gathers the neighbours of one id in a task: minima are summed up before the shuffle, and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyline.session import shared_dir


def _smallest(links: DataFrame) -> DataFrame:
    """The smallest id next to or equal to each id in column ``a``."""
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of an id to the smallest one."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link every id and its smaller neighbours to the smallest of them. ``a`` is the larger end of each link."""
    low = _smallest(links)
    return (links.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(low.select("a", F.col("low").alias("b"))).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id it can reach) of every id that has a link to another.

    ``links`` has two columns of integer ids; direction, repeats and links of an id to itself don't matter, rows
    with a null are no links. No links give an empty table.
    """
    spark = links.sparkSession
    shared_dir(spark)
    a, b = links.columns
    links = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull()).where("a > b").distinct().checkpoint())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
        links = _small_star(_large_star(links)).checkpoint()
