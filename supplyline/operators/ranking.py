"""Global rank and running total of a value, computed without moving all rows into one task.

Rows are range-partitioned on the sort order, so partition ``p`` holds only rows ranked before those of
partition ``p + 1``. Each partition ranks and sums its own rows; the offsets of earlier partitions come from
a per-partition count and sum, which has one row per partition. Both sides read one stored copy, since range
bounds are sampled anew each time the partitioning is computed. This is the
distributed form of ``row_number()`` and ``sum() over (order by ...)`` without a partition clause.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyline.session import shared_dir


def equal_groups(df: DataFrame, order: list[Column], groups: int, out: str) -> DataFrame:
    """Adds ``out``: which of ``groups`` parts, cut along the total order ``order``, a row falls into, from 1.

    Their sizes differ by at most one, the larger ones first. With fewer rows than groups the last ones stay empty.
    """
    ranked = running_total(df.withColumn("_one", F.lit(1)), order, "_one").drop("_one", "_running")
    rows = ranked.agg(F.count(F.lit(1)).alias("rows")).scalar()
    size, larger = F.floor(rows / groups), rows % groups
    before = F.col("_rank") - 1
    in_larger = F.floor(before / (size + 1))
    later = F.try_divide(before - larger * (size + 1), size)
    return ranked.withColumn(out, (1 + F.when(in_larger < larger, in_larger).otherwise(larger + F.floor(later))).cast("int")).drop("_rank")


def running_total(df: DataFrame, order: list[Column], value: str, partitions: int | None = None) -> DataFrame:
    """Adds ``_rank`` (1-based position in ``order``) and ``_running`` (sum of ``value`` up to and
    including the row). ``order`` must be a total order (end it with a unique key)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = Window.partitionBy("_part").orderBy(*order)
    within = ranged.select("*", F.row_number().over(local).alias("_local_rank"),
                           F.sum(value).over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                           .alias("_local_sum"))
    sizes = within.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rank_offset"),
                           F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_sum_offset"))
    return (within.join(offsets, "_part")
            .withColumn("_rank", F.col("_local_rank") + F.col("_rank_offset"))
            .withColumn("_running", F.col("_local_sum") + F.col("_sum_offset"))
            .drop("_part", "_local_rank", "_local_sum", "_rank_offset", "_sum_offset"))
