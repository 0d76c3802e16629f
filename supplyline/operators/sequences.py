"""Neighbouring rows of one key in the order of a sequence number, also for keys with very many rows.

A plain window sorts all rows of a key in one task. Here a key's rows are first cut into slices of
``ROWS_PER_SLICE`` sequence numbers, and each slice is a window of its own. What has to pass from one slice to the
next is one small row per key and slice, which a second window carries over and a join brings back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sequence numbers are positions in an export, so this bounds the rows of a key that one task sorts.
ROWS_PER_SLICE = 1_000_000


def _sliced(rows: DataFrame, order: str, slice_rows: int) -> DataFrame:
    return rows.withColumn("_slice", F.floor(F.col(order) / slice_rows))


def changes(rows: DataFrame, key: str, order: str, values: list[str], slice_rows: int = ROWS_PER_SLICE) -> DataFrame:
    """The rows whose ``values`` differ from those of the key's row before, and the first row of each key.

    Adds ``_before``, a struct of the earlier values, null on a first row. Null equals null. ``order`` must be unique
    within a key; rows without a key are left out.
    """
    sliced = _sliced(rows.where(F.col(key).isNotNull()), order, slice_rows)
    current = F.struct(*values)
    within = Window.partitionBy(key, "_slice").orderBy(order)
    ends = sliced.groupBy(key, "_slice").agg(F.max_by(current, order).alias("_end"))
    carried = ends.select(key, "_slice", F.lag("_end").over(Window.partitionBy(key).orderBy("_slice")).alias("_carried"))
    # Only keys that reach into a second slice have something to carry, so this side is small as a rule.
    compared = (sliced.withColumn("_before", F.lag(current).over(within))
                .join(carried.where(F.col("_carried").isNotNull()), [key, "_slice"], "left")
                .withColumn("_before", F.coalesce("_before", "_carried")))
    return compared.where(~F.col("_before").eqNullSafe(current)).drop("_slice", "_carried")


def number(rows: DataFrame, key: str, order: str, slice_rows: int = ROWS_PER_SLICE) -> DataFrame:
    """Adds ``_number``, the row's position within its key from 1, and ``_next``, the ``order`` of the key's next row."""
    sliced = _sliced(rows, order, slice_rows)
    within = Window.partitionBy(key, "_slice").orderBy(order)
    sizes = sliced.groupBy(key, "_slice").agg(F.count(F.lit(1)).alias("_rows"), F.min(order).alias("_first"))
    by_slice = Window.partitionBy(key).orderBy("_slice")
    passed = sizes.select(key, "_slice", F.lead("_first").over(by_slice).alias("_following"),
                          F.sum("_rows").over(by_slice.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"))
    spanning = passed.where(F.col("_following").isNotNull() | F.col("_earlier").isNotNull())
    return (sliced.withColumn("_number", F.row_number().over(within)).withColumn("_next", F.lead(order).over(within))
            .join(spanning, [key, "_slice"], "left")
            .withColumn("_number", F.col("_number") + F.coalesce("_earlier", F.lit(0)))
            .withColumn("_next", F.coalesce("_next", "_following"))
            .drop("_slice", "_earlier", "_following"))
