"""Rebuild the model from the archive of daily exports, with a log of what each day changed.

A nightly load would write seven tables per day. Here the whole archive is one job: each key's lines are first reduced
to one row per day, and a window over those few rows tells what the load of each day would have met. A key that is on
a third of all lines, such as a department, thus costs one row per day, not all its lines in one task.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyline import schema
from supplyline.model import archive_job
from supplyline.operators.conform import quarantined_cells, stage_typed_feed
from supplyline.session import work_dir
from supplyline.sources.catalog import switch_table, write_version

DAY = "export_date"
# An order's row takes these from one of its lines, so a difference in them says nothing about the order.
VARY_BY_LINE = {"orders": {"order_profit_per_order", "department_id"}, "orders_processing": {"benefit_per_order"}}


def daily_rows(lines: DataFrame, spec: schema.TableSpec) -> DataFrame:
    """Per key and day, ``_row``: the table's other columns from the day's line with the largest ``source_seq``."""
    row = F.struct(*[F.col(spec.source_of(c)).alias(c) for c in spec.names if c != spec.key])
    key = F.col(spec.source_of(spec.key))
    return (lines.where(key.isNotNull()).groupBy(key.alias(spec.key), DAY)
            .agg(F.max_by(row, "source_seq").alias("_row")))


def latest_model_rows(days: DataFrame, spec: schema.TableSpec) -> DataFrame:
    """The table after the last day: each key's row from the last day that had the key."""
    return (days.groupBy(spec.key).agg(F.max_by("_row", DAY).alias("_row"))
            .select(spec.key, "_row.*").select(*spec.names))


def daily_changes(days: DataFrame, spec: schema.TableSpec, ignore: set[str]) -> DataFrame:
    """Per day with lines: keys ``inserted``, ``changed`` in a column outside ``ignore``, and ``unchanged``."""
    values = F.struct(*[F.col(f"_row.{c}") for c in spec.names if c != spec.key and c not in ignore])
    before = F.lag("_values").over(Window.partitionBy(spec.key).orderBy(DAY))
    compared = (days.select(spec.key, DAY, values.alias("_values")).withColumn("_before", before)
                .withColumn("_same", F.col("_before").eqNullSafe(F.col("_values"))))
    stored = F.col("_before").isNotNull()
    return compared.groupBy(DAY).agg(F.count_if(~stored).alias("inserted"),
                                     F.count_if(stored & ~F.col("_same")).alias("changed"),
                                     F.count_if(stored & F.col("_same")).alias("unchanged"))


@archive_job
def rebuild_model_from_archive(archive: DataFrame, database: str = "supply_rebuilt") -> DataFrame:
    """Rebuild the seven model tables from the archived exports as ``<database>.<table>`` and log each day's load.

    Days are taken in order and the latest export wins: per key, a day's clean line with the largest source_seq
    replaces the stored row as a whole, nulls included. Cells of failing lines go to ``<database>.quarantine``. The log,
    ``<database>.load_log``, has a row for every export_date and table: keys inserted, changed and unchanged that day,
    and the table's rows after it. Days whose lines all fail show zeros.

    Readers find the earlier tables until all new ones are complete, and a rerun gives the same tables and log.
    """
    spark = archive.sparkSession
    staged = stage_typed_feed(archive, work_dir(spark, f"typed-archive-{uuid.uuid4().hex}"))
    clean = staged.where("_clean")
    versions = {"quarantine": write_version(quarantined_cells(staged), f"{database}.quarantine")}
    changes = []
    for name, spec in schema.SPLIT_TABLES.items():
        days = daily_rows(clean, spec)
        versions[name] = write_version(latest_model_rows(days, spec), f"{database}.{name}")
        changes.append(daily_changes(days, spec, VARY_BY_LINE.get(name, set())).withColumn("table_name", F.lit(name)))

    names = F.array(*[F.lit(name) for name in schema.SPLIT_TABLES])
    every_day = staged.select(DAY).distinct().select(DAY, F.explode(names).alias("table_name"))
    counted = every_day.join(functools.reduce(DataFrame.unionByName, changes), [DAY, "table_name"], "left").fillna(0)
    so_far = Window.partitionBy("table_name").orderBy(DAY)
    log = counted.select(DAY, "table_name", "inserted", "changed", "unchanged",
                         F.sum("inserted").over(so_far).alias("rows_after"))
    versions["load_log"] = write_version(log, f"{database}.load_log")
    for name, version in versions.items():
        switch_table(spark, f"{database}.{name}", version)
    return spark.table(f"{database}.load_log")
