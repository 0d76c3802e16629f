"""Where feed lines contradict each other, and where the feed and the published model do."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supplyline import schema
from supplyline.functions.measures import count_where
from supplyline.model import Model, feed_job, load_model, read_feed
from supplyline.operators.conform import typed_clean_lines
from supplyline.operators.splits import project_split, split_table


def _per_column(counts: DataFrame, table: str, columns: list[str], shared: list[str], own: list[str]) -> DataFrame:
    """One row per column from one row that holds the counts of all: ``shared`` ones and ``<count>_<i>`` for each column."""
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), *shared,
                     *[F.coalesce(f"{count}_{i}", F.lit(0)).cast("long").alias(count) for count in own]) for i, column in enumerate(columns)]
    return counts.select(F.inline(F.array(*rows)))


def _conflicts(clean: DataFrame, table: str, spec: schema.TableSpec) -> DataFrame:
    columns = [c for c in spec.names if c != spec.key]
    # Equal lines are counted together, so a key on very many lines has few rows from here on.
    lines = (project_split(clean, spec).where(F.col(spec.key).isNotNull()).groupBy(*spec.names)
             .agg(F.count(F.lit(1)).alias("_lines"), F.min("source_seq").alias("source_seq")))
    first = Window.partitionBy(spec.key).orderBy("source_seq", *columns)
    kept = lines.withColumn("_kept", F.first(F.struct(*columns)).over(first))
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"_kept.{c}")), F.col("_lines")) for c in columns]
    keys = kept.groupBy(spec.key).agg(*[F.sum(d).alias(f"d{i}") for i, d in enumerate(differs)])
    counts = keys.agg(F.count(F.lit(1)).alias("keys"), *[F.count(f"d{i}").alias(f"conflicting_keys_{i}") for i in range(len(columns))],
                      *[F.sum(f"d{i}").alias(f"differing_lines_{i}") for i in range(len(columns))])
    return _per_column(counts, table, columns, ["keys"], ["conflicting_keys", "differing_lines"])


@feed_job
def split_value_conflicts(feed: DataFrame) -> DataFrame:
    """Fields that differ between feed lines with the same key, of which a split keeps only the first line's value.

    One row per split and column: its keys, those whose lines hold different values there (a null is a value), and the
    lines whose value is not the one that the split keeps.
    """
    clean = typed_clean_lines(feed)
    return functools.reduce(DataFrame.unionByName, [_conflicts(clean, name, spec) for name, spec in schema.SPLIT_TABLES.items()])


def compare_model_with_feed(feed: DataFrame, m: Model) -> DataFrame:
    """Per model table and column: the keys that the feed's split and the table share, those only one of them has, and
    the shared ones whose values differ. Neither side is changed."""
    clean, compared = typed_clean_lines(feed), []
    for spec in schema.SPLIT_TABLES.values():
        columns = [c for c in spec.names if c != spec.key]
        side = lambda rows, name: rows.select(spec.key, F.struct(*columns).alias(name))
        both = side(split_table(clean, spec), "feed").join(side(m.table(spec.name), "model"), spec.key, "full")
        in_feed, in_model = F.col("feed").isNotNull(), F.col("model").isNotNull()
        counts = both.agg(
            count_where(in_feed & in_model).alias("in_both"), count_where(~in_model).alias("only_in_feed"), count_where(~in_feed).alias("only_in_model"),
            *[count_where(in_feed & in_model & ~F.col(f"feed.{c}").eqNullSafe(F.col(f"model.{c}"))).alias(f"differing_{i}") for i, c in enumerate(columns)])
        compared.append(_per_column(counts, spec.name, columns, ["in_both", "only_in_feed", "only_in_model"], ["differing"]))
    return functools.reduce(DataFrame.unionByName, compared)


def reconcile_model_with_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Where the published model and the feed of a folder disagree, before a load overwrites anything."""
    return compare_model_with_feed(read_feed(spark, folder), load_model(spark, folder))
