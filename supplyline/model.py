"""The published seven-table model as one immutable bundle of lazy DataFrames.

Reports take a ``Model``; ``load_model`` reads one from a folder of Parquet tables (``<folder>/<table>.parquet``)
or from catalog tables of a database. ``with_tables`` returns a new bundle with some tables replaced, which is
how cascading deletes and key changes hand on their result.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline import schema
from supplyline.functions import names


@dataclass(frozen=True)
class Model:
    order_header: DataFrame
    order_item: DataFrame
    orders_processing: DataFrame
    customer_profile: DataFrame
    product: DataFrame
    category: DataFrame
    department: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.order_header.sparkSession

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def with_tables(self, **tables: DataFrame) -> Model:
        return replace(self, **tables)

    def with_one_spelling(self) -> Model:
        """The same model with each name in one spelling, so that reports ignore case, accents and extra spaces.

        Statuses that reports test for keep the spelling they are tested against.
        """
        named = {name: [c for c in schema.NAME_COLUMNS if c in df.columns] for name, df in self.tables().items()}
        counts = functools.reduce(lambda a, b: a.unionByName(b), [
            names.count_spellings(self.table(name), columns) for name, columns in named.items() if columns])
        # A column that several tables have, such as order_status, gets one spelling in all of them.
        counts = counts.groupBy("column_name", "spelling").agg(F.sum("line_count").alias("line_count"))
        preferred = names.preferred_spellings(counts, schema.TESTED_STATUSES)
        return self.with_tables(**{name: names.respell(self.table(name), preferred, columns)
                                   for name, columns in named.items() if columns})

    def register_views(self) -> None:
        """Expose the tables to ``spark.sql`` under their own names, for ad hoc questions."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def load_model(spark: SparkSession, folder: str) -> Model:
    """Model whose tables are the Parquet tables ``<folder>/<name>.parquet``."""
    return Model(**{t.name: read_table(spark, folder, t.name) for t in schema.MODEL_TABLES})


def load_model_from_catalog(spark: SparkSession, database: str) -> Model:
    """Model whose tables are catalog tables of ``database``, named as in the model or as split from a feed."""
    names = {spec.name: split for split, spec in schema.SPLIT_TABLES.items()}
    return Model(**{t.name: spark.table(f"{database}.{t.name if spark.catalog.tableExists(f'{database}.{t.name}') else names[t.name]}")
                    for t in schema.MODEL_TABLES})


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The raw order-line feed stored as ``<folder>/order_feed.parquet``."""
    return read_table(spark, folder, "order_feed")


def report(fn: Callable[[Model], DataFrame]) -> Callable[..., DataFrame]:
    """Let a report take either a ``Model`` or a session and a folder of model tables.

    Text compares exactly unless ``ignore_spelling=True`` is given: then case, accents and extra spaces don't matter.
    """

    @functools.wraps(fn)
    def run(source, *args, ignore_spelling: bool = False, **options):
        model, rest = (source, args) if isinstance(source, Model) else (load_model(source, args[0]), args[1:])
        return fn(model.with_one_spelling() if ignore_spelling else model, *rest, **options)

    return run


def job_on(table: str) -> Callable[..., Callable[..., DataFrame]]:
    """Let an operator on raw lines take either their DataFrame or a session and the folder that holds ``table``."""

    def decorate(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(fn)
        def run(source, *args, **options):
            if isinstance(source, DataFrame):
                return fn(source, *args, **options)
            folder, *rest = args
            return fn(read_table(source, folder, table), *rest, **options)

        return run

    return decorate


feed_job = job_on("order_feed")
archive_job = job_on("feed_archive")
