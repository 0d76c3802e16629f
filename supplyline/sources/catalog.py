"""Catalog tables that readers find complete at any time, also while a job replaces them or after it was stopped.

Every version of a table is written to a folder of its own and registered as ``<table>_v<id>``. Readers use
``<table>``, a view on the version in force. Once a new version is complete, one change of the catalog points the view
to it: a job stopped before that leaves the earlier version in place, one stopped after it the new one. Columns, types
and buckets may change from one version to the next. Earlier versions stay readable under their own names and keep
their files, until whoever runs the database drops them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_database(spark: SparkSession, database: str) -> str:
    """Create ``database`` if missing and return its folder."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def _stored_location(spark: SparkSession, table: str) -> str | None:
    """The folder of a table that the catalog knows."""
    if not spark.catalog.tableExists(table):
        return None
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]


def write_version(df: DataFrame, table: str, buckets: int | None = None, bucket_by: str | None = None) -> str:
    """Write ``df`` as a new version of ``table`` (``database.name``) and return the version's name.

    Readers of ``table`` don't see it yet. With ``buckets``, rows are dealt out and sorted by ``bucket_by``, so that
    joins between tables bucketed alike need no shuffle.
    """
    database, name = table.split(".")
    version = f"{name}_v{uuid.uuid4().hex}"
    location = f"{ensure_database(df.sparkSession, database)}/{version}"
    if buckets:
        # Dealt out as the buckets are, so that each bucket is one file.
        writer = df.repartition(buckets, bucket_by).write.bucketBy(buckets, bucket_by).sortBy(bucket_by)
    else:
        writer = df.write
    writer.format("parquet").option("path", location).saveAsTable(f"{database}.{version}")
    return f"{database}.{version}"


def switch_table(spark: SparkSession, table: str, version: str) -> DataFrame:
    """Let readers of ``table`` find ``version`` from now on; returns the table."""
    if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType != "VIEW":
        # Defined by other means. Its definition makes way for the view; its files stay.
        spark.sql(f"ALTER TABLE {table} RENAME TO {table}_v{uuid.uuid4().hex}")
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM {version}")
    return spark.table(table)


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Replace ``table`` (``database.name``), its columns included, with ``df`` and return the table."""
    return switch_table(df.sparkSession, table, write_version(df, table))


def append_table(df: DataFrame, table: str, location: str | None = None) -> DataFrame:
    """Append ``df`` to ``table`` where the catalog has it, creating it (at ``location``) if missing; return it."""
    spark = df.sparkSession
    database, name = table.split(".")
    folder = ensure_database(spark, database)
    location = _stored_location(spark, table) or location or f"{folder}/{name}"
    df.write.mode("append").parquet(location)
    if spark.catalog.tableExists(table):
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=location, source="parquet")
    return spark.table(table)
