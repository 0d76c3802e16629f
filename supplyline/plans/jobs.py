"""Publishing jobs: feed to model, incremental inserts and upserts, and the dashboard refresh.

Each job is restartable: it either overwrites its outputs as a whole or only appends rows whose key the
target lacks, so rerunning after a stop gives the same tables. Intermediate results that several steps
read (the typed feed) are written once to the cluster's shared folder instead of being recomputed.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline import schema
from supplyline.model import Model, feed_job, load_model_from_catalog, read_table, report, table_path
from supplyline.operators import conform
from supplyline.operators.conform import quarantined_cells, stage_typed_feed, typed_clean_lines
from supplyline.operators.splits import keep_first, project_split, split_keys, split_table
from supplyline.plans.reports import REPORTS
from supplyline.session import work_dir
from supplyline.sources.catalog import ensure_database, replace_table, switch_table, write_version


def _summary(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """A small report DataFrame from per-table counts (one row per table)."""
    return spark.createDataFrame(rows, ddl)


@feed_job
def publish_model_from_feed(feed: DataFrame, database: str = "supply_model", staging: str | None = None) -> DataFrame:
    """Build the seven typed tables from the raw feed and publish them as ``<database>.<table>``.

    Failed lines go to ``<database>.quarantine`` (source_seq, column_name, raw_value, reason) and feed no
    table; per key the clean line with the smallest source_seq wins. Tables are replaced as a whole, so a
    rerun after a stop writes the same tables. Returns per table: rows_written (read back from the written
    table), duplicate_rows (clean lines losing their key to an earlier line) and null_key_rows.
    """
    spark = feed.sparkSession
    ensure_database(spark, database)
    staging = staging or work_dir(spark, f"publish/{database}/typed_feed")
    staged = stage_typed_feed(feed, staging)
    replace_table(quarantined_cells(staged), f"{database}.quarantine")
    clean = staged.where(F.col("_clean")).drop("_clean", "_cells")
    for name, spec in schema.SPLIT_TABLES.items():
        replace_table(split_table(clean, spec), f"{database}.{name}")
    key_counts = split_keys(clean).groupBy("table_name").agg(
        (F.count("key_value") - F.count_distinct("key_value")).alias("duplicate_rows"),
        F.count_if(F.col("key_value").isNull()).alias("null_key_rows"))
    written = functools.reduce(lambda a, b: a.unionByName(b), [
        spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("rows_written"))
        .select(F.lit(name).alias("table_name"), "rows_written") for name in schema.SPLIT_TABLES])
    return written.join(key_counts, "table_name", "left").select(
        "table_name", "rows_written",
        F.coalesce("duplicate_rows", F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.coalesce("null_key_rows", F.lit(0)).cast("bigint").alias("null_key_rows"))


def new_key_rows(feed: DataFrame, model: Model) -> dict[str, DataFrame]:
    """Per model table, the split rows of the feed whose key the table does not hold yet."""
    clean = typed_clean_lines(feed)
    rows = {}
    for spec in schema.SPLIT_TABLES.values():
        split = split_table(clean, spec)
        rows[spec.name] = split.join(model.table(spec.name).select(spec.key), spec.key, "left_anti")
    return rows


def insert_feed_new_keys(feed: DataFrame, model_dir: str) -> DataFrame:
    """Append the feed's new orders, lines, customers and catalog rows to the Parquet model in
    ``model_dir``; rows whose key exists are skipped, so the model's values win and a rerun inserts
    nothing. Returns per table: rows_before, rows_inserted, rows_after."""
    spark = feed.sparkSession
    model = Model(**{t.name: read_table(spark, model_dir, t.name) for t in schema.MODEL_TABLES})
    before = {name: df.count() for name, df in model.tables().items()}
    for name, rows in new_key_rows(feed, model).items():
        spec = schema.TABLES_BY_NAME[name]
        rows.select(*spec.names).write.mode("append").parquet(table_path(model_dir, name))
    after = {name: read_table(spark, model_dir, name).count() for name in before}
    return _summary(spark, [(n, before[n], after[n] - before[n], after[n]) for n in before],
                    "table_name string, rows_before bigint, rows_inserted bigint, rows_after bigint")


# Tables an upsert merges, latest export wins: the order table first, as the others refer to it.
UPSERT_TABLES = (schema.ORDERS, schema.ORDER_ITEM, schema.CUSTOMER, schema.ORDERS_PROCESSING)


def latest_rows(clean: DataFrame, spec: schema.TableSpec) -> DataFrame:
    """Per key, the table's columns from the most recent clean line (largest source_seq)."""
    rows = project_split(clean, spec)
    negated = rows.withColumn("_latest", -F.col("source_seq")).drop("source_seq")
    return keep_first(negated, spec.key, order_by="_latest").select(*spec.names)


def upsert_rows(clean: DataFrame, table: DataFrame, spec: schema.TableSpec) -> DataFrame:
    """The table with every key of the feed replaced, in every column, by its latest export; new keys are
    added and keys absent from the feed keep their stored row."""
    latest = latest_rows(clean, spec)
    kept = table.select(*spec.names).join(latest.select(spec.key), spec.key, "left_anti")
    return kept.unionByName(latest)


def upsert_orders(feed: DataFrame, orders: DataFrame) -> DataFrame:
    """The order table merged with the feed, latest export wins (lazy; nothing is written)."""
    return upsert_rows(conform.clean_lines(feed), orders, schema.ORDERS)


def upsert_feed_into_model(feed: DataFrame, database: str) -> DataFrame:
    """Merge the feed into the model published in ``database``, latest export wins, for the order, line, customer and
    processing tables; returns the merged order table.

    Readers find the old tables until the new versions are complete. After a stop, run the job again: a second merge of
    the same feed changes nothing.
    """
    spark = feed.sparkSession
    model = load_model_from_catalog(spark, database)
    clean = typed_clean_lines(feed)
    versions = {spec.name: write_version(upsert_rows(clean, model.table(spec.name), spec), f"{database}.{spec.name}")
                for spec in UPSERT_TABLES}
    for name, version in versions.items():
        switch_table(spark, f"{database}.{name}", version)
    return spark.table(f"{database}.{schema.ORDERS.name}")


@report
def refresh_report_tables(m: Model, database: str = "supply_reports") -> DataFrame:
    """Run the thirty-four reports and store each as table ``<database>.<report>``, replacing the old one;
    a rerun rewrites every table. Returns each report's row count, read back from its table."""
    counts = []
    for name, build in REPORTS.items():
        table = replace_table(build(m), f"{database}.{name}")
        counts.append(table.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("report_name"), "row_count"))
    return functools.reduce(lambda a, b: a.unionByName(b), counts)


@feed_job
def reports_from_feed(feed: DataFrame, database: str = "supply_from_feed") -> DataFrame:
    """Take the raw feed all the way: publish its model, run the reports on the published tables and store them.

    The model goes to ``database`` as in ``publish_model_from_feed``, the reports to ``<database>_reports``. Returns one
    row per report: its rows and ``control_total``, the sum of its last column (null if that holds no value), to compare
    one run with the next. The sum is exact, so the same feed gives the same totals.
    """
    spark = feed.sparkSession
    publish_model_from_feed(feed, database)
    refresh_report_tables(load_model_from_catalog(spark, database), f"{database}_reports")
    totals = []
    for name in REPORTS:
        stored = spark.table(f"{database}_reports.{name}")
        total = F.sum(F.col(stored.columns[-1]).cast("decimal(38,6)")).cast("double")
        totals.append(stored.agg(F.count(F.lit(1)).alias("row_count"), total.alias("control_total"))
                      .select(F.lit(name).alias("report_name"), "row_count", "control_total"))
    return functools.reduce(lambda a, b: a.unionByName(b), totals)


def copy_model(m: Model, directory: str) -> str:
    """Write the model as Parquet tables under ``directory`` and return it (a working copy to update)."""
    for name, df in m.tables().items():
        df.write.mode("overwrite").parquet(os.path.join(directory, f"{name}.parquet"))
    return directory
