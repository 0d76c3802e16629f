"""Profiles of a raw table: null masks, per-column counts and a type-quality report.

Each profile is one distributed aggregation with map-side partial aggregation; the per-column result is
turned into rows with ``inline`` after the aggregate, so nothing but one small row reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyline import schema
from supplyline.functions import names
from supplyline.functions.convert import failure_reason
from supplyline.functions.measures import count_where
from supplyline.model import archive_job, feed_job
from supplyline.operators.conform import failed_in_line, is_clean


def null_mask(df: DataFrame, keep: tuple[str, ...] = ("source_seq",)) -> DataFrame:
    """One row per input row: ``keep`` columns copied, every other column true where the cell is null."""
    flags = [F.col(c).isNull().alias(c) for c in df.columns if c not in keep]
    return df.select(*keep, *flags)


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, Spark type, row count and null count."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[count_where(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    per_column = [F.struct(F.lit(i + 1).alias("position"), F.lit(field.name).alias("column_name"),
                           F.lit(field.dataType.simpleString()).alias("data_type"),
                           F.col("_rows").alias("row_count"), F.col(f"_n{i}").alias("null_count"))
                  for i, field in enumerate(df.schema.fields)]
    return counts.select(F.inline(F.array(*per_column)))


@feed_job
def feed_null_mask(feed: DataFrame) -> DataFrame:
    """Flag every missing cell of the raw feed (an empty string or 'NA' is not missing)."""
    return null_mask(feed)


@feed_job
def profile_feed_columns(feed: DataFrame) -> DataFrame:
    """Position, name, type, row count and null count of every feed column."""
    return profile_columns(feed)


@feed_job
def feed_quality_report(feed: DataFrame) -> DataFrame:
    """Per feed column: rows, nulls, exact distinct values, values failing their type, over-long text.

    The feed is unpivoted to (column, value) cells in one narrow pass; the distinct count then groups by
    (column, value) with map-side pre-aggregation, so a column with few values never sends its rows to one
    task.
    """
    cells = []
    for name, kind in schema.FEED_COLUMNS:
        raw = F.col(name)
        reason = failure_reason(raw.cast("string"), kind) if kind != schema.SEQ else F.lit(None).cast("string")
        cells.append(F.struct(F.lit(name).alias("column_name"), raw.cast("string").alias("value"),
                              reason.alias("reason")))
    exploded = feed.select(F.inline(F.array(*cells)))
    return exploded.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        count_where(F.col("value").isNull()).alias("null_count"),
        F.count_distinct("value").alias("distinct_count"),
        count_where(F.col("reason") == "bad_value").alias("bad_value_count"),
        count_where(F.col("reason") == "too_long").alias("too_long_count"),
    )


@feed_job
def unify_spellings(feed: DataFrame) -> DataFrame:
    """Spellings in the feed's name columns that differ only in case, accents or spaces, with the one to prefer.

    One row per exact spelling of each name that has two or more. ``names.respell`` applies the result to a table.
    """
    columns = list(schema.NAME_COLUMNS)
    return names.preferred_spellings(names.count_spellings(feed, columns))


@archive_job
def quarantine_summary(archive: DataFrame) -> DataFrame:
    """Cells and lines that fail their column's type, per export day, column and reason.

    A row with null ``column_name`` and ``reason`` stands for the whole day; a clean day has one too, with zeros.
    ``exported_lines`` counts all lines of the day. In one pass, each line gives an entry for itself and one for each
    failed cell. Tasks sum these up before the shuffle, so a day that holds most lines costs no more than another.
    """
    lines = archive.select("export_date", F.when(~is_clean(), failed_in_line()).alias("_failed"))
    bad = F.coalesce(F.size("_failed"), F.lit(0))
    nothing = F.lit(None).cast("string")
    one = F.lit(1)
    day = F.struct(nothing.alias("column_name"), nothing.alias("reason"), bad.alias("cells"),
                   (bad > 0).cast("int").alias("lines"), one.alias("exported_lines"))
    cells = F.transform("_failed", lambda cell: F.struct(cell["column_name"].alias("column_name"), cell["reason"].alias("reason"),
                                                         one.alias("cells"), one.alias("lines"), F.lit(0).alias("exported_lines")))
    entries = lines.select("export_date", F.inline(F.when(F.col("_failed").isNull(), F.array(day)).otherwise(F.concat(F.array(day), cells))))
    per_day = Window.partitionBy("export_date")
    return (entries.groupBy("export_date", "column_name", "reason")
            .agg(F.sum("cells").alias("cells"), F.sum("lines").alias("lines"), F.sum("exported_lines").alias("exported_lines"))
            .withColumn("exported_lines", F.max("exported_lines").over(per_day)))


# DuckDB statements stating the same results as the feed profiles above.
PROFILE_FEED_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{name}' AS column_name, "
    f"'{'bigint' if kind == schema.SEQ else 'string'}' AS data_type, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {name} IS NULL) AS null_count FROM order_feed"
    for i, (name, kind) in enumerate(schema.FEED_COLUMNS))

FEED_NULL_MASK_SQL = "SELECT source_seq, " + ", ".join(
    f"{name} IS NULL AS {name}" for name in schema.FEED_NAMES if name != "source_seq") + " FROM order_feed"
