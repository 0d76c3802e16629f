"""Typing of the raw feed: every line converted in one pass, failed cells collected for quarantine.

A line is clean when every non-null cell converts; clean lines and the quarantine are narrow projections of
the same rules (no shuffle, no Python), and only failing lines are unpivoted into one row per bad cell.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyline import schema
from supplyline.functions.convert import convert, failure_reason, to_date
from supplyline.model import feed_job
from supplyline.session import work_dir


def _checks() -> list[tuple[str, Column, Column]]:
    """(column, raw text, failure reason or null) for every feed column that is converted or checked."""
    return [(name, F.col(name), failure_reason(F.col(name), kind))
            for name, kind in schema.FEED_COLUMNS if kind != schema.SEQ]


# Cell checks per conjunct of the validity test. One flat predicate over all cells compiles into a
# single generated method too large for the JIT; conjuncts of eight keep each piece small.
CHECKS_PER_CONJUNCT = 8


def is_clean() -> Column:
    """True when every non-null cell of the line takes its declared type."""
    texts = [F.col(name) for name, kind in schema.FEED_COLUMNS if kind == schema.TEXT]
    # Text can only be too long. The longest cell tells for all of them, and bytes bound characters, so most lines need
    # one short test.
    short = [F.coalesce(F.greatest(*[size(text) for text in texts]) <= schema.MAX_TEXT_LENGTH, F.lit(True))
             for size in (F.octet_length, F.length)]
    failed = [F.coalesce(reason.isNotNull(), F.lit(False)) for name, _, reason in _checks() if schema.FEED_KINDS[name] != schema.TEXT]
    groups = [failed[i:i + CHECKS_PER_CONJUNCT] for i in range(0, len(failed), CHECKS_PER_CONJUNCT)]
    return functools.reduce(lambda a, b: a & b, [~F.greatest(*group) for group in groups], short[0] | short[1])


def typed_columns() -> list[Column]:
    return [convert(F.col(name), kind).alias(name) for name, kind in schema.FEED_COLUMNS]


def clean_lines(feed: DataFrame) -> DataFrame:
    """Clean lines of the raw feed, typed."""
    return feed.where(is_clean()).select(*typed_columns())


def failed_in_line() -> Column:
    """The failed cells of a line, as an array of (column_name, raw_value, reason)."""
    cells = [F.struct(F.lit(name).alias("column_name"), raw.alias("raw_value"), reason.alias("reason"))
             for name, raw, reason in _checks()]
    return F.filter(F.array(*cells), lambda cell: cell["reason"].isNotNull())


def failed_cells(feed: DataFrame) -> DataFrame:
    """(source_seq, column_name, raw_value, reason) for each failed cell; only failing lines are unpivoted."""
    return feed.where(~is_clean()).select("source_seq", F.inline(failed_in_line()))


def checked_cells() -> Column:
    """For a failing line, each checked cell as (column_name, raw_value, reason); null for a clean one."""
    return F.when(~is_clean(), F.array(*[F.struct(F.lit(name).alias("column_name"), raw.alias("raw_value"), reason.alias("reason"))
                                         for name, raw, reason in _checks()]))


def stage_typed_feed(feed: DataFrame, location: str) -> DataFrame:
    """Convert the feed once and store it: typed columns, columns that are not the feed's as they are, ``_clean`` and,
    for failing lines, the failed cells. Every later step reads this table, so the text conversion runs once per
    job."""
    others = [c for c in feed.columns if c not in schema.FEED_NAMES]
    staged = feed.select(*typed_columns(), *others, is_clean().alias("_clean"), checked_cells().alias("_cells"))
    staged.write.mode("overwrite").parquet(location)
    return feed.sparkSession.read.parquet(location)


def quarantined_cells(staged: DataFrame) -> DataFrame:
    """(source_seq, column_name, raw_value, reason) for each failed cell of a feed that ``stage_typed_feed`` stored."""
    return (staged.where(~F.col("_clean")).select("source_seq", F.inline("_cells"))
            .where(F.col("reason").isNotNull()))


def typed_clean_lines(feed: DataFrame) -> DataFrame:
    """The feed's clean lines, converted once and stored in a new folder of the cluster's shared one."""
    staged = stage_typed_feed(feed, work_dir(feed.sparkSession, f"typed-feed-{uuid.uuid4().hex}"))
    return staged.where("_clean").drop("_clean", "_cells")


@feed_job
def conform_feed_types(feed: DataFrame) -> DataFrame:
    """Feed lines whose every non-null field converts to its declared type, with typed values.

    Whole numbers accept a zero fraction ('3.0'); money and rates round half up to their scale and must
    fit it ('1e9' money fails); '1'/'0' flags become booleans; dates keep the calendar day of the first
    matching layout; text is kept untrimmed and must not exceed 255 characters. Other lines are left out
    and listed by ``feed_type_rejects``.
    """
    return clean_lines(feed)


@feed_job
def feed_type_rejects(feed: DataFrame) -> DataFrame:
    """Quarantine of the load: one row per non-null feed cell that cannot take its declared type.

    ``reason`` is 'too_long' for text over 255 characters, otherwise 'bad_value'.
    """
    return failed_cells(feed)


@feed_job
def normalize_feed_dates(feed: DataFrame) -> DataFrame:
    """Calendar days of the order and shipping timestamps; text matching no layout gives null."""
    return feed.select("source_seq", to_date(F.col("order_date")).alias("order_date"),
                       to_date(F.col("shipping_date")).alias("shipping_date"))
