"""Spellings of one name that differ only in case, accents or spaces, and the one that stands for all.

Accents are told by Unicode's canonical decomposition, so letters such as ø or ß, which do not decompose, stay letters
of their own. Everything runs as Spark expressions on the distinct spellings.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@functools.cache
def _accents() -> tuple[str, str]:
    """Letters with accents followed by the accents alone, and the plain letters in the same order."""
    accented, plain, marks = [], [], set()
    for letter in map(chr, range(sys.maxunicode + 1)):
        if not unicodedata.decomposition(letter) or unicodedata.category(letter).startswith("M"):
            continue
        parts = unicodedata.normalize("NFD", letter)
        base = [part for part in parts if not unicodedata.category(part).startswith("M")]
        if len(base) == 1 and base != [letter]:
            accented.append(letter)
            plain.append(base[0])
            marks.update(part for part in parts if part != base[0])
    return "".join(accented) + "".join(sorted(marks)), "".join(plain)


def fold(text: Column) -> Column:
    """The text without accents, in lower case, trimmed and with single spaces."""
    return F.regexp_replace(F.trim(F.lower(F.translate(text, *_accents()))), " +", " ")


def count_spellings(rows: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, spelling, line_count) for every distinct non-null value of the columns."""
    cells = [F.struct(F.lit(name).alias("column_name"), F.col(name).alias("spelling")) for name in columns]
    return (rows.select(F.inline(F.array(*cells))).where(F.col("spelling").isNotNull())
            .groupBy("column_name", "spelling").agg(F.count(F.lit(1)).alias("line_count")))


def preferred_spellings(counts: DataFrame, fixed: tuple[str, ...] = ()) -> DataFrame:
    """``counts`` of the names with two or more spellings, with ``preferred_spelling``.

    That is a spelling in ``fixed`` if the name has one, else the one on most lines, on a tie the first by code points.
    """
    name = Window.partitionBy("column_name", fold(F.col("spelling")))
    best = name.orderBy(F.col("spelling").isin(*fixed).desc(), F.col("line_count").desc(), "spelling")
    return (counts.select("*", F.count(F.lit(1)).over(name).alias("_spellings"), F.first("spelling").over(best).alias("preferred_spelling"))
            .where("_spellings > 1").drop("_spellings"))


def respell(rows: DataFrame, preferred: DataFrame, columns: list[str]) -> DataFrame:
    """The rows with every value of the columns in its preferred spelling."""
    for name in columns:
        spellings = preferred.where(F.col("column_name") == name).select(F.col("spelling").alias(name), F.col("preferred_spelling").alias("_preferred"))
        rows = rows.join(spellings, name, "left").withColumn(name, F.coalesce("_preferred", name)).select(rows.columns)
    return rows
