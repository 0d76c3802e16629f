"""Conversion of feed text to the declared column types, as JVM-side column expressions.

Each rule returns the typed value, or null when the text does not convert; a caller detects a failed cell
as "input not null, output null". Rules:

- whole numbers: optional sign, digits, optionally a fraction of zeros (``3.0``); must fit the type;
- money and rates: any decimal text, rounded half up to the scale, must fit the precision (``1e9`` money
  overflows decimal(10,2) and fails);
- flags: ``1`` is true and ``0`` false;
- dates: the first of ``schema.DATE_FORMATS`` matching the whole text, keeping the calendar day;
- text: kept as given, at most 255 characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from supplyline import schema

# Whole-number text: optional sign, digits, optional fraction made only of zeros.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.0+)?$"


def to_whole(text: Column, spark_type: str) -> Column:
    """Whole-number text to ``int`` or ``bigint``; null if not whole or out of range."""
    integral = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), integral.try_cast(spark_type))


def to_decimal(text: Column, precision: int, scale: int) -> Column:
    """Decimal text rounded half up to ``scale``; null if not a number or too wide."""
    return text.try_cast(f"decimal({precision},{scale})")


def to_flag(text: Column) -> Column:
    """'1' is true, '0' is false; anything else is null."""
    return F.when(text == "1", F.lit(True)).when(text == "0", F.lit(False))


def to_date(text: Column) -> Column:
    """Calendar day of a timestamp written in one of the export layouts; null if none matches.

    Parsing goes to a zone-less timestamp, so the day never shifts with the session time zone; an
    impossible day such as 2/30/2018 matches no layout.
    """
    slashed = [fmt for fmt in schema.DATE_FORMATS if "/" in fmt]
    dashed = [fmt for fmt in schema.DATE_FORMATS if "/" not in fmt]
    # A layout with slashes only matches text with slashes, so each text is tried against its own family
    # only (a failed parse attempt costs far more than the test); the order inside a family is kept.
    parsed = F.when(text.contains("/"), F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in slashed])) \
        .otherwise(F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in dashed]))
    return parsed.cast("timestamp_ntz").cast("date")


def convert(text: Column, kind: str) -> Column:
    """Typed value of a feed cell of the given kind (see ``schema``); null when it does not convert."""
    if kind == schema.TEXT:
        return text
    if kind == schema.SEQ:
        return text.cast("bigint")
    if kind in (schema.INT, schema.BIGINT):
        return to_whole(text, schema.SPARK_TYPES[kind])
    if kind == schema.MONEY:
        return to_decimal(text, 10, 2)
    if kind == schema.RATE:
        return to_decimal(text, 5, 2)
    if kind == schema.COORD:
        return to_decimal(text, 10, 6)
    if kind == schema.FLAG:
        return to_flag(text)
    if kind == schema.DATE:
        return to_date(text)
    raise ValueError(f"unknown column kind: {kind}")


def failure_reason(text: Column, kind: str) -> Column:
    """Why a non-null cell cannot take its type: 'too_long', 'bad_value', or null when it converts."""
    if kind == schema.SEQ:
        return F.lit(None).cast("string")
    if kind == schema.TEXT:
        # Byte length bounds character length, so the character count runs only on long cells.
        too_long = (F.octet_length(text) > schema.MAX_TEXT_LENGTH) & (F.length(text) > schema.MAX_TEXT_LENGTH)
        return F.when(too_long, F.lit("too_long"))
    return F.when(text.isNotNull() & convert(text, kind).isNull(), F.lit("bad_value"))
