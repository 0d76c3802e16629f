"""Rounded ratios and feed conversion rules against plain Python on small made-up rows."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from supplyline import schema
from supplyline.functions import convert, measures


def half_up(n: int, d: int, places: int):
    if d == 0:
        return None
    return float((Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_ratio_rounds_half_up_and_is_null_on_zero(spark):
    pairs = [(1, 8), (-1, 8), (5, 3), (57, 800), (2, 3), (0, 5), (7, 0), (-57, 800), (123456789, 7)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select(measures.ratio("n", "d", 2).alias("r2"), measures.ratio("n", "d", 4).alias("r4"),
                    measures.percent("n", "d").alias("p")).collect()
    for (n, d), row in zip(pairs, got):
        assert row.r2 == half_up(n, d, 2)
        assert row.r4 == half_up(n, d, 4)
        assert row.p == half_up(100 * n, d, 5)


def _py_whole(text, bits):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.0+)?", text):
        return None
    value = int(text.split(".")[0])
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def _py_decimal(text, precision, scale):
    try:
        value = Decimal(text)
    except (InvalidOperation, TypeError):
        return None
    if not value.is_finite():
        return None
    value = value.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** (precision - scale) else None


def _py_date(text):
    if text is None:
        return None
    for fmt, pattern in (("%m/%d/%Y %H:%M", r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}"),
                         ("%m/%d/%Y %H:%M:%S", r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}"),
                         ("%Y-%m-%d %H:%M:%S", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"),
                         ("%Y-%m-%d", r"\d{4}-\d{2}-\d{2}")):
        if re.fullmatch(pattern, text):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    return None


# Made-up cell texts covering clean, odd and broken values.
TEXTS = ["3", "3.0", "-7", "+4", "3.5", "abc", "1e9", "", None, "2147483648", "12.345", "1.005", "-0.005",
         "4.550000190734863", "99999999.99", "100000000", "0", "1", "2", "2/30/2018 2:56", "8/2/2017 7:07",
         "12/31/2016 23:59:59", "2017-10-01 03:57:00", "2017-10-02", "13/1/2017 1:00", "NA"]


@pytest.mark.parametrize("kind", [schema.INT, schema.BIGINT, schema.MONEY, schema.RATE, schema.FLAG, schema.DATE])
def test_conversions_match_python(spark, kind):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    got = [r[0] for r in df.select(convert.convert(F.col("t"), kind)).collect()]
    for text, value in zip(TEXTS, got):
        if kind == schema.INT:
            expected = _py_whole(text, 32)
        elif kind == schema.BIGINT:
            expected = _py_whole(text, 64)
        elif kind == schema.MONEY:
            expected = _py_decimal(text, 10, 2)
        elif kind == schema.RATE:
            expected = _py_decimal(text, 5, 2)
        elif kind == schema.FLAG:
            expected = {"1": True, "0": False}.get(text)
        else:
            expected = _py_date(text)
        assert value == expected, (kind, text)


def test_long_text_fails_only_above_255_characters(spark):
    rows = [("a" * 255,), ("é" * 255,), ("é" * 256,), ("b" * 300,), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(convert.failure_reason(F.col("t"), schema.TEXT)).collect()]
    assert got == [None, None, "too_long", "too_long", None]
