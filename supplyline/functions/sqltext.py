"""Builders for the DuckDB statements kept beside each report as its independent test.

DuckDB divides decimals in floating point, so these statements round in integer arithmetic:
``round_half_up(n / d, k) = sign(n) * floor((2 * |n| * 10^k + d) / (2 * d)) / 10^k``.
"""

from __future__ import annotations


def ratio_sql(numerator: str, denominator: str, places: int, numerator_scale: int = 0,
              denominator_scale: int = 0) -> str:
    """SQL for ``numerator / denominator`` rounded half up to ``places``, as DOUBLE; null on a zero divisor.

    Both sides are lifted to integers by the larger of their scales before the integer rounding.
    """
    lift = 10 ** max(numerator_scale, denominator_scale)
    unit = 10 ** places
    n = f"CAST(({numerator}) * {lift} AS HUGEINT)"
    d = f"CAST(({denominator}) * {lift} AS HUGEINT)"
    return (f"(CAST(sign({n}) * ((2 * abs({n}) * {unit} + {d}) // (2 * NULLIF({d}, 0))) AS DOUBLE)"
            f" / {unit})")


def percent_sql(part: str, whole: str) -> str:
    return ratio_sql(f"100 * ({part})", whole, 5)


def mean_whole_sql(values: str) -> str:
    return ratio_sql(f"sum({values})", f"count({values})", 4)


def mean_money_sql(values: str) -> str:
    return ratio_sql(f"sum({values})", f"count({values})", 6, numerator_scale=2)


def count_where_sql(predicate: str) -> str:
    return f"count(*) FILTER (WHERE {predicate})"
