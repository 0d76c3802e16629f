"""Column expressions shared by the reports: exact rounded ratios, means, money sums and status tests.

Every rate is computed in decimal arithmetic and rounded half up (away from zero) to a fixed number of
places before it becomes a double, so results do not depend on floating-point summation order and agree
with a database that divides exact numbers. A zero or null divisor gives null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from supplyline.schema import CANCELED, COMPLETE, LATE_DELIVERY, ON_TIME

# Places kept by each kind of result.
MEAN_OF_WHOLE = 4      # means of day counts and quantities, ratios of counts
PERCENT = 5            # percentages
MEAN_OF_MONEY = 6      # means of two-place decimals


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str, places: int, numerator_scale: int = 0,
          denominator_scale: int = 0) -> Column:
    """``numerator / denominator`` rounded half up to ``places`` decimals, as double.

    Both sides are exact numbers with the given decimals (0 for counts and sums of whole numbers, 2 for
    money). Decimal division keeps at least 16 decimals, so the single rounding step is exact for any
    realistic count or amount.
    """
    num = _col(numerator).cast(f"decimal({20 + numerator_scale},{numerator_scale})")
    den = _col(denominator).cast(f"decimal({20 + denominator_scale},{denominator_scale})")
    quotient = F.when(den != 0, F.try_divide(num, den))
    return F.round(quotient, places).cast("double")


def percent(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` for counts, rounded half up to five places."""
    return ratio(_col(part) * F.lit(100), whole, PERCENT)


def mean_whole(values: Column | str) -> Column:
    """Aggregate: mean of the non-null whole numbers, rounded half up to four places."""
    v = _col(values)
    return ratio(F.sum(v), F.count(v), MEAN_OF_WHOLE)


def mean_money(values: Column | str) -> Column:
    """Aggregate: mean of non-null two-place decimals, rounded half up to six places."""
    v = _col(values)
    return ratio(F.sum(v), F.count(v), MEAN_OF_MONEY, numerator_scale=2)


def mean_rate(values: Column | str) -> Column:
    """Aggregate: plain mean of two-place rates, rounded half up to six places."""
    return mean_money(values)


def money_sum(values: Column | str) -> Column:
    """Aggregate: exact sum of money as decimal(38,2); null when every input is null."""
    return F.sum(_col(values)).cast("decimal(38,2)")


def count_where(predicate: Column) -> Column:
    """Aggregate: rows where the predicate is true (null counts as false); 0 on an empty group."""
    return F.count(F.when(predicate, F.lit(1)))


def is_late(status: Column | str = "delivery_status") -> Column:
    """The shipment arrived late: the status is exactly 'Late delivery'."""
    return _col(status) == F.lit(LATE_DELIVERY)


def is_on_time(status: Column | str = "delivery_status") -> Column:
    """Shipped on schedule: exactly 'Shipping on time'. Early and cancelled shipments are not on time."""
    return _col(status) == F.lit(ON_TIME)


def is_canceled(status: Column | str = "delivery_status") -> Column:
    return _col(status) == F.lit(CANCELED)


def is_complete(status: Column | str = "order_status") -> Column:
    return _col(status) == F.lit(COMPLETE)


def year_month(date: Column | str) -> Column:
    """Calendar month of a date as 'yyyy-MM' text; null for a null date."""
    return F.date_format(_col(date), "yyyy-MM")
