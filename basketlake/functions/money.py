"""Exact money arithmetic: averages rounded half away from zero without floats.

Spark's decimal ``avg`` rounds to six places before any later ``round``, and
a double average can land on the wrong side of a tie; both change reported
cents. These helpers work on the exact sum and count instead: with ``S`` the
sum in cents and ``n`` the count, the mean rounded once to cents is
``(2|S| + n) div (2n)``, and rounded to tenths of a cent then to cents it is
``(((20|S| + n) div (2n)) + 5) div 10``, with the sign of ``S`` restored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def _div(a: Column, b: Column) -> Column:
    """Integral division (truncating); both operands are non-negative here."""
    return F.call_function("div", a, b)


def _cents(sum_col: Column, scale: int) -> Column:
    """Sum as an integer count of 1/10**scale units, in a wide decimal."""
    return (sum_col * F.lit(10 ** scale)).cast(WIDE)


def _signed(magnitude: Column, sum_col: Column) -> Column:
    return F.when(sum_col < 0, -magnitude).otherwise(magnitude)


def mean_round_half_up(sum_col: Column, count_col: Column, scale: int = 2,
                       out_type: str = "decimal(18,2)") -> Column:
    """Exact mean of a money column, rounded once, half away from zero, to ``scale`` places.

    ``sum_col`` must have at most ``scale`` decimals. NULL when the count is 0.
    """
    s = _cents(sum_col, scale)
    n = count_col.cast(WIDE)
    mag = _div(F.abs(s) * 2 + n, n * 2)
    units = _signed(mag, s)
    return F.when(count_col > 0, (units.cast(WIDE) / F.lit(10 ** scale)).cast(out_type))


def mean_round_twice(sum_col: Column, count_col: Column, out_type: str = "decimal(18,2)") -> Column:
    """Exact mean of a cents column rounded to 3 places, then that value to 2 places.

    Both roundings are half away from zero, so 1.004545 gives 1.005 and then
    1.01. NULL when the count is 0.
    """
    s = _cents(sum_col, 2)
    n = count_col.cast(WIDE)
    tenths = _div(F.abs(s) * 20 + n, n * 2)
    mag = _div(tenths + 5, F.lit(10).cast(WIDE))
    units = _signed(mag, s)
    return F.when(count_col > 0, (units.cast(WIDE) / F.lit(100)).cast(out_type))


def line_amount(quantity: Column | str, price: Column | str) -> Column:
    """quantity * price, exact, NULL when either is NULL."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q.cast("decimal(20,0)") * p
