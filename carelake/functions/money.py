"""Exact money arithmetic.

Raw amounts are binary doubles.  They are rounded half up to cents from the
double's shortest decimal form (so 1.005 becomes 1.01, as a person reading the
number expects) and carried as decimals from then on, so sums never depend on
the order in which partitions are added and thresholds compare exactly.

Means and rates are computed as exact integer ratios rounded half up (away from
zero), never through a decimal or double division that would round twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(28, 2)
RATE = T.DecimalType(18, 2)
_INT = T.DecimalType(38, 0)
_CENT = Decimal("0.01")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(c: Column | str) -> Column:
    """Round a double half up to cents from its shortest decimal form; decimal(18,2).

    NaN and infinities are not amounts and become NULL.
    """
    return F.round(col_of(c), 2).try_cast(MONEY)


def to_micros(c: Column | str) -> Column:
    """Round a double half up to 6 decimals, as an exact decimal(24,6)."""
    return F.round(col_of(c), 6).try_cast(T.DecimalType(24, 6))


def half_up_div(num: Column, den: Column) -> Column:
    """Integer quotient num / den rounded half away from zero, for integral
    inputs and den != 0, computed exactly in decimal(38,0)."""
    n = num.cast(_INT)
    d = den.cast(_INT)
    a = F.abs(n) * F.lit(2).cast(_INT) + F.abs(d)
    b = F.abs(d) * F.lit(2).cast(_INT)
    q = ((a - F.pmod(a, b)) / b).cast(_INT)
    return F.when((n < 0) != (d < 0), -q).otherwise(q)


def scaled_ratio(num: Column, den: Column, scale: int = 2) -> Column:
    """round_half_up(num / den, scale) as decimal(18, scale).

    ``num`` and ``den`` must be integral; NULL when ``den`` is 0 or NULL.
    """
    q = half_up_div(num.cast(_INT) * F.lit(10**scale).cast(_INT), den)
    unit = Decimal(1).scaleb(-scale)
    return F.when(den != 0, (q * F.lit(unit)).cast(T.DecimalType(18, scale)))


def cents_sum_mean(total: Column, count: Column) -> Column:
    """Exact mean of cent values, given their decimal(_,2) sum and count,
    rounded half up to cents; NULL when count is 0."""
    return scaled_ratio(total * F.lit(100), count, 0) * F.lit(_CENT)


def mean_money(c: Column | str) -> Column:
    """Aggregate: exact mean of a decimal(_,2) column's non-NULL values,
    rounded half up to cents, decimal(18,2); NULL if there are none."""
    c = col_of(c)
    return cents_sum_mean(F.sum(c), F.count(c)).cast(RATE)


def mean_int(c: Column | str) -> Column:
    """Aggregate: exact mean of an integer column's non-NULL values rounded
    half up to 2 places, decimal(18,2)."""
    c = col_of(c)
    return scaled_ratio(F.sum(c.cast("long")), F.count(c), 2)


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half up to 2 places, for integral counts."""
    return scaled_ratio(part * F.lit(100), whole, 2)


def pct_money(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half up to 2 places, for decimal(_,2) amounts;
    NULL when ``whole`` is 0."""
    num = (part * F.lit(100)).cast(_INT)
    den = (whole * F.lit(100)).cast(_INT)
    return scaled_ratio(num * F.lit(100), den, 2)
