"""Business rules of the warehouse as column expressions.

Every ladder takes the first matching branch, and a NULL input falls through
to the last label (an unknown age is 'Senior', an unknown amount 'Low Cost').
Money thresholds are compared as exact decimals, never as doubles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.money import MONEY, col_of, to_micros, scaled_ratio


def trim_spaces(c: Column | str) -> Column:
    """Trim leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(col_of(c), F.lit(" "))


def age(date_of_birth: Column | str, as_of: str) -> Column:
    """Age in calendar years: counts year boundaries, not birthdays."""
    return F.year(F.lit(as_of).cast("date")) - F.year(col_of(date_of_birth))


def days_to_submit(service_date: Column | str, submitted_date: Column | str) -> Column:
    """Days from service to submission; negative when filed before service."""
    return F.datediff(col_of(submitted_date), col_of(service_date))


def status_is(status: Column | str, value: str) -> Column:
    """True only when the status equals ``value`` exactly; NULL gives false."""
    return col_of(status).eqNullSafe(F.lit(value))


def micro_units(c: Column | str) -> Column:
    """A double rounded half up to 6 decimals (from its shortest decimal form),
    as whole micro-units in a long; NULL beyond the long range."""
    return F.round(F.round(col_of(c), 6) * F.lit(1e6)).try_cast("long")


_WHOLE = T.DecimalType(30, 0)

# Largest micro-unit amount (about $460M) for which 2 * |allowed| * 10**4 still fits a long.
_MICRO_LIMIT = 460_000_000_000_000


def is_small_micros(a: Column, b: Column) -> Column:
    return (F.abs(a) <= F.lit(_MICRO_LIMIT)) & (F.abs(b) <= F.lit(_MICRO_LIMIT))


def approval_rate_small(allowed_micros: str, billed_micros: str) -> Column:
    """allowed / billed * 100 rounded half up to 2 places, exactly, from two
    named long columns of micro-units: the rate in hundredths is
    (2 * |a| * 10**4 + b) div (2 * b), with a's sign.  NULL unless both
    amounts are within about $460M and billed is positive."""
    a, b = allowed_micros, billed_micros
    q = F.expr(f"(2 * abs({a}) * 10000 + {b}) div (2 * {b})")
    q = F.when(F.col(a) < 0, -q).otherwise(q)
    rate = (q.cast(T.DecimalType(18, 0)) * F.lit(Decimal("0.01"))).cast(MONEY)
    return F.when(is_small_micros(F.col(a), F.col(b)) & (F.col(b) > 0), rate)


def approval_rate_large(allowed: Column | str, billed: Column | str) -> Column:
    """The rate for amounts beyond the long range of ``approval_rate_small``:
    the same exact ratio of whole micro-units, in decimals.
    NULL unless billed rounds to a positive number of micro-units."""
    a = to_micros(allowed) * F.lit(1_000_000)
    b = to_micros(billed) * F.lit(1_000_000)
    return F.when(b > 0, scaled_ratio(a.cast(_WHOLE) * F.lit(100), b.cast(_WHOLE)).cast(MONEY))


def approval_rate_pct(allowed: Column | str, billed: Column | str) -> Column:
    """Per-claim approval rate: allowed / billed * 100 rounded half up to 2
    places, from the raw amounts rounded half up to 6 decimals (not the cent
    values).  0 when billed so rounded is 0, negative or NULL; otherwise NULL when allowed is NULL.

    The exact path needs the micro-unit amounts as named columns, so this
    expression is for frames that carry ``_allowed_micros`` and
    ``_billed_micros`` (see ``with_micro_units``).
    """
    a, b = F.col("_allowed_micros"), F.col("_billed_micros")
    large = F.when(~is_small_micros(a, b) | a.isNull() | b.isNull(), approval_rate_large(allowed, billed))
    return approval_rate_combine(approval_rate_small("_allowed_micros", "_billed_micros"), large, billed)


def with_micro_units(df, allowed: str = "allowed_amount", billed: str = "billed_amount"):
    """Add the micro-unit amounts the approval rate reads."""
    return df.select(
        "*", micro_units(allowed).alias("_allowed_micros"), micro_units(billed).alias("_billed_micros")
    )


def approval_rate_combine(small: Column, large: Column, billed: Column | str) -> Column:
    """The rate from whichever path applies; 0 when billed is not at least half a micro-unit.

    ``large`` is read twice on purpose: Catalyst then keeps the projection that
    computes it apart from this one instead of inlining the bulky decimal code
    into the hot projection, whose generated method would grow past the size
    the JIT compiles.
    """
    rate = F.when(large.isNotNull(), large).otherwise(small)
    positive = F.coalesce(F.col("_billed_micros") > 0, col_of(billed) > 0)
    return F.when(positive, rate).otherwise(F.lit(Decimal("0.00"))).cast(MONEY)


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; NULL if either is NULL."""
    return F.concat(col_of(first), F.lit(" "), col_of(last))


def age_group(age_col: Column | str) -> Column:
    a = col_of(age_col)
    return (
        F.when(a < 18, "Child")
        .when(a < 35, "Young Adult")
        .when(a < 65, "Adult")
        .otherwise("Senior")
    )


def utilization_segment(total_claims: Column | str) -> Column:
    n = col_of(total_claims)
    return (
        F.when(n >= 10, "High Utilizer")
        .when(n >= 5, "Medium Utilizer")
        .when(n > 0, "Low Utilizer")
        .otherwise("No Activity")
    )


def _dec(v: str) -> Column:
    return F.lit(Decimal(v))


def provider_tier(total_paid: Column | str) -> Column:
    """Money-based tier; a provider with only denied claims is 'No Activity'."""
    p = col_of(total_paid)
    return (
        F.when(p >= _dec("100000"), "Top Provider")
        .when(p >= _dec("50000"), "High Volume")
        .when(p >= _dec("10000"), "Medium Volume")
        .when(p > _dec("0"), "Low Volume")
        .otherwise("No Activity")
    )


def cost_tier(amount: Column | str) -> Column:
    """Cost tier of a standard cost; the same ladder sizes a claim's billed amount."""
    c = col_of(amount)
    return (
        F.when(c >= _dec("10000"), "High Cost")
        .when(c >= _dec("1000"), "Medium Cost")
        .when(c >= _dec("100"), "Standard Cost")
        .otherwise("Low Cost")
    )


claim_size = cost_tier


def submission_speed(days: Column | str) -> Column:
    d = col_of(days)
    return (
        F.when(d <= 7, "Fast")
        .when(d <= 14, "Normal")
        .when(d <= 30, "Slow")
        .otherwise("Very Slow")
    )


def write_off_amount(billed: Column | str, paid: Column | str) -> Column:
    """Billed minus paid, so it includes the patient's share; decimal(19,2)."""
    return (col_of(billed) - col_of(paid)).cast(T.DecimalType(19, 2))


def cost_variance(billed: Column | str, standard_cost: Column | str) -> Column:
    return (col_of(billed) - col_of(standard_cost)).cast(T.DecimalType(19, 2))


def cost_variance_category(billed: Column | str, standard_cost: Column | str) -> Column:
    b, c = col_of(billed), col_of(standard_cost)
    return (
        F.when(b > c * _dec("1.5"), "Above Standard")
        .when(b < c * _dec("0.8"), "Below Standard")
        .otherwise("Within Range")
    )
