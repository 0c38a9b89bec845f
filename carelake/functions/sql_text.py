"""Text helpers for the reference SQL that states what each report returns.

The reference queries run on DuckDB over the raw tables and are compared with
the Spark results in the test suite.  DuckDB rounds binary doubles and divides
decimals differently from the rules here, so these helpers spell the rules out
in integer arithmetic: amounts go through their shortest decimal text, and
every mean or rate is an integer ratio rounded half away from zero.
"""

from __future__ import annotations


def dec(x: str, scale: int, precision: int = 18) -> str:
    """Double -> exact decimal rounded half up to ``scale`` places from its shortest text."""
    return (
        f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), {scale}) "
        f"AS DECIMAL({precision},{scale}))"
    )


def cents(x: str) -> str:
    return dec(x, 2)


def half_up(num: str, den: str) -> str:
    """round_half_away_from_zero(num / den) for integral num and den != 0."""
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    sign = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END)"
    return f"({sign} * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"


def ratio2(num: str, den: str) -> str:
    """round_half_up(num / den, 2) as DECIMAL(18,2); NULL when den is 0 or NULL."""
    return (
        f"(CASE WHEN ({den}) <> 0 THEN CAST(CAST({half_up(f'({num}) * 100', den)} "
        f"AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END)"
    )


def pct_money(part: str, whole: str) -> str:
    """100 * part / whole rounded half up to 2 places, for cent amounts."""
    return ratio2(f"CAST(({part}) * 100 AS HUGEINT) * 100", f"CAST(({whole}) * 100 AS HUGEINT)")


def mean_cents(x: str) -> str:
    """Aggregate: exact mean of a cents column rounded half up to cents."""
    return (
        f"(CASE WHEN count({x}) > 0 THEN CAST(CAST("
        f"{half_up(f'CAST(sum({x}) * 100 AS HUGEINT)', f'count({x})')} AS DECIMAL(38,0)) * 0.01 "
        f"AS DECIMAL(18,2)) END)"
    )


def pct(part: str, whole: str) -> str:
    """100 * part / whole rounded half up to 2 places, for counts."""
    return ratio2(f"CAST({part} AS HUGEINT) * 100", whole)
