"""Exact ratio rounding agrees with Python's Decimal half-up rounding."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from carelake.functions import rules
from carelake.functions.money import scaled_ratio


def _expected(num: int, den: int, scale: int) -> Decimal:
    """Half-up rounding of num / den to ``scale`` places, in exact integer arithmetic."""
    n = num * 10**scale
    q, r = divmod(abs(n), den)
    if 2 * r >= den:
        q += 1
    q = -q if n < 0 else q
    return Decimal(q).scaleb(-scale)


def test_scaled_ratio_matches_decimal(spark):
    rnd = random.Random(7)
    rows = []
    for _ in range(3000):
        den = rnd.choice([1, 2, 3, 7, 8, 10, 16, 40, 99, 1000, rnd.randint(1, 10**9)])
        num = rnd.randint(-(10**12), 10**12)
        if rnd.random() < 0.3:
            num = den * rnd.randint(-1000, 1000) + den // 2  # exact halves
        rows.append((num, den))
    df = spark.createDataFrame(rows, "n long, d long")
    got = df.select("n", "d", scaled_ratio(F.col("n"), F.col("d"), 2).alias("r")).collect()
    for r in got:
        assert r.r == _expected(r.n, r.d, 2), (r.n, r.d, r.r)


def test_approval_rate_matches_decimal(spark):
    rnd = random.Random(11)
    rows = []
    for _ in range(2000):
        billed = round(rnd.uniform(0.01, 50000), rnd.choice([2, 2, 2, 6, 9]))
        allowed = round(billed * rnd.uniform(0, 1.2), rnd.choice([2, 2, 6]))
        rows.append((allowed, billed))
    df = rules.with_micro_units(spark.createDataFrame(rows, "a double, b double"), "a", "b")
    got = df.select("a", "b", rules.approval_rate_pct("a", "b").alias("r")).collect()
    for r in got:
        a6 = Decimal(repr(r.a)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
        b6 = Decimal(repr(r.b)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
        want = (a6 * 100 / b6).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if b6 > 0 else Decimal(0)
        assert r.r == want, (r.a, r.b, r.r, want)
