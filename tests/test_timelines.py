"""Timeline and distribution reports match their reference SQL; sketches meet
their error bounds against exact brute-force answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from carelake.operators import distributions
from carelake.plans import reports
from tests.compare import assert_same, duckdb_rows


@pytest.mark.parametrize("name", sorted(distributions.DISTRIBUTION_SQL))
def test_distributions_odd(spark, odd, name):
    assert_same(getattr(reports, name)(spark, odd), odd, distributions.DISTRIBUTION_SQL[name])


def test_approx_distinct_within_bound(spark, sf001):
    est = {r.provider_id: r.est_members for r in reports.approx_distinct_members_per_provider(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, """SELECT provider_id, count(DISTINCT member_id) FROM raw_claims
        WHERE provider_id IS NOT NULL AND member_id IS NOT NULL GROUP BY provider_id""")
    exact = dict(rows)
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert est[k] >= 1 and abs(est[k] - v) <= max(2, 0.1 * v), (k, est[k], v)


def test_approx_quantiles_within_rank_bound(spark, odd):
    got = {r.procedure_id: r for r in reports.approx_paid_quantiles_by_procedure(spark, odd).collect()}
    staged = reports.stg_claims(spark, odd).where(
        F.col("procedure_id").isNotNull() & F.col("paid_amount").isNotNull()
    ).select("procedure_id", "paid_amount").collect()
    by_proc = {}
    for r in staged:
        by_proc.setdefault(r.procedure_id, []).append(r.paid_amount)
    assert set(got) == set(by_proc)
    for pid, vals in by_proc.items():
        vals.sort()
        n = len(vals)
        assert got[pid].claims == n
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, got[pid].p50), (0.9, got[pid].p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= slack + 1, (pid, q, v)


def test_heavy_providers_exact_set(spark, sf001):
    got = {r.provider_id: r.est_claims for r in reports.approx_heavy_providers(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, "SELECT provider_id, count(*) FROM raw_claims GROUP BY provider_id")
    n = sum(c for _, c in rows)
    for pid, c in rows:
        if pid is not None and c >= 0.01 * n:
            assert got[pid] == c
        if pid in got:
            assert c >= 0.009 * n


def test_stratified_sample_bounds(spark, sf001):
    sample = reports.stratified_claim_sample(spark, sf001)
    again = reports.stratified_claim_sample(spark, sf001)
    assert sample.exceptAll(again).count() == 0
    strat = distributions.claim_stratum(F.col("claim_status"))
    have = dict(reports.stg_claims(spark, sf001).groupBy(strat.alias("s")).count().collect())
    got = dict(sample.groupBy(strat.alias("s")).count().collect())
    raw = spark.read.parquet(f"{sf001}/raw_claims.parquet")
    assert sample.exceptAll(raw).count() == 0
    for s, n in have.items():
        k = got.get(s, 0)
        assert k <= n and abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1, (s, k, n)


def test_provider_peer_outliers_odd(spark, odd):
    assert_same(reports.provider_peer_outliers(spark, odd), odd, distributions.PROVIDER_PEER_OUTLIERS_SQL)
