"""Provider network: components and ranks equal brute-force answers computed
from the explicit provider-pair graph; claim keys equal a plain row number."""

from __future__ import annotations

import numpy as np

from carelake.operators import network
from carelake.operators.keys import CLAIM_SURROGATE_KEYS_SQL
from carelake.plans import reports
from tests.compare import assert_same, duckdb_rows


def _pairs(raw_dir):
    _, rows = duckdb_rows(raw_dir, """SELECT DISTINCT member_id, provider_id FROM raw_claims
        WHERE member_id IS NOT NULL AND provider_id IS NOT NULL""")
    _, provs = duckdb_rows(raw_dir, "SELECT DISTINCT provider_id FROM raw_claims WHERE provider_id IS NOT NULL")
    by_member = {}
    for m, p in rows:
        by_member.setdefault(m, set()).add(p)
    return sorted(p for (p,) in provs), by_member


def test_components_match_union_find(spark, sf0001):
    providers, by_member = _pairs(sf0001)
    parent = {p: p for p in providers}

    def find(p):
        while parent[p] != p:
            parent[p] = parent[parent[p]]
            p = parent[p]
        return p

    for ps in by_member.values():
        ps = sorted(ps)
        for q in ps[1:]:
            a, b = find(ps[0]), find(q)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for p in providers:
        groups.setdefault(find(p), []).append(p)
    expected = {p: (min(g, key=lambda s: s.encode()), len(g)) for g in groups.values() for p in g}
    got = {r.provider_id: (r.component, r.component_size)
           for r in reports.shared_member_provider_components(spark, sf0001).collect()}
    assert got == expected


def test_rank_matches_dense_power_iteration(spark, sf0001):
    providers, by_member = _pairs(sf0001)
    idx = {p: i for i, p in enumerate(providers)}
    n = len(providers)
    w = np.zeros((n, n))
    for ps in by_member.values():
        for a in ps:
            for b in ps:
                if a != b:
                    w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        for u in range(n):
            if out[u] > 0:
                flow += rank[u] * w[u] / out[u]
        dangling = rank[out == 0].sum()
        new = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(new - rank).max() < 1e-15:
            rank = new
            break
        rank = new
    got = {r.provider_id: r.network_rank for r in reports.provider_network_rank(spark, sf0001).collect()}
    assert set(got) == set(providers)
    for p in providers:
        assert abs(got[p] - rank[idx[p]]) <= 1e-4 * rank[idx[p]], p
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_rank_of_a_long_chain_takes_few_rounds(spark, monkeypatch):
    """Rank moves slowly along a chain of providers, where each member links two neighbours."""
    n = 60
    claims = [(f"M{i:02}", f"P{i + j:02}") for i in range(n - 1) for j in (0, 1)] + [("M99", "P98"), (None, "P99")]
    stored = []
    keep = network._stored
    monkeypatch.setattr(network, "_stored", lambda df, folder, name: stored.append(name) or keep(df, folder, name))
    got = {r.provider_id: r.network_rank for r in network.provider_network_rank(spark.createDataFrame(claims, "member_id string, provider_id string")).collect()}
    w = np.zeros((n + 2, n + 2))
    for i in range(n - 1):
        w[i, i + 1] = w[i + 1, i] = 1
    flow = np.where(w.sum(axis=0) > 0, w / np.maximum(w.sum(axis=0), 1), 1 / (n + 2))
    due = np.linalg.solve(np.eye(n + 2) - 0.85 * flow, np.full(n + 2, 0.15 / (n + 2)))
    names = [f"P{i:02}" for i in range(n)] + ["P98", "P99"]
    assert len(got) == n + 2
    assert all(abs(got[p] - due[i]) <= 1e-4 * due[i] for i, p in enumerate(names))
    assert sum(name.startswith("rank-") for name in stored) <= 25


def test_claim_keys_gap_free_in_byte_order(spark, odd):
    assert_same(reports.claim_surrogate_keys(spark, odd), odd, CLAIM_SURROGATE_KEYS_SQL)


def test_components_match_reference_sql(spark, odd):
    from carelake.operators.network import SHARED_MEMBER_PROVIDER_COMPONENTS_SQL

    assert_same(reports.shared_member_provider_components(spark, odd), odd, SHARED_MEMBER_PROVIDER_COMPONENTS_SQL)
