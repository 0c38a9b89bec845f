"""Staging views, dimensions and facts equal the reference SQL row for row,
apart from the load timestamp and the numbering of tied rows; keys are gap-free
and follow id order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelake.operators.warehouse import Warehouse
from carelake.operators.warehouse_sql import WAREHOUSE_SQL_CTES
from tests.compare import assert_same


@pytest.fixture(scope="module")
def wh(spark, odd):
    return Warehouse.from_folder(spark, odd)


@pytest.mark.parametrize("view", ["stg_providers", "stg_members", "stg_procedures", "stg_diagnoses", "stg_claims"])
def test_staging_views(wh, odd, view):
    df = getattr(wh, view).drop("loaded_at")
    assert_same(df, odd, WAREHOUSE_SQL_CTES + f"SELECT {', '.join(df.columns)} FROM {view}")


@pytest.mark.parametrize(
    "dim,rows,key,ident",
    [
        ("dim_providers", "provider_rows", "provider_key", "provider_id"),
        ("dim_members", "member_rows", "member_key", "member_id"),
        ("dim_procedures", "procedure_rows", "procedure_key", "procedure_id"),
        ("dim_diagnoses", "diagnosis_rows", "diagnosis_key", "diagnosis_id"),
    ],
)
def test_dimensions(wh, odd, dim, rows, key, ident):
    df = getattr(wh, dim)
    body = df.drop(key, "loaded_at")
    assert_same(body, odd, WAREHOUSE_SQL_CTES + f"SELECT {', '.join(body.columns)} FROM {rows}")
    got = [(r[key], r[ident]) for r in df.select(key, ident).collect()]
    n = len(got)
    assert sorted(k for k, _ in got) == list(range(1, n + 1))
    ids = [i for _, i in sorted(got)]
    present = [i for i in ids if i is not None]
    assert present == sorted(present, key=lambda s: s.encode())
    assert all(i is None for i in ids[len(present):])


def test_fact_claims(wh, odd):
    fact = wh.fact_claims
    keys = ["claim_key", "member_key", "provider_key", "procedure_key", "diagnosis_key"]
    body = fact.drop(*keys, "loaded_at")
    assert_same(body, odd, WAREHOUSE_SQL_CTES + f"SELECT {', '.join(body.columns)} FROM fact_rows")
    found = fact.select(
        *[F.col(k).isNotNull().cast("int").alias(k) for k in keys[1:]]
    ).groupBy(*keys[1:]).count()
    expected = WAREHOUSE_SQL_CTES + """SELECT CAST(has_member AS INT) AS member_key, CAST(has_provider AS INT) AS provider_key,
        CAST(has_procedure AS INT) AS procedure_key, CAST(has_diagnosis AS INT) AS diagnosis_key, count(*) AS count
        FROM fact_rows GROUP BY 1, 2, 3, 4"""
    assert_same(found, odd, expected)
    n = fact.count()
    assert fact.agg(F.min("claim_key"), F.max("claim_key"), F.count_distinct("claim_key")).first() == (1, n, n)
    ordered = [r.claim_id for r in fact.orderBy("claim_key").select("claim_id").collect()]
    present = [i for i in ordered if i is not None]
    assert present == sorted(present, key=lambda s: s.encode())


def test_fact_claim_procedures(wh, odd):
    fcp = wh.fact_claim_procedures
    keys = ["claim_procedure_key", "claim_key", "member_key", "provider_key", "procedure_key", "service_date_key"]
    body = fcp.drop(*keys, "loaded_at")
    assert_same(body, odd, WAREHOUSE_SQL_CTES + f"SELECT {', '.join(body.columns)} FROM claim_procedure_rows")
    n = fcp.count()
    assert fcp.agg(F.min("claim_procedure_key"), F.max("claim_procedure_key"),
                   F.count_distinct("claim_procedure_key")).first() == (1, n, n)
    fact_keys = wh.fact_claims.select("claim_key")
    assert fcp.where(F.col("claim_key").isNotNull()).join(fact_keys, "claim_key", "left_anti").count() == 0
