"""Quality checks and integrity reports match their reference SQL; the check
gate fails on FAIL rows and passes WARN rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelake.operators import integrity, quality
from carelake.plans import reports
from tests.compare import assert_same

CHECKS = {k: v for k, v in quality.CHECK_SQL.items() if k != "run_quality_checks"}


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_checks_odd(spark, odd, name):
    assert_same(getattr(reports, name)(spark, odd), odd, CHECKS[name])


def test_check_suite_matches(spark, odd):
    assert_same(reports.quality_check_results(spark, odd), odd, quality.CHECK_SQL["run_quality_checks"])


@pytest.mark.parametrize("name", sorted(integrity.INTEGRITY_SQL))
def test_integrity_odd(spark, odd, name):
    df = reports.quarantine_reasons(spark, odd) if name == "quarantine_invalid_claims" else getattr(reports, name)(spark, odd)
    assert_same(df, odd, integrity.INTEGRITY_SQL[name])


def test_every_failure_is_named(spark):
    rows = [
        ("row_count", "raw_providers", None, 49, 50, "FAIL"),
        ("overpaid", "raw_claims", None, 3, 0, "WARN"),
        ("orphan_members", "raw_claims", "member_id", 2, 0, "FAIL"),
    ]
    df = spark.createDataFrame(rows, quality.CHECK_COLUMNS)
    assert quality.failing_checks(df) == ["orphan_members on raw_claims.member_id", "row_count on raw_providers"]
    assert quality.failing_checks(df.where(F.col("status") != "FAIL")) == []


def test_row_count_threshold_edges(spark):
    def providers(n):
        return spark.range(n).select(F.col("id").cast("string").alias("provider_id"))

    tables = {"raw_providers": providers(49)}
    r = quality.check_row_counts(tables, {"raw_providers": 50}).first()
    assert (r.observed, r.status) == (49, "FAIL")
    tables = {"raw_providers": providers(50)}
    assert quality.check_row_counts(tables, {"raw_providers": 50}).first().status == "PASS"


def test_keys_unique_counts_values_not_rows(spark):
    keys = ["a", "a", "a", "b", None, None]
    df = spark.createDataFrame([(k,) for k in keys], "provider_id string")
    empty = spark.createDataFrame([], "x string")
    tables = {t: empty.withColumnRenamed("x", k) for t, k in quality.RAW_KEYS.items()}
    tables["raw_providers"] = df
    rows = {r.table_name: r.observed for r in quality.check_keys_unique(tables).collect()}
    assert rows["raw_providers"] == 1


def test_quality_report_empty_table(spark):
    from carelake.sources.schemas import RAW_CLAIMS

    r = quality.quality_report(spark.createDataFrame([], RAW_CLAIMS)).first()
    assert r.total_claims == 0 and r.total_billed is None and r.approval_rate is None
