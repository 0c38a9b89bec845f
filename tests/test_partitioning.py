"""Results do not depend on how the raw tables are split into files."""

from __future__ import annotations

import tempfile

import pytest

from carelake.plans import reports

RAW = ["raw_providers", "raw_members", "raw_procedures", "raw_diagnoses", "raw_claims"]


@pytest.fixture(scope="module")
def resplit(spark, odd):
    folder = tempfile.mkdtemp(prefix="resplit-")
    for t in RAW:
        spark.read.parquet(f"{odd}/{t}.parquet").repartition(13).write.parquet(f"{folder}/{t}.parquet")
    return folder


@pytest.mark.parametrize("name", [
    "provider_metrics", "care_by_geography", "procedure_cost_analysis", "member_claim_gaps",
    "exact_paid_percentiles_by_plan", "billing_outliers", "duplicate_claim_ids", "claim_surrogate_keys",
    "top_diagnoses_by_cost", "quality_check_results",
])
def test_same_result_from_many_files(spark, odd, resplit, name):
    a = getattr(reports, name)(spark, odd)
    b = getattr(reports, name)(spark, resplit)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
