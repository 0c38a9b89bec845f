"""The generator is repeatable, independent of partitioning, and produces the
declared formats and domains."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelake.operators import quality
from carelake.sources import synthetic
from carelake.sources.schemas import PLAN_TYPES, RAW_SCHEMAS, SPECIALTIES, VALID_STATUSES


def test_same_rows_under_any_partitioning(spark):
    a = synthetic.generate_raw_tables(spark, {"raw_claims": 3000})
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    try:
        b = synthetic.generate_raw_tables(spark, {"raw_claims": 3000})
        for name in a:
            assert a[name].exceptAll(b[name]).count() == 0, name
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


def test_schemas_ids_and_domains(spark):
    t = synthetic.generate_raw_tables(spark, {"raw_claims": 4000})
    for name, df in t.items():
        assert [f.name for f in df.schema.fields] == [f.name for f in RAW_SCHEMAS[name].fields]
    claims = t["raw_claims"]
    assert claims.where(~F.col("claim_id").rlike(r"^CLM\d{7}$")).count() == 0
    assert claims.where(~F.col("claim_status").isin(*VALID_STATUSES)).count() == 0
    denied = claims.where(F.col("claim_status") == "Denied")
    assert denied.where((F.col("paid_amount") != 0) | (F.col("allowed_amount") != 0)).count() == 0
    assert t["raw_providers"].where(~F.col("specialty").isin(*SPECIALTIES)).count() == 0
    assert t["raw_members"].where(~F.col("plan_type").isin(*PLAN_TYPES)).count() == 0
    assert t["raw_providers"].where(~F.col("npi_number").rlike(r"^\d{10}$")).count() == 0
    share = denied.count() / claims.count()
    assert 0.07 < share < 0.13


def test_default_output_passes_the_checks(spark):
    results = quality.quality_suite(synthetic.generate_raw_tables(spark))
    assert results.where(F.col("status") == "FAIL").count() == 0
