"""Results do not depend on how a table is stored, how its folder is written, or how large it is."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from carelake.functions import rules
from carelake.operators.distributions import stratified_claim_sample
from carelake.operators.network import shared_member_provider_components
from carelake.plans import landing, reports
from carelake.sources.raw import read_raw


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_landing_accepts_any_form_of_address(spark, sf0001, tmp_path):
    plain = landing.audit_landing_files(spark, sf0001)
    assert same(plain, landing.audit_landing_files(spark, f"file://{sf0001}"))
    assert same(landing.declared_table_census(spark, sf0001), landing.declared_table_census(spark, f"file://{sf0001}"))
    spark.range(3).write.parquet(str(tmp_path / "extra.parquet"))
    assert [tuple(r) for r in landing.raw_table_census(spark, str(tmp_path)).collect()] == [("extra", 3)]


def test_sample_is_the_same_for_other_splits(spark, sf001):
    sample = reports.stratified_claim_sample(spark, sf001)
    rows = sorted(map(str, sample.collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        again = stratified_claim_sample(read_raw(spark, sf001, "raw_claims"))
        assert rows == sorted(map(str, again.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_a_chain_of_providers_is_one_component(spark):
    links = spark.range(130).select(F.explode(F.array("id", F.col("id") + 1)).alias("p"), "id")
    claims = links.select(F.format_string("PRV%05d", "p").alias("provider_id"), F.format_string("MBR%05d", "id").alias("member_id"))
    found = shared_member_provider_components(claims).select("component", "component_size").distinct().collect()
    assert [tuple(r) for r in found] == [("PRV00000", 131)]


def test_large_rates_are_rounded_once(spark):
    amounts = spark.createDataFrame([(500_049_999.999999, 1e9), (500_050_000.0, 1e9), (5.0, 10.0)], "allowed_amount double, billed_amount double")
    rate = rules.approval_rate_pct("allowed_amount", "billed_amount")
    got = [r[0] for r in rules.with_micro_units(amounts).select(rate).collect()]
    assert got == [Decimal("50.00"), Decimal("50.01"), Decimal("50.00")]
