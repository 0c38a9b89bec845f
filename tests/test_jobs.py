"""Stored-table jobs: commits are atomic, reruns converge, a restart after a
stop ends in the same state, and incremental merges equal recomputation."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from carelake.operators import quality
from carelake.plans import build, landing, quarantine, releases
from carelake.sources import catalog
from carelake.sources.raw import RawTables
from tests.compare import assert_same


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_uncommitted_versions_stay_invisible(spark):
    store = catalog.TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    first = store.write("t", spark.range(3), "r1")
    store.commit("r1", [("t", first, 3)])
    store.write("t", spark.range(5), "r2")  # a run that stopped before its commit
    assert store.table("t").count() == 3
    second = store.write("t", spark.range(7), "r3")
    store.commit("r3", [("t", second, 7)])
    assert store.table("t").count() == 7
    assert {r.table_name: r.row_count for r in store.census().collect()} == {"t": 7}


def test_ingest_rerun_gives_identical_tables(spark, odd):
    layer = tempfile.mkdtemp(prefix="raw-")
    first = landing.ingest_raw_tables(spark, odd, layer).collect()
    tables_1 = {t: catalog.TableStore(spark, layer).table(t) for t in landing.RAW_TABLES}
    second = landing.ingest_raw_tables(spark, odd, layer).collect()
    assert first == second
    store = catalog.TableStore(spark, layer)
    for t in landing.RAW_TABLES:
        assert _same(tables_1[t], store.table(t))
        assert _same(store.table(t), spark.read.parquet(f"{odd}/{t}.parquet"))
    census = {r.table_name: r.row_count for r in landing.raw_table_census(spark, layer).collect()}
    assert census == {r.table_name: r.rows_loaded for r in second}


def test_marts_reference_keys_of_the_same_build(spark, odd):
    marts = tempfile.mkdtemp(prefix="marts-")
    counts = {r.model_name: r.row_count for r in build.build_marts(spark, odd, marts).collect()}
    store = catalog.TableStore(spark, marts)
    fact = store.table("fact_claims")
    assert fact.count() == counts["fact_claims"]
    for dim, key in [("dim_members", "member_key"), ("dim_providers", "provider_key"),
                     ("dim_procedures", "procedure_key"), ("dim_diagnoses", "diagnosis_key")]:
        keys = store.table(dim).select(key)
        dangling = fact.where(F.col(key).isNotNull()).select(key).join(keys, key, "left_anti")
        assert dangling.count() == 0, dim
    fcp = store.table("fact_claim_procedures")
    assert fcp.join(fact.select("claim_key"), "claim_key", "left_anti").where(
        F.col("claim_key").isNotNull()).count() == 0
    n = fact.count()
    assert fact.agg(F.min("claim_key"), F.max("claim_key"), F.count_distinct("claim_key")).first() == (1, n, n)
    again = {r.model_name: r.row_count for r in build.build_marts(spark, odd, marts).collect()}
    assert again == counts
    tests = store.table("raw_key_tests")
    assert tests.where(F.col("status") == "FAIL").count() > 0  # the odd tables repeat keys


def test_refresh_fails_after_storing_and_restart_converges(spark, odd):
    root = tempfile.mkdtemp(prefix="refresh-")
    with pytest.raises(quality.QualityCheckFailed) as stopped:
        build.daily_refresh(spark, odd, root, enforce=True)
    verdict = catalog.TableStore(spark, f"{root}/quality").table("verdict").first()
    assert not verdict.passed and verdict.failing == stopped.value.failing
    with pytest.raises(quality.QualityCheckFailed):  # a later job that asks first
        build.require_passed(spark, f"{root}/quality")
    marts = catalog.TableStore(spark, f"{root}/marts").current()
    raw = catalog.TableStore(spark, f"{root}/raw").current()
    assert set(build.MART_ORDER) <= set(marts)
    assert {m[3] for m in marts.values()} == {",".join(sorted({r[2] for r in raw.values()}))}
    # a stop after the next load, before its build: the rerun rebuilds from the newest load
    landing.ingest_raw_tables(spark, odd, f"{root}/raw")
    summary = build.daily_refresh(spark, odd, root)
    counts = {r.table_name: r.row_count for r in summary.collect()}
    assert counts["raw_claims"] == spark.read.parquet(f"{odd}/raw_claims.parquet").count()
    assert counts["fact_claims"] == marts["fact_claims"][1]
    newest_raw = catalog.TableStore(spark, f"{root}/raw").current()
    rebuilt = catalog.TableStore(spark, f"{root}/marts").current()
    assert {m[3] for m in rebuilt.values()} == {",".join(sorted({r[2] for r in newest_raw.values()}))}
    results = catalog.TableStore(spark, f"{root}/quality").table("check_results")
    failing = results.where(F.col("status") == "FAIL")
    verdict = catalog.TableStore(spark, f"{root}/quality").table("verdict").first()
    assert 0 < failing.count() == len(verdict.failing)


def test_quality_report_only_when_checks_pass(spark):
    from carelake.sources.synthetic import generate_raw_tables, write_raw_tables

    raw_dir = tempfile.mkdtemp(prefix="gen-") + "/raw"
    write_raw_tables(generate_raw_tables(spark), raw_dir)
    out = tempfile.mkdtemp(prefix="quality-")
    results = build.run_quality_checks(spark, raw_dir, out)
    assert results.where(F.col("status") == "FAIL").count() == 0
    assert catalog.TableStore(spark, out).table("quality_report").count() == 1
    assert tuple(catalog.TableStore(spark, out).table("verdict").first()) == (True, [])
    build.require_passed(spark, out)


def test_only_checked_marts_are_published(spark, sf001):
    root = tempfile.mkdtemp(prefix="releases-")
    assert_same(releases.publish_checked_marts(spark, sf001, root), sf001, releases.PUBLISH_CHECKED_MARTS_SQL)
    marts = catalog.TableStore(spark, f"{root}/marts").current()
    assert len({marts[m][2] for m in build.MART_ORDER}) == 1
    raw = RawTables.load(spark, sf001)
    failing = releases.publish_if_passed(spark, raw, f"{root}/marts", f"{root}/again")
    assert failing == catalog.TableStore(spark, f"{root}/again").table("verdict").first().failing
    assert catalog.TableStore(spark, f"{root}/marts").current() == marts


def test_quarantine_split_keeps_every_row(spark, odd):
    out = quarantine.quarantine_invalid_claims(spark, odd, tempfile.mkdtemp(prefix="q-"))
    raw = spark.read.parquet(f"{odd}/raw_claims.parquet")
    assert _same(out.drop("reason"), raw)
    assert out.where(F.col("reason").isNotNull()).count() > 0
