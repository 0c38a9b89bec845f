"""Threshold and NULL edge cases of the business rules, keys, facts and landing files."""

from __future__ import annotations

import datetime
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carelake.functions import rules
from carelake.functions.money import to_cents
from carelake.operators import dims, facts, staging
from carelake.operators.keys import dim_dates, with_surrogate_key
from carelake.plans import landing as landing_jobs
from carelake.session import run_timestamp
from carelake.sources import catalog, landing
from carelake.sources.schemas import RAW_CLAIMS, RAW_DIAGNOSES, RAW_MEMBERS, RAW_PROCEDURES, RAW_PROVIDERS


def col_values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_age_counts_year_boundaries(spark):
    df = spark.createDataFrame([(datetime.date(2008, 12, 31),)], "dob date")
    assert col_values(df, rules.age("dob", "2026-01-01")) == [18]


def test_status_flags_are_exact(spark):
    df = spark.createDataFrame([("Paid",), ("paid",), ("Paid ",), (None,)], "s string")
    assert col_values(df, rules.status_is("s", "Paid")) == [True, False, False, False]


@pytest.mark.parametrize(
    "allowed,billed,expected",
    [
        (50.0, 200.0, Decimal("25.00")),
        (1.0, 3.0, Decimal("33.33")),
        (5.0, 0.0, Decimal("0.00")),
        (5.0, -1.0, Decimal("0.00")),
        (5.0, None, Decimal("0.00")),
        (None, 10.0, None),
        (0.004, 0.008, Decimal("50.00")),
        (2.0, 3.0, Decimal("66.67")),
        (200000.0, 300000.0, Decimal("66.67")),
        (1.0, 8.0, Decimal("12.50")),
        (-1.0, 8.0, Decimal("-12.50")),
        (12345678.9, 98765432.1, Decimal("12.50")),
        (4e9, 6e9, Decimal("66.67")),
        (1.0, 3e9, Decimal("0.00")),
        (0.0000001, 0.0000002, Decimal("0.00")),
        (None, 0.0000002, Decimal("0.00")),
        (0.000001, 0.0000005, Decimal("100.00")),
    ],
)
def test_approval_rate(spark, allowed, billed, expected):
    df = rules.with_micro_units(spark.createDataFrame([(allowed, billed)], "a double, b double"), "a", "b")
    assert col_values(df, rules.approval_rate_pct("a", "b")) == [expected]
    staged = staging.stg_claims(
        spark.createDataFrame(
            [(None, None, None, None, None, None, None, "Paid", billed, allowed, None, None)], RAW_CLAIMS
        )
    )
    assert col_values(staged, "approval_rate_pct") == [expected]


def test_cents_round_half_up_from_shortest_text(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (99.996,), (-1.005,), (None,)], "x double")
    assert col_values(df, to_cents("x")) == [
        Decimal("1.01"), Decimal("2.68"), Decimal("100.00"), Decimal("-1.01"), None,
    ]


def test_full_name_null_if_either_missing(spark):
    df = spark.createDataFrame([("Ana", "Li"), ("Ana", None)], "f string, l string")
    assert col_values(df, rules.full_name("f", "l")) == ["Ana Li", None]


def test_ladders(spark):
    ages = spark.createDataFrame([(a,) for a in [17, 18, 34, 35, 64, 65, None]], "a int")
    assert col_values(ages, rules.age_group("a")) == [
        "Child", "Young Adult", "Young Adult", "Adult", "Adult", "Senior", "Senior"]
    n = spark.createDataFrame([(x,) for x in [0, 1, 4, 5, 9, 10]], "n long")
    assert col_values(n, rules.utilization_segment("n")) == [
        "No Activity", "Low Utilizer", "Low Utilizer", "Medium Utilizer", "Medium Utilizer", "High Utilizer"]
    paid = spark.createDataFrame(
        [(Decimal(x),) for x in ["0", "0.01", "9999.99", "10000", "50000", "99999.99", "100000"]], "p decimal(28,2)"
    )
    assert col_values(paid, rules.provider_tier("p")) == [
        "No Activity", "Low Volume", "Low Volume", "Medium Volume", "High Volume", "High Volume", "Top Provider"]
    cost = spark.createDataFrame(
        [(None,)] + [(Decimal(x),) for x in ["99.99", "100", "999.99", "1000", "10000"]], "c decimal(18,2)"
    )
    assert col_values(cost, rules.cost_tier("c")) == [
        "Low Cost", "Low Cost", "Standard Cost", "Standard Cost", "Medium Cost", "High Cost"]
    days = spark.createDataFrame([(d,) for d in [-1, 7, 8, 14, 15, 30, 31, None]], "d int")
    assert col_values(days, rules.submission_speed("d")) == [
        "Fast", "Fast", "Normal", "Normal", "Slow", "Slow", "Very Slow", "Very Slow"]


def test_cost_variance_category_exact_decimals(spark):
    rows = [("79.99", "100"), ("80", "100"), ("150", "100"), ("150.01", "100"), ("150.15", "100.10")]
    df = spark.createDataFrame([(Decimal(b), Decimal(c)) for b, c in rows], "b decimal(18,2), c decimal(18,2)")
    assert col_values(df, rules.cost_variance_category("b", "c")) == [
        "Below Standard", "Within Range", "Within Range", "Above Standard", "Within Range"]


def test_rounded_cost_tier(spark):
    raw = spark.createDataFrame([("P1", "1", " x ", "Lab", 99.996)], RAW_PROCEDURES)
    staged = staging.stg_procedures(raw)
    r = staged.select("standard_cost", rules.cost_tier("standard_cost").alias("t"), "procedure_name").first()
    assert (r.standard_cost, r.t, r.procedure_name) == (Decimal("100.00"), "Standard Cost", "x")


def test_surrogate_key_byte_order_nulls_last(spark):
    df = spark.createDataFrame([("PRV99999",), (None,), ("PRV100000",)], "provider_id string")
    got = dict((r.provider_id, r.k) for r in with_surrogate_key(df, ["provider_id"], "k").collect())
    assert got == {"PRV100000": 1, "PRV99999": 2, None: 3}


def test_surrogate_key_gap_free_with_hot_key(spark):
    n = 30_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT"))
        .when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise(F.format_string("K%06d", F.col("id"))).alias("k"),
        F.col("id"),
    ).repartition(7)
    keyed = with_surrogate_key(df, ["k"], "key").collect()
    keys = sorted(r.key for r in keyed)
    assert keys == list(range(1, n + 1))
    by_key = sorted(keyed, key=lambda r: r.key)
    ids = [r.k for r in by_key]
    non_null = [x for x in ids if x is not None]
    assert non_null == sorted(non_null, key=lambda s: s.encode())
    assert all(x is None for x in ids[len(non_null):])


def test_surrogate_key_with_a_third_identical_copies(spark):
    n = 30_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("SAME")).otherwise(F.format_string("K%06d", F.col("id"))).alias("k"),
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("v"),
    ).repartition(5)
    keyed = with_surrogate_key(df, ["k"], "key")
    rows = keyed.collect()
    assert sorted(r.key for r in rows) == list(range(1, n + 1))
    ordered = [r.k for r in sorted(rows, key=lambda r: r.key)]
    assert ordered == sorted(ordered)
    assert keyed.drop("key").exceptAll(df).count() == 0 and df.exceptAll(keyed.drop("key")).count() == 0


def test_calendar_row(spark):
    d = dim_dates(spark, "2020-01-01", "2020-01-10").where(F.col("date") == "2020-01-05").first()
    assert (d.date_key, d.day_of_week, d.month_name, d.day_name, d.quarter_name, d.is_weekend) == (
        20200105, 0, "Jan", "Sun", "Q1", True)
    assert dim_dates(spark).count() == 2557


def _claim(cid, member, provider, procedure, service, status="Paid", billed=100.0, paid=50.0):
    return (cid, member, provider, procedure, "DX1", service, service, status, billed, paid, paid, 0.0)


def _repeated_ids(spark, loaded_at=None):
    """Claims and keyed dimension rows with repeated, unknown and missing ids on either side."""
    d = datetime.date
    claims = staging.stg_claims(spark.createDataFrame([
        _claim("C1", "M1", "P1", "X1", d(2024, 1, 2)),
        _claim("C2", "M_UNKNOWN", "P1", "X_UNKNOWN", d(2027, 1, 1)),
        _claim("C3", "M1", "P1", "X2", d(2024, 1, 3)),
        _claim("C3", "M2", "P1", "X1", d(2024, 1, 4)),
        _claim("C3", "M2", "P1", "X1", d(2024, 1, 4)),
        _claim(None, "M2", "P1", "X1", d(2024, 1, 5)),
        _claim(None, "M1", None, "X1", d(2024, 1, 5)),
        *[_claim(None, None, None, None, None)] * 3,
    ], RAW_CLAIMS).repartition(3), loaded_at)
    person = lambda i, plan: (i, "A", "B", "F", d(1990, 1, 1), *[None] * 6, plan, d(2020, 1, 1), True)
    members = staging.stg_members(spark.createDataFrame([person("M1", "HMO"), person("M2", "HMO"), person("M2", "PPO"), person(None, "PPO")], RAW_MEMBERS), loaded_at=loaded_at)
    providers = staging.stg_providers(spark.createDataFrame([("P1", name, "Clinic", "Urology", "1234567890", *[None] * 5, True) for name in "NNO"], RAW_PROVIDERS), loaded_at)
    procs = staging.stg_procedures(spark.createDataFrame([("X1", "00001", "n", "Lab", 80.0), ("X2", "00002", "n", "Lab", None)], RAW_PROCEDURES), loaded_at)
    diags = staging.stg_diagnoses(spark.createDataFrame([("DX1", "A00", "d", "c"), ("DX1", "A01", "d", "c")], RAW_DIAGNOSES), loaded_at)
    dims = {"member": members, "provider": providers, "procedure": procs, "diagnosis": diags}
    return claims, {name: with_surrogate_key(df, [f"{name}_id"], f"{name}_key") for name, df in dims.items()}


def _both_facts(claims, dims, days):
    numbered = facts.number_claims(claims, **dims)
    return facts.fact_claims(numbered, *dims.values(), days), facts.fact_claim_procedures(numbered, *list(dims.values())[:3], days)


def test_fact_join_semantics(spark):
    claims, dims = _repeated_ids(spark)
    days = dim_dates(spark)
    first, second = _both_facts(claims, dims, days)
    plain = claims
    for name, df in dims.items():
        plain = plain.join(df.select(f"{name}_id", f"{name}_key"), f"{name}_id", "left")
    ids = ["claim_id", "member_key", "provider_key", "procedure_key", "diagnosis_key", "service_date"]
    assert sorted(map(str, first.select(ids).collect())) == sorted(map(str, plain.select(ids).collect()))
    rows = sorted(first.collect())
    assert [r.claim_key for r in rows] == list(range(1, len(rows) + 1))
    assert [r.claim_id for r in rows] == sorted([r.claim_id for r in rows], key=lambda c: (c is None, c))
    unknown = next(r for r in rows if r.claim_id == "C2")
    assert unknown.member_key is None and unknown.service_date_key is None and unknown.procedure_key is None

    plain = claims.join(first.select("claim_id", "claim_key"), "claim_id", "left")
    for name in ("member", "provider", "procedure"):
        plain = plain.join(dims[name].select(f"{name}_id", f"{name}_key"), f"{name}_id", "left")
    ids = ["claim_id", "claim_key", "member_key", "provider_key", "procedure_key", "procedure_id"]
    assert sorted(map(str, second.select(ids).collect())) == sorted(map(str, plain.select(ids).collect()))
    rows = sorted(second.collect(), key=lambda r: r.claim_procedure_key)
    assert [r.claim_procedure_key for r in rows] == list(range(1, len(rows) + 1))
    order = [(r.claim_id is None, r.claim_id or "", r.procedure_id is None, r.procedure_id or "") for r in rows]
    assert order == sorted(order)
    assert all(r.claim_key is None for r in rows if r.claim_id is None)
    c2 = next(r for r in rows if r.claim_id == "C2")
    assert c2.cost_variance is None and c2.cost_variance_category == "Within Range"


def test_equal_input_gives_equal_keys(spark):
    builds = []
    for year in (2024, 2025):
        claims, dims = _repeated_ids(spark, run_timestamp(datetime.datetime(year, 1, 1)))
        tables = [*dims.values(), *_both_facts(claims.repartition(year % 5 + 1), dims, dim_dates(spark))]
        builds.append([sorted(map(str, t.drop("loaded_at").collect())) for t in tables])
    assert builds[0] == builds[1]


def test_claims_meet_their_keys_without_moving(spark):
    claims, dims = _repeated_ids(spark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = facts.number_claims(claims, **dims)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_claims_stay_in_place_for_dimensions_that_can_be_sent(spark):
    claims, dims = _repeated_ids(spark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plans = [fact._jdf.queryExecution().executedPlan().toString() for fact in _both_facts(claims, dims, dim_dates(spark))]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The one sort-merge join brings claims and their keys together, bucket by bucket.
    assert [plan.count("SortMergeJoin") for plan in plans] == [1, 1]


def test_claims_move_once_for_dimensions_that_cannot_be_sent(spark, monkeypatch):
    claims, dims = _repeated_ids(spark)
    monkeypatch.setattr(facts, "BROADCAST_ROWS", 0)
    plans = [fact._jdf.queryExecution().executedPlan().toString() for fact in _both_facts(claims, dims, dim_dates(spark))]
    assert not any("hashpartitioning(member_id" in plan for plan in plans)


def test_facts_are_the_same_whichever_side_moves(spark, monkeypatch):
    builds = []
    for share in (1, 1000):  # dimensions are sent to the claims, or claims moved to them
        monkeypatch.setattr(facts, "CLAIMS_PER_ROW", share)
        claims, dims = _repeated_ids(spark)
        builds.append([sorted(map(str, fact.drop("loaded_at").collect())) for fact in _both_facts(claims, dims, dim_dates(spark))])
    assert builds[0] == builds[1]


def test_only_denied_provider_is_no_activity(spark):
    d = datetime.date(2024, 1, 1)
    claims = staging.stg_claims(spark.createDataFrame(
        [_claim("C1", "M", "P1", "X", d, "Denied", 100.0, 0.0), _claim("C2", "M", "P1", "X", d, "Denied", 50.0, 0.0)],
        RAW_CLAIMS))
    providers = staging.stg_providers(spark.createDataFrame(
        [("P1", "N", "Clinic", "Urology", "1", None, None, None, None, None, True),
         ("P2", "Idle", "Clinic", "Urology", "2", None, None, None, None, None, False)], RAW_PROVIDERS))
    got = {r.provider_id: r for r in dims.provider_rows(providers, claims).collect()}
    assert (got["P1"].total_claims, got["P1"].denied_claims, got["P1"].provider_tier) == (2, 2, "No Activity")
    assert (got["P2"].total_claims, got["P2"].total_paid, got["P2"].avg_approval_rate) == (0, Decimal("0.00"), Decimal("0.00"))


def test_csv_keeps_codes_quotes_and_booleans(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "providers.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("provider_id,zip_code,is_active,provider_name\n")
        fh.write('P1,01352,True,"a ""q"", b"\n')
    schema = "provider_id string, zip_code string, is_active boolean, provider_name string"
    declared = spark.createDataFrame([], schema).schema
    r = landing.read_csv(spark, path, declared).first()
    assert (r.zip_code, r.is_active, r.provider_name) == ("01352", True, 'a "q", b')


def test_landing_audit_names_every_missing_dataset(spark, odd):
    folder = tempfile.mkdtemp(prefix="landing-")
    for t in ["raw_providers", "raw_procedures", "raw_diagnoses"]:
        spark.read.parquet(f"{odd}/{t}.parquet").write.parquet(f"{folder}/{t}")
    open(os.path.join(folder, "raw_claims.csv"), "w").close()  # an empty file does not count
    with pytest.raises(catalog.LandingDatasetsMissing) as err:
        landing_jobs.audit_landing_files(spark, folder)
    assert sorted(err.value.missing) == ["raw_claims", "raw_members"]
    with pytest.raises(catalog.LandingDatasetsMissing):
        landing_jobs.ingest_raw_tables(spark, folder, tempfile.mkdtemp(prefix="raw-"))
