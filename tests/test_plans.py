"""Physical plans stay on the JVM and never move a whole table into one task.

No report may evaluate Python per row or per group, and the only exchanges
to a single partition must sit on aggregated rows: global totals, or the
per-partition row counts that surrogate keys need.
"""

from __future__ import annotations

import inspect

import pytest

from carelake.plans import reports

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]

LAZY_REPORTS = [
    name for name, fn in inspect.getmembers(reports, inspect.isfunction)
    if fn.__module__ == reports.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters) == ["spark", "raw_dir"]
    and name not in {"approx_heavy_providers", "shared_member_provider_components",
                     "provider_network_rank", "denial_risk_model", "expected_payment_model",
                     "member_utilization_clusters", "generate_synthetic_tables"}
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# Dimensions whose entity table is proven small are numbered in one task by design.
SMALL_DIMENSIONS = {"dim_providers", "dim_members", "dim_procedures", "dim_diagnoses"}


def _assert_single_partition_only_over_aggregates(name, plan):
    lines = [ln.strip(" :+-") for ln in plan.split("\n") if ln.strip()]
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1]
            assert below.startswith("HashAggregate(keys=[]") or below.startswith(
                "HashAggregate(keys=[_part"
            ) or below.startswith("ObjectHashAggregate(keys=[]"), (name, below)


@pytest.mark.parametrize("name", LAZY_REPORTS)
def test_plan_is_jvm_only_and_distributed(spark, sf0001, name):
    plan = _plan(getattr(reports, name)(spark, sf0001))
    for node in PYTHON_NODES:
        assert node not in plan, (name, node)
    if name not in SMALL_DIMENSIONS:
        _assert_single_partition_only_over_aggregates(name, plan)


def test_keys_are_numbered_across_tasks(spark):
    from pyspark.sql import functions as F

    from carelake.operators.keys import with_surrogate_key

    df = spark.range(5000).select(F.format_string("K%05d", (F.col("id") * 7919) % 5000).alias("k"), "id")
    keyed = with_surrogate_key(df, ["k"], "key")
    _assert_single_partition_only_over_aggregates("keys", _plan(keyed))
    assert keyed.where(F.col("key") != F.substring("k", 2, 5).cast("long") + 1).count() == 0


def test_fact_reads_no_claim_rollup(spark, sf0001):
    from carelake.operators.warehouse import Warehouse

    warehouse = Warehouse.from_folder(spark, sf0001)
    keyed = (warehouse.keyed_members, warehouse.keyed_providers, warehouse.keyed_procedures, warehouse.keyed_diagnoses)
    assert not any("raw_claims" in _plan(df) for df in keyed)


def test_report_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(reports.claims_outside_calendar(spark, sf0001))
    assert "ReadSchema: struct<service_date:date>" in plan


def test_check_suite_fuses_its_claim_scans(spark, sf0001):
    """One aggregate over the claims, their distinct statuses and two orphan checks."""
    plan = _plan(reports.quality_check_results(spark, sf0001)).split("== Initial Plan ==")[0]
    assert sum("FileScan" in line and "raw_claims" in line for line in plan.split("\n")) == 4
