"""Releases of the marts that readers see only if every quality check passes.

A release is a set of raw tables.  It is judged before anything is built from it; its
marts then replace the published ones in a single commit.  A blocked release leaves
its verdict behind and the published marts as they were, and so does a stop midway.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from carelake.operators.integrity import INTEGRITY_SQL
from carelake.operators.quality import CHECK_SQL, QualityCheckFailed
from carelake.operators.warehouse import Warehouse
from carelake.operators.warehouse_sql import WAREHOUSE_SQL_CTES
from carelake.plans.build import judge, require_passed, store_marts
from carelake.plans.quarantine import split_claims
from carelake.session import work_dir
from carelake.sources import catalog
from carelake.sources.raw import RawTables


def publish_if_passed(spark: SparkSession, raw: RawTables, marts_dir: str, results_dir: str) -> list[str]:
    """Publish the marts of ``raw`` in ``marts_dir`` unless a check fails; return the names of failing checks."""
    judge(spark, raw.as_dict(), results_dir)
    try:
        require_passed(spark, results_dir)
    except QualityCheckFailed as blocked:
        return blocked.failing
    store_marts(spark, Warehouse(raw), marts_dir)
    return []


def publish_checked_marts(spark: SparkSession, raw_dir: str, root_dir: str | None = None) -> DataFrame:
    """Try to publish first the valid claims of a raw folder and then all of them.

    Returns a row per release: ``failed_checks``, ``published``, and ``visible_claims``, the
    rows of fact_claims that readers see afterwards (NULL while nothing is published).
    """
    root_dir = (root_dir or work_dir(spark, "releases")).rstrip("/")
    raw = RawTables.load(spark, raw_dir)
    clean, _ = split_claims(spark, raw, f"{root_dir}/claims")
    rows = []
    for name, tables in (("clean", dataclasses.replace(raw, claims=clean)), ("raw", raw)):
        failing = publish_if_passed(spark, tables, f"{root_dir}/marts", f"{root_dir}/quality/{name}")
        visible = catalog.TableStore(spark, f"{root_dir}/marts").current().get("fact_claims")
        rows.append((name, len(failing), not failing, visible and visible[1]))
    return spark.createDataFrame(rows, "release string, failed_checks bigint, published boolean, visible_claims bigint")


# Reference SQL (DuckDB): both releases judged and counted, the valid claims standing in for raw_claims in the first.
_VALID = f"WITH raw_claims AS (SELECT * EXCLUDE (reason) FROM ({INTEGRITY_SQL['quarantine_invalid_claims'].replace('FROM raw_claims', 'FROM main.raw_claims')}) WHERE reason IS NULL)"
_FAILS = f"SELECT count(*) FROM ({{}} {CHECK_SQL['run_quality_checks']}) WHERE status = 'FAIL'"
_CLAIMS = WAREHOUSE_SQL_CTES + "SELECT count(*) FROM fact_rows"
PUBLISH_CHECKED_MARTS_SQL = f"""
WITH tried AS (SELECT ({_FAILS.format(_VALID)}) AS clean_fails, ({_FAILS.format('')}) AS raw_fails,
  ({_CLAIMS.replace('WITH ', _VALID + ', ', 1)}) AS clean_claims, ({_CLAIMS}) AS raw_claims)
SELECT 'clean' AS release, clean_fails AS failed_checks, clean_fails = 0 AS published,
       CASE WHEN clean_fails = 0 THEN clean_claims END AS visible_claims FROM tried
UNION ALL
SELECT 'raw', raw_fails, raw_fails = 0,
       CASE WHEN raw_fails = 0 THEN raw_claims WHEN clean_fails = 0 THEN clean_claims END FROM tried"""
