"""Warehouse build jobs: publish staging views, rebuild the marts, run the
quality checks, and the daily end-to-end refresh.

Stored outputs go to versioned tables (``carelake.sources.catalog``): a build
writes all seven marts, dimensions before facts, and makes them current in
one commit that also records the raw load they came from.  A build stopped
part way therefore never mixes tables of two builds, and a rerun starts over
with fresh keys for all seven.
"""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import facts, quality
from carelake.operators.warehouse import Warehouse
from carelake.plans.landing import ingest_raw_tables
from carelake.session import work_dir
from carelake.sources import catalog
from carelake.sources.raw import RawTables
from carelake.sources.schemas import CALENDAR_END, CALENDAR_START, DEFAULT_AS_OF, RAW_SCHEMAS

log = logging.getLogger(__name__)

STAGING_VIEWS = ["stg_providers", "stg_members", "stg_procedures", "stg_diagnoses", "stg_claims"]
MART_ORDER = [
    "dim_providers", "dim_members", "dim_procedures", "dim_diagnoses", "dim_dates",
    "fact_claims", "fact_claim_procedures",
]


def _counts(frames: dict[str, DataFrame], name_col: str) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias(name_col), "row_count")
        for n, df in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_staging_views(wh: Warehouse) -> dict[str, DataFrame]:
    """Register the five staging projections as temporary views named stg_*."""
    views = {name: getattr(wh, name) for name in STAGING_VIEWS}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def build_staging_layer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the staging views over a raw folder; report each view's rows."""
    views = publish_staging_views(Warehouse.from_folder(spark, raw_dir))
    return _counts({n: spark.table(n) for n in views}, "view_name")


def _raw_from_store(spark: SparkSession, raw_layer: str) -> tuple[RawTables, str | None]:
    store = catalog.TableStore(spark, raw_layer)
    current = store.current()
    if current:
        frames = {t: spark.read.schema(RAW_SCHEMAS[t]).parquet(current[t][0]) for t in RAW_SCHEMAS}
        runs = {current[t][2] for t in RAW_SCHEMAS}
        return RawTables(**{k[4:]: v for k, v in frames.items()}), ",".join(sorted(runs))
    return RawTables.load(spark, raw_layer), None


def build_marts(
    spark: SparkSession,
    raw_dir: str,
    marts_dir: str | None = None,
    as_of: str = DEFAULT_AS_OF,
    calendar_start: str = CALENDAR_START,
    calendar_end: str = CALENDAR_END,
    run_ts: datetime.datetime | None = None,
) -> DataFrame:
    """Rebuild the star schema as stored tables; report each model's rows.

    Dimensions are written first and the facts are built from the stored
    dimensions, so their keys agree; the claim fact is written before the
    claim-procedure fact, whose claim keys come from the same numbering.  After the commit the raw keys are
    tested (not NULL, unique); failures are logged and stored as the table
    ``raw_key_tests`` in a commit of their own, and do not undo the build.
    """
    raw, source_run = _raw_from_store(spark, raw_dir)
    wh = Warehouse(raw, as_of, calendar_start, calendar_end, run_ts)
    return store_marts(spark, wh, marts_dir or work_dir(spark, "marts"), source_run)


def store_marts(spark: SparkSession, wh: Warehouse, marts_dir: str, source_run: str | None = None) -> DataFrame:
    """Store the seven marts of ``wh`` in one commit, then test the raw keys; report each model's rows."""
    store = catalog.TableStore(spark, marts_dir)
    run_id = catalog.new_run_id()
    stored: dict[str, DataFrame] = {}
    entries = []

    def keep(name: str, df: DataFrame) -> DataFrame:
        path = store.write(name, df, run_id)
        stored[name] = spark.read.parquet(path)
        entries.append((name, path, stored[name].count()))
        return stored[name]

    for name in MART_ORDER[:5]:
        keep(name, getattr(wh, name))
    keyed = [stored[n] for n in ("dim_members", "dim_providers", "dim_procedures", "dim_diagnoses")]
    claims = facts.number_claims(wh.stg_claims, **dict(zip(("member", "provider", "procedure", "diagnosis"), keyed)))
    keep("fact_claims", facts.fact_claims(claims, *keyed, stored["dim_dates"]))
    keep("fact_claim_procedures", facts.fact_claim_procedures(claims, *keyed[:3], stored["dim_dates"]))
    store.commit(run_id, entries, source_run)
    tables = wh.raw.as_dict()
    key_tests = quality.check_keys_not_null(tables).unionByName(quality.check_keys_unique(tables))
    tests_path = store.write("raw_key_tests", key_tests, run_id)
    failing = spark.read.parquet(tests_path).where(F.col("status") == "FAIL").collect()
    for r in failing:
        log.warning("raw key test %s failed on %s.%s: %s", r.check_name, r.table_name, r.column_name, r.observed)
    store.commit(catalog.new_run_id(), [("raw_key_tests", tests_path, 10)], source_run)
    return spark.createDataFrame([(n, c) for n, _, c in entries], "model_name string, row_count bigint")


def judge(spark: SparkSession, tables: dict[str, DataFrame], results_dir: str, source_run: str | None = None) -> DataFrame:
    """Run every check on the raw ``tables``, and store the results with a verdict on them.

    The table ``verdict`` has one row: ``passed``, and ``failing``, which names each check
    that found a FAIL.  It becomes current together with the ``check_results`` it is
    about.  The summary report is stored only when nothing fails.  Returns the results.
    """
    store, run_id = catalog.TableStore(spark, results_dir), catalog.new_run_id()
    path = store.write("check_results", quality.quality_suite(tables), run_id)
    results = spark.read.parquet(path)
    failing = quality.failing_checks(results)
    verdict = spark.createDataFrame([(not failing, failing)], "passed boolean, failing array<string>")
    entries = [("check_results", path, results.count()), ("verdict", store.write("verdict", verdict, run_id), 1)]
    if not failing:
        entries.append(("quality_report", store.write("quality_report", quality.quality_report(tables["raw_claims"]), run_id), 1))
    store.commit(run_id, entries, source_run)
    return results


def require_passed(spark: SparkSession, results_dir: str) -> None:
    """Stop a job, naming each FAIL, if the last verdict stored in ``results_dir`` found any."""
    verdict = catalog.TableStore(spark, results_dir).table("verdict").first()
    if not verdict.passed:
        raise quality.QualityCheckFailed(verdict.failing)


def run_quality_checks(
    spark: SparkSession, raw_dir: str, results_dir: str | None = None, enforce: bool = False
) -> DataFrame:
    """Run every check on a raw folder and store results and verdict; return the results.

    With ``enforce``, a run that found any FAIL then ends in an error that names each.
    """
    results_dir = results_dir or work_dir(spark, "quality")
    raw, source_run = _raw_from_store(spark, raw_dir)
    results = judge(spark, raw.as_dict(), results_dir, source_run)
    if enforce:
        require_passed(spark, results_dir)
    return results


def daily_refresh(
    spark: SparkSession,
    landing_dir: str,
    root_dir: str | None = None,
    as_of: str = DEFAULT_AS_OF,
    enforce: bool = False,
) -> DataFrame:
    """Load the raw tables, rebuild the marts, then run the quality checks.

    Each stage commits atomically, and the marts commit records the raw load it
    was built from, so a rerun after a stop at any point ends with the same
    tables.  A failing check marks the run as failed in its stored verdict (see ``judge``),
    after the marts are stored; with ``enforce`` the run then ends in an error.  The
    result lists every stored table (five raw, seven marts) with its rows.
    """
    root_dir = (root_dir or work_dir(spark, "refresh")).rstrip("/")
    raw_layer, marts_dir = f"{root_dir}/raw", f"{root_dir}/marts"
    ingest_raw_tables(spark, landing_dir, raw_layer)
    build_marts(spark, raw_layer, marts_dir, as_of=as_of)
    raw_counts = catalog.TableStore(spark, raw_layer).current()
    mart_counts = catalog.TableStore(spark, marts_dir).current()
    rows = [(t, raw_counts[t][1]) for t in RAW_SCHEMAS] + [(m, mart_counts[m][1]) for m in MART_ORDER]
    summary = spark.createDataFrame(rows, "table_name string, row_count bigint")
    run_quality_checks(spark, raw_layer, f"{root_dir}/quality", enforce=enforce)
    return summary


# Reference SQL (DuckDB): the row counts these jobs report.
def _count_sql() -> dict[str, str]:
    from carelake.operators.warehouse_sql import WAREHOUSE_SQL_CTES

    raw = ["raw_providers", "raw_members", "raw_procedures", "raw_diagnoses", "raw_claims"]
    raw_counts = "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in raw)
    views = "\nUNION ALL\n".join(
        f"SELECT 'stg_{t[4:]}' AS view_name, count(*) AS row_count FROM {t}" for t in raw
    )
    marts = WAREHOUSE_SQL_CTES + """
SELECT 'dim_providers' AS model_name, count(*) AS row_count FROM raw_providers
UNION ALL SELECT 'dim_members', count(*) FROM raw_members
UNION ALL SELECT 'dim_procedures', count(*) FROM raw_procedures
UNION ALL SELECT 'dim_diagnoses', count(*) FROM raw_diagnoses
UNION ALL SELECT 'dim_dates', count(*) FROM calendar
UNION ALL SELECT 'fact_claims', count(*) FROM fact_rows
UNION ALL SELECT 'fact_claim_procedures', count(*) FROM claim_procedure_rows"""
    refresh = marts.replace("AS model_name", "AS table_name").replace(
        "\nSELECT 'dim_providers'", "\n" + raw_counts + "\nUNION ALL\nSELECT 'dim_providers'", 1
    )
    return {
        "raw_table_census": raw_counts,
        "ingest_raw_tables": raw_counts.replace("AS row_count", "AS rows_loaded"),
        "build_staging_layer": views,
        "build_marts": marts,
        "daily_refresh": refresh,
        "landing_csv_roundtrip": "\nUNION ALL\n".join(
            f"SELECT '{t}' AS table_name, count(*) AS rows_written, count(*) AS rows_read, "
            f"CAST(0 AS BIGINT) AS rows_differing FROM {t}" for t in raw
        ),
    }


JOB_COUNT_SQL: dict[str, str] = _count_sql()
