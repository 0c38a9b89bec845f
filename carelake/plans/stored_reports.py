"""A published warehouse: marts and staging views under names that outlast the session.

``publish`` builds the marts into a folder and records there which raw folder the
staging views read.  ``open_warehouse`` makes all twelve names available to
``spark.sql`` in any later session, and the sample reports read the stored marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import analytics
from carelake.operators.warehouse import Warehouse
from carelake.plans.build import MART_ORDER, STAGING_VIEWS, build_marts
from carelake.session import work_dir
from carelake.sources import catalog

# Report name -> its report columns in the long form: two groups (or None), then the measures.
REPORTS = {
    "top_providers": ("provider_name", "specialty", ["total_claims", "total_paid"]),
    "member_utilization": ("age_group", "utilization_segment", ["member_count", "avg_paid"]),
    "claim_status_distribution": ("claim_status", None, ["claims", "billed", "paid", "avg_approval"]),
}


def publish(spark: SparkSession, raw_dir: str, marts_dir: str) -> None:
    """Build the seven marts and record the source of the five staging views."""
    build_marts(spark, raw_dir, marts_dir)
    store, run_id = catalog.TableStore(spark, marts_dir), catalog.new_run_id()
    views = spark.createDataFrame([(v, raw_dir) for v in STAGING_VIEWS], "view_name string, raw_dir string")
    store.commit(run_id, [("staging_views", store.write("staging_views", views, run_id), len(STAGING_VIEWS))])


def open_warehouse(spark: SparkSession, marts_dir: str) -> list[str]:
    """Register a published warehouse's marts and staging views in this session; return their names."""
    store = catalog.TableStore(spark, marts_dir)
    for name in MART_ORDER:
        store.table(name).createOrReplaceTempView(name)
    views = store.table("staging_views").collect()  # one row per view
    for view in views:
        getattr(Warehouse.from_folder(spark, view.raw_dir), view.view_name).createOrReplaceTempView(view.view_name)
    return [*MART_ORDER, *[v.view_name for v in views]]


def store_reports(spark: SparkSession, marts_dir: str) -> DataFrame:
    """Run the sample reports on the stored marts, store each as a named table and return them in long form.

    One row per report row and measure: ``report``, ``group_1``, ``group_2``, ``measure``, ``value``.
    """
    store, run_id = catalog.TableStore(spark, marts_dir), catalog.new_run_id()
    found = {
        "top_providers": analytics.top_providers(store.table("dim_providers")),
        "member_utilization": analytics.member_utilization(store.table("dim_members")),
        "claim_status_distribution": analytics.claim_status_distribution(store.table("fact_claims")),
    }
    entries, long = [], None
    for name, report in found.items():
        path = store.write(name, report, run_id)
        stored = spark.read.parquet(path)
        entries.append((name, path, stored.count()))
        first, second, measures = REPORTS[name]
        values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
        groups = [(F.col(g) if g else F.lit(None)).cast("string").alias(f"group_{i}") for i, g in ((1, first), (2, second))]
        rows = stored.select(F.lit(name).alias("report"), *groups, F.inline(values))
        long = rows if long is None else long.unionByName(rows)
    store.commit(run_id, entries)
    return long


def reports_from_stored_marts(spark: SparkSession, raw_dir: str, marts_dir: str | None = None) -> DataFrame:
    """Publish a warehouse where ``marts_dir`` holds none yet, then report from its marts."""
    marts_dir = marts_dir or work_dir(spark, "published")
    if "staging_views" not in catalog.TableStore(spark, marts_dir).current():
        publish(spark, raw_dir, marts_dir)
    return store_reports(spark, marts_dir)


def _long_sql() -> str:
    parts = []
    for name, (first, second, measures) in REPORTS.items():
        for m in measures:
            parts.append(
                f"SELECT '{name}' AS report, CAST({first} AS VARCHAR) AS group_1, CAST({second or 'NULL'} AS VARCHAR) AS group_2, "
                f"'{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM ({analytics.REPORT_SQL[name]})"
            )
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB): the same reports computed from the raw tables.
STORED_REPORTS_SQL = _long_sql()
