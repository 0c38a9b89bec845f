"""Per-entity claim rollups over staged claims, counting every status.

Each is one ``groupBy().agg`` so Spark aggregates partially on the map side
before the shuffle; a hot id (a hospital system with a tenth of all claims)
therefore sends one partial row per task, not its claims.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.money import mean_money


def provider_metrics(stg_claims: DataFrame) -> DataFrame:
    """Claims, billed and paid totals, mean approval rate and denials per provider_id."""
    return stg_claims.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.sum("billed_amount").alias("total_billed"),
        F.sum("paid_amount").alias("total_paid"),
        mean_money("approval_rate_pct").alias("avg_approval_rate"),
        F.count_if(F.col("is_denied")).alias("denied_claims"),
    )


def member_metrics(stg_claims: DataFrame) -> DataFrame:
    """Claims and billed, paid and patient-paid totals per member_id."""
    return stg_claims.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.sum("billed_amount").alias("total_billed"),
        F.sum("paid_amount").alias("total_paid"),
        F.sum("patient_responsibility").alias("total_patient_paid"),
    )


def procedure_metrics(stg_claims: DataFrame) -> DataFrame:
    """Times performed and exact mean billed and paid amounts per procedure_id."""
    return stg_claims.groupBy("procedure_id").agg(
        F.count(F.lit(1)).alias("times_performed"),
        mean_money("billed_amount").alias("avg_billed_amount"),
        mean_money("paid_amount").alias("avg_paid_amount"),
    )


def diagnosis_metrics(stg_claims: DataFrame) -> DataFrame:
    """Times diagnosed and total treatment cost (the paid amount) per diagnosis_id."""
    return stg_claims.groupBy("diagnosis_id").agg(
        F.count(F.lit(1)).alias("times_diagnosed"),
        F.sum("paid_amount").alias("total_treatment_cost"),
    )


# Reference SQL (DuckDB) of each rollup over the raw tables.
def _rollup_sql(name: str) -> str:
    from carelake.operators.warehouse_sql import WAREHOUSE_SQL_CTES

    return WAREHOUSE_SQL_CTES + f"SELECT * FROM {name}"


PROVIDER_METRICS_SQL = _rollup_sql("provider_metrics")
MEMBER_METRICS_SQL = _rollup_sql("member_metrics")
PROCEDURE_METRICS_SQL = _rollup_sql("procedure_metrics")
DIAGNOSIS_METRICS_SQL = _rollup_sql("diagnosis_metrics")
