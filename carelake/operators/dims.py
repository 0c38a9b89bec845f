"""Entity dimensions: staged entities, their claim rollups, rule labels and a
surrogate key numbered in id order.

Each dimension keeps every staged row (repeated ids stay repeated) and joins
the rollup on exactly equal ids with a left outer join; entities without
claims get zeros.  The rollup is already one row per id, so the join never
multiplies dimension rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import rules
from carelake.functions.money import RATE, TOTAL
from carelake.operators import metrics


def _zero():
    return F.lit(Decimal("0.00"))


def _zero_money(name: str, dtype=TOTAL):
    return F.coalesce(F.col(name), _zero()).cast(dtype).alias(name)


def _zero_count(name: str):
    return F.coalesce(F.col(name), F.lit(0).cast("long")).alias(name)


def provider_rows(stg_providers: DataFrame, stg_claims: DataFrame, *keys: str) -> DataFrame:
    """The rows of dim_providers, with the surrogate key where ``keys`` names one of the staged rows."""
    m = metrics.provider_metrics(stg_claims)
    j = stg_providers.join(m, "provider_id", "left")
    total_paid = F.coalesce(F.col("total_paid"), _zero()).cast(TOTAL)
    return j.select(
        *keys, "provider_id", "provider_name", "provider_type", "specialty", "npi_number",
        "address", "city", "state", "zip_code", "phone", "is_active",
        _zero_count("total_claims"),
        _zero_money("total_billed"),
        total_paid.alias("total_paid"),
        _zero_money("avg_approval_rate", RATE),
        _zero_count("denied_claims"),
        rules.provider_tier(total_paid).alias("provider_tier"),
        "loaded_at",
    )


def member_rows(stg_members: DataFrame, stg_claims: DataFrame, *keys: str) -> DataFrame:
    """The rows of dim_members, with the surrogate key where ``keys`` names one of the staged rows."""
    m = metrics.member_metrics(stg_claims)
    j = stg_members.join(m, "member_id", "left")
    total_claims = F.coalesce(F.col("total_claims"), F.lit(0).cast("long"))
    return j.select(
        *keys, "member_id", "first_name", "last_name",
        rules.full_name("first_name", "last_name").alias("full_name"),
        "gender", "date_of_birth", "age",
        rules.age_group("age").alias("age_group"),
        "city", "state", "zip_code", "plan_type", "enrollment_date", "is_active",
        total_claims.alias("total_claims"),
        _zero_money("total_billed"),
        _zero_money("total_paid"),
        _zero_money("total_patient_paid"),
        rules.utilization_segment(total_claims).alias("utilization_segment"),
        "loaded_at",
    )


def procedure_rows(stg_procedures: DataFrame, stg_claims: DataFrame, *keys: str) -> DataFrame:
    """The rows of dim_procedures, with the surrogate key where ``keys`` names one of the staged rows."""
    m = metrics.procedure_metrics(stg_claims)
    j = stg_procedures.join(m, "procedure_id", "left")
    return j.select(
        *keys, "procedure_id", "cpt_code", "procedure_name", "category", "standard_cost",
        _zero_count("times_performed"),
        _zero_money("avg_billed_amount", RATE),
        _zero_money("avg_paid_amount", RATE),
        rules.cost_tier("standard_cost").alias("cost_tier"),
        "loaded_at",
    )


def diagnosis_rows(stg_diagnoses: DataFrame, stg_claims: DataFrame, *keys: str) -> DataFrame:
    """The rows of dim_diagnoses, with the surrogate key where ``keys`` names one of the staged rows."""
    m = metrics.diagnosis_metrics(stg_claims)
    j = stg_diagnoses.join(m, "diagnosis_id", "left")
    return j.select(
        *keys, "diagnosis_id", "icd10_code", "diagnosis_name", "category",
        _zero_count("times_diagnosed"),
        _zero_money("total_treatment_cost"),
        "loaded_at",
    )
