"""Warehouse models and reports, each computed from a raw-layer folder.

Every function here takes a SparkSession and the folder holding the five raw
tables (``raw_providers.parquet`` ... ``raw_claims.parquet``) and returns a lazy
DataFrame with the documented columns.  Defaults: as-of date 2027-06-30 and a
calendar from 2020-01-01 to 2026-12-31.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import analytics, distributions, integrity, metrics, quality, timelines
from carelake.operators.warehouse import Warehouse


def _wh(spark: SparkSession, raw_dir: str) -> Warehouse:
    return Warehouse.from_folder(spark, raw_dir)


# staging
def stg_providers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_providers


def stg_members(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_members


def stg_procedures(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_procedures


def stg_diagnoses(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_diagnoses


def stg_claims(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).stg_claims


# rollups
def provider_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    return metrics.provider_metrics(_wh(spark, raw_dir).stg_claims)


def member_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    return metrics.member_metrics(_wh(spark, raw_dir).stg_claims)


def procedure_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    return metrics.procedure_metrics(_wh(spark, raw_dir).stg_claims)


def diagnosis_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    return metrics.diagnosis_metrics(_wh(spark, raw_dir).stg_claims)


# dimensions and facts
def dim_providers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).dim_providers


def dim_members(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).dim_members


def dim_procedures(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).dim_procedures


def dim_diagnoses(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).dim_diagnoses


def dim_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).dim_dates


def claims_by_calendar_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return analytics.claims_by_calendar_day(wh.dim_dates, wh.stg_claims)


def fact_claims(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).fact_claims


def fact_claim_procedures(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _wh(spark, raw_dir).fact_claim_procedures


# reports
def top_providers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.top_providers(_wh(spark, raw_dir).provider_rows)


def member_utilization(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.member_utilization(_wh(spark, raw_dir).member_rows)


def claim_status_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.claim_status_distribution(_wh(spark, raw_dir).claim_rows())


def provider_tier_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.provider_tier_distribution(_wh(spark, raw_dir).provider_rows)


def plan_type_cost_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.plan_type_cost_share(_wh(spark, raw_dir).member_rows)


def procedure_cost_analysis(spark: SparkSession, raw_dir: str) -> DataFrame:
    rows = analytics.claim_procedure_rows(_wh(spark, raw_dir).claim_rows(procedure=True))
    return analytics.procedure_cost_analysis(rows)


def specialty_category_pivot(spark: SparkSession, raw_dir: str) -> DataFrame:
    rows = analytics.claim_procedure_rows(_wh(spark, raw_dir).claim_rows(procedure=True))
    return analytics.specialty_category_pivot(rows)


def approval_rate_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.approval_rate_trend(_wh(spark, raw_dir).claim_rows(calendar=True))


def care_by_geography(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.care_by_geography(_wh(spark, raw_dir).claim_rows())


def submission_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.submission_performance(_wh(spark, raw_dir).claim_rows())


def denial_analysis(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.denial_analysis(_wh(spark, raw_dir).claim_rows())


def paid_rollup_state_city(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.paid_rollup_state_city(_wh(spark, raw_dir).claim_rows())


def weekend_service_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.weekend_service_share(_wh(spark, raw_dir).claim_rows(calendar=True))


def top_diagnoses_by_cost(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.top_diagnoses_by_cost(_wh(spark, raw_dir).diagnosis_rows)


def provider_rank_in_specialty(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.provider_rank_in_specialty(_wh(spark, raw_dir).provider_rows)


# data-quality checks on the raw tables
def _raw(spark: SparkSession, raw_dir: str):
    from carelake.sources.raw import RawTables

    return RawTables.load(spark, raw_dir)


def check_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_row_counts(_raw(spark, raw_dir).as_dict())


def check_critical_nulls(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_critical_nulls(_raw(spark, raw_dir).as_dict())


def check_negative_amounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_negative_amounts(_raw(spark, raw_dir).claims)


def check_overpaid(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_overpaid(_raw(spark, raw_dir).claims)


def check_claim_statuses(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_claim_statuses(_raw(spark, raw_dir).claims)


def check_orphan_members(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    return quality.check_orphan_members(raw.claims, raw.members)


def check_orphan_providers(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    return quality.check_orphan_providers(raw.claims, raw.providers)


def check_keys_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_keys_not_null(_raw(spark, raw_dir).as_dict())


def check_keys_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_keys_unique(_raw(spark, raw_dir).as_dict())


def check_freshness(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_freshness(_raw(spark, raw_dir).claims)


def quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.quality_report(_raw(spark, raw_dir).claims)


def quality_check_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The rows of every run-time check (the result table of a check run)."""
    return quality.quality_suite(_raw(spark, raw_dir).as_dict())


# integrity reports
def orphan_claim_details(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    return integrity.orphan_claim_details(raw.claims, raw.members, raw.providers)


def duplicate_claim_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    return integrity.duplicate_claim_ids(_raw(spark, raw_dir).claims)


def invalid_status_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    return integrity.invalid_status_values(_raw(spark, raw_dir).claims)


def payment_identity_breaks(spark: SparkSession, raw_dir: str) -> DataFrame:
    return integrity.payment_identity_breaks(_raw(spark, raw_dir).claims)


def claims_outside_calendar(spark: SparkSession, raw_dir: str) -> DataFrame:
    return integrity.claims_outside_calendar(_raw(spark, raw_dir).claims)


def service_before_enrollment(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    return integrity.service_before_enrollment(raw.claims, raw.members)


def claims_by_inactive_providers(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    return integrity.claims_by_inactive_providers(raw.claims, raw.providers)


def active_members_without_claims(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = _raw(spark, raw_dir)
    return integrity.active_members_without_claims(raw.members, raw.claims)


def provider_npi_validation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return integrity.provider_npi_validation(_raw(spark, raw_dir).providers)


def member_contact_validation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return integrity.member_contact_validation(_raw(spark, raw_dir).members)


def dedupe_raw_claims(spark: SparkSession, raw_dir: str) -> DataFrame:
    return integrity.dedupe_raw_claims(_raw(spark, raw_dir).claims)


def quarantine_reasons(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw claim with the first quarantine rule it breaks (NULL if valid)."""
    raw = _raw(spark, raw_dir)
    return integrity.quarantine_reasons(raw.claims, raw.members, raw.providers)


# timelines
def member_claim_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    return timelines.member_claim_gaps(_raw(spark, raw_dir).claims)


def repeat_visits_30d(spark: SparkSession, raw_dir: str) -> DataFrame:
    return timelines.repeat_visits_30d(_raw(spark, raw_dir).claims)


def member_monthly_running_paid(spark: SparkSession, raw_dir: str) -> DataFrame:
    return timelines.member_monthly_running_paid(_raw(spark, raw_dir).claims)


def provider_rolling_30d_billed(spark: SparkSession, raw_dir: str) -> DataFrame:
    return timelines.provider_rolling_30d_billed(_raw(spark, raw_dir).claims)


def first_claim_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return timelines.first_claim_cohorts(_raw(spark, raw_dir).claims)


def member_plan_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return timelines.member_plan_history(_raw(spark, raw_dir).members)


# distributions
def exact_paid_percentiles_by_plan(spark: SparkSession, raw_dir: str) -> DataFrame:
    return distributions.exact_paid_percentiles_by_plan(_wh(spark, raw_dir).claim_rows())


def billing_outliers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return distributions.billing_outliers(_raw(spark, raw_dir).claims)


def approx_paid_quantiles_by_procedure(spark: SparkSession, raw_dir: str) -> DataFrame:
    return distributions.approx_paid_quantiles_by_procedure(_raw(spark, raw_dir).claims)


def approx_distinct_members_per_provider(spark: SparkSession, raw_dir: str) -> DataFrame:
    return distributions.approx_distinct_members_per_provider(_raw(spark, raw_dir).claims)


def approx_heavy_providers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return distributions.approx_heavy_providers(_raw(spark, raw_dir).claims)


def stratified_claim_sample(spark: SparkSession, raw_dir: str) -> DataFrame:
    return distributions.stratified_claim_sample(_raw(spark, raw_dir).claims)


# keys and the provider network
def claim_surrogate_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw claim row numbered 1..N in claim_id byte order, NULLs last."""
    from carelake.operators.keys import with_surrogate_key

    claims = _raw(spark, raw_dir).claims.select("claim_id")
    return with_surrogate_key(claims, ["claim_id"], "claim_key")


def shared_member_provider_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    from carelake.operators import network

    return network.shared_member_provider_components(_raw(spark, raw_dir).claims)


def provider_network_rank(spark: SparkSession, raw_dir: str) -> DataFrame:
    from carelake.operators import network

    return network.provider_network_rank(_raw(spark, raw_dir).claims)


# models
def denial_risk_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    from carelake.operators import models

    raw = _raw(spark, raw_dir)
    return models.denial_risk_model(raw.claims, raw.providers, raw.procedures, raw.diagnoses)


def expected_payment_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    from carelake.operators import models

    raw = _raw(spark, raw_dir)
    return models.expected_payment_model(raw.claims, raw.procedures, raw.providers)


def member_cost_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    from carelake.operators import models

    raw = _raw(spark, raw_dir)
    return models.member_cost_forecast(raw.members, raw.claims)


def member_utilization_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    from carelake.operators import models

    raw = _raw(spark, raw_dir)
    return models.member_utilization_clusters(raw.members, raw.claims, raw.procedures)


# synthetic data
def generate_synthetic_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Generate the five raw tables at the sizes of a raw folder's tables and
    summarise them: rows and distinct ids per generated table."""
    from carelake.sources.synthetic import generate_raw_tables
    from carelake.sources.schemas import RAW_KEYS

    raw = _raw(spark, raw_dir).as_dict()
    sizes = {name: df.count() for name, df in raw.items()}
    tables = generate_raw_tables(spark, sizes)
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(RAW_KEYS[name]).alias("distinct_ids"))
        .select(F.lit(name).alias("table_name"), "row_count", "distinct_ids")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# further claims reports
def provider_denial_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.provider_denial_trend(_wh(spark, raw_dir).claim_rows())


def member_cost_concentration(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of paid carried by the top 1, 5 and 10 percent of members with claims."""
    totals = (
        _wh(spark, raw_dir).stg_claims.where(F.col("member_id").isNotNull())
        .groupBy("member_id").agg(F.sum("paid_amount").alias("total_paid"))
    )
    return analytics.member_cost_concentration(totals)


def provider_peer_outliers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Providers billing a procedure at more than twice their specialty peers' median."""
    raw = _raw(spark, raw_dir)
    return distributions.provider_peer_outliers(raw.claims, raw.providers)
