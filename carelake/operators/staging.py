"""Staging projections: row-preserving clean-ups of the five raw tables.

None of them filters, de-duplicates or joins, so each keeps exactly the rows of
its raw table.  Each is a single ``select`` so Catalyst fuses it into the scan's
whole-stage-codegen span and prunes whatever a later step does not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import rules
from carelake.functions.money import to_cents
from carelake.sources.schemas import DEFAULT_AS_OF
from carelake.session import run_timestamp


def _loaded(loaded_at: Column | None) -> Column:
    return (loaded_at if loaded_at is not None else run_timestamp()).alias("loaded_at")


def stg_providers(raw: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Trim provider name, specialty, address and city; trim and upper-case state."""
    t = rules.trim_spaces
    return raw.select(
        "provider_id",
        t("provider_name").alias("provider_name"),
        "provider_type",
        t("specialty").alias("specialty"),
        "npi_number",
        t("address").alias("address"),
        t("city").alias("city"),
        F.upper(t("state")).alias("state"),
        "zip_code",
        "phone",
        "is_active",
        _loaded(loaded_at),
    )


def stg_members(
    raw: DataFrame, as_of: str = DEFAULT_AS_OF, loaded_at: Column | None = None
) -> DataFrame:
    """Trim names, address and city; normalise state and email case; add age."""
    t = rules.trim_spaces
    return raw.select(
        "member_id",
        t("first_name").alias("first_name"),
        t("last_name").alias("last_name"),
        "gender",
        "date_of_birth",
        rules.age("date_of_birth", as_of).alias("age"),
        t("address").alias("address"),
        t("city").alias("city"),
        F.upper(t("state")).alias("state"),
        "zip_code",
        "phone",
        F.lower(t("email")).alias("email"),
        "plan_type",
        "enrollment_date",
        "is_active",
        _loaded(loaded_at),
    )


def stg_procedures(raw: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Trim the procedure name and round the standard cost to cents."""
    return raw.select(
        "procedure_id",
        "cpt_code",
        rules.trim_spaces("procedure_name").alias("procedure_name"),
        "category",
        to_cents("standard_cost").alias("standard_cost"),
        _loaded(loaded_at),
    )


def stg_diagnoses(raw: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Trim the diagnosis name."""
    return raw.select(
        "diagnosis_id",
        "icd10_code",
        rules.trim_spaces("diagnosis_name").alias("diagnosis_name"),
        "category",
        _loaded(loaded_at),
    )


def claim_marks() -> dict[str, Column]:
    """The columns of staged claims that other ones tell, so that they need not be moved with a claim."""
    return {
        "days_to_submit": rules.days_to_submit("service_date", "submitted_date"),
        "is_paid": rules.status_is("claim_status", "Paid"),
        "is_denied": rules.status_is("claim_status", "Denied"),
    }


def stg_claims(raw: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Round money to cents and add days to submit, paid/denied flags and the
    per-claim approval rate (from the unrounded amounts).  Status is not trimmed.

    The amounts' micro-unit forms, and the rare large-amount approval rate,
    are projected first: the rate reads the micro-units several times, and
    splitting the work keeps each generated method small enough for the JIT.
    """
    a, b = F.col("_allowed_micros"), F.col("_billed_micros")
    micros = raw.select(
        *raw.columns,
        rules.micro_units("allowed_amount").alias("_allowed_micros"),
        rules.micro_units("billed_amount").alias("_billed_micros"),
    )
    pre = micros.select(
        *micros.columns,
        F.when(
            ~rules.is_small_micros(a, b) | a.isNull() | b.isNull(),
            rules.approval_rate_large("allowed_amount", "billed_amount"),
        ).alias("_approval_large"),
    )
    marks = claim_marks()
    return pre.select(
        "claim_id",
        "member_id",
        "provider_id",
        "procedure_id",
        "diagnosis_id",
        "service_date",
        "submitted_date",
        marks["days_to_submit"].alias("days_to_submit"),
        "claim_status",
        to_cents("billed_amount").alias("billed_amount"),
        to_cents("allowed_amount").alias("allowed_amount"),
        to_cents("paid_amount").alias("paid_amount"),
        to_cents("patient_responsibility").alias("patient_responsibility"),
        marks["is_paid"].alias("is_paid"),
        marks["is_denied"].alias("is_denied"),
        rules.approval_rate_combine(
            rules.approval_rate_small("_allowed_micros", "_billed_micros"),
            F.col("_approval_large"),
            "billed_amount",
        ).alias("approval_rate_pct"),
        _loaded(loaded_at),
    )
