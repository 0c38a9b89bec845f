"""Declared schemas of the five raw tables and the value domains of the warehouse.

Every field is nullable so that bad rows reach the quality checks instead of
failing the load.  Codes (ZIP, NPI, CPT, ICD-10) are text so leading zeros
survive; money is DOUBLE in the raw layer and exact decimals from staging on.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {"STRING": T.StringType(), "DATE": T.DateType(), "DOUBLE": T.DoubleType(),
          "BOOLEAN": T.BooleanType()}


def _fields(spec: str) -> T.StructType:
    """A nullable StructType from 'name TYPE, ...' over the four raw column types."""
    pairs = [part.split() for part in spec.split(",")]
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in pairs])


RAW_PROVIDERS = _fields(
    "provider_id STRING, provider_name STRING, provider_type STRING, specialty STRING, "
    "npi_number STRING, address STRING, city STRING, state STRING, zip_code STRING, "
    "phone STRING, is_active BOOLEAN"
)

RAW_MEMBERS = _fields(
    "member_id STRING, first_name STRING, last_name STRING, gender STRING, "
    "date_of_birth DATE, address STRING, city STRING, state STRING, zip_code STRING, "
    "phone STRING, email STRING, plan_type STRING, enrollment_date DATE, is_active BOOLEAN"
)

RAW_PROCEDURES = _fields(
    "procedure_id STRING, cpt_code STRING, procedure_name STRING, category STRING, "
    "standard_cost DOUBLE"
)

RAW_DIAGNOSES = _fields(
    "diagnosis_id STRING, icd10_code STRING, diagnosis_name STRING, category STRING"
)

RAW_CLAIMS = _fields(
    "claim_id STRING, member_id STRING, provider_id STRING, procedure_id STRING, "
    "diagnosis_id STRING, service_date DATE, submitted_date DATE, claim_status STRING, "
    "billed_amount DOUBLE, allowed_amount DOUBLE, paid_amount DOUBLE, "
    "patient_responsibility DOUBLE"
)

# Raw tables in load order, with their declared schemas.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_providers": RAW_PROVIDERS,
    "raw_members": RAW_MEMBERS,
    "raw_procedures": RAW_PROCEDURES,
    "raw_diagnoses": RAW_DIAGNOSES,
    "raw_claims": RAW_CLAIMS,
}

# The key (first) column of each raw table.
RAW_KEYS: dict[str, str] = {
    "raw_providers": "provider_id",
    "raw_members": "member_id",
    "raw_procedures": "procedure_id",
    "raw_diagnoses": "diagnosis_id",
    "raw_claims": "claim_id",
}

# The five valid claim statuses, compared exactly (case and spaces matter).
VALID_STATUSES = ["Submitted", "Approved", "Denied", "Paid", "Pending"]

# Provider types and specialties of the provider catalogue.
PROVIDER_TYPES = ["Hospital", "Clinic", "Private Practice", "Urgent Care"]
SPECIALTIES = [
    "Cardiology", "Dermatology", "Emergency Medicine", "Family Medicine",
    "Internal Medicine", "Neurology", "Oncology", "Orthopedics", "Pediatrics",
    "Psychiatry", "Radiology", "Surgery", "Urology",
]

# Member genders and plan types.
GENDERS = ["M", "F"]
PLAN_TYPES = ["HMO", "PPO", "EPO", "POS", "HDHP"]

# Procedure categories, in the order used by the specialty pivot report.
PROCEDURE_CATEGORIES = ["E&M", "Lab", "Radiology", "Surgery", "Cardiology"]

# Default calendar of the date dimension and the default as-of date.
CALENDAR_START = "2020-01-01"
CALENDAR_END = "2026-12-31"
DEFAULT_AS_OF = "2027-06-30"
