"""Row-level integrity reports on the raw tables: orphans, repeats, invalid
values, broken payment identities, out-of-calendar dates, validation of codes
and contacts, and the split of claims into clean and quarantined rows.

Ids always compare exactly (case and spaces matter).  Parent id sets are
de-duplicated before they are joined, so a repeated parent never multiplies a
claim, and the joins are equi-joins Spark can broadcast or sort-merge as the
measured sizes dictate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.money import TOTAL, to_cents
from carelake.operators.quality import invalid_status
from carelake.sources.schemas import CALENDAR_END, CALENDAR_START, RAW_CLAIMS

CLAIM_COLUMNS = [f.name for f in RAW_CLAIMS.fields]


def _known(parents: DataFrame, key: str, flag: str) -> DataFrame:
    return parents.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def with_parent_flags(claims: DataFrame, members: DataFrame, providers: DataFrame) -> DataFrame:
    """Claims plus missing_member / missing_provider flags (NULL ids are missing)."""
    return (
        claims.join(_known(members, "member_id", "_member_found"), "member_id", "left")
        .join(_known(providers, "provider_id", "_provider_found"), "provider_id", "left")
        .withColumn("missing_member", F.col("_member_found").isNull())
        .withColumn("missing_provider", F.col("_provider_found").isNull())
        .drop("_member_found", "_provider_found")
    )


def orphan_claim_details(claims: DataFrame, members: DataFrame, providers: DataFrame) -> DataFrame:
    """Each claim row whose member or provider id matches no parent row."""
    flagged = with_parent_flags(claims.select("claim_id", "member_id", "provider_id"), members, providers)
    return flagged.where(F.col("missing_member") | F.col("missing_provider")).select(
        "claim_id", "member_id", "provider_id", "missing_member", "missing_provider"
    )


def duplicate_claim_ids(claims: DataFrame) -> DataFrame:
    """Claim ids on more than one row, with row and distinct-version counts.

    Rows are first collapsed to distinct whole rows with their multiplicity
    (partial aggregation absorbs exact re-sends), then counted per claim id.
    """
    versions = (
        claims.where(F.col("claim_id").isNotNull())
        .groupBy(*CLAIM_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        versions.groupBy("claim_id")
        .agg(F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("occurrences") > 1)
    )


def invalid_status_values(claims: DataFrame) -> DataFrame:
    """Each status value outside the valid five (NULL included) with its row count."""
    return (
        claims.where(invalid_status(F.col("claim_status")))
        .groupBy("claim_status")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def payment_identity_breaks(claims: DataFrame) -> DataFrame:
    """Claims whose patient responsibility differs from allowed - paid by more
    than a cent, on staged (cent-rounded) amounts."""
    staged = claims.select(
        "claim_id",
        to_cents("allowed_amount").alias("allowed_amount"),
        to_cents("paid_amount").alias("paid_amount"),
        to_cents("patient_responsibility").alias("patient_responsibility"),
    )
    gap = (F.col("allowed_amount") - F.col("paid_amount") - F.col("patient_responsibility")).cast(
        T.DecimalType(20, 2)
    )
    return staged.select("*", gap.alias("gap")).where(
        F.col("gap").isNotNull() & (F.abs(F.col("gap")) > F.lit(0.01).cast("decimal(3,2)"))
    )


def calendar_reason(service_date: Column, start: str = CALENDAR_START, end: str = CALENDAR_END) -> Column:
    return (
        F.when(service_date.isNull(), "no_service_date")
        .when(service_date < F.lit(start).cast("date"), "before_calendar")
        .when(service_date > F.lit(end).cast("date"), "after_calendar")
    )


def claims_outside_calendar(
    claims: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END
) -> DataFrame:
    """Claim rows without a calendar day, counted by cause."""
    reason = calendar_reason(F.col("service_date"), start, end)
    return (
        claims.select(reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def service_before_enrollment(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Claims for services before the member's earliest enrollment date."""
    first = members.groupBy("member_id").agg(F.min("enrollment_date").alias("enrollment_date"))
    joined = claims.select("claim_id", "member_id", "service_date").join(first, "member_id")
    return joined.where(
        F.col("service_date").isNotNull()
        & F.col("enrollment_date").isNotNull()
        & (F.col("enrollment_date") > F.col("service_date"))
    ).select(
        "claim_id", "member_id", "service_date", "enrollment_date",
        F.datediff("enrollment_date", "service_date").alias("days_before"),
    )


def claims_by_inactive_providers(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Claim counts and billed totals for providers marked inactive."""
    inactive = (
        providers.where(F.col("is_active") == F.lit(False)).select("provider_id").distinct()
    )
    return (
        claims.select("provider_id", to_cents("billed_amount").alias("billed_amount"))
        .join(inactive, "provider_id", "left_semi")
        .groupBy("provider_id")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.sum("billed_amount").cast(TOTAL).alias("total_billed"),
        )
    )


def active_members_without_claims(members: DataFrame, claims: DataFrame) -> DataFrame:
    """Distinct active members with no claim row of any status."""
    active = members.where(F.col("is_active") == F.lit(True)).select("member_id").distinct()
    claimed = claims.select("member_id").where(F.col("member_id").isNotNull()).distinct()
    return active.join(claimed, "member_id", "left_anti")


# Exactly ten ASCII digits, nothing else (\A and \z anchor the whole text).
NPI_PATTERN = r"\A[0-9]{10}\z"
# One '@' with a non-empty local part and a domain holding an inner dot, no white space.
EMAIL_PATTERN = r"(?U)\A[^@\s]+@[^@\s]+\.[^@\s]+\z"
# Five ASCII digits, optionally '-' and four more.
ZIP_PATTERN = r"\A[0-9]{5}(-[0-9]{4})?\z"


def provider_npi_validation(providers: DataFrame) -> DataFrame:
    """Provider rows whose NPI is missing or not exactly ten digits."""
    npi = F.col("npi_number")
    issue = F.when(npi.isNull(), "missing").when(~npi.rlike(NPI_PATTERN), "not_10_digits")
    return providers.select("provider_id", "npi_number", issue.alias("issue")).where(
        F.col("issue").isNotNull()
    )


def member_contact_validation(members: DataFrame) -> DataFrame:
    """Member rows with a malformed email or ZIP (NULL is missing, not malformed)."""
    email = F.trim(F.col("email"), F.lit(" "))
    zip_code = F.trim(F.col("zip_code"), F.lit(" "))
    bad_email = email.isNotNull() & ~email.rlike(EMAIL_PATTERN)
    bad_zip = zip_code.isNotNull() & ~zip_code.rlike(ZIP_PATTERN)
    return members.select(
        "member_id", bad_email.alias("bad_email"), bad_zip.alias("bad_zip")
    ).where(F.col("bad_email") | F.col("bad_zip"))


def dedupe_raw_claims(claims: DataFrame) -> DataFrame:
    """One copy of each distinct claim row (all columns, NULL equal to NULL)."""
    return claims.select(*CLAIM_COLUMNS).dropDuplicates()


def quarantine_reasons(claims: DataFrame, members: DataFrame, providers: DataFrame) -> DataFrame:
    """Raw claims plus ``reason``: the first rule each row breaks, NULL if valid.

    Rules in order: NULL claim id, unknown member, unknown provider, invalid
    status, negative billed or paid amount.  Overpaid rows stay valid.
    """
    flagged = with_parent_flags(claims.select(*CLAIM_COLUMNS), members, providers)
    reason = (
        F.when(F.col("claim_id").isNull(), "null_claim_id")
        .when(F.col("missing_member"), "orphan_member")
        .when(F.col("missing_provider"), "orphan_provider")
        .when(invalid_status(F.col("claim_status")), "invalid_status")
        .when((F.col("billed_amount") < 0) | (F.col("paid_amount") < 0), "negative_amount")
    )
    return flagged.select(*CLAIM_COLUMNS, reason.alias("reason"))


# Reference SQL (DuckDB) of the integrity reports over the raw tables.
def _integrity_sql() -> dict[str, str]:
    from carelake.functions.sql_text import cents

    valid = "'Submitted', 'Approved', 'Denied', 'Paid', 'Pending'"
    cols = ", ".join(CLAIM_COLUMNS)
    ws = r"[\t\n\v\f\r\x{85}\p{Z}]"
    q = {}
    q["orphan_claim_details"] = """
SELECT claim_id, member_id, provider_id, missing_member, missing_provider FROM (
  SELECT c.claim_id, c.member_id, c.provider_id,
         c.member_id IS NULL OR c.member_id NOT IN (SELECT member_id FROM raw_members WHERE member_id IS NOT NULL) AS missing_member,
         c.provider_id IS NULL OR c.provider_id NOT IN (SELECT provider_id FROM raw_providers WHERE provider_id IS NOT NULL) AS missing_provider
  FROM raw_claims c) WHERE missing_member OR missing_provider"""
    q["duplicate_claim_ids"] = f"""
SELECT claim_id, count(*) AS occurrences,
       (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM raw_claims d WHERE d.claim_id = c.claim_id)) AS versions
FROM raw_claims c WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(*) > 1"""
    q["invalid_status_values"] = f"""
SELECT claim_status, count(*) AS row_count FROM raw_claims
WHERE claim_status IS NULL OR claim_status NOT IN ({valid}) GROUP BY claim_status"""
    a, p, r = cents("allowed_amount"), cents("paid_amount"), cents("patient_responsibility")
    q["payment_identity_breaks"] = f"""
SELECT claim_id, allowed_amount, paid_amount, patient_responsibility,
       CAST(allowed_amount - paid_amount - patient_responsibility AS DECIMAL(20,2)) AS gap
FROM (SELECT claim_id, {a} AS allowed_amount, {p} AS paid_amount, {r} AS patient_responsibility FROM raw_claims)
WHERE abs(allowed_amount - paid_amount - patient_responsibility) > 0.01"""
    q["claims_outside_calendar"] = """
SELECT reason, count(*) AS row_count FROM (
  SELECT CASE WHEN service_date IS NULL THEN 'no_service_date'
              WHEN service_date < DATE '2020-01-01' THEN 'before_calendar'
              WHEN service_date > DATE '2026-12-31' THEN 'after_calendar' END AS reason
  FROM raw_claims) WHERE reason IS NOT NULL GROUP BY reason"""
    q["service_before_enrollment"] = """
SELECT c.claim_id, c.member_id, c.service_date, e.enrollment_date,
       CAST(e.enrollment_date - c.service_date AS INTEGER) AS days_before
FROM raw_claims c JOIN (SELECT member_id, min(enrollment_date) AS enrollment_date FROM raw_members
                       GROUP BY member_id) e ON c.member_id = e.member_id
WHERE c.service_date IS NOT NULL AND e.enrollment_date > c.service_date"""
    q["claims_by_inactive_providers"] = f"""
SELECT provider_id, count(*) AS claims, sum({cents('billed_amount')}) AS total_billed
FROM raw_claims WHERE provider_id IN (SELECT provider_id FROM raw_providers WHERE is_active = false)
GROUP BY provider_id"""
    q["active_members_without_claims"] = """
SELECT DISTINCT member_id FROM raw_members WHERE is_active = true
  AND member_id NOT IN (SELECT member_id FROM raw_claims WHERE member_id IS NOT NULL)"""
    q["provider_npi_validation"] = """
SELECT provider_id, npi_number,
       CASE WHEN npi_number IS NULL THEN 'missing' ELSE 'not_10_digits' END AS issue
FROM raw_providers WHERE npi_number IS NULL OR NOT regexp_full_match(npi_number, '[0-9]{10}')"""
    q["member_contact_validation"] = f"""
SELECT member_id, bad_email, bad_zip FROM (
  SELECT member_id,
         coalesce(NOT regexp_full_match(trim(email, ' '), '[^@{ws[1:-1]}]+@[^@{ws[1:-1]}]+\\.[^@{ws[1:-1]}]+'), false) AS bad_email,
         coalesce(NOT regexp_full_match(trim(zip_code, ' '), '[0-9]{{5}}(-[0-9]{{4}})?'), false) AS bad_zip
  FROM raw_members) WHERE bad_email OR bad_zip"""
    q["dedupe_raw_claims"] = f"SELECT DISTINCT {cols} FROM raw_claims"
    q["quarantine_invalid_claims"] = f"""
SELECT {cols},
  CASE WHEN claim_id IS NULL THEN 'null_claim_id'
       WHEN member_id IS NULL OR member_id NOT IN (SELECT member_id FROM raw_members WHERE member_id IS NOT NULL) THEN 'orphan_member'
       WHEN provider_id IS NULL OR provider_id NOT IN (SELECT provider_id FROM raw_providers WHERE provider_id IS NOT NULL) THEN 'orphan_provider'
       WHEN claim_status IS NULL OR claim_status NOT IN ({valid}) THEN 'invalid_status'
       WHEN billed_amount < 0 OR paid_amount < 0 THEN 'negative_amount' END AS reason
FROM raw_claims"""
    return q


INTEGRITY_SQL: dict[str, str] = _integrity_sql()
