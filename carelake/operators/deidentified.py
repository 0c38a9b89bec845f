"""Claims for research: people can be followed across claims, but not recognised.

A person is named by a keyed hash (HMAC-SHA-256) of the member id.  Days become years,
ages above 89 become 90, and of the address only the state is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import rules
from carelake.operators.current_claims import CURRENT_CLAIMS_SQL, current_members
from carelake.sources.raw import RawTables

OLDEST = 90


def keyed_token(value: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of a text as 64 hex digits; NULL for NULL.

    The padded key is part of the query plan, so keep event logs of such jobs as safe as the secret.
    """
    if len(secret) > 64:
        raise ValueError("the secret may have 64 bytes at most")
    inner, outer = (F.lit(bytes(b ^ pad for b in secret.ljust(64, b"\0"))) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, F.encode(value, "utf-8")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def deidentify(mart: DataFrame, raw: RawTables, secret: bytes) -> DataFrame:
    """The claims of known members in ``mart`` without identifiers, exact dates or small areas."""
    people = current_members(raw.members).select(
        "member_id", "gender", F.year("date_of_birth").alias("_born"), F.upper(rules.trim_spaces("state")).alias("state")
    )
    procedures = raw.procedures.groupBy("procedure_id").agg(F.min("cpt_code").alias("cpt_code"))
    diagnoses = raw.diagnoses.groupBy("diagnosis_id").agg(F.min("icd10_code").alias("icd10_code"))
    age = F.year("service_date") - F.col("_born")
    return (
        mart.join(people, "member_id")
        .join(procedures, "procedure_id", "left")
        .join(diagnoses, "diagnosis_id", "left")
        .select(
            keyed_token(F.col("member_id"), secret).alias("person_token"),
            "gender",
            F.when(age.isNotNull(), F.least(age, F.lit(OLDEST))).alias("age_at_service"),
            "state", "plan_type", F.year("service_date").alias("service_year"), "specialty", "cpt_code", "icd10_code",
            "claim_status", "billed_amount", "allowed_amount", "paid_amount", "patient_responsibility",
        )
    )


#: Reference SQL (DuckDB): the extract with the member id in place of the person's token.
IDENTIFIED_CLAIMS_SQL = f"""
WITH people AS (
  SELECT upper(trim(member_id, ' ')) AS member_id, gender, date_of_birth, upper(trim(state, ' ')) AS state
  FROM raw_members WHERE member_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY upper(trim(member_id, ' ')) ORDER BY enrollment_date DESC NULLS LAST,
    raw_members.member_id, first_name NULLS LAST, last_name NULLS LAST, gender NULLS LAST, date_of_birth NULLS LAST,
    address NULLS LAST, city NULLS LAST, raw_members.state NULLS LAST) = 1)
SELECT c.member_id, p.gender, CAST(CASE WHEN year(service_date) - year(date_of_birth) > 89 THEN 90
         ELSE year(service_date) - year(date_of_birth) END AS INTEGER) AS age_at_service,
       p.state, plan_type, CAST(year(service_date) AS INTEGER) AS service_year, specialty,
       (SELECT min(cpt_code) FROM raw_procedures r WHERE r.procedure_id = c.procedure_id) AS cpt_code,
       (SELECT min(icd10_code) FROM raw_diagnoses r WHERE r.diagnosis_id = c.diagnosis_id) AS icd10_code,
       claim_status, billed_amount, allowed_amount, paid_amount, patient_responsibility
FROM ({CURRENT_CLAIMS_SQL}) c JOIN people p USING (member_id)"""
