"""Reference SQL (DuckDB) of the warehouse models.

Common table expressions over the raw tables: staging views, rollups, unkeyed
dimension rows, the default calendar, fact rows and claim-procedure rows.
Each report's reference query appends its own SELECT to this WITH clause.  The
test suite runs them on DuckDB and compares with the Spark results.
"""

from __future__ import annotations

from carelake.functions.sql_text import cents, dec, half_up, mean_cents


def _warehouse_sql_ctes() -> str:
    a6 = f"CAST({dec('allowed_amount', 6, 24)} * 1000000 AS HUGEINT)"
    b6 = f"CAST({dec('billed_amount', 6, 24)} * 1000000 AS HUGEINT)"
    approval = (
        f"CASE WHEN {b6} > 0 THEN CAST(CAST({half_up(f'{a6} * 10000', b6)} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) "
        f"ELSE CAST(0 AS DECIMAL(18,2)) END"
    )
    return f"""
WITH stg_providers AS (
  SELECT provider_id, trim(provider_name, ' ') AS provider_name, provider_type,
         trim(specialty, ' ') AS specialty, npi_number, trim(address, ' ') AS address,
         trim(city, ' ') AS city, upper(trim(state, ' ')) AS state, zip_code, phone, is_active
  FROM raw_providers),
stg_members AS (
  SELECT member_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
         gender, date_of_birth, CAST(2027 - year(date_of_birth) AS INTEGER) AS age,
         trim(address, ' ') AS address, trim(city, ' ') AS city,
         upper(trim(state, ' ')) AS state, zip_code, phone, lower(trim(email, ' ')) AS email,
         plan_type, enrollment_date, is_active
  FROM raw_members),
stg_procedures AS (
  SELECT procedure_id, cpt_code, trim(procedure_name, ' ') AS procedure_name, category,
         {cents('standard_cost')} AS standard_cost
  FROM raw_procedures),
stg_diagnoses AS (
  SELECT diagnosis_id, icd10_code, trim(diagnosis_name, ' ') AS diagnosis_name, category
  FROM raw_diagnoses),
stg_claims AS (
  SELECT claim_id, member_id, provider_id, procedure_id, diagnosis_id, service_date,
         submitted_date, CAST(submitted_date - service_date AS INTEGER) AS days_to_submit,
         claim_status,
         {cents('billed_amount')} AS billed_amount, {cents('allowed_amount')} AS allowed_amount,
         {cents('paid_amount')} AS paid_amount,
         {cents('patient_responsibility')} AS patient_responsibility,
         coalesce(claim_status = 'Paid', false) AS is_paid,
         coalesce(claim_status = 'Denied', false) AS is_denied,
         {approval} AS approval_rate_pct
  FROM raw_claims),
provider_metrics AS (
  SELECT provider_id, count(*) AS total_claims, sum(billed_amount) AS total_billed,
         sum(paid_amount) AS total_paid, {mean_cents('approval_rate_pct')} AS avg_approval_rate,
         count(*) FILTER (WHERE is_denied) AS denied_claims
  FROM stg_claims GROUP BY provider_id),
member_metrics AS (
  SELECT member_id, count(*) AS total_claims, sum(billed_amount) AS total_billed,
         sum(paid_amount) AS total_paid, sum(patient_responsibility) AS total_patient_paid
  FROM stg_claims GROUP BY member_id),
procedure_metrics AS (
  SELECT procedure_id, count(*) AS times_performed,
         {mean_cents('billed_amount')} AS avg_billed_amount,
         {mean_cents('paid_amount')} AS avg_paid_amount
  FROM stg_claims GROUP BY procedure_id),
diagnosis_metrics AS (
  SELECT diagnosis_id, count(*) AS times_diagnosed, sum(paid_amount) AS total_treatment_cost
  FROM stg_claims GROUP BY diagnosis_id),
provider_rows AS (
  SELECT p.*, coalesce(m.total_claims, 0) AS total_claims,
         coalesce(m.total_billed, 0) AS total_billed, coalesce(m.total_paid, 0) AS total_paid,
         coalesce(m.avg_approval_rate, 0) AS avg_approval_rate,
         coalesce(m.denied_claims, 0) AS denied_claims,
         CASE WHEN coalesce(m.total_paid, 0) >= 100000 THEN 'Top Provider'
              WHEN coalesce(m.total_paid, 0) >= 50000 THEN 'High Volume'
              WHEN coalesce(m.total_paid, 0) >= 10000 THEN 'Medium Volume'
              WHEN coalesce(m.total_paid, 0) > 0 THEN 'Low Volume'
              ELSE 'No Activity' END AS provider_tier
  FROM stg_providers p LEFT JOIN provider_metrics m ON p.provider_id = m.provider_id),
member_rows AS (
  SELECT s.member_id, s.first_name, s.last_name, s.first_name || ' ' || s.last_name AS full_name,
         s.gender, s.date_of_birth, s.age,
         CASE WHEN s.age < 18 THEN 'Child' WHEN s.age < 35 THEN 'Young Adult'
              WHEN s.age < 65 THEN 'Adult' ELSE 'Senior' END AS age_group,
         s.city, s.state, s.zip_code, s.plan_type, s.enrollment_date, s.is_active,
         coalesce(m.total_claims, 0) AS total_claims, coalesce(m.total_billed, 0) AS total_billed,
         coalesce(m.total_paid, 0) AS total_paid,
         coalesce(m.total_patient_paid, 0) AS total_patient_paid,
         CASE WHEN coalesce(m.total_claims, 0) >= 10 THEN 'High Utilizer'
              WHEN coalesce(m.total_claims, 0) >= 5 THEN 'Medium Utilizer'
              WHEN coalesce(m.total_claims, 0) > 0 THEN 'Low Utilizer'
              ELSE 'No Activity' END AS utilization_segment
  FROM stg_members s LEFT JOIN member_metrics m ON s.member_id = m.member_id),
procedure_rows AS (
  SELECT p.*, coalesce(m.times_performed, 0) AS times_performed,
         coalesce(m.avg_billed_amount, 0) AS avg_billed_amount,
         coalesce(m.avg_paid_amount, 0) AS avg_paid_amount,
         CASE WHEN p.standard_cost >= 10000 THEN 'High Cost'
              WHEN p.standard_cost >= 1000 THEN 'Medium Cost'
              WHEN p.standard_cost >= 100 THEN 'Standard Cost' ELSE 'Low Cost' END AS cost_tier
  FROM stg_procedures p LEFT JOIN procedure_metrics m ON p.procedure_id = m.procedure_id),
diagnosis_rows AS (
  SELECT d.*, coalesce(m.times_diagnosed, 0) AS times_diagnosed,
         coalesce(m.total_treatment_cost, 0) AS total_treatment_cost
  FROM stg_diagnoses d LEFT JOIN diagnosis_metrics m ON d.diagnosis_id = m.diagnosis_id),
calendar AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date,
         CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         dayofweek(d) IN (0, 6) AS is_weekend
  FROM (SELECT CAST(range AS DATE) AS d
        FROM range(DATE '2020-01-01', DATE '2027-01-01', INTERVAL 1 DAY))),
fact_rows AS (
  SELECT c.*, m.plan_type, p.state AS provider_state, p.city AS provider_city,
         p.specialty AS provider_specialty, d.date_key AS service_date_key,
         d.year AS service_year, d.month AS service_month, d.is_weekend,
         CASE WHEN c.days_to_submit <= 7 THEN 'Fast' WHEN c.days_to_submit <= 14 THEN 'Normal'
              WHEN c.days_to_submit <= 30 THEN 'Slow' ELSE 'Very Slow' END AS submission_speed,
         CAST(c.billed_amount - c.paid_amount AS DECIMAL(19,2)) AS write_off_amount,
         CASE WHEN c.billed_amount >= 10000 THEN 'High Cost' WHEN c.billed_amount >= 1000 THEN 'Medium Cost'
              WHEN c.billed_amount >= 100 THEN 'Standard Cost' ELSE 'Low Cost' END AS claim_size,
         m.member_id IS NOT NULL AS has_member, p.provider_id IS NOT NULL AS has_provider,
         pr.procedure_id IS NOT NULL AS has_procedure, dx.diagnosis_id IS NOT NULL AS has_diagnosis
  FROM stg_claims c
  LEFT JOIN stg_members m ON c.member_id = m.member_id
  LEFT JOIN stg_providers p ON c.provider_id = p.provider_id
  LEFT JOIN stg_procedures pr ON c.procedure_id = pr.procedure_id
  LEFT JOIN stg_diagnoses dx ON c.diagnosis_id = dx.diagnosis_id
  LEFT JOIN calendar d ON c.service_date = d.date),
claim_procedure_rows AS (
  SELECT c.claim_id, c.procedure_id, c.billed_amount, c.paid_amount, c.claim_status, c.is_paid,
         pr.cpt_code, pr.procedure_name, pr.category AS procedure_category,
         pr.standard_cost, p.specialty AS provider_specialty,
         CAST(c.billed_amount - pr.standard_cost AS DECIMAL(19,2)) AS cost_variance,
         CASE WHEN c.billed_amount > pr.standard_cost * 1.5 THEN 'Above Standard'
              WHEN c.billed_amount < pr.standard_cost * 0.8 THEN 'Below Standard'
              ELSE 'Within Range' END AS cost_variance_category
  FROM stg_claims c
  LEFT JOIN fact_rows f ON c.claim_id = f.claim_id
  LEFT JOIN stg_members m ON c.member_id = m.member_id
  LEFT JOIN stg_providers p ON c.provider_id = p.provider_id
  LEFT JOIN stg_procedures pr ON c.procedure_id = pr.procedure_id
  LEFT JOIN calendar d ON c.service_date = d.date)
"""


WAREHOUSE_SQL_CTES = _warehouse_sql_ctes()
