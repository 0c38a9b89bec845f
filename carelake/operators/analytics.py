"""Analytical reports over the star schema.

Reports read unkeyed fact rows (``Warehouse.claim_rows``) or dimension rows, so
they never pay for the global numbering that surrogate keys need; the rows and
their multiplicities are those of the keyed facts.  Every report is a grouped
aggregate with map-side partial aggregation, and top-k reports rank in two
stages so that no single task receives a whole large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import rules
from carelake.functions.money import (
    RATE,
    TOTAL,
    cents_sum_mean,
    mean_int,
    mean_money,
    pct,
    pct_money,
)
from carelake.functions.sql_text import cents
from carelake.sources.schemas import PROCEDURE_CATEGORIES


def _rows() -> Column:
    return F.count(F.lit(1))


def top_providers(provider_rows: DataFrame, k: int = 10) -> DataFrame:
    """The k Top Provider rows with the highest total paid, ties by provider_id."""
    return (
        provider_rows.where(F.col("provider_tier") == "Top Provider")
        .orderBy(F.col("total_paid").desc(), F.col("provider_id").asc_nulls_last())
        .limit(k)
        .select("provider_name", "specialty", "provider_tier", "total_claims", "total_paid")
    )


def member_utilization(member_rows: DataFrame) -> DataFrame:
    """Members and mean paid per member by age group and utilisation segment."""
    return (
        member_rows.groupBy("age_group", "utilization_segment")
        .agg(
            _rows().alias("member_count"),
            F.avg(F.col("total_paid").cast("double")).alias("avg_paid"),
        )
        .orderBy("age_group", "utilization_segment")
    )


def claim_status_distribution(fact_rows: DataFrame) -> DataFrame:
    """Claims, billed and paid totals and mean approval rate per exact status."""
    return fact_rows.groupBy("claim_status").agg(
        _rows().alias("claims"),
        F.sum("billed_amount").cast(TOTAL).alias("billed"),
        F.sum("paid_amount").cast(TOTAL).alias("paid"),
        F.avg(F.col("approval_rate_pct").cast("double")).alias("avg_approval"),
    )


def provider_tier_distribution(provider_rows: DataFrame) -> DataFrame:
    return provider_rows.groupBy("provider_tier").agg(
        _rows().alias("providers"), F.sum("total_paid").cast(TOTAL).alias("total_paid")
    )


def plan_type_cost_share(member_rows: DataFrame) -> DataFrame:
    """Members, claims, plan and patient totals and the patient's share per plan."""
    agg = member_rows.groupBy("plan_type").agg(
        F.count_distinct("member_id").alias("members"),
        F.sum("total_claims").cast("long").alias("claims"),
        F.sum("total_paid").cast(TOTAL).alias("total_paid"),
        F.sum("total_patient_paid").cast(TOTAL).alias("total_patient_paid"),
    )
    both = F.col("total_paid") + F.col("total_patient_paid")
    return agg.select(
        "plan_type", "members", "claims", "total_paid", "total_patient_paid",
        pct_money(F.col("total_patient_paid"), both).alias("patient_share_pct"),
    )


def claim_procedure_rows(claim_rows: DataFrame) -> DataFrame:
    """The rows of fact_claim_procedures as weighted claim rows.

    fact_claim_procedures joins each claim row to every fact_claims row with the
    same claim_id, so a claim row stands for ``_w`` = (fact rows sharing its
    claim_id) identical report rows; a NULL claim_id matches nothing and counts
    once.  Reports aggregate with that weight instead of materialising the
    repeats, which grow with the square of a repeated claim_id.
    """
    per_id = (
        claim_rows.where(F.col("claim_id").isNotNull())
        .groupBy("claim_id")
        .agg(F.count(F.lit(1)).alias("_w"))
        .where("_w > 1")  # the few repeated ids; any other claim counts once
    )
    return (
        claim_rows.join(per_id, "claim_id", "left")
        .withColumn("_w", F.coalesce(F.col("_w"), F.lit(1).cast("long")))
        .withColumn("cost_variance", rules.cost_variance("billed_amount", "standard_cost"))
        .withColumn(
            "cost_variance_category",
            rules.cost_variance_category("billed_amount", "standard_cost"),
        )
    )


def _weighted_mean_money(c: str) -> Column:
    w = F.col("_w")
    return cents_sum_mean(
        F.sum(F.col(c) * w), F.sum(F.when(F.col(c).isNotNull(), w))
    ).cast(RATE)


def procedure_cost_analysis(fcp_rows: DataFrame) -> DataFrame:
    """Per procedure category and CPT code: rows, mean billed, mean variance and
    the share billed above standard (over weighted claim-procedure rows)."""
    w = F.col("_w")
    rows = F.sum(w)
    above = F.sum(F.when(F.col("cost_variance_category") == "Above Standard", w).otherwise(0))
    return fcp_rows.groupBy("procedure_category", "cpt_code").agg(
        rows.alias("claims"),
        _weighted_mean_money("billed_amount").alias("avg_billed"),
        _weighted_mean_money("cost_variance").alias("avg_cost_variance"),
        pct(above, rows).alias("pct_above_standard"),
    )


def approval_rate_trend(fact_rows: DataFrame) -> DataFrame:
    """Monthly claims, mean approval rate and denial rate through the calendar."""
    return fact_rows.groupBy("service_year", "service_month").agg(
        _rows().alias("claims"),
        mean_money("approval_rate_pct").alias("avg_approval_rate"),
        pct(F.count_if(F.col("is_denied")), _rows()).alias("denial_rate_pct"),
    )


def care_by_geography(fact_rows: DataFrame) -> DataFrame:
    """Per provider state: claims, distinct members and providers, paid total."""
    return fact_rows.groupBy(F.col("provider_state").alias("state")).agg(
        _rows().alias("claims"),
        F.count_distinct("member_id").alias("members"),
        F.count_distinct("provider_id").alias("providers"),
        F.sum("paid_amount").cast(TOTAL).alias("total_paid"),
    )


def submission_performance(fact_rows: DataFrame) -> DataFrame:
    return fact_rows.groupBy("submission_speed").agg(
        _rows().alias("claims"),
        mean_int("days_to_submit").alias("avg_days_to_submit"),
        F.sum("billed_amount").cast(TOTAL).alias("total_billed"),
    )


def denial_analysis(fact_rows: DataFrame) -> DataFrame:
    """Per provider specialty: claims, denials, denial rate, billed on denials."""
    denied = F.count_if(F.col("is_denied"))
    return fact_rows.groupBy(F.col("provider_specialty").alias("specialty")).agg(
        _rows().alias("claims"),
        denied.alias("denied_claims"),
        pct(denied, _rows()).alias("denial_rate_pct"),
        F.coalesce(
            F.sum(F.when(F.col("is_denied"), F.col("billed_amount"))),
            F.lit(0),
        ).cast(TOTAL).alias("denied_billed"),
    )


def specialty_category_pivot(fcp_rows: DataFrame) -> DataFrame:
    """Claim-procedure rows per provider specialty, one column per procedure
    category plus one for every other or missing category."""
    names = ["em", "lab", "radiology", "surgery", "cardiology"]
    bucket = F.coalesce(
        *[
            F.when(F.col("procedure_category") == cat, F.lit(name))
            for cat, name in zip(PROCEDURE_CATEGORIES, names)
        ],
        F.lit("other_category"),
    )
    wide = (
        fcp_rows.select(F.col("provider_specialty").alias("specialty"), bucket.alias("_bucket"), "_w")
        .groupBy("specialty")
        .pivot("_bucket", names + ["other_category"])
        .agg(F.sum("_w"))
    )
    return wide.select(
        "specialty",
        *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names + ["other_category"]],
    )


def paid_rollup_state_city(fact_rows: DataFrame) -> DataFrame:
    """Paid totals by provider state and city, with state subtotals and a grand total."""
    cities = fact_rows.groupBy(
        F.col("provider_state").alias("state"), F.col("provider_city").alias("city")
    ).agg(_rows().alias("claims"), F.sum("paid_amount").cast(TOTAL).alias("total_paid"))
    r = cities.rollup("state", "city").agg(
        F.grouping_id().alias("_gid"),
        F.sum("claims").alias("claims"),
        F.sum("total_paid").cast(TOTAL).alias("total_paid"),
    )
    level = F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "state").otherwise("all")
    return r.select(level.alias("grouping_level"), "state", "city", "claims", "total_paid")


def weekend_service_share(fact_rows: DataFrame) -> DataFrame:
    """Per calendar year: claims, weekend claims and weekend share."""
    weekend = F.count_if(F.col("is_weekend"))
    return (
        fact_rows.where(F.col("service_date_key").isNotNull())
        .groupBy("service_year")
        .agg(
            _rows().alias("claims"),
            weekend.alias("weekend_claims"),
            pct(weekend, _rows()).alias("weekend_share_pct"),
        )
    )


def top_within_groups(
    df: DataFrame,
    group_cols: list[str],
    order: list,
    k: int,
    rank_name: str,
    rank_fn=F.row_number,
    salt_buckets: int | None = None,
    salt_cols: list[str] | None = None,
) -> DataFrame:
    """Rows ranked 1..k within each group, computed in two stages.

    A group may be huge (one category holding most rows).  Each group is first
    split into ``salt_buckets`` sub-groups by a hash of ``salt_cols``; a row
    whose rank in the whole group is at most k also has rank at most k in its
    sub-group, so the sub-group top-k rows are the only candidates.  The final
    ranking runs over at most ``k * salt_buckets`` candidates per group.  This
    holds for ``row_number`` with a total order and for ``rank``.  By default
    a group splits into as many sub-groups as the session has shuffle
    partitions, so a hot group spreads like any other shuffle.
    """
    salt_cols = salt_cols or df.columns
    if salt_buckets is None:
        salt_buckets = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salt_buckets))
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    candidates = (
        df.withColumn("_salt", salt)
        .withColumn("_local", rank_fn().over(local))
        .where(F.col("_local") <= k)
        .drop("_salt", "_local")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return candidates.withColumn(rank_name, rank_fn().over(final)).where(F.col(rank_name) <= k)


def top_diagnoses_by_cost(diagnosis_rows: DataFrame, k: int = 3) -> DataFrame:
    """The k diagnoses with the highest paid treatment cost in each category."""
    ranked = top_within_groups(
        diagnosis_rows,
        ["category"],
        [F.col("total_treatment_cost").desc(), F.col("diagnosis_id").asc_nulls_last()],
        k,
        "cost_rank",
        salt_cols=["diagnosis_id"],
    )
    return ranked.select(
        "category", "cost_rank", "diagnosis_id", "diagnosis_name", "times_diagnosed",
        "total_treatment_cost",
    )


def provider_rank_in_specialty(provider_rows: DataFrame, k: int = 3) -> DataFrame:
    """Providers ranked by total paid within their specialty (ties share a rank)."""
    ranked = top_within_groups(
        provider_rows, ["specialty"], [F.col("total_paid").desc()], k, "paid_rank",
        rank_fn=F.rank,
    )
    return ranked.select("specialty", "provider_id", "provider_name", "total_paid", "paid_rank")


# Reference SQL (DuckDB) of each report over the raw tables; see
# carelake.operators.warehouse for the shared WITH clause.
def _report_sql(select: str) -> str:
    from carelake.operators.warehouse_sql import WAREHOUSE_SQL_CTES

    return WAREHOUSE_SQL_CTES + select


def _sql():
    from carelake.functions.sql_text import mean_cents, pct, pct_money

    q = {}
    q["top_providers"] = """
SELECT provider_name, specialty, provider_tier, total_claims, total_paid FROM provider_rows
WHERE provider_tier = 'Top Provider' ORDER BY total_paid DESC, provider_id LIMIT 10"""
    q["member_utilization"] = """
SELECT age_group, utilization_segment, count(*) AS member_count,
       avg(CAST(total_paid AS DOUBLE)) AS avg_paid
FROM member_rows GROUP BY age_group, utilization_segment ORDER BY age_group, utilization_segment"""
    q["claim_status_distribution"] = """
SELECT claim_status, count(*) AS claims, sum(billed_amount) AS billed, sum(paid_amount) AS paid,
       avg(CAST(approval_rate_pct AS DOUBLE)) AS avg_approval
FROM fact_rows GROUP BY claim_status"""
    q["provider_tier_distribution"] = """
SELECT provider_tier, count(*) AS providers, sum(total_paid) AS total_paid
FROM provider_rows GROUP BY provider_tier"""
    q["plan_type_cost_share"] = f"""
SELECT plan_type, count(DISTINCT member_id) AS members, sum(total_claims) AS claims,
       sum(total_paid) AS total_paid, sum(total_patient_paid) AS total_patient_paid,
       {pct_money('sum(total_patient_paid)', 'sum(total_paid) + sum(total_patient_paid)')}
         AS patient_share_pct
FROM member_rows GROUP BY plan_type"""
    q["procedure_cost_analysis"] = f"""
SELECT procedure_category, cpt_code, count(*) AS claims,
       {mean_cents('billed_amount')} AS avg_billed,
       {mean_cents('cost_variance')} AS avg_cost_variance,
       {pct("count(*) FILTER (WHERE cost_variance_category = 'Above Standard')", 'count(*)')}
         AS pct_above_standard
FROM claim_procedure_rows GROUP BY procedure_category, cpt_code"""
    q["approval_rate_trend"] = f"""
SELECT service_year, service_month, count(*) AS claims,
       {mean_cents('approval_rate_pct')} AS avg_approval_rate,
       {pct('count(*) FILTER (WHERE is_denied)', 'count(*)')} AS denial_rate_pct
FROM fact_rows GROUP BY service_year, service_month"""
    q["care_by_geography"] = """
SELECT provider_state AS state, count(*) AS claims, count(DISTINCT member_id) AS members,
       count(DISTINCT provider_id) AS providers, sum(paid_amount) AS total_paid
FROM fact_rows GROUP BY provider_state"""
    q["submission_performance"] = f"""
SELECT submission_speed, count(*) AS claims,
       CASE WHEN count(days_to_submit) > 0 THEN CAST(CAST(
         (CASE WHEN sum(days_to_submit) < 0 THEN -1 ELSE 1 END) *
         ((2 * abs(CAST(sum(days_to_submit) AS HUGEINT) * 100) + count(days_to_submit))
          // (2 * count(days_to_submit))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END
         AS avg_days_to_submit,
       sum(billed_amount) AS total_billed
FROM fact_rows GROUP BY submission_speed"""
    q["denial_analysis"] = f"""
SELECT provider_specialty AS specialty, count(*) AS claims,
       count(*) FILTER (WHERE is_denied) AS denied_claims,
       {pct('count(*) FILTER (WHERE is_denied)', 'count(*)')} AS denial_rate_pct,
       coalesce(sum(billed_amount) FILTER (WHERE is_denied), 0) AS denied_billed
FROM fact_rows GROUP BY provider_specialty"""
    q["specialty_category_pivot"] = """
SELECT provider_specialty AS specialty,
       count(*) FILTER (WHERE procedure_category = 'E&M') AS em,
       count(*) FILTER (WHERE procedure_category = 'Lab') AS lab,
       count(*) FILTER (WHERE procedure_category = 'Radiology') AS radiology,
       count(*) FILTER (WHERE procedure_category = 'Surgery') AS surgery,
       count(*) FILTER (WHERE procedure_category = 'Cardiology') AS cardiology,
       count(*) FILTER (WHERE procedure_category IS NULL OR procedure_category NOT IN
         ('E&M', 'Lab', 'Radiology', 'Surgery', 'Cardiology')) AS other_category
FROM claim_procedure_rows GROUP BY provider_specialty"""
    q["paid_rollup_state_city"] = """
SELECT 'city' AS grouping_level, provider_state AS state, provider_city AS city,
       count(*) AS claims, sum(paid_amount) AS total_paid
FROM fact_rows GROUP BY provider_state, provider_city
UNION ALL
SELECT 'state', provider_state, NULL, count(*), sum(paid_amount) FROM fact_rows GROUP BY provider_state
UNION ALL
SELECT 'all', NULL, NULL, count(*), sum(paid_amount) FROM fact_rows"""
    q["weekend_service_share"] = f"""
SELECT service_year, count(*) AS claims, count(*) FILTER (WHERE is_weekend) AS weekend_claims,
       {pct('count(*) FILTER (WHERE is_weekend)', 'count(*)')} AS weekend_share_pct
FROM fact_rows WHERE service_date_key IS NOT NULL GROUP BY service_year"""
    q["top_diagnoses_by_cost"] = """
SELECT category, cost_rank, diagnosis_id, diagnosis_name, times_diagnosed, total_treatment_cost
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY category
        ORDER BY total_treatment_cost DESC, diagnosis_id) AS INTEGER) AS cost_rank
      FROM diagnosis_rows) WHERE cost_rank <= 3"""
    q["provider_rank_in_specialty"] = """
SELECT specialty, provider_id, provider_name, total_paid, paid_rank
FROM (SELECT *, CAST(rank() OVER (PARTITION BY specialty ORDER BY total_paid DESC) AS INTEGER)
        AS paid_rank FROM provider_rows) WHERE paid_rank <= 3"""
    q["provider_denial_trend"] = f"""
SELECT CAST(date_trunc('month', service_date) AS DATE) AS service_month, provider_specialty AS specialty,
       submission_speed, count(*) AS claims, count(*) FILTER (WHERE is_denied) AS denied_claims,
       {pct('count(*) FILTER (WHERE is_denied)', 'count(*)')} AS denial_rate_pct
FROM fact_rows WHERE service_date IS NOT NULL GROUP BY 1, 2, 3"""
    q["member_cost_concentration"] = f"""
, totals AS (SELECT member_id, sum(paid_amount) AS total_paid FROM stg_claims
             WHERE member_id IS NOT NULL GROUP BY member_id),
ranked AS (SELECT total_paid, row_number() OVER (ORDER BY total_paid DESC) AS r,
                  count(*) OVER () AS n FROM totals),
cuts AS (SELECT p AS top_percent, CAST(ceil(p * (SELECT count(*) FROM totals) / 100.0) AS BIGINT) AS top_members
         FROM (VALUES (1), (5), (10)) v(p))
SELECT c.top_percent, c.top_members,
       coalesce((SELECT sum(total_paid) FROM ranked WHERE r <= c.top_members), 0) AS top_paid,
       (SELECT sum(total_paid) FROM totals) AS total_paid,
       {pct_money('coalesce((SELECT sum(total_paid) FROM ranked WHERE r <= c.top_members), 0)', '(SELECT sum(total_paid) FROM totals)')} AS share_pct
FROM cuts c"""
    return {k: _report_sql(v) for k, v in q.items()}


REPORT_SQL: dict[str, str] = _sql()


def provider_denial_trend(fact_rows: DataFrame) -> DataFrame:
    """Monthly denial rate per provider specialty and filing-speed band.

    Tracks payer behaviour over time: rows are fact rows with a service date,
    grouped by service month, the provider's staged specialty (NULL when the
    provider is unknown) and the submission speed band of the claim.
    """
    denied = F.count_if(F.col("is_denied"))
    return (
        fact_rows.where(F.col("service_date").isNotNull())
        .groupBy(
            F.trunc("service_date", "month").alias("service_month"),
            F.col("provider_specialty").alias("specialty"),
            "submission_speed",
        )
        .agg(_rows().alias("claims"), denied.alias("denied_claims"), pct(denied, _rows()).alias("denial_rate_pct"))
    )


def claims_by_calendar_day(dim_dates: DataFrame, stg_claims: DataFrame) -> DataFrame:
    """Every day of the calendar with its claims and what was paid for them.

    Days without care are rows too, so that gaps in the feed show and moving
    averages over the rows are averages over days.
    """
    days = stg_claims.groupBy(F.col("service_date").alias("date")).agg(
        F.count(F.lit(1)).alias("claims"), F.sum("paid_amount").cast(TOTAL).alias("total_paid")
    )
    zero = F.lit(0)
    return dim_dates.drop("loaded_at").join(days, "date", "left").select(
        *[c for c in dim_dates.columns if c != "loaded_at"],
        F.coalesce("claims", zero).alias("claims"), F.coalesce("total_paid", zero).cast(TOTAL).alias("total_paid"),
    )


#: Reference SQL (DuckDB): the calendar dimension without its load timestamp.
DIM_DATES_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(dayofweek(d) AS INTEGER) AS day_of_week, strftime(d, '%b') AS month_name, strftime(d, '%a') AS day_name,
       'Q' || quarter(d) AS quarter_name, dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2020-01-01', DATE '2027-01-01', INTERVAL 1 DAY))"""

#: Reference SQL (DuckDB): claims counted on each day of that calendar.
CLAIMS_BY_CALENDAR_DAY_SQL = f"""
SELECT d.*, count(c.service_date) AS claims, CAST(coalesce(sum({cents('c.paid_amount')}), 0) AS DECIMAL(28,2)) AS total_paid
FROM ({DIM_DATES_SQL}) d LEFT JOIN raw_claims c ON c.service_date = d.date GROUP BY ALL"""


def member_cost_concentration(member_totals: DataFrame, shares: tuple[int, ...] = (1, 5, 10)) -> DataFrame:
    """Share of all paid carried by the top 1, 5 and 10 percent of members.

    ``member_totals`` has one row per member with ``total_paid``.  Members are
    ranked 1..N by total paid, highest first, with the cluster-wide gap-free
    numbering (no single-task window); the top p percent are the first
    ceil(p * N / 100) ranks.  Ties at the cut do not change the sum.
    """
    from carelake.operators.keys import with_surrogate_key

    ranked = with_surrogate_key(
        member_totals.select("member_id", "total_paid", (-F.col("total_paid")).alias("_neg_paid")),
        ["_neg_paid"],
        "paid_rank",
    )
    n = ranked.count()  # one number reaches the driver
    aggs = [F.sum("total_paid").cast(TOTAL).alias("total_paid")]
    cuts = {p: -(-p * n // 100) for p in shares}  # ceil(p * n / 100)
    for p, cut in cuts.items():
        aggs.append(F.sum(F.when(F.col("paid_rank") <= cut, F.col("total_paid"))).alias(f"_top{p}"))
    summary = ranked.agg(*aggs)
    return summary.select(
        F.explode(
            F.array(*[
                F.struct(
                    F.lit(p).alias("top_percent"),
                    F.lit(cut).cast("long").alias("top_members"),
                    F.coalesce(F.col(f"_top{p}"), F.lit(0)).cast(TOTAL).alias("top_paid"),
                )
                for p, cut in cuts.items()
            ])
        ).alias("s"),
        "total_paid",
    ).select(
        "s.top_percent", "s.top_members", "s.top_paid", "total_paid",
        pct_money(F.col("s.top_paid"), F.col("total_paid")).alias("share_pct"),
    )
