"""Episodes of care: what a provider's patients cost from the first visit for an illness to the last.

A member's claims for one category of diagnosis belong together as long as no more than
``gap_days`` pass from one service date to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.money import TOTAL
from carelake.operators.current_claims import CURRENT_CLAIMS_SQL, repaired
from carelake.sources.raw import RawTables

GAP_DAYS = 30


def provider_episodes(mart: DataFrame, raw: RawTables, gap_days: int = GAP_DAYS) -> DataFrame:
    """One row per episode: (member_id, diagnosis_category, starts, provider_id, cost).

    An episode belongs to the provider who was paid most in it, the first id of equals.
    Claims are summed by day first, so the window sees at most one row per member, category and day.
    """
    ill = ["member_id", "diagnosis_category"]
    known = lambda parents, key: parents.select(repaired(key).alias(key)).distinct()
    paid = (
        mart.where(F.col("service_date").isNotNull() & F.col("diagnosis_category").isNotNull())
        .groupBy(*ill, "service_date", "provider_id")
        .agg(F.coalesce(F.sum("paid_amount"), F.lit(0)).cast(TOTAL).alias("paid"))
        .join(known(raw.members, "member_id"), "member_id", "left_semi")
        .join(known(raw.providers, "provider_id"), "provider_id", "left_semi")
    )
    in_order = Window.partitionBy(*ill).orderBy("service_date")
    since = F.datediff("service_date", F.lag("service_date").over(in_order))
    first = F.when(since.isNull() | (since > gap_days), F.col("service_date"))
    days = paid.select(*ill, "service_date").distinct().withColumn("first", first)
    starts = days.select(*ill, "service_date", F.max("first").over(in_order).alias("starts"))
    shares = paid.join(starts, [*ill, "service_date"]).groupBy(*ill, "starts", "provider_id").agg(F.sum("paid").cast(TOTAL).alias("paid"))
    most = F.min(F.struct((-F.col("paid")).alias("less"), "provider_id"))
    return shares.groupBy(*ill, "starts").agg(most.alias("most"), F.sum("paid").cast(TOTAL).alias("cost")).select(
        *ill, "starts", "most.provider_id", "cost"
    )


def provider_episode_costs(episodes: DataFrame) -> DataFrame:
    """What each provider's episodes cost, beside the mean cost of episodes of the same kinds.

    ``cost_index`` is above 1 where a provider costs more than the average of the same illnesses.
    """
    by_kind = episodes.groupBy("provider_id", "diagnosis_category").agg(
        F.count("*").alias("episodes"), F.sum("cost").cast(TOTAL).alias("cost")
    )
    kinds = by_kind.groupBy("diagnosis_category").agg((F.sum("cost").cast("double") / F.sum("episodes")).alias("mean_cost"))
    costs = by_kind.join(kinds, "diagnosis_category").groupBy("provider_id").agg(
        F.sum("episodes").alias("episodes"), F.sum("cost").cast(TOTAL).alias("actual_paid"),
        F.sum(F.col("episodes") * F.col("mean_cost")).alias("expected_paid"),
    )
    index = F.when(F.col("expected_paid") != 0, F.col("actual_paid").cast("double") / F.col("expected_paid"))
    return costs.withColumn("cost_index", index)


# Reference SQL (DuckDB) over the raw tables.
PROVIDER_EPISODE_COSTS_SQL = f"""WITH claim AS (
  SELECT member_id, diagnosis_category, service_date, provider_id, coalesce(paid_amount, 0) AS paid FROM ({CURRENT_CLAIMS_SQL})
  WHERE service_date IS NOT NULL AND diagnosis_category IS NOT NULL
    AND member_id IN (SELECT upper(trim(member_id, ' ')) FROM raw_members WHERE member_id IS NOT NULL)
    AND provider_id IN (SELECT upper(trim(provider_id, ' ')) FROM raw_providers WHERE provider_id IS NOT NULL)),
marked AS (
  SELECT *, coalesce(service_date - lag(service_date) OVER w > {GAP_DAYS}, true) AS opens
  FROM claim WINDOW w AS (PARTITION BY member_id, diagnosis_category ORDER BY service_date)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY member_id, diagnosis_category ORDER BY service_date) AS n FROM marked),
share AS (SELECT member_id, diagnosis_category, n, provider_id, sum(paid) AS paid FROM numbered GROUP BY ALL),
episode AS (
  SELECT diagnosis_category, first(provider_id ORDER BY paid DESC, provider_id) AS provider_id, sum(paid) AS cost
  FROM share GROUP BY member_id, diagnosis_category, n),
expected AS (SELECT diagnosis_category, CAST(sum(cost) AS DOUBLE) / count(*) AS mean_cost FROM episode GROUP BY ALL)
SELECT provider_id, count(*) AS episodes, CAST(sum(cost) AS DECIMAL(28,2)) AS actual_paid, sum(mean_cost) AS expected_paid,
       CASE WHEN sum(mean_cost) <> 0 THEN CAST(sum(cost) AS DOUBLE) / sum(mean_cost) END AS cost_index
FROM episode JOIN expected USING (diagnosis_category) GROUP BY provider_id"""
