"""Distribution reports: exact percentiles and medians, approximate quantiles,
approximate distinct counts, heavy hitters and stratified samples.

Exact order statistics are computed from counts, never by sorting a group's
rows: values are counted per whole-dollar bucket with map-side partial
aggregation, a cumulative count over the buckets finds the bucket holding the
wanted rank, and only that bucket's values are counted exactly.  A window
therefore holds a group's distinct dollar buckets or one bucket's distinct
cents, bounded by the range of money values, not by the number of claims.  Approximate reports use Spark's fixed-size sketches (HyperLogLog++
and the Greenwald-Khanna quantile summary), whose per-group state does not
grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.money import MONEY, to_cents
from carelake.sources.schemas import VALID_STATUSES


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner equi-join on ``keys`` where NULL matches NULL (a NULL group is a group)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond).drop(*[f"_r_{k}" for k in keys])


def values_at_ranks(values: DataFrame, group: str, value: str, targets: DataFrame) -> DataFrame:
    """The ``rank``-th smallest ``value`` of each group, exactly, for each target.

    ``values`` has (group, value) rows with non-NULL values; ``targets`` has
    (group, tag, rank) rows, ranks counted from 1.  Returns (group, tag, value).

    Two passes keep every window small whatever a group's size.  First, values
    are counted per whole-unit bucket (floor of the value) with map-side
    partial aggregation, and a cumulative count over each group's buckets finds
    the bucket holding each target rank.  Second, only the rows in those target
    buckets (a handful per group, broadcast) are counted per exact value, and
    the cumulative count inside the bucket picks the value.  A window holds a
    group's distinct buckets, or one bucket's distinct values, never its rows.
    """
    bucketed = values.select(group, value, F.floor(F.col(value)).cast("long").alias("_bucket"))
    per_bucket = bucketed.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_bucket.select(group, "_bucket", (F.sum("_n").over(upto)).alias("_cum"), "_n")
    hit = (
        _join_null_safe(targets, cum, [group])
        .where((F.col("_cum") - F.col("_n") < F.col("rank")) & (F.col("_cum") >= F.col("rank")))
        .select(group, "tag", "rank", "_bucket", (F.col("_cum") - F.col("_n")).alias("_before"))
    )
    inside = (
        _join_null_safe(bucketed, hit.select(group, "_bucket").distinct(), [group, "_bucket"])
        .groupBy(group, "_bucket", value)
        .agg(F.count(F.lit(1)).alias("_m"))
    )
    within = Window.partitionBy(group, "_bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    inside = inside.select(group, "_bucket", value, F.sum("_m").over(within).alias("_cum_in"))
    return (
        _join_null_safe(hit, inside, [group, "_bucket"])
        .where(F.col("_before") + F.col("_cum_in") >= F.col("rank"))
        .groupBy(group, "tag")
        .agg(F.min(value).alias(value))
    )


def nearest_rank_percentiles(
    values: DataFrame, group: str, value: str, percents: list[int]
) -> DataFrame:
    """Per group: count of non-NULL values and, for each N in ``percents``, the
    smallest value v with at least N% of the values <= v (rank ceil(N * n / 100))."""
    present = values.where(F.col(value).isNotNull()).select(group, value)
    counts = present.groupBy(group).agg(F.count(F.lit(1)).alias("claims"))
    targets = counts.select(
        group,
        F.explode(F.array(*[
            F.struct(F.lit(f"p{p}").alias("tag"), F.ceil(F.col("claims") * p / F.lit(100)).cast("long").alias("rank"))
            for p in percents
        ])).alias("_t"),
    ).select(group, "_t.tag", "_t.rank")
    picked = values_at_ranks(present, group, value, targets)
    wide = picked.groupBy(group).pivot("tag", [f"p{p}" for p in percents]).agg(F.first(value))
    return _join_null_safe(counts, wide, [group])


def exact_paid_percentiles_by_plan(fact_rows: DataFrame) -> DataFrame:
    """Exact nearest-rank 50th, 90th and 99th percentiles of paid per member plan."""
    values = fact_rows.select("plan_type", "paid_amount")
    return nearest_rank_percentiles(values, "plan_type", "paid_amount", [50, 90, 99]).select(
        "plan_type", "claims",
        *[F.col(f"p{p}").cast(MONEY).alias(f"p{p}") for p in (50, 90, 99)],
    )


def procedure_medians(claims: DataFrame) -> DataFrame:
    """Exact median billed amount per procedure (mean of the two middle values
    for an even count), as decimal(19,3)."""
    values = claims.select(
        "procedure_id", to_cents("billed_amount").alias("billed_amount")
    ).where(F.col("procedure_id").isNotNull() & F.col("billed_amount").isNotNull())
    counts = values.groupBy("procedure_id").agg(F.count(F.lit(1)).alias("_total"))
    targets = counts.select(
        "procedure_id",
        F.explode(F.array(
            F.struct(F.lit("lo").alias("tag"), F.floor((F.col("_total") + 1) / 2).cast("long").alias("rank")),
            F.struct(F.lit("hi").alias("tag"), (F.floor(F.col("_total") / 2) + 1).cast("long").alias("rank")),
        )).alias("_t"),
    ).select("procedure_id", "_t.tag", "_t.rank")
    picked = values_at_ranks(values, "procedure_id", "billed_amount", targets)
    med = picked.groupBy("procedure_id").agg(
        F.max(F.when(F.col("tag") == "lo", F.col("billed_amount"))).alias("_lo"),
        F.max(F.when(F.col("tag") == "hi", F.col("billed_amount"))).alias("_hi"),
    ).join(counts, "procedure_id")
    middle = F.when(F.col("_total") % 2 == 1, F.col("_lo")).otherwise(
        (F.col("_lo") + F.col("_hi")) / F.lit(2)
    )
    return med.select("procedure_id", middle.cast(T.DecimalType(19, 3)).alias("procedure_median"))


def billing_outliers(claims: DataFrame) -> DataFrame:
    """Claims billed above three times their procedure's median billed amount."""
    staged = claims.select(
        "claim_id", "procedure_id", to_cents("billed_amount").alias("billed_amount")
    ).where(F.col("procedure_id").isNotNull() & F.col("billed_amount").isNotNull())
    medians = procedure_medians(claims).where(F.col("procedure_median") > 0)
    joined = staged.join(medians, "procedure_id")
    return joined.where(F.col("billed_amount") > F.col("procedure_median") * 3).select(
        "claim_id", "procedure_id", "billed_amount",
        F.col("procedure_median").cast("double").alias("procedure_median"),
        (F.col("billed_amount").cast("double") / F.col("procedure_median").cast("double")).alias("ratio"),
    )


def approx_paid_quantiles_by_procedure(claims: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of staged paid amount per procedure.

    ``percentile_approx`` keeps a bounded summary per group; its rank error is
    at most count / accuracy.
    """
    staged = claims.select("procedure_id", to_cents("paid_amount").alias("paid")).where(
        F.col("procedure_id").isNotNull() & F.col("paid").isNotNull()
    )
    q = F.percentile_approx("paid", [0.5, 0.9], accuracy)
    return staged.groupBy("procedure_id").agg(F.count(F.lit(1)).alias("claims"), q.alias("_q")).select(
        "procedure_id", "claims",
        F.col("_q")[0].cast(MONEY).alias("p50"),
        F.col("_q")[1].cast(MONEY).alias("p90"),
    )


def approx_distinct_members_per_provider(claims: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct members per provider.

    At rsd 0.02 each provider's sketch holds 4096 registers (a few KB, fixed),
    and a 10 % error is about six standard deviations.
    """
    return (
        claims.where(F.col("provider_id").isNotNull() & F.col("member_id").isNotNull())
        .groupBy("provider_id")
        .agg(F.approx_count_distinct("member_id", rsd).alias("est_members"))
    )


def approx_heavy_providers(claims: DataFrame, share: float = 0.01) -> DataFrame:
    """Providers carrying at least ``share`` of all claim rows, with their counts.

    Per-provider counts come from one partial-aggregated group-by (a task sends
    one row per provider it saw, never its claims); the total is a single
    number.  The counts are exact, so they meet any error bound.
    """
    counts = claims.groupBy("provider_id").agg(F.count(F.lit(1)).alias("est_claims"))
    total = counts.agg(F.sum("est_claims")).first()[0] or 0
    return counts.where(
        F.col("provider_id").isNotNull() & (F.col("est_claims") * F.lit(1.0) >= F.lit(share * total))
    )


def claim_stratum(status: Column) -> Column:
    """The sampling stratum of a claim: its status if valid, else 'other'."""
    return F.when(status.isin(*VALID_STATUSES), status).otherwise(F.lit("other"))


def stratified_claim_sample(claims: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction`` within each
    status stratum (valid statuses, plus one stratum for all other values).

    ``claims`` is read straight from files: a row's draw is a hash of the seed, its
    stratum, its file's name and its place there, so the same files and seed give the
    same sample however Spark splits them."""
    drawn = F.xxhash64(
        F.lit(seed), claim_stratum(F.col("claim_status")), F.col("_metadata.file_name"), F.col("_metadata.row_index")
    )
    return claims.where(F.pmod(drawn, F.lit(1_000_000)) < round(fraction * 1_000_000))


# Reference SQL (DuckDB) of the exact distribution reports over the raw tables.
def _distribution_sql() -> dict[str, str]:
    from carelake.functions.sql_text import cents
    from carelake.operators.warehouse_sql import WAREHOUSE_SQL_CTES

    q = {}
    q["exact_paid_percentiles_by_plan"] = WAREHOUSE_SQL_CTES + """
SELECT plan_type, count(paid_amount) AS claims,
       quantile_disc(paid_amount, 0.5) AS p50, quantile_disc(paid_amount, 0.9) AS p90,
       quantile_disc(paid_amount, 0.99) AS p99
FROM fact_rows WHERE paid_amount IS NOT NULL GROUP BY plan_type"""
    q["billing_outliers"] = f"""
WITH s AS (SELECT claim_id, procedure_id, {cents('billed_amount')} AS billed_amount FROM raw_claims
           WHERE procedure_id IS NOT NULL AND billed_amount IS NOT NULL),
     m AS (SELECT procedure_id, median(billed_amount) AS med FROM s GROUP BY procedure_id)
SELECT s.claim_id, s.procedure_id, s.billed_amount, CAST(m.med AS DOUBLE) AS procedure_median,
       CAST(s.billed_amount AS DOUBLE) / CAST(m.med AS DOUBLE) AS ratio
FROM s JOIN m USING (procedure_id) WHERE m.med > 0 AND s.billed_amount > 3 * m.med"""
    return q


DISTRIBUTION_SQL: dict[str, str] = _distribution_sql()


def provider_peer_outliers(claims: DataFrame, providers: DataFrame, factor: int = 2) -> DataFrame:
    """Providers billing a procedure at more than ``factor`` times their peers.

    A provider's mean is the exact mean of its staged billed amounts for the
    procedure (rounded half up to cents).  Peers are the providers of the same
    staged specialty billing the same procedure; the peer median is the median
    of their means (mean of the two middle ones for an even count), found with
    the two-pass order statistics above.  Rows with a peer median above 0 and a
    provider mean above ``factor`` times it are returned.
    """
    from carelake.functions.money import RATE, mean_money
    from carelake.functions.rules import trim_spaces

    specialty = providers.select("provider_id", trim_spaces("specialty").alias("specialty")).distinct()
    means = (
        claims.select("provider_id", "procedure_id", to_cents("billed_amount").alias("billed"))
        .where(F.col("provider_id").isNotNull() & F.col("procedure_id").isNotNull() & F.col("billed").isNotNull())
        .groupBy("provider_id", "procedure_id")
        .agg(mean_money("billed").cast(RATE).alias("provider_mean"))
        .join(specialty, "provider_id")
        .withColumn("_peer", F.struct("specialty", "procedure_id"))
    )
    counts = means.groupBy("_peer").agg(F.count(F.lit(1)).alias("_total"))
    targets = counts.select(
        "_peer",
        F.explode(F.array(
            F.struct(F.lit("lo").alias("tag"), F.floor((F.col("_total") + 1) / 2).cast("long").alias("rank")),
            F.struct(F.lit("hi").alias("tag"), (F.floor(F.col("_total") / 2) + 1).cast("long").alias("rank")),
        )).alias("_t"),
    ).select("_peer", "_t.tag", "_t.rank")
    picked = values_at_ranks(means.select("_peer", "provider_mean"), "_peer", "provider_mean", targets)
    medians = picked.groupBy("_peer").agg(
        F.max(F.when(F.col("tag") == "lo", F.col("provider_mean"))).alias("_lo"),
        F.max(F.when(F.col("tag") == "hi", F.col("provider_mean"))).alias("_hi"),
    ).select("_peer", ((F.col("_lo") + F.col("_hi")) / F.lit(2)).cast(T.DecimalType(19, 3)).alias("peer_median"))
    joined = _join_null_safe(means, medians, ["_peer"])
    return joined.where(
        (F.col("peer_median") > 0) & (F.col("provider_mean") > F.col("peer_median") * F.lit(factor))
    ).select(
        "specialty", "procedure_id", "provider_id", "provider_mean",
        F.col("peer_median").cast("double").alias("peer_median"),
        (F.col("provider_mean").cast("double") / F.col("peer_median").cast("double")).alias("ratio"),
    )


# Reference SQL (DuckDB) for the peer comparison.
def _peer_sql() -> str:
    from carelake.functions.sql_text import cents, mean_cents

    return f"""
WITH s AS (SELECT provider_id, procedure_id, {cents('billed_amount')} AS billed FROM raw_claims),
m AS (SELECT provider_id, procedure_id, {mean_cents('billed')} AS provider_mean FROM s
      WHERE provider_id IS NOT NULL AND procedure_id IS NOT NULL AND billed IS NOT NULL
      GROUP BY provider_id, procedure_id),
sp AS (SELECT DISTINCT provider_id, trim(specialty, ' ') AS specialty FROM raw_providers),
j AS (SELECT sp.specialty, m.procedure_id, m.provider_id, m.provider_mean FROM m JOIN sp USING (provider_id)),
med AS (SELECT specialty, procedure_id, median(CAST(provider_mean AS DECIMAL(19,3))) AS peer_median FROM j GROUP BY 1, 2)
SELECT j.specialty, j.procedure_id, j.provider_id, j.provider_mean, CAST(med.peer_median AS DOUBLE) AS peer_median,
       CAST(j.provider_mean AS DOUBLE) / CAST(med.peer_median AS DOUBLE) AS ratio
FROM j JOIN med ON j.specialty IS NOT DISTINCT FROM med.specialty AND j.procedure_id = med.procedure_id
WHERE med.peer_median > 0 AND j.provider_mean > 2 * med.peer_median"""


PROVIDER_PEER_OUTLIERS_SQL = _peer_sql()
