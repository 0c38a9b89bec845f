"""Claim facts.

``fact_claims`` is staged claims with the surrogate keys of the five
dimensions, claim size, submission speed and write-off.  Every join is a left
outer equi-join on the natural id, so no claim is lost and a repeated
dimension id multiplies the claim's rows, exactly as the warehouse defines it.

``fact_claim_procedures`` has, for each staged claim, a row per fact_claims row
with the same claim_id (for claim_key), multiplied again by repeated member,
provider and procedure ids.

Both facts are numbered before their joins run.  Repeated dimension ids are known
beforehand, so it is known how many rows each claim will have, and running totals in
claim order say where its keys begin; the joins only add each row's place among its
claim's.  As the rows of one claim_id have consecutive keys, the second fact never has
to read the first: the claim's range of keys is enough.

Staged claims are stored once, each bucket holding one range of claim ids.  So totals run
inside a bucket, and one number per bucket says what comes before it; no claim moves
for its keys.  Claims without an id may be many; they are told apart by their content and
where they stood, and so fill as many buckets as they need.

Each join that moves claims moves all their columns.  So dimension rows are counted
before they are joined.  Those few beside the claims are broadcast.  For others, such as
members, the claims move once, before they are stored, and keep the range of keys that
their id has; both facts then find the dimension's keys where the claims lie.  A skewed
partition (a hot member, NULL ids) is split by adaptive skew handling.
"""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import rules
from carelake.operators.keys import content_hash, rows_before
from carelake.operators.staging import claim_marks
from carelake.session import in_buckets, in_ranges

FACT_CLAIMS_COLUMNS = [
    "claim_key", "claim_id", "member_key", "provider_key", "procedure_key", "diagnosis_key",
    "service_date_key", "member_id", "provider_id", "procedure_id", "diagnosis_id",
    "service_date", "submitted_date", "days_to_submit", "claim_status", "is_paid",
    "is_denied", "billed_amount", "allowed_amount", "paid_amount",
    "patient_responsibility", "approval_rate_pct", "write_off_amount", "claim_size",
    "submission_speed", "loaded_at",
]

FACT_CLAIM_PROCEDURES_COLUMNS = [
    "claim_procedure_key", "claim_key", "member_key", "provider_key", "procedure_key", "service_date_key",
    "claim_id", "procedure_id", "cpt_code", "procedure_name", "procedure_category",
    "standard_cost", "billed_amount", "paid_amount", "cost_variance",
    "cost_variance_category", "claim_status", "is_paid", "loaded_at",
]

#: So many dimension rows are sent to every task rather than moving the claims to them,
BROADCAST_ROWS = 2_000_000
#: if there are at least so many claims for each.
CLAIMS_PER_ROW = 20


def _moves_claims(number: int, claims: int) -> bool:
    """Whether claims are moved to a dimension's ``number`` of rows."""
    return number > min(BROADCAST_ROWS, claims // CLAIMS_PER_ROW)


def _key_ranges(rows: DataFrame, name: str) -> DataFrame:
    """For each id of a keyed dimension, its first key and how many follow each other from there."""
    known = rows.where(F.col(f"{name}_id").isNotNull()).groupBy(f"{name}_id")
    return known.agg(F.min(f"{name}_key").alias(f"_first_{name}"), F.count(F.lit(1)).alias(f"_{name}s"))


def number_claims(stg_claims: DataFrame, **dimensions: DataFrame) -> DataFrame:
    """Staged claims, stored once, with the ranges of keys that both facts give them.

    ``dimensions`` are the keyed ``member``, ``provider``, ``procedure`` and ``diagnosis``
    rows that the facts will join.  Added columns: ``_claims`` rows of fact_claims with this
    claim_id, whose keys follow ``_first_claim``, this claim's own following ``_claims_before``;
    this claim's keys in the second fact follow ``_procedures_before``, with ``_procedure_rows``
    for each claim_key.  Where claims were moved to a dimension, ``_first_member`` and
    ``_members`` (or likewise) are the range of its keys.
    """
    marks, number = claim_marks(), stg_claims.count()
    columns = [c for c in stg_claims.columns if c not in marks]
    unnamed = F.col("claim_id").isNull()
    claims, repeats, kept = stg_claims.withColumn("_copy", F.when(unnamed, F.monotonically_increasing_id())), {}, []
    for name, rows in dimensions.items():
        ranges = _key_ranges(rows, name)
        if _moves_claims(rows.count(), number):
            kept += ranges.columns[1:]
        else:
            ranges = F.broadcast(ranges.where(f"_{name}s > 1").drop(f"_first_{name}"))
        claims = claims.join(ranges, f"{name}_id", "left")
        repeats[name] = F.coalesce(f"_{name}s", F.lit(1))
    claims = claims.select(
        *columns, "_copy", *kept,
        reduce(mul, repeats.values()).alias("_claim_rows"),
        reduce(mul, (n for name, n in repeats.items() if name != "diagnosis")).alias("_procedure_rows"),
    )
    content = content_hash(columns)
    apart = [F.when(unnamed, c).asc_nulls_last() for c in (F.col("procedure_id"), content, F.col("_copy"))]
    stored = in_ranges(claims, [F.col("claim_id").asc_nulls_last(), *apart], "staged_claims", ("claim_id", "procedure_id")).drop("_copy")

    # A claim without an id meets no row of fact_claims and stands once in the second fact.
    times = F.when(unnamed, 1).otherwise(F.col("_claims"))
    ids = stored.groupBy("_bucket", "_range", "claim_id").agg(F.sum("_claim_rows").alias("_claims"), F.sum("_procedure_rows").alias("_procedures"))
    sums = ids.groupBy("_bucket", "_range").agg(F.sum("_claims").alias("_claims"), F.sum(F.col("_procedures") * times).alias("_procedures"))
    offsets = sums.select("_bucket", rows_before("_claims", "_range").alias("_claim_offset"), rows_before("_procedures", "_range").alias("_procedure_offset"))
    offsets = in_buckets(offsets, "_bucket", "claim_keys")

    same_id = Window.partitionBy("_bucket", "_unnamed", "claim_id")
    order = [F.col("_unnamed"), F.col("claim_id"), F.col("procedure_id").asc_nulls_last(), F.col("_content")]
    earlier = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda rows: F.coalesce(F.sum(rows).over(earlier), F.lit(0))
    numbered = stored.withColumns({"_unnamed": unnamed, "_content": content})
    numbered = numbered.withColumn("_claims", F.sum("_claim_rows").over(same_id.orderBy(*order[2:]).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    numbered = numbered.withColumns({"_claims_before": before(F.col("_claim_rows")), "_procedures_before": before(F.col("_procedure_rows") * times)})
    numbered = numbered.withColumn("_first_claim", F.min("_claims_before").over(same_id))
    offset = lambda c, by: (F.col(c) + F.col(by)).alias(c)
    return numbered.join(offsets, "_bucket").select(
        *columns, *[c.alias(name) for name, c in marks.items()], *kept, "_claims", offset("_first_claim", "_claim_offset"), offset("_claims_before", "_claim_offset"),
        offset("_procedures_before", "_procedure_offset"), "_procedure_rows",
    )


def _with_dimensions(claims: DataFrame, dim_dates: DataFrame, dimensions: dict[str, DataFrame]) -> tuple[DataFrame, Column]:
    """Join the dimensions; also return each row's place among those that its claim then has."""
    place = F.lit(0)
    for name, rows in dimensions.items():
        key, first, number = f"{name}_key", f"_first_{name}", f"_{name}s"
        if first in claims.columns:
            keys = F.sequence(F.col(first), F.col(first) + F.col(number) - 1)
            claims = claims.withColumn(key, F.explode(F.when(F.col(first).isNotNull(), keys).otherwise(F.array(F.lit(None).cast("long")))))
            rows = rows.drop(f"{name}_id")
            if rows.columns != [key]:
                claims = claims.join(F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows, key, "left")
        else:
            same = Window.partitionBy(f"{name}_id")
            rows = rows.where(F.col(f"{name}_id").isNotNull()).withColumns({first: F.min(key).over(same), number: F.count(F.lit(1)).over(same)})
            claims = claims.join(F.broadcast(rows), f"{name}_id", "left")
        place = place * F.coalesce(number, F.lit(1)) + F.coalesce(F.col(key) - F.col(first), F.lit(0))
    days = dim_dates.select(F.col("date").alias("service_date"), F.col("date_key").alias("service_date_key"))
    return claims.join(F.broadcast(days), "service_date", "left"), place


def fact_claims(
    numbered_claims: DataFrame,
    dim_members: DataFrame,
    dim_providers: DataFrame,
    dim_procedures: DataFrame,
    dim_diagnoses: DataFrame,
    dim_dates: DataFrame,
) -> DataFrame:
    """The claim fact; ``numbered_claims`` come from ``number_claims`` over the same dimensions."""
    rows, place = _with_dimensions(numbered_claims, dim_dates, {
        "member": dim_members.select("member_id", "member_key"),
        "provider": dim_providers.select("provider_id", "provider_key"),
        "procedure": dim_procedures.select("procedure_id", "procedure_key"),
        "diagnosis": dim_diagnoses.select("diagnosis_id", "diagnosis_key"),
    })
    derived = {
        "claim_key": F.col("_claims_before") + place + 1,
        "write_off_amount": rules.write_off_amount("billed_amount", "paid_amount"),
        "claim_size": rules.claim_size("billed_amount"),
        "submission_speed": rules.submission_speed("days_to_submit"),
    }
    return rows.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in FACT_CLAIMS_COLUMNS])


def fact_claim_procedures(
    numbered_claims: DataFrame,
    dim_members: DataFrame,
    dim_providers: DataFrame,
    dim_procedures: DataFrame,
    dim_dates: DataFrame,
) -> DataFrame:
    """The claim-procedure fact, with the claim keys that ``fact_claims`` gives the same ``numbered_claims``."""
    named = F.col("claim_id").isNotNull()
    keys = F.sequence(F.col("_first_claim") + 1, F.col("_first_claim") + F.col("_claims"))
    claims = numbered_claims.withColumn("claim_key", F.explode(F.when(named, keys).otherwise(F.array(F.lit(None).cast("long")))))
    rows, place = _with_dimensions(claims, dim_dates, {
        "member": dim_members.select("member_id", "member_key"),
        "provider": dim_providers.select("provider_id", "provider_key"),
        "procedure": dim_procedures.select(
            "procedure_id", "procedure_key", "cpt_code", "procedure_name",
            F.col("category").alias("procedure_category"), "standard_cost",
        ),
    })
    earlier = F.coalesce(F.col("claim_key") - F.col("_first_claim") - 1, F.lit(0)) * F.col("_procedure_rows")
    derived = {
        "claim_procedure_key": F.col("_procedures_before") + earlier + place + 1,
        "cost_variance": rules.cost_variance("billed_amount", "standard_cost"),
        "cost_variance_category": rules.cost_variance_category("billed_amount", "standard_cost"),
    }
    return rows.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in FACT_CLAIM_PROCEDURES_COLUMNS])
