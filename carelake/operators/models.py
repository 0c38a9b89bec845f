"""Learned models over claims, trained and applied with Spark MLlib.

* Denial risk: logistic regression on filing delay, amount, provider type and
  smoothed historical denial rates of the claim's provider, procedure, diagnosis
  and their categories (target encoding computed with group-bys on the training rows).
* Expected payment: the paid-to-billed ratio learned as robust group medians
  (procedure and its category, then an adjustment by provider and specialty),
  applied to the billed amount.
* Member cost: a Tweedie regression, made for totals with many zeros, from a year of
  claims to the paid total of the year after.
* Utilisation clusters: k-means on per-member claim volume, paid amounts,
  patient share and procedure-category mix.

Training and scoring are distributed: encodings and medians are grouped
aggregates joined back by id, and MLlib fits on the partitioned feature rows.
Time splits keep training rows strictly before the scored rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.money import TOTAL, to_cents
from carelake.operators.current_claims import current_members, latest_versions, repaired
from carelake.session import work_dir
from carelake.sources.schemas import PROCEDURE_CATEGORIES, VALID_STATUSES

SPLIT_DATE = "2026-01-01"


def _with_rate(rows: DataFrame, train: DataFrame, key: str, prior: float, own: Column | None = None, strength: float = 100.0) -> DataFrame:
    """Add the smoothed label rate of the row's key among training rows:
    (positives + strength * prior) / (rows + strength).  For training rows, ``own`` is
    their label, which is left out of their own rate."""
    counts = train.groupBy(key).agg(F.sum("label").alias("_positive"), F.count(F.lit(1)).alias("_rows"))
    positive, n = F.coalesce("_positive", F.lit(0.0)), F.coalesce("_rows", F.lit(0))
    if own is not None:
        positive, n = positive - F.when(F.col("_rows").isNotNull(), own).otherwise(0.0), n - F.col("_rows").isNotNull().cast("int")
    rate = (positive + F.lit(strength * prior)) / (n + F.lit(strength))
    return rows.join(counts, key, "left").withColumn(f"{key}_rate", rate).drop("_positive", "_rows")


def _denial_features(claims: DataFrame, providers: DataFrame) -> DataFrame:
    provider_type = providers.groupBy("provider_id").agg(
        F.max((F.col("provider_type") == "Hospital").cast("double")).alias("is_hospital")
    )
    days = F.datediff("submitted_date", "service_date")
    billed = F.coalesce(F.col("billed_amount"), F.lit(0.0))
    return claims.join(provider_type, "provider_id", "left").select(
        "*",
        F.coalesce((days > 30).cast("double"), F.lit(0.0)).alias("f_late"),
        F.coalesce((days < 0).cast("double"), F.lit(0.0)).alias("f_early"),
        F.col("submitted_date").isNull().cast("double").alias("f_no_submit"),
        F.coalesce(F.signum(days) * F.log1p(F.abs(days)), F.lit(0.0)).alias("f_days"),
        F.log1p(F.greatest(billed, F.lit(0.0))).alias("f_log_billed"),
        F.coalesce(F.col("is_hospital"), F.lit(0.0)).alias("f_hospital"),
    )


def denial_risk_model(
    claims: DataFrame, providers: DataFrame, procedures: DataFrame, diagnoses: DataFrame, split_date: str = SPLIT_DATE
) -> DataFrame:
    """Train on labelled claims served before ``split_date``; score the rest.

    Labelled rows have one of the five valid statuses; the label is 'Denied'.
    Returns claim_id and denial_probability for every scored row.
    """
    labelled = claims.where(F.col("claim_status").isin(*VALID_STATUSES)).withColumn(
        "label", (F.col("claim_status") == "Denied").cast("double")
    )
    feats = _denial_features(labelled, providers)
    for parent, key, kind in [(procedures, "procedure_id", "procedure_category"), (diagnoses, "diagnosis_id", "diagnosis_category")]:
        feats = feats.join(parent.groupBy(key).agg(F.min("category").alias(kind)), key, "left")
    train = feats.where(F.col("service_date") < F.lit(split_date).cast("date"))
    score = feats.where(F.col("service_date") >= F.lit(split_date).cast("date"))
    prior = train.agg(F.avg("label")).first()[0] or 0.0
    encoded_cols, learned = [], train
    for key in ["provider_id", "procedure_id", "diagnosis_id", "procedure_category", "diagnosis_category"]:
        train = _with_rate(train, learned, key, prior, F.col("label"))
        score = _with_rate(score, learned, key, prior)
        encoded_cols.append(f"{key}_rate")
    inputs = ["f_late", "f_early", "f_no_submit", "f_days", "f_log_billed", "f_hospital"] + encoded_cols
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ])
    model = pipeline.fit(train)
    scored = model.transform(score)
    return scored.select(
        "claim_id", vector_to_array("probability")[1].alias("denial_probability")
    )


def _with_typical(
    rows: DataFrame, train: DataFrame, value: str, key: str, kind: str, start: float, strength: float, name: str
) -> DataFrame:
    """Add as ``name`` the median ``value`` of the row's ``key`` among training rows.

    It is drawn toward the median of the row's ``kind``, and that toward ``start``, each
    as if ``strength`` more rows had it; so a key or kind that is new gets the wider value.
    """
    typical = F.lit(start)
    for by in (kind, key):
        medians = train.groupBy(by).agg(F.percentile_approx(value, 0.5, 10_000).alias("_median"), F.count(F.lit(1)).alias("_rows"))
        drawn = (F.coalesce(F.col("_median") * F.col("_rows"), F.lit(0.0)) + typical * strength) / (F.coalesce("_rows", F.lit(0)) + strength)
        # There are few kinds, with many rows each: joined by kind, the rows of one would share a task.
        rows = rows.join(F.broadcast(medians) if by == kind else medians, by, "left").withColumn("_typical", drawn).drop("_median", "_rows")
        typical = F.col("_typical")
    return rows.withColumnRenamed("_typical", name)


def expected_payment_model(
    claims: DataFrame, procedures: DataFrame, providers: DataFrame, split_date: str = SPLIT_DATE, strength: float = 20.0
) -> DataFrame:
    """Predict paid amounts of non-denied claims served from ``split_date`` on.

    Learns the median paid/billed ratio per procedure within its category, and a median
    adjustment to it per provider within its specialty; expected_paid is billed times
    the adjusted ratio.
    """
    categories = procedures.groupBy("procedure_id").agg(F.min("category").alias("category"))
    specialties = providers.groupBy("provider_id").agg(F.min("specialty").alias("specialty"))
    rows = claims.where(
        F.col("claim_status").isin("Paid", "Approved")
        & (F.col("billed_amount") > 0) & (F.col("paid_amount") > 0)
    ).withColumn("ratio", F.col("paid_amount") / F.col("billed_amount"))
    rows = rows.join(categories, "procedure_id", "left").join(specialties, "provider_id", "left")
    split = F.lit(split_date).cast("date")
    train, predict = rows.where(F.col("service_date") < split), rows.where(F.col("service_date") >= split)
    overall = train.agg(F.percentile_approx("ratio", 0.5, 10_000)).first()[0] or 0.5
    by_procedure = ("ratio", "procedure_id", "category", overall, strength, "usual")
    adjusted = _with_typical(train, train, *by_procedure).withColumn("relative", F.col("ratio") / F.col("usual"))
    predict = _with_typical(predict, train, *by_procedure)
    predict = _with_typical(predict, adjusted, "relative", "provider_id", "specialty", 1.0, strength, "adjustment")
    return predict.select("claim_id", (F.col("billed_amount") * F.col("usual") * F.col("adjustment")).alias("expected_paid"))


FORECAST_FROM = "2026-07-01"


def _known_claims(claims: DataFrame, day: Column) -> DataFrame:
    """Claims served and filed before ``day``, each as its latest version filed by then."""
    known = latest_versions(claims.where((F.col("submitted_date") < day) & (F.col("service_date") < day)))
    paid = F.coalesce(to_cents("paid_amount"), F.lit(0)).cast("double")
    return known.select(repaired("member_id").alias("member_id"), "service_date", paid.alias("paid"))


def _member_year(people: DataFrame, claims: DataFrame, day: Column) -> DataFrame:
    """What the year before ``day`` tells about each member."""
    served = claims.where(F.col("service_date") >= F.add_months(day, -12))
    recent = F.col("service_date") >= F.add_months(day, -3)
    usage = served.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("paid").alias("paid"), F.max("paid").alias("largest"), F.count_if(recent).alias("recent")
    )
    log = lambda c: F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))
    age = F.coalesce((F.year(day) - F.year("date_of_birth")).cast("double"), F.lit(40.0)) / 100
    return people.join(usage, "member_id", "left").select(
        "member_id", *[log(c).alias(f"log_{c}") for c in ("claims", "paid", "largest", "recent")], age.alias("age"), (age * age).alias("age_squared")
    )


def member_cost_forecast(members: DataFrame, claims: DataFrame, cutoff: str = FORECAST_FROM) -> DataFrame:
    """Expected paid total of each member for services in the twelve months from ``cutoff``.

    The model learns how the year before last led to last year's cost, and applies that to
    last year.  Claims served or filed on or after ``cutoff`` are not read; those filed
    after the first of the two years are not known to its features either.  One row per
    repaired member id: ``member_id`` and ``predicted_paid``, never NULL or negative.
    """
    day = F.lit(cutoff).cast("date")
    before = F.add_months(day, -12)
    people = current_members(members).select("member_id", "date_of_birth")
    known = _known_claims(claims, day)
    cost = known.where(F.col("service_date") >= before).groupBy("member_id").agg(F.greatest(F.sum("paid"), F.lit(0.0)).alias("cost"))
    path = work_dir(members.sparkSession, "member-years")
    _member_year(people, _known_claims(claims, before), before).join(cost, "member_id", "left").fillna(0.0, ["cost"]).write.parquet(path)
    train = members.sparkSession.read.parquet(path)  # fitting reads it several times
    score = _member_year(people, known, day)
    if not train.where("cost > 0").limit(1).count():  # nothing was ever paid
        return score.select("member_id", F.lit(0.0).alias("predicted_paid"))
    inputs = [c for c in score.columns if c != "member_id"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="features"),
        GeneralizedLinearRegression(
            family="tweedie", variancePower=1.5, linkPower=0.0, labelCol="cost", predictionCol="predicted_paid", regParam=0.01, maxIter=50
        ),
    ]).fit(train)
    return model.transform(score).select("member_id", "predicted_paid")


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def member_utilization_features(members: DataFrame, claims: DataFrame, procedures: DataFrame) -> DataFrame:
    """Per member: claims, paid and patient-paid totals, patient share and the
    share of claims in each procedure category."""
    names = ["em", "lab", "radiology", "surgery", "cardiology"]
    category = procedures.groupBy("procedure_id").agg(F.first("category").alias("category"))
    per_claim = claims.join(category, "procedure_id", "left").select(
        "member_id",
        to_cents("paid_amount").alias("paid"),
        to_cents("patient_responsibility").alias("patient"),
        *[(F.col("category") == c).cast("int").alias(n) for c, n in zip(PROCEDURE_CATEGORIES, names)],
    )
    usage = per_claim.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast(TOTAL).alias("total_paid"),
        F.coalesce(F.sum("patient"), F.lit(0)).cast(TOTAL).alias("total_patient_paid"),
        *[F.coalesce(F.sum(n), F.lit(0)).alias(f"_{n}") for n in names],
    )
    everyone = members.select("member_id").distinct()
    joined = everyone.join(usage, "member_id", "left").fillna(0, subset=["claims"] + [f"_{n}" for n in names])
    n = F.col("claims").cast("double")
    paid = F.coalesce(F.col("total_paid"), F.lit(0)).cast(TOTAL)
    patient = F.coalesce(F.col("total_patient_paid"), F.lit(0)).cast(TOTAL)
    both = (paid + patient).cast("double")
    shares = [_share(F.col(f"_{c}").cast("double"), n).alias(f"{c}_share") for c in names]
    other = F.lit(1.0) - sum(_share(F.col(f"_{c}").cast("double"), n) for c in names)
    return joined.select(
        "member_id", F.col("claims").cast("long").alias("claims"), paid.alias("total_paid"),
        _share(patient.cast("double"), both).alias("patient_share"),
        *shares,
        F.when(n > 0, other).otherwise(F.lit(0.0)).alias("other_share"),
    )


def member_utilization_clusters(
    members: DataFrame, claims: DataFrame, procedures: DataFrame, k: int = 6, seed: int = 7
) -> DataFrame:
    """k-means segments of members by utilisation; one row per member."""
    feats = member_utilization_features(members, claims, procedures).withColumn(
        "log_claims", F.log1p(F.col("claims").cast("double"))
    ).withColumn("log_paid", F.log1p(F.greatest(F.col("total_paid").cast("double"), F.lit(0.0))))
    inputs = ["log_claims", "log_paid", "patient_share", "em_share", "lab_share",
              "radiology_share", "surgery_share", "cardiology_share", "other_share"]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ])
    clustered = pipeline.fit(feats).transform(feats)
    return clustered.select(
        "member_id", F.col("cluster").cast("int").alias("cluster"), "claims", "total_paid",
        "patient_share", "em_share", "lab_share", "radiology_share", "surgery_share",
        "cardiology_share", "other_share",
    )
