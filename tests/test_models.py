"""Models meet their held-out quality bars on sample data."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from carelake.operators import models
from carelake.plans import reports
from carelake.sources.raw import RawTables
from carelake.sources.schemas import VALID_STATUSES


def test_denial_risk_auc(spark, sf001):
    scored = reports.denial_risk_model(spark, sf001)
    claims = spark.read.parquet(f"{sf001}/raw_claims.parquet")
    labelled = claims.where(
        F.col("claim_status").isin(*VALID_STATUSES) & (F.col("service_date") >= F.lit("2026-01-01").cast("date"))
    )
    assert scored.count() == labelled.count()
    assert scored.where((F.col("denial_probability") < 0) | (F.col("denial_probability") > 1)).count() == 0
    # pair predictions with labels row by row through a stable row identity
    keyed = labelled.withColumn("label", (F.col("claim_status") == "Denied").cast("double"))
    joined = scored.groupBy("claim_id").agg(F.avg("denial_probability").alias("p")).join(
        keyed.groupBy("claim_id").agg(F.max("label").alias("label")), "claim_id"
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label").evaluate(joined)
    assert auc >= 0.65, auc


def test_expected_payment_error(spark, sf001):
    pred = reports.expected_payment_model(spark, sf001)
    claims = spark.read.parquet(f"{sf001}/raw_claims.parquet").where(
        F.col("claim_status").isin("Paid", "Approved") & (F.col("billed_amount") > 0)
        & (F.col("paid_amount") > 0) & (F.col("service_date") >= F.lit("2026-01-01").cast("date"))
    )
    assert pred.count() == claims.count()
    actual = claims.groupBy("claim_id").agg(F.first("paid_amount").alias("paid"))
    err = pred.join(actual, "claim_id").select(
        (F.abs(F.col("expected_paid") - F.col("paid")) / F.col("paid")).alias("e")
    )
    median = err.agg(F.percentile_approx("e", 0.5, 10000)).first()[0]
    assert median <= 0.20, median


def test_forecast_ignores_what_comes_after_the_cutoff(spark, sf0001):
    raw = RawTables.load(spark, sf0001)
    later = (F.col("service_date") >= "2026-07-01") | (F.col("submitted_date") >= "2026-07-01") | F.col("submitted_date").isNull()
    changed = raw.claims.withColumn("paid_amount", F.when(later, F.lit(1e6)).otherwise(F.col("paid_amount")))
    first, second = (
        {r.member_id: round(r.predicted_paid, 4) for r in models.member_cost_forecast(raw.members, claims).collect()}
        for claims in (raw.claims, changed.unionByName(changed.where(later)))
    )
    assert first == second
    nothing = models.member_cost_forecast(raw.members, raw.claims.limit(0))
    assert nothing.where("predicted_paid != 0").count() == 0 and nothing.count() == len(first)


def test_clusters_cover_every_member(spark, sf001):
    out = reports.member_utilization_clusters(spark, sf001)
    members = spark.read.parquet(f"{sf001}/raw_members.parquet").select("member_id").distinct()
    assert out.count() == members.count()
    assert out.select("cluster").distinct().count() > 1


def test_forecast_reads_claims_once_for_training(spark, sf0001, monkeypatch):
    raw, fitted = RawTables.load(spark, sf0001), []
    fit = models.Pipeline.fit
    monkeypatch.setattr(models.Pipeline, "fit", lambda self, rows: fitted.append(rows) or fit(self, rows))
    models.member_cost_forecast(raw.members, raw.claims)
    assert "Exchange" not in fitted[0]._jdf.queryExecution().executedPlan().toString()


def test_rows_of_one_category_do_not_share_a_task(spark, sf0001):
    raw = RawTables.load(spark, sf0001)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = models.expected_payment_model(raw.claims, raw.procedures, raw.providers)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin [category" not in plan and "SortMergeJoin [specialty" not in plan
