"""Split raw claims into a clean table and a quarantine table.

Each claim gets the first rule it breaks (see
``carelake.operators.integrity.quarantine_reasons``).  Valid rows go to
``clean_claims`` and broken rows, with their reason, to ``quarantined_claims``;
both are written in one versioned commit so together they always hold every
input row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.integrity import CLAIM_COLUMNS, quarantine_reasons
from carelake.session import shared_dir, work_dir
from carelake.sources import catalog
from carelake.sources.raw import RawTables


def split_claims(spark: SparkSession, raw: RawTables, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean and quarantine tables and return them, read back from storage."""
    shared_dir(spark)
    store = catalog.TableStore(spark, out_dir)
    run_id = catalog.new_run_id()
    tagged = quarantine_reasons(raw.claims, raw.members, raw.providers).checkpoint()
    clean_path = store.write("clean_claims", tagged.where(F.col("reason").isNull()).select(*CLAIM_COLUMNS), run_id)
    bad_path = store.write("quarantined_claims", tagged.where(F.col("reason").isNotNull()), run_id)
    clean, bad = spark.read.parquet(clean_path), spark.read.parquet(bad_path)
    store.commit(run_id, [("clean_claims", clean_path, clean.count()), ("quarantined_claims", bad_path, bad.count())])
    return clean, bad


def quarantine_invalid_claims(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split a raw folder's claims; return both tables' rows together, clean ones with a NULL reason."""
    clean, bad = split_claims(spark, RawTables.load(spark, raw_dir), out_dir or work_dir(spark, "quarantine"))
    return clean.withColumn("reason", F.lit(None).cast("string")).unionByName(bad)
