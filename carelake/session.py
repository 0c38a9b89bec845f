"""Session-level helpers: the shared work folder and the run timestamp.

Jobs that cut lineage, keep streaming checkpoints or store intermediate tables
write under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder must be visible to every executor, so it is read from the session and
left as it is; only where nothing is set does a folder inside the session's
warehouse, which all executors share as well, take its place.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How stored tables are written: they take about a third less room than with Spark's own codec.
STORED = {"compression": "zstd"}


def shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark).rstrip('/')}/carelake/{name}-{uuid.uuid4().hex[:12]}"


def _store_buckets(df: DataFrame, buckets: int, key: str, name: str, sort: tuple[str, ...]) -> DataFrame:
    """Write ``df`` as it is partitioned.  The catalog entry only lends Spark the layout and goes again at once."""
    spark, table = df.sparkSession, f"{name.replace('-', '_')}_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, key).sortBy(*sort).options(**STORED, path=work_dir(spark, name)).saveAsTable(table)
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return stored


def in_buckets(df: DataFrame, key: str, name: str) -> DataFrame:
    """Store ``df`` in buckets by ``key`` in the shared folder and read it back, bucket by bucket."""
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _store_buckets(df.repartition(buckets, key), buckets, key, name, (key,))


def in_ranges(df: DataFrame, order: list[Column], name: str, sort: tuple[str, ...]) -> DataFrame:
    """Store ``df`` like ``in_buckets``, but with one range of ``order`` in each bucket.

    Added columns: ``_range`` counts the ranges in order, and ``_bucket`` is the key of the buckets.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A bucket is chosen by a key's hash, so each range gets a key that leads to a bucket of its own.
    keys = spark.range(50 * buckets).groupBy(F.pmod(F.hash("id"), F.lit(buckets))).agg(F.min("id").alias("key")).collect()
    own = [r.key for r in keys] + list(range(-1, len(keys) - buckets - 1, -1))
    ranges = df.repartitionByRange(buckets, *order).withColumn("_range", F.spark_partition_id())
    ranges = ranges.withColumn("_bucket", F.element_at(F.lit(own), F.col("_range") + 1))
    return _store_buckets(ranges, buckets, "_bucket", name, sort)


def run_timestamp(run_ts: datetime.datetime | None = None) -> Column:
    """The load timestamp stamped on every row a job writes.

    Captured once on the driver so that every row, and every table of one build,
    carries the same instant.  Pass ``run_ts`` to pin it (replays, tests).
    """
    if run_ts is None:
        run_ts = datetime.datetime.now(datetime.timezone.utc).replace(microsecond=0)
    return F.lit(run_ts).cast("timestamp")
