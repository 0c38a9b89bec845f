"""Claim files as they are delivered: each is loaded once, and malformed lines are set aside.

A delivery is a folder ``delivery=<name>`` of headed CSV files below the landing folder.
A run reads all deliveries that no earlier run has committed.  Good and rejected rows
are written together, with their delivery and time of arrival, and become visible in one
commit; a run that stops before it leaves files that nothing refers to, and the next one
takes the same deliveries again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.sources.catalog import TableStore, list_files, new_run_id
from carelake.sources.landing import CSV_OPTIONS
from carelake.sources.schemas import RAW_CLAIMS

_TEXT = {T.DateType(): r"^\d{4}-\d\d-\d\d$", T.DoubleType(): r"^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity)$"}
#: A loaded row, or a rejected one with its ``line`` and the ``reason``.
DELIVERED = T.StructType([
    *RAW_CLAIMS.fields,
    T.StructField("delivery", T.StringType()), T.StructField("arrived_at", T.TimestampType()),
    T.StructField("reason", T.StringType()), T.StructField("line", T.StringType()),
])


def _typed(field: T.StructField) -> Column:
    """A text field as its declared type; NULL where it doesn't fit."""
    text = F.col(field.name)
    fits = text.rlike(_TEXT[field.dataType]) if field.dataType in _TEXT else F.lit(True)
    return F.when(fits, text.try_cast(field.dataType))


def read_deliveries(spark: SparkSession, landing_dir: str, names: list[str]) -> DataFrame:
    """All lines of some deliveries as ``DELIVERED``; ``reason`` is NULL where a line is good."""
    texts = [T.StructField(n, T.StringType()) for n in (*RAW_CLAIMS.names, "_malformed", "delivery")]
    options = CSV_OPTIONS | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_malformed", "enforceSchema": "false", "basePath": landing_dir}
    lines = spark.read.schema(T.StructType(texts)).options(**options).csv([f"{landing_dir}/delivery={n}" for n in names])
    misfit = [F.when(F.col(f.name).isNotNull() & _typed(f).isNull(), F.lit(f"{f.name} is no {f.dataType.typeName()}")) for f in RAW_CLAIMS.fields]
    width = F.when(F.col("_malformed").isNotNull(), F.lit("wrong number of fields"))
    return lines.withColumn("reason", F.coalesce(width, *misfit)).select(
        *[_typed(f).alias(f.name) for f in RAW_CLAIMS.fields], "delivery", F.current_timestamp().alias("arrived_at"), "reason",
        F.when(F.col("reason").isNotNull(), F.coalesce("_malformed", F.to_csv(F.struct(*RAW_CLAIMS.names)))).alias("line"),
    )


class DeliveredClaims:
    """Claims loaded from deliveries into ``store``, and the lines rejected on the way."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark, self.log, self.path = spark, TableStore(spark, store), f"{store.rstrip('/')}/delivered"

    def ingest(self, landing_dir: str, until: str | None = None) -> list[str]:
        """Load the deliveries that are new, up to the name ``until``; return their names."""
        landing_dir, done = landing_dir.rstrip("/"), self.log.current()
        # one short name per delivery reaches the driver
        offered = list_files(self.spark, landing_dir).select("dataset").where(F.col("dataset").startswith("delivery=")).distinct().collect()
        names = sorted(r.dataset.removeprefix("delivery=") for r in offered)
        new = [n for n in names if f"loaded/{n}" not in done and (until is None or n <= until)]
        if not new:
            return []
        run_id = new_run_id()
        rows = read_deliveries(self.spark, landing_dir, new).withColumn("rejected", F.col("reason").isNotNull())
        rows.write.partitionBy("rejected").parquet(f"{self.path}/run={run_id}")
        found = {(r.delivery, r.rejected): r["count"] for r in self._rows([run_id]).groupBy("delivery", "rejected").count().collect()}
        self.log.commit(run_id, [(f"{kind}/{n}", "", found.get((n, kind == "rejected"), 0)) for n in new for kind in ("loaded", "rejected")])
        return new

    def _rows(self, runs: list[str]) -> DataFrame:
        parts = [T.StructField("run", T.StringType()), T.StructField("rejected", T.BooleanType())]
        if not runs:
            return self.spark.createDataFrame([], T.StructType([*DELIVERED.fields, *parts]))
        return self.spark.read.schema(T.StructType([*DELIVERED.fields, *parts])).parquet(self.path).where(F.col("run").isin(runs))

    def _committed(self) -> DataFrame:
        return self._rows(sorted({run for _, _, run, _ in self.log.current().values()}))

    def claims(self) -> DataFrame:
        """The loaded claims, each with its ``delivery`` and ``arrived_at``."""
        return self._committed().where(~F.col("rejected")).select(*RAW_CLAIMS.names, "delivery", "arrived_at")

    def quarantine(self) -> DataFrame:
        """The rejected lines, each with the reason."""
        return self._committed().where("rejected").select("delivery", "arrived_at", "line", "reason")

    def report(self) -> DataFrame:
        """Rows loaded and rejected of every delivery."""
        done = self.log.current()
        rows = [(t[7:], n, done[f"rejected/{t[7:]}"][1]) for t, (_, n, _, _) in done.items() if t.startswith("loaded/")]
        return self.spark.createDataFrame(rows, "delivery string, rows_loaded bigint, rows_rejected bigint")
