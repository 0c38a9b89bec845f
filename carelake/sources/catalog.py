"""Stored tables: a folder per layer, versioned tables and an append-only commit log.

A layer (raw, marts, ...) is a folder.  Every write of a table goes to a new
version folder ``<layer>/<table>/run=<run_id>``; nothing is overwritten or
deleted.  A run becomes visible only when one commit record listing all of its
tables is appended to ``<layer>/_commits`` in a single one-file write.  Readers
take, for each table, the version named by the newest commit.  So a run that
stops half way leaves only unreferenced version folders, the previous tables
stay current, and a rerun commits a complete new set.
"""

from __future__ import annotations

import datetime
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.session import STORED

_COMMIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("source_run", T.StringType()),
])


def new_run_id() -> str:
    """A run id that sorts by start time."""
    now = datetime.datetime.now(datetime.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


@dataclass
class TableStore:
    spark: SparkSession
    root: str

    @property
    def commits_path(self) -> str:
        return f"{self.root.rstrip('/')}/_commits"

    def version_path(self, table: str, run_id: str) -> str:
        return f"{self.root.rstrip('/')}/{table}/run={run_id}"

    def write(self, table: str, df: DataFrame, run_id: str) -> str:
        """Write one table version (not yet visible) and return its path."""
        path = self.version_path(table, run_id)
        df.write.mode("errorifexists").options(**STORED).parquet(path)
        return path

    def commit(self, run_id: str, entries: list[tuple[str, str, int]], source_run: str | None = None) -> None:
        """Make a run's tables current with one appended commit file."""
        now = datetime.datetime.now(datetime.timezone.utc)
        rows = [(run_id, now, t, p, int(n), source_run) for t, p, n in entries]
        self.spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.commits_path
        )

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).parquet(self.commits_path)
        except Exception as exc:  # an empty layer has no commit log yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], _COMMIT_SCHEMA)
            raise

    def current(self) -> dict[str, tuple[str, int, str, str | None]]:
        """table -> (path, row_count, run_id, source_run) of its newest commit.

        The commit log has one small row per committed table version.
        """
        latest = self.commits().groupBy("table_name").agg(
            F.max_by(F.struct("path", "row_count", "run_id", "source_run"), "committed_at").alias("c")
        )
        return {
            r["table_name"]: (r["c"]["path"], r["c"]["row_count"], r["c"]["run_id"], r["c"]["source_run"])
            for r in latest.collect()
        }

    def table(self, name: str) -> DataFrame:
        current = self.current()
        if name not in current:
            raise KeyError(f"no committed table {name!r} in {self.root}")
        return self.spark.read.parquet(current[name][0])

    def census(self) -> DataFrame:
        """table_name and row_count of every current table, counted from storage."""
        current = self.current()
        frames = [
            self.spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
            for name, (path, _, _, _) in sorted(current.items())
        ]
        if not frames:
            return self.spark.createDataFrame([], "table_name string, row_count bigint")
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out


# File listing -------------------------------------------------------------

def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, length, relative, dataset) for every data file under ``folder``.

    Spark lists the files (the content is never read); hidden files such as
    ``_SUCCESS`` are skipped by Spark's listing.  ``dataset`` is the first path
    component below the folder with a data-format extension removed, so both
    ``claims.csv`` and a folder ``claims/`` name the dataset ``claims``.
    """
    folder = folder.rstrip("/")
    # Listed paths and the folder may write scheme and host differently; compare what follows.
    scheme = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:(?://[^/]*)?)?"
    pattern = scheme + re.escape(re.sub(scheme, "", folder)) + r"/(.*)$"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "length")
    )
    relative = F.regexp_extract("path", pattern, 1)
    first = F.element_at(F.split(relative, "/"), 1)
    dataset = F.regexp_replace(first, r"\.(parquet|csv|json|orc|txt)$", "")
    return files.select("path", "length", relative.alias("relative"), dataset.alias("dataset"))


class LandingDatasetsMissing(RuntimeError):
    def __init__(self, missing: list[str], report: list):
        self.missing = missing
        self.report = report
        super().__init__("missing landing datasets: " + ", ".join(missing))


def audit_landing(spark: SparkSession, landing_dir: str, required: list[str]) -> DataFrame:
    """Presence, non-empty file count and size of each required landing dataset.

    Zero-byte files do not count, so a dataset of only empty files is missing.
    """
    files = list_files(spark, landing_dir).where(F.col("length") > 0)
    stats = files.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("file_count"), F.sum("length").alias("total_bytes")
    )
    wanted = spark.createDataFrame([(n,) for n in required], "dataset string")
    return wanted.join(stats, "dataset", "left").select(
        "dataset",
        (F.coalesce(F.col("file_count"), F.lit(0)) > 0).alias("present"),
        F.coalesce(F.col("file_count"), F.lit(0)).cast("long").alias("file_count"),
        F.coalesce(F.col("total_bytes"), F.lit(0)).cast("long").alias("total_bytes"),
    )


def require_landing(spark: SparkSession, landing_dir: str, required: list[str]) -> DataFrame:
    """Report the landing audit, then fail naming every missing dataset.

    The report has one row per required dataset, so collecting it is cheap.
    """
    report = audit_landing(spark, landing_dir, required)
    rows = report.collect()
    missing = [r["dataset"] for r in rows if not r["present"]]
    if missing:
        raise LandingDatasetsMissing(missing, rows)
    return spark.createDataFrame(rows, report.schema)


def dataset_formats(spark: SparkSession, folder: str, names: list[str]) -> dict[str, tuple[str, str]]:
    """name -> (path, format) of each named dataset in a folder (parquet or csv).

    One listing of the folder; one row per dataset reaches the driver.
    """
    files = list_files(spark, folder).where(F.col("dataset").isin(*names) & (F.col("length") > 0))
    first = F.element_at(F.split("relative", "/"), 1)
    fmt = F.when(F.col("relative").rlike(r"\.csv$"), "csv").otherwise("parquet")
    found = files.groupBy("dataset").agg(F.first(first).alias("top"), F.max(fmt).alias("fmt")).collect()
    return {r["dataset"]: (f"{folder.rstrip('/')}/{r['top']}", r["fmt"]) for r in found}
