"""Landing-zone jobs: audit the landing folder, prove CSV round trips, ingest
the five raw datasets into the raw layer, and count the raw layer's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import work_dir
from carelake.sources import catalog, landing
from carelake.sources.raw import read_raw
from carelake.sources.schemas import RAW_SCHEMAS

RAW_TABLES = list(RAW_SCHEMAS)


def audit_landing_files(spark: SparkSession, landing_dir: str, required: list[str] | None = None) -> DataFrame:
    """Presence, file count and bytes of each required landing dataset; fails
    after reporting, naming every missing dataset."""
    return catalog.require_landing(spark, landing_dir, required or RAW_TABLES)


def read_landing(spark: SparkSession, path: str, fmt: str, table: str) -> DataFrame:
    schema = RAW_SCHEMAS[table]
    if fmt == "csv":
        return landing.normalize_columns(landing.read_csv(spark, path, schema))
    return landing.normalize_columns(spark.read.schema(schema).parquet(path))


def load_table(
    spark: SparkSession, path: str, fmt: str, table: str, store: catalog.TableStore, run_id: str
) -> tuple[str, int]:
    """Load one landing dataset as a new (uncommitted) version of a raw table.

    Reads with the table's declared schema, writes the version, and checks the
    stored row count against the landing count.  Returns (version path, rows).
    """
    df = read_landing(spark, path, fmt, table)
    landed = df.count()
    stored_path = store.write(table, df, run_id)
    stored = spark.read.parquet(stored_path).count()
    if stored != landed:
        raise RuntimeError(f"{table}: {landed} rows landed but {stored} stored")
    return stored_path, stored


def ingest_raw_tables(spark: SparkSession, landing_dir: str, raw_layer: str | None = None) -> DataFrame:
    """Load the five landing datasets into the raw layer and report rows loaded.

    Fails before loading if any dataset is missing.  Each table is read with
    its declared schema (nothing trimmed, filtered or re-typed), written as a
    new version, counted back from storage and compared with the landing count;
    the five versions become current together in one commit.
    """
    raw_layer = raw_layer or work_dir(spark, "raw-layer")
    catalog.require_landing(spark, landing_dir, RAW_TABLES)
    located = catalog.dataset_formats(spark, landing_dir, RAW_TABLES)
    store = catalog.TableStore(spark, raw_layer)
    run_id = catalog.new_run_id()
    entries = []
    for table in RAW_TABLES:
        path, fmt = located[table]
        stored_path, stored = load_table(spark, path, fmt, table, store, run_id)
        entries.append((table, stored_path, stored))
    store.commit(run_id, entries)
    return spark.createDataFrame([(t, n) for t, _, n in entries], "table_name string, rows_loaded bigint")


def declared_table_census(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the declared raw tables in a folder that holds other tables too."""
    return raw_table_census(spark, folder, RAW_TABLES)


def raw_table_census(spark: SparkSession, raw_layer: str, tables: list[str] | None = None) -> DataFrame:
    """Every table of the raw layer with its row count.

    A layer written by ``ingest_raw_tables`` is read through its commit log;
    a plain folder of datasets is listed and each dataset (of ``tables``, if given)
    counted.  An empty layer has no rows.
    """
    store = catalog.TableStore(spark, raw_layer)
    if store.current():
        return store.census()
    names = sorted(
        r["dataset"]
        for r in catalog.list_files(spark, raw_layer)
        .where(F.col("dataset").isin(tables) if tables else F.lit(True))
        .select("dataset").distinct().collect()
    )
    frames = [
        read_raw(spark, raw_layer, n).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n).alias("table_name"), "row_count")
        if n in RAW_SCHEMAS
        else spark.read.parquet(f"{raw_layer.rstrip('/')}/{n}.parquet").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    out = spark.createDataFrame([], "table_name string, row_count bigint")
    for f in frames:
        out = out.unionByName(f)
    return out


def landing_csv_roundtrip(spark: SparkSession, raw_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Write each raw table as headed CSV, read it back with its declared schema
    and count the rows that differ in either direction."""
    landing_dir = landing_dir or work_dir(spark, "csv-landing")
    rows = []
    for table in RAW_TABLES:
        original = read_raw(spark, raw_dir, table)
        path = f"{landing_dir.rstrip('/')}/{table}.csv"
        landing.write_csv(original, path)
        back = landing.read_csv(spark, path, RAW_SCHEMAS[table])
        rows.append((
            table,
            original.count(),
            back.count(),
            landing.roundtrip_differences(original, back).count(),
        ))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_read bigint, rows_differing bigint")
