"""Surrogate keys and the calendar.

``with_surrogate_key`` numbers rows 1..N without gaps in the byte order of one
or more key columns, NULLs last.  A plain ``row_number()`` over an unpartitioned
window would move every row into one task.  Instead the rows are range-sorted
across the cluster and, in the same pass, each row records its sorted
partition and its position inside it (``monotonically_increasing_id``).  That
pass is written once as a table in the shared checkpoint folder, which cuts
the lineage: the range boundaries are sampled once, and a lost executor later
rereads the table instead of re-sorting with new boundaries.  Each partition's
row count then gives its running offset (one small row per partition), and a
row's key is its partition's offset plus its position.

Rows with equal keys are ordered by a hash of their content, the load timestamp
aside, so equal input always gets equal keys.  Only wholly equal rows are told
apart by where they stand.  So a key value shared by a large share of the rows (a
hot id, NULL, or a large group of identical copies) is still spread over many
range partitions instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.session import STORED, run_timestamp, work_dir
from carelake.sources.schemas import CALENDAR_END, CALENDAR_START

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def content_hash(columns: list[str]) -> Column:
    """A hash of a row's content, the same in every run: the load timestamp is left out."""
    return F.xxhash64(*[F.col(c) for c in columns if c != "loaded_at"])


def _sorted_once(df: DataFrame, order: list[Column], name: str, columns: list[str]) -> DataFrame:
    """``columns`` of ``df``, range-sorted and stored, with each row's sorted partition and position."""
    path = work_dir(df.sparkSession, f"sorted-{name}")
    df.orderBy(*order).select(*columns, F.monotonically_increasing_id().alias("_mid")).write.options(**STORED).parquet(path)
    position = F.bitwise_not(F.shiftleft(F.lit(-1).cast("long"), _POS_BITS)).bitwiseAND(F.col("_mid"))
    stored = df.sparkSession.read.parquet(path)
    return stored.select(*columns, F.shiftright("_mid", _POS_BITS).alias("_part"), position.alias("_pos"))


def rows_before(amount: str, part: str) -> Column:
    """Sum of ``amount`` over the partitions before each one; there is one small row per ``part``."""
    return F.coalesce(F.sum(amount).over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def with_surrogate_key(df: DataFrame, order_by: list[str], name: str) -> DataFrame:
    """Prepend ``name`` numbering all rows 1..N in ``order_by`` byte order, NULLs last."""
    cols = df.columns
    marked = df.select(*cols, content_hash(cols).alias("_content"), F.monotonically_increasing_id().alias("_place"))
    order = [*(F.col(c).asc_nulls_last() for c in order_by), F.col("_content"), F.col("_place")]
    positioned = _sorted_once(marked, order, name, cols)
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", rows_before("_n", "_part").alias("_offset"))
    keyed = positioned.join(F.broadcast(offsets), "_part")
    return keyed.select((F.col("_offset") + F.col("_pos") + 1).alias(name), *cols)


def date_spine(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, column ``date``."""
    days = spark.sql(
        f"SELECT datediff(DATE'{end}', DATE'{start}') + 1 AS n"
    ).first()["n"]
    return spark.range(max(int(days), 0)).select(
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("date")
    )


def dim_dates(
    spark: SparkSession,
    start: str = CALENDAR_START,
    end: str = CALENDAR_END,
    loaded_at: Column | None = None,
) -> DataFrame:
    """Calendar dimension: yyyyMMdd key, parts of the date, names, weekend flag.

    Weekdays run Sunday 0 to Saturday 6.  Its size is fixed by the date range,
    not by the data, so it is always safe to broadcast.
    """
    d = F.col("date")
    dow = F.dayofweek(d) - 1
    return (
        date_spine(spark, start, end)
        .select(
            F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
            d,
            F.year(d).alias("year"),
            F.quarter(d).alias("quarter"),
            F.month(d).alias("month"),
            F.dayofmonth(d).alias("day_of_month"),
            dow.alias("day_of_week"),
            F.date_format(d, "MMM").alias("month_name"),
            F.date_format(d, "EEE").alias("day_name"),
            F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
            dow.isin(0, 6).alias("is_weekend"),
            (loaded_at if loaded_at is not None else run_timestamp()).alias("loaded_at"),
        )
        .orderBy("date")
    )


# Reference SQL (DuckDB): claim keys as a plain row number over all claims.
CLAIM_SURROGATE_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY claim_id NULLS LAST) AS BIGINT) AS claim_key, claim_id
FROM raw_claims"""
