"""CSV landing files: writing raw tables as headed CSV, reading them back with
the declared schemas, and proving the round trip loses nothing.

The options below keep every value intact: double quotes escape themselves
(``"a ""q"", b"``), leading and trailing white space is written and read as
is, fields may span lines, and typed reads never infer (so ZIP codes and NPIs
keep their leading zeros).  NULL is written as an empty field and empty text
as ``""``; both read back as NULL, and the comparison treats them as equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def normalize_columns(df: DataFrame, case: str = "lower") -> DataFrame:
    """Fold every column name to one case."""
    fold = str.lower if case == "lower" else str.upper
    return df.toDF(*[fold(c) for c in df.columns])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV.  With a schema, fields are typed as declared and a row
    that does not fit fails the read; without one, types are inferred."""
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is None:
        return normalize_columns(reader.option("inferSchema", "true").csv(path))
    return (
        reader.schema(schema)
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV to ``path``, replacing an earlier landing file there."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("quoteAll", "false").csv(path)


def _empty_as_null(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == "", F.lit(None).cast("string")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def roundtrip_differences(original: DataFrame, read_back: DataFrame) -> DataFrame:
    """Rows of the multiset difference in both directions (NULL == empty text).

    Each row counts up on one side and down on the other, so all rows move once.
    """
    sides = [_empty_as_null(df).withColumn("_times", F.lit(n)) for df, n in ((original, 1), (read_back, -1))]
    counts = sides[0].union(sides[1]).groupBy(*original.columns).agg(F.sum("_times").alias("_times")).where("_times <> 0")
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.abs("_times")))
    return counts.withColumn("_times", copies).drop("_times")
