"""Readers for the raw layer: one Parquet dataset per raw table in a folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from carelake.sources.schemas import RAW_SCHEMAS


def raw_path(raw_dir: str, table: str) -> str:
    """Location of one raw table inside a raw-layer folder."""
    return f"{raw_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """Scan one raw table with its declared schema (no inference, no footer merge)."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_path(raw_dir, table))


@dataclass(frozen=True)
class RawTables:
    """The five raw tables of one load, as lazy DataFrames."""

    providers: DataFrame
    members: DataFrame
    procedures: DataFrame
    diagnoses: DataFrame
    claims: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, raw_dir: str) -> "RawTables":
        return cls(
            providers=read_raw(spark, raw_dir, "raw_providers"),
            members=read_raw(spark, raw_dir, "raw_members"),
            procedures=read_raw(spark, raw_dir, "raw_procedures"),
            diagnoses=read_raw(spark, raw_dir, "raw_diagnoses"),
            claims=read_raw(spark, raw_dir, "raw_claims"),
        )

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "raw_providers": self.providers,
            "raw_members": self.members,
            "raw_procedures": self.procedures,
            "raw_diagnoses": self.diagnoses,
            "raw_claims": self.claims,
        }
