"""The model graph of one warehouse build.

``Warehouse`` wires raw tables to staging views, dimensions and facts.  Every
model is built at most once per instance, so the facts of one build see the
very surrogate keys its dimensions were given (keys are renumbered on every
rebuild and must never be mixed across builds).
"""

from __future__ import annotations

import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import rules
from carelake.operators import dims, facts, staging
from carelake.operators.keys import dim_dates, with_surrogate_key
from carelake.session import run_timestamp
from carelake.sources.raw import RawTables
from carelake.sources.schemas import CALENDAR_END, CALENDAR_START, DEFAULT_AS_OF


class Warehouse:
    def __init__(
        self,
        raw: RawTables,
        as_of: str = DEFAULT_AS_OF,
        calendar_start: str = CALENDAR_START,
        calendar_end: str = CALENDAR_END,
        run_ts: datetime.datetime | None = None,
    ):
        self.raw = raw
        self.as_of = as_of
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end
        self.loaded_at: Column = run_timestamp(run_ts)

    @classmethod
    def from_folder(cls, spark: SparkSession, raw_dir: str, **kwargs) -> "Warehouse":
        return cls(RawTables.load(spark, raw_dir), **kwargs)

    @property
    def spark(self) -> SparkSession:
        return self.raw.claims.sparkSession

    # staging views
    @cached_property
    def stg_providers(self) -> DataFrame:
        return staging.stg_providers(self.raw.providers, self.loaded_at)

    @cached_property
    def stg_members(self) -> DataFrame:
        return staging.stg_members(self.raw.members, self.as_of, self.loaded_at)

    @cached_property
    def stg_procedures(self) -> DataFrame:
        return staging.stg_procedures(self.raw.procedures, self.loaded_at)

    @cached_property
    def stg_diagnoses(self) -> DataFrame:
        return staging.stg_diagnoses(self.raw.diagnoses, self.loaded_at)

    @cached_property
    def stg_claims(self) -> DataFrame:
        return staging.stg_claims(self.raw.claims, self.loaded_at)

    # staged entities with their surrogate keys: all that the facts need of the dimensions
    @cached_property
    def keyed_providers(self) -> DataFrame:
        return with_surrogate_key(self.stg_providers, ["provider_id"], "provider_key")

    @cached_property
    def keyed_members(self) -> DataFrame:
        return with_surrogate_key(self.stg_members, ["member_id"], "member_key")

    @cached_property
    def keyed_procedures(self) -> DataFrame:
        return with_surrogate_key(self.stg_procedures, ["procedure_id"], "procedure_key")

    @cached_property
    def keyed_diagnoses(self) -> DataFrame:
        return with_surrogate_key(self.stg_diagnoses, ["diagnosis_id"], "diagnosis_key")

    # dimensions
    @cached_property
    def dim_providers(self) -> DataFrame:
        return dims.provider_rows(self.keyed_providers, self.stg_claims, "provider_key")

    @cached_property
    def dim_members(self) -> DataFrame:
        return dims.member_rows(self.keyed_members, self.stg_claims, "member_key")

    @cached_property
    def dim_procedures(self) -> DataFrame:
        return dims.procedure_rows(self.keyed_procedures, self.stg_claims, "procedure_key")

    @cached_property
    def dim_diagnoses(self) -> DataFrame:
        return dims.diagnosis_rows(self.keyed_diagnoses, self.stg_claims, "diagnosis_key")

    @cached_property
    def dim_dates(self) -> DataFrame:
        return dim_dates(self.spark, self.calendar_start, self.calendar_end, self.loaded_at)

    # unkeyed dimension rows, for reports that do not need surrogate keys
    @cached_property
    def provider_rows(self) -> DataFrame:
        return dims.provider_rows(self.stg_providers, self.stg_claims)

    @cached_property
    def member_rows(self) -> DataFrame:
        return dims.member_rows(self.stg_members, self.stg_claims)

    @cached_property
    def diagnosis_rows(self) -> DataFrame:
        return dims.diagnosis_rows(self.stg_diagnoses, self.stg_claims)

    # facts
    @cached_property
    def numbered_claims(self) -> DataFrame:
        return facts.number_claims(
            self.stg_claims, member=self.keyed_members, provider=self.keyed_providers,
            procedure=self.keyed_procedures, diagnosis=self.keyed_diagnoses,
        )

    @cached_property
    def fact_claims(self) -> DataFrame:
        return facts.fact_claims(
            self.numbered_claims, self.keyed_members, self.keyed_providers,
            self.keyed_procedures, self.keyed_diagnoses, self.dim_dates,
        )

    @cached_property
    def fact_claim_procedures(self) -> DataFrame:
        return facts.fact_claim_procedures(
            self.numbered_claims, self.keyed_members, self.keyed_providers, self.keyed_procedures, self.dim_dates,
        )

    def claim_rows(self, procedure: bool = False, calendar: bool = False) -> DataFrame:
        """The rows of fact_claims, without surrogate keys, carrying the
        attributes reports group by: member plan and provider state, city and
        specialty; with ``procedure``, the procedure's code, category and
        cost; with ``calendar``, the date key, year, month and weekend flag.

        A claim appears once per matching member row times matching provider
        row, exactly as in fact_claims.  Procedure ids and calendar days are
        unique, so those joins never change the rows and are added only when
        a report reads their columns.  Reports read this instead of the keyed
        fact, so they skip the global numbering the keys need.
        """
        members = self.stg_members.select("member_id", "plan_type")
        providers = self.stg_providers.select(
            "provider_id",
            F.col("state").alias("provider_state"),
            F.col("city").alias("provider_city"),
            F.col("specialty").alias("provider_specialty"),
        )
        rows = (
            self.stg_claims.join(members, "member_id", "left")
            .join(providers, "provider_id", "left")
            .withColumn("submission_speed", rules.submission_speed("days_to_submit"))
        )
        if procedure:
            procedures = self.stg_procedures.select(
                "procedure_id", "cpt_code", F.col("category").alias("procedure_category"),
                "standard_cost",
            )
            rows = rows.join(procedures, "procedure_id", "left")
        if calendar:
            days = F.broadcast(
                self.dim_dates.select(
                    F.col("date").alias("service_date"),
                    F.col("date_key").alias("service_date_key"),
                    F.col("year").alias("service_year"),
                    F.col("month").alias("service_month"),
                    "is_weekend",
                )
            )
            rows = rows.join(days, "service_date", "left")
        return rows
