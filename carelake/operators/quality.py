"""Data-quality checks on the raw tables.

Every check returns rows of one shape: (check_name, table_name, column_name,
observed, threshold, status) with status PASS, WARN or FAIL.  Checks on one
table are fused into a single aggregate where they can be, so the whole suite
scans each raw table once, plus one distinct and two anti joins for the
referential checks.  ``enforce`` turns FAIL rows into an error naming every
failing check, after all checks have run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.sources.schemas import DEFAULT_AS_OF, RAW_KEYS, VALID_STATUSES

CHECK_COLUMNS = ["check_name", "table_name", "column_name", "observed", "threshold", "status"]

# Minimum row counts of the raw tables.
MIN_ROWS = {
    "raw_providers": 50,
    "raw_members": 500,
    "raw_claims": 1000,
    "raw_procedures": 10,
    "raw_diagnoses": 50,
}

# Columns that must never be NULL, per raw table.
CRITICAL_COLUMNS = [
    ("raw_claims", "claim_id"),
    ("raw_claims", "member_id"),
    ("raw_claims", "provider_id"),
    ("raw_members", "member_id"),
    ("raw_providers", "provider_id"),
]


def _row(check: str, table: str, column: str | None, observed: Column, threshold: int,
         status: Column) -> list[Column]:
    return [
        F.lit(check).alias("check_name"),
        F.lit(table).alias("table_name"),
        F.lit(column).cast("string").alias("column_name"),
        observed.cast("long").alias("observed"),
        F.lit(threshold).cast("long").alias("threshold"),
        status.alias("status"),
    ]


def _fail_above(observed: Column, threshold: int) -> Column:
    return F.when(observed > threshold, "FAIL").otherwise("PASS")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _fused(table: DataFrame, checks: list[list[Column]]) -> DataFrame:
    """The rows of several aggregate checks on one table, from one scan of it."""
    return table.agg(F.array(*[F.struct(*c) for c in checks]).alias("_rows")).select(F.inline("_rows"))


def _row_count(table: str, minimum: int) -> list[Column]:
    n = F.count(F.lit(1))
    return _row("row_count", table, None, n, minimum, F.when(n < minimum, "FAIL").otherwise("PASS"))


def _nulls(check: str, table: str, column: str) -> list[Column]:
    n = F.count_if(F.col(column).isNull())
    return _row(check, table, column, n, 0, _fail_above(n, 0))


def _negative_amounts() -> list[Column]:
    n = F.count_if((F.col("billed_amount") < 0) | (F.col("paid_amount") < 0))
    return _row("negative_amounts", "raw_claims", None, n, 0, _fail_above(n, 0))


def _overpaid() -> list[Column]:
    n = F.count_if(F.col("paid_amount") > F.col("billed_amount"))
    return _row("overpaid", "raw_claims", None, n, 0, F.when(n > 0, "WARN").otherwise("PASS"))


def check_row_counts(tables: dict[str, DataFrame], minimums: dict[str, int] = MIN_ROWS) -> DataFrame:
    """FAIL for any table with fewer rows than its minimum (equal passes)."""
    return _union([_fused(tables[name], [_row_count(name, minimum)]) for name, minimum in minimums.items()])


def check_critical_nulls(
    tables: dict[str, DataFrame], columns: list[tuple[str, str]] = CRITICAL_COLUMNS
) -> DataFrame:
    """Count NULLs in critical id columns; one aggregate per table."""
    return _null_counts(tables, columns, "critical_nulls")


def _null_counts(tables, columns, check_name) -> DataFrame:
    by_table: dict[str, list[list[Column]]] = {}
    for table, col in columns:
        by_table.setdefault(table, []).append(_nulls(check_name, table, col))
    return _union([_fused(tables[table], checks) for table, checks in by_table.items()])


def check_negative_amounts(claims: DataFrame) -> DataFrame:
    """Rows with billed < 0 or paid < 0; a NULL amount is not negative."""
    return _fused(claims, [_negative_amounts()])


def check_overpaid(claims: DataFrame) -> DataFrame:
    """Rows paid more than billed (as stored doubles); warns, never fails."""
    return _fused(claims, [_overpaid()])


def invalid_status(status: Column) -> Column:
    """True when a status is not exactly one of the valid ones; NULL is invalid."""
    return F.coalesce(~status.isin(*VALID_STATUSES), F.lit(True))


def check_claim_statuses(claims: DataFrame) -> DataFrame:
    """Number of distinct status values outside the valid five, NULL counting once."""
    bad = claims.select("claim_status").where(invalid_status(F.col("claim_status")))
    n = F.count_distinct(F.col("claim_status")) + F.max(
        F.col("claim_status").isNull().cast("int")
    )
    n = F.coalesce(n, F.lit(0))
    return bad.agg(
        *_row("invalid_status", "raw_claims", "claim_status", n, 0, _fail_above(n, 0))
    )


def _orphans(claims: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Claim rows whose ``key`` equals no parent key (a NULL key never matches)."""
    return claims.select(key).join(parents.select(key).distinct(), key, "left_anti")


def check_orphan_members(claims: DataFrame, members: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return _orphans(claims, members, "member_id").agg(
        *_row("orphan_members", "raw_claims", "member_id", n, 0, _fail_above(n, 0))
    )


def check_orphan_providers(claims: DataFrame, providers: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return _orphans(claims, providers, "provider_id").agg(
        *_row("orphan_providers", "raw_claims", "provider_id", n, 0, _fail_above(n, 0))
    )


def check_keys_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """The key (first) column of each raw table is never NULL."""
    return _null_counts(tables, [(t, RAW_KEYS[t]) for t in RAW_KEYS], "key_not_null")


def check_keys_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Number of distinct non-NULL keys occurring in more than one row."""
    frames = []
    for table, key in RAW_KEYS.items():
        repeated = (
            tables[table].where(F.col(key).isNotNull())
            .groupBy(key).count()
            .where(F.col("count") > 1)
        )
        n = F.count(F.lit(1))
        frames.append(repeated.agg(*_row("key_unique", table, key, n, 0, _fail_above(n, 0))))
    return _union(frames)


def check_freshness(claims: DataFrame, as_of: str = DEFAULT_AS_OF, max_days: int = 2) -> DataFrame:
    """FAIL when the newest submission is more than ``max_days`` before as_of, or absent."""
    observed = F.datediff(F.lit(as_of).cast("date"), F.max("submitted_date"))
    status = F.when(observed.isNull() | (observed > max_days), "FAIL").otherwise("PASS")
    return claims.agg(
        *_row("freshness", "raw_claims", "submitted_date", observed, max_days, status)
    )


def quality_suite(tables: dict[str, DataFrame]) -> DataFrame:
    """All run-time checks, each evaluated whatever the others find."""
    claims = tables["raw_claims"]
    checks = {name: [_row_count(name, minimum)] for name, minimum in MIN_ROWS.items()}
    for table, column in CRITICAL_COLUMNS:
        checks[table].append(_nulls("critical_nulls", table, column))
    checks["raw_claims"] += [_negative_amounts(), _overpaid()]
    return _union([
        *[_fused(tables[name], rows) for name, rows in checks.items()],
        check_claim_statuses(claims),
        check_orphan_members(claims, tables["raw_members"]),
        check_orphan_providers(claims, tables["raw_providers"]),
    ])


class QualityCheckFailed(RuntimeError):
    """Raised after a check run when one or more checks FAIL."""

    def __init__(self, failing: list[str]):
        self.failing = failing
        super().__init__(f"quality checks failed: {', '.join(failing)}")


def failing_checks(results: DataFrame) -> list[str]:
    """The name of every FAIL row, such as 'critical_nulls on raw_claims.claim_id'; WARN rows pass.

    Only FAIL rows reach the driver, and there is at most one per check.
    """
    failing = results.where(F.col("status") == "FAIL").orderBy("check_name", "table_name", "column_name").collect()
    return [f"{r.check_name} on {r.table_name}" + (f".{r.column_name}" if r.column_name else "") for r in failing]


def quality_report(claims: DataFrame) -> DataFrame:
    """One row: claim count, billed and paid totals, and paid / billed * 100.

    The rate is NULL when the billed total is 0 or NULL; an empty table gives
    a count of 0 and NULLs rather than an error.
    """
    billed = F.sum("billed_amount")
    paid = F.sum("paid_amount")
    rate = F.round(F.try_divide(paid, F.when(billed != 0, billed)) * F.lit(100.0), 2)
    return claims.agg(
        F.count(F.lit(1)).alias("total_claims"),
        billed.alias("total_billed"),
        paid.alias("total_paid"),
        rate.alias("approval_rate"),
    )


# Reference SQL (DuckDB) of the checks over the raw tables.
def _check_sql(check, table, column, observed, threshold, status) -> str:
    col = "NULL" if column is None else f"'{column}'"
    return (
        f"SELECT '{check}' AS check_name, '{table}' AS table_name, CAST({col} AS VARCHAR) AS column_name, "
        f"CAST({observed} AS BIGINT) AS observed, CAST({threshold} AS BIGINT) AS threshold, {status} AS status"
    )


def _fail(obs: str) -> str:
    return f"CASE WHEN {obs} > 0 THEN 'FAIL' ELSE 'PASS' END"


def _checks_sql() -> dict[str, str]:
    valid = ", ".join(f"'{s}'" for s in VALID_STATUSES)
    q = {}
    q["check_row_counts"] = "\nUNION ALL\n".join(
        _check_sql("row_count", t, None, f"(SELECT count(*) FROM {t})", m,
                   f"CASE WHEN (SELECT count(*) FROM {t}) < {m} THEN 'FAIL' ELSE 'PASS' END")
        for t, m in MIN_ROWS.items()
    )
    q["check_critical_nulls"] = "\nUNION ALL\n".join(
        _check_sql("critical_nulls", t, c, f"(SELECT count(*) FROM {t} WHERE {c} IS NULL)", 0,
                   _fail(f"(SELECT count(*) FROM {t} WHERE {c} IS NULL)"))
        for t, c in CRITICAL_COLUMNS
    )
    neg = "(SELECT count(*) FROM raw_claims WHERE billed_amount < 0 OR paid_amount < 0)"
    q["check_negative_amounts"] = _check_sql("negative_amounts", "raw_claims", None, neg, 0, _fail(neg))
    over = "(SELECT count(*) FROM raw_claims WHERE paid_amount > billed_amount)"
    q["check_overpaid"] = _check_sql(
        "overpaid", "raw_claims", None, over, 0, f"CASE WHEN {over} > 0 THEN 'WARN' ELSE 'PASS' END"
    )
    inv = (
        "(SELECT count(*) FROM (SELECT DISTINCT claim_status FROM raw_claims "
        f"WHERE claim_status IS NULL OR claim_status NOT IN ({valid})))"
    )
    q["check_claim_statuses"] = _check_sql("invalid_status", "raw_claims", "claim_status", inv, 0, _fail(inv))
    for check, key, parent in [("orphan_members", "member_id", "raw_members"),
                               ("orphan_providers", "provider_id", "raw_providers")]:
        obs = (
            f"(SELECT count(*) FROM raw_claims c WHERE c.{key} IS NULL OR NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{key} = c.{key}))"
        )
        q[f"check_{check}"] = _check_sql(check, "raw_claims", key, obs, 0, _fail(obs))
    q["check_keys_not_null"] = "\nUNION ALL\n".join(
        _check_sql("key_not_null", t, k, f"(SELECT count(*) FROM {t} WHERE {k} IS NULL)", 0,
                   _fail(f"(SELECT count(*) FROM {t} WHERE {k} IS NULL)"))
        for t, k in RAW_KEYS.items()
    )
    q["check_keys_unique"] = "\nUNION ALL\n".join(
        _check_sql("key_unique", t, k,
                   f"(SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1))",
                   0,
                   _fail(f"(SELECT count(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1))"))
        for t, k in RAW_KEYS.items()
    )
    fresh = "(SELECT DATE '2027-06-30' - max(submitted_date) FROM raw_claims)"
    q["check_freshness"] = _check_sql(
        "freshness", "raw_claims", "submitted_date", fresh, 2,
        f"CASE WHEN {fresh} IS NULL OR {fresh} > 2 THEN 'FAIL' ELSE 'PASS' END",
    )
    q["run_quality_checks"] = "\nUNION ALL\n".join(
        q[k] for k in ["check_row_counts", "check_critical_nulls", "check_negative_amounts",
                       "check_overpaid", "check_claim_statuses", "check_orphan_members",
                       "check_orphan_providers"]
    )
    q["quality_report"] = """
SELECT count(*) AS total_claims, sum(billed_amount) AS total_billed, sum(paid_amount) AS total_paid,
       CASE WHEN sum(billed_amount) <> 0
            THEN round(sum(paid_amount) / sum(billed_amount) * 100, 2) END AS approval_rate
FROM raw_claims"""
    return q


CHECK_SQL: dict[str, str] = _checks_sql()
