"""Synthetic raw tables generated on the cluster.

Each table is ``spark.range(n)`` plus column expressions, so rows are produced
by the executors in parallel and any size is possible.  Every random draw is a
hash of (seed, table, column, row number), so the output depends only on the
sizes, the seed and the as-of date, never on how the range is partitioned,
and a rerun reproduces it exactly.

Claims pick their member, provider, procedure and diagnosis uniformly: parent
ids are contiguous (``PRV00001``...), so a drawn ordinal is formatted straight
into an id; only the procedure's standard cost needs a join, against the
procedure catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources.schemas import (
    DEFAULT_AS_OF,
    GENDERS,
    PLAN_TYPES,
    PROVIDER_TYPES,
    SPECIALTIES,
    VALID_STATUSES,
)

# Procedure catalogue cycled by the generator: CPT code, name, category, base cost.
PROCEDURE_CATALOGUE = [
    ("99213", "Office visit, established patient", "E&M", 150.0),
    ("99214", "Office visit, moderate complexity", "E&M", 200.0),
    ("80053", "Comprehensive metabolic panel", "Lab", 50.0),
    ("85025", "Complete blood count", "Lab", 40.0),
    ("71046", "Chest X-ray, 2 views", "Radiology", 120.0),
    ("70450", "CT head without contrast", "Radiology", 800.0),
    ("45378", "Colonoscopy, diagnostic", "Surgery", 1500.0),
    ("27447", "Total knee arthroplasty", "Surgery", 25000.0),
    ("93000", "Electrocardiogram", "Cardiology", 75.0),
    ("93306", "Echocardiogram", "Cardiology", 600.0),
]

# Diagnosis catalogue cycled by the generator: ICD-10 code, name, category.
DIAGNOSIS_CATALOGUE = [
    ("I10", "Essential hypertension", "Cardiovascular"),
    ("E11.9", "Type 2 diabetes mellitus", "Endocrine"),
    ("J45.909", "Asthma, unspecified", "Respiratory"),
    ("M79.3", "Myalgia", "Musculoskeletal"),
    ("K21.9", "Gastro-esophageal reflux disease", "Digestive"),
    ("F32.9", "Major depressive disorder", "Mental Health"),
    ("J06.9", "Acute upper respiratory infection", "Respiratory"),
    ("N39.0", "Urinary tract infection", "Genitourinary"),
    ("M54.5", "Low back pain", "Musculoskeletal"),
    ("R51", "Headache", "Neurological"),
]

# Claim status weights: Submitted, Approved, Denied, Paid, Pending.
STATUS_WEIGHTS = [0.1, 0.3, 0.1, 0.4, 0.1]

# Word lists of our own for names and places.
_FIRST_M = ["James", "Omar", "Luis", "Ethan", "Noah", "Ravi", "Samuel", "Victor"]
_FIRST_F = ["Maria", "Aisha", "Grace", "Lena", "Sofia", "Priya", "Hannah", "Chloe"]
_LAST = ["Alvarez", "Brooks", "Chen", "Diaz", "Evans", "Foster", "Garcia", "Hughes", "Ito", "Jensen"]
_COMPANY = ["Riverside", "Summit", "Lakeview", "Oak Grove", "Harbor", "Pinecrest", "Meadow", "Northgate"]
_STREETS = ["Main St", "Oak Ave", "Maple Dr", "Cedar Ln", "Park Blvd", "Elm St", "Hill Rd"]
_CITIES = [("Springfield", "IL"), ("Riverton", "WY"), ("Fairview", "TX"), ("Madison", "WI"),
           ("Georgetown", "KY"), ("Salem", "OR"), ("Franklin", "TN"), ("Clinton", "IA")]


def uniform(seed: int, table: str, column: str, idx: Column) -> Column:
    """A draw in [0, 1) that depends only on (seed, table, column, row)."""
    h = F.xxhash64(F.lit(seed), F.lit(table), F.lit(column), idx)
    return F.bitwise_not(F.shiftleft(F.lit(-1).cast("long"), 53)).bitwiseAND(h).cast("double") / F.lit(float(2**53))


def _draws(seed: int, table: str):
    """The draw function of one table: column name -> uniform draw per row id."""

    def draw(column: str) -> Column:
        return uniform(seed, table, column, F.col("id"))

    return draw


def _pick(values: list, draw: Column) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(draw * len(values)) + 1).cast("int"))


def _between(draw: Column, lo: float, hi: float) -> Column:
    return F.lit(lo) + draw * F.lit(hi - lo)


def generate_providers(spark: SparkSession, n: int = 100, seed: int = 42) -> DataFrame:
    u = _draws(seed, "providers")
    city = _pick(list(range(len(_CITIES))), u("city"))
    cities = F.array(*[F.struct(F.lit(c).alias("c"), F.lit(s).alias("s")) for c, s in _CITIES])
    place = F.element_at(cities, city + 1)
    return spark.range(n).select(
        F.format_string("PRV%05d", F.col("id") + 1).alias("provider_id"),
        F.concat(_pick(_COMPANY, u("name")), F.lit(" "), _pick(_LAST, u("name2")), F.lit(" Medical")).alias("provider_name"),
        _pick(PROVIDER_TYPES, u("type")).alias("provider_type"),
        _pick(SPECIALTIES, u("specialty")).alias("specialty"),
        F.format_string("%010d", (F.floor(_between(u("npi"), 1e9, 1e10))).cast("long")).alias("npi_number"),
        F.concat(F.floor(_between(u("street_no"), 1, 9999)).cast("int").cast("string"), F.lit(" "),
                 _pick(_STREETS, u("street"))).alias("address"),
        place["c"].alias("city"),
        place["s"].alias("state"),
        F.format_string("%05d", F.floor(u("zip") * 100000).cast("int")).alias("zip_code"),
        F.format_string("%03d-555-%04d", F.floor(_between(u("area"), 200, 999)).cast("int"),
                        F.floor(u("line") * 10000).cast("int")).alias("phone"),
        (u("active") < 0.75).alias("is_active"),
    )


def generate_members(spark: SparkSession, n: int = 1000, as_of: str = DEFAULT_AS_OF, seed: int = 42) -> DataFrame:
    u = _draws(seed, "members")
    today = F.lit(as_of).cast("date")
    gender = _pick(GENDERS, u("gender"))
    first = F.when(gender == "M", _pick(_FIRST_M, u("first"))).otherwise(_pick(_FIRST_F, u("first")))
    last = _pick(_LAST, u("last"))
    city = F.floor(u("city") * len(_CITIES)).cast("int") + 1
    cities = F.array(*[F.struct(F.lit(c).alias("c"), F.lit(s).alias("s")) for c, s in _CITIES])
    place = F.element_at(cities, city)
    return spark.range(n).select(
        F.format_string("MBR%06d", F.col("id") + 1).alias("member_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        gender.alias("gender"),
        F.date_sub(today, F.floor(_between(u("age"), 18 * 365.25, 90 * 365.25)).cast("int")).alias("date_of_birth"),
        F.concat(F.floor(_between(u("street_no"), 1, 9999)).cast("int").cast("string"), F.lit(" "),
                 _pick(_STREETS, u("street"))).alias("address"),
        place["c"].alias("city"),
        place["s"].alias("state"),
        F.format_string("%05d", F.floor(u("zip") * 100000).cast("int")).alias("zip_code"),
        F.format_string("%03d-555-%04d", F.floor(_between(u("area"), 200, 999)).cast("int"),
                        F.floor(u("line") * 10000).cast("int")).alias("phone"),
        F.lower(F.concat(first, F.lit("."), last, F.col("id").cast("string"), F.lit("@example.com"))).alias("email"),
        _pick(PLAN_TYPES, u("plan")).alias("plan_type"),
        F.date_sub(today, F.floor(u("enrolled") * 5 * 365).cast("int")).alias("enrollment_date"),
        (u("active") < 0.8).alias("is_active"),
    )


def _catalogue_entry(values: list[tuple], idx: Column) -> Column:
    fields = ["a", "b", "c", "d"][: len(values[0])]
    arr = F.array(*[F.struct(*[F.lit(v).alias(f) for v, f in zip(row, fields)]) for row in values])
    return F.element_at(arr, (idx % len(values) + 1).cast("int"))


def generate_procedures(spark: SparkSession, n: int = 50, seed: int = 42) -> DataFrame:
    u = _draws(seed, "procedures")
    entry = _catalogue_entry(PROCEDURE_CATALOGUE, F.col("id"))
    return spark.range(n).select(
        F.format_string("PROC%04d", F.col("id") + 1).alias("procedure_id"),
        entry["a"].alias("cpt_code"),
        entry["b"].alias("procedure_name"),
        entry["c"].alias("category"),
        (entry["d"] + _between(u("cost"), -20.0, 50.0)).alias("standard_cost"),
    )


def generate_diagnoses(spark: SparkSession, n: int = 100) -> DataFrame:
    entry = _catalogue_entry(DIAGNOSIS_CATALOGUE, F.col("id"))
    return spark.range(n).select(
        F.format_string("DX%04d", F.col("id") + 1).alias("diagnosis_id"),
        entry["a"].alias("icd10_code"),
        entry["b"].alias("diagnosis_name"),
        entry["c"].alias("category"),
    )


def generate_claims(
    spark: SparkSession,
    procedures: DataFrame,
    n: int = 5000,
    n_members: int = 1000,
    n_providers: int = 100,
    n_procedures: int = 50,
    n_diagnoses: int = 100,
    as_of: str = DEFAULT_AS_OF,
    seed: int = 42,
) -> DataFrame:
    """Claims drawing each parent uniformly; amounts follow the procedure's cost.

    Billed is 1.5 to 3 times the standard cost, allowed 40 to 70 % of billed,
    paid 80 to 100 % of allowed; denied claims have allowed and paid 0; the
    patient owes allowed minus paid.  Each amount is rounded to cents last.
    """
    u = _draws(seed, "claims")
    today = F.lit(as_of).cast("date")
    status_draw = u("status")
    cum = 0.0
    status = None
    for name, weight in zip(VALID_STATUSES, STATUS_WEIGHTS):
        cum += weight
        status = (F.when(status_draw < cum, name) if status is None else status.when(status_draw < cum, name))
    status = status.otherwise(VALID_STATUSES[-1])
    service = F.date_sub(today, F.floor(u("service") * 730).cast("int"))
    base = spark.range(n).select(
        "id",
        F.format_string("CLM%07d", F.col("id") + 1).alias("claim_id"),
        F.format_string("MBR%06d", F.floor(u("member") * n_members).cast("long") + 1).alias("member_id"),
        F.format_string("PRV%05d", F.floor(u("provider") * n_providers).cast("long") + 1).alias("provider_id"),
        F.format_string("PROC%04d", F.floor(u("procedure") * n_procedures).cast("long") + 1).alias("procedure_id"),
        F.format_string("DX%04d", F.floor(u("diagnosis") * n_diagnoses).cast("long") + 1).alias("diagnosis_id"),
        service.alias("service_date"),
        F.date_add(service, F.floor(u("delay") * 31).cast("int")).alias("submitted_date"),
        status.alias("claim_status"),
        _between(u("billed"), 1.5, 3.0).alias("_bf"),
        _between(u("allowed"), 0.4, 0.7).alias("_af"),
        _between(u("paid"), 0.8, 1.0).alias("_pf"),
    )
    costs = procedures.select("procedure_id", "standard_cost")
    j = base.join(costs, "procedure_id", "left")
    billed = F.col("standard_cost") * F.col("_bf")
    denied = F.col("claim_status") == "Denied"
    allowed = F.when(denied, F.lit(0.0)).otherwise(billed * F.col("_af"))
    paid = F.when(denied, F.lit(0.0)).otherwise(billed * F.col("_af") * F.col("_pf"))
    return j.select(
        "claim_id", "member_id", "provider_id", "procedure_id", "diagnosis_id",
        "service_date", "submitted_date", "claim_status",
        F.round(billed, 2).alias("billed_amount"),
        F.round(allowed, 2).alias("allowed_amount"),
        F.round(paid, 2).alias("paid_amount"),
        F.round(allowed - paid, 2).alias("patient_responsibility"),
    )


def generate_raw_tables(
    spark: SparkSession,
    sizes: dict[str, int] | None = None,
    as_of: str = DEFAULT_AS_OF,
    seed: int = 42,
) -> dict[str, DataFrame]:
    """All five raw tables; ``sizes`` maps raw table names to row counts."""
    sizes = {"raw_providers": 100, "raw_members": 1000, "raw_procedures": 50,
             "raw_diagnoses": 100, "raw_claims": 5000, **(sizes or {})}
    procedures = generate_procedures(spark, sizes["raw_procedures"], seed)
    return {
        "raw_providers": generate_providers(spark, sizes["raw_providers"], seed),
        "raw_members": generate_members(spark, sizes["raw_members"], as_of, seed),
        "raw_procedures": procedures,
        "raw_diagnoses": generate_diagnoses(spark, sizes["raw_diagnoses"]),
        "raw_claims": generate_claims(
            spark, procedures, sizes["raw_claims"], sizes["raw_members"], sizes["raw_providers"],
            sizes["raw_procedures"], sizes["raw_diagnoses"], as_of, seed,
        ),
    }


def write_raw_tables(tables: dict[str, DataFrame], raw_dir: str) -> None:
    """Store generated tables as a raw folder (``<raw_dir>/<table>.parquet``)."""
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{raw_dir.rstrip('/')}/{name}.parquet")
