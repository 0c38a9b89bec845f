"""Prepare a folder's ``documents`` for training a language model.

Toxic documents go, one document of each group of near copies stays, personal data
is replaced by pseudonyms, and what is left is packed into token sequences.  Each
stage is written to the shared folder and read again by the next, so a lost
executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.near_dedup import near_duplicates
from carelake.llm.packing import pack
from carelake.llm.pseudonyms import pseudonymize, session_key
from carelake.llm.toxicity import fit_on_labels, score
from carelake.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that score below 0.7; the model learns from the folder's ``labels``."""
    model = fit_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score(docs, model, score_col="_toxicity").where("_toxicity < 0.7").drop("_toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares four fifths of its five-word shingles.

    Documents without an id or without words stay; rows that repeat an id stay or go together.
    """
    copies = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put pseudonyms in place of personal data and bring ``n_chars`` up to date."""
    kind = docs.schema["n_chars"].dataType
    return pseudonymize(docs, session_key()).withColumn("n_chars", F.length("text").cast(kind)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents' tokens out in sequences of 2048: one row per piece."""
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to a folder's ``documents`` and return the packed pieces."""
    docs, path = spark.read.parquet(f"{folder}/documents.parquet"), work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
