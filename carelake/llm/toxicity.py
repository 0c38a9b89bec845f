"""Toxicity of documents by a factorization machine over hashed terms.

A document's terms are its distinct words and their stems of four to six bytes,
all hashed.  The machine adds a weight for each term and the dot product of two
terms' factors for each pair, so it learns what single words do not show, such
as an insult that is only meant as one beside the mention of a group.

It is fitted on a bounded sample of labelled rows: a first pass counts in how
many toxic and other texts of the sample each term occurs, a second keeps the
terms that lean to one side beyond chance, and what remains of the sample, a few
terms a row, fits the weights on the driver.  Scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.words import SPACE, Words, mix, words
from carelake.session import shared_dir

#: Rows that a model is fitted on, at most: the first by the hash of their id.
SAMPLE_ROWS = 16_384
#: Terms in fewer rows of the sample, or with a smaller excess in standard deviations, get no weight.
LEAST_ROWS, LEAST_EXCESS = 4, 5.0
STEMS = (4, 5, 6)
FACTORS = 4


@dataclass(frozen=True)
class Model:
    """Weights (n) and factors (n, FACTORS) of the terms whose hashes are in ``terms``, sorted."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def _terms(part: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and stems of a slice of rows, and the row of each."""
    row = np.repeat(np.arange(len(part.bounds) - 1), np.diff(part.bounds))
    hashes, rows = [part.hashes], [row]
    if len(row):
        end = part.cuts[1:][row]
        code, whole = np.zeros(len(row), np.uint64), np.ones(len(row), bool)
        for i in range(max(STEMS)):
            at = part.starts + i
            byte = part.data[np.minimum(at, len(part.data) - 1)]
            whole &= (at < end) & ~SPACE[byte]
            code = code * np.uint64(257) + byte + np.uint64(1)
            if i + 1 in STEMS:
                hashes.append(mix(code[whole] + np.uint64(i)))
                rows.append(row[whole])
    return np.concatenate(hashes), np.concatenate(rows)


def _per_row(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each term once a row, ordered by row."""
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    first = np.ones(len(rows), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[first], rows[first]


def _known(part: Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``terms`` of what each row holds of them, each once, and the rows."""
    hashes, rows = _terms(part)
    if not len(terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    hit = terms[place] == hashes
    return _per_row(place[hit], rows[hit])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False)
        for part in words(batch.column(0)):
            hashes, rows = _per_row(*_terms(part))
            term, at, n = np.unique(hashes, return_inverse=True, return_counts=True)
            hits = np.bincount(at, toxic[part.first + rows], len(term)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(n), pa.array(hits)], names=["term", "n", "toxic"])


def fit(sample: DataFrame, seed: int = 1) -> Model:
    """Fit a machine on a bounded ``sample`` of (text, toxic: 0 or 1)."""
    shared_dir(sample.sparkSession)
    sample = sample.select("text", F.col("toxic").cast("int").alias("toxic")).where("toxic IN (0, 1)").checkpoint()
    size, positive = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = (positive + 0.5) / (size + 1)
    counts = sample.mapInArrow(_counted, "term long, n long, toxic long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    excess = F.abs(F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    leaning = counts.where((F.col("n") >= LEAST_ROWS) & (excess >= LEAST_EXCESS)).select("term").toPandas()["term"]
    terms = np.sort(leaning.to_numpy(np.int64).view(np.uint64))

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch.column(0)):
                place, row = _known(part, terms)
                ends = np.searchsorted(row, np.arange(len(part.bounds))).astype(np.int32)
                held = pa.ListArray.from_arrays(ends, pa.array(place.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(part.first, len(held)), held], names=["toxic", "terms"])

    rows = sample.mapInArrow(known, "toxic int, terms array<int>").toPandas()
    return _descend(terms, rows["terms"].tolist(), rows["toxic"].to_numpy(float), share, seed)


def _descend(terms: np.ndarray, held: list, toxic: np.ndarray, share: float, seed: int) -> Model:
    """Minimise logistic loss with AdaGrad over the whole sample."""
    bias, w = float(np.log(share / (1 - share))), np.zeros(len(terms))
    v = np.random.default_rng(seed).normal(0, 0.05, (len(terms), FACTORS))
    place = np.concatenate([np.asarray(x, np.int64) for x in held]) if held else np.zeros(0, np.int64)
    if not len(place):
        return Model(terms, bias, w, v)
    row = np.repeat(np.arange(len(held)), [len(x) for x in held])
    memory = [1e-8, np.full_like(w, 1e-8), np.full_like(v, 1e-8)]
    per_row = lambda x: np.stack([np.bincount(row, c, len(held)) for c in x.T], 1)
    per_term = lambda x: np.stack([np.bincount(place, c, len(terms)) for c in x.T], 1)
    for _ in range(400):
        sums = per_row(v[place])
        logit = bias + np.bincount(row, w[place], len(held)) + 0.5 * ((sums**2).sum(1) - np.bincount(row, (v[place] ** 2).sum(1), len(held)))
        error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic
        of_term = error[row]
        steps = [error.mean(), np.bincount(place, of_term, len(terms)) / len(held) + 1e-5 * w, per_term(of_term[:, None] * (sums[row] - v[place])) / len(held) + 1e-4 * v]
        for m, g in enumerate(steps):
            memory[m] = memory[m] + g**2
        bias -= 0.2 * steps[0] / memory[0] ** 0.5
        w -= 0.2 * steps[1] / memory[1] ** 0.5
        v -= 0.05 * steps[2] / memory[2] ** 0.5
    return Model(terms, float(bias), w, v)


def score(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score_col`` (0 to 1) to every row; one of that name is replaced.

    NULL and empty texts get the share of toxic rows.  Rows may repeat and need no id.
    """
    source = docs.drop(score_col)
    names = [*source.columns, score_col]
    at = names.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch.column(at)):
                n = len(part.bounds) - 1
                place, row = _known(part, model.terms)
                logit = model.bias + np.bincount(row, model.weights[place], n)
                for f in model.factors.T:
                    logit += 0.5 * (np.bincount(row, f[place], n) ** 2 - np.bincount(row, f[place] ** 2, n))
                scores = pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))
                yield pa.RecordBatch.from_arrays([*batch.slice(part.first, n).columns, scores], names=names)

    return source.mapInArrow(run, T.StructType([*source.schema.fields, T.StructField(score_col, T.DoubleType())]))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of all, chosen by a checksum of the id."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on the labelled documents that are not held out, SAMPLE_ROWS at most."""
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["text"]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of a folder, learning from its ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = score(docs.select("doc_id", "text"), fit_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
