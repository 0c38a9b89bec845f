"""SimHash fingerprints of documents and the search for close ones.

Each pair of neighbouring words votes, with a weight that grows with its count,
on every bit of a 128-bit fingerprint: for 1 where its hash has a 1, against it
elsewhere.  Texts that share most of their word pairs then agree on most bits.

Fingerprints within a Hamming radius r of each other agree on at least one of
r + 1 blocks of bits.  So one table per block, keyed by that block's bits, brings
all of them together; equal fingerprints are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.words import mix, words

BITS = 128


def _fingerprint(hashes: np.ndarray) -> bytes:
    """16 bytes for the hashes of a text's words in order."""
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:]) if len(hashes) > 1 else hashes
    terms, counts = np.unique(pairs, return_counts=True)
    votes = np.zeros(BITS, np.float32)
    for i in range(0, len(terms), 2048):
        drawn = np.stack([terms[i : i + 2048], mix(terms[i : i + 2048] + np.uint64(1))], 1)
        ones = np.unpackbits(drawn.view(np.uint8), axis=1).astype(np.float32)
        weight = np.log2(counts[i : i + 2048] + 1).astype(np.float32)
        votes += 2 * (weight @ ones) - weight.sum()
    return np.packbits(votes > 0).tobytes()


def _of_texts(texts: pa.Array) -> list[str]:
    return [_fingerprint(part.hashes[a:b]).hex() for part in words(texts) for a, b in zip(part.bounds[:-1], part.bounds[1:])]


def fingerprints(docs: DataFrame, *text_cols: str) -> DataFrame:
    """Replace each text column by its fingerprint, 32 hex digits; other columns stay.

    Equal texts have equal fingerprints; those of NULL, empty and blank texts are all zeros.
    """
    names = docs.columns
    source = docs.select(*(F.col(f"`{c}`").cast("string").alias(c) if c in text_cols else F.col(f"`{c}`") for c in names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [pa.array(_of_texts(c), pa.string()) if n in text_cols else c for n, c in zip(names, batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return source.mapInArrow(run, source.schema)


def _blocks(fingerprint: Column) -> list[Column]:
    """The two halves as longs."""
    return [F.conv(F.substring(fingerprint, i, 16), 16, -10).cast("long") for i in (1, 17)]


def hamming(a: Column, b: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return sum((F.bit_count(x.bitwiseXOR(y)) for x, y in zip(_blocks(a), _blocks(b))), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Cosine that the differing bits stand for: 1 for equal fingerprints, near 0 for unrelated ones."""
    return F.greatest(F.lit(0.0), F.cos(hamming(a, b) * F.lit(np.pi / BITS)))


def close_pairs(marked: DataFrame, radius: int) -> DataFrame:
    """All pairs of different values in ``fingerprint`` within ``radius`` bits, as ``a`` < ``b`` and ``distance``.

    Join them with the documents that carry them; equal ones are not paired.  NULLs are ignored.
    """
    distinct = marked.select("fingerprint").where("fingerprint IS NOT NULL").distinct()
    bits = F.concat(*(F.lpad(F.conv(F.substring("fingerprint", i, 8), 16, 2), 32, "0") for i in range(1, 32, 8)))
    edges = [BITS * i // (radius + 1) for i in range(radius + 2)]
    tables = F.array(*(F.concat(F.lit(f"{i}:"), F.substring("bits", a + 1, b - a)) for i, (a, b) in enumerate(zip(edges, edges[1:]))))
    tabled = distinct.withColumn("bits", bits).select("fingerprint", F.explode(tables).alias("block"))
    a, b = (tabled.select(F.col("fingerprint").alias(n), "block") for n in "ab")
    distance = hamming(F.col("a"), F.col("b"))
    met = a.join(b, (a["block"] == b["block"]) & (F.col("a") < F.col("b")) & (distance <= radius))
    return met.select("a", "b").distinct().withColumn("distance", distance)

