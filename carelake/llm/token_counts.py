"""How many tokens each section of a document takes.

Encoding sections one by one gives other tokens than the document has, as tokens
may cross a boundary.  So the document is encoded once, whole; its tokens' spans
are joined with the spans of its sections, and a token that crosses a boundary
belongs to the section that holds its first byte (or its last, as chosen).  The
counts of a document's sections therefore add up to the document's own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.bpe import byte_lengths, encode, tokenizer_folder


def section_tokens(docs: DataFrame, sections: str, id_col: str = "doc_id", separator: str = "\n", crossing: str = "first", tokenizer: str | None = None) -> DataFrame:
    """Count tokens by section; the text is the sections joined by ``separator``.

    ``sections`` names an array<string> column: a document's fields, or its split
    text.  A separator counts with the section before it.  ``crossing`` is
    ``first`` or ``last``: which byte of a token decides.  Returns ``doc_id``,
    ``section`` (from 0), ``n_bytes`` and ``n_tokens``.  A NULL section is empty; a
    NULL or empty array gives no row.  Rows may repeat; further columns are not read.
    """
    if crossing not in ("first", "last"):
        raise ValueError(f"crossing is 'first' or 'last', not {crossing!r}")
    folder = tokenizer_folder(tokenizer)
    source = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{sections}`").alias("sections")).where(F.size("sections") > 0)
    kind = source.schema["doc_id"].dataType.simpleString()
    gap = len(separator.encode())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                row, section, size, tokens = [], [], [], []
                for i, held in enumerate(part.column(1)):
                    texts = [x or "" for x in held.as_py()]
                    sizes = np.array([len(x.encode()) + gap for x in texts])
                    sizes[-1] -= gap
                    spans = byte_lengths(encode(separator.join(texts), folder), folder)
                    decides = np.cumsum(spans) - (spans if crossing == "first" else 1)
                    owner = np.searchsorted(np.cumsum(sizes), decides, "right")
                    row.append(np.full(len(texts), i)), section.append(np.arange(len(texts)))
                    size.append(sizes), tokens.append(np.bincount(owner, minlength=len(texts)))
                if row:
                    whole = [pa.array(np.concatenate(section), pa.int32()), pa.array(np.concatenate(size)), pa.array(np.concatenate(tokens))]
                    yield pa.RecordBatch.from_arrays([pc.take(part.column(0), pa.array(np.concatenate(row))), *whole], names=["doc_id", "section", "n_bytes", "n_tokens"])

    return source.mapInArrow(run, f"doc_id {kind}, section int, n_bytes long, n_tokens long")


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of a folder's whole ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return section_tokens(docs.select("doc_id", F.split(F.coalesce("text", F.lit("")), "\n", -1).alias("lines")), "lines")
