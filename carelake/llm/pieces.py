"""SentencePiece ids by a table of distinct words.

The pieces of the vocabulary may begin with whitespace markers but hold none
further in, so no piece crosses from one word into the next, and a word always
gets the same ids.  A text is cut before each run of spaces; every distinct word
is segmented and decoded once, and its results are joined back by position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from carelake.llm.bpe import tokenizer_folder

#: A run of spaces (or of markers, which are the same to the model) and the word after it.
MARKED_WORD = re.compile(r"[ ▁]+[^ ▁]*")
#: A task's table starts anew when it holds so many words; that costs time only.
TABLE_WORDS = 200_000


class WordTable(dict):
    """Marked word -> (ids as text, each with a comma before it; how many; decoded text)."""

    def __init__(self, model_file: str):
        super().__init__()
        self.model = SentencePieceProcessor(model_file=model_file)
        if any("▁" in self.model.id_to_piece(i).lstrip("▁") for i in range(self.model.get_piece_size())):
            raise ValueError("pieces of this model cross whitespace markers")
        if self.model.normalize("a  Åﬁ ") != "▁a▁▁Åﬁ▁":
            raise ValueError("this model changes texts before it cuts them")
        self.before = self.model.encode("a")

    def learn(self, marked: set[str]) -> None:
        """Segment words that the table lacks, behind a word whose ids are then taken off."""
        if len(self) + len(marked) > TABLE_WORDS:
            self.clear()
        new = [w for w in marked if w not in self]
        skip = len(self.before)
        found = [ids[skip:] for ids in self.model.encode(["a" + w for w in new], num_threads=1)]
        decoded = self.model.decode([self.before + ids for ids in found], num_threads=1) if new else []
        self.update((w, ("".join(f",{i}" for i in ids), len(ids), text[1:])) for w, ids, text in zip(new, found, decoded))


@lru_cache(maxsize=1)
def _table(model_file: str) -> WordTable:
    return WordTable(model_file)


def encode_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Encode every row, without begin or end ids, and decode it again.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (decimal, joined by commas) and
    ``decoded``.  A NULL or empty text has no ids and decodes to an empty one.
    Repeated rows each get their result; further columns are not read.
    """
    model_file = os.path.join(tokenizer_folder(tokenizer), "piece_bpe_32k.model")
    source = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(model_file)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                cut = [MARKED_WORD.findall(" " + text) if text else [] for text in part.column(1).to_pylist()]
                table.learn({w for words in cut for w in words})
                held = [[table[w] for w in words] for words in cut]
                ids = pa.array(["".join([x[0] for x in row])[1:] for row in held], pa.large_string())
                decoded = pa.array(["".join([x[2] for x in row])[1:] for row in held], pa.large_string())
                n = pa.array([sum([x[1] for x in row]) for row in held], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), n, ids.cast(pa.string()), decoded.cast(pa.string())], names=["doc_id", "n_tokens", "ids", "decoded"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids string, decoded string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ids and of the decoded text of a folder's whole ``documents``."""
    encoded = encode_pieces(spark.read.parquet(f"{folder}/documents.parquet"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
