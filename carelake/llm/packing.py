"""Best-two-fit packing of documents into training sequences.

Each document is its token ids and an end id.  Only a document longer than a
sequence is cut: its first piece takes the odd length, so the others fill a
sequence each.  Pieces are dealt by hash into groups of bounded size, and each
group is packed on its own; a group of thousands of pieces leaves no more than a
sequence or so partly filled, so groups cost next to nothing in space.

In a group a sequence is filled greedily with the longest piece that still fits.
If a gap remains, its smallest piece is taken out again where two unpacked pieces
fill the wider gap more tightly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.bpe import encode, tokenizer_folder
from carelake.session import shared_dir

SEQUENCE_TOKENS = 2048
END_ID = 0
GROUP_PIECES = 16_000


def _cut(n: int, size: int) -> list[int]:
    """Starts of the pieces of a document of n tokens, and its end."""
    return [0, *range(n % size or size, n + 1, size)] if n > size else [0, n]


def _pieces(folder: str, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = np.append(encode(text.as_py() or "", folder, special=True), np.uint32(END_ID)).astype("<u4")
                at = _cut(len(ids), size)
                for k, (a, b) in enumerate(zip(at, at[1:])):
                    row.append(i), piece.append(k), start.append(a), length.append(b - a), crc.append(zlib.crc32(ids[a:b].tobytes()))
            whole = [pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))]
            yield pa.RecordBatch.from_arrays([pc.take(batch.column(0), pa.array(row, pa.int64())), *whole], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def best_two_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack lengths of 1 to ``size`` into bins; return each one's bin and offset.

    The unpacked lengths are the set bits of one number, so the longest that fits,
    and any two that add up to a sum, are found without a search through pieces.
    """
    order = np.argsort(lengths, kind="stable")
    ends = np.searchsorted(lengths[order], np.arange(size + 2))
    left = np.diff(ends).tolist()
    present = sum(1 << n for n, k in enumerate(left) if k)
    mirror = sum(1 << (size - n) for n, k in enumerate(left) if k)
    bins: list[list[int]] = []

    def take(n: int, k: int = 1) -> None:
        nonlocal present, mirror
        had, left[n] = left[n], left[n] - k
        if bool(had) != bool(left[n]):
            present ^= 1 << n
            mirror ^= 1 << (size - n)

    def longest(gap: int) -> int:
        return (present & ((2 << gap) - 1)).bit_length() - 1

    def two(most: int, least: int) -> tuple[int, int] | None:
        """The two unpacked lengths with the largest sum from ``most`` down to above ``least``."""
        for total in range(most, least, -1):
            met = present & (mirror >> (size - total))
            if total % 2 == 0 and left[total // 2] == 1:
                met &= ~(1 << total // 2)
            if met:
                a = met.bit_length() - 1
                return a, total - a
        return None

    while present:
        filled, gap = [], size
        while gap and (n := longest(gap)) > 0:
            take(n)
            filled.append(n)
            gap -= n
        if gap and present:
            smallest = filled[-1]
            if pair := two(gap + smallest, smallest):
                take(smallest, -1)
                filled.pop()
                for n in pair:
                    take(n)
                    filled.append(n)
        bins.append(filled)
    flat = np.array([n for b in bins for n in b], np.int64)
    owner = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
    before = np.cumsum(flat) - flat
    offset = before - before[np.searchsorted(owner, owner)]
    bin_of, offset_of = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    # The k-th use of a length goes to the k-th piece of that length.
    used = order[np.argsort(np.argsort(flat, kind="stable"), kind="stable")]
    bin_of[used], offset_of[used] = owner, offset
    return bin_of, offset_of


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """Pack every row of ``docs``; one row per piece.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens before
    it), ``length``, ``ids_crc32`` (of its little-endian 32-bit ids),
    ``sequence_id`` and ``offset`` (its place there).  A NULL text counts as empty
    and still takes its end id.  Repeated rows and rows without an id are packed
    like any other; further columns are not read.
    """
    shared_dir(docs.sparkSession)
    source = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    pieces = source.mapInArrow(_pieces(tokenizer_folder(tokenizer), size), columns).checkpoint()
    groups = pieces.count() // GROUP_PIECES + 1

    def packed(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop(columns="part").sort_values(["length", "doc_id", "piece"], ignore_index=True)
        sequence, offset = best_two_fit(group["length"].to_numpy(), size)
        return group.assign(sequence_id=(int(key[0]) << 32) + sequence, offset=offset)

    dealt = pieces.withColumn("part", F.pmod(F.xxhash64(F.spark_partition_id(), F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("part").applyInPandas(packed, f"{columns}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack a folder's whole ``documents``."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"))
