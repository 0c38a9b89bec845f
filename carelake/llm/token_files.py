"""Token ids on disk as directly addressable codes.

An id is split into bytes.  Level 0 holds the lowest byte of every id; a bitmap
beside it marks the ids that go on, whose next bytes form level 1, and so on.  To
read the token at place i, take its byte on level 0 and, while its bit is set,
step to the next level at the number of set bits before it.  A rank directory
holds that number for every 512th bit, so any token is read in constant time
without decoding its neighbours.

A table of such files is a Parquet folder with one row per segment, a run of whole
documents in ascending id order: the task that wrote it and how many tokens that
task had written before, the documents' ids and token counts, and the levels,
bitmaps and directories of their tokens.  Spark's writer commits the files, so a
lost executor leaves nothing half-written, and any store that Spark reads will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.bpe import encode, tokenizer_folder
from carelake.session import work_dir

END_ID = 0
RANK_BITS = 512
#: A segment is closed when it holds so many tokens; one longer document has a segment of its own.
SEGMENT_TOKENS = 1 << 18

_LEVEL = "struct<bytes: binary, goes_on: binary, ranks: binary>"
_SET_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(1).astype(np.int64)


def pack_codes(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of a run of ids below 2**32."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(_SET_BITS[bitmap], np.arange(0, len(bitmap), RANK_BITS // 8)) if len(bitmap) else np.zeros(0, np.int64)
        ranks = (np.cumsum(counts) - counts).astype("<u4")
        levels.append({"bytes": rest.astype(np.uint8).tobytes(), "goes_on": bitmap.tobytes(), "ranks": ranks.tobytes()})
        if not more.any():
            return levels
        rest = rest[more] >> np.uint32(8)


def token_at(levels: list[dict[str, bytes]], place: int) -> int:
    """One id, read without decoding any other."""
    value = 0
    for i, level in enumerate(levels):
        value |= level["bytes"][place] << (8 * i)
        byte, bit = divmod(place, 8)
        if not level["goes_on"][byte] >> bit & 1:
            break
        block = place // RANK_BITS
        before = np.frombuffer(level["goes_on"], np.uint8, byte - block * RANK_BITS // 8, block * RANK_BITS // 8)
        here = (level["goes_on"][byte] & ((1 << bit) - 1)).bit_count()
        place = int(np.frombuffer(level["ranks"], "<u4", 1, 4 * block)[0]) + int(_SET_BITS[before].sum()) + here
    return value


def unpack_codes(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a run."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        low = np.frombuffer(level["bytes"], np.uint8).astype(np.uint32)
        if len(ids):
            low[np.unpackbits(np.frombuffer(level["goes_on"], np.uint8), bitorder="little", count=len(low)).astype(bool)] |= ids << np.uint32(8)
        ids = low
    return ids


def write_tokens(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None) -> None:
    """Encode every row of ``docs``, add the end id, and write the ids in ascending id order.

    A NULL text counts as empty; rows without an id come first; repeated rows are
    all written.  No row leaves an empty table.
    """
    folder = tokenizer_folder(tokenizer)
    source = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    kind = source.schema["doc_id"].dataType
    ordered = source.repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())
    names = ["part", "before", "doc_ids", "counts", "levels"]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, part, doc_ids, runs, size = 0, 0, [], [], 0

        def close() -> pa.RecordBatch:
            levels = [pack_codes(np.concatenate(runs))]
            one = [pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([doc_ids]), pa.array([[len(r) for r in runs]], pa.list_(pa.int64())), pa.array(levels)]
            return pa.RecordBatch.from_arrays([one[0], one[1], one[2].cast(pa.list_(id_type)), *one[3:]], names=names)

        for batch in batches:
            part, id_type = batch.column(2)[0].as_py() if len(batch) else part, batch.column(0).type
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(encode(text.as_py() or "", folder, special=True), np.uint32(END_ID))
                if runs and size + len(ids) > SEGMENT_TOKENS:
                    yield close()
                    before, doc_ids, runs, size = before + size, [], [], 0
                doc_ids.append(doc_id.as_py()), runs.append(ids)
                size += len(ids)
        if runs:
            yield close()

    schema = f"part int, before bigint, doc_ids array<{kind.simpleString()}>, counts array<bigint>, levels array<{_LEVEL}>"
    ordered.mapInArrow(encoded, schema).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``."""
    stored = spark.read.parquet(path)
    kind = stored.schema["doc_ids"].dataType.elementType.simpleString()
    size = F.aggregate("counts", F.lit(0).cast("long"), lambda s, n: s + n)
    # One row for each task that wrote: few enough for a single window and a broadcast at any size of the corpus.
    parts = stored.groupBy("part").agg(F.sum(size).alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids = unpack_codes(batch.column(3)[i].as_py()).astype("<u4")
                counts = batch.column(2)[i].values.to_numpy()
                ends = np.cumsum(counts)
                crc = [zlib.crc32(ids[e - n : e].tobytes()) for e, n in zip(ends, counts)]
                start = batch.column(0)[i].as_py() + ends - counts
                yield pa.RecordBatch.from_arrays([batch.column(1)[i].values, pa.array(start), pa.array(counts), pa.array(crc, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    placed = stored.join(F.broadcast(parts), "part").select((F.col("before") + F.col("before_part")).alias("start"), "doc_ids", "counts", "levels")
    return placed.mapInArrow(decoded, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tokens of a folder's ``documents`` to the shared folder and read them back."""
    path = work_dir(spark, "tokens")
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return read_tokens(spark, path)
