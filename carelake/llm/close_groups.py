"""Near-duplicate documents by SimHash, brought together at the anchors of a covering code.

Every run of four words votes with the 64 bits of its hash; a bit of the document's
fingerprint is 1 where more than half of the hashes have a 1.  Documents whose
fingerprints differ in at most four bits are near copies.

Of two such fingerprints, one half (32 bits) differs in two bits at most.  The
anchors for a half are the words of the Hamming code of length 31: every 31-bit
value is at most one bit from an anchor, the code's covering radius.  A value halfway
between two halves is at most one bit from either, so its anchor lies within the
covering radius plus half the halves' threshold, two bits, of both.  Each fingerprint
therefore goes to all anchors within two bits of its halves, 16 for a half, and close
ones are sure to meet at one.  What meets is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.words import LOWER, SPACE, runs, slices
from carelake.operators.components import connected_components
from carelake.session import shared_dir

SHINGLE_WORDS = 4
SEED = 42
RADIUS = 4
#: An anchor's fingerprints are compared in one task up to this number, and beyond it block by block.
BLOCK = 1 << 15

#: A byte's eight bits, each in a byte of its own, so that up to 255 of them add up without a carry.
_LANES = np.array([sum((v >> j & 1) << 8 * j for j in range(8)) for v in range(256)], np.uint64)
#: Masks of the places, counted from 1, whose number has bit k; the parities under them are a value's syndrome.
_PARITY = [np.uint32(sum(1 << i - 1 for i in range(1, 32) if i >> k & 1)) for k in range(5)]


def _flips(syndrome: int) -> list[int]:
    """What turns a value with this syndrome into each code word within two bits."""
    bit = lambda i: 1 << i - 1 if i else 0
    return [bit(i) | bit(i ^ syndrome) for i in range(32) if i <= i ^ syndrome] if syndrome else [0] * 16


_FLIPS = np.array([_flips(s) for s in range(32)], np.uint32)


def _hashes(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingle hashes of a slice of texts, and how many each row has."""
    inside = ~SPACE[data]
    starts, ends = runs(inside, cuts)
    bounds = np.searchsorted(starts, cuts)
    # One space after each word and none elsewhere: a shingle is then a piece of the text.
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    place = np.cumsum(kept)
    text = np.where(inside, LOWER[data], 32)[kept].astype(np.uint8).tobytes()
    words = np.diff(bounds)
    word = np.arange(len(starts))
    last = np.minimum(word + SHINGLE_WORDS, np.repeat(bounds[1:], words)) - 1
    whole = (last - word == SHINGLE_WORDS - 1) | (word == np.repeat(bounds[:-1], words))
    begin, end = place[starts[whole]] - 1, place[ends[last[whole]] - 1]
    digest = xxhash.xxh64_intdigest
    found = np.fromiter((digest(text[a:b], SEED) for a, b in zip(begin.tolist(), end.tolist())), np.uint64, len(begin))
    return found, np.where(words > 0, np.maximum(words - SHINGLE_WORDS + 1, 1), 0)


def _majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes, the bits that more than half of them have; 0 for none."""
    out = np.zeros(len(counts), np.uint64)
    some = np.flatnonzero(counts)
    if len(some):
        n = counts[some]
        starts = np.cumsum(n) - n
        parts = -(-n // 255)
        first = np.cumsum(parts) - parts
        within = np.arange(parts.sum()) - np.repeat(first, parts)
        lanes = _LANES[hashes.view(np.uint8).reshape(-1, 8)]
        votes = np.add.reduceat(lanes, np.repeat(starts, parts) + 255 * within, axis=0).view(np.uint8)
        votes = np.add.reduceat(votes.astype(np.int64), first, axis=0)
        out[some] = np.packbits(2 * votes > n[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def simhashes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``simhash``, a long, of every row; 0 for a text that is NULL or has no words."""
    source = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, cuts, data in slices(batch.column(1)):
                found = _majority(*_hashes(data, cuts)).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(found)), pa.array(found)], names=["doc_id", "simhash"])

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, simhash long")


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each anchor near a half of a fingerprint."""
    for batch in batches:
        for first in range(0, len(batch), 50_000):
            marks = batch.column(0).slice(first, 50_000).to_numpy()
            for half in (0, 1):
                value = (marks.view(np.uint64) >> np.uint64(32 * half) & np.uint64(0x7FFFFFFF)).astype(np.uint32)
                syndrome = sum((np.bitwise_count(value & mask).astype(np.int64) & 1) << k for k, mask in enumerate(_PARITY))
                anchors = (value[:, None] ^ _FLIPS[syndrome]).astype(np.int64) | half << 31
                used = (syndrome > 0)[:, None] | (np.arange(16) == 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[used]), pa.array(np.repeat(marks, used.sum(axis=1)))], names=["anchor", "simhash"]
                )


def _close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= RADIUS


def _spread(front: np.ndarray, rest: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Links from ``front`` to all of ``rest`` in reach of it, one link for each, and what is out of reach."""
    links = []
    while len(front) and len(rest):
        reached = []
        for value in front:
            near = _close(rest, value)
            if near.any():
                found, rest = rest[near], rest[~near]
                links.append(np.stack([np.full(len(found), value), found]))
                reached.append(found)
        front = np.concatenate(reached) if reached else front[:0]
    return links, rest


def _linked(marks: np.ndarray) -> np.ndarray:
    """Links, as two rows, that connect whatever close ones connect; at most one for each value."""
    links = [np.zeros((2, 0), np.int64)]
    while len(marks) > 1:
        found, marks = _spread(marks[:1], marks[1:])
        links += found
    return np.concatenate(links, axis=1)


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints of each anchor; the rows come sorted by anchor.

    Yields links (a, b).  Those of an anchor with more than a block come back as they
    are (a, anchor, block), to be compared elsewhere.
    """

    def out(a: np.ndarray, b: np.ndarray | None = None, anchor: int = 0, block: int = 0) -> pa.RecordBatch:
        links = b is not None
        return pa.RecordBatch.from_arrays(
            [
                pa.array(a, pa.int64()),
                pa.array(b, pa.int64()) if links else pa.nulls(len(a), pa.int64()),
                pa.nulls(len(a), pa.int64()) if links else pa.array(np.full(len(a), anchor)),
                pa.nulls(len(a), pa.int64()) if links else pa.array(np.full(len(a), block)),
            ],
            names=["a", "b", "anchor", "block"],
        )

    def compared(anchors: np.ndarray, marks: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        sizes = np.diff(np.concatenate([starts, [len(anchors)]]))
        left = np.repeat(sizes, sizes) - (np.arange(len(anchors)) - np.repeat(starts, sizes)) - 1
        left[np.repeat(sizes, sizes) > 32] = 0
        step = 1
        while len(row := np.flatnonzero(left >= step)):
            row = row[_close(marks[row], marks[row + step])]
            if len(row):
                yield out(marks[row], marks[row + step])
            step += 1
        for i in np.flatnonzero(sizes > 32):
            yield out(*_linked(marks[starts[i] : starts[i] + sizes[i]]))

    anchors, marks, block = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    for batch in batches:
        if not len(batch):
            continue
        anchors = np.concatenate([anchors, batch.column(0).to_numpy()])
        marks = np.concatenate([marks, batch.column(1).to_numpy()])
        if block and anchors[0] != anchors[-1]:
            end = np.searchsorted(anchors, anchors[0], "right")
            yield out(marks[:end], None, anchors[0], block)
            anchors, marks, block = anchors[end:], marks[end:], 0
        done = np.searchsorted(anchors, anchors[-1])
        if done:
            yield from compared(anchors[:done], marks[:done])
            anchors, marks = anchors[done:], marks[done:]
        while len(marks) > BLOCK:
            yield out(marks[:BLOCK], None, anchors[0], block)
            anchors, marks, block = anchors[BLOCK:], marks[BLOCK:], block + 1
    if len(marks):
        if block:
            yield out(marks, None, anchors[0], block)
        else:
            yield from compared(anchors, marks)


def _meet_blocks(group: pa.Table) -> pa.Table:
    """The links of two blocks of one anchor, taken together."""
    a, b = _linked(group["a"].to_numpy())
    return pa.table({"a": a, "b": b})


def close_links(marks: DataFrame) -> DataFrame:
    """Links (a, b) that connect all different values of ``simhash`` within RADIUS bits, directly or over others."""
    shared_dir(marks.sparkSession)
    near = marks.select("simhash").distinct().mapInArrow(_to_anchors, "anchor long, simhash long")
    met = near.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_meet, "a long, b long, anchor long, block long")
    met = met.distinct().checkpoint()
    large = met.where("anchor IS NOT NULL").select("anchor", "block", "a")
    blocks = large.groupBy("anchor").agg(F.max("block").alias("last"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("last"))).alias("other")
    pairs = large.join(blocks, "anchor").select("anchor", "block", "a", other).where("block != other")
    pairs = pairs.select("anchor", "block", "a", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    across = pairs.groupBy("anchor", "i", "j").applyInArrow(_meet_blocks, "a long, b long")
    return met.where("b IS NOT NULL").select("a", "b").unionByName(across)


def close_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints differ in at most RADIUS bits, taken transitively.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id in the group, its own included.  A text that
    is NULL or has no words has the fingerprint 0 and is linked like any other.  Rows
    may repeat; each gets its result.  Rows without an id get their group's smallest,
    NULL if no row of it has one.  Further columns are not read.
    """
    shared_dir(docs.sparkSession)
    marked = simhashes(docs, id_col, text_col).checkpoint()
    marks = marked.groupBy("simhash").agg(F.min("doc_id").alias("least")).checkpoint()
    linked = connected_components(close_links(marks)).select(F.col("node").alias("simhash"), "component")
    named = marks.join(linked, "simhash", "left").withColumn("component", F.coalesce("component", "simhash"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = named.join(smallest, "component").select("simhash", "component_id")
    digits = F.lpad(F.lower(F.hex("simhash")), 16, "0")
    return marked.join(groups, "simhash").select("doc_id", digits.alias("fingerprint"), "component_id")


def document_close_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among a folder's whole ``documents``, by fingerprint."""
    return close_groups(spark.read.parquet(f"{folder}/documents.parquet"))
