"""How the tokens of two tokenizers line up in the same texts.

Both vocabularies encode a space followed by the text, so their tokens cover the same
bytes.  All tokens are sorted by where they start, with the furthest end so far kept
alongside; a new group begins where a start reaches that end, which is where tokens of
both kinds end together.  Within a group every token of one kind is linked with every
token of the other.

For each pair of linked ids the corpus is asked how many documents hold it.  Documents
are worked on in chunks of bounded size: a chunk hands in each of its distinct pairs
once and gets their numbers back once, so what travels is the vocabulary of pairs and
not every token.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from carelake.llm.bpe import byte_lengths, encode, tokenizer_folder
from carelake.llm.words import slices, spans
from carelake.session import work_dir

#: A chunk is closed once its texts have so many bytes.
CHUNK_BYTES = 1 << 25
#: A task's table of words starts anew when it holds so many; that costs time only.
TABLE_WORDS = 300_000
#: Ids of the second vocabulary stay below 2 to this power, those of the first below 2 ** 16.
PIECE_BITS = 15


class PieceWords(dict):
    """Word with the spaces before it -> its piece ids, 16 bits each; None where the pieces' bytes are not the word's."""

    def __init__(self, model_file: str):
        super().__init__()
        self.model = model = SentencePieceProcessor(model_file=model_file)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        if len(pieces) > 1 << PIECE_BITS or any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("pieces of this model cross words, or are too many")
        self.bytes = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes = np.array([len(b) for b in self.bytes])
        self.before = len(model.encode("a"))

    def learn(self, words: list[str]) -> None:
        new = [w for w in words if w not in self]
        if len(self) + len(new) > TABLE_WORDS:
            self.clear()
            new = words
        # The model puts a space before a text; behind another word it leaves this one's alone.
        for word, ids in zip(new, self.model.encode(["a" + w for w in new], num_threads=1)):
            ids = ids[self.before :]
            same = b"".join([self.bytes[i] for i in ids]) == word.encode()
            self[word] = np.array(ids, np.uint16).tobytes() if same else None


@lru_cache(maxsize=1)
def _piece_words(model_file: str) -> PieceWords:
    return PieceWords(model_file)


def _pieces(data: np.ndarray, cuts: np.ndarray, table: PieceWords) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece ids of a slice of texts, where each starts, and which rows have none because their bytes differ."""
    space = data == 32
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[cuts[:-1][np.diff(cuts) > 0]] = True
    starts = np.flatnonzero(begins)
    offsets = np.concatenate([starts, [len(data)]])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
    distinct, which = words.dictionary.to_pylist(), words.indices.to_numpy()
    table.learn(distinct)
    found = [table[w] for w in distinct]
    bad = np.array([ids is None for ids in found], bool)
    found = [ids or b"" for ids in found]
    lengths = np.array([len(ids) for ids in found]) // 2
    flat = np.frombuffer(b"".join(found), np.uint16).astype(np.int64)
    ids = flat[spans((np.cumsum(lengths) - lengths)[which], lengths[which])]
    # Pieces follow one another, but for the words that have none.
    covered = np.where(bad[which], 0, np.diff(offsets))
    sizes = table.sizes[ids]
    at = np.cumsum(sizes) - sizes + np.repeat(starts - (np.cumsum(covered) - covered), lengths[which])
    differing = np.unique(np.searchsorted(cuts, starts[bad[which]], "right") - 1)
    return ids, at, differing


def coalesce(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number the groups of overlapping intervals: the group of each interval, counted from 0 by place."""
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    fresh = np.ones(len(starts), bool)
    fresh[1:] = starts[order][1:] >= reach[:-1]
    group = np.empty(len(starts), np.int64)
    group[order] = np.cumsum(fresh) - 1
    return group


def _counted(keys: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs or the sum of its times."""
    if times is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(times[order], first) if len(first) else times


_DIGITS = np.zeros((1 << 16, 6), np.uint8)
_DIGITS[:, :5] = np.array([str(i) for i in range(1 << 16)], "S5").view(np.uint8).reshape(-1, 5)


def _written(ids: np.ndarray, side: np.ndarray, group: np.ndarray, row: np.ndarray, rows: int) -> list[bytes]:
    """Each row's groups as text: ids of one side joined by commas, a bar between the sides, semicolons between groups."""
    order = np.argsort(group * 2 + side, kind="stable")
    ids, side, group, row = ids[order], side[order], group[order], row[order]
    after = np.where(group[1:] != group[:-1], ord(";"), np.where(side[1:] != side[:-1], ord("|"), ord(",")))
    digits = _DIGITS[ids]
    digits[:-1, 5] = np.where(row[1:] != row[:-1], 0, after)
    used = digits != 0
    text = digits[used].tobytes()
    ends = np.concatenate([[0], np.cumsum(used.sum(axis=1))])[np.searchsorted(row, np.arange(rows + 1))]
    return [text[a:b] for a, b in zip(ends[:-1], ends[1:])]


class Chunk:
    """Documents that are aligned and wait for the numbers of their pairs."""

    def __init__(self, number: int):
        self.number, self.bytes, self.parts = number, 0, []

    def add(self, ids: pa.Array, texts: list[str], cuts: np.ndarray, data: np.ndarray, folder: str, table: PieceWords) -> None:
        rows = len(cuts) - 1
        encoded = [encode(t, folder) if t else np.zeros(0, np.uint32) for t in texts]
        a = np.concatenate(encoded).astype(np.int64)
        a_size = byte_lengths(a, folder)
        a_start = np.cumsum(a_size) - a_size
        a_row = np.repeat(np.arange(rows), [len(e) for e in encoded])
        b, b_start, differing = _pieces(data, cuts, table) if len(data) else (a, a, a)
        b_row = np.searchsorted(cuts, b_start, "right") - 1
        if len(differing):
            keep_a, keep_b = ~np.isin(a_row, differing), ~np.isin(b_row, differing)
            a, a_size, a_start, a_row = a[keep_a], a_size[keep_a], a_start[keep_a], a_row[keep_a]
            b, b_start, b_row = b[keep_b], b_start[keep_b], b_row[keep_b]
        starts = np.concatenate([a_start, b_start])
        group = coalesce(starts, starts + np.concatenate([a_size, table.sizes[b]]))
        a_group, b_group = group[: len(a)], group[len(a) :]
        groups = int(group.max()) + 1 if len(group) else 0
        of = np.zeros(groups, np.int64)
        of[a_group] = a_row
        in_a, in_b = np.bincount(a_group, minlength=groups), np.bincount(b_group, minlength=groups)
        side = np.repeat([0, 1], [len(a), len(b)])
        written = _written(np.concatenate([a, b]), side, group, np.concatenate([a_row, b_row]), rows)
        digests = pa.array([sha256(t).hexdigest() if t else "" for t in written], pa.string())

        # Distinct ids of each side within each group, crossed: the links, with how often each occurs.
        a_ids, a_times = _counted(a_group << 16 | a)
        b_ids, b_times = _counted(b_group << PIECE_BITS | b)
        first = np.searchsorted(b_ids, (a_ids >> 16) << PIECE_BITS)
        many = np.searchsorted(b_ids, ((a_ids >> 16) + 1) << PIECE_BITS) - first
        other = spans(first, many)
        pair = np.repeat(a_ids & 0xFFFF, many) << PIECE_BITS | b_ids[other] & (1 << PIECE_BITS) - 1
        links, times = _counted(of[np.repeat(a_ids >> 16, many)] << 31 | pair, np.repeat(a_times, many) * b_times[other])
        count = lambda row, weight=None: np.bincount(row, weight, rows).astype(np.int64)
        self.parts.append(
            (ids, count(a_row), count(b_row), count(of), count(of, in_a * in_b), digests, (links & 0x7FFFFFFF).astype(np.int32), times.astype(np.min_scalar_type(times.max(initial=0))), count(links >> 31))
        )
        self.bytes += len(data)

    def rows(self) -> Iterator[pa.RecordBatch]:
        """One row for each document, and before them one with the chunk's distinct pairs."""
        pairs, documents = np.unique(np.concatenate([p[6] for p in self.parts]), return_counts=True)

        def batch(ids, n_a, n_b, n_groups, n_links, digest, links, times, bounds, pairs=None, documents=None):
            lists = lambda values, kind: pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))
            one = lambda values: pa.array([values], pa.list_(pa.int32()))
            columns = [
                ids, pa.array(np.full(len(ids), self.number)), *(pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups, n_links)),
                digest, lists(links, pa.int32()), lists(times, pa.int64()),
                one(pairs) if pairs is not None else pa.nulls(len(ids), pa.list_(pa.int32())),
                one(documents) if pairs is not None else pa.nulls(len(ids), pa.list_(pa.int32())),
            ]
            return pa.RecordBatch.from_arrays(columns, names=[name for name, _ in STORED])

        none = np.zeros(0, np.int64)
        yield batch(pa.nulls(1, self.parts[0][0].type), [0], [0], [0], [0], pa.array([""]), none, none, [0, 0], pairs, documents)
        for ids, n_a, n_b, n_groups, n_links, digests, links, times, held in self.parts:
            bounds = np.concatenate([[0], np.cumsum(held)])
            yield batch(ids, n_a, n_b, n_groups, n_links, digests, np.searchsorted(pairs, links), times, bounds)


#: Columns of the stored alignment; the id's type comes from the documents.
STORED = [
    ("doc_id", None), ("chunk", "long"), ("n_a", "long"), ("n_b", "long"), ("n_groups", "long"), ("n_links", "long"),
    ("groups_sha256", "string"), ("links", "array<int>"), ("times", "array<long>"), ("pairs", "array<int>"), ("documents", "array<int>"),
]


def align_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Align the tokens of ``byte_bpe_50k`` (A) and ``piece_bpe_32k`` (B) in every text.

    Returns one row per row of ``docs``: ``doc_id``; ``n_a`` and ``n_b`` tokens;
    ``n_groups``; ``n_links``, the linked token pairs; ``n_best``, those of them whose ids
    no other B id beats in documents for the same A id; ``count_sum``, the documents
    that hold each link's ids, added up; ``groups_sha256`` of the groups as text.

    Names of special tokens inside a text are plain text.  NULL and empty texts have no
    tokens, and neither have texts that the pieces can't give back byte for byte (those
    with the space marker U+2581 in them): zeros, and an empty ``groups_sha256``.  A
    repeated row counts each time.  Further columns are not read.
    """
    folder = tokenizer_folder(tokenizer)
    model_file = os.path.join(folder, "piece_bpe_32k.model")
    source = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _piece_words(model_file)
        number = TaskContext.get().partitionId() << 32
        chunk = Chunk(number)
        empty, space = (pa.scalar(t, pa.large_string()) for t in ("", " "))
        for batch in batches:
            texts = pc.fill_null(batch.column(1).cast(pa.large_string()), empty)
            texts = pc.if_else(pc.equal(texts, empty), empty, pc.binary_join_element_wise(empty, texts, space))
            for first, cuts, data in slices(texts):
                rows = len(cuts) - 1
                chunk.add(batch.column(0).slice(first, rows), texts.slice(first, rows).to_pylist(), cuts, data, folder, table)
                if chunk.bytes >= CHUNK_BYTES:
                    yield from chunk.rows()
                    chunk = Chunk(chunk.number + 1)
        if chunk.parts:
            yield from chunk.rows()

    path = work_dir(docs.sparkSession, "aligned")
    source.mapInArrow(run, ", ".join(f"{name} {t or kind}" for name, t in STORED)).write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)

    held = stored.where("pairs IS NOT NULL").select("chunk", F.posexplode(F.arrays_zip("pairs", "documents")).alias("at", "held"))
    held = held.select("chunk", "at", F.col("held.pairs").alias("pair"), F.col("held.documents").cast("long").alias("documents"))
    counts = held.groupBy("pair").agg(F.sum("documents").alias("documents")).withColumn("a", F.shiftright("pair", PIECE_BITS))
    # One row for each id of the first vocabulary.
    most = F.broadcast(counts.groupBy("a").agg(F.max("documents").alias("most")))
    counts = counts.join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))
    answers = held.select(F.col("chunk").alias("for_chunk"), "at", "pair").join(counts, "pair").select("for_chunk", "at", "documents", "best")

    def finish(aligned: pa.Table, numbers: pa.Table) -> pa.Table:
        aligned = aligned.combine_chunks()
        order = np.argsort(numbers["at"].to_numpy())
        documents, best = (numbers[c].to_numpy()[order] for c in ("documents", "best"))
        links = pc.list_flatten(aligned["links"]).to_numpy()
        times = pc.list_flatten(aligned["times"]).to_numpy()
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(aligned["links"]).to_numpy())])
        summed = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[ends])
        columns = {c: aligned[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
        columns["n_best"] = pa.array(summed(np.where(best[links], times, 0)).astype(np.int64))
        columns["count_sum"] = pa.array(summed(documents[links] * times).astype(np.int64))
        return pa.table(columns | {"groups_sha256": aligned["groups_sha256"]})

    aligned = stored.where("pairs IS NULL").drop("pairs", "documents")
    return aligned.groupBy("chunk").cogroup(answers.groupBy("for_chunk")).applyInArrow(
        finish, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of a folder's whole ``documents``."""
    return align_tokens(spark.read.parquet(f"{folder}/documents.parquet"))
