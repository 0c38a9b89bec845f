"""Exact top-k search by BM25 over an inverted index in shards.

A shard holds up to 16,384 documents, and its postings sorted by word and document.
Common words are in most queries and in many documents, so their gains are also laid
out as a table.  Some queries at a time are multiplied with that table, which tells to
within a small known error what each document gets from common words; postings are read
for all other words.  Only documents that can be among a query's best are then scored
to the last unit, so nothing that belongs in the top k is passed over.  What one shard
has found keeps lesser documents of the task's next shards out.

Word frequencies, the number of documents and their mean length are taken over all
shards before the search, so scores are comparable and the shards' best merge exactly.
Gains are rounded to whole units, as fine as a query's total allows, so that equal texts
score the same in whatever order they are added up.  Queries go to all shards in blocks
of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.words import spans, words
from carelake.session import work_dir

SHARD_DOCS, SHARD_WORDS = 16_384, 8_000_000
# Queries that go to the shards at once, and those of them that are multiplied with a table together.
QUERY_BLOCK, TOGETHER = 4096, 256
# So many of a shard's words, the commonest, are in its table.
COMMON_WORDS = 512
# Words with at most so many postings in a shard are looked up for many queries at once.
FEW_POSTINGS = 100
# More than the share by which sums of so many 32-bit products can be off.
SLACK = 2.0**-12
K1, B = 1.2, 0.75

_SHARD = "ids binary, lengths binary, terms binary, starts binary, docs binary, counts binary"


def _index(ids: list, lengths: list[int], found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """One shard as arrays: postings (docs, counts) of terms[i] from starts[i] to starts[i + 1].

    ``found`` holds each document's distinct terms and their counts.
    """
    docs = np.repeat(np.arange(len(ids), dtype=np.uint16), [len(t) for t, _ in found])
    term = np.concatenate([t for t, _ in found])
    order = np.argsort(term, kind="stable")
    terms, starts = np.unique(term[order], return_index=True)
    counts = np.concatenate([c for _, c in found])[order]
    # Nearly all counts are small, and shards are large rows: take no more bytes than the largest count needs.
    counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    arrays = [np.array(ids, np.int64), np.array(lengths, np.int64), terms, np.append(starts, len(term)).astype(np.uint32), docs[order], counts]
    return pa.RecordBatch.from_arrays([pa.array([a.tobytes()]) for a in arrays], names=["ids", "lengths", "terms", "starts", "docs", "counts"])


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, lengths, found, size = [], [], [], 0
    for batch in batches:
        names = batch.column(0).to_pylist()
        for part in words(batch.column(1)):
            for i, (a, b) in enumerate(zip(part.bounds[:-1], part.bounds[1:])):
                terms, counts = np.unique(part.hashes[a:b], return_counts=True)
                ids.append(names[part.first + i]), lengths.append(int(b - a)), found.append((terms, counts.astype(np.uint32)))
                size += int(b - a)
                if len(ids) == SHARD_DOCS or size >= SHARD_WORDS:
                    yield _index(ids, lengths, found)
                    ids, lengths, found, size = [], [], [], 0
    if ids:
        yield _index(ids, lengths, found)


def _read(batch: pa.RecordBatch, i: int) -> list[np.ndarray]:
    stored = [column[i].as_buffer() for column in batch.columns]
    ids, lengths, terms, starts, docs = (np.frombuffer(b, kind) for b, kind in zip(stored, (np.int64, np.int64, np.uint64, np.uint32, np.uint16)))
    counts = np.frombuffer(stored[5], f"u{max(stored[5].size // max(len(docs), 1), 1)}")
    return [ids, lengths, terms, starts.astype(np.int64), docs, counts]


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            _, _, terms, starts, _, _ = _read(batch, i)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(np.diff(starts))], names=["term", "n"])


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shards = [_read(batch, i)[:2] for i in range(len(batch))]
        columns = [[len(ids) for ids, _ in shards], [int(lengths.sum()) for _, lengths in shards]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["docs", "words"])


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words(batch.column(1)):
            found = [np.unique(part.hashes[a:b], return_counts=True) for a, b in zip(part.bounds[:-1], part.bounds[1:])]
            row = np.repeat(np.arange(len(found)), [len(t) for t, _ in found]) + part.first
            terms, counts = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(terms.view(np.int64)), pa.array(counts)], names=["query_id", "term", "uses"])


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best scores and their ids: higher scores first, then smaller ids."""
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


class _Shard:
    """A shard with the gain of each posting and the table of its common words."""

    def __init__(self, batch: pa.RecordBatch, i: int, mean: float):
        self.ids, lengths, self.terms, starts, docs, counts = _read(batch, i)
        weight = K1 * (1 - B + B * lengths / mean)
        # document and gain side by side, so that one copy reads both
        self.postings = np.empty((len(docs), 2), np.float32)
        for a in range(0, len(docs), 1 << 18):
            part = slice(a, a + (1 << 18))
            self.postings[part, 0] = docs[part]
            self.postings[part, 1] = counts[part] * (K1 + 1) / (counts[part] + weight[docs[part]])
        self.starts, self.sizes = starts[:-1], np.diff(starts)
        common = np.argsort(-self.sizes, kind="stable")[:COMMON_WORDS]
        self.row = np.full(len(self.terms), -1)
        self.row[common] = np.arange(len(common))
        self.table = np.zeros((len(common), len(self.ids)), np.float32)
        for row, (a, n) in enumerate(zip(self.starts[common].tolist(), self.sizes[common].tolist())):
            self.table[row, docs[a : a + n]] = self.postings[a : a + n, 1]

    def best(self, cuts: np.ndarray, own: np.ndarray, weight: np.ndarray, floors: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, the documents that can be among its k best and reach its floor: scores and ids.

        Query q has the words at own[cuts[q]:cuts[q + 1]], weighted alike.
        """
        query, rows = np.repeat(np.arange(len(floors)), np.diff(cuts)), self.row[own]
        common = rows >= 0
        asked = np.zeros((len(floors), len(self.table)), np.float32)
        asked[query[common], rows[common]] = weight[common]
        near = asked @ self.table
        few = ~common & (self.sizes[own] <= FEW_POSTINGS)
        many = ~common & ~few
        short = self.postings.take(spans(self.starts[own[few]], self.sizes[own[few]]), axis=0)
        ends = np.concatenate([[0], np.cumsum(np.where(few, self.sizes[own], 0))])[cuts]
        # Rounding to whole units moves a sum by less than one unit a word.
        least = lambda score: max(score * (1 - 2 * SLACK) - COMMON_WORDS, 0)
        for q, floor in enumerate(floors):
            words = slice(cuts[q], cuts[q + 1])
            table, long = common[words], own[words][many[words]]
            sizes = np.concatenate([self.sizes[own[words][few[words]]], self.sizes[long]])
            shares = np.repeat(np.concatenate([weight[words][few[words]], weight[words][many[words]]]), sizes)
            lists = [self.postings[a:b] for a, b in zip(self.starts[long].tolist(), (self.starts[long] + self.sizes[long]).tolist())]
            docs, gains = np.concatenate([short[ends[q] : ends[q + 1]], *lists]).T
            scores = np.bincount(docs.astype(np.int64), np.rint(shares * gains), len(self.ids))
            reach = scores + near[q]
            found = np.flatnonzero(reach > least(floor))
            if len(found) > k:
                high = reach[found]
                found = found[high > least(np.partition(high, len(high) - k)[len(high) - k])]
            exact = scores[found] + np.rint(weight[words][table][:, None] * self.table[rows[words][table][:, None], found]).sum(axis=0)
            high = (exact >= floor) & (exact > 0)
            yield exact[high], self.ids[found[high]]


def _search(queries: np.ndarray, cuts: np.ndarray, terms: np.ndarray, weights: np.ndarray, mean: float, k: int):
    """Search all shards of a partition for a block of queries: query i has terms[cuts[i]:cuts[i + 1]]."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A power of two for each query that keeps sums of whole units exact.
        totals = np.add.reduceat(weights, cuts[:-1]) if len(queries) else weights
        units = np.exp2(np.ceil(np.log2(totals * (K1 + 1))) - 52)
        whole = weights / np.repeat(units, np.diff(cuts))
        vocabulary, which = np.unique(terms, return_inverse=True)
        best = [(np.zeros(0), np.zeros(0, np.int64))] * len(queries)
        floors = np.zeros(len(queries))
        for batch in batches:
            for i in range(len(batch)):
                shard = _Shard(batch, i, mean)
                place = np.searchsorted(shard.terms, vocabulary)
                held = place < len(shard.terms)
                held[held] = shard.terms[place[held]] == vocabulary[held]
                for first in range(0, len(queries), TOGETHER):
                    asking = cuts[first : first + TOGETHER + 1]
                    part = which[asking[0] : asking[-1]]
                    here = held[part]
                    own = np.concatenate([[0], np.cumsum(here)])[asking - asking[0]]
                    found = shard.best(own, place[part[here]], whole[asking[0] : asking[-1]][here], floors[first : first + TOGETHER], k)
                    for q, (scores, ids) in enumerate(found, first):
                        if len(scores):
                            best[q] = _best(np.concatenate([best[q][0], scores]), np.concatenate([best[q][1], ids]), k)
                            floors[q] = best[q][0][-1] if len(best[q][0]) == k else 0
        if len(queries):
            ends = np.cumsum([0] + [len(ids) for _, ids in best]).astype(np.int32)
            scores = np.concatenate([scores * unit for (scores, _), unit in zip(best, units)])
            hits = pa.StructArray.from_arrays([pa.array(-scores), pa.array(np.concatenate([ids for _, ids in best]))], names=["rank_by", "doc_id"])
            yield pa.RecordBatch.from_arrays([pa.array(queries), pa.ListArray.from_arrays(ends, hits)], names=["query_id", "hits"])

    return run


def top_k(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``k`` rows of ``docs`` that score highest for the whole text of each row of ``queries``.

    Both have an integer id and a text.  Returns ``query_id``, ``rank`` (from 1),
    ``doc_id`` and ``score``; equal scores rank by id.  A word counts as often as the
    query holds it.  Fewer than k rows come back where fewer share a word with the
    query, none for a NULL or empty one.  Rows without an id are left out; rows that
    repeat can each be found, and queries that repeat are answered once.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "search")
    source, asked = (d.where(F.col(f"`{id_col}`").isNotNull()).select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text")) for d in (docs, queries))
    source.mapInArrow(_indexed, _SHARD).write.parquet(f"{path}/index")
    index = spark.read.parquet(f"{path}/index")
    n, size = index.mapInArrow(_sizes, "docs long, words long").agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("docs", "words")]).first()
    held = index.mapInArrow(_frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    rarity = F.log1p((n - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighed = asked.mapInArrow(_terms, "query_id long, term long, uses long").distinct().join(held, "term")
    blocks = asked.select("id").distinct().count() // QUERY_BLOCK + 1
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")
    weighed.select("query_id", "term", (F.col("uses") * rarity).alias("weight"), block.alias("block")).write.partitionBy("block").parquet(f"{path}/queries")
    found = None
    for i in range(blocks):
        stored = spark.read.schema("query_id long, term long, weight double, block int").parquet(f"{path}/queries").where(F.col("block") == i)
        table = stored.select("query_id", "term", "weight").toArrow()
        ids, terms, weights = (table[c].to_numpy() for c in ("query_id", "term", "weight"))
        order = np.lexsort((terms.view(np.uint64), ids))
        asking, cuts = np.unique(ids[order], return_index=True)
        given = (asking, np.append(cuts, len(ids)), terms[order].view(np.uint64), weights[order])
        hits = index.mapInArrow(_search(*given, max(size, 1) / max(n, 1), k), "query_id long, hits array<struct<rank_by: double, doc_id: long>>")
        found = hits if found is None else found.unionByName(hits)
    merged = found.groupBy("query_id").agg(F.slice(F.array_sort(F.flatten(F.collect_list("hits"))), 1, k).alias("hits"))
    ranked = merged.select("query_id", F.posexplode("hits").alias("place", "hit"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "hit.doc_id", (-F.col("hit.rank_by")).alias("score"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth id of a folder's ``documents``, the ten documents that match its whole text best."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return top_k(docs, docs.where(F.col("doc_id") % 50 == 0))
