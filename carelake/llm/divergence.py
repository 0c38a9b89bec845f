"""How far the sources of each language differ in their choice of words.

A term is a run of ASCII letters and characters beyond ASCII; A-Z count as a-z.  A
language keeps the terms that occur in enough of its documents.  For every source, a
segment tree over the numbers of these terms holds the counts.  Trees are hash-consed:
equal subtrees, also of different sources, are one node.  Two trees are priced by
going down both at once; a pair of nodes that comes up again is not followed again but
counted, so equal stretches of counts, above all those without any, cost one visit.

Terms are dealt into segments of bounded size.  Each segment is a subtree that is built
and priced in a task of its own, and Spark adds the segments up, so neither the vocabulary
nor a large source has to fit in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.words import LOWER, runs, slices, spans
from carelake.session import shared_dir, work_dir

#: A term is kept if it occurs in so many documents of its language.
MIN_DOCUMENTS = 30
#: Added to each count, so that terms a source lacks have a share as well.
PRIOR = 5
#: How many terms to list for each source.
TOP_TERMS = 50
SEGMENT_TERMS = 1024

_LETTER = np.arange(256) > 127
_LETTER[65:91] = _LETTER[97:123] = True


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by group; a row without a term for each group."""
    for batch in batches:
        for first, cuts, data in slices(batch.column(2)):
            rows = len(cuts) - 1
            lang, source = (batch.column(i).slice(first, rows).dictionary_encode() for i in (0, 1))
            codes = lang.indices.to_numpy() * np.int64(len(source.dictionary)) + source.indices.to_numpy()
            codes, group = np.unique(codes, return_inverse=True)
            starts, ends = runs(_LETTER[data], cuts)
            text = LOWER[data[spans(starts, ends - starts)]]
            offsets = np.concatenate([[0], np.cumsum(ends - starts)])
            terms = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(text)).dictionary_encode()
            row = np.repeat(np.arange(rows), np.diff(np.searchsorted(starts, cuts)))
            # One entry for each term of each document, then one for each term of each group.
            found, n = np.unique(terms.indices.to_numpy() * np.int64(rows) + row, return_counts=True)
            term, row = np.divmod(found, rows)
            found, at = np.unique(term * len(codes) + group[row], return_inverse=True)
            term, group = np.divmod(found, len(codes))
            term = pa.array(np.concatenate([term, np.zeros(len(codes), np.int64)]), mask=np.arange(len(term) + len(codes)) >= len(term))
            code = codes[np.concatenate([group, np.arange(len(codes))])]
            none = np.zeros(len(codes), np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    lang.dictionary.take(pa.array(code // len(source.dictionary))),
                    source.dictionary.take(pa.array(code % len(source.dictionary))),
                    terms.dictionary.cast(pa.string()).take(term),
                    pa.array(np.concatenate([np.bincount(at, n, len(found)).astype(np.int64), none])),
                    pa.array(np.concatenate([np.bincount(at, minlength=len(found)), none])),
                ],
                names=["lang", "source", "term", "n", "documents"],
            )


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(10**9 * (count + PRIOR) / total), exact for totals up to 9 * 10**15."""
    whole, rest = np.zeros_like(counts), counts + PRIOR
    for _ in range(3):  # three decimal digits at a time
        more, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + more
    return whole + 1


class Trees:
    """Hash-consed segment trees: row i of ``counts`` holds the leaves of tree i, a power of two of them.

    Nodes are numbered by level.  ``roots`` has each tree's root, ``levels`` the left and
    right children of each node from the roots' level down, ``counts`` the leaves' counts.
    """

    def __init__(self, counts: np.ndarray):
        self.counts, nodes = np.unique(counts, return_inverse=True)
        nodes = nodes.reshape(counts.shape)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        while nodes.shape[1] > 1:
            size = int(nodes.max()) + 1
            made, parents = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
            nodes = parents.reshape(len(counts), -1)
            self.levels.insert(0, np.divmod(made, size))
        self.roots = nodes[:, 0]

    def leaf_pairs(self, first: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Go down tree ``first`` together with each of the others.

        Returns, for each distinct pair of leaves in each pair of trees, the place in
        ``others``, both counts, and how many terms have them.
        """
        tree = np.arange(len(others))
        a, b, times = np.full(len(others), self.roots[first]), self.roots[others], np.ones(len(others), np.int64)
        for left, right in self.levels:
            size = int(max(left.max(), right.max())) + 1
            pairs = np.concatenate([(tree * size + side[a]) * size + side[b] for side in (left, right)])
            pairs, at = np.unique(pairs, return_inverse=True)
            times = np.bincount(at, np.concatenate([times, times]), len(pairs)).astype(np.int64)
            pairs, b = np.divmod(pairs, size)
            tree, a = np.divmod(pairs, size)
        return tree, self.counts[a], self.counts[b], times


def _compare_segment(group: pa.Table) -> pa.Table:
    """Price one segment: each source against each other, and its terms against the whole language."""
    heads = group.filter(pc.is_null(group["term"])).sort_by("source")
    cells = group.filter(pc.is_valid(group["term"]))
    lang, sources = group["lang"][0].as_py(), heads["source"].to_pylist()
    # Without any kept term the totals are 0, and nothing is divided by them but padding.
    totals, total = pc.max_element_wise(heads["total"], 1).to_pylist(), max(heads["lang_total"][0].as_py(), 1)
    names = pc.unique(cells["term"])
    column = pc.index_in(cells["term"], names).to_numpy()
    row = pc.index_in(cells["source"], heads["source"].combine_chunks()).to_numpy()
    # Leaves without a term hold -1 in every tree and cost nothing.
    counts = np.full((len(sources) + 1, 1 << max(len(names) - 1, 0).bit_length()), -1, np.int64)
    counts[:, : len(names)] = 0
    counts[row, column] = cells["n"].to_numpy()
    counts[-1, : len(names)] = counts[:-1, : len(names)].sum(axis=0)
    # Terms of like frequency stand side by side, which makes for more equal subtrees.
    order = np.argsort(-counts[-1], kind="stable")
    counts, names = counts[:, order], names.take(pa.array(order[: len(names)]))
    trees = Trees(counts)
    out = {"source": [], "part": [], "item": [], "value": []}

    def add(source: list[str], part: str, item: list[str], value: np.ndarray) -> None:
        for name, values in zip(out, (source, [part] * len(source), item, value.tolist())):
            out[name].append(values)

    by_bytes = np.argsort(pc.rank(names.cast(pa.binary())).to_numpy()) if len(names) else np.zeros(0, np.int64)
    for i, name in enumerate(sources):
        others = np.arange(i + 1, len(sources))
        if len(others):
            tree, a, b, times = trees.leaf_pairs(i, others)
            of = np.array(totals)[others][tree]
            price = np.where(a < 0, 0, np.abs(shares(a, totals[i]) - shares(b, of))) * times
            value = np.zeros(len(others), np.int64)
            np.add.at(value, tree, price)
            beside = [sources[j] for j in others]
            add([name] * len(others), "pair", beside, value)
            add(beside, "pair", [name] * len(others), value)
        own, whole = counts[i][by_bytes], counts[-1][by_bytes]
        surplus = np.where(own > 0, shares(own, totals[i]) - shares(whole, total), 0)
        best = np.argsort(-surplus, kind="stable")[:TOP_TERMS]
        best = best[surplus[best] > 0]
        add([name] * len(best), "term", names.take(pa.array(by_bytes[best])).to_pylist(), surplus[best])
    flat = {name: list(chain.from_iterable(parts)) for name, parts in out.items()}
    return pa.table(
        {"lang": pa.array([lang] * len(flat["value"]), pa.string())}
        | {name: pa.array(values, pa.int64() if name == "value" else pa.string()) for name, values in flat.items()}
    )


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Compare the sources of each language by the terms that the language keeps.

    A term's share in a source is ``shares(count, N + PRIOR * V)``: N occurrences of V
    kept terms.  Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: for each other source of the language, the sum over all kept terms
      of how far the two shares are apart;
    * part ``term``: the TOP_TERMS terms of the source whose share exceeds the whole
      language's most, and by how much.

    NULL in any of the three columns counts as empty text.  A source without kept terms
    is compared like any other; where a language keeps none, its values are 0.  A
    repeated row counts each time.  Further columns are not read.
    """
    shared_dir(docs.sparkSession)
    text = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))
    source = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"), text(text_col).alias("text"))
    counted = source.mapInArrow(_count_terms, "lang string, source string, term string, n long, documents long")
    counts = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")).checkpoint()
    terms = counts.where("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("documents").alias("documents"))
    kept = counts.join(terms.where(F.col("documents") >= MIN_DOCUMENTS).select("lang", "term"), ["lang", "term"]).select("lang", "source", "term", "n").checkpoint()

    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("size"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sized = counts.select("lang").distinct().join(langs, "lang", "left").select(
        "lang",
        F.coalesce("size", F.lit(0)).alias("size"),
        F.coalesce("lang_total", F.lit(0)).alias("lang_total"),
        F.greatest(F.ceil(F.col("size") / SEGMENT_TERMS), F.lit(1)).alias("segments"),
    )
    # One row a language.  Stored, its size is known before it is joined, so that Spark need not
    # deal the terms out by language, which would bring a whole language into one task.
    path = work_dir(docs.sparkSession, "languages")
    sized.write.parquet(path)
    sized = docs.sparkSession.read.parquet(path)
    # Every source has a tree in every segment, also where it lacks all of its terms.
    prior = F.lit(PRIOR) * F.col("size")
    heads = counts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sized, "lang").select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("segments") - 1)).alias("segment"), "source",
        F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("n"),
        (F.coalesce("total", F.lit(0)) + prior).alias("total"), (F.col("lang_total") + prior).alias("lang_total"),
    )
    none = F.lit(None).cast("long")
    cells = kept.join(sized, "lang").select(
        "lang", F.pmod(F.xxhash64("term"), F.col("segments")).alias("segment"), "source", "term", "n", none.alias("total"), none.alias("lang_total")
    )
    priced = heads.unionByName(cells).groupBy("lang", "segment").applyInArrow(
        _compare_segment, "lang string, source string, part string, item string, value long"
    )
    summed = priced.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = summed.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sources of each language in a folder's whole ``documents``."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
