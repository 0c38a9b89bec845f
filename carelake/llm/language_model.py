"""Scores of documents under a byte model that predicts by partial matching.

A text is read as its lower-cased words with one space between them, and one end.
Every byte is predicted from the five before it, across words; a text's first bytes
have marks before them.  The training texts fill a trie of contexts of up to five
bytes.  A byte that a context has not seen escapes to the next shorter context, where
the bytes that the longer one has seen are excluded; the chance to escape follows the
number of different bytes seen (method D).  Below the empty context all bytes are alike.

So the chance of a byte depends on its last five and itself alone.  All contexts are
kept, as tables: a document brings its own runs of six bytes, each once, and joins
their chances.  Only how a chance travels depends on how common a run is: common runs
and words reach the tasks by broadcast.  At most 2**21 runs can make up 2**-21 of all
bytes each, and at most 2**20 words 2**-20 of all tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.words import SPACE, Words, words
from carelake.session import shared_dir

ORDERS = 5
WORD_SHARE, RUN_SHARE = 2.0**-20, 2.0**-21
#: Bytes that no word holds: before a text, between words, after the last.
BEGIN, BETWEEN, END = 9, 32, 10
#: A task adds up its counts until it holds so many, and sends them on in batches.
HELD, SENT = 1 << 21, 1 << 17


@dataclass(frozen=True)
class Model:
    """What training texts hold, as numbers and tables.

    ``counts``: ``n`` of every word (by hash) and run of bytes (by code, ``is_run``).
    ``edges``: ``n`` of each ``run`` of a context of ``order`` bytes and one more.
    ``nodes``: each context's ``total``, its number of ``symbols``, and ``shared``, what
    the next shorter context counts for those.  ``common_words`` and ``common_runs`` are
    sorted; beside them stand counts and log10 chances.
    """

    tokens: int
    distinct: int
    texts: int
    counts: DataFrame
    edges: DataFrame
    nodes: DataFrame
    common_words: np.ndarray
    word_counts: np.ndarray
    common_runs: np.ndarray
    run_chances: np.ndarray


def _runs(part: Words) -> tuple[np.ndarray, np.ndarray]:
    """The row of each byte of a slice's texts, ends included, and its code: the byte and the five before it."""
    rows = len(part.bounds) - 1
    kept = ~SPACE[part.data]
    later = np.ones(len(part.starts), bool)
    later[part.bounds[:-1][np.diff(part.bounds) > 0]] = False
    between = part.starts[later] - 1
    kept[between] = True
    data = part.data.copy()
    data[between] = BETWEEN
    lengths = np.diff(np.append(0, np.cumsum(kept))[part.cuts]) + ORDERS + 1
    row, ends = np.repeat(np.arange(rows), lengths), np.cumsum(lengths)
    place = np.arange(len(row)) - np.repeat(ends - lengths, lengths)
    stream = np.full(len(row), BEGIN, np.int64)
    stream[ends - 1] = END
    coded = place >= ORDERS
    inner = coded.copy()
    inner[ends - 1] = False
    stream[inner] = data[kept]
    code = stream.copy()
    for k in range(1, ORDERS + 1):
        code[k:] |= stream[:-k] << (8 * k)
    return row[coded], code[coded]


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts."""
    joined, n = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(joined)
    joined, n = joined[order], n[order]
    first = np.flatnonzero(np.append(True, joined[1:] != joined[:-1])) if len(joined) else order
    return joined[first], np.add.reduceat(n, first) if len(joined) else n


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = {False: ([], []), True: ([], [])}

    def sent(is_run: bool) -> Iterator[pa.RecordBatch]:
        keys, n = _summed(*held[is_run]) if held[is_run][0] else (np.zeros(0, np.int64),) * 2
        held[is_run] = ([], [])
        for i in range(0, len(keys), SENT):
            part = keys[i : i + SENT]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), is_run)), pa.array(part), pa.array(n[i : i + SENT])], names=["is_run", "key", "n"])

    for batch in batches:
        for part in words(batch.column(0)):
            for is_run, found in ((False, part.hashes.view(np.int64)), (True, _runs(part)[1])):
                keys, n = held[is_run]
                for values, more in zip((keys, n), np.unique(found, return_counts=True)):
                    values.append(more)
                if sum(map(len, keys)) > HELD:
                    held[is_run] = tuple([x] for x in _summed(keys, n))
                    if len(held[is_run][0][0]) > HELD // 2:
                        yield from sent(is_run)
    yield from sent(False)
    yield from sent(True)


def _levels(run: Column) -> Column:
    """The ends of a run that are one to six bytes long, each with the length of its context."""
    ends = [F.struct(F.lit(k).alias("order"), run.bitwiseAND(F.lit((1 << (8 * (k + 1))) - 1)).alias("run")) for k in range(ORDERS + 1)]
    return F.explode(F.array(*ends)).alias("end")


def _trie(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges and nodes of all orders from the counts of the longest runs."""
    edges = runs.select(_levels(F.col("key")), "n").groupBy("end.order", "end.run").agg(F.sum("n").alias("n")).checkpoint()
    above = edges.select((F.col("order") + 1).alias("order"), F.col("run").alias("shorter"), F.col("n").alias("above"))
    below = edges.withColumn("shorter", F.expr("run & (shiftleft(1L, 8 * order) - 1)")).join(above, ["order", "shorter"], "left")
    nodes = below.groupBy("order", F.shiftright("run", 8).alias("context")).agg(
        F.sum("n").alias("total"), F.count("*").alias("symbols"), F.coalesce(F.sum("above"), F.lit(0)).alias("shared")
    )
    return edges, nodes.checkpoint()


def train(texts: DataFrame) -> Model:
    """Learn from a DataFrame with one ``text`` column."""
    shared_dir(texts.sparkSession)
    counts = texts.mapInArrow(_counts, "is_run boolean, key long, n long").groupBy("is_run", "key").agg(F.sum("n").alias("n")).checkpoint()
    sums = {r.is_run: r for r in counts.groupBy("is_run").agg(F.count("*").alias("distinct"), F.sum("n").alias("n")).collect()}
    ended = F.col("is_run") & (F.col("key").bitwiseAND(F.lit(255)) == END)
    ends = counts.where(ended).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    size = lambda is_run: sums[is_run].n if is_run in sums else 0
    tokens, distinct = size(False) + ends, sums[False].distinct if False in sums else 0
    edges, nodes = _trie(counts.where("is_run"))
    common = counts.where(~F.col("is_run") & (F.col("n") >= tokens * WORD_SHARE)).select("key", "n").toArrow()
    seen = _seen(edges.where(F.col("n") >= size(True) * RUN_SHARE), nodes).toArrow()
    hashes, runs = common["key"].to_numpy(), seen["key"].to_numpy()
    by_hash, by_run = np.argsort(hashes), np.argsort(runs)
    return Model(
        tokens, distinct + (ends > 0), ends, counts, edges, nodes,
        hashes[by_hash], common["n"].to_numpy()[by_hash], runs[by_run], seen["chance"].to_numpy()[by_run],
    )


def _seen(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Chances of runs that training has seen whole."""
    longest = edges.where(F.col("order") == ORDERS).withColumn("context", F.shiftright("run", 8))
    return longest.join(nodes, ["order", "context"]).select(F.col("run").alias("key"), F.log10((F.col("n") - 0.5) / F.col("total")).alias("chance"))


def _escaped(runs: DataFrame, edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Chances of runs (``key``) that training has not seen whole, from their shorter contexts."""
    ends = runs.select("key", _levels(F.col("key"))).select("key", "end.*").withColumn("context", F.shiftright("run", 8))
    found = ends.join(edges, ["order", "run"], "left").join(nodes, ["order", "context"], "left")
    fields = ("n", "total", "symbols", "shared")
    wide = found.groupBy("key").agg(*[F.max(F.when(F.col("order") == k, F.col(f))).alias(f"{f}{k}") for k in range(ORDERS + 1) for f in fields])
    col, zero = (lambda f, k: F.col(f"{f}{k}")), (lambda c: F.coalesce(c, F.lit(0)))
    chance, unseen = F.lit(0.0), F.lit(True)
    for k in range(ORDERS, -1, -1):
        longer = k < ORDERS
        total = col("total", k) - (zero(col("shared", k + 1)) if longer else 0)
        different = col("symbols", k) - (zero(col("symbols", k + 1)) if longer else 0)
        # A context whose every byte is excluded is passed at no cost.
        part = F.when(col("n", k).isNotNull(), col("n", k) - 0.5).otherwise(different / 2) / total
        chance = chance + F.when(unseen & (total > 0), F.log10(part)).otherwise(0.0)
        unseen = unseen & col("n", k).isNull()
    return wide.select("key", (chance - F.when(unseen, float(np.log10(256))).otherwise(0.0)).alias("chance"))


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of values in a sorted table, and whether they are there."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    place = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return place, table[place] == values


def _looked_up(table: np.ndarray, values: np.ndarray, row: np.ndarray, keys: np.ndarray, rows: int) -> tuple:
    """For each row, how many keys the table has and the sum of their values; the row, key and count of all others."""
    distinct, at = np.unique(keys, return_inverse=True)
    place, known = _find(table, distinct)
    value = np.where(known, values[place], 0.0) if len(table) else np.zeros(len(distinct))
    known = known[at]
    rest, left = row[~known], keys[~known]
    order = np.lexsort((left, rest))
    rest, left = rest[order], left[order]
    first = np.flatnonzero(np.append(True, (rest[1:] != rest[:-1]) | (left[1:] != left[:-1]))) if len(rest) else order
    return np.bincount(row[known], minlength=rows), np.bincount(row, value[at], rows), rest[first], left[first], np.diff(np.append(first, len(rest)))


def _listed(row: np.ndarray, keys: np.ndarray, n: np.ndarray, rows: int) -> list[pa.Array]:
    ends = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
    return [pa.ListArray.from_arrays(ends, x) for x in (pa.array(keys), pa.array(n.astype(np.int32)))]


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every row of ``docs`` with what ``train`` returned.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (log10 under add-one word frequencies)
    and ``score`` (log10 under the model).  A NULL or empty text is its end alone.
    Repeated rows each get a result; further columns are not read.
    """
    source = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    texts, common_words, common_runs, run_chances = model.texts, model.common_words, model.common_runs, model.run_chances
    gains = np.log10(model.word_counts + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch.column(1)):
                n = np.diff(part.bounds)
                known, base, *rare = _looked_up(common_words, gains, np.repeat(np.arange(len(n)), n), part.hashes.view(np.int64), len(n))
                _, total, *rare_runs = _looked_up(common_runs, run_chances, *_runs(part), len(n))
                columns = [pa.array(n + 1), pa.array(known + int(texts > 0)), pa.array(base + np.log10(texts + 1)), pa.array(total)]
                columns += _listed(*rare, len(n)) + _listed(*rare_runs, len(n))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, len(n)), *columns], names=names)

    names = ["doc_id", "n_tokens", "n_known", "base", "score", "words", "word_n", "runs", "run_n"]
    kind = source.schema["doc_id"].dataType.simpleString()
    scored = source.mapInArrow(
        run, f"doc_id {kind}, n_tokens long, n_known long, base double, score double, words array<long>, word_n array<int>, runs array<long>, run_n array<int>"
    )
    scored = scored.withColumn("row", F.monotonically_increasing_id()).checkpoint()

    def rest(keys: str, n: str) -> DataFrame:
        return scored.select("row", F.explode(F.arrays_zip(F.col(keys).alias("key"), F.col(n).alias("times"))).alias("x")).select("row", "x.*")

    rare_words = rest("words", "word_n").join(model.counts.where(~F.col("is_run")), "key")
    rare_runs = rest("runs", "run_n")
    seen = _seen(model.edges, model.nodes)
    new = rare_runs.select("key").distinct().join(seen, "key", "left_anti")
    chances = seen.unionByName(_escaped(new, model.edges, model.nodes))
    added = rare_words.select("row", F.col("times").alias("more"), (F.col("times") * F.log10(F.col("n") + 1)).alias("gain"), F.lit(0.0).alias("chance"))
    added = added.unionByName(rare_runs.join(chances, "key").select("row", F.lit(0).alias("more"), F.lit(0.0).alias("gain"), (F.col("times") * F.col("chance")).alias("chance")))
    added = added.groupBy("row").agg(*[F.sum(c).alias(c) for c in ("more", "gain", "chance")])
    none = F.lit(float(np.log10(model.tokens + model.distinct + 1)))
    zero = lambda c: F.coalesce(c, F.lit(0))
    return scored.select("row", "doc_id", "n_tokens", "n_known", "base", "score").join(added, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + zero("more")).alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + zero("gain") - F.col("n_tokens") * none).alias("base_score"), (F.col("score") + zero("chance")).alias("score"),
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a seventh of all, chosen by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all of a folder's ``documents``, learning from those that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs.where(~held_out(F.col("doc_id"))).select("text"))
    return score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
