"""Near-duplicate documents by b-bit MinHash.

Every document becomes its set of distinct word shingles.  320 hash functions
each keep the smallest value over the set; 32 bands of 5 minima propose
candidates, and the two low bits of every minimum, packed into ten longs,
estimate a candidate pair's similarity by counting equal fields (a quarter of
unequal minima agree by chance, which the estimate takes off).  What passes is
confirmed on the full sets.  A pair at the default threshold of 0.8 fails to
share a band about three times in a million, and is rarer above it.

Documents with equal sets are one node from the start, so groups of copies cost
one node each.  Candidates are first taken between a band's members and one of
them, drawn anew each round, and their links are resolved into components.  After
a few rounds a group of near copies is mostly one component, and only the nodes of
different components that still share a band are compared one by one, so no group
is ever expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.words import mix, shingles, spans, words
from carelake.operators.components import connected_components
from carelake.session import shared_dir

BANDS, ROWS = 32, 5
MINIMA = 320
_DRAW = np.random.default_rng(20240607).integers(0, 1 << 31, (2, MINIMA, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_LOW_BITS = 0x5555555555555555
#: Estimates near 0.8 carry a standard error of 0.027; pairs this far under the threshold are not confirmed.
SLACK = 0.11
#: Rounds of one candidate per node before what is left is compared pair by pair.
STAR_ROUNDS = 3
BLOCK_NODES = 512
#: Rows of an intermediate table that one task reads.
TASK_ROWS = 100_000


def _minima(found: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of 64-bit shingle hashes."""
    low, high = found.astype(np.uint32), (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(found), 1024):
        np.minimum(least, (_DRAW[0] * low[i : i + 1024] + _DRAW[1] * high[i : i + 1024]).min(axis=1), out=least)
    return least


def _node(found: np.ndarray) -> np.uint64:
    """One hash for a whole set."""
    return mix(np.array([mix(found).sum(dtype=np.uint64) + np.uint64(len(found))], np.uint64))[0]


def _longs(rows: list[np.ndarray], width: int) -> pa.Array:
    flat = np.concatenate(rows) if rows else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * width, flat.astype(np.uint64).view(np.int64))


def _signatures(size: int):
    at = np.uint64(2) * np.arange(32, dtype=np.uint64)
    band = np.arange(1, BANDS + 1, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch.column(1)):
                n, node, keys, bits = [], [], [], []
                for a, b in zip(part.bounds[:-1], part.bounds[1:]):
                    found = shingles(part.hashes[a:b], size)
                    least = _minima(found).astype(np.uint64)
                    joined = band.copy()
                    for column in least[: BANDS * ROWS].reshape(BANDS, ROWS).T:
                        joined = mix(joined ^ column) + band
                    n.append(len(found))
                    node.append(_node(found))
                    keys.append(joined)
                    bits.append(((least & np.uint64(3)).reshape(-1, 32) << at).sum(axis=1, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(n)), pa.array(n, pa.int64()), pa.array(np.array(node, np.uint64).view(np.int64)), _longs(keys, BANDS), _longs(bits, MINIMA // 32)],
                    names=["doc_id", "n_shingles", "node", "bands", "bits"],
                )

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words(batch.column(0)):
                found = [shingles(part.hashes[a:b], size) for a, b in zip(part.bounds[:-1], part.bounds[1:])]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                nodes = np.array([_node(x) for x in found], np.uint64).view(np.int64)
                # Half of each hash is plenty to tell the shingles of two documents apart.
                halves = (np.concatenate(found) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.ListArray.from_arrays(ends, halves)], names=["node", "found"])

    return run


def _estimate(a: str, b: str) -> Column:
    """Similarity by the packed low bits, with chance agreement taken off."""
    unequal = F.lit(0)
    for i in range(MINIMA // 32):
        x = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        unequal = unequal + F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(_LOW_BITS)))
    return 1 - unequal / F.lit(MINIMA * 0.75)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Links are taken transitively.  Returns one row per row of ``docs``: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id of the group, its own
    included) and ``kept`` (whether that is its own id).

    A text with fewer words than a shingle counts as one shingle; a NULL text or one
    without words has none and is linked with nothing.  Rows without an id get a
    NULL component and are kept.  Rows may repeat; each gets its result.  Other
    columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    source = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    signed = source.mapInArrow(
        _signatures(shingle_words), f"doc_id {kind}, n_shingles long, node long, bands array<long>, bits array<long>"
    ).checkpoint()
    nodes = (
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"), F.first("bits").alias("bits"))
        .checkpoint()
    )
    links = _links(source, nodes, shingle_words, percent)
    groups = nodes.select("node", "doc_id").join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = groups.join(smallest, "component").select("node", "component_id")
    own = signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return own.join(named, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def _stored(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``; few tasks then read a small table, and leave few shuffle files behind."""
    df = df.checkpoint()
    return df.coalesce(df.count() // TASK_ROWS + 1)


def _links(source: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """Components (node, component) of the nodes that are linked with another."""
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1").select("band")
    members = _stored(banded.join(shared, "band"))
    light = nodes.select("node", "n", "bits")

    def likely(pairs: DataFrame) -> DataFrame:
        """Add the estimate to pairs (node, center) and drop those far below the threshold."""
        other = light.select(F.col("node").alias("center"), F.col("n").alias("n2"), F.col("bits").alias("bits2"))
        both = pairs.join(light, "node").join(other, "center").withColumn("likeness", _estimate("bits", "bits2"))
        possible = 100 * F.least("n", "n2") >= percent * F.greatest("n", "n2")
        return both.where(possible & (F.col("likeness") >= percent / 100 - SLACK)).select("node", "center", "likeness")

    involved = members.select("node").distinct().join(nodes.select("node", "doc_id"), "node")
    texts = source.join(involved.select("doc_id"), "doc_id", "left_semi").select("text")
    sets = texts.mapInArrow(_sets(size), "node long, found array<int>").dropDuplicates(["node"]).checkpoint()

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Keep the pairs whose full sets are similar enough."""
        first = sets.select("node", F.col("found").alias("a"))
        second = sets.select(F.col("node").alias("center"), F.col("found").alias("b"))
        met = pairs.join(first, "node").join(second, "center").withColumn("met", F.size(F.array_intersect("a", "b")))
        return met.where(100 * F.col("met") >= percent * (F.size("a") + F.size("b") - F.col("met"))).select("node", "center")

    def apart(members: DataFrame, labels: DataFrame) -> DataFrame:
        """Members, with their component, of the bands that more than one component shares.

        Components only ever merge, so a band that has dropped out need not be looked at again.
        """
        grouped = members.select("node", "band").join(labels, "node")
        split = grouped.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo != hi")
        return _stored(grouped.join(split.select("band"), "band"))

    def merged(labels: DataFrame, links: DataFrame) -> DataFrame:
        """Join the components that links (node, center) connect."""
        one = links.join(labels, "node").select("center", F.col("component").alias("a"))
        both = one.join(labels.withColumnRenamed("node", "center"), "center").select("a", F.col("component").alias("b"))
        joined = connected_components(both).select(F.col("node").alias("component"), F.col("component").alias("to"))
        return labels.join(joined, "component", "left").select("node", F.coalesce("to", "component").alias("component")).transform(_stored)

    labels = _stored(members.select("node", F.col("node").alias("component")).distinct())
    rest = members
    for turn in range(STAR_ROUNDS):
        rest = apart(rest, labels)
        drawn = F.min_by(F.struct("node", "component"), F.xxhash64("node", "band", F.lit(turn)))
        stars = rest.join(rest.groupBy("band").agg(drawn.alias("drawn")), "band").where("component != drawn.component")
        stars = likely(stars.select("node", F.col("drawn.node").alias("center")).distinct())
        best = stars.groupBy("node").agg(F.max_by("center", F.struct("likeness", "center")).alias("center"))
        labels = merged(labels, _stored(confirmed(best)))
    rest = apart(rest, labels)
    sizes = rest.select("node", "component").distinct().groupBy("component").agg(F.count("*").alias("size"))
    main = rest.join(sizes, "component").groupBy("band").agg(F.max_by("component", F.struct("size", "component")).alias("main"))
    beside = rest.join(main, "band").where("component != main").transform(_stored)
    full = rest.select("node", "component").distinct().join(light, "node").transform(_stored)

    def sides(df: DataFrame) -> list[DataFrame]:
        return [df.select(*(F.col(c).alias(f"{c}{i}") for c in df.columns)) for i in (1, 2)]

    near = (100 * F.least("n1", "n2") >= percent * F.greatest("n1", "n2")) & (_estimate("bits1", "bits2") >= percent / 100 - SLACK)
    # Each band's largest component meets each of the others once, however many bands they share.
    nodes_of = rest.select("component", "node").distinct()
    small = beside.select("component", "main").distinct().join(nodes_of, "component").select("main", "node")
    large = beside.select("main").distinct().join(nodes_of.withColumnRenamed("component", "main"), "main")
    met = _met_in_blocks(small, large, sets, percent)
    # The others meet each other in their bands.
    first, second = sides(beside.select("band", "node").join(full, "node"))
    rest = first.join(second, (F.col("band1") == F.col("band2")) & (F.col("component1") < F.col("component2")) & near)
    pairs = rest.select(F.col("node1").alias("node"), F.col("node2").alias("center")).distinct()
    return merged(labels, _stored(confirmed(pairs).unionByName(met)))


def _met_in_blocks(small: DataFrame, large: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """A link (node, center) from each node of ``small`` to one of ``large`` with the same ``main``, where there is one.

    Both sides are dealt into blocks of about BLOCK_NODES, and every two blocks meet in
    a group of their own, so a set travels once per block and not once per pair.
    """
    blocks = lambda df, name: df.groupBy("main").agg(F.ceil(F.count("*") / BLOCK_NODES).alias(name))
    counts = blocks(small, "smalls").join(blocks(large, "larges"), "main")
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    left = small.join(counts, "main").select("main", "node", own("smalls").alias("i"), every("larges").alias("j"), F.lit(True).alias("is_small"))
    right = large.join(counts, "main").select("main", "node", every("smalls").alias("i"), own("larges").alias("j"), F.lit(False).alias("is_small"))

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        is_small, node = group["is_small"].to_numpy(), group["node"].to_numpy()
        found = group["found"].chunk(0) if len(group) else group["found"]
        values, ends = found.flatten().to_numpy(), np.concatenate([[0], np.cumsum(found.value_lengths().to_numpy())])
        size = np.diff(ends)
        row = np.repeat(np.arange(len(node)), size)
        order = np.flatnonzero(~is_small[row])
        order = order[np.argsort(values[order], kind="stable")]
        held, row = values[order], row[order]
        links = []
        for i in np.flatnonzero(is_small):
            own = values[ends[i] : ends[i + 1]]
            first = np.searchsorted(held, own)
            both = np.bincount(row[spans(first, np.searchsorted(held, own, "right") - first)], minlength=len(node))
            close = np.flatnonzero(~is_small & (100 * both >= percent * (size[i] + size - both)))
            if len(close):
                links.append((node[i], node[close[0]]))
        a, b = zip(*links) if links else ((), ())
        return pa.table({"node": pa.array(a, pa.int64()), "center": pa.array(b, pa.int64())})

    dealt = left.unionByName(right).join(sets, "node")
    return dealt.groupBy("main", "i", "j").applyInArrow(compare, "node long, center long")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of a folder's ``documents`` on two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=2)
