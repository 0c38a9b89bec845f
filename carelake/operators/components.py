"""Connected components of any graph given as an edge table.

Two alternating steps rewire every edge toward the smallest node in reach:
``large star`` hangs a node's larger neighbours on its smallest neighbour,
``small star`` does the same with its smaller ones.  The graph keeps its
components, and turns into one star around each component's smallest node in a
number of rounds that grows with the logarithm of the size, also for long
chains.  Each step aggregates (with map-side combine) and joins on nodes, so a
node with very many edges is never gathered in one place, and the loop ends
only when a round changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import shared_dir


#: Edges that one task takes; a small graph is then not spread over all shuffle partitions.
TASK_EDGES = 100_000


def _hang(edges: DataFrame, tasks: int) -> DataFrame:
    """Join each edge (u, v) with the smallest node among u and its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least.select("u", F.least("u", "m").alias("m")), "u").coalesce(tasks)


def _large_star(edges: DataFrame, tasks: int) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _hang(both, tasks).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame, tasks: int) -> DataFrame:
    hung = _hang(edges, tasks)
    moved = hung.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(hung.select("u", F.col("m").alias("v"))).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph.

    ``edges`` has two columns of one type, in any direction and with repeats;
    edges with a NULL end are ignored.  Returns one row per node that has an
    edge (a loop counts): ``node`` and ``component``, its smallest node.
    """
    shared_dir(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    ends = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a.isNotNull() & b.isNotNull())
    ends = ends.distinct().checkpoint()
    before = _digest(ends.where("u != v"))
    tasks = before[0] // TASK_EDGES + 1
    stars = ends.where("u != v").coalesce(tasks)
    while True:
        stars = _small_star(_large_star(stars, tasks), tasks).coalesce(tasks).checkpoint()
        now = _digest(stars)
        if now == before:
            break
        before = now
    roots = ends.select(F.col("v").alias("node")).unionByName(ends.select(F.col("u").alias("node"))).distinct()
    return roots.join(stars.select(F.col("u").alias("node"), F.col("v").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
