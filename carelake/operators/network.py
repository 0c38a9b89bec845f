"""The shared-member provider network.

Two providers are linked when some member has claims with both.  Listing the
links means emitting every pair of providers per member, which is quadratic in
a member's providers (and in a hot provider's members).  Both algorithms here
work on the bipartite member-provider edge list instead, one row per distinct
(member, provider), so each iteration is two joins and two group-bys over
edges, never over provider pairs.

* Components: members and providers are the nodes of one graph, resolved by star
  contraction in a number of rounds that grows with the logarithm of its size.
* Rank: a damped random walk over the weighted provider graph, where the
  weight w(a, b) is the number of members shared.  With x(u) = rank(u) / W(u), the
  walk's flow into a provider v is sum over its members m of S(m) - |M(v)| * x(v),
  with S(m) = sum of x over m's providers and W(u) = sum over u's members of
  (providers of that member - 1); this equals sum over u != v of
  rank(u) * w(u, v) / W(u) without forming any pair.  In terms of x the ranks solve
  a symmetric, positive definite system, so conjugate gradients find them in far
  fewer rounds than following the walk step by step.  The edges lie in buckets by
  member, and a round adds up each member's providers where they lie.

Each iteration's state is written to the shared folder (cutting lineage), so a
lost executor recomputes one iteration, not the whole history.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.components import connected_components
from carelake.session import in_buckets, work_dir


def member_provider_edges(claims: DataFrame) -> DataFrame:
    """Distinct (member_id, provider_id) pairs with both ids present."""
    return (
        claims.select("member_id", "provider_id")
        .where(F.col("member_id").isNotNull() & F.col("provider_id").isNotNull())
        .distinct()
    )


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def shared_member_provider_components(claims: DataFrame) -> DataFrame:
    """provider_id, component (smallest provider id of its component) and size."""
    ends = member_provider_edges(claims).select(F.concat(F.lit("p"), "provider_id"), F.concat(F.lit("m"), "member_id"))
    found = connected_components(ends).where(F.col("node").startswith("p"))
    found = found.select(F.expr("substring(node, 2)").alias("provider_id"), F.col("component").alias("_group"))
    providers = claims.select("provider_id").where(F.col("provider_id").isNotNull()).distinct()
    grouped = providers.join(found, "provider_id", "left").withColumn("_group", F.coalesce("_group", "provider_id"))
    sizes = grouped.groupBy("_group").agg(
        F.min("provider_id").alias("component"), F.count(F.lit(1)).alias("component_size")
    )
    return grouped.join(sizes, "_group").select("provider_id", "component", "component_size")


def _linked_edges(claims: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Numbered providers, and the edges of members with several of them, in buckets by member.

    Returns (provider_id, node) for each provider and (member, node, others), where
    ``others`` is the number of the member's other providers.
    """
    edges = _stored(member_provider_edges(claims), folder, "edges")
    providers = claims.select("provider_id").where(F.col("provider_id").isNotNull()).distinct()
    providers = _stored(providers.withColumn("node", F.monotonically_increasing_id()), folder, "providers")
    members = edges.groupBy("member_id").agg((F.count(F.lit(1)) - 1).alias("others")).where("others > 0")
    members = _stored(members.withColumn("member", F.monotonically_increasing_id()), folder, "members")
    linked = edges.join(members, "member_id").join(providers, "provider_id").select("member", "node", "others")
    return providers, in_buckets(linked, "member", "linked-edges")


def provider_network_rank(
    claims: DataFrame, damping: float = 0.85, tolerance: float = 1e-5
) -> DataFrame:
    """provider_id and network_rank, the stationary damped walk over shared members.

    Iterates until one step of the walk would change no rank by ``tolerance`` times
    the smallest possible rank, (1 - damping) / N, or more.  No rank is then off by more
    than about ``tolerance`` of itself.
    """
    spark = claims.sparkSession
    folder = work_dir(spark, "network-rank")
    providers, edges = _linked_edges(claims, folder)
    n = providers.count()
    if n == 0:
        return spark.createDataFrame([], "provider_id string, network_rank double")
    base = (1.0 - damping) / n
    nodes = _stored(
        edges.groupBy("node").agg(F.sum("others").cast("double").alias("w_out"), F.count(F.lit(1)).cast("double").alias("members")),
        folder, "nodes",
    )
    linked, weight = nodes.agg(F.count(F.lit(1)), F.sum("w_out")).first()
    # Providers that share no member hand their rank to all alike and get no other flow,
    # so every rank starts from the same known share.
    share = base / (1.0 - damping * (n - linked) / n)
    alone = providers.join(nodes, "node", "left_anti").select("provider_id", F.lit(share).alias("network_rank"))
    if linked == 0:
        return alone

    def less_flow(state: DataFrame, x: str) -> DataFrame:
        """Add ``less``: W(v) * x(v) less the damped flow into v."""
        held = edges.join(state.select("node", F.col(x).alias("_x")), "node")
        sums = held.select("node", F.sum("_x").over(Window.partitionBy("member")).alias("_s"))
        inflow = sums.groupBy("node").agg(F.sum("_s").alias("_s"))
        own = F.col("w_out") * F.col(x) - damping * (F.col("_s") - F.col("members") * F.col(x))
        return state.join(inflow, "node").withColumn("less", own)

    # Where all providers are well connected, ranks are near this first guess.
    guess = share / F.col("w_out") + damping * share * linked / (1.0 - damping) / weight
    state = _stored(less_flow(nodes.withColumn("x", guess), "x").select(
        "node", "w_out", "members", "x", (share - F.col("less")).alias("left"), ((share - F.col("less")) / F.col("w_out")).alias("way"),
    ), folder, "rank-0")
    open_flow = F.sum(F.col("left") * F.col("left") / F.col("w_out"))
    for i in count(1):
        most, size = state.agg(F.max(F.abs("left")), open_flow).first()
        if most < tolerance * base:
            break
        along = _stored(less_flow(state, "way").drop("_s"), folder, f"way-{i}")
        step = size / along.agg(F.sum(F.col("way") * F.col("less"))).first()[0]
        moved = along.withColumn("x", F.col("x") + step * F.col("way")).withColumn("left", F.col("left") - step * F.col("less")).drop("less")
        turn = moved.agg(open_flow).first()[0] / size
        state = _stored(moved.withColumn("way", F.col("left") / F.col("w_out") + turn * F.col("way")), folder, f"rank-{i}")
    # All ranks add up to 1.
    found = state.select("node", (F.col("x") * F.col("w_out")).alias("rank"))
    scale = (1.0 - share * (n - linked)) / found.agg(F.sum("rank")).first()[0]
    return providers.join(found, "node").select("provider_id", (F.col("rank") * scale).alias("network_rank")).unionByName(alone)


# Reference SQL (DuckDB): components by recursive reachability over provider
# pairs.  Fine as a small-data oracle; the Spark job never forms the pairs.
SHARED_MEMBER_PROVIDER_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT member_id, provider_id FROM raw_claims
  WHERE member_id IS NOT NULL AND provider_id IS NOT NULL),
pairs AS (SELECT DISTINCT a.provider_id AS src, b.provider_id AS dst FROM e a JOIN e b USING (member_id)),
nodes AS (SELECT DISTINCT provider_id FROM raw_claims WHERE provider_id IS NOT NULL),
reach(src, dst) AS (
  SELECT provider_id, provider_id FROM nodes
  UNION
  SELECT r.src, p.dst FROM reach r JOIN pairs p ON r.dst = p.src),
comp AS (SELECT src AS provider_id, min(dst) AS component FROM reach GROUP BY src)
SELECT provider_id, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp"""
