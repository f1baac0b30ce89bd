"""Algorithms over the page graph: weighted PageRank, reachability, connected islands.

Each runs as a loop of DataFrame joins and aggregates driven from the Spark
driver; only scalars (a sum, a row count) come back per iteration.  Every round
reads the previous round's result twice, so without cutting lineage the plan
would double per round: each round's result is written as a reliable checkpoint,
which also means a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.sources.sinks import materialize

def graph_nodes(paths: DataFrame) -> DataFrame:
    """Every page that is a source or a destination (the empty string included)."""
    return (paths.select(F.col("source").alias("page"))
            .unionByName(paths.select(F.col("destination").alias("page"))).distinct())


def _cut(df: DataFrame) -> DataFrame:
    """Checkpoint one round's result so the next round's plan starts from files."""
    return materialize(df)


def page_rank(paths: DataFrame, damping: float = 0.85, tolerance: float = 5e-5,
              max_iterations: int = 1000, checkpoint_every: int = 5) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling mass spread evenly.

    The ranks satisfy r = d M r + b 1 with M the out-weight-normalized edges and
    b = ((1-d) + d D) / N a single number (D the rank held by pages without
    out-links), so r is proportional to x = (I - d M)^-1 1.  The loop iterates
    x <- 1 + d M x, which needs no global sum per round; ranks are x / sum(x).

    Each round joins x to the out-edges once; every joined row yields the page's
    own row and its contribution to the destination, and one aggregate per page
    sums them, so the plan grows linearly and several rounds run as one job.
    Every ``checkpoint_every`` rounds the result is checkpointed and the largest
    relative change, scaled by d/(1-d) (the geometric tail of the remaining
    changes), is compared with ``tolerance`` (halved, since normalizing can
    double a relative error).  Ranks that have not converged after ``max_iterations``
    rounds raise an error instead of being returned.
    """
    spark = paths.sparkSession
    paths = materialize(paths)
    weights = paths.groupBy("source").agg(F.sum("total").alias("_out"))
    edges = materialize(paths.join(weights, "source")
                        .select("source", "destination",
                                (F.col("total") / F.col("_out")).alias("p")))
    x = materialize(graph_nodes(paths).withColumn("x", F.lit(1.0)))
    if x.isEmpty():
        return spark.createDataFrame([], "page string, rank double")
    scale = damping / (1.0 - damping)
    for i in range(1, max_iterations + 1):
        joined = x.join(edges, x.page == edges.source, "left")
        own = F.struct(F.col("page").alias("page"), F.lit(0.0).alias("c"),
                       F.col("x").alias("prev"))
        out = F.struct(F.col("destination").alias("page"), (F.col("p") * F.col("x")).alias("c"),
                       F.lit(None).cast("double").alias("prev"))
        rows = joined.select(F.explode(F.array(own, out)).alias("r")).select("r.*")
        nxt = (rows.where(F.col("page").isNotNull()).groupBy("page")
               .agg(F.sum("c").alias("_in"), F.max("prev").alias("_prev"))
               .where(F.col("_prev").isNotNull())
               .select("page", "_prev", (F.lit(1.0) + F.lit(damping) * F.col("_in")).alias("x")))
        if i % checkpoint_every == 0 or i == max_iterations:
            nxt = materialize(nxt)
            change = nxt.agg(F.max(F.abs(F.col("x") - F.col("_prev")) / F.col("x"))).first()[0]
            x = nxt.select("page", "x")
            if scale * (change or 0.0) < tolerance / 2:
                break
        else:
            x = nxt.select("page", "x")
    else:
        raise RuntimeError(f"page ranks did not converge in {max_iterations} rounds")
    total = x.agg(F.sum("x")).first()[0]
    return x.select("page", (F.col("x") / F.lit(total)).alias("rank"))


def pages_reachable(paths: DataFrame, start: str, max_hops: int | None = None) -> DataFrame:
    """Pages reachable from ``start`` along edges, with the fewest clicks (start has 0).

    Breadth-first search: each round joins the frontier to the edge list and
    keeps the pages not seen before; it ends when the frontier is empty.
    """
    spark = paths.sparkSession
    edges = materialize(paths.select("source", "destination").distinct())
    visited = spark.createDataFrame([(start, 0)], "page string, hops int")
    frontier = visited.select("page")
    hops = 0
    while max_hops is None or hops < max_hops:
        hops += 1
        nxt = (frontier.join(edges, frontier.page == edges.source)
               .select(F.col("destination").alias("page")).distinct()
               .join(visited, "page", "left_anti"))
        nxt = _cut(nxt)
        if nxt.isEmpty():
            break
        visited = _cut(visited.unionByName(nxt.select("page", F.lit(hops).alias("hops"))))
        frontier = nxt
    return visited


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and an order-free sum of row hashes, to tell whether a table changed."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")))
                 .first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each linked node with the smallest node reachable from it: (``node``, ``component``).

    Works on any orderable, non-null node type; links with a null end and self-links
    are ignored, so a node without another link is absent.  Alternating star steps
    (every node's larger neighbours, then its smaller ones, are tied to the smallest)
    shorten all paths at once, so the rounds grow with the logarithm of an island's
    size; the loop runs until nothing changes.  The smallest neighbours are stored
    before the join that uses them, which lets adaptive execution split a hub's links.
    """
    links = materialize(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    before = _fingerprint(links)
    while before[0]:
        both = links.select(F.explode(F.array(
            F.struct(F.col("high").alias("node"), F.col("low").alias("other")),
            F.struct(F.col("low").alias("node"), F.col("high").alias("other")))).alias("r")).select("r.*")
        least = materialize(both.groupBy("node").agg(F.min("other").alias("least"))
                            .select("node", F.least("node", "least").alias("least")))
        links = materialize(both.where(F.col("other") > F.col("node")).join(least, "node")
                            .select(F.col("other").alias("high"), F.col("least").alias("low"))
                            .distinct())
        least = materialize(links.groupBy("high").agg(F.min("low").alias("least")))
        pairs = links.join(least, "high").select(F.explode(F.array(
            F.struct("high", F.col("least").alias("low")),
            F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("r"))
        links = materialize(pairs.select("r.*").where(F.col("high") != F.col("low")).distinct())
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def page_graph_components(paths: DataFrame) -> DataFrame:
    """Connected islands of the undirected page graph, labelled by their smallest page."""
    found = connected_components(paths, "source", "destination")
    return (graph_nodes(paths).join(found.withColumnRenamed("node", "page"), "page", "left")
            .select("page", F.coalesce("component", "page").alias("component")))
