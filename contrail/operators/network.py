"""The flight network: airports as nodes, flown routes as edges.

Graph algorithms are iterated as DataFrame joins and aggregations over the
edge list, which is first reduced to one row per route, so an iteration's
cost follows the number of routes, not flights.  Each round's result is
checkpointed to the shared checkpoint folder, which keeps the plan short and
lets a lost executor recompute only the last round.  Only scalars (a total,
a change count) go back to the driver to decide whether to go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


DAMPING = 0.85


def route_weights(fact: DataFrame) -> DataFrame:
    """``src, dst, w``: flights per directed route with both ends known."""
    return (
        fact.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
        .groupBy(F.col("origin").alias("src"), F.col("destination").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("airport")).union(edges.select(F.col("dst").alias("airport"))).distinct()


def pagerank(
    edges: DataFrame,
    damping: float = DAMPING,
    tol: float = 1e-10,
    max_iter: int = 1000,
    rounds_per_checkpoint: int = 5,
) -> DataFrame:
    """PageRank with teleport ``1 - damping`` over weighted directed edges.

    Rank leaving a node is split over its edges by weight; the rank of nodes
    without outgoing edges is spread evenly over all nodes.  Because both the
    teleport and the dangling rank are spread evenly, the ranks are the
    normalised solution of ``x = damping * M x + 1/n``; that iteration needs no
    global scalar per round, so several rounds are planned together and
    checkpointed at once, and the L1 change of the normalised vector is
    checked once per checkpoint.

    The weighted edge list (one row per route, plus a zero-weight self entry
    per node so every node receives a value) is stored once.  A round is a
    shuffle join of the edges with the rank vector on the source and a sum
    of shares per destination; nothing is collected or broadcast per round,
    so many rounds run inside one job.  Returns ``airport, rank``.
    """
    edges = edges.where(F.col("src") != F.col("dst"))
    nodes = _nodes(edges).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("airport", F.lit(0.0).alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    weighted = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    selfs = nodes.select(F.col("airport").alias("src"), F.col("airport").alias("dst"), F.lit(0.0).alias("p"))
    share = weighted.unionByName(selfs).checkpoint()

    def step(x: DataFrame) -> DataFrame:
        inflow = share.join(x.withColumnRenamed("airport", "src"), "src")
        return inflow.groupBy(F.col("dst").alias("airport")).agg(
            (F.lit(damping) * F.sum(F.col("p") * F.col("x")) + F.lit(1.0 / n)).alias("x")
        )

    x = nodes.select("airport", F.lit(1.0 / n).alias("x"))
    prev = None
    done = 0
    while done < max_iter:
        for _ in range(rounds_per_checkpoint):
            x = step(x)
        x = x.checkpoint()
        done += rounds_per_checkpoint
        if prev is not None:
            total, change = (
                x.join(prev.withColumnRenamed("x", "old"), "airport")
                .agg(F.sum("x"), F.sum(F.abs(F.col("x") - F.col("old"))))
                .first()
            )
            if change < tol * total:
                break
        prev = x
    else:
        raise RuntimeError(f"ranks still changed after {max_iter} rounds")
    total = x.agg(F.sum("x")).first()[0]
    return x.select("airport", (F.col("x") / F.lit(total)).alias("rank"))


def _undirected(edges: DataFrame) -> DataFrame:
    links = edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    return links.union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(edges: DataFrame, max_iter: int = 1000) -> DataFrame:
    """Weakly connected components by minimum-label propagation.

    Every airport starts with its own code as label and repeatedly takes the
    smallest label among itself and its neighbours, and then the label of
    its label (pointer jumping), until no label changes.  Returns
    ``airport, component, component_size``; the component is its smallest
    airport code in byte order.
    """
    links = _undirected(edges).checkpoint()
    labels = _nodes(edges).select("airport", F.col("airport").alias("label")).checkpoint()
    for _ in range(max_iter):
        offered = links.join(labels.withColumnRenamed("airport", "src"), "src").select(
            F.col("dst").alias("airport"), "label"
        )
        spread = labels.union(offered).groupBy("airport").agg(F.min("label").alias("label"))
        parent = spread.select(F.col("airport").alias("p_airport"), F.col("label").alias("p_label"))
        jumped = (
            spread.join(parent, spread["label"] == parent["p_airport"], "left")
            .select("airport", F.least("label", F.coalesce("p_label", "label")).alias("label"))
            .checkpoint()
        )
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "airport").where(
            F.col("label") != F.col("old")
        ).count()
        labels = jumped
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components still changed after {max_iter} rounds")
    sizes = labels.groupBy(F.col("label")).agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("airport", F.col("label").alias("component"), "component_size")


def busiest_origin(edges: DataFrame) -> str | None:
    """The origin with the most flights; ties go to the smallest code."""
    top = edges.groupBy("src").agg(F.sum("w").alias("n")).orderBy(F.desc("n"), F.asc("src")).first()
    return None if top is None else top["src"]


def hop_distance(edges: DataFrame, source: str, max_iter: int = 10_000) -> DataFrame:
    """Fewest directed edges from ``source`` to every reachable airport.

    Breadth-first search: each round joins the current frontier with the
    edges and keeps the destinations not reached before.  Returns
    ``airport, hops``.
    """
    spark = edges.sparkSession
    links = edges.select("src", "dst").distinct().checkpoint()
    reached = spark.createDataFrame([(source, 0)], "airport string, hops int")
    frontier = reached
    for k in range(1, max_iter + 1):
        nxt = (
            links.join(frontier.select(F.col("airport").alias("src")), "src")
            .select(F.col("dst").alias("airport"))
            .distinct()
            .join(reached, "airport", "left_anti")
            .select("airport", F.lit(k).alias("hops"))
            .checkpoint()
        )
        if nxt.isEmpty():
            break
        reached = reached.union(nxt).checkpoint()
        frontier = nxt
    else:
        raise RuntimeError(f"airports were still being reached after {max_iter} hops")
    return reached
