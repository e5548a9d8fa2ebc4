"""Graph jobs over the cross-reference edges: components, PageRank, chains.

All three iterate joins of an edge table with a per-node table until a fixed
point.  Lineage is cut with `checkpoint()` (reliable storage in the
session's checkpoint folder) every few rounds, so a lost executor recomputes
at most those rounds, and the plans stay small.  Hub nodes (one law cited by
a tenth of all edges) are handled by adaptive skew-join splitting and by the
map-side partial aggregation of every `groupBy`.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexcat.session import checkpoint_dir

# Rounds between lineage cuts in iterative jobs.
CHECKPOINT_EVERY = 4
DAMPING = 0.85


def _cut(df: DataFrame, round_no: int) -> DataFrame:
    if round_no % CHECKPOINT_EVERY == 0:
        return df.checkpoint(eager=True)
    return df


def node_order(c: Column) -> Column:
    """Nodes order by length, then by string (numeric order for digit ids)."""
    return F.struct(F.length(c).alias("len"), c.alias("id"))


def _filled(c: Column) -> Column:
    return c.isNotNull() & (c != "")


# ------------------------------------------------------------ components

def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    `nodes(item_id)` and `edges(src, dst)` (undirected).  Each round every
    node takes the smallest label among itself and its neighbours, then
    jumps to the label of its label; rounds stop when no label changes.
    Returns (item_id, component_id, size).
    """
    checkpoint_dir(nodes.sparkSession)
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = und.filter(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    labels = nodes.select("item_id").distinct().select(
        F.col("item_id"), node_order(F.col("item_id")).alias("label")
    ).checkpoint(eager=True)
    while True:
        offers = und.join(labels.withColumnRenamed("item_id", "src"), "src").select(
            F.col("dst").alias("item_id"), "label"
        )
        best = labels.unionByName(offers).groupBy("item_id").agg(F.min("label").alias("label"))
        # Pointer jumping: adopt the label of the node named by the label.
        hop = best.alias("b").join(
            best.select(F.col("item_id").alias("_via"), F.col("label").alias("_via_label")),
            F.col("b.label.id") == F.col("_via"),
            "left",
        )
        new = hop.select(
            "item_id",
            F.least(F.col("label"), F.coalesce(F.col("_via_label"), F.col("label"))).alias("label"),
        )
        new = new.checkpoint(eager=True)
        old = labels.withColumnRenamed("label", "_old")
        changed = new.join(old, "item_id").filter(F.col("label") != F.col("_old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("item_id", F.col("label.id").alias("component_id"), "size")


def relation_components(info: DataFrame, relations: DataFrame) -> DataFrame:
    """Connected components of published laws and the documents they cite."""
    rel = relations.filter(_filled(F.col("item_id")) | _filled(F.col("relation_item_id")))
    nodes = (
        info.select("item_id")
        .unionByName(rel.select("item_id"))
        .unionByName(rel.select(F.col("relation_item_id").alias("item_id")))
        .filter(_filled(F.col("item_id")))
    )
    edges = rel.filter(_filled(F.col("item_id")) & _filled(F.col("relation_item_id"))).select(
        F.col("item_id").alias("src"), F.col("relation_item_id").alias("dst")
    )
    return connected_components(nodes, edges)


# ------------------------------------------------------------ PageRank

def pagerank(edges: DataFrame, damping: float = DAMPING, tol: float = 1e-9) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread over all nodes.

    `edges(src, dst)` distinct, no self loops.  Power iteration until the
    largest relative change of any rank is below `tol`, which leaves a relative
    error far below 1e-6 however small the ranks are.  Ranks and edges are joined in
    sorted parts: a broadcast would send them through the driver in every round.
    Returns (item_id, rank).
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    e = edges.checkpoint(eager=True)
    nodes = e.select(F.col("src").alias("item_id")).unionByName(e.select(F.col("dst").alias("item_id"))).distinct()
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "item_id string, rank double")
    ranks = nodes.join(outdeg.withColumnRenamed("src", "item_id").hint("merge"), "item_id", "left").select(
        "item_id", F.coalesce(F.col("outdeg"), F.lit(0)).alias("outdeg"), F.lit(1.0 / n).alias("rank")
    ).checkpoint(eager=True)
    while True:
        dangling = ranks.filter(F.col("outdeg") == 0).agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("_d"))
        contrib = (
            e.join(ranks.filter(F.col("outdeg") > 0).select(F.col("item_id").alias("src"), "rank", "outdeg").hint("merge"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") / F.col("outdeg")).alias("_in"))
        )
        new = (
            ranks.select("item_id", "outdeg", F.col("rank").alias("_old"))
            .join(contrib.withColumnRenamed("dst", "item_id").hint("merge"), "item_id", "left")
            .crossJoin(F.broadcast(dangling))
            .select(
                "item_id", "outdeg", "_old",
                (
                    (1 - damping) / n
                    + damping * (F.coalesce(F.col("_in"), F.lit(0.0)) + F.col("_d") / n)
                ).alias("rank"),
            )
            .checkpoint(eager=True)
        )
        delta = new.agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("_old"))).first()[0]
        ranks = new.drop("_old")
        if delta is None or delta < tol:
            break
    return ranks.select("item_id", "rank")


def citation_rank(relations: DataFrame) -> DataFrame:
    edges = (
        relations.filter(_filled(F.col("item_id")) & _filled(F.col("relation_item_id")))
        .filter(F.col("item_id") != F.col("relation_item_id"))
        .select(F.col("item_id").alias("src"), F.col("relation_item_id").alias("dst"))
        .distinct()
    )
    return pagerank(edges)


# ------------------------------------------------------------ replacement chains

def replacement_chains(edges: DataFrame) -> DataFrame:
    """For each node, the terminal nodes (no outgoing edge) reachable from it
    in one or more steps, with the shortest number of hops.

    Breadth-first from every node at once: each round extends the paths of
    the last round by one edge and keeps only (start, node) pairs not seen
    before, so cycles end the search and the first visit is the shortest.
    """
    checkpoint_dir(edges.sparkSession)
    e = edges.select("src", "dst").distinct().checkpoint(eager=True)
    visited = e.select(F.col("src").alias("start"), F.col("dst").alias("node"), F.lit(1).alias("hops"))
    visited = visited.checkpoint(eager=True)
    frontier = visited
    for round_no in count(2):
        step = frontier.join(e.withColumnRenamed("src", "node"), "node").select(
            "start", F.col("dst").alias("node"), F.lit(round_no).alias("hops")
        ).distinct()
        fresh = step.join(visited, ["start", "node"], "left_anti").checkpoint(eager=True)
        if fresh.limit(1).count() == 0:
            break
        visited = visited.unionByName(fresh)
        visited = _cut(visited, round_no)
        frontier = fresh
    sinks = e.select(F.col("dst").alias("node")).distinct().join(
        e.select(F.col("src").alias("node")).distinct(), "node", "left_anti"
    )
    return visited.join(sinks, "node", "left_semi").select(
        F.col("start").alias("item_id"), F.col("node").alias("current_id"), F.col("hops").cast("int")
    )
