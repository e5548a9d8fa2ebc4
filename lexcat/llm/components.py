"""Connected components of a graph whose nodes are integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexcat.session import checkpoint_dir


def _to_roots(parents: DataFrame) -> DataFrame:
    """Let every node of `parents(node, component)` name the root of its tree.

    Each round doubles the distance that a node looks ahead.
    """
    while True:
        above = parents.select(F.col("node").alias("via"), F.col("component").alias("next"))
        step = parents.join(above.hint("merge"), F.col("component") == F.col("via")).select("node", "component", "next").checkpoint()
        parents = step.select("node", F.col("next").alias("component"))
        if step.filter("component != next").isEmpty():
            return parents


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of `edges(a, b)` can reach.

    Every node first names the smallest among itself and its neighbours.  The
    trees that this forms shrink to their roots, edges inside a tree go, and
    the rest is done again between the roots, so that a dense group's many
    edges are read once.  Each step is a checkpoint in the shared folder.
    Tables of nodes and edges are joined in sorted parts and never broadcast.
    Returns (node, component), one row per node; nodes without an edge to
    another node are absent, and an empty graph gives an empty table.
    """
    checkpoint_dir(edges.sparkSession)
    found = None
    rest = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct().checkpoint()
    while found is None or not rest.isEmpty():
        both = rest.unionByName(rest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("smallest"))
        roots = _to_roots(nearest.select("node", F.least("node", "smallest").alias("component")).checkpoint())
        above = roots.select(F.col("node").alias("via"), F.col("component").alias("root"))
        if found is None:
            found = roots
        else:
            found = found.join(above.hint("merge"), F.col("component") == F.col("via"), "left").select(
                "node", F.coalesce("root", "component").alias("component")
            ).checkpoint()
        ends = rest.join(above.hint("merge"), F.col("a") == F.col("via")).select(F.col("root").alias("a"), "b")
        ends = ends.join(above.hint("merge"), F.col("b") == F.col("via")).select("a", F.col("root").alias("b"))
        rest = ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct().checkpoint()
    return found
