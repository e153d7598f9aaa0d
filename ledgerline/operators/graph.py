"""Connected components of a large graph given as an edge DataFrame.

The graph is contracted until no edge is left. In each round every node picks
the first node among itself and its neighbours; all nodes with the same pick
become one node, and edges inside it disappear. Rounds alternate between two
orders: by node id, which folds a star around its smallest node at once, and by
a fresh hash, which on any graph, a long chain included, is expected to remove a
fixed share of the nodes. So the number of rounds grows with the logarithm of
the longest chain, and each round works on a smaller graph than the one before.

Every round's result is a table in the shared checkpoint folder, so a lost
executor repeats one round at most. No step gathers a component in one task: picks
are partial aggregates, and the joins that look picks up meet a unique key on
one side, so Spark's adaptive execution can split the rows of a hub node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import stored


def _order(node: str | Column, turn: int) -> Column:
    """Sort key of a node: its id on even rounds, a hash that differs per round on odd ones."""
    column = F.col(node) if isinstance(node, str) else node
    return F.struct(F.xxhash64(F.lit(turn), column) if turn % 2 else F.lit(0), column.alias("id"))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))).select(
        F.col("col.a").alias("node"), F.col("col.b").alias("other")
    )


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, label) for every node of ``edges``; label is the smallest node id of its component.

    Node ids must be comparable (strings compare by code point). Self-loops
    ``(n, n)`` add isolated nodes. Rows with a null end name no edge and are
    ignored. Chains of any length and repeated edges are fine.
    """
    left = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna()
    picks: list[DataFrame] = []
    while not picks or not left.isEmpty():
        turn = len(picks)
        first = _both_ways(left).groupBy("node").agg(F.min(_order("other", turn)).alias("first"))
        pick = stored(first.select("node", F.least("first", _order("node", turn)).getField("id").alias("pick")))
        picks.append(pick)
        moved = left.join(pick.select(F.col("node").alias("a"), F.col("pick").alias("_a")), "a")
        moved = moved.join(pick.select(F.col("node").alias("b"), F.col("pick").alias("_b")), "b")
        left = stored(moved.filter("_a != _b").select(F.col("_a").alias("a"), F.col("_b").alias("b")).distinct())
    roots = picks.pop()
    while picks:
        later = roots.select(F.col("node").alias("pick"), F.col("pick").alias("_root"))
        roots = picks.pop().join(later, "pick", "left").select("node", F.coalesce("_root", "pick").alias("pick"))
    roots = stored(roots)
    labels = roots.groupBy("pick").agg(F.min("node").alias("label"))
    return roots.join(labels, "pick").select("node", "label")
