"""Connected components of an edge table, by joins and partial aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscreen.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a, b): root is the smallest node reachable.

    Each round points every node to its smallest neighbour, follows those
    pointers to their ends, and contracts the edges to the ends; the number of
    nodes left at least halves each time.  A node with very many neighbours
    costs one row per task.  Every round is stored, so lost executors repeat
    one round at most.
    """
    edges = materialize(edges.select("a", "b").filter("a <> b").distinct(), "edges")
    roots = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        step = materialize(step.select("node", F.least("node", "root").alias("root")), "pointers")
        if step.isEmpty():
            break
        while True:
            up = step.select(F.col("node").alias("root"), F.col("root").alias("above"))
            step = materialize(step.join(up, "root").select("node", F.col("above").alias("root"), (F.col("above") < F.col("root")).alias("moved")), "pointers")
            if step.filter("moved").isEmpty():
                break
            step = step.drop("moved")
        step = step.drop("moved")
        if roots is None:
            roots = step
        else:
            later = step.select(F.col("node").alias("root"), F.col("root").alias("top"))
            roots = materialize(roots.join(later, "root", "left").select("node", F.coalesce("top", "root").alias("root")), "roots")
        tail, head = step.select(F.col("node").alias("a"), F.col("root").alias("ra")), step.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        contracted = edges.join(tail, "a").join(head, "b").select(F.col("ra").alias("a"), F.col("rb").alias("b"))
        edges = materialize(contracted.filter("a <> b").distinct(), "edges")
        if edges.isEmpty():
            break
    return roots if roots is not None else step.select("node", "root")
