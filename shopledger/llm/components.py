"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for edges ``(a, b)`` of longs.

    Every node takes the smallest root among its neighbours and then that root's own root,
    until nothing changes; the second step halves long chains. Each pass is checkpointed.
    """
    # Not a union, which would compute the edges twice.
    both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))) \
        .distinct().checkpoint()
    roots = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("root")).withColumnRenamed("a", "node").checkpoint()
    while True:
        near = (both.join(roots.withColumnRenamed("node", "b"), "b")
                .groupBy("a").agg(F.min("root").alias("near")).withColumnRenamed("a", "node"))
        closer = roots.join(near, "node").select("node", F.col("root").alias("old"),
                                                 F.least("root", "near").alias("root"))
        parent = closer.select(F.col("node").alias("root"), F.col("root").alias("parent"))
        new = closer.join(parent, "root").select("node", "old", F.col("parent").alias("root")).checkpoint()
        roots = new.select("node", "root")
        if new.where("old <> root").isEmpty():
            return roots
