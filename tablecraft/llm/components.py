"""Connected components of a large graph, by alternating stars.

Each round ties every node to the smallest node that it can see: first its
larger neighbours, then its smaller ones (Kiveris et al., "Connected
Components in MapReduce and Beyond"). The edges shrink to one star for each
component in about log(diameter) rounds. All steps are joins and partial
aggregates, so a node of any degree is no task of its own, and each round
is written to the shared job folder. The joins are sorted: broadcast tables
of nodes would grow with the graph, in the memory of the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tablecraft.llm.frames import stored


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` has the node columns a and b. Returns (node, root) for each node that isn't
    its component's smallest; nodes without links and roots have no row."""
    edges = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "edges")
    mark = _mark(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.filter("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # A node that sees nothing smaller ties its neighbours to itself; all edges point down from here.
        down = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(down.hint("merge"), "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                             F.col("least").alias("b")).distinct()
        edges = stored(small.unionByName(down.select("a", F.col("least").alias("b"))).distinct(), "edges")
        last, mark = mark, _mark(edges)
        if mark == last:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
