"""Near-duplicate vectors: links by cosine, and one representative of each linked group.

Spherical k-means puts every vector into the cell of the centre with the largest cosine.
Vectors are compared within cells, in blocks of bounded size, as matrix products.

Two linked vectors can lie in different cells. Then both are close to the plane that
halves the way between the two centres: their distances to it add up to at most the
distance that linked vectors can have. One of them is therefore within half of it.
Such vectors also visit the other's cell, so that no link is lost.

Equal vectors are one node with a count, and a task returns the number of links of each
node and a spanning tree of them, so large groups of copies never become pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablecraft.llm.components import connected_components
from tablecraft.llm.frames import stored, table
from tablecraft.llm.hash_forest import usable
from tablecraft.session import ship_package

MIN_COSINE = 0.98
STEPS = 5
BLOCK_ROWS = 2048
#: Products this close to the least cosine are measured again, one pair at a time.
_CLOSE = 1e-9


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def cell_centres(nodes: DataFrame, count: int, steps: int = STEPS) -> np.ndarray:
    """Centres of unit length from spherical k-means over all vectors, the root of their number.

    The root balances the search for a cell with the work inside it, and bounds what each task is sent.
    """
    scaled = nodes.withColumn("most", F.expr("array_max(transform(v, x -> abs(x)))")).select(F.expr("transform(v, x -> x / most)").alias("v"))
    model = KMeans(k=max(2, math.isqrt(count)), distanceMeasure="cosine", initMode="random", maxIter=steps, seed=7,
                   featuresCol="v").fit(scaled.select(array_to_vector("v").alias("v")))
    return _unit(np.array(model.clusterCenters()))


def _with_cells(nodes: DataFrame, centres: np.ndarray, min_cosine: float) -> DataFrame:
    """Add each vector's cell, and the other cells that it has to visit."""
    reach = math.sqrt(max(0.0, 2 - 2 * min_cosine)) / 2 + 1e-6
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))

    @F.arrow_udf("cell int, visits array<int>")
    def cells(vectors: pa.Array) -> pa.Array:
        own, visits, ends = [], [], [0]
        for at in range(0, len(vectors), BLOCK_ROWS):
            part = vectors.slice(at, BLOCK_ROWS)
            near = _unit(part.flatten().to_numpy().reshape(len(part), -1)) @ centres.T
            cell = near.argmax(axis=1)
            close = near.max(axis=1)[:, None] - near <= reach * apart[cell]
            close[np.arange(len(part)), cell] = False
            own.append(cell)
            visits.append(np.nonzero(close)[1])
            ends.extend(ends[-1] + close.sum(axis=1).cumsum())
        join = lambda parts: pa.array(np.concatenate([*parts, np.empty(0, np.int32)]).astype(np.int32))
        return pa.StructArray.from_arrays([join(own), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), join(visits))],
                                          ["cell", "visits"])

    return nodes.withColumn("place", cells("v")).select("*", "place.*").drop("place")


def spanning_roots(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows and columns of a matrix of links, a row that stands for their linked group; -1 without links."""
    rows, columns = np.full(links.shape[0], -1), np.full(links.shape[1], -1)
    for start in np.flatnonzero(links.any(axis=1)):
        front = np.array([start]) if rows[start] < 0 else np.empty(0, int)
        while len(front):
            rows[front] = start
            reached = np.flatnonzero(links[front].any(axis=0) & (columns < 0))
            columns[reached] = start
            front = np.flatnonzero(links[:, reached].any(axis=1) & (rows < 0))
    return rows, columns


def _links_between(asked: pa.Table, base: pa.Table, min_cosine: float) -> np.ndarray:
    """Which rows of ``asked`` are linked with which of ``base``, all of one cell; each pair in one cell only."""
    unpack = lambda t: _unit(t["v"].combine_chunks().flatten().to_numpy().reshape(len(t), -1))
    left, right = unpack(asked), unpack(base)
    cosines = left @ right.T
    for i, j in zip(*np.nonzero(np.abs(cosines - min_cosine) < _CLOSE)):
        cosines[i, j] = np.einsum("i,i->", left[i], right[j])
    links = cosines >= min_cosine
    links &= asked["node"].to_numpy()[:, None] != base["node"].to_numpy()
    # Where both visit the other's cell, the pair counts in the cell with the larger number.
    homes, which = np.unique(asked["cell"].to_numpy(), return_inverse=True)
    visits = base["visits"].combine_chunks()
    rows, cells = np.repeat(np.arange(len(base)), visits.value_lengths().to_numpy()), visits.flatten().to_numpy()
    at = np.minimum(np.searchsorted(homes, cells), len(homes) - 1)
    elsewhere = (homes[at] == cells) & (cells > base["at"][0].as_py())
    both = np.zeros((len(homes), len(base)), bool)
    both[at[elsewhere], rows[elsewhere]] = True
    return links & ~both[which]


def _links_in_cells(nodes: DataFrame, min_cosine: float) -> DataFrame:
    """node, links and root: parts of each node's number of links, and edges that connect what is linked."""
    group = ["label", "length", "at"]
    home = nodes.withColumn("at", F.col("cell"))
    asked = home.withColumn("at", F.explode(F.concat(F.array("cell"), "visits"))).drop("visits")
    blocks = lambda df, name: df.groupBy(*group).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))
    sizes = blocks(home, "home_blocks").join(blocks(asked, "asked_blocks"), group)
    block = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    home = home.join(sizes, group).withColumns({"home_block": block("home_blocks")}).withColumn("asked_block", every("asked_blocks"))
    asked = asked.join(sizes, group).withColumns({"asked_block": block("asked_blocks")}).withColumn("home_block", every("home_blocks"))

    def compare(base: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["node", "links", "root"]
        if not len(base) or not len(asked):
            return pa.table([pa.array([], pa.int64())] * 3, names=names)
        links = _links_between(asked, base, min_cosine)
        guests = asked["cell"].to_numpy() != base["at"][0].as_py()  # others meet each other in both roles
        rows, columns = spanning_roots(links)
        asked_nodes, base_nodes = asked["node"].to_numpy(), base["node"].to_numpy()
        found = [np.concatenate(x) for x in (
            (asked_nodes, base_nodes), (links @ base["copies"].to_numpy(), (asked["copies"].to_numpy() * guests) @ links),
            (asked_nodes[rows], asked_nodes[columns]))]
        linked = np.concatenate([rows, columns]) >= 0
        return pa.table([pa.array(x[linked].astype(np.int64)) for x in found], names=names)

    keys = [*group, "home_block", "asked_block"]
    columns = [*keys, "node", "copies", "v", "cell"]
    return home.select(*columns, "visits").groupBy(*keys).cogroup(asked.select(*columns).toDF(*columns).groupBy(*keys)).applyInArrow(
        compare, "node long, links long, root long")


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row for each vector: vec_id, n_links, component_id, kept.

    Two vectors are linked if their labels are equal and not NULL, their lengths are equal and their cosine is at
    least ``min_cosine`` (above 0) in double precision. ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id that links can reach, the row's own included, and ``kept`` marks the row with that id. Vectors that are NULL, empty
    or zero, or hold a NULL or non-finite component, link with nothing, nor do rows without a label. Repeated rows
    count as rows of their own; a NULL id is never a group's smallest, unless there is no other.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError(f"the least cosine must be above 0 and at most 1, not {min_cosine}")
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("v"))
    takes_part = F.coalesce(F.col("label").isNotNull() & usable("v"), F.lit(False))
    nodes = stored(rows.filter(takes_part).groupBy("label", "v").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
                   .withColumns({"node": F.monotonically_increasing_id(), "length": F.size("v")}), "vectors")
    count, width = nodes.agg(F.count("*"), F.max("length")).first()
    alone = rows.filter(~takes_part).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if count:
        filled = nodes.withColumn("v", F.concat("v", F.array_repeat(F.lit(0.0), F.lit(width) - F.col("length"))))
        centres = cell_centres(filled, count) if count > 1 else np.eye(1, width)
        placed = stored(_with_cells(filled.select("node", "label", "length", "copies", "v"), centres, min_cosine), "cells")
        links = stored(_links_in_cells(placed, min_cosine), "links")
        roots = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
        grouped = nodes.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(roots, "node", "left") \
            .withColumn("root", F.coalesce("root", "node"))
        least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
        grouped = grouped.join(least, "root").select(
            "label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
        alone = alone.unionByName(rows.filter(takes_part).join(grouped, ["label", "v"]).select("vec_id", "n_links", "component_id"))
    return alone.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, group and representative of every embedding."""
    return near_duplicates(table(spark, tables_dir, "embeddings"))
