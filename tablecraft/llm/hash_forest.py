"""Approximate nearest neighbours by a hash-prefix forest.

Each tree gives every vector a long string of bits (the sides of random planes
that it lies on) and keeps the strings as a sorted array. Vectors that share a
prefix with a query are one range of the array. A query descends in every
tree to its longest match, then all trees ascend together, one bit at a time,
until the ranges hold enough different candidates. These are measured exactly.

Vectors are dealt at random to shards of bounded size, each with its own forest, and
queries to blocks; a task holds one shard and one block. Equal vectors,
however many, are so spread over all shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tablecraft.llm.frames import table
from tablecraft.session import ship_package

TREES = 48
STRING_BITS = 32
#: Part of a shard that the trees gather for a query before they stop ascending. Vectors without
#: any clusters need half to reach a recall of 0.9; clustered ones need far less.
CANDIDATES = 0.5
SHARD_ROWS = 8192


class Forest:
    """Sorted hash strings of one shard's vectors."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 11):
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees * STRING_BITS))
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=0, kind="stable").T
        self.sorted = [strings[order, t] for t, order in enumerate(self.order)]

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors @ self.planes > 0).reshape(len(vectors), -1, STRING_BITS)
        return np.packbits(bits, axis=2).view(">u4")[:, :, 0].astype(np.uint64)

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """For each query, the rows of the longest common prefixes, ``wanted`` or more if there are so many."""
        strings, size = self.strings(queries), len(self.order[0])
        lows, highs = [], []
        for level in range(STRING_BITS + 1):  # ranges by prefix length, for all queries at once
            rest = np.uint64((1 << STRING_BITS - level) - 1)
            lows.append(np.stack([np.searchsorted(s, strings[:, t] & ~rest) for t, s in enumerate(self.sorted)], axis=1))
            highs.append(np.stack([np.searchsorted(s, strings[:, t] | rest, "right") for t, s in enumerate(self.sorted)], axis=1))
            if (highs[-1] - lows[-1]).sum(axis=1).max() < wanted:
                break
        for q in range(len(queries)):
            for level in range(len(lows) - 1, -1, -1):
                if (highs[level][q] - lows[level][q]).sum() < min(wanted, size) and level:
                    continue
                found = np.zeros(size, bool)
                for t, order in enumerate(self.order):
                    found[order[lows[level][q, t]:highs[level][q, t]]] = True
                if np.count_nonzero(found) >= wanted or not level:
                    yield np.flatnonzero(found)
                    break


def usable(vector: str) -> Column:
    """Not NULL, not zero, and every component a finite number."""
    return F.expr(f"{vector} is not null and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
                  f"and exists({vector}, x -> x != 0)")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            trees: int = TREES, candidates: float = CANDIDATES) -> DataFrame:
    """The ``k`` nearest rows found for each query by cosine: query_id, rank, vec_id, score.

    Ties go to the smaller id; a query never finds rows with its own id. Vectors that are NULL
    or zero, or hold a NULL or non-finite component, take no part, nor do rows without an id.
    Queries meet only vectors of their own length. Scores are cosines in double precision of
    the vectors as given. Repeated rows are found as often as they are there; a query id is
    searched once, with its smallest vector.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")) \
        .filter(F.col("id").isNotNull() & usable("v"))
    base, asked = rows(vectors), rows(queries).groupBy("id").agg(F.min("v").alias("v"))
    shards = max(1, -(-base.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // SHARD_ROWS))
    part = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = F.pmod(F.xxhash64("id", "v"), F.lit(shards)).cast("int")
    base = base.select(F.size("v").alias("length"), deal.alias("shard"), every(blocks).alias("block"), "id", "v")
    asked = asked.select(F.size("v").alias("length"), part(blocks, 1).alias("block"), every(shards).alias("shard"), "id", "v")

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        if not len(shard) or not len(block):
            return schema.empty_table()
        unpack = lambda t: (t["id"].to_numpy(), t["v"].combine_chunks().flatten().to_numpy().reshape(len(t), -1))
        (ids, points), (names, asks) = unpack(shard), unpack(block)
        sizes = np.sqrt(np.einsum("ij,ij->i", points, points))
        forest, found = Forest(points / sizes[:, None], trees), []
        wanted = min(len(ids), max(int(np.ceil(candidates * len(ids))), 8 * k))
        for name, ask, near in zip(names, asks, forest.candidates(asks, wanted)):
            near = near[ids[near] != name]
            score = np.einsum("ij,j->i", points[near], ask) / (sizes[near] * np.sqrt(np.einsum("i,i->", ask, ask)))
            if len(near) > k:
                least = np.partition(score, -k)[-k]
                near, score = near[score >= least], score[score >= least]
            best = np.lexsort((ids[near], -score))[:k]
            found.append((np.full(len(best), name), ids[near][best], score[best]))
        return pa.Table.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], schema=schema)

    keys = ["length", "shard", "block"]
    found = base.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.filter("vec_id % 50 = 0"))
