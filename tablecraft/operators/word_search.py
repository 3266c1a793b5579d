"""Exact nearest texts by their words, through an inverted index.

A text is the count of its words in a fixed number of slots, scaled to length 1. Texts are
near if they share much of their words; texts that share none are all equally far.
So only texts that share a word with a query need to be measured, and most of them not either:

1. Each query first meets the texts that hold its rarest word. The k-th distance found
   bounds the answer.
2. A text with none of a query's rarest words can share only the rest of it. If that is too
   little to get within the bound, the other words need no search. The remaining few do.

The texts of a frequent word are split into blocks, and so are its queries, so no
task depends on how frequent a word is. Equal texts are measured once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.session import job_dir, ship_package

SLOTS = 1024
BLOCK_ROWS = 2048
DIGITS = 6
WORDS = r"[\p{L}\p{Nd}]+"
_FOUND = "query long, id long, distance double"


def word_slots(text, slots: int = SLOTS) -> Column:
    """The slot of each word of a text, repeats included, in ascending order; NULL gives none.

    Words are runs of letters and decimal digits in lower case. A word's slot is
    the number in the first 8 hex digits of its MD5, modulo ``slots``.
    """
    text = F.col(text) if isinstance(text, str) else text
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORDS), 0)
    slot = lambda word: (F.conv(F.substring(F.md5(word), 1, 8), 16, 10).cast("long") % slots).cast("int")
    return F.array_sort(F.transform(words, slot))


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = job_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _counts(words: pa.ChunkedArray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each text has each of ``slots``, and the length of its whole count vector.

    The words of a text are in ascending order, so equal ones are neighbours and need no sorting.
    """
    words = words.combine_chunks()
    rows, slot = np.repeat(np.arange(len(words)), words.value_lengths().to_numpy()), words.flatten().to_numpy()
    starts = np.flatnonzero(np.diff(rows, prepend=-1) | np.diff(slot, prepend=-1))
    rows, slot, times = rows[starts], slot[starts], np.diff(starts, append=len(rows))
    lengths = np.sqrt(np.bincount(rows, times.astype(float) ** 2, len(words)))
    at = np.minimum(np.searchsorted(slots, slot), len(slots) - 1)
    known = slots[at] == slot
    counts = np.zeros((len(words), len(slots)))
    counts[rows[known], at[known]] = times[known]
    return counts, lengths


def _search(queries: DataFrame, postings: DataFrame, first: pa.Table, k: int) -> DataFrame:
    """Measure queries against the texts of the slots that they name: query, id, distance; up to k a query and block.

    ``first`` holds the texts with the smallest ids. They are measured with every query, for they come next
    once no text with a shared word is left.
    """
    sizes = postings.groupBy("slot").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("text_blocks"))
    asked = queries.groupBy("slot").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("query_blocks"))
    # One row a slot is little to send everywhere. Spark would send the postings, judging them by their stored texts.
    sizes = F.broadcast(asked.join(sizes, "slot", "left").fillna(1, ["text_blocks"]))
    block = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    texts = postings.join(sizes, "slot").withColumn("text_block", block("text", "text_blocks")).withColumn("query_block", every("query_blocks"))
    queries = queries.join(sizes, "slot").withColumn("query_block", block("query", "query_blocks")).withColumn("text_block", every("text_blocks"))

    def compare(asked: pa.Table, texts: pa.Table) -> pa.Table:
        if not len(asked):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names=["query", "id", "distance"])
        texts = pa.concat_tables([texts.select(["words", "ids"]), first.cast(texts.select(["words", "ids"]).schema)])
        slots = np.unique(asked["words"].combine_chunks().flatten().to_numpy())
        (left, left_length), (right, right_length) = _counts(asked["words"], slots), _counts(texts["words"], slots)
        cosine = (left @ right.T) / (left_length[:, None] * right_length)
        distance = np.round(np.sqrt(np.maximum(0, 2 - 2 * cosine)), DIGITS)
        ids = texts["ids"].to_pylist()
        least, found = np.array([i[0] for i in ids]), []
        for query, row in zip(asked["query"].to_pylist(), distance):
            bound = np.partition(row, min(k, len(row)) - 1)[min(k, len(row)) - 1]
            near = np.flatnonzero(row <= bound)
            near = near[np.lexsort((least[near], row[near]))[:2 * k]]  # a text can be there twice, by ``first``
            best = sorted({(row[n], i) for n in near for i in ids[n]})[:k]
            found.extend((query, i, d) for d, i in best)
        return pa.table([pa.array(x) for x in zip(*found)], names=["query", "id", "distance"])

    keys = ["slot", "text_block", "query_block"]
    return queries.select(*keys, "query", "words").groupBy(*keys).cogroup(
        texts.select(*keys, "words", "ids").groupBy(*keys)).applyInArrow(compare, _FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy("distance", "id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest_by_words(queries: DataFrame, texts: DataFrame, k: int = 3, slots: int = SLOTS) -> DataFrame:
    """The ``k`` nearest texts of each query: request_id, rank, id, distance.

    ``queries`` has the columns request_id and text, ``texts`` has id and text. Distances are those between
    the scaled count vectors (see ``word_slots``), rounded to 6 digits; equal ones rank by smaller id. Texts without words,
    and NULL ids, find nothing and are never found. The result is exact.
    """
    spark = queries.sparkSession
    ship_package(spark)
    sized = lambda df, key: df.select(F.col(key).cast("long").alias(key), word_slots("text", slots).alias("words")).filter(
        F.col(key).isNotNull() & (F.size("words") > 0))
    asked = _stored(sized(queries, "request_id").distinct(), "word-queries")
    distinct_queries = _stored(asked.groupBy("words").agg(F.min("request_id").alias("query")), "distinct-queries")
    # Of equal texts only the k smallest ids can be among the nearest; a partial result a task keeps that many.
    order = Window.partitionBy("words").orderBy("id")
    corpus = _stored(sized(texts, "id").distinct().withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k)
                     .groupBy("words").agg(F.array_sort(F.collect_list("id")).alias("ids"))
                     .withColumn("text", F.monotonically_increasing_id()), "word-texts")
    first = corpus.select("words", F.explode("ids").alias("id")).orderBy("id").limit(k).select("words", F.array("id").alias("ids")).toArrow()
    if not len(first):
        return spark.createDataFrame([], "request_id long, rank int, id long, distance double")

    postings = corpus.select("text", "words", "ids", F.explode(F.array_distinct("words")).alias("slot"))
    used = corpus.select(F.explode(F.array_distinct("words")).alias("slot")).groupBy("slot").agg(F.count("*").alias("texts"))
    # Per query and slot: the squared share of the query that is left in this and more frequent slots.
    counted = distinct_queries.select("query", F.explode("words").alias("slot")).groupBy("query", "slot").agg(F.count("*").alias("times"))
    frequent_first = Window.partitionBy("query").orderBy(F.desc_nulls_first("texts"), "slot")
    terms = counted.join(used, "slot", "left").select(
        "query", "slot", "texts", F.sum(F.when(F.col("texts").isNotNull(), F.col("times") ** 2).otherwise(0)).over(
            frequent_first.rowsBetween(Window.unboundedPreceding, 0)).alias("left"),
        F.sum(F.col("times") ** 2).over(Window.partitionBy("query")).alias("whole"),
        F.row_number().over(Window.partitionBy("query").orderBy(F.asc_nulls_last("texts"), F.desc("slot"))).alias("turn"))
    terms = _stored(terms, "query-terms")

    rarest = terms.filter("turn = 1").select("query", "slot").join(distinct_queries.hint("merge"), "query")
    found = _stored(_search(rarest, postings, first, k), "nearest-by-rarest-word")
    bound = _best(found, k).groupBy("query").agg(F.max("distance").alias("bound"), F.count("*").alias("known"))
    closest = F.sqrt(2 - 2 * F.least(F.lit(1.0), F.sqrt(F.col("left") / F.col("whole"))))
    others = terms.filter("turn > 1 and texts is not null").join(bound, "query").filter(
        (closest <= F.col("bound") + 10.0 ** -DIGITS) | (F.col("known") < k)).select("query", "slot").join(distinct_queries.hint("merge"), "query")
    best = _best(found.unionByName(_search(others, postings, first, k)), k)
    return asked.join(distinct_queries, "words").join(best, "query").select("request_id", "rank", "id", "distance")
