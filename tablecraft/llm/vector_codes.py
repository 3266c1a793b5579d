"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Vectors are turned into integers first, and everything after that is integer arithmetic, so
the same vectors give the same codes on any machine and with any split into tasks.

The nearest entry is searched among Walsh-Hadamard transforms. The transform of a part that is filled up
with zeros to a power of two keeps distances, but for a factor of that power. The
squared differences are added up in order of sequency, slow changes first, where most of a difference
tends to be. An entry whose sum passes the full distance of a known entry can't be the
nearest and drops out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablecraft.llm.frames import stored, table
from tablecraft.session import ship_package

SCALE = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Vectors that are searched at a time, and coefficients that are added up for all entries before the first drop out.
BATCH_ROWS, FIRST = 2048, 4
_LIMIT = 1 << 62


def _hadamard(x: np.ndarray) -> np.ndarray:
    n, width, step = *x.shape, 1
    while step < width:
        pairs = x.reshape(n, -1, 2, step)
        x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(n, width)
        step *= 2
    return x


def _power(width: int) -> int:
    return 1 << max(0, width - 1).bit_length()


@lru_cache
def _by_sequency(width: int) -> np.ndarray:
    """Coefficients by the number of sign changes in their row of the transform."""
    return np.argsort((np.diff(_hadamard(np.eye(width, dtype=np.int64)), axis=1) != 0).sum(axis=1))


def transformed(parts: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row, filled up with zeros to a power of two, in order of sequency."""
    width = _power(parts.shape[1])
    filled = np.zeros((len(parts), width), np.int64)
    filled[:, :parts.shape[1]] = parts
    return _hadamard(filled)[:, _by_sequency(width)]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` its nearest entry (the first of equal ones), and the squared distance."""
    rows, book = transformed(parts), transformed(entries)
    width, first = rows.shape[1], min(FIRST, rows.shape[1])
    sums = np.zeros((len(rows), len(book)), np.int64)
    for i in range(first):
        differ = rows[:, i, None] - book[:, i]
        sums += differ * differ
    known = rows - book[sums.argmin(axis=1)]
    bound = (known * known).sum(axis=1)
    row, entry = np.nonzero(sums <= bound[:, None])
    sums = sums[row, entry]
    for i in range(first, width):
        differ = rows[row, i] - book[entry, i]
        sums += differ * differ
        if i % FIRST == FIRST - 1:
            stay = sums <= bound[row]
            row, entry, sums = row[stay], entry[stay], sums[stay]
    best = np.minimum.reduceat(sums, np.flatnonzero(np.diff(row, prepend=-1))) if len(row) else sums
    _, at = np.unique(np.where(sums == best[row], row, len(rows)), return_index=True)
    return entry[at[:len(rows)]], best // width


def _batches(column: pa.Array, parts: int) -> Iterator[np.ndarray]:
    """The vectors of a column, some at a time, as numbers by vector, part and place."""
    for at in range(0, len(column), BATCH_ROWS):
        some = column.slice(at, BATCH_ROWS)
        yield some.flatten().to_numpy().reshape(len(some), parts, -1)


def _refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean, rounded down, of the parts that are nearest to it; unused entries stay."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)  # the last place counts the parts
        for batch in batches:
            for some in _batches(batch.column(0), parts):
                for p in range(parts):
                    entry, _ = nearest_entries(some[:, p], books[p])
                    order = np.argsort(entry, kind="stable")
                    used, starts = np.unique(entry[order], return_index=True)
                    counted = np.concatenate([some[order, p], np.ones((len(some), 1), np.int64)], axis=1)
                    totals[p, used] += np.add.reduceat(counted, starts)
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals.ravel()[at])], ["at", "total"])

    totals = np.zeros((parts, entries, width + 1), np.int64)
    for at, total in vectors.select("v").mapInArrow(add, "at long, total long").groupBy("at").agg(F.sum("total")).collect():
        totals.flat[at] = total
    counts = totals[:, :, -1:]
    return np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), books)


def with_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
               parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The codes of all vectors, and the codebooks (integers by part, entry and place).

    Returned columns: vec_id, label, code (two hex digits for each part) and error, the squared distance
    between the vector's integers and the entries that its code names. A component x counts as
    floor(1024 * x). Codebooks begin as the parts of the vectors with the smallest ids (of repeated ids the smallest vector
    first; all vectors, if there are fewer than ``entries``) and are refined ``rounds`` times over all vectors.

    Vectors that are NULL or hold NULL or non-finite components are left out; repeated rows stay. A table
    without vectors gives no rows and empty codebooks. Vectors of different lengths, lengths that can't be cut into
    ``parts``, and components too large for exact 64-bit distances raise a ValueError.
    """
    if not 0 < entries <= 256:
        raise ValueError(f"two hex digits name up to 256 entries, not {entries}")
    ship_package(vectors.sparkSession)
    finite = F.expr("v is not null and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    whole = stored(vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("v"))
                   .filter(finite).withColumn("v", F.expr(f"transform(v, x -> floor({SCALE} * x))")), "integer-vectors")
    least, most, largest = whole.agg(F.min(F.size("v")), F.max(F.size("v")),
                                     F.max(F.expr("array_max(transform(v, x -> abs(double(x))))"))).first()
    if least != most or (most or 0) % parts:
        raise ValueError(f"vectors must have one length that can be cut into {parts} parts, not {least} to {most}")
    if (2 * (largest or 0) * _power((most or 0) // parts)) ** 2 > _LIMIT:
        raise ValueError(f"components up to {largest / SCALE} are too large for exact distances")
    first = [r.v for r in whole.orderBy("vec_id", "v").limit(entries).collect()]
    books = np.array(first, np.int64).reshape(len(first), parts, (most or 0) // parts).swapaxes(0, 1)
    for _ in range(rounds if first else 0):
        books = _refined(whole, books)

    @F.arrow_udf("code string, error long")
    def codes(column: pa.Array) -> pa.Array:
        found = [([], np.empty(0, np.int64))]
        for some in _batches(column, parts):
            entry, error = zip(*(nearest_entries(some[:, p], books[p]) for p in range(parts)))
            found.append(([row.tobytes().hex() for row in np.stack(entry, axis=1).astype(np.uint8)], sum(error)))
        return pa.StructArray.from_arrays([pa.array([c for code, _ in found for c in code], pa.string()),
                                           pa.array(np.concatenate([error for _, error in found]))], ["code", "error"])

    return whole.withColumn("coded", codes("v")).select("vec_id", "label", "coded.*"), books


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error summed over its label and a digest of the codebooks."""
    coded, books = with_codes(table(spark, tables_dir, "embeddings"))
    coded = stored(coded, "codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
