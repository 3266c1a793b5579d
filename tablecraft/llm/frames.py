"""Small DataFrame helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablecraft.session import job_dir


def stored(df: DataFrame, label: str, *by: str) -> DataFrame:
    """Write ``df`` to the shared job folder, in folders by the columns ``by``, and read it back.

    Cuts the lineage at a table that every executor can read, so a lost
    executor costs one task's rows and not the steps before the table.
    """
    spark = df.sparkSession
    path = job_dir(spark, label)
    df.write.partitionBy(*by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def ascii_lower(column):
    """Lower-case A-Z only; other letters stay as they are."""
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


#: What ``chunks_of`` yields: the place of a chunk in the flat array, and its numbers.
CHUNKS = "at long, numbers binary"
_CHUNK = 1 << 13


def chunks_of(total: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A task's array of sums as rows of ``CHUNKS``; chunks of zeros are left out."""
    flat = total.ravel().astype(np.float32 if total.dtype == np.float32 else np.float64)
    for at in range(0, len(flat), _CHUNK):
        if flat[at:at + _CHUNK].any():
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int64()), pa.array([flat[at:at + _CHUNK].tobytes()])],
                                             ["at", "numbers"])


def added(parts: DataFrame, shape: tuple[int, ...], kind: type = np.float64) -> np.ndarray:
    """Add up the arrays of all tasks, chunk by chunk on the cluster; only the sum comes to the driver."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, numbers in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[at] = totals.get(at, 0) + np.frombuffer(numbers, kind).astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.int64()),
                                          pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["at", "numbers"])

    out = np.zeros(int(np.prod(shape)))
    for at, numbers in parts.repartition("at").mapInArrow(add, CHUNKS).collect():
        out[at:at + _CHUNK] = np.frombuffer(numbers)
    return out.reshape(shape)
