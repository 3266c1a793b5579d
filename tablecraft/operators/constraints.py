"""Table constraints as queries that return the violating rows.

File tables do not enforce keys or checks, so each rule is a query. A check
passes on NULL unless the column is required. Uniqueness and reference
checks are aggregates and joins, never pairwise comparisons, so a value held
by a third of all rows costs one grouped count, not a quadratic blow-up.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or appear on two or more rows: ``key_value, copies``."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
    return (counts.filter(F.col(key).isNull() | (F.col("copies") >= 2))
            .select(F.col(key).alias("key_value"), "copies"))


def null_values(df: DataFrame, cols: Iterable[str], row_key: str) -> DataFrame:
    """One row per (column, row_key) where a required column is NULL."""
    parts = [df.filter(F.col(c).isNull()).select(F.lit(c).alias("column"),
                                                  F.col(row_key).alias("row_key"))
             for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def shared_values(df: DataFrame, col: str, min_holders: int = 2) -> DataFrame:
    """Rows whose non-NULL ``col`` value appears on at least ``min_holders`` rows.

    Adds ``holders``. The count is a grouped aggregate joined back on the
    value; adaptive execution splits a hot value's partition in the join.
    """
    present = df.filter(F.col(col).isNotNull())
    counts = (present.groupBy(col).agg(F.count(F.lit(1)).alias("holders"))
              .filter(F.col("holders") >= min_holders))
    return present.join(counts, col)


def orphans(child: DataFrame, col: str, parent_keys: DataFrame) -> DataFrame:
    """Child rows whose non-NULL ``col`` has no match in ``parent_keys`` (one column)."""
    parents = parent_keys.select(F.col(parent_keys.columns[0]).alias("__pk")).distinct()
    present = child.filter(F.col(col).isNotNull())
    return present.join(parents, present[col] == parents["__pk"], "left_anti")


def outside_domain(df: DataFrame, col: str, values: list) -> DataFrame:
    """Rows whose non-NULL value is not in ``values`` (exact match)."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(values))


def outside_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows whose non-NULL value is outside ``[lo, hi]``."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).between(lo, hi))


def too_long(df: DataFrame, col: str, limit: int) -> DataFrame:
    """Rows whose value has more than ``limit`` characters; adds ``length``."""
    return (df.withColumn("length", F.char_length(F.col(col)).cast("int"))
              .filter(F.col("length") > limit))


def apply_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Add each absent column with its default; present columns stay as they are.

    An explicit NULL in a supplied column is kept, as a database default would.
    """
    missing = {k: v for k, v in defaults.items() if k not in df.columns}
    return df.withColumns(missing) if missing else df


def expect_shape(df: DataFrame, rows: int | None = None, columns: list[str] | None = None,
                 label: str = "table") -> DataFrame:
    """A one-row report of the actual and expected shape and whether they agree."""
    actual_cols = len(df.columns)
    cols_ok = columns is None or list(columns) == list(df.columns)
    report = df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(label).alias("table"), "rows", F.lit(actual_cols).alias("columns"),
        F.lit(rows).cast("long").alias("expected_rows"))
    ok = F.lit(cols_ok) & (F.col("expected_rows").isNull() | (F.col("rows") == F.col("expected_rows")))
    return report.withColumn("ok", ok)
