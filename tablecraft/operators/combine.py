"""Joins, unions and set operations.

Joins are plain equi-joins so Catalyst and adaptive execution choose the
strategy from real sizes: a broadcast when one side turns out small at run
time, a sort-merge join otherwise, with skewed partitions split.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.operators.ordering import row_index


def left_enrich(base: DataFrame, lookups: list[tuple[DataFrame, str]], key: str) -> DataFrame:
    """Chained left equi-joins on ``key``; every base row stays.

    ``lookups`` are ``(frame, key_in_frame)`` pairs. A key repeated in a
    lookup yields one output row per match, as SQL does.
    """
    out = base
    for frame, other_key in lookups:
        renamed = frame.withColumnRenamed(other_key, "__k")
        out = out.join(renamed, out[key] == renamed["__k"], "left").drop("__k")
    return out


def left_enrich_on(base: DataFrame, lookups: list[tuple[DataFrame, Column, Column]]) -> DataFrame:
    """Chained left joins on computed keys: ``(frame, base_key_expr, frame_key_expr)``."""
    out = base
    for i, (frame, base_key, frame_key) in enumerate(lookups):
        out = out.withColumn(f"__bk{i}", base_key)
        other = frame.withColumn(f"__fk{i}", frame_key)
        out = out.join(other, out[f"__bk{i}"] == other[f"__fk{i}"], "left").drop(f"__bk{i}", f"__fk{i}")
    return out


def union_tagged(frames: Mapping[str, DataFrame], tag_col: str, by_name: bool = False) -> DataFrame:
    """Union frames keeping duplicates, adding the frame's tag as a column."""
    tagged = [df.withColumn(tag_col, F.lit(tag)) for tag, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df) if by_name else out.union(df)
    return out


def tag_from_mapping(c: Column, mapping: Mapping[str, str]) -> Column:
    """Look a value up in a small literal mapping; unknown values give NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)


def set_membership(a: DataFrame, b: DataFrame, keys: list[str], a_flag: str, b_flag: str) -> DataFrame:
    """Union of two key sets with a membership flag per side.

    Intersection rows have both flags true; symmetric-difference rows have
    exactly one. Runs as one full outer join of two distinct sets.
    """
    da = a.select(*keys).distinct().withColumn(a_flag, F.lit(True))
    db = b.select(*keys).distinct().withColumn(b_flag, F.lit(True))
    j = da.join(db, keys, "full_outer")
    return j.select(*keys, F.coalesce(F.col(a_flag), F.lit(False)).alias(a_flag),
                    F.coalesce(F.col(b_flag), F.lit(False)).alias(b_flag))


def set_union(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct union."""
    return a.union(b).distinct()


def set_intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows in both."""
    return a.intersect(b)


def set_symmetric_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows in exactly one of the two."""
    return a.exceptAll(b).union(b.exceptAll(a)).distinct()


def translate_values(df: DataFrame, mapping: DataFrame, col: str, src: str, dst: str,
                     out_col: str | None = None) -> DataFrame:
    """Map ``col`` through a two-column dictionary; unmatched values keep their text.

    The dictionary is de-duplicated on its source key first so a repeated
    entry cannot multiply rows.
    """
    out_col = out_col or col
    d = mapping.select(F.col(src).alias("__src"), F.col(dst).alias("__dst")).dropDuplicates(["__src"])
    j = df.join(d, df[col] == d["__src"], "left")
    return j.withColumn(out_col, F.coalesce(F.col("__dst"), F.col(col))).drop("__src", "__dst")


def attach_by_position(df: DataFrame, df_order: list[Column], values: DataFrame,
                       values_order: list[Column], value_col: str, name: str) -> DataFrame:
    """Attach ``values[value_col]`` to ``df`` as column ``name`` by row position.

    Both sides get gap-free positions from their own order; the two lengths
    must match, otherwise the call raises. The attach is an equi-join on
    position.
    """
    n_df, n_values = df.count(), values.count()
    if n_df != n_values:
        raise ValueError(f"cannot attach {n_values} values to {n_df} rows")
    left = row_index(df, df_order, "__pos")
    right = row_index(values, values_order, "__pos").select("__pos", F.col(value_col).alias(name))
    return left.join(right, "__pos").drop("__pos")
