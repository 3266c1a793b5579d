"""Profiling aggregates: shapes, counts, summaries and quartiles.

Every profile is computed in a single aggregation pass over the table
(partial aggregates per task, one tiny final merge) and then unpivoted to
one row per column, so cost grows with the data once, not once per column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecraft.session import checkpoint_root


def _q(name: str) -> str:
    return f"`{name}`"


def _unpivot_rows(row_df: DataFrame, cols: list[str], fields: list[str]) -> DataFrame:
    """Turn one wide row of ``{col}__{field}`` values into one row per column."""
    stacked = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"),
                 *[F.col(_q(f"{c}__{f}")).alias(f) for f in fields])
        for c in cols]))
    return row_df.select(stacked)


def table_shape(df: DataFrame, stage: str | None = None) -> DataFrame:
    """Row and column counts (optionally labelled with a stage name)."""
    out = df.agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "columns", F.lit(len(df.columns)).cast("int"))
    if stage is not None:
        out = out.select(F.lit(stage).alias("stage"), "rows", "columns")
    return out


def non_null_counts(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Non-NULL count per column: ``column, non_null``."""
    cols = list(cols or df.columns)
    wide = df.agg(*[F.count(F.col(_q(c))).alias(f"{c}__non_null") for c in cols])
    return _unpivot_rows(wide, cols, ["non_null"])


def null_counts(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """NULL count per column: ``column, null_count``. NaN is not NULL."""
    cols = list(cols or df.columns)
    wide = df.agg(*[F.count_if(F.col(_q(c)).isNull()).alias(f"{c}__null_count") for c in cols])
    return _unpivot_rows(wide, cols, ["null_count"])


def distinct_counts(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Exact distinct non-NULL values per column: ``{output_name: column}``, one row."""
    return df.agg(*[F.count_distinct(F.col(_q(c))).alias(name) for name, c in cols.items()])


def schema_profile(df: DataFrame) -> DataFrame:
    """Name, Spark type name, non-NULL count and 1-based position of each column."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    wide = df.agg(*[F.count(F.col(_q(c))).alias(f"{c}__non_null") for c in df.columns])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(types[c]).alias("data_type"),
                 F.col(_q(f"{c}__non_null")).alias("non_null"),
                 F.lit(i + 1).cast("int").alias("ordinal"))
        for i, c in enumerate(df.columns)])))


def describe_numeric(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, kept numeric."""
    cols = list(cols)
    aggs = []
    for c in cols:
        x = F.col(_q(c)).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    return _unpivot_rows(df.agg(*aggs), cols, ["count", "mean", "stddev", "min", "max"])


def value_positions(df: DataFrame, cols: list[str]) -> DataFrame:
    """Where each value of a numeric column stands in sorted order: column, value, rows, start, end, n.

    ``start`` rows have a smaller value, ``end`` a smaller or equal one, of ``n`` rows that aren't NULL.
    Rows are counted per value first. The counts are sorted over all tasks, and running totals
    give each value its positions; no task holds more than its own range of values.
    """
    values = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(_q(c)).cast("double").alias("value")) for c in cols])))
    counted = values.filter("value is not null").groupBy("column", "value").agg(F.count("*").alias("rows"))
    checkpoint_root(df.sparkSession)
    ranges = counted.repartitionByRange("column", "value").withColumn("part", F.spark_partition_id()).checkpoint()
    totals = ranges.groupBy("column", "part").agg(F.sum("rows").alias("rows"))  # one row a range and column
    before = Window.partitionBy("column").orderBy("part")
    offsets = totals.select("column", "part", (F.sum("rows").over(before) - F.col("rows")).alias("offset"),
                            F.sum("rows").over(Window.partitionBy("column")).alias("n"))
    upto = F.col("offset") + F.sum("rows").over(Window.partitionBy("column", "part").orderBy("value"))
    placed = ranges.join(F.broadcast(offsets), ["column", "part"]).withColumn("end", upto)
    return placed.select("column", "value", "rows", (F.col("end") - F.col("rows")).alias("start"), "end", "n")


def order_statistics(df: DataFrame, cols: list[str], shares: list[float]) -> DataFrame:
    """Exact interpolated quantiles: column, share, value (no row for a column without values).

    A quantile lies at position ``share * (n - 1)``, between two order statistics if that is no whole number.
    """
    wanted = F.explode(F.array(*map(F.lit, shares))).alias("share")
    near = value_positions(df, cols).select("*", wanted).withColumn("at", F.col("share") * (F.col("n") - 1))
    low, high = (F.max(F.when((F.col("start") <= p) & (p < F.col("end")), F.col("value"))) for p in (F.floor("at"), F.ceil("at")))
    part = F.col("at") - F.floor("at")
    return (near.filter((F.col("start") <= F.ceil("at")) & (F.floor("at") < F.col("end"))).groupBy("column", "share", "at")
            .agg(low.alias("low"), high.alias("high"))
            .select("column", "share", F.when(part == 0, F.col("low")).otherwise(F.col("low") * (1 - part) + F.col("high") * part).alias("value")))


def score_against_all(df: DataFrame, scores: dict[str, str], groups: int = 5) -> DataFrame:
    """Add a score from 1 (lowest) to ``groups`` for each numeric column: ``scores`` maps its name to the new column's.

    The score is 1 + floor(groups * lower / n), where ``lower`` rows have a smaller value, so equal values score alike.
    Only the least value of each score (at most ``groups`` a column) passes the driver. NULL has no score.
    ``df`` is read twice: store it first if it is costly.
    """
    score = 1 + F.floor(F.lit(groups) * F.col("start") / F.col("n"))
    limits = value_positions(df, list(scores)).groupBy("column", score.alias("score")).agg(F.min("value").alias("least")).collect()
    for col, name in scores.items():
        value = F.col(_q(col)).cast("double")
        steps = sorted(((r.score, r.least) for r in limits if r.column == col), reverse=True)
        df = df.withColumn(name, F.coalesce(F.lit(None).cast("int"), *[F.when(value >= least, F.lit(int(s))) for s, least in steps]))
    return df


def text_shapes(df: DataFrame) -> DataFrame:
    """How the values of each string column are written: column, shape, rows, share, distinct_values, example.

    In a shape, each run of letters is one 'a' and each run of decimal digits one '9'; all else stays, white
    space included. NULL has the shape NULL. ``example`` is the least value by code point. Rows are counted per
    value first, so frequent values are one row each when shapes are grouped.
    """
    names = [name for name, kind in df.dtypes if kind == "string"]
    values = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(_q(c)).alias("value")) for c in names])))
    shape = F.regexp_replace(F.regexp_replace("value", r"\p{L}+", "a"), r"\p{Nd}+", "9")
    shapes = values.groupBy("column", "value").agg(F.count("*").alias("rows")).groupBy("column", shape.alias("shape")).agg(
        F.sum("rows").alias("rows"), F.count("value").alias("distinct_values"), F.min("value").alias("example"))
    share = F.col("rows") / df.agg(F.count("*")).scalar()
    return shapes.select("column", "shape", "rows", share.alias("share"), "distinct_values", "example")


def describe_quartiles(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per column.

    Quartiles interpolate between order statistics at position p*(n-1), as
    pandas does (1, 2, 3, 4 gives q1 = 1.75). See :func:`approx_quartiles` for a
    single pass without a sort.
    """
    cols = list(cols)
    places = {0.25: "q1", 0.5: "median", 0.75: "q3"}
    quartiles = order_statistics(df, cols, list(places)).groupBy("column").agg(
        *[F.max(F.when(F.col("share") == share, F.col("value"))).alias(name) for share, name in places.items()])
    return describe_numeric(df, cols).join(quartiles, "column", "left").select(
        "column", "count", "mean", F.col("stddev").alias("std"), "min", "q1", "median", "q3", "max")


def approx_quartiles(df: DataFrame, cols: Iterable[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles from a mergeable sketch (rank error about 1/accuracy)."""
    cols = list(cols)
    aggs = []
    for c in cols:
        x = F.col(_q(c)).cast("double")
        qs = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
        aggs.append(qs.alias(f"{c}__qs"))
    wide = df.agg(*aggs).select(*[
        F.col(f"{c}__qs")[i].alias(f"{c}__{name}")
        for c in cols for i, name in enumerate(["q1", "median", "q3"])])
    return _unpivot_rows(wide, cols, ["q1", "median", "q3"])


def column_extremes(df: DataFrame, col: str) -> DataFrame:
    """Highest and lowest value, and the lowest truncated toward zero."""
    x = F.col(_q(col))
    return (df.agg(F.max(x).alias("max_v"), F.min(x).alias("min_v"))
              .select(F.col("max_v").alias(f"max_{col}"), F.col("min_v").alias(f"min_{col}"),
                      F.col("min_v").cast("int").alias(f"min_{col}_int")))


def group_count(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def group_mean(df: DataFrame, key: str, col: str, name: str = "mean") -> DataFrame:
    """Mean of ``col`` per group; rows with a NULL key are left out."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key)
              .agg(F.avg(col).alias(name)))
