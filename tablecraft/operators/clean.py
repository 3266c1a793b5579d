"""Row cleaning operators: normalize, de-duplicate, filter, fill and drop.

Each takes and returns a DataFrame and is planned by Catalyst: rules are
native expressions so filters reach the scan and de-duplication runs as a
partial (map-side) aggregate followed by one shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecraft.functions.text import blank_to_null as _blank


def project_rename(df: DataFrame, mapping: Mapping[str, str] | Iterable[tuple[str, str]]) -> DataFrame:
    """Keep, order and rename columns: ``{source: target}`` in output order."""
    items = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in items])


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Cast named columns; unreadable values give NULL unless ``strict``."""
    return df.withColumns({
        name: (F.col(f"`{name}`").cast(t) if strict else F.col(f"`{name}`").try_cast(t))
        for name, t in types.items()})


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add or replace computed columns in one projection."""
    return df.withColumns(dict(exprs))


def tag_constant(df: DataFrame, name: str, value) -> DataFrame:
    """Add a literal column."""
    return df.withColumn(name, F.lit(value))


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove named columns, keeping the rest in order; absent names are ignored."""
    drop = set(cols)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in drop])


def normalize_strings(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Trim each named column, then apply ``lower``, ``upper`` or ``keep``.

    Trimming removes spaces only, as Spark's ``trim`` does.
    """
    exprs = {}
    for name, rule in rules.items():
        c = F.trim(F.col(f"`{name}`"))
        if rule == "lower":
            c = F.lower(c)
        elif rule == "upper":
            c = F.upper(c)
        elif rule != "keep":
            raise ValueError(f"unknown rule {rule!r} for {name}")
        exprs[name] = c
    return df.withColumns(exprs)


def blank_to_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Empty strings in the named columns become NULL."""
    return df.withColumns({c: _blank(F.col(f"`{c}`")) for c in cols})


def dedup_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows; NULLs compare equal.

    Each task first keeps the distinct rows of its part in memory. So rows are dealt into parts of moderate size
    before, however large the files are. Many copies of one row are dealt over several parts.
    """
    dealt = df.withColumn("__part", F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])).hint("rebalance", "__part")
    return dealt.drop("__part").dropDuplicates()


def dedup_by_key(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """One row per key: the row that sorts first under ``order_by``.

    Uses a window with a rank filter, which Spark plans as a per-partition
    group limit before the shuffle, so a hot key only ever moves its
    surviving candidates.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("__rn", F.row_number().over(w))
              .filter(F.col("__rn") == 1).drop("__rn"))


def drop_null_rows(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or a floating NaN) in any named column, or any column."""
    cols = list(subset) if subset is not None else df.columns
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cond = F.lit(True)
    for c in cols:
        col = F.col(f"`{c}`")
        ok = col.isNotNull()
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            ok = ok & ~F.isnan(col)
        cond = cond & ok
    return df.filter(cond)


def fill_nulls(df: DataFrame, numbers=0, text: str | None = "Unknown",
               per_column: Mapping[str, object] | None = None) -> DataFrame:
    """Replace NULLs: numeric columns with ``numbers``, string columns with ``text``.

    Date and timestamp columns are left alone. ``per_column`` overrides both.
    """
    exprs = {}
    per_column = dict(per_column or {})
    for f in df.schema.fields:
        col = F.col(f"`{f.name}`")
        if f.name in per_column:
            exprs[f.name] = F.coalesce(col, F.lit(per_column[f.name]).cast(f.dataType))
        elif isinstance(f.dataType, T.NumericType) and numbers is not None:
            exprs[f.name] = F.coalesce(col, F.lit(numbers).cast(f.dataType))
        elif isinstance(f.dataType, T.StringType) and text is not None:
            exprs[f.name] = F.coalesce(col, F.lit(text))
    return df.withColumns(exprs) if exprs else df


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep rows where the predicate is true; NULL never passes.

    A filter already drops rows whose predicate is NULL, so the predicate is
    passed as written and stays eligible for pushdown to the scan.
    """
    return df.filter(predicate)


def filter_rules(df: DataFrame, rules: Iterable[Column]) -> DataFrame:
    """Keep rows passing every rule; a rule that is NULL fails (as any filter does)."""
    cond = F.lit(True)
    for r in rules:
        cond = cond & r
    return df.filter(cond)


def lookup_by_key(df: DataFrame, key: str, values: Iterable) -> DataFrame:
    """Rows whose key is in a list; repeated or absent values add nothing."""
    vals = sorted(set(values))
    return df.filter(F.col(key).isin(vals))


def classify(c: Column, cases: list[tuple[Column, str]], default: str | None = None) -> Column:
    """First matching branch wins, as an if/elif chain."""
    out = None
    for cond, label in cases:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    if default is not None:
        out = out.otherwise(F.lit(default))
    return out


def stamp_run(df: DataFrame, run_ts=None, name: str = "extracted_at") -> DataFrame:
    """Add one run timestamp to every row (``current_timestamp`` when not given)."""
    ts = F.lit(run_ts).cast("timestamp") if run_ts is not None else F.current_timestamp()
    return df.withColumn(name, ts)
