"""Writers: CSV, Parquet, partitioned and dated folders, text lines.

All writers overwrite or append whole folders through Spark's committer,
so a failed or retried task never leaves partial files behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CSV_WRITE_OPTIONS = {
    "header": "true",
    # The writer trims values by default; keep text exactly as it is.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "escape": '"',
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> str:
    """Header CSV; ``single_file`` coalesces to one file (only for small outputs)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Parquet folder."""
    df.write.mode(mode).parquet(path)
    return path


def write_partitioned(df: DataFrame, path: str, by: list[str], mode: str = "overwrite",
                      fmt: str = "parquet") -> str:
    """One folder per value of the ``by`` columns (``key=value`` names).

    The rebalance hint lets adaptive execution split a hot partition value
    over several tasks and merge tiny ones, so a skewed key neither makes
    one giant task nor thousands of small files.
    """
    (df.hint("rebalance", *by).write.mode(mode).partitionBy(*by).format(fmt).save(path))
    return path


def write_dated(df: DataFrame, root: str, dataset: str, run_date, fmt: str = "csv",
                mode: str = "overwrite") -> str:
    """Write ``df`` into ``root/dataset/run_date=<date>``; other dates are untouched.

    Uses dynamic partition overwrite, so rerunning a date replaces only that
    date's folder.
    """
    path = f"{root.rstrip('/')}/{dataset}"
    out = df.withColumn("run_date", F.lit(str(run_date)))
    writer = (out.write.mode(mode).partitionBy("run_date").format(fmt)
              .option("partitionOverwriteMode", "dynamic"))
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE_OPTIONS)
    writer.save(path)
    return f"{path}/run_date={run_date}"


def write_text_lines(df: DataFrame, col: str, path: str, mode: str = "overwrite") -> str:
    """Write one string column as text lines (newlines inside values split lines)."""
    df.select(F.col(col).alias("value")).write.mode(mode).text(path)
    return path
