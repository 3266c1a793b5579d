"""Catalog tables: namespaces, typed tables at a location, append and replace.

Tables are Parquet tables registered in the session catalog with an
explicit location (a shared folder), so the data outlives the session and
every executor can reach it. File tables cannot enforce keys or checks;
use ``operators.constraints`` before appending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _ident(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_namespace(spark: SparkSession, name: str, replace: bool = False,
                     location: str | None = None) -> None:
    """Create a namespace (database), optionally at a location; ``replace`` drops it first."""
    if replace:
        spark.sql(f"DROP DATABASE IF EXISTS {_ident(name)} CASCADE")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(name)}{where}")


def chain_views(spark: SparkSession, base: DataFrame, base_name: str,
                steps: dict[str, str]) -> DataFrame:
    """Register ``base`` as a view, then each SQL step as a named view over the earlier ones.

    Step texts may refer to earlier views by name. Returns the last view.
    Catalyst inlines the views into one plan, so the chain costs nothing
    over writing the query at once.
    """
    base.createOrReplaceTempView(base_name)
    last = base_name
    for name, text in steps.items():
        spark.sql(text).createOrReplaceTempView(name)
        last = name
    return spark.table(last)


def create_table(spark: SparkSession, name: str, schema: str | T.StructType, location: str,
                 replace: bool = False) -> None:
    """Create a typed Parquet table at ``location`` (drop an existing one when ``replace``)."""
    ddl = schema if isinstance(schema, str) else schema.toDDL()
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {_ident(name)}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_ident(name)} ({ddl}) USING parquet LOCATION '{location}'")


def table_append(df: DataFrame, name: str) -> None:
    """Append rows to a table, matching columns by name."""
    target = df.sparkSession.table(name).columns
    missing = set(target) - set(df.columns)
    if missing:
        raise ValueError(f"rows lack columns {sorted(missing)} of {name}")
    df.select(*target).write.insertInto(name, overwrite=False)


def table_replace(df: DataFrame, name: str) -> None:
    """Replace a table's rows (the table, its type and location stay)."""
    target = df.sparkSession.table(name).columns
    df.select(*target).write.insertInto(name, overwrite=True)
