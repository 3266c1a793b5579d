"""Running user code over tables: vectorized functions and per-task clients.

User functions run as Arrow-batched pandas UDFs (a batch of rows per call,
never one row at a time). ``map_with_client`` builds one client per task,
for example a model or service client, and feeds it batches of records.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecraft.session import ship_package


def apply_function(df: DataFrame, fn: Callable[..., pd.DataFrame | pd.Series], cols: list[str],
                   return_type: str, keep: list[str] | None = None,
                   name: str = "result") -> DataFrame:
    """Apply ``fn`` to the named columns as pandas Series, batch by batch.

    ``fn`` returns a Series for one result or a DataFrame for several; with
    a struct ``return_type`` the fields become columns of the output.
    """
    ship_package(df.sparkSession)
    udf = F.pandas_udf(fn, returnType=return_type)
    out = df.select(*(keep if keep is not None else df.columns),
                    udf(*[F.col(c) for c in cols]).alias(name))
    rtype = out.schema[name].dataType
    if isinstance(rtype, T.StructType):
        return out.select(*[c for c in out.columns if c != name], f"{name}.*")
    return out


def map_with_client(df: DataFrame, factory: Callable[[], object],
                    call: Callable[[object, pd.DataFrame], pd.DataFrame],
                    schema: str | T.StructType) -> DataFrame:
    """Create a client once per task with ``factory`` and call it on each batch.

    ``call(client, batch)`` returns the output rows for one pandas batch.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = factory()
        for batch in batches:
            yield call(client, batch)
    return df.mapInPandas(run, schema)
