"""Session and scratch-space helpers.

Every job in the library takes a ``SparkSession`` from its caller. These
helpers build one with settings that suit the library (adaptive execution,
UTC clock, no web UI) and hand out folders for job output under the
cluster's shared checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "tablecraft", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). A
    local session with neither gets a fresh private folder; a cluster
    session must be configured, because a machine-local folder is not
    visible to other executors.
    """
    sc = spark.sparkContext
    context_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or context_dir
    if root:
        if not context_dir:  # named only as a setting: register it for DataFrame.checkpoint
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store prefix) before running jobs that "
            "write output or keep streaming state")
    root = tempfile.mkdtemp(prefix="tablecraft-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def job_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a Parquet table named ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None):
    """Read one Parquet table, optionally with a declared schema.

    A declared schema both fixes the types and prunes the scan to the named
    columns.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet folder, or an empty table if nothing has been written there yet.

    Only a missing path counts as empty; any other read error is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per session.

    Jobs that run Python inside tasks (pandas UDFs, ``mapInPandas``) pickle
    functions by reference to their module, so executors must be able to
    import ``tablecraft``. The package is zipped into the job folder and
    registered with ``addPyFile``; Spark distributes it to every executor.
    """
    sc = spark.sparkContext
    if getattr(sc, "_tablecraft_shipped", False):
        return
    import os
    import zipfile

    import tablecraft

    pkg_dir = os.path.dirname(os.path.abspath(tablecraft.__file__))
    root = checkpoint_root(spark)
    local = root.startswith("/") or root.startswith("file:")
    base = root[len("file:"):] if root.startswith("file:") else root
    out_dir = os.path.join(base, f"pyfiles-{uuid.uuid4().hex[:12]}") if local else \
        tempfile.mkdtemp(prefix="tablecraft-pyfiles-")
    os.makedirs(out_dir, exist_ok=True)
    zip_path = os.path.join(out_dir, "tablecraft.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zip_path)
    sc._tablecraft_shipped = True
