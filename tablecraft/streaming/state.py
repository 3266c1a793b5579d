"""Streaming state settings shared by the incremental jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider.

    De-duplication state grows with the distinct keys seen; RocksDB keeps it
    on local disk with checkpointed snapshots instead of executor memory.
    """
    current = spark.conf.get(PROVIDER_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(PROVIDER_KEY, ROCKSDB_PROVIDER)
