"""Viewing log read as a stream, keeping each history row once.

The stream is keyed on ``history_id`` (rows sharing an id are copies), so
``dropDuplicates`` state holds one entry per id and a row arriving again,
in the same or any later batch, is dropped. No watermark is used: late
``watched_at`` values are kept. The file sink commits each batch exactly
once, so a restart from the checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.plans.catalogue import SCHEMAS
from tablecraft.streaming.state import use_rocksdb_state


def run_watch_dedup_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                           fmt: str = "parquet") -> None:
    """Append every not-yet-seen history row from new files to ``state_dir/rows``, then stop."""
    use_rocksdb_state(spark)
    rows = (spark.readStream.schema(SCHEMAS["watch_history"]).option("recursiveFileLookup", "true")
            .format(fmt).load(landing_dir))
    query = (rows.dropDuplicates(["history_id"]).writeStream.format("parquet")
             .option("path", f"{state_dir}/rows").option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def watch_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """The de-duplicated rows written so far (read through the sink's commit log)."""
    return spark.read.schema(SCHEMAS["watch_history"]).parquet(f"{state_dir}/rows")
