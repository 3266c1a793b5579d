"""Retail revenue maintained over raw event files read as a stream.

New raw files are read with the declared schema, cleaned on the way, and
de-duplicated against everything seen before (streaming ``dropDuplicates``
keeps the seen rows in the state store, so an exact repeat arriving in a
later batch counts once). Each micro-batch is pre-aggregated per (country,
user) and written to its own ``batch_id=N`` folder, so a replayed batch
overwrites itself instead of adding rows. The report merges those small
partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.temporal import parse_iso_timestamp
from tablecraft.plans.retail import RAW_COLUMNS, RAW_SCHEMA, normalize_events, valid_line
from tablecraft.session import parquet_or_empty
from tablecraft.streaming.state import use_rocksdb_state

PARTIAL_SCHEMA = "country string, user_id int, rows long, revenue double, batch_id long"


def clean_stream(raw: DataFrame) -> DataFrame:
    """Normalize, filter and de-duplicate a stream of raw events (state: seen rows)."""
    norm = normalize_events(raw.select(*RAW_COLUMNS))
    valid = norm.filter(valid_line(F.col("price"), F.col("quantity")))  # NULL fails, and stays pushable
    ts = parse_iso_timestamp(F.col("event_time"))
    return valid.dropDuplicates().withColumns({
        "event_ts": ts, "line_amount": F.col("price") * F.col("quantity"), "event_date": F.to_date(ts)})


def run_revenue_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                       fmt: str = "parquet") -> None:
    """Process every raw file not yet seen under ``landing_dir``, then stop.

    Progress and de-duplication state live in ``state_dir/checkpoint``;
    calling again processes only files that arrived since.
    """
    use_rocksdb_state(spark)
    raw = (spark.readStream.schema(RAW_SCHEMA).option("recursiveFileLookup", "true")
           .format(fmt).load(landing_dir))
    clean = clean_stream(raw)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial = (batch.groupBy("country", "user_id")
                   .agg(F.count(F.lit(1)).alias("rows"), F.sum("line_amount").alias("revenue")))
        partial.write.mode("overwrite").parquet(f"{state_dir}/partials/batch_id={batch_id}")

    query = (clean.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def revenue_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rows, revenue and distinct users per country over everything processed so far."""
    partials = parquet_or_empty(spark, f"{state_dir}/partials", PARTIAL_SCHEMA)
    return (partials.groupBy("country")
            .agg(F.sum("rows").cast("long").alias("rows"), F.sum("revenue").alias("revenue"),
                 F.count_distinct("user_id").alias("unique_users"))
            .orderBy(F.col("revenue").desc_nulls_last()))
