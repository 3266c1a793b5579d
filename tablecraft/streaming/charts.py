"""Most watched movies of each day, kept up to date from the viewing log as it comes in.

Each micro-batch is counted per date, movie and viewer and written to its own ``batch_id=N`` folder, so a
replayed batch overwrites itself. Readers merge these counts at any time; late rows count on their own date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.operators.ordering import top_n_per_group
from tablecraft.plans.catalogue import SCHEMAS
from tablecraft.session import parquet_or_empty
from tablecraft.streaming.state import use_rocksdb_state

COUNTS_SCHEMA = "watch_date date, movie_id long, user_id long, watches long, batch_id long"


def run_daily_watch_stream(spark: SparkSession, landing_dir: str, state_dir: str, fmt: str = "parquet") -> None:
    """Count every history row not seen before from new files under ``landing_dir``, then stop.

    Rows sharing a ``history_id`` are copies. Those without a time or movie are left out.
    """
    use_rocksdb_state(spark)
    log = spark.readStream.schema(SCHEMAS["watch_history"]).option("recursiveFileLookup", "true").format(fmt).load(landing_dir)
    rows = log.filter("watched_at is not null and movie_id is not null").dropDuplicates(["history_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.to_date("watched_at").alias("watch_date"), "movie_id", "user_id").agg(F.count("*").alias("watches"))
        counts.write.mode("overwrite").parquet(f"{state_dir}/counts/batch_id={batch_id}")

    query = (rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def daily_top_movies(spark: SparkSession, state_dir: str, movies: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most watched movies of each date so far, with their rank on the day before (NULL if not listed then).

    Movies rank by different viewers, then by watches, then by the smaller id. Only movies of the catalogue count.
    """
    counts = parquet_or_empty(spark, f"{state_dir}/counts", COUNTS_SCHEMA)
    per_viewer = counts.groupBy("watch_date", "movie_id", "user_id").agg(F.sum("watches").alias("watches"))  # over all batches
    watched = per_viewer.groupBy("watch_date", "movie_id").agg(F.count("user_id").alias("viewers"), F.sum("watches").alias("watches"))
    listed = watched.join(movies.groupBy("movie_id").agg(F.min("title").alias("title")), "movie_id")
    top = top_n_per_group(listed, ["watch_date"], [F.desc("viewers"), F.desc("watches"), F.asc("movie_id")], n)
    last_listed = Window.partitionBy("movie_id").orderBy("watch_date")
    day_before = F.lag("watch_date").over(last_listed) == F.date_sub("watch_date", 1)
    return top.withColumn("previous_rank", F.when(day_before, F.lag("rank").over(last_listed))).select(
        "watch_date", "rank", "movie_id", "title", "viewers", "watches", "previous_rank")
