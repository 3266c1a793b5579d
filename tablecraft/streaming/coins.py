"""Incremental snapshot ingestion: refine new landing files, archive, load the warehouse.

Landing layout: one folder per landed object, ``file_path=<escaped path>/landed_at=<time>``,
holding its body as one text file. Spark escapes characters that file
systems reject (``:``, ``/``) in the folder name and restores the original
values as columns when reading, for batch and stream alike.

A path can land again. Then the later upload replaces the earlier one: every batch records
which landings it read, and the refined tables are read as of the last landing of each path.

* ``run_refine_stream`` reads new landing files with a checkpoint. Each micro-batch
  writes both refined tables from one cached read, into its own ``batch_id=N``
  folder, so a replayed batch overwrites itself.
* ``ingest_and_archive`` plans batches of bounded size and stores their file lists before it
  reads anything. A batch writes the refined tables, moves the files that it read to the
  processed zone and records them there. A run that was stopped goes on with the
  stored plan, so it overwrites its own output even if other files have arrived since.
* ``run_auto_ingest`` appends each new refined CSV file to its typed
  warehouse table exactly once (file-source checkpoint + file sink).
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecraft.plans.coins import (MARKET_COLUMNS, METADATA_COLUMNS, first_market_rows, first_metadata_rows,
                                    is_json_name, latest_landing, parse_snapshots)
from tablecraft.session import parquet_or_empty
from tablecraft.sources.files import folders_listed_together, null_tokens_to_null, parse_json_array

LANDING_SCHEMA = "body string, file_path string, landed_at timestamp"
PLAN_SCHEMA = "file_path string, landed_at timestamp, stored string, run string"
READ_SCHEMA = "file_path string, landed_at timestamp, records bigint"
#: Files that one batch reads and moves; their list passes through the driver.
BATCH_FILES = 1000
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "false"}
MARKET_TABLE_SCHEMA = T.StructType(
    [T.StructField("coin_id", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in MARKET_COLUMNS[1:]]
    + [T.StructField("extracted_at", T.TimestampType())])
METADATA_TABLE_SCHEMA = T.StructType([
    T.StructField("coin_id", T.StringType()), T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("image_url", T.StringType()),
    T.StructField("market_cap_rank", T.IntegerType()), T.StructField("max_supply", T.DoubleType()),
    T.StructField("extracted_at", T.TimestampType())])


def write_landing(files: DataFrame, landing_dir: str, mode: str = "append") -> str:
    """Store ``file_path, landed_at, body`` rows as landing objects; without ``landed_at`` they land now.

    Of rows with the same path and time one is stored, with the greatest body.
    """
    if "landed_at" not in files.columns:
        files = files.withColumn("landed_at", F.current_timestamp())
    (files.groupBy("file_path", "landed_at").agg(F.max("body").alias("value"))
     .write.mode(mode).partitionBy("file_path", "landed_at").text(landing_dir))
    return landing_dir


def read_landing(spark: SparkSession, landing_dir: str, paths: list[str] | None = None) -> DataFrame:
    """Landing objects as ``file_path, landed_at, body`` (each file read whole); only ``paths`` if given."""
    with folders_listed_together(spark):
        raw = spark.read.schema(LANDING_SCHEMA).options(wholetext="true", basePath=landing_dir).text(paths or landing_dir)
    return raw.select("file_path", "landed_at", "body")


def _refine_batch(files: DataFrame, out_dir: str, label: str, run_ts: str) -> None:
    """Write both refined tables for one batch of landing files, from one cached read, and what was read."""
    files = files.persist()
    try:
        landed = latest_landing(files)
        snaps = parse_snapshots(landed)
        times = landed.select("file_path", "landed_at")
        stamp = F.lit(run_ts).cast("timestamp").alias("extracted_at")
        for table, rows in (("market", first_market_rows(snaps)), ("metadata", first_metadata_rows(snaps))):
            rows.join(times, "file_path").select("*", stamp).write.mode("overwrite").parquet(f"{out_dir}/{table}/{label}")
        records = F.when(is_json_name(F.col("file_path")), F.size(parse_json_array(F.col("body"))))
        files.select("file_path", "landed_at", F.when(records >= 0, records).cast("long").alias("records")) \
            .write.mode("overwrite").parquet(f"{out_dir}/consumed/{label}")
    finally:
        files.unpersist()


def run_refine_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                      run_ts: str = "2024-06-01 00:00:00") -> None:
    """Refine every landing file not yet processed into both tables, then stop."""
    def batch(df: DataFrame, batch_id: int) -> None:
        _refine_batch(df, out_dir, f"batch_id={batch_id}", run_ts)

    with folders_listed_together(spark):
        files = (spark.readStream.schema(LANDING_SCHEMA).option("wholetext", "true").text(landing_dir)
                 .select("file_path", "landed_at", "body"))
        query = (files.writeStream.foreachBatch(batch)
                 .option("checkpointLocation", f"{out_dir}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()


def _as_of_last_landing(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Refined rows whose file has not landed again since, whatever the later file held."""
    last = spark.read.schema(READ_SCHEMA).parquet(f"{out_dir}/consumed").groupBy("file_path").agg(F.max("landed_at").alias("landed_at"))
    return (spark.read.parquet(f"{out_dir}/{table}").drop("batch_id", "run")
            .join(last, ["file_path", "landed_at"], "left_semi").drop("landed_at"))


def refined_market(spark: SparkSession, out_dir: str) -> DataFrame:
    return _as_of_last_landing(spark, out_dir, "market")


def refined_metadata(spark: SparkSession, out_dir: str) -> DataFrame:
    return _as_of_last_landing(spark, out_dir, "metadata")


def refined_union(spark: SparkSession, out_dir: str) -> DataFrame:
    """Both refined tables as ``table, file_path, coin_id, value_json`` (columns in table order)."""
    market = refined_market(spark, out_dir)
    meta = refined_metadata(spark, out_dir)
    mcols = ["file_path", "snapshot_ts"] + MARKET_COLUMNS
    return (market.select(F.lit("market").alias("table"), "file_path", "coin_id",
                          F.to_json(F.struct(*mcols), JSON_OPTIONS).alias("value_json"))
            .unionByName(meta.select(F.lit("metadata").alias("table"), "file_path", "coin_id",
                                     F.to_json(F.struct(*METADATA_COLUMNS), JSON_OPTIONS).alias("value_json"))))


def _each_path(spark: SparkSession, pairs: list[tuple[str, str]], work) -> list:
    """Call ``work(file system, source, target)`` for each pair, a bounded number of store calls at once."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path

    def call(pair: tuple[str, str]):
        source, target = map(path, pair)
        return work(target.getFileSystem(conf), source, target)

    with ThreadPoolExecutor(max_workers=16) as pool:
        return list(pool.map(call, pairs))


def _move(fs, source, target) -> None:
    """Move one landing folder to a place that is still free; nothing is overwritten."""
    if fs.exists(target) or not (fs.mkdirs(target.getParent()) and fs.rename(source, target)):
        raise OSError(f"could not move {source} to {target}")


def list_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Landed objects as ``file_path, landed_at, stored`` (their folder) without reading their contents."""
    with folders_listed_together(spark):
        listed = spark.read.format("binaryFile").load(landing_dir)
    return listed.select(F.col("file_path").cast("string").alias("file_path"), F.col("landed_at").cast("timestamp").alias("landed_at"),
                         F.regexp_replace("path", "/[^/]*$", "").alias("stored")) \
        if "landed_at" in listed.columns else spark.createDataFrame([], "file_path string, landed_at timestamp, stored string")


def plan_batches(spark: SparkSession, landing_dir: str, out_dir: str, ext: str = "json", batch_files: int = BATCH_FILES) -> None:
    """Store the lists of files for the next batches: all with the extension that no earlier list has.

    Landings of one path share a batch.
    """
    known = parquet_or_empty(spark, f"{out_dir}/plan", PLAN_SCHEMA).select("stored")
    new = list_landing(spark, landing_dir).filter(F.col("file_path").endswith(f".{ext}")).join(known, "stored", "left_anti")
    batches = -(-new.count() // batch_files)
    if batches:
        number = F.pmod(F.xxhash64("file_path"), F.lit(batches)).cast("string")
        run = F.concat(F.lit(f"run-{uuid.uuid4().hex[:12]}-"), number)
        new.select("file_path", "landed_at", "stored", run.alias("run")).write.mode("append").partitionBy("run").parquet(f"{out_dir}/plan")


def _ingest_batch(spark: SparkSession, run: str, landing_dir: str, processed_dir: str, out_dir: str, run_ts: str) -> None:
    """Refine the files of a stored plan, move those that were valid, and record them."""
    listed = parquet_or_empty(spark, f"{out_dir}/plan", PLAN_SCHEMA).filter(F.col("run") == run).collect()
    target = {r.stored: f"{processed_dir.rstrip('/')}/{r.stored[r.stored.index('file_path='):]}" for r in listed}
    # A run that was stopped may have moved some of its files already.
    moved = _each_path(spark, list(target.items()), lambda fs, _, there: fs.exists(there))
    waiting = [source for source, there in zip(target, moved) if not there]
    gone = [there for there, is_there in zip(target.values(), moved) if is_there]
    parts = [read_landing(spark, folder, paths) for folder, paths in ((landing_dir, waiting), (processed_dir, gone)) if paths]
    _refine_batch(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]), out_dir, f"run={run}", run_ts)
    read = spark.read.schema(READ_SCHEMA).parquet(f"{out_dir}/consumed/run={run}")
    valid = {(r.file_path, r.landed_at) for r in read.filter("records is not null").collect()}
    still_here = set(waiting)
    _each_path(spark, [(r.stored, target[r.stored]) for r in listed if (r.file_path, r.landed_at) in valid and r.stored in still_here], _move)
    read.write.mode("overwrite").parquet(f"{out_dir}/done/run={run}")


def ingest_and_archive(spark: SparkSession, landing_dir: str, processed_dir: str, out_dir: str, ext: str = "json",
                       run_ts: str = "2024-06-01 00:00:00", batch_files: int = BATCH_FILES) -> DataFrame:
    """Ingest pending landing files, then move exactly the files that were read to the processed zone.

    Batches that an earlier run planned but did not finish come first. The refined tables are written
    before anything is moved, and moved files keep their names. Files that arrive after the
    listing wait for the next run. Files with another extension or without a valid JSON array stay where they are.
    Returns one row per path, as of its last landing: ``zone`` (``processed`` or ``unprocessed``) and the number of records read.
    """
    plan_batches(spark, landing_dir, out_dir, ext, batch_files)
    done = parquet_or_empty(spark, f"{out_dir}/done", READ_SCHEMA + ", run string").select("run")
    planned = parquet_or_empty(spark, f"{out_dir}/plan", PLAN_SCHEMA).select("run").distinct()
    for (run,) in sorted(planned.join(done, "run", "left_anti").collect()):
        _ingest_batch(spark, run, landing_dir, processed_dir, out_dir, run_ts)
    done = parquet_or_empty(spark, f"{out_dir}/done", READ_SCHEMA).filter("records is not null").drop("run")
    waiting = list_landing(spark, landing_dir).select("file_path", "landed_at", F.lit(None).cast("long").alias("records"))
    both = done.withColumn("zone", F.lit("processed")).unionByName(waiting.withColumn("zone", F.lit("unprocessed")))
    return both.groupBy("file_path").agg(F.max(F.struct("landed_at", "zone", "records")).alias("last")).select(
        "file_path", "last.zone", "last.records")


def source_name(path: Column) -> Column:
    """The name of the folder that a part file lies in, without ``name=`` and escapes.

    File URLs escape the folder name once more than Spark did when it wrote the folder.
    """
    folder = F.regexp_extract(path, "([^/]+)/[^/]*$", 1)
    plain = lambda text: F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(plain(plain(folder)), "^[^/=]*=", "")


def run_auto_ingest(spark: SparkSession, csv_dir: str, table_dir: str, schema: T.StructType,
                    null_tokens=("NULL", "null", "")) -> None:
    """Append rows of every new CSV file under ``csv_dir`` to the table at ``table_dir``, once.

    CSV is read with the declared schema and one header line; the NULL
    spellings become NULL. A refined file is a folder of part files, as Spark writes it; each row
    keeps the folder's name (of ``name=value`` the value) as its ``source_file``.
    """
    string_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    with folders_listed_together(spark):
        rows = (spark.readStream.schema(string_schema).option("header", "true").option("escape", '"')
                .option("recursiveFileLookup", "true").csv(csv_dir))
        typed = rows.select(*[
            (null_tokens_to_null(F.col(f.name), null_tokens).try_cast(f.dataType)
             if not isinstance(f.dataType, T.TimestampType)
             else F.try_to_timestamp(null_tokens_to_null(F.col(f.name), null_tokens),
                                     F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))).alias(f.name)
            for f in schema.fields], source_name(F.col("_metadata.file_path")).alias("source_file"))
        query = (typed.writeStream.format("parquet").option("path", f"{table_dir}/rows")
                 .option("checkpointLocation", f"{table_dir}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()


def warehouse_rows(spark: SparkSession, tables: dict[str, tuple[str, T.StructType]]) -> DataFrame:
    """All loaded rows: ``table, source_file, row_json`` (table columns as JSON)."""
    parts = []
    for name, (table_dir, schema) in tables.items():
        df = spark.read.schema(T.StructType(schema.fields + [T.StructField("source_file", T.StringType())])) \
            .parquet(f"{table_dir}/rows")
        parts.append(df.select(F.lit(name).alias("table"), "source_file",
                               F.to_json(F.struct(*[f.name for f in schema.fields]), JSON_OPTIONS).alias("row_json")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_status(spark: SparkSession, tables: dict[str, tuple[str, T.StructType]]) -> DataFrame:
    """Rows loaded per table and source file."""
    return (warehouse_rows(spark, tables).groupBy("table", "source_file")
            .agg(F.count(F.lit(1)).alias("rows")))


def append_history(spark: SparkSession, refined_market_rows: DataFrame, history_dir: str) -> DataFrame:
    """Append market rows not yet in the history table (by file path and coin), then read it.

    Running again with no new rows leaves the table unchanged.
    """
    cols = ["snapshot_ts", "file_path", "coin_id", "price_usd", "market_cap_usd", "volume_usd", "extracted_at"]
    schema = ("snapshot_ts timestamp, file_path string, coin_id string, price_usd double, "
              "market_cap_usd double, volume_usd double, extracted_at timestamp")
    existing = parquet_or_empty(spark, history_dir, schema)
    new_rows = (refined_market_rows.select(*cols).dropDuplicates(["file_path", "coin_id"])
                .join(existing.select("file_path", "coin_id"), ["file_path", "coin_id"], "left_anti"))
    new_rows.write.mode("append").parquet(history_dir)
    return spark.read.schema(schema).parquet(history_dir)
