"""Market snapshots: split landed JSON snapshot files into refined tables.

Each landed file holds one JSON array of asset records for one snapshot
time (taken from the file name). A file is valid when its name ends in
``.json`` and its body is a JSON array; anything else is skipped and
reported. Records keep their position in the file.

Plan shape: records are exploded and parsed once each. The first record per
asset in a file and the latest one over all files are grouped ``min`` and ``max``
of a struct, partial aggregates that a leading asset present in every
snapshot cannot skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.ordering import top_n_per_group
from tablecraft.session import job_dir, read_table
from tablecraft.sources.files import parse_json_array, with_json_elements
from tablecraft.sources.sinks import write_csv, write_dated

RECORD_SCHEMA = (
    "id string, symbol string, name string, image string, current_price double, market_cap double, "
    "market_cap_rank int, fully_diluted_valuation double, total_volume double, high_24h double, "
    "low_24h double, price_change_24h double, price_change_percentage_24h double, "
    "market_cap_change_24h double, market_cap_change_percentage_24h double, circulating_supply double, "
    "total_supply double, max_supply double, ath double, ath_change_percentage double, ath_date string, "
    "roi struct<times: double, currency: string, percentage: double>, last_updated string")

# Raw record field -> market table column, in table order.
MARKET_FIELDS = [
    ("id", "coin_id"), ("current_price", "price_usd"), ("market_cap", "market_cap_usd"),
    ("total_volume", "volume_usd"), ("high_24h", "high_24h_usd"), ("low_24h", "low_24h_usd"),
    ("price_change_24h", "price_change_24h"), ("price_change_percentage_24h", "price_change_pct_24h"),
    ("market_cap_change_24h", "market_cap_change_24h"),
    ("market_cap_change_percentage_24h", "market_cap_change_pct_24h"),
]
# Raw record field -> metadata table column, in table order.
METADATA_FIELDS = [("id", "coin_id"), ("symbol", "symbol"), ("name", "name"), ("image", "image_url"),
                   ("market_cap_rank", "market_cap_rank"), ("max_supply", "max_supply")]
MARKET_COLUMNS = [c for _, c in MARKET_FIELDS]
METADATA_COLUMNS = [c for _, c in METADATA_FIELDS]
LABEL_PREFIX = "market_data_transformed_"
DEFAULT_RUN_TS = "2024-06-01 00:00:00"
SNAPSHOT_IN_NAME = r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?)\.json$"


def snapshot_time(path: Column) -> Column:
    """The snapshot date-time written in a landed file's name."""
    text = F.regexp_extract(path, SNAPSHOT_IN_NAME, 1)
    return F.when(text != "", text.try_cast("timestamp"))


def is_json_name(path: Column) -> Column:
    """True when the text after the last '.' is exactly ``json``."""
    return path.rlike(r"\.json$")


def latest_landing(files: DataFrame) -> DataFrame:
    """One row per file path: its latest landing, as an object store keeps after an overwrite.

    Identical repeated landings collapse to one; when the same path landed
    twice with different bodies, the later ``landed_at`` wins (then the
    greater body, so the choice is repeatable).
    """
    best = F.max(F.struct("landed_at", "body")).alias("latest")
    return files.groupBy("file_path").agg(best).select("file_path", "latest.landed_at", "latest.body")


def parse_snapshots(files: DataFrame) -> DataFrame:
    """Valid snapshot files among rows of ``file_path, body`` (one row per file).

    Keeps files whose name ends in ``.json`` and whose body is a JSON array,
    with the array's elements (as JSON texts) and the snapshot time.
    """
    return (files.select("file_path", parse_json_array(F.col("body")).alias("elements"))
            .filter(is_json_name(F.col("file_path")) & F.col("elements").isNotNull())
            .withColumn("snapshot_ts", snapshot_time(F.col("file_path"))))


def valid_snapshot_files(files: DataFrame) -> DataFrame:
    """Valid snapshot files, one row per file path, with their elements and snapshot time."""
    return parse_snapshots(latest_landing(files))


def skipped_files(files: DataFrame) -> DataFrame:
    """Landed files that are skipped, with the reason."""
    distinct = latest_landing(files)
    parsed = parse_json_array(F.col("body"))
    reason = (F.when(~is_json_name(F.col("file_path")), F.lit("not a .json file"))
              .when(parsed.isNull(), F.lit("body is not a JSON array")))
    return distinct.select("file_path", reason.alias("reason")).filter(F.col("reason").isNotNull())


def all_records(snapshots: DataFrame) -> DataFrame:
    """Every record of every valid file: position, raw JSON text and parsed record."""
    return (snapshots.select("file_path", "snapshot_ts",
                             F.posexplode("elements").alias("position", "record_json"))
            .withColumn("rec", F.from_json("record_json", RECORD_SCHEMA)))


def first_records(snapshots: DataFrame) -> DataFrame:
    """Per file, the first record of each asset id (NULL ids dropped).

    Records are exploded and parsed once each; the smallest position per
    (file, id) is a partial-then-final ``min`` aggregate, so a file's
    records move at most once and a repeated id never multiplies rows.
    """
    recs = all_records(snapshots).filter(F.col("rec.id").isNotNull())
    first = F.min(F.struct("position", "rec")).alias("first")
    return (recs.groupBy("file_path", "snapshot_ts", F.col("rec.id").alias("__id")).agg(first)
            .select("file_path", "snapshot_ts", "first.position", "first.rec"))


def _fields(rec: str, fields: list[tuple[str, str]]) -> list[Column]:
    return [F.col(rec)[src].alias(dst) for src, dst in fields]


def first_market_rows(snapshots: DataFrame) -> DataFrame:
    """Market columns of the first record of each asset in each file."""
    return first_records(snapshots).select("file_path", "snapshot_ts", *_fields("rec", MARKET_FIELDS))


def first_metadata_rows(snapshots: DataFrame) -> DataFrame:
    """Metadata columns of the first record of each asset in each file."""
    return first_records(snapshots).select("file_path", *_fields("rec", METADATA_FIELDS))


def latest_records(snapshots: DataFrame) -> DataFrame:
    """Per asset id, the record from the latest snapshot (then greatest path, then position)."""
    recs = all_records(snapshots).filter(F.col("rec.id").isNotNull())
    best = F.max(F.struct("snapshot_ts", "file_path", "position", "rec")).alias("best")
    return (recs.groupBy(F.col("rec.id").alias("coin_id")).agg(best)
            .select("coin_id", "best.snapshot_ts", "best.file_path", "best.position", "best.rec"))


def market_table(snapshots: DataFrame, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Key and nine market measures per asset, stamped with ``run_ts``."""
    return latest_records(snapshots).select(
        *_fields("rec", MARKET_FIELDS), F.lit(run_ts).cast("timestamp").alias("extracted_at"))


def metadata_table(snapshots: DataFrame, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Six descriptive fields per asset, stamped with ``run_ts``."""
    return latest_records(snapshots).select(
        *_fields("rec", METADATA_FIELDS), F.lit(run_ts).cast("timestamp").alias("extracted_at"))


def latest_market_view(snapshots: DataFrame) -> DataFrame:
    """Latest market values per asset with its descriptive fields.

    Market and metadata tables keep the same record per asset, so their
    join on ``coin_id`` is a projection of one grouped aggregate.
    """
    return latest_records(snapshots).select(
        "coin_id", F.col("rec.symbol").alias("symbol"), F.col("rec.name").alias("name"),
        F.col("rec.market_cap_rank").alias("market_cap_rank"),
        F.col("rec.current_price").alias("price_usd"), F.col("rec.market_cap").alias("market_cap_usd"),
        "snapshot_ts")


def top_n_per_snapshot(snapshots: DataFrame, n: int = 50) -> DataFrame:
    """Top ``n`` assets by market cap in each snapshot (NULL last), ties by coin id, with 1-based rank."""
    assets = first_records(snapshots).select("file_path", F.col("rec.id").alias("coin_id"), F.col("rec.market_cap").alias("market_cap_usd"))
    ranked = top_n_per_group(assets, ["file_path"], [F.desc_nulls_last("market_cap_usd"), F.asc("coin_id")], n)
    return ranked.select("file_path", "coin_id", "rank", "market_cap_usd")


def roi_percentages(snapshots: DataFrame) -> DataFrame:
    """The nested return-on-investment percentage of every record (NULL when absent)."""
    return all_records(snapshots).select("file_path", "position", F.col("rec.id").alias("coin_id"),
                                         F.col("rec.roi.percentage").alias("roi_percentage"))


def date_labels(snapshots: DataFrame) -> DataFrame:
    """The dated folder label of each snapshot file."""
    return snapshots.select("file_path", "snapshot_ts",
                            F.concat(F.lit(LABEL_PREFIX), F.date_format("snapshot_ts", "yyyy-MM-dd"))
                            .alias("label"))


def json_manifest(files: DataFrame) -> DataFrame:
    """Distinct landed paths whose extension is exactly ``json``."""
    return files.select("file_path").filter(is_json_name(F.col("file_path"))).distinct()


def store_snapshot_arrays(snapshots: DataFrame, path: str) -> str:
    """Store each snapshot's ``elements`` as one compact JSON array; an empty snapshot is stored as ``[]``.

    Writes one folder per file path (the path is the partition value) with a
    single one-line text file holding the array.
    """
    array = F.concat(F.lit("["), F.array_join("elements", ","), F.lit("]"))
    snapshots.select("file_path", array.alias("value")).write.mode("overwrite").partitionBy("file_path").text(path)
    return path


def read_snapshot_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read stored snapshot arrays back: one row per (file_path, position), records as they were written."""
    raw = spark.read.schema("value string, file_path string").option("wholetext", "true").text(path)
    return with_json_elements(raw, "value").select("file_path", F.posexplode("elements").alias("position", "record_json"))


# --- jobs: (spark, tables_dir) -> DataFrame -------------------------------------

def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_snapshot_files(read_table(spark, tables_dir, "coin_snapshot_files"))


def first_per_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_market_rows(_snapshots(spark, tables_dir))


def market_refine_job(spark: SparkSession, tables_dir: str, run_ts: str = DEFAULT_RUN_TS,
                      out_root: str | None = None) -> DataFrame:
    """Refine the market table and write it as header CSV under its run-date folder."""
    out_root = out_root or job_dir(spark, "coin-refined")
    market = market_table(_snapshots(spark, tables_dir), run_ts)
    write_dated(market, out_root, "market_data", str(run_ts)[:10])
    return market


def metadata_refine_job(spark: SparkSession, tables_dir: str, run_ts: str = DEFAULT_RUN_TS,
                        out_root: str | None = None) -> DataFrame:
    """Refine the metadata table, write it under its run-date folder, report skipped files."""
    out_root = out_root or job_dir(spark, "coin-refined")
    files = read_table(spark, tables_dir, "coin_snapshot_files")
    meta = metadata_table(valid_snapshot_files(files), run_ts)
    write_dated(meta, out_root, "coin_metadata", str(run_ts)[:10])
    write_csv(skipped_files(files), f"{out_root}/skipped_files")
    return meta


def latest_market_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_market_view(_snapshots(spark, tables_dir))


def top_n_job(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    return top_n_per_snapshot(_snapshots(spark, tables_dir), n)


def roi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roi_percentages(_snapshots(spark, tables_dir))


def date_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return date_labels(_snapshots(spark, tables_dir))


def manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_manifest(read_table(spark, tables_dir, "coin_snapshot_files"))


def landing_roundtrip_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every valid snapshot's records as one JSON array file and read them back."""
    out_dir = out_dir or job_dir(spark, "coin-landing")
    files = latest_landing(read_table(spark, tables_dir, "coin_snapshot_files")).filter(is_json_name(F.col("file_path")))
    path = store_snapshot_arrays(with_json_elements(files, "body").filter("elements is not null"), f"{out_dir}/landing")
    return read_snapshot_arrays(spark, path).select("file_path", F.col("position").cast("int"),
                                                    "record_json")


# --- reference SQL (DuckDB) for tests -----------------------------------------

_RECORDS_SQL = r"""
WITH f AS (
  SELECT file_path, body FROM (
    SELECT file_path, body,
           row_number() OVER (PARTITION BY file_path ORDER BY landed_at DESC, body DESC) AS rn
    FROM coin_snapshot_files)
  WHERE rn = 1 AND regexp_matches(file_path, '\.json$') AND json_valid(body) AND json_type(body) = 'ARRAY'),
r AS (
  SELECT file_path,
         TRY_CAST(regexp_extract(file_path, '(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?)\.json$', 1)
                  AS TIMESTAMP) AS snapshot_ts,
         g.i AS position, json_extract(body, '$[' || g.i || ']') AS rec
  FROM f, generate_series(0, CAST(json_array_length(body) AS BIGINT) - 1) AS g(i))
"""

MANIFEST_SQL = r"""
SELECT DISTINCT file_path FROM coin_snapshot_files WHERE regexp_matches(file_path, '\.json$')
"""

DATE_LABELS_SQL = _RECORDS_SQL + """
SELECT DISTINCT file_path, snapshot_ts, 'market_data_transformed_' || strftime(snapshot_ts, '%Y-%m-%d') AS label
FROM (SELECT f.file_path, TRY_CAST(regexp_extract(f.file_path,
        '(\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d+)?)\\.json$', 1) AS TIMESTAMP) AS snapshot_ts FROM f)
"""

ROI_SQL = _RECORDS_SQL + """
SELECT file_path, CAST(position AS INTEGER) AS position, rec->>'id' AS coin_id,
       TRY_CAST(rec->'roi'->>'percentage' AS DOUBLE) AS roi_percentage FROM r
"""

_MARKET_SELECT = """rec->>'id' AS coin_id, TRY_CAST(rec->>'current_price' AS DOUBLE) AS price_usd,
  TRY_CAST(rec->>'market_cap' AS DOUBLE) AS market_cap_usd, TRY_CAST(rec->>'total_volume' AS DOUBLE) AS volume_usd,
  TRY_CAST(rec->>'high_24h' AS DOUBLE) AS high_24h_usd, TRY_CAST(rec->>'low_24h' AS DOUBLE) AS low_24h_usd,
  TRY_CAST(rec->>'price_change_24h' AS DOUBLE) AS price_change_24h,
  TRY_CAST(rec->>'price_change_percentage_24h' AS DOUBLE) AS price_change_pct_24h,
  TRY_CAST(rec->>'market_cap_change_24h' AS DOUBLE) AS market_cap_change_24h,
  TRY_CAST(rec->>'market_cap_change_percentage_24h' AS DOUBLE) AS market_cap_change_pct_24h"""

FIRST_PER_FILE_SQL = _RECORDS_SQL + f"""
, firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_path, rec->>'id' ORDER BY position) AS rn
                 FROM r WHERE rec->>'id' IS NOT NULL) WHERE rn = 1)
SELECT file_path, snapshot_ts, {_MARKET_SELECT} FROM firsts
"""

TOP_N_SQL = _RECORDS_SQL + """
, firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_path, rec->>'id' ORDER BY position) AS rn
                 FROM r WHERE rec->>'id' IS NOT NULL) WHERE rn = 1),
ranked AS (
  SELECT file_path, rec->>'id' AS coin_id, TRY_CAST(rec->>'market_cap' AS DOUBLE) AS market_cap_usd,
         row_number() OVER (PARTITION BY file_path
                            ORDER BY TRY_CAST(rec->>'market_cap' AS DOUBLE) DESC NULLS LAST, rec->>'id') AS rank
  FROM firsts)
SELECT file_path, coin_id, CAST(rank AS INTEGER) AS rank, market_cap_usd FROM ranked WHERE rank <= 50
"""

_LATEST_SQL = _RECORDS_SQL + """
, latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rec->>'id'
                                              ORDER BY snapshot_ts DESC, file_path DESC, position DESC) AS rn
                 FROM r WHERE rec->>'id' IS NOT NULL) WHERE rn = 1)
"""

MARKET_REFINE_SQL = _LATEST_SQL + f"""
SELECT {_MARKET_SELECT}, TIMESTAMP '2024-06-01 00:00:00' AS extracted_at FROM latest
"""

METADATA_REFINE_SQL = _LATEST_SQL + """
SELECT rec->>'id' AS coin_id, rec->>'symbol' AS symbol, rec->>'name' AS name, rec->>'image' AS image_url,
       TRY_CAST(rec->>'market_cap_rank' AS INTEGER) AS market_cap_rank,
       TRY_CAST(rec->>'max_supply' AS DOUBLE) AS max_supply,
       TIMESTAMP '2024-06-01 00:00:00' AS extracted_at FROM latest
"""

LATEST_VIEW_SQL = _LATEST_SQL + """
SELECT rec->>'id' AS coin_id, rec->>'symbol' AS symbol, rec->>'name' AS name,
       TRY_CAST(rec->>'market_cap_rank' AS INTEGER) AS market_cap_rank,
       TRY_CAST(rec->>'current_price' AS DOUBLE) AS price_usd,
       TRY_CAST(rec->>'market_cap' AS DOUBLE) AS market_cap_usd, snapshot_ts FROM latest
"""
