"""Incremental jobs: waves of files, stops and restarts, replays and repeats."""

import json
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from oracle import rows_of
from tablecraft.plans import retail as R
from tablecraft.plans.catalogue import SCHEMAS
from tablecraft.streaming import charts
from tablecraft.streaming import coins as CS
from tablecraft.streaming import retail as RS
from tablecraft.streaming import watch as WS

# Made-up shop events for the test: an exact repeat across waves, a repeat that
# differs only in padding and case, a blank country, invalid rows and a bad time.
WAVE_1 = [
    ("2024-03-01T10:00:00", 1, 1000, "US", " Mobile ", "ads", 10.0, 2, None, "A@x.com"),
    ("2024-03-01T11:00:00", 2, 1001, " ", "desktop", "seo", 5.5, 1, " sale ", "b@x.com"),
    ("not a time", 3, 1002, "GB", "tablet", "ads", 7.0, 1, None, None),
    ("2024-03-02 09:00:00", 1, 1000, "US", "mobile", "ads", 0.0, 1, None, "a@x.com"),
]
WAVE_2 = [
    ("2024-03-01T10:00:00", 1, 1000, "US", "MOBILE", "ads", 10.0, 2, None, " a@x.com "),
    ("2024-03-01T10:00:00", 1, 1000, "US", " Mobile ", "ads", 10.0, 2, None, "A@x.com"),
    ("2024-03-03T08:00:00", 4, 1003, "us", "mobile", "email", 3.25, 4, None, "d@x.com"),
    ("2024-03-03T08:30:00", None, 1003, None, None, None, float("nan"), 2, None, None),
]


def test_revenue_stream_survives_restart_and_repeats(spark):
    root = tempfile.mkdtemp(prefix="stream-retail-")
    landing, state = f"{root}/landing", f"{root}/state"
    spark.createDataFrame(WAVE_1, R.RAW_SCHEMA).write.parquet(f"{landing}/w1")
    RS.run_revenue_stream(spark, landing, state)
    spark.createDataFrame(WAVE_2, R.RAW_SCHEMA).write.parquet(f"{landing}/w2")
    RS.run_revenue_stream(spark, landing, state)  # restart picks up only the new file
    RS.run_revenue_stream(spark, landing, state)  # nothing new: nothing changes
    got = RS.revenue_report(spark, state)
    want = R.revenue_by_country(R.clean_events(spark.createDataFrame(WAVE_1 + WAVE_2, R.RAW_SCHEMA)))
    assert rows_of(got) == rows_of(want)
    assert {r.country: r.rows for r in got.collect()} == {"US": 1, None: 1, "GB": 1, "us": 1}


def test_watch_stream_keeps_each_row_once(spark):
    root = tempfile.mkdtemp(prefix="stream-watch-")
    landing, state = f"{root}/landing", f"{root}/state"
    ts = F.to_timestamp(F.lit("2024-03-01 00:00:00"))
    wave = spark.range(0, 50).select(F.col("id").alias("history_id"), (F.col("id") % 7).alias("user_id"),
                                     (F.col("id") % 5).alias("movie_id"), ts.alias("watched_at"))
    wave.write.parquet(f"{landing}/w1")
    WS.run_watch_dedup_stream(spark, landing, state)
    wave.filter("history_id < 20").write.parquet(f"{landing}/w1_again")
    wave.union(wave).select((F.col("history_id") + 40).alias("history_id"), "user_id", "movie_id",
                            "watched_at").write.parquet(f"{landing}/w2")
    WS.run_watch_dedup_stream(spark, landing, state)
    WS.run_watch_dedup_stream(spark, landing, state)
    rows = WS.watch_rows(spark, state)
    assert rows.count() == 90 == rows.select("history_id").distinct().count()
    assert [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields] == \
        [c.strip() for c in SCHEMAS["watch_history"].split(",")]


def test_daily_lists_take_late_rows_and_ignore_repeats(spark, tmp_path):
    # Made-up views: history_id, user_id, movie_id and day of March 2024.
    first = [(1, 1, 7, 2), (2, 2, 7, 2), (3, 1, 8, 2), (4, 1, 8, 2), (5, None, 9, 3), (6, 3, 7, None), (7, 3, None, 2)]
    late = [(2, 2, 7, 2), (8, 1, 8, 1), (9, 2, 9, 2), (10, 3, 9, 2), (11, 1, 7, 2), (12, 4, 99, 2), (13, 5, 8, 4)]
    movies = spark.createDataFrame([(7, "Seven"), (7, "Seven"), (8, None), (9, "Nine")], "movie_id long, title string")
    state, landing = f"{tmp_path}/state", f"{tmp_path}/landing"
    assert charts.daily_top_movies(spark, state, movies).count() == 0
    for name, views in (("a", first), ("b", late)):
        df = spark.createDataFrame(views, "history_id long, user_id long, movie_id long, day int")
        df.selectExpr("history_id", "user_id", "movie_id", "cast(make_date(2024, 3, day) as timestamp) as watched_at").write.parquet(f"{landing}/{name}")
        charts.run_daily_watch_stream(spark, landing, state)
        got = {(r.watch_date.day, r.rank, *r[2:]) for r in charts.daily_top_movies(spark, state, movies, n=2).collect()}
        if name == "a":
            assert got == {(2, 1, 7, "Seven", 2, 2, None), (2, 2, 8, None, 1, 2, None), (3, 1, 9, "Nine", 0, 1, None)}
    assert got == {(1, 1, 8, None, 1, 1, None), (2, 1, 7, "Seven", 2, 3, None), (2, 2, 9, "Nine", 2, 2, None),
                   (3, 1, 9, "Nine", 0, 1, 2), (4, 1, 8, None, 1, 1, None)}


def _snapshot(path, ids):
    # Made-up market records for the test; the first id repeats within the file.
    recs = [{"id": i, "symbol": i[:3], "name": i.title(), "current_price": float(n + 1),
             "market_cap": float(1000 - n), "market_cap_rank": n + 1} for n, i in enumerate(ids)]
    return path, json.dumps(recs + recs[:1])


def test_refine_stream_restart_and_replay(spark):
    root = tempfile.mkdtemp(prefix="stream-coins-")
    landing, out = f"{root}/landing", f"{root}/refined"
    first = [_snapshot("raw/feed-0/cryptodata_raw_2024-03-01 10:00:00.000001.json", ["aa", "bb"]),
             ("raw/feed-0/notes.tmp", "not json")]
    second = [_snapshot("raw/feed-1/cryptodata_raw_2024-03-02 10:00:00.000002.json", ["bb", "cc", "dd"]),
              ("raw/feed-1/cryptodata_raw_2024-03-02 11:00:00.000000.json", "[{\"id\": \"ee\"")]
    CS.write_landing(spark.createDataFrame(first, "file_path string, body string"), landing)
    CS.run_refine_stream(spark, landing, out)
    CS.write_landing(spark.createDataFrame(second, "file_path string, body string"), landing)
    CS.run_refine_stream(spark, landing, out)
    CS.run_refine_stream(spark, landing, out)
    got = CS.refined_union(spark, out).collect()
    keys = sorted((r.table, r.coin_id) for r in got)
    assert keys == sorted([(t, c) for t in ("market", "metadata") for c in ("aa", "bb", "bb", "cc", "dd")])
    # Replaying the first batch overwrites its own folder instead of adding rows.
    first_paths = [p for p, _ in first]
    files = CS.read_landing(spark, landing).filter(F.col("file_path").isin(first_paths))
    before = rows_of(CS.refined_union(spark, out))
    CS._refine_batch(files, out, "batch_id=0", "2024-06-01 00:00:00")
    CS._refine_batch(files, out, "batch_id=0", "2024-06-01 00:00:00")
    assert rows_of(CS.refined_union(spark, out)) == before


def test_auto_ingest_loads_each_file_once(spark):
    root = tempfile.mkdtemp(prefix="stream-csv-")
    schema = T.StructType([T.StructField("coin_id", T.StringType()), T.StructField("price", T.DoubleType())])
    # Made-up CSV files for the test with the three NULL spellings.
    spark.createDataFrame([("a", "1.5"), ("b", "NULL")], "coin_id string, price string") \
        .coalesce(1).write.option("header", "true").csv(f"{root}/csv/w1")
    CS.run_auto_ingest(spark, f"{root}/csv", f"{root}/table", schema)
    spark.createDataFrame([("c", "null"), ("d", "")], "coin_id string, price string") \
        .coalesce(1).write.option("header", "true").option("emptyValue", "").csv(f"{root}/csv/w2")
    CS.run_auto_ingest(spark, f"{root}/csv", f"{root}/table", schema)
    CS.run_auto_ingest(spark, f"{root}/csv", f"{root}/table", schema)
    tables = {"prices": (f"{root}/table", schema)}
    rows = CS.warehouse_rows(spark, tables).collect()
    assert sorted(json.loads(r.row_json)["coin_id"] for r in rows) == ["a", "b", "c", "d"]
    assert [json.loads(r.row_json).get("price") for r in rows if "\"a\"" in r.row_json] == [1.5]
    assert all(json.loads(r.row_json)["price"] is None for r in rows if "\"a\"" not in r.row_json)
    status = CS.ingest_status(spark, tables).collect()
    assert sorted(r.rows for r in status) == [2, 2]


def test_two_ingest_runs_on_one_day_keep_both(spark):
    root = tempfile.mkdtemp(prefix="ingest-runs-")
    landing, processed, out = f"{root}/landing", f"{root}/processed", f"{root}/refined"
    first = [_snapshot("raw/feed-0/cryptodata_raw_2024-03-01 10:00:00.000001.json", ["aa", "bb"])]
    second = [_snapshot("raw/feed-0/cryptodata_raw_2024-03-01 12:00:00.000001.json", ["cc"]),
              ("raw/feed-0/readme.txt", "not a snapshot")]
    CS.write_landing(spark.createDataFrame(first, "file_path string, body string"), landing)
    CS.ingest_and_archive(spark, landing, processed, out)
    CS.write_landing(spark.createDataFrame(second, "file_path string, body string"), landing)
    zones = {r.file_path: (r.zone, r.records) for r in CS.ingest_and_archive(spark, landing, processed, out).collect()}
    again = CS.ingest_and_archive(spark, landing, processed, out)  # nothing pending: nothing changes
    assert sorted(r.coin_id for r in CS.refined_market(spark, out).collect()) == ["aa", "bb", "cc"]
    assert zones == {first[0][0]: ("processed", 3), second[0][0]: ("processed", 2),
                     "raw/feed-0/readme.txt": ("unprocessed", None)}
    assert rows_of(again) == rows_of(spark.createDataFrame(
        [(p, z, n) for p, (z, n) in zones.items()], "file_path string, zone string, records bigint"))
