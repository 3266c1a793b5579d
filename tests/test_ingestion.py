"""Snapshot files: moved when read, taken once after a stop, replaced by later uploads, and stored as written."""

import datetime as dt
import json
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from oracle import rows_of
from tablecraft.operators.profile import order_statistics
from tablecraft.plans import coins as C
from tablecraft.sources.files import LISTING, split_json_array
from tablecraft.streaming import coins as CS

NAME = "raw/feed-0/cryptodata_raw_2024-03-0{} 10:00:00.000001.json"


def landed(spark, *files):
    """Made-up snapshots: day, hour of landing, and the ids of its assets (None: broken text)."""
    rows = [(NAME.format(day), dt.datetime(2024, 3, 9, hour), "[{" if ids is None else json.dumps([{"id": i, "current_price": hour} for i in ids]))
            for day, hour, ids in files]
    return spark.createDataFrame(rows, "file_path string, landed_at timestamp, body string")


def prices(df):
    return sorted((r.file_path[-31:-21], r.coin_id, r.price_usd) for r in df.collect())


@pytest.fixture
def zones():
    root = tempfile.mkdtemp(prefix="ingest-")
    return f"{root}/landing", f"{root}/processed", f"{root}/refined"


def test_read_files_leave_the_landing_zone(spark, zones):
    CS.write_landing(landed(spark, (1, 1, "ab"), (2, 1, "b"), (3, 1, None), (4, 1, "")), zones[0])
    got = {r.file_path: (r.zone, r.records) for r in CS.ingest_and_archive(spark, *zones, batch_files=2).collect()}
    assert got == {NAME.format(d): want for d, want in enumerate([("processed", 2), ("processed", 1), ("unprocessed", None), ("processed", 0)], 1)}
    assert len(list(Path(zones[0]).rglob("part-*.txt"))) == 1 and len(list(Path(zones[1]).rglob("part-*.txt"))) == 3


@pytest.mark.parametrize("moved_before_the_stop", [0, 1, 2])
def test_a_stopped_run_leaves_no_duplicates(spark, zones, monkeypatch, moved_before_the_stop):
    CS.write_landing(landed(spark, (1, 1, "ab"), (2, 1, "b")), zones[0])
    move, calls = CS._move, []

    def stop(*args):
        calls.append(args)
        if len(calls) > moved_before_the_stop:
            raise RuntimeError("stopped")
        move(*args)

    class OneByOne:
        __enter__ = lambda self: self
        __exit__ = lambda self, *_: None
        map = staticmethod(map)

    with monkeypatch.context() as patch:
        patch.setattr(CS, "_move", stop)
        patch.setattr(CS, "ThreadPoolExecutor", lambda **_: OneByOne())
        if moved_before_the_stop < 2:
            with pytest.raises(RuntimeError):
                CS.ingest_and_archive(spark, *zones)
        else:
            CS.ingest_and_archive(spark, *zones)
    CS.write_landing(landed(spark, (3, 2, "c")), zones[0])  # arrives before the next run
    for _ in range(2):
        CS.ingest_and_archive(spark, *zones)
        assert prices(CS.refined_market(spark, zones[2])) == [("2024-03-01", "a", 1), ("2024-03-01", "b", 1), ("2024-03-02", "b", 1), ("2024-03-03", "c", 2)]
    assert not list(Path(zones[0]).rglob("part-*.txt"))


@pytest.mark.parametrize("streamed", [True, False])
def test_a_later_upload_replaces_the_earlier_one(spark, zones, streamed):
    run = (lambda: CS.run_refine_stream(spark, zones[0], zones[2])) if streamed else (lambda: CS.ingest_and_archive(spark, *zones))
    CS.write_landing(landed(spark, (1, 1, "ab"), (1, 2, "ac"), (2, 3, "a"), (3, 1, "a")), zones[0])
    run()
    assert prices(CS.refined_market(spark, zones[2])) == [("2024-03-01", "a", 2), ("2024-03-01", "c", 2), ("2024-03-02", "a", 3), ("2024-03-03", "a", 1)]
    CS.write_landing(landed(spark, (1, 4, "d"), (2, 2, "x"), (3, 5, None)), zones[0])  # day 2: an earlier upload comes late
    run()
    assert prices(CS.refined_market(spark, zones[2])) == [("2024-03-01", "d", 4), ("2024-03-02", "a", 3)]


@pytest.mark.parametrize("read", ["loaded", "refined", "listed", "read"])
def test_many_folders_are_listed_in_few_tasks(spark, zones, tmp_path, read):
    spark.range(150).selectExpr("id as file_path", "timestamp'2024-03-09' as landed_at", "'a,1' as value").write.partitionBy("file_path", "landed_at").text(f"{tmp_path}/files")
    before, group = [spark.conf.get(key) for key in LISTING], f"listing-{read}"
    spark.sparkContext.setJobGroup(group, "lists folders")
    try:
        {"loaded": lambda: CS.run_auto_ingest(spark, f"{tmp_path}/files", zones[2], CS.MARKET_TABLE_SCHEMA),
         "refined": lambda: CS.run_refine_stream(spark, f"{tmp_path}/files", zones[2]),
         "listed": lambda: CS.list_landing(spark, f"{tmp_path}/files"),
         "read": lambda: CS.read_landing(spark, f"{tmp_path}/files")}[read]()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    tasks = [tracker.getStageInfo(s).numTasks for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    assert tasks and max(tasks) <= 64
    assert [spark.conf.get(key) for key in LISTING] == before


def test_incremental_result_equals_the_batch_result(spark, data_root, zones):
    files = spark.read.parquet(f"{data_root}/odd/coin_snapshot_files.parquet")
    want = C.first_market_rows(C.valid_snapshot_files(files))
    middle = files.selectExpr("percentile_approx(landed_at, 0.5)").first()[0]
    for wave in (F.col("landed_at") <= middle, F.col("landed_at") > middle):
        CS.write_landing(files.filter(wave), zones[0])
        CS.run_refine_stream(spark, zones[0], zones[2])
    assert rows_of(CS.refined_market(spark, zones[2]).select(want.columns)) == rows_of(want)


def test_json_elements_stay_as_written():
    text = ' [ {"b": 0.12345678901234567890123, "a": [1, {"x": "a , ]\\" b"}]},\n 41827439262.65 , "s  t", null, 1E400, {} ] '
    assert split_json_array(text) == ['{"b":0.12345678901234567890123,"a":[1,{"x":"a , ]\\" b"}]}', "41827439262.65", '"s  t"', "null", "1E400", "{}"]
    assert split_json_array("[ ]") == split_json_array("[]\n") == []
    for bad in (None, "", "{}", "[1", "[1,]", "[,]", "[1] 2", "[1 2]", "[1]]", "[", "x"):
        assert split_json_array(bad) is None


def test_landing_arrays_round_trip(spark, data_root):
    folder = tempfile.mkdtemp(prefix="arrays-")
    got = C.landing_roundtrip_job(spark, f"{data_root}/odd", folder).collect()
    files = C.latest_landing(spark.read.parquet(f"{data_root}/odd/coin_snapshot_files.parquet")).collect()
    arrays = {f.file_path: split_json_array(f.body) for f in files if f.file_path.endswith(".json")}
    assert sorted(map(tuple, got)) == sorted((p, i, e) for p, a in arrays.items() for i, e in enumerate(a or []))
    assert len(list(Path(folder).rglob("part-*.txt"))) == sum(a is not None for a in arrays.values())


def test_order_statistics_interpolate(spark):
    rows = [(4.0, None), (1.0, None), (3.0, 7), (2.0, None), (None, None)]
    got = order_statistics(spark.createDataFrame(rows, "x double, y int"), ["x", "y"], [0.0, 0.25, 0.5, 1.0]).collect()
    assert sorted(map(tuple, got)) == [("x", 0.0, 1.0), ("x", 0.25, 1.75), ("x", 0.5, 2.5), ("x", 1.0, 4.0)] + [("y", s, 7.0) for s in (0.0, 0.25, 0.5, 1.0)]
