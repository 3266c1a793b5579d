"""Catalog tables, file round trips and per-task clients."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablecraft.operators.udf import apply_function, map_with_client
from tablecraft.sources import tables
from tablecraft.sources.files import read_csv_format, read_csv_strings
from tablecraft.sources.sinks import write_csv, write_dated
from pyspark.sql import types as T


def test_create_append_replace(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    tables.create_namespace(spark, "shop_test", replace=True, location=f"{root}/db")
    tables.create_table(spark, "shop_test.items", "id bigint, name string", f"{root}/items")
    rows = spark.createDataFrame([("b", 2), ("a", 1)], "name string, id bigint")
    tables.table_append(rows, "shop_test.items")
    tables.table_append(rows, "shop_test.items")
    assert spark.table("shop_test.items").count() == 4
    tables.table_replace(rows.limit(1), "shop_test.items")
    assert spark.table("shop_test.items").count() == 1
    spark.sql("DROP DATABASE shop_test CASCADE")


def test_csv_keeps_padding_and_nulls(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    # Made-up values with padding, an empty string, a comma and a quote.
    df = spark.createDataFrame([(" a ", None), ("", "x,y"), ('say "hi"', "z")], "s string, t string")
    write_csv(df, f"{root}/out")
    back = read_csv_strings(spark, f"{root}/out").collect()
    assert sorted((r.s or "", r.t or "") for r in back) == sorted(
        [(" a ", ""), ("", "x,y"), ('say "hi"', "z")])


def test_warehouse_format_null_tokens_and_rejects(spark):
    root = tempfile.mkdtemp(prefix="fmt-")
    path = os.path.join(root, "load.csv")
    # Made-up rows for the test: NULL spellings, a short fraction, and one
    # deliberately broken line with too few fields.
    with open(path, "w") as fh:
        fh.write("id,price,at\n1,NULL,2024-03-01 10:00:00.000001\n2,null,\n3,,2024-03-02 00:00:00.5\n"
                 "4,2.5,2024-03-03 01:02:03.000000\nbad,row\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("price", T.DoubleType()),
                           T.StructField("at", T.TimestampType())])
    loaded, rejected = read_csv_format(spark, path, schema)
    got = {r.id: (r.price, r.at) for r in loaded.collect()}
    assert set(got) == {1, 2, 3, 4} and got[1][0] is None and got[2] == (None, None)
    assert got[4][0] == 2.5
    assert rejected.count() == 1


def test_dated_folder_overwrites_only_its_date(spark):
    root = tempfile.mkdtemp(prefix="dated-")
    df = spark.createDataFrame([(1,)], "x int")
    write_dated(df, root, "market", "2024-06-01", fmt="parquet")
    write_dated(df, root, "market", "2024-06-02", fmt="parquet")
    write_dated(spark.createDataFrame([(2,), (3,)], "x int"), root, "market", "2024-06-01", fmt="parquet")
    back = spark.read.parquet(f"{root}/market")
    counts = {r.run_date.isoformat() if hasattr(r.run_date, "isoformat") else str(r.run_date): r["count"]
              for r in back.groupBy("run_date").count().collect()}
    assert counts == {"2024-06-01": 2, "2024-06-02": 1}


def test_user_function_and_client(spark):
    df = spark.createDataFrame([(1, 2.0), (2, None)], "k int, x double")

    def double_and_label(x: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"twice": x * 2, "label": x.map(lambda v: None if pd.isna(v) else "v")})

    out = apply_function(df, double_and_label, ["x"], "twice double, label string", keep=["k"])
    assert {r.k: (r.twice, r.label) for r in out.collect()} == {1: (4.0, "v"), 2: (None, None)}

    class Scaler:  # a stand-in for a model client, built once per task
        def __init__(self):
            self.factor = 10.0

    res = map_with_client(df, Scaler, lambda c, b: b.assign(x=b.x * c.factor), "k int, x double")
    assert sorted((r.k, r.x) for r in res.collect() if r.x is not None) == [(1, 20.0)]
    assert res.filter(F.col("x").isNull()).count() == 1


def test_only_a_missing_path_is_an_empty_table(spark, tmp_path):
    from tablecraft.session import parquet_or_empty
    assert parquet_or_empty(spark, str(tmp_path / "none"), "a long").count() == 0
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part.parquet").write_text("made up for the test: not Parquet")
    with pytest.raises(Exception):
        parquet_or_empty(spark, str(tmp_path / "bad"), "a long").count()


def test_request_bodies_must_be_one_object(spark):
    from tablecraft.plans.profiles import parse_requests
    bodies = {1: '\n\t {"query": "x"} \n', 2: '{"query": "x"} junk', 3: '["query"]', 4: None, 5: '{"query": ""}'}  # made up for the test
    df = spark.createDataFrame(list(bodies.items()), "request_id int, body string")
    assert {r.request_id: r.status for r in parse_requests(df).collect()} == {1: 200, 2: 400, 3: 400, 4: 400, 5: 400}
