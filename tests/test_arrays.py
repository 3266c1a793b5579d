"""Array and map functions against Python lists and dicts."""

import pytest
from pyspark.sql import functions as F

from tablecraft.functions import arrays as A

LISTS = [[], [1], [1, 2, 3], [5, 4, 3, 2, 1, 0], None]


@pytest.mark.parametrize("i", [0, 2, -1, -7, 9])
def test_element(spark, i):
    df = spark.createDataFrame([(x,) for x in LISTS], "a array<int>")
    got = [r[0] for r in df.select(A.element("a", i)).collect()]
    want = [None if x is None or not (-len(x) <= i < len(x)) else x[i] for x in LISTS]
    assert got == want


@pytest.mark.parametrize("start,stop,step", [(None, None, 1), (1, None, 2), (-3, None, 1), (0, -1, 2),
                                             (-50, 2, 1), (4, 1, 1)])
def test_list_slice(spark, start, stop, step):
    df = spark.createDataFrame([(x,) for x in LISTS], "a array<int>")
    got = [r[0] for r in df.select(A.list_slice("a", start, stop, step)).collect()]
    want = [None if x is None else x[start:stop:step] for x in LISTS]
    assert got == want


@pytest.mark.parametrize("i", [0, 1, -1, 10, -10])
def test_insert(spark, i):
    df = spark.createDataFrame([(x,) for x in LISTS if x is not None], "a array<int>")
    got = [r[0] for r in df.select(A.insert("a", i, 9)).collect()]
    want = []
    for x in LISTS:
        if x is None:
            continue
        y = list(x)
        y.insert(i, 9)
        want.append(y)
    assert got == want


def test_sets_and_maps(spark):
    df = spark.createDataFrame([([3, 1, 3], [1, 4])], "a array<int>, b array<int>")
    r = df.select(A.set_union("a", "b").alias("u"), A.set_intersection("a", "b").alias("i"),
                  A.set_symmetric_difference("a", "b").alias("x"), A.set_add("a", 2).alias("s")).first()
    assert (r.u, r.i, r.x, r.s) == ([1, 3, 4], [1], [3, 4], [1, 2, 3])
    m = spark.createDataFrame([({"a": 1},)], "m map<string,int>")
    out = m.select(A.map_set("m", "a", 5).alias("s"), A.map_increment("m", "b").alias("n"),
                   A.map_get("m", "z", 0).alias("g")).first()
    assert out.s == {"a": 5} and out.n == {"a": 1, "b": 1} and out.g == 0


def test_records_to_rows(spark):
    df = spark.createDataFrame([(1, [(1, "x"), (2, "y")])], "k int, recs array<struct<a:int,b:string>>")
    rows = A.records_to_rows(df, "recs", "pos").collect()
    assert [(r.k, r.pos, r.a, r.b) for r in rows] == [(1, 0, 1, "x"), (1, 1, 2, "y")]
    assert A.records_to_rows(df, "recs").columns == ["k", "a", "b"]
    assert df.select(A.any_match("recs", lambda e: e["a"] > 1)).first()[0] is True
    assert df.select(F.size(A.keep("recs", lambda e: e["a"] > 1))).first()[0] == 1
