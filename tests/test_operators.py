"""DataFrame operators on small rows built here, including odd ones."""

import pytest
from pyspark.sql import functions as F

from oracle import rows_of
from tablecraft.operators import clean, combine, constraints
from tablecraft.sources.tables import chain_views
from tablecraft.plans import retail


@pytest.fixture()
def pairs(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "z")], "k int, v string")
    b = spark.createDataFrame([(2, None), (3, "z"), (4, "w")], "k int, v string")
    return a, b


def test_set_operations(pairs):
    a, b = pairs
    assert sorted(map(tuple, combine.set_union(a, b).collect()), key=str) == \
        sorted([(1, "x"), (2, None), (3, "z"), (4, "w")], key=str)
    assert sorted(map(tuple, combine.set_intersect(a, b).collect()), key=str) == \
        sorted([(2, None), (3, "z")], key=str)
    assert sorted(map(tuple, combine.set_symmetric_difference(a, b).collect()), key=str) == \
        sorted([(1, "x"), (4, "w")], key=str)


def test_union_tagged_and_shape(spark, pairs):
    a, b = pairs
    u = combine.union_tagged({"first": a, "second": b}, "source")
    assert u.count() == 7 and u.columns == ["k", "v", "source"]
    report = constraints.expect_shape(u, rows=7, columns=["k", "v", "source"]).first()
    assert report.ok and report.rows == 7
    assert not constraints.expect_shape(u, rows=6).first().ok


def test_dedup_by_key_keeps_latest(spark):
    # Made-up snapshot rows for the test, one key repeated with a tie on time.
    df = spark.createDataFrame([("a", 1, 5.0), ("a", 3, 7.0), ("a", 3, 6.0), ("b", 2, 1.0)],
                               "id string, ts int, v double")
    out = clean.dedup_by_key(df, ["id"], [F.col("ts").desc(), F.col("v").desc()])
    assert sorted(map(tuple, out.collect())) == [("a", 3, 7.0), ("b", 2, 1.0)]


def test_rename_cast_lookup_normalize(spark):
    df = spark.createDataFrame([(" A ", "12", "x"), ("b", "1.5", "y"), (None, "n/a", "z")],
                               "name string, n string, other string")
    renamed = clean.project_rename(df, {"n": "count", "name": "label"})
    assert renamed.columns == ["count", "label"]
    cast = clean.cast_columns(renamed, {"count": "double"})
    assert [r["count"] for r in cast.collect()] == [12.0, 1.5, None]
    norm = clean.normalize_strings(df, {"name": "lower", "other": "upper"})
    assert [r.name for r in norm.collect()] == ["a", "b", None]
    assert clean.lookup_by_key(df, "other", ["y", "y", "q"]).count() == 1


def test_constraint_queries(spark):
    parents = spark.createDataFrame([(1,), (2,), (2,)], "id long")
    child = spark.createDataFrame([(10, 1), (11, 3), (12, None), (13, 3)], "cid long, pid long")
    assert sorted(r.cid for r in constraints.orphans(child, "pid", parents).collect()) == [11, 13]
    dup = constraints.duplicate_keys(spark.createDataFrame([(1,), (2,), (2,), (None,)], "k long"), "k")
    assert sorted(map(tuple, dup.collect()), key=str) == sorted([(2, 2), (None, 1)], key=str)
    vals = spark.createDataFrame([(1, "Basic"), (2, "basic"), (3, None), (4, "x" * 30)], "id int, p string")
    assert sorted(r.id for r in constraints.outside_domain(vals, "p", ["Basic"]).collect()) == [2, 4]
    assert [r.id for r in constraints.too_long(vals, "p", 20).collect()] == [4]
    with_default = constraints.apply_defaults(vals.drop("p"), {"p": F.lit("Basic")})
    assert with_default.filter("p = 'Basic'").count() == 4
    kept = constraints.apply_defaults(vals, {"p": F.lit("Basic")})
    assert kept.filter(F.col("p").isNull()).count() == 1


def test_chain_views(spark):
    base = spark.createDataFrame([(" a ", 1), ("b", 0), ("b", 0)], "s string, q int")
    out = chain_views(spark, base, "chain_raw", {
        "chain_trimmed": "SELECT trim(s) AS s, q FROM chain_raw",
        "chain_distinct": "SELECT DISTINCT * FROM chain_trimmed",
        "chain_valid": "SELECT * FROM chain_distinct WHERE q >= 1",
    })
    assert rows_of(out) == rows_of(spark.createDataFrame([("a", 1)], "s string, q int"))


def test_distinct_rows_are_dealt_into_parts_before_any_task_keeps_them(spark):
    raw = spark.createDataFrame([("2024-01-01 10:00:00", 1, 2, " de", "Web", "ad", 2.0, 3, "", None)] * 3
                                + [(None, 1, 2, "de", "web", "ad", 2.0, 3, None, None)], retail.RAW_SCHEMA)
    for clean in (retail.clean_events(raw), retail.clean_events_sql(spark, raw, "dealt_rows")):
        plan = clean._jdf.queryExecution().executedPlan().toString()
        assert "REBALANCE_PARTITIONS_BY_COL" in plan[plan.rindex("HashAggregate"):]
        assert clean.count() == 2
