"""Column functions and operators checked against plain Python on small rows."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablecraft.functions.numeric import floor_div_mod, parse_decimal_text, parse_percent_text, \
    parse_whole_number_text
from tablecraft.functions.temporal import parse_iso_timestamp
from tablecraft.functions.text import last_word, python_slice, strip_whitespace
from tablecraft.operators import profile
from tablecraft.operators.clean import drop_null_rows, fill_nulls
from tablecraft.operators.combine import attach_by_position, set_membership, translate_values


def test_floor_div_mod_matches_python(spark):
    rows = [(a, b) for a in [-7, -1, 0, 1, 2, 7, 250, None] for b in [2, -2, 3, 0]]
    df = spark.createDataFrame(rows, "a int, b int")
    q, r = floor_div_mod(F.col("a"), F.col("b"))
    for a, b, got_q, got_r in df.select("a", "b", q, r).collect():
        if a is None or b == 0:
            assert got_q is None and got_r is None
        else:
            assert (got_q, got_r) == divmod(a, b)


@pytest.mark.parametrize("start,stop", [(0, 3), (13, 39), (-5, None), (None, -2), (2, 1), (-50, 3)])
def test_python_slice(spark, start, stop):
    texts = ["", "abc", "Student is a junior", "héllo wörld", None, "x" * 60]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(python_slice(F.col("s"), start, stop)).collect()]
    want = [None if t is None else t[start:stop] for t in texts]
    assert got == want


def test_strip_and_last_word(spark):
    # Made-up texts with tabs, newlines and blanks for the test.
    texts = ["  a b\t", "\n\tx y z \n", "   ", "", None, "one", "Student is a Senior. "]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    out = df.select(strip_whitespace(F.col("s")), last_word(F.col("s"))).collect()
    for t, (stripped, last) in zip(texts, out):
        if t is None:
            assert stripped is None and last is None
            continue
        assert stripped == t.strip()
        words = t.split()
        assert last == (words[-1] if words else None)


def test_iso_timestamp_rules(spark):
    texts = ["2024-03-01T10:00:00", "2024-03-01 10:00:00", "2024-03-01T10:00:00.123456",
             "2024-04-31T10:00:00", "2024-04-31", "03/15/2024 10:22", "not a time", "", "  ", None,
             " 2024-03-01T10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_iso_timestamp(F.col("s"))).collect()]
    assert [g is not None for g in got] == [True, True, True] + [False] * 8


def test_number_text_parsers(spark):
    rows = [("538176.0", "12", "-2.47%"), ("n/a", "123.0", "2.47"), ("1,234.5", "", "--"),
            ("", "n/a", "%"), (None, "12.5", "+3%")]
    df = spark.createDataFrame(rows, "p string, v string, d string")
    got = df.select(parse_decimal_text(F.col("p")), parse_whole_number_text(F.col("v")),
                    parse_percent_text(F.col("d"))).collect()
    assert [tuple(r) for r in got] == [(538176.0, 12, -2.47), (None, 123, None), (None, None, None),
                                       (None, None, None), (None, None, 3.0)]


def test_quartiles_match_pandas(spark):
    values = [1.0, 2.0, 3.0, 4.0, None, 10.5, 7.25]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = profile.describe_quartiles(df, ["x"]).collect()[0]
    s = pd.Series([v for v in values if v is not None])
    assert row["count"] == 6
    assert math.isclose(row["q1"], s.quantile(0.25))
    assert math.isclose(row["median"], s.quantile(0.5))
    assert math.isclose(row["q3"], s.quantile(0.75))
    assert math.isclose(row["std"], s.std())


def test_drop_and_fill_nulls(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (2, None, 2.0), (3, "c", float("nan")), (4, "d", None)],
                               "k int, s string, x double")
    assert [r.k for r in drop_null_rows(df).collect()] == [1]
    filled = {r.k: (r.s, r.x) for r in fill_nulls(df, numbers=0, text="Unknown").collect()}
    assert filled[2] == ("Unknown", 2.0) and filled[4] == ("d", 0.0)


def test_set_membership(spark):
    a = spark.createDataFrame([(1, 1), (1, 2), (1, 2)], "u int, m int")
    b = spark.createDataFrame([(1, 2), (2, 3)], "u int, m int")
    got = {(r.u, r.m): (r.a, r.b) for r in set_membership(a, b, ["u", "m"], "a", "b").collect()}
    assert got == {(1, 1): (True, False), (1, 2): (True, True), (2, 3): (False, True)}


def test_translate_keeps_unmatched(spark):
    df = spark.createDataFrame([("x",), ("y",), (None,)], "c string")
    m = spark.createDataFrame([("x", "X"), ("x", "X"), ("z", "Z")], "src string, dst string")
    got = [r.c for r in translate_values(df, m, "c", "src", "dst").collect()]
    assert sorted(got, key=lambda x: (x is None, x or "")) == ["X", "y", None]


def test_attach_by_position(spark):
    df = spark.createDataFrame([(3, 30), (1, 10), (2, 20)], "id int, age int")
    vals = spark.createDataFrame([(0, 11), (1, 21), (2, 31)], "pos int, v int")
    got = {r.id: r.attached for r in attach_by_position(
        df, [F.col("id")], vals, [F.col("pos")], "v", "attached").collect()}
    assert got == {1: 11, 2: 21, 3: 31}
    with pytest.raises(ValueError):
        attach_by_position(df, [F.col("id")], vals.limit(2), [F.col("pos")], "v", "attached")
