"""Jobs without reference SQL, checked by their laws, brute force or exact round trips."""

import decimal
import json
import math
import os
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from oracle import duck_rows, rows_of
from tablecraft.plans import catalogue as K
from tablecraft.plans import coins as B
from tablecraft.plans import enrollments as E
from tablecraft.plans import profiles as P
from tablecraft.plans import retail as R


def _dir(root, scale):
    return os.path.join(root, scale)


def test_approx_daily_users_within_five_percent(spark, data_root):
    d = _dir(data_root, "sf0.01")
    approx = {r.event_date: r.approx_users for r in R.approx_daily_users_report(spark, d).collect()}
    exact = {r.event_date: r.u for r in R._clean(spark, d).groupBy("event_date")
             .agg(F.count_distinct("user_id").alias("u")).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_random_columns_laws(spark, data_root):
    d = _dir(data_root, "sf0.01")
    clean = R._clean(spark, d)
    a = R.random_columns(clean, seed=7)
    b = R.random_columns(clean.repartition(13), seed=7)
    key = ["event_time", "user_id", "product_id"]
    assert rows_of(a) == rows_of(b)
    stats = a.agg(F.avg("u").alias("m"), F.min("u").alias("lo"), F.max("u").alias("hi"),
                  F.count(F.lit(1)).alias("n")).first()
    assert abs(stats.m - 0.5) <= 0.01 and stats.lo >= 0.0 and stats.hi < 1.0
    counts = {r.n: r["count"] for r in a.groupBy("n").count().collect()}
    assert set(counts) == set(range(1, 7))
    for c in counts.values():
        assert abs(c / stats.n - 1 / 6) <= 0.1 / 6
    assert a.select(*key).count() == clean.count()


def test_user_baskets_match_brute_force(spark, data_root):
    d = _dir(data_root, "odd")
    got = {(r.user_id, r.event_date): r for r in R.user_baskets_report(spark, d).collect()}
    rows = R._clean(spark, d).filter(F.col("user_id").isNotNull()).select("user_id", "event_date",
                                                                           "product_id").collect()
    want: dict = {}
    for r in rows:
        want.setdefault((r.user_id, r.event_date), []).append(r.product_id)
    assert set(got) == set(want)
    for k, prods in want.items():
        p = sorted(x for x in prods if x is not None)
        g = got[k]
        assert g.products == p and g.distinct_products == sorted(set(p)) and g.n == len(p)
        assert g.has_hot == (1000 in p) and g.added == sorted(set(p)) + [0]


def test_device_map_totals(spark, data_root):
    d = _dir(data_root, "odd")
    got = {r.user_id: (r.devices, r.total) for r in R.device_count_map_report(spark, d).collect()}
    rows = R._clean(spark, d).filter(F.col("user_id").isNotNull()).select("user_id", "device").collect()
    want: dict = {}
    for r in rows:
        want.setdefault(r.user_id, Counter())
        if r.device is not None:
            want[r.user_id][r.device] += 1
    assert {u: (dict(c), sum(c.values())) for u, c in want.items()} == got


def test_approx_quartiles_rank_error(spark, data_root):
    d = _dir(data_root, "sf0.01")
    enr = E.read_enrollments(spark, d).toPandas()
    for r in E.approx_quartiles_report(spark, d).collect():
        values = np.sort(enr[r.column].dropna().to_numpy(dtype=float))
        n = len(values)
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert v in set(values)
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_generated_arrays_match_python(spark, data_root):
    d = _dir(data_root, "sf0.001")
    for r in E.generated_arrays_report(spark, d).join(E.read_enrollments(spark, d).select(
            "enrollment_id", "age"), "enrollment_id").collect():
        a = r.age
        assert r.rng == list(range(0, a, 5))
        assert np.allclose(r.spaced, np.linspace(0, a, 5))
        assert r.zeros == [0.0] * 3 and r.ones == [1.0] * 3
        assert r.eye_row == [1.0 if j == a % 3 else 0.0 for j in range(3)]


def test_text_lines_roundtrip_counts(spark, data_root):
    d = _dir(data_root, "odd")
    got = {r.line: r.copies for r in P.text_lines_job(spark, d).collect()}
    texts = [r.search_text for r in P.read_profiles(spark, d).collect() if r.search_text is not None]
    want = Counter()
    for t in texts:
        for line in t.replace("\r\n", "\n").replace("\r", "\n").split("\n"):
            want[line] += 2
    assert got == dict(want)


def test_landing_roundtrip_is_exact(spark, data_root):
    d = _dir(data_root, "odd")
    exact = lambda text: json.loads(text, parse_float=decimal.Decimal)
    got = {(r.file_path, r.position): exact(r.record_json) for r in B.landing_roundtrip_job(spark, d).collect()}
    files = B.latest_landing(spark.read.parquet(f"{d}/coin_snapshot_files.parquet")).join(
        B.valid_snapshot_files(spark.read.parquet(f"{d}/coin_snapshot_files.parquet")), "file_path", "left_semi")
    want = {(f.file_path, i): record for f in files.collect() for i, record in enumerate(exact(f.body))}
    assert got == want and all(list(got[k]) == list(want[k]) for k in want)


def test_catalogue_load_report(spark, data_root):
    d = _dir(data_root, "odd")
    report = {r.table: r for r in K.load_catalogue(spark, d).collect()}
    raw_counts = {t: n for t, n in duck_rows(d, """
        SELECT 'movies', count(*) FROM movies UNION ALL SELECT 'viewers', count(*) FROM viewers
        UNION ALL SELECT 'watch_history', count(*) FROM watch_history
        UNION ALL SELECT 'movie_ratings', count(*) FROM movie_ratings""")}
    assert {t: r.rows_read for t, r in report.items()} == raw_counts
    for r in report.values():
        assert r.loaded == (r.violating_rows == 0) and r.rows_clean <= r.rows_read
    (broken,), = duck_rows(d, """
        WITH m AS (SELECT DISTINCT movie_id, title, coalesce(genre, 'Unknown') AS genre, release_year FROM movies
                   WHERE title IS NOT NULL AND release_year IS NOT NULL)
        SELECT count(*) FROM m WHERE length(genre) > 50 OR movie_id IN (SELECT movie_id FROM m GROUP BY movie_id HAVING count(*) > 1)""")
    assert report["movies"].violating_rows == broken


def test_user_function_results(spark, data_root):
    d = _dir(data_root, "sf0.001")
    rows = E.user_function_report(spark, d).collect()
    for r in rows:
        if r.age is not None:
            assert r.age_next_year == r.age + 1
        if r.course_rating is not None:
            assert math.isclose(r.rating_pct, r.course_rating * 20.0)
    assert pd.Series([r.rating_band for r in rows]).dropna().isin(["low", "mid", "high"]).all()
