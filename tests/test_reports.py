"""Operators behind the reports on small made-up rows, against plain Python."""

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest

from tablecraft.operators import pairs
from tablecraft.operators.pairs import shared_members
from tablecraft.operators.profile import score_against_all, text_shapes
from tablecraft.plans import recommendations


@pytest.mark.parametrize("part_items", [1, 3, 1024])
def test_shared_members_of_split_lists(spark, part_items):
    rows = [(u, i) for u in range(1, 9) for i in range(0, 40, u)] + [(1, 5), (1, 5), (None, 3), (4, None), (99, 7)]
    items = {}
    for user, item in rows:
        if user is not None and item is not None:
            items.setdefault(user, set()).add(item)
    want = Counter(pair for own in items.values() for pair in combinations(sorted(own), 2))
    df = spark.createDataFrame(rows, "u int, i int")
    assert {(r.item, r.other): r.shared for r in shared_members(df, "u", "i", part_items).collect()} == want
    assert shared_members(df.limit(0), "u", "i", part_items).count() == 0


def test_recommendations_by_hand(spark):
    watched = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (2, 11), (2, 12), (3, 12), (4, 13), (5, 10)], "user_id long, movie_id long")
    near = recommendations.nearest_audiences(watched)
    assert {tuple(r) for r in near.filter("movie_id = 10").collect()} == {(10, 1, 11, 2, 2 / 3), (10, 2, 12, 1, 0.25)}
    assert near.filter("movie_id = 13 or other_movie_id = 13").count() == 0
    viewers = spark.createDataFrame([(1,), (1,), (3,), (4,), (6,)], "user_id long")
    got = sorted(map(tuple, recommendations.recommend(watched, near, viewers).collect()))
    assert got == [(1, 1, 12, round(1 / 4 + 1 / 3, 9), 11), (3, 1, 11, round(1 / 3, 9), 12), (3, 2, 10, 0.25, 12)]


def test_scores_treat_equal_values_alike(spark):
    values = [5, 1, 1, 1, 9, 2, 2, 7, 7, 7, 7]
    df = spark.createDataFrame([(v, -v) for v in values] + [(None, 0)], "v int, w int")
    got = score_against_all(df, {"v": "s", "w": "t"}).collect()
    assert {(r.v, r.s) for r in got} == {(v, 1 + 5 * sum(x < v for x in values) // len(values)) for v in values} | {(None, None)}
    assert all(r.t == 1 + 5 * sum(x.w < r.w for x in got) // len(got) for r in got)
    assert score_against_all(df.limit(0), {"v": "s"}).columns == ["v", "w", "s"]


def test_shapes_of_odd_texts(spark):
    texts = ["-2.47%", "-13.5%", "York ", "Éḿ ", "1,250.0", "٣٤", "", None, None, "a1b2", "\U0001d54f\n"]
    got = {r["shape"]: (r["rows"], r.distinct_values, r.example) for r in
           text_shapes(spark.createDataFrame([(t, 1) for t in texts], "t string, n int")).collect()}
    assert got == {"-9.9%": (2, 2, "-13.5%"), "a ": (1, 1, "York "), "á ": (1, 1, "Éḿ "), "9,9.9": (1, 1, "1,250.0"), "9": (1, 1, "٣٤"),
                   "": (1, 1, ""), None: (2, 0, None), "a9a9": (1, 1, "a1b2"), "a\n": (1, 1, "\U0001d54f\n")}


@pytest.mark.parametrize("at_once", [8, 1 << 21])
def test_nearest_items_by_shared_members(spark, monkeypatch, at_once):
    """One member has every item, and one item nearly every member; lists are counted in pieces and at once."""
    monkeypatch.setattr(pairs, "_AT_ONCE", at_once)
    rows = [(u, i) for u in range(30) for i in range(50) if u == 0 or (i == 7 and u != 3) or (u * i) % 11 == 5]
    members = {i: {u for u, own in rows if own == i} for _, i in rows}
    want = set()
    for i, own in members.items():
        others = [(-len(own & m) / len(own | m), -len(own & m), o) for o, m in members.items() if o != i and own & m]
        want |= {(i, o, -shared) for _, shared, o in sorted(others)[:4]}
    got = pairs.shared_members(spark.createDataFrame(rows, "u int, i int"), "u", "i", 9, nearest=4)
    assert {(r.item, r.other, r.shared) for r in got.collect()} == want
