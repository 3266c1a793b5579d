"""Lookups against a comparison with every profile, the stored collection, and request parsing."""

import hashlib
import json
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablecraft.operators import word_search
from tablecraft.plans import collection, profiles

# Made-up request bodies: each breaks one rule of a valid request, or keeps all.
BODIES = {
    '{"query":"x"}': "x", ' \n{"a":[1,{"b":2}], "query":"y z"}\t': "y z", '{"query":" "}': " ", '{"query":"\\u00fc\\"}]"}': 'ü"}]',
    '{"query":"x"} {"a":1}': None, '{"query":"x"}}': None, "{'query':'x'}": None, '{"query":5}': None, '{"query":null}': None,
    '{"query":""}': None, '{"query":"x"}, 1': None, '{"query":"x"}, null': None, '{"query":"x"}] [': None, '{"query":"x"},': None,
    '[{"query":"x"}]': None, '{"query":["x"]}': None, '"query"': None, "{}": None, "": None, '{"query":"x"': None, None: None,
}


def test_only_a_json_object_with_a_query_string_is_valid(spark):
    df = spark.createDataFrame(list(enumerate(BODIES)), "request_id int, body string")
    got = {r.request_id: (r.status, r.query) for r in profiles.parse_requests(df).collect()}
    assert got == {i: (400 if q is None else 200, q) for i, q in enumerate(BODIES.values())}


def plain_vector(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    v = np.zeros(1024)
    for w in words:
        v[int(hashlib.md5(w.encode()).hexdigest()[:8], 16) % 1024] += 1
    return v / np.linalg.norm(v) if words else None


def plain_nearest(requests, texts, k=3):
    known = sorted({(i, t) for i, t in texts if plain_vector(t) is not None})
    vectors = np.array([plain_vector(t) for _, t in known])
    for request, text in requests:
        if (v := plain_vector(text)) is not None:
            far = np.round(np.sqrt(((vectors - v) ** 2).sum(axis=1)), 6)
            for rank, (d, i) in enumerate(sorted({(d, i) for d, (i, _) in zip(far.tolist(), known)})[:k], 1):
                yield request, rank, i, round(d, 6)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_lookups_equal_a_comparison_with_every_profile(spark, data_root, monkeypatch, scale):
    monkeypatch.setattr(word_search, "BLOCK_ROWS", 70)
    tables_dir = f"{data_root}/{scale}"
    rows = spark.read.parquet(f"{tables_dir}/profile_searches.parquet").collect()
    requests = []
    for r in rows:
        try:
            query = json.loads(r.body or "").get("query")
        except ValueError:
            continue
        if query:
            requests.append((r.request_id, query))
    texts = [(r.id, r.search_text) for r in spark.read.parquet(f"{tables_dir}/customer_profiles.parquet").collect()]
    got = [tuple(r) for r in collection.lookup_nearest(spark, tables_dir).collect()]
    assert sorted(got) == sorted(plain_nearest(requests, texts)) and got


def test_texts_without_shared_words_rank_by_id(spark):
    texts = [(5, "red"), (4, "blue sea"), (9, "Green green"), (7, "green"), (8, "green"), (6, "GREEN"), (3, " "), (2, None), (None, "green"), (7, "green")]
    asked = [(1, "green"), (2, "blue"), (3, "unknown words"), (4, ""), (5, "unknown blue"), (6, "Green")]
    frame = lambda rows, key: spark.createDataFrame(rows, f"{key} long, text string")
    got = word_search.nearest_by_words(frame(asked, "request_id"), frame(texts, "id"))
    assert sorted(map(tuple, got.collect())) == sorted(plain_nearest(asked, [t for t in texts if t[0]]))
    assert word_search.nearest_by_words(frame(asked, "request_id"), frame([], "id")).count() == 0
    assert word_search.nearest_by_words(frame([], "request_id"), frame(texts, "id")).count() == 0


def short_client():
    """A model that gives a vector of the text's length, or none, and fails if a task makes it twice."""
    made = []

    class Client:
        def __init__(self):
            made.append(self)
            assert len(made) == 1

        def embed(self, texts):
            return [[1.0] * len(t) if t else None for t in texts]

    return Client


def test_collection_keeps_texts_and_reports_what_it_leaves_out(spark, tmp_path):
    texts = ['a "b"\r\nc', " x\ty, ", "tail\\", "\\\"", "l1\nl2\n", 'é",\n"', None, "", "toolong!!"]
    rows = [(i, t, "" if i % 2 else None, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows + rows[:2], "id long, email string, city string, search_text string")
    stored, left_out = collection.load_collection(df, f"{tmp_path}/words")
    got = {r.id: r for r in stored.collect()}
    assert {i: (r.email, r.city, r.search_text) for i, r in got.items()} == {i: (t, None, t) for i, t, _, _ in rows if t and re.search(r"\w", t)}
    assert all(len(r.embedding) == 1024 and math.isclose(np.linalg.norm(r.embedding), 1, abs_tol=1e-6) for r in got.values())
    assert {r.id: r.reason for r in left_out.collect()} == {i: "no vector" for i, _, _, _ in rows if i not in got}
    stored, left_out = collection.load_collection(df.coalesce(1), f"{tmp_path}/short", short_client(), dim=9)
    assert {r.id for r in stored.collect()} == {i for i, t in enumerate(texts) if t and len(t) == 9}
    assert {r.reason for r in left_out.filter("id in (2, 7)").collect()} == {"vector of 5 elements", "no vector"}


def test_client_and_index_agree_on_words(spark, data_root):
    texts = ["Straße ½ x²y ٣٤ _a_b_ İstanbul ΟΔΟΣ \U0001d54f", "naïve CAFÉ café", "", "a"]
    texts += [r.search_text for r in profiles.read_profiles(spark, f"{data_root}/odd").limit(200).collect()]
    slots = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string").select("id", word_search.word_slots("text").alias("s"))
    for row in slots.collect():
        vector = collection.WordCountClient().embed([texts[row.id]])[0]
        assert (vector is None) == (not row.s)
        if row.s:
            counts = np.bincount(row.s, minlength=1024)
            assert np.allclose(vector, counts / np.linalg.norm(counts))


def test_stored_profiles_of_the_tables(spark, data_root):
    got = collection.load_profile_collection(spark, f"{data_root}/odd").collect()
    rows = profiles.read_profiles(spark, f"{data_root}/odd").distinct().collect()
    want = {(r.id, r.email or None, r.city or None, r.search_text) for r in rows if plain_vector(r.search_text) is not None}
    assert {tuple(r)[:4] for r in got} == want and len(got) == len(want)


def test_postings_are_not_broadcast(spark, tmp_path):
    spark.createDataFrame([(i, [i % 3, 5], [i]) for i in range(60)], "text long, words array<int>, ids array<long>").write.parquet(f"{tmp_path}/texts")
    texts = spark.read.parquet(f"{tmp_path}/texts")
    postings = texts.withColumn("slot", F.explode("words"))
    queries = spark.read.parquet(f"{tmp_path}/texts").select(F.col("text").alias("query"), "words", F.col("words")[0].alias("slot"))
    found = word_search._search(queries, postings, texts.select("words", "ids").limit(1).toArrow(), 3)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "BuildLeft" not in plan
    assert found.filter("query = 7").orderBy("distance", "id").first()["id"] == 1
