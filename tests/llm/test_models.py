"""Classifier, mixing, neighbours, decontamination and language model on made-up rows."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablecraft.llm import  decontaminate, hash_forest, mixing, quality
from tablecraft.llm.words import word_parts

WORDS = {"en": "the sea and a boat with sails on blue water under wind".split(), "fr": "la mer et un bateau avec voiles sur eau bleue sous vent".split()}


def text(draw, lang="en", n=60, extra=()):
    return " ".join([*draw.choice(WORDS[lang], n), *extra])


def test_word_hashes_tell_words_apart():
    rows = ["The  the\tTHE", None, "", "a", "ab", "b a\x00", "É é", " x\n", "x" * 300_000 + " x"]
    (_, _, words), = word_parts(pa.array(rows))
    plain = [w for r in rows for w in (r or "").encode().lower().split()]
    assert len(words.hashes) == len(plain) and words.splits.tolist()[-1] == len(plain)
    assert len(set(words.hashes.tolist())) == len(set(plain))


def test_grades_on_held_out_documents(spark):
    draw = np.random.default_rng(0)
    rows = [(i, text(draw, n=80, extra=["$$$ @@@ %%%"] * 5 * (i % 3 == 0) + ["awful"] * (i % 5 == 0)), int(i % 3 > 0), int(i % 5 == 0), "x") for i in range(600)]
    docs = spark.createDataFrame([r[:2] + r[4:] for r in rows] + [(None, None, "x"), (601, "", "x")], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(r[0], r[2], r[3]) for r in rows if r[0] < 400] + [(1, None, None), (None, 1, 0)], "doc_id long, quality int, toxic int")
    kept = quality.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    good = {r[0] for r in rows if r[0] >= 400 and r[2] and not r[3]}
    found = {r.doc_id for r in kept.collect() if r.doc_id and 400 <= r.doc_id < 600}
    assert len(good & found) >= 0.97 * len(good) and len(found - good) <= 0.1 * (200 - len(good))
    assert quality.keep_good_documents(docs, labels.limit(0)).count() == docs.count()


def test_one_abusive_word_in_a_long_text_is_found_in_new_forms(spark):
    """The abusive stem is made up for the test; most of its endings occur in one text only."""
    draw = np.random.default_rng(4)
    name = lambda: "".join(draw.choice(list("abdeilmnorst"), 7))
    rows = [(i, " ".join([text(draw, n=100), *(name() for _ in range(100)), *["zugrak" + name()] * (i % 4 == 0), text(draw, n=100)]), 1, int(i % 4 == 0))
            for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2], r[3]) for r in rows if r[0] < 400], "doc_id long, quality int, toxic int")
    found = {r.doc_id for r in quality.keep_good_documents(docs, labels).collect() if r.doc_id >= 400}
    clean = {i for i in range(400, 600) if i % 4}
    assert len(found & clean) >= 0.97 * len(clean) and len(found - clean) <= 2


def test_rates_bring_domains_to_their_targets(spark):
    draw = np.random.default_rng(1)
    rows = [(i, text(draw, "fr" if i % 5 == 0 else "en", 50 + i % 40), "fr" if i % 5 == 0 else "en") for i in range(300)]
    docs = spark.createDataFrame(rows + [(300, None, None), (301, "", "en")], "doc_id long, text string, lang string")
    mixture = mixing.fit_mixture(docs, docs, {"en": 0.5, "fr": 0.5}, domain_col="lang")
    mixed = mixing.with_rates(docs, mixture, "text", "rate", "copies", "tokens", "domain").collect()
    total = Counter()
    for r in mixed:
        total[r.domain] += r.rate * r.tokens
        assert r.rate >= 0 and abs(r.copies - r.rate) < 1
    assert total["fr"] / sum(total.values()) == pytest.approx(0.5, abs=0.01)
    assert all(r.domain == r.lang for r in mixed if r.tokens)
    assert mixing.mixed_corpus(docs.limit(0), docs.select("doc_id")).count() == 0


def least_gap(tokens, chances, goal):
    """Nonnegative least squares by plain accelerated gradient steps."""
    rates = ahead = np.ones(len(tokens))
    speed, size = 1.0, np.linalg.eigvalsh((chances * tokens[:, None]).T @ chances)[-1]
    for _ in range(8000):
        slope = chances @ ((tokens * ahead) @ chances - goal)
        new = np.maximum(ahead - slope / size, 0)
        faster = 1.0 if slope @ (new - rates) > 0 else (1 + math.sqrt(1 + 4 * speed * speed)) / 2
        ahead = new + (speed - 1) / faster * (new - rates)
        rates, speed = new, faster
    return np.linalg.norm((tokens * rates) @ chances - goal)


@pytest.mark.parametrize("mixed, wanted", [(0.1, (0.4, 0.3, 0.3)), (1, (0.8, 0.1, 0.1)), (5, (0.4, 0.3, 0.3)), (5, (0.9, 0.05, 0.05))])
def test_rates_match_nonnegative_least_squares(spark, mixed, wanted):
    draw = np.random.default_rng(7)
    chances, tokens = draw.dirichlet(np.full(3, mixed), 500).astype(np.float32), draw.integers(0, 300, 500)
    members = spark.createDataFrame([(int(n), p.tolist()) for n, p in zip(tokens, chances)], "tokens long, chances array<float>")
    budget, wide = float(tokens.sum()), chances.astype(float)
    rates = mixing.Mixture(None, [], mixing.fit_rates(members, np.array(wanted), budget)).rates(wide)
    gap = np.linalg.norm((tokens * rates) @ wide - budget * np.array(wanted))
    assert rates.min() >= 0 and gap == pytest.approx(least_gap(tokens.astype(float), wide, budget * np.array(wanted)), abs=1e-4 * budget)


def test_rates_that_do_not_settle_raise_an_error(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_STEPS", 1)
    members = spark.createDataFrame([(5, [0.5, 0.5]), (5, [0.9, 0.1])], "tokens long, chances array<float>")
    with pytest.raises(RuntimeError):
        mixing.fit_rates(members, np.array([0.7, 0.3]))


def test_neighbours_against_brute_force(spark):
    draw = np.random.default_rng(2)
    points = draw.standard_normal((900, 24)).astype(np.float32)
    points[500:520] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(900, None), (950, [0.0] * 24), (1000, [None] + [1.0] * 23), (1050, [float("nan")] * 24), (None, [1.0] * 24), (1100, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = hash_forest.nearest(df, df.filter("vec_id % 50 = 0")).collect()
    wide, hits = points.astype(float), 0
    for q in range(0, 900, 50):
        score = wide @ wide[q] / np.linalg.norm(wide, axis=1) / np.linalg.norm(wide[q])
        found = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        best = [i for i in np.lexsort((np.arange(900), -score.round(12))) if i != q][:5]
        hits += len({v for _, v, _ in found} & set(best))
        assert [r for r, _, _ in found] == [1, 2, 3, 4, 5] and all(s == pytest.approx(score[v], abs=1e-12) for _, v, s in found)
        if q == 0:
            assert [v for _, v, _ in found] == [500, 501, 502, 503, 504]
    assert hits >= 0.9 * 5 * 18 and {r.query_id for r in got} == set(range(0, 900, 50))
    assert hash_forest.nearest(df.limit(0), df).count() == 0


def test_longest_common_subsequence():
    draw = np.random.default_rng(3)
    for _ in range(50):
        a, b = draw.integers(0, 6, 14).tolist(), draw.integers(0, 6, 20).tolist()
        table = np.zeros((15, 21), int)
        for i in range(14):
            for j in range(20):
                table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        assert decontaminate.common_words(a, b) == table[-1, -1]


def test_benchmark_copies_and_paraphrases_are_found(spark):
    draw = np.random.default_rng(4)
    some = lambda n, tag: [f"{tag}{draw.integers(900)}" for _ in range(n)]
    questions = [" ".join(some(24, "q")) + ". " + " ".join(some(4, "ans")) + "." for _ in range(6)]
    clean = [(i, " ".join(some(200, "d") + some(4, "q"))) for i in range(60)]
    put = lambda item: " ".join(some(70, "d")) + " " + item + " " + " ".join(some(90, "d"))
    words = questions[1].split()
    changed = " ".join("other" if i % 4 == 1 and i < 24 else w for i, w in enumerate(words))
    rows = clean + [(100, put(questions[0].upper())), (101, put(changed)), (102, questions[2]), (103, None), (104, "")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, found string")
    items = spark.createDataFrame(list(enumerate(questions)) + [(9, None), (10, "too short"), (None, questions[3])], "item_id long, text string")
    found = decontaminate.with_matches(docs, items, "text", "found").filter(F.size("found") > 0).collect()
    assert {r.doc_id: [m.item_id for m in r.found] for r in found} == {100: [0], 101: [1], 102: [2]}
    assert decontaminate.drop_contaminated(docs, items).count() == len(rows) - 3
    assert decontaminate.drop_contaminated(docs, items.limit(0)).count() == len(rows)
    assert decontaminate.drop_contaminated(docs.limit(0), items).count() == 0


def test_paraphrases_of_one_sentence_are_found(spark):
    """The items and their paraphrases are made up for the test: 70 % of the words stay, the last ones among them."""
    draw = np.random.default_rng(11)
    items = {k: [f"w{i}" for i in draw.integers(4000, size=20)] for k in range(12)}
    other = lambda words, lost: [f"new{i}" if i in lost else w for i, w in enumerate(words)]
    rows = [(k, " ".join([*(f"x{i}" for i in draw.integers(900, size=70)), *other(w, set(draw.choice(16, 6, replace=False))), "and", "so", "on"]))
            for k, w in items.items()]
    rows += [(100 + k, " ".join(other(w, {1, 4, 7, 10, 13, 18}))) for k, w in items.items()]  # a last word differs
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string")
    found = decontaminate.with_matches(spark.createDataFrame(rows, "doc_id long, text string"), benchmark, "text", "found").collect()
    assert {(r.doc_id, m.item_id) for r in found for m in r.found} == {(k, k) for k in items}


def test_paraphrases_with_other_rare_words_are_found(spark):
    """Items and paraphrases are made up for the test: names and numbers change, common words and the answer stay."""
    draw = np.random.default_rng(7)
    some = lambda n: [f"common{i}" for i in draw.integers(150, size=n)]
    rare = lambda: [f"name{i}" for i in draw.integers(10 ** 9, size=12)]
    item = lambda frame, names: " ".join(w for i, w in enumerate(frame) for w in ([w, names[i // 2]] if i % 2 else [w])) + ". "
    frames, answers = [some(24) for _ in range(20)], [" ".join(some(4)) + "." for _ in range(20)]
    items = [(i, item(f, rare()) + a) for i, (f, a) in enumerate(zip(frames, answers))]
    docs = [(i, " ".join(some(60)) + " " + item(f, rare()) + a + " " + " ".join(some(60))) for i, (f, a) in enumerate(zip(frames, answers))]
    docs = spark.createDataFrame(docs + [(i, " ".join(some(200))) for i in range(100, 200)], "doc_id long, text string")
    found = decontaminate.with_matches(docs, spark.createDataFrame(items, "item_id long, text string"), "text", "found")
    assert {(r.doc_id, m.item_id) for r in found.collect() for m in r.found} == {(i, i) for i in range(20)}


def test_long_and_short_items_are_found(spark):
    """Items and texts are made up for the test."""
    draw = np.random.default_rng(8)
    some = lambda n, tag="w": [f"{tag}{i}" for i in draw.integers(900, size=n)]
    put = lambda words: " ".join(some(70, "d") + words + some(70, "d"))
    items = {k: some(n) + ["."] + some(4) for k, n in enumerate((50, 90, 300))} | {3: "who found radium ?".split(), 4: ["zymurgy"]}
    changed = lambda words: ["other" if i % 10 in (2, 5, 8) and i < len(words) - 5 else w for i, w in enumerate(words)]
    texts = {k: put(changed(w) if k < 3 else w) for k, w in items.items()}
    texts |= {10: put(changed(items[0])[:-2]), 11: put("who then found radium ?".split()), 12: put("radium found who ?".split())}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string")
    found = decontaminate.with_matches(docs, benchmark, "text", "found").collect()
    assert {(r.doc_id, m.item_id) for r in found for m in r.found} == {(k, k) for k in items}


def test_pipeline_stages_keep_the_columns(spark, data_root):
    import corpus_pipeline
    tables = os.path.join(data_root, "odd")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).withColumn("score", F.lit(1))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
