"""Vector codes against a plain version with exact integers."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from tablecraft.llm import vector_codes


def plain(rows, entries=256, rounds=4):
    """Codes, errors and codebooks, entry by entry. ``rows`` has ids, labels and vectors."""
    fine = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, label, v in rows if fine(v))
    vectors = np.array([v for _, v, _ in kept], np.int64)
    width = vectors.shape[1] // 4
    cut = [vectors[:, p * width:(p + 1) * width] for p in range(4)]
    books = [part[:entries].copy() for part in cut]
    near = lambda part, book: ((part[:, None] - book) ** 2).sum(axis=2)
    for _ in range(rounds):
        for part, book in zip(cut, books):
            nearest = near(part, book).argmin(axis=1)
            for e in set(nearest.tolist()):
                book[e] = part[nearest == e].sum(axis=0) // (nearest == e).sum()
    gaps = [near(part, book) for part, book in zip(cut, books)]
    codes = ["".join(f"{g[i].argmin():02x}" for g in gaps) for i in range(len(kept))]
    errors = [int(sum(g[i].min() for g in gaps)) for i in range(len(kept))]
    by_label = Counter()
    for (_, _, label), error in zip(kept, errors):
        by_label[label] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    return sorted((i, code, error, by_label[label], digest) for (i, _, label), code, error in zip(kept, codes, errors))


def test_nearest_entries_equal_a_full_search():
    draw = np.random.default_rng(2)
    for width, spread in ((1, 3), (3, 2), (16, 500), (24, 40)):
        parts, entries = (draw.integers(-spread, spread, (n, width)) for n in (700, 90))
        entries[40:60] = entries[:20]  # ties
        gaps = ((parts[:, None] - entries) ** 2).sum(axis=2)
        index, error = vector_codes.nearest_entries(parts, entries)
        assert (index == gaps.argmin(axis=1)).all() and (error == gaps.min(axis=1)).all()


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_query_equals_the_plain_version(spark, data_root, monkeypatch, scale):
    monkeypatch.setattr(vector_codes, "BATCH_ROWS", 100)
    rows = spark.read.parquet(f"{data_root}/{scale}/embeddings.parquet").select("vec_id", "label", "embedding").collect()
    assert sorted(map(tuple, vector_codes.embedding_codes(spark, f"{data_root}/{scale}").collect())) == plain(rows)


def test_odd_rows(spark):
    draw = random.Random(1)
    rows = [(i % 30, i % 3 or None, [round(draw.gauss(0, 1), 1) for _ in range(12)], "x") for i in range(50)]
    rows += [(7, 1, None, "x"), (None, 2, [1.0] * 12, "x"), (8, 1, [None] * 12, "x"), (9, 1, [float("nan")] * 12, "x"), (9, 1, [float("inf")] * 12, "x")]
    schema = "vec_id long, label int, embedding array<double>, code string"
    coded, books = vector_codes.with_codes(spark.createDataFrame(rows, schema))
    got = coded.collect()
    assert len(got) == 51 and books.shape == (4, 51, 3)
    ordered = [(-1 if i is None else i, label, v) for i, label, v, _ in rows]
    assert sorted((r.code, r.error) for r in got) == sorted((code, error) for _, code, error, _, _ in plain(ordered))
    assert vector_codes.with_codes(spark.createDataFrame([], schema))[0].count() == 0
    for bad in ([1.0] * 11, [1e9] * 12):
        with pytest.raises(ValueError):
            vector_codes.with_codes(spark.createDataFrame([(1, 1, bad, "x")], schema))
