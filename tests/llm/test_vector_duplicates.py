"""Links and groups of vectors against a comparison of all pairs."""

import math
import random

import numpy as np

from tablecraft.llm import vector_duplicates


def plain(rows, least=0.98):
    """n_links and component_id of each row, by comparing all pairs."""
    fine = lambda v: v is not None and any(v) and all(x is not None and math.isfinite(x) for x in v)
    unit = [np.array(v, float) / np.linalg.norm(v) if fine(v) and label is not None else None for _, label, v in rows]
    links = [[j for j in range(len(rows)) if i != j and unit[i] is not None and unit[j] is not None and rows[i][1] == rows[j][1]
              and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= least] for i in range(len(rows))]
    root = [r[0] for r in rows]
    while True:
        new = [min([root[i], *(root[j] for j in links[i])]) for i in range(len(rows))]
        if new == root:
            return sorted((r[0], len(l), c, r[0] == c) for r, l, c in zip(rows, links, root))
        root = new


def test_links_and_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", 16)
    draw, rows = random.Random(3), []
    for centre in range(25):
        v = [draw.gauss(0, 1) for _ in range(6)]
        for _ in range(12):  # some of the group are linked directly, some by way of others, some not at all
            rows.append((len(rows), centre % 3, [x + draw.gauss(0, 0.12) for x in v]))
    rows += [(len(rows) + i, 1, [0.5] * 6) for i in range(40)]
    inf = float("inf")
    odd = [None, [], [0.0] * 6, [None] + [1.0] * 5, [inf] * 6, [float("nan")] * 6, [1.0, 2.0], [2.0, 4.0], [1e-300, 2e-300], [1e300, 2e300]]
    rows += [(len(rows) + i, 1, v) for i, v in enumerate(odd)]
    rows += [(len(rows), None, [0.5] * 6), (len(rows) + 1, None, [0.5] * 6)]
    rows += [rows[0], rows[0]]
    draw.shuffle(rows)
    df = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, label int, embedding array<double>, node int, cell int")
    got = sorted(map(tuple, vector_duplicates.near_duplicates(df).collect()))
    want = plain([(i, l, [x / max(map(abs, v)) for x in v] if v and None not in v and 1e-310 < max(map(abs, v)) < inf else v) for i, l, v in rows])
    assert got == want
    assert len({c for _, _, c, _ in want}) < len(rows) - 100 and any(0 < n < 11 for _, n, _, _ in want)


def test_query_on_stored_vectors(spark, data_root):
    tables_dir = f"{data_root}/odd"
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "label", "embedding").collect()
    assert sorted(map(tuple, vector_duplicates.embedding_groups(spark, tables_dir).collect())) == plain(rows)


def test_empty_tables_and_single_vectors(spark):
    schema = "vec_id long, label int, embedding array<float>"
    assert vector_duplicates.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    one = vector_duplicates.near_duplicates(spark.createDataFrame([(5, 1, [1.0, 0.0]), (None, 2, None)], schema)).collect()
    assert sorted(map(repr, map(tuple, one))) == ["(5, 0, 5, True)", "(None, 0, None, True)"]
