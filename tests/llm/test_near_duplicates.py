"""Fingerprints, links and components against plain versions."""

import random

import xxhash

from tablecraft.llm import components, simhash
from tablecraft.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, edges):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART_BYTES", 50)
    draw = random.Random(4)
    base = [" ".join(draw.choice("Sun moon sea É wind\tice fog".split(" ")) + str(draw.randrange(40)) for _ in range(150)) for _ in range(12)]
    docs = [None, "", " \n", "One", "one", "two words"] + base + base[:3]
    for text in base:
        for _ in range(6):
            words = text.split(" ")
            words[draw.randrange(len(words))] = "new"
            docs.append(" ".join(words))
    prints = [plain_fingerprint(t) for t in docs]
    links = [(i, j) for i in range(len(docs)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    want = roots(range(len(docs)), links)
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(df).collect()}
    assert got == {i: (f"{p:016x}", want[i]) for i, p in enumerate(prints)}
    assert len(set(want.values())) < len(docs) - 20


def test_all_near_pairs_are_found(spark):
    draw = random.Random(1)
    prints = {draw.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for bits in range(1, 5):
            prints.add(p ^ sum(1 << b for b in draw.sample(range(64), bits)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    got = simhash.near_pairs(spark.createDataFrame([(p,) for p in signed], "fp long")).collect()
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 100


def test_key_lists_of_fingerprints_are_not_broadcast(spark, tmp_path):
    spark.range(100).selectExpr("xxhash64(id) as fp").write.parquet(f"{tmp_path}/prints")
    pairs = simhash.near_pairs(spark.read.parquet(f"{tmp_path}/prints"))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_tables_that_grow_with_the_documents_are_not_broadcast(spark, tmp_path, monkeypatch):
    plans = []
    kept = components.stored
    monkeypatch.setattr(components, "stored", lambda df, label: plans.append(df) or kept(df, label))
    spark.createDataFrame([(i, f"word{i // 2} and some more") for i in range(40)], "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    plans.append(simhash.one_of_each_group(spark.read.parquet(f"{tmp_path}/docs")))
    assert len(plans) > 2 and plans[-1].count() == 20
    assert not any("Broadcast" in df._jdf.queryExecution().executedPlan().toString() for df in plans)


def test_components_of_chains_and_stars(spark):
    draw = random.Random(2)
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(draw.randrange(200, 300), draw.randrange(200, 300)) for _ in range(60)]
    draw.shuffle(edges)
    nodes = {n for e in edges for n in e}
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = roots(nodes, edges)
    assert got == {n: r for n, r in want.items() if n != r}


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d", "x"), (1, "a b c d", "x"), (2, "a b c d", None), (3, "other words here", "x"), (None, "a b c d", "x"), (4, None, "x"), (5, "", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    assert sorted(map(tuple, simhash.one_of_each_group(df).collect())) == [(1, "a b c d", "x"), (3, "other words here", "x"), (4, None, "x")]
    assert simhash.one_of_each_group(df.limit(0)).count() == 0
