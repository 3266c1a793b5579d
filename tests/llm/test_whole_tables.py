"""The table reports compared with plain versions over every row, odd ones included."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import xxhash

from tablecraft.llm.hash_forest import embedding_neighbours
from tablecraft.llm.simhash import document_groups
from tablecraft.llm.warc import archive_pages

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(A_TO_Z))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_document_groups_equal_a_comparison_of_all_pairs(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    prints = np.array([fingerprint(r.text) for r in rows], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    group = np.arange(len(rows))
    while True:  # each document takes the first group among those it is near to, until nothing changes
        nearest = np.where(near, group[None, :], len(rows)).min(axis=1)
        if (nearest == group).all():
            break
        group = nearest
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in document_groups(spark, f"{data_root}/odd").collect()}
    assert got == {r.doc_id: (f"{p:016x}", rows[g].doc_id) for r, p, g in zip(rows, prints.tolist(), group.tolist())}


def test_neighbours_have_exact_scores_and_few_are_missed(spark, data_root):
    vectors = {}
    for r in spark.read.parquet(f"{data_root}/odd/embeddings.parquet").select("vec_id", "embedding").collect():
        v = np.array([np.nan if x is None else x for x in r.embedding or []], float)
        if len(v) and np.isfinite(v).all() and v.any():
            vectors[r.vec_id] = v / np.linalg.norm(v)
    ids = sorted(vectors)
    matrix = np.array([vectors[i] for i in ids])
    got = defaultdict(list)
    for r in embedding_neighbours(spark, f"{data_root}/odd").orderBy("query_id", "rank").collect():
        assert abs(r.score - vectors[r.query_id] @ vectors[r.vec_id]) < 1e-9 and r.vec_id != r.query_id
        got[r.query_id].append((-r.score, r.vec_id))
    assert set(got) == {i for i in ids if i % 50 == 0} and all(len(x) == 5 and x == sorted(x) for x in got.values())
    found = 0
    for query, near in got.items():
        order = [ids[j] for j in np.argsort(-(matrix @ vectors[query])) if ids[j] != query]
        found += len({i for _, i in near} & set(order[:5]))
    assert found >= 0.9 * 5 * len(got)


def test_archived_pages_equal_their_payloads(spark, data_root):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{data_root}/odd/pages.parquet").collect()}
    last = {data: page for page, data in sorted(pages.items())}
    want = {}
    for page, data in pages.items():
        revisit = len(data) >= 1000 and last[data] != page
        want[page] = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", last[data] if revisit else None)
    rows = archive_pages(spark, f"{data_root}/odd").collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == want and len(rows) == len(want)
