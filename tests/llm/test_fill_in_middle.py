"""Rearranged texts against a plain version that splits and joins strings."""

import hashlib
import random
import re

from tablecraft.llm import fill_in_middle


def plain(key, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    one, two, three, four = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    if not text or three % 100 >= 90 or re.search("<[PSM]>", text):
        return n, "plain", None, None, text
    a, b = sorted((one % (n + 1), two % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if four % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_output_equals_the_plain_version_and_restores_exactly(spark, monkeypatch):
    monkeypatch.setattr(fill_in_middle, "_SCAN", 7)
    draw = random.Random(5)
    texts = [None, "", " ", "a", "<", "<P", "a<S>b", "<<M>>", "é", "Ωmega 12\n\n\tend\r\n", "P>S>M><<<", "\u0000x\U0001f600y"]
    texts += ["".join(draw.choice("abcXYZ  \n<>PSMé漢\U0001f600'1") for _ in range(draw.randrange(60))) for _ in range(400)]
    texts += ["word " * 20_000]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(None, "no id", "kept"), (3, "a", "kept"), (3, "a", "kept")]
    df = fill_in_middle.with_rearranged(spark.createDataFrame(rows, "doc_id long, text string, output string"))
    got = fill_in_middle.with_restored(df.select("doc_id", "text", "output", "rearranged", "rearranged.form", df["rearranged.output"].alias("new")),
                                       "new", "form").collect()
    assert sorted((repr((r.doc_id, tuple(r.rearranged))) for r in got)) == sorted(repr((i, plain(i, t))) for i, t, _ in rows)
    assert all(r.restored == (r.text or "") and r.output == "kept" for r in got)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_query_reads_all_documents(spark, data_root):
    tables_dir = f"{data_root}/odd"
    got = fill_in_middle.document_digests(spark, tables_dir).collect()
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text").collect()
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = [(d.doc_id, *(p := plain(d.doc_id, d.text))[:4], sha(p[4]), sha(d.text or "")) for d in docs]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle.with_rearranged(df).count() == 0
