"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit for each of 64 hash bits: set if it is set in over
half of the text's word shingles. Fingerprints that differ in few bits are
linked, and documents are grouped by what links can reach.

Candidates come from pigeonring filtering. The 64 bits form a ring of four
segments. If two fingerprints differ in at most t bits, then from some segment
on, every chain of k consecutive segments differs in at most k * t / 4. For
t = 3 that is: one segment equal, two within one bit, three within two. The
first two conditions are a join key of 32 bits (one side lists its second
segment with each bit flipped), the third is checked on what meets, and the
full distance last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablecraft.llm.components import connected_components
from tablecraft.llm.frames import stored, table
from tablecraft.session import ship_package

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
SEGMENTS, SEGMENT_BITS = 4, 16
#: Bytes of a text that are hashed at a time; a longer text is hashed part by part.
PART_BYTES = 1 << 20


def _shingle_hashes(text: bytes, size: int) -> Iterator[np.ndarray]:
    """Hashes of the word shingles of a text, in parts. Fewer words than ``size`` are one shingle."""
    carried: list[bytes] = []
    at, whole = 0, True
    while at < len(text):
        end = at + PART_BYTES
        while end < len(text) and text[end] not in b" \t\n\v\f\r":
            end += 1
        words = carried + text[at:end].lower().split()
        at = end
        if len(words) < size:
            carried = words
            continue
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.concatenate([[0], ends[:-size] + 1]).tolist()
        yield np.array([xxhash.xxh64_intdigest(joined[s:e], HASH_SEED)
                        for s, e in zip(starts, ends[size - 1:].tolist())], np.uint64)
        carried, whole = words[len(words) - size + 1:], False
    if whole and carried:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(carried), HASH_SEED)], np.uint64)


def fingerprint_of(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words."""
    counts, total = np.zeros(64, np.int64), 0
    for hashes in _shingle_hashes(text, size):
        total += len(hashes)
        for part in np.split(hashes, range(1 << 14, len(hashes), 1 << 14)):
            bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.int64)[0])


def with_fingerprints(df: DataFrame, text_col: str, name: str, size: int = SHINGLE_WORDS) -> DataFrame:
    """Add the fingerprint of ``text_col`` (NULL: no words) as a long column."""
    ship_package(df.sparkSession)

    @F.arrow_udf("long")
    def fingerprints(column: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(x.as_py() or b"", size) for x in column], pa.int64())

    return df.withColumn(name, fingerprints(F.col(text_col).cast("binary")))


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs a < b of the distinct fingerprints in column ``fp`` that differ in ``max_bits`` or less."""
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"at most {SEGMENTS - 1} bits, not {max_bits}")
    mask = (1 << SEGMENT_BITS) - 1
    segment = lambda i: f"(shiftrightunsigned(fp, {SEGMENT_BITS * (i % SEGMENTS)}) & {mask}L)"
    flips = [0, *(1 << b for b in range(SEGMENT_BITS))] if 2 * max_bits >= SEGMENTS else [0]
    key = lambda i, flip: f"{i << 2 * SEGMENT_BITS}L | shiftleft({segment(i)}, {SEGMENT_BITS}) | ({segment(i + 1)} ^ {flip}L)"
    listed = lambda flips: F.explode(F.array(*(F.expr(key(i, f)) for i in range(SEGMENTS) for f in flips)))
    left = prints.select(F.col("fp").alias("a"), listed([0]).alias("key"))
    right = prints.select(F.col("fp").alias("b"), listed(flips).alias("key"))
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    ring = (1 << 64) - 1
    three = [signed(((1 << 3 * SEGMENT_BITS) - 1 << SEGMENT_BITS * i | (1 << 3 * SEGMENT_BITS) - 1 >> 64 - SEGMENT_BITS * i) & ring)
             for i in range(SEGMENTS)]
    chain = F.element_at(F.array(*map(F.lit, three)), (F.shiftright(left["key"], 2 * SEGMENT_BITS) + 1).cast("int"))
    differ = left["a"].bitwiseXOR(right["b"])
    near = ((left["key"] == right["key"]) & (F.bit_count(differ.bitwiseAND(chain)) <= 3 * max_bits // SEGMENTS)
            & (F.bit_count(differ) <= max_bits) & (left["a"] != right["b"]))
    # The key lists are many times longer than the stored fingerprints that Spark judges their size by, so neither is broadcast.
    return left.join(right.hint("merge"), near).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row for each document: doc_id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest id that links can reach, the document's own
    included. Texts without words (NULL, empty, blank) share fingerprint 0 and are
    linked like any other. Repeated rows are kept; a NULL id is never
    a group's smallest, unless there is no other. Equal fingerprints are one node,
    so copies cost nothing in the search for links. No join is broadcast, as all tables grow with the documents.
    """
    rows = stored(with_fingerprints(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")),
                                    "text", "fp", size).select("doc_id", "fp"), "fingerprints")
    prints = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = connected_components(near_pairs(prints.select("fp"), max_bits))
    grouped = prints.join(roots.hint("merge"), prints["fp"] == roots["node"], "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root"))
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    return rows.join(grouped.join(least.hint("merge"), "root").select("fp", "component_id").hint("merge"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each group: the one with the smallest id (NULL last), with its columns as they are.

    Of repeated rows with that id and text one stays, too.
    """
    keys = {"__none": F.col(id_col).isNull(), "__id": F.coalesce(id_col, F.lit(0)), "__text": F.xxhash64(text_col)}
    keyed = docs.select(F.struct(*(c.alias(name) for name, c in keys.items())).alias("key"), F.col(text_col).alias("text"))
    first = near_duplicates(keyed, "key", "text", size, max_bits).select("component_id.*").distinct()
    return docs.withColumns(keys).join(first.hint("merge"), [*keys], "left_semi").dropDuplicates([*keys]).select(*docs.columns)
