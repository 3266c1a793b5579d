"""Texts rearranged so that a model learns to fill in their middle.

A text is cut twice between units: runs of letters A-Z a-z, or single other
characters. Each of the three parts gets a sentinel in front, and the parts are put
in a new order inside one byte buffer: two neighbouring blocks change places when
each is reversed and then both together. The same three reversals lead back, so the
exact text can be read from the output and its form.

Forms: ``psm`` has the order prefix, suffix, middle; ``spm`` has suffix, prefix,
middle; ``plain`` is the text as it was.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tablecraft.llm.frames import table
from tablecraft.session import ship_package

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Percentage of texts that are rearranged, and of these the percentage with the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20
SEED = 1

_MARK = len(PREFIX)
_SCAN = 1 << 20
_FIELDS = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
                     ("output", pa.binary())])


def _characters(text: np.ndarray) -> np.ndarray:
    """True at the first byte of each UTF-8 character."""
    return text & 0xC0 != 0x80


def _unit_starts(text: np.ndarray) -> np.ndarray:
    """True at the first byte of each unit."""
    letter = (text | 32) - np.uint8(ord("a")) < 26
    starts = _characters(text)
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return starts


def _offset(starts: np.ndarray, unit: int) -> int:
    """Where unit number ``unit`` starts; the end of the text, if it has just so many."""
    for at in range(0, len(starts), _SCAN):
        here = np.count_nonzero(starts[at:at + _SCAN])
        if unit < here:
            return at + int(np.flatnonzero(starts[at:at + _SCAN])[unit])
        unit -= here
    return len(starts)


def _reverse(buffer: bytearray, start: int, end: int) -> None:
    block, half = np.frombuffer(buffer, np.uint8)[start:end], (end - start) // 2
    first = block[:half].copy()
    block[:half] = block[::-1][:half]
    block[::-1][:half] = first


def _exchange(buffer: bytearray, start: int, border: int, end: int) -> None:
    """Let the neighbouring blocks start-border and border-end change places."""
    _reverse(buffer, start, border)
    _reverse(buffer, border, end)
    _reverse(buffer, start, end)


def rearrange(text: bytes, first: int, second: int, form: str) -> bytes:
    """The text with sentinels, its parts cut at two byte offsets and put in the order of ``form``."""
    out = bytearray(text)
    for at, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        out[at:at] = mark
    middle, suffix = first + _MARK, second + 2 * _MARK
    _exchange(out, middle if form == "psm" else 0, suffix, len(out))
    return bytes(out)


def restore(output: bytes, form: str) -> bytes:
    """The text that ``rearrange`` was given."""
    if form == "plain":
        return output
    out = bytearray(output)
    if form == "psm":
        start, border = out.index(SUFFIX), out.index(MIDDLE)
    else:
        start, border = 0, out.index(PREFIX)
    _exchange(out, start, border, len(out))
    suffix = start + len(out) - border
    for at in (suffix, out.index(MIDDLE), 0):
        del out[at:at + _MARK]
    return bytes(out)


def _draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the seed and the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def with_rearranged(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", name: str = "rearranged", seed: int = SEED,
                    share: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Add the struct column ``name``: n (units), form, prefix_chars, middle_chars, output.

    Cuts and form depend on the id and the seed only, so a repeated run gives the same output. A NULL
    text is taken as empty, a NULL id as an empty one. Empty texts and texts that hold a sentinel stay plain; so does
    the part of texts beyond ``share`` percent. Lengths are in characters, and NULL for plain texts. Other columns
    and repeated rows stay; a column that is called ``name`` already is replaced.
    """
    ship_package(df.sparkSession)

    def row(text: bytes, one: int, two: int, three: int, four: int) -> tuple:
        view = np.frombuffer(text, np.uint8)
        starts = _unit_starts(view)
        n = int(np.count_nonzero(starts))
        if not n or three % 100 >= share or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
            return n, "plain", None, None, text
        form = "spm" if four % 100 < suffix_first else "psm"
        first, second = (_offset(starts, unit) for unit in sorted((one % (n + 1), two % (n + 1))))
        chars = [int(np.count_nonzero(_characters(part))) for part in (view[:first], view[first:second])]
        return n, form, *chars, rearrange(text, first, second, form)

    @F.arrow_udf("n long, form string, prefix_chars long, middle_chars long, output binary")
    def rearranged(texts: pa.Array, one: pa.Array, two: pa.Array, three: pa.Array, four: pa.Array) -> pa.Array:
        draws = zip(*(x.to_pylist() for x in (one, two, three, four)))
        fields = list(zip(*(row(text.as_py() or b"", *drawn) for text, drawn in zip(texts, draws)))) or [()] * len(_FIELDS)
        return pa.StructArray.from_arrays([pa.array(x, f.type) for x, f in zip(fields, _FIELDS)], fields=list(_FIELDS))

    out = df.withColumn(name, rearranged(F.col(text_col).cast("binary"), *_draws(F.col(id_col), seed)))
    return out.withColumn(name, F.col(name).withField("output", F.col(f"{name}.output").cast("string")))


def with_restored(df: DataFrame, output_col: str, form_col: str, name: str = "restored") -> DataFrame:
    """Add the original text of each output as the column ``name``; a NULL output stays NULL."""
    ship_package(df.sparkSession)

    @F.arrow_udf("binary")
    def restored(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return pa.array([None if o.as_py() is None else restore(o.as_py(), f.as_py()) for o, f in zip(outputs, forms)], pa.binary())

    return df.withColumn(name, restored(F.col(output_col).cast("binary"), F.col(form_col)).cast("string"))


def document_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, lengths and digests of the rearranged and the restored text of every document."""
    docs = with_rearranged(table(spark, tables_dir, "documents").select("doc_id", "text"))
    docs = with_restored(docs.select("doc_id", "rearranged.*"), "output", "form")
    return docs.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2("restored", 256).alias("restored_sha256"))
