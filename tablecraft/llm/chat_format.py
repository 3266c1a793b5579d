r"""Chat formatting: conversations as training text with a loss mask.

A turn becomes ``<turn ROLE>``, a newline, the text, ``</turn>`` and a newline.
Text that looks like one of these markers gets one backslash after its ``<``
(``</turn>`` becomes ``<\/turn>``, and that in turn ``<\\/turn>``), so markers
only ever stand where the template put them and reading back restores every
text exactly. Roles are written with ``%``, ``<`` and ``>`` as percent codes.

Batches are assembled column-wise: segment lengths, cumulative offsets and
scatter indices are numpy arrays, and all headers and contents are copied
into one buffer that becomes the Arrow column without another copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablecraft.llm.frames import table
from tablecraft.session import ship_package

HEAD, HEAD_END, TAIL = "<turn ", ">\n", "</turn>\n"
#: Bytes of text that are assembled at a time; a longer text is assembled alone.
PART_BYTES = 16 << 20


def _escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<(\\*/?turn)", r"<\\\1")


def _unescape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"<\\(\\*/?turn)", r"<\1")


def _role_text(roles: pa.Array, back: bool = False) -> pa.Array:
    codes = [("%", "%25"), ("<", "%3C"), (">", "%3E")]
    for plain, code in reversed(codes) if back else codes:
        old, new = (code, plain) if back else (plain, code)
        roles = pc.replace_substring(roles, old, new)
    return roles


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes and its row offsets, without a copy."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def assemble(segments: list[pa.Array | str], rows: int) -> pa.Array:
    """Join the segments of each row into one text column.

    A segment is a text column or a constant. Every segment's bytes are
    scattered into one preallocated buffer at offsets known beforehand.
    """
    parts = []
    for segment in segments:
        if isinstance(segment, str):
            data = np.frombuffer(segment.encode(), np.uint8)
            parts.append((data, np.zeros(rows, np.int64), np.full(rows, len(data), np.int64)))
        else:
            data, offsets = _bytes_of(segment)
            parts.append((data, offsets[:-1], np.diff(offsets)))
    lengths = np.stack([length for _, _, length in parts], axis=1)
    ends = np.cumsum(lengths.ravel()).reshape(lengths.shape)
    buffer = np.empty(int(ends[-1, -1]) if rows else 0, np.uint8)
    for k, (data, starts, length) in enumerate(parts):
        total = int(length.sum())
        within = np.arange(total) - np.repeat(np.cumsum(length) - length, length)
        buffer[np.repeat(ends[:, k] - length, length) + within] = data[np.repeat(starts, length) + within]
    offsets = np.concatenate([[0], ends[:, -1]]).astype(np.int64) if rows else np.zeros(1, np.int64)
    return pa.LargeStringArray.from_buffers(rows, pa.py_buffer(offsets), pa.py_buffer(buffer))


def _parts(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most ``PART_BYTES`` of text, one row at least."""
    _, offsets = _bytes_of(pc.fill_null(batch.column(column), ""))
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PART_BYTES, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def format_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text",
                 loss_role: str = "assistant") -> DataFrame:
    """One formatted piece for each turn: conv_id, turn, formatted, loss_start, loss_chars.

    A conversation's training text is its pieces in order of turn; pieces stay
    rows, so a conversation of any length is formatted in parallel and no row
    outgrows its turn. ``loss_start`` and ``loss_chars`` (code points within
    the piece) mark the text that a model is trained to produce: the content
    of ``loss_role`` turns, else NULL and 0. A NULL text or role is an empty
    one. Repeated rows give repeated pieces; other columns are left out.
    """
    ship_package(turns.sparkSession)
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.coalesce(role_col, F.lit("")).alias("role"),
                        F.coalesce(text_col, F.lit("")).alias("text"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _parts(whole, "text"):
                role = _role_text(batch.column("role"))
                text = _escape(batch.column("text"))
                learn = pc.equal(batch.column("role"), loss_role)
                start = pc.add(pc.utf8_length(role), len(HEAD) + len(HEAD_END)).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("conv_id"), batch.column("turn"),
                     assemble([HEAD, role, HEAD_END, text, TAIL], len(batch)).cast(pa.string()),
                     pc.if_else(learn, start, pa.scalar(None, pa.int64())),
                     pc.if_else(learn, pc.utf8_length(text).cast(pa.int64()), 0)],
                    ["conv_id", "turn", "formatted", "loss_start", "loss_chars"])

    types = dict(rows.dtypes)
    return rows.mapInArrow(pieces, f"conv_id {types['conv_id']}, turn {types['turn']}, formatted string, "
                                   "loss_start long, loss_chars long")


def read_turns(formatted: DataFrame) -> DataFrame:
    """Read formatted pieces back: conv_id, turn, role, text and the unescaped loss_text.

    A piece that the template could not have written raises an error.
    """
    ship_package(formatted.sparkSession)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in _parts(whole, "formatted"):
                found = pc.extract_regex(batch.column("formatted"),
                                         r"(?s)\A<turn (?P<role>[^<>]*)>\n(?P<text>.*)</turn>\n\z")
                if found.null_count or pc.any(pc.match_substring_regex(
                        pc.struct_field(found, "text"), r"</?turn")).as_py():
                    raise ValueError("a piece does not follow the turn template")
                masked = [None if s is None else piece[s:s + n] for piece, s, n in zip(
                    batch.column("formatted").to_pylist(), batch.column("loss_start").to_pylist(),
                    batch.column("loss_chars").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("conv_id"), batch.column("turn"),
                     _role_text(pc.struct_field(found, "role"), back=True),
                     _unescape(pc.struct_field(found, "text")),
                     _unescape(pa.array(masked, pa.string())),
                     pc.utf8_length(batch.column("formatted")).cast(pa.int64())],
                    ["conv_id", "turn", "role", "text", "loss_text", "formatted_chars"])

    types = dict(formatted.dtypes)
    return formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_chars").mapInArrow(
        parse, f"conv_id {types['conv_id']}, turn {types['turn']}, role string, text string, "
               "loss_text string, formatted_chars long")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Counts and digests for each conversation of ``read_turns`` rows.

    Turns go by ``turn`` (NULL first), ties by role and text. Rows stream
    through their task in that order and only running digests are held, so a
    conversation of any length takes constant memory.
    """
    ship_package(turns.sparkSession)
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                            ("formatted_chars", pa.int64())])
        current, done = None, []

        def close():
            done.append((current["conv"], current["turns"], current["all"].hexdigest(), current["chars"],
                         current["loss"].hexdigest(), current["size"]))

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                conv, _, role, text, loss, size = row
                if current is None or current["conv"] != conv:
                    if current is not None:
                        close()
                    current = {"conv": conv, "turns": 0, "all": hashlib.sha256(), "chars": 0,
                               "loss": hashlib.sha256(), "size": 0}
                current["turns"] += 1
                current["all"].update(f"{role}\n{text}\n".encode())
                current["chars"] += len(loss or "")
                current["loss"].update((loss or "").encode())
                current["size"] += size
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)],
                                                 schema=schema)
                done.clear()
        if current is not None:
            close()
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)],
                                             schema=schema)

    return ordered.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")


def conversation_format_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read the result back and digest it."""
    return conversation_digests(read_turns(format_turns(conversations)))
