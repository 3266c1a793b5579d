"""Linear text models over hashed features: what the classifiers share.

A text's features are its words, the last three bytes of each word (which show
endings, tables and stray symbols) and a mark for each word that repeats the one
before. All are hashed into ``DIMS`` weights. A model may also use the starts of words, which find
a stem in all its forms; they count once a text, however long it is, and have weights of their own.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tablecraft.llm.words import Words, mix, word_parts
from tablecraft.session import ship_package

DIMS = 1 << 18
#: Most labelled texts that a classifier is fitted on, and most words of them in all: both keep the fit small.
MAX_LABELLED = 8192
LEAST_TEXTS, LINK = 5, 8.0


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features and the splits between rows, three for each word."""
    size = len(words.hashes)
    out = np.empty((size, 3), np.int32)
    out[:, 0] = words.hashes & np.uint64(DIMS - 1)
    tail = np.zeros(size, np.uint64)
    for back in (1, 2, 3):
        at = words.ends - back
        tail = tail * np.uint64(257) + np.where(at >= words.starts, words.data[np.maximum(at, 0)].astype(np.uint64) + np.uint64(1), np.uint64(0))
    out[:, 1] = mix(tail + np.uint64(1 << 40)) & np.uint64(DIMS - 1)
    again = np.zeros(size, bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    again[words.splits[:-1][words.splits[:-1] < size]] = False
    out[:, 2] = again
    return out.ravel(), words.splits * 3


def word_starts(words: Words) -> np.ndarray:
    """Hashed starts of four, five and six bytes of each word (columns), numbered from ``DIMS`` on."""
    out, start = np.empty((len(words.hashes), 3), np.int32), np.zeros(len(words.hashes), np.uint64)
    for length in range(1, 7):
        at = words.starts + length - 1
        inside = at < words.ends
        start = start * np.uint64(257) + np.where(inside, words.data[np.where(inside, at, 0)].astype(np.uint64) + np.uint64(1), np.uint64(0))
        if length > 3:
            out[:, length - 4] = DIMS + (mix(start + np.uint64(length << 56)) & np.uint64(DIMS - 1)).astype(np.int64)
    return out


def start_scores(weights: np.ndarray, words: Words) -> np.ndarray:
    """Each row's summed weights of the distinct word starts in it, for a model of one column."""
    starts = word_starts(words)
    word, length = np.nonzero(weights[starts, 0])
    row = np.searchsorted(words.splits, word, "right") - 1
    once = np.unique(row * (2 * DIMS) + starts[word, length])
    return np.bincount(once // (2 * DIMS), weights[once % (2 * DIMS), 0], len(words.splits) - 1)


def scores(weights: np.ndarray, found: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Each row's summed weights over the root of its number of features; 0 for a text without words."""
    size = np.sqrt(np.maximum(np.diff(splits), 1))
    out = np.empty((len(splits) - 1, weights.shape[1]))
    for k in range(weights.shape[1]):
        sums = np.concatenate([[0.0], np.cumsum(weights[found, k], dtype=np.float64)])
        out[:, k] = (sums[splits[1:]] - sums[splits[:-1]]) / size
    return out


def _joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a binary column in one array, copied once, and how many each row has."""
    parts, sizes = [np.zeros(0, kind)], [np.zeros(0, np.int64)]
    for chunk in column.chunks:
        if len(chunk):
            _, offsets, data = chunk.buffers()
            ends = np.frombuffer(offsets, np.int32)[chunk.offset:chunk.offset + len(chunk) + 1]
            sizes.append(np.diff(ends).astype(np.int64) // 4)
            if ends[-1] > ends[0]:
                parts.append(np.frombuffer(data, np.uint8)[ends[0]:ends[-1]].view(kind))
    return np.concatenate(parts), np.concatenate(sizes)


def labelled_features(labelled: DataFrame, text_col: str, label_col: str,
                      starts: bool = False) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
    """Features with their values and splits, and labels, of the labelled rows, which must be at most ``MAX_LABELLED``.

    With ``starts``, the word starts of each text are among its features.
    """
    ship_package(labelled.sparkSession)

    def count(batches):
        for batch in batches:
            for at, end, words in word_parts(batch.column(0)):
                found, splits = features(words)
                first = word_starts(words) if starts else np.zeros((len(words.hashes), 0), np.int32)
                rows = []
                for a, b in zip(words.splits[:-1], words.splits[1:]):
                    (ids, n), once = np.unique(found[3 * a:3 * b], return_counts=True), np.unique(first[a:b])
                    rows.append((np.append(ids, once), np.append(n / np.sqrt(max(3 * (b - a), 1)), np.ones(len(once)))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids.astype(np.int32).tobytes() for ids, _ in rows], pa.binary()),
                     pa.array([values.astype(np.float32).tobytes() for _, values in rows], pa.binary()),
                     batch.column(1).slice(at, end - at)], ["found", "values", "label"])

    table = labelled.select(F.col(text_col).cast("binary").alias("text"), F.col(label_col).cast("int").alias("label")) \
        .mapInArrow(count, "found binary, values binary, label int").toArrow()
    if len(table) > MAX_LABELLED:
        raise ValueError(f"{len(table)} labelled rows; the fit takes {MAX_LABELLED}")
    (found, sizes), (values, _) = _joined(table["found"], np.int32), _joined(table["values"], np.float32)
    return (found, values, np.append(0, np.cumsum(sizes))), np.array(table["label"].to_pylist(), np.int64)


def linked(rows: tuple[np.ndarray, np.ndarray, np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep the features that tell something of the label, so that a fit cannot learn texts by their rare words.

    A feature stays if at least ``LEAST_TEXTS`` texts have it and their mean label, weighted by its values, lies over
    ``LINK`` standard errors from that of all texts (fewer where the texts are too few for any feature to get there).
    """
    found, values, splits = rows
    if not len(labels):
        return rows
    apart, (texts, spread, errors) = labels - labels.mean(), np.zeros((3, 2 * DIMS))
    for at in range(0, len(labels), 256):  # some texts at a time, for the sake of memory
        ends = splits[at:at + 257]
        here, value = found[ends[0]:ends[-1]], values[ends[0]:ends[-1]].astype(np.float64)
        texts += np.bincount(here, minlength=2 * DIMS)
        spread += np.bincount(here, value ** 2, 2 * DIMS)
        errors += np.bincount(here, value * np.repeat(apart[at:at + 256], np.diff(ends)), 2 * DIMS)
    errors = np.abs(errors) / np.sqrt(np.maximum(spread * apart.var(), 1e-12))
    stays = ((texts >= LEAST_TEXTS) & (errors > min(LINK, len(labels) ** 0.5 / 4)))[found]
    return found[stays], values[stays], np.searchsorted(np.flatnonzero(stays), splits)


def fit(rows: tuple[np.ndarray, np.ndarray, np.ndarray], columns: int, slope: Callable[[np.ndarray, np.ndarray], np.ndarray],
        steps: int = 1024, batch: int = 128, rate: float = 0.3, seed: int = 7, dims: int = DIMS,
        calm: float = 1e-6) -> np.ndarray:
    """Fit ``dims`` x ``columns`` weights by AdaGrad over mini-batches.

    ``slope(picked, scores)`` returns the loss's derivative by the scores of the picked
    rows, and may fit parameters of its own on the way. A larger ``calm`` makes the first steps smaller.
    """
    found, values, splits = rows
    weights = np.zeros((dims, columns))
    seen = np.full((dims, columns), calm)
    draw = np.random.default_rng(seed)
    order = np.zeros(0, np.int64)
    for _ in range(steps if len(splits) > 1 else 0):
        if not len(order):
            order = draw.permutation(len(splits) - 1)
        picked, order = order[:batch], order[batch:]
        n = splits[picked + 1] - splits[picked]
        row = np.repeat(np.arange(len(picked)), n)
        where = np.repeat(splits[picked] - np.cumsum(n) + n, n) + np.arange(n.sum())
        used, place = np.unique(found[where], return_inverse=True)
        value = values[where]
        out = np.stack([np.bincount(row, value * weights[used[place], k], len(picked)) for k in range(columns)], axis=1)
        down = slope(picked, out) / len(picked)
        for k in range(columns):
            step = np.bincount(place, value * down[row, k], len(used)) + 1e-6 * weights[used, k]
            seen[used, k] += step ** 2
            weights[used, k] -= rate * step / np.sqrt(seen[used, k])
    return weights.astype(np.float32)


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents that ``labels`` covers, ``MAX_LABELLED`` of them at most (the same ones each time).

    A document that is labelled or stored more than once counts once, with its smallest
    labels; rows with a NULL id take no part. Label columns replace document columns of the same name.
    """
    names = [c for c in labels.columns if c != id_col]
    once = labels.filter(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.count("*").alias("__n"), *(F.min(c).alias(c) for c in names)).drop("__n")
    picked = once.orderBy(F.xxhash64(id_col), id_col).limit(MAX_LABELLED)
    return docs.drop(*names).join(F.broadcast(picked), id_col).dropDuplicates([id_col])
