"""Benchmark decontamination by in-order word matches.

An item is looked for in stretches of at least ``STRETCH_CELLS * CELL_WORDS`` words, more for longer items, each
starting ``CELL_WORDS`` after the last. Two checks decide: how much of the item, in order, the stretch
holds (longest common subsequence of words), and for paraphrases whether the item's answer
is there in full: its last sentence, or the last words of an item of one sentence. Of items over ``PART_WORDS`` words, a part that is copied counts too.
Items under ``LEAST_WORDS`` words must be there word by word, with nothing between.

Only stretches that can pass are checked. One that holds a given share of an item lacks at most the rest of its
words, so among any ``rest + PROBES_MET`` of them at least ``PROBES_MET`` are there. The words that are
rarest in the documents are looked up, which skips the most stretches and none that would match,
whichever words a paraphrase changes.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tablecraft.llm.frames import CHUNKS, added, chunks_of, table
from tablecraft.llm.words import Words, word_parts
from tablecraft.session import ship_package

CELL_WORDS, STRETCH_CELLS = 24, 4
#: So many of the words that an item is looked up by must be in a stretch. More of them leave fewer stretches to check
#: but take more common words; the matches are the same.
PROBES_MET = 3
#: Shares of an item's words, in order, that count as a copy, and as a paraphrase if the answer is there.
COPY, PARAPHRASE = 0.8, 0.6
#: The part of a one-sentence item that counts as its answer.
LAST_WORDS = 0.2
#: Longer items are matched as a whole, and also in equal parts of at most this many words.
PART_WORDS = 2 * CELL_WORDS
#: Items with fewer words are matched exactly: with a word changed they say something else.
LEAST_WORDS = 8
#: Items that are searched for at once; a larger benchmark takes one pass over the documents for each so many.
ITEMS_AT_ONCE = 20_000
#: Items whose words are looked up in one step, which bounds a task's memory.
ITEMS_A_STEP = 1000


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys start."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@dataclass
class Probes:
    """The words that some items are looked up by: term t has the entries ``splits[t]`` to ``splits[t + 1]``."""

    splits: np.ndarray
    items: np.ndarray
    times: np.ndarray  # how often the item has the term among its probes


@dataclass
class Items:
    """Benchmark items as terms (numbers of their distinct words) and, once fitted, weights and probes."""

    ids: list[int] = field(default_factory=list)
    vocabulary: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    terms: list[list[int]] = field(default_factory=list)
    answers: list[list[int]] = field(default_factory=list)
    weights: np.ndarray | None = None
    met: np.ndarray | None = None
    reach: np.ndarray | None = None  # cells in a stretch
    probes: list[Probes] = field(default_factory=list)

    @classmethod
    def of(cls, rows: list[tuple[int, str]]) -> Items:
        if not rows:
            return cls()
        hashes = lambda texts: [w.hashes[a:b] for _, _, w in word_parts(pa.array(texts)) for a, b in zip(w.splits, w.splits[1:])]
        whole = hashes([text.lower() for _, text in rows])
        last = hashes([[s for s in re.split(r"(?<=[.?!])\s+|\n", text) if s.strip()][-1] if text.strip() else "" for text in (t.lower() for _, t in rows)])
        items = cls(vocabulary=np.unique(np.concatenate(whole)))
        for (item, _), found, answer in zip(rows, whole, last):
            if len(found):
                if len(answer) == len(found):
                    answer = found[-math.ceil(LAST_WORDS * len(found)):]
                parts = np.array_split(found, -(-len(found) // PART_WORDS)) if len(found) > PART_WORDS else []
                for words, end in [(found, answer), *((part, answer[:0]) for part in parts)]:
                    items.ids.append(item)
                    items.terms.append(items.number(words).tolist())
                    items.answers.append(items.number(end).tolist())
        return items

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """The terms of word hashes; a word that no item has gets the number after the last."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, len(self.vocabulary))

    def least(self, k: int) -> int:
        """The fewest words of item ``k`` that a match holds."""
        size = len(self.terms[k])
        if size < LEAST_WORDS:
            return size
        return math.ceil((PARAPHRASE if self.answers[k] else COPY) * size - 1e-9)

    def fit(self, counts: np.ndarray, total: float) -> None:
        """Choose each item's probes by how many of all ``total`` cells have each term."""
        self.weights = np.log((total + 2) / (counts + 1))
        size, entries = len(self.vocabulary), []
        self.reach = np.array([max(STRETCH_CELLS, -(-len(terms) // CELL_WORDS) + 2) for terms in self.terms])
        self.met = np.array([min(PROBES_MET, self.least(k)) for k in range(len(self.ids))])
        for k, terms in enumerate(self.terms):
            rarest = sorted(terms, key=lambda t: (counts[t], t))[:len(terms) - self.least(k) + int(self.met[k])]
            entries += [(k // ITEMS_A_STEP, term, k, times) for term, times in Counter(rarest).items()]
        step, term, item, times = np.array(sorted(entries), np.int64).T
        for n in range(step[-1] + 1):
            mine = step == n
            self.probes.append(Probes(np.searchsorted(term[mine], np.arange(size + 2)), item[mine], times[mine]))

    def cosine(self, item: list[int], stretch: list[int]) -> float:
        """Cosine of the weighted word counts of an item and of a stretch, over the benchmark's words."""
        a, b = Counter(item), Counter(t for t in stretch if t < len(self.vocabulary))
        squares = lambda x, y: sum(n * y[t] * float(self.weights[t]) ** 2 for t, n in x.items())
        return squares(a, b) / max(math.sqrt(squares(a, a) * squares(b, b)), 1e-9)


def _cells(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each word, and the splits of rows into cells."""
    counts = np.diff(words.splits)
    splits = np.concatenate([[0], np.cumsum(-(-counts // CELL_WORDS))])
    at = np.arange(len(words.hashes)) - np.repeat(words.splits[:-1], counts)
    return np.repeat(splits[:-1], counts) + at // CELL_WORDS, splits


def _cell_counts(texts: DataFrame, items) -> np.ndarray:
    """In how many cells of all texts each term is; the last entry counts all cells."""
    size = len(items.value.vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1)
        for batch in batches:
            for _, _, words in word_parts(batch.column(0)):
                terms, (cells, splits) = items.value.number(words.hashes), _cells(words)
                known = terms < size
                total[:size] += np.bincount(np.unique(cells[known] * size + terms[known]) % size, minlength=size)
                total[size] += splits[-1]
        yield from chunks_of(total)

    return added(texts.mapInArrow(run, CHUNKS), (size + 1,))


def fit_items(texts: DataFrame, rows: list[tuple[int, str]]) -> Items:
    """Terms, weights and probes of some benchmark items, from one pass over all texts."""
    items = Items.of(rows)
    if items.ids:
        counts = _cell_counts(texts, texts.sparkSession.sparkContext.broadcast(items))
        items.fit(counts[:-1], counts[-1])
    return items


def common_words(item: list[int], passage: list[int]) -> int:
    """Length of the longest common subsequence, by bit operations on whole rows of the table."""
    places: dict[int, int] = {}
    for i, term in enumerate(item):
        places[term] = places.get(term, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for term in passage:
        if place := places.get(term):
            met = row & place
            row = (row + met | row - met) & full
    return len(item) - row.bit_count()


def in_a_row(item: list[int], passage: list[int]) -> bool:
    """Whether the passage has the whole item with nothing between its words."""
    return any(passage[at:at + len(item)] == item for at in range(len(passage) - len(item) + 1))


def _candidates(items: Items, terms: np.ndarray, cells: np.ndarray, splits: np.ndarray) -> Iterator[tuple[int, int]]:
    """First cell and item of every stretch with enough of the item's probes, in order of the cells for each step of items."""
    size = len(items.vocabulary) + 1
    begin, end = (np.repeat(edge, np.diff(splits)) for edge in (splits[:-1], splits[1:]))
    for probes in items.probes:
        entries = np.diff(probes.splits)
        used = entries[terms] > 0
        cell, term = np.divmod(np.unique(cells[used] * size + terms[used]), size)
        entry = _spread(probes.splits[term], entries[term])
        cell, reach = np.repeat(cell, entries[term]), items.reach[probes.items[entry]]
        first = np.maximum(cell - reach + 1, begin[cell])
        several = np.minimum(cell, np.maximum(end[cell] - reach, begin[cell])) - first + 1
        keys = _spread(first, several) * len(items.ids) + np.repeat(probes.items[entry], several)
        order = np.argsort(keys, kind="stable")
        runs = _starts(keys[order])
        if len(runs):
            met = np.add.reduceat(np.repeat(probes.times[entry], several)[order], runs)
            first, item = np.divmod(keys[order][runs], len(items.ids))
            enough = met >= items.met[item]
            yield from zip(first[enough].tolist(), item[enough].tolist())


def matches(items: Items, words: Words) -> Iterator[tuple[int, int, float, float, bool]]:
    """Row, item id, cosine, share of the item and answer found, for each row and item that match."""
    terms, (cells, splits) = items.number(words.hashes), _cells(words)
    found: dict[tuple[int, int], tuple[float, float, bool]] = {}
    last = None
    for cell, k in _candidates(items, terms, cells, splits):
        if (cell, items.reach[k]) != last:
            last, row = (cell, items.reach[k]), int(np.searchsorted(splits, cell, "right")) - 1
            at = words.splits[row] + (cell - splits[row]) * CELL_WORDS
            around = terms[at:min(at + items.reach[k] * CELL_WORDS, words.splits[row + 1])].tolist()
            present = set(around)
        item = items.terms[k]
        if sum(map(present.__contains__, item)) < items.least(k):
            continue
        held = common_words(item, around)
        if held < items.least(k) or len(item) < LEAST_WORDS and not in_a_row(item, around):
            continue
        share, answer = held / len(item), items.answers[k]
        answered = bool(answer) and common_words(answer, around) == len(answer)
        if share >= COPY or answered:
            key = (row, items.ids[k])
            found[key] = max(found.get(key, (0.0, 0.0, False)), (share, items.cosine(item, around), answered))
    for (row, item), (share, cosine, answered) in found.items():
        yield row, item, cosine, share, answered


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items with an id and a text, at most about ``ITEMS_AT_ONCE`` at a time."""
    rows = benchmark.filter("item_id is not null and text is not null").select("item_id", "text").distinct()
    blocks = -(-rows.count() // ITEMS_AT_ONCE)
    for block in range(blocks):
        yield [(r.item_id, r.text) for r in
               rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()]


_MATCHES = "array<struct<item_id:long,cosine:double,overlap:double,answered:boolean>>"


def _searcher(items):
    """A column function that lists each text's matches with the broadcast items."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("cosine", pa.float64()), ("overlap", pa.float64()),
                               ("answered", pa.bool_())]))

    def search(column: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(len(column))]
        for first, _, words in word_parts(column):
            for row, item, cosine, share, answered in matches(items.value, words):
                out[first + row].append({"item_id": item, "cosine": cosine, "overlap": share, "answered": answered})
        return pa.array(out, kind)

    return F.arrow_udf(search, _MATCHES)


def with_matches(docs: DataFrame, benchmark: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add an array of the benchmark items that each text repeats or paraphrases.

    Elements have item_id, cosine, overlap (share of the item's words found in order) and
    answered. A text without words (NULL, empty, blank) matches nothing; so do items
    without id or words. Rows are all kept.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = F.lower(text_col).cast("binary")
    fitted = (fit_items(docs.select(text), rows) for rows in _item_blocks(benchmark))
    columns = [_searcher(spark.sparkContext.broadcast(items))(text) for items in fitted if items.ids]
    return docs.withColumn(name, F.concat(*columns) if columns else F.array().cast(_MATCHES))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document and benchmark item that match, with the figures that decided."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_matches(docs, table(spark, tables_dir, "benchmark"), "text", "found")
    return found.select("doc_id", F.explode("found").alias("match")).select("doc_id", "match.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their columns as they are."""
    return with_matches(docs, benchmark, "text", "__found").filter(F.size("__found") == 0).select(*docs.columns)
