"""Items that share members: movies with common viewers, products bought by the same customers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.operators.ordering import row_index
from tablecraft.session import checkpoint_root, ship_package

#: Most items whose pairs one task counts.
PART_ITEMS = 65536
#: Tasks that count the pairs of a table with at least so many items each.
TASKS, LEAST_ITEMS = 32, 256
#: Places in the lists of an item's members that are counted at once.
_AT_ONCE = 1 << 21
_SIZES = 4096


def _others(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The parts of ``flat`` between ``starts`` and ``ends``, one after the other."""
    sizes = ends - starts
    return flat[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def _counted(flat: np.ndarray, splits: np.ndarray, part: int, parts: int, items: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Item, other and the number of lists with both, for the part's items in order; each item's pairs come together."""
    mine = np.flatnonzero(flat % parts == part)
    mine = mine[np.argsort(flat[mine], kind="stable")]
    item, row = flat[mine], np.searchsorted(splits, mine, "right") - 1
    starts, ends = splits[row], splits[row + 1]
    seen = np.append(0, np.cumsum(ends - starts))
    cuts = np.append(np.flatnonzero(np.append(True, item[1:] != item[:-1])), len(item)) if len(item) else np.zeros(1, int)
    first = 0
    while first < len(cuts) - 1:
        last = max(first + 1, int(np.searchsorted(seen[cuts], seen[cuts[first]] + _AT_ONCE, "right")) - 1)
        a, b = cuts[first], cuts[last]
        if seen[b] - seen[a] <= _AT_ONCE:
            keys, shared = np.unique(np.repeat(item[a:b].astype(np.int64), ends[a:b] - starts[a:b]) * items + _others(flat, starts[a:b], ends[a:b]),
                                     return_counts=True)
            own, other = np.divmod(keys, items)
        else:  # one item with very many members: their lists are counted piece by piece
            total = np.zeros(items, np.int64)
            while a < b:
                to = min(b, max(a + 1, int(np.searchsorted(seen, seen[a] + _AT_ONCE, "right")) - 1))
                total += np.bincount(_others(flat, starts[a:to], ends[a:to]), minlength=items)
                a = to
            other = np.flatnonzero(total)
            own, shared = np.full(len(other), item[b - 1], np.int64), total[other]
        yield own[own != other], other[own != other], shared[own != other]
        first = last


def _most_alike(own: np.ndarray, other: np.ndarray, shared: np.ndarray, members: np.ndarray, n: int) -> np.ndarray:
    """Places of each item's ``n`` others with the greatest share of common members, ties by more of them, then by order."""
    share = shared / (members[own] + members[other] - shared)
    cuts = np.append(np.flatnonzero(np.append(True, own[1:] != own[:-1])), len(own))
    least = np.zeros(len(own))
    for a, b in zip(cuts[:-1][np.diff(cuts) > n].tolist(), cuts[1:][np.diff(cuts) > n].tolist()):
        least[a:b] = np.partition(share[a:b], b - a - n)[b - a - n]
    kept = np.flatnonzero(share >= least)
    kept = kept[np.lexsort((other[kept], -shared[kept], -share[kept], own[kept]))]
    return kept[np.arange(len(kept)) - np.searchsorted(own[kept], own[kept]) < n]


def shared_members(df: DataFrame, member: str, item: str, part_items: int = PART_ITEMS, nearest: int | None = None) -> DataFrame:
    """Count the members that two items have in common: item, other, shared, with item < other.

    Repeated rows count once, rows with a NULL are left out, and pairs without a common member give no row. With ``nearest``,
    each item has only its ``nearest`` others, in both directions: those with the greatest share of common members among the members
    of either, ties by more common members, then by the smaller other.

    Items are numbered and dealt to parts of at most ``part_items``. A task gets the whole list of every member that has one of its
    part's items, and counts there, so lists are shuffled and never their pairs. It holds each list once, at four bytes an item.
    """
    spark = df.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    rows = df.select(F.col(member).alias("member"), F.col(item).alias("item")).filter("member is not null and item is not null").distinct()
    numbered = row_index(rows.groupBy("item").agg(F.count("*").alias("members")), [F.col("item")], "code").select(
        "item", F.col("code").cast("int").alias("code"), "members").checkpoint(eager=True)
    items = numbered.count()
    parts = max(1, -(-items // part_items), min(TASKS, items // LEAST_ITEMS))
    lists = rows.join(numbered, "item").groupBy("member").agg(F.collect_list("code").alias("codes")).filter(F.size("codes") > 1)
    dealt = lists.select(F.explode(F.array_distinct(F.transform("codes", lambda c: c % parts))).alias("part"), F.lit(-1).alias("first"), "codes")
    sizes = numbered.groupBy(F.floor(F.col("code") / _SIZES).cast("int").alias("piece")).agg(
        F.array_sort(F.collect_list(F.struct("code", F.col("members").cast("int").alias("members")))).alias("all"))
    sizes = sizes.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), (F.col("piece") * _SIZES).alias("first"), F.col("all.members").alias("codes"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, flat, lengths, part = np.zeros(items, np.int64), [], [], 0
        for batch in batches:
            first, codes = batch.column(1).to_numpy(), batch.column(2)
            numbers, size = codes.flatten().to_numpy(), codes.value_lengths().to_numpy()
            ends = np.cumsum(size)
            for at in np.flatnonzero(first >= 0):
                members[first[at]:first[at] + size[at]] = numbers[ends[at] - size[at]:ends[at]]
            flat.append(numbers[np.repeat(first < 0, size)])
            lengths.append(size[first < 0])
            part = batch.column(0)[0].as_py() if len(batch) else part
        if not flat:
            return
        flat, splits = np.concatenate(flat), np.append(0, np.cumsum(np.concatenate(lengths), dtype=np.int64))
        for own, other, shared in _counted(flat, splits, part, parts, items):
            kept = np.flatnonzero(own < other) if nearest is None else _most_alike(own, other, shared, members, nearest)
            for at in range(0, len(kept), _AT_ONCE // 8):
                some = kept[at:at + _AT_ONCE // 8]
                yield pa.RecordBatch.from_arrays([pa.array(own[some].astype(np.int32)), pa.array(other[some].astype(np.int32)), pa.array(shared[some].astype(np.int64))],
                                                 ["own", "its", "shared"])

    pairs = dealt.unionByName(sizes).repartitionById(parts, "part").mapInArrow(count, "own int, its int, shared long")
    name = lambda code, column: numbered.select(F.col("code").alias(code), F.col("item").alias(column))
    return pairs.join(name("own", "item"), "own").join(name("its", "other"), "its").select("item", "other", "shared")
