"""Array and map column functions with Python's indexing rules.

Spark's array functions are 1-based and raise or pad at the edges; these
follow Python lists: 0-based positions, negative positions from the end,
clamped slices, and NULL (not an error) for a position past the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def element(a, i: int) -> Column:
    """Element ``i`` (0-based; negative from the end); NULL when out of range."""
    return F.try_element_at(_col(a), F.lit(i + 1 if i >= 0 else i))


def list_slice(a, start: int | None = None, stop: int | None = None, step: int = 1) -> Column:
    """``a[start:stop:step]`` for a positive step, with Python's clamping."""
    if step < 1:
        raise ValueError("step must be positive")
    a = _col(a)
    n = F.size(a)

    def bound(b, default):
        if b is None:
            return default
        if b >= 0:
            return F.least(F.lit(b), n)
        return F.greatest(n + F.lit(b), F.lit(0))

    lo, hi = bound(start, F.lit(0)), bound(stop, n)
    part = F.slice(a, lo + 1, F.greatest(hi - lo, F.lit(0)))
    if step == 1:
        return part
    return F.filter(part, lambda x, i: i % step == 0)


def append(a, value) -> Column:
    """The list with one value added at the end."""
    return F.array_append(_col(a), value if isinstance(value, Column) else F.lit(value))


def extend(a, b) -> Column:
    """The list followed by another list."""
    return F.concat(_col(a), _col(b))


def insert(a, i: int, value) -> Column:
    """``list.insert(i, value)``: positions past either end insert at that end."""
    a = _col(a)
    n = F.size(a)
    pos = F.least(F.lit(i), n) if i >= 0 else F.greatest(n + F.lit(i), F.lit(0))
    v = value if isinstance(value, Column) else F.lit(value)
    return F.concat(F.slice(a, F.lit(1), pos), F.array(v), F.slice(a, pos + 1, F.greatest(n - pos, F.lit(0))))


def map_values(a, fn) -> Column:
    """Apply ``fn`` (Column -> Column) to every element."""
    return F.transform(_col(a), fn)


def keep(a, pred) -> Column:
    """Elements for which ``pred`` (Column -> Column) is true."""
    return F.filter(_col(a), pred)


def any_match(a, pred) -> Column:
    """Whether any element satisfies ``pred``."""
    return F.exists(_col(a), pred)


def as_set(a) -> Column:
    """Distinct elements in ascending order."""
    return F.array_sort(F.array_distinct(_col(a)))


def set_add(a, value) -> Column:
    """The set with one more member."""
    return as_set(append(a, value))


def set_union(a, b) -> Column:
    return as_set(F.array_union(_col(a), _col(b)))


def set_intersection(a, b) -> Column:
    return as_set(F.array_intersect(_col(a), _col(b)))


def set_difference(a, b) -> Column:
    return as_set(F.array_except(_col(a), _col(b)))


def set_symmetric_difference(a, b) -> Column:
    a, b = _col(a), _col(b)
    return as_set(F.concat(F.array_except(a, b), F.array_except(b, a)))


def map_get(m, key, default=None) -> Column:
    """Value for ``key``, or ``default`` when the key is absent."""
    v = F.try_element_at(_col(m), key if isinstance(key, Column) else F.lit(key))
    return v if default is None else F.coalesce(v, F.lit(default))


def map_set(m, key, value) -> Column:
    """The map with ``key`` set to ``value``, replacing an existing entry."""
    m = _col(m)
    k = key if isinstance(key, Column) else F.lit(key)
    v = value if isinstance(value, Column) else F.lit(value)
    return F.map_concat(F.map_filter(m, lambda mk, _: mk != k), F.create_map(k, v))


def map_increment(m, key, by=1) -> Column:
    """The map with ``key``'s count raised by ``by`` (absent keys start at 0)."""
    return map_set(m, key, map_get(m, key, 0) + F.lit(by))


def records_to_rows(df, col: str, position: str | None = None):
    """One row per element of an array of structs, fields as columns (with position)."""
    if position is None:
        return df.select("*", F.inline(F.col(col))).drop(col)
    return (df.select("*", F.posexplode(F.col(col)).alias(position, "__rec"))
            .select("*", "__rec.*").drop(col, "__rec"))
