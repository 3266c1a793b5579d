"""Numeric column functions that keep Python's arithmetic rules.

Spark's ``div`` truncates toward zero and ``%`` takes the dividend's sign;
Python's ``//`` rounds toward minus infinity and ``%`` takes the divisor's
sign. The functions here follow Python, and survive division by zero by
giving NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def python_mod(a, b) -> Column:
    """Remainder with the divisor's sign (``7 % -2 == -1``); NULL when b is 0."""
    a, b = _col(a), _col(b)
    return F.when(b != 0, ((a % b) + b) % b)


def python_floordiv(a, b) -> Column:
    """Division rounding toward minus infinity (``-7 // 2 == -4``); NULL when b is 0.

    ``a - python_mod(a, b)`` is an exact multiple of ``b``, so integral
    division of it is exact and needs no floating point.
    """
    a, b = _col(a), _col(b)
    return F.when(b != 0, F.call_function("div", a - python_mod(a, b), b))


def floor_div_mod(a, b) -> tuple[Column, Column]:
    """Python's ``divmod`` on integer columns: quotient and remainder as int.

    ``q = floor(a / b)`` and ``r = a - q * b``; both NULL when b is 0.
    """
    return python_floordiv(a, b).cast("int"), python_mod(a, b).cast("int")


def safe_divide(a, b) -> Column:
    """``a / b`` as double; NULL when b is 0 or either side is NULL."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def safe_sqrt(c) -> Column:
    """Square root; NULL for negative input, NaN stays NaN."""
    c = _col(c)
    return F.when(~(c < 0), F.sqrt(c))


def parse_decimal_text(c) -> Column:
    """Text holding a plain decimal number (no separators) as double, else NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), c.try_cast("double"))


def parse_whole_number_text(c) -> Column:
    """Integer text, or a whole number written with ``.0``, as int; else NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?\d+(\.0+)?$"),
                  F.regexp_replace(c, r"\.0+$", "").try_cast("int"))


def parse_percent_text(c) -> Column:
    """Text such as ``-2.47%`` as the double -2.47; NULL without ``%`` or a number."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)%$"),
                  F.regexp_replace(c, "%$", "").try_cast("double"))


def hash_uniform(seed: int, *cols) -> Column:
    """Repeatable uniform value in [0, 1) from a seed and the row's values.

    Depends only on the values and the seed, never on partitioning or order.
    """
    h = F.xxhash64(F.lit(seed), *[_col(c) for c in cols])
    return (F.shiftrightunsigned(h, 11).cast("double")) / F.lit(float(1 << 53))


def hash_int_range(seed: int, lo: int, hi: int, *cols) -> Column:
    """Repeatable integer in [lo, hi) from a seed and the row's values."""
    if hi <= lo:
        raise ValueError("hi must be greater than lo")
    u = hash_uniform(seed, *cols)
    return (F.lit(lo) + F.floor(u * F.lit(hi - lo))).cast("int")
