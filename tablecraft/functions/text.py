"""String column functions.

All of these are native Spark expressions, so they run inside whole-stage
code generation and need no Python at execution time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing Unicode whitespace (spaces, tabs, newlines, and the
# other characters Python's str.strip() removes).
_LEAD_WS = r"(?U)^\s+"
_TRAIL_WS = r"(?U)\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing space characters (U+0020) only."""
    return F.trim(_col(c))


def strip_whitespace(c) -> Column:
    """Remove leading and trailing Unicode whitespace, like ``str.strip``.

    Spark's ``trim`` removes spaces only; this one also removes tabs and
    newlines. Stripping twice changes nothing.
    """
    return F.regexp_replace(F.regexp_replace(_col(c), _LEAD_WS, ""), _TRAIL_WS, "")


def blank_to_null(c) -> Column:
    """An empty string becomes NULL; other values pass unchanged."""
    c = _col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def case_forms(c) -> dict[str, Column]:
    """Upper-case, lower-case and stripped forms of a text column."""
    c = _col(c)
    return {"upper_text": F.upper(c), "lower_text": F.lower(c),
            "stripped": strip_whitespace(c)}


def python_slice(c, start: int | None = None, stop: int | None = None) -> Column:
    """Characters ``start`` to ``stop`` (0-based, end exclusive), like ``s[a:b]``.

    Negative bounds count from the end and out-of-range bounds are clamped,
    so a short string gives ``''`` rather than an error.
    """
    c = _col(c)
    n = F.length(c)

    def bound(b, default):
        if b is None:
            return default
        if b >= 0:
            return F.least(F.lit(b), n)
        return F.greatest(n + F.lit(b), F.lit(0))

    lo = bound(start, F.lit(0))
    hi = bound(stop, n)
    width = F.greatest(hi - lo, F.lit(0))
    return F.substr(c, lo + 1, width)


def words(c) -> Column:
    """The runs of non-whitespace characters of a text, as an array."""
    return F.regexp_extract_all(_col(c), F.lit(r"(?U)\S+"), 0)


def last_word(c) -> Column:
    """The last run of non-whitespace characters; NULL for NULL or blank text."""
    return F.try_element_at(words(c), F.lit(-1))


def word_at(c, i: int) -> Column:
    """The i-th word (0-based; negative counts from the end), NULL if absent."""
    idx = i + 1 if i >= 0 else i
    return F.try_element_at(words(c), F.lit(idx))


def contains_text(c, needle: str) -> Column:
    """Case-sensitive substring test; NULL text gives NULL."""
    return _col(c).contains(F.lit(needle))


def char_length(c) -> Column:
    """Number of characters (not bytes)."""
    return F.char_length(_col(c))


def fill_template(template: str, *cols) -> Column:
    """Fill a template of ``{}`` slots with columns; NULL if any value is NULL.

    ``fill_template("{} <{}>", "name", "email")`` gives ``name <email>``.
    """
    parts = template.split("{}")
    if len(parts) - 1 != len(cols):
        raise ValueError("template slots and columns differ in number")
    pieces: list[Column] = []
    for i, text in enumerate(parts):
        if text:
            pieces.append(F.lit(text))
        if i < len(cols):
            pieces.append(_col(cols[i]))
    return F.concat(*pieces)
