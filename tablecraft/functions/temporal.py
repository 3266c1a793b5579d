"""Date and time column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date-time: yyyy-MM-dd, then 'T' or one space, then HH:mm:ss with an
# optional fraction of a second.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(c) -> Column:
    """Read ISO date-time text as a timestamp; anything else gives NULL.

    Text must match ``ISO_DATETIME`` exactly (no padding, no zone). Impossible
    dates such as April 31st give NULL instead of failing the job.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATETIME), c.try_cast("timestamp"))


def parse_timestamp(c, fmt: str | None = None) -> Column:
    """Text to timestamp with an optional pattern; unreadable text is NULL."""
    c = _col(c)
    if fmt is None:
        return parse_iso_timestamp(c)
    return F.try_to_timestamp(c, F.lit(fmt))


def extract_date(c) -> Column:
    """Calendar date of a timestamp (or of ISO text); NULL stays NULL."""
    c = _col(c)
    return F.to_date(c)


def format_date(c, pattern: str) -> Column:
    """Render a date or timestamp with a pattern, such as ``yyyy-MM-dd``."""
    return F.date_format(_col(c), pattern)


def run_id(ts) -> Column:
    """A ``yyyyMMdd_HHmmss`` run label for a timestamp."""
    return F.date_format(_col(ts), "yyyyMMdd_HHmmss")
