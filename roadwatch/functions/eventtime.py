"""Event time of a report and its coarse time chunk."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_timestamp(time: Column, offset_s: int = 0) -> Column:
    """Timestamp of ``time`` seconds (plus ``offset_s``) after the epoch.

    Computed in 64 bits, so it never overflows and grows with ``time`` over
    the whole int range, negative values included.
    """
    seconds = time.cast("long")
    if offset_s:
        seconds = seconds + F.lit(offset_s)
    return F.timestamp_seconds(seconds)


def time_chunk(time: Column, chunk_s: int) -> Column:
    """Index of the ``chunk_s``-second chunk holding ``time``; monotone in ``time``."""
    if chunk_s <= 0:
        raise ValueError("chunk_s must be positive")
    return F.floor(time.cast("long") / F.lit(chunk_s))
