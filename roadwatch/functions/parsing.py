"""Validation and conversion of raw report lines.

A good line holds eight comma-separated integers ``time,vid,spd,xway,lane,
dir,seg,pos``.  Each is an optional ``+`` or ``-`` followed by ASCII digits and
must fit in 32 bits; the eighth may be followed by a comma and anything at
all, which is ignored.  Everything else (blank lines, headers, spaces, quotes,
decimals, empty fields, non-ASCII digits, other separators) is bad, including
a bad value in ``lane`` although no result reads it.

Spark's CSV reader is deliberately not used: it skips blank lines, turns empty
fields into nulls, accepts quotes and only checks the columns a query reads.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.schema import REPORT_COLUMNS

# Shape of a good line: eight signed ASCII integers, then optionally a comma
# and free text.  (?s) lets the free text hold any character; \z anchors at the
# very end, so a trailing line terminator is not silently accepted.
GOOD_LINE_PATTERN = r"(?s)^[+-]?[0-9]+(?:,[+-]?[0-9]+){7}(?:,.*)?\z"


def _fields(line: Column) -> Column:
    # At most nine pieces: the eight values and whatever follows them.
    return F.split(line, ",", 9)


def _converted(line: Column) -> list[Column]:
    fields = _fields(line)
    return [fields.getItem(i).try_cast("int") for i in range(len(REPORT_COLUMNS))]


def is_good_line(line: Column) -> Column:
    """True when ``line`` is a well-formed report line, false otherwise (never null)."""
    in_range = F.lit(True)
    for value in _converted(line):
        in_range = in_range & value.isNotNull()
    return F.coalesce(line.rlike(GOOD_LINE_PATTERN) & in_range, F.lit(False))


def report_fields(line: Column) -> list[Column]:
    """The eight report values of a good line, named as report columns.

    ``+7`` reads as 7 and ``-0`` as 0.  On a bad line the values are
    meaningless; callers filter or guard with :func:`is_good_line` first.
    """
    return [value.alias(name) for value, name in zip(_converted(line), REPORT_COLUMNS)]


def with_report_fields(lines: DataFrame) -> DataFrame:
    """``lines`` with the report values of their ``line`` as columns, and ``quarantined``,
    true on a bad line, whose values are meaningless.

    The steps build on each other's columns, so that a line is split only once,
    where :func:`is_good_line` beside :func:`report_fields` splits it for every value."""
    pieces = lines.withColumn("fields", _fields(F.col("line")))
    values = {name: F.get("fields", F.lit(i)).try_cast("int") for i, name in enumerate(REPORT_COLUMNS)}
    good = F.col("line").rlike(GOOD_LINE_PATTERN)
    for name in REPORT_COLUMNS:
        good = good & F.col(name).isNotNull()
    return pieces.withColumns(values).withColumn("quarantined", ~F.coalesce(good, F.lit(False))).drop("fields")
