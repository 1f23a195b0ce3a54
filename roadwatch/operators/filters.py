"""Row filters and projections over position reports.

Each is a narrow transformation (no shuffle); Catalyst pushes the predicates
into the Parquet scan and prunes the columns a caller does not read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.defaults import SPEED_LIMIT, ZONE_FIRST_SEG, ZONE_LAST_SEG
from roadwatch.functions.eventtime import event_timestamp
from roadwatch.schema import TRACK_COLUMNS


def filter_speeding(reports: DataFrame, limit: int = SPEED_LIMIT) -> DataFrame:
    """Reports whose speed is strictly above ``limit``, all columns unchanged."""
    return reports.where(F.col("spd") > F.lit(limit))


def filter_zone(
    reports: DataFrame, first_seg: int = ZONE_FIRST_SEG, last_seg: int = ZONE_LAST_SEG
) -> DataFrame:
    """Reports inside the controlled stretch, ``first_seg <= seg <= last_seg``.

    The segment is taken as reported, whatever ``pos`` says.
    """
    return reports.where(F.col("seg").between(first_seg, last_seg))


def filter_stopped(reports: DataFrame) -> DataFrame:
    """Reports of stopped vehicles: speed exactly zero."""
    return reports.where(F.col("spd") == F.lit(0))


def project_track(reports: DataFrame) -> DataFrame:
    """Reduce each report to its track point: time, vid, xway, dir, seg, pos."""
    return reports.select(*TRACK_COLUMNS)


def report_event_time(reports: DataFrame) -> DataFrame:
    """Track points with ``event_ts``: the epoch plus ``time`` seconds, overflow free."""
    return project_track(reports).withColumn("event_ts", event_timestamp(F.col("time")))
