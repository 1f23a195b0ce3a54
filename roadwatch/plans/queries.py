"""Named queries over a data folder of Parquet tables.

Each function takes a session and the folder holding ``position_reports``,
``report_lines`` and ``report_files`` and returns the query's result as a
DataFrame.  They are thin: the work is in :mod:`roadwatch.operators`,
:mod:`roadwatch.sources` and :mod:`roadwatch.plans.jobs`.
"""

from pyspark.sql import DataFrame, SparkSession

from roadwatch.operators import arrival, detectors, filters, uploads
from roadwatch.schema import SPEED_FINE_DDL
from roadwatch.sources.ingest import ingest_reports as strict_ingest
from roadwatch.sources.ingest import read_ingested_reports, write_ingest
from roadwatch.sources.storage import new_work_dir
from roadwatch.sources.tables import read_table


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "position_reports")


def speed_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed fines over the typed reports."""
    return detectors.speed_fines(_reports(spark, data_dir))


def avg_speed_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-speed fines over the typed reports."""
    return detectors.avg_speed_fines(_reports(spark, data_dir))


def accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident alerts over the typed reports."""
    return detectors.accidents(_reports(spark, data_dir))


def filter_speeding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports above the speed limit, all columns."""
    return filters.filter_speeding(_reports(spark, data_dir))


def filter_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports inside the controlled stretch, all columns."""
    return filters.filter_zone(_reports(spark, data_dir))


def filter_stopped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports of stopped vehicles, all columns."""
    return filters.filter_stopped(_reports(spark, data_dir))


def project_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track points of all reports."""
    return filters.project_track(_reports(spark, data_dir))


def report_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track points with their event timestamps."""
    return filters.report_event_time(_reports(spark, data_dir))


def zone_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone sessions with their report counts."""
    return detectors.zone_sessions(_reports(spark, data_dir))


def session_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone sessions with their extreme times, positions and segments."""
    return detectors.session_extents(_reports(spark, data_dir))


def zone_traversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone sessions covering the whole stretch, with distance and duration."""
    return detectors.zone_traversals(_reports(spark, data_dir))


def traversal_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every traversal with its unrounded and rounded speed."""
    return detectors.traversal_speed(_reports(spark, data_dir))


def stop_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing windows of stopped reports per vehicle and spot."""
    return detectors.stop_windows(_reports(spark, data_dir))


def ingest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict ingest of all report lines into a typed table; fails on any
    malformed line and then commits nothing."""
    target = new_work_dir(spark, "reports")
    lines = read_table(spark, data_dir, "report_lines")
    strict_ingest(lines).write.parquet(target)
    return spark.read.parquet(target)


def ingest_reports_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest that keeps going: writes the typed reports and the quarantine
    of bad lines, and returns the typed reports."""
    target = new_work_dir(spark, "ingest")
    write_ingest(read_table(spark, data_dir, "report_lines"), target)
    return read_ingested_reports(spark, target)


def accidents_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident alerts with count windows in arrival order of the uploads."""
    return arrival.accidents_arrival_order(
        read_table(spark, data_dir, "report_lines"), read_table(spark, data_dir, "report_files")
    )


def accident_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per accident, with the number of alerts it caused."""
    return detectors.accident_incidents(_reports(spark, data_dir))


def repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads that repeat an earlier upload, so nobody is fined twice."""
    return uploads.repeated_uploads(
        read_table(spark, data_dir, "report_lines"), read_table(spark, data_dir, "report_files")
    )
