"""Typed ingest of raw report lines.

Two policies:

* strict (:func:`ingest_reports`): every line must be good; a single bad line
  fails the whole job, and nothing is committed.
* quarantine (:func:`ingest_with_quarantine`): good lines become typed
  reports, bad lines are set aside unchanged with their ids.

Both are plain column expressions over the line column, so the scan of the
lines, the validation and the conversion run in one code-generated stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadwatch.functions.parsing import is_good_line, report_fields, with_report_fields
from roadwatch.schema import QUARANTINE_COLUMNS, REPORT_COLUMNS

INGEST_SCHEMA = (
    "line_id long, file_id long, line_no int, line string, marker boolean, "
    + ", ".join(f"{column} int" for column in REPORT_COLUMNS)
    + ", quarantined boolean"
)


def ingest_reports(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Strict ingest: the eight report columns of every line, or an error.

    The check stands in a filter, so it runs even for an action that reads no
    column, such as a count.
    """
    line = F.col(line_col)
    where = F.col("line_id").cast("string") if "line_id" in lines.columns else F.lit("?")
    error = F.raise_error(F.concat(F.lit("malformed report line "), where, F.lit(": "), line))
    checked = F.when(is_good_line(line), F.lit(True)).otherwise(error.cast("boolean"))
    return lines.where(checked).select(*report_fields(line))


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines with a boolean ``good`` column added."""
    return lines.withColumn("good", is_good_line(F.col(line_col)))


def good_reports(classified: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed reports of the good lines of :func:`classify_lines` output:
    line_id, then the eight report columns."""
    return classified.where(F.col("good")).select(
        "line_id", *report_fields(F.col(line_col))
    )


def bad_lines(classified: DataFrame) -> DataFrame:
    """The bad lines of :func:`classify_lines` output, unchanged:
    line_id, file_id, line_no, line."""
    return classified.where(~F.col("good")).select(*QUARANTINE_COLUMNS)


def ingest_with_quarantine(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into (typed reports with line_id, quarantined bad lines).

    Every line lands in exactly one of the two.
    """
    classified = classify_lines(lines)
    return good_reports(classified), bad_lines(classified)


def ingest_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per line for a single-pass ingest table: line_id, file_id,
    line_no, line (kept for quarantined lines only), the eight report values
    (good lines only) and ``quarantined``.

    Columns named in ``keep`` (a file path, say) are carried along.  ``marker``
    is false on every line; streaming jobs set it on a row of their own.
    Each line is split, and each value converted, once.
    """
    bad = F.col("quarantined")
    return with_report_fields(lines).select(
        "line_id",
        "file_id",
        *keep,
        "line_no",
        F.when(bad, F.col("line")).alias("line"),
        F.lit(False).alias("marker"),
        *(F.when(~bad, F.col(column)).alias(column) for column in REPORT_COLUMNS),
        "quarantined",
    )


def write_ingest(lines: DataFrame, target: str) -> None:
    """Validate every line once and write typed reports and quarantined lines
    side by side under ``target`` (partition ``quarantined``)."""
    ingest_rows(lines).write.mode("overwrite").partitionBy("quarantined").parquet(target)


def read_ingest(spark: SparkSession, target: str, schema: StructType | str = INGEST_SCHEMA) -> DataFrame:
    """An ingest table, which may hold no rows and so no files."""
    return spark.read.schema(schema).parquet(target)


def read_ingested_reports(spark: SparkSession, target: str) -> DataFrame:
    """The typed reports of an ingest table: line_id and the report columns."""
    return read_ingest(spark, target).where("NOT quarantined").select("line_id", *REPORT_COLUMNS)


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """The quarantined lines of an ingest table, unchanged."""
    return read_ingest(spark, target).where("quarantined").select(*QUARANTINE_COLUMNS)


# DuckDB statements over a ``report_lines`` view stating the ingest results.
GOOD_REPORTS_SQL = r"""
WITH shaped AS (
  SELECT line_id, file_id, line_no, string_split(line, ',') AS v
  FROM report_lines
  WHERE regexp_full_match(line, '[+-]?[0-9]+(,[+-]?[0-9]+){7}(,.*)?', 's')
), typed AS (
  SELECT line_id, file_id, line_no,
         TRY_CAST(v[1] AS INTEGER) AS time, TRY_CAST(v[2] AS INTEGER) AS vid,
         TRY_CAST(v[3] AS INTEGER) AS spd, TRY_CAST(v[4] AS INTEGER) AS xway,
         TRY_CAST(v[5] AS INTEGER) AS lane, TRY_CAST(v[6] AS INTEGER) AS dir,
         TRY_CAST(v[7] AS INTEGER) AS seg, TRY_CAST(v[8] AS INTEGER) AS pos
  FROM shaped
)
SELECT * FROM typed
WHERE time IS NOT NULL AND vid IS NOT NULL AND spd IS NOT NULL AND xway IS NOT NULL
  AND lane IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL
"""

INGEST_REPORTS_QUARANTINE_SQL = f"""
SELECT line_id, time, vid, spd, xway, lane, dir, seg, pos FROM ({GOOD_REPORTS_SQL})
"""

QUARANTINE_SQL = f"""
SELECT line_id, file_id, line_no, line FROM report_lines
WHERE line_id NOT IN (SELECT line_id FROM ({GOOD_REPORTS_SQL}))
"""
