"""Detectors that follow the order in which reports arrive.

Uploaded files are read in the order of their modification time (ties broken
by file id), and the lines of a file in line order.  A single-reader job sees
late reports in that order, not in time order, so its count windows can
differ from those of :func:`roadwatch.operators.detectors.accidents`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.defaults import STOP_REPORTS, STOP_SPAN_S
from roadwatch.operators.detectors import SPOT_KEY
from roadwatch.operators.trailing import trailing_windows
from roadwatch.schema import ACCIDENT_COLUMNS
from roadwatch.functions.parsing import report_fields
from roadwatch.sources.ingest import GOOD_REPORTS_SQL, classify_lines

ARRIVAL_ORDER = ["modified_at", "file_id", "line_no"]


def arrival_reports(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Typed reports of the good lines with their arrival position:
    the report columns plus modified_at, file_id and line_no.

    Bad lines are skipped.  Every line counts each time it appears, so a
    re-uploaded file contributes its reports again.
    """
    good = classify_lines(lines).where(F.col("good"))
    typed = good.select("file_id", "line_no", *report_fields(F.col("line")))
    return typed.join(files.select("file_id", "modified_at"), "file_id")


def accidents_arrival_order(
    lines: DataFrame,
    files: DataFrame,
    n: int = STOP_REPORTS,
    span_s: int = STOP_SPAN_S,
) -> DataFrame:
    """Accident alerts with count windows taken in arrival order.

    Per spot (vid, xway, dir, seg, pos), each stopped report with at least
    ``n - 1`` before it in arrival order closes a window of itself and those
    reports; a window whose largest and smallest times are exactly ``span_s``
    apart raises an alert.  Columns: time1, time2, vid, xway, seg, dir, pos.
    """
    stopped = (
        arrival_reports(lines, files)
        .where(F.col("spd") == F.lit(0))
        .select("time", *SPOT_KEY, *ARRIVAL_ORDER)
    )
    windows = trailing_windows(stopped, key=SPOT_KEY, order=ARRIVAL_ORDER, n=n)
    full = windows.where(
        (F.col("n") == F.lit(n))
        & (F.col("time_max").cast("long") - F.col("time_min").cast("long") == F.lit(span_s))
    )
    return full.select(
        F.col("time_min").alias("time1"), F.col("time_max").alias("time2"), *ACCIDENT_COLUMNS[2:]
    )


# DuckDB statement over ``report_lines`` and ``report_files`` views.
ACCIDENTS_ARRIVAL_ORDER_SQL = f"""
WITH ok AS ({GOOD_REPORTS_SQL}), w AS (
  SELECT ok.*, count(*) OVER x AS n, min(time) OVER x AS t1, max(time) OVER x AS t2
  FROM ok JOIN report_files f USING (file_id) WHERE spd = 0
  WINDOW x AS (PARTITION BY vid, xway, dir, seg, pos ORDER BY f.modified_at, file_id, line_no
               ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
)
SELECT t1 AS time1, t2 AS time2, vid, xway, seg, dir, pos FROM w
WHERE n = 4 AND t2::BIGINT - t1 = 90
"""
