"""The three detectors and the intermediate results they are built from.

* :func:`speed_fines` - one fine per report above the speed limit.
* :func:`avg_speed_fines` - one fine per pass through the controlled stretch
  whose average speed, from the extreme positions and times of one session,
  is above the limit.
* :func:`accidents` - one alert per window of consecutive stopped reports of
  one vehicle at one spot whose first and last times are exactly the span apart.

Every function takes and returns DataFrames, so it runs on any source
(Parquet tables, parsed text) and composes with other DataFrame code.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.defaults import (
    AVG_SPEED_LIMIT,
    SESSION_GAP_S,
    SPEED_LIMIT,
    STOP_REPORTS,
    STOP_SPAN_S,
    TIME_CHUNK_S,
    ZONE_FIRST_SEG,
    ZONE_LAST_SEG,
)
from roadwatch.functions.integers import int_difference
from roadwatch.functions.speed import round_speed, traversal_mph
from roadwatch.operators.filters import filter_speeding, filter_stopped
from roadwatch.operators.sessions import zone_session_extents
from roadwatch.operators.trailing import trailing_windows
from roadwatch.schema import ACCIDENT_COLUMNS, AVG_SPEED_FINE_COLUMNS, SPEED_FINE_COLUMNS

SPOT_KEY = ["vid", "xway", "dir", "seg", "pos"]


def speed_fines(reports: DataFrame, limit: int = SPEED_LIMIT) -> DataFrame:
    """One fine per report with ``spd > limit``: time, vid, xway, seg, dir, spd.

    Nothing is deduplicated: a repeated report is fined again.  Narrow plan,
    no shuffle.
    """
    return filter_speeding(reports, limit).select(*SPEED_FINE_COLUMNS)


def zone_sessions(
    reports: DataFrame,
    first_seg: int = ZONE_FIRST_SEG,
    last_seg: int = ZONE_LAST_SEG,
    gap_s: int = SESSION_GAP_S,
    chunk_s: int = TIME_CHUNK_S,
) -> DataFrame:
    """Zone sessions: time1, time2, vid, xway, dir, n_reports."""
    return zone_session_extents(reports, first_seg, last_seg, gap_s, chunk_s).select(
        "time1", "time2", "vid", "xway", "dir", "n_reports"
    )


def session_extents(
    reports: DataFrame,
    first_seg: int = ZONE_FIRST_SEG,
    last_seg: int = ZONE_LAST_SEG,
    gap_s: int = SESSION_GAP_S,
    chunk_s: int = TIME_CHUNK_S,
) -> DataFrame:
    """Zone sessions with each extreme taken on its own: time1, time2, vid,
    xway, dir, pos_min, pos_max, seg_min, seg_max."""
    return zone_session_extents(reports, first_seg, last_seg, gap_s, chunk_s).select(
        "time1", "time2", "vid", "xway", "dir", "pos_min", "pos_max", "seg_min", "seg_max"
    )


def traversals_from_extents(
    extents: DataFrame,
    first_seg: int = ZONE_FIRST_SEG,
    last_seg: int = ZONE_LAST_SEG,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Sessions (with extremes) that touch both end segments: time1, time2,
    vid, xway, dir, distance, duration, and the columns to ``keep``.  Only the
    end segments are tested."""
    covering = extents.where(
        (F.col("seg_min") == F.lit(first_seg)) & (F.col("seg_max") == F.lit(last_seg))
    )
    return covering.select(
        "time1",
        "time2",
        "vid",
        "xway",
        "dir",
        int_difference(F.col("pos_max"), F.col("pos_min")).alias("distance"),
        int_difference(F.col("time2"), F.col("time1")).alias("duration"),
        *keep,
    )


def speeds_from_traversals(traversals: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Traversals with mph (unrounded) and avg_spd (rounded to four decimals)."""
    mph = traversal_mph(F.col("distance"), F.col("duration"))
    return traversals.select(
        "time1", "time2", "vid", "xway", "dir", *keep, mph.alias("mph")
    ).withColumn("avg_spd", round_speed(F.col("mph")))


def fines_from_extents(
    extents: DataFrame,
    first_seg: int = ZONE_FIRST_SEG,
    last_seg: int = ZONE_LAST_SEG,
    limit: float = AVG_SPEED_LIMIT,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Average-speed fines of sessions given with their extremes, followed by the
    columns of the sessions to ``keep``."""
    speeds = speeds_from_traversals(traversals_from_extents(extents, first_seg, last_seg, keep), keep)
    return speeds.where(F.col("mph") > F.lit(float(limit))).select(*AVG_SPEED_FINE_COLUMNS, *keep)


def _traversals(
    reports: DataFrame, first_seg: int, last_seg: int, gap_s: int, chunk_s: int
) -> DataFrame:
    extents = zone_session_extents(reports, first_seg, last_seg, gap_s, chunk_s)
    return traversals_from_extents(extents, first_seg, last_seg)


def zone_traversals(
    reports: DataFrame,
    first_seg: int = ZONE_FIRST_SEG,
    last_seg: int = ZONE_LAST_SEG,
    gap_s: int = SESSION_GAP_S,
    chunk_s: int = TIME_CHUNK_S,
) -> DataFrame:
    """Zone sessions that touch both end segments, at any speed: time1, time2,
    vid, xway, dir, distance (max pos - min pos), duration (time2 - time1)."""
    return _traversals(reports, first_seg, last_seg, gap_s, chunk_s)


def traversal_speed(
    reports: DataFrame,
    first_seg: int = ZONE_FIRST_SEG,
    last_seg: int = ZONE_LAST_SEG,
    gap_s: int = SESSION_GAP_S,
    chunk_s: int = TIME_CHUNK_S,
) -> DataFrame:
    """Every traversal with its speed: time1, time2, vid, xway, dir, mph
    (unrounded) and avg_spd (rounded to four decimals)."""
    return speeds_from_traversals(_traversals(reports, first_seg, last_seg, gap_s, chunk_s))


def avg_speed_fines(
    reports: DataFrame,
    first_seg: int = ZONE_FIRST_SEG,
    last_seg: int = ZONE_LAST_SEG,
    gap_s: int = SESSION_GAP_S,
    limit: float = AVG_SPEED_LIMIT,
    chunk_s: int = TIME_CHUNK_S,
) -> DataFrame:
    """One fine per traversal whose unrounded speed is above ``limit``:
    time1, time2, vid, xway, dir, avg_spd (rounded, so a fine can show 60.0).

    Each session is judged on its own, so one vehicle can be fined twice.
    """
    extents = zone_session_extents(reports, first_seg, last_seg, gap_s, chunk_s)
    return fines_from_extents(extents, first_seg, last_seg, limit)


def stop_windows(reports: DataFrame, n: int = STOP_REPORTS) -> DataFrame:
    """For every stopped report, its trailing window of up to ``n`` stopped
    reports at the same vehicle and spot (lane not included), in time order.

    Columns: time, vid, xway, dir, seg, pos, n (1 to ``n``), time1 (smallest
    time in the window), time2 (the report's own time).  Repeated reports take
    window places of their own.
    """
    stopped = filter_stopped(reports).select("time", *SPOT_KEY)
    windows = trailing_windows(stopped, key=SPOT_KEY, order=["time"], n=n)
    return windows.select(
        "time", "vid", "xway", "dir", "seg", "pos", "n",
        F.col("time_min").alias("time1"), F.col("time").alias("time2"),
    )


def accidents(
    reports: DataFrame,
    n: int = STOP_REPORTS,
    span_s: int = STOP_SPAN_S,
) -> DataFrame:
    """One alert per full window of ``n`` consecutive stopped reports at one
    spot whose first and last times are exactly ``span_s`` apart.

    Windows overlap, so a stop of ``k`` reports 30 s apart gives ``k - 3``
    alerts; the spacing inside a window is not tested.  Columns: time1, time2,
    vid, xway, seg, dir, pos.
    """
    windows = stop_windows(reports, n)
    full = windows.where(
        (F.col("n") == F.lit(n))
        & (F.col("time2").cast("long") - F.col("time1").cast("long") == F.lit(span_s))
    )
    return full.select(*ACCIDENT_COLUMNS)


def accident_incidents(
    reports: DataFrame, n: int = STOP_REPORTS, span_s: int = STOP_SPAN_S
) -> DataFrame:
    """One row per accident: alerts of one vehicle at one spot whose spans,
    both ends included, share a second directly or through others.

    Columns: time1 and time2 (first and last second of the incident), vid, xway,
    seg, dir, pos, n_alerts.  Identical alerts count each time.
    """
    spot = Window.partitionBy(*SPOT_KEY).orderBy("time1", "time2")
    before = F.max("time2").over(spot.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col("time1") > before).cast("int"), F.lit(1))
    alerts = accidents(reports, n, span_s).withColumn("opens", opens)
    return (
        alerts.withColumn("incident", F.sum("opens").over(spot))
        .groupBy(*SPOT_KEY, "incident")
        .agg(
            F.min("time1").alias("time1"),
            F.max("time2").alias("time2"),
            F.count(F.lit(1)).alias("n_alerts"),
        )
        .select(*ACCIDENT_COLUMNS, "n_alerts")
    )



# DuckDB statements over a ``position_reports`` view stating each result.

SPEED_FINES_SQL = """
SELECT time, vid, xway, seg, dir, spd FROM position_reports WHERE spd > 90
"""

FILTER_SPEEDING_SQL = "SELECT * FROM position_reports WHERE spd > 90"
FILTER_ZONE_SQL = "SELECT * FROM position_reports WHERE seg BETWEEN 52 AND 56"
FILTER_STOPPED_SQL = "SELECT * FROM position_reports WHERE spd = 0"
PROJECT_TRACK_SQL = "SELECT time, vid, xway, dir, seg, pos FROM position_reports"
REPORT_EVENT_TIME_SQL = """
SELECT time, vid, xway, dir, seg, pos,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds(time::BIGINT) AS event_ts
FROM position_reports
"""

# Zone sessions by gaps and islands: a report more than 120 s after the
# previous zone report of its key opens a session.
ZONE_SESSION_EXTENTS_SQL = """
WITH z AS (
  SELECT vid, xway, dir, time, pos, seg FROM position_reports WHERE seg BETWEEN 52 AND 56
), o AS (
  SELECT *, CASE WHEN time::BIGINT - lag(time) OVER (PARTITION BY vid, xway, dir ORDER BY time) <= 120
                 THEN 0 ELSE 1 END AS opens
  FROM z
), s AS (
  SELECT *, sum(opens) OVER (PARTITION BY vid, xway, dir ORDER BY time
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o
)
SELECT min(time) AS time1, max(time) AS time2, vid, xway, dir,
       min(pos) AS pos_min, max(pos) AS pos_max, min(seg) AS seg_min, max(seg) AS seg_max,
       count(*) AS n_reports
FROM s GROUP BY vid, xway, dir, sid
"""

ZONE_SESSIONS_SQL = f"""
SELECT time1, time2, vid, xway, dir, n_reports FROM ({ZONE_SESSION_EXTENTS_SQL})
"""

SESSION_EXTENTS_SQL = f"""
SELECT time1, time2, vid, xway, dir, pos_min, pos_max, seg_min, seg_max
FROM ({ZONE_SESSION_EXTENTS_SQL})
"""

ZONE_TRAVERSALS_SQL = f"""
SELECT time1, time2, vid, xway, dir, pos_max - pos_min AS distance, time2 - time1 AS duration
FROM ({ZONE_SESSION_EXTENTS_SQL}) WHERE seg_min = 52 AND seg_max = 56
"""

TRAVERSAL_SPEED_SQL = f"""
WITH t AS ({ZONE_TRAVERSALS_SQL}), m AS (
  SELECT time1, time2, vid, xway, dir,
         CASE WHEN duration <> 0
              THEN 2.23694::DOUBLE * (distance::FLOAT / duration::FLOAT)::FLOAT::DOUBLE
              WHEN distance > 0 THEN 'inf'::DOUBLE END AS mph
  FROM t
)
SELECT time1, time2, vid, xway, dir, mph,
       CASE WHEN isinf(mph) THEN 9.223372036854776E14
            ELSE floor(mph * 10000 + 0.5) / 10000 END AS avg_spd
FROM m
"""

AVG_SPEED_FINES_SQL = f"""
SELECT time1, time2, vid, xway, dir, avg_spd FROM ({TRAVERSAL_SPEED_SQL}) WHERE mph > 60
"""

STOP_WINDOWS_SQL = """
SELECT time, vid, xway, dir, seg, pos,
       CAST(count(*) OVER w AS INTEGER) AS n, min(time) OVER w AS time1, time AS time2
FROM position_reports WHERE spd = 0
WINDOW w AS (PARTITION BY vid, xway, dir, seg, pos ORDER BY time
             ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
"""

ACCIDENTS_SQL = """
SELECT time1, time AS time2, vid, xway, seg, dir, pos
FROM (SELECT *, lag(time, 3) OVER (PARTITION BY vid, xway, dir, seg, pos ORDER BY time) AS time1
      FROM position_reports WHERE spd = 0)
WHERE time::BIGINT - time1 = 90
"""
