"""Sessions of zone reports, split at silences longer than a gap.

Per key (vehicle, highway, direction) the zone reports are taken in time
order, and a report more than ``gap_s`` seconds after the previous one opens
a new session; a gap of exactly ``gap_s`` does not.

Spark's ``session_window`` aggregation shuffles every report of a key to one
task before it merges sessions.  One vehicle id can hold a large share of all
reports (units that were never provisioned send a default id), so the work is
split in two levels:

1. Sessions are formed per key *and* time chunk with ``session_window``.
   The shuffle is keyed on (key, chunk), which spreads a hot key over many
   tasks, and each local session is reduced to its extremes and count.
2. Local sessions of a key never overlap (chunks are disjoint in time), so
   sorting them by start and opening a new session where the start is more
   than ``gap_s`` after the previous end merges the pieces that a chunk
   border cut apart.  This pass only sees a handful of rows per chunk.

The result is exactly the single-level sessionization.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.defaults import SESSION_GAP_S, TIME_CHUNK_S, ZONE_FIRST_SEG, ZONE_LAST_SEG
from roadwatch.functions.eventtime import event_timestamp, time_chunk
from roadwatch.operators.filters import filter_zone

JOURNEY_KEY = ["vid", "xway", "dir"]


def sessionize(
    points: DataFrame,
    gap_s: int = SESSION_GAP_S,
    chunk_s: int = TIME_CHUNK_S,
    key: list[str] = JOURNEY_KEY,
) -> DataFrame:
    """Sessions of ``points`` (columns ``key``, ``time``, ``pos``, ``seg``).

    One row per session: the key columns, ``time1``/``time2`` (first and last
    time), ``pos_min``/``pos_max``, ``seg_min``/``seg_max`` (each extreme
    taken on its own) and ``n_reports`` (repeated rows counted each time).
    """
    local = (
        points.select(
            *key,
            "time",
            "pos",
            "seg",
            time_chunk(F.col("time"), chunk_s).alias("chunk"),
            event_timestamp(F.col("time")).alias("ts"),
        )
        .groupBy(*key, "chunk", F.session_window("ts", f"{gap_s} seconds"))
        .agg(
            F.min("time").alias("t_min"),
            F.max("time").alias("t_max"),
            F.min("pos").alias("p_min"),
            F.max("pos").alias("p_max"),
            F.min("seg").alias("s_min"),
            F.max("seg").alias("s_max"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    numbered = number_sessions(local, gap_s, key)
    return numbered.groupBy(*key, "session").agg(
        F.min("t_min").alias("time1"),
        F.max("t_max").alias("time2"),
        F.min("p_min").alias("pos_min"),
        F.max("p_max").alias("pos_max"),
        F.min("s_min").alias("seg_min"),
        F.max("s_max").alias("seg_max"),
        F.sum("n").alias("n_reports"),
    ).drop("session")


def number_sessions(local: DataFrame, gap_s: int, key: list[str] = JOURNEY_KEY) -> DataFrame:
    """Number the sessions of each key that its local sessions (``t_min``, ``t_max``)
    belong to, as column ``session``.  Local sessions must not overlap in time."""
    by_start = Window.partitionBy(*key).orderBy("t_min")
    previous_end = F.lag("t_max").over(by_start)
    opens = F.when(
        previous_end.isNull()
        | (F.col("t_min").cast("long") - previous_end.cast("long") > F.lit(gap_s)),
        1,
    ).otherwise(0)
    return local.withColumn("opens", opens).withColumn(
        "session",
        F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )


def zone_session_extents(
    reports: DataFrame,
    first_seg: int = ZONE_FIRST_SEG,
    last_seg: int = ZONE_LAST_SEG,
    gap_s: int = SESSION_GAP_S,
    chunk_s: int = TIME_CHUNK_S,
) -> DataFrame:
    """Sessions of the reports inside the controlled stretch, with their extremes.

    Reports outside the stretch are removed first, so they never bridge a gap.
    """
    return sessionize(filter_zone(reports, first_seg, last_seg), gap_s, chunk_s)
