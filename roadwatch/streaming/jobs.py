"""Streaming jobs over a landing folder of uploads.

Layout of a job folder (all paths are arguments):

* ``bronze``: one folder per micro-batch of the ingest, the only reader of the raw
  uploads.  It holds one row per line, typed reports beside quarantined lines
  (``quarantined`` is true), with the marks of their upload that decide what is
  late (:mod:`roadwatch.streaming.arrivals`).  A folder appears whole and once.
* ``uploads``: one row per upload in the order in which they count.
* one result stream per detector, each reading ``bronze``, with a checkpoint of
  its own and an appending CSV sink.

:func:`run_stream_job` processes exactly what has arrived and resumes from its
checkpoints when it is run again; :func:`start_live_job` keeps going.  In both, the
result streams run side by side, so none waits for another.  ``finish`` drops the
end-of-input marker so that sessions still open are closed and written.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from roadwatch.defaults import (
    AVG_SPEED_LIMIT,
    SESSION_GAP_S,
    SPEED_LIMIT,
    STOP_REPORTS,
    STOP_SPAN_S,
    ZONE_FIRST_SEG,
    ZONE_LAST_SEG,
)
from roadwatch.functions.eventtime import event_timestamp
from roadwatch.operators.detectors import fines_from_extents
from roadwatch.sources.ingest import INGEST_SCHEMA, ingest_rows
from roadwatch.sources.storage import exists, make_folder, move
from roadwatch.schema import (
    ACCIDENT_COLUMNS,
    ACCIDENTS,
    AVG_SPEED_FINES,
    SPEED_FINE_COLUMNS,
    SPEED_FINES,
)
from roadwatch.streaming import state as st
from roadwatch.streaming.arrivals import MARKS, place_uploads, uploads_before
from roadwatch.streaming.source import (
    read_arriving,
    read_line_stream,
    read_text_stream,
    with_control,
    write_end_marker,
)

# The state functions are small and self-contained: ship them by value so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(st)

WATERMARK_DELAY = "1 millisecond"
BRONZE_SCHEMA = (
    f"{INGEST_SCHEMA}, path string, uploaded_at timestamp, arrival long, zone_mark int, stop_mark int"
)
#: Keeps the state of streams on the executors' disks, with changes written to the checkpoint.
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Most tasks that look up the files of a micro-batch.  By default Spark starts one per file.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_bronze(spark: SparkSession, job_dir: str) -> DataFrame:
    """The bronze table as a stream of typed reports with the marks of their
    uploads, and the end marker once the job has written it."""
    bronze = read_arriving(spark, f"{job_dir}/bronze", BRONZE_SCHEMA)
    return with_control(spark, bronze, BRONZE_SCHEMA, job_dir).where(~F.col("quarantined"))


def _timed(reports: DataFrame, time: str = "time") -> DataFrame:
    ts = F.when(F.col("marker"), F.timestamp_seconds(F.lit(st.END_S))).otherwise(
        event_timestamp(F.col(time), st.OFFSET_S)
    )
    return reports.withColumn("ts", ts).withWatermark("ts", WATERMARK_DELAY)


#: Per detector that drops late reports: its reports, and the mark they must reach.
LATE_RULES = {
    "avg_speed_fines": (f"seg BETWEEN {ZONE_FIRST_SEG} AND {ZONE_LAST_SEG}", "zone_mark"),
    "accidents": ("spd = 0", "stop_mark"),
}


def _in_time(reports: DataFrame, rule: str) -> DataFrame:
    wanted, mark = LATE_RULES[rule]
    not_late = F.col(mark).isNull() | (F.col("time") >= F.col(mark))
    return reports.where(F.col("marker") | (F.expr(wanted) & not_late))


def speed_fine_stream(reports: DataFrame, limit: int = SPEED_LIMIT) -> DataFrame:
    """Fines for every arriving report above ``limit``; stateless, nothing is late."""
    return reports.where(~F.col("marker") & (F.col("spd") > F.lit(limit))).select(
        *SPEED_FINE_COLUMNS
    )


#: Number of states that all vehicles, or all spots, share.  It bounds the calls of a
#: state function in a micro-batch.  A job keeps it for as long as its checkpoints.
STATE_PARTS = 1024
#: Most tasks that share the states of a result stream.  Each opens its store and saves it
#: again in every micro-batch, which takes far longer than the few rows it works on.
STATE_TASKS = 24
SHUFFLE_TASKS = "spark.sql.shuffle.partitions"


def with_part(rows: DataFrame, key: list[str], parts: int = STATE_PARTS) -> DataFrame:
    """``rows`` with the number of the state that their key belongs to, as ``part``."""
    return rows.withColumn("part", F.pmod(F.hash(*key), F.lit(parts)))


def _sessions(timed: DataFrame, step) -> DataFrame:
    return with_part(timed, st.KEY).groupBy("part", "marker").applyInPandasWithState(
        step, st.SESSION_OUTPUT, st.SESSION_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


def zone_session_stream(reports: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Closed zone sessions with their extremes, each emitted once.

    Reports are joined into local sessions before they are exchanged, so that the
    task of a very busy vehicle id receives few rows."""
    track = _in_time(reports, "avg_speed_fines").select("vid", "xway", "dir", "marker", "time", "pos", "seg")
    local = track.mapInPandas(st.local_sessions(gap_s), st.PARTIAL_SESSIONS)
    return _sessions(_timed(local, "time2"), st.session_step(gap_s))


def avg_speed_fine_stream(
    reports: DataFrame, gap_s: int = SESSION_GAP_S, limit: float = AVG_SPEED_LIMIT
) -> DataFrame:
    """Average-speed fines, each judged once when its session closes."""
    return fines_from_extents(zone_session_stream(reports, gap_s), limit=limit)


def accident_stream(
    reports: DataFrame, n: int = STOP_REPORTS, span_s: int = STOP_SPAN_S
) -> DataFrame:
    """Accident alerts, each emitted as soon as its last report arrives."""
    return (
        with_part(_timed(_in_time(reports, "accidents")), st.SPOT)
        .select("part", *st.SPOT, "marker", "time", "ts")
        .groupBy("part", "marker")
        .applyInPandasWithState(
            st.stop_step(n, span_s),
            st.ALERT_OUTPUT,
            st.STOP_STATE,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .select(*ACCIDENT_COLUMNS)
    )


def arrival_order_accident_stream(
    reports: DataFrame, n: int = STOP_REPORTS, span_s: int = STOP_SPAN_S
) -> DataFrame:
    """Accident alerts with count windows in the order reports arrive, as
    :func:`roadwatch.operators.arrival.accidents_arrival_order` finds them;
    nothing is late.  Every spot's last ``n - 1`` times stay in the state."""
    return (
        reports.where(~F.col("marker") & (F.col("spd") == F.lit(0)))
        .select("vid", "xway", "dir", "seg", "pos", "arrival", "line_no", "time")
        .groupBy("vid", "xway", "dir", "seg", "pos")
        .applyInPandasWithState(
            st.arrival_stop_step(n, span_s),
            st.ALERT_OUTPUT,
            st.STOP_STATE,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .select(*ACCIDENT_COLUMNS)
    )


def late_report_stream(reports: DataFrame, rule: str) -> DataFrame:
    """Reports that the ``rule`` detector drops as late: query, line_id,
    time and the watermark (largest earlier time) each one missed."""
    wanted, mark = LATE_RULES[rule]
    late = reports.where(~F.col("marker") & F.expr(wanted) & (F.col("time") < F.col(mark)))
    return late.select(F.lit(rule).alias("query"), "line_id", "time", F.col(mark).alias("watermark"))


def window_rule_avg_speed_fine_stream(reports: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Average-speed fines as a classic event-time session-window job yields
    them on out-of-order arrival: a report is dropped only when its session
    window has already ended, and a session fires as soon as the largest
    earlier time reaches its end, so a report arriving later opens a new one."""
    wanted, _ = LATE_RULES["avg_speed_fines"]
    track = _timed(reports.where(F.col("marker") | F.expr(wanted))).select(
        "vid", "xway", "dir", "marker", "arrival", "zone_mark", "line_no", "time", "pos", "seg", "ts"
    )
    return fines_from_extents(_sessions(track, st.window_session_step(gap_s)))


def zone_session_counts(reports: DataFrame) -> DataFrame:
    """Closed zone sessions: time1, time2, vid, xway, dir, n_reports."""
    return zone_session_stream(reports).select("time1", "time2", "vid", "xway", "dir", "n_reports")


ZONE_SESSIONS = "zonesessions"
WINDOW_RULE_AVG_SPEED_FINES = "avgspeedfines-windowrule"
ARRIVAL_ORDER_ACCIDENTS = "accidents-arrivalorder"

RESULT_STREAMS = {
    SPEED_FINES: speed_fine_stream,
    AVG_SPEED_FINES: avg_speed_fine_stream,
    ACCIDENTS: accident_stream,
    ZONE_SESSIONS: zone_session_counts,
    WINDOW_RULE_AVG_SPEED_FINES: window_rule_avg_speed_fine_stream,
    ARRIVAL_ORDER_ACCIDENTS: arrival_order_accident_stream,
}


def _start(frame: DataFrame, fmt: str, path: str, checkpoint: str, live: bool) -> StreamingQuery:
    spark = frame.sparkSession
    if spark.conf.get(STATE_STORE, None) != DISK_STATE:
        spark.conf.set(STATE_STORE, DISK_STATE)
    writer = frame.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if fmt == "csv":
        writer = writer.option("header", "false")
    trigger = {"processingTime": "0 seconds"} if live else {"availableNow": True}
    return writer.option("path", path).trigger(**trigger).start()


def _upload_tasks(spark: SparkSession) -> int:
    return 4 * spark.sparkContext.defaultParallelism


def _land(job_dir: str):
    """Function for ``foreachBatch`` that stores one micro-batch of ingested lines.

    The lines are validated and stored once.  The finished rows, with the marks of
    their uploads, then appear under ``bronze`` by a single move.  A batch that is
    repeated after a failure finds its folder there, or builds it anew."""

    def land(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        target = f"{job_dir}/bronze/batch={number}"
        if exists(spark, target):
            return
        staged = f"{job_dir}/staged/{number}-{uuid.uuid4().hex[:12]}"
        # By default Spark starts a task, and writes a file, for every few small uploads.
        batch.coalesce(_upload_tasks(spark)).write.parquet(f"{staged}/rows")
        rows = spark.read.schema(batch.schema).parquet(f"{staged}/rows")
        uploads = place_uploads(rows, uploads_before(spark, f"{job_dir}/uploads", number))
        journal = f"{job_dir}/uploads/batch={number}"
        uploads.write.mode("overwrite").parquet(journal)
        marks = spark.read.schema(uploads.schema).parquet(journal).select("path", *MARKS)
        rows.join(marks, "path").write.parquet(f"{staged}/marked")
        move(spark, f"{staged}/marked", target)

    return land


def start_ingest(
    spark: SparkSession,
    landing: str,
    job_dir: str,
    text: bool = False,
    files_per_batch: int | None = None,
    live: bool = True,
) -> StreamingQuery:
    """Start landing uploads in the bronze table.

    Uploads are Parquet line batches or, with ``text``, plain text files.  A
    micro-batch takes all that have arrived, or ``files_per_batch`` of them."""
    for name in ("bronze", "uploads"):
        make_folder(spark, f"{job_dir}/{name}")
    tasks = _upload_tasks(spark)
    if int(spark.conf.get(LISTING_TASKS)) > tasks:
        spark.conf.set(LISTING_TASKS, tasks)
    read = read_text_stream if text else read_line_stream
    rows = ingest_rows(read(spark, landing, files_per_batch), keep=("path", "uploaded_at"))
    trigger = {"processingTime": "0 seconds"} if live else {"availableNow": True}
    writer = rows.writeStream.option("checkpointLocation", f"{job_dir}/checkpoints/bronze")
    return writer.foreachBatch(_land(job_dir)).trigger(**trigger).start()


def run_ingest(
    spark: SparkSession, landing: str, job_dir: str, text: bool = False, files_per_batch: int | None = None
) -> str:
    """Land every arrived upload in the bronze table; returns its path."""
    start_ingest(spark, landing, job_dir, text, files_per_batch, live=False).awaitTermination()
    return f"{job_dir}/bronze"


def start_results(
    spark: SparkSession, job_dir: str, names: list[str], out_dir: str, live: bool = True
) -> list[StreamingQuery]:
    """Start the named result streams over the bronze table, all at the same time.

    A stream keeps the number of shuffle tasks that the session has when it first starts."""
    tasks = spark.conf.get(SHUFFLE_TASKS)
    spark.conf.set(SHUFFLE_TASKS, min(int(tasks), STATE_TASKS))
    try:
        return [
            _start(
                RESULT_STREAMS[name](read_bronze(spark, job_dir)),
                "csv",
                result_path(out_dir, name),
                f"{job_dir}/checkpoints/{name}",
                live,
            )
            for name in names
        ]
    finally:
        spark.conf.set(SHUFFLE_TASKS, tasks)


def result_path(out_dir: str, name: str) -> str:
    """The CSV folder of a result stream."""
    return f"{out_dir}/{name}.csv"


def _advance(spark: SparkSession, job_dir: str, names: list[str], out_dir: str) -> None:
    for query in start_results(spark, job_dir, names, out_dir, live=False):
        query.awaitTermination()


def run_late(spark: SparkSession, job_dir: str, rule: str, out_dir: str) -> str:
    """Advance the late-report listing of ``rule``; returns its folder."""
    path = f"{out_dir}/late-{rule}"
    stream = late_report_stream(read_bronze(spark, job_dir), rule)
    _start(stream, "parquet", path, f"{job_dir}/checkpoints/late-{rule}", live=False).awaitTermination()
    return path


def start_live_job(
    spark: SparkSession,
    landing: str,
    job_dir: str,
    out_dir: str,
    results: list[str] = (SPEED_FINES, AVG_SPEED_FINES, ACCIDENTS),
    text: bool = False,
) -> list[StreamingQuery]:
    """Start the ingest and all result streams, which go on until they are stopped.

    Each result is written as soon as its own stream has it."""
    ingest = start_ingest(spark, landing, job_dir, text)
    return [ingest, *start_results(spark, job_dir, results, out_dir)]


def run_stream_job(
    spark: SparkSession,
    landing: str,
    job_dir: str,
    out_dir: str,
    results: list[str] = (SPEED_FINES, AVG_SPEED_FINES, ACCIDENTS),
    finish: bool = False,
    text: bool = False,
    files_per_batch: int | None = None,
) -> dict[str, str]:
    """Ingest what has arrived and advance all result streams side by side; with
    ``finish``, also close every open session.  ``text`` says that uploads are
    text files.  Returns result folders.

    The end marker goes straight to the result streams, which take it together with
    the last that was ingested and close their sessions in the micro-batch after that;
    an upload that arrives meanwhile is left for another job.
    """
    run_ingest(spark, landing, job_dir, text, files_per_batch)
    if finish:
        write_end_marker(spark, BRONZE_SCHEMA, job_dir)
    _advance(spark, job_dir, results, out_dir)
    return {name: result_path(out_dir, name) for name in results}
