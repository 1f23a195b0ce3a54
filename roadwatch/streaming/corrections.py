"""Published results that stay right while uploads arrive, late ones included.

No report is dropped as late.  For every upload, in the order in which uploads
count, the stream works out which lines of the three results it adds and which it
withdraws: a report that arrives late can lengthen a session whose pass was already
fined, join two sessions, or fall into a run of stopped reports.

The results after any upload are the sum of the changes up to it.  A micro-batch
takes one or more uploads; its changes to all three results appear by one move, so
readers see an upload's changes together or not at all.

Every vehicle's sessions and every spot's stopped times stay in the state, on the
executors' disks, as a report of any age may still change them.
"""

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from roadwatch.defaults import SESSION_GAP_S, STOP_REPORTS, STOP_SPAN_S
from roadwatch.operators.detectors import SPOT_KEY, fines_from_extents
from roadwatch.operators.filters import filter_speeding, filter_stopped, filter_zone
from roadwatch.operators.sessions import JOURNEY_KEY
from roadwatch.schema import (
    ACCIDENT_COLUMNS,
    ACCIDENTS,
    AVG_SPEED_FINE_COLUMNS,
    AVG_SPEED_FINES,
    SPEED_FINE_COLUMNS,
    SPEED_FINES,
)
from roadwatch.sources.storage import exists, make_folder, move
from roadwatch.streaming import state as st
from roadwatch.streaming.arrivals import UPLOADS_SCHEMA
from roadwatch.streaming.jobs import DISK_STATE, STATE_STORE, read_bronze, with_part

#: More states than the other streams have, as these keep all they ever held.
CHANGE_PARTS = 8192
CHANGES = "arrival long, result string, csv_line string, change long"


def _csv_line(columns: list[str]) -> Column:
    return F.concat_ws(",", *(F.col(column).cast("string") for column in columns))


def change_stream(reports: DataFrame) -> DataFrame:
    """Fast reports, and the sessions and alerts that each upload adds (``change``
    above 0) or withdraws."""
    reports = reports.where("NOT marker")
    sessions = (
        filter_zone(reports)
        .select("arrival", *JOURNEY_KEY, "marker", "time", "pos", "seg")
        .mapInPandas(
            st.local_sessions(SESSION_GAP_S, ("arrival", *JOURNEY_KEY)), f"arrival long, {st.PARTIAL_SESSIONS}"
        )
        .drop("marker")
        .withColumns({"stopped": F.lit(False), "seg": F.lit(0), "pos": F.lit(0)})
    )
    stops = filter_stopped(reports).select(
        "arrival", *SPOT_KEY, F.lit(True).alias("stopped"), F.col("time").cast("long").alias("time1")
    )
    # One state function for both, as a query can hold only one of its kind.
    changes = (
        with_part(sessions.unionByName(stops, allowMissingColumns=True), st.CHANGE_KEY, CHANGE_PARTS)
        .groupBy("part")
        .applyInPandasWithState(
            st.change_step(SESSION_GAP_S, STOP_REPORTS, STOP_SPAN_S),
            st.CHANGE_OUTPUT,
            st.CHANGE_STATE,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    fast = filter_speeding(reports).select("arrival", F.lit(1).cast("long").alias("change"), *SPEED_FINE_COLUMNS)
    return changes.unionByName(fast, allowMissingColumns=True)


def changed_lines(changes: DataFrame) -> DataFrame:
    """The result lines behind the rows of :func:`change_stream`, as ``CHANGES``: one
    row per upload and line whose number of copies it changed."""
    passes = fines_from_extents(changes.where("NOT stopped"), keep=("arrival", "change"))
    parts = [
        (SPEED_FINES, changes.where("stopped IS NULL"), SPEED_FINE_COLUMNS),
        (AVG_SPEED_FINES, passes, AVG_SPEED_FINE_COLUMNS),
        (ACCIDENTS, changes.where("stopped"), ACCIDENT_COLUMNS),
    ]
    lines = [
        part.select("arrival", F.lit(name).alias("result"), _csv_line(columns).alias("csv_line"), "change")
        for name, part, columns in parts
    ]
    summed = reduce(DataFrame.unionByName, lines).groupBy("arrival", "result", "csv_line")
    return summed.agg(F.sum("change").alias("change")).where("change != 0")


def start_changes(spark: SparkSession, job_dir: str, live: bool = True) -> StreamingQuery:
    """Start following the job's ingest; each batch's changes appear once, together."""
    make_folder(spark, f"{job_dir}/changes")
    spark.conf.set(STATE_STORE, DISK_STATE)

    def publish(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        target = f"{job_dir}/changes/batch={number}"
        if exists(spark, target):
            return
        staged = f"{job_dir}/staged/changes-{number}-{uuid.uuid4().hex[:12]}"
        batch.write.parquet(f"{staged}/found")
        found = spark.read.schema(batch.schema).parquet(f"{staged}/found")
        changed_lines(found).write.parquet(f"{staged}/lines")
        move(spark, f"{staged}/lines", target)

    trigger = {"processingTime": "0 seconds"} if live else {"availableNow": True}
    changes = change_stream(read_bronze(spark, job_dir))
    writer = changes.writeStream.option("checkpointLocation", f"{job_dir}/checkpoints/changes")
    return writer.foreachBatch(publish).trigger(**trigger).start()


def result_changes(spark: SparkSession, job_dir: str) -> DataFrame:
    """What each upload changed: arrival (its place in the order of uploads), path,
    file_id, result, csv_line and change, the copies of the line after it minus
    those before; never 0."""
    uploads = spark.read.schema(UPLOADS_SCHEMA).parquet(f"{job_dir}/uploads")
    changes = spark.read.schema(CHANGES).parquet(f"{job_dir}/changes")
    return uploads.select("arrival", "path", "file_id").join(changes, "arrival")


def published_results(spark: SparkSession, job_dir: str, arrival: int | None = None) -> DataFrame:
    """The lines of the three results as they stand, or as they stood after the
    upload with the given place: result, csv_line, copies."""
    changes = spark.read.schema(CHANGES).parquet(f"{job_dir}/changes")
    if arrival is not None:
        changes = changes.where(F.col("arrival") <= arrival)
    lines = changes.groupBy("result", "csv_line").agg(F.sum("change").alias("copies"))
    return lines.where("copies > 0")
