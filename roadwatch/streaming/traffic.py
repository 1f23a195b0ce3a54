"""A live traffic picture: reports, vehicles and mean speed per segment and time window.

The stream keeps, for each micro-batch, the number and speed sum of every vehicle's
reports per segment and window.  The picture is their sum at the moment of reading,
so a report that arrives late corrects the rows it belongs to.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.sources.ingest import GOOD_REPORTS_SQL
from roadwatch.sources.storage import exists, make_folder, move
from roadwatch.streaming.jobs import read_bronze

WIDTH_S = 300
WINDOW = ["xway", "dir", "seg", "window_start"]
COUNTED = "xway int, dir int, seg int, window_start long, vid int, n long, speeds long"


def vehicle_counts(reports: DataFrame, width_s: int = WIDTH_S) -> DataFrame:
    """Number and speed sum of each vehicle's reports per segment and window.  A
    window starts at a multiple of its width, also before time 0."""
    time = F.col("time").cast("long")
    placed = reports.withColumn("window_start", time - F.pmod(time, F.lit(width_s)))
    return placed.groupBy(*WINDOW, "vid").agg(F.count("*").alias("n"), F.sum("spd").alias("speeds"))


def start_traffic(spark: SparkSession, job_dir: str, width_s: int = WIDTH_S, live: bool = True) -> StreamingQuery:
    """Start counting what the job's ingest lands; each batch's counts appear once."""
    make_folder(spark, f"{job_dir}/traffic")

    def keep(batch: DataFrame, number: int) -> None:
        target = f"{job_dir}/traffic/batch={number}"
        if not exists(batch.sparkSession, target):
            staged = f"{job_dir}/staged/traffic-{number}-{uuid.uuid4().hex[:12]}"
            vehicle_counts(batch, width_s).write.parquet(staged)
            move(batch.sparkSession, staged, target)

    reports = read_bronze(spark, job_dir).where("NOT marker").select("time", "vid", "spd", "xway", "dir", "seg")
    trigger = {"processingTime": "0 seconds"} if live else {"availableNow": True}
    writer = reports.writeStream.option("checkpointLocation", f"{job_dir}/checkpoints/traffic")
    return writer.foreachBatch(keep).trigger(**trigger).start()


def segment_traffic(spark: SparkSession, job_dir: str) -> DataFrame:
    """The picture as it stands: xway, dir, seg, window_start, n_reports, n_vehicles, avg_spd."""
    counted = spark.read.schema(COUNTED).parquet(f"{job_dir}/traffic")
    vehicles = counted.groupBy(*WINDOW, "vid").agg(F.sum("n").alias("n"), F.sum("speeds").alias("speeds"))
    return vehicles.groupBy(*WINDOW).agg(
        F.sum("n").alias("n_reports"),
        F.count("*").alias("n_vehicles"),
        (F.sum("speeds") / F.sum("n")).alias("avg_spd"),
    )


# DuckDB statement over ``report_lines`` stating the picture after all uploads.
SEGMENT_TRAFFIC_SQL = f"""
SELECT xway, dir, seg, (floor(time / 300.0) * 300)::BIGINT AS window_start,
       count(*) AS n_reports, count(DISTINCT vid) AS n_vehicles, avg(spd) AS avg_spd
FROM ({GOOD_REPORTS_SQL}) GROUP BY ALL
"""
