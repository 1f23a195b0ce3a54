"""What the live job missed because it dropped late reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.plans.jobs import DETECTORS
from roadwatch.schema import ACCIDENTS, AVG_SPEED_FINES
from roadwatch.sources.csv_sink import read_csv_lines, write_csv
from roadwatch.sources.ingest import read_ingest


def differing_lines(full: DataFrame, live: DataFrame) -> DataFrame:
    """The distinct ``result, csv_line`` whose number of copies differs between
    two sets of result lines, with that number in each: n_full, n_live."""
    one, none = F.lit(1), F.lit(0)
    both = full.select("result", "csv_line", one.alias("full"), none.alias("live")).union(
        live.select("result", "csv_line", none, one)
    )
    counts = both.groupBy("result", "csv_line").agg(
        F.sum("full").alias("n_full"), F.sum("live").alias("n_live")
    )
    return counts.where("n_full <> n_live")


def reconcile_live_results(
    spark: SparkSession, job_dir: str, live_dir: str, out_dir: str
) -> DataFrame:
    """Compare a finished live job's average-speed fines and accident alerts with
    those of all the reports it ingested.

    The complete results are written under ``out_dir`` as CSV.  A line with
    ``n_full`` above ``n_live`` was missed, and one below was issued wrongly.
    Speed fines are never late, so they need no comparison.
    """
    reports = read_ingest(spark, f"{job_dir}/bronze").where("NOT quarantined")
    found = []
    for name in (AVG_SPEED_FINES, ACCIDENTS):
        complete = f"{out_dir.rstrip('/')}/{name}.csv"
        write_csv(DETECTORS[name](reports), complete)
        found.append([read_csv_lines(spark, f, name) for f in (complete, f"{live_dir}/{name}.csv")])
    (full, live), (more_full, more_live) = found
    return differing_lines(full.union(more_full), live.union(more_live))
