"""Result streams over hand-built uploads."""

import glob
import os
import random
import time

import numpy as np
import pandas as pd
import pytest
from roadwatch.streaming import jobs, traffic
from roadwatch.streaming.reconcile import reconcile_live_results
from roadwatch.streaming.state import merge_sessions


def _land(folder, uploads):
    os.makedirs(folder, exist_ok=True)
    base = 1_700_000_000
    line_id = 0
    for i, lines in enumerate(uploads):
        rows = []
        for no, line in enumerate(lines, start=1):
            rows.append((line_id, i, no, line))
            line_id += 1
        pdf = pd.DataFrame(rows, columns=["line_id", "file_id", "line_no", "line"]).astype(
            {"line_id": "int64", "file_id": "int64", "line_no": "int32", "line": "object"}
        )
        path = os.path.join(folder, f"upload-{i:04d}.parquet")
        pdf.to_parquet(path)
        os.utime(path, (base + i, base + i))


def test_looking_up_the_uploads_of_a_batch_takes_few_tasks(spark, scratch):
    landing, job = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    _land(landing, [[f"{at},22,70,0,1,0,52,275000"] for at in range(80)])
    most, tracker = 4 * spark.sparkContext.defaultParallelism, spark.sparkContext.statusTracker()
    query = jobs.start_ingest(spark, landing, job, live=False)
    query.awaitTermination()
    stages = [tracker.getStageInfo(stage) for run in tracker.getJobIdsForGroup(str(query.runId))
              for stage in tracker.getJobInfo(run).stageIds]
    tasks = [stage.numTasks for stage in stages if stage]
    assert tasks and max(tasks) <= most


def test_small_uploads_share_tasks_and_files(spark, scratch):
    landing, job = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    _land(landing, [[f"{at},22,70,0,1,0,52,275000"] for at in range(80)])
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    try:
        bronze = jobs.run_ingest(spark, landing, job)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert spark.read.parquet(bronze).count() == 80
    stored = glob.glob(os.path.join(job, "staged", "*", "rows", "part-*"))
    assert 0 < len(stored) <= 4 * spark.sparkContext.defaultParallelism < 80


def test_more_shuffle_tasks_do_not_spread_the_states_further(spark, scratch):
    landing, job = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    _land(landing, [["30,22,70,0,1,0,52,275000", "60,22,0,0,1,0,56,300000"]])
    jobs.run_ingest(spark, landing, job)
    before = spark.conf.get(jobs.SHUFFLE_TASKS)
    spark.conf.set(jobs.SHUFFLE_TASKS, 60)
    try:
        started = jobs.start_results(spark, job, ["avgspeedfines", "accidents"], os.path.join(scratch, "out"), live=False)
        for query in started:
            query.awaitTermination()
        assert spark.conf.get(jobs.SHUFFLE_TASKS) == "60"
    finally:
        spark.conf.set(jobs.SHUFFLE_TASKS, before)
    states = [query.recentProgress[0].stateOperators[0].numShufflePartitions for query in started]
    assert states == [jobs.STATE_TASKS] * 2


def test_sessions_within_the_gap_are_merged():
    rows = [[100, 400, 5, 9, 1, 2, 3], [0, 10, 1, 1, 1, 1, 1], [250, 250, 2, 2, 7, 7, 1],
            [520, 520, 4, 4, 4, 4, 1], [641, 641, 4, 4, 4, 4, 1]]
    assert merge_sessions(np.array(rows), 120).tolist() == [
        [0, 520, 1, 9, 1, 7, 6], [641, 641, 4, 4, 4, 4, 1]]
    assert merge_sessions(np.array(rows[:2]), 89).tolist() == [rows[1], rows[0]]


@pytest.mark.parametrize("names", [("b", "a"), ("a", "b")])
def test_uploads_with_equal_times_are_taken_by_file_id(spark, scratch, names):
    # Only the first upload's report comes too late for nothing.
    landing, job, out = (os.path.join(scratch, name) for name in ("landing", "job", "out"))
    _land(landing, [["1000,98,70,5,1,0,53,280000"], ["30,22,70,0,1,0,52,275000"]])
    for i, name in enumerate(names):
        path = os.path.join(landing, f"{name}.parquet")
        os.rename(os.path.join(landing, f"upload-{i:04d}.parquet"), path)
        os.utime(path, (1_700_000_000, 1_700_000_000))
    jobs.run_ingest(spark, landing, job)
    late = spark.read.parquet(jobs.run_late(spark, job, "avg_speed_fines", out))
    assert [tuple(r) for r in late.collect()] == [("avg_speed_fines", 1, 30, 1000)]


def test_reconciling_names_the_fines_that_lateness_cost(spark, scratch):
    landing, job, out = (os.path.join(scratch, name) for name in ("landing", "job", "out"))
    _land(landing, [
        ["1000,98,70,5,1,0,53,280000", "1000,24,70,0,1,0,52,275000", "1030,24,70,0,1,0,56,300000"],
        ["30,22,70,0,1,0,52,275000", "60,22,70,0,1,0,56,300000"],
    ])
    jobs.run_stream_job(spark, landing, job, out, finish=True)
    got = reconcile_live_results(spark, job, out, os.path.join(scratch, "complete")).collect()
    assert [(r.result, r.csv_line.split(",")[:3], r.n_full, r.n_live) for r in got] == [
        ("avgspeedfines", ["30", "60", "22"], 1, 0)]


def test_late_reports_correct_the_traffic_picture(spark, scratch):
    landing, job = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    uploads = [["-1,7,50,0,1,0,10,1", "299,7,60,0,1,0,10,1", "300,8,70,0,1,0,10,1"],
               ["10,7,60,0,1,0,10,1", "0,9,30,0,1,0,10,1"]]

    def picture(seen):
        _land(landing, uploads[:seen])
        jobs.run_ingest(spark, landing, job)
        traffic.start_traffic(spark, job, live=False).awaitTermination()
        return sorted(tuple(r)[3:] for r in traffic.segment_traffic(spark, job).collect())

    assert picture(1) == [(-300, 1, 1, 50.0), (0, 1, 1, 60.0), (300, 1, 1, 70.0)]
    # Files that were taken before are written again with the same times, and not read twice.
    assert picture(2) == [(-300, 1, 1, 50.0), (0, 3, 2, 50.0), (300, 1, 1, 70.0)]
