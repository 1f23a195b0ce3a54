"""Golden cases of the three rules, and their intermediate results."""

import pytest

from roadwatch.operators import detectors, filters
from tests import golden
from tests.helpers import as_csv, reports_from_lines


@pytest.fixture(scope="module")
def reports(spark):
    return reports_from_lines(spark, golden.all_lines())


def test_speed_fines(reports):
    assert as_csv(detectors.speed_fines(reports)) == golden.expected(golden.SPEED_CASES)


def test_avg_speed_fines(reports):
    assert as_csv(detectors.avg_speed_fines(reports)) == golden.expected(golden.AVG_SPEED_CASES)


def test_accidents(reports):
    assert as_csv(detectors.accidents(reports)) == golden.expected(golden.ACCIDENT_CASES)


@pytest.mark.parametrize("chunk_s", [1, 7, 30, 600, 100000])
def test_results_do_not_depend_on_chunk_width(reports, chunk_s):
    assert as_csv(detectors.avg_speed_fines(reports, chunk_s=chunk_s)) == golden.expected(
        golden.AVG_SPEED_CASES
    )


def test_speed_limit_is_a_parameter(spark):
    rows = reports_from_lines(spark, ["0,1,70,0,1,0,10,1", "0,2,71,0,1,0,10,1"])
    assert as_csv(detectors.speed_fines(rows, limit=70)) == ["0,2,0,10,0,71"]


def test_traversal_speed_keeps_slow_and_degenerate_passes(spark):
    rows = reports_from_lines(
        spark,
        golden.AVG_SPEED_CASES["zero duration and distance"][0]
        + golden.AVG_SPEED_CASES["just below the limit"][0],
    )
    got = {r.vid: (r.mph, r.avg_spd) for r in detectors.traversal_speed(rows).collect()}
    assert got[19] == (None, None)
    mph, avg_spd = got[17]
    assert mph < 60 and avg_spd == 60.0


def test_zone_sessions_count_repeats_and_split_on_gaps(spark):
    rows = reports_from_lines(
        spark,
        ["0,5,50,0,1,0,52,1", "0,5,50,0,1,0,52,1", "120,5,50,0,1,0,53,2",
         "241,5,50,0,1,0,54,3", "300,5,50,0,1,0,60,4"],
    )
    got = sorted(tuple(r) for r in detectors.zone_sessions(rows).collect())
    assert got == [(0, 120, 5, 0, 0, 3), (241, 241, 5, 0, 0, 1)]


def test_stop_windows_law(spark, reports):
    windows = detectors.stop_windows(reports)
    full = windows.where("n = 4 and time2 - time1 = 90").select(
        "time1", "time2", "vid", "xway", "seg", "dir", "pos"
    )
    assert as_csv(full) == as_csv(detectors.accidents(reports))
    counts = sorted(r.n for r in windows.where("vid = 32").collect())
    assert counts == [1, 2, 3, 4, 4, 4]


def test_filters_keep_null_lane(spark):
    rows = spark.createDataFrame(
        [(0, 1, 95, 0, None, 0, 53, 1), (0, 2, 0, 0, None, 0, 10, 1)],
        "time int, vid int, spd int, xway int, lane int, dir int, seg int, pos int",
    )
    assert filters.filter_speeding(rows).count() == 1
    assert filters.filter_zone(rows).count() == 1
    assert filters.filter_stopped(rows).count() == 1
    assert filters.project_track(rows).columns == ["time", "vid", "xway", "dir", "seg", "pos"]


def test_event_time_has_no_overflow(spark):
    rows = spark.createDataFrame(
        [(2147483647, 1, 0, 0, 1, 0, 1, 1), (-5, 1, 0, 0, 1, 0, 1, 1)],
        "time int, vid int, spd int, xway int, lane int, dir int, seg int, pos int",
    )
    got = {r.time: r.event_ts for r in filters.report_event_time(rows).collect()}
    assert got[2147483647].year == 2038
    assert got[-5].year == 1969
