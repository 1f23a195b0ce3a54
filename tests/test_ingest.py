"""Line validation, strict and quarantining ingest, landing scan, CSV results."""

import os

import pytest
from pyspark.sql import functions as F

from roadwatch.functions.parsing import is_good_line
from roadwatch.sources import ingest, landing

GOOD = [
    ("0,1,+95,0,1,0,10,5", (0, 1, 95, 0, 1, 0, 10, 5)),
    ("0,1,95,0,1,0,10,5,x", (0, 1, 95, 0, 1, 0, 10, 5)),
    ("0,1,95,0,1,0,10,5,", (0, 1, 95, 0, 1, 0, 10, 5)),
    ("-0,1,95,0,1,0,10,-2147483648", (0, 1, 95, 0, 1, 0, 10, -2147483648)),
    ("1,2,3,4,5,6,7,8,fw=3.2,\"quoted\", spaces ", (1, 2, 3, 4, 5, 6, 7, 8)),
]
BAD = [
    "0,1,95,0,1,0,10",
    "0,1,,0,1,0,10,5",
    "0,1, 95,0,1,0,10,5",
    '0,1,"95",0,1,0,10,5',
    "0,1,95.0,0,1,0,10,5",
    "0,1,95,0,x,0,10,5",
    "0,1,95,0,1,0,10,2147483648",
    "time,vid,spd,xway,lane,dir,seg,pos",
    "",
    "0;1;95;0;1;0;10;5",
    "0,1,９５,0,1,0,10,5",
    "# collector log line",
    "0,1,95,0,1,0,10,5\r",
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i, 7, i + 1, text) for i, text in enumerate([g for g, _ in GOOD] + BAD)]
    return spark.createDataFrame(rows, "line_id long, file_id long, line_no int, line string")


def test_line_classification(spark, lines):
    flags = {r.line: r.good for r in lines.select("line", is_good_line(F.col("line")).alias("good")).collect()}
    assert all(flags[g] for g, _ in GOOD)
    assert not any(flags[b] for b in BAD)


def test_quarantine_split_is_exact(spark, lines):
    typed, quarantine = ingest.ingest_with_quarantine(lines)
    got = {r.line_id: tuple(r)[1:] for r in typed.collect()}
    assert got == {i: values for i, (_, values) in enumerate(GOOD)}
    assert sorted(r.line for r in quarantine.collect()) == sorted(BAD)


def test_single_pass_ingest_table(spark, lines, scratch):
    target = os.path.join(scratch, "ingest")
    ingest.write_ingest(lines, target)
    assert ingest.read_ingested_reports(spark, target).count() == len(GOOD)
    assert sorted(r.line for r in ingest.read_quarantine(spark, target).collect()) == sorted(BAD)


def test_strict_ingest_fails_on_any_bad_line(spark, lines):
    good_only = lines.where(F.col("line_id") < len(GOOD))
    assert ingest.ingest_reports(good_only).count() == len(GOOD)
    with pytest.raises(Exception, match="malformed report line"):
        ingest.ingest_reports(lines).select("spd").collect()


def test_landing_scan_keeps_lines_whole(spark, scratch):
    root = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(root, "landing", "rsu-01"))
    long_field = "x" * 3000
    with open(os.path.join(root, "landing", "rsu-01", "a.csv"), "w", newline="") as f:
        f.write("1,2,3,4,5,6,7,8\n\n 9,1\r,x\n1,2,3,4,5,6,7,8," + long_field + "\n")
    open(os.path.join(root, "landing", "rsu-01", "empty.csv"), "w").close()
    got = sorted(tuple(r) for r in landing.scan_landing_lines(spark, root).collect())
    path = "landing/rsu-01/a.csv"
    assert got == sorted([(path, "1,2,3,4,5,6,7,8"), (path, ""), (path, " 9,1\r,x"),
                          (path, "1,2,3,4,5,6,7,8," + long_field)])
    numbered = sorted(tuple(r) for r in landing.scan_landing_numbered(spark, root).collect())
    assert [n for _, n, _ in numbered] == [1, 2, 3, 4]


def test_strict_ingest_gives_values_and_checks_a_count_of_rows(spark):
    lines = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(GOOD)], "line_id long, line string")
    assert sorted(map(tuple, ingest.ingest_reports(lines).collect())) == sorted(v for _, v in GOOD)
    bad = lines.union(spark.createDataFrame([(99, BAD[0])], lines.schema))
    with pytest.raises(Exception, match="malformed report line 99"):
        ingest.ingest_reports(bad).count()


def test_quarantine_of_an_empty_table_and_its_columns(spark, scratch):
    schema = "line_id long, file_id long, line_no int, line string"
    target = os.path.join(scratch, "none")
    ingest.write_ingest(spark.createDataFrame([], schema), target)
    assert ingest.read_ingested_reports(spark, target).count() == 0
    target = os.path.join(scratch, "one")
    ingest.write_ingest(spark.createDataFrame([(7, 3, 2, BAD[0]), (8, 3, 3, GOOD[0][0])], schema), target)
    assert [tuple(r) for r in ingest.read_quarantine(spark, target).collect()] == [(7, 3, 2, BAD[0])]
    assert ingest.read_ingested_reports(spark, target).count() == 1


def test_the_ingest_table_splits_each_line_once(spark):
    lines = spark.createDataFrame(
        [(1, 1, 1, "1,2,3,4,5,6,7,8,more"), (2, 1, 2, "1,2"), (3, 1, 3, None)],
        "line_id long, file_id long, line_no int, line string",
    )
    rows = ingest.ingest_rows(lines)
    assert [tuple(r)[3:] for r in rows.orderBy("line_id").collect()] == [
        (None, False, 1, 2, 3, 4, 5, 6, 7, 8, False),
        ("1,2", False, *[None] * 8, True),
        (None, False, *[None] * 8, True),
    ]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
