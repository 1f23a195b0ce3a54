"""Repeated uploads and accident incidents on small hand-made rows."""

from datetime import datetime

from roadwatch.operators.detectors import accident_incidents
from roadwatch.operators.uploads import repeated_uploads


def test_repeated_uploads(spark):
    texts = {1: ["a", "b"], 2: ["a", "b"], 3: ["b", "a"], 4: ["a", "b", ""], 5: ["a", "b"], 6: ["a,b"]}
    lines = [(f, n + 1, line) for f, all_lines in texts.items() for n, line in enumerate(all_lines)]
    # File 5 was modified first; 7 has no lines.
    files = [(f, datetime(2024, 1, 1, 0, 0, 0 if f == 5 else 9)) for f in range(1, 8)]
    got = repeated_uploads(
        spark.createDataFrame(lines, "file_id long, line_no int, line string"),
        spark.createDataFrame(files, "file_id long, modified_at timestamp"),
    )
    assert sorted(map(tuple, got.collect())) == [(1, 5, 2), (2, 5, 2)]


def test_accident_incidents(spark):
    # Seven reports 30 s apart, then after a pause four more that start a second
    # after the last alert ended.
    times = [*range(0, 181, 30), 181, 211, 241, 271]
    rows = [(t, 1, 0, 0, 0, 0, 10, 55) for t in times]
    schema = "time int, vid int, spd int, xway int, lane int, dir int, seg int, pos int"
    got = accident_incidents(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got)) == [(0, 180, 1, 0, 10, 0, 55, 4), (181, 271, 1, 0, 10, 0, 55, 1)]
