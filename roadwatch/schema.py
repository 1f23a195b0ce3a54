"""Column layouts of position reports, raw lines and the three results.

The column order of each result is part of its contract: the CSV results
carry no header, so readers rely on position.
"""

from pyspark.sql import types as T

# A position report: eight 32-bit integers, in the order of the raw text.
REPORT_COLUMNS = ["time", "vid", "spd", "xway", "lane", "dir", "seg", "pos"]
REPORT_SCHEMA = T.StructType([T.StructField(c, T.IntegerType()) for c in REPORT_COLUMNS])

# A track point: a report without speed and lane.
TRACK_COLUMNS = ["time", "vid", "xway", "dir", "seg", "pos"]

# Raw text lines as they were uploaded, one row per line.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)
QUARANTINE_COLUMNS = ["line_id", "file_id", "line_no", "line"]

# Results, in output column order.
SPEED_FINE_COLUMNS = ["time", "vid", "xway", "seg", "dir", "spd"]
SPEED_FINE_DDL = "time INT, vid INT, xway INT, seg INT, dir INT, spd INT"

AVG_SPEED_FINE_COLUMNS = ["time1", "time2", "vid", "xway", "dir", "avg_spd"]
AVG_SPEED_FINE_DDL = "time1 INT, time2 INT, vid INT, xway INT, dir INT, avg_spd DOUBLE"

ACCIDENT_COLUMNS = ["time1", "time2", "vid", "xway", "seg", "dir", "pos"]
ACCIDENT_DDL = "time1 INT, time2 INT, vid INT, xway INT, seg INT, dir INT, pos INT"

# Result names used for output tables and files.
SPEED_FINES = "speedfines"
AVG_SPEED_FINES = "avgspeedfines"
ACCIDENTS = "accidents"
RESULT_NAMES = [SPEED_FINES, AVG_SPEED_FINES, ACCIDENTS]
