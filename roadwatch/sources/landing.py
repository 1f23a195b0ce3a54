"""Landing folders of uploaded report files.

Roadside collectors upload plain text files of report lines into a landing
folder.  :func:`scan_landing_lines` reads such a folder as text, one row per
line, with the file's path relative to the folder.
"""

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.sources.storage import stored_copy


def _path_part(folder: str) -> str:
    parsed = urlparse(folder)
    path = parsed.path if parsed.scheme else folder
    return path.rstrip("/")


def relative_path(folder: str) -> Column:
    """The path below ``folder`` of the file that a row was read from."""
    root = _path_part(folder) + "/"
    path = F.col("_metadata.file_path")
    # Plain search, as a pattern costs far more on every row.
    found = F.instr(path, root)
    return F.when(found > 0, F.substr(path, found + F.lit(len(root)))).otherwise(path)


def scan_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder``: path (relative), line.

    Only ``\\n`` ends a line, so a stray carriage return stays inside its
    line; blank lines are kept as empty strings, long lines stay whole, and
    empty files give no rows.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(folder, lineSep="\n")
    return raw.select(relative_path(folder).alias("path"), F.col("value").alias("line"))


def scan_landing_splits(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of :func:`scan_landing_lines` with what it takes to number them:
    path, split_start, place, line.

    A large file is read in several splits, each by a task of its own.  ``place``
    counts up along the lines of a split.  It depends on how Spark lays out this
    very scan, so store the rows before :func:`number_lines` is applied.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(folder, lineSep="\n")
    return raw.select(
        relative_path(folder).alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )


def number_lines(stored: DataFrame) -> DataFrame:
    """Replace ``split_start`` and ``place`` of stored rows by ``line_no``, the line's
    1-based number within its file: its number in the split and the lines of the
    file's earlier splits."""
    splits = stored.groupBy("path", "split_start").agg(
        F.min("place").alias("first"), F.count("*").alias("lines")
    )
    earlier = Window.partitionBy("path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("lines").over(earlier), F.lit(0))
    offsets = splits.select("path", "split_start", (before + 1 - F.col("first")).alias("offset"))
    numbered = stored.join(offsets, ["path", "split_start"])
    line_no = (F.col("place") + F.col("offset")).cast("int")
    return numbered.withColumn("line_no", line_no).drop("split_start", "place", "offset")


def scan_landing_numbered(spark: SparkSession, folder: str) -> DataFrame:
    """Every line under ``folder`` with its 1-based number within its file:
    path (relative), line_no, line.  The lines are stored once on the way."""
    stored = stored_copy(spark, scan_landing_splits(spark, folder), "lines")
    return number_lines(stored).select("path", "line_no", "line")
