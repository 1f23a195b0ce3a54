"""Uploads that repeat an earlier upload's content."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_uploads(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per upload whose lines equal those of an earlier one, in number,
    order and every character: file_id, first_file_id, n_lines.

    The earliest upload of a content is the one modified first, then the one
    with the smallest id.  Files without lines are left out.  A file is known by
    the hash of its lines' hashes in order, so the lines are exchanged as hashes.
    """
    line = F.struct("line_no", F.sha2("line", 256).alias("hash"))
    contents = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sha2(F.concat_ws(",", F.sort_array(F.collect_list(line))["hash"]), 256).alias("content"),
    )
    dated = contents.join(files.select("file_id", "modified_at"), "file_id")
    first = dated.groupBy("n_lines", "content").agg(
        F.min(F.struct("modified_at", "file_id"))["file_id"].alias("first_file_id")
    )
    return (
        dated.join(first, ["n_lines", "content"])
        .where("file_id <> first_file_id")
        .select("file_id", "first_file_id", "n_lines")
    )
