"""Whole batch jobs over landing folders of uploaded text files."""

import os

import pytest
from pyspark.sql import functions as F
from roadwatch.sources import landing
from tests.golden import ACCIDENT_CASES, AVG_SPEED_CASES, SPEED_CASES

CASES = {"speedfines": SPEED_CASES, "avgspeedfines": AVG_SPEED_CASES, "accidents": ACCIDENT_CASES}


def _upload(folder, files):
    for name, text in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as out:
            out.write(text)


def _lines(found):
    return sorted((row.result, row.csv_line) for row in found.collect())


def _expected(cases):
    return sorted((name, line) for name, found in cases.items() for _, lines in found.values() for line in lines)


def test_large_files_are_numbered_across_splits(spark, scratch):
    texts = {f"{name}.txt": "".join(f"{name}{i}{'x' * (i % 40)}\n" for i in range(1, 3001)) for name in "ab"}
    _upload(scratch + "/in", texts)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        splits = landing.scan_landing_splits(spark, scratch + "/in").select("path", "split_start").distinct()
        assert splits.groupBy("path").count().agg(F.min("count")).first()[0] > 3
        numbered = landing.scan_landing_numbered(spark, scratch + "/in")
        number = F.regexp_extract("line", "[0-9]+", 0).cast("int")
        assert numbered.where(number == F.col("line_no")).count() == numbered.count() == 6000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
