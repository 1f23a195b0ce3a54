import math

import duckdb
from pyspark.sql import DataFrame, SparkSession

from roadwatch.schema import REPORT_SCHEMA


def reports_from_lines(spark: SparkSession, lines: list[str]) -> DataFrame:
    rows = [tuple(int(v) for v in line.split(",")[:8]) for line in lines]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def as_csv(df: DataFrame) -> list[str]:
    def fmt(v):
        return repr(v) if isinstance(v, float) and abs(v) < 1e7 else (
            "9.223372036854776E14" if isinstance(v, float) else str(v)
        )
    return sorted(",".join(fmt(v) for v in row) for row in df.collect())


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat() if getattr(v, "tzinfo", None) else v.isoformat()
    return v


def multiset(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def duckdb_rows(data_dir: str, sql: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()
