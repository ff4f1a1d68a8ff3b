"""CSV report sinks.

Reports are folders of CSV part files with one header each.  Nulls are
empty fields; fields holding commas, quotes or line breaks are quoted with
inner quotes doubled; text is written untrimmed, so reading a report back
with its header gives the same rows.  Row counts come from an
``Observation`` on the write itself, not from a second pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_report(report: DataFrame, path: str) -> int:
    """Write a report folder (failing if it exists) and return the data rows written."""
    seen = Observation()
    observed = report.observe(seen, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
    return int(seen.get["rows"])


def read_csv_report(spark, path: str, schema) -> DataFrame:
    """Read a report folder back with its declared schema."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def write_partitioned_reports(report: DataFrame, path: str, key: str, keys: list[str]) -> dict[str, int]:
    """One CSV report per value of ``key`` under ``path/<key>=<value>``.

    The key column only names the folder; every other column stays in the
    files.  Values in ``keys`` without rows still get a report holding just
    the header.  Returns data rows per value.
    """
    spark = report.sparkSession
    seen = Observation()
    counted = report.observe(seen, F.count(F.lit(1)).alias("rows"))
    counted.write.mode("errorifexists").partitionBy(key).options(**CSV_WRITE_OPTIONS).csv(path)
    per_key = {
        r[0]: int(r[1])
        for r in report.groupBy(key).count().limit(len(keys) + 1).collect()
    }
    empty = spark.createDataFrame([], report.drop(key).schema)
    for value in keys:
        if per_key.get(value, 0) == 0:
            empty.coalesce(1).write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(f"{path}/{key}={value}")
    return {value: per_key.get(value, 0) for value in keys}
