"""Summaries of the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The same summary in SQL over the run_log table, for cross-checking in another engine.
RUN_HISTORY_SUMMARY_SQL = """
SELECT status,
       count(*) AS runs,
       max(start_utc) AS last_start_utc,
       avg(duration_seconds) AS avg_duration_seconds,
       CAST(sum(selected_rows) AS BIGINT) AS total_selected_rows,
       count(DISTINCT struct_extract("error", 'type')) AS error_types
FROM run_log
GROUP BY status
"""


def run_history_summary(run_log: DataFrame) -> DataFrame:
    """Runs per status: count, latest start, mean duration, total selections, distinct error types."""
    return run_log.groupBy("status").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max("start_utc").alias("last_start_utc"),
        F.avg("duration_seconds").alias("avg_duration_seconds"),
        F.sum("selected_rows").cast("long").alias("total_selected_rows"),
        F.count_distinct(F.col("error.type")).alias("error_types"),
    )
