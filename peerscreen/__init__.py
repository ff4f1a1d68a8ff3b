"""Spark-native company screening.

The package turns exchange listing files and cached provider payloads into a
typed metrics table, profiles each industry, and runs configurable screens that
pick the best companies over the whole market and within each industry.  Every
step is a DataFrame transformation, so the same code runs on a laptop and on a
cluster.

Subpackages:

* ``functions``  column expressions: ticker normalisation, number cleaning,
  JSON payload checks and sanitising.
* ``sources``    readers for listing lines, the payload cache and provider
  answers, plus the file sinks for reports.
* ``operators``  metrics, industry statistics, ranking and report shaping.
* ``plans``      screens, screen specs and the full screening run with its
  audit record.
* ``streaming``  Structured Streaming versions of the incremental jobs.

``peerscreen.jobs`` exposes one function ``(spark, folder)`` per job over a
folder of Parquet tables.
"""

__all__ = ["jobs"]
