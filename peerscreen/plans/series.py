"""Runs in a row over one kept payload cache and run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscreen.plans.run import PayloadStore, RunLog, RunSettings, screening_run
from peerscreen.sources.listing import conform_listing
from peerscreen.sources.snapshot import snapshot_hits


def run_series(
    spark: SparkSession, arrivals: list[DataFrame], specs: DataFrame | None, provider, work: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Screen each of ``arrivals``, the listing lines known at that time, and return one row per run.

    ``work`` holds the cache and the run log, and need not exist.  ``hits`` are
    the listed tickers that were already cached, ``lookups`` those looked up; a
    failed lookup is stored too and not tried again.
    """
    store, log = PayloadStore(spark, [], f"{work}/payload_store"), RunLog(spark, [], f"{work}/run_log")
    rows = []
    for run, lines in enumerate(arrivals, 1):
        hits = snapshot_hits(conform_listing(lines, settings.columns), store.newest_rows()).count()
        result = screening_run(spark, lines, specs, provider, f"{work}/runs", log, store, settings)
        record = result.record.first()
        cached = store.newest_rows().agg(F.count_distinct("ticker")).first()[0]
        rows.append((run, record.tickers_loaded, hits, result.fetched.count(), record.selected_rows, cached))
    return spark.createDataFrame(rows, "run long, tickers_loaded long, hits long, lookups long, selected_rows long, cached_tickers long")
