"""A full screening run: listing to reports, with the payload cache and an audit record.

Nothing is rewritten in place:

* ``PayloadStore``  the payload cache: read-only base tables plus a folder
  that new fetches are appended to, one partition per fetch.  It can be replaced
  as a whole by a new version.
* ``RunLog``        past run records: base tables plus an append folder.

Each run writes under ``<out_root>/<run_id>/`` and fails rather than
overwrite.  The metrics table is written once per run and read back, which
cuts the lineage: screens and reports read stored rows, lookups are never
re-evaluated, and a lost executor only recomputes from stored files.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerscreen.operators.groups import industry_profile
from peerscreen.operators.metrics import build_metrics, build_metrics_from_payloads
from peerscreen.operators.reports import distinct_tickers, selections_wide
from peerscreen.plans.screens import (
    DEFAULT_SPECS,
    LONG_COLUMNS,
    ScreenRunner,
    load_specs,
    screen_labels,
    stacking_order,
)
from peerscreen.session import materialize
from peerscreen.sources.listing import (
    DEFAULT_COLUMNS,
    ListingColumns,
    cap_universe,
    conform_listing,
    listing_file_check,
    read_listing_files,
)
from peerscreen.sources.provider import lookup_batches, store_answers
from peerscreen.sources.sinks import write_csv_report, write_partitioned_reports
from peerscreen.sources.snapshot import CACHE_COLUMNS, scan_snapshot, snapshot_misses
from peerscreen.sources.versions import Versions, open_folder

# Fetches that may come after a compacted snapshot before it is compacted again.
COMPACT_AFTER = 8

# Report writes of one run that may have Spark jobs running at the same time.
REPORT_THREADS = 4

CACHE_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("info_json", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("start_utc", T.TimestampType()),
        T.StructField("end_utc", T.TimestampType()),
        T.StructField("duration_seconds", T.DoubleType()),
        T.StructField("tickers_loaded", T.LongType()),
        T.StructField("selected_rows", T.LongType()),
        T.StructField("cache_enabled", T.BooleanType()),
        T.StructField("max_tickers", T.LongType()),
        T.StructField("strategies", T.ArrayType(T.StringType())),
        T.StructField("output_files", T.ArrayType(T.StringType())),
        T.StructField(
            "error",
            T.StructType([T.StructField("type", T.StringType()), T.StructField("message", T.StringType())]),
        ),
    ]
)


@dataclass
class PayloadStore:
    """The payload cache: base tables, or the version that replaced them, plus a folder of new fetches.

    Beside this history the store keeps a compacted snapshot, one row per
    ticker, and the ids of the fetches it has taken in.  Runs read the snapshot
    and later fetches only, so their cost follows the number of tickers and not
    the length of the history.  A store has one writer at a time.
    """

    spark: SparkSession
    base: list[DataFrame]
    append_path: str

    def __post_init__(self) -> None:
        # Spark skips names that begin with an underscore when it reads the folder around them.
        self.versions = Versions(self.spark, f"{self.append_path}/_versions")
        self._open(self.versions.newest())

    def _open(self, version: str | None) -> None:
        open_folder(self.spark, f"{self._fetches(version)}/fetch_id=opened", CACHE_SCHEMA)

    def _fetches(self, version: str | None) -> str:
        return f"{self.versions.folder(version)}/fetches" if version else self.append_path

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(CACHE_SCHEMA).parquet(path).select(*CACHE_COLUMNS)

    def appended(self) -> DataFrame:
        """Rows fetched since the store began or was last replaced."""
        return self._read(self._fetches(self.versions.newest()))

    def rows(self) -> DataFrame:
        version = self.versions.newest()
        base = [self._read(f"{self.versions.folder(version)}/rows")] if version else [b.select(*CACHE_COLUMNS) for b in self.base]
        return reduce(DataFrame.unionByName, [*base, self._read(self._fetches(version))])

    def _compacted(self) -> Versions:
        # It belongs to the fetches beside it, so a replaced cache begins without one.
        return Versions(self.spark, f"{self._fetches(self.versions.newest())}/_compacted")

    def _fetched(self) -> DataFrame:
        """Appended rows with the id of their fetch."""
        schema = T.StructType([*CACHE_SCHEMA.fields, T.StructField("fetch_id", T.StringType())])
        return self.spark.read.schema(schema).parquet(self._fetches(self.versions.newest()))

    def _not_compacted(self, folder: str) -> DataFrame:
        """Rows of the fetches that the snapshot in ``folder`` lacks.  Files of the others are not read."""
        taken = [r.fetch_id for r in self.spark.read.parquet(f"{folder}/taken").collect()]
        return self._fetched().where(~F.col("fetch_id").isin(taken))

    def newest_rows(self) -> DataFrame:
        """Stored rows with the newest of every ticker among them: the snapshot and what was fetched since."""
        compacted = self._compacted()
        version = compacted.newest()
        if version is None:
            return self.rows()
        folder = compacted.folder(version)
        return self._read(f"{folder}/rows").unionByName(self._not_compacted(folder).select(*CACHE_COLUMNS))

    def compact(self) -> None:
        """Take all fetches into the compacted snapshot.  A stop partway leaves the old one in use."""
        compacted = self._compacted()
        taken = materialize(self._fetched().select("fetch_id").distinct(), "taken-fetches")
        version = compacted.write(scan_snapshot(self.newest_rows()).select(*CACHE_COLUMNS))
        taken.coalesce(1).write.mode("errorifexists").parquet(f"{compacted.folder(version)}/taken")
        compacted.commit(version)

    def _compact_when_due(self) -> None:
        """Compact a store that is used again, and then after every few fetches."""
        compacted = self._compacted()
        version = compacted.newest()
        waiting = self._fetched() if version is None else self._not_compacted(compacted.folder(version))
        if waiting.select("fetch_id").distinct().count() >= (1 if version is None else COMPACT_AFTER):
            self.compact()

    def refresh(self, listing: DataFrame, provider, now: dt.datetime) -> DataFrame:
        """Append a fetched payload for every listed ticker not yet stored; return the appended rows.

        Stored tickers are never refreshed and stored failures are never
        retried.  Answers are committed in the provider's batches, so a run
        stopped partway keeps what it fetched and a rerun looks up only the
        tickers still missing.
        """
        self._compact_when_due()
        fetch_id = f"{now:%Y%m%dT%H%M%S%f}_{uuid.uuid4().hex[:8]}"
        path = f"{self._fetches(self.versions.newest())}/fetch_id={fetch_id}"
        open_folder(self.spark, path, CACHE_SCHEMA)
        for batch in lookup_batches(provider, materialize(snapshot_misses(listing, self.newest_rows()), "misses")):
            answers = provider.answers(batch)
            new_rows = answers.select("ticker", "info_json", F.lit(now).cast("timestamp").alias("fetched_at"))
            new_rows.write.mode("append").parquet(path)
        return self._read(path)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Put ``rows`` in the place of all that is stored, and return them as stored, with any further columns.

        Readers see the old rows until the new ones are complete.
        """
        version = self.versions.write(rows)
        self._open(version)
        self.versions.commit(version)
        return self.spark.read.parquet(f"{self.versions.folder(version)}/rows")


@dataclass
class RunLog:
    """Audit records of screening runs: base tables plus an append-only folder."""

    spark: SparkSession
    base: list[DataFrame]
    append_path: str

    def __post_init__(self) -> None:
        open_folder(self.spark, self.append_path, RUN_LOG_SCHEMA)

    def rows(self) -> DataFrame:
        parts = [b.select(*RUN_LOG_SCHEMA.fieldNames()) for b in self.base]
        parts.append(self.spark.read.schema(RUN_LOG_SCHEMA).parquet(self.append_path))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def new_run_id(self, start_local: dt.datetime) -> str:
        """``YYYYMMDD_HHMMSS_<8 hex>`` from the local start time, unused in the log."""
        while True:
            run_id = f"{start_local:%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
            if self.rows().where(F.col("run_id") == run_id).limit(1).count() == 0:
                return run_id

    def append(self, record: dict) -> DataFrame:
        row = self.spark.createDataFrame([record], RUN_LOG_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.append_path)
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(self.append_path).where(
            F.col("run_id") == record["run_id"]
        )


@dataclass
class RunSettings:
    cache_enabled: bool = True
    sanitized: bool = False
    max_tickers: int | None = None
    columns: ListingColumns = DEFAULT_COLUMNS


@dataclass
class RunResult:
    run_id: str
    run_dir: str
    long: DataFrame
    record: DataFrame
    output_files: list[str] = field(default_factory=list)
    # What was looked up: one row per ticker.
    fetched: DataFrame | None = None


def _seconds(start: dt.datetime, end: dt.datetime) -> float:
    return round((end - start).total_seconds(), 3)


def screening_run(
    spark: SparkSession,
    lines: DataFrame,
    specs: DataFrame | None,
    provider,
    out_root: str,
    run_log: RunLog,
    store: PayloadStore | None = None,
    settings: RunSettings = RunSettings(),
) -> RunResult:
    """Run every configured screen, or the default ones without ``specs``, end to end and record the run.

    Specs and listing files are validated before any lookup.  With the
    cache on, misses are fetched and appended to ``store`` and metrics are
    built from the refreshed cache; with it off, every distinct listed
    ticker is looked up once and nothing is stored.  The audit record is
    appended on success and on failure; a failure is then raised again.
    """
    start = dt.datetime.now(dt.timezone.utc)
    run_id = run_log.new_run_id(start.astimezone())
    run_dir = f"{out_root.rstrip('/')}/{run_id}"
    record = {
        "run_id": run_id,
        "status": "running",
        "start_utc": start,
        "tickers_loaded": 0,
        "selected_rows": 0,
        "cache_enabled": settings.cache_enabled,
        "max_tickers": settings.max_tickers,
        "strategies": [],
        "output_files": [],
        "error": None,
    }
    failure: BaseException | None = None
    long = fetched = None
    try:
        spec_list = DEFAULT_SPECS if specs is None else load_specs(specs)
        record["strategies"] = [s.name for s in spec_list]
        bad = listing_file_check(lines, settings.columns).where(F.col("status") == "error")
        found = bad.agg(F.count("*").alias("n"), F.min("file_name").alias("first")).first()
        if found["n"]:
            raise ValueError(f"{found['n']} listing files failed validation, the first is {found['first']}")
        if settings.max_tickers is None:
            listing = conform_listing(lines, settings.columns)
        else:
            listing = cap_universe(lines, settings.max_tickers, settings.columns)
        listing.write.mode("errorifexists").parquet(f"{run_dir}/_listing")
        listing = spark.read.parquet(f"{run_dir}/_listing")
        record["tickers_loaded"] = listing.count()
        if settings.cache_enabled:
            if store is None:
                raise ValueError("the cache is enabled but no payload store was given")
            fetched = store.refresh(listing, provider, start)
            metrics = build_metrics(listing, scan_snapshot(store.newest_rows()), settings.sanitized)
        else:
            fetched = store_answers(provider, listing, f"{run_dir}/_answers")
            metrics = build_metrics_from_payloads(listing, fetched, settings.sanitized)
        metrics.write.mode("errorifexists").parquet(f"{run_dir}/_metrics")
        metrics = spark.read.parquet(f"{run_dir}/_metrics")

        outputs = record["output_files"]
        # The profile and the reports read stored tables and do not depend on
        # each other, so their Spark jobs are submitted from parallel threads.
        with ThreadPoolExecutor(max_workers=REPORT_THREADS) as pool:
            profile = pool.submit(lambda: write_csv_report(industry_profile(metrics), f"{run_dir}/profile"))

            stacked = ScreenRunner(metrics).run(spec_list)
            stacked.write.mode("errorifexists").parquet(f"{run_dir}/_selections")
            stacked = spark.read.parquet(f"{run_dir}/_selections")
            long = stacked.orderBy(*stacking_order()).select(*LONG_COLUMNS)

            labels = screen_labels(spec_list)
            per_screen = long.withColumn("screen", F.concat_ws("_", "strategy", "mode"))
            reports = [
                pool.submit(write_partitioned_reports, per_screen, f"{run_dir}/screens", "screen", labels),
                pool.submit(lambda: write_csv_report(distinct_tickers(long), f"{run_dir}/tickers")),
                pool.submit(write_csv_report, long, f"{run_dir}/selections_long"),
                pool.submit(lambda: write_csv_report(selections_wide(stacked, labels), f"{run_dir}/selections_wide")),
            ]
            profile.result()
            outputs.append(f"{run_dir}/profile")
            reports[0].result()
            outputs.extend(f"{run_dir}/screens/screen={lb}" for lb in labels)
            reports[1].result()
            outputs.append(f"{run_dir}/tickers")
            record["selected_rows"] = reports[2].result()
            outputs.append(f"{run_dir}/selections_long")
            reports[3].result()
            outputs.append(f"{run_dir}/selections_wide")
        record["status"] = "success"
    except Exception as exc:  # recorded in the audit row, then raised again
        failure = exc
        record["status"] = "error"
        record["error"] = {"type": type(exc).__name__, "message": str(exc)}
        record["selected_rows"] = 0
    end = dt.datetime.now(dt.timezone.utc)
    record["end_utc"] = end
    record["duration_seconds"] = _seconds(start, end)
    written = run_log.append(record)
    if failure is not None:
        raise failure
    return RunResult(run_id, run_dir, long, written, list(record["output_files"]), fetched)


def screen_listing_files(
    spark: SparkSession, folder: str, provider, work: str, columns: ListingColumns = DEFAULT_COLUMNS, pattern: str = "*"
) -> RunResult:
    """A first run without any configuration: the default screens over a folder of listing CSV files.

    Every listed ticker is looked up once.  Reports and a run log are written
    under ``work``; later runs on the same folder continue the log.
    """
    lines = read_listing_files(spark, folder, pattern)
    log = RunLog(spark, [], f"{work}/run_log")
    settings = RunSettings(cache_enabled=False, columns=columns)
    return screening_run(spark, lines, None, provider, f"{work}/runs", log, None, settings)
