"""One job per function, each taking ``(spark, folder)``.

``folder`` holds the input tables as Parquet: ``listing_lines``,
``payload_cache``, ``provider_responses``, ``screen_specs`` and ``run_log``.
Jobs never write there.  Jobs with side effects (cache appends, reports,
audit rows) write under a fresh folder in ``spark.checkpoint.dir`` and
return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscreen.operators import groups, history, metrics, peers, reports
from peerscreen.plans import backfill, gaps, runs_summary, screens, upkeep
from peerscreen.plans.run import PayloadStore, RunLog, RunSettings
from peerscreen.plans.run import screening_run as _screening_run
from peerscreen.session import materialize, new_work_folder, read_table
from peerscreen.sources import listing, provider, sinks, snapshot

# Limit of the universe cap job: the first k listing records.
CAP_UNIVERSE_K = 500
# The capped listing in SQL over listing_lines, for cross-checking in another engine.
CAP_UNIVERSE_SQL = listing.capped_listing_sql(CAP_UNIVERSE_K)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_lines")


def _cache(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "payload_cache")


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "provider_responses")


def _specs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "screen_specs")


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return listing.conform_listing(_lines(spark, folder))


def _metrics(spark: SparkSession, folder: str, sanitized: bool = False) -> DataFrame:
    cache = _cache(spark, folder)
    return metrics.build_metrics(_listing(spark, folder), snapshot.scan_snapshot(cache), sanitized)


def _stored_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The metrics table written once to the work folder, for jobs that read it more than once.

    Industry statistics, broadcast size checks and rankings then scan five
    stored columns instead of re-parsing every payload, and a lost executor
    recomputes nothing upstream of the table.
    """
    return materialize(_metrics(spark, folder), "metrics")


# Listing files


def scan_listing_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Raw listing rows parsed from every file's lines after its header."""
    return listing.scan_listing_csv(_lines(spark, folder))


def listing_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file validation: header, code and industry columns, record counts, status."""
    return listing.listing_file_check(_lines(spark, folder))


def conform_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The canonical listing with provider tickers."""
    return _listing(spark, folder)


def cap_universe(spark: SparkSession, folder: str) -> DataFrame:
    """The canonical rows among the first 500 listing records in file order."""
    return listing.cap_universe(_lines(spark, folder), CAP_UNIVERSE_K)


def repeated_listing_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers listed on more than one row, with their industry and file counts."""
    return listing.repeated_listing_tickers(_listing(spark, folder))


def industry_completion(spark: SparkSession, folder: str) -> DataFrame:
    """The listing with missing industries filled in from the companies' sectors."""
    return peers.complete_industries(_listing(spark, folder), snapshot.scan_snapshot(_cache(spark, folder)))


# Payload cache


def scan_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The current payload per ticker with its validity."""
    return snapshot.scan_snapshot(_cache(spark, folder))


def corrupt_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Cache rows with missing or unreadable payloads, written to a quarantine table."""
    path = new_work_folder(spark, "quarantine")
    snapshot.corrupt_payloads(_cache(spark, folder)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def snapshot_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Listed tickers the cache has never stored."""
    return snapshot.snapshot_misses(_listing(spark, folder), _cache(spark, folder))


def snapshot_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Listed tickers the cache holds, with their current payload's time and validity."""
    return snapshot.snapshot_hits(_listing(spark, folder), _cache(spark, folder))


def failed_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers whose current stored payload is unusable."""
    return snapshot.failed_lookups(_cache(spark, folder), _listing(spark, folder))


def payload_age(spark: SparkSession, folder: str) -> DataFrame:
    """How old each listed ticker's stored payload is, to plan which to fetch again."""
    return snapshot.payload_age(_listing(spark, folder), _cache(spark, folder))


def unlisted_snapshot_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Cached tickers no listing row carries."""
    return snapshot.unlisted_snapshot_tickers(_cache(spark, folder), _listing(spark, folder))


def payload_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Presence and numeric share of each metric key in current payloads."""
    return snapshot.payload_key_coverage(_cache(spark, folder))


def sanitize_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Every cache row with its payload cleaned of non-finite values at every depth."""
    return snapshot.sanitize_payloads(_cache(spark, folder))


# Provider


def fetch_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads for the tickers the cache lacks, from the recorded provider answers."""
    misses = snapshot.snapshot_misses(_listing(spark, folder), _cache(spark, folder))
    return provider.StoredAnswers(_responses(spark, folder)).answers(misses)


def upsert_snapshot(spark: SparkSession, folder: str, kept: str | None = None) -> DataFrame:
    """Append fetched payloads for unstored listed tickers to a cache store; return the new rows.

    ``kept`` names a folder whose store goes on from run to run; a second run
    on it looks nothing up.  Without it, the store starts anew.
    """
    store, now = _upkeep(spark, folder, kept), dt.datetime.now(dt.timezone.utc)
    answers = provider.StoredAnswers(_responses(spark, folder))
    return store.refresh(_listing(spark, folder), answers, now)


def _upkeep(spark: SparkSession, folder: str, kept: str | None) -> PayloadStore:
    """The store to maintain, which starts from the folder's cache."""
    return PayloadStore(spark, [_cache(spark, folder)], f"{kept or new_work_folder(spark, 'kept')}/payload_store")


def refresh_payload_cache(spark: SparkSession, folder: str, kept: str | None = None) -> DataFrame:
    """Fetch failed and outdated payloads again; returns the new cache, one row per ticker, with what was done."""
    answers, now = provider.StoredAnswers(_responses(spark, folder)), dt.datetime.now(dt.timezone.utc)
    return upkeep.refresh_payload_cache(_upkeep(spark, folder, kept), _listing(spark, folder), answers, now)


def thin_payload_history(spark: SparkSession, folder: str, kept: str | None = None) -> DataFrame:
    """Keep only each ticker's last payload per month in the cache; returns the new cache."""
    return upkeep.thin_payload_history(_upkeep(spark, folder, kept))


def lookup_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Provider failures grouped by message."""
    return provider.lookup_error_summary(_responses(spark, folder))


# Metrics


def attach_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing row with its ticker's current payload."""
    return metrics.attach_payloads(_listing(spark, folder), snapshot.scan_snapshot(_cache(spark, folder)))


def build_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The metrics table from unsanitized payloads (what a first run sees)."""
    return _metrics(spark, folder)


def build_metrics_sanitized(spark: SparkSession, folder: str) -> DataFrame:
    """The metrics table from sanitized payloads (what a run from the stored cache sees)."""
    return _metrics(spark, folder, sanitized=True)


def sanitize_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Metric values that change when payloads are sanitized."""
    return metrics.sanitize_effect(_listing(spark, folder), snapshot.scan_snapshot(_cache(spark, folder)))


def metrics_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticker's metrics over time, one row per period without change."""
    return history.metrics_history(_cache(spark, folder))


def pe_against_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's P/E beside its own past, to tell a stock that became cheap from one that always was."""
    return history.pe_against_history(_listing(spark, folder), _cache(spark, folder))


# Industry statistics


def industry_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, exact median and count of every metric per industry; also written as a CSV report."""
    profile = groups.industry_profile(_stored_metrics(spark, folder))
    path = new_work_folder(spark, "profile")
    sinks.write_csv_report(profile, path)
    return spark.read.schema(profile.schema).options(**sinks.CSV_READ_OPTIONS).csv(path).orderBy(
        F.asc_nulls_last("industry")
    )


def industry_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The industry profile with approximate medians."""
    return groups.industry_profile_approx(_stored_metrics(spark, folder))


def industry_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean P/E per industry, cheapest first."""
    return groups.industry_mean(_metrics(spark, folder))


def relative_to_industry(spark: SparkSession, folder: str) -> DataFrame:
    """P/E of each company over its industry's mean P/E."""
    return groups.relative_to_industry(_stored_metrics(spark, folder))


def industry_metric_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Metric values far above the usual range of their industry."""
    return groups.industry_metric_outliers(_stored_metrics(spark, folder))


def industry_standing(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's place among its industry peers on all metrics."""
    return groups.industry_standing(_metrics(spark, folder))


def peer_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's P/E against the ten companies of its industry closest to it in size."""
    return peers.peer_valuation(_metrics(spark, folder))


# Screens


def _screen(name: str, mode: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        screen = screens.SCREENS[name]
        limit = screen.top_overall if mode == screens.OVERALL else screen.top_per_industry
        return screens.screen_mode(_stored_metrics(spark, folder), name, mode, limit)

    job.__name__ = f"{name}_{mode}"
    job.__doc__ = f"Screen {name} in {mode} mode with the screen's own limit."
    return job


low_pe_absolute_overall = _screen("low_pe_absolute", screens.OVERALL)
low_pe_absolute_per_industry = _screen("low_pe_absolute", screens.PER_INDUSTRY)
high_market_cap_overall = _screen("high_market_cap", screens.OVERALL)
high_market_cap_per_industry = _screen("high_market_cap", screens.PER_INDUSTRY)
high_eps_overall = _screen("high_eps", screens.OVERALL)
high_eps_per_industry = _screen("high_eps", screens.PER_INDUSTRY)
high_dividend_yield_overall = _screen("high_dividend_yield", screens.OVERALL)
high_dividend_yield_per_industry = _screen("high_dividend_yield", screens.PER_INDUSTRY)
low_pe_relative_industry_overall = _screen("low_pe_relative_industry", screens.OVERALL)
low_pe_relative_industry_per_industry = _screen("low_pe_relative_industry", screens.PER_INDUSTRY)
low_price_to_book_overall = _screen("low_price_to_book", screens.OVERALL)
low_price_to_book_per_industry = _screen("low_price_to_book", screens.PER_INDUSTRY)


def screen_specs_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validation of the configured screens."""
    return screens.screen_specs_check(_specs(spark, folder))


def _stacked(spark: SparkSession, folder: str) -> tuple[DataFrame, list[screens.ScreenSpec]]:
    specs = screens.load_specs(_specs(spark, folder))
    table = _stored_metrics(spark, folder)
    return materialize(screens.ScreenRunner(table).run(specs), "selections"), specs


def run_screens(spark: SparkSession, folder: str) -> DataFrame:
    """Every configured screen and mode stacked into the long report, also written as CSV."""
    stacked, _ = _stacked(spark, folder)
    long = stacked.orderBy(*screens.stacking_order()).select(*screens.LONG_COLUMNS)
    sinks.write_csv_report(long, new_work_folder(spark, "selections_long"))
    return long


def _backfilled(spark: SparkSession, folder: str) -> DataFrame:
    specs = screens.load_specs(_specs(spark, folder))
    known = materialize(history.metrics_by_month(_listing(spark, folder), _cache(spark, folder)), "monthly-metrics")
    return materialize(backfill.screen_months(known, specs), "monthly-selections")


def screening_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Every configured screen as of the end of each month with a fetch."""
    return _backfilled(spark, folder).orderBy("month", *screens.stacking_order()).select("month", *screens.LONG_COLUMNS)


def selection_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Companies that entered or left a screen from one month to the next."""
    return backfill.selection_changes(_backfilled(spark, folder), history.fetch_months(_cache(spark, folder)))


def screen_returns(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's picks have done since, beside the whole listed market."""
    growth = history.growth_since(_listing(spark, folder), _cache(spark, folder))
    return backfill.screen_returns(_backfilled(spark, folder), growth)


def unscreened_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Listed companies that no configured screen could consider after a refresh of the cache, and why."""
    specs = screens.load_specs(_specs(spark, folder))
    store, listed = _upkeep(spark, folder, None), _listing(spark, folder)
    store.refresh(listed, provider.StoredAnswers(_responses(spark, folder)), dt.datetime.now(dt.timezone.utc))
    cache = materialize(snapshot.scan_snapshot(store.newest_rows()).select(*snapshot.CACHE_COLUMNS), "current-payloads")
    table = materialize(metrics.build_metrics(listed, snapshot.scan_snapshot(cache)), "metrics")
    return gaps.unscreened_companies(table, cache, specs)


def screen_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    """Rows passing each configured screen's filter, per industry."""
    specs = screens.load_specs(_specs(spark, folder))
    return screens.screen_eligibility(_metrics(spark, folder), specs)


def selection_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and tickers picked by each screen mode that ran."""
    stacked, specs = _stacked(spark, folder)
    return reports.selection_counts(stacked, specs)


def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows and tickers loaded, selection rows and tickers picked."""
    stacked, _ = _stacked(spark, folder)
    return reports.run_counts(_listing(spark, folder), stacked)


def distinct_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """The ticker list report, also written as CSV."""
    stacked, _ = _stacked(spark, folder)
    tickers = reports.distinct_tickers(stacked)
    path = new_work_folder(spark, "tickers")
    sinks.write_csv_report(tickers, path)
    return spark.read.schema(tickers.schema).options(**sinks.CSV_READ_OPTIONS).csv(path).orderBy("ticker")


def _wide(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    stacked, specs = _stacked(spark, folder)
    labels = screens.screen_labels(specs)
    return reports.selections_wide(stacked, labels), labels


def selections_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The wide report, also written as CSV."""
    wide, _ = _wide(spark, folder)
    path = new_work_folder(spark, "selections_wide")
    sinks.write_csv_report(wide, path)
    return spark.read.schema(wide.schema).options(**sinks.CSV_READ_OPTIONS).csv(path).orderBy("ticker")


def multi_screen_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers picked by two or more screen modes."""
    wide, labels = _wide(spark, folder)
    return reports.multi_screen_tickers(wide, labels)


# Sinks and runs


def sink_reports_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the profile, ticker, long and wide reports as CSV; one row per report."""
    specs = screens.load_specs(_specs(spark, folder))
    table = _stored_metrics(spark, folder)
    stacked = materialize(screens.ScreenRunner(table).run(specs), "selections")
    long = stacked.orderBy(*screens.stacking_order()).select(*screens.LONG_COLUMNS)
    root = new_work_folder(spark, "reports")
    outputs = {
        "profile": groups.industry_profile(table),
        "tickers": reports.distinct_tickers(stacked),
        "long": long,
        "wide": reports.selections_wide(stacked, screens.screen_labels(specs)),
    }
    rows = [
        (name, sinks.write_csv_report(df, f"{root}/{name}"), len(df.columns)) for name, df in outputs.items()
    ]
    return spark.createDataFrame(rows, "report string, rows bigint, columns int")


def sink_screens_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Write one long-format CSV report per screen mode; one row per report."""
    stacked, specs = _stacked(spark, folder)
    labels = screens.screen_labels(specs)
    long = stacked.select(*screens.LONG_COLUMNS).withColumn("screen", F.concat_ws("_", "strategy", "mode"))
    counts = sinks.write_partitioned_reports(long, new_work_folder(spark, "screens"), "screen", labels)
    return spark.createDataFrame(list(counts.items()), "screen string, rows bigint")


def _run(spark: SparkSession, folder: str, settings: RunSettings, kept: str | None = None):
    """One run; ``kept`` names a folder whose payload store and run log go on from run to run."""
    work = kept or new_work_folder(spark, "screening")
    store = PayloadStore(spark, [_cache(spark, folder)], f"{work}/payload_store") if settings.cache_enabled else None
    log = RunLog(spark, [read_table(spark, folder, "run_log")], f"{work}/run_log")
    return _screening_run(
        spark,
        _lines(spark, folder),
        _specs(spark, folder),
        provider.StoredAnswers(_responses(spark, folder)),
        f"{work}/runs",
        log,
        store,
        settings,
    )


def screening_run(spark: SparkSession, folder: str, kept: str | None = None) -> DataFrame:
    """A full run with the cache on; returns the long selections."""
    return _run(spark, folder, RunSettings(cache_enabled=True), kept).long


def screening_run_uncached(spark: SparkSession, folder: str, kept: str | None = None) -> DataFrame:
    """A full run with the cache off; returns the long selections."""
    return _run(spark, folder, RunSettings(cache_enabled=False), kept).long


def screening_run_from_cache(spark: SparkSession, folder: str, kept: str | None = None) -> DataFrame:
    """A full run reading sanitized payloads, as a rerun from the stored cache sees them."""
    return _run(spark, folder, RunSettings(cache_enabled=True, sanitized=True), kept).long


def run_audit(spark: SparkSession, folder: str, kept: str | None = None) -> DataFrame:
    """A full run with the cache on; returns the audit row it appended."""
    return _run(spark, folder, RunSettings(cache_enabled=True), kept).record


def run_history_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Past runs summarised by status."""
    return runs_summary.run_history_summary(read_table(spark, folder, "run_log"))


# Streaming


def _stream(spark: SparkSession, folder: str, lines: bool, payloads: bool, profile: bool = False):
    from peerscreen.streaming.incremental import IncrementalScreening

    work = new_work_folder(spark, "stream")
    keeper = IncrementalScreening(spark, f"{work}/state", keep_metrics=lines and payloads, keep_profile=profile)
    keeper.run(
        (folder, "listing_lines.parquet") if lines else None,
        (folder, "payload_cache.parquet") if payloads else None,
        f"{work}/checkpoint",
    )
    return keeper


def snapshot_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The current payload per ticker, kept up to date from a stream of cache rows."""
    return _stream(spark, folder, lines=False, payloads=True).current_snapshot()


def listing_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical listing rows kept up to date from a stream of listing lines."""
    keeper = _stream(spark, folder, lines=True, payloads=False)
    keeper.check_listing_files()
    return keeper.listing.current()


def metrics_stream_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The metrics table kept current from streams of listing lines and payloads."""
    keeper = _stream(spark, folder, lines=True, payloads=True)
    keeper.check_listing_files()
    return keeper.metrics.current()


def industry_profile_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The industry profile kept current from streams of listing lines and payloads."""
    keeper = _stream(spark, folder, lines=True, payloads=True, profile=True)
    keeper.check_listing_files()
    return keeper.profile.current().orderBy(F.asc_nulls_last("industry"))
