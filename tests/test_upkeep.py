"""Replacing the payload cache, lookups that survive failures, and runs from plain files."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from peerscreen import jobs
from peerscreen.plans.run import PayloadStore, RunLog, RunSettings, screen_listing_files, screening_run
from peerscreen.plans.series import run_series
from peerscreen.plans.upkeep import last_of_each_month, refresh_payload_cache
from peerscreen.session import new_work_folder, read_table
from peerscreen.sources.listing import ListingColumns, read_listing_files
from peerscreen.sources.provider import FunctionLookup, StoredAnswers, lookup_batches
from peerscreen.sources.snapshot import scan_snapshot
from tests import model
from tests.compare import assert_same_rows

CACHE = "ticker string, info_json string, fetched_at timestamp"
NOW = dt.datetime(2027, 1, 5)


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 12, 31) - dt.timedelta(days=n)


def listed(spark, *tickers):
    return spark.createDataFrame([(t,) for t in tickers], "ticker string")


# Made-up payloads in every state that a refresh has to tell apart.
STORED = [
    ("FRESH", '{"a": 1}', day(0)), ("FRESH", '{"a": 0}', day(5)), ("OLD", '{"a": 2}', day(200)), ("OLDER", '{"a": 3}', day(200)),
    ("EMPTY", "{}", day(1)), ("BROKEN", "{bad", day(1)), ("UNDATED", '{"a": 4}', None), ("UNLISTED", None, day(300)),
]
ANSWERS = {"OLD": '{"a": 20}', "OLDER": "{}", "EMPTY": '{"a": 5}', "NEW": '{"a": 6}', "FRESH": '{"never": "asked"}'}


def made_up_store(spark):
    return PayloadStore(spark, [spark.createDataFrame(STORED, CACHE)], new_work_folder(spark, "store"))


def test_refresh_never_loses_a_usable_payload(spark):
    store = made_up_store(spark)
    answers = [(i, t, NOW, body, None) for i, (t, body) in enumerate(ANSWERS.items())]
    provider = StoredAnswers(spark.createDataFrame(answers, "request_id long, ticker string, requested_at timestamp, body string, error string"))
    tickers = listed(spark, "FRESH", "OLD", "OLDER", "EMPTY", "BROKEN", "UNDATED", "NEW", "UNKNOWN", "OLD")
    got = {r.ticker: (r.info_json, r.fetched_at, r.outcome) for r in refresh_payload_cache(store, tickers, provider, NOW).collect()}
    assert got == {
        "FRESH": ('{"a": 1}', day(0), "kept"), "OLD": ('{"a": 20}', NOW, "refreshed"), "OLDER": ('{"a": 3}', day(200), "failed"),
        "EMPTY": ('{"a": 5}', NOW, "refreshed"), "BROKEN": ("{}", NOW, "failed"), "UNDATED": ('{"a": 4}', None, "failed"),
        "NEW": ('{"a": 6}', NOW, "refreshed"), "UNKNOWN": ("{}", NOW, "failed"), "UNLISTED": (None, day(300), "kept"),
    }
    assert {tuple(r) for r in store.rows().collect()} == {(t, text, time) for t, (text, time, _) in got.items()}
    # The replaced cache goes on taking new fetches.
    added = store.refresh(listed(spark, "LATER", "NEW"), provider, NOW)
    assert [r.ticker for r in added.collect()] == ["LATER"]
    assert PayloadStore(spark, [], store.append_path).rows().count() == len(got) + 1


def test_a_stopped_replacement_leaves_the_old_cache(spark):
    store = made_up_store(spark)
    before = sorted(map(str, store.rows().collect()))
    half = store.rows().withColumn("info_json", F.when(F.col("ticker") == "OLD", F.raise_error(F.lit("stopped"))).otherwise(F.col("info_json")))
    with pytest.raises(Exception, match="stopped"):
        store.replace(half)
    assert sorted(map(str, store.rows().collect())) == before
    # Complete, but the stop came before the commit.
    version = store.versions.write(store.rows().limit(1))
    assert sorted(map(str, store.rows().collect())) == before
    store._open(version)
    store.versions.commit(version)
    assert store.rows().count() == 1


def test_a_compacted_store_answers_like_its_history(spark, monkeypatch):
    monkeypatch.setattr("peerscreen.plans.run.COMPACT_AFTER", 2)
    store = made_up_store(spark)
    provider = FunctionLookup(lambda t: {"name": t}, concurrency=2, batch_size=10)

    def check():
        assert scan_snapshot(store.newest_rows()).exceptAll(scan_snapshot(store.rows())).count() == 0
        assert store.newest_rows().select("ticker").distinct().count() == store.rows().select("ticker").distinct().count()

    read = []
    for run in range(5):
        assert store.refresh(listed(spark, "FRESH", "OLD", f"NEW{run}"), provider, NOW).count() == 1
        check()
        read.append(len(store.newest_rows().where("ticker is not null").collect()))
    # Few rows beyond one for each ticker are read, however many runs came before.
    tickers = store.rows().select("ticker").distinct().count()
    assert read[-1] == tickers < store.rows().count()
    # A stop before the commit changes nothing, and a replaced cache starts without a snapshot.
    store._compacted().write(store.rows().limit(1))
    check()
    store.replace(store.rows().where("ticker <> 'OLD'"))
    check()
    assert store.refresh(listed(spark, "OLD"), provider, NOW).count() == 1


def test_thinned_history_keeps_current_and_month_end_payloads(spark, odd):
    cache = read_table(spark, odd, "payload_cache")
    thin = last_of_each_month(cache)
    rows = {}
    for r in model.table(odd, "payload_cache"):
        time, text = r["fetched_at"] and r["fetched_at"].replace(tzinfo=None), r["info_json"]
        key = r["ticker"], time and (time.year, time.month)
        rank = (time is not None, time, text is not None, text or "")
        rows[key] = max(rows.get(key, rank), rank)
    expected = Counter((ticker, text if known else None, time) for (ticker, _), (_, time, known, text) in rows.items())
    assert Counter((r.ticker, r.info_json, r.fetched_at) for r in thin.collect()) == expected
    assert last_of_each_month(thin).exceptAll(thin).count() == 0
    assert scan_snapshot(thin).exceptAll(scan_snapshot(cache)).count() == 0


def test_a_failed_task_repeats_at_most_one_batch(spark):
    calls = new_work_folder(spark, "calls")
    os.makedirs(calls)

    def lookup(ticker):
        with open(os.path.join(calls, ticker), "a") as file:
            file.write("x")
        if ticker == "T077" and os.path.getsize(os.path.join(calls, ticker)) == 1:
            os._exit(1)  # the worker is lost in the middle of a batch
        return {"price": 1}

    tickers = listed(spark, *[f"T{i:03}" for i in range(100)])
    provider = FunctionLookup(lookup, concurrency=3, batch_size=10)
    assert max(b.count() for b in lookup_batches(provider, tickers)) <= 10
    store = PayloadStore(spark, [], new_work_folder(spark, "store"))
    with pytest.raises(Exception):
        store.refresh(tickers, provider, NOW)
    stored = store.rows().count()
    store.refresh(tickers, provider, NOW)
    assert store.rows().count() == 100 and stored < 100
    repeated = [t for t in os.listdir(calls) if os.path.getsize(os.path.join(calls, t)) > 1]
    assert "T077" in repeated and len(repeated) <= 10


def test_lines_of_plain_files_keep_their_numbers(spark):
    folder = new_work_folder(spark, "plain")
    os.makedirs(folder)
    # Made-up files: one read in many parts, others with odd names, line ends and a byte order mark.
    files = {"long.csv": [f"line {i}" for i in range(3000)], "a b+c%20é.csv": ["first", "", "last"], "skipped.txt": ["x"]}
    for name, lines in files.items():
        end = "\n" if name == "long.csv" else "\r\n"
        with open(os.path.join(folder, name), "w", encoding="utf-8-sig" if end == "\r\n" else "utf-8", newline="") as file:
            file.write(end.join(lines) + end)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = sorted((r.file_name, r.line_no, r.line) for r in read_listing_files(spark, folder, "*.csv").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == sorted((n, i, line) for n, lines in files.items() if n.endswith(".csv") for i, line in enumerate(lines, 1))


def test_first_run_from_plain_files(spark):
    work = new_work_folder(spark, "first")
    os.makedirs(f"{work}/listing")
    # Made-up companies with P/E ratios 1 to 6.
    with open(f"{work}/listing/all.csv", "w") as file:
        file.write("As of today\nCompany,Symbol,Branch\n" + "".join(f"C{i} LTD,C{i},Banks\n" for i in range(1, 7)))
    provider = FunctionLookup(lambda t: {"trailingPE": int(t[1])}, concurrency=2, batch_size=4)
    columns = ListingColumns(name="Company", code="Symbol", industry="Branch")
    result = screen_listing_files(spark, f"{work}/listing", provider, work, columns)
    rows = result.long.where("strategy = 'low_pe_absolute'").collect()
    assert [(r.mode, r["rank"], r.ticker) for r in rows if r.mode == "per_industry"] == [("per_industry", 1, "C1.AX"), ("per_industry", 2, "C2.AX")]
    assert len(rows) == 8 and result.fetched.count() == 6
    assert len(result.record.first().strategies) == 5

    # Without the right column name the run fails before any lookup, and is recorded.
    def never(ticker):
        raise AssertionError("looked up")

    with pytest.raises(ValueError, match="all.csv"):
        screen_listing_files(spark, f"{work}/listing", FunctionLookup(never), work, ListingColumns(name="Company"))
    log = RunLog(spark, [], f"{work}/run_log").rows()
    assert sorted(r.status for r in log.collect()) == ["error", "success"]


def test_runs_in_a_row_look_nothing_up_twice(spark, small):
    lines, specs = read_table(spark, small, "listing_lines"), read_table(spark, small, "screen_specs")
    answers = StoredAnswers(read_table(spark, small, "provider_responses"))
    first = lines.where(F.col("file_name") < lines.agg(F.max("file_name")).first()[0])
    runs = run_series(spark, [first, lines, lines], specs, answers, new_work_folder(spark, "series")).collect()
    listed_tickers = [{r["ticker"] for r in model.listing(small)}]
    assert runs[0].hits == 0 and runs[0].lookups == runs[1].hits == runs[0].cached_tickers
    assert runs[1].hits + runs[1].lookups == runs[2].hits == runs[2].cached_tickers == len(listed_tickers[0])
    assert runs[2].lookups == 0 and runs[2].selected_rows == runs[1].selected_rows


def test_capped_run_loads_only_the_first_records(spark, small):
    work = new_work_folder(spark, "capped")
    answers = StoredAnswers(read_table(spark, small, "provider_responses"))
    log = RunLog(spark, [], f"{work}/log")
    result = screening_run(
        spark, read_table(spark, small, "listing_lines"), read_table(spark, small, "screen_specs"), answers, f"{work}/runs", log, None,
        RunSettings(cache_enabled=False, max_tickers=20),
    )
    record = result.record.first()
    assert record.max_tickers == 20 and 0 < record.tickers_loaded <= 20
    assert result.fetched.count() <= record.tickers_loaded


def test_upkeep_jobs(spark, small):
    refreshed = jobs.refresh_payload_cache(spark, small)
    assert refreshed.count() == refreshed.select("ticker").distinct().count()
    expected = {r["ticker"] for r in model.table(small, "payload_cache")} | {r["ticker"] for r in model.listing(small)}
    assert {r.ticker for r in refreshed.collect()} == expected
    assert_same_rows(
        scan_snapshot(jobs.thin_payload_history(spark, small)).collect(),
        list(model.snapshot(model.table(small, "payload_cache")).values()), ["ticker", "info_json", "fetched_at", "valid"],
    )
