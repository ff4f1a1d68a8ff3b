"""Every batch job against the brute-force model, on three table sets."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from peerscreen import jobs
from tests import model
from tests.compare import assert_same_rows

FOLDERS = ["small", "medium", "odd"]

LONG = ["ticker", "industry", "strategy", "mode", "rank", "metric_name", "metric_value", "industry_avg", "company_name", "listing_code"]
LISTING = ["file_name", "line_no", "ticker", "company_name", "listing_code", "industry"]
METRICS = LISTING + list(model.METRICS)


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def test_scan_listing_csv(spark, folder):
    expected = model.scan_listing(model.table(folder, "listing_lines"))
    cols = ["file_name", "line_no", "company_name", "listing_code", "industry"]
    assert_same_rows(jobs.scan_listing_csv(spark, folder).collect(), expected, cols)


def test_conform_listing(spark, folder):
    assert_same_rows(jobs.conform_listing(spark, folder).collect(), model.listing(folder), LISTING)


def test_cap_universe(spark, folder):
    records = sorted(model.scan_listing(model.table(folder, "listing_lines")), key=lambda r: (r["file_name"], r["line_no"]))
    expected = model.conform(records[: jobs.CAP_UNIVERSE_K])
    assert_same_rows(jobs.cap_universe(spark, folder).collect(), expected, LISTING)


def test_listing_file_check(spark, folder):
    lines = model.table(folder, "listing_lines")
    records = model.scan_listing(lines)
    per_file = defaultdict(list)
    for r in records:
        per_file[r["file_name"]].append(r)
    got = {r.file_name: r for r in jobs.listing_file_check(spark, folder).collect()}
    assert set(got) == {r["file_name"] for r in lines}
    for name, rs in per_file.items():
        assert got[name].records == len(rs)
        assert got[name].usable == sum(1 for r in rs if r["listing_code"] and r["listing_code"].strip())
        assert got[name].has_code == rs[0]["_has_code"]
        assert got[name].status == ("ok" if rs[0]["_has_code"] else "error")


def test_repeated_listing_tickers(spark, folder):
    rows = model.listing(folder)
    by = defaultdict(list)
    for r in rows:
        by[r["ticker"]].append(r)
    expected = [
        {
            "ticker": t,
            "rows": len(rs),
            "industries": len({r["industry"] for r in rs if r["industry"] is not None}),
            "files": len({r["file_name"] for r in rs}),
        }
        for t, rs in by.items()
        if len(rs) >= 2
    ]
    assert_same_rows(jobs.repeated_listing_tickers(spark, folder).collect(), expected, ["ticker", "rows", "industries", "files"])


def test_scan_snapshot(spark, folder):
    expected = list(model.snapshot(model.table(folder, "payload_cache")).values())
    assert_same_rows(jobs.scan_snapshot(spark, folder).collect(), expected, ["ticker", "info_json", "fetched_at", "valid"])


def _problem(text):
    if text is None:
        return "null"
    try:
        obj = json.loads(text)
    except ValueError:
        return "unparseable"
    return None if isinstance(obj, dict) else "not_object"


def test_corrupt_payloads(spark, folder):
    expected = [
        {**r, "reason": _problem(r["info_json"])}
        for r in model.table(folder, "payload_cache")
        if _problem(r["info_json"]) is not None
    ]
    assert_same_rows(jobs.corrupt_payloads(spark, folder).collect(), expected, ["ticker", "fetched_at", "info_json", "reason"])


def test_hits_and_misses_split_listed_tickers(spark, folder):
    listed = {r["ticker"] for r in model.listing(folder)}
    stored = {r["ticker"] for r in model.table(folder, "payload_cache")}
    misses = {r.ticker for r in jobs.snapshot_misses(spark, folder).collect()}
    hits = jobs.snapshot_hits(spark, folder).collect()
    assert misses == listed - stored
    assert {r.ticker for r in hits} == listed & stored
    snap = model.snapshot(model.table(folder, "payload_cache"))
    assert_same_rows(hits, [snap[t] for t in listed & stored], ["ticker", "fetched_at", "valid"])


def test_fetch_payloads(spark, folder):
    listed = {r["ticker"] for r in model.listing(folder)}
    stored = {r["ticker"] for r in model.table(folder, "payload_cache")}
    latest = {}
    for r in model.table(folder, "provider_responses"):
        key = (r["requested_at"], r["request_id"])
        if r["ticker"] not in latest or key > latest[r["ticker"]][0]:
            latest[r["ticker"]] = (key, r)
    expected = []
    for t in listed - stored:
        r = latest.get(t, (None, None))[1]
        ok = r is not None and r["error"] is None and model.parse_object(r["body"]) is not None
        expected.append({"ticker": t, "info_json": r["body"] if ok else "{}", "failed": not ok})
    assert_same_rows(jobs.fetch_payloads(spark, folder).collect(), expected, ["ticker", "info_json", "failed"])


def test_failed_lookups(spark, folder):
    snap = model.snapshot(model.table(folder, "payload_cache"))
    listed = {r["ticker"] for r in model.listing(folder)}
    expected = []
    for s in snap.values():
        reason = _problem(s["info_json"]) or ("empty" if json.loads(s["info_json"]) == {} else None)
        if reason:
            expected.append({"ticker": s["ticker"], "fetched_at": s["fetched_at"], "reason": reason, "listed": s["ticker"] in listed})
    assert_same_rows(jobs.failed_lookups(spark, folder).collect(), expected, ["ticker", "fetched_at", "reason", "listed"])


def test_unlisted_snapshot_tickers(spark, folder):
    listed = {r["ticker"] for r in model.listing(folder)}
    by = defaultdict(list)
    for r in model.table(folder, "payload_cache"):
        by[r["ticker"]].append(r)
    expected = [
        {
            "ticker": t,
            "rows": len(rs),
            "last_fetched_at": max((r["fetched_at"] for r in rs if r["fetched_at"] is not None), default=None),
        }
        for t, rs in by.items()
        if t not in listed
    ]
    assert_same_rows(jobs.unlisted_snapshot_tickers(spark, folder).collect(), expected, ["ticker", "rows", "last_fetched_at"])


def test_payload_key_coverage(spark, folder):
    snap = [s for s in model.snapshot(model.table(folder, "payload_cache")).values() if s["valid"]]
    payloads = [json.loads(s["info_json"]) for s in snap]
    keys = [k for ks in model.KEYS.values() for k in ks]
    expected = []
    for k in keys:
        present = [p[k] for p in payloads if k in p and p[k] is not None]
        numeric = sum(1 for v in present if model.to_number(v) is not None)
        expected.append({"key": k, "payloads": len(payloads), "present": len(present), "numeric": numeric, "blocked": len(present) - numeric})
    assert_same_rows(jobs.payload_key_coverage(spark, folder).collect(), expected, ["key", "payloads", "present", "numeric", "blocked"])


def test_sanitize_payloads(spark, folder):
    got = Counter()
    for r in jobs.sanitize_payloads(spark, folder).collect():
        got[(r.ticker, r.fetched_at, json.dumps(json.loads(r.info_json), sort_keys=True))] += 1
    want = Counter()
    for r in model.table(folder, "payload_cache"):
        obj = model.parse_object(r["info_json"])
        cleaned = model.clean(obj) if obj is not None else {}
        ts = r["fetched_at"].replace(tzinfo=None) if r["fetched_at"] is not None else None
        want[(r["ticker"], ts, json.dumps(cleaned, sort_keys=True))] += 1
    assert got == want


def test_attach_payloads(spark, folder):
    snap = model.snapshot(model.table(folder, "payload_cache"))
    expected = [
        {
            "file_name": r["file_name"],
            "line_no": r["line_no"],
            "ticker": r["ticker"],
            "stored": r["ticker"] in snap,
            "info_json": snap[r["ticker"]]["info_json"] if r["ticker"] in snap and snap[r["ticker"]]["valid"] else None,
        }
        for r in model.listing(folder)
    ]
    assert_same_rows(jobs.attach_payloads(spark, folder).collect(), expected, ["file_name", "line_no", "ticker", "stored", "info_json"])


@pytest.mark.parametrize("sanitized", [False, True])
def test_build_metrics(spark, folder, sanitized):
    job = jobs.build_metrics_sanitized if sanitized else jobs.build_metrics
    assert_same_rows(job(spark, folder).collect(), model.metrics(folder, sanitized), METRICS)


def test_sanitize_effect(spark, folder):
    raw = {(r["file_name"], r["line_no"]): r for r in model.metrics(folder)}
    clean = {(r["file_name"], r["line_no"]): r for r in model.metrics(folder, True)}
    expected = [
        {"file_name": k[0], "line_no": k[1], "ticker": raw[k]["ticker"], "metric": m, "raw_value": raw[k][m], "sanitized_value": clean[k][m]}
        for k in raw
        for m in model.METRICS
        if raw[k][m] != clean[k][m]
    ]
    cols = ["file_name", "line_no", "ticker", "metric", "raw_value", "sanitized_value"]
    assert_same_rows(jobs.sanitize_effect(spark, folder).collect(), expected, cols)


def _profile_cols():
    return ["industry"] + [f"{s}_{m}" for m in model.METRICS for s in ("avg", "median", "n")]


def test_industry_profile(spark, folder):
    got = jobs.industry_profile(spark, folder).collect()
    assert_same_rows(got, model.profile(model.metrics(folder)), _profile_cols())
    names = [r.industry for r in got]
    assert names == sorted([n for n in names if n is not None]) + [None] * names.count(None)


def test_industry_profile_approx(spark, folder):
    rows = model.metrics(folder)
    exact = {r["industry"]: r for r in model.profile(rows)}
    got = jobs.industry_profile_approx(spark, folder).collect()
    assert {r.industry for r in got} == set(exact)
    for r in got:
        for m in model.METRICS:
            vals = sorted(x[m] for x in rows if x["industry"] == r.industry and x[m] is not None)
            assert getattr(r, f"n_{m}") == len(vals)
            med = getattr(r, f"median_{m}")
            if not vals:
                assert med is None
                continue
            positions = [i + 1 for i, v in enumerate(vals) if v == med]
            target = (len(vals) + 1) / 2
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * len(vals) + 1


def test_industry_mean_and_relative(spark, folder):
    rows = model.metrics(folder)
    avgs = model.industry_avgs(rows, "pe")
    got = jobs.industry_mean(spark, folder).collect()
    assert_same_rows(got, [{"industry": k, "avg_pe": v} for k, v in avgs.items()], ["industry", "avg_pe"])
    assert [r.avg_pe for r in got] == sorted(r.avg_pe for r in got)
    rel_cols = ["file_name", "line_no", "ticker", "industry", "pe", "avg_pe", "pe_relative"]
    assert_same_rows(jobs.relative_to_industry(spark, folder).collect(), model.relative(rows), rel_cols)


SCREEN_JOBS = [
    ("low_pe_absolute", "overall", 50),
    ("low_pe_absolute", "per_industry", 2),
    ("high_market_cap", "overall", 50),
    ("high_market_cap", "per_industry", 2),
    ("high_eps", "overall", 50),
    ("high_eps", "per_industry", 2),
    ("high_dividend_yield", "overall", 50),
    ("high_dividend_yield", "per_industry", 2),
    ("low_pe_relative_industry", "overall", 50),
    ("low_pe_relative_industry", "per_industry", 2),
    ("low_price_to_book", "overall", 25),
    ("low_price_to_book", "per_industry", 2),
]


@pytest.mark.parametrize("name,mode,limit", SCREEN_JOBS)
def test_screen_modes(spark, small, odd, name, mode, limit):
    for folder in (small, odd):
        got = getattr(jobs, f"{name}_{mode}")(spark, folder).collect()
        assert_same_rows(got, model.screen(model.metrics(folder), name, mode, limit), LONG)


def test_run_screens_and_reports(spark, folder):
    long = model.run_screens(folder)
    got = jobs.run_screens(spark, folder).collect()
    assert_same_rows(got, long, LONG, ordered=True)
    tickers = sorted({r["ticker"] for r in long})
    assert [r.ticker for r in jobs.distinct_tickers(spark, folder).collect()] == tickers
    wide = model.selections_wide(folder)
    got_wide = jobs.selections_wide(spark, folder)
    labels = model.labels(folder)
    cols = ["ticker", "industry"] + [f"{lb}_rank" for lb in labels] + [f"{lb}_value" for lb in labels] + ["selected_in"]
    assert got_wide.columns == cols
    assert_same_rows(got_wide.collect(), wide, cols, ordered=True)
    counts = jobs.run_counts(spark, folder).collect()[0]
    listing = model.listing(folder)
    assert (counts.tickers_loaded, counts.distinct_tickers, counts.selected_rows, counts.selected_tickers) == (
        len(listing),
        len({r["ticker"] for r in listing}),
        len(long),
        len(tickers),
    )


def test_selection_counts_and_multi_screen(spark, small):
    long = model.run_screens(small)
    got = {(r.strategy, r.mode): (r.rows, r.tickers) for r in jobs.selection_counts(spark, small).collect()}
    assert len(got) == len(model.labels(small))
    for (s, m), (rows, tickers) in got.items():
        sel = [r for r in long if r["strategy"] == s and r["mode"] == m]
        assert (rows, tickers) == (len(sel), len({r["ticker"] for r in sel}))
    assert sum(v[0] for v in got.values()) == len(long)
    wide = model.selections_wide(small)
    labels = model.labels(small)
    expected = []
    for w in wide:
        n = sum(1 for lb in labels if w[f"{lb}_rank"] is not None)
        if n >= 2:
            expected.append({"ticker": w["ticker"], "industry": w["industry"], "screens": n, "selected_in": w["selected_in"]})
    expected.sort(key=lambda w: (-w["screens"], w["ticker"]))
    got_multi = jobs.multi_screen_tickers(spark, small).collect()
    assert_same_rows(got_multi, expected, ["ticker", "industry", "screens", "selected_in"], ordered=True)


def test_screen_eligibility(spark, small):
    rows = model.metrics(small)
    expected = []
    for s in model.specs(small):
        _, _, keep, _ = model.SCREENS[s["name"]]
        counts = Counter(r["industry"] for r in rows if keep(r))
        expected += [{"strategy": s["name"], "industry": k, "eligible": v} for k, v in counts.items() if v > 0]
    assert_same_rows(jobs.screen_eligibility(spark, small).collect(), expected, ["strategy", "industry", "eligible"])


def test_screen_specs_check(spark, small):
    got = jobs.screen_specs_check(spark, small).collect()
    specs = model.specs(small)
    assert len(got) == len(specs)
    for r in got:
        assert r.known == (r.name in model.SCREENS)
        assert r.status == ("ok" if r.known and not r.repeated else "error")


def test_lookup_error_summary(spark, folder):
    by = defaultdict(list)
    for r in model.table(folder, "provider_responses"):
        if r["error"] is not None:
            by[r["error"]].append(r)
    expected = [
        {"error": e, "requests": len(rs), "tickers": len({r["ticker"] for r in rs}), "last_requested_at": max(r["requested_at"] for r in rs)}
        for e, rs in by.items()
    ]
    expected.sort(key=lambda r: (-r["requests"], r["error"]))
    cols = ["error", "requests", "tickers", "last_requested_at"]
    assert_same_rows(jobs.lookup_error_summary(spark, folder).collect(), expected, cols, ordered=True)


def test_run_history_summary(spark, folder):
    by = defaultdict(list)
    for r in model.table(folder, "run_log"):
        by[r["status"]].append(r)
    expected = [
        {
            "status": s,
            "runs": len(rs),
            "last_start_utc": max(r["start_utc"] for r in rs),
            "avg_duration_seconds": sum(r["duration_seconds"] for r in rs) / len(rs),
            "total_selected_rows": sum(r["selected_rows"] for r in rs),
            "error_types": len({r["error"]["type"] for r in rs if r["error"] and r["error"]["type"] is not None}),
        }
        for s, rs in by.items()
    ]
    cols = ["status", "runs", "last_start_utc", "avg_duration_seconds", "total_selected_rows", "error_types"]
    assert_same_rows(jobs.run_history_summary(spark, folder).collect(), expected, cols)


def test_sanitize_effect_reads_each_payload_once(spark, small):
    plan = jobs.sanitize_effect(spark, small)._jdf.queryExecution().toString()
    assert "from_json" not in plan and "both-readings" in plan
