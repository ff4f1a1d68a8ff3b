"""Valuations beside peers and the past, completed industries, and companies no screen saw, against brute force."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import Counter, defaultdict

import pytest

from peerscreen import jobs
from peerscreen.operators import peers
from tests import model
from tests.compare import assert_same_rows
from tests.test_history import cache_rows, monthly_screens


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def closest_peers(companies, k=10):
    rows = []
    for (ticker, industry), (pe, size) in companies.items():
        others = [
            (max(size, s) / min(size, s), t, p) for (t, i), (p, s) in companies.items() if i == industry and t != ticker
        ]
        near = [p for _, _, p in sorted(others)[:k]]
        middle = statistics.median(near) if near else None
        rows.append({
            "ticker": ticker, "industry": industry, "pe": pe, "market_cap": size, "peers": len(near), "peer_pe": middle,
            "pe_to_peers": pe / middle if near else None,
        })
    return rows


VALUATION = ["ticker", "industry", "pe", "market_cap", "peers", "peer_pe", "pe_to_peers"]


def test_peer_valuation(spark, folder):
    companies = {
        (r["ticker"], r["industry"]): (r["pe"], r["market_cap"])
        for r in model.metrics(folder)
        if r["pe"] is not None and r["industry"] is not None and r["market_cap"] is not None and r["market_cap"] > 0
    }
    assert_same_rows(jobs.peer_valuation(spark, folder).collect(), closest_peers(companies), VALUATION)


def test_peers_across_blocks_and_among_equal_sizes(spark, monkeypatch):
    monkeypatch.setattr(peers, "SIZES_PER_BLOCK", 4)
    # Made-up companies: 40 of one size, 30 of different ones, and one alone in its industry.
    companies = {(f"S{i:02}", "A"): (1.0 + i, 64.0) for i in range(40)}
    companies |= {(f"D{i:02}", "A"): (100.0 + i * 7 % 11, 2.0 ** (i / 2)) for i in range(30)}
    companies[("ALONE", "B")] = (5.0, 1.0)
    rows = [(t, i, pe, size) for (t, i), (pe, size) in companies.items()]
    rows += [rows[0], ("NO_PE", "A", None, 64.0), ("NO_SIZE", "A", 1.0, 0.0), ("NO_INDUSTRY", None, 1.0, 64.0)]
    metrics = spark.createDataFrame(rows, "ticker string, industry string, pe double, market_cap double")
    assert_same_rows(peers.peer_valuation(metrics, k=3).collect(), closest_peers(companies, 3), VALUATION)
    assert peers.peer_valuation(metrics.limit(0)).count() == 0


def known(text):
    return text if isinstance(text, str) and text.strip() and text not in ("Unknown", "Unclassified", "Pending") else None


def completed(listing, payloads):
    sectors = {t: known((model.parse_object(text) or {}).get("sector")) for t, text in payloads.items()}
    members = defaultdict(set)
    for r in listing:
        if known(r["industry"]) and sectors.get(r["ticker"]):
            members[sectors[r["ticker"]], r["industry"]].add(r["ticker"])
    usual = {}
    for (sector, industry), tickers in sorted(members.items(), key=lambda m: (-len(m[1]), m[0][1].encode())):
        usual.setdefault(sector, industry)
    rows = []
    for r in listing:
        own, other = known(r["industry"]), usual.get(sectors.get(r["ticker"]))
        rows.append({**r, "industry": own or other, "source": "listing" if own else "sector" if other else "none"})
    return rows


COMPLETED = ["file_name", "line_no", "ticker", "company_name", "listing_code", "industry", "source"]


def test_industry_completion(spark, folder):
    payloads = {t: s["info_json"] for t, s in model.snapshot(model.table(folder, "payload_cache")).items()}
    got = jobs.industry_completion(spark, folder).collect()
    assert_same_rows(got, completed(model.listing(folder), payloads), COMPLETED)


def test_only_text_names_a_sector(spark):
    # Made-up payloads whose sectors look alike as text but differ in type.
    payloads = {
        "A": '{"sector": "5"}', "B": '{"sector": 5}', "C": '{"sector": "true"}', "D": '{"sector": true}', "E": '{"sector": "[1]"}',
        "F": '{"sector": [1]}', "G": '{"sector": NaN}', "H": '{"sector": "NaN"}', "I": '{"sector": {"a": 1}}', "J": '{"sector": " "}',
        "K": '{"sector": "Pending"}', "L": None, "M": "{bad", "N": '{"sector": "-"}',
    }
    listing = [
        {"file_name": "f", "line_no": n, "ticker": t, "company_name": None, "listing_code": t, "industry": industry}
        for n, (t, industry) in enumerate([(t, i) for t in [*payloads, "Z"] for i in (f"Industry of {t}", "Unknown")])
    ]
    lines = spark.createDataFrame(listing, "file_name string, line_no long, ticker string, company_name string, listing_code string, industry string")
    stored = spark.createDataFrame(list(payloads.items()), "ticker string, info_json string")
    from peerscreen.functions.payloads import is_json_object

    got = peers.complete_industries(lines, stored.withColumn("valid", is_json_object(stored.info_json))).collect()
    assert_same_rows(got, completed(listing, payloads), COMPLETED)


def test_pe_against_history(spark, folder):
    listed = {r["ticker"] for r in model.listing(folder)}
    periods = defaultdict(list)
    for r in jobs.metrics_history(spark, folder).collect():
        if r.ticker in listed:
            periods[r.ticker].append((r.valid_from, r.valid_to, r.pe))
    expected = []
    for ticker, found in periods.items():
        now = next(pe for _, end, pe in found if end is None)
        past = [((b - a) / dt.timedelta(days=1), pe) for a, b, pe in found if a and b and pe is not None]
        if now is not None and past:
            total = sum(d for d, _ in past)
            expected.append({
                "ticker": ticker, "pe": now, "past_days": total, "past_pe": sum(d * pe for d, pe in past) / total,
                "cheaper_share": sum(d for d, pe in past if pe < now) / total,
            })
    got = jobs.pe_against_history(spark, folder).collect()
    assert_same_rows(got, expected, ["ticker", "pe", "past_days", "past_pe", "cheaper_share"])


def price(text):
    value = model.to_number((model.parse_object(text) or {}).get("regularMarketPrice"))
    return value if value is not None and value > 0 else None


def test_screen_returns(spark, folder):
    cache, listed = cache_rows(folder), {r["ticker"] for r in model.listing(folder)}
    now, expected = model.snapshot(cache), []
    for month, picked in monthly_screens(folder).items():
        then = model.snapshot([r for r in cache if r["fetched_at"] is None or r["fetched_at"].date().replace(day=1) <= month])
        growth = {}
        for t in listed & then.keys():
            a, b = price(then[t]["info_json"]), price(now[t]["info_json"])
            if a and b and then[t]["fetched_at"] != now[t]["fetched_at"]:
                growth[t] = b / a - 1
        groups = defaultdict(set)
        for r in picked:
            groups[r["strategy"], r["mode"]].add(r["ticker"])
        for (strategy, mode), tickers in groups.items():
            known_growth = [growth[t] for t in tickers if t in growth]
            expected.append({
                "month": month, "strategy": strategy, "mode": mode, "picks": len(tickers), "priced": len(known_growth),
                "growth": statistics.fmean(known_growth) if known_growth else None,
                "market_growth": statistics.fmean(growth.values()) if growth else None,
            })
    cols = ["month", "strategy", "mode", "picks", "priced", "growth", "market_growth"]
    assert_same_rows(jobs.screen_returns(spark, folder).collect(), expected, cols)


def test_unscreened_companies(spark, folder):
    stored = {t: s["info_json"] for t, s in model.snapshot(model.table(folder, "payload_cache")).items()}
    for r in jobs.upsert_snapshot(spark, folder).collect():
        stored.setdefault(r.ticker, r.info_json)
    usable = {t for t, text in stored.items() if model.parse_object(text)}
    similar = defaultdict(list)
    for t in usable:
        similar[t.split(".")[0].strip().lower()].append(t)
    rows = [{**r, **model.payload_metrics(model.parse_object(stored[r["ticker"]]) or {})} for r in model.listing(folder)]
    filters = [model.SCREENS[s["name"]][2] for s in model.specs(folder)]
    seen = {r["ticker"] for r in rows if any(f(r) for f in filters)}
    expected = []
    for t in {r["ticker"] for r in rows} - seen:
        other = None if t in usable else min(similar[t.split(".")[0].strip().lower()], key=str.encode, default=None)
        expected.append({"ticker": t, "reason": "no values" if t in usable else "no payload", "similar_ticker": other})
    got = jobs.unscreened_companies(spark, folder).collect()
    assert_same_rows(got, expected, ["ticker", "reason", "similar_ticker"])
    assert Counter(r.reason for r in got)
