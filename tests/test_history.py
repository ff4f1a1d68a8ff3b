"""Histories, ages, outliers and standings against brute-force versions."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import defaultdict

import pytest

from peerscreen import jobs
from peerscreen.operators import history
from peerscreen.plans import backfill, screens
from tests import model
from tests.compare import assert_same_rows

OLDEST = dt.datetime(1, 1, 1)


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def cache_rows(folder):
    rows = model.table(folder, "payload_cache")
    for r in rows:
        if r["fetched_at"] is not None:
            r["fetched_at"] = r["fetched_at"].replace(tzinfo=None)
    return rows


def metrics_of(text):
    payload = model.parse_object(text)
    return model.payload_metrics(payload if payload is not None else {})


def test_payload_age(spark, folder):
    times = defaultdict(list)
    for r in cache_rows(folder):
        times[r["ticker"]].append(r["fetched_at"])
    newest = max(t for ts in times.values() for t in ts if t)
    expected = []
    for ticker in {r["ticker"] for r in model.listing(folder)}:
        at = max((t for t in times.get(ticker, []) if t), default=None)
        age = None if at is None else (newest - at) / dt.timedelta(days=1)
        expected.append({"ticker": ticker, "stored": ticker in times, "fetched_at": at, "age_days": age})
    assert_same_rows(jobs.payload_age(spark, folder).collect(), expected, ["ticker", "stored", "fetched_at", "age_days"])


def test_metrics_history(spark, folder):
    versions = defaultdict(dict)
    for r in cache_rows(folder):
        texts = versions[r["ticker"]].setdefault(r["fetched_at"], [])
        texts.append(r["info_json"])
    expected = []
    for ticker, by_time in versions.items():
        periods = []
        for at in sorted(by_time, key=lambda t: t or OLDEST):
            found = metrics_of(max((t for t in by_time[at] if t is not None), default=None))
            if not periods or periods[-1][1] != found:
                periods.append((at, found))
        ends = [p[0] for p in periods[1:]] + [None]
        expected += [{"ticker": ticker, "valid_from": a, "valid_to": z, **m} for (a, m), z in zip(periods, ends, strict=True)]
    cols = ["ticker", "valid_from", "valid_to", *model.METRICS]
    assert_same_rows(jobs.metrics_history(spark, folder).collect(), expected, cols)


def test_industry_metric_outliers(spark, folder):
    rows = model.metrics(folder)
    expected = []
    for metric in model.METRICS:
        groups = defaultdict(list)
        for r in rows:
            if r[metric] is not None:
                groups[r["industry"]].append(r)
        for members in groups.values():
            middle = statistics.median(r[metric] for r in members)
            mad = statistics.median(abs(r[metric] - middle) for r in members)
            bound = middle + 20 * mad
            expected += [
                {**r, "metric": metric, "value": r[metric], "median": middle, "mad": mad, "bound": bound}
                for r in members
                if r[metric] > bound
            ]
    cols = ["file_name", "line_no", "ticker", "industry", "metric", "value", "median", "mad", "bound"]
    assert_same_rows(jobs.industry_metric_outliers(spark, folder).collect(), expected, cols)


def test_industry_standing(spark, folder):
    groups = defaultdict(list)
    for r in model.metrics(folder):
        if r["industry"] is not None:
            groups[r["industry"]].append(r)
    expected = []
    for members in groups.values():
        for r in members:
            row = dict(r)
            for metric in model.METRICS:
                values = [m[metric] for m in members if m[metric] is not None]
                known = r[metric] is not None and len(values) > 1
                row[f"{metric}_standing"] = sum(v < r[metric] for v in values) / (len(values) - 1) if known else None
            expected.append(row)
    cols = ["file_name", "line_no", "ticker", "industry", *[f"{m}_standing" for m in model.METRICS]]
    assert_same_rows(jobs.industry_standing(spark, folder).collect(), expected, cols)


def monthly_screens(folder):
    cache = cache_rows(folder)
    months = sorted({r["fetched_at"].date().replace(day=1) for r in cache if r["fetched_at"]})
    out = {}
    for month in months:
        seen = [r for r in cache if r["fetched_at"] is None or r["fetched_at"].date().replace(day=1) <= month]
        current = model.snapshot(seen)
        rows = []
        for r in model.listing(folder):
            stored = current.get(r["ticker"])
            rows.append({**r, **metrics_of(stored["info_json"] if stored and stored["valid"] else None)})
        out[month] = model.run_screens(folder, rows)
    return out


def test_screening_backfill_and_changes(spark, folder):
    by_month = monthly_screens(folder)
    cols = ["month", "ticker", "industry", "strategy", "mode", "rank", "metric_name", "metric_value", "industry_avg", "company_name"]
    expected = [{"month": month, **r} for month, rows in by_month.items() for r in rows]
    assert_same_rows(jobs.screening_backfill(spark, folder).collect(), expected, cols)

    picked = {}
    for month, rows in by_month.items():
        best = picked[month] = {}
        for r in rows:
            key = r["strategy"], r["mode"], r["ticker"]
            best[key] = min(r["rank"], best.get(key, r["rank"]))
    changes = []
    months = sorted(picked)
    for before, month in zip(months, months[1:]):
        for change, one, other in (("entered", month, before), ("left", before, month)):
            for key in picked[one].keys() - picked[other].keys():
                changes.append(dict(zip(("strategy", "mode", "ticker"), key)) | {"month": month, "change": change, "rank": picked[one][key]})
    assert_same_rows(jobs.selection_changes(spark, folder).collect(), changes, ["month", "strategy", "mode", "ticker", "change", "rank"])


def test_a_longer_cache_is_sorted_in_more_parts(spark, monkeypatch):
    cache = spark.range(1000).selectExpr("string(id) AS ticker", "'{}' AS info_json", "current_timestamp() AS fetched_at")
    monkeypatch.setattr(history, "PAYLOADS_PER_TASK", 10)
    assert history.in_parts(cache, "ticker").rdd.getNumPartitions() == 100


@pytest.fixture
def long_market(spark):
    """A quarter of a million companies in one part, for one month."""
    rows = spark.range(0, 250_000, numPartitions=1).selectExpr(
        "date '2024-01-01' AS month", "concat('T', id) AS ticker", "concat('I', id % 7) AS industry", "ticker AS company_name",
        "ticker AS listing_code", "'f' AS file_name", "id AS line_no", "id + 1.0D AS pe", "id + 1.0D AS market_cap", "1.0D AS eps",
        "0.1D AS dividend_yield", "1.0D AS price_to_book",
    )
    return rows


def test_month_end_screens_rank_a_bounded_number_of_rows_per_task(long_market, capsys):
    picks = backfill.screen_months(long_market, [screens.ScreenSpec(1, "high_market_cap", 3, 1)])
    picks.explain()
    assert "3), REPARTITION_BY_NUM" in capsys.readouterr().out
    best = picks.where("mode = 'overall'").orderBy("rank").select("ticker").collect()
    assert [r.ticker for r in best] == ["T249999", "T249998", "T249997"]


def test_month_end_screens_spread_rows_after_a_join_by_industry(spark, long_market, capsys):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        backfill.screen_months(long_market, [screens.ScreenSpec(1, "high_market_cap", 3, 1)]).explain()
    finally:
        spark.conf.set(limit, before)
    plan = capsys.readouterr().out
    # Plans are printed from the last step to the first.
    assert 0 < plan.index("3), REPARTITION_BY_NUM") < plan.index("Join")


def test_selection_changes_do_not_depend_on_how_rows_are_spread(spark, small, monkeypatch):
    together = jobs.selection_changes(spark, small).collect()
    monkeypatch.setattr(screens, "ROWS_PER_TASK", 100)
    assert sorted(jobs.selection_changes(spark, small).collect()) == sorted(together)
