"""Brute-force, single-process model of the screening jobs, for tests.

Written directly from the job descriptions with Python's csv and json
modules and plain sorting, independent of the Spark code it checks.
"""

from __future__ import annotations

import csv
import json
import math
import re
import statistics
from collections import defaultdict

import pyarrow.parquet as pq

DECIMAL = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
NON_FINITE_WORDS = {"nan", "inf", "+inf", "-inf", "infinity", "+infinity", "-infinity"}
KEYS = {
    "pe": ("trailingPE", "forwardPE"),
    "market_cap": ("marketCap",),
    "eps": ("trailingEps", "forwardEps"),
    "price_to_book": ("priceToBook",),
    "dividend_yield": ("dividendYield",),
}
METRICS = tuple(KEYS)
SCREENS = {
    # name: (metric, ascending, filter, avg metric)
    "low_pe_relative_industry": ("pe_relative", True, lambda r: r["pe"] is not None and r["industry"] is not None, "pe"),
    "low_pe_absolute": ("pe", True, lambda r: r["pe"] is not None, "pe"),
    "high_market_cap": ("market_cap", False, lambda r: r["market_cap"] is not None, "market_cap"),
    "high_eps": ("eps", False, lambda r: r["eps"] is not None, "eps"),
    "high_dividend_yield": ("dividend_yield", False, lambda r: r["dividend_yield"] is not None and r["dividend_yield"] > 0, "dividend_yield"),
    "low_price_to_book": ("price_to_book", True, lambda r: r["price_to_book"] is not None and r["price_to_book"] > 0, "price_to_book"),
}


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


# Listing


def scan_listing(lines: list[dict]) -> list[dict]:
    by_file = defaultdict(list)
    for r in lines:
        by_file[r["file_name"]].append(r)
    out = []
    for name, rows in by_file.items():
        rows.sort(key=lambda r: r["line_no"])
        header = next((r for r in rows if r["line"].startswith("Company name")), None)
        if header is None:
            raise ValueError(f"no header in {name}")
        cols = next(csv.reader([header["line"]]))
        pos = {c: cols.index(c) if c in cols else None for c in ("Company name", "Listing code", "Industry group")}
        for r in rows:
            if r["line_no"] <= header["line_no"] or r["line"] == "":
                continue
            fields = next(csv.reader([r["line"]]))

            def get(col):
                i = pos[col]
                if i is None or i >= len(fields) or fields[i] == "":
                    return None
                return fields[i]

            out.append(
                {
                    "file_name": name,
                    "line_no": r["line_no"],
                    "company_name": get("Company name"),
                    "listing_code": get("Listing code"),
                    "industry": get("Industry group"),
                    "_has_code": pos["Listing code"] is not None,
                    "_has_industry": pos["Industry group"] is not None,
                }
            )
    return out


def conform(records: list[dict]) -> list[dict]:
    out = []
    for r in records:
        if not r["_has_code"]:
            raise ValueError("no code column")
        code = r["listing_code"]
        if code is None or code.strip() == "":
            continue
        stripped = code.strip()
        ticker = stripped if "." in stripped else stripped + ".AX"
        out.append(
            {
                "file_name": r["file_name"],
                "line_no": r["line_no"],
                "ticker": ticker,
                "company_name": r["company_name"],
                "listing_code": code,
                "industry": r["industry"] if r["_has_industry"] else "Unknown",
            }
        )
    return out


def listing(folder: str) -> list[dict]:
    return conform(scan_listing(table(folder, "listing_lines")))


# Payloads


def parse_object(text):
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def snapshot(cache: list[dict]) -> dict[str, dict]:
    best = {}
    for r in cache:
        key = (r["fetched_at"] is not None, r["fetched_at"] or 0, r["info_json"] is not None, r["info_json"] or "")
        cur = best.get(r["ticker"])
        if cur is None or key > cur[0]:
            best[r["ticker"]] = (key, r)
    out = {}
    for t, (_, r) in best.items():
        out[t] = {
            "ticker": t,
            "info_json": r["info_json"],
            "fetched_at": r["fetched_at"],
            "valid": parse_object(r["info_json"]) is not None,
        }
    return out


def clean(value):
    if isinstance(value, float):
        return value if math.isfinite(value) else None
    if isinstance(value, str):
        return None if value.strip().lower() in NON_FINITE_WORDS else value
    if isinstance(value, dict):
        return {k: clean(v) for k, v in value.items()}
    if isinstance(value, list):
        return [clean(v) for v in value]
    return value


def to_number(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        x = float(value)
    elif isinstance(value, str):
        s = value.strip()
        if not DECIMAL.fullmatch(s):
            return None
        x = float(s)
    else:
        return None
    return x if math.isfinite(x) else None


def payload_metrics(payload: dict) -> dict:
    out = {}
    for m, keys in KEYS.items():
        raw = next((payload[k] for k in keys if k in payload and payload[k] is not None), None)
        out[m] = to_number(raw)
    if out["pe"] is not None and out["pe"] <= 0:
        out["pe"] = None
    return out


def metrics(folder: str, sanitized: bool = False) -> list[dict]:
    snap = snapshot(table(folder, "payload_cache"))
    out = []
    for r in listing(folder):
        s = snap.get(r["ticker"])
        payload = parse_object(s["info_json"]) if s is not None and s["valid"] else {}
        if sanitized:
            payload = clean(payload)
        out.append({**r, **payload_metrics(payload)})
    return out


# Screens


def industry_avgs(rows: list[dict], metric: str) -> dict:
    groups = defaultdict(list)
    for r in rows:
        if r["industry"] is not None and r[metric] is not None:
            groups[r["industry"]].append(r[metric])
    return {k: sum(v) / len(v) for k, v in groups.items()}


def relative(rows: list[dict]) -> list[dict]:
    avgs = industry_avgs(rows, "pe")
    out = []
    for r in rows:
        if r["pe"] is None or r["industry"] is None:
            continue
        ratio = r["pe"] / avgs[r["industry"]]
        if math.isfinite(ratio):
            out.append({**r, "avg_pe": avgs[r["industry"]], "pe_relative": ratio})
    return out


def _order(metric, ascending):
    return lambda r: ((r[metric] if ascending else -r[metric]), r["ticker"], r["file_name"], r["line_no"])


def screen(rows: list[dict], name: str, mode: str, limit: int) -> list[dict]:
    metric, ascending, keep, avg_metric = SCREENS[name]
    cands = relative(rows) if name == "low_pe_relative_industry" else rows
    cands = [r for r in cands if keep(r)]
    if mode == "overall":
        picked = sorted(cands, key=_order(metric, ascending))[:limit]
        ranked = [(r, i + 1, None) for i, r in enumerate(picked)]
    else:
        avgs = industry_avgs(rows, avg_metric)
        by_ind = defaultdict(list)
        for r in cands:
            if r["industry"] is not None:
                by_ind[r["industry"]].append(r)
        ranked = []
        for ind in sorted(by_ind):
            for i, r in enumerate(sorted(by_ind[ind], key=_order(metric, ascending))[:limit]):
                ranked.append((r, i + 1, avgs.get(ind)))
    return [
        {
            "ticker": r["ticker"],
            "industry": r["industry"],
            "strategy": name,
            "mode": mode,
            "rank": rank,
            "metric_name": metric,
            "metric_value": r[metric],
            "industry_avg": avg,
            "company_name": r["company_name"],
            "listing_code": r["listing_code"],
        }
        for r, rank, avg in ranked
    ]


def specs(folder: str) -> list[dict]:
    return sorted(table(folder, "screen_specs"), key=lambda s: s["spec_pos"])


def run_screens(folder: str, rows: list[dict] | None = None) -> list[dict]:
    rows = metrics(folder) if rows is None else rows
    out = []
    for s in specs(folder):
        for mode, lim in (("overall", s["top_overall"]), ("per_industry", s["top_per_industry"])):
            if lim is not None and lim > 0:
                out.extend(screen(rows, s["name"], mode, lim))
    return out


def labels(folder: str) -> list[str]:
    out = []
    for s in specs(folder):
        for mode, lim in (("overall", s["top_overall"]), ("per_industry", s["top_per_industry"])):
            if lim is not None and lim > 0:
                out.append(f"{s['name']}_{mode}")
    return sorted(out)


def selections_wide(folder: str) -> list[dict]:
    long = run_screens(folder)
    labs = labels(folder)
    per = {}
    for r in long:
        t = r["ticker"]
        w = per.setdefault(t, {"ticker": t, "industry": None, **{f"{lb}_rank": None for lb in labs}, **{f"{lb}_value": None for lb in labs}})
        if w["industry"] is None and r["industry"] is not None:
            w["industry"] = r["industry"]
        lb = f"{r['strategy']}_{r['mode']}"
        if w[f"{lb}_rank"] is None:
            w[f"{lb}_value"] = r["metric_value"]
            w[f"{lb}_rank"] = r["rank"]
        else:
            w[f"{lb}_rank"] = min(w[f"{lb}_rank"], r["rank"])
    for w in per.values():
        w["selected_in"] = ", ".join(lb for lb in labs if w[f"{lb}_rank"] is not None)
    return sorted(per.values(), key=lambda w: w["ticker"])


def profile(rows: list[dict]) -> list[dict]:
    groups = defaultdict(list)
    for r in rows:
        groups[r["industry"]].append(r)
    out = []
    for ind, rs in groups.items():
        row = {"industry": ind}
        for m in METRICS:
            vals = [r[m] for r in rs if r[m] is not None]
            row[f"avg_{m}"] = sum(vals) / len(vals) if vals else None
            row[f"median_{m}"] = statistics.median(vals) if vals else None
            row[f"n_{m}"] = len(vals)
        out.append(row)
    return out
