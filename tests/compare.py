"""Row comparison that tolerates float summation order and timestamp zones."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter


def _canon(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, list):
        return tuple(_canon(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _canon(v)) for k, v in value.items()))
    return value


def canon_rows(rows, columns):
    out = []
    for r in rows:
        d = r.asDict(recursive=True) if hasattr(r, "asDict") else r
        out.append(tuple(_canon(d[c]) for c in columns))
    return out


def assert_same_rows(actual, expected, columns, ordered=False):
    a = canon_rows(actual, columns)
    e = canon_rows(expected, columns)
    if ordered:
        assert a == e
        return
    ca, ce = Counter(a), Counter(e)
    missing = list((ce - ca).elements())[:5]
    extra = list((ca - ce).elements())[:5]
    assert not missing and not extra, f"missing {missing} extra {extra} ({len(a)} vs {len(e)} rows)"


def json_equal(a: str, b: str) -> bool:
    return json.loads(a) == json.loads(b)
