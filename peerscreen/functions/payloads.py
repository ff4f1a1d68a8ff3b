"""Expressions over payload JSON text.

A payload is a JSON object of provider fields, stored as text.  Bare ``NaN``,
``Infinity`` and ``-Infinity`` count as numbers.  Reading stays JVM-side with
``from_json``; only the deep clean-up of nested values (``sanitize_json``)
runs in Python, batched through Arrow.
"""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peerscreen.functions.cleaning import NON_FINITE_WORDS, is_bare_non_finite
from peerscreen.session import ship_module_by_value

# Provider keys the metrics read, in fallback order per metric.
METRIC_KEYS: dict[str, tuple[str, ...]] = {
    "pe": ("trailingPE", "forwardPE"),
    "market_cap": ("marketCap",),
    "eps": ("trailingEps", "forwardEps"),
    "price_to_book": ("priceToBook",),
    "dividend_yield": ("dividendYield",),
}

METRICS: tuple[str, ...] = tuple(METRIC_KEYS)

# Every key the metrics read, in the order the fallbacks name them.
PAYLOAD_KEYS: tuple[str, ...] = tuple(k for keys in METRIC_KEYS.values() for k in keys)

# Strict JSON: no single quotes; non-numeric numbers (NaN, Infinity) allowed.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}

_TOP_LEVEL_MAP = T.MapType(T.StringType(), T.StringType())

ship_module_by_value(__name__)


def payload_fields(text: Column, keys: tuple[str, ...] = PAYLOAD_KEYS) -> Column:
    """Struct of the named top-level keys, each value as raw text.

    Strings lose their quotes; numbers, booleans, objects and arrays keep
    their JSON text; bare non-finite tokens appear as ``"NaN"`` with quotes.
    """
    schema = T.StructType([T.StructField(k, T.StringType()) for k in keys])
    return F.from_json(text, schema, JSON_OPTIONS)


def top_level_map(text: Column) -> Column:
    """All top-level keys of an object payload as a map of raw texts; null otherwise."""
    return F.from_json(text, _TOP_LEVEL_MAP, JSON_OPTIONS)


def text_value(text: Column, key: str) -> Column:
    """The value of a top-level key if it is a JSON string; null for other types and where the key is missing."""
    raw = top_level_map(text)[key]

    def read_as(kind: T.DataType) -> Column:
        return F.from_json(text, T.StructType([T.StructField(key, kind)]), JSON_OPTIONS)[key]

    # Read as text, a string may look like a value of another type, which only that type's reader tells apart.
    number = F.coalesce(F.abs(read_as(T.DoubleType())) < F.lit(float("inf")), F.lit(False)) | is_bare_non_finite(raw)
    other = number | read_as(T.BooleanType()).isNotNull() | read_as(_TOP_LEVEL_MAP).isNotNull() | read_as(T.ArrayType(T.StringType())).isNotNull()
    return F.when(~raw.rlike(r'^(?:[-0-9\[{"]|true$|false$)') | ~other, raw)


def _is_one_value(text: Column) -> Column:
    """True when the text is one JSON value and nothing more."""
    # Wrapped, anything after the value breaks the list, its only member or that member's only key.
    wrapped = F.from_json(F.concat(F.lit('[{"v":'), text, F.lit("}]")), T.ArrayType(_TOP_LEVEL_MAP), JSON_OPTIONS)
    return (F.size(wrapped) == 1) & (F.size(F.try_element_at(wrapped, F.lit(1))) == 1)


def is_whole_object(text: Column, fields: Column) -> Column:
    """True when ``fields``, the top-level map read from ``text``, is all that the text holds."""
    return F.coalesce(fields.isNotNull() & text.rlike(r"\}[ \t\n\r]*$") & _is_one_value(text), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the text is one readable JSON object and nothing more (null text gives false)."""
    return is_whole_object(text, top_level_map(text))


def payload_problem(text: Column) -> Column:
    """Why a payload is unusable: 'null', 'unparseable', 'not_object', or null if it is an object."""
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(is_json_object(text), F.lit(None).cast("string"))
        .when(_is_one_value(text), F.lit("not_object"))
        .otherwise(F.lit("unparseable"))
    )


def _is_non_finite_word(value: str) -> bool:
    return value.strip().lower() in NON_FINITE_WORDS


def _clean(value):
    if isinstance(value, float):
        return value if math.isfinite(value) else None
    if isinstance(value, str):
        return None if _is_non_finite_word(value) else value
    if isinstance(value, dict):
        return {k: _clean(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_clean(v) for v in value]
    return value


def sanitize_text(text: str | None) -> str:
    """Clean one payload at every depth; '{}' for null, non-object or too deeply nested text."""
    if text is None:
        return "{}"
    try:
        obj = json.loads(text)
        # ASCII output, as half a surrogate pair can't be written as UTF-8.
        return json.dumps(_clean(obj), allow_nan=False) if isinstance(obj, dict) else "{}"
    except (ValueError, RecursionError):
        return "{}"


@F.pandas_udf(T.StringType())
def sanitize_json(texts: pd.Series) -> pd.Series:
    """Arrow-batched deep clean of payload texts (see ``sanitize_text``)."""
    return texts.map(lambda t: sanitize_text(None if t is None or t is pd.NA else t))
