"""The metrics table: five cleaned numbers per listing row.

Payloads are parsed once per ticker, before the join, so the shuffle carries
five doubles instead of the full payload text and repeated listing rows of a
ticker share one parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscreen.functions.cleaning import DECIMAL_NUMBER, first_present, sanitized_value, strip_white_space
from peerscreen.functions.payloads import METRIC_KEYS, METRICS, is_whole_object, top_level_map
from peerscreen.session import materialize

METRICS_COLUMNS = (
    "file_name",
    "line_no",
    "ticker",
    "company_name",
    "listing_code",
    "industry",
    *METRICS,
)


def with_metrics(rows: DataFrame, text: str = "info_json", sanitized: bool = False) -> DataFrame:
    """Add the five metrics parsed from the payload column ``text``; drop ``text``.

    The payload is parsed once into a map of raw top-level values, which
    gives both the object check and the metric keys.  Each cleaning step is
    its own projection, so every intermediate value is computed once and
    the generated code stays small.
    """
    others = [c for c in rows.columns if c != text]
    parsed = rows.select(*others, top_level_map(F.col(text)).alias("_m"), F.col(text).alias("_t"))
    usable = is_whole_object(F.col("_t"), F.col("_m"))
    picked = []
    for metric, keys in METRIC_KEYS.items():
        raws = [F.col("_m")[k] for k in keys]
        if sanitized:
            raws = [sanitized_value(r) for r in raws]
        picked.append(F.when(usable, first_present(*raws)).alias(f"_raw_{metric}"))
    step = parsed.select(*others, *picked)
    step = step.select(*others, *[strip_white_space(F.col(f"_raw_{m}")).alias(f"_txt_{m}") for m in METRICS])
    step = step.select(
        *others,
        *[F.when(F.col(f"_txt_{m}").rlike(DECIMAL_NUMBER), F.col(f"_txt_{m}").try_cast("double")).alias(f"_num_{m}") for m in METRICS],
    )
    step = step.select(
        *others, *[F.when(F.abs(F.col(f"_num_{m}")) < F.lit(float("inf")), F.col(f"_num_{m}")).alias(m) for m in METRICS]
    )
    return step.withColumn("pe", F.when(F.col("pe") > 0, F.col("pe")))


def ticker_metrics(snapshot: DataFrame, sanitized: bool = False) -> DataFrame:
    """Metrics per ticker from its current payload; an invalid payload counts as empty."""
    return with_metrics(snapshot.select("ticker", "info_json"), sanitized=sanitized)


def attach_payloads(listing: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each listing row with its ticker's current payload (null when none or invalid)."""
    payloads = snapshot.select(
        "ticker",
        F.lit(True).alias("stored"),
        F.when(F.col("valid"), F.col("info_json")).alias("info_json"),
    )
    return listing.join(payloads, "ticker", "left").select(
        "file_name",
        "line_no",
        "ticker",
        F.coalesce(F.col("stored"), F.lit(False)).alias("stored"),
        "info_json",
    )


def build_metrics(listing: DataFrame, snapshot: DataFrame, sanitized: bool = False) -> DataFrame:
    """One metrics row per canonical listing row, repeats kept."""
    # Payloads of tickers that are not listed are dropped before they are parsed.
    listed = snapshot.join(listing.select("ticker").distinct(), "ticker", "left_semi")
    per_ticker = ticker_metrics(listed, sanitized)
    return listing.join(per_ticker, "ticker", "left").select(*METRICS_COLUMNS)


def build_metrics_from_payloads(listing: DataFrame, payloads: DataFrame, sanitized: bool = False) -> DataFrame:
    """Metrics from a table of one payload per ticker (ticker, info_json), e.g. fresh answers."""
    return build_metrics(listing, payloads.select("ticker", "info_json"), sanitized)


def sanitize_effect(listing: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Listing rows and metrics whose value changes when payloads are sanitized."""
    # Both readings come from one pass over the payloads.
    payloads = snapshot.select("ticker", "info_json", F.col("info_json").alias("again"))
    raw = with_metrics(payloads).withColumnsRenamed({m: f"raw_{m}" for m in METRICS})
    # Stored, as the steps below name every value several times and would read the payload again for each.
    both = materialize(with_metrics(raw, text="again", sanitized=True), "both-readings")
    pairs = F.array(
        *[
            F.struct(F.lit(m).alias("metric"), F.col(f"raw_{m}").alias("raw_value"), F.col(m).alias("sanitized_value"))
            for m in METRICS
        ]
    )
    changed = F.filter(pairs, lambda p: ~p["raw_value"].eqNullSafe(p["sanitized_value"]))
    per_ticker = both.select("ticker", changed.alias("changes")).where(F.size("changes") > 0)
    return (
        listing.join(per_ticker, "ticker", "inner")
        .select("file_name", "line_no", "ticker", F.explode("changes").alias("c"))
        .select("file_name", "line_no", "ticker", "c.metric", "c.raw_value", "c.sanitized_value")
    )
