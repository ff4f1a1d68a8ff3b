"""The payload cache: append-only rows of (ticker, info_json, fetched_at).

The current payload of a ticker is its last-fetched row.  Picking it is a
``max`` over a struct, which Spark aggregates partially on every task before
the shuffle, so a ticker that holds a large share of all rows costs no more
than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscreen.functions.cleaning import finite_double
from peerscreen.sources.listing import CONFORM_LISTING_SQL
from peerscreen.functions.payloads import (
    PAYLOAD_KEYS,
    is_json_object,
    payload_fields,
    payload_problem,
    sanitize_json,
    top_level_map,
)

CACHE_COLUMNS = ("ticker", "info_json", "fetched_at")

# Listed tickers the cache has never stored, in SQL, for cross-checking in another engine.
SNAPSHOT_MISSES_SQL = """
WITH listing AS ({listing})
SELECT DISTINCT ticker
FROM listing l
WHERE NOT EXISTS (SELECT 1 FROM payload_cache c WHERE c.ticker = l.ticker)
""".replace("{listing}", CONFORM_LISTING_SQL)

# Cached tickers that no listing row carries, in SQL, for cross-checking in another engine.
UNLISTED_SNAPSHOT_TICKERS_SQL = """
WITH listing AS ({listing})
SELECT ticker, count(*) AS rows, max(fetched_at) AS last_fetched_at
FROM payload_cache c
WHERE NOT EXISTS (SELECT 1 FROM listing l WHERE l.ticker = c.ticker)
GROUP BY ticker
""".replace("{listing}", CONFORM_LISTING_SQL)


def scan_snapshot(cache: DataFrame) -> DataFrame:
    """One row per ticker: the newest payload, with a validity flag.

    Newest means greatest ``fetched_at`` (null oldest), then greatest
    ``info_json`` (null lowest), so late or repeated rows never win over
    newer ones and the choice does not depend on row order.
    """
    newest = F.max(F.struct("fetched_at", "info_json")).alias("newest")
    return cache.groupBy("ticker").agg(newest).select(
        "ticker",
        F.col("newest.info_json").alias("info_json"),
        F.col("newest.fetched_at").alias("fetched_at"),
        is_json_object(F.col("newest.info_json")).alias("valid"),
    )


def corrupt_payloads(cache: DataFrame) -> DataFrame:
    """Cache rows whose payload is null or not a readable JSON object, with the reason."""
    return (
        cache.select("ticker", "fetched_at", "info_json", payload_problem(F.col("info_json")).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def stored_tickers(cache: DataFrame) -> DataFrame:
    """Distinct tickers with at least one cache row, whatever its payload."""
    return cache.select("ticker").distinct()


def snapshot_misses(listing: DataFrame, cache: DataFrame) -> DataFrame:
    """Listed tickers the cache has never stored: the only ones to look up."""
    listed = listing.select("ticker").distinct()
    return listed.join(stored_tickers(cache), "ticker", "left_anti")


def snapshot_hits(listing: DataFrame, cache: DataFrame) -> DataFrame:
    """Listed tickers the cache holds, with their current payload's time and validity."""
    listed = listing.select("ticker").distinct()
    return listed.join(scan_snapshot(cache), "ticker", "inner").select("ticker", "fetched_at", "valid")


def payload_age(listing: DataFrame, cache: DataFrame) -> DataFrame:
    """Each listed ticker's age in days against the newest fetch in the cache; null where nothing dated is stored."""
    newest = cache.agg(F.max("fetched_at")).scalar()
    current = cache.groupBy("ticker").agg(F.max("fetched_at").alias("fetched_at")).withColumn("stored", F.lit(True))
    age = (F.unix_micros(newest) - F.unix_micros("fetched_at")) / F.lit(86_400_000_000)
    return listing.select("ticker").distinct().join(current, "ticker", "left").select(
        "ticker", F.coalesce("stored", F.lit(False)).alias("stored"), "fetched_at", age.alias("age_days")
    )


def failed_lookups(cache: DataFrame, listing: DataFrame) -> DataFrame:
    """Tickers whose current payload is unusable (null, corrupt, not an object or empty)."""
    current = scan_snapshot(cache)
    reason = F.coalesce(
        payload_problem(F.col("info_json")),
        F.when(F.size(top_level_map(F.col("info_json"))) == 0, F.lit("empty")),
    )
    failed = current.select("ticker", "fetched_at", reason.alias("reason")).where(F.col("reason").isNotNull())
    listed = listing.select("ticker").distinct().withColumn("listed", F.lit(True))
    return failed.join(listed, "ticker", "left").select(
        "ticker", "fetched_at", "reason", F.coalesce(F.col("listed"), F.lit(False)).alias("listed")
    )


def unlisted_snapshot_tickers(cache: DataFrame, listing: DataFrame) -> DataFrame:
    """Cached tickers that no listing row carries, with their row count and last fetch."""
    per_ticker = cache.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"), F.max("fetched_at").alias("last_fetched_at")
    )
    listed = listing.select("ticker").distinct()
    return per_ticker.join(listed, "ticker", "left_anti")


def payload_key_coverage(cache: DataFrame, keys: tuple[str, ...] = PAYLOAD_KEYS) -> DataFrame:
    """How often each metric key is present, and numeric, in the current valid payloads."""
    current = scan_snapshot(cache).where("valid")
    fields = current.select(payload_fields(F.col("info_json"), keys).alias("p"))
    aggs = [F.count(F.lit(1)).alias("payloads")]
    for i, key in enumerate(keys):
        raw = F.col("p")[key]
        aggs.append(F.count(raw).alias(f"present_{i}"))
        aggs.append(F.count(finite_double(raw)).alias(f"numeric_{i}"))
    totals = fields.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(key).alias("key"),
                    F.col(f"present_{i}").alias("present"),
                    F.col(f"numeric_{i}").alias("numeric"),
                )
                for i, key in enumerate(keys)
            ]
        )
    ).alias("r")
    return totals.select("payloads", rows).select(
        F.col("r.key").alias("key"),
        F.col("payloads").cast("long").alias("payloads"),
        F.col("r.present").cast("long").alias("present"),
        F.col("r.numeric").cast("long").alias("numeric"),
        (F.col("r.present") - F.col("r.numeric")).cast("long").alias("blocked"),
    )


def sanitize_payloads(cache: DataFrame) -> DataFrame:
    """Every cache row with its payload cleaned at every depth, as the cache writer stores it."""
    return cache.select("ticker", "fetched_at", sanitize_json(F.col("info_json")).alias("info_json"))
