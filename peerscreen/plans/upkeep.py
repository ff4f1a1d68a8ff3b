"""Upkeep of the payload cache: what ordinary runs never do to it.

A run only adds tickers that were never stored.  These jobs fetch failed and
outdated payloads again, and thin out the history.  Each replaces the cache as a
whole, so a stop partway leaves the old cache or the new one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscreen.functions.payloads import payload_problem, top_level_map
from peerscreen.operators.history import utc_day
from peerscreen.plans.run import PayloadStore
from peerscreen.session import new_work_folder
from peerscreen.sources.provider import EMPTY_PAYLOAD, store_answers
from peerscreen.sources.snapshot import CACHE_COLUMNS, failed_lookups, payload_age, scan_snapshot

# Stored payloads older than this are fetched again.
MAX_AGE_DAYS = 90.0


def tickers_to_refresh(listing: DataFrame, cache: DataFrame, max_age_days: float = MAX_AGE_DAYS) -> DataFrame:
    """Listed tickers that were never stored, whose payload is unusable, or whose payload is too old or undated."""
    aged = payload_age(listing, cache).where(F.col("age_days").isNull() | (F.col("age_days") > max_age_days))
    failed = failed_lookups(cache, listing).where("listed")
    return aged.select("ticker").unionByName(failed.select("ticker")).distinct()


def _has_values(payload: Column) -> Column:
    return payload_problem(payload).isNull() & (F.size(top_level_map(payload)) > 0)


def refresh_payload_cache(
    store: PayloadStore, listing: DataFrame, provider, now: dt.datetime, max_age_days: float = MAX_AGE_DAYS
) -> DataFrame:
    """Fetch failed and outdated payloads again and leave one row per ticker in the cache, listed or not.

    Returns the new cache with ``outcome``: 'kept' if the ticker wasn't looked
    up, 'refreshed' if it has a new payload, else 'failed'.  A failed lookup
    never replaces a usable payload.
    """
    cache = store.rows()
    answers = store_answers(provider, tickers_to_refresh(listing, cache, max_age_days), new_work_folder(store.spark, "answers"))
    answers = answers.select("ticker", F.col("info_json").alias("answer"))
    both = scan_snapshot(cache).select(*CACHE_COLUMNS).join(answers, "ticker", "full")
    outcome = F.when(F.col("answer").isNull(), "kept").when(_has_values(F.col("answer")), "refreshed").otherwise("failed")
    stays = (F.col("outcome") == "kept") | (F.col("outcome") == "failed") & F.coalesce(_has_values(F.col("info_json")), F.lit(False))
    both = both.withColumn("outcome", outcome).withColumn("stays", stays)
    fetched = F.when(F.col("outcome") == "refreshed", F.col("answer")).otherwise(F.lit(EMPTY_PAYLOAD))
    return store.replace(
        both.select(
            "ticker",
            F.when(F.col("stays"), F.col("info_json")).otherwise(fetched).alias("info_json"),
            F.when(F.col("stays"), F.col("fetched_at")).otherwise(F.lit(now).cast("timestamp")).alias("fetched_at"),
            "outcome",
        )
    )


def last_of_each_month(cache: DataFrame) -> DataFrame:
    """Each ticker's newest row per calendar month (UTC), and its newest row without a time."""
    newest = F.max(F.struct("fetched_at", "info_json")).alias("newest")
    return cache.groupBy("ticker", F.trunc(utc_day(F.col("fetched_at")), "month").alias("month")).agg(newest).select("ticker", "newest.info_json", "newest.fetched_at")


def thin_payload_history(store: PayloadStore) -> DataFrame:
    """Keep each ticker's last payload per month; current and month-end results stay the same."""
    return store.replace(last_of_each_month(store.rows()))
