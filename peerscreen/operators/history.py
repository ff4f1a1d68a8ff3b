"""What the payload cache knew at earlier times.

The cache keeps every fetch, so a ticker's payloads form a history.  All steps
spread a ticker that was fetched very often over its days or months.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerscreen.functions.cleaning import finite_double
from peerscreen.functions.payloads import METRICS, is_whole_object, top_level_map
from peerscreen.operators.metrics import METRICS_COLUMNS, with_metrics
from peerscreen.session import materialize
from peerscreen.sources.snapshot import scan_snapshot


# Payloads that a task sorts, on average.
PAYLOADS_PER_TASK = 100_000


def in_parts(cache: DataFrame, *keys: str | Column) -> DataFrame:
    """The rows placed by ``keys`` in as many parts as keep each small, however long the cache is."""
    least = cache.sparkSession.sparkContext.defaultParallelism
    return cache.repartition(max(least, math.ceil(cache.count() / PAYLOADS_PER_TASK)), *keys)


def utc_day(time: Column) -> Column:
    """The calendar day in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / F.lit(86_400)).cast("int"))


def _utc_month(time: str) -> Column:
    return F.trunc(utc_day(F.col(time)), "month")


def _with_neighbour(rows: DataFrame, value: str, later: bool) -> DataFrame:
    """Add ``near``: ``value`` of the ticker's previous (or next) row by ``fetched_at``, null where there is none.

    The neighbour is sought within the row's day, then on the nearest other
    day, so no task holds more than one day of a ticker.
    """
    shift, edge = (F.lead, F.min) if later else (F.lag, F.max)
    inside = Window.partitionBy("ticker", "day").orderBy(F.asc_nulls_first("fetched_at"))
    across = Window.partitionBy("ticker").orderBy(F.asc_nulls_first("day"))
    days = rows.groupBy("ticker", "day").agg(edge(F.struct("fetched_at", F.col(value).alias("value"))).alias("edge"))
    days = days.select(
        F.col("ticker").alias("of_ticker"), F.col("day").alias("of_day"), shift("edge.value").over(across).alias("beyond")
    )
    same_day = (F.col("ticker") == F.col("of_ticker")) & F.col("day").eqNullSafe(F.col("of_day"))
    placed = rows.withColumn("inside", shift(value).over(inside)).join(days, same_day)
    return placed.withColumn("near", F.coalesce("inside", "beyond")).drop("of_ticker", "of_day", "inside", "beyond")


def metrics_history(cache: DataFrame) -> DataFrame:
    """One row per ticker and period in which its metrics stayed the same.

    Payloads without a time count as older than all others.  Of several
    payloads with the same time, the greatest text counts.  An unusable
    payload gives five nulls.
    """
    versions = in_parts(cache, "ticker", "fetched_at").groupBy("ticker", "fetched_at").agg(F.max("info_json").alias("info_json"))
    versions = with_metrics(versions).select(
        "ticker", "fetched_at", utc_day(F.col("fetched_at")).alias("day"), F.struct(*METRICS).alias("metrics")
    )
    versions = materialize(versions, "versions")
    before = _with_neighbour(versions, "metrics", later=False)
    periods = before.where(~F.col("near").eqNullSafe(F.col("metrics"))).drop("near")
    return _with_neighbour(periods, "fetched_at", later=True).select(
        "ticker", F.col("fetched_at").alias("valid_from"), F.col("near").alias("valid_to"), "metrics.*"
    )


def fetch_months(cache: DataFrame) -> DataFrame:
    """(month): first day of every month in UTC with at least one fetch."""
    return cache.select(_utc_month("fetched_at").alias("month")).where("month is not null").distinct()


def _by_month(listing: DataFrame, cache: DataFrame, read: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``read`` makes of the payload that each listed ticker had at the end of each month with a fetch.

    ``read`` takes rows with ``info_json`` and ``fetched_at`` and keeps their
    other columns.  Payloads without a time were known from the start.
    """
    newest = F.max(F.struct("fetched_at", "info_json")).alias("newest")
    monthly = in_parts(cache.withColumn("since", _utc_month("fetched_at")), "ticker", "since").groupBy("ticker", "since").agg(newest)
    # Read before any other exchange, which then carries numbers instead of payloads.
    known = materialize(read(monthly.select("ticker", "since", "newest.info_json", "newest.fetched_at")), "known")
    known = known.join(listing.select("ticker").distinct(), "ticker", "left_semi")
    until = F.lead("since").over(Window.partitionBy("ticker").orderBy(F.asc_nulls_first("since")))
    # One array of months, whose length only the calendar bounds.
    known = known.withColumn("until", until).withColumn("months", fetch_months(cache).agg(F.collect_set("month")).scalar())
    in_force = F.filter(
        "months", lambda m: (F.col("since").isNull() | (m >= F.col("since"))) & (F.col("until").isNull() | (m < F.col("until")))
    )
    return known.withColumn("month", F.explode(in_force)).drop("since", "until", "months")


def metrics_by_month(listing: DataFrame, cache: DataFrame) -> DataFrame:
    """The metrics table as known at the end of each month with a fetch, with the column ``month``.

    Holds the listing rows whose ticker had a payload by then.
    """
    return listing.join(_by_month(listing, cache, with_metrics), "ticker").select("month", *METRICS_COLUMNS)


def _with_price(rows: DataFrame) -> DataFrame:
    """``rows`` with the share price of their payload, null unless above 0, in the payload's place."""
    fields = top_level_map(F.col("info_json"))
    priced = rows.withColumn("price", F.when(is_whole_object(F.col("info_json"), fields), finite_double(fields["regularMarketPrice"])))
    return priced.withColumn("price", F.when(F.col("price") > 0, F.col("price"))).drop("info_json")


def growth_since(listing: DataFrame, cache: DataFrame) -> DataFrame:
    """(month, ticker, growth): how each listed ticker's price has changed from the end of each month up to now.

    1 means that it has doubled.  Tickers without both prices, or with nothing
    fetched since, have no row.
    """
    now = _with_price(scan_snapshot(cache).select("ticker", "info_json", "fetched_at"))
    now = now.select("ticker", F.col("price").alias("price_now"), F.col("fetched_at").alias("fetched_now"))
    then = _by_month(listing, cache, _with_price).join(now, "ticker").where(~F.col("fetched_at").eqNullSafe(F.col("fetched_now")))
    return then.select("month", "ticker", (F.col("price_now") / F.col("price") - 1).alias("growth")).where("growth is not null")


def pe_against_history(listing: DataFrame, cache: DataFrame) -> DataFrame:
    """Each listed ticker's P/E now beside its own past, in which every period weighs as much as it lasted.

    ``cheaper_share`` is the share of its past in which the P/E was lower than
    now.  Tickers without a P/E now, or without a dated one before, have no row.
    """
    periods = metrics_history(cache).select("ticker", "valid_from", "valid_to", "pe").where("pe is not null")
    periods = materialize(periods.join(listing.select("ticker").distinct(), "ticker", "left_semi"), "pe-periods")
    now = periods.where("valid_to is null").select("ticker", F.col("pe").alias("pe_now"))
    days = (F.unix_micros("valid_to") - F.unix_micros("valid_from")) / F.lit(86_400_000_000)
    past = periods.where("valid_to is not null and valid_from is not null").withColumn("days", days).join(now, "ticker")
    sums = past.groupBy("ticker", F.col("pe_now").alias("pe")).agg(
        F.sum("days").alias("past_days"),
        F.sum(F.col("days") * F.col("pe")).alias("weighted"),
        F.sum(F.when(F.col("pe") < F.col("pe_now"), F.col("days")).otherwise(0.0)).alias("cheaper"),
    )
    return sums.select(
        "ticker", "pe", "past_days", (F.col("weighted") / F.col("past_days")).alias("past_pe"), (F.col("cheaper") / F.col("past_days")).alias("cheaper_share")
    )
