"""What a run's screens never saw."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscreen.functions.cleaning import strip_white_space
from peerscreen.plans.screens import SCREENS, ScreenSpec
from peerscreen.sources.snapshot import failed_lookups


def _code(ticker: str) -> Column:
    """The listing code in a ticker, in lower case."""
    return F.lower(strip_white_space(F.substring_index(ticker, ".", 1)))


def unscreened_companies(metrics: DataFrame, cache: DataFrame, specs: list[ScreenSpec]) -> DataFrame:
    """Tickers of ``metrics`` that no configured screen could consider, and why.

    ``reason`` is 'no payload' if the ticker's current payload is unusable,
    which often comes from a failed lookup or a mistyped code, else 'no
    values'.  ``similar_ticker`` then names a stored ticker with a usable
    payload and the same code, apart from case, white space and exchange.
    """
    considered = reduce(Column.__or__, [F.coalesce(SCREENS[s.name].eligible(), F.lit(False)) for s in specs], F.lit(False))
    unseen = metrics.groupBy("ticker").agg(F.max(considered).alias("considered")).where("not considered").select("ticker")
    failed = failed_lookups(cache, metrics).select("ticker", F.lit("no payload").alias("reason"))
    usable = cache.select("ticker").distinct().join(failed, "ticker", "left_anti")
    similar = usable.groupBy(_code("ticker").alias("code")).agg(F.min("ticker").alias("similar_ticker"))
    # Only tickers without a payload have a code to look for.
    rows = unseen.join(failed, "ticker", "left").withColumn("code", F.when(F.col("reason").isNotNull(), _code("ticker")))
    return rows.join(similar, "code", "left").select("ticker", F.coalesce("reason", F.lit("no values")).alias("reason"), "similar_ticker")
