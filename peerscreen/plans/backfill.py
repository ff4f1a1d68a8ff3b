"""Screens as they would have looked at the end of each past month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerscreen.plans.screens import ScreenRunner, ScreenSpec
from peerscreen.session import materialize


def screen_months(metrics: DataFrame, specs: list[ScreenSpec]) -> DataFrame:
    """All enabled screens over each month of ``metrics``, in one pass for all months."""
    return ScreenRunner(metrics, within=("month",)).run(specs)


def selection_changes(selections: DataFrame, months: DataFrame) -> DataFrame:
    """Tickers selected in only one of two successive months, per screen and mode.

    ``months`` lists every month that was screened, with or without selections.
    ``month`` is the later of the two, ``rank`` the ticker's best rank in the
    month that selected it.
    """
    in_order = Window.orderBy("month")
    # One row per calendar month.
    calendar = months.select("month", F.lag("month").over(in_order).alias("before"), F.lead("month").over(in_order).alias("after"))
    picks = selections.groupBy("month", "strategy", "mode", "ticker").agg(F.min("rank").alias("rank"))
    own = Window.partitionBy("strategy", "mode", "ticker").orderBy("month")
    picks = picks.join(calendar, "month").select(
        "*", F.lag("month").over(own).alias("last_seen"), F.lead("month").over(own).alias("next_seen")
    )
    entered = F.col("before").isNotNull() & ~F.col("before").eqNullSafe(F.col("last_seen"))
    left = F.col("after").isNotNull() & ~F.col("after").eqNullSafe(F.col("next_seen"))
    changes = F.array_compact(
        F.array(
            F.when(entered, F.struct("month", F.lit("entered").alias("change"))),
            F.when(left, F.struct(F.col("after").alias("month"), F.lit("left").alias("change"))),
        )
    )
    return picks.select("strategy", "mode", "ticker", "rank", F.explode(changes).alias("c")).select(
        "c.month", "strategy", "mode", "ticker", "c.change", "rank"
    )


def screen_returns(selections: DataFrame, growth: DataFrame) -> DataFrame:
    """How each month's picks have done since, per screen and mode, beside the whole market.

    ``growth`` (month, ticker, growth) covers all listed tickers.  Each ticker
    counts once; ``priced`` is how many of the picks have a growth.
    """
    growth = materialize(growth, "growth")
    market = growth.groupBy("month").agg(F.avg("growth").alias("market_growth"))
    picks = selections.select("month", "strategy", "mode", "ticker").distinct().join(growth, ["month", "ticker"], "left")
    done = picks.groupBy("month", "strategy", "mode").agg(
        F.count("*").alias("picks"), F.count("growth").alias("priced"), F.avg("growth").alias("growth")
    )
    return done.join(market, "month", "left").select("month", "strategy", "mode", "picks", "priced", "growth", "market_growth")
