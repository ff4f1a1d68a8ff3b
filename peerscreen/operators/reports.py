"""Report shapes built from the stacked selections (the long report).

Selections are bounded by the screens' limits, so these aggregates are small;
they are still plain DataFrame aggregates with no driver-side loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscreen.plans.screens import PER_INDUSTRY, ScreenSpec, enabled_modes


def distinct_tickers(long: DataFrame) -> DataFrame:
    """Every selected ticker once, in code-point order."""
    return long.select("ticker").where(F.col("ticker").isNotNull()).distinct().orderBy("ticker")


def _selection_order():
    """Stacking position of a long row: spec, mode, industry (per-industry only), rank."""
    industry_key = F.when(F.col("mode") == PER_INDUSTRY, F.col("industry"))
    return F.struct(
        F.col("spec_pos"),
        F.col("mode_pos"),
        F.coalesce(industry_key.isNotNull(), F.lit(False)).alias("has_industry"),
        F.coalesce(industry_key, F.lit("")).alias("industry"),
        F.col("rank"),
    )


def selections_wide(stacked: DataFrame, labels: list[str]) -> DataFrame:
    """One row per selected ticker with its rank and value under every label.

    ``stacked`` is the long report with ``spec_pos`` and ``mode_pos``.  The
    rank is the smallest among the ticker's rows with the label; the value is
    that of the first such row in stacking order.  ``selected_in`` lists the
    labels that picked the ticker, in label order.
    """
    rows = stacked.where(F.col("ticker").isNotNull()).withColumn("order", _selection_order()).withColumn(
        "label", F.concat_ws("_", "strategy", "mode")
    )
    industry = rows.groupBy("ticker").agg(
        F.min_by("industry", F.when(F.col("industry").isNotNull(), F.col("order"))).alias("industry")
    )
    if labels:
        pivoted = rows.groupBy("ticker").pivot("label", labels).agg(
            F.min("rank").alias("rank"), F.min_by("metric_value", F.col("order")).alias("value")
        )
    else:
        pivoted = rows.select("ticker").distinct()
    wide = industry.join(pivoted, "ticker", "inner")
    rank_cols = [F.col(f"{lb}_rank").cast("long").alias(f"{lb}_rank") for lb in labels]
    value_cols = [F.col(f"{lb}_value").cast("double").alias(f"{lb}_value") for lb in labels]
    selected_in = F.concat_ws(
        ", ", *[F.when(F.col(f"{lb}_rank").isNotNull(), F.lit(lb)) for lb in labels]
    ) if labels else F.lit("")
    return wide.select("ticker", "industry", *rank_cols, *value_cols, selected_in.alias("selected_in")).orderBy(
        "ticker"
    )


def multi_screen_tickers(wide: DataFrame, labels: list[str]) -> DataFrame:
    """Tickers picked under two or more labels, most-picked first."""
    picks = sum((F.col(f"{lb}_rank").isNotNull().cast("long") for lb in labels), F.lit(0).cast("long"))
    return (
        wide.select("ticker", "industry", picks.alias("screens"), "selected_in")
        .where(F.col("screens") >= 2)
        .orderBy(F.desc("screens"), F.asc("ticker"))
    )


def selection_counts(long: DataFrame, specs: list[ScreenSpec]) -> DataFrame:
    """Rows and distinct tickers of every mode that ran, modes without picks included."""
    spark = long.sparkSession
    ran = spark.createDataFrame(
        [(s.name, mode, i) for i, (s, mode, _) in enumerate(enabled_modes(specs))],
        "strategy string, mode string, pos int",
    )
    counts = long.groupBy("strategy", "mode").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("ticker").alias("tickers")
    )
    return (
        ran.join(counts, ["strategy", "mode"], "left")
        .orderBy("pos")
        .select(
            "strategy",
            "mode",
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.col("tickers"), F.lit(0)).cast("long").alias("tickers"),
        )
    )


def run_counts(listing: DataFrame, long: DataFrame) -> DataFrame:
    """Headline counts of a run: listing rows and tickers, selection rows and tickers."""
    loaded = listing.agg(
        F.count(F.lit(1)).alias("tickers_loaded"), F.count_distinct("ticker").alias("distinct_tickers")
    ).withColumn("k", F.lit(1))
    selected = long.agg(
        F.count(F.lit(1)).alias("selected_rows"), F.count_distinct("ticker").alias("selected_tickers")
    ).withColumn("k", F.lit(1))
    return loaded.join(selected, "k").select(
        F.col("tickers_loaded").cast("long"),
        F.col("distinct_tickers").cast("long"),
        F.col("selected_rows").cast("long"),
        F.col("selected_tickers").cast("long"),
    )

