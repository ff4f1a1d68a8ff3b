"""Industry statistics: means, exact and approximate medians, peer-relative scores.

Means and counts are plain partial aggregates.  Exact medians are computed
without gathering a group's values into one task: equal values are counted,
the counts are range-partitioned on (metric, industry, value), and running
totals over tasks, then within one task, lead to the middle of each group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerscreen.functions.payloads import METRICS
from peerscreen.session import materialize

# Relative accuracy of approximate medians: rank error at most n / accuracy.
APPROX_ACCURACY = 10_000


def _long_values(metrics: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """(metric, industry, value) for every non-null metric value."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in names])
    return (
        metrics.select("industry", F.explode(pairs).alias("p"))
        .select(F.col("p.metric").alias("metric"), "industry", F.col("p.value").alias("value"))
        .where(F.col("value").isNotNull())
    )


def _same_group(left: DataFrame, right: DataFrame, keys: tuple[str, ...]) -> Column:
    """Null-safe equality on the group keys, so the null industry forms a group."""
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond


def _counted_by_range(values: DataFrame, keys: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Distinct values with their copies, spread over tasks by range, and what each task holds of a group.

    The second table has one row per group and task: ``held`` values there,
    ``offset`` smaller ones in earlier tasks, and ``n`` in the whole group.
    """
    copies = F.sum("copies") if "copies" in values.columns else F.count("*")
    counted = values.groupBy(*keys, "value").agg(copies.alias("copies"))
    counted = counted.repartitionByRange(*keys, "value").withColumn("pid", F.spark_partition_id())
    # Written once, so every later read sees the same tasks' shares.
    counted = materialize(counted, "value-counts")
    pieces = counted.groupBy(*keys, "pid").agg(F.sum("copies").alias("held"))
    group = Window.partitionBy(*keys)
    before = group.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        *keys, "pid", "held", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset"), F.sum("held").over(group).alias("n")
    )
    return counted, pieces


def _join_pieces(counted: DataFrame, pieces: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Join on the group, null included, and the task."""
    others = [c for c in pieces.columns if c not in (*keys, "pid")]
    renamed = pieces.select(*[F.col(k).alias(f"of_{k}") for k in (*keys, "pid")], *others)
    same = F.col("pid") == F.col("of_pid")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"of_{k}"))
    return counted.join(renamed, same).drop(*[f"of_{k}" for k in (*keys, "pid")])


def exact_medians(values: DataFrame, keys: tuple[str, ...] = ("metric", "industry")) -> DataFrame:
    """Exact median of ``value`` per group: the mean of the two middle values for even counts.

    ``values`` holds the group keys and a non-null ``value``, and may say in
    ``copies`` how often each row counts.  Equal values are counted first, so a frequent value is one row, and the different ones are
    spread by range, so no task holds more than its share of a group.
    """
    counted, pieces = _counted_by_range(values, keys)
    # 1-based positions of the middle values: equal for an odd count.
    middle = F.array_distinct(F.array(F.floor((F.col("n") + 1) / 2), F.ceil((F.col("n") + 1) / 2)))
    targets = pieces.withColumn("position", F.explode(middle)).where(
        (F.col("position") > F.col("offset")) & (F.col("position") <= F.col("offset") + F.col("held"))
    )
    targets = targets.select(*keys, "pid", "offset", "position")
    share = Window.partitionBy(*keys, "pid", "position").orderBy("value")
    placed = _join_pieces(counted, targets, keys).withColumn("reached", F.col("offset") + F.sum("copies").over(share))
    picked = placed.where((F.col("position") <= F.col("reached")) & (F.col("position") > F.col("reached") - F.col("copies")))
    return picked.groupBy(*keys).agg(F.avg("value").alias("median"))


def values_below(values: DataFrame, keys: tuple[str, ...] = ("metric", "industry")) -> DataFrame:
    """(keys, value, below, n): for each distinct value, how many of its group's ``n`` values are smaller."""
    counted, pieces = _counted_by_range(values, keys)
    so_far = Window.partitionBy(*keys, "pid").orderBy("value")
    below = F.col("offset") + F.sum("copies").over(so_far) - F.col("copies")
    return _join_pieces(counted, pieces, keys).select(*keys, "value", below.alias("below"), "n")


def _profile_frame(stats: DataFrame, medians: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Means and counts per industry beside its medians."""
    wide = medians.groupBy("industry").pivot("metric", list(names)).agg(F.first("median"))
    joined = stats.join(wide, _same_group(stats, wide, ("industry",)), "left")
    cols = [stats["industry"]]
    for m in names:
        cols += [
            F.col(f"avg_{m}"),
            wide[m].alias(f"median_{m}"),
            F.col(f"n_{m}").cast("long").alias(f"n_{m}"),
        ]
    return joined.select(*cols).orderBy(F.asc_nulls_last("industry"))


def _means_and_counts(metrics: DataFrame, names: tuple[str, ...]) -> DataFrame:
    return metrics.groupBy("industry").agg(
        *[agg for m in names for agg in (F.avg(m).alias(f"avg_{m}"), F.count(m).alias(f"n_{m}"))]
    )


def industry_profile(metrics: DataFrame, names: tuple[str, ...] = METRICS) -> DataFrame:
    """Mean, exact median and non-null count of every metric per industry, null industry included."""
    medians = exact_medians(_long_values(metrics, names))
    return _profile_frame(_means_and_counts(metrics, names), medians, names)


# Stands for a metrics row as such among the counted values, so that an industry without any value is counted too.
ROWS = "rows"


def value_counts(metrics: DataFrame, names: tuple[str, ...] = METRICS) -> DataFrame:
    """(industry, metric, value, copies): how often each value occurs.  Subtracting such counts takes rows out again."""
    values = _long_values(metrics.withColumn(ROWS, F.lit(0.0)), (*names, ROWS))
    return values.groupBy("industry", "metric", "value").agg(F.count("*").alias("copies"))


def profile_from_counts(counts: DataFrame, names: tuple[str, ...] = METRICS) -> DataFrame:
    """The industry profile of the metrics rows whose ``value_counts`` are given."""

    def total(metric: str, amount: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("metric") == metric, amount)), F.lit(0))

    stats = counts.groupBy("industry").agg(
        *[
            agg
            for m in names
            for agg in (
                F.try_divide(total(m, F.col("value") * F.col("copies")), total(m, F.col("copies"))).alias(f"avg_{m}"),
                total(m, F.col("copies")).alias(f"n_{m}"),
            )
        ]
    )
    return _profile_frame(stats, exact_medians(counts.where(F.col("metric") != ROWS)), names)


def industry_profile_approx(
    metrics: DataFrame, names: tuple[str, ...] = METRICS, accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """The industry profile with medians from a bounded-memory quantile sketch."""
    medians = (
        _long_values(metrics, names)
        .groupBy("metric", "industry")
        .agg(F.percentile_approx("value", 0.5, accuracy).alias("median"))
    )
    return _profile_frame(_means_and_counts(metrics, names), medians, names)


def industry_means(metrics: DataFrame, names: tuple[str, ...] = METRICS, within: tuple[str, ...] = ()) -> DataFrame:
    """Mean of each metric per non-null industry, over all rows with a value."""
    return (
        metrics.where(F.col("industry").isNotNull())
        .groupBy(*within, "industry")
        .agg(*[F.avg(m).alias(f"avg_{m}") for m in names])
    )


def industry_mean(metrics: DataFrame, metric: str = "pe") -> DataFrame:
    """Mean of one metric per industry, cheapest first; industries without values are left out."""
    return (
        metrics.where(F.col(metric).isNotNull() & F.col("industry").isNotNull())
        .groupBy("industry")
        .agg(F.avg(metric).alias(f"avg_{metric}"))
        .orderBy(f"avg_{metric}", "industry")
    )


def score_against_industry(metrics: DataFrame, metric: str = "pe", within: tuple[str, ...] = ()) -> DataFrame:
    """Metrics rows with a value and an industry, plus the industry mean and the ratio to it.

    The per-industry means are a small side table, which adaptive execution
    broadcasts by its measured size; a shuffle join splits large industries.  Non-finite ratios are dropped.
    """
    avg_col = f"avg_{metric}"
    rel_col = f"{metric}_relative"
    rows = metrics.where(F.col(metric).isNotNull() & F.col("industry").isNotNull())
    means = rows.groupBy(*within, "industry").agg(F.avg(metric).alias(avg_col))
    ratio = F.try_divide(F.col(metric), F.col(avg_col))
    return (
        rows.join(means, [*within, "industry"], "inner")
        .withColumn(rel_col, ratio)
        .where(F.abs(F.col(rel_col)) < F.lit(float("inf")))
    )


def relative_to_industry(metrics: DataFrame, metric: str = "pe") -> DataFrame:
    """Each row's metric divided by its industry's mean, the row itself included in the mean."""
    return score_against_industry(metrics, metric).select(
        "file_name", "line_no", "ticker", "industry", metric, f"avg_{metric}", f"{metric}_relative"
    )


def industry_metric_outliers(metrics: DataFrame, k: float = 20.0, names: tuple[str, ...] = METRICS) -> DataFrame:
    """Values more than ``k`` median absolute deviations above their industry's median.

    Rows without an industry form one group.  Where most values are equal the
    deviation is 0, and every value above the median is flagged.
    """
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in names])
    rows = metrics.select("file_name", "line_no", "ticker", "industry", F.explode(pairs).alias("p"))
    rows = rows.select("file_name", "line_no", "ticker", "industry", "p.*").where(F.col("value").isNotNull())

    def of_group(medians: DataFrame) -> DataFrame:
        return medians.select(F.col("metric").alias("of_metric"), F.col("industry").alias("of_industry"), "median")

    same = (F.col("metric") == F.col("of_metric")) & F.col("industry").eqNullSafe(F.col("of_industry"))
    medians = materialize(exact_medians(rows.select("metric", "industry", "value")), "medians")
    placed = rows.join(of_group(medians), same).drop("of_metric", "of_industry")
    deviations = placed.select("metric", "industry", F.abs(F.col("value") - F.col("median")).alias("value"))
    spread = of_group(exact_medians(deviations)).withColumnRenamed("median", "mad")
    bounded = placed.join(spread, same).withColumn("bound", F.col("median") + F.lit(float(k)) * F.col("mad"))
    return bounded.where(F.col("value") > F.col("bound")).select(
        "file_name", "line_no", "ticker", "industry", "metric", "value", "median", "mad", "bound"
    )


def industry_standing(metrics: DataFrame, names: tuple[str, ...] = METRICS) -> DataFrame:
    """For every company with an industry, the share of its peers that are lower, per metric.

    Null where the company has no value or is the only one with a value.
    """
    rows = metrics.where(F.col("industry").isNotNull()).withColumn("row_id", F.monotonically_increasing_id())
    # Stored, so a repeated listing row keeps its number in every later read.
    rows = materialize(rows.select("row_id", "file_name", "line_no", "ticker", "industry", *names), "peers")
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in names])
    each = rows.select("row_id", "industry", F.explode(pairs).alias("p")).select("row_id", "industry", "p.*")
    each = each.where(F.col("value").isNotNull())
    ranked = each.join(values_below(each.select("metric", "industry", "value")), ["metric", "industry", "value"])
    share = F.try_divide(F.col("below"), F.col("n") - 1)
    standings = ranked.groupBy("row_id").agg(*[F.max(F.when(F.col("metric") == m, share)).alias(f"{m}_standing") for m in names])
    return rows.join(standings, "row_id", "left").select(
        "file_name", "line_no", "ticker", "industry", *[f"{m}_standing" for m in names]
    )
