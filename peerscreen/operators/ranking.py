"""Top-k selection with a total, deterministic order.

Ties on the metric are broken by ticker, then file name, then line number,
so results never depend on partitioning.  The overall top-n is a bounded
sort per task (``TakeOrderedAndProject``); the per-industry top-m keeps a
literal bound so Spark limits each group on both sides of the shuffle
(``WindowGroupLimit``) and a large industry sends only m rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TIE_BREAK = ("ticker", "file_name", "line_no")


def ranking_order(metric: str, ascending: bool) -> list[Column]:
    """Sort keys: the metric in the screen's direction, then the tie-break columns."""
    first = F.col(metric).asc() if ascending else F.col(metric).desc()
    return [first, *[F.col(c).asc() for c in TIE_BREAK]]


def top_n_overall(rows: DataFrame, metric: str, n: int, ascending: bool, within: tuple[str, ...] = ()) -> DataFrame:
    """The best ``n`` rows over the whole table, or for each value of ``within``, numbered from 1 in ``rank``."""
    order = ranking_order(metric, ascending)
    if within:
        return _best_of_each(rows, within, order, n)
    best = rows.orderBy(*order).limit(n)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_m_per_industry(rows: DataFrame, metric: str, m: int, ascending: bool, within: tuple[str, ...] = ()) -> DataFrame:
    """The best ``m`` rows of each non-null industry, ``rank`` restarting at 1 per industry."""
    order = ranking_order(metric, ascending)
    return _best_of_each(rows.where(F.col("industry").isNotNull()), (*within, "industry"), order, m)


def _best_of_each(rows: DataFrame, keys: tuple[str, ...], order: list[Column], n: int) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(window).cast("long")).where(F.col("rank") <= F.lit(int(n)))
