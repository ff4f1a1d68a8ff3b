"""Screens: named rules that pick the best companies by one metric.

A screen is a value: its metric, direction, eligibility filter and the metric
whose industry mean is shown beside per-industry picks.  Every screen runs in
two modes, ``overall`` (top n of the market) and ``per_industry`` (top m of
each industry), and all modes share one code path.  Adding a screen to
``SCREENS`` gives it ranking, industry context and every report.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerscreen.operators.groups import industry_means, score_against_industry
from peerscreen.operators.ranking import TIE_BREAK, top_m_per_industry, top_n_overall

OVERALL = "overall"
PER_INDUSTRY = "per_industry"
MODES = (OVERALL, PER_INDUSTRY)

# Rows that a screen picks unless it says otherwise.
DEFAULT_TOP_OVERALL = 50
DEFAULT_TOP_PER_INDUSTRY = 2

# Metrics rows that a task ranks for all modes at once, on average.
ROWS_PER_TASK = 100_000

LONG_COLUMNS = (
    "ticker",
    "industry",
    "strategy",
    "mode",
    "rank",
    "metric_name",
    "metric_value",
    "industry_avg",
    "company_name",
    "listing_code",
)


@dataclass(frozen=True)
class Screen:
    """A screening rule.

    ``metric`` names the ranked column; ``relative`` makes it the row's
    value of ``base_metric`` divided by its industry's mean.  ``eligible``
    builds the row filter; ``avg_metric`` is the metric whose industry mean
    becomes ``industry_avg`` in per-industry mode (computed over all rows with
    a value, including rows the filter rejects).
    """

    name: str
    metric: str
    ascending: bool
    eligible: Callable[[], Column]
    avg_metric: str
    relative: bool = False
    base_metric: str | None = None
    top_overall: int = DEFAULT_TOP_OVERALL
    top_per_industry: int = DEFAULT_TOP_PER_INDUSTRY


def _not_null(c: str) -> Callable[[], Column]:
    return lambda: F.col(c).isNotNull()


def _positive(c: str) -> Callable[[], Column]:
    return lambda: F.col(c) > 0


SCREENS: dict[str, Screen] = {
    s.name: s
    for s in (
        Screen(
            "low_pe_relative_industry",
            "pe_relative",
            True,
            lambda: F.col("pe").isNotNull() & F.col("industry").isNotNull(),
            "pe",
            relative=True,
            base_metric="pe",
        ),
        Screen("low_pe_absolute", "pe", True, _not_null("pe"), "pe"),
        Screen("high_market_cap", "market_cap", False, _not_null("market_cap"), "market_cap"),
        Screen("high_eps", "eps", False, _not_null("eps"), "eps"),
        Screen("high_dividend_yield", "dividend_yield", False, _positive("dividend_yield"), "dividend_yield"),
        Screen("low_price_to_book", "price_to_book", True, _positive("price_to_book"), "price_to_book", top_overall=25),
    )
}


@dataclass(frozen=True)
class ScreenSpec:
    """One configured screen: its position, name and the two mode limits."""

    spec_pos: int
    name: str
    top_overall: int | None
    top_per_industry: int | None

    def limit(self, mode: str) -> int | None:
        """The mode's limit, or None when the mode is disabled (null, zero or negative)."""
        value = self.top_overall if mode == OVERALL else self.top_per_industry
        return value if value is not None and value > 0 else None


# What a run screens for unless it is configured: every screen but the custom one, with its own limits.
DEFAULT_SPECS = [
    ScreenSpec(place, s.name, s.top_overall, s.top_per_industry)
    for place, s in enumerate((s for s in SCREENS.values() if s.name != "low_price_to_book"), 1)
]


# The spec check in SQL over the screen_specs table, for cross-checking in another engine.
SCREEN_SPECS_CHECK_SQL = """
WITH checked AS (
    SELECT spec_pos,
           name,
           name IN ({known}) AS known,
           count(*) OVER (PARTITION BY name) > 1 AS repeated,
           coalesce(top_overall > 0, false) AS overall_enabled,
           coalesce(top_per_industry > 0, false) AS per_industry_enabled
    FROM screen_specs
)
SELECT *, CASE WHEN known AND NOT repeated THEN 'ok' ELSE 'error' END AS status
FROM checked
""".format(known=", ".join(f"'{n}'" for n in SCREENS))


def label(strategy: str, mode: str) -> str:
    return f"{strategy}_{mode}"


def screen_specs_check(specs: DataFrame) -> DataFrame:
    """Validate configured screens: known name, no repeats, and which modes are enabled."""
    known = F.col("name").isin(list(SCREENS))
    repeated = F.count(F.lit(1)).over(Window.partitionBy("name")) > 1
    return specs.select(
        "spec_pos",
        "name",
        known.alias("known"),
        repeated.alias("repeated"),
        F.coalesce(F.col("top_overall") > 0, F.lit(False)).alias("overall_enabled"),
        F.coalesce(F.col("top_per_industry") > 0, F.lit(False)).alias("per_industry_enabled"),
    ).withColumn(
        "status",
        F.when(F.col("known") & ~F.col("repeated"), F.lit("ok")).otherwise(F.lit("error")),
    )


def load_specs(specs: DataFrame) -> list[ScreenSpec]:
    """Bring the screen configuration to the driver, in run order, after validating it.

    Raises ``ValueError`` for unknown or repeated names, before any data is read.
    """
    # Only registered names without repeats reach the driver, so their number is bounded.
    failed = screen_specs_check(specs).where("status = 'error'")
    wrong = failed.agg(F.count("*").alias("n"), F.min("name").alias("name")).first()
    if wrong["n"]:
        raise ValueError(f"invalid screen specs: {wrong['n']} unknown or repeated, among them {wrong['name']!r}")
    rows = specs.select("spec_pos", "name", "top_overall", "top_per_industry").collect()
    loaded = sorted((ScreenSpec(r[0], r[1], r[2], r[3]) for r in rows), key=lambda s: s.spec_pos)
    validate_specs(loaded)
    return loaded


def validate_specs(specs: list[ScreenSpec]) -> None:
    """Reject unknown or repeated screen names."""
    names = [s.name for s in specs]
    unknown = sorted({n for n in names if n not in SCREENS}, key=str)
    repeated = sorted({n for n in names if names.count(n) > 1}, key=str)
    if unknown or repeated:
        raise ValueError(f"invalid screen specs: unknown {unknown}, repeated {repeated}")


def enabled_modes(specs: list[ScreenSpec]) -> list[tuple[ScreenSpec, str, int]]:
    """(spec, mode, limit) for every enabled mode, in run order."""
    return [(s, mode, s.limit(mode)) for s in specs for mode in MODES if s.limit(mode) is not None]


def screen_labels(specs: list[ScreenSpec]) -> list[str]:
    """Labels of the enabled modes in code-point order (the wide report's column order)."""
    return sorted((label(s.name, mode) for s, mode, _ in enabled_modes(specs)), key=lambda x: x.encode("utf-8"))


class ScreenRunner:
    """Runs screens over one metrics table, sharing the work they have in common.

    Industry means are aggregated once for all metrics; the peer-relative
    scoring is computed once per base metric and reused by both modes.
    With ``within``, every value of those columns, such as a month, is a
    market of its own, and the picks carry the columns.
    """

    def __init__(self, metrics: DataFrame, within: tuple[str, ...] = ()):
        self.metrics = metrics
        self.within = within
        self._means: DataFrame | None = None
        self._scored: dict[str, DataFrame] = {}

    def means(self) -> DataFrame:
        if self._means is None:
            self._means = industry_means(self.metrics, within=self.within)
        return self._means

    def candidates(self, screen: Screen) -> DataFrame:
        """Rows the screen may pick, with the ranked metric in column ``screen.metric``."""
        if screen.relative:
            base = screen.base_metric
            if base not in self._scored:
                self._scored[base] = score_against_industry(self.metrics, base, self.within)
            rows = self._scored[base]
        else:
            rows = self.metrics
        return rows.where(screen.eligible() & F.col(screen.metric).isNotNull())

    def select(self, screen: Screen, mode: str, limit: int) -> DataFrame:
        """One mode's picks in long format."""
        rows = self.candidates(screen)
        if mode == OVERALL:
            picked = top_n_overall(rows, screen.metric, limit, screen.ascending, self.within)
            avg = F.lit(None).cast("double")
        else:
            picked = top_m_per_industry(rows, screen.metric, limit, screen.ascending, self.within)
            means = self.means().select(*self.within, "industry", F.col(f"avg_{screen.avg_metric}").alias("industry_avg"))
            picked = picked.join(means, [*self.within, "industry"], "left")
            avg = F.col("industry_avg")
        return picked.select(
            *self.within,
            "ticker",
            "industry",
            F.lit(screen.name).alias("strategy"),
            F.lit(mode).alias("mode"),
            "rank",
            F.lit(screen.metric).alias("metric_name"),
            F.col(screen.metric).alias("metric_value"),
            avg.alias("industry_avg"),
            "company_name",
            "listing_code",
        )

    def run(self, specs: list[ScreenSpec]) -> DataFrame:
        """All enabled modes stacked, with ``spec_pos`` and ``mode_pos`` kept for ordering.

        The metrics are ranked in one pass: a row enters the ranking of each
        mode that may pick it, and every task keeps only the best of each
        mode and industry before those are exchanged.  Until then a row is there
        once per mode, so a task is given a bounded number of rows.
        """
        # Rankings of the whole market come first, so a ranking's number tells whether industries compete apart.
        modes = sorted(enabled_modes(specs), key=lambda m: MODES.index(m[1]))
        if not modes:
            schema = ", ".join(
                f"{c} {t}"
                for c, t in zip(
                    (*LONG_COLUMNS, "spec_pos", "mode_pos"),
                    ("string",) * 4 + ("bigint", "string", "double", "double", "string", "string", "int", "int"),
                )
            )
            own = "".join(f"{c} {t}, " for c, t in self.metrics.select(*self.within).dtypes)
            return self.metrics.sparkSession.createDataFrame([], own + schema)
        rows, tasks = self.metrics.join(self.means(), [*self.within, "industry"], "left"), math.ceil(self.metrics.count() / ROWS_PER_TASK)
        if tasks > 1:
            # After the join, which may deal rows out by industry.
            rows = rows.repartition(tasks, *self.within, *TIE_BREAK)
        for screen in {SCREENS[spec.name] for spec, _, _ in modes if SCREENS[spec.name].relative}:
            ratio = F.try_divide(F.col(screen.base_metric), F.col(f"avg_{screen.base_metric}"))
            rows = rows.withColumn(screen.metric, F.when(F.abs(ratio) < F.lit(float("inf")), ratio))
        entries = F.array_compact(F.array(*[_entry(at, SCREENS[spec.name], mode) for at, (spec, mode, _) in enumerate(modes, 1)]))
        rows = rows.select(*self.within, "ticker", "industry", "company_name", "listing_code", "file_name", "line_no", F.explode(entries).alias("e"))
        rows = rows.select("*", "e.*").drop("e")
        market_wide = sum(mode == OVERALL for _, mode, _ in modes)
        peers = F.when(F.col("ranking") > market_wide, F.col("industry"))
        order = Window.partitionBy(*self.within, "ranking", peers).orderBy("standing", *TIE_BREAK)
        best = rows.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= F.lit(max(top for _, _, top in modes)))
        about = F.array(*[_about(SCREENS[spec.name], spec.spec_pos, mode, top) for spec, mode, top in modes])
        picked = best.withColumn("of", F.element_at(about, F.col("ranking"))).where(F.col("rank") <= F.col("of.top"))
        return picked.select(
            *self.within,
            "ticker",
            "industry",
            "of.strategy",
            "of.mode",
            "rank",
            "of.metric_name",
            (F.col("standing") * F.col("of.direction")).alias("metric_value"),
            "industry_avg",
            "company_name",
            "listing_code",
            "of.spec_pos",
            "of.mode_pos",
        )


def _entry(ranking: int, screen: Screen, mode: str) -> Column:
    """How a row stands in a ranking, the lower the better, or null if it may not be picked."""
    value = F.col(screen.metric)
    may = screen.eligible() & value.isNotNull()
    average = F.lit(None).cast("double")
    if mode == PER_INDUSTRY:
        may &= F.col("industry").isNotNull()
        average = F.col(f"avg_{screen.avg_metric}")
    standing = value if screen.ascending else -value
    return F.when(may, F.struct(F.lit(ranking).alias("ranking"), standing.alias("standing"), average.alias("industry_avg")))


def _about(screen: Screen, spec_pos: int, mode: str, top: int) -> Column:
    """What all picks of a ranking have in common."""
    return F.struct(
        F.lit(screen.name).alias("strategy"),
        F.lit(mode).alias("mode"),
        F.lit(screen.metric).alias("metric_name"),
        F.lit(1.0 if screen.ascending else -1.0).alias("direction"),
        F.lit(top).alias("top"),
        F.lit(spec_pos).alias("spec_pos"),
        F.lit(MODES.index(mode)).alias("mode_pos"),
    )


def stacking_order() -> list[Column]:
    """Order of the long report: spec, overall before per-industry, industry (per-industry only), rank."""
    industry_key = F.when(F.col("mode") == PER_INDUSTRY, F.col("industry"))
    return [F.col("spec_pos"), F.col("mode_pos"), industry_key.asc_nulls_first(), F.col("rank")]


def run_screens(metrics: DataFrame, specs: list[ScreenSpec]) -> DataFrame:
    """The long report: every enabled mode's picks, in stacking order."""
    stacked = ScreenRunner(metrics).run(specs)
    return stacked.orderBy(*stacking_order()).select(*LONG_COLUMNS)


def screen_mode(metrics: DataFrame, name: str, mode: str, limit: int) -> DataFrame:
    """One screen in one mode, in rank order (by industry first in per-industry mode)."""
    picked = ScreenRunner(metrics).select(SCREENS[name], mode, limit)
    order = [F.col("rank")] if mode == OVERALL else [F.col("industry"), F.col("rank")]
    return picked.orderBy(*order)


def screen_eligibility(metrics: DataFrame, specs: list[ScreenSpec]) -> DataFrame:
    """Rows passing each configured screen's filter, per industry (null included)."""
    names = [s.name for s in specs]
    counts = metrics.groupBy("industry").agg(
        *[F.count_if(F.coalesce(SCREENS[n].eligible(), F.lit(False))).alias(f"e{i}") for i, n in enumerate(names)]
    )
    rows = F.explode(
        F.array(*[F.struct(F.lit(n).alias("strategy"), F.col(f"e{i}").alias("eligible")) for i, n in enumerate(names)])
    ).alias("r")
    return (
        counts.select("industry", rows)
        .select("r.strategy", "industry", F.col("r.eligible").cast("long").alias("eligible"))
        .where(F.col("eligible") > 0)
    )
