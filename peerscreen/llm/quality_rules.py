"""Quality rules whose cutoffs carry a guarantee against false rejections.

A rule rejects a text when a ratio, such as symbols per character, exceeds a
cutoff.  Cutoffs come from a fixed grid.  Starting without rules, each step
tightens one rule by one cutoff, in a fixed order from loose to strict.  For each
stratum (by default the language), labelled good texts count how many all rules
together would reject after each step.  An exact binomial test then asks whether
the true share of good texts rejected could still exceed ``max_rejected``.  The
steps are taken until the first that the test doesn't clear.  As the order is
fixed and ends there, every step can be tested at the full level, ``risk``
divided by the number of strata, and all guarantees hold together with
probability ``1 - risk``.  A stratum with too few labels takes no step (four
strata need 217 good texts each), and its texts all stay.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerscreen.llm.signals import COUNT_FIELDS, COUNTS, add_counts
from peerscreen.llm.text import text_bytes
from peerscreen.session import materialize


def _ratio(rule: str) -> Column:
    count, whole, _ = RULES[rule]
    return F.col(count) / F.greatest(F.col(whole), F.lit(1))


SHARES = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7)

# Each rule's ratio, as a count and what it is divided by, and its grid of cutoffs.
RULES: dict[str, tuple[str, str, tuple[float, ...]]] = {
    "symbols": ("n_symbols", "word_chars", SHARES),
    "repeated_words": ("n_repeat_words", "n_words", SHARES),
    "duplicate_lines": ("n_dup_lines", "n_lines", SHARES),
    "capitals": ("n_upper", "word_chars", SHARES),
    "exclamations": ("n_exclaims", "n_words", SHARES),
    "word_length": ("word_chars", "n_words", (7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 20.0)),
}

# Each step's rule and new cutoff: all rules take their loosest cutoff, then their next.
STEPS = [
    (rule, sorted(grid, reverse=True)[turn])
    for turn in range(max(len(grid) for *_, grid in RULES.values()))
    for rule, (*_, grid) in RULES.items()
    if turn < len(grid)
]


def binomial_tail(rejected: int, total: int, share: float) -> float:
    """Exact probability of at most ``rejected`` among ``total`` when each is rejected with probability ``share``."""
    k = np.arange(1, rejected + 1)
    steps = np.log(total - k + 1) - np.log(k) + math.log(share) - math.log1p(-share)
    logs = total * math.log1p(-share) + np.concatenate([[0.0], np.cumsum(steps)])
    return float(min(1.0, np.exp(logs).sum()))


def safe_cutoffs(labelled: DataFrame, max_rejected: float, risk: float) -> DataFrame:
    """(stratum, rule, cutoff): each rule's cutoff after the last safe step; ``labelled`` holds the good texts' counts."""
    first = F.least(*[F.when(_ratio(rule) > cutoff, F.lit(k)) for k, (rule, cutoff) in enumerate(STEPS)])
    counted = labelled.select("stratum", first.alias("first")).groupBy("stratum").agg(
        F.count("*").alias("total"), F.array(*[F.count_if(F.col("first") <= k) for k in range(len(STEPS))]).alias("rejected")
    )
    counted = materialize(counted, "cutoff-tests")
    level = risk / max(1, counted.count())

    @F.pandas_udf("int")
    def safe_steps(rejected: pd.Series, total: pd.Series) -> pd.Series:
        def steps(counts, n: int) -> int:
            return next((k for k, r in enumerate(counts) if binomial_tail(int(r), n, max_rejected) > level), len(STEPS))

        return pd.Series([steps(r, int(n)) for r, n in zip(rejected, total, strict=True)], dtype="int32")

    steps = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff")) for rule, cutoff in STEPS])
    taken = counted.select("stratum", safe_steps("rejected", "total").alias("n")).select("stratum", F.explode(F.slice(steps, 1, F.col("n"))).alias("step"))
    return taken.groupBy("stratum", "step.rule").agg(F.min("step.cutoff").alias("cutoff"))


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_rejected: float = 0.02,
    risk: float = 0.05,
    already_rejected: Column | None = None,
) -> DataFrame:
    """One row per text: doc_id, stratum, the counts, and ``broken``, the names of the rules it breaks.

    ``labels`` holds doc_id and quality (1: good).  Texts for which the condition
    ``already_rejected`` on the counts holds don't count as good texts to spare, as
    the caller drops them anyway.  Null texts count as empty
    and break no rule; a null stratum is a stratum of its own.  Rows that
    repeat a doc_id are judged each by themselves.
    """
    texts = docs.select("doc_id", F.col(stratum).cast("string").alias("stratum"), text_bytes().alias("text"))
    kind = dict(docs.dtypes)["doc_id"]
    counts = materialize(texts.mapInArrow(add_counts, f"doc_id {kind}, stratum string, {COUNT_FIELDS}"), "counts")
    good = labels.filter("quality = 1").select("doc_id").distinct()
    spared = counts if already_rejected is None else counts.filter(~already_rejected)
    cutoffs = safe_cutoffs(spared.join(good, "doc_id", "left_semi"), max_rejected, risk)
    by_stratum = cutoffs.groupBy(F.col("stratum").alias("of")).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")
    )
    judged = counts.join(by_stratum, F.col("stratum").eqNullSafe(F.col("of")), "left")
    broken = [F.when(_ratio(rule) > F.col("cutoffs")[rule], F.lit(rule)) for rule in RULES]
    return judged.select("doc_id", "stratum", *COUNTS, F.array_compact(F.array(*broken)).alias("broken"))
