"""Mix sources to target weights by temperature.

A source's weight is its share of all words raised to an exponent between 0
(all sources alike) and 1 (as they are), normalised.  The exponent is bisected
to the flattest mix that keeps to a repetition limit, or to the mix of a given
entropy.  Each source then fills its part of the budget with passes over its
documents.  A pass is a permutation: hashed blocks in order, and hashed order
within each block.  The last pass stops where the budget does.  Running totals are taken over block
sums first and inside single blocks after, so no source is ever sorted whole.
All of it is built from DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerscreen.session import materialize

# Documents per block of a permutation, on average.
BLOCK_ROWS = 2000

# Points that each look at the source totals tries, which halves the interval four times.
POINTS = 16


def _passes(share: Column, power: Column | float, total: Column, largest: Column, budget: float | None) -> Column:
    """How often a source is read: budget times weight over size, or at least once when no budget is given."""
    if budget is None:
        return F.pow(share / largest, power - F.lit(1.0))
    return F.pow(share, power - F.lit(1.0)) * F.lit(budget) / total


def find_exponent(
    sources: DataFrame, max_passes: float | None, target_entropy: float | None, budget: float | None
) -> float:
    """Smallest exponent that keeps to the repetition limit, or the one whose weights have the target entropy.

    An entropy below that of the sources as they are takes an exponent above 1;
    one that no exponent reaches is an error.

    ``sources`` holds one row per source with its share of all words;
    ``budget`` counts in units of the whole corpus.
    """
    low, high = 0.0, 1.0 if target_entropy is None else 64.0
    for _ in range(6):
        points = [low + (high - low) * k / POINTS for k in range(POINTS + 1)]
        found = sources.agg(
            F.max("share").alias("largest"),
            *[F.sum(F.pow("share", F.lit(x))).alias(f"sum{k}") for k, x in enumerate(points)],
            *[F.sum(F.pow("share", F.lit(x)) * F.log("share")).alias(f"log{k}") for k, x in enumerate(points)],
            F.min("share").alias("smallest"),
        ).first()
        if found["largest"] is None:
            return 1.0

        def meets(k: int, x: float, found=found) -> bool:
            if target_entropy is not None:
                return math.log(found[f"sum{k}"]) - x * found[f"log{k}"] / found[f"sum{k}"] <= target_entropy
            if budget is None:
                return (found["smallest"] / found["largest"]) ** (x - 1) <= max_passes
            return found["smallest"] ** (x - 1) * budget / found[f"sum{k}"] <= max_passes

        first = next((k for k, x in enumerate(points) if meets(k, x)), POINTS)
        if target_entropy is not None and high == 64.0 and not meets(first, points[first]):
            raise ValueError(f"no weights of these sources have an entropy of {target_entropy}")
        low, high = points[max(0, first - 1)], points[first]
    return high


def mix_sources(
    docs: DataFrame,
    source: str = "source",
    max_passes: float = 2.0,
    target_entropy: float | None = None,
    budget: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """One row per document and pass: doc_id, source, weight, pass_no, block_no, n_words, progress.

    Ordered by ``progress`` (0 to 1), the rows give the mix: every stretch of
    it holds the sources at their weights.  ``budget`` counts in units of the
    whole corpus; by default it is the least at which every document is used.
    ``target_entropy`` (in nats) replaces the repetition limit; where it is below
    the sources' own, only the largest source is used whole.  A null source
    is a source of its own.  Null texts and texts without words take nothing
    from a budget, and a source of such texts only is read once.  Rows that
    repeat a doc_id are separate documents.
    """
    if target_entropy is None and budget is not None and budget > max_passes:
        raise ValueError("a budget of more than max_passes times the corpus can't be met")
    words = F.coalesce(F.regexp_count(F.col("text"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = materialize(docs.select("doc_id", F.col(source).cast("string").alias("source"), words.alias("n_words")), "sized")
    totals = sized.groupBy("source").agg(F.sum("n_words").alias("source_words"), F.count("*").alias("source_rows"))
    whole = totals.agg(F.sum("source_words")).first()[0] or 0
    sources = materialize(totals.withColumn("share", F.col("source_words") / F.lit(max(1, whole))), "sources")

    filled = sources.filter("share > 0")
    power = find_exponent(filled, max_passes, target_entropy, budget)
    sums = filled.agg(F.sum(F.pow("share", F.lit(power))), F.max("share")).first()
    weight_sum, largest = sums[0] or 1.0, sums[1] or 1.0
    passes = _passes(F.col("share"), power, F.lit(weight_sum), F.lit(largest), budget)
    plan = sources.select(
        F.col("source").alias("of"),
        "source_words",
        F.when(F.col("share") > 0, F.pow("share", F.lit(power)) / weight_sum).otherwise(0.0).alias("weight"),
        F.when(F.col("share") > 0, F.round(passes, 9)).otherwise(1.0).alias("passes"),
        F.ceil(F.col("source_rows") / BLOCK_ROWS).alias("blocks"),
    )

    planned = sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    planned = planned.withColumn("pass_no", F.explode(F.sequence(F.lit(1), F.ceil("passes").cast("int"))))
    planned = planned.withColumn("place", F.xxhash64("doc_id", "pass_no", F.lit(seed)))
    planned = planned.withColumn("block_no", F.pmod(F.xxhash64("place"), F.col("blocks")))

    block = ["source", "pass_no", "block_no"]
    so_far = Window.partitionBy("source", "pass_no").orderBy("block_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = planned.groupBy(*block).agg(F.sum("n_words").alias("block_words"))
    starts = starts.select(
        *[F.col(c).alias(f"of_{c}") for c in block], F.coalesce(F.sum("block_words").over(so_far), F.lit(0)).alias("before_block")
    )
    inside = Window.partitionBy(*block).orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = planned.withColumn("before", F.coalesce(F.sum("n_words").over(inside), F.lit(0)))
    same_block = F.col("source").eqNullSafe(F.col("of_source"))
    for column in block[1:]:
        same_block &= F.col(column) == F.col(f"of_{column}")
    placed = placed.join(starts, same_block)
    done = F.col("pass_no") - 1 + (F.col("before_block") + F.col("before")) / F.greatest("source_words", F.lit(1))
    return placed.filter((done < F.col("passes")) | (F.col("pass_no") == 1) & (F.col("passes") >= 1)).select(
        "doc_id", "source", "weight", "pass_no", "block_no", "n_words", (done / F.col("passes")).alias("progress")
    )
