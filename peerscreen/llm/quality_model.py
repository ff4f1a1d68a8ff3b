"""A quality classifier that stays readable: an additive model of lookup tables.

The model is a sum of one table per feature and one per chosen pair of
features, read at the feature's bin.  Boosting goes round the features in
turn; each step fits a shallow tree to the current residuals of one feature
and adds it to that feature's table.  The pairs whose trees explain most of what
the single tables leave get tables of their own.  Scoring a text is a few table
reads and additions, done for whole batches at once.

Features describe the form of a text only.  The model is fitted on at most
``SAMPLE_ROWS`` labelled rows, picked by a hash of the id.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerscreen.llm.signals import COUNT_FIELDS, COUNTS, add_counts
from peerscreen.llm.text import text_bytes
from peerscreen.session import materialize

SAMPLE_ROWS = 40_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 120
RATE = 0.2
# Stands for this many texts of average residual in every leaf.
RIDGE = 5.0


def features(counts: np.ndarray) -> np.ndarray:
    """Ratios that describe a text's form, from the columns of ``COUNTS``."""
    c = dict(zip(COUNTS, counts.T.astype(float), strict=True))
    words, chars, lines = (np.maximum(c[n], 1) for n in ("n_words", "word_chars", "n_lines"))
    return np.stack(
        [
            np.log1p(c["n_words"]), c["word_chars"] / words, c["n_symbols"] / chars, c["n_dup_lines"] / lines,
            c["n_repeat_words"] / words, c["n_upper"] / chars, c["n_digits"] / chars, c["n_exclaims"] / words,
            c["n_stops"] / words, c["n_distinct_words"] / words, c["n_words"] / lines,
        ],
        axis=1,
    )


def _leaf(gradient, weight):
    return gradient / (weight + RIDGE * 0.1)


def _gain(gradient, weight):
    return gradient * gradient / (weight + RIDGE * 0.1)


def shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf value of every bin after up to ``depth`` levels of best splits."""
    values = np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))
    if depth and len(gradient) > 1:
        left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gains = _gain(left_g, left_w) + _gain(gradient.sum() - left_g, weight.sum() - left_w)
        at = int(np.argmax(gains)) + 1
        if gains[at - 1] > _gain(gradient.sum(), weight.sum()) + 1e-9:
            values[:at] = shallow_tree(gradient[:at], weight[:at], depth - 1)
            values[at:] = shallow_tree(gradient[at:], weight[at:], depth - 1)
    return values


def corner_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of the best cross-shaped split of a pair's grid."""
    g = np.pad(gradient.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    w = np.pad(weight.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    inner = slice(1, -1)

    def corners(s):
        a, top, left = s[inner, inner], s[inner, -1:], s[-1:, inner]
        return a, top - a, left - a, s[-1, -1] - top - left + a

    gains = sum(_gain(x, y) for x, y in zip(corners(g), corners(w), strict=True))
    i, j = np.unravel_index(np.argmax(gains), gains.shape)
    leaves = [_leaf(x[i, j], y[i, j]) for x, y in zip(corners(g), corners(w), strict=True)]
    values = np.empty_like(gradient)
    values[: i + 1, : j + 1], values[: i + 1, j + 1 :], values[i + 1 :, : j + 1], values[i + 1 :, j + 1 :] = leaves
    return float(gains[i, j]), values


@dataclass
class AdditiveModel:
    edges: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    base: float = 0.0
    tables: np.ndarray | None = None
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def _bins(self, rows: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, k], side="right") for k, e in enumerate(edges)])

    def raw_scores(self, rows: np.ndarray) -> np.ndarray:
        bins, coarse = self._bins(rows, self.edges), self._bins(rows, self.coarse)
        total = np.full(len(rows), self.base)
        for table, place in zip(self.tables, bins, strict=True):
            total += table[place]
        for (a, b), table in self.pairs.items():
            total += table[coarse[a], coarse[b]]
        return total

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.raw_scores(rows)))


def fit(rows: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit by cyclic boosting on the logistic loss.  Without both labels the model is constant."""
    width = rows.shape[1]
    rate = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(base=float(np.log(rate / (1 - rate))), tables=np.zeros((width, BINS)))
    for column in rows.T:
        cuts = np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) if len(column) else np.zeros(0)
        model.edges.append(cuts)
        model.coarse.append(cuts[:: -(-len(cuts) // (PAIR_BINS - 1)) or 1])
    if labels.min(initial=1) == labels.max(initial=0) or not len(labels):
        return model
    bins, coarse = model._bins(rows, model.edges), model._bins(rows, model.coarse)
    total = np.full(len(rows), model.base)

    def residuals(total):
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(ROUNDS):
        for k in range(width):
            gradient, weight = residuals(total)
            step = RATE * shallow_tree(np.bincount(bins[k], gradient, BINS), np.bincount(bins[k], weight, BINS))
            model.tables[k] += step
            total += step[bins[k]]

    def grid(pair, values):
        place = coarse[pair[0]] * PAIR_BINS + coarse[pair[1]]
        return np.bincount(place, values, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS)

    gradient, weight = residuals(total)
    gains = {p: corner_tree(grid(p, gradient), grid(p, weight))[0] for p in combinations(range(width), 2)}
    for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]:
        model.pairs[pair] = np.zeros((PAIR_BINS, PAIR_BINS))
    for _ in range(ROUNDS // 4):
        for (a, b), table in model.pairs.items():
            gradient, weight = residuals(total)
            step = RATE * corner_tree(grid((a, b), gradient), grid((a, b), weight))[1]
            table += step
            total += step[coarse[a], coarse[b]]
    return model


def classify_quality(docs: DataFrame, labels: DataFrame, held_out_part: int = 5, key: str = "doc_id") -> DataFrame:
    """One row per text: doc_id, held_out, score (0 to 1; higher: label 1 is likelier).

    ``labels`` holds doc_id and quality (0 or 1).  Rows whose crc32 of the
    id's text is divisible by ``held_out_part`` are never learned from.  Null
    and empty texts get a score like any other; without labels of both kinds
    all scores are equal.  Rows that repeat a doc_id are scored each by itself;
    ``key`` names a column that tells them apart and is returned in its place.
    """
    kinds = {name: dict(docs.dtypes)[name] for name in ("doc_id", key)}
    texts = docs.select(*kinds, text_bytes().alias("text"))
    fields = ", ".join(f"{name} {kind}" for name, kind in kinds.items())
    counts = materialize(texts.mapInArrow(add_counts, f"{fields}, {COUNT_FIELDS}"), "counts")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % held_out_part == 0, F.lit(False))
    known = labels.filter("quality in (0, 1)").select("doc_id", "quality")
    sample = (
        counts.filter(~held_out)
        .join(known, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", *COUNTS, "quality")
        .limit(SAMPLE_ROWS)
        .select(*COUNTS, "quality")
        .toPandas()
    )
    model = fit(features(sample[list(COUNTS)].to_numpy()), sample["quality"].to_numpy(dtype=float))

    def score(batches):
        for batch in batches:
            rows = np.stack([batch[c].to_numpy() for c in COUNTS], axis=1)
            yield pa.record_batch([batch[key], batch["held_out"], pa.array(model.scores(features(rows)))], names=[key, "held_out", "score"])

    return counts.withColumn("held_out", held_out).mapInArrow(score, f"{key} {kinds[key]}, held_out boolean, score double")
