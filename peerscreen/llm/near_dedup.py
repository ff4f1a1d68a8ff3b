"""Near duplicates by min-max hashing of word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold; linked documents form components.

1. *Signatures.*  Each permutation of the shingle hashes keeps both its
   smallest and its largest value.  Either one agrees between two sets with a
   probability equal to their similarity, so half the hash evaluations fill a
   signature, and as the two ends vary against each other the estimate is
   steadier than from minima alone.
2. *Bands* of ``ROWS`` values put similar sets into common buckets: 32 bands
   of 4 miss a pair at similarity 0.75 five times in a million.
3. *Stars.*  Sets that are equal count once.  In every bucket each set is
   compared with one centre, so a bucket of thousands of copies costs
   thousands of comparisons, not millions.  Links are confirmed on full sets.
4. *Parts.*  Buckets that still hold several components are split by further
   signature values, the more the fuller they are, which leaves the most similar
   sets together.  Every part has a centre of its own.  Each round splits in
   several ways, and later rounds in others.

5. *The rest.*  These rounds join nearly all that belongs together, at a cost in
   proportion to the number of documents.  Sets that share a bucket and are still
   in different components then meet by their rarest shingles.  Two sets that reach
   the threshold always share one of these, so no link is lost to a crowd of less
   similar sets, and sets that only have a common passage don't meet.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest

from peerscreen.llm.components import components
from peerscreen.llm.text import ASCII_LOWER, mixed, shingle_hashes, text_bytes, word_hashes
from peerscreen.session import materialize

PERMUTATIONS = 64
ROWS = 4
BANDS = 2 * PERMUTATIONS // ROWS

# A signature estimate this far below the threshold, five standard deviations
# of 128 values, rules a pair out before full sets are compared.
MARGIN = 0.2

# Sets that a part of a split bucket is to hold, if those in it agree in three of four values,
# and the ways in which one round splits.
PART = 8
SPLITS = 12

# Sets with one rare shingle that a task compares with all others that have it.
COMPARED = 1000

_RANDOM = np.random.default_rng(11)
_FLIPS = _RANDOM.integers(0, 2**63, (PERMUTATIONS, 1), dtype=np.uint64) * np.uint64(2)
_FACTORS = _RANDOM.integers(0, 2**63, (PERMUTATIONS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _RANDOM.integers(0, 2**63, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of the lower-cased text's word shingles."""
    return np.unique(shingle_hashes(word_hashes(text.translate(ASCII_LOWER).split()), words))


def min_max_signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest values under each permutation, then the largest ones."""
    low = np.full(PERMUTATIONS, 2**64 - 1, np.uint64)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for begin in range(0, len(shingles), 1024):
        values = (shingles[begin : begin + 1024] ^ _FLIPS) * _FACTORS
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    return np.concatenate([low, high])


def band_keys(signature: np.ndarray) -> np.ndarray:
    return mixed((mixed(signature).reshape(BANDS, ROWS) * _PLACES).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _sign(words: int):
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()), ("bands", pa.list_(pa.int64())), ("signature", pa.binary())]
    )

    def sign(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                shingles = shingle_set(text, words)
                if len(shingles):
                    values = min_max_signature(shingles)
                    short = (mixed(values) & np.uint64(255)).astype(np.uint8).tobytes()
                    rows.append((doc_id, len(shingles), xxh3_128_digest(shingles.tobytes()), band_keys(values).view(np.int64), short))
                else:
                    rows.append((doc_id, 0, None, [], None))
            if rows:
                yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return sign


def _full_sets(words: int):
    def build(batches):
        for batch in batches:
            texts, doc_ids = batch["text"].to_pylist(), batch["doc_id"]
            for begin in range(0, len(texts), 500):
                sets = [shingle_set(t, words).view(np.int64) for t in texts[begin : begin + 500]]
                yield pa.record_batch([doc_ids[begin : begin + 500], pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"])

    return build


@F.pandas_udf(T.DoubleType())
def agreement(left: pd.Series, right: pd.Series) -> pd.Series:
    """Estimated similarity of two sets from their short signatures."""
    if not len(left):
        return pd.Series([], dtype="float64")
    a, b = (np.frombuffer(b"".join(s), np.uint8).reshape(len(s), -1) for s in (left, right))
    return pd.Series(((a == b).mean(axis=1) - 1 / 256) / (1 - 1 / 256))


class _Links:
    """Confirms candidate pairs on full shingle sets."""

    def __init__(self, signatures: DataFrame, sets: DataFrame, threshold: float):
        self.signatures, self.sets, self.threshold = signatures, sets, threshold

    def _with(self, pairs: DataFrame, side: str, table: DataFrame, value: str) -> DataFrame:
        return pairs.join(table.select(F.col("doc_id").alias(side), F.col(value).alias(f"{value}_{side}")), side)

    def confirm(self, pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = self._with(pairs, side, self.signatures, "signature")
        likely = pairs.filter(agreement("signature_a", "signature_b") >= self.threshold - MARGIN).select("a", "b")
        likely = materialize(likely, "candidates")
        for side in ("a", "b"):
            likely = self._with(likely, side, self.sets, "shingles")
        common = F.size(F.array_intersect("shingles_a", "shingles_b"))
        union = F.size("shingles_a") + F.size("shingles_b") - common
        return materialize(likely.filter(common >= F.lit(self.threshold) * union).select("a", "b"), "links")


def _mixed_buckets(members: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Members of buckets that hold more than one component, with their component's root."""
    if roots is None:
        rooted = members.withColumn("root", F.col("doc_id"))
    else:
        rooted = members.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        rooted = rooted.withColumn("root", F.coalesce("root", "doc_id"))
    mixed_ones = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
    return rooted.join(mixed_ones.filter("low < high").select("bucket", "n"), "bucket")


def _parts(apart: DataFrame, signatures: DataFrame, turn: int) -> DataFrame:
    """Every bucket's members again for each way to split it, with the part they fall into as their bucket."""
    values = F.greatest(F.lit(0), F.ceil(F.log(F.col("n") / PART) / math.log(4 / 3))).cast("int")
    first = (F.xxhash64("bucket", F.lit(turn), "split") % PERMUTATIONS + PERMUTATIONS).cast("int")
    split = apart.join(signatures, "doc_id").withColumn("split", F.explode(F.array(*map(F.lit, range(SPLITS)))))
    further = F.concat("signature", "signature").substr(first, values)
    return split.select(F.xxhash64("bucket", "split", further).alias("bucket"), "doc_id", "root")


def _with_centres(members: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b) of every bucket's centre with the members of other components."""
    centres = members.groupBy("bucket").agg(
        F.min_by(F.struct("doc_id", "root"), F.struct(F.xxhash64("doc_id", "bucket", F.lit(turn)), "doc_id")).alias("centre")
    )
    pairs = members.join(centres, "bucket").filter("root <> centre.root")
    return pairs.select(F.least("doc_id", "centre.doc_id").alias("a"), F.greatest("doc_id", "centre.doc_id").alias("b")).distinct()


def _with_rare_shingles(apart: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of different components that may reach the threshold, by the rarest shingles they share.

    A set's shingles are taken from the rarest on.  ``rest`` counts those from one shingle on
    that other components hold too.  At the first shingle that two sets share, neither can
    have more than that in common with the other.
    """
    each = sets.join(apart.select("doc_id", "root").distinct(), "doc_id")
    each = each.select("doc_id", "root", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    held = each.groupBy("shingle").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
    shared = each.join(held.filter("low < high").select("shingle", "n"), "shingle")
    commonest_first = Window.partitionBy("doc_id").orderBy(F.desc("n"), F.desc("shingle"))
    first = shared.withColumn("rest", F.row_number().over(commonest_first)).filter(F.col("rest") >= F.lit(threshold) * F.col("size"))
    first = materialize(first, "rare-shingles")

    parts = F.ceil(F.col("n") / COMPARED)
    left = first.select("shingle", F.pmod(F.xxhash64("doc_id"), parts).alias("part"), *(F.col(c).alias(f"{c}_a") for c in ("doc_id", "root", "size", "rest")))
    right = first.select("shingle", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"), *(F.col(c).alias(f"{c}_b") for c in ("doc_id", "root", "size", "rest")))
    common = F.least("rest_a", "rest_b")
    enough = common >= F.lit(threshold) * (F.col("size_a") + F.col("size_b") - common)
    pairs = left.join(right, ["shingle", "part"]).filter((F.col("root_a") < F.col("root_b")) & enough)
    return pairs.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.75, rounds: int = 2) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest doc_id linked to it, itself included).

    ``rounds`` counts those that split buckets, before the rest is compared.  A text shorter than ``words``
    words counts as one shingle.  Null texts and texts without words have no
    shingles and are linked with nothing.  Rows without a doc_id are left out, as
    links could not name them; rows that repeat a doc_id are one document, whose
    text is the one with most shingles.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).filter("doc_id is not null")
    signed = materialize(
        texts.mapInArrow(_sign(words), "doc_id long, n_shingles long, set_id binary, bands array<long>, signature binary"), "signatures"
    )
    classes = signed.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("class_id"))
    classes = materialize(classes, "classes")
    leaders = signed.join(classes.select(F.col("class_id").alias("doc_id"), "set_id"), ["doc_id", "set_id"], "left_semi")
    leaders = leaders.dropDuplicates(["doc_id", "set_id"])

    members = leaders.select("doc_id", F.explode("bands").alias("bucket"))
    members = materialize(_mixed_buckets(members, None).select("bucket", "doc_id"), "buckets")
    sets = texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = materialize(sets.mapInArrow(_full_sets(words), "doc_id long, shingles array<long>"), "sets")
    signatures = leaders.select("doc_id", "signature")
    confirm = _Links(signatures, sets, threshold).confirm

    roots = None
    for turn in range(rounds + 1):
        apart = _mixed_buckets(members, roots)
        links = confirm(_with_centres(_parts(apart, signatures, turn) if turn else apart, turn))
        if roots is not None:
            if links.isEmpty():
                continue
            links = links.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b")))
        roots = components(links)
    links = confirm(_with_rare_shingles(_mixed_buckets(members, roots), sets, threshold))
    if not links.isEmpty():
        roots = components(links.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))

    of_class = roots.select(F.col("node").alias("class_id"), "root")
    classes = classes.join(of_class, "class_id", "left").select("set_id", F.coalesce("root", "class_id").alias("component_id"))
    return signed.join(classes, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
