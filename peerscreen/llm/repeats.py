"""Remove long passages that occur more than once in a corpus.

A byte is repeated when a string of ``length`` bytes that covers it also starts
at another position, in the same or another document.  ``keep="first"`` removes
only the later copies; ``keep="none"`` removes every copy.

1. *Anchors.*  Every window of ``length`` bytes picks the smallest hashed gram
   it holds (the last one on ties), so equal windows pick equal grams wherever
   they stand.  Windows next to each other mostly share their pick and form one
   run; the text a run covers is its block.
2. *Equal blocks* are counted by their hash and their anchor's, 128 bits in all, with partial aggregation, so thousands of
   copies of a document cost one row per task.  Each but the first is a later copy.
3. *Blocks that differ but share an anchor* lie at the edges of repeated
   passages.  One copy of each goes to the task of its anchor, which puts their
   suffixes in order by prefix doubling.  The previous and next suffixes in that
   order which start earlier in the corpus give each suffix its longest earlier
   match.
4. An anchor with more than ``group_limit`` different blocks is never gathered:
   its windows are exchanged by digest and counted instead.

Texts may be null (empty), shorter than ``length`` (never repeated) or of any
size.  Rows without a document id are left out, as no result could name them;
ids must differ between rows whose texts differ, as positions are kept by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from peerscreen.llm.text import mixed, text_bytes
from peerscreen.session import materialize

# Texts are scanned in pieces of this many window starts, which bounds memory.
PIECE = 1 << 19
_PLACE_BITS = np.uint64(21)
_PLACES = np.uint64((1 << 21) - 1)

_BYTE_CODES = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15

# Blocks that one task puts in suffix order together.
BLOCKS_PER_TASK = 8000


def _powers(base: int, count: int) -> np.ndarray:
    values = np.full(count, base, np.uint64)
    values[0] = 1
    return np.cumprod(values)


class _Hashes:
    """Hashes of any substring of a piece, from one running sum."""

    def __init__(self, longest: int):
        self.up = _powers(_STEP, longest + 1)
        self.down = _powers(pow(_STEP, -1, 2**64), longest + 1)

    def sums(self, data: np.ndarray) -> np.ndarray:
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * self.up[: len(data)], out=total[1:])
        return total

    def between(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((sums[end] - sums[start]) * self.down[start]) + (end - start).astype(np.uint64)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    padded = np.concatenate([values, np.full(-len(values) % width, 2**64 - 1, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def runs_of(text: bytes, length: int, hashes: _Hashes) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor, block, first start, last start) of every run of windows, piece by piece."""
    gram = max(1, min(32, length // 2))
    width = length - gram + 1
    for begin in range(0, len(text) - length + 1, PIECE):
        data = np.frombuffer(text, np.uint8, min(len(text) - begin, PIECE + length - 1), begin)
        sums = hashes.sums(data)
        places = np.arange(len(data) - gram + 1)
        grams = hashes.between(sums, places, places + gram)
        picks = _sliding_min((grams & ~_PLACES) | (_PLACES - places.astype(np.uint64)), width)
        picks = (_PLACES - (picks & _PLACES)).astype(np.int64)
        cuts = np.flatnonzero(picks[1:] != picks[:-1]) + 1
        first = np.concatenate([[0], cuts])
        last = np.concatenate([cuts, [len(picks)]]) - 1
        yield grams[picks[first]], hashes.between(sums, first, last + length), first + begin, last + begin


def _scan(length: int):
    schema = pa.schema([("doc_id", pa.int64()), ("anchor", pa.int64()), ("block", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])

    def scan(batches):
        hashes = _Hashes(PIECE + length)
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                for anchor, block, first, last in runs_of(text, length, hashes):
                    found.append((np.full(len(first), doc_id), anchor.view(np.int64), block.view(np.int64), first, last))
                if len(found) >= 2000:
                    yield pa.record_batch([np.concatenate(x) for x in zip(*found, strict=True)], schema=schema)
                    found = []
            if found:
                yield pa.record_batch([np.concatenate(x) for x in zip(*found, strict=True)], schema=schema)

    return scan


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of every suffix by its first ``length`` bytes; equal prefixes share a rank.

    Each step doubles the bytes compared and sorts only the suffixes still tied.
    Suffixes that end early are compared as if zero bytes followed.
    """
    span = min(8, length)
    padded = np.concatenate([data, np.zeros(length, np.uint8)]).astype(np.uint64)
    keys = np.zeros(len(data), np.uint64)
    for place in range(span):
        keys = (keys << np.uint64(8)) | padded[place : place + len(data)]
    tied = np.arange(len(data))
    # One more than the number of smaller suffixes; beyond the end the rank is 0.
    ranks = np.zeros(len(data) + length, np.uint64)
    ranks[tied] = 1
    while len(tied):
        order = np.argsort(keys)
        keys, tied = keys[order], tied[order]
        before = ranks[tied]
        old_group = _group_starts(before)
        differs = np.concatenate([[True], (keys[1:] != keys[:-1]), [True]])
        ranks[tied] = before + (_group_starts(keys) - old_group).astype(np.uint64)
        if span == length:
            break
        tied = tied[~(differs[1:] & differs[:-1])]
        shift = min(span, length - span)
        keys = (ranks[tied] << np.uint64(32)) | ranks[tied + shift]
        span += shift
    return ranks[: len(data)]


def _group_starts(values: np.ndarray) -> np.ndarray:
    """For each of the sorted ``values``, the place of the first equal one."""
    places = np.arange(len(values))
    places[1:][values[1:] == values[:-1]] = 0
    return np.maximum.accumulate(places)


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each value, the place of the nearest smaller one before it, or -1.

    Every place points back past values known to be larger, and takes over the
    pointer of its target while that is larger too.
    """
    nearest = np.arange(-1, len(values) - 1)
    open_ = np.flatnonzero(nearest >= 0)
    while len(open_):
        open_ = open_[values[nearest[open_]] > values[open_]]
        nearest[open_] = nearest[nearest[open_]]
        open_ = open_[nearest[open_] >= 0]
    return nearest


def earlier_matches(blocks: list[bytes], length: int, keep: str) -> Iterator[tuple[int, int, int]]:
    """(block number, first, last) of the starts that have an earlier match, or any match for ``keep="none"``.

    The blocks come in the order of the corpus.  A suffix's longest match with an
    earlier one is with the nearest suffix on either side, in suffix order, that
    starts earlier.  Only matches of ``length`` bytes matter, which have equal
    ranks, so the search ends where ranks change.
    """
    sizes = np.array([len(b) for b in blocks])
    begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    ranks = suffix_ranks(np.frombuffer(b"".join(blocks), np.uint8), length)
    owner = np.repeat(np.arange(len(blocks)), sizes - length + 1)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(sizes - length + 1) - (sizes - length + 1), sizes - length + 1)
    rank = ranks[begins[owner] + inside]
    suffixes = np.argsort(rank)
    rank = rank[suffixes].astype(np.int64)
    before = previous_smaller(rank << 32 | suffixes)
    after = len(rank) - 1 - previous_smaller(((len(ranks) - rank) << 32 | suffixes)[::-1])[::-1]
    matched = np.zeros(len(owner), bool)
    for source, there in ((before, before >= 0), (after, after < len(rank))):
        at = np.flatnonzero(there)
        at = at[rank[source[at]] == rank[at]]
        matched[suffixes[at]] = True
        if keep == "none":
            matched[suffixes[source[at]]] = True
    hits = np.flatnonzero(matched)
    if len(hits):
        cuts = np.flatnonzero((np.diff(hits) != 1) | (np.diff(owner[hits]) != 0)) + 1
        for begin, end in zip(np.concatenate([[0], cuts]), np.concatenate([cuts, [len(hits)]]), strict=True):
            yield int(owner[hits[begin]]), int(inside[hits[begin]]), int(inside[hits[end - 1]])


def _match_in_task(length: int, keep: str):
    def match(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "first"], ignore_index=True)
        found = list(earlier_matches(list(group["content"]), length, keep))
        rows = [(int(group["doc_id"][n]), int(group["first"][n]) + a, int(group["first"][n]) + b) for n, a, b in found]
        return pd.DataFrame(rows, columns=["doc_id", "first", "last"])

    return match


def _blocks(length: int):
    """Cut the listed runs' blocks out of each text."""
    schema = pa.schema([("doc_id", pa.int64()), ("first", pa.int64()), ("anchor", pa.int64()), ("content", pa.binary())])

    def cut(batches):
        for batch in batches:
            rows = [
                (doc_id, run["first"], run["anchor"], text[run["first"] : run["last"] + length])
                for doc_id, text, runs in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "runs")), strict=True)
                for run in runs
            ]
            for begin in range(0, len(rows), 5000):
                yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*rows[begin : begin + 5000], strict=True), schema, strict=True)], schema=schema)

    return cut


def _windows(length: int):
    schema = pa.schema([("doc_id", pa.int64()), ("first", pa.int64()), ("digest", pa.binary())])

    def split(batches):
        for batch in batches:
            for doc_id, first, content in zip(*(batch[c].to_pylist() for c in ("doc_id", "first", "content")), strict=True):
                starts = range(len(content) - length + 1)
                digests = [xxh3_128_digest(content[s : s + length]) for s in starts]
                yield pa.record_batch([pa.array([doc_id] * len(starts)), pa.array([first + s for s in starts]), pa.array(digests, pa.binary())], schema=schema)

    return split


def covered_spans(starts: list[tuple[int, int]], length: int) -> list[tuple[int, int]]:
    """Maximal byte spans covered by windows whose starts lie in the given ranges."""
    spans: list[tuple[int, int]] = []
    for first, last in sorted(starts):
        if spans and first <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], last + length))
        else:
            spans.append((first, last + length))
    return spans


def _remove(length: int):
    schema = pa.schema([("doc_id", pa.int64()), ("kept", pa.binary()), ("n_removed", pa.int64()), ("spans", pa.list_(pa.list_(pa.int64())))])

    def remove(batches):
        for batch in batches:
            rows = []
            for doc_id, text, runs, more in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "runs", "matches")), strict=True):
                starts = [(r["first"], r["last"]) for r in runs] + [(m["first"], m["last"]) for m in more or ()]
                spans = covered_spans(starts, length)
                edges = [0, *(x for span in spans for x in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                if spans:
                    rows.append((doc_id, kept, len(text) - len(kept), spans))
            if rows:
                yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return remove


def repeated_passages(docs: DataFrame, length: int = 200, keep: str = "first", group_limit: int = BLOCKS_PER_TASK) -> DataFrame:
    """Documents that lose text: doc_id, kept (binary), n_removed, spans ([begin, end) byte pairs).

    Documents without repeated passages have no row.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).filter("doc_id is not null")
    long_texts = texts.filter(F.octet_length("text") >= length)
    runs = materialize(
        long_texts.mapInArrow(_scan(length), "doc_id long, anchor long, block long, first long, last long"), "runs"
    )

    blocks = runs.groupBy("anchor", "block").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "first")).alias("earliest")
    )
    # A block without copies is its own earliest; there are very many, so the place isn't stored with them.
    blocks = materialize(blocks.withColumn("earliest", F.when(F.col("copies") > 1, F.col("earliest"))), "blocks")
    # Stored, so that the join below can split an anchor that very many blocks share.
    edges = materialize(blocks.groupBy("anchor").agg(F.count("*").alias("variants")).filter("variants > 1"), "edges")
    notable = (
        blocks.join(edges, "anchor", "left")
        .filter("copies > 1 or variants is not null")
        .select("anchor", "block", "copies", "earliest", F.coalesce("variants", F.lit(0)).alias("variants"))
    )
    is_earliest = F.col("earliest").isNull() | (F.col("doc_id") == F.col("earliest.doc_id")) & (F.col("first") == F.col("earliest.first"))
    repeated = F.col("copies") > 1 if keep == "none" else ~is_earliest
    flagged = runs.join(notable, ["anchor", "block"]).select(
        "doc_id",
        F.struct(
            "first", "last", "anchor", repeated.alias("repeated"), (is_earliest & (F.col("variants") > 1)).alias("compare")
        ).alias("run"),
    )
    # A document's runs are bounded by its length.  Only positions are stored; texts are read again where they are cut.
    per_document = materialize(flagged.groupBy("doc_id").agg(F.collect_list("run").alias("runs")), "touched")

    to_compare = per_document.select("doc_id", F.filter("runs", lambda r: r["compare"]).alias("runs")).filter(F.size("runs") > 0)
    contents = long_texts.join(to_compare, "doc_id").mapInArrow(
        _blocks(length), "doc_id long, first long, anchor long, content binary"
    )
    crowded = edges.filter(F.col("variants") > group_limit).select("anchor")
    total = edges.agg(F.sum("variants")).first()[0] or 0
    tasks = 1 + total // BLOCKS_PER_TASK
    spread = contents.join(crowded, "anchor", "left_anti").withColumn("task", F.pmod(F.xxhash64("anchor"), F.lit(tasks)))
    matches = spread.groupBy("task").applyInPandas(_match_in_task(length, keep), "doc_id long, first long, last long")

    windows = contents.join(crowded, "anchor", "left_semi").mapInArrow(_windows(length), "doc_id long, first long, digest binary")
    counted = windows.groupBy("digest").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first")).alias("earliest"))
    later = F.lit(True) if keep == "none" else ~is_earliest
    exchanged = windows.join(counted.filter("n > 1"), "digest").filter(later).select("doc_id", "first", F.col("first").alias("last"))

    found = matches.unionByName(exchanged).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("matches"))
    copied = per_document.select("doc_id", F.filter("runs", lambda r: r["repeated"]).alias("runs"))
    cuts = copied.join(found, "doc_id", "left").filter("size(runs) > 0 or matches is not null")
    return long_texts.join(cuts, "doc_id").mapInArrow(
        _remove(length), "doc_id long, kept binary, n_removed long, spans array<array<long>>"
    )
