"""Exact duplicates by an exchange of compressed fingerprints.

Texts count as equal when they are identical after every run of ASCII white
space is replaced by one space.  Each text is read once and stays where it is:

1. Each batch of documents sorts its 64-bit fingerprints, cuts them by hash
   range, and writes every range as Golomb codes for the range's owner.  A
   fingerprint that repeats within the batch is sent once.
2. Each owner decodes what the batches sent it and answers every batch with a
   bitmap of the fingerprints that others hold too.
3. Documents marked by the bitmaps are suspects.  They are grouped by the SHA-256
   of their squeezed text, which verifies the copies; partial aggregation keeps one
   row per task for a text with very many copies.
"""

from __future__ import annotations

import uuid
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from peerscreen.llm.text import text_bytes
from peerscreen.session import materialize

# Fingerprints that one owner receives from one copy of the corpus, on average.
PER_OWNER = 500_000


def squeezed(text: bytes) -> bytes:
    """The text with every run of ASCII white space replaced by one space."""
    core = b" ".join(text.split())
    if not core:
        return b" " if text else b""
    return b" " * text[:1].isspace() + core + b" " * text[-1:].isspace()


def golomb_encode(values: np.ndarray, low_bits: int) -> bytes:
    """Code sorted distinct unsigned numbers as gaps, each a unary quotient and ``low_bits`` remainder bits.

    All remainders come first, then all quotients, so both decode as arrays.
    """
    gaps = np.diff(values, prepend=np.uint64(0))
    quotients = (gaps >> np.uint64(low_bits)).astype(np.int64)
    remainders = np.unpackbits(gaps.astype(">u8").view(np.uint8)).reshape(-1, 64)[:, 64 - low_bits :]
    unary = np.zeros(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    return np.packbits(remainders).tobytes() + np.packbits(unary).tobytes()


def golomb_decode(codes: bytes, count: int, low_bits: int) -> np.ndarray:
    bits = np.frombuffer(codes, np.uint8)
    split = (count * low_bits + 7) // 8
    remainders = np.zeros((count, 64), np.uint8)
    remainders[:, 64 - low_bits :] = np.unpackbits(bits[:split], count=count * low_bits).reshape(count, low_bits)
    ends = np.flatnonzero(np.unpackbits(bits[split:]))[:count]
    quotients = np.diff(ends, prepend=-1) - 1
    gaps = np.packbits(remainders, axis=1).view(">u8").ravel().astype(np.uint64) + (quotients.astype(np.uint64) << np.uint64(low_bits))
    return np.cumsum(gaps, dtype=np.uint64)


def _low_bits(count: int, owner_bits: int) -> int:
    """Remainder bits that suit ``count`` numbers spread over one owner's range."""
    return max(1, 63 - owner_bits - max(1, count).bit_length())


def _send(owner_bits: int):
    """Turn each batch into one row per owner: codes, and the documents behind each code."""
    member = pa.struct([("doc_id", pa.int64()), ("digest", pa.binary())])
    schema = pa.schema(
        [("sender", pa.string()), ("owner", pa.int32()), ("count", pa.int32()), ("codes", pa.binary()),
         ("copies", pa.list_(pa.int32())), ("members", pa.list_(member))]
    )

    def send(batches):
        for batch in batches:
            texts = [squeezed(t) for t in batch["text"].to_pylist()]
            prints = np.fromiter(map(xxh3_64_intdigest, texts), np.uint64, len(texts))
            digests = [sha256(t).digest() for t in texts]
            doc_ids = batch["doc_id"].to_pylist()
            order = np.argsort(prints, kind="stable")
            owners = (prints[order] >> np.uint64(64 - owner_bits)).astype(np.int64)
            sender, rows = uuid.uuid4().hex, []
            for part in np.split(order, np.flatnonzero(np.diff(owners)) + 1):
                if len(part):
                    own, copies = np.unique(prints[part], return_counts=True)
                    owner = int(own[0]) >> (64 - owner_bits)
                    codes = golomb_encode(own - np.uint64(owner << (64 - owner_bits)), _low_bits(len(own), owner_bits))
                    members = [{"doc_id": doc_ids[i], "digest": digests[i]} for i in part]
                    rows.append((sender, owner, len(own), codes, copies, members))
            if rows:
                yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return send


def _answer(owner_bits: int):
    """At one owner: a bitmap per sender of the fingerprints that other senders hold too."""

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        sent = [golomb_decode(c, n, _low_bits(n, owner_bits)) for c, n in zip(group["codes"], group["count"], strict=True)]
        values, holders = np.unique(np.concatenate(sent), return_counts=True)
        shared = values[holders > 1]
        bitmaps = [np.packbits(np.isin(own, shared)).tobytes() for own in sent]
        return pd.DataFrame({"sender": group["sender"], "owner": group["owner"], "bitmap": bitmaps})

    return answer


def _mark(batches):
    """Attach the answers: one row per document, with whether its text may have a copy."""
    for batch in batches:
        for count, copies, bitmap, members in zip(*(batch[c].to_pylist() for c in ("count", "copies", "bitmap", "members")), strict=True):
            copies = np.array(copies)
            shared = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=count).astype(bool) | (copies > 1)
            yield pa.record_batch(
                [pa.array([m["doc_id"] for m in members], pa.int64()), pa.array([m["digest"] for m in members], pa.binary()),
                 pa.array(np.repeat(shared, copies))],
                names=["doc_id", "digest", "suspect"],
            )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, digest (SHA-256 of the squeezed text), keep_id, group_size.

    ``keep_id`` is the smallest doc_id among equal texts.  Null texts count as
    empty and are equal to each other.  Rows without a doc_id keep their row
    and take part in groups, but are never the one that stays while another
    has an id.  Rows that repeat a doc_id each get a row.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    owner_bits = max(6, (docs.count() // PER_OWNER).bit_length())
    sent = materialize(
        texts.mapInArrow(
            _send(owner_bits),
            "sender string, owner int, count int, codes binary, copies array<int>, members array<struct<doc_id:long,digest:binary>>",
        ),
        "fingerprints",
    )
    answers = (
        sent.select("sender", "owner", "count", "codes")
        .groupBy("owner")
        .applyInPandas(_answer(owner_bits), "sender string, owner int, bitmap binary")
    )
    marked = materialize(
        sent.drop("codes").join(answers, ["sender", "owner"]).mapInArrow(_mark, "doc_id long, digest binary, suspect boolean"),
        "marked",
    )
    verified = (
        marked.filter("suspect")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return marked.join(verified, "digest", "left").select(
        "doc_id", "digest", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size")
    )
