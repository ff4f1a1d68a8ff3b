"""Link the tokens that two tokenizers make of the same texts.

Both token sequences spell the same bytes.  Where a token of each ends at the
same byte, the text is cut, which leaves groups of tokens that cover equal bytes.

1. *Groups.*  Each sequence gets a dictionary from a token's end, in bytes, to its
   place.  The ends that both dictionaries hold, in order, slice both sequences.
   Within a slice every token of one side is linked with every token of the other.
   No token reaches over a single space between two words, so this is done once for
   each different word of many texts, and a text's groups are those of its words.
2. *Counts.*  Texts are handled in blocks.  A block names each of its linked id
   pairs once, with the number of texts that hold it, and the pairs are added up
   over the corpus.
3. *Answers.*  Every block gets back the counts of its own pairs, and whether each
   is the most frequent one of its first id.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain, count

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerscreen.llm.bpe import byte_letters
from peerscreen.llm.text import text_blocks, text_bytes
from peerscreen.session import materialize

# How the byte-level vocabulary splits text before merging.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A single space between words: all tokens end before it, and the next ones begin with it.
WORD_GAP = re.compile(r"(?<=\S) (?=\S)")

# Links of a group are listed one by one up to this many; in longer groups equal ids are counted first.
LISTED = 4096

_TEXT_FIELDS = {
    "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string", "pairs": "long",
}


class ByteLevelTokenizer:
    """A byte-level BPE vocabulary from the content of a ``tokenizers`` file, without its special tokens."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        bytes_of = {c: b for b, c in enumerate(byte_letters())}
        special = {t["content"] for t in model["added_tokens"]}
        self.ranks = {bytes(map(bytes_of.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
        self.prefix = " "

    def spellings(self) -> dict[int, bytes]:
        return {i: t for t, i in self.ranks.items()}

    def encoder(self) -> Callable[[list[str]], list[list[int]]]:
        encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=self.ranks, special_tokens={})
        return lambda texts: [encoding.encode_ordinary(self.prefix + t) for t in texts]


class PieceTokenizer:
    """A SentencePiece model from its file's content; it puts a space before every text itself."""

    def __init__(self, model: bytes):
        self.model = model
        pieces = self._processor()
        self.joins_words = any("▁" in pieces.id_to_piece(i).lstrip("▁") for i in range(pieces.get_piece_size()))

    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    def spellings(self) -> dict[int, bytes]:
        pieces = self._processor()
        return {
            i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
            for i in range(pieces.get_piece_size())
        }

    def words(self, text: str) -> list[str]:
        """The parts of a text that can be encoded each by itself: its words, or all of it if pieces reach over spaces."""
        return [text] if self.joins_words else WORD_GAP.split(text)

    def encoder(self) -> Callable[[list[str]], list[list[int]]]:
        pieces = self._processor()
        return lambda texts: pieces.encode(texts, num_threads=1)


class _Side:
    """One tokenizer's ids and the bytes they stand for."""

    def __init__(self, spellings: dict[int, bytes]):
        self.spelling = [spellings.get(i, b"") for i in range(max(spellings) + 1)]
        self.length = np.array([len(t) for t in self.spelling])

    def spells(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self.spelling.__getitem__, ids)) == text


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every byte at which a token of both sides ends, the number of tokens up to it on each side."""
    place_a, place_b = (dict(zip(ends.tolist(), range(1, len(ends) + 1), strict=True)) for ends in (ends_a, ends_b))
    shared = sorted(place_a.keys() & place_b.keys())
    return tuple(np.array(list(map(place.__getitem__, shared)), np.int64) for place in (place_a, place_b))


def links_of_groups(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All linked id pairs: the group, the pair's code (the first id in the upper half), and how often it is meant."""
    starts_a, starts_b = np.append(0, cuts_a[:-1]), np.append(0, cuts_b[:-1])
    sizes_a, sizes_b = cuts_a - starts_a, cuts_b - starts_b
    many = sizes_a * sizes_b > LISTED
    few = np.flatnonzero(~many)
    links = sizes_a[few] * sizes_b[few]
    group = np.repeat(few, links)
    inside = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
    groups = [group]
    codes = [(a[starts_a[group] + inside // sizes_b[group]] << 32) | b[starts_b[group] + inside % sizes_b[group]]]
    times = [np.ones(len(group), np.int64)]
    for g in np.flatnonzero(many):
        of_a, n_a = np.unique(a[starts_a[g] : cuts_a[g]], return_counts=True)
        of_b, n_b = np.unique(b[starts_b[g] : cuts_b[g]], return_counts=True)
        codes.append(((of_a[:, None] << 32) | of_b).ravel())
        times.append((n_a[:, None] * n_b).ravel())
        groups.append(np.full(len(codes[-1]), g))
    return np.concatenate(groups), np.concatenate(codes), np.concatenate(times)


def linked_pairs(a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the linked id pairs of all groups, and how often each is meant."""
    return links_of_groups(a, b, cuts_a, cuts_b)[1:]


class GroupWriter:
    """Writes groups as ``a1,a2|b1;a3|b2,b3``: the ids of both sides in order."""

    def __init__(self, size_a: int, size_b: int):
        self.size_a, self.size_b = size_a, size_b
        # An id inside its list, then as the last of it, for either side.
        self.parts = [f"{i}{mark}" for size, last in ((size_a, "|"), (size_b, ";")) for mark in (",", last) for i in range(size)]

    def write(self, a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> str:
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[cuts_a - 1], last_b[cuts_b - 1] = 1, 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        parts = np.empty(len(a) + len(b), np.int64)
        # Before a token stand the other side's tokens of all earlier groups, and for the second side of its own group too.
        parts[np.arange(len(a)) + np.append(0, cuts_b)[group_a]] = a + last_a * self.size_a
        parts[np.arange(len(b)) + cuts_a[group_b]] = b + last_b * self.size_b + 2 * self.size_a
        return "".join(map(self.parts.__getitem__, parts.tolist()))[:-1]


@dataclass
class _Words:
    """What is known of each different word.  One that a tokenizer doesn't spell has no tokens."""

    spelled: np.ndarray
    # Tokens of either side, groups and links.
    sizes: np.ndarray
    groups: list[str]
    # The pairs of all words, one word after another: places in ``codes``, and how often each is meant.
    codes: np.ndarray
    n_pairs: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


def _link_words(ids_a: list[list[int]], ids_b: list[list[int]], spelled: list[bool], side_a: _Side, side_b: _Side, writer: GroupWriter) -> _Words:
    """Group and link the tokens of many words, which stand one after another as in a text."""
    ids_a, ids_b = ([i if whole else [] for i, whole in zip(ids, spelled, strict=True)] for ids in (ids_a, ids_b))
    sizes = [np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (ids_a, ids_b)]
    a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (ids_a, ids_b))
    cuts = common_ends(np.cumsum(side_a.length[a]), np.cumsum(side_b.length[b]))
    ends = np.searchsorted(cuts[0], np.cumsum(sizes[0]), side="right")
    written = writer.write(a, b, *cuts).split(";")
    groups = [";".join(written[i:j]) for i, j in zip([0, *ends.tolist()], ends.tolist(), strict=False)]

    group, codes, times = links_of_groups(a, b, *cuts)
    word = np.searchsorted(ends, group, side="right")
    order = np.argsort(word, kind="stable")
    codes, pairs = np.unique(codes[order], return_inverse=True)
    links = np.bincount(word, times, len(ends)).astype(np.int64)
    return _Words(
        np.array(spelled, bool), np.stack([*sizes, np.diff(ends, prepend=0), links]), groups,
        codes, np.bincount(word, minlength=len(ends)), pairs, times[order],
    )


def _pairs_of_texts(words: _Words, owner: np.ndarray, said: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct pairs, text after text: the text, the place of the pair, and how often the text means it.

    ``said`` are the words of all texts, and ``owner`` the text of each.
    """
    found, often = np.unique(owner * len(words.groups) + said, return_counts=True)
    text, word = np.divmod(found, len(words.groups))
    n = words.n_pairs[word]
    at = np.arange(n.sum()) + np.repeat((np.cumsum(words.n_pairs) - words.n_pairs)[word] - np.cumsum(n) + n, n)
    width = max(1, len(words.codes))
    held, place = np.unique(np.repeat(text, n) * width + words.pairs[at], return_inverse=True)
    return *np.divmod(held, width), np.bincount(place, words.times[at] * np.repeat(often, n), len(held)).astype(np.int64)


def link_texts(first: ByteLevelTokenizer, second: PieceTokenizer):
    """One row per block: its texts, its distinct pairs with the number of texts that hold them, and each text's pairs."""
    side_a, side_b = _Side(first.spellings()), _Side(second.spellings())

    def link(batches):
        encode_a, encode_b = first.encoder(), second.encoder()
        writer = GroupWriter(len(side_a.length), len(side_b.length))
        for batch in batches:
            for part in text_blocks(batch):
                numbers = defaultdict(count().__next__)
                said = []
                for text in part["text"].to_pylist():
                    plain = text.decode("utf-8", "replace")
                    readable = text and plain.encode() == text
                    said.append(list(map(numbers.__getitem__, second.words(plain))) if readable else [])
                ids_a, ids_b = encode_a(list(numbers)), encode_b(list(numbers))
                wholes = [(first.prefix + w).encode() for w in numbers]
                spelled = [side_a.spells(i, w) and side_b.spells(j, w) for i, j, w in zip(ids_a, ids_b, wholes, strict=True)]
                words = _link_words(ids_a, ids_b, spelled, side_a, side_b, writer)
                said = [s if words.spelled[s].all() else [] for s in said]

                owner = np.repeat(np.arange(len(said)), list(map(len, said)))
                flat = np.fromiter(chain.from_iterable(said), np.int64)
                text, pair, times = _pairs_of_texts(words, owner, flat)
                held = np.bincount(pair, minlength=len(words.codes))
                place = (np.cumsum(held > 0) - 1)[pair]
                sums = [np.bincount(owner, n[flat], len(said)).astype(np.int64) for n in words.sizes]
                hashes = [sha256(";".join(map(words.groups.__getitem__, s)).encode()).hexdigest() if s else "" for s in said]
                fields = dict(zip(_TEXT_FIELDS, map(pa.array, (*sums, hashes, np.bincount(text, minlength=len(said)))), strict=True))
                told = pa.StructArray.from_arrays([part["doc_id"], *fields.values()], ["doc_id", *fields])
                yield pa.record_batch(
                    [pa.array([uuid.uuid4().int % 2**62]), pa.ListArray.from_arrays(pa.array([0, len(told)], pa.int32()), told),
                     pa.array([words.codes[held > 0]]), pa.array([held[held > 0].astype(np.int32)]),
                     pa.array([place.astype(np.int32).tobytes()]), pa.array([times.tobytes()])],
                    names=["block", "texts", "pairs", "held", "places", "times"],
                )

    return link


def _in_order(answers: pd.DataFrame) -> pd.DataFrame:
    """The counts of all pairs of one block, in the order in which it names them."""
    answers = answers.sort_values("place")
    return pd.DataFrame({"block": [answers["block"].iloc[0]], "seen": [answers["seen"].to_numpy(np.int64).tobytes()], "best": [answers["best"].to_numpy(bool).tobytes()]})


def _add_counts(batches):
    """One row per text again, with sums over its links of their pairs' counts."""
    for batch in batches:
        for at in range(batch.num_rows):
            texts = batch["texts"][at].values
            seen, best = (np.frombuffer(batch[f][at].as_py() or b"", kind) for f, kind in (("seen", np.int64), ("best", np.bool_)))
            places, times = np.frombuffer(batch["places"][at].as_py(), np.int32), np.frombuffer(batch["times"][at].as_py(), np.int64)
            owner = np.repeat(np.arange(len(texts)), texts.field("pairs").to_numpy())
            sums = [np.zeros(len(texts), np.int64) for _ in range(2)]
            np.add.at(sums[0], owner, times * best[places].astype(np.int64))
            np.add.at(sums[1], owner, times * seen[places].astype(np.int64))
            names = [f.name for f in texts.type]
            yield pa.record_batch([*texts.flatten(), *map(pa.array, sums)], names=[*names, "n_best", "count_sum"])


def link_tokens(docs: DataFrame, first: ByteLevelTokenizer, second: PieceTokenizer) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``n_a`` and ``n_b`` count the tokens of either side, ``n_links`` all pairs of
    tokens that share a group.  A pair of ids counts in as many documents as hold
    it linked: ``count_sum`` adds these counts over the links, and ``n_best`` counts
    the links whose pair is the most frequent of its first id, ties included.
    Null and empty texts, and texts that either tokenizer doesn't spell byte for
    byte, have no tokens.  Rows that repeat a doc_id are documents of their own.
    """
    kind = dict(docs.dtypes)["doc_id"]
    fields = {"doc_id": kind, **_TEXT_FIELDS}
    texts = docs.select("doc_id", text_bytes().alias("text"))
    blocks = texts.mapInArrow(
        link_texts(first, second),
        f"block long, texts array<struct<{','.join(f'{n}:{t}' for n, t in fields.items())}>>, pairs array<long>, held array<int>, places binary, times binary",
    )
    blocks = materialize(blocks, "linked-blocks")

    asked = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "held")).alias("place", "pair"))
    asked = asked.select("block", "place", "pair.pairs", "pair.held")
    counts = materialize(asked.groupBy("pairs").agg(F.sum("held").alias("seen")), "pair-counts")
    # An id has at most as many partners as the other vocabulary has entries.
    partners = Window.partitionBy(F.shiftright("pairs", 32))
    counts = counts.select("pairs", "seen", (F.col("seen") == F.max("seen").over(partners)).alias("best"))
    # Block after block, so that a task holds the counts of one at a time.
    answers = asked.join(counts, "pairs").select("block", "place", "seen", "best").groupBy("block").applyInPandas(
        _in_order, "block long, seen binary, best binary"
    )
    found = blocks.select("block", "texts", "places", "times").join(answers, "block", "left").mapInArrow(
        _add_counts, ", ".join(f"{n} {t}" for n, t in fields.items()) + ", n_best long, count_sum long"
    )
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
