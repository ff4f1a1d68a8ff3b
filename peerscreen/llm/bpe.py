"""Byte-pair encoding as a streaming transducer, and decoding as a state machine.

Merges interact only over a bounded distance: what follows a position can move
token boundaries before it only through a chain of merges of rising rank, each
ending where the one before began.  The longest such chain in the merge list is
its sufficient lookahead.  The encoder holds one window of symbols, emits every
token that ends at least the lookahead before the window's edge, and goes on
from there, so a word of any length needs constant memory.

A tokenizer file of the ``tokenizers`` library gives the vocabulary, merges,
normalisation and split pattern.  Supported are files with NFC, white-space and
lower-case normalisers, a ``Split`` pattern that never spans white space, and
byte-level symbols; others are refused.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from peerscreen.llm.text import text_bytes

_NEVER = 1 << 60

# Encoded words that a worker remembers, at about 150 bytes each.
MEMORY = 600_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class Merges:
    """A merge list over symbol ids."""

    def __init__(self, merges: list[tuple[int, int, int]], lengths: dict[int, int]):
        """``merges`` holds (left, right, merged) ids by rank; ``lengths`` the symbols in each token."""
        self.ranks = {(a, b): rank for rank, (a, b, _) in reversed(list(enumerate(merges)))}
        self.merged = [c for _, _, c in merges]
        self.lengths = lengths
        self.lookahead = self._lookahead(merges)
        self.window = 2 * self.lookahead + 2 * max(lengths.values())

    def _lookahead(self, merges: list[tuple[int, int, int]]) -> int:
        """Symbols that the longest chain of interacting merges spans."""
        first_part = {merged: left for left, _, merged in merges}
        reach: dict[int, int] = {}
        for left, right, merged in merges:
            before, part = 0, right
            while part is not None:
                before = max(before, reach.get(part, 0))
                part = first_part.get(part)
            span = self.lengths[left] + before
            for token in (left, merged):
                reach[token] = max(reach.get(token, 0), span)
        return max(reach.values(), default=0)

    def apply(self, symbols: list[int]) -> list[int]:
        """Merge the pair of lowest rank, leftmost first, until none is left."""
        tokens, rank_of, merged = list(symbols), self.ranks.get, self.merged
        ranks = [rank_of(pair, _NEVER) for pair in pairwise(tokens)]
        ranks.append(_NEVER)
        while (lowest := min(ranks)) != _NEVER:
            at = ranks.index(lowest)
            token = tokens[at] = merged[lowest]
            del tokens[at + 1], ranks[at]
            if at + 1 < len(tokens):
                ranks[at] = rank_of((token, tokens[at + 1]), _NEVER)
            if at:
                ranks[at - 1] = rank_of((tokens[at - 1], token), _NEVER)
        return tokens

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """Tokens of one word, each as soon as no later symbol can change it."""
        symbols = iter(symbols)
        window = list(islice(symbols, self.window))
        while len(window) == self.window:
            used = 0
            for token in self.apply(window):
                if used + self.lengths[token] > self.window - self.lookahead:
                    break
                used += self.lengths[token]
                yield token
            window = window[used:]
            window += islice(symbols, used)
        yield from self.apply(window)


class Tokenizer:
    """Encoder and decoder for one tokenizer file's content."""

    def __init__(self, definition: dict):
        model = definition["model"]
        self._check(definition, model)
        vocabulary, end = model["vocab"], model.get("end_of_word_suffix") or ""
        self.tokens = {i: t for t, i in vocabulary.items()}
        specials = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.tokens.update({i: t for t, i in specials.items()})
        self.specials = specials
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(specials, key=len, reverse=True))) + ")") if specials else None

        letters = byte_letters()
        self.inner, self.last = [vocabulary[c] for c in letters], [vocabulary[c + end] for c in letters]
        self.end = end
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = Merges(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs],
            {i: len(t.removesuffix(end)) if end else len(t) for t, i in vocabulary.items()},
        )
        steps = (definition.get("normalizer") or {}).get("normalizers", [])
        self.composes, self.lowers = (any(s["type"] == kind for s in steps) for kind in ("NFC", "Lowercase"))
        split = next(s for s in definition["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.decodes_bytes = (definition.get("decoder") or {}).get("type") == "ByteLevel"
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _check(definition: dict, model: dict) -> None:
        normalizer, pre = definition.get("normalizer") or {}, definition.get("pre_tokenizer") or {}
        known = (
            model["type"] == "BPE"
            and not model.get("continuing_subword_prefix")
            and not model.get("ignore_merges")
            and {s["type"] for s in normalizer.get("normalizers", [])} <= {"NFC", "Replace", "Lowercase"}
            and [s["type"] for s in pre.get("pretokenizers", [])] == ["Split", "ByteLevel"]
            and pre["pretokenizers"][0]["invert"]
            and (definition.get("decoder") or {}).get("type") in (None, "ByteLevel")
        )
        if not known:
            raise ValueError("this kind of tokenizer file is not supported")

    def _word(self, word: str) -> bytes:
        data = word.encode("utf-8", "surrogatepass")
        symbols = [self.inner[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        ids = array("i", self.merges.stream(symbols)).tobytes()
        if len(word) <= 40:
            if len(self.known) >= MEMORY:
                self.known.clear()
            self.known[word] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        """Ids of a piece of normalised text without white space."""
        head = self.known.get(piece[:-1])
        if head and piece[-1] in ".,;:!?" and piece[-2].isalnum():
            return head + (self.known.get(piece[-1]) or self._word(piece[-1]))
        return b"".join([self.known.get(word) or self._word(word) for word in self.words.findall(piece)])

    def _plain(self, text: str) -> bytes:
        """Ids of text without special tokens."""
        if self.composes and not text.isascii():
            text = unicodedata.normalize("NFC", text)
        if self.lowers:
            # Letter by letter, so a capital sigma never takes its word-final form.
            text = text.replace("Σ", "σ").lower()
        # str.split() also splits at four control characters that are not white space in Unicode.
        odd = any(c in text for c in "\x1c\x1d\x1e\x1f")
        pieces = regex.findall(r"\P{White_Space}+", text) if odd else text.split()
        known, piece_ids = self.known, self._piece
        return b"".join([known.get(piece) or piece_ids(piece) for piece in pieces])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the text; special tokens in the text become their ids."""
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        found = [np.int32(self.specials[p]).tobytes() if p in self.specials else self._plain(p) for p in parts]
        return np.frombuffer(b"".join(found), np.int32)

    def decoder(self) -> Decoder:
        return Decoder(self)


class Decoder:
    """Text of a stream of ids, part by part.

    With a byte-level decoder the state is the unfinished UTF-8 character at
    the end of the last part; ill-formed bytes become U+FFFD.  Without one,
    tokens are written as the vocabulary spells them, a space between.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokens, self.plain = tokenizer.tokens, not tokenizer.decodes_bytes
        self.bytes_of = {c: b for b, c in enumerate(byte_letters())}
        self.state = codecs.getincrementaldecoder("utf-8")("replace")
        self.started = False

    def feed(self, ids: Iterable[int]) -> str:
        tokens = list(map(self.tokens.__getitem__, ids))
        if self.plain:
            gap = " " if self.started and tokens else ""
            self.started |= bool(tokens)
            return gap + " ".join(tokens)
        return self.state.decode(bytes(self.bytes_of[c] for t in tokens for c in t))

    def finish(self) -> str:
        return "" if self.plain else self.state.decode(b"", True)


def load_tokenizer(path: str) -> Tokenizer:
    """Read a tokenizer file on the driver; the object travels to the workers."""
    with open(path, encoding="utf-8") as file:
        return Tokenizer(json.load(file))


def _encode(tokenizer: Tokenizer, memory: Broadcast):
    """(doc_id, ids) of batches of texts.  ``memory`` holds an empty dict."""

    def encode(batches):
        # Workers keep a broadcast value from task to task, each filling its own copy.
        tokenizer.known = memory.value
        for batch in batches:
            texts = batch["text"].to_pylist()
            for begin in range(0, len(texts), 1000):
                found = [tokenizer.encode(t.decode("utf-8", "replace")) for t in texts[begin : begin + 1000]]
                ends = np.concatenate([[0], np.cumsum([len(ids) for ids in found])]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                yield pa.record_batch([batch["doc_id"][begin : begin + 1000], ids], names=["doc_id", "ids"])

    return encode


def _decode(tokenizer: Tokenizer):
    """(doc_id, ids, text) of batches of ids."""

    def decode(batches):
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part, texts = batch.slice(begin, 1000), []
                for ids in part["ids"]:
                    state, ids = tokenizer.decoder(), ids.values.to_numpy() if ids.is_valid else ()
                    texts.append("".join(state.feed(ids[at : at + 65536].tolist()) for at in range(0, len(ids), 65536)) + state.finish())
                yield pa.record_batch([part["doc_id"], part["ids"], pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return decode


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """(doc_id, ids) of every text.  Null texts count as empty and have no ids."""
    kind = dict(docs.dtypes)["doc_id"]
    encode = _encode(tokenizer, docs.sparkSession.sparkContext.broadcast({}))
    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``encoded`` (doc_id, ids) with the decoded ``text``; null ids give an empty text."""
    kind = dict(encoded.dtypes)["doc_id"]
    return encoded.select("doc_id", "ids").mapInArrow(_decode(tokenizer), f"doc_id {kind}, ids array<int>, text string")


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """(doc_id, ids, text): every text encoded as by ``encode_texts``, and its ids decoded as by ``decode_ids``.

    Both happen in one Python worker per task.  One after the other they would take two
    each, which Spark keeps, with their memory, for the stages that follow.
    """
    kind = dict(docs.dtypes)["doc_id"]
    encode, decode = _encode(tokenizer, docs.sparkSession.sparkContext.broadcast({})), _decode(tokenizer)
    texts = docs.select("doc_id", text_bytes().alias("text"))
    return texts.mapInArrow(lambda batches: decode(encode(batches)), f"doc_id {kind}, ids array<int>, text string")
