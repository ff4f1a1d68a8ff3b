"""Countable signs of a text's quality, one row per text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from peerscreen.llm.text import shingle_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
STOPS = b".,;:!?"

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_digits", "n_exclaims", "n_stops", "n_distinct_words",
)


def repeated_words(words: list[bytes], size: int = 5) -> int:
    """Words inside runs of ``size`` words that occur at least twice, the first occurrence included."""
    if len(words) <= size:
        return 0
    windows = shingle_hashes(word_hashes(words), size)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(windows, twice).astype(np.int64)
    changes = np.concatenate([starts, np.zeros(size, np.int64)])
    changes[size:] -= starts
    return int((np.cumsum(changes)[:-1] > 0).sum())


def text_counts(text: bytes) -> tuple[int, ...]:
    """The numbers named in ``COUNTS``; words are runs free of ASCII white space."""
    words = text.split()
    white = len(text) - sum(map(len, words))
    lines = [line for line in text.split(b"\n") if line.strip()]

    def count(chars: bytes) -> int:
        return len(text) - len(text.translate(None, chars))

    return (
        len(words),
        len(text.decode("utf-8", "replace")) - white,
        count(SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        count(UPPER),
        count(DIGITS),
        text.count(b"!"),
        count(STOPS),
        len(set(words)),
    )


def add_counts(batches):
    """For ``mapInArrow``: replace the column ``text`` by the counts."""
    for batch in batches:
        counts = np.array([text_counts(t) for t in batch["text"].to_pylist()], np.int64).reshape(-1, len(COUNTS))
        rest = [n for n in batch.schema.names if n != "text"]
        yield pa.record_batch([batch[n] for n in rest] + [pa.array(c) for c in counts.T], names=[*rest, *COUNTS])


COUNT_FIELDS = ", ".join(f"{name} long" for name in COUNTS)
