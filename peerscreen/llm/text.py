"""Words, shingles and hashes of UTF-8 text, as NumPy arrays.

Text is handled as bytes: Spark sends ``binary`` columns without decoding, and
``bytes.split()`` splits at exactly the ASCII white space (space, tab, newline,
vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

ASCII_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

# Bytes of text handled together.
BLOCK_BYTES = 1 << 22

_RANDOM = np.random.default_rng(20240229)
_WORD_PLACE = _RANDOM.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_bytes(column: str = "text") -> Column:
    """The column's text as UTF-8 bytes; null becomes empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def text_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of the batch with about ``BLOCK_BYTES`` of text each."""
    sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy().astype(np.int64))
    begin = 0
    while begin < batch.num_rows:
        before = sizes[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, before + BLOCK_BYTES, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words, in text order, repeats included.

    Fewer words than ``size`` give a single hash of the whole sequence; no
    words give none.
    """
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for place in range(size):
        total += hashes[place : len(hashes) - size + 1 + place] * _WORD_PLACE[place]
    return mixed(total)
