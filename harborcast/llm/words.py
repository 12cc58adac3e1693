"""Words, word hashes and byte-bounded slices of text columns, for tasks that work on whole texts.

Texts travel as UTF-8 bytes.  ``bytes.split()`` cuts at exactly the six ASCII
white-space characters, so a word is any run of other characters, unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pandas.util import hash_array

SLICE_BYTES = 4 << 20


def text_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes | None]:
    """The column's texts as UTF-8 bytes, without decoding them."""
    return column.cast(pa.binary()).to_pylist()


def text_slices(batches, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces whose ``text`` column holds about ``size`` bytes (one long text is never cut)."""
    for batch in batches:
        lengths = np.asarray(pa.compute.fill_null(pa.compute.binary_length(batch.column("text")), 0)).astype(np.int64)
        part = np.cumsum(lengths) // size
        cuts = np.flatnonzero(np.diff(part)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            if b > a:
                yield batch.slice(int(a), int(b - a))


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same on every machine."""
    return hash_array(np.array(words, dtype=object), categorize=False) if words else np.empty(0, np.uint64)


def text_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and the number of words of each text (none for null)."""
    parts, counts, pending = [], np.zeros(len(texts), np.int64), []
    for i, text in enumerate(texts):
        words = text.split() if text else []
        counts[i] = len(words)
        pending += words
        if len(pending) > 200_000:
            parts.append(hash_words(pending))
            pending = []
    parts.append(hash_words(pending))
    return np.concatenate(parts), counts


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits can be used on its own."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RangeHash:
    """Hashes of word ranges of one long word sequence: equal word sequences get equal hashes at any place."""

    def __init__(self, words: np.ndarray, base: int = 0x9E3779B97F4A7C15):
        n = len(words)
        up, self.down = np.ones(n + 1, np.uint64), np.ones(n + 1, np.uint64)
        up[1:], self.down[1:] = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
        np.cumprod(up, out=up)
        np.cumprod(self.down, out=self.down)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(mix(words) * up[:n], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))
