"""Words of whole texts as NumPy arrays: found and hashed without a Python object per word.

A word is a maximal run of characters other than space and the control
characters tab to carriage return. Texts are handled in slices of about a
megabyte, so the working memory of a task does not depend on its input.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.default_rng(20240229)
# One random 64-bit value per byte; in the folded table A-Z share the values of a-z.
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_VALUES[IS_SPACE] = 0
FOLDED_BYTE_VALUES = BYTE_VALUES.copy()
FOLDED_BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
POSITION_FACTORS = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    table = np.full(n, base, dtype=np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts: byte spans in ``data`` and, per text, the range of its words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray  # per text, index of its first word; one more entry closes the last text

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a column into runs of whole texts of about ``limit`` bytes (a longer text stands alone)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts[at:to]
        at = to


def find_words(texts: pa.Array) -> Words:
    """Words of a slice of texts (nulls filled)."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8)[offsets[0] : offsets[-1]] if body else np.zeros(0, np.uint8)
    bounds = offsets - offsets[0]
    inside = ~IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    begins[inner] = inside[inner]
    closes[inner - 1] = inside[inner - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds))


def word_hashes(words: Words, fold_case: bool) -> np.ndarray:
    """A 64-bit hash of each word; with ``fold_case`` the letters A-Z count as a-z."""
    values = FOLDED_BYTE_VALUES if fold_case else BYTE_VALUES
    out = np.empty(len(words.starts), dtype=np.uint64)
    at = 0
    powers = inverse = np.zeros(0, np.uint64)
    while at < len(out):
        low = words.starts[at]
        to = max(at + 1, int(np.searchsorted(words.ends, low + SLICE_BYTES, side="right")))
        size = int(words.ends[to - 1] - low)
        if len(powers) < size:
            powers, inverse = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
        begin = words.starts[at:to] - low
        sums = np.add.reduceat(values[words.data[low : low + size]] * powers[:size], begin)
        out[at:to] = sums * inverse[begin]
        at = to
    return mix(out)


def shingle_hashes(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, with the index where each text's runs begin.

    A text with fewer words has its whole word sequence as its only run; a
    text without words has none. The second array has one more entry than texts.
    """
    counts = words.counts
    n = len(hashes)
    full = np.zeros(max(n - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        full += hashes[k : k + len(full)] * POSITION_FACTORS[k]
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    # The run with index i of a text starts at word first + i.
    index = np.arange(bounds[-1]) + np.repeat(words.firsts[:-1] - bounds[:-1], per_text)
    out = full[np.minimum(index, max(len(full) - 1, 0))] if len(full) else np.zeros(bounds[-1], np.uint64)
    for t in np.flatnonzero((counts > 0) & (counts < size)):
        run = hashes[words.firsts[t] : words.firsts[t + 1]]
        out[bounds[t]] = np.sum(run * POSITION_FACTORS[: len(run)]) + np.uint64(len(run))
    return mix(out), bounds
