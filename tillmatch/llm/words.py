"""Words and shingles of whole Arrow batches of texts, hashed with numpy.

Texts are read as one run of UTF-8 bytes, so there is no loop over words. A
word is a run of bytes other than space, tab and line ends. Hashes are 64 bits
wide and depend only on the word, never on its place or on the process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text worked on at a time; a longer text is worked on alone.
RUN_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_ORDER = [_U(pow(0xD1342543DE82EF95, j, 1 << 64)) for j in range(1, 17)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of each 64-bit number over the whole number."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, _U(base % (1 << 64)), dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, as many as asked for so far."""

    size = 0
    up = down = np.empty(0, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > cls.size:
            cls.size = max(n, RUN_BYTES + 1)
            cls.up, cls.down = _powers(_BASE, cls.size), _powers(pow(_BASE, -1, 1 << 64), cls.size)
        return cls.up[:n], cls.down[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start to its end, the same wherever they stand."""
    up, down = _Powers.to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Run:
    """A run of consecutive texts: rows ``first`` and on of their batch."""

    first: int
    data: np.ndarray  # bytes of all texts
    texts: np.ndarray  # where each text begins, and the end of the last
    starts: np.ndarray  # of words
    ends: np.ndarray
    words: np.ndarray  # for each text, its first word; and their total number

    def __len__(self) -> int:
        return len(self.texts) - 1

    def word_hashes(self, fold_case: bool = False) -> np.ndarray:
        return span_hashes(FOLDED[self.data] if fold_case else self.data, self.starts, self.ends)

    def shingle_hashes(self, hashes: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every ``width`` words in a row, and for each text its first one.

        A text with fewer words has one shingle, all its words; one without words has none.
        """
        counts = np.diff(self.words)
        per_text = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
        bounds = np.concatenate([[0], np.cumsum(per_text)])
        at = np.arange(bounds[-1]) + np.repeat(self.words[:-1] - bounds[:-1], per_text)
        last = np.repeat(self.words[1:], per_text)
        total = np.zeros(len(at), np.uint64)
        padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
        for j in range(width):
            total += np.where(at + j < last, padded[at + j] * _ORDER[j], _ORDER[j + width])
        return mix(total), bounds


def runs(texts: pa.Array, separators: np.ndarray = SPACE) -> Iterator[Run]:
    """The texts in runs of about ``RUN_BYTES``; null counts as empty.

    ``separators`` says for each byte whether it ends a word.
    """
    texts = texts.cast(pa.large_string()).fill_null("") if texts.null_count else texts.cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        stop = max(first + 1, int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, "right")) - 1)
        yield _run(first, data[offsets[first] : offsets[stop]], offsets[first : stop + 1] - offsets[first], separators)
        first = stop


def _run(first: int, data: np.ndarray, texts: np.ndarray, separators: np.ndarray) -> Run:
    letter = ~separators[data]
    begins, finishes = letter.copy(), letter.copy()
    begins[1:] &= ~letter[:-1]
    finishes[:-1] &= ~letter[1:]
    filled = texts[:-1] < texts[1:]
    begins[texts[:-1][filled]] = letter[texts[:-1][filled]]
    finishes[texts[1:][filled] - 1] = letter[texts[1:][filled] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Run(first, data, texts, starts, ends, np.searchsorted(starts, texts))
