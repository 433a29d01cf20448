"""Words, shingles and rolling hashes of one text, as numpy arrays.

A word is a run of characters other than space and U+0009 to U+000D. The
helpers work on the UTF-8 bytes of one text at a time; jobs call them inside
Arrow batches, so Spark decides where each text is processed.
"""

from __future__ import annotations

import numpy as np

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest text seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if count > len(self.up):
            size = max(count, 1 << 16)
            self.up, self.down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
        return self.up[:count], self.down[:count]


_POWERS = _Powers()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can be used."""
    x = values ^ (values >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def utf8(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of a text; none for a missing text."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` hashes any byte range."""
    up, _ = _POWERS.get(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges [starts, ends); equal content, equal hash."""
    _, down = _POWERS.get(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_spans(data: np.ndarray,
               between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets [start, end) of every word; ``between`` tells the bytes that part them."""
    edges = np.diff(np.concatenate(([True], between[data], [True])).astype(np.int8))
    return np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)


def word_hashes(data: np.ndarray) -> np.ndarray:
    """One hash per word, in text order."""
    starts, ends = word_spans(data)
    return span_hashes(prefix_sums(data), starts, ends)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words; none when there are fewer words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words[i:i + count]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values (sorting beats ``np.unique`` on short arrays)."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles, A-Z lower-cased.

    A text with fewer words than ``size`` is one shingle; a text without
    words has none.
    """
    words = word_hashes(LOWER[utf8(text)])
    if not len(words):
        return words
    length = min(size, len(words))
    return distinct(window_hashes(words, length) + np.uint64(length))
