"""Hashes of words and of word sequences, for many texts at a time.

A word is a run of characters without separators, in lower case.  Its hash is
a polynomial over its bytes.  With running sums of the bytes times powers of
the base, every word's hash takes one subtraction and one multiplication, so
whole batches of texts are hashed without a loop.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Texts are hashed in groups of about this many characters; a longer text is hashed on its own, whole.
SLICE_CHARS = 1 << 20
_BASE = 0x100000001B3
_STEP = 0x9E3779B97F4A7C15
#: Which bytes separate words: ASCII white space, or everything in ASCII but letters and digits.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def finish(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class WordHasher:
    """Keeps the powers it has computed, for the next group of texts."""

    def __init__(self, separators: np.ndarray = WHITE_SPACE) -> None:
        self._separators = separators
        self._up = self._down = np.ones(1, np.uint64)

    def words(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all words of all texts in order, and where each text's words start (one border more than texts)."""
        encoded = [(t or "").lower().encode("utf-8", "replace") for t in texts]
        data = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
        if len(data) > len(self._up):
            self._up, self._down = _powers(_BASE, len(data)), _powers(pow(_BASE, -1, 1 << 64), len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._up[: len(data)], out=sums[1:])
        space = np.concatenate([[True], self._separators[data], [True]])
        borders = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = borders[::2], borders[1::2]
        text_starts = np.cumsum([0, *(len(e) + 1 for e in encoded)])
        return finish((sums[ends] - sums[starts]) * self._down[starts]), np.searchsorted(starts, text_starts)


def sequences(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words; the i-th run starts at the i-th word."""
    n = max(0, len(words) - length + 1)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * np.uint64(_STEP) + words[i : i + n]
    return finish(total)


def shingles(words: np.ndarray, borders: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The word runs inside each text: their hashes, and the number of each one's text.

    A text with fewer words than ``length`` has one shingle of all its words; a text without words has none.
    """
    texts = np.repeat(np.arange(len(borders) - 1), np.diff(borders))
    runs = sequences(words, length)
    inside = texts[: len(runs)] == texts[len(words) - len(runs) :]
    short = np.flatnonzero((np.diff(borders) > 0) & (np.diff(borders) < length))
    wholes = [sequences(words[borders[i] : borders[i + 1]], borders[i + 1] - borders[i]) for i in short]
    return np.concatenate([runs[inside], *wholes]), np.concatenate([texts[: len(runs)][inside], short])


def text_groups(texts: Sequence[str | None]) -> Iterator[tuple[int, int]]:
    """Start and end of consecutive groups of texts with about SLICE_CHARS characters each."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text or "") + 1
        if held >= SLICE_CHARS:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
