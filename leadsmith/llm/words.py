"""Word hashes of whole texts, computed for many texts at once.

A word is a run of bytes other than space and the control characters tab to
carriage return; the letters A-Z count as a-z.  Its hash is a polynomial over
its bytes modulo 2^64, taken as the difference of two running sums, so one
pass of array operations hashes every word of a batch.  Texts are worked
through in pieces cut between words, which bounds memory for any text length.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np

PIECE = 1 << 18
_GAP = re.compile(rb"[\x20\x09-\x0D]")
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACES = [0x20, *range(0x09, 0x0E)]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[_SPACES] = 0
    return values


_VALUES = _byte_values()
_IS_GAP = np.zeros(256, bool)
_IS_GAP[_SPACES] = True


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base % 2**64, np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


_UP = _powers(_BASE, PIECE + 1)
_DOWN = _powers(pow(_BASE, -1, 2**64), PIECE + 1)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n < len(_UP):
        return _UP, _DOWN
    return _powers(_BASE, n + 1), _powers(pow(_BASE, -1, 2**64), n + 1)


def _piece(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the words in one run of bytes."""
    gap = _IS_GAP[data]
    edge = np.flatnonzero(np.diff(gap, prepend=True, append=True))
    starts, ends = edge[::2], edge[1::2]
    up, down = _tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts


def word_hashes(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets): the words of text i are hashes[offsets[i]:offsets[i + 1]].
    A missing text has no words."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    blob = b"\n".join(raw)
    lengths = np.fromiter((len(r) + 1 for r in raw), np.int64, len(raw))
    bytes_at = np.concatenate([[0], np.cumsum(lengths)])
    hashes, positions, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(blob):
        cut = _GAP.search(blob, at + PIECE - 1)
        end = cut.end() if cut else len(blob)
        h, p = _piece(np.frombuffer(blob, np.uint8, end - at, at))
        hashes.append(h)
        positions.append(p + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(positions), bytes_at)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; the whole
    sequence as one when it is shorter; none without words."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k:len(words) - size + 1 + k]
    return np.unique(mix(total + np.uint64(size)))


def in_portions(texts: list[str | None], max_chars: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges (start, end) of consecutive texts of about ``max_chars`` together."""
    start, held = 0, 0
    for i, t in enumerate(texts):
        held += len(t or "")
        if held >= max_chars:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
