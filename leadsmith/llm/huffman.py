"""Canonical Huffman codes of limited length over token ids.

A block of ids is packed into bits with the offset of every ``STEP``-th id
kept beside it.  Decoding starts at all these checkpoints at once and reads
one id per checkpoint and step from a table indexed by the next ``MAX_BITS``
bits.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 18
STEP = 128


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits per id for the given counts (0: no code), by package-merge: the
    shortest total among all codes of at most ``MAX_BITS`` bits."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << MAX_BITS:
        raise ValueError(f"{len(used)} ids don't fit codes of {MAX_BITS} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    merged, is_leaf = leaves, [np.ones(len(leaves), bool)]
    for _ in range(MAX_BITS - 1):
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        rank = np.argsort(both, kind="stable")
        merged = both[rank]
        is_leaf.append(rank < len(leaves))
    take = 2 * len(leaves) - 2
    for level in reversed(is_leaf):
        chosen = int(level[:take].sum())
        lengths[order[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


class Code:
    """Codes in ascending order of length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        used = np.flatnonzero(lengths)
        order = used[np.argsort(lengths[used], kind="stable")]
        widths = np.int64(1) << (MAX_BITS - self.lengths[order])
        firsts = np.cumsum(widths) - widths
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[order] = firsts >> (MAX_BITS - self.lengths[order])
        self.table = np.zeros(1 << MAX_BITS, np.uint32)
        self.table[:widths.sum()] = np.repeat(order, widths)

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids``, and the bit offsets of ids 0, STEP, 2 STEP, ..."""
        if not len(ids):
            return b"", np.zeros(0, np.int64)
        widths = self.lengths[ids]
        ends = np.cumsum(widths)
        at = ends - widths
        # Codes that start in one byte share a window of 32 bits without overlap.
        window = self.codes[ids] << (32 - widths - (at & 7))
        byte = at >> 3
        first = np.flatnonzero(np.diff(byte, prepend=-1))
        window, byte = np.add.reduceat(window, first), byte[first]
        packed = np.zeros((int(ends[-1]) + 7) // 8 + 4, np.uint8)
        for k in range(4):
            packed[byte + k] += (window >> (24 - 8 * k) & 255).astype(np.uint8)
        return packed[:-4].tobytes(), at[::STEP]

    def unpack(self, packed: bytes, offsets: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a block."""
        b = np.frombuffer(packed + bytes(4), np.uint8).astype(np.int64)
        window = (b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:]
        ids = np.zeros((len(offsets), STEP), np.uint32)
        at = offsets.astype(np.int64)
        for k in range(min(STEP, n)):
            if k == n - (len(offsets) - 1) * STEP:
                at = at[:-1]  # the last run is shorter
            found = self.table[window[at >> 3] >> (32 - MAX_BITS - (at & 7)) & ((1 << MAX_BITS) - 1)]
            ids[:len(at), k] = found
            at = at + self.lengths[found]
        return ids.ravel()[:n]
