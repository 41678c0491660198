"""Canonical Huffman codes of limited length over whole numbers, with checkpoints.

A canonical code is fixed by the lengths of its code words alone. Every ``EVERY`` numbers the bit
offset is noted; decoding starts at all those checkpoints at once and reads one number from each
per step, by a table that maps the next bits to a number and its length.
"""

from __future__ import annotations

import numpy as np

EVERY = 256
RUN = EVERY * 4096  # numbers encoded or decoded at a time, which bounds memory


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Lengths of the shortest code with words of at most ``max_bits``, by package-merge.

    Numbers with count 0 get length 0 and no word. A single number needs no bits either.
    """
    used = np.flatnonzero(counts)
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} different numbers need more than {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    packages, leaf = np.zeros(0), []
    for _ in range(max_bits):  # from the longest words to the shortest
        both = np.concatenate([weights, packages])
        by_weight = np.argsort(both, kind="stable")
        leaf.append(by_weight < len(weights))
        both = both[by_weight]
        packages = both[0:len(both) // 2 * 2:2] + both[1::2]
    lengths, take = np.zeros(len(counts), np.int64), 2 * len(used) - 2
    for level in reversed(leaf):
        leaves = int(level[:max(take, 0)].sum())
        lengths[order[:leaves]] += 1
        take = 2 * (take - leaves)
    return lengths


class Code:
    """Encodes and decodes numbers; ``lengths`` has the length of each number's code word.

    A number of length 0 can only be coded if it is the only one, so ``only`` names it.
    """

    def __init__(self, lengths: np.ndarray, max_bits: int, only: int = 0):
        self.max_bits, self.lengths = max_bits, lengths.astype(np.int64)
        numbers = np.flatnonzero(lengths)
        numbers = numbers[np.argsort(lengths[numbers], kind="stable")]
        room = 1 << (max_bits - self.lengths[numbers])  # places in the table, in the order of the words
        self.words = np.zeros(len(lengths), np.uint64)
        self.words[numbers] = (np.cumsum(room) - room) // room
        self.table = (np.repeat(numbers << 6 | self.lengths[numbers], room) if len(numbers)
                      else np.full(1 << max_bits, only << 6))

    def encode(self, numbers: np.ndarray) -> tuple[bytes, bytes]:
        """The code words as big-endian 32-bit units, and the bit offset of every checkpoint."""
        data, marks, done = [], [], 0
        for at in range(0, len(numbers), RUN):
            part = numbers[at:at + RUN]
            length = self.lengths[part]
            ends = np.cumsum(length)
            starts = ends - length
            unit = starts >> 5
            shifted = self.words[part] << (64 - length - (starts & 31)).astype(np.uint64) if ends[-1] else np.zeros(len(part), np.uint64)
            size = int(ends[-1] + 31 >> 5)
            units = np.bincount(unit, shifted >> np.uint64(32), size + 1)  # words never overlap, so sums are exact
            units[1:] += np.bincount(unit, shifted & np.uint64(0xFFFFFFFF), size + 1)[:size]
            data.append(units[:size].astype(">u4").tobytes())
            marks.append(starts[::EVERY] + done)
            done += size * 32
        return b"".join(data), np.concatenate(marks or [np.zeros(0, np.int64)]).astype("<i8").tobytes()

    def decode(self, data: bytes, marks: bytes, n: int) -> np.ndarray:
        """The ``n`` numbers that ``encode`` was given."""
        spare = bytes(4 * (EVERY * self.max_bits // 32 + 3))  # the last stretch may be short: others' steps read on
        units = np.frombuffer(data + spare, ">u4").astype(np.uint64)
        starts, out = np.frombuffer(marks, "<i8"), []
        for first in range(0, len(starts), RUN // EVERY):
            at = starts[first:first + RUN // EVERY].copy()
            found = np.empty((EVERY, len(at)), np.uint32)
            for step in range(EVERY):
                unit = at >> 5
                window = (units[unit] << np.uint64(32) | units[unit + 1]) >> (64 - self.max_bits - (at & 31)).astype(np.uint64)
                entry = self.table[(window & np.uint64((1 << self.max_bits) - 1)).astype(np.int64)]
                found[step] = entry >> 6
                at += entry & 63
            out.append(found.T.ravel())
        return np.concatenate(out or [np.zeros(0, np.uint32)])[:n]
