"""Static 3-wise binary fuse filters over 64-bit keys, built and probed with numpy.

The structure of Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor Filters"
(2022): a key owns one slot in each of three consecutive segments, and the exclusive or of the
three equals its 8-bit fingerprint. Members always match; others match with probability 1/256.
"""

from __future__ import annotations

import math
import struct

import numpy as np

_HEADER = struct.Struct("<QII")  # seed, segment length, number of slots
_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53), np.uint64(33))


def _slots(keys: np.ndarray, seed: int, segment: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots and the fingerprint of each key."""
    h = keys + np.uint64(seed)
    for factor in _MIX[:2]:
        h = (h ^ (h >> _MIX[2])) * factor
    h ^= h >> _MIX[2]
    first = ((h >> np.uint64(32)) * np.uint64(size - 2 * segment)) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * segment)) ^ (h & mask)
    return np.stack([first, second, third]).astype(np.int64), (h ^ (h >> _MIX[2])).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of distinct or repeated unsigned 64-bit ``keys``."""
    keys = np.unique(keys.astype(np.uint64))
    n = max(len(keys), 2)
    segment = 1 << max(2, int(math.log(n) / math.log(3.33) + 2.25))
    slack = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    size = (max(1, math.ceil(n * slack / segment)) + 2) * segment
    seed = 1
    while (order := _peel(slots := _slots(keys, seed, segment, size)[0], size)) is None:
        seed += 1
    marks, table = _slots(keys, seed, segment, size)[1], np.zeros(size, np.uint8)
    for own, slot in reversed(order):
        around = table[slots[0, own]] ^ table[slots[1, own]] ^ table[slots[2, own]]
        table[slot] = marks[own] ^ around  # the slot itself is still zero
    return _HEADER.pack(seed, segment, size) + table.tobytes()


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Keys with a slot that no remaining key shares, round by round, or None if some never
    get one."""
    left = np.bincount(slots.ravel(), minlength=size)
    owner = np.zeros(size, np.int64)  # exclusive or of the keys at each slot
    for row in slots:
        np.bitwise_xor.at(owner, row, np.arange(slots.shape[1]))
    order, done, single = [], 0, np.flatnonzero(left == 1)
    while len(single):
        own, at = np.unique(owner[single], return_index=True)
        order.append((own, single[at]))
        done += len(own)
        for row in slots[:, own]:
            np.subtract.at(left, row, 1)
            np.bitwise_xor.at(owner, row, own)
        near = np.unique(slots[:, own])
        single = near[left[near] == 1]
    return order if done == slots.shape[1] else None


def contains(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit key may be a member; never False for one that is."""
    seed, segment, size = _HEADER.unpack_from(filter_bytes)
    table = np.frombuffer(filter_bytes, np.uint8, size, _HEADER.size)
    slots, marks = _slots(keys.astype(np.uint64), seed, segment, size)
    return (table[slots[0]] ^ table[slots[1]] ^ table[slots[2]]) == marks
