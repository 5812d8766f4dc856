"""CRC-32 of many byte ranges at once.

A CRC is linear: every byte adds (by exclusive or) a number that only depends on the byte and its
distance from the end, and the length adds one more.  Both are tabled for ranges up to ``BLOCK``
bytes; longer ranges are folded block by block.
"""

from __future__ import annotations

import numpy as np

BLOCK = 64
_SLICE = 1 << 15  # blocks looked up at once
_POLYNOMIAL = 0xEDB88320
_ONES = np.uint32(0xFFFFFFFF)


def _one_byte() -> np.ndarray:
    """The register after each byte, from an empty one."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(_POLYNOMIAL), np.uint32(0))
    return table


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What each byte adds by distance from the end, and what each length adds."""
    step = _one_byte()
    added, length = [step], [np.array([_ONES])]
    for _ in range(BLOCK):
        added.append(step[added[-1] & np.uint32(255)] ^ (added[-1] >> np.uint32(8)))
        length.append(step[length[-1] & np.uint32(255)] ^ (length[-1] >> np.uint32(8)))
    return np.concatenate(added[:BLOCK]), np.concatenate(length)


ADDED, LENGTH = _tables()


def _blocks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """What the bytes of each range of at most ``BLOCK`` add together."""
    sizes = ends - starts
    at = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum())) + np.repeat(starts - at, sizes)
    away = np.repeat(ends - 1, sizes) - place
    return np.bitwise_xor.reduceat(ADDED[away * 256 + data[place]], at)


def _shift(register: np.ndarray) -> np.ndarray:
    """The register after another ``BLOCK`` zero bytes."""
    out = np.zeros_like(register)
    for k in range(4):
        out ^= ADDED[(BLOCK - 1 - k) * 256 + ((register >> np.uint32(8 * k)) & np.uint32(255)).astype(np.int64)]
    return out


def crc32_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Unsigned CRC-32 of every range ``data[starts[i]:ends[i]]``; ranges may overlap, and none is empty."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    count = (ends - starts + BLOCK - 1) // BLOCK
    first = np.cumsum(count) - count
    # Blocks are full but for the first, so that all others end where the next begins.
    left = np.repeat(first + count, count) - 1 - np.arange(int(count.sum()))
    block_ends = np.repeat(ends, count) - left * BLOCK
    block_starts = np.maximum(np.repeat(starts, count), block_ends - BLOCK)
    added = np.concatenate([_blocks(data, block_starts[k:k + _SLICE], block_ends[k:k + _SLICE])
                            for k in range(0, len(left), _SLICE)])
    register = LENGTH[(block_ends - block_starts)[first]] ^ added[first]
    longer, step = np.flatnonzero(count > 1), 1
    while len(longer):
        register[longer] = _shift(register[longer]) ^ added[first[longer] + step]
        step += 1
        longer = longer[count[longer] > step]
    return register ^ _ONES
