"""Compressed exchange of integer keys between blocks of rows and the owners of key ranges.

A block (the rows of one batch) deals its distinct keys out to owners and sends each owner one
Golomb-Rice coded list.  The owner sees every block's keys, and answers each block with values
in the order of the list it got, so answers need no keys.
"""

from __future__ import annotations

import struct

import numpy as np

def pack_sorted(keys: np.ndarray) -> bytes:
    """Golomb-Rice code the gaps of ascending integers: unary quotients, then fixed-width rests."""
    n = len(keys)
    if n == 0:
        return struct.pack("<IBI", 0, 0, 0)
    gaps = np.diff(keys, prepend=np.uint64(0))
    width = max(0, int(keys[-1] // np.uint64(n)).bit_length() - 1)
    ends = np.cumsum((gaps >> np.uint64(width)).astype(np.int64) + 1)
    unary = np.zeros(ends[-1], np.uint8)
    unary[ends - 1] = 1
    unary = np.packbits(unary).tobytes()
    rests = np.unpackbits(gaps.astype(">u8").view(np.uint8).reshape(n, 8), axis=1)[:, 64 - width:]
    return struct.pack("<IBI", n, width, len(unary)) + unary + np.packbits(rests).tobytes()


def unpack_sorted(code: bytes) -> np.ndarray:
    """The integers that :func:`pack_sorted` was given."""
    n, width, size = struct.unpack_from("<IBI", code)
    if n == 0:
        return np.empty(0, np.uint64)
    head = struct.calcsize("<IBI")
    unary = np.unpackbits(np.frombuffer(code, np.uint8, size, head))
    quotients = np.diff(np.flatnonzero(unary)[:n], prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(code, np.uint8, offset=head + size), count=n * width)
    wide = np.zeros((n, 64), np.uint8)
    wide[:, 64 - width:] = bits.reshape(n, width)
    rests = np.packbits(wide, axis=1).view(">u8").ravel().astype(np.uint64)
    return np.cumsum((quotients.astype(np.uint64) << np.uint64(width)) + rests, dtype=np.uint64)


def pack_for_owners(keys: np.ndarray, owners: int, bits: int) -> tuple[np.ndarray, list[tuple[int, int, int, bytes]]]:
    """Deal keys of ``bits`` bits out to the owners of equal ranges.

    Returns the order in which they are sent, and (owner, start, end, code) for each owner that
    gets any, with start and end as places in that order.
    """
    order = np.argsort(keys)
    ordered = keys[order]
    bounds = np.array([(o << bits) // owners for o in range(owners)], np.uint64)
    starts = np.append(np.searchsorted(ordered, bounds), len(keys))
    return order, [
        (o, int(a), int(b), pack_sorted(ordered[a:b] - bounds[o]))
        for o, (a, b) in enumerate(zip(starts[:-1], starts[1:], strict=True))
        if b > a
    ]
