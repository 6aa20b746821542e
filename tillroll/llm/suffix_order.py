"""Two-stage suffix sorting of a byte array.

A suffix is *rising* if it is smaller than the suffix that starts one byte later, and
*falling* otherwise.  Only rising suffixes are compared with each other.  The falling
ones follow from a scan over the buckets of first bytes in ascending order: whatever
precedes a suffix in the text and falls towards it belongs at the next free place in
the bucket of its own first byte.
"""

from __future__ import annotations

import numpy as np


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes that begin at each position, as numbers that compare like the bytes."""
    return np.ndarray((len(text) - 7,), ">u8", text.data, strides=(1,))


def _next_marked(marked: np.ndarray) -> np.ndarray:
    """For each position the first marked one from there on (the last position if none is)."""
    at = np.append(np.flatnonzero(marked), len(marked) - 1)
    return np.repeat(at, np.diff(at, prepend=-1))


def _by_prefix(words: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of the ``depth`` bytes that begin there."""
    key = words[at].astype(np.uint64)
    order = np.argsort(key)
    at, key = at[order], key[order]
    slots, tied_in = np.arange(len(at)), np.zeros(len(at), np.int64)
    for offset in range(8, depth, 8):
        new = np.append(True, (key[1:] != key[:-1]) | (tied_in[1:] != tied_in[:-1]))[: len(key)]
        tied_in = np.cumsum(new)
        tied = np.bincount(tied_in)[tied_in] > 1
        slots, tied_in = slots[tied], tied_in[tied]
        if not len(slots):
            break
        key = words[at[slots] + offset].astype(np.uint64)
        order = np.lexsort((key, tied_in))
        at[slots], key = at[slots[order]], key[order]
    return at


def suffix_order(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The wanted positions of ``text`` in the order of their suffixes.

    Suffixes that agree in their first ``depth`` bytes stand next to each other in
    any order.  ``wanted`` marks positions that have ``depth`` bytes after them.
    """
    padded = np.concatenate([text, np.zeros(depth + 16, np.uint8)])
    if not wanted.any():
        return np.zeros(0, np.int64)
    step = np.append(np.diff(text.astype(np.int16)), 1)
    rising = step[_next_marked(step != 0)] > 0
    # A falling suffix is placed when its successor is met, so those up to the next rising one take part.
    ends = np.flatnonzero(wanted & ~np.append(wanted[1:], False))
    reach = np.zeros(len(text) + 1, np.int64)
    np.add.at(reach, ends, 1)
    np.add.at(reach, _next_marked(rising)[ends] + 1, -1)
    part = wanted | (np.cumsum(reach)[:-1] > 0)

    compared = _by_prefix(_words(padded), np.flatnonzero(part & rising), depth)
    cuts = np.searchsorted(text[compared], np.arange(257))
    falling: list[list[np.ndarray]] = [[] for _ in range(256)]
    placed = []
    for byte in range(256):
        bucket = falling[byte]
        latest = np.concatenate(bucket) if bucket else np.zeros(0, np.int64)
        bucket = [latest]
        while len(latest):  # runs of one byte fall within their own bucket
            latest = latest[latest > 0] - 1
            latest = latest[part[latest] & (text[latest] == byte)]
            bucket.append(latest)
        bucket = np.concatenate([*bucket, compared[cuts[byte] : cuts[byte + 1]]])
        placed.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[part[before] & (text[before] > byte)]
        first = text[before]
        before = before[np.argsort(first, kind="stable")]
        sizes = np.bincount(first, minlength=256)
        stops = np.cumsum(sizes)
        for other in np.flatnonzero(sizes):
            falling[other].append(before[stops[other] - sizes[other] : stops[other]])
    order = np.concatenate(placed)
    return order[wanted[order]]


def shares_prefix(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix in order, whether it has ``depth`` (8 or more) bytes in common with the one before."""
    words = _words(np.concatenate([text, np.zeros(depth + 16, np.uint8)]))
    same = np.arange(1, len(order))
    for offset in [*range(0, depth - 8, 8), depth - 8]:
        same = same[words[order[same] + offset] == words[order[same - 1] + offset]]
    shares = np.zeros(len(order), bool)
    shares[same] = True
    return shares
