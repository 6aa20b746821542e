"""Look up, from within groups of documents, what the whole corpus knows about a key.

A group of documents asks about its distinct 64-bit keys with one number for each
(a count, or its smallest document id).  The keys travel as arrays, split into
ranges of the key space; the task of a range combines the numbers of all groups
and answers each group in the order in which it asked.  Because a group sends each
key once, a key that every document holds reaches a task once per group only.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ASK = "grp long, part long, keys binary, numbers binary"
ANSWER = "grp long, part long, numbers binary"


def key_parts(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each of ``parts`` even ranges of the key space begins in sorted ``keys``, and the end."""
    edges = np.array([(i << 64) // parts for i in range(parts)], np.uint64)
    return np.append(np.searchsorted(keys, edges), len(keys))


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed with the first bytes of all of them in front, as those of small numbers hardly change."""
    data = numbers.astype(">i8" if numbers.dtype == np.int64 else ">u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(data).to_bytes(8, "big") + pa.compress(data, codec="zstd", asbytes=True)


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    data = pa.decompress(packed[8:], decompressed_size=int.from_bytes(packed[:8], "big"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.dtype(kind).newbyteorder(">")).ravel().astype(kind)


def _all(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *parts])


def _gaps(keys: np.ndarray) -> np.ndarray:
    """What is added from each sorted key to the next; its running sum gives the keys back."""
    return np.diff(keys, prepend=np.uint64(0))


def ask(grp: int, keys: np.ndarray, numbers: np.ndarray, parts: int) -> pa.Table:
    """The question of one group: sorted distinct keys, one number each."""
    cuts = key_parts(keys, parts)
    used = [i for i in range(parts) if cuts[i] < cuts[i + 1]]
    return pa.table(
        {
            "grp": pa.array([grp] * len(used), pa.int64()),
            "part": pa.array(used, pa.int64()),
            "keys": pa.array([_packed(_gaps(keys[cuts[i] : cuts[i + 1]])) for i in used], pa.binary()),
            "numbers": pa.array([_packed(numbers[cuts[i] : cuts[i + 1]].astype(np.int64)) for i in used], pa.binary()),
        }
    )


def answered(asks: DataFrame, how: Callable[..., np.ndarray]) -> DataFrame:
    """For each question, the numbers of all groups combined by key with ``how`` (``np.add`` or ``np.minimum``)."""

    def combine(asked: pa.Table) -> pa.Table:
        groups = [np.cumsum(_unpacked(x, np.uint64), dtype=np.uint64) for x in asked["keys"].to_pylist()]
        keys = _all(groups, np.uint64)
        numbers = _all([_unpacked(x, np.int64) for x in asked["numbers"].to_pylist()], np.int64)
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        new = np.append(True, ranked[1:] != ranked[:-1])
        found = np.empty_like(numbers)
        found[order] = how.reduceat(numbers[order], np.flatnonzero(new))[np.cumsum(new) - 1]
        ends = np.cumsum([len(x) for x in groups])
        replies = [_packed(x) for x in np.split(found, ends[:-1])]
        return pa.table({"grp": asked["grp"], "part": asked["part"], "numbers": pa.array(replies, pa.binary())})

    return asks.groupBy("part").applyInArrow(combine, ANSWER)


def reply(answers: pa.Table) -> np.ndarray:
    """The numbers that answer a group, in the order of its keys."""
    return _all([_unpacked(x, np.int64) for x in answers.sort_by("part")["numbers"].to_pylist()], np.int64)
