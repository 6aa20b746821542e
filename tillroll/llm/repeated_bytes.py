"""Remove every byte of a long string that also starts earlier in the corpus.

The corpus is too large for one suffix array, so equal strings are first brought
together.  Every window of ``length`` bytes is named by the smallest hash of the short
strings inside it; equal windows have equal names.  Neighbouring windows that owe their
name to the same short string form a stretch.  Names that occur once in the corpus cannot hold a repeat; all other
stretches are sent to the task of their name, where a two-stage suffix sort puts equal
windows next to each other and adjacent common prefixes find them.

A group of documents sends each distinct stretch once, with its earliest place.  Later
copies inside the group are settled there and then, so that a passage in a third of all
documents reaches a task once per group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.lookup import ASK, answered, ask, reply
from tillroll.llm.suffix_order import shares_prefix, suffix_order
from tillroll.llm.texts import GROUP_BYTES, by_id, in_groups, known_id, utf8

# Length of the short strings whose hashes name a window.
SEED_BYTES = 32
# Suffix sorts for each group of documents; small arrays stay in the processor's cache.
SORTS = 8
# Windows hashed at a time: two to this power.
BLOCK_BITS = 15

SENT = "part long, grp long, text binary, windows binary, ids binary, places binary, settled binary"
FOUND = "grp long, covered binary"
SCHEMA_SENT = pa.schema(
    [("part", pa.int64()), ("grp", pa.int64())]
    + [(c, pa.binary()) for c in ("text", "windows", "ids", "places", "settled")]
)
KEPT = "doc_id long, n_bytes long, spans array<struct<start:long,length:long>>, kept binary"


def _namers(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the short string at each position, and for the window that starts at each position where
    its smallest hash (by the upper bits, the leftmost of equals) lies."""
    hashed = (data.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
    hashed ^= hashed >> np.uint64(29)
    width = 1
    while width < SEED_BYTES:
        hashed = hashed[:-width] * np.uint64(0xBF58476D1CE4E5B9 + 2 * width) + hashed[width:]
        width *= 2
    hashed ^= hashed >> np.uint64(31)
    hashed *= np.uint64(0x94D049BB133111EB)
    hashed ^= hashed >> np.uint64(29)
    place = np.uint64((1 << BLOCK_BITS + 1) - 1)
    lowest = hashed & ~place | np.arange(len(hashed), dtype=np.uint64)
    left, width = length - SEED_BYTES + 1, 1
    while width < left:
        move = min(width, left - width)
        lowest = np.minimum(lowest[:-move], lowest[move:])
        width += move
    return hashed, (lowest & place).astype(np.int64)


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows and name of each stretch; no window leaves its document."""
    found = []
    for begin in range(0, len(data) - length + 1, 1 << BLOCK_BITS):
        hashed, name = _namers(data[begin : begin + (1 << BLOCK_BITS) + length - 1], length)
        starts = offsets[np.searchsorted(offsets, begin, "right") : np.searchsorted(offsets, begin + len(name) + length)]
        breaks = np.zeros(len(name) + 1, np.int64)
        np.add.at(breaks, np.maximum(starts - length + 1 - begin, 0).clip(max=len(name)), 1)
        np.add.at(breaks, (starts - begin).clip(max=len(name)), -1)
        inside = np.cumsum(breaks)[:-1] == 0
        new = np.append(True, (name[1:] != name[:-1]) | (inside[1:] != inside[:-1]))
        new[(starts - begin)[starts - begin < len(name)]] = True
        at = np.flatnonzero(new)
        count = np.diff(np.append(at, len(name)))
        kept = inside[at]
        found.append((at[kept] + begin, count[kept], hashed[name[at[kept]]]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at, count, name = (np.concatenate(x) for x in zip(*found, strict=True))
    return at, count, name * np.uint64(0x9E3779B97F4A7C15)  # smallest hashes are small; this spreads them again


def _packed(*arrays: np.ndarray) -> bytes:
    return np.column_stack(arrays).astype(np.int64).tobytes() if len(arrays[0]) else b""


def repeated_bytes_removed(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Each document without the bytes that repeat an earlier string of ``length`` bytes.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (start and length of each removed run, in
    bytes of the text) and ``kept`` (the remaining bytes, which need not be whole characters).
    Earlier means a smaller id, or an earlier start in the same document.  A null text is
    empty.  Rows that share an id count as one after the other, in the order of their
    texts; a null id comes before all others.  An empty table gives an empty result, and
    further columns are ignored.  ``length`` must be over 39.
    """
    if length < SEED_BYTES + 8:
        raise ValueError(f"length must be at least {SEED_BYTES + 8}")
    grouped, parts = in_groups(docs, id_col, text_col, group_bytes)

    def named(key: tuple, group: pa.Table) -> pa.Table:
        data, offsets = utf8(by_id(group)["text"])
        names, counts = np.unique(_stretches(data, offsets, length)[2], return_counts=True)
        return ask(key[0].as_py(), names, counts, parts)

    def sent(key: tuple, group: pa.Table, answers: pa.Table) -> pa.Table:
        grp, group = key[0].as_py(), by_id(group)
        data, offsets = utf8(group["text"])
        at, count, name = _stretches(data, offsets, length)
        names = np.unique(name)
        again = (reply(answers) > 1)[np.searchsorted(names, name)] if len(names) else np.zeros(0, bool)
        at, count, name = at[again], count[again], name[again]
        raw, first = data.tobytes(), {}
        new = np.zeros(len(at), bool)
        for i, (start, windows) in enumerate(zip(at.tolist(), count.tolist(), strict=True)):
            new[i] = first.setdefault(raw[start : start + windows + length - 1], i) == i
        settled = _packed(at[~new], count[~new])
        at, count = at[new], count[new]
        part = (name[new] >> np.uint64(32)) * np.uint64(parts * SORTS) >> np.uint64(32)
        doc = np.searchsorted(offsets, at, "right") - 1
        ids = np.asarray(group["doc_id"])[doc] if len(doc) else doc
        rows = [(grp * SORTS, grp, b"", b"", b"", b"", settled)] if settled else []
        for p in np.unique(part).tolist():
            own = np.flatnonzero(part == p)
            text = b"".join([raw[s : s + n + length - 1] for s, n in zip(at[own].tolist(), count[own].tolist(), strict=True)])
            rows.append((p, grp, text, *(_packed(x[own]) for x in (count, ids, at)), b""))
        return pa.Table.from_pylist([dict(zip(SCHEMA_SENT.names, r, strict=True)) for r in rows], SCHEMA_SENT)

    def sorted_part(stretches: pa.Table) -> pa.Table:
        rows = stretches.to_pylist()
        covered = {r["grp"]: [] for r in rows}
        for r in rows:
            if r["settled"]:
                covered[r["grp"]].append(np.frombuffer(r["settled"], np.int64).reshape(-1, 2))
        rows = [r for r in rows if r["text"]]
        if rows:
            grp = np.repeat([r["grp"] for r in rows], [len(r["windows"]) // 8 for r in rows])
            windows, ids, places = (np.frombuffer(b"".join(r[c] for r in rows), np.int64) for c in ("windows", "ids", "places"))
            for at, count, own in _earlier(b"".join(r["text"] for r in rows), windows, ids, places, length):
                for g in np.unique(grp[own]).tolist():
                    here = grp[own] == g
                    covered[g].append(np.column_stack([places[own[here]] + at[here], count[here]]))
        return pa.table(
            {
                "grp": pa.array(covered, pa.int64()),
                "covered": pa.array([b"".join(x.astype(np.int64).tobytes() for x in c) for c in covered.values()], pa.binary()),
            }
        )

    def cut(key: tuple, group: pa.Table, found: pa.Table) -> pa.Table:
        group = by_id(group)
        data, offsets = utf8(group["text"])
        runs = np.frombuffer(b"".join(found["covered"].to_pylist()), np.int64).reshape(-1, 2)
        edge = np.zeros(len(data) + 1, np.int32)
        np.add.at(edge, runs[:, 0], 1)
        np.add.at(edge, runs[:, 0] + runs[:, 1] + length - 1, -1)
        gone = np.cumsum(edge, out=edge)[:-1] > 0
        new = np.append(gone[:1], gone[1:] & ~gone[:-1])
        inner = offsets[:-1][offsets[:-1] < offsets[1:]]
        new[inner] = gone[inner]
        begins = np.flatnonzero(new)
        last = np.append(gone[:-1] & ~gone[1:], gone[-1:])
        last[inner[1:] - 1] = gone[inner[1:] - 1]
        lengths = np.flatnonzero(last) + 1 - begins
        span_at = np.searchsorted(begins, offsets)
        doc = np.searchsorted(offsets, begins, "right") - 1
        left = np.cumsum(np.append(False, ~gone), dtype=np.int32)[offsets]
        spans = pa.StructArray.from_arrays([pa.array(begins - offsets[doc]), pa.array(lengths)], ["start", "length"])
        return pa.table(
            {
                "doc_id": group["doc_id"],
                "n_bytes": pa.array(np.diff(offsets)),
                "spans": pa.ListArray.from_arrays(pa.array(span_at.astype(np.int32)), spans),
                "kept": pa.Array.from_buffers(
                    pa.large_binary(), len(group), [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[~gone])]
                ).cast(pa.binary()),
            }
        )

    answers = answered(grouped.groupBy("grp").applyInArrow(named, ASK), np.add)
    stretches = grouped.groupBy("grp").cogroup(answers.groupBy("grp")).applyInArrow(sent, SENT)
    found = stretches.groupBy("part").applyInArrow(sorted_part, FOUND)
    result = grouped.groupBy("grp").cogroup(found.groupBy("grp")).applyInArrow(cut, KEPT)
    return result.select(known_id(), "n_bytes", "spans", "kept")


def _earlier(text: bytes, windows: np.ndarray, ids: np.ndarray, places: np.ndarray, length: int):
    """Runs of windows that start earlier elsewhere: offset in their stretch, number of windows, stretch.

    Stretches rank by id, then by their place in the group of documents, which is one for all rows of an id.

    Equal stretches are sorted once, at their earliest place; every other copy is covered whole.
    """
    ends = np.cumsum(windows + length - 1)
    begins = ends - windows - length + 1
    rank = np.unique(ids, return_inverse=True)[1]
    order = np.lexsort((places, rank))
    first: dict[bytes, int] = {}
    new = np.zeros(len(order), bool)
    for i, begin, end in zip(order.tolist(), begins[order].tolist(), ends[order].tolist(), strict=True):
        new[i] = first.setdefault(text[begin:end], i) == i
    copies, kept = np.flatnonzero(~new), np.flatnonzero(new)
    yield np.zeros(len(copies), np.int64), windows[copies], copies

    joined = np.frombuffer(b"".join([text[b:e] for b, e in zip(begins[kept].tolist(), ends[kept].tolist(), strict=True)]), np.uint8)
    size = windows[kept]
    begin = np.cumsum(size + length - 1) - size - length + 1
    owner = np.repeat(np.arange(len(kept)), size)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
    at = begin[owner] + offset
    wanted = np.zeros(len(joined), bool)
    wanted[at] = True
    window = np.full(len(joined), -1, np.int64)
    window[at] = np.arange(len(at))

    ranked = suffix_order(joined, wanted, length)
    new_string = ~shares_prefix(joined, ranked, length)
    ranked = window[ranked]
    place = (rank[kept].astype(np.int64) << 40)[owner[ranked]] + places[kept][owner[ranked]] + offset[ranked]
    earliest = np.minimum.reduceat(place, np.flatnonzero(new_string))[np.cumsum(new_string) - 1]
    covered = np.zeros(len(at) + 1, bool)
    covered[ranked] = earliest < place
    same = np.append(True, owner[1:] != owner[:-1])
    begins = np.flatnonzero(covered[:-1] & (same | ~np.append(False, covered[:-2])))
    last = np.append(same[1:], True)
    stops = np.flatnonzero(covered[:-1] & (last | ~covered[1:]))
    yield offset[begins], stops - begins + 1, kept[owner[begins]]


def removal_digest(removed: DataFrame) -> DataFrame:
    """Sizes and a digest of what :func:`repeated_bytes_removed` left of each document."""
    return removed.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
