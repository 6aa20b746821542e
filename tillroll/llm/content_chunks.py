"""Remove passages that repeat across documents, found by content-defined chunking.

A gear hash rolls over the bytes of a text and ends a chunk wherever its checked bits
are zero.  The hash depends on the last ``WINDOW`` bytes only, so an insertion moves the
chunk borders around it and no others: the same passage falls into the same chunks in
every document.  Chunks are compared by digest over the whole corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tillroll.llm.lookup import ASK, answered, ask, reply
from tillroll.llm.texts import GROUP_BYTES, by_id, in_groups, known_id, utf8

# Bytes that decide whether a chunk ends; the number of shifts that the checked bits go through.
WINDOW = 16
REPEATS = "doc_id long, spans array<struct<start:long,length:long,first_doc_id:long>>"


def _gear(seed: int = 1) -> np.ndarray:
    """One random 32-bit number for each byte value."""
    return np.array([xxhash.xxh32_intdigest(bytes([byte]), seed) for byte in range(256)], np.uint32)


def chunk_ends(data: np.ndarray, average: int) -> np.ndarray:
    """Ends (exclusive) of the chunks that the bytes themselves define, about ``average`` bytes apart."""
    found = []
    for begin in range(0, len(data), 1 << 17):
        back = min(begin, WINDOW - 1)
        rolled = _GEAR[data[begin - back : begin + (1 << 17)]]
        width = 1
        while width < WINDOW:
            rolled[width:] += rolled[:-width] << np.uint32(width)
            width *= 2
        checked = rolled[back:] & np.uint32((1 << WINDOW) - 1)
        found.append(np.flatnonzero(checked < (1 << WINDOW) // average) + begin + 1)
    return np.concatenate(found) if found else np.zeros(0, np.int64)


_GEAR = _gear()


def _chunks(group: pa.Table, average: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Offsets of the chunks of all texts in a group, the digest of each, and the row it belongs to."""
    data, offsets = utf8(group["text"])
    ends = chunk_ends(data, average)
    # An end that the text before has a say in is not the document's own.
    ends = ends[ends - offsets[np.searchsorted(offsets, ends - 1, "right") - 1] >= WINDOW]
    edges = np.union1d(ends, offsets)
    raw = data.tobytes()
    digests = np.fromiter(
        (xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)),
        np.uint64,
        len(edges) - 1,
    )
    return edges, digests, np.searchsorted(offsets, edges[:-1], "right") - 1


def repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    average: int = 24,
    min_bytes: int = 100,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Runs of at least ``min_bytes`` bytes whose chunks all occur earlier in the corpus.

    Returns one row for each document: ``doc_id`` and ``spans`` (start and length in
    bytes, and the document where the longest chunk of the run occurs first).  Earlier
    means in a document with a smaller id or before in the same document.  A passage is
    found from its second chunk border on, so up to a few times ``average`` bytes at
    each end of it stay.  A null text is empty; rows that share an id count as one after
    the other, in the order of their texts; a null id comes before all others.  An empty
    table gives an empty result, and further columns are ignored.
    """
    grouped, parts = in_groups(docs, id_col, text_col, group_bytes)

    def digested(key: tuple, group: pa.Table) -> pa.Table:
        group = by_id(group)
        _, digests, row = _chunks(group, average)
        keys, first = np.unique(digests, return_index=True)
        return ask(key[0].as_py(), keys, np.asarray(group["doc_id"])[row[first]] if len(keys) else first, parts)

    def spans(group: pa.Table, answers: pa.Table) -> pa.Table:
        group = by_id(group)
        edges, digests, row = _chunks(group, average)
        ids, offsets = np.asarray(group["doc_id"]), utf8(group["text"])[1]
        keys, first, which = np.unique(digests, return_index=True, return_inverse=True)
        source = reply(answers)[which] if len(keys) else ids[:0]
        again = (source != ids[row]) | (first[which] != np.arange(len(which))) if len(keys) else np.zeros(0, bool)
        new_row = np.append(True, row[1:] != row[:-1])[: len(row)]
        begins = np.flatnonzero(again & (new_row | ~np.append(False, again[:-1])[: len(again)]))
        stops = np.flatnonzero(again & (np.append(new_row[1:], True)[: len(row)] | ~np.append(again[1:], False)[: len(again)]))
        length = edges[stops + 1] - edges[begins]
        # The longest chunk of a run tells best where the run comes from.
        sized = np.where(again, np.diff(edges) << 32, 0) + np.arange(len(again))
        longest = np.maximum.reduceat(sized, begins) & (1 << 32) - 1 if len(begins) else begins
        begins, length, longest = (x[length >= min_bytes] for x in (begins, length, longest))
        found = pa.StructArray.from_arrays(
            [pa.array(edges[begins] - offsets[row[begins]]), pa.array(length), pa.array(source[longest])],
            ["start", "length", "first_doc_id"],
        )
        at = np.searchsorted(row[begins], np.arange(len(group) + 1)).astype(np.int32)
        return pa.table({"doc_id": group["doc_id"], "spans": pa.ListArray.from_arrays(pa.array(at), found)})

    answers = answered(grouped.groupBy("grp").applyInArrow(digested, ASK), np.minimum)
    return grouped.groupBy("grp").cogroup(answers.groupBy("grp")).applyInArrow(spans, REPEATS).select(known_id(), "spans")
