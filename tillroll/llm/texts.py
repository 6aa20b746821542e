"""Texts as byte arrays inside tasks, and documents dealt into groups of even size."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stands for a missing document id inside tasks, where it sorts before every other id.
NO_ID = -(2**63)

# Bytes of text in one group of documents: what a task holds at a time.
GROUP_BYTES = 8 << 20

# The six ASCII white-space characters, which are all that separates words.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end as bytes, and the offsets between them (a null text is empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_counts(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Words of each text, separated by ASCII white space."""
    data, offsets = utf8(column)
    space = SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[starts] = ~space[starts]
    before = np.concatenate([[0], np.cumsum(begins)])
    return before[offsets[1:]] - before[offsets[:-1]]


def in_groups(docs: DataFrame, id_col: str, text_col: str, group_bytes: int = GROUP_BYTES) -> tuple[DataFrame, int]:
    """``grp``, ``doc_id`` and ``text`` of all documents, hashed by id into groups of about ``group_bytes``,
    and the number of groups.

    All rows of one id share a group.  The number of groups follows the amount of
    text, so that the memory of a task stays the same at any corpus size.
    """
    size = docs.agg(F.sum(F.octet_length(text_col).cast("long"))).first()[0] or 0
    groups = max(1, math.ceil(size / group_bytes))
    doc_id = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    dealt = docs.select(
        F.pmod(F.xxhash64(doc_id), F.lit(groups)).alias("grp"),
        doc_id.alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    return dealt, groups


def by_id(group: pa.Table) -> pa.Table:
    """The documents of a group in the same order each time the group is read."""
    return group.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def known_id(column: str = "doc_id") -> F.Column:
    """The id as it was given: null where tasks used the stand-in."""
    return F.nullif(F.col(column), F.lit(NO_ID)).alias(column)
