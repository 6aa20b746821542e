"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Comparing all fingerprints is out of the question, so each is mapped to a vector of bit
counts, one count for each two-bit segment.  The Manhattan distance of two vectors never
exceeds the number of differing bits.  The vectors are laid into grids: with six blocks
of segments and at most four units of distance, two vectors within range agree in at
least two whole blocks and so share the cell of one of the 15 pairs of blocks.  Inside a
cell, vectors within range are compared bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.stored import stored
from tillroll.llm.texts import utf8

# Fingerprints compared with each other in one place; larger cells are cut into tiles.
TILE = 4096


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash over the word shingles of a text: a bit is set if over half of their hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.append(0, ends[:-1] + 1)
    width = min(shingle, len(words))
    pairs = zip(begins[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in pairs), np.uint64, len(words) - width + 1)
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        votes += np.unpackbits(hashes[i : i + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed number) of each row."""

    def hashed(batches):
        for batch in batches:
            data, offsets = utf8(batch["text"])
            raw = data.tobytes()
            bits = [fingerprint(raw[a:b], shingle) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            yield pa.record_batch({"doc_id": batch["doc_id"], "bits": pa.array(bits, pa.int64())})

    given = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return given.mapInArrow(hashed, "doc_id long, bits long")


def _cells(max_bits: int) -> list[int]:
    """For each set of blocks that two vectors within range may agree in, the mask of its segments."""
    blocks = np.array_split(np.arange(32), max_bits + 2)
    masks = [sum(3 << 2 * int(segment) for segment in block) for block in blocks]
    return [a | b for a, b in combinations(masks, 2)]


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def _segment_counts(bits: F.Column) -> F.Column:
    """The number of set bits in each two-bit segment, written as 00, 01 or 11.

    In this code the Manhattan distance of two vectors is the number of bits that differ.
    """
    low = F.lit(0x5555555555555555)
    upper = F.shiftrightunsigned(bits, 1)
    return bits.bitwiseOR(upper).bitwiseAND(low).bitwiseOR(F.shiftleft(bits.bitwiseAND(upper).bitwiseAND(low), 1))


def _linked(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component labels after the links between a and b are added."""
    while True:
        one, two = label[a], label[b]
        apart = one != two
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(one, two)[apart], np.minimum(one, two)[apart])
        while (label[label] != label).any():
            label = label[label]


def similar(bits: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``bits`` that differ in at most ``max_bits`` bits.

    Not every such pair is listed, but each is joined by a chain of links.
    """
    vectors = bits.select("bits", _segment_counts(F.col("bits")).alias("counts"))
    masks = [_signed(m) for m in _cells(max_bits)]
    cells = vectors.select(
        "bits", "counts", F.posexplode(F.array(*[F.col("counts").bitwiseAND(F.lit(m)) for m in masks])).alias("grid", "cell")
    )
    # A cell with many members is cut into random parts, and every two parts meet in a tile.
    large = cells.groupBy("grid", "cell").count().where(F.col("count") > TILE)
    large = stored(large.select("grid", "cell", F.ceil(F.col("count") / TILE).cast("long").alias("parts")), "cells")
    cells = cells.join(large, ["grid", "cell"], "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
    part = F.pmod(F.xxhash64("bits"), F.col("parts"))
    tiles = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
        lambda other: F.xxhash64("grid", "cell", F.least(other, part), F.greatest(other, part)),
    )
    cells = cells.select("bits", "counts", F.explode(tiles).alias("tile"))

    def compared(tiles: pa.Table) -> pa.Table:
        tile, bits, counts = (np.asarray(tiles[c]) for c in ("tile", "bits", "counts"))
        order = np.lexsort((bits, tile))
        tile, bits, counts = tile[order], bits[order].view(np.uint64), counts[order].view(np.uint64)
        label, here, step = np.arange(len(tile)), np.arange(len(tile)), 1
        while True:
            here = here[here < len(tile) - step]
            here = here[tile[here] == tile[here + step]]
            if not len(here):
                break
            near = here[np.bitwise_count(counts[here] ^ counts[here + step]) <= max_bits]
            near = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= max_bits]
            label, step = _linked(label, near, near + step), step + 1
        moved = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": bits[moved].view(np.int64), "b": bits[label[moved]].view(np.int64)})

    spread = F.pmod("tile", F.lit(int(bits.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    return cells.withColumn("spread", spread).groupBy("spread").applyInArrow(compared, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """The fingerprint and the group of near copies of each document.

    Returns one row for each row of ``docs``: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id that can be reached over fingerprints
    that differ in at most ``max_bits`` bits; it is the document's own id if there is no
    near copy.  Words are in lower case (A-Z) and separated by white space.  A text with
    fewer words than a shingle is one shingle; a text without words, a null text among
    them, has the fingerprint zero.  Rows with a null id belong to groups but do not name
    them unless nothing else does.  An empty table gives an empty result; further columns
    are ignored.
    """
    hashed = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = stored(hashed.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    reached = components(similar(distinct.select("bits"), max_bits), "a", "b")
    rooted = distinct.join(reached.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(names, "root").select("bits", "component_id")
    return hashed.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
