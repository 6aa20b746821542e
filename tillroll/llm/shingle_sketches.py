"""Near-duplicate documents by the overlap of their word shingles.

A document becomes the set of its shingles, and the set a sketch of 100 coordinates.  In
each round every shingle is hashed to one coordinate and offers a value there; a value of
an earlier round wins over those of later ones, and within a round the smallest wins.  As
soon as all coordinates are filled, further rounds change nothing.  A last series of rounds
hashes all shingles to one given coordinate each, so that none stays empty.  Two sketches
agree in a share of coordinates that lies close to the similarity of their sets.

Sets whose sketches agree in a whole band meet; those with sketches alike enough are
gathered into clusters, and inside a cluster the full sets are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.stored import stored
from tillroll.llm.texts import utf8
from tillroll.llm.tiles import in_tiles

# Sets with a similarity of 0.85 agree in none of 20 bands of 5 coordinates once in 100,000 times.
BANDS, BAND_WIDTH = 20, 5
SIZE = BANDS * BAND_WIDTH
# How far the share of agreeing coordinates may lie below the similarity: over five standard deviations.
MARGIN = 0.2
# Text handled at a time, sketches compared in one tile, and shingles (with a fee for each set) compared in one tile.
SLICE_BYTES, SKETCHES, SHINGLES, SET_FEE = 4 << 20, 1000, 1_000_000, 1000

HASHED = "doc_id long, node long, n_shingles long, low long, high long, bands array<long>, sketch binary"
LINKS = "a long, b long"


def _mixed(x: np.ndarray, salt: int) -> np.ndarray:
    """A new hash of 64-bit hashes for each salt."""
    x = (x ^ np.uint64(salt * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(32)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text; with fewer words than a shingle, the text is one."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    count = len(words) - width + 1
    joined = np.full(count, width, np.uint64)
    for i in range(width):
        joined = _mixed(joined ^ hashes[i : i + count], i + 1)
    return np.unique(joined)


def sketches(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One row of coordinates for each set of one shingle or more; ``shingles`` holds all sets end to end."""
    sketch = np.full((len(sizes), SIZE), np.iinfo(np.uint64).max, np.uint64)
    owner, cells = np.repeat(np.arange(len(sizes)), sizes), sketch.reshape(-1)
    for turn in range(2 * SIZE):
        drawn = _mixed(shingles, 1000 + turn)
        place = drawn % np.uint64(SIZE) if turn < SIZE else np.uint64(turn - SIZE)
        offer = np.uint64(turn) << np.uint64(48) | drawn >> np.uint64(16)
        np.minimum.at(cells, owner * SIZE + np.asarray(place, np.int64), offer)
        going_on = (sketch == np.iinfo(np.uint64).max).any(axis=1)[owner]
        if not going_on.any():
            break
        shingles, owner = shingles[going_on], owner[going_on]
    return sketch


def _hashed(rows: pa.RecordBatch, texts: list[bytes], width: int) -> pa.RecordBatch:
    sets = [shingle_set(text, width) for text in texts]
    sizes = np.array([len(s) for s in sets], np.int64)
    sketch = sketches(np.concatenate([*sets, np.zeros(0, np.uint64)]), sizes)
    bands = np.zeros((len(sets), BANDS), np.uint64)
    for band in range(BANDS):
        for column in range(BAND_WIDTH):
            bands[:, band] = _mixed(bands[:, band] ^ sketch[:, band * BAND_WIDTH + column], band + 1)
    names = [np.array([_mixed(s, salt).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64) for salt in (1, 2)]
    offsets = np.arange(0, BANDS * len(sets) + 1, BANDS, dtype=np.int32)
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "node": rows["node"],
            "n_shingles": sizes,
            "low": names[0],
            "high": names[1],
            "bands": pa.ListArray.from_arrays(offsets, bands.view(np.int64).reshape(-1)),
            "sketch": pa.array([row.tobytes() for row in sketch.astype(np.uint8)], pa.binary()),
        }
    )


def _sketched(rows: DataFrame, width: int) -> DataFrame:
    """Size and sketch of the set of each row, and ``low`` and ``high``, which together name the set."""

    def hashed(batches):
        for batch in batches:
            data, offsets = utf8(batch["text"])
            raw, start = data.tobytes(), 0
            while start < batch.num_rows:  # a few texts at a time, one at least
                end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1)
                cuts = offsets[start : end + 1].tolist()
                texts = [raw[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield _hashed(batch.slice(start, end - start), texts, width)
                start = end

    return rows.mapInArrow(hashed, HASHED)


def first_reached(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that can be reached from it."""
    first = np.arange(len(near))
    while True:
        lower = np.array([first[row].min(initial=first[i]) for i, row in enumerate(near)])
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def _links(met: DataFrame, columns: list[str], near) -> DataFrame:
    """Links that join all rows of a tile for which ``near`` (from a table to a matrix of links) holds."""

    def linked(task: pa.Table) -> pa.Table:
        task = task.sort_by([("tile", "ascending"), ("node", "ascending")])
        tiles, nodes = np.asarray(task["tile"]), np.asarray(task["node"])
        cuts = [0, *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1).tolist(), len(tiles)]
        a, b = [], []
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if end - start > 1:
                here = nodes[start:end]
                root = here[first_reached(near(task.slice(start, end - start)))]
                a.append(here[root != here])
                b.append(root[root != here])
        return pa.table({"a": np.concatenate([*a, np.zeros(0, np.int64)]), "b": np.concatenate([*b, np.zeros(0, np.int64)])})

    return met.select("task", "tile", "node", *columns).groupBy("task").applyInArrow(linked, LINKS)


def _alike(least: float):
    def near(tile: pa.Table) -> np.ndarray:
        sketch = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint8).reshape(-1, SIZE)
        return np.stack([(sketch == row).sum(axis=1) for row in sketch]) >= least * SIZE

    return near


def _overlapping(width: int, percent: int):
    def near(tile: pa.Table) -> np.ndarray:
        sets = [shingle_set(text.encode(), width) for text in tile["text"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        row = np.repeat(np.arange(len(sets)), sizes)
        _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        order = np.argsort(column, kind="stable")
        order = order[held[column[order]] > 1]  # a shingle of one set is in no overlap
        row, column = row[order], column[order]
        both, step = np.zeros((len(sets), len(sets))), max(1, (1 << 21) // len(sets))
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, step):
            start, end = np.searchsorted(column, (first, first + step))
            if start < end:
                holds = np.zeros((len(sets), step), np.float32)
                holds[row[start:end], column[start:end] - first] = 1
                both += holds @ holds.T
        return 100 * both >= percent * (sizes[:, None] + sizes - both)

    return near


def shingle_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """The group of near copies of each document.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_shingles`` (distinct shingles of
    ``shingle`` words), ``component_id`` and ``kept``.  Two documents are linked if at least
    ``percent`` of all shingles that they have together are in both; ``component_id`` is the
    smallest id that can be reached over links, and ``kept`` tells whether it is the
    document's own.  Words are in lower case (A-Z) and separated by white space.  A text with
    fewer words than a shingle is one shingle; a text without words, a null text among them,
    has none and is linked with nothing.  A row with a null id names no group; where no row
    of a group has an id, ``component_id`` is null and all its rows are kept.  Rows that
    repeat an id share its group only if their texts do.  An empty table gives an empty
    result; further columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("node", F.xxhash64("doc_id", "text"))
    hashed = stored(_sketched(rows, shingle), "sketches")
    # Equal sets count once from here on, named by one of their rows.
    once = [F.min("node").alias("node"), F.min("doc_id").alias("first_id"), *[F.first(c).alias(c) for c in ("n_shingles", "bands", "sketch")]]
    distinct = stored(hashed.where("n_shingles > 0").groupBy("low", "high").agg(*once), "sets")

    met = in_tiles(distinct.select("node", F.explode("bands").alias("band")), "band", "node", SKETCHES)
    alike = _links(met.join(distinct.select("node", "sketch"), "node"), ["sketch"], _alike(percent / 100 - MARGIN))
    clusters = components(alike, "a", "b")
    clusters = clusters.union(clusters.select("root", "root").distinct())

    sizes = distinct.select("node", (F.col("n_shingles") + SET_FEE).alias("size"))
    met = in_tiles(clusters.join(sizes, "node"), "root", "node", SHINGLES, "size")
    # Clusters grow with the corpus, so they are never broadcast.
    texts = rows.join(clusters.hint("merge"), "node", "left_semi").groupBy("node").agg(F.first("text").alias("text"))
    reached = components(_links(met.join(texts, "node"), ["text"], _overlapping(shingle, percent)), "a", "b")

    rooted = distinct.join(reached, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(names, "root").select("low", "high", "component_id")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        hashed.select("doc_id", "n_shingles", "low", "high")
        .join(named, ["low", "high"], "left")
        .select("doc_id", "n_shingles", own.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
