"""Find documents that contain passages of a benchmark, also with words replaced.

Seeds are hashes over a few consecutive words in which a mask ignores some positions, so
that a replaced word spoils only the seeds that look at it.  A bit table of fixed size,
made from the benchmark's seeds, tells which documents can hold one.  Their seeds are
joined with the benchmark's, and around each hit the two texts are compared word by word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.stored import stored
from tillroll.llm.texts import NO_ID, known_id

# Word positions that a seed compares (1) and ignores (0).  Whichever two of 13 words are replaced, or five of 26, a seed is left.
MASKS = ("1111111", "11110111", "110110111", "1110101101", "1011100111")
# The same for whole items of 4 to 12 words, in which one word in five is replaced.
SHORT_MASKS = ("1111", "11011", "10111", "11101")
# Words that an item needs to say anything.
LEAST_WORDS = 4
SEEDS = "item_id long, item_at long, seed long, short boolean, bits array<long>"
# Bits of the table of seeds: two to this power, whatever the size of the benchmark.
TABLE_BITS = 23
# Words looked at together inside a task.
BLOCK_WORDS = 1 << 18

# Thai, Lao, Burmese, Khmer, Japanese and Chinese, which put no spaces between words.
UNSPACED = r"\u0E01-\u0EDF\u1000-\u109F\u1780-\u17D3\u3041-\u3096\u30A1-\u30FA\u30FC-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF"
CHARACTER = re.compile(f"[{UNSPACED}]")
WORD = re.compile(f"[{UNSPACED}]|[^\\W{UNSPACED}]+")


def words_of(text: str | None) -> list[str]:
    """Lower-case words without punctuation; each character is one in scripts without spaces."""
    return WORD.findall((text or "").lower())


def _unit(item: list[str]) -> int:
    """How many entries make up a word: two if most are single characters of a script without spaces."""
    return 2 if 2 * sum(1 for word in item if CHARACTER.match(word)) > len(item) else 1


def _seeds(texts: list[list[str]], masks: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, word position and hash of each seed."""
    ids = defaultdict(count().__next__)
    sizes = np.array([len(t) for t in texts], np.int64)
    word = np.fromiter((ids[w] for t in texts for w in t), np.int64, sizes.sum())
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in ids), np.uint64, len(ids))[word]
    row = np.repeat(np.arange(len(sizes)), sizes)
    left = np.cumsum(sizes)[row] - np.arange(len(row))
    found = []
    for mask in masks:
        at = np.flatnonzero(left >= len(mask))
        seed = np.full(len(at), int(mask, 2), np.uint64)
        for offset in (i for i, compared in enumerate(mask) if compared == "1"):
            seed = (seed ^ hashes[at + offset]) * np.uint64(0x9E3779B97F4A7C15)
            seed ^= seed >> np.uint64(32)
        found.append((row[at], at - (np.cumsum(sizes) - sizes)[row[at]], seed))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _table_bits(seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that stand for a seed."""
    keep = np.uint64((1 << TABLE_BITS) - 1)
    return (seed & keep).astype(np.int64), (seed >> np.uint64(40) & keep).astype(np.int64)


def _benchmark_seeds(batches, min_words: int):
    """Seeds of the items of each batch, ``short`` if they stand for a whole item."""
    for batch in batches:
        items = [words_of(t) for t in batch["text"].to_pylist()]
        sizes = [len(item) / _unit(item) for item in items]
        for short, masks in ((False, MASKS), (True, SHORT_MASKS)):
            fit = [size >= LEAST_WORDS and (size < min_words) == short for size in sizes]
            row, at, seed = _seeds([item if fits else [] for item, fits in zip(items, fit, strict=True)], masks)
            bits = np.column_stack(_table_bits(seed)).ravel()
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(pa.array(row)),
                    "item_at": pa.array(at, pa.int64()),
                    "seed": pa.array(seed.view(np.int64)),
                    "short": pa.array(np.full(len(row), short)),
                    "bits": pa.ListArray.from_arrays(pa.array(np.arange(len(row) + 1, dtype=np.int32) * 2), pa.array(bits)),
                }
            )


def _overlap(text: list[str], item: list[str], shifts: list[int], min_words: int, alike: float) -> tuple[int, int, int] | None:
    """Start in the text, length and equal words of the longest stretch around the hits that is alike."""
    best = None
    width = min(min_words * _unit(item), len(item))
    for shift in shifts:
        low, high = max(0, -shift), min(len(item), len(text) - shift)
        if high - low < width:
            continue
        equal = np.fromiter((a == b for a, b in zip(item[low:high], text[low + shift : high + shift], strict=True)), np.int64, high - low)
        before = np.append(0, np.cumsum(equal))
        good = np.flatnonzero(before[width:] - before[:-width] >= alike * width)
        if len(good):
            found = (int(good[-1] - good[0]) + width, int(before[good[-1] + width] - before[good[0]]), low + shift + int(good[0]))
            best = max(best or found, found)
    return best and (best[2], best[0], best[1])


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_words: int = 13,
    alike: float = 0.8,
) -> DataFrame:
    """Passages that documents share with benchmark items.

    Returns a row for each document and item that overlap: ``doc_id``, ``item_id``,
    ``start_word`` and ``n_words`` (where the overlap lies in the document) and
    ``n_equal`` (words that agree).  An overlap holds a seed and is made of stretches of
    ``min_words`` words, or the whole item if it is shorter, in which a share of ``alike``
    or more agrees word by word.  In scripts without spaces a character counts as half a
    word.  Items without an id, or with fewer than four words, are never found.  Null texts
    have no words; a null id stays null, and such documents give one row for each item
    that they share a passage with; so do repeated rows.  Without documents or items the
    result is empty; further columns are ignored.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text"))
    items = items.where("item_id IS NOT NULL")
    seeds = stored(items.mapInArrow(partial(_benchmark_seeds, min_words=min_words), SEEDS), "seeds")
    masks = MASKS + (() if seeds.where("short").isEmpty() else SHORT_MASKS)
    # Bounded by the size of the table: one row for each of its 64-bit words at most.
    rows = (
        seeds.select(F.explode("bits").alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("at"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("word"))
        .collect()
    )
    table = np.zeros(1 << TABLE_BITS - 6, np.int64)
    table[[r["at"] for r in rows]] = [r["word"] for r in rows]
    shared = docs.sparkSession.sparkContext.broadcast(np.unpackbits(table.view(np.uint8), bitorder="little").view(bool))

    def candidates(batches):
        table = shared.value
        for batch in batches:
            texts, first, size = [], 0, 0
            for i, text in enumerate(batch["text"].to_pylist()):
                texts.append(words_of(text))
                size += len(texts[-1])
                if size < BLOCK_WORDS and i + 1 < len(batch):
                    continue
                row, at, seed = _seeds(texts, masks)
                one, two = _table_bits(seed)
                hit = np.flatnonzero(table[one])
                hit = hit[table[two[hit]]]
                hit = hit[np.argsort(row[hit], kind="stable")]
                kept, sizes = np.unique(row[hit], return_counts=True)
                ends = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
                hits = pa.StructArray.from_arrays([pa.array(at[hit], pa.int64()), pa.array(seed[hit].view(np.int64))], ["at", "seed"])
                own = batch.take(pa.array(kept + first))
                columns = [own["doc_id"], own["row"], own["text"], pa.ListArray.from_arrays(ends, hits)]
                yield pa.record_batch(columns, ["doc_id", "row", "text", "hits"])
                texts, first, size = [], i + 1, 0

    def compared(batches):
        for batch in batches:
            found = [
                _overlap(words_of(text), words_of(item), shifts, min_words, alike)
                for text, item, shifts in zip(*(batch[c].to_pylist() for c in ("text", "item", "shifts")), strict=True)
            ]
            own = batch.take(pa.array([i for i, x in enumerate(found) if x], pa.int64()))
            columns = list(zip(*filter(None, found), strict=True)) or [[], [], []]
            yield pa.record_batch(
                [own["doc_id"], own["item_id"], *(pa.array(c, pa.int64()) for c in columns)],
                ["doc_id", "item_id", "start_word", "n_words", "n_equal"],
            )

    # Documents without an id, or with the same one, are told apart by their texts.
    given = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.xxhash64(id_col, text_col).alias("row"),
        F.col(text_col).alias("text"),
    )
    found = stored(given.mapInArrow(candidates, "doc_id long, row long, text string, hits array<struct<at:long,seed:long>>"), "candidates")
    pairs = (
        found.select("row", F.inline("hits"))
        .join(seeds.drop("bits", "short"), "seed")
        .groupBy("row", "item_id")
        .agg(F.array_sort(F.collect_set(F.col("at") - F.col("item_at"))).alias("shifts"))
    )
    texts = found.drop("hits").dropDuplicates(["row"]).join(pairs, "row").join(items.withColumnRenamed("text", "item"), "item_id")
    overlaps = texts.select("doc_id", "item_id", "text", "item", "shifts").mapInArrow(
        compared, "doc_id long, item_id long, start_word long, n_words long, n_equal long"
    )
    best = overlaps.groupBy("doc_id", "item_id").agg(F.max(F.struct("n_words", "n_equal", "start_word")).alias("best"))
    return best.select(known_id(), "item_id", "best.start_word", "best.n_words", "best.n_equal")
