"""Ranked search: the documents that match each query item best, by the weights of shared terms.

Documents are cut down to the terms that any item holds, the most frequent terms first.
Sorted by these terms, documents that begin alike stand together and share a path of a
tree.  Each node of the tree knows how often a term occurs at most in one document below
it, and the smallest length factor there, and so the highest score that an item can reach
there.  An item walks down the tree depth first, best node first, and passes by whatever
cannot beat the documents that it has already.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.stored import stored
from tillroll.llm.texts import NO_ID, known_id, utf8

# ASCII letters in lower case, all other ASCII characters but digits as spaces.
TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
# Text of the items that are looked up in one pass over the documents.
ITEM_BYTES = 4 << 20
# Text handled at a time, entries (a term of a document) in one tree, terms that make up a path, and children of a node.
SLICE_BYTES, TREE_ENTRIES, PATH, CHILDREN = 8 << 20, 2_000_000, 24, 16

VECTORS = "doc_id long, n long, terms binary, tfs binary"
FOUND = "item long, doc_id long, score long"


def _vectors(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``n``, the number of terms of each document, and which of ``terms`` it has how often."""

    def counted(batches):
        for batch in batches:
            data, offsets = utf8(batch["text"])
            raw, start = data.tobytes(), 0
            while start < batch.num_rows:  # a few texts at a time, one at least
                end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1)
                cuts = offsets[start : end + 1].tolist()
                texts = [raw[a:b].translate(TERM_BYTES).split() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                n = np.array([len(t) for t in texts], np.int64)
                known = np.fromiter((t for text in texts for t in map(terms.get, text, repeat(-1))), np.int64, n.sum())
                entries = (np.repeat(np.arange(len(n)), n) * len(terms) + known)[known >= 0]
                entries, tfs = np.unique(entries, return_counts=True)
                ends = np.searchsorted(entries, np.arange(1, len(n)) * len(terms))
                packed = [
                    pa.array([x.astype(np.int32).tobytes() for x in np.split(values, ends)], pa.binary())
                    for values in (entries % max(1, len(terms)), tfs)
                ]
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(start, end - start), "n": n, "terms": packed[0], "tfs": packed[1]})
                start = end

    return docs.mapInArrow(counted, VECTORS).where("n > 0")


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all rows end to end, and how many each row has."""
    packed = column.to_pylist()
    return np.frombuffer(b"".join(packed), np.int32).astype(np.int64), np.array([len(x) // 4 for x in packed], np.int64)


def _documents_with(vectors: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term occurs."""

    def summed(batches):
        df = np.zeros(n_terms, np.int64)
        for batch in batches:
            df += np.bincount(_unpacked(batch["terms"])[0], minlength=n_terms)
        used = np.flatnonzero(df)
        yield pa.record_batch({"term": used, "df": df[used]})

    df = np.zeros(n_terms, np.int64)
    for row in vectors.select("terms").mapInArrow(summed, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        df[row.term] = row.df
    return df


@dataclass
class Tier:
    """All nodes of one depth: ``owner``, ``terms`` and ``tfs`` list the terms below each node, ``cuts`` says where
    the list of a node begins, and ``first`` where its children do."""

    owner: np.ndarray
    terms: np.ndarray
    tfs: np.ndarray
    cuts: np.ndarray
    m: np.ndarray
    first: np.ndarray | None = None


def _tier(owner: np.ndarray, terms: np.ndarray, tfs: np.ndarray, m: np.ndarray, first: np.ndarray | None = None) -> Tier:
    return Tier(owner, terms, tfs, np.searchsorted(owner, np.arange(len(m) + 1)), m, first)


def tree(sizes: np.ndarray, terms: np.ndarray, tfs: np.ndarray, m: np.ndarray) -> tuple[np.ndarray, list[Tier]]:
    """The order of the documents as leaves, and the tiers of nodes from the leaves up.

    ``terms`` lists the terms of all documents, ascending in each, and ``sizes`` how many each has.
    """
    begins = np.cumsum(sizes) - sizes
    path = np.full((len(sizes), PATH), -1)
    for depth in range(PATH):
        deep = sizes > depth
        path[deep, depth] = terms[begins[deep] + depth]
    order = np.lexsort(path.T[::-1])
    path, sizes, begins = path[order], sizes[order], begins[order]
    differ = np.column_stack([path[1:] != path[:-1], np.ones(max(0, len(path) - 1), bool)])
    shared = differ.argmax(axis=1)  # how many terms of its path a document has in common with the one before

    here = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(len(terms))
    tiers, starts = [_tier(np.repeat(np.arange(len(sizes)), sizes), terms[here], tfs[here], m[order])], np.arange(len(sizes))
    width = int(terms.max(initial=0)) + 1
    while len(starts) > CHILDREN:
        below, before = tiers[-1], starts
        nodes = np.array([1 + np.count_nonzero(shared < depth) for depth in range(PATH + 1)])
        depth = np.flatnonzero(nodes <= len(before) // CHILDREN)[-1]
        starts = np.append(0, np.flatnonzero(shared < depth) + 1)
        first = np.searchsorted(before, np.append(starts, len(sizes)))
        entries = np.repeat(np.arange(len(starts)), np.diff(first))[below.owner] * width + below.terms
        ranked = np.argsort(entries, kind="stable")
        entries, most = entries[ranked], below.tfs[ranked]
        new = np.flatnonzero(np.append(True, entries[1:] != entries[:-1])[: len(entries)])
        most = np.maximum.reduceat(most, new) if len(new) else most
        tiers.append(_tier(entries[new] // width, entries[new] % width, most, np.minimum.reduceat(below.m, first[:-1]), first))
    return order, tiers


@dataclass
class Best:
    """The best documents that an item has met so far; equal scores rank by id."""

    most: int
    least: int = 1  # what a document must reach to count
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        enough = scores >= self.least
        if enough.any():
            scores, ids = np.append(self.scores, scores[enough]), np.append(self.ids, ids[enough])
            ranked = np.lexsort((ids, -scores))[: self.most]
            self.scores, self.ids = scores[ranked], ids[ranked]
            if len(ranked) == self.most:
                self.least = max(1, int(self.scores[-1]))


def look_up(weights: np.ndarray, best: Best, ids: np.ndarray, tiers: list[Tier], depth: int, start: int, end: int) -> None:
    """Add to ``best`` what lies below the nodes ``start`` to ``end`` of a tier and can still matter."""
    tier = tiers[depth]
    listed = slice(tier.cuts[start], tier.cuts[end])
    weight = weights[tier.terms[listed]]
    held = np.flatnonzero(weight)
    node, tf = tier.owner[listed][held], tier.tfs[listed][held]
    worth = weight[held] * (1_000_000_000 * tf // (1000 * tf + 20 * tier.m[node]))
    # The highest score below each node; for a document, its score.  Sums stay far below 2^53.
    reach = np.bincount(node - start, worth, end - start).astype(np.int64)
    if depth == 0:
        best.add(reach, ids[start:end])
        return
    for child in np.argsort(-reach, kind="stable"):
        if reach[child] < best.least:
            break
        look_up(weights, best, ids, tiers, depth - 1, *tier.first[start + child : start + child + 2].tolist())


def _searched(vectors: DataFrame, wanted: dict[int, list[int]], df: np.ndarray, n_docs: int, n_terms: int, most: int) -> DataFrame:
    """The best documents of each task for each item; ``wanted`` lists the terms of the items."""
    rank = np.empty(len(df), np.int64)
    rank[np.argsort(-df, kind="stable")] = np.arange(len(df))
    worth = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    items = [(item, rank[terms], worth[terms]) for item, terms in wanted.items()]

    def search(batches: list[pa.RecordBatch], found: list[Best]) -> None:
        ids, n, terms, tfs = (pa.chunked_array([b[c] for b in batches]) for c in ("doc_id", "n", "terms", "tfs"))
        terms, sizes = _unpacked(terms)
        owner, terms = np.repeat(np.arange(len(sizes)), sizes), rank[terms]
        ranked = np.argsort(owner * len(df) + terms)
        m = 50 + 50 * np.asarray(n) * n_docs // n_terms
        order, tiers = tree(sizes, terms[ranked], _unpacked(tfs)[0][ranked], m)
        ids = np.asarray(ids)[order]
        weights = np.zeros(len(df), np.int64)
        for (_, terms, weight), best in zip(items, found, strict=True):
            weights[terms] = weight
            look_up(weights, best, ids, tiers, len(tiers) - 1, 0, len(tiers[-1].m))
            weights[terms] = 0

    def searched(batches):
        found, waiting, entries = [Best(most) for _ in items], [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                waiting.append(batch.slice(start, 1000))
                entries += sum(map(len, waiting[-1]["terms"].to_pylist())) // 4
                if entries > TREE_ENTRIES:
                    search(waiting, found)
                    waiting, entries = [], 0
        if waiting:
            search(waiting, found)
        for (item, _, _), best in zip(items, found, strict=True):
            yield pa.record_batch({"item": np.full(len(best.ids), item), "doc_id": best.ids, "score": best.scores})

    return vectors.mapInArrow(searched, FOUND)


def _top(found: DataFrame, keys: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def best_documents(
    docs: DataFrame,
    items: DataFrame,
    most: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``most`` highest-scoring documents of each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of ASCII digits and letters (A-Z as lower case) and of any characters
    beyond ASCII.  Each distinct term of the item adds its weight, higher for rare terms,
    times a factor that grows with its occurrences in the document and falls with the
    document's length.  Documents without a score above 0 are left out; equal scores rank by
    id, a null id first.  Repeated rows of a document rank one after the other, item rows
    with the same id count as one item, and null texts have no terms.  If either table is
    empty, so is the result; further columns are ignored.

    Items are looked up in blocks of about 4 MB of text, with one pass over the documents for each.
    """
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text_col).alias("text"))
    items = items.select(F.coalesce(F.col(item_id_col).cast("long"), F.lit(NO_ID)).alias("item"), F.col(item_text_col).alias("text"))
    blocks = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / ITEM_BYTES))
    found = docs.sparkSession.createDataFrame([], FOUND)
    for block in range(blocks):
        terms, wanted = {}, {}
        for item, text in items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect():
            held = dict.fromkeys((text or "").encode().translate(TERM_BYTES).split())
            wanted.setdefault(item, set()).update(terms.setdefault(term, len(terms)) for term in held)
        vectors = stored(_vectors(docs, terms), "vectors")
        n_docs, n_terms = vectors.agg(F.count("*"), F.sum("n")).first()
        if n_docs and terms:
            wanted = {item: sorted(numbers) for item, numbers in wanted.items()}
            found = found.union(_searched(vectors, wanted, _documents_with(vectors, len(terms)), n_docs, n_terms, most))
    # Two steps, as each of many tasks may hand on all its best documents.
    share = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    best = _top(_top(found.withColumn("share", share), ["item", "share"], most), ["item"], most)
    return best.select(known_id("item").alias("item_id"), F.col("rank").cast("int").alias("rank"), known_id(), "score")
