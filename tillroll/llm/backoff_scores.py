"""Score documents with a stupid-backoff language model of the corpus they come from.

The model is a table of the counts of words and of two and three words in a row.  Each group of documents asks the
table for the n-grams that it holds, subtracts what each document has added itself, and
sums the scores of its words: a document is judged by all the others.
"""

from __future__ import annotations

from itertools import count
from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.lookup import ASK, answered, ask, reply
from tillroll.llm.texts import GROUP_BYTES, by_id, in_groups, known_id, utf8

SCORES = "doc_id long, n_words long, n_backed_off long, log10_score double"
# Under this key the table holds the number of words in the corpus.
ALL_WORDS = np.uint64(0)


def _joined(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A key for each n-gram from the key of what stands before its last word."""
    key = (before * np.uint64(0x9E3779B97F4A7C15) ^ word >> np.uint64(7)) * np.uint64(0xD6E8FEB86659FD93)
    return key ^ key >> np.uint64(32)


def _grams(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row and the keys of the word, pair and triple that end at every word in a group.

    Keys are 0 where a text has too few words before.  The lowest bits tell words (1), pairs (10) and triples (100) apart.
    """
    data, offsets = utf8(group["text"])
    raw, ids = data.tobytes(), defaultdict(count().__next__)
    words = [[ids[w] for w in raw[a:b].lower().split()] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) | 1 for w in ids), np.uint64, len(ids))
    sizes = np.array([len(w) for w in words], np.int64)
    word = hashes[np.fromiter((i for w in words for i in w), np.int64, sizes.sum())]
    starts = np.cumsum(sizes) - sizes
    pair = _joined(_previous(word), word) & ~np.uint64(1) | np.uint64(2)
    pair[starts[sizes > 0]] = 0
    triple = _joined(_previous(pair), word) & ~np.uint64(3) | np.uint64(4)
    triple[(pair == 0) | (_previous(pair) == 0)] = 0
    return np.repeat(np.arange(len(sizes)), sizes), word, pair, triple


def _previous(values: np.ndarray) -> np.ndarray:
    """The value of the word before each word, 0 for the first."""
    return np.append(values.dtype.type(0), values[:-1])[: len(values)]


def _distinct(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams, sorted, and how often each occurs (plain sorting is much faster here than ``np.unique``)."""
    ranked = np.sort(grams)
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[: len(ranked)])
    return ranked[first], np.diff(np.append(first, len(ranked)))


def _keys(word: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What a group asks for first: the number of all words, its words and its pairs, each with its count."""
    keys, counts = _distinct(np.concatenate([word, pair[pair > 0]]))
    return np.append(ALL_WORDS, keys), np.append(len(word), counts)


def _elsewhere(row: np.ndarray, grams: np.ndarray, keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """How often each n-gram of a group (0: none) occurs in other documents, given the ``totals`` of its sorted ``keys``."""
    found = np.zeros(len(grams), np.int64)
    order, at = np.argsort(grams), np.empty(len(grams), np.int64)
    at[order] = np.searchsorted(keys, grams[order])
    # What occurs once in all occurs nowhere else.
    often = np.flatnonzero((grams > 0) & (totals[np.minimum(at, len(keys) - 1)] > 1)) if len(keys) else np.zeros(0, np.int64)
    at = at[often]
    counted = row[often] * len(keys) + at
    order = np.argsort(counted)
    ranked = counted[order]
    new = np.append(True, ranked[1:] != ranked[:-1])[: len(ranked)]
    own = np.empty(len(at), np.int64)
    own[order] = np.diff(np.append(np.flatnonzero(new), len(ranked)))[np.cumsum(new) - 1]
    found[often] = totals[at] - own
    return found


def _known_elsewhere(row: np.ndarray, pair: np.ndarray, triple: np.ndarray, keys: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often other documents have each pair, and those triples of which they have both pairs (others: 0).

    No other document can have one of the remaining triples, so these need no counts.
    """
    of_pair = _elsewhere(row, pair, keys, totals)
    return of_pair, np.where((of_pair > 0) & (_previous(of_pair) > 0), triple, np.uint64(0))


def backoff_scores(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", backoff: float = 0.4, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Log score of each document under the counts of up to three words in a row in all other documents.

    A word scores the count of the three words that end with it over the count of the two
    before it.  Where no other document has the three, it scores ``backoff`` times its
    pair's count over the count of the word before it, and without the pair ``backoff``
    squared times its share of all words.  A word that no other document has counts as
    seen half a time.  The first words of a text back off too.  Returns ``doc_id``,
    ``n_words``, ``n_backed_off`` (words scored without their pair) and ``log10_score``
    (the sum over the words; 0 for a text without words).  Words are in lower case (A-Z)
    and separated by white space.  A null text has no words.  Rows that share an id are
    scored one by one.  An empty table gives an empty result; further columns are ignored.
    """
    grouped, parts = in_groups(docs, id_col, text_col, group_bytes)

    def counted(key: tuple, group: pa.Table) -> pa.Table:
        _, word, pair, _ = _grams(by_id(group))
        return ask(key[0].as_py(), *_keys(word, pair), parts)

    def triples_counted(key: tuple, group: pa.Table, answers: pa.Table) -> pa.Table:
        row, word, pair, triple = _grams(by_id(group))
        keys, _ = _keys(word, pair)
        _, triple = _known_elsewhere(row, pair, triple, keys, reply(answers))
        return ask(key[0].as_py(), *_distinct(triple[triple > 0]), parts)

    def scored(group: pa.Table, answers: pa.Table) -> pa.Table:
        group = by_id(group)
        row, word, pair, triple = _grams(group)
        keys, _ = _keys(word, pair)
        totals, of_triples = np.split(reply(answers), [len(keys)])
        sizes = np.bincount(row, minlength=len(group))

        if not len(word):
            summed, backed = np.zeros(len(group)), np.zeros(len(group), np.int64)
        else:
            of_word = _elsewhere(row, word, keys, totals)
            of_pair, triple = _known_elsewhere(row, pair, triple, keys, totals)
            of_triple = _elsewhere(row, triple, _distinct(triple[triple > 0])[0], of_triples)
            history, longer = _previous(of_word), _previous(of_pair)
            rest = np.maximum(totals[0] - sizes[row], 1)
            seen = (of_pair > 0) & (history > 0)
            score = np.where(seen, of_pair / np.maximum(history, 1), backoff * np.maximum(of_word, 0.5) / rest)
            score = np.where(of_triple > 0, of_triple / np.maximum(longer, 1), backoff * score)
            summed = np.bincount(row, weights=np.log10(score), minlength=len(group))
            backed = np.bincount(row, weights=~seen, minlength=len(group)).astype(np.int64)
        return pa.table({"doc_id": group["doc_id"], "n_words": sizes, "n_backed_off": backed, "log10_score": summed})

    answers = answered(grouped.groupBy("grp").applyInArrow(counted, ASK), np.add)
    asks = grouped.groupBy("grp").cogroup(answers.groupBy("grp")).applyInArrow(triples_counted, ASK)
    # The counts of triples follow those of words and pairs.
    answers = answers.union(answered(asks, np.add).withColumn("part", F.col("part") + parts).select("grp", "part", "numbers"))
    result = grouped.groupBy("grp").cogroup(answers.groupBy("grp")).applyInArrow(scored, SCORES)
    return result.select(known_id(), "n_words", "n_backed_off", "log10_score")
