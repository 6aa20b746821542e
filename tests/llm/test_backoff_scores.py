"""Scores under the counts of all other documents against a plain reckoning on invented texts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.llm.backoff_scores import backoff_scores


def plain(rows):
    words = [(i, (t or "").lower().split()) for i, t in rows]
    out = {}
    for own, (i, mine) in enumerate(words):
        others = [w for k, (_, w) in enumerate(words) if k != own]
        one = Counter(w for o in others for w in o)
        two = Counter(p for o in others for p in zip(o, o[1:]))
        three = Counter(p for o in others for p in zip(o, o[1:], o[2:]))
        total, back = 0.0, 0
        for first, before, word in zip([None, None, *mine], [None, *mine], mine):
            if three[first, before, word]:
                total += math.log10(three[first, before, word] / two[first, before])
            elif two[before, word]:
                total += math.log10(0.4 * two[before, word] / one[before])
            else:
                total += math.log10(0.4 * 0.4 * max(one[word], 0.5) / max(sum(one.values()), 1))
            back += not two[before, word]
        out[i] = (len(mine), back, total)
    return out


def test_same_as_a_plain_reckoning(docs_of):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choice(("on", "The", "cat", "é", "sat", "mat", f"w{i}")) for _ in range(rng.randrange(40)))) for i in range(50)]
    rows += [(100, None), (101, "  \n"), (102, rows[3][1])]
    expected = plain(rows)
    for group_bytes in (500, 1 << 20):
        for r in backoff_scores(docs_of(rows), group_bytes=group_bytes).collect():
            assert (r.n_words, r.n_backed_off) == expected[r.doc_id][:2]
            assert r.log10_score == pytest.approx(expected[r.doc_id][2])


def test_order_beyond_pairs_counts(docs_of):
    # Every pair of both last texts is equally common, but only the first has its words in a known longer order.
    known = ["a b c", "d b e"] * 5
    scores = {r.doc_id: r for r in backoff_scores(docs_of([*enumerate(known), (100, "a b c"), (101, "a b e")])).collect()}
    assert scores[100].n_backed_off == scores[101].n_backed_off == 1
    assert scores[100].log10_score > scores[101].log10_score + 0.3


def test_odd_tables(docs_of):
    assert backoff_scores(docs_of([])).count() == 0
    assert backoff_scores(docs_of([(1, None), (2, "")])).count() == 2
    clash = docs_of([(1, "a b"), (1, "a b"), (None, "a b")]).withColumn("n_words", F.lit("x")).withColumn("grp", F.lit(None))
    assert [r.n_backed_off for r in backoff_scores(clash).collect()] == [1, 1, 1]
