"""Ranked search against a plain reckoning of every score, on small invented texts."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tillroll.llm import term_tree
from tillroll.llm.term_tree import best_documents

TERM = "[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+"


def plain_terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, most):
    counts = [(doc_id, Counter(plain_terms(text))) for doc_id, text in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counts:
            m = 50 + 50 * c.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in set(plain_terms(text)) & set(c)
            )
            if score > 0:
                scored.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:most], 1)]
    return sorted(rows)


def invented(seed, n, most=120):
    rng = random.Random(seed)
    return [
        (i, " ".join(rng.choice(("Été", "cat", "the", "x2", "語")) + str(int(rng.paretovariate(0.6))) for _ in range(rng.randrange(1, most))))
        for i in range(n)
    ]


def ranking_of(found):
    return sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in found.collect())


def test_same_as_plain_reckoning(docs_of, monkeypatch):
    docs = invented(1, 700)
    docs += [(1000 + i, docs[i % 7][1]) for i in range(80)] + [(2000, None), (2001, ""), (2002, "?! -")]
    items = invented(2, 25, 40) + [(100, None), (101, "nowhere"), (102, docs[3][1])]
    given = docs_of(items).withColumnRenamed("doc_id", "item_id")
    expected = plain_ranking(docs, items, 50)
    assert ranking_of(best_documents(docs_of(docs), given)) == expected
    monkeypatch.setattr(term_tree, "TREE_ENTRIES", 500)  # many small trees
    monkeypatch.setattr(term_tree, "ITEM_BYTES", 2000)  # several blocks of items
    assert ranking_of(best_documents(docs_of(docs), given)) == expected


def test_odd_tables(docs_of):
    items = docs_of([(5, "red house"), (5, "red house"), (6, None)]).withColumnRenamed("doc_id", "item_id")
    assert best_documents(docs_of([]), items).count() == 0
    assert best_documents(docs_of([(1, "red")]), items.limit(0)).count() == 0
    docs = docs_of([(None, "red"), (7, "red"), (7, "red"), (8, "blue " * 400_000), (9, None)]).withColumn("item", F.lit("x"))
    found = best_documents(docs.withColumn("score", F.lit(1)), items).collect()
    assert sorted((r.item_id, r["rank"], r.doc_id or 0) for r in found) == [(5, 1, 0), (5, 2, 7), (5, 3, 7)]
