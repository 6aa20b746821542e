"""Repeated passages found by chunking, on small invented texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.content_chunks import chunk_ends, repeated_passages


def say(rng, words):
    return " ".join("".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randrange(1, 5))) for _ in range(words))


def test_planted_passages_are_found_and_nothing_else(docs_of):
    rng = random.Random(5)
    passages = [say(rng, 60) for _ in range(12)]
    rows = [(i, say(rng, rng.randrange(10, 200))) for i in range(100)]
    for i, passage in enumerate(passages):  # each stands in three documents, at different places
        for doc in (100 + i, 200 + i, 300 + i):
            rows.append((doc, f"{say(rng, rng.randrange(30))} {passage} {say(rng, rng.randrange(30))}"))
    texts = {i: t.encode() for i, t in rows}
    found = {r.doc_id: r.spans for r in repeated_passages(docs_of(rows), group_bytes=5000).collect()}
    assert len(found) == len(rows)
    assert {i for i, spans in found.items() if spans} == {i for i in texts if i >= 200}
    for i, spans in found.items():
        for start, length, first in spans:
            assert first == 100 + i % 100
            assert texts[i][start : start + length] in texts[first]


def test_an_insertion_moves_only_the_borders_around_it():
    text = say(random.Random(6), 500).encode()
    ends = set(chunk_ends(np.frombuffer(text, np.uint8), 24).tolist())
    changed = set(chunk_ends(np.frombuffer(text[:1000] + b"!!" + text[1000:], np.uint8), 24).tolist())
    assert {e for e in ends if e <= 1000} == {e for e in changed if e <= 1000}
    assert {e + 2 for e in ends if e > 1016} == {e for e in changed if e > 1018}


def test_odd_tables(docs_of):
    assert repeated_passages(docs_of([])).count() == 0
    text = say(random.Random(7), 80)
    rows = [(1, text), (1, text), (None, text), (2, None), (3, ""), (4, "a" * 5000)]
    clash = docs_of(rows).withColumn("grp", F.lit("x")).withColumn("spans", F.lit(None))
    found = sorted((r.doc_id is None, r.doc_id or 0, sum(s.length for s in r.spans)) for r in repeated_passages(clash).collect())
    size = len(text)
    assert [x[:2] for x in found] == [(False, 1), (False, 1), (False, 2), (False, 3), (False, 4), (True, 0)]
    assert [x[2] for x in found[:4]] == [size, size, 0, 0] and found[5][2] == 0
