"""Groups of overlapping documents against brute force over all pairs, on small invented texts."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import shingle_sketches
from tillroll.llm.shingle_sketches import SIZE, shingle_duplicates, shingle_set, sketches


def plain_set(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def plain_groups(rows, percent):
    sets = [plain_set(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                one, two = sorted((find(i), find(j)))
                root[two] = one
    return {rows[i][0]: (len(sets[i]), rows[find(i)][0]) for i in range(len(rows))}


def invented_copies(seed, groups, most):
    rng, rows = random.Random(seed), []
    for _ in range(groups):
        words = [rng.choice(("The", "été", "cat", "\tdog")) + str(rng.randrange(80)) for _ in range(rng.choice((3, 8, 60, 300)))]
        for _ in range(rng.randrange(1, most)):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"changed{rng.randrange(1000)}"
            rows.append((len(rows), " ".join(copy)))
    return rows


def test_same_as_brute_force(docs_of):
    rows = invented_copies(3, 40, 9)
    rows += [(1001, None), (1002, ""), (1003, " \n"), (1004, "one"), (1005, "ONE"), (1006, "É"), (1007, "é")]
    for percent in (80, 85):
        result = shingle_duplicates(docs_of(rows), percent=percent).collect()
        expected = plain_groups(rows, percent)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in result} == expected
        assert all(r.kept == (r.doc_id == r.component_id) for r in result)
        assert len({root for _, root in expected.values()}) < len(rows) - 20


def test_large_groups_meet_in_tiles(docs_of, monkeypatch):
    monkeypatch.setattr(shingle_sketches, "SKETCHES", 5)
    monkeypatch.setattr(shingle_sketches, "SHINGLES", 5000)
    rows = invented_copies(4, 4, 60)
    result = shingle_duplicates(docs_of(rows), percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in result} == plain_groups(rows, 85)


def test_sketches_fill_and_estimate_the_similarity():
    rng = np.random.default_rng(5)
    for size in (1, 3, 50, 2000):
        hashes = rng.integers(0, 1 << 63, 2 * size, np.uint64)
        both = np.concatenate([hashes[:size], hashes[size // 10 : size + size // 10]])
        a, b = sketches(both, np.array([size, size]))
        assert (a < np.iinfo(np.uint64).max).all()
        shared = size - size // 10
        assert abs((a == b).mean() - shared / (2 * size - shared)) < 5 * 0.5 / SIZE**0.5


def test_very_long_text(docs_of):
    long_text = " ".join(str(i * i % 7919) + "x" * (i % 3) for i in range(300_000))
    rows = [(1, long_text), (2, long_text.replace("49 ", "fifty ")), (3, "short text")]
    result = {r.doc_id: r for r in shingle_duplicates(docs_of(rows)).collect()}
    assert result[1].n_shingles == len(shingle_set(long_text.encode(), 5)) > 10_000
    assert [result[i].component_id for i in (1, 2, 3)] == [1, 1, 3]


def test_odd_tables(docs_of):
    assert shingle_duplicates(docs_of([])).count() == 0
    rows = [(None, "a b c"), (7, "a b c"), (7, "a b c"), (7, "other"), (8, None), (None, "alone"), (None, None)]
    clash = docs_of(rows).withColumn("node", F.lit("x")).withColumn("root", F.lit(1)).withColumn("bands", F.lit(1))
    result = sorted(((r.doc_id or 0), r.component_id or 0, r.kept) for r in shingle_duplicates(clash).collect())
    assert result == [(0, 0, True), (0, 0, True), (0, 7, False), (7, 7, True), (7, 7, True), (7, 7, True), (8, 8, True)]
