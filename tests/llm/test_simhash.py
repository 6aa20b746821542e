"""SimHash groups against brute force over all pairs, on small invented texts."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from tillroll.llm import simhash
from tillroll.llm.simhash import near_duplicates, similar


def plain_fingerprint(text, shingle=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits=4):
    """Smallest reachable id of each (id, fingerprint)."""
    root = {i: i for i, _ in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, x in prints:
        for b, y in prints:
            if a < b and (x ^ y).bit_count() <= max_bits:
                one, two = sorted((find(a), find(b)))
                root[two] = one
    return {i: find(i) for i, _ in prints}


def test_same_as_brute_force(docs_of):
    rng = random.Random(9)
    say = lambda n: [rng.choice(("On", "the", "été", "cat")) + str(rng.randrange(50)) for _ in range(n)]
    rows = []
    for group in range(25):
        words = say(rng.choice((3, 40, 300)))
        for _ in range(rng.randrange(1, 8)):
            rows.append((len(rows), " ".join(words)))
            words[rng.randrange(len(words))] = "changed"
    rows += [(500, None), (501, ""), (502, " \n"), (503, "one"), (504, "ONE"), (505, "É"), (506, "é")]
    expected = [(i, plain_fingerprint(t)) for i, t in rows]
    groups = plain_groups(expected)
    result = near_duplicates(docs_of(rows)).collect()
    assert {r.doc_id: r.fingerprint for r in result} == {i: f"{x:016x}" for i, x in expected}
    assert {r.doc_id: r.component_id for r in result} == groups
    assert len(set(groups.values())) < len(rows) - 15


def test_links_join_all_close_fingerprints_also_across_tiles(spark, monkeypatch):
    rng = random.Random(10)
    prints = [rng.getrandbits(64) for _ in range(30)]
    for _ in range(600):
        prints.append(rng.choice(prints) ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 6))))
    prints = sorted(set(prints))
    expected = plain_groups(list(enumerate(prints)))
    for tile in (7, 4096):
        monkeypatch.setattr(simhash, "TILE", tile)
        frame = spark.createDataFrame([(simhash._signed(x),) for x in prints], "bits long")
        number = {simhash._signed(x): i for i, x in enumerate(prints)}
        root = {i: i for i in number.values()}
        for a, b in similar(frame, 4).collect():
            assert ((a ^ b) & (1 << 64) - 1).bit_count() <= 64
            one, two = number[a], number[b]
            while root[one] != one:
                one = root[one]
            while root[two] != two:
                two = root[two]
            root[max(one, two)] = min(one, two)
        for i in sorted(root):
            root[i] = root[root[i]]
        assert root == expected


def test_odd_tables(docs_of):
    assert near_duplicates(docs_of([])).count() == 0
    clash = docs_of([(None, "a b c"), (7, "a b c"), (7, "a b c"), (8, None)]).withColumn("bits", F.lit("x")).withColumn("root", F.lit(1))
    assert sorted((r.doc_id or 0, r.component_id) for r in near_duplicates(clash).collect()) == [(0, 7), (7, 7), (7, 7), (8, 8)]
