"""Byte-exact removal of repeats against a brute-force version on small invented texts."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.repeated_bytes import removal_digest, repeated_bytes_removed
from tillroll.llm.suffix_order import shares_prefix, suffix_order


def brute_force(rows, length):
    """(n_bytes, n_removed, n_spans, sha256 of the rest) per document, by looking up every string."""
    seen, out = {}, {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if seen.setdefault(data[i : i + length], (doc_id, i)) != (doc_id, i):
                gone[i : i + length] = b"\1" * length
        left = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(data), len(data) - len(left), spans, hashlib.sha256(left).hexdigest())
    return out


def invented(seed):
    rng = random.Random(seed)
    words = [rng.choice("bdkmé") + rng.choice("aeiou") * rng.choice((1, 1, 2)) for _ in range(40)]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [say(40) for _ in range(4)]
    rows = []
    for doc_id in range(60):
        parts = [rng.choice([say(rng.randrange(30)), rng.choice(shared), rng.choice(shared)[10:90], " " * rng.randrange(150)]) for _ in range(4)]
        rows.append((doc_id, "\n".join(parts)))
    rows += [(100, rows[5][1]), (101, rows[5][1]), (102, None), (103, ""), (104, "ab" * 200), (105, "x" * 700), (106, "x" * 99)]
    return rows


def test_same_as_brute_force(docs_of):
    for seed, length, group_bytes in ((1, 100, 1500), (2, 100, 1 << 20), (3, 48, 4000)):
        rows = invented(seed)
        result = removal_digest(repeated_bytes_removed(docs_of(rows), length=length, group_bytes=group_bytes)).collect()
        assert {r[0]: tuple(r[1:]) for r in result} == brute_force(rows, length)


def test_spans_and_rest_give_the_text_back(docs_of):
    rows = invented(4)
    texts = {i: (t or "").encode() for i, t in rows}
    for r in repeated_bytes_removed(docs_of(rows), group_bytes=3000).collect():
        left, at = b"", 0
        for start, length in r.spans:
            left, at = left + texts[r.doc_id][at:start], start + length
        assert left + texts[r.doc_id][at:] == bytes(r.kept)


def test_rows_without_an_id_keep_each_shared_passage_once(docs_of):
    texts = sorted(text or "" for _, text in invented(6))
    expected = sorted(brute_force(list(enumerate(texts)), 100).values())
    result = removal_digest(repeated_bytes_removed(docs_of([(None, text) for text in texts]))).collect()
    assert sorted(tuple(r[1:]) for r in result) == expected


def test_odd_tables(docs_of, spark):
    assert repeated_bytes_removed(docs_of([])).count() == 0
    rows = [(1, "word " * 50), (1, "word " * 50), (None, "word " * 50), (2, None)]
    clash = docs_of(rows).withColumn("grp", F.lit("x")).withColumn("kept", F.lit(1)).withColumn("n_bytes", F.lit(None))
    result = repeated_bytes_removed(clash).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, len(r.kept)) for r in result) == [(False, 1, 0), (False, 1, 0), (False, 2, 0), (True, 0, 5)]


def test_suffix_order_is_lexicographic():
    rng = np.random.default_rng(0)
    for text in (rng.integers(0, 3, 3000), rng.integers(0, 256, 3000), np.repeat(rng.integers(0, 4, 60), 50)):
        text = text.astype(np.uint8)
        wanted = np.zeros(len(text), bool)
        wanted[rng.integers(0, len(text) - 64, 900)] = True
        order = suffix_order(text, wanted, 64)
        strings = [text[i : i + 64].tobytes() for i in order]
        assert sorted(order.tolist()) == np.flatnonzero(wanted).tolist()
        assert strings == sorted(strings)
        assert shares_prefix(text, order, 64)[1:].tolist() == [a == b for a, b in zip(strings, strings[1:])]
