"""Spelling variants against brute force over all pairs of words, on small invented texts."""

import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from tillroll.llm import spelling
from tillroll.llm.spelling import spelling_variants


def near(a, b):
    """Whether one letter put in, taken out or replaced turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(rows, one_in=None):
    seen = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            drawn = zlib.crc32(f"{doc_id}:{word}".encode())
            if one_in and drawn % one_in == 0:
                at = drawn % len(word)
                word = word[:at] + word[at + 1 :]
            seen[word] += 1
    words = {w: n for w, n in seen.items() if len(w) >= 5 and n >= 3}
    rows, form = {}, {}
    for w, n in words.items():
        others = sorted((-words[x], x) for x in words if near(w, x))
        usual = others[0][1] if others and -others[0][0] >= 2 * n else None
        form[w] = usual
        rows[w] = (usual, n, len(others), words.get(usual))
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (rows[w][0], root, *rows[w][1:])
    return rows


def result_of(docs, **options):
    return {r.word: (r.form, r["root"], r.n, r.n_near, r.form_n) for r in spelling_variants(docs, **options).collect()}


def invented_texts(seed, n):
    rng = random.Random(seed)
    stems = ["".join(rng.choice("aeéÀstrn") for _ in range(rng.randrange(4, 9))) for _ in range(60)]
    rows = []
    for i in range(n):
        words = []
        for _ in range(80):
            word = list(rng.choice(stems[: rng.randrange(1, 61)]))
            if rng.random() < 0.3:
                at = rng.randrange(len(word))
                word[at : at + rng.randrange(2)] = rng.choice(("", "s", "é"))
            words.append("".join(word))
        rows.append((i, ", ".join(words)))
    return rows


def test_same_as_brute_force(docs_of, monkeypatch):
    rows = invented_texts(1, 60) + [(100, None), (101, ""), (102, "Straße straße strasse Strabe Straße ŒUVRE œuvre 12345")]
    rows += [(103, "chaine " * 30 + "chainer " * 70 + "chainers " * 150)]
    assert plain_variants(rows)["chaine"][:2] == ("chainer", "chainers")
    for one_in in (None, 7):
        expected = plain_variants(rows, one_in)
        assert result_of(docs_of(rows), misspell_one_in=one_in) == expected
    monkeypatch.setattr(spelling, "MET", 60)  # many words of one half are spread over tiles
    monkeypatch.setattr(spelling, "COUNTED", 50)
    assert result_of(docs_of(rows)) == plain_variants(rows)


def test_very_long_words(docs_of):
    word = "ab" * 30_000
    rows = [(1, f"{word} {word} {word} {word}x {word}x {word}x {word}x {word}x {word}x")]
    assert result_of(docs_of(rows)) == {word: (word + "x", word + "x", 3, 1, 6), word + "x": (None, word + "x", 6, 1, None)}


def test_odd_tables(docs_of):
    assert spelling_variants(docs_of([])).count() == 0
    clash = docs_of([(None, "house"), (7, "house"), (7, "house"), (8, None)]).withColumn("word", F.lit("x")).withColumn("n", F.lit(1))
    assert result_of(clash, misspell_one_in=10**12) == {"house": (None, "house", 3, 0, None)}
