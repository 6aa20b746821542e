"""Group the spelling variants of the words of a corpus.

Words that are one letter apart are found with bitsets: for each position and letter, the
set of words that have this letter there.  Walking along a word, a few operations on whole
sets keep track of the words that equal it so far and of those that differ in one letter
so far, either replaced or put in; for the latter the sets of the next position are used.

If two words are one letter apart, they agree in the first or in the last half of the
shorter one.  So only words that share such a half meet, and a task holds few at a time.
"""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.stored import stored
from tillroll.llm.texts import utf8
from tillroll.llm.tiles import in_tiles

# Runs of a-z and of the letters U+00C0 to U+00FF, in UTF-8.
LETTERS = re.compile(rb"(?:[a-z]++|\xc3[\x80-\xbf])++")
# Distinct words counted in a task before it hands them on, letters met in one tile, and words looked up at a time.
COUNTED, MET, ASKED = 200_000, 100_000, 64

COUNTS = "word string, n long"
NEAR = "word string, n_near long, form_n long, form string"


def _dropped(word: bytes, at: int) -> bytes:
    """``word`` without the letter number ``at`` modulo its length."""
    letters = word.decode()
    at %= len(letters)
    return (letters[:at] + letters[at + 1 :]).encode()


def word_counts(docs: DataFrame, id_col: str, text_col: str, shortest: int, misspell_one_in: int | None) -> DataFrame:
    """``word`` and how often it occurs in all texts."""

    def packed(seen: Counter) -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array(list(seen), pa.binary()).cast(pa.string()), "n": pa.array(list(seen.values()), pa.int64())})

    def counted(batches):
        seen = Counter()
        for batch in batches:
            data, offsets = utf8(batch["text"])
            raw, cuts = data.tobytes(), offsets.tolist()
            for doc_id, start, end in zip(batch["doc_id"].to_pylist(), cuts[:-1], cuts[1:], strict=True):
                named = crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for word, n in Counter(LETTERS.findall(raw[start:end].lower())).items():
                    if len(word) < shortest:
                        continue
                    if misspell_one_in and (drawn := crc32(word, named)) % misspell_one_in == 0:
                        word = _dropped(word, drawn)
                    if len(word.decode()) >= shortest:
                        seen[word] += n
                if len(seen) > COUNTED:
                    yield packed(seen)
                    seen = Counter()
        yield packed(seen)

    parts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(counted, COUNTS)
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def one_letter_apart(words: np.ndarray, lengths: np.ndarray, shorter: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows (a, b) of words one letter apart, where a has ``shorter`` letters and b as many or one more.

    ``words`` holds one row of ``shorter`` + 1 letters for each word, with 0 behind its end.
    """
    blocks = -(-len(words) // 64)
    letters = np.zeros((blocks * 64, shorter + 1), np.uint8)
    letters[: len(words)] = words
    having, sets, known = np.zeros((shorter + 1, 256), np.int64), [np.zeros((1, blocks * 8), np.uint8)], 1
    for place in range(shorter + 1):
        used = np.unique(letters[:, place])
        having[place, used] = known + np.arange(len(used))
        known += len(used)
        sets.append(np.packbits(letters[:, place] == used[:, None], axis=1, bitorder="little"))
    sets = np.concatenate(sets).view(np.uint64)
    size = np.zeros(blocks * 64, np.int64)
    size[: len(words)] = lengths
    same_size, one_more = (np.packbits(size == n, bitorder="little").view(np.uint64) for n in (shorter, shorter + 1))

    asked, found = np.flatnonzero(lengths == shorter), []
    for first in range(0, len(asked), ASKED):
        rows = asked[first : first + ASKED]
        equal = np.full((len(rows), blocks), ~np.uint64(0))
        replaced, put_in = np.zeros_like(equal), np.zeros_like(equal)
        for place in range(shorter):
            letter = words[rows, place]
            here, next_to_it = sets[having[place, letter]], sets[having[place + 1, letter]]
            replaced = replaced & here | equal & ~here
            put_in = (put_in | equal) & next_to_it
            equal &= here
        near = replaced & same_size | (put_in | equal) & one_more
        row, block = np.nonzero(near)
        bit = np.unpackbits(near[row, block].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        which, offset = np.nonzero(bit)
        found.append((rows[row[which]], block[which] * 64 + offset))
    return tuple(np.concatenate([np.zeros(0, np.int64), *side]) for side in zip(*found, strict=True)) if found else (asked, asked)


def _halves(words: DataFrame) -> DataFrame:
    """Each word under the halves that it shares with any word one letter apart: ``shorter`` is the length of
    the shorter word of such a pair, and ``ends`` tells last halves from first ones."""
    length = F.length("word")
    asked = words.withColumn("shorter", F.explode(F.array(length - 1, length)))
    asked = asked.withColumn("ends", F.explode(F.array(F.lit(False), F.lit(True))))
    first = F.expr("left(word, shorter div 2)")
    last = F.expr("right(word, shorter - shorter div 2)")
    half = F.xxhash64("shorter", "ends", F.when(F.col("ends"), last).otherwise(first))
    return asked.select("word", "n", "shorter", "ends", half.alias("half"), length.alias("letters"))


def _near(task: pa.Table) -> pa.Table:
    """How many words near each word were met here, and the most frequent of them."""
    words = np.array(task["word"].to_pylist(), object)
    place = np.zeros(len(words), np.int64)
    place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    n, tile, part, shorter, ends, across = (np.asarray(task[c]) for c in ("n", "tile", "part", "shorter", "ends", "across"))
    pairs = []
    for size in np.unique(shorter):
        rows = np.flatnonzero(shorter == size)
        letters = np.array([w.encode("latin-1") for w in words[rows]], f"S{size + 1}").view(np.uint8).reshape(len(rows), size + 1)
        a, b = one_letter_apart(letters, np.array([len(w) for w in words[rows]]), int(size))
        same_start = (letters[a, : size // 2] == letters[b, : size // 2]).all(axis=1)
        a, b = rows[a], rows[b]
        # Other pairs meet in another tile, where they count.
        counts = (tile[a] == tile[b]) & ~(ends[a] & same_start) & (~across[a] | (part[a] != part[b]))
        a, b = a[counts], b[counts]
        longer = np.array([len(w) for w in words[b]], np.int64) > size
        pairs += [(a, b), (b[longer], a[longer])]
    word, near = (np.concatenate([np.zeros(0, np.int64), *side]) for side in zip(*pairs, strict=True))
    order = np.lexsort((place[near], -n[near], place[word]))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.append(True, place[word[1:]] != place[word[:-1]])[: len(word)])
    best = near[first]
    return pa.table(
        {
            "word": pa.array(words[word[first]].tolist(), pa.string()),
            "n_near": pa.array(np.diff(np.append(first, len(word))), pa.int64()),
            "form_n": pa.array(n[best], pa.int64()),
            "form": pa.array(words[best].tolist(), pa.string()),
        }
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last form that can be reached from it, for each word that has a form.

    Each turn doubles the steps taken, and the frequency doubles at every step, so there are few.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(onward, "root", "left"), "forms")
        if moved.where("next is not null").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shortest: int = 5,
    least: int = 3,
    ratio: float = 2.0,
    misspell_one_in: int | None = None,
) -> DataFrame:
    """The words of all texts with the more usual spelling of each.

    Words are runs of a-z and of the letters from U+00C0 to U+00FF, A-Z counting as lower
    case, with ``shortest`` letters or more and ``least`` occurrences or more (``n``).  Two
    words are near if one letter put in, taken out or replaced turns one into the other.
    The ``form`` of a word is the most frequent word near it (of equally frequent ones the
    first in order of code points), provided it is at least ``ratio`` times as frequent;
    ``root`` is where following forms ends, the word itself if it has none.  ``n_near``
    counts the near words, ``form_n`` is the frequency of the form.

    With ``misspell_one_in``, one in so many (document, word) pairs is spelt without one of its
    letters, drawn from a hash of both; this plants known errors to measure the grouping with.

    Null and empty texts have no words, repeated rows count each time, and a null id
    matters only for planted errors, where it counts as empty text.  Empty tables give an
    empty result; further columns are ignored.
    """
    words = stored(word_counts(docs, id_col, text_col, shortest, misspell_one_in).where(F.col("n") >= least), "words")
    met = in_tiles(_halves(words), "half", "word", MET, "letters")
    near = met.groupBy("task").applyInArrow(_near, NEAR)
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    is_form = -F.col("best.rank") >= F.lit(ratio) * F.col("n")
    known = words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, -F.col("best.rank")).alias("form_n"),
    )
    known = stored(known, "variants")
    rooted = known.join(_roots(known.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
