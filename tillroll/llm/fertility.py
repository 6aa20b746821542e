"""Quality rules from how well a public tokenizer's vocabulary fits a text.

Text in a language that the vocabulary knows needs few tokens, hardly any raw bytes, and
uses tokens about as unevenly as language does, few of them symbols.  Symbol noise, shouting, broken
encodings and endless repetition do not.  Each language has its own bands.
"""

from __future__ import annotations

import os
import unicodedata
from collections import defaultdict
from dataclasses import dataclass
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import utf8

# Words looked at together inside a task, and distinct words whose tokens are remembered between batches.
BLOCK_WORDS = 1 << 18
REMEMBERED = 1 << 20

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

# Characters that Unicode counts as punctuation, though prose hardly uses them.
RARE_PUNCTUATION = frozenset("#%&*/@\\_")

SIGNALS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, n_byte_tokens long, n_symbol_tokens long, token_entropy double"
)


@dataclass(frozen=True)
class Band:
    """Limits within which a text of a language is kept."""

    min_chars_per_token: float
    max_chars_per_token: float = 8.0
    max_byte_share: float = 0.1
    min_entropy: float = 4.0
    max_symbol_share: float = 0.07


def _is_symbol(piece: str) -> bool:
    """Whether a token has a symbol and no letter or digit; the punctuation of prose is no symbol."""
    text = piece.replace("\u2581", "")
    kinds = [unicodedata.category(c)[0] for c in text]
    return not set(kinds) & set("LMN") and any(kind == "S" or c in RARE_PUNCTUATION for c, kind in zip(text, kinds, strict=True))


class _Tokens:
    """Numbers words, and remembers their tokens while a Python worker lives."""

    def __init__(self, model: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model)
        pieces = range(self.model.get_piece_size())
        self.is_byte = np.array([self.model.is_byte(i) for i in pieces])
        self.is_symbol = np.array([_is_symbol(self.model.id_to_piece(i)) for i in pieces]) & ~self.is_byte
        self.forget()

    def forget(self) -> None:
        self.ids = defaultdict(count().__next__)
        self.chars = self.lengths = self.starts = self.flat = np.zeros(0, np.int64)

    def learn(self) -> None:
        """Encode the words that were numbered since the last call."""
        words = [w.decode() for w in islice(reversed(self.ids), len(self.ids) - len(self.lengths))][::-1]
        encoded = self.model.encode(words, num_threads=1)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self.chars = np.concatenate([self.chars, np.fromiter(map(len, words), np.int64, len(words))])
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(encoded), np.int64, lengths.sum())])


_loaded: dict[str, _Tokens] = {}


def _repeat_words(row: np.ndarray, word: np.ndarray, distinct: int) -> np.ndarray:
    """For each word whether it stands in a window of three words that its text holds twice or more."""
    repeated = np.zeros(len(word), bool)
    if len(word) < 3:
        return repeated
    left = word[:-2] * distinct + word[1:-1]
    if distinct**3 >= 1 << 63:
        left = np.unique(left, return_inverse=True)[1]
    window = np.where(row[2:] == row[:-2], left * distinct + word[2:], -1)
    order = np.argsort(window, kind="stable")
    same = (np.diff(window[order]) == 0) & (np.diff(row[order]) == 0) & (window[order][1:] >= 0)
    at = np.concatenate([order[1:][same], order[:-1][same]])
    for offset in range(3):
        repeated[at + offset] = True
    return repeated


def _signals(texts: list[bytes], tokens: _Tokens) -> list[np.ndarray]:
    """The columns of ``SIGNALS`` for some texts."""
    if len(tokens.ids) > REMEMBERED:
        tokens.forget()
    ids, n = tokens.ids, len(texts)
    words = [[ids[w] for w in text.split()] for text in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    word, row = np.fromiter(chain.from_iterable(words), np.int64, sizes.sum()), np.repeat(np.arange(n), sizes)
    total = lambda values, at=row: np.bincount(at, weights=values, minlength=n).astype(np.int64)

    tokens.learn()
    used = tokens.lengths[word]
    token = tokens.flat[np.repeat(tokens.starts[word] - np.cumsum(used) + used, used) + np.arange(used.sum())]
    of = np.repeat(row, used)
    n_tokens = np.bincount(of, minlength=n)
    ranked = np.sort(of * len(tokens.is_byte) + token)
    new = np.flatnonzero(np.append(True, np.diff(ranked) > 0)[: len(ranked)])
    times, own = np.diff(np.append(new, len(ranked))), ranked[new] // len(tokens.is_byte)
    bits = np.log2(np.maximum(n_tokens, 1)) - np.bincount(own, weights=times * np.log2(times), minlength=n) / np.maximum(n_tokens, 1)

    lines = [[line for line in text.split(b"\n") if line.strip()] for text in texts]
    return [
        sizes,
        total(tokens.chars[word]),
        np.array([SYMBOLS[np.frombuffer(t, np.uint8)].sum() for t in texts], np.int64),
        np.array([len(x) - len(set(x)) for x in lines], np.int64),
        total(_repeat_words(row, word, len(ids))),
        n_tokens,
        total(tokens.is_byte[token], of),
        total(tokens.is_symbol[token], of),
        np.maximum(bits, 0.0),
    ]


def text_signals(text: Column, model: str) -> Column:
    """Word, line and token counts of a text as a struct; a null text has no words."""

    @F.arrow_udf(f"struct<{SIGNALS.replace(' ', ':').replace(',:', ',')}>")
    def signals(column: pa.Array) -> pa.Array:
        tokens = _loaded.get(model) or _loaded.setdefault(model, _Tokens(model))
        data, offsets = utf8(column)
        blocks, begin = [], 0
        # About one word for every six bytes.
        while begin < len(column):
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + 6 * BLOCK_WORDS, "right")) - 1)
            raw, edges = data[offsets[begin] : offsets[end]].tobytes(), (offsets[begin : end + 1] - offsets[begin]).tolist()
            blocks.append(_signals([raw[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)], tokens))
            begin = end
        names = [field.split()[0] for field in SIGNALS.split(", ")]
        columns = [np.concatenate(x) for x in zip(*blocks, strict=True)] if blocks else [np.zeros(0, np.int64)] * 8 + [np.zeros(0)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names)

    return signals(text)


def judged(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    bands: dict[str, Band] | None = None,
    other: Band | None = None,
    far_script: Band | None = None,
    model: str | None = None,
) -> DataFrame:
    """``doc`` (each row of ``docs`` as a struct), its ``signals``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts with fewer than 50 words, or with over half of their words
    in repeated three-word windows.  ``kept`` is false for these; other texts are kept if
    characters per token, the shares of byte tokens and of symbol tokens and the entropy of the
    tokens (in bits) lie in the band of their language.  For a null or unlisted one that is ``far_script`` if
    most letters are not Latin, as the vocabulary holds few pieces of other scripts, and else ``other``.  Tokens are those of
    the single words.  A null text has no words and fails.  ``model`` is the path of a
    SentencePiece model with byte fallback on every machine; it defaults to
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.  An empty table
    gives an empty result, and columns of any name stay apart inside ``doc``.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    bands, other = BANDS if bands is None else bands, other or OTHER
    doc = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), text_signals(F.col(text_col), model).alias("signals"))
    signal = lambda name: F.col("signals")[name]
    failed = (signal("n_words") < 50) | (100 * signal("n_repeat_words") > 50 * signal("n_words"))
    per_token = F.try_divide(signal("word_chars"), signal("n_tokens"))

    def inside(band: Band) -> Column:
        return (
            per_token.between(band.min_chars_per_token, band.max_chars_per_token)
            & (signal("n_byte_tokens") <= band.max_byte_share * signal("n_tokens"))
            & (signal("n_symbol_tokens") <= band.max_symbol_share * signal("n_tokens"))
            & (signal("token_entropy") >= band.min_entropy)
        )

    # Letters beyond the Latin ones take two bytes or more.
    far = F.octet_length(F.col("doc")[text_col]) > 1.5 * F.length(F.col("doc")[text_col])
    lang, fits = F.col("doc")[lang_col], F.when(far, inside(far_script or FAR_SCRIPT)).otherwise(inside(other))
    for name, band in bands.items():
        fits = F.when(lang == name, inside(band)).otherwise(fits)
    return doc.select("doc", "signals", failed.alias("base_failed"), (~failed & F.coalesce(fits, F.lit(False))).alias("kept"))


OTHER = Band(min_chars_per_token=1.0, max_byte_share=0.5)
# Prose in twelve languages has 0.55 characters per token or more, and up to 0.35 of its tokens are bytes.
FAR_SCRIPT = Band(min_chars_per_token=0.4, max_byte_share=0.7, min_entropy=3.5)
BANDS = {"en": Band(1.75), "de": Band(1.8), "fr": Band(1.65), "es": Band(1.6)}
