"""Text signals and verdicts against a plain reckoning on small invented texts."""

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.llm.fertility import judged


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


ENGLISH = "the weather in the north of the country was cold and wet for most of last week but farmers say that the harvest will be good if it turns dry before long "


# Made-up sentences in Greek, Hindi, Korean, Russian and Arabic.
OTHER_SCRIPTS = [
    "Η θάλασσα ήταν ήρεμη εκείνο το πρωί και οι ψαράδες ετοίμαζαν τα δίχτυα τους πριν βγει ο ήλιος πάνω από το μικρό λιμάνι του νησιού",
    "गाँव के लोग सुबह जल्दी उठकर अपने खेतों में काम करने जाते हैं और शाम को सब मिलकर पेड़ के नीचे बैठकर बातें करते हैं",
    "아침 일찍 일어난 농부는 밭으로 나가서 하루 종일 열심히 일을 하고 저녁이 되면 가족과 함께 따뜻한 밥을 먹으며 이야기를 나눈다",
    "Рано утром рыбаки вышли в море и вернулись только к вечеру когда солнце уже садилось за далёкие синие горы",
    "خرج الصيادون إلى البحر في الصباح الباكر وعادوا في المساء عندما كانت الشمس تغرب خلف الجبال البعيدة",
]


def test_prose_in_other_scripts_is_kept_and_noise_is_not(spark):
    rng = random.Random(15)
    mixed = lambda text, n: " ".join(w for _ in range(n) for w in rng.sample(text.split(), len(text.split())))
    rows = [(i, mixed(text, 5), None) for i, text in enumerate(OTHER_SCRIPTS)]
    rows += [(100 + i, " ".join(w + rng.choice((" #", " %", " *", " |", " &")) for w in text.split()), None) for i, (_, text, _) in enumerate(rows)]
    verdicts = judged(spark.createDataFrame(rows, "doc_id long, text string, lang string")).select("doc.doc_id", "kept").collect()
    assert {r.doc_id for r in verdicts if r.kept} == set(range(5))


def test_signals_and_verdicts(spark):
    rng = random.Random(12)
    rows = [(i, "\n".join(" ".join(rng.choice(("a", "b", "é#", "<cc>")) for _ in range(rng.randrange(6))) for _ in range(rng.randrange(9))), "en") for i in range(80)]
    fluent = ENGLISH + "people in town would rather have more sun on their days off and less wind around the harbour at night"
    rows += [(100, fluent, "en"), (101, fluent, None), (102, "ab" * 40 + " x", "xx"), (103, None, "en"), (104, "", None), (105, "same again now " * 40, "en")]
    rows += [(106, "ሰላም ለዓለም " + " ".join(chr(0x1200 + rng.randrange(300)) * 3 for _ in range(60)), "en"), (106, "\x0b\x1c\x85  ", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("signals", F.lit("x")).repartition(3)
    for r in judged(docs).collect():
        s = r.signals
        expected = plain(r.doc.text)
        assert tuple(s)[:5] == expected
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert r.kept == (r.doc.doc_id in (100, 101)), r
        assert s.n_tokens >= s.n_words


def test_symbol_noise_goes_and_clean_text_stays(spark):
    # The noise is made up for the test: clean text with symbols put after or between its words.
    clean = ENGLISH + "people in town would rather have more sun on their days off and less wind around the harbour at night"
    words = clean.split()
    spoken = '"Well," she said, "I don\'t know; ask him." ' + ", ".join(words) + '. "Really?" he asked (twice). "No!"'
    noisy = " ".join(w + ("***", "$$$", "", "&&&", "%%%", "###")[i % 6] for i, w in enumerate(words))
    rows = [(text, lang, kept) for lang in ("en", "de", "fr", "es", None) for text, kept in ((clean, True), (spoken, True), (noisy, False), (" | ".join(words), False))]
    for r in judged(spark.createDataFrame(rows, "text string, lang string, expected boolean")).collect():
        assert not r.base_failed and r.kept == r.doc.expected, r


def test_tokens_are_those_of_the_model(spark):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    signals = judged(spark.createDataFrame([(ENGLISH, "en")], "text string, lang string")).first().signals
    counts = Counter(t for w in ENGLISH.split() for t in model.encode(w))
    assert signals.n_tokens == sum(counts.values()) == len(model.encode(ENGLISH.strip()))
    import math

    total = sum(counts.values())
    assert signals.token_entropy == pytest.approx(-sum(n / total * math.log2(n / total) for n in counts.values()))


def test_empty_table(spark):
    assert judged(spark.createDataFrame([], "text string, lang string")).count() == 0
