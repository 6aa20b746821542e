"""Benchmark passages planted in invented texts, whole, in part and with words replaced."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from tillroll.llm.decontamination import benchmark_overlaps, words_of


def say(rng, words):
    return [rng.choice(("the", "of", "and")) if rng.random() < 0.3 else f"w{rng.randrange(4000)}" for _ in range(words)]


def test_planted_passages_are_found_and_nothing_else(docs_of):
    rng = random.Random(11)
    items = [(i, " ".join(say(rng, rng.randrange(14, 50)))) for i in range(30)]
    rows, planted = [(i, " ".join(say(rng, rng.randrange(0, 400)))) for i in range(200)], {}
    for i, text in items:
        words = text.split()
        changed = [w if (k + 2) % 6 else "other" for k, w in enumerate(words)]
        for kind, passage in enumerate((words, changed, words[-13:])):
            doc = 1000 + 3 * i + kind
            before = say(rng, rng.randrange(60))
            rows.append((doc, " ".join([*before, *passage, *say(rng, 20)]).replace(" the ", " The, ")))
            planted[doc] = (i, len(before), len(passage))
    found = benchmark_overlaps(docs_of(rows), docs_of(items), item_col="doc_id").collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(d, i) for d, (i, _, _) in planted.items()}
    for r in found:
        _, start, size = planted[r.doc_id]
        assert r.start_word <= start + 3 and r.start_word + r.n_words >= start + size - 3
        assert r.n_equal >= 0.8 * r.n_words - 1


def test_odd_tables(docs_of):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    items = docs_of([(1, item), (1, item), (2, None), (3, "too short"), (None, item)])
    assert benchmark_overlaps(docs_of([]), items, item_col="doc_id").count() == 0
    assert benchmark_overlaps(docs_of([(1, item)]), docs_of([]), item_col="doc_id").count() == 0
    clash = docs_of([(5, item), (5, item), (None, item.upper()), (6, None), (7, "")]).withColumn("hits", F.lit(1)).withColumn("item", F.lit("x"))
    found = sorted((r.doc_id or 0, r.item_id, r.n_equal) for r in benchmark_overlaps(clash, items, item_col="doc_id").collect())
    assert found == [(0, 1, 14), (5, 1, 14)]


def test_any_two_of_thirteen_words_may_be_replaced(docs_of):
    item = [f"w{i}" for i in range(13)]
    rows = [(i, " ".join("other" if k in pair else w for k, w in enumerate(item))) for i, pair in enumerate(combinations(range(13), 2))]
    found = benchmark_overlaps(docs_of(rows), docs_of([(1, " ".join(item))]), item_col="doc_id")
    assert {(r.doc_id, r.n_equal) for r in found.collect()} == {(i, 11) for i in range(78)}


def test_short_items_are_found_whole(docs_of):
    words = "who first wrote down the rule for finding square roots by hand".split()
    items = [(n, " ".join(words[:n])) for n in range(3, 13)]
    rows = [(n, f"They asked: {text.title()}? Nobody knew.") for n, text in items]
    rows += [(100 + n, " ".join([*words[: n // 2], "never", *words[n // 2 + 1 : n]])) for n in range(4, 13)]
    rows += [(200, "Who first wrote letters?"), (201, " ".join(words[6:]))]
    found = {(r.doc_id, r.item_id) for r in benchmark_overlaps(docs_of(rows), docs_of(items), item_col="doc_id").collect()}

    def holds(text, item):
        text, item = words_of(text), item.split()
        starts = range(len(text) - len(item) + 1)
        return len(item) >= 4 and any(sum(a == b for a, b in zip(item, text[s:], strict=False)) >= 0.8 * len(item) for s in starts)

    assert found == {(doc, item) for doc, text in rows for item, wanted in items if holds(text, wanted)}
    assert {(n, n) for n in range(4, 13)} <= found and (104, 4) not in found


def test_questions_in_scripts_without_spaces(docs_of):
    # Invented questions: how many apples are left after some are given away; which river crosses the old town.
    chinese = "小明有二十三个苹果，他把其中的七个分给了同学，又买来了十五个，请问他现在一共有多少个苹果？"
    thai = "แม่น้ำสายใดไหลผ่านเมืองเก่าและมีสะพานไม้ที่ยาวที่สุดในประเทศ"
    rows = [
        (1, f"今天的练习如下。{chinese}请写出计算过程。"),
        (2, chinese.replace("苹果", "橘子")),
        (3, "小明有二十三个朋友，他们都住在城里，周末常常一起去公园散步，晚上回家吃饭。"),
        (4, f"คำถาม {thai} ตอบ"),
    ]
    found = benchmark_overlaps(docs_of(rows), docs_of([(1, chinese), (2, thai)]), item_col="doc_id")
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (2, 1), (4, 2)}


def test_documents_without_an_id_are_compared_one_by_one(docs_of):
    rng = random.Random(5)
    items = [(i, " ".join(say(rng, 20))) for i in range(4)]
    rows = [(None, f"{' '.join(say(rng, 30 + i))} {text}") for i, text in items]
    found = benchmark_overlaps(docs_of(rows), docs_of(items), item_col="doc_id").collect()
    assert sorted((r.doc_id, r.item_id, r.n_words >= 20) for r in found) == [(None, i, True) for i in range(4)]


def test_very_long_text(docs_of):
    rng = random.Random(6)
    item, noise = " ".join(say(rng, 30)), " ".join(say(rng, 600_000))
    found = benchmark_overlaps(docs_of([(1, f"{noise} {item}"), (2, noise)]), docs_of([(7, item)]), item_col="doc_id").collect()
    assert [(r.doc_id, r.item_id, r.start_word + r.n_words) for r in found] == [(1, 7, 600_030)]
