"""The whole pipeline over a small invented corpus."""

import random

import corpus_pipeline
from pyspark.sql import functions as F


def say(rng, words):
    return " ".join("".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randrange(1, 5))) for _ in range(words))


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(13)
    item = say(rng, 30)
    texts = {i: say(rng, 150) for i in range(60)}
    texts |= {100: texts[3], 101: texts[4] + " end", 102: f"{say(rng, 60)} {item} {say(rng, 60)}", 103: "too short", 104: None, 105: "again and again " * 50}
    rows = [(i, t, None, f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    kept = {r.doc_id for r in result.select("doc_id").distinct().collect()}
    assert kept <= set(range(60)) and len(kept) > 40
    assert result.agg(F.count("*")).first()[0] > 60


def test_null_and_repeated_ids(spark, tmp_path):
    rng = random.Random(14)
    a, b, c, d, item = (say(rng, 150) for _ in range(5))
    rows = [(None, a), (None, b), (7, c), (7, c), (7, c), (9, d), (8, d), (None, d), (None, f"{say(rng, 60)} {item}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    distinct = corpus_pipeline.distinct_documents(spark, docs, str(tmp_path))
    clean = corpus_pipeline.clean_documents(spark, distinct, str(tmp_path))
    assert distinct.count() == 5
    assert sorted(map(tuple, clean.collect()), key=str) == sorted([(None, a), (None, b), (7, c), (8, d)], key=str)


def test_columns_named_like_the_result_are_replaced(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a", "en", "s", 1, "x", 9)], "doc_id long, text string, lang string, source string, n_chars long, shard string, slot long")
    placed = corpus_pipeline.sharded_documents(spark, docs, str(tmp_path))
    assert placed.collect() == [(1, "a", "en", "s", 1, 0, 0)]


def test_empty_corpus(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
