"""Jobs over a folder of tables: each takes ``(spark, folder)`` and reads ``<folder>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.backoff_scores import backoff_scores
from tillroll.llm.content_chunks import repeated_passages
from tillroll.llm.curve_shards import curve_shards
from tillroll.llm.decontamination import benchmark_overlaps
from tillroll.llm.fertility import judged
from tillroll.llm.licences import known_licences, licensed_texts
from tillroll.llm.mixing import cyclic_weights, with_copies
from tillroll.llm.repeated_bytes import removal_digest, repeated_bytes_removed
from tillroll.llm.shingle_sketches import shingle_duplicates
from tillroll.llm.simhash import near_duplicates
from tillroll.llm.spelling import spelling_variants
from tillroll.llm.term_tree import best_documents


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150 % of the corpus takes from each document, sources weighing 3, 1 and 2 in turn."""
    docs = _documents(spark, folder)
    mix = with_copies(docs, cyclic_weights(docs, [3, 1, 2]), share=1.5, most=2.0)
    return mix.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of each document."""
    return near_duplicates(_documents(spark, folder), shingle=4, max_bits=4)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of benchmark items inside documents."""
    return benchmark_overlaps(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that an earlier document holds too, one row for each."""
    return repeated_passages(_documents(spark, folder)).select("doc_id", F.inline("spans"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text and tokenizer signals of each document, and whether the quality rules keep it."""
    return judged(_documents(spark, folder)).select("doc.doc_id", "signals.*", "base_failed", "kept")


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are a licence or carry a licence notice."""
    return licensed_texts(_documents(spark, folder), known_licences(spark))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of each document under the counts of up to three words in a row in all others."""
    scores = backoff_scores(_documents(spark, folder))
    return scores.withColumn("score_per_word", F.col("log10_score") / F.greatest("n_words", F.lit(1)))


def metadata_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document in 40 shards of equally many rows, laid out by source, language and length."""
    docs = _documents(spark, folder).select(
        "doc_id",
        "source",
        "lang",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = curve_shards(docs, 40, named=["source", "lang"], sized=["size"])
    return placed.select(
        "doc.doc_id", "doc.size", "doc.text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def long_repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document once every byte of an earlier 100-byte string is cut."""
    return removal_digest(repeated_bytes_removed(_documents(spark, folder), length=100))


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return shingle_duplicates(_documents(spark, folder), shingle=5, percent=85)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return best_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), most=50)


def corpus_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The words of the corpus with their more usual spellings, one in 97 spellings of a document misspelt on purpose."""
    return spelling_variants(_documents(spark, folder), shortest=5, least=3, ratio=2.0, misspell_one_in=97)
