"""From raw documents to training shards.

Each stage takes ``(spark, docs, folder)`` and returns the documents that it keeps;
``run`` writes the result of every stage before the next one reads it, so that a failure
costs one stage and each is planned from the true size of its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.curve_shards import curve_shards
from tillroll.llm.decontamination import benchmark_overlaps
from tillroll.llm.fertility import judged
from tillroll.llm.mixing import cyclic_weights, mixed
from tillroll.llm.simhash import near_duplicates
from tillroll.llm.stored import stored


def numbered(docs: DataFrame) -> DataFrame:
    """``doc`` (each row as a struct) and ``row``, a number of its own, whatever its id is."""
    return stored(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return judged(docs).where("kept").select("doc.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id, or any if all ids are null."""
    rows = numbered(docs)
    copies = near_duplicates(rows.select("row", "doc.text"), "row", shingle=4, max_bits=4)
    ids = rows.select("row", F.col("doc.doc_id").alias("id"))
    grouped = copies.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row").groupBy("component_id")
    first = grouped.agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first")).select("first.row")
    return rows.join(first, "row", "left_semi").select("doc.*")


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    rows = numbered(docs)
    leaks = benchmark_overlaps(rows.select(F.col("row").alias("doc_id"), "doc.text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return rows.join(leaks.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select("doc.*")


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin documents until the sources weigh 3, 1 and 2 in turn."""
    return mixed(docs, cyclic_weights(docs, [3, 1, 2]), share=1.5, most=2.0)


def sharded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard and slot of each document, 40 shards laid out by source, language and length.

    Columns of these names that the documents have already are replaced.
    """
    docs = docs.drop("shard", "slot")
    return curve_shards(docs, 40, named=["source", "lang"], sized=["n_chars"]).select("doc.*", "shard", "slot")


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mixing", mixed_documents),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
