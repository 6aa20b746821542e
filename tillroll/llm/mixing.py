"""Mix sources of documents to target weights by repeating or thinning their documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillroll.llm.numbering import numbered
from tillroll.llm.stored import stored
from tillroll.llm.texts import word_counts


@F.arrow_udf(LongType())
def n_words(text: pa.Array) -> pa.Array:
    """Words of a text, separated by ASCII white space (null: 0)."""
    return pa.array(word_counts(text).astype(np.int64))


def targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with the ``target`` size of each.

    Together the targets come to ``share`` times all sizes, in proportion to the weights.
    None is more than ``most`` times its source's size; what is cut there goes to the
    other sources by weight, as long as any can take it.
    """
    sources, level = stored(sources, "sources"), 0.0
    limit = most * F.col("source_size")
    while True:
        full = limit <= F.lit(level) * F.col("weight")
        size, taken, weight = sources.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)),
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)),
        ).first()
        before, level = level, (share * size - taken) / weight if weight else level
        if level <= before:
            return sources.withColumn("target", F.least(limit, F.lit(level) * F.col("weight")).cast("double"))


def with_copies(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    most: float = 4.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc`` (each row of ``docs`` as a struct), ``size`` (its words), its source's
    ``source_size`` and ``target`` size, and ``copies``.  With a rate of target over size,
    a document is taken floor(rate) times, and once more with the rest as probability,
    drawn from a hash of ``seed``, its id and its text so that every run agrees.  ``weights`` has a
    row (``source``, ``weight``) for each source; one without a row or a weight gets
    nothing.  A null source is a source of its own, a null text has no words, and
    repeated rows are all taken as often.  Empty tables give an empty result, and columns
    of any name stay apart inside ``doc``.
    """
    sized = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), n_words(F.col(text_col)).alias("size"))
    sources = sized.groupBy(F.col("doc")[source_col].alias("source")).agg(F.sum("size").alias("source_size"))
    weighed = weights.select(F.col("source").alias("of"), F.col("weight").cast("double").alias("weight"))
    weighed = sources.join(weighed, F.col("source").eqNullSafe(F.col("of")), "left").drop("of").fillna(0.0, "weight")
    rates = targets(weighed, share, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    drawn = F.xxhash64(F.lit(seed), F.col("doc")[id_col], F.col("doc")[text_col]) / F.lit(2.0**64) + 0.5
    copies = F.floor(rate) + (drawn < rate - F.floor(rate)).cast("long")
    joined = sized.join(rates, F.col("doc")[source_col].eqNullSafe(F.col("source")))
    return joined.select("doc", "size", "source_size", "target", copies.alias("copies"))


def mixed(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, each as often as :func:`with_copies` says."""
    copies = with_copies(docs, weights, **options).where("copies > 0")
    return copies.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def cyclic_weights(docs: DataFrame, weights: list[float], source_col: str = "source") -> DataFrame:
    """Give the sources of ``docs``, in the order of their names with null last, these weights in turn."""
    names = numbered(docs.select(F.col(source_col).alias("source")).distinct(), [F.col("source").asc_nulls_last()])
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod("place", F.lit(len(weights))) + 1).cast("int"))
    return names.select("source", turn.alias("weight"))
