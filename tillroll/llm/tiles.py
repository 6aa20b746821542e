"""Bring rows that share a key together in tasks of bounded size, however many share it."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.stored import stored


def in_tiles(rows: DataFrame, key: str, by: str, most: int, size: str | None = None) -> DataFrame:
    """Deal ``rows`` so that every two of one ``key`` meet; a row without company is left out.

    The rows of a key are cut by a hash of ``by`` into parts of about ``most`` rows (or of
    ``most`` in the sum of their ``size``), and every two parts meet in a tile of their own.
    Adds ``task``, the group in which to handle a row, ``tile``, the same for rows that may
    be compared, ``part``, and ``across``: whether two parts meet here, so that only rows of
    different parts are to be compared.
    """
    weight = F.count("*") if size is None else F.sum(size)
    keys = rows.groupBy(key).agg(F.count("*").alias("n"), weight.alias("weight")).where("n > 1")
    keys = stored(keys.select(key, "weight", F.ceil(F.col("weight") / most).cast("long").alias("parts")), "tiles")
    total = keys.agg(F.sum(F.col("weight") * F.col("parts"))).first()[0] or 0
    dealt = rows.join(keys.drop("weight"), key).withColumn("part", F.pmod(F.xxhash64(by), F.col("parts")))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    tile = F.xxhash64(key, F.least("part", "other"), F.greatest("part", "other"))
    # Where parts are more than one, a part also meets itself in a tile of its own.
    met = met.select(*rows.columns, "part", (F.col("part") != F.col("other")).alias("across"), tile.alias("tile"))
    return met.withColumn("task", F.pmod(F.xxhash64("tile"), F.lit(max(1, math.ceil(total / most)))))
