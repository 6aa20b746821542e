"""Keep one row per key under an explicit total order.

``row_number() == 1`` over a key lets Spark insert a partial per-key limit before the
shuffle (window group limit), so copies are thinned map-side and only the survivors
cross the network.  The key is the partitioning, so a hot key only matters when it
has many copies, not many distinct rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.tables import materialise

_RN = "__copy_no"


def number_copies(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column], name: str = _RN) -> DataFrame:
    """Number rows inside each key by ``order`` (1 is the survivor)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def keep_first(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """The first row of each key by ``order``; all other rows are dropped."""
    return number_copies(df, keys, order).filter(F.col(_RN) == 1).drop(_RN)


def keep_latest(df: DataFrame, keys: Sequence[str | Column], *newest_first: str) -> DataFrame:
    """The row with the greatest values of ``newest_first`` (compared in order) per key."""
    return keep_first(df, keys, [F.col(c).desc_nulls_last() for c in newest_first])


def first_copies(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """:func:`keep_first` where few rows have copies.

    Thinning copies before the shuffle would sort all rows of each task for next to
    nothing, so rows are sorted only once they are dealt out by key.
    """
    earlier = F.lag(F.lit(True)).over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(_RN, earlier).where(F.col(_RN).isNull()).drop(_RN)


# So many copies at most are named to every task.
FEW_COPIES = 2_000_000
# So many hashed keys are counted by a task, which fit in its memory.
KEYS_A_TASK = 500_000


def suspected_copies(df: DataFrame, keys: Sequence[str | Column], *columns: str) -> tuple[DataFrame, int]:
    """``columns`` of all rows whose key may occur again, and how many such keys there are.

    Only a hash of each key is dealt out to find them, to more tasks the more rows there are.
    Keys that share a hash without being equal come along, so the rows are still to be compared.
    """
    hashed = F.xxhash64(*keys).alias("__hash")
    hashes = df.select(hashed).repartition(1 + df.count() // KEYS_A_TASK, "__hash").groupBy("__hash").agg(F.count(F.lit(1)).alias("n"))
    repeated = materialise(hashes.where("n > 1").select("__hash"))
    found = repeated.count()
    told = F.broadcast(repeated) if found <= FEW_COPIES else repeated
    return df.select(*columns, hashed).join(told, "__hash", "left_semi").drop("__hash"), found


def without_copies(df: DataFrame, keys: Sequence[str], position: Sequence[str]) -> DataFrame:
    """:func:`first_copies` by ``position`` for a large stored table: its rows stay where they are.

    Copies are looked for when the query is planned; every task is then told the positions to
    leave out.  With too many copies for that, or where positions are missing or not unique,
    all rows are dealt out by key instead.
    """
    by_key = first_copies(df, keys, [F.col(c).asc() for c in position])
    suspects, found = suspected_copies(df, keys, *keys, *position)
    if found == 0:
        return df
    if found > FEW_COPIES:
        return by_key
    places = [f"__at{i}" for i in range(len(position))]
    numbered = number_copies(suspects, keys, [F.col(c).asc() for c in position])
    copies = materialise(numbered.select(*[F.col(c).alias(p) for c, p in zip(position, places)], _RN))
    later = F.count_if(F.col(_RN) > 1).alias("later")
    missing = reduce(Column.__or__, [F.col(p).isNull() for p in places])
    found = copies.groupBy(*places).agg(F.count(F.lit(1)).alias("rows"), later).where("later > 0")
    number, unclear = found.agg(F.coalesce(F.sum("later"), F.lit(0)), F.count_if(missing | (F.col("rows") > 1))).first()
    if number > FEW_COPIES or unclear:
        return by_key
    same = reduce(Column.__and__, [F.col(c) == F.col(p) for c, p in zip(position, places)])
    return df.join(F.broadcast(copies.where(F.col(_RN) > 1).drop(_RN)), same, "left_anti")


def drop_copies(df: DataFrame, identity: Sequence[str] = ("_source_file", "_row_number")) -> DataFrame:
    """Drop rows repeated under the same file position (a line landed twice).

    Such rows are identical, so which copy survives does not matter.
    """
    return df.dropDuplicates(list(identity))
