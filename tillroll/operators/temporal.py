"""History operators: type 2 versions, validity ranges, range lookups, gap filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import FAR_FUTURE


def validity_ranges(df: DataFrame, keys: Sequence[str], start: str, tie_order: Sequence[Column] = (),
                    end_name: str = "valid_to", current_name: str | None = None) -> DataFrame:
    """Close each version the day before the next one of its key starts.

    The last version runs to 9999-12-31.  With two versions on one start date the
    earlier (by ``tie_order``) gets an empty range ending the day before it starts.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(start), *tie_order)
    nxt = F.lead(F.col(start)).over(w)
    out = df.withColumn(end_name, F.coalesce(F.date_sub(nxt, 1), F.lit(FAR_FUTURE).cast("date")))
    if current_name:
        out = out.withColumn(current_name, nxt.isNull())
    return out


def scd2_from_snapshots(df: DataFrame, key: str, snapshot: str, attributes: Sequence[str],
                        first_from: Column | None = None) -> DataFrame:
    """Type 2 history from dated full snapshots.

    A snapshot row opens a version when it is the key's first or its attributes
    differ (NULL equals NULL) from the previous snapshot's.  ``valid_from`` is the
    snapshot date, or ``first_from`` for a key's first version when given (the
    earlier of the two).  ``valid_to`` and ``is_current`` come from the next version.
    A key missing from later snapshots stays current: snapshots carry no deletes.
    """
    sig = F.struct(*[F.col(a) for a in attributes])
    w = Window.partitionBy(key).orderBy(F.col(snapshot))
    prev = F.lag(sig).over(w)
    first = F.row_number().over(w) == 1
    changed = df.withColumn("__first", first).withColumn("__opens", first | ~prev.eqNullSafe(sig))
    versions = changed.filter("__opens")
    start = F.col(snapshot)
    if first_from is not None:
        start = F.when(F.col("__first"), F.least(first_from, F.col(snapshot))).otherwise(F.col(snapshot))
    versions = versions.withColumn("valid_from", start).drop("__first", "__opens")
    return validity_ranges(versions, [key], "valid_from", current_name="is_current")


def overlapping_versions(ranges: DataFrame, key: str, start: str = "valid_from", end: str = "valid_to",
                         tie_order: Sequence[Column] = ()) -> DataFrame:
    """Rows whose next version of the same key starts on or before their end.

    This flags a key exactly when two of its ranges overlap or share a start date,
    in one sorted pass instead of a self join.
    """
    w = Window.partitionBy(key).orderBy(F.col(start), *tie_order)
    return ranges.withColumn("__next_start", F.lead(start).over(w)).filter(
        F.col("__next_start") <= F.col(end)).drop("__next_start")


def range_lookup(df: DataFrame, ranges: DataFrame, key: str, at: str, value_cols: Sequence[str],
                 range_key: str | None = None, start: str = "valid_from", end: str = "valid_to",
                 how: str = "left") -> DataFrame:
    """Attach the values of the range (of ``range_key`` in ``ranges``) that contains date ``at``.

    An equi-join on the key with the date test as residual condition; Spark picks a
    broadcast hash join when the ranges are small and a sort-merge join (with
    adaptive skew splitting) when they are not.
    """
    r = ranges.select(F.col(range_key or key).alias("__rk"), F.col(start).alias("__rs"), F.col(end).alias("__re"),
                      *[F.col(c) for c in value_cols])
    cond = (F.col(key) == F.col("__rk")) & F.col(at).between(F.col("__rs"), F.col("__re"))
    return df.join(r, cond, how).drop("__rk", "__rs", "__re")


def fill_forward_daily(points: DataFrame, key: str, day: str, value: str, until: Column,
                       filled_flag: str = "is_carried_forward") -> DataFrame:
    """One row per key and day from the key's first point to ``until``.

    Each point is stretched over the days until the next point of its key (an
    interval per point, via ``lead``), so the daily series is generated directly
    by ``explode(sequence(..))`` instead of a calendar join plus a fill window.
    """
    w = Window.partitionBy(key).orderBy(day)
    stretched = (points.filter(F.col(day) <= until)
                 .withColumn("__next", F.lead(day).over(w))
                 .withColumn("__last", F.coalesce(F.date_sub(F.col("__next"), 1), until)))
    return (stretched
            .withColumn("__d", F.explode(F.sequence(F.col(day), F.col("__last"))))
            .select(F.col(key), F.col("__d").alias(day), F.col(value),
                    (F.col("__d") != F.col(day)).alias(filled_flag)))
