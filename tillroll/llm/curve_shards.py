"""Deal documents into shards along a Hilbert curve through their metadata.

The curve visits neighbouring cells of a grid one after the other, so each shard covers a
small box in all dimensions at once, and a filter on any of them skips most files.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillroll.llm.numbering import numbered
from tillroll.llm.stored import stored

# Cells along each dimension: two to this power.
BITS = 8


def hilbert_index(cells: list[np.ndarray], bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each cell, given by its coordinate in each dimension."""
    x = [np.array(c, np.int64) for c in cells]
    for bit in reversed(range(1, bits)):
        lower = (1 << bit) - 1
        for axis in range(len(x)):
            upper = (x[axis] >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (x[0] ^ x[axis]) & lower)
            x[0] ^= np.where(upper, lower, swapped)
            x[axis] ^= swapped
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turned = np.zeros_like(x[0])
    for bit in range(1, bits):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    index = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for axis in x:
            index = index << 1 | (axis ^ turned) >> bit & 1
    return index


@F.arrow_udf(LongType())
def on_curve(cells: pa.Array) -> pa.Array:
    """Hilbert index of a row's cell, given as an array of its coordinates."""
    if not len(cells):
        return pa.array([], pa.int64())
    return pa.array(hilbert_index(list(np.asarray(cells.flatten()).reshape(len(cells), -1).T)))


def curve_shards(docs: DataFrame, shards: int, named: list[str], sized: list[str], id_col: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` with its ``shard`` (from 0) and its ``slot`` within the shard (from 0, without gaps).

    Shards differ by one row at most.  Columns in ``named`` are laid out by the order of
    their values, columns in ``sized`` (numbers from 0) by their logarithm; null comes
    first.  Rows in one cell are in the order of their ids, and rows that agree in that
    too in the order of a hash of all columns.  Returns ``doc`` (the row as a struct, so
    that columns of any name stay apart), ``shard`` and ``slot``.  An empty table gives an
    empty result; with fewer rows than shards some shards stay empty.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    cells = []
    for i, column in enumerate(named):
        values = numbered(rows.select(F.col("doc")[column].alias(f"v{i}")).distinct(), [F.col(f"v{i}").asc_nulls_first()])
        count = max(1, values.count())
        values = values.select(f"v{i}", F.floor(F.col("place") * (1 << BITS) / count).cast("long").alias(f"c{i}"))
        rows = rows.join(stored(values, "values"), F.col("doc")[column].eqNullSafe(F.col(f"v{i}"))).drop(f"v{i}")
        cells.append(F.col(f"c{i}"))
    for column in sized:
        size = F.log2(F.greatest(F.coalesce(F.col("doc")[column], F.lit(-1)), F.lit(-1)) + 2.0) * 6
        cells.append(F.least(size, F.lit((1 << BITS) - 1.0)).cast("long"))
    keyed = rows.select("doc", on_curve(F.array(*cells)).alias("curve"), F.col("doc")[id_col].alias("id"), F.xxhash64("doc").alias("tie"))
    placed = numbered(keyed, [F.col("curve"), F.col("id"), F.col("tie")])
    total = placed.count()
    placed = placed.select("doc", "place", F.expr(f"place * {shards} div {max(total, 1)}").alias("shard"))
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.select("doc", F.col("shard").cast("int"), (F.col("place") - first).alias("slot"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write the documents of :func:`curve_shards` to one folder per shard, in the order of their slots."""
    ordered = placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.select("doc.*", F.col("shard").alias("_shard")).write.partitionBy("_shard").parquet(path)
