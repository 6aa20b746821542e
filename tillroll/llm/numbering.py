"""Row numbers over a whole table without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.stored import stored


def numbered(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` with ``place``, its row number from 0 in the given order; no task sees more than its range of rows."""
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    row = F.monotonically_increasing_id()
    ranged = stored(ranged.withColumns({"_range": F.shiftright(row, 33), "_row": row.bitwiseAND((1 << 33) - 1)}), "ordered")
    sizes = {r["_range"]: r["count"] for r in ranged.groupBy("_range").count().collect()}  # one number for each task
    starts, total = [], 0
    for part in range(max(sizes, default=-1) + 1):
        starts.append(total)
        total += sizes.get(part, 0)
    start = F.element_at(F.array(*[F.lit(s).cast("long") for s in starts or [0]]), (F.col("_range") + 1).cast("int"))
    return ranged.withColumn("place", start + F.col("_row")).drop("_range", "_row")
