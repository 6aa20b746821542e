"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.stored import stored


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it instead.

    ``links`` holds (node, other) with node > other.  With ``larger_only`` each node
    passes its larger neighbours on, otherwise its smaller ones and itself.
    """
    if larger_only:
        around = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    else:
        around = links
    lowest = around.groupBy("node").agg(F.min("other").alias("lowest"))
    lowest = lowest.select("node", F.least("node", "lowest").alias("lowest"))
    moved = around.join(lowest, "node")
    if larger_only:
        moved = moved.where("other > node").select(F.col("other").alias("node"), F.col("lowest").alias("other"))
    else:
        moved = moved.where("other != lowest").select(F.col("other").alias("node"), F.col("lowest").alias("other")).union(lowest)
    return moved.where("node != other").distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``root`` (smallest node of its component) for every node that has a link.

    Alternates between hooking larger and smaller neighbours to the smallest node
    around, which halves the depth of a component each time, until nothing changes.
    """
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    links, before = stored(links.distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("node", F.col("other").alias("root"))
        before = state
        links = stored(_to_smallest(_to_smallest(links, True), False), "links")
