"""Landing raw feed files as all-text rows with audit columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def preview(landed: DataFrame, n: int, columns: Sequence[str]) -> DataFrame:
    """The first ``n`` landed rows in file and line order, source columns untouched."""
    return landed.orderBy("_source_file", "_row_number").limit(n).select("_source_file", "_row_number", *columns)
