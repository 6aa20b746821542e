"""Fail a job from inside its plan.

A guard is a filter whose condition raises when a check fails, so the check runs
as part of the job that uses the data (no extra pass, no driver round trip) and
cannot be pruned away by the optimizer the way an unused column could.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def guard(df: DataFrame, ok: Column, message: Column | str) -> DataFrame:
    """Rows of ``df`` unchanged; the job fails on the first row where ``ok`` is not true."""
    msg = F.lit(message) if isinstance(message, str) else message
    return df.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(msg).cast("boolean")))
