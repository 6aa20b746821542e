"""Writing tables as parquet folders, safely and partition by partition.

A table is a parquet folder under a root.  Replacing a table that the new content
was computed from would delete its input while the job reads it, so the new
content is first written to a folder of its own (under the shared folder, lineage
cut) and only then written over the old folder.  Facts are partitioned by month;
a keyed load rewrites only the months it touches (dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.session import new_run_dir

MONTH = "part_month"
# A task writes the files of so many months side by side; if its rows lie in more, it sorts the rest by month.
OPEN_MONTHS = 12


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def read_table(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The table at ``path``, or None when it was never written.

    A table partitioned by month that may be empty needs its ``schema``, as it has no files then.
    """
    if not exists(spark, path):
        return None
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back, in no certain order.

    The files are compressed and read by column, so they take a fraction of a checkpoint's
    disk, and what is built on them is planned from their true size.
    """
    path = new_run_dir(df.sparkSession, "stored")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                replace_partitions: bool = False, reads_itself: bool = False) -> None:
    """Write ``df`` as the table at ``path``.

    ``replace_partitions``: only partitions present in ``df`` are replaced (the rest
    of the table stays).  ``reads_itself``: ``df`` was computed from the table at
    ``path``, so it is stored elsewhere first.  Rows of a partitioned table are written
    unsorted, as sorting would put most of a large table on disk once more.
    """
    spark = df.sparkSession
    if reads_itself:
        df = materialise(df)
    writer = df.write.mode("overwrite").option("compression", "zstd")
    settings = {}
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        settings["spark.sql.maxConcurrentOutputFileWriters"] = str(OPEN_MONTHS)
    if replace_partitions:
        settings["spark.sql.sources.partitionOverwriteMode"] = "dynamic"
    previous = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        writer.parquet(path)
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def month_of(day: str | Column) -> Column:
    """The partition of a row dated ``day``; rows without a date share one."""
    day = F.col(day) if isinstance(day, str) else day
    return F.coalesce(F.substring(day.cast("date").cast("string"), 1, 7), F.lit("undated"))


def by_month(rows: DataFrame, day: str) -> DataFrame:
    """``rows`` arranged by the month of ``day``, so that few files are written for each month."""
    return rows.withColumn(MONTH, month_of(day)).hint("rebalance", MONTH).drop(MONTH)


def replace_months(rows: DataFrame, path: str, months: list[str]) -> None:
    """Let ``rows`` be all that the table at ``path`` holds for ``months``; other months stay.

    ``rows`` may not be read from that table.  They are arranged by month first, so that a
    month gets few files however many tasks write.  A month that is left without rows is
    overwritten with an empty file.
    """
    write_months(rows.where(F.col(MONTH).isin(months)).hint("rebalance", MONTH), path, months)


def write_months(rows: DataFrame, path: str, months: list[str]) -> None:
    """:func:`replace_months` for rows that are arranged already and hold no other months."""
    written = Observation()
    counts = [F.count_if(F.col(MONTH) == month).alias(month) for month in months]
    write_table(rows.observe(written, F.count(F.lit(1)).alias("all"), *counts), path, [MONTH], replace_partitions=True)
    filled = written.get
    for month in sorted(month for month in months if not filled.get(month)):
        rows.drop(MONTH).limit(0).write.mode("overwrite").parquet(f"{path}/{MONTH}={month}")


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)
