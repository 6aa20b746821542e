"""Large tables are not dealt out or put on disk more often than needed.  All rows are made up for the tests."""

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tillroll.operators import dedup
from tillroll.plans.loads import differences
from tillroll.sources.tables import MONTH, write_table


def test_rows_are_not_sorted_to_be_filed_by_month(spark, tmp_path, monkeypatch):
    side_by_side, write = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet
    used, before = [], spark.conf.get(side_by_side)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: used.append(int(spark.conf.get(side_by_side))) or write(self, path))
    rows = spark.range(60).select("id", F.format_string("2026-%02d", F.col("id") % 3 + 1).alias(MONTH))
    write_table(rows, f"{tmp_path}/t", [MONTH])
    assert used[0] >= 3 and spark.conf.get(side_by_side) == before
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/t").collect()} == {(i, f"2026-0{i % 3 + 1}") for i in range(60)}


def test_more_keys_are_counted_by_more_tasks(spark, monkeypatch):
    counted, store = [], dedup.materialise
    monkeypatch.setattr(dedup, "materialise", lambda df: counted.append(df) or store(df))
    monkeypatch.setattr(dedup, "KEYS_A_TASK", 10)
    rows = spark.range(200).select((F.col("id") % 199).alias("key"), "id")
    suspects, found = dedup.suspected_copies(rows, ["key"], "id")
    assert found == 1 and {r.id for r in suspects.collect()} == {0, 199}
    assert counted[0].rdd.getNumPartitions() == 21


def test_a_first_load_counts_rows_where_they_lie(spark):
    rows = spark.createDataFrame([("a", "5.00", "2026-01"), ("a", "5.00", "2026-01"), ("b", None, "2026-01"), ("c", "1.50", "2026-02")],
                                 f"sales_line_id string, net_sales_amount_usd string, {MONTH} string")
    rows = rows.withColumn("net_sales_amount_usd", F.col("net_sales_amount_usd").cast("decimal(18,2)"))
    for new, by in ((rows, MONTH), (rows.drop(MONTH), None)):
        first, compared = differences("sales", None, new, by), differences("sales", new.limit(0), new, by)
        assert first.dtypes == compared.dtypes
        assert sorted(map(str, first.collect())) == sorted(map(str, compared.collect()))
        plan = first._jdf.queryExecution().executedPlan().toString().splitlines()
        assert not any("Aggregate" in step and "sales_line_id" in step for step in plan)
