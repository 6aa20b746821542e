"""Large tables are stored compactly, dealt out once and left alone where nothing changed.

All rows are made up for the tests.
"""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tillroll.plans import exports, quality
from tillroll.plans.star import Layers
from tillroll.sources.tables import MONTH, materialise, replace_months


def plan_of(df):
    return df._jdf.queryExecution().sparkPlan().toString()


def test_snapshots_are_compressed(spark, tmp_path):
    table = spark.range(1000).select("id", F.lit("Larkmead, \"own\" brand").alias("name"))
    assert exports.write_snapshot(table, f"{tmp_path}/t") == (1000, 2)
    assert all(f.name.endswith(".csv.gz") for f in Path(tmp_path, "t").glob("part-*"))
    assert exports.read_snapshot(spark, f"{tmp_path}/t", table.schema).where("name like '%\"own\" brand'").count() == 1000


def test_stored_rows_take_little_disk(spark):
    rows = materialise(spark.range(20000).select("id", F.sha2(F.lit("gold"), 256).alias("customer_id")))
    assert rows.count() == 20000
    assert sum(os.path.getsize(f.removeprefix("file://")) for f in rows.inputFiles()) < 20000 * 16


def test_months_without_rows_are_emptied(spark, tmp_path):
    rows = spark.createDataFrame([(1, "2026-01"), (2, "2026-02")], f"id int, {MONTH} string")
    months = ["2026-01", "2026-02"]
    read = lambda: {tuple(r) for r in spark.read.schema(rows.schema).parquet(f"{tmp_path}/t").collect()}
    replace_months(rows, f"{tmp_path}/t", months)
    replace_months(rows.where("id = 2"), f"{tmp_path}/t", months)
    assert read() == {(2, "2026-02")}
    replace_months(rows.limit(0), f"{tmp_path}/t", months)
    assert read() == set()


def test_lines_stay_in_place_for_their_dimensions(spark, data_root):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        layers = Layers(spark, f"{data_root}/sf0.001")
        assert "SortMergeJoin" not in plan_of(layers.fct_sales_line) + plan_of(layers.fct_inventory_daily)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_stock_readings_are_dealt_out_once(spark, data_root):
    plan = Layers(spark, f"{data_root}/sf0.001").fct_inventory_daily._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange hashpartitioning" in line and "product" in line and "snapshot_date" in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize("check, reads", [(lambda x: quality.health_checks(x, date(2026, 9, 27)), 3), (quality.quality_rules, 2)])
def test_checks_read_till_lines_once_for_each_table(spark, data_root, check, reads):
    plan = plan_of(check(Layers(spark, f"{data_root}/sf0.001")))
    assert sum("FileScan" in line and "trx_id" in line for line in plan.splitlines()) == reads
