"""Stateful runs over a landing area that grows between them."""

import os

from pyspark.sql import functions as F

from tillroll.plans import runs
from tillroll.plans.star import Layers

CORRECTED_BY = {"pos_tlog": "pos_corrections", "ecom_orders": "ecom_updates", "inv_snapshots": "inv_recounts"}


def cancelled_later(orders):
    """Made-up versions of the orders of one month, all cancelled long after they were sent."""
    return orders.where(F.col("_source_file") == "ecommerce/ecom_orders_202606.ndjson").select(
        F.replace("value", F.lit("DELIVERED"), F.lit("CANCELLED")).alias("value"),
        F.lit("ecommerce/ecom_orders_202606_cancelled.ndjson").alias("_source_file"), "_row_number",
        F.lit("2026-12-01").cast("timestamp_ntz").alias("_ingested_at"))


def landed_until(spark, given, root, moment):
    """The tables of ``given``, with corrections in their feeds, as far as they had landed at ``moment``."""
    os.makedirs(root)
    for name in os.listdir(given):
        table = name.removesuffix(".parquet")
        if table in CORRECTED_BY:
            rows = spark.read.parquet(f"{given}/{name}").unionByName(
                spark.read.parquet(f"{given}/{CORRECTED_BY[table]}.parquet"))
            if table == "ecom_orders":
                rows = rows.unionByName(cancelled_later(rows))
            rows.where(F.col("_ingested_at") < moment).write.parquet(f"{root}/{name}")
        else:
            os.symlink(f"{given}/{name}", f"{root}/{name}")
    return root


def test_a_later_run_gives_what_a_full_load_gives(spark, data_root, tmp_path):
    """Lines corrected, cancelled or rejected since the first run are changed or leave the facts."""
    given = os.path.abspath(f"{data_root}/sf0.001")
    before = landed_until(spark, given, f"{tmp_path}/before", "2026-08-01")
    after = landed_until(spark, given, f"{tmp_path}/after", "2027-01-01")
    star = f"{tmp_path}/star"
    runs.run_pipeline(spark, before, star)
    loaded = runs.GoldTables(spark, star).fct_sales_line.select("sales_line_id")
    current = Layers(spark, after).fct_sales_line
    assert loaded.join(current, "sales_line_id", "left_anti").count() > 0
    runs.run_pipeline(spark, after, star)
    stored, full = runs.GoldTables(spark, star), Layers(spark, after)
    for name in ("fct_sales_line", "fct_inventory_daily"):
        a, b = getattr(stored, name), getattr(full, name)
        assert a.exceptAll(b.select(*a.columns)).count() == 0 and b.select(*a.columns).exceptAll(a).count() == 0, name
