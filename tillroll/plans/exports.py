"""Shareable CSV snapshots of the built tables, without run-specific audit columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sources.tables import materialise, table_path

SNAPSHOT_COLUMNS = ["sales_line_id", "transaction_id", "sales_date", "store_id", "product_id", "customer_id",
                    "promotion_id", "region", "sales_channel", "line_type", "quantity_units",
                    "net_sales_amount_usd", "gross_margin_usd"]


def sales_snapshot(star) -> DataFrame:
    """Fact lines of the last four completed fiscal weeks, by date then line id."""
    weeks = F.broadcast(star.dim_date.where("is_last_4_completed_fiscal_weeks").select(
        F.col("calendar_date").alias("sales_date")))
    rows = star.fct_sales_line.join(weeks, "sales_date", "left_semi").select(*SNAPSHOT_COLUMNS)
    return materialise(rows).orderBy("sales_date", "sales_line_id")


def write_csv(df: DataFrame, path: str) -> None:
    """CSV files with a header; the global order of ``df`` is kept across part files."""
    df.write.mode("overwrite").option("header", True).csv(path)


# Tables that may leave the company. Personal member data are not among them.
SHARED_TABLES = {
    "silver": ["store_history", "product", "product_cost", "promotion", "loyalty_member", "fx_rate_daily", "quarantine_pos_sales_line",
               "pos_sales_line", "online_sales_line", "inventory_daily"],
    "gold": ["dim_date", "dim_store", "dim_product", "dim_customer", "dim_promotion", "fct_sales_line", "fct_inventory_daily"],
}
# All values are quoted and quotes doubled, so that commas, quotes, line breaks and outer spaces survive.
CSV_TEXT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_snapshot(table: DataFrame, path: str) -> tuple[int, int]:
    """Write a table as compressed CSV in place of an earlier snapshot; the rows and columns written.

    Columns ending in ``ingested_at`` are left out.  A table without rows becomes a header.
    """
    table, written = table.select([c for c in table.columns if not c.endswith("ingested_at")]), Observation()
    table.observe(written, F.count(F.lit(1)).alias("n")).write.mode("overwrite").options(**CSV_TEXT, quoteAll=True, compression="gzip").csv(path)
    return written.get["n"], len(table.columns)


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A snapshot as it was written, but for empty text, which comes back as null."""
    return spark.read.schema(schema).options(**CSV_TEXT, multiLine=True).csv(path)


def export_layers(layers, root: str) -> DataFrame:
    """Write every shared table under ``root``; ``layer``, ``table_name``, ``row_count`` and ``column_count`` of each."""
    layers.keep("fx_rate_daily", "store_history", "product", "product_cost", "pos_checked", "online_sales_line", "stock_readings")
    written = [(layer, name, *write_snapshot(getattr(layers, name), table_path(root, layer, name)))
               for layer, names in SHARED_TABLES.items() for name in names]
    return layers.spark.createDataFrame(written, "layer string, table_name string, row_count bigint, column_count int")
