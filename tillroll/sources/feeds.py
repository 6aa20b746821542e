"""The raw feeds of the chain and how landed feed tables are read.

A landed feed table holds every source column as text, exactly as sent, plus three
audit columns: ``_source_file`` (path under the landing root), ``_row_number``
(1-based line in that file) and ``_ingested_at`` (UTC wall clock, one per file).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

AUDIT_COLUMNS = ("_source_file", "_row_number", "_ingested_at")
# Of rows sent again, the one with the greatest of these counts; the file settles ties between files of one moment.
LATEST_DELIVERY = ("_ingested_at", "_row_number", "_source_file")


@dataclass(frozen=True)
class Feed:
    """One raw feed: its landed table name, folder, file pattern and format."""

    table: str
    folder: str
    pattern: str
    fmt: str  # "csv" or "ndjson"
    incremental: bool  # True: a stream of new files; False: re-read in full
    columns: tuple[str, ...]
    description: str


# The fifteen source files of the chain collapse to twelve landed tables.
FEEDS: tuple[Feed, ...] = (
    Feed("pos_tlog", "pos", "pos_tlog_*.csv", "csv", True,
         ("trx_id", "str_nbr", "reg_nbr", "ln_nbr", "trx_dt", "trx_tm", "itm_id", "qty", "unit_prc",
          "ext_amt", "disc_amt", "tax_amt", "trx_typ", "lyl_card_nbr", "promo_cd", "crncy_cd", "tndr_cd"),
         "Till transaction lines, monthly files, re-sent days in later files"),
    Feed("ecom_orders", "ecommerce", "ecom_orders_*.ndjson", "ndjson", True, ("value",),
         "Web orders, one JSON document per line"),
    Feed("inv_snapshots", "inventory", "inv_*.csv", "csv", True,
         ("str_nbr", "itm_id", "snap_dt", "oh_qty", "on_ord_qty"),
         "Closing stock per store, product and day, and recounts"),
    Feed("store_master", "stores", "store_master_*.csv", "csv", True,
         ("str_nbr", "str_nm", "city", "st_cd", "cntry", "fmt_cd", "rgn_cd", "open_dt", "close_dt", "sqft"),
         "Dated full snapshots of the store list"),
    Feed("crm_members", "crm", "crm_members_*.csv", "csv", True,
         ("card_nbr", "email", "dob", "tier", "enroll_dt", "home_str"),
         "Loyalty member extracts (personal data)"),
    Feed("store_codes", "stores", "store_codes.csv", "csv", False,
         ("code_type", "code", "code_name", "cntry"), "Region, format and state codes"),
    Feed("product_master", "erp", "product_master.csv", "csv", False,
         ("matnr", "vkorg", "maktx", "matkl", "brand_nm", "meins", "status"),
         "ERP products, one row per product and sales org"),
    Feed("merch_hierarchy", "erp", "merch_hierarchy.csv", "csv", False,
         ("matkl", "dept_nm", "cat_nm", "subcat_nm"), "Merchandise groups"),
    Feed("cost_history", "erp", "cost_history.csv", "csv", False,
         ("matnr", "cost_eff_dt", "std_cost", "crncy_cd"), "Start-dated standard unit costs"),
    Feed("promo_calendar", "promotions", "promo_calendar.csv", "csv", False,
         ("promo_cd", "promo_desc", "mech_cd", "start_dt", "end_dt", "disc_pct"), "Promotions"),
    Feed("promo_products", "promotions", "promo_products.csv", "csv", False,
         ("promo_cd", "matnr"), "Products in a promotion"),
    Feed("fx_rates", "finance", "fx_rates.csv", "csv", False,
         ("rate_dt", "from_ccy", "to_ccy", "rate"), "Published exchange rates, business days"),
)

FEED_BY_TABLE = {f.table: f for f in FEEDS}


class LandedTables:
    """Landed feed tables stored as parquet, one folder or file per table under ``root``."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        """``overrides`` stand in for named tables, e.g. one micro-batch of a streamed feed."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]
