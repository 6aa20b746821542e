"""One build of every layer from landed feeds, assembled lazily.

``Layers`` names each silver and gold table as a DataFrame built from the landed
tables on first use and reused afterwards, so a query touching the sales fact and
three dimensions plans each of them once.  Nothing is executed until an action, but for
the search for copies of till rows.
A production job writes these tables (see :mod:`tillroll.plans.loads`) and later
queries read them back through :class:`StoredStar`.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import DEFAULT_AS_OF
from tillroll.contracts import CONTRACTS, schema_of
from tillroll.plans import gold, silver
from tillroll.sources.feeds import LandedTables
from tillroll.sources.tables import MONTH, materialise, read_table, table_path

FIRST_FISCAL_YEAR = 2023
LAST_FISCAL_YEAR = 2027


class Layers:
    """Silver and gold tables of one run over landed tables at ``raw_root``."""

    def __init__(self, spark: SparkSession, raw_root: str, as_of: date = DEFAULT_AS_OF,
                 first_fiscal_year: int = FIRST_FISCAL_YEAR, last_fiscal_year: int = LAST_FISCAL_YEAR,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.raw = LandedTables(spark, raw_root, overrides)
        self.as_of = as_of
        self.years = (first_fiscal_year, last_fiscal_year)

    def over(self, **tables: DataFrame) -> Layers:
        """The same layers, built from these feed tables instead of the landed ones."""
        return Layers(self.spark, self.raw.root, self.as_of, *self.years, overrides=tables)

    def during(self, *flags: str) -> Layers:
        """The same layers over the till lines and stock readings of the days that ``dim_date`` flags.

        The days are known when the query is planned, so rows of other days are dropped
        before copies are removed.  That changes no result, as copies share their date.
        """
        marked = F.lit(False)
        for flag in flags:
            marked = marked | F.col(flag)
        first, last = self.dim_date.where(marked).agg(F.min("calendar_date"), F.max("calendar_date")).first()
        if first is None:
            return self

        def of_days(table: str, column: str) -> DataFrame:
            return self.raw[table].where(F.trim(column).between(f"{first:%Y%m%d}", f"{last:%Y%m%d}"))

        return self.over(pos_tlog=of_days("pos_tlog", "trx_dt"), inv_snapshots=of_days("inv_snapshots", "snap_dt"))

    def keep(self, *names: str) -> Layers:
        """Store these tables once; whatever is built from them afterwards starts there."""
        for name in names:
            self.__dict__[name] = materialise(getattr(self, name))
        return self

    # silver
    @cached_property
    def calendar(self) -> DataFrame:
        """The fiscal calendar by rule."""
        return silver.fiscal_calendar(self.spark, *self.years)

    @cached_property
    def fiscal_calendar(self) -> DataFrame:
        """The fiscal calendar as a job of its own: fails if a till date falls outside it."""
        cal = self.calendar
        pos_dates = self.raw["pos_tlog"].select(silver.strict_date("trx_dt", "yyyyMMdd").alias("d"))
        return silver.require_dates_in_calendar(cal, pos_dates, "d", "till transaction dates")

    @cached_property
    def fx_rate_daily(self) -> DataFrame:
        return silver.fx_rate_daily(self.raw["fx_rates"], self.as_of)

    @cached_property
    def store_history(self) -> DataFrame:
        return silver.store_history(self.raw["store_master"], self.raw["store_codes"])

    @cached_property
    def product(self) -> DataFrame:
        return silver.product(self.raw["product_master"], self.raw["merch_hierarchy"])

    @cached_property
    def product_cost(self) -> DataFrame:
        return silver.product_cost(self.raw["cost_history"])

    @cached_property
    def promotion(self) -> DataFrame:
        return silver.promotion(self.raw["promo_calendar"])

    @cached_property
    def promotion_item(self) -> DataFrame:
        return silver.promotion_item(self.raw["promo_products"])

    @cached_property
    def loyalty_member(self) -> DataFrame:
        return silver.loyalty_member(self.raw["crm_members"], self.as_of)

    @cached_property
    def loyalty_member_restricted(self) -> DataFrame:
        return silver.loyalty_member_restricted(self.raw["crm_members"])

    @cached_property
    def pos_checked(self) -> DataFrame:
        return silver.pos_checked(self.raw["pos_tlog"], self.fx_rate_daily)

    @cached_property
    def pos_sales_line(self) -> DataFrame:
        return silver.pos_sales_line(self.pos_checked)

    @cached_property
    def quarantine_pos_sales_line(self) -> DataFrame:
        return silver.quarantine_pos_sales_line(self.pos_checked)

    @cached_property
    def online_sales_line(self) -> DataFrame:
        return silver.online_sales_line(self.raw["ecom_orders"], self.fx_rate_daily)

    @cached_property
    def stock_readings(self) -> DataFrame:
        return silver.stock_readings(self.raw["inv_snapshots"])

    @cached_property
    def inventory_daily(self) -> DataFrame:
        return silver.inventory_daily(self.stock_readings)

    # gold
    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.calendar, self.as_of)

    @cached_property
    def checked_dim_date(self) -> DataFrame:
        """The date dimension as a job of its own: fails if a till date falls outside it."""
        return gold.dim_date(self.fiscal_calendar, self.as_of)

    @cached_property
    def dim_store(self) -> DataFrame:
        return gold.dim_store(self.store_history, self.as_of)

    @cached_property
    def dim_product(self) -> DataFrame:
        return gold.dim_product(self.product)

    @cached_property
    def dim_promotion(self) -> DataFrame:
        return gold.dim_promotion(self.promotion)

    @cached_property
    def kept_sales_lines(self) -> DataFrame:
        return gold.kept_sales_lines(self.pos_sales_line, self.online_sales_line)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return gold.dim_customer(self.loyalty_member, self.kept_sales_lines)

    @cached_property
    def fct_sales_line(self) -> DataFrame:
        return gold.fct_sales_line(self.kept_sales_lines, self.dim_store, self.dim_product, self.dim_promotion,
                                   self.product_cost)

    @cached_property
    def fct_inventory_daily(self) -> DataFrame:
        return gold.fct_inventory_daily(self.stock_readings, self.dim_store, self.dim_product, self.product_cost)


# The day by whose month the rows of a fact are filed.
DAY_OF_FACT = {"fct_sales_line": "sales_date", "fct_inventory_daily": "snapshot_date"}


def stored_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A gold table under ``root``, facts with their month, or None when it was never written."""
    schema = schema_of(CONTRACTS[name])
    return read_table(spark, table_path(root, "gold", name), schema.add(MONTH, "string") if name in DAY_OF_FACT else schema)


class StoredStar:
    """Gold tables written under ``root`` (see :mod:`tillroll.plans.loads`), with the columns of their contracts."""

    def __init__(self, spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF, months: tuple[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.as_of = as_of
        self.months = months

    def during(self, *conditions: str) -> StoredStar:
        """The same star with the facts of the months that hold days of ``dim_date`` for which any condition is true.

        The months are known when a query is planned, so only their files are read.
        """
        marked = reduce(Column.__or__, map(F.expr, conditions))
        first, last = self.dim_date.where(marked).agg(F.min("calendar_date"), F.max("calendar_date")).first()
        months = ("", "") if first is None else (f"{first:%Y-%m}", f"{last:%Y-%m}")
        return StoredStar(self.spark, self.root, self.as_of, months)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in CONTRACTS:
            raise AttributeError(name)
        table = stored_table(self.spark, self.root, name)
        if table is None:
            raise RuntimeError(f"no table {name} under {self.root}: load the star first")
        if self.months is not None and name in DAY_OF_FACT:
            table = table.where(F.col(MONTH).between(*self.months))
        return table.select(*CONTRACTS[name].names)
