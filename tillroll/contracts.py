"""Contracts of the gold tables: columns, types, required columns, keys and comments.

A contract is the schema analysts rely on.  :func:`schema_of` turns it into a
``StructType`` carrying the comments as metadata; :func:`enforce` casts and orders a
DataFrame to it; the checks in :mod:`tillroll.plans.quality` compare a built table
with it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DataType, DateType, DecimalType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType, TimestampType)

_SIMPLE_TYPES = {"string": StringType(), "date": DateType(), "int": IntegerType(), "bigint": LongType(),
                 "boolean": BooleanType(), "double": DoubleType(), "timestamp": TimestampType(),
                 "timestamp_ntz": TimestampNTZType()}


def type_of(name: str) -> DataType:
    """Spark type of a contract type name such as ``decimal(18,2)``."""
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


@dataclass(frozen=True)
class Column:
    name: str
    dtype: str
    comment: str = ""
    required: bool = False


@dataclass(frozen=True)
class Contract:
    table: str
    columns: tuple[Column, ...]
    keys: tuple[str, ...]
    comment: str = ""
    security_only: tuple[str, ...] = ()  # copied for row filters, hidden from analysts

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required or c.name in self.keys]


def _c(name: str, dtype: str, comment: str = "", required: bool = False) -> Column:
    return Column(name, dtype, comment, required)


FISCAL_COLUMNS = (
    _c("calendar_date", "date", "Calendar day", True),
    _c("day_of_week_name", "string", "English weekday name"),
    _c("fiscal_year", "int", "Year of the 4-5-4 calendar: 2026 began in February 2026"),
    _c("fiscal_quarter", "int", "Fiscal quarter 1-4"),
    _c("fiscal_period", "int", "Fiscal period 1-12 (4-5-4 weeks)"),
    _c("fiscal_period_name", "string", "Period label such as 'P01 Feb'"),
    _c("fiscal_week", "int", "Fiscal week 1-53"),
    _c("fiscal_week_start_date", "date", "First day of the week, always a Sunday"),
    _c("fiscal_day_of_year", "int", "Day number inside the fiscal year, from 1"),
)

CONTRACTS: dict[str, Contract] = {
    "dim_date": Contract("dim_date", FISCAL_COLUMNS + (
        _c("is_last_completed_fiscal_week", "boolean", "Day of the last fully completed fiscal week", True),
        _c("is_last_4_completed_fiscal_weeks", "boolean", "Day of the last four completed weeks", True),
        _c("is_current_fiscal_quarter", "boolean", "Day of the quarter of yesterday", True),
        _c("is_fiscal_ytd", "boolean", "Fiscal year to date, up to yesterday", True),
        _c("is_prior_fiscal_ytd", "boolean", "Same fiscal days of the previous year", True),
    ), ("calendar_date",), "Fiscal calendar with rolling flags relative to the as-of date"),
    "dim_store": Contract("dim_store", (
        _c("store_id", "string", "Store number without padding", True),
        _c("store_name", "string"), _c("store_format", "string"), _c("city", "string"),
        _c("state_province", "string"), _c("country", "string"), _c("region", "string"),
        _c("open_date", "date"), _c("open_fiscal_year", "int", "Fiscal year the store opened"),
        _c("close_date", "date"), _c("store_status", "string", "Open, Closed or Unknown"),
        _c("selling_area_sqft", "int"),
        _c("comparable_from_fiscal_year", "int", "First fiscal year the store counts as like-for-like"),
        _c("is_comparable_store_current_fy", "boolean", "Like-for-like in the current fiscal year", True),
    ), ("store_id",), "Current stores plus UNKNOWN"),
    "dim_product": Contract("dim_product", (
        _c("product_id", "string", "Item number without padding", True),
        _c("product_name", "string"), _c("brand", "string"), _c("department", "string"),
        _c("category", "string"), _c("subcategory", "string"), _c("unit_of_measure", "string"),
        _c("is_private_label", "boolean", "House brand", True), _c("product_status", "string"),
    ), ("product_id",), "Products plus UNKNOWN"),
    "dim_promotion": Contract("dim_promotion", (
        _c("promotion_id", "string", "Promotion code", True), _c("promotion_name", "string"),
        _c("promotion_mechanic", "string"), _c("start_date", "date"), _c("end_date", "date"),
    ), ("promotion_id",), "Promotions plus NO_PROMO"),
    "dim_customer": Contract("dim_customer", (
        _c("customer_id", "string", "SHA-256 of the loyalty card, or ANONYMOUS", True),
        _c("loyalty_tier", "string"), _c("age_band", "string"), _c("home_store_id", "string"),
        _c("enrollment_date", "date"),
        _c("is_placeholder", "boolean", "Seen in sales before the member extract", True),
    ), ("customer_id",), "Loyalty members, ANONYMOUS and late-arriving placeholders"),
    "fct_sales_line": Contract("fct_sales_line", (
        _c("sales_line_id", "string", "POS-store-receipt-line or WEB-order-line", True),
        _c("transaction_id", "string", "Receipt or order number", True),
        _c("sales_date", "date", "Local business date"),
        _c("store_id", "string", "", True), _c("product_id", "string", "", True),
        _c("customer_id", "string", "", True), _c("promotion_id", "string", "", True),
        _c("region", "string", "Store region, copied for row filters only"),
        _c("sales_channel", "string", "In-Store or Online"),
        _c("line_type", "string", "Sale or Return"),
        _c("quantity_units", "decimal(12,3)", "Units or kilograms, negative for returns"),
        _c("gross_sales_amount_usd", "decimal(18,2)", "", True),
        _c("discount_amount_usd", "decimal(18,2)", "", True),
        _c("net_sales_amount_usd", "decimal(18,2)", "Gross minus discount", True),
        _c("cost_of_goods_usd", "decimal(18,2)", "Quantity times standard cost", True),
        _c("gross_margin_usd", "decimal(18,2)", "Net minus cost", True),
        _c("net_sales_amount_local", "decimal(18,2)", "Net in store currency", True),
        _c("currency_code", "string", ""),
        _c("is_promo_sale", "boolean", "", True), _c("is_loyalty_sale", "boolean", "", True),
        _c("_source_ingested_at", "timestamp", "Landing time of the source line"),
    ), ("sales_line_id",), "One row per kept till or web line", security_only=("region",)),
    "fct_inventory_daily": Contract("fct_inventory_daily", (
        _c("snapshot_date", "date", "", True), _c("store_id", "string", "", True),
        _c("product_id", "string", "", True), _c("region", "string", "Store region, for row filters"),
        _c("on_hand_units", "decimal(12,3)", "Closing stock, never negative"),
        _c("on_hand_value_usd", "decimal(18,2)", "Stock at standard cost", True),
        _c("is_out_of_stock", "boolean", "No stock of an active product", True),
    ), ("snapshot_date", "store_id", "product_id"), "Closing stock per day, store and product",
        security_only=("region",)),
}

GOLD_ORDER = ["dim_date", "dim_store", "dim_product", "dim_promotion", "dim_customer", "fct_sales_line",
              "fct_inventory_daily"]


def schema_of(contract: Contract) -> StructType:
    """The contract as a Spark schema; comments travel in the field metadata."""
    return StructType([StructField(c.name, type_of(c.dtype), not (c.required or c.name in contract.keys),
                                   {"comment": c.comment}) for c in contract.columns])


def enforce(df: DataFrame, contract: Contract) -> DataFrame:
    """Columns of the contract, in its order, cast to its types, with its comments."""
    schema = schema_of(contract)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema.fields])


def columns_match(df: DataFrame, contract: Contract) -> bool:
    """True when names, order and types equal the contract's (nullability aside)."""
    have = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in schema_of(contract).fields]
    return have == want


def business_columns(contract: Contract) -> list[str]:
    """Columns an analyst sees: no security-only copies and no pipeline audit columns."""
    return [c for c in contract.names if c not in contract.security_only and not c.startswith("_")]
