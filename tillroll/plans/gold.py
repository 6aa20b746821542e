"""Gold layer: the star schema's projections.

These functions compute what a load writes; the keyed writes themselves (upsert,
insert-if-absent, watermark) live in :mod:`tillroll.plans.runs`.  Dimensions are
small by nature (calendar days, stores, products, promotions) except the customer
dimension, which grows with the member base and is therefore never broadcast by
hint; Spark's size estimate and adaptive execution decide for it.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import fiscal
from tillroll.functions.columns import MONEY, null_safe_false
from tillroll.operators.guards import guard
from tillroll.operators.temporal import range_lookup
from tillroll.sources.feeds import LATEST_DELIVERY

UNKNOWN = "UNKNOWN"
NO_PROMO = "NO_PROMO"
ANONYMOUS = "ANONYMOUS"
# House brands of the chain.
PRIVATE_LABEL_BRANDS = ["Larkmead", "Larkmead Select"]
KEPT_LINE_TYPES = ["Sale", "Return"]


def _d(value: date) -> Column:
    return F.lit(str(value)).cast("date")


def _member_row(spark: SparkSession, schema, values: dict) -> DataFrame:
    """A one-row frame of a reserved member with the given schema."""
    return spark.range(1).select(*[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name)
                                   for f in schema.fields])


# --------------------------------------------------------------------------- dim_date

def dim_date(calendar: DataFrame, as_of: date) -> DataFrame:
    """Calendar days with rolling flags relative to ``as_of``.

    Yesterday (as_of - 1) must be in the calendar, else the job fails.  The anchor
    values are one aggregated row broadcast to every day.
    """
    yesterday = as_of - timedelta(days=1)
    anchor = calendar.agg(
        F.max(F.when(F.date_add("fiscal_week_start_date", 6) < _d(as_of), F.col("fiscal_week_start_date")))
         .alias("__lw"),
        F.max(F.when(F.col("calendar_date") == _d(yesterday), F.col("fiscal_year"))).alias("__yfy"),
        F.max(F.when(F.col("calendar_date") == _d(yesterday), F.col("fiscal_quarter"))).alias("__yq"),
        F.max(F.when(F.col("calendar_date") == _d(yesterday), F.col("fiscal_day_of_year"))).alias("__ydoy"),
    )
    anchor = guard(anchor, F.col("__yfy").isNotNull(),
                   f"as-of date minus one day ({yesterday}) is not in the calendar")
    d = calendar.crossJoin(F.broadcast(anchor))
    ws = F.col("fiscal_week_start_date")
    out = d.select(
        *calendar.columns,
        null_safe_false(ws == F.col("__lw")).alias("is_last_completed_fiscal_week"),
        null_safe_false(ws.between(F.date_sub(F.col("__lw"), 21), F.col("__lw"))).alias(
            "is_last_4_completed_fiscal_weeks"),
        null_safe_false((F.col("fiscal_year") == F.col("__yfy")) & (F.col("fiscal_quarter") == F.col("__yq"))).alias(
            "is_current_fiscal_quarter"),
        null_safe_false((F.col("fiscal_year") == F.col("__yfy")) & (F.col("fiscal_day_of_year") <= F.col("__ydoy")))
         .alias("is_fiscal_ytd"),
        null_safe_false((F.col("fiscal_year") == F.col("__yfy") - 1)
                        & (F.col("fiscal_day_of_year") <= F.col("__ydoy"))).alias("is_prior_fiscal_ytd"))
    return out


# --------------------------------------------------------------------------- dim_store

DIM_STORE_COLUMNS = ["store_id", "store_name", "store_format", "city", "state_province", "country", "region",
                     "open_date", "open_fiscal_year", "close_date", "store_status", "selling_area_sqft",
                     "comparable_from_fiscal_year", "is_comparable_store_current_fy"]


def dim_store_members(store_history: DataFrame, as_of: date) -> DataFrame:
    """Current version of each store with status and like-for-like eligibility."""
    cur = store_history.where("is_current")
    open_fy = fiscal.fiscal_year_of(F.col("open_date"))
    first_day = fiscal.fiscal_day_of_year(F.col("open_date")) == 1
    comparable_from = (F.when(F.col("store_format") == "Dark Store", F.lit(None))
                       .when(F.col("open_date").isNull(), F.lit(None))
                       .when(first_day, open_fy + 1).otherwise(open_fy + 2)).cast("int")
    status = F.when(F.col("close_date") <= _d(as_of), F.lit("Closed")).otherwise(F.lit("Open"))
    current_fy = fiscal.fiscal_year_of(_d(as_of - timedelta(days=1)))
    return cur.select(
        "store_id", "store_name", "store_format", "city", "state_province", "country", "region", "open_date",
        open_fy.alias("open_fiscal_year"), "close_date", status.alias("store_status"), "selling_area_sqft",
        comparable_from.alias("comparable_from_fiscal_year"),
        null_safe_false((status == "Open") & (comparable_from <= current_fy)).alias(
            "is_comparable_store_current_fy"))


def unknown_store(spark: SparkSession, schema) -> DataFrame:
    return _member_row(spark, schema, {
        "store_id": UNKNOWN, "store_name": "Unknown store", "store_format": "Unknown", "country": "Unknown",
        "region": "Unknown", "store_status": "Unknown", "selling_area_sqft": 0,
        "is_comparable_store_current_fy": False})


def dim_store(store_history: DataFrame, as_of: date) -> DataFrame:
    members = dim_store_members(store_history, as_of)
    return members.unionByName(unknown_store(members.sparkSession, members.schema))


# --------------------------------------------------------------------------- dim_product

DIM_PRODUCT_COLUMNS = ["product_id", "product_name", "brand", "department", "category", "subcategory",
                       "unit_of_measure", "is_private_label", "product_status"]


def dim_product_members(product: DataFrame) -> DataFrame:
    return product.select("product_id", "product_name", "brand", "department", "category", "subcategory",
                          "unit_of_measure",
                          null_safe_false(F.col("brand").isin(*PRIVATE_LABEL_BRANDS)).alias("is_private_label"),
                          "product_status")


def dim_product(product: DataFrame) -> DataFrame:
    members = dim_product_members(product)
    unknown = _member_row(members.sparkSession, members.schema, {
        "product_id": UNKNOWN, "product_name": "Unknown product", "department": "Unknown", "category": "Unknown",
        "subcategory": "Unknown", "unit_of_measure": "Each", "is_private_label": False,
        "product_status": "Unknown"})
    return members.unionByName(unknown)


# --------------------------------------------------------------------------- dim_promotion

def dim_promotion(promotion: DataFrame) -> DataFrame:
    members = promotion.select("promotion_id", "promotion_name", "promotion_mechanic", "start_date", "end_date")
    none = _member_row(members.sparkSession, members.schema, {
        "promotion_id": NO_PROMO, "promotion_name": "No promotion", "promotion_mechanic": "No Promotion"})
    return members.unionByName(none)


# --------------------------------------------------------------------------- dim_customer

def dim_customer_members(loyalty_member: DataFrame) -> DataFrame:
    return loyalty_member.select("customer_id", "loyalty_tier", "age_band", "home_store_id", "enrollment_date",
                                 F.lit(False).alias("is_placeholder"))


def anonymous_customer(spark: SparkSession, schema) -> DataFrame:
    return _member_row(spark, schema, {"customer_id": ANONYMOUS, "loyalty_tier": "Anonymous",
                                       "is_placeholder": False})


def customer_placeholders(sales_customer_ids: DataFrame, known: DataFrame, schema) -> DataFrame:
    """Late-arriving customers: ids seen in kept sales but not (yet) in the dimension."""
    ids = sales_customer_ids.select("customer_id").where(F.col("customer_id") != ANONYMOUS).distinct()
    missing = ids.join(known.select("customer_id"), "customer_id", "left_anti")
    cols = {f.name: F.lit(None).cast(f.dataType) for f in schema.fields}
    cols.update(customer_id=F.col("customer_id"), loyalty_tier=F.lit("Unknown"), is_placeholder=F.lit(True))
    return missing.select(*[cols[f.name].alias(f.name) for f in schema.fields])


def dim_customer(loyalty_member: DataFrame, kept_lines: DataFrame) -> DataFrame:
    members = dim_customer_members(loyalty_member)
    base = members.unionByName(anonymous_customer(members.sparkSession, members.schema))
    return base.unionByName(customer_placeholders(kept_lines, base, members.schema))


# --------------------------------------------------------------------------- facts

FCT_SALES_COLUMNS = [
    "sales_line_id", "transaction_id", "sales_date", "store_id", "product_id", "customer_id", "promotion_id",
    "region", "sales_channel", "line_type", "quantity_units", "gross_sales_amount_usd", "discount_amount_usd",
    "net_sales_amount_usd", "cost_of_goods_usd", "gross_margin_usd", "net_sales_amount_local", "currency_code",
    "is_promo_sale", "is_loyalty_sale", "_source_ingested_at"]


def kept_sales_lines(pos_lines: DataFrame, online_lines: DataFrame) -> DataFrame:
    """Lines that count as sales: Sale or Return, not test, from both channels."""
    both = pos_lines.unionByName(online_lines)
    return both.where(F.col("line_type").isin(*KEPT_LINE_TYPES) & ~F.col("is_test_transaction"))


def fct_sales_line(kept: DataFrame, dim_store: DataFrame, dim_product: DataFrame, dim_promotion: DataFrame,
                   product_cost: DataFrame) -> DataFrame:
    """Sales fact rows: dimension keys with reserved members, USD money, cost and margin.

    The dimension lookups are left equi-joins on one key each; product cost is a
    range lookup on (product, sales date).  Stores, products, their costs and promotions
    are sent to every task, as they grow with the chain's range and not with its sales;
    so the lines stay where they are.
    """
    stores = dim_store.select(F.col("store_id").alias("__s"), F.col("region").alias("__region"))
    prods = dim_product.select(F.col("product_id").alias("__p"))
    promos = dim_promotion.select(F.col("promotion_id").alias("__pr"))
    j = (kept.join(F.broadcast(stores), F.col("store_id") == F.col("__s"), "left")
             .join(F.broadcast(prods), F.col("product_id") == F.col("__p"), "left")
             .join(F.broadcast(promos), F.col("promotion_code") == F.col("__pr"), "left"))
    j = j.select("*", F.coalesce("__s", F.lit(UNKNOWN)).alias("__store"),
                 F.coalesce("__p", F.lit(UNKNOWN)).alias("__product"))
    j = range_lookup(j, F.broadcast(product_cost), key="__product", at="sales_date", value_cols=["unit_cost_usd"],
                     range_key="product_id")
    net = (F.col("gross_sales_amount_usd") - F.col("discount_amount_usd")).cast(MONEY)
    cost = F.round(F.col("quantity_units") * F.coalesce(F.col("unit_cost_usd"), F.lit(0)), 2).cast(MONEY)
    return j.select(
        "sales_line_id", "transaction_id", "sales_date",
        F.col("__store").alias("store_id"), F.col("__product").alias("product_id"), "customer_id",
        F.coalesce("__pr", F.lit(NO_PROMO)).alias("promotion_id"),
        F.when(F.col("__s").isNull(), F.lit("Unknown")).otherwise(F.col("__region")).alias("region"),
        "sales_channel", "line_type", "quantity_units", "gross_sales_amount_usd", "discount_amount_usd",
        net.alias("net_sales_amount_usd"), cost.alias("cost_of_goods_usd"),
        (net - cost).cast(MONEY).alias("gross_margin_usd"),
        (F.col("gross_sales_amount_local") - F.col("discount_amount_local")).cast(MONEY).alias(
            "net_sales_amount_local"),
        "currency_code",
        (F.coalesce("__pr", F.lit(NO_PROMO)) != F.lit(NO_PROMO)).alias("is_promo_sale"),
        (F.col("customer_id") != F.lit(ANONYMOUS)).alias("is_loyalty_sale"),
        F.col("_ingested_at").alias("_source_ingested_at"))


FCT_INVENTORY_COLUMNS = ["snapshot_date", "store_id", "product_id", "region", "on_hand_units",
                         "on_hand_value_usd", "is_out_of_stock"]


def fct_inventory_daily(readings: DataFrame, dim_store: DataFrame, dim_product: DataFrame,
                        product_cost: DataFrame) -> DataFrame:
    """Daily stock fact: value at the cost valid that day and an out-of-stock flag.

    Of the ``readings`` of a product in a store the latest of the day counts, and no other if
    that one is blank.  Products (or stores) that are in no dimension share the member
    ``UNKNOWN``; the latest of their counting readings stands for all of them, so that the key is unique.
    """
    stores = dim_store.select(F.col("store_id").alias("__s"), F.col("region").alias("__region"))
    prods = dim_product.select(F.col("product_id").alias("__p"), F.col("product_status").alias("__status"))
    j = (readings
         .join(F.broadcast(stores), F.col("store_id") == F.col("__s"), "left")
         .join(F.broadcast(prods), F.col("product_id") == F.col("__p"), "left"))
    j = j.select("*", F.coalesce("__s", F.lit(UNKNOWN)).alias("__store"),
                 F.coalesce("__p", F.lit(UNKNOWN)).alias("__product"))
    # Both choices are made among the rows of one key of the fact, so rows are dealt out and sorted once.
    member, key = F.struct("product_id", "store_id"), Window.partitionBy("__product", "__store", "snapshot_date")
    in_order = key.orderBy("product_id", "store_id", *[F.col(c).desc_nulls_last() for c in LATEST_DELIVERY])
    counts = ~F.lag(member).over(in_order).eqNullSafe(member) & F.col("on_hand_units").isNotNull()
    j = j.withColumn("__delivery", F.when(counts, F.struct(*LATEST_DELIVERY, "product_id", "store_id")))
    j = j.withColumn("__latest", F.max("__delivery").over(key)).where(F.col("__delivery") == F.col("__latest"))
    j = range_lookup(j, F.broadcast(product_cost), key="__product", at="snapshot_date", value_cols=["unit_cost_usd"],
                     range_key="product_id")
    return j.select(
        "snapshot_date", F.col("__store").alias("store_id"), F.col("__product").alias("product_id"),
        F.when(F.col("__s").isNull(), F.lit("Unknown")).otherwise(F.col("__region")).alias("region"),
        "on_hand_units",
        F.round(F.col("on_hand_units") * F.coalesce(F.col("unit_cost_usd"), F.lit(0)), 2).cast(MONEY).alias(
            "on_hand_value_usd"),
        null_safe_false((F.col("on_hand_units") <= 0) & (F.col("__status") == "Active")).alias("is_out_of_stock"))
