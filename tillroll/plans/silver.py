"""Silver layer: typed, decoded, deduplicated tables built from landed feeds.

Each builder takes landed DataFrames and returns a DataFrame; nothing is collected.
Copies among till rows are looked for when their table is planned.
Small lookup inputs (codes, hierarchy, daily rates, the calendar) are bounded by the
size of their domain, not by sales volume, and are broadcast explicitly.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import fiscal
from tillroll.functions.columns import (MONEY, QUANTITY, RATE, UNIT_COST, blank_to_null, decode, file_date,
                                        hms_timestamp, line_key, norm_id, pseudonymise, signed, strict_date,
                                        to_usd, try_num)
from tillroll.operators.guards import guard
from tillroll.operators.dedup import drop_copies, first_copies, keep_first, keep_latest, without_copies
from tillroll.operators.temporal import fill_forward_daily, scd2_from_snapshots, validity_ranges
from tillroll.sources.feeds import AUDIT_COLUMNS, LATEST_DELIVERY

# Code lists of the feeds, as the source systems define them.
LINE_TYPES = {"S": "Sale", "R": "Return", "V": "Void"}
UNITS = {"EA": "Each", "KG": "Kilogram"}
PRODUCT_STATUS = {"A": "Active", "D": "Discontinued"}
MECHANICS = {"BOGO": "Buy One Get One", "PCT": "Percent Off", "MULTI": "Multi-buy", "LOY": "Loyalty Price"}
TIERS = {"G": "Gold", "S": "Silver", "B": "Bronze"}
COUNTRIES = {"US": "United States", "CA": "Canada"}
PRIMARY_SALES_ORG = "US01"
TEST_REGISTER = "99"
MAX_PLAUSIBLE_QUANTITY = 500

SALES_LINE_COLUMNS = [
    "sales_line_id", "transaction_id", "line_number", "register_number", "store_id", "sales_date",
    "sales_ts", "product_id", "customer_id", "promotion_code", "sales_channel", "line_type",
    "is_test_transaction", "quantity_units", "currency_code", "unit_price_local",
    "gross_sales_amount_local", "discount_amount_local", "fx_rate_to_usd", "gross_sales_amount_usd",
    "discount_amount_usd", "_ingested_at",
]


def _d(value: date | str) -> Column:
    return F.lit(str(value)).cast("date")


# --------------------------------------------------------------------------- calendar

def fiscal_calendar(spark, first_year: int = 2023, last_year: int = 2027) -> DataFrame:
    """One row per day of the 4-5-4 fiscal years ``first_year`` .. ``last_year``."""
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("fy"))
    days = years.select(F.explode(F.sequence(fiscal.fiscal_year_start(F.col("fy")),
                                             F.date_sub(fiscal.fiscal_year_start(F.col("fy") + 1), 1))).alias("d"))
    return days.select(*fiscal.fiscal_columns(F.col("d")))


def require_dates_in_calendar(calendar: DataFrame, dates: DataFrame, column: str, what: str) -> DataFrame:
    """Pass the calendar through; the job fails if a non-NULL date of ``dates`` lies outside it.

    The bounds are one aggregated row (partial aggregation on each task), attached
    to the calendar by a broadcast cross join with a one-row frame.
    """
    bounds = dates.agg(F.min(column).alias("__lo"), F.max(column).alias("__hi"))
    cal = calendar.agg(F.min("calendar_date").alias("__c_lo"), F.max("calendar_date").alias("__c_hi"))
    inside = (F.col("__lo").isNull() | (F.col("__lo") >= F.col("__c_lo"))) & (
        F.col("__hi").isNull() | (F.col("__hi") <= F.col("__c_hi")))
    message = F.concat(F.lit(f"{what} outside the fiscal calendar: "), F.col("__lo").cast("string"),
                       F.lit(" .. "), F.col("__hi").cast("string"))
    check = guard(bounds.crossJoin(cal), inside, message).select(F.lit(1).alias("__ok"))
    return calendar.crossJoin(F.broadcast(check)).drop("__ok")


# --------------------------------------------------------------------------- FX

def fx_rate_daily(fx_raw: DataFrame, as_of: date) -> DataFrame:
    """Daily rate to USD per currency, gaps filled with the last published rate.

    Each currency runs from its own first published day to ``as_of``.  Two rates on
    one day: the highest ``_row_number`` wins.  USD itself has rate 1 on every day
    any other currency has a row.
    """
    published = (fx_raw
                 .where(F.upper(F.trim("to_ccy")) == "USD")
                 .select(strict_date("rate_dt", "yyyy-MM-dd").alias("rate_date"),
                         F.upper(F.trim("from_ccy")).alias("from_currency"),
                         try_num("rate", RATE).alias("rate_to_usd"),
                         "_row_number", "_ingested_at", "_source_file")
                 .where(F.col("rate_date").isNotNull() & F.col("rate_to_usd").isNotNull()
                        & F.col("from_currency").isNotNull() & (F.col("from_currency") != "USD")))
    one_per_day = keep_latest(published, ["from_currency", "rate_date"], "_row_number", "_ingested_at",
                              "_source_file")
    foreign = fill_forward_daily(one_per_day, "from_currency", "rate_date", "rate_to_usd", _d(as_of))
    usd = (foreign.select("rate_date").distinct()
           .select("rate_date", F.lit("USD").alias("from_currency"),
                   F.lit(1).cast(RATE).alias("rate_to_usd"), F.lit(False).alias("is_carried_forward")))
    return foreign.select("rate_date", "from_currency", "rate_to_usd", "is_carried_forward").unionByName(usd)


# --------------------------------------------------------------------------- stores

def store_codes_lookup(codes_raw: DataFrame, code_type: str) -> DataFrame:
    """``code -> code_name`` for one code type, one row per code (latest delivery wins)."""
    c = (codes_raw.where(F.upper(F.trim("code_type")) == code_type)
         .select(F.trim("code").alias("code"), F.col("code_name"), "_ingested_at", "_row_number"))
    return keep_latest(c, ["code"], "_ingested_at", "_row_number").select("code", "code_name")


STORE_ATTRIBUTES = ["store_name", "city", "state_province", "store_format", "region", "open_date",
                    "close_date", "selling_area_sqft"]


def store_snapshots(store_raw: DataFrame, codes_raw: DataFrame) -> DataFrame:
    """Typed and decoded store master rows, one per store and snapshot date."""
    rows = drop_copies(store_raw).select(
        norm_id("str_nbr").alias("store_id"),
        F.col("str_nm").alias("store_name"),
        F.col("city"),
        F.trim("st_cd").alias("__st"),
        decode(F.upper(F.trim("cntry")), COUNTRIES).alias("country"),
        F.trim("fmt_cd").alias("__fmt"),
        F.trim("rgn_cd").alias("__rgn"),
        strict_date("open_dt", "MM/dd/yyyy").alias("open_date"),
        strict_date("close_dt", "MM/dd/yyyy").alias("close_date"),
        try_num("sqft", "int").alias("selling_area_sqft"),
        file_date("_source_file").alias("snapshot_date"),
        "_row_number", "_ingested_at")
    rows = keep_latest(rows.where(F.col("store_id").isNotNull()), ["store_id", "snapshot_date"],
                       "_ingested_at", "_row_number")
    for code_type, src, name in (("FORMAT", "__fmt", "store_format"), ("REGION", "__rgn", "region"),
                                 ("STATE", "__st", "state_province")):
        lk = store_codes_lookup(codes_raw, code_type).withColumnRenamed("code", src).withColumnRenamed(
            "code_name", name)
        rows = rows.join(F.broadcast(lk), on=src, how="left")
    return rows.select("store_id", *STORE_ATTRIBUTES, "country", "snapshot_date")


def store_history(store_raw: DataFrame, codes_raw: DataFrame) -> DataFrame:
    """Type 2 store history: one row per store version between snapshot dates."""
    snaps = store_snapshots(store_raw, codes_raw)
    hist = scd2_from_snapshots(snaps, "store_id", "snapshot_date", STORE_ATTRIBUTES,
                               first_from=F.col("open_date"))
    return hist.select("store_id", "store_name", "store_format", "city", "state_province", "country", "region",
                       "open_date", "close_date", "selling_area_sqft", "valid_from", "valid_to", "is_current")


# --------------------------------------------------------------------------- products

def merch_lookup(merch_raw: DataFrame) -> DataFrame:
    m = merch_raw.select(F.trim("matkl").alias("__matkl"), F.col("dept_nm").alias("department"),
                         F.col("cat_nm").alias("category"), F.col("subcat_nm").alias("subcategory"),
                         "_ingested_at", "_row_number")
    return keep_latest(m, ["__matkl"], "_ingested_at", "_row_number").drop("_ingested_at", "_row_number")


def product(product_raw: DataFrame, merch_raw: DataFrame) -> DataFrame:
    """One product per item number: the US org row before others, then the newest."""
    rows = product_raw.select(
        norm_id("matnr").alias("product_id"), F.trim("vkorg").alias("source_sales_org"), "maktx", "matkl",
        "brand_nm", "meins", "status", "_ingested_at", "_row_number")
    chosen = keep_first(rows.where(F.col("product_id").isNotNull()), ["product_id"], [
        F.when(F.col("source_sales_org") == PRIMARY_SALES_ORG, 0).otherwise(1),
        F.col("_ingested_at").desc_nulls_last(), F.col("_row_number").desc_nulls_last()])
    named = chosen.select(
        "product_id",
        F.when(F.col("source_sales_org") == PRIMARY_SALES_ORG, F.col("maktx"))
         .otherwise(F.initcap("maktx")).alias("product_name"),
        F.col("brand_nm").alias("brand"),
        F.trim("matkl").alias("__matkl"),
        decode(F.upper(F.trim("meins")), UNITS).alias("unit_of_measure"),
        decode(F.upper(F.trim("status")), PRODUCT_STATUS).alias("product_status"),
        F.col("matkl").alias("material_group_code"),
        "source_sales_org")
    out = named.join(F.broadcast(merch_lookup(merch_raw)), on="__matkl", how="left")
    return out.select("product_id", "product_name", "brand", "department", "category", "subcategory",
                      "unit_of_measure", "product_status", "material_group_code", "source_sales_org")


def cost_versions(cost_raw: DataFrame) -> DataFrame:
    """Parsed cost versions, one per (product, start date, cost), not yet closed."""
    rows = cost_raw.select(norm_id("matnr").alias("product_id"),
                           strict_date("cost_eff_dt", "yyyyMMdd").alias("valid_from"),
                           try_num("std_cost", UNIT_COST).alias("unit_cost_usd"), "_row_number", "_ingested_at")
    rows = rows.where(F.col("product_id").isNotNull() & F.col("valid_from").isNotNull()
                      & F.col("unit_cost_usd").isNotNull())
    return rows.groupBy("product_id", "valid_from", "unit_cost_usd").agg(
        F.max("_row_number").alias("_row_number"))


def product_cost(cost_raw: DataFrame) -> DataFrame:
    """Standard cost validity ranges per product from start-dated versions."""
    ranges = validity_ranges(cost_versions(cost_raw), ["product_id"], "valid_from",
                             tie_order=[F.col("_row_number"), F.col("unit_cost_usd")])
    return ranges.select("product_id", "valid_from", "valid_to", "unit_cost_usd")


# --------------------------------------------------------------------------- promotions

def promotion(promo_raw: DataFrame) -> DataFrame:
    rows = promo_raw.select(
        F.trim("promo_cd").alias("promotion_id"), F.col("promo_desc").alias("promotion_name"),
        decode(F.upper(F.trim("mech_cd")), MECHANICS).alias("promotion_mechanic"),
        strict_date("start_dt", "yyyy-MM-dd").alias("start_date"),
        strict_date("end_dt", "yyyy-MM-dd").alias("end_date"),
        try_num("disc_pct", "double").alias("discount_pct"), "_ingested_at", "_row_number")
    rows = rows.where(F.col("promotion_id").isNotNull() & (F.col("promotion_id") != ""))
    return keep_latest(rows, ["promotion_id"], "_ingested_at", "_row_number").drop("_ingested_at", "_row_number")


def promotion_item(promo_products_raw: DataFrame) -> DataFrame:
    pairs = promo_products_raw.select(blank_to_null("promo_cd").alias("promotion_id"),
                                      norm_id("matnr").alias("product_id"))
    return pairs.where(F.col("promotion_id").isNotNull() & F.col("product_id").isNotNull()).distinct()


# --------------------------------------------------------------------------- members

AGE_BANDS = [(25, "18-24"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]


def age_band(dob: Column, as_of: date) -> Column:
    years = F.floor(F.months_between(_d(as_of), dob) / 12)
    band = None
    for upper, name in AGE_BANDS:
        band = F.when(years < upper, name) if band is None else band.when(years < upper, name)
    return F.when(dob.isNull(), F.lit("Unknown")).otherwise(band.otherwise("65+"))


def latest_members(crm_raw: DataFrame) -> DataFrame:
    """Per trimmed card the row of the latest extract, then the highest row number."""
    rows = crm_raw.select("*", blank_to_null("card_nbr").alias("__card"),
                          file_date("_source_file").alias("__extract"))
    return keep_latest(rows.where(F.col("__card").isNotNull()), ["__card"], "__extract", "_row_number",
                       "_ingested_at")


def loyalty_member(crm_raw: DataFrame, as_of: date) -> DataFrame:
    """One pseudonymous member per card: tier, age band at ``as_of``, home store."""
    m = latest_members(crm_raw)
    dob = strict_date("dob", "yyyy-MM-dd")
    return m.select(F.sha2("__card", 256).alias("customer_id"),
                    decode(F.upper(F.trim("tier")), TIERS).alias("loyalty_tier"),
                    age_band(dob, as_of).alias("age_band"),
                    norm_id("home_str").alias("home_store_id"),
                    strict_date("enroll_dt", "yyyy-MM-dd").alias("enrollment_date"))


def loyalty_member_restricted(crm_raw: DataFrame) -> DataFrame:
    """Personal data of each member, keyed by the same pseudonymous id."""
    m = latest_members(crm_raw)
    return m.select(F.sha2("__card", 256).alias("customer_id"), F.col("__card").alias("card_number"),
                    F.trim("email").alias("email"), strict_date("dob", "yyyy-MM-dd").alias("date_of_birth"))


# --------------------------------------------------------------------------- till lines

# The most telling column first, as copies are sorted by these.
POS_NATURAL_KEY = ["trx_id", "ln_nbr", "str_nbr", "trx_dt", "reg_nbr"]


def pos_deduplicated(pos_raw: DataFrame) -> DataFrame:
    """Raw till rows without re-sent copies: first by file, then row, per natural key."""
    return without_copies(pos_raw, POS_NATURAL_KEY, ["trx_id", "_source_file", "_row_number"])


def typed_till_lines(pos_raw: DataFrame) -> DataFrame:
    """Till lines without re-sent copies, each field parsed; what does not parse is NULL."""
    parsed = {
        **{name: norm_id(c) for name, c in [("store_id", "str_nbr"), ("transaction_id", "trx_id"),
                                            ("product_id", "itm_id")]},
        **{name: try_num(c, MONEY) for name, c in [("unit_price_local", "unit_prc"), ("__gross", "ext_amt"),
                                                   ("__disc", "disc_amt")]},
        **{name: F.trim(c) for name, c in [("register_number", "reg_nbr"), ("__typ", "trx_typ")]},
        "line_number": try_num("ln_nbr", "int"),
        "__qty": try_num("qty", QUANTITY),
        "sales_date": strict_date("trx_dt", "yyyyMMdd"),
        "currency_code": F.upper(F.trim("crncy_cd")),
        "promotion_code": blank_to_null("promo_cd"),
        "customer_id": pseudonymise("lyl_card_nbr"),
        "trx_tm": F.col("trx_tm"),
        **{f"raw_{c}": F.col(c) for c in ("trx_dt", "str_nbr", "qty")},
    }
    return pos_deduplicated(pos_raw).select(*[value.alias(name) for name, value in parsed.items()],
                                            "_source_file", "_row_number", "_ingested_at")


def till_line_faults() -> list[tuple[Column, Column]]:
    """When a till line is rejected, and the reason to give; the first that holds counts."""
    def told(text: str, value: str) -> Column:
        return F.concat(F.lit(text), F.coalesce(value, F.lit("")))

    quantity = F.col("__qty")
    return [
        (F.col("store_id").isNull(), F.lit("missing store number")),
        (F.col("sales_date").isNull(), told("invalid transaction date: ", "raw_trx_dt")),
        (~F.coalesce(F.col("__typ").isin(*LINE_TYPES), F.lit(False)), F.lit("unknown transaction type")),
        (F.col("product_id").isNull(), F.lit("missing item id")),
        (quantity.isNull() | (F.abs(quantity) > MAX_PLAUSIBLE_QUANTITY), told("implausible quantity: ", "raw_qty")),
        (F.col("fx_rate_to_usd").isNull(), told("no FX rate for ", "currency_code")),
    ]


def pos_checked(pos_raw: DataFrame, fx_daily: DataFrame) -> DataFrame:
    """Typed till lines with their daily rate and the first failing check (or NULL)."""
    rates = fx_daily.select(F.col("rate_date").alias("sales_date"), F.col("from_currency").alias("currency_code"),
                            F.col("rate_to_usd").alias("fx_rate_to_usd"))
    rated = typed_till_lines(pos_raw).join(F.broadcast(rates), ["sales_date", "currency_code"], "left")
    return rated.withColumn("failure_reason", F.coalesce(*[F.when(bad, why) for bad, why in till_line_faults()]))


def pos_sales_line(checked: DataFrame) -> DataFrame:
    """Till lines that pass every check, signed and converted to USD."""
    ok = checked.where(F.col("failure_reason").isNull())
    return ok.select(
        line_key("POS", "store_id", "transaction_id", "line_number").alias("sales_line_id"),
        "transaction_id", "line_number", "register_number", "store_id", "sales_date",
        hms_timestamp("sales_date", "trx_tm").alias("sales_ts"),
        "product_id", "customer_id", "promotion_code", F.lit("In-Store").alias("sales_channel"),
        decode("__typ", LINE_TYPES).alias("line_type"),
        F.coalesce(F.col("register_number") == TEST_REGISTER, F.lit(False)).alias("is_test_transaction"),
        signed("__qty", "__typ").cast(QUANTITY).alias("quantity_units"),
        "currency_code", "unit_price_local",
        signed("__gross", "__typ").cast(MONEY).alias("gross_sales_amount_local"),
        signed("__disc", "__typ").cast(MONEY).alias("discount_amount_local"),
        "fx_rate_to_usd",
        to_usd(signed("__gross", "__typ"), "fx_rate_to_usd").alias("gross_sales_amount_usd"),
        to_usd(signed("__disc", "__typ"), "fx_rate_to_usd").alias("discount_amount_usd"),
        F.col("_ingested_at").cast("timestamp").alias("_ingested_at"))


def quarantine_pos_sales_line(checked: DataFrame) -> DataFrame:
    """Rejected till lines with the first failing reason and their raw values."""
    return checked.where(F.col("failure_reason").isNotNull()).select(
        "failure_reason", "raw_str_nbr", "transaction_id", "line_number", "raw_trx_dt", "product_id", "raw_qty",
        "_source_file", "_row_number")


# --------------------------------------------------------------------------- web orders

_TEXT = "string"
ORDER_SCHEMA = (
    "struct<orderId:string, orderTs:string, fulfilmentStoreId:string, loyaltyId:string, currency:string, "
    "status:string, lines:array<struct<lineNo:string, sku:string, qty:string, unitPrice:string, "
    "lineTotal:string, discount:string, promoCode:string>>>")


def parsed_orders(ecom_raw: DataFrame) -> DataFrame:
    """Parseable order documents, one copy per order id (latest delivery wins).

    Numbers are parsed as their JSON text and cast to decimals afterwards, so no
    amount ever passes through a binary float.
    """
    docs = ecom_raw.select(F.from_json("value", ORDER_SCHEMA).alias("o"), "_ingested_at", "_row_number",
                           "_source_file")
    docs = docs.where(F.col("o.orderId").isNotNull())
    return keep_latest(docs.select("o.*", *AUDIT_COLUMNS), ["orderId"], *LATEST_DELIVERY)


def online_lines_unrated(orders: DataFrame) -> DataFrame:
    """Order lines in the till-line layout before the rate lookup."""
    lines = orders.select("*", F.explode("lines").alias("l"))
    ts = F.substring("orderTs", 1, 19)
    return lines.select(
        line_key("WEB", "orderId", F.col("l.lineNo")).alias("sales_line_id"),
        F.col("orderId").alias("transaction_id"),
        try_num("l.lineNo", "int").alias("line_number"),
        F.lit(None).cast(_TEXT).alias("register_number"),
        norm_id("fulfilmentStoreId").alias("store_id"),
        F.substring("orderTs", 1, 10).try_cast("date").alias("sales_date"),
        F.regexp_replace(ts, "T", " ").try_cast("timestamp_ntz").alias("sales_ts"),
        norm_id("l.sku").alias("product_id"),
        pseudonymise(F.col("loyaltyId")).alias("customer_id"),
        blank_to_null("l.promoCode").alias("promotion_code"),
        F.lit("Online").alias("sales_channel"),
        F.when(F.upper(F.trim("status")) == "CANCELLED", F.lit("Cancelled")).otherwise(F.lit("Sale"))
         .alias("line_type"),
        F.lit(False).alias("is_test_transaction"),
        try_num("l.qty", QUANTITY).alias("quantity_units"),
        F.upper(F.trim("currency")).alias("currency_code"),
        try_num("l.unitPrice", MONEY).alias("unit_price_local"),
        try_num("l.lineTotal", MONEY).alias("gross_sales_amount_local"),
        try_num("l.discount", MONEY).alias("discount_amount_local"),
        F.col("_ingested_at"))


def online_sales_line(ecom_raw: DataFrame, fx_daily: DataFrame) -> DataFrame:
    """Web order lines, typed, dated in local time and converted to USD.

    Lines whose date and currency have no rate are dropped (inner join).
    """
    lines = online_lines_unrated(parsed_orders(ecom_raw))
    fx = fx_daily.select(F.col("rate_date").alias("__rd"), F.col("from_currency").alias("__ccy"),
                         F.col("rate_to_usd").alias("fx_rate_to_usd"))
    j = lines.join(F.broadcast(fx), (F.col("sales_date") == F.col("__rd")) & (F.col("currency_code") == F.col("__ccy")),
                   "inner")
    return j.select(*[c for c in SALES_LINE_COLUMNS if c not in ("fx_rate_to_usd", "gross_sales_amount_usd",
                                                                  "discount_amount_usd", "_ingested_at")],
                    "fx_rate_to_usd",
                    to_usd("gross_sales_amount_local", "fx_rate_to_usd").alias("gross_sales_amount_usd"),
                    to_usd("discount_amount_local", "fx_rate_to_usd").alias("discount_amount_usd"),
                    F.col("_ingested_at").cast("timestamp").alias("_ingested_at"))


# --------------------------------------------------------------------------- stock

def stock_readings(inv_raw: DataFrame) -> DataFrame:
    """All dated stock readings, parsed, with where they came from; negatives clamped."""
    rows = inv_raw.select(strict_date("snap_dt", "yyyyMMdd").alias("snapshot_date"),
                          norm_id("str_nbr").alias("store_id"), norm_id("itm_id").alias("product_id"),
                          try_num("oh_qty", QUANTITY).alias("__oh"),
                          try_num("on_ord_qty", QUANTITY).alias("on_order_units"),
                          *AUDIT_COLUMNS)
    return rows.where(F.col("snapshot_date").isNotNull()).select(
        "snapshot_date", "store_id", "product_id",
        F.when(F.col("__oh").isNotNull(), F.greatest(F.lit(0).cast(QUANTITY), F.col("__oh")))
         .cast(QUANTITY).alias("on_hand_units"),
        "on_order_units",
        F.coalesce(F.col("__oh") < 0, F.lit(False)).alias("had_negative_stock"), *AUDIT_COLUMNS)


def inventory_daily(readings: DataFrame) -> DataFrame:
    """Closing stock per day, store and product: the latest reading of each."""
    return first_copies(readings, ["product_id", "store_id", "snapshot_date"],
                        [F.col(c).desc_nulls_last() for c in LATEST_DELIVERY]).drop(*AUDIT_COLUMNS)
