"""Data-quality rules, findings, accounting, contract and foreign-key checks.

Counts over one table are computed as one aggregate per table (many conditional
counts in a single pass) and turned into labelled rows with ``stack``; counts over
several tables are unioned, so each check table is one Spark job.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.contracts import CONTRACTS, GOLD_ORDER, columns_match
from tillroll.functions.columns import looks_like_card, norm_id, strict_date, try_num
from tillroll.plans import silver
from tillroll.plans.gold import ANONYMOUS, KEPT_LINE_TYPES, UNKNOWN
from tillroll.operators.dedup import suspected_copies
from tillroll.operators.temporal import overlapping_versions

TOLERANCE = 0.011


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def labelled(one_row: DataFrame, label: str = "rule", value: str = "violations") -> DataFrame:
    """Turn a one-row frame of bigint counts into (label, value) rows, in column order."""
    cols = one_row.columns
    parts = ", ".join(f"'{c}', `{c}`" for c in cols)
    return one_row.select(*[F.col(c).cast("bigint").alias(c) for c in cols]).select(
        F.expr(f"stack({len(cols)}, {parts})").alias(label, value))


def with_passed(df: DataFrame, value: str = "violations") -> DataFrame:
    return df.select("*", (F.col(value) == 0).alias("passed"))


def _scalar(df: DataFrame, name: str, expr: Column) -> DataFrame:
    return df.agg(expr.cast("bigint").alias(name))


def _side_by_side(*frames: DataFrame) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.crossJoin(f)
    return out


# ------------------------------------------------------------------ twelve rules

def quality_rules(layers) -> DataFrame:
    """Twelve rules over the built layers; each violation count must be 0."""
    fct = layers.fct_sales_line
    net, gross, disc = F.col("net_sales_amount_usd"), F.col("gross_sales_amount_usd"), F.col("discount_amount_usd")
    dd = layers.dim_date
    days = F.broadcast(dd.select(F.col("calendar_date").alias("__day")))
    fact_counts = fct.join(days, F.col("sales_date") == F.col("__day"), "left").agg(
        count_if(~F.col("line_type").isin(*KEPT_LINE_TYPES)).alias("excluded_lines"),
        count_if(((F.col("line_type") == "Sale") & (F.col("quantity_units") < 0))
                 | ((F.col("line_type") == "Return") & (F.col("quantity_units") > 0))).alias("sign_rules"),
        count_if(F.abs(net - (gross - disc)) > TOLERANCE).alias("net_check"),
        count_if(F.abs(F.col("gross_margin_usd") - (net - F.col("cost_of_goods_usd"))) > TOLERANCE).alias(
            "margin_check"),
        count_if(F.col("__day").isNull()).alias("date_in_calendar"))
    cal = dd.agg(F.abs(count_if(F.col("is_last_completed_fiscal_week")) - 7).alias("last_week_days"),
                 F.abs(count_if(F.col("is_fiscal_ytd")) - count_if(F.col("is_prior_fiscal_ytd"))).alias(
                     "ytd_length"))
    stock = _scalar(layers.fct_inventory_daily, "unknown_in_stock",
                    count_if((F.col("store_id") == UNKNOWN) | (F.col("product_id") == UNKNOWN)))
    versions = layers.store_history.groupBy("store_id").agg(count_if(F.col("is_current")).alias("n"))
    current = _scalar(versions, "current_store_version", count_if(F.col("n") != 1))
    fx = layers.fx_rate_daily.groupBy("from_currency").agg(
        (F.datediff(F.max("rate_date"), F.min("rate_date")) + 1 - F.count_distinct("rate_date")).alias("gap"))
    fx_gaps = _scalar(fx, "fx_every_day", F.coalesce(F.sum("gap"), F.lit(0)))
    prod = _scalar(layers.product, "product_unique", F.count(F.lit(1)) - F.count_distinct("product_id"))
    cards = _scalar(layers.dim_customer, "card_like_customer", count_if(looks_like_card(F.col("customer_id"))))
    wide = _side_by_side(fact_counts, cal, stock, current, fx_gaps, prod, cards)
    wide = wide.select("excluded_lines", "sign_rules", "net_check", "margin_check", "date_in_calendar",
                       "last_week_days", "ytd_length", "unknown_in_stock", "current_store_version", "fx_every_day",
                       "product_unique", "card_like_customer")
    return with_passed(labelled(wide))


# ------------------------------------------------------------------ findings

def utc_shifted(orders: DataFrame) -> DataFrame:
    """One row: orders, and those whose local date differs from their UTC date."""
    ts = F.col("orderTs")
    local = F.substring(ts, 1, 19).try_cast("timestamp_ntz")
    off = F.substring(ts, 20, 6)
    sign = F.when(F.substring(off, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = sign * (F.substring(off, 2, 2).try_cast("int") * 60 + F.substring(off, 5, 2).try_cast("int"))
    offset_minutes = F.when(off.rlike(r"^[+-][0-9]{2}:[0-9]{2}$"), minutes).when(off == "Z", F.lit(0))
    utc_date = F.to_date(F.timestamp_add("MINUTE", -offset_minutes, local))
    local_date = F.substring(ts, 1, 10).try_cast("date")
    return orders.agg(F.count(F.lit(1)).alias("orders"),
                      count_if(utc_date.isNotNull() & (utc_date != local_date)).alias("shifted_orders"))


def quality_findings(layers) -> DataFrame:
    """Fourteen counts of problems the cleaning found and handled."""
    raw = layers.raw["pos_tlog"]
    raw_rows = _scalar(raw, "raw_pos_rows", F.count(F.lit(1)))
    dedup = _scalar(layers.pos_checked, "__dedup_rows", F.count(F.lit(1)))
    quarantined = _scalar(layers.quarantine_pos_sales_line, "pos_quarantined", F.count(F.lit(1)))
    pos = layers.pos_sales_line.agg(count_if(F.col("line_type") == "Void").alias("void_lines"),
                                    count_if(F.col("register_number") == silver.TEST_REGISTER).alias("test_lines"))
    cancelled = _scalar(layers.online_sales_line, "cancelled_lines", count_if(F.col("line_type") == "Cancelled"))
    shifted = utc_shifted(silver.parsed_orders(layers.raw["ecom_orders"])).select("shifted_orders")
    before = _scalar(layers.raw["product_master"], "product_rows_before_dedup", F.count(F.lit(1)))
    after = _scalar(layers.product, "product_rows_after_dedup", F.count(F.lit(1)))
    unknown = _scalar(layers.fct_sales_line, "unknown_product_lines", count_if(F.col("product_id") == UNKNOWN))
    placeholders = _scalar(layers.dim_customer, "placeholder_customers", count_if(F.col("is_placeholder")))
    filled = _scalar(layers.fx_rate_daily, "fx_filled_days", count_if(F.col("is_carried_forward")))
    clamped = _scalar(layers.inventory_daily, "clamped_stock_rows", count_if(F.col("had_negative_stock")))
    versions = _scalar(layers.store_history, "store_versions", F.count(F.lit(1)))
    wide = _side_by_side(raw_rows, dedup, quarantined, pos, cancelled, shifted, before, after, unknown,
                         placeholders, filled, clamped, versions)
    wide = wide.select("raw_pos_rows", (F.col("raw_pos_rows") - F.col("__dedup_rows")).alias("pos_duplicates_removed"),
                       "pos_quarantined", "void_lines", "test_lines", "cancelled_lines",
                       F.col("shifted_orders").alias("utc_shifted_orders"), "product_rows_before_dedup",
                       "product_rows_after_dedup", "unknown_product_lines", "placeholder_customers",
                       "fx_filled_days", "clamped_stock_rows", "store_versions")
    return labelled(wide, "finding", "rows")


# ------------------------------------------------------------------ foreign keys

FOREIGN_KEYS = [
    ("fct_sales_line", "sales_date", "dim_date", "calendar_date"),
    ("fct_sales_line", "store_id", "dim_store", "store_id"),
    ("fct_sales_line", "product_id", "dim_product", "product_id"),
    ("fct_sales_line", "customer_id", "dim_customer", "customer_id"),
    ("fct_sales_line", "promotion_id", "dim_promotion", "promotion_id"),
    ("fct_inventory_daily", "snapshot_date", "dim_date", "calendar_date"),
    ("fct_inventory_daily", "store_id", "dim_store", "store_id"),
    ("fct_inventory_daily", "product_id", "dim_product", "product_id"),
]


def foreign_key_check(star) -> DataFrame:
    """Fact rows whose key has no dimension row, per foreign key.

    Each fact is read once: the values of all its keys are counted together, and only the
    distinct ones are looked up, so that a value on most rows weighs no more than others.
    """
    counted, known = [], []
    for fact in dict.fromkeys(key[0] for key in FOREIGN_KEYS):
        keys = [(column, dim_name, dim_column) for f, column, dim_name, dim_column in FOREIGN_KEYS if f == fact]
        values = F.array(*[F.struct(F.lit(c).alias("fact_column"), F.col(c).cast("string").alias("value")) for c, _, _ in keys])
        used = getattr(star, fact).select(F.inline(values)).groupBy("fact_column", "value").agg(F.count("*").alias("rows"))
        counted.append(used.select(F.lit(fact).alias("fact_table"), "*"))
        known += [getattr(star, dim_name).select(F.lit(fact).alias("fact_table"), F.lit(c).alias("fact_column"),
                                                 F.col(dim_column).cast("string").alias("value")) for c, dim_name, dim_column in keys]
    names = ["fact_table", "fact_column"]
    missing = reduce(DataFrame.unionByName, counted).join(reduce(DataFrame.unionByName, known), [*names, "value"], "left_anti")
    orphans = missing.groupBy(*names).agg(F.sum("rows").alias("orphans"))
    checked = star.dim_date.sparkSession.createDataFrame([(f, c, d) for f, c, d, _ in FOREIGN_KEYS],
                                                         "fact_table string, fact_column string, dim_table string")
    return checked.join(orphans, names, "left").select(*names, "dim_table", F.coalesce("orphans", F.lit(0).cast("bigint")).alias("orphans"))


def assert_no_orphans(fk: DataFrame) -> None:
    """Raise when any foreign key has orphans (collects the eight count rows)."""
    bad = [r for r in fk.collect() if r["orphans"]]
    if bad:
        raise RuntimeError("foreign key violations: " + ", ".join(
            f"{r['fact_table']}.{r['fact_column']}={r['orphans']}" for r in bad))


# ------------------------------------------------------------------ contracts

def contract_violations(star) -> DataFrame:
    """Per gold table: columns differing from the contract, NULLs in required columns, duplicate keys."""
    parts = []
    for name in GOLD_ORDER:
        contract = CONTRACTS[name]
        df = getattr(star, name)
        mismatch = 0 if columns_match(df, contract) else 1
        present = [c for c in contract.required if c in df.columns]
        nulls = count_if(F.greatest(*[F.col(c).isNull() for c in present])) if len(present) > 1 else (
            count_if(F.col(present[0]).isNull()) if present else F.lit(0))
        keys = [k for k in contract.keys if k in df.columns]
        agg = df.agg(nulls.cast("bigint").alias("null_required"),
                     (F.count(F.lit(1)) - F.count_distinct(F.struct(*keys))).cast("bigint").alias("duplicate_keys"))
        rows = agg.select(F.lit(mismatch).cast("bigint").alias("columns_match"), "null_required", "duplicate_keys")
        parts.append(labelled(rows, "check", "violations").select(F.lit(name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return with_passed(out)


PII_COLUMNS = ["email", "card_number", "date_of_birth", "dob", "card_nbr", "lyl_card_nbr"]


def no_pii_in_gold(star) -> DataFrame:
    """Per gold table: personal-data columns present and card-shaped customer ids."""
    parts = []
    for name in GOLD_ORDER:
        df = getattr(star, name)
        pii = sum(1 for c in df.columns if c.lower() in PII_COLUMNS)
        if "customer_id" in df.columns:
            cards = df.agg(count_if(looks_like_card(F.col("customer_id"))).alias("card_values"))
        else:
            cards = df.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("card_values"))
        parts.append(cards.select(F.lit(name).alias("table_name"), F.lit(pii).cast("bigint").alias("pii_columns"),
                                  F.col("card_values").cast("bigint").alias("card_values")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("*", ((F.col("pii_columns") == 0) & (F.col("card_values") == 0)).alias("passed"))


# ------------------------------------------------------------------ accounting

def pos_row_accounting(layers) -> DataFrame:
    raw = layers.raw["pos_tlog"]
    counts = _side_by_side(
        _scalar(raw, "raw_rows", F.count(F.lit(1))),
        _scalar(layers.pos_sales_line, "clean_rows", F.count(F.lit(1))),
        _scalar(layers.quarantine_pos_sales_line, "quarantined_rows", F.count(F.lit(1))),
        _scalar(layers.pos_checked, "__kept", F.count(F.lit(1))))
    return counts.select("raw_rows", "clean_rows", "quarantined_rows",
                         (F.col("raw_rows") - F.col("__kept")).alias("duplicate_rows"),
                         (F.col("raw_rows") == F.col("clean_rows") + F.col("quarantined_rows")
                          + F.col("raw_rows") - F.col("__kept")).alias("balanced"))


def online_line_accounting(layers) -> DataFrame:
    orders = silver.parsed_orders(layers.raw["ecom_orders"])
    json_lines = _scalar(orders, "json_lines", F.coalesce(F.sum(F.size(F.coalesce("lines", F.array()))), F.lit(0)))
    clean = _scalar(layers.online_sales_line, "clean_lines", F.count(F.lit(1)))
    same = layers.online_sales_line.schema.simpleString() == layers.pos_sales_line.schema.simpleString()
    return json_lines.crossJoin(clean).select(
        "json_lines", "clean_lines", (F.col("json_lines") - F.col("clean_lines")).alias("dropped_no_rate"),
        F.lit(same).alias("same_schema"))


def utc_shifted_orders(layers) -> DataFrame:
    return utc_shifted(silver.parsed_orders(layers.raw["ecom_orders"]))


# ------------------------------------------------------------------ step checks

def step_checks(layers) -> DataFrame:
    """Checks after each cleaning step, each a violation count."""
    cal = layers.fiscal_calendar
    dup_days = _scalar(cal, "duplicate_calendar_days", F.count(F.lit(1)) - F.count_distinct("calendar_date"))
    starts = cal.groupBy("fiscal_year").agg(F.min("calendar_date").alias("d"))
    not_sunday = _scalar(starts, "years_not_starting_sunday", count_if(F.dayofweek("d") != 1))
    undecoded_store = _scalar(layers.store_history, "undecoded_store_codes",
                              count_if(F.col("store_format").isNull() | F.col("region").isNull()))
    undecoded_product = _scalar(layers.product, "undecoded_product_codes",
                                count_if(F.col("department").isNull() | F.col("product_status").isNull()))
    overlaps = _scalar(overlapping_versions(layers.product_cost, "product_id",
                                            tie_order=[F.col("valid_to"), F.col("unit_cost_usd")]),
                       "overlapping_cost_periods", F.count(F.lit(1)))
    general = layers.loyalty_member.select("customer_id")
    restricted = layers.loyalty_member_restricted.select("customer_id")
    lost = _scalar(general.join(restricted, "customer_id", "left_anti").unionByName(
        restricted.join(general, "customer_id", "left_anti")), "members_lost_in_split", F.count(F.lit(1)))
    positive_returns = _scalar(layers.pos_sales_line, "positive_returns",
                               count_if((F.col("line_type") == "Return") & (F.col("quantity_units") > 0)))
    negative_left = _scalar(layers.inventory_daily, "negative_stock_left", count_if(F.col("on_hand_units") < 0))
    disc = layers.fct_inventory_daily.where("is_out_of_stock").join(
        layers.dim_product.where(F.col("product_status") == "Discontinued").select("product_id"), "product_id")
    discontinued = _scalar(disc, "discontinued_out_of_stock", F.count(F.lit(1)))
    wide = _side_by_side(dup_days, not_sunday, undecoded_store, undecoded_product, overlaps, lost,
                         positive_returns, negative_left, discontinued)
    return with_passed(labelled(wide, "check", "violations"))


# ------------------------------------------------------------------ raw profile

def raw_pos_profile(pos_raw: DataFrame) -> DataFrame:
    """Labelled counts of the planted problems of the raw till feed."""
    t = {c: F.trim(c) for c in ["str_nbr", "reg_nbr", "trx_id", "ln_nbr", "trx_dt", "trx_typ", "itm_id", "qty",
                               "crncy_cd"]}
    qty = t["qty"].try_cast("double")
    # Rows are compared only where their keys may repeat: no task holds the keys of all rows.
    keys = ["str_nbr", "reg_nbr", "trx_id", "ln_nbr", "trx_dt"]
    suspects, _ = suspected_copies(pos_raw, [t[c] for c in keys], *keys)
    duplicates = suspects.agg((F.count(F.lit(1)) - F.count_distinct(F.struct(*[t[c] for c in keys]))).alias("duplicate_rows"))
    counts = pos_raw.agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(t["str_nbr"].startswith("0")).alias("zero_padded_store"),
        count_if(strict_date("trx_dt", "yyyyMMdd").isNull()).alias("bad_dates"),
        count_if(t["trx_typ"] == "R").alias("returns"),
        count_if(t["trx_typ"] == "V").alias("voids"),
        count_if(t["reg_nbr"] == silver.TEST_REGISTER).alias("test_lines"),
        count_if(F.coalesce(t["itm_id"], F.lit("")) == "").alias("blank_item"),
        count_if(F.abs(qty) > silver.MAX_PLAUSIBLE_QUANTITY).alias("big_quantity"),
        count_if(t["crncy_cd"] != F.upper(t["crncy_cd"])).alias("lower_case_currency"))
    wide = counts.crossJoin(duplicates).select("rows", "duplicate_rows", *counts.columns[1:])
    return labelled(wide, "measure", "rows")


def id_fix_before_after(pos_raw: DataFrame) -> DataFrame:
    """Distinct raw (store, item) texts next to their normalised forms."""
    pairs = pos_raw.select(F.col("str_nbr").alias("raw_str_nbr"), F.col("itm_id").alias("raw_itm_id")).distinct()
    store, item = norm_id("raw_str_nbr"), norm_id("raw_itm_id")
    return pairs.select("raw_str_nbr", "raw_itm_id", store.alias("clean_store_id"), item.alias("clean_product_id"),
                        (F.coalesce(~store.eqNullSafe(F.col("raw_str_nbr")) | store.isNull(), F.lit(True))
                         | F.coalesce(~item.eqNullSafe(F.col("raw_itm_id")) | item.isNull(), F.lit(True)))
                        .alias("changed"))


def overlapping_cost_periods(cost_raw: DataFrame) -> DataFrame:
    """Products with two costs on one start date, which would fan out the cost lookup."""
    versions = silver.cost_versions(cost_raw)
    per_day = versions.groupBy("product_id", "valid_from").agg(F.count(F.lit(1)).alias("n"))
    clashes = per_day.where(F.col("n") > 1).groupBy("product_id").agg(F.min("valid_from").alias("first_clash"))
    counts = versions.groupBy("product_id").agg(F.count(F.lit(1)).alias("versions"))
    return clashes.join(counts, "product_id").select("product_id", "versions", "first_clash")


# ------------------------------------------------------------------ reconciliation

def raw_to_gold_reconciliation(layers, tolerance: float = 0.05) -> DataFrame:
    """Net sales recomputed from raw feeds by a second route, compared with the fact.

    Till lines: one per copy group (by minimum file position), Sale or Return, not
    test, passing every check; each contributes round((ext - disc) x rate, 2),
    negative for returns.  Web lines: one copy per order, not cancelled, with a
    rate; round(total x rate, 2) - round(discount x rate, 2).
    """
    raw = layers.raw["pos_tlog"]
    fx = F.broadcast(layers.fx_rate_daily.select(F.col("rate_date").alias("__d"),
                                                 F.col("from_currency").alias("__c"), "rate_to_usd"))
    first = raw.groupBy(*silver.POS_NATURAL_KEY).agg(
        F.min(F.struct("_source_file", "_row_number")).alias("__first"))
    firsts = first.select(F.col("__first._source_file").alias("_source_file"),
                          F.col("__first._row_number").alias("_row_number"))
    kept = raw.join(firsts, ["_source_file", "_row_number"], "left_semi")
    d = strict_date("trx_dt", "yyyyMMdd")
    qty = try_num("qty", "decimal(12,3)")
    typ = F.trim("trx_typ")
    ok = (norm_id("str_nbr").isNotNull() & d.isNotNull() & typ.isin("S", "R") & norm_id("itm_id").isNotNull()
          & qty.isNotNull() & (F.abs(qty) <= silver.MAX_PLAUSIBLE_QUANTITY)
          & ~F.coalesce(F.trim("reg_nbr") == silver.TEST_REGISTER, F.lit(False)))
    pos = (kept.where(ok).select(d.alias("__day"), F.upper(F.trim("crncy_cd")).alias("__ccy"),
                                 F.when(typ == "R", -1).otherwise(1).alias("__sign"),
                                 (try_num("ext_amt", "decimal(18,2)") - try_num("disc_amt", "decimal(18,2)")).alias("__n"))
           .join(fx, (F.col("__day") == F.col("__d")) & (F.col("__ccy") == F.col("__c")))
           .agg(F.sum(F.round(F.col("__n") * F.col("rate_to_usd"), 2) * F.col("__sign")).alias("pos_net")))
    orders = silver.parsed_orders(layers.raw["ecom_orders"]).where(~F.upper(F.trim("status")).eqNullSafe("CANCELLED"))
    web = (orders.select(F.substring("orderTs", 1, 10).try_cast("date").alias("__day"),
                         F.upper(F.trim("currency")).alias("__ccy"), F.explode("lines").alias("l"))
           .join(fx, (F.col("__day") == F.col("__d")) & (F.col("__ccy") == F.col("__c")))
           .agg(F.sum(F.round(try_num("l.lineTotal", "decimal(18,2)") * F.col("rate_to_usd"), 2)
                      - F.round(try_num("l.discount", "decimal(18,2)") * F.col("rate_to_usd"), 2)).alias("web_net")))
    gold = layers.fct_sales_line.agg(F.sum("net_sales_amount_usd").alias("gold_net"))
    raw_net = (F.coalesce("pos_net", F.lit(0)) + F.coalesce("web_net", F.lit(0))).cast("decimal(38,2)")
    out = pos.crossJoin(web).crossJoin(gold).select(raw_net.alias("raw_net"),
                                                    F.col("gold_net").cast("decimal(38,2)").alias("gold_net"))
    diff = (F.col("gold_net") - F.col("raw_net")).cast("decimal(38,2)")
    return out.select("raw_net", "gold_net", diff.alias("difference"),
                      (F.abs(diff) <= F.lit(tolerance)).alias("passed"))


# ------------------------------------------------------------------ health checks

def health_checks(layers, as_of: date) -> DataFrame:
    """Six freshness and quality checks with observed value, limits and pass flag."""
    yesterday = F.lit(str(as_of - timedelta(days=1))).cast("date")
    fct, stock = layers.fct_sales_line, layers.fct_inventory_daily
    week = F.broadcast(layers.dim_date.where("is_last_completed_fiscal_week").select(F.col("calendar_date").alias("__day")))
    sales = fct.join(week, F.col("sales_date") == F.col("__day"), "left").agg(
                    count_if(F.col("__day").isNotNull()).cast("double").alias("last_week_lines"),
                    F.datediff(yesterday, F.max("sales_date")).cast("double").alias("sales_freshness_days"),
                    F.count(F.lit(1)).alias("__lines"),
                    count_if(F.col("product_id") == UNKNOWN).alias("__unk_p"),
                    count_if(F.col("store_id") == UNKNOWN).alias("__unk_s"))
    stock_f = stock.agg(F.datediff(yesterday, F.max("snapshot_date")).cast("double").alias("stock_freshness_days"))
    q = _scalar(layers.quarantine_pos_sales_line, "__q", F.count(F.lit(1)))
    clean = _scalar(layers.pos_sales_line, "__clean", F.count(F.lit(1)))
    wide = _side_by_side(sales, stock_f, q, clean).select(
        "sales_freshness_days", "stock_freshness_days", "last_week_lines",
        (F.lit(100.0) * F.col("__q") / F.nullif(F.col("__q") + F.col("__clean"), F.lit(0))).alias("quarantine_pct"),
        (F.lit(100.0) * F.col("__unk_p") / F.nullif(F.col("__lines"), F.lit(0))).alias("unknown_product_pct"),
        (F.lit(100.0) * F.col("__unk_s") / F.nullif(F.col("__lines"), F.lit(0))).alias("unknown_store_pct"))
    limits = {"sales_freshness_days": (None, 1.0), "stock_freshness_days": (None, 1.0),
              "last_week_lines": (1.0, None), "quarantine_pct": (None, 1.0),
              "unknown_product_pct": (None, 0.5), "unknown_store_pct": (None, 0.5)}
    parts = ", ".join(f"'{c}', cast(`{c}` as double)" for c in limits)
    rows = wide.select(F.expr(f"stack({len(limits)}, {parts})").alias("check_name", "observed"))
    lo = F.lit(None).cast("double")
    rule_min, rule_max = lo, lo
    for name, (mn, mx) in limits.items():
        if mn is not None:
            rule_min = F.when(F.col("check_name") == name, F.lit(mn)).otherwise(rule_min)
        if mx is not None:
            rule_max = F.when(F.col("check_name") == name, F.lit(mx)).otherwise(rule_max)
    rows = rows.select("check_name", "observed", rule_min.alias("rule_min"), rule_max.alias("rule_max"))
    passed = (F.col("observed").isNotNull()
              & (F.col("rule_min").isNull() | (F.col("observed") >= F.col("rule_min")))
              & (F.col("rule_max").isNull() | (F.col("observed") <= F.col("rule_max"))))
    return rows.select("*", F.coalesce(passed, F.lit(False)).alias("passed"))


def latest_run(history: DataFrame, by: str = "environment", order: str = "checked_at") -> DataFrame:
    """Rows of the most recent run per ``by`` (dense rank over the run time)."""
    w = Window.partitionBy(by).orderBy(F.col(order).desc())
    return history.withColumn("__r", F.dense_rank().over(w)).where("__r = 1").drop("__r")


def record_checks(checks: DataFrame, history_path: str, run_id: str, environment: str,
                  raise_on_failure: bool = True) -> DataFrame:
    """Append check results to the history with run id, environment and time; then fail on a breach.

    The rows are materialised once, appended, and the failures (at most one row per
    check) are collected to decide whether to raise.
    """
    from datetime import datetime, timezone

    from tillroll.sources.tables import append_table, materialise

    stamp = datetime.now(timezone.utc).replace(tzinfo=None)
    rows = materialise(checks.select(F.lit(run_id).alias("run_id"), F.lit(environment).alias("environment"),
                                     F.lit(stamp).alias("checked_at"), *checks.columns))
    append_table(rows, history_path)
    if raise_on_failure:
        failed = [r["check_name"] for r in rows.where(~F.col("passed")).select("check_name").collect()]
        if failed:
            raise RuntimeError(f"health checks failed: {', '.join(failed)}")
    return rows
