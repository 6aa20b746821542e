"""Reports, checks and access rules over a made-up star of a few rows, with expected results written out."""

from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tillroll.plans import governance, metrics, quality, reports
from tillroll.plans.star import Layers
from tillroll.sources import landing

SALES = [
    # day, store, region, product, customer, promotion, channel, type, receipt, units, gross, discount, cost
    ("2026-09-21", "1", "Atlantic", "10", "gold", "NO_PROMO", "Store", "Sale", "T1", 2, 10, 0, 6),
    ("2026-09-21", "1", "Atlantic", "20", "gold", "P1", "Store", "Sale", "T1", 3, 8, 2, 4),
    ("2026-09-25", "1", "Atlantic", "20", "ANONYMOUS", "NO_PROMO", "Store", "Return", "T2", -1, -2, 0, -1),
    ("2026-09-26", "2", "Pacific", "30", "silver", "NO_PROMO", "Online", "Sale", "W1", 4, 12, 0, 6),
    ("2026-08-10", "999", "Atlantic", "30", "ANONYMOUS", "P1", "Store", "Sale", "T3", 1, 5, 0, 4),
    ("2026-03-03", "999", "Atlantic", "10", "gold", "NO_PROMO", "Store", "Sale", "T4", 2, 8, 0, 5),
    ("2025-09-15", "1", "Atlantic", "10", "ANONYMOUS", "NO_PROMO", "Store", "Sale", "T5", 1, 20, 0, 10),
]
STOCK = [
    # day, store, product, units, value, empty shelf
    ("2026-09-25", "1", "20", 5, 10, False), ("2026-09-26", "1", "20", 7, 14, False),
    ("2026-09-24", "1", "30", 4, 8, False), ("2026-09-25", "1", "30", 0, 0, True),
]


def facts(spark, sales=SALES, stock=STOCK):
    columns = "day string, store_id string, region string, product_id string, customer_id string, promotion_id string, " \
        "sales_channel string, line_type string, transaction_id string, quantity_units int, gross int, discount int, cost int"
    money = lambda expr: F.expr(f"cast({expr} as decimal(18,2))")
    lines = spark.createDataFrame(sales, columns).select(
        F.concat_ws("-", "transaction_id", "product_id").alias("sales_line_id"), F.to_date("day").alias("sales_date"), "*",
        money("gross").alias("gross_sales_amount_usd"), money("discount").alias("discount_amount_usd"),
        money("gross - discount").alias("net_sales_amount_usd"), money("cost").alias("cost_of_goods_usd"),
        money("gross - discount - cost").alias("gross_margin_usd"), F.expr("promotion_id <> 'NO_PROMO'").alias("is_promo_sale"),
        F.expr("customer_id <> 'ANONYMOUS'").alias("is_loyalty_sale"))
    shelves = spark.createDataFrame(stock, "day string, store_id string, product_id string, on_hand_units int, value int, is_out_of_stock boolean")
    shelves = shelves.select(F.to_date("day").alias("snapshot_date"), "*", money("value").alias("on_hand_value_usd"))
    return lines.drop("day", "gross", "discount", "cost"), shelves.drop("day", "value")


@pytest.fixture(scope="module")
def star(spark, data_root):
    sales, stock = facts(spark)
    stores = [("1", "Harbour", "Atlantic", 2019, date(2019, 5, 1)), ("2", "Web Depot", "Pacific", 2025, date(2025, 3, 9)),
              ("999", "Old Town", "Atlantic", 2025, date(2025, 6, 1)), ("UNKNOWN", "Unknown", "Unknown", 2025, None)]
    products = [("10", "Spring WATER 1l", "Beverages", "Water", "Still"), ("20", "Apples", "Produce", "Fruit", "Apples"),
                ("30", "Crisps", "Grocery", "Snacks", "Crisps")]
    return SimpleNamespace(
        spark=spark, fct_sales_line=sales, fct_inventory_daily=stock, dim_date=Layers(spark, f"{data_root}/sf0.001").dim_date,
        dim_store=spark.createDataFrame(stores, "store_id string, store_name string, region string, open_fiscal_year int, open_date date").selectExpr(
            "*", "'Supermarket' AS store_format", "'US' AS country", "open_fiscal_year < 2025 AS is_comparable_store_current_fy"),
        dim_product=spark.createDataFrame(products, "product_id string, product_name string, department string, category string, subcategory string")
        .selectExpr("*", "'Made Up' AS brand", "false AS is_private_label"),
        dim_customer=spark.createDataFrame([("gold", "Gold"), ("silver", "Silver"), ("ANONYMOUS", None)], "customer_id string, loyalty_tier string"),
        dim_promotion=spark.createDataFrame([("P1", "Autumn", "Two for one"), ("NO_PROMO", None, None)],
                                            "promotion_id string, promotion_name string, promotion_mechanic string"))


def plain(rows):
    """Rows as sorted tuples, amounts as floats rounded to four digits."""
    number = lambda v: round(float(v), 4) if isinstance(v, (Decimal, float)) else v
    return sorted((tuple(number(v) for v in r) for r in rows.collect()), key=str)


REPORTS = {
    "region_net_sales_last_week": [("Atlantic", 14.0)],
    "total_net_sales_last_week": [(date(2026, 9, 20), date(2026, 9, 26), 26.0)],
    "net_sales_ytd_vs_prior": [(39.0, 20.0, 0.95)],
    "department_return_rate_last4w": [("Produce", 2.0, 6.0, 0.3333)],
    "subcategory_margin_ytd": [("Crisps", 17.0, 7.0, 0.4118)],
    "category_promo_share_quarter": [("Fruit", 4.0, 6.0, 1.5), ("Snacks", 17.0, 5.0, 0.2941), ("Water", 10.0, 0.0, 0.0)],
    "online_share_by_region_ytd": [("Atlantic", 27.0, 0.0, 0.0), ("Pacific", 12.0, 12.0, 1.0)],
    "tier_basket_ytd": [("Gold", 24.0, 2, 12.0), ("Silver", 12.0, 1, 12.0)],
    "product_search_by_region": [("Atlantic", "Spring WATER 1l", 10.0, 2)],
    "store_weekly_sales": [(28, date(2026, 8, 9), 5.0, 1.0, 1), (5, date(2026, 3, 1), 8.0, 3.0, 1)],
    "stores_opened_in_year": [("2", "Web Depot", "Supermarket", "Pacific", date(2025, 3, 9)),
                              ("999", "Old Town", "Supermarket", "Atlantic", date(2025, 6, 1))],
    "semi_additive_vs_naive": [("Grocery", 0, 4), ("Produce", 7, 12)],
    "approx_transactions_by_region_week": [("Atlantic", 2025, 33, 1, 0), ("Atlantic", 2026, 28, 1, 0), ("Atlantic", 2026, 34, 1, 1),
                                           ("Atlantic", 2026, 5, 1, 1), ("Pacific", 2026, 34, 1, 1)],
}


@pytest.mark.parametrize("name", REPORTS)
def test_report(star, name):
    assert plain(getattr(reports, name)(star)) == REPORTS[name]


def test_requests_understand_synonyms(star):
    star = SimpleNamespace(**vars(star), during=lambda *flags: star)
    asked = {"view": "sales", "fields": ["Market"], "measures": {"takings": "revenue", "baskets": "Baskets"},
             "filters": [("last week", "=", True)], "order_by": ["Market"]}
    result = reports.metric_request(star, asked)
    assert result.columns == ["Market", "takings", "baskets"]
    assert plain(result) == [("Atlantic", 14.0, 1), ("Pacific", 12.0, 1)]
    assert plain(reports.metric_request(star, {"view": "stock", "measures": ["SOH"]})) == [(7,)]


def test_a_synonym_stands_for_one_thing():
    for view in (metrics.SALES_SYNONYMS, metrics.STOCK_SYNONYMS):
        names = [other.lower() for others in view.values() for other in others.split(", ")]
        assert len(names) == len(set(names))
        assert all(metrics.meant_by(own, view) == own for own in view)


def test_foreign_keys_without_a_dimension_row(star):
    sales, stock = facts(star.spark, [*SALES, ("2026-09-21", "1", "Atlantic", "77", "nobody", "P9", "Store", "Sale", "T9", 1, 1, 0, 1)] * 2,
                         [*STOCK, ("1999-01-01", "5", "20", 1, 1, False)])
    found = quality.foreign_key_check(SimpleNamespace(**vars(star) | {"fct_sales_line": sales, "fct_inventory_daily": stock}))
    assert {(r.fact_table, r.fact_column): r.orphans for r in found.collect() if r.orphans} == {
        ("fct_sales_line", "product_id"): 2, ("fct_sales_line", "customer_id"): 2, ("fct_sales_line", "promotion_id"): 2,
        ("fct_inventory_daily", "snapshot_date"): 1, ("fct_inventory_daily", "store_id"): 1}
    with pytest.raises(RuntimeError, match="product_id=2"):
        quality.assert_no_orphans(found)


def test_quality_rules_count_each_break(star):
    table, sales = star.spark.createDataFrame, star.fct_sales_line
    cleaned = {"store_history": table([("1", True), ("2", True)], "store_id string, is_current boolean"),
               "fx_rate_daily": table([("CAD", date(2026, 1, d)) for d in (1, 2, 3)], "from_currency string, rate_date date"),
               "product": star.dim_product}
    good = quality.quality_rules(SimpleNamespace(**vars(star) | cleaned))
    assert good.count() == 12 and good.where("NOT passed").count() == 0
    bad = {"fct_sales_line": sales.unionByName(sales.where("transaction_id = 'W1'").withColumns({
               "line_type": F.lit("Void"), "sales_date": F.lit("1999-01-01").cast("date"), "gross_margin_usd": F.lit(0).cast("decimal(18,2)")}))
           .unionByName(sales.where("transaction_id = 'T2'").withColumns({"quantity_units": F.lit(1), "discount_amount_usd": F.lit(9).cast("decimal(18,2)")})),
           "fct_inventory_daily": star.fct_inventory_daily.withColumn("store_id", F.lit("UNKNOWN")),
           "store_history": cleaned["store_history"].unionByName(table([("1", True), ("3", False)], "store_id string, is_current boolean")),
           "fx_rate_daily": cleaned["fx_rate_daily"].where("day(rate_date) <> 2"),
           "product": star.dim_product.union(star.dim_product.limit(1)),
           "dim_customer": table([("6000000049",), ("gold",)], "customer_id string")}
    found = quality.quality_rules(SimpleNamespace(**vars(star) | bad))
    assert {r.rule: r.violations for r in found.collect()} == {
        "excluded_lines": 1, "sign_rules": 1, "net_check": 1, "margin_check": 1, "date_in_calendar": 1, "last_week_days": 0, "ytd_length": 0,
        "unknown_in_stock": 4, "current_store_version": 2, "fx_every_day": 1, "product_unique": 1, "card_like_customer": 1}


def test_health_checks_and_their_history(star, tmp_path):
    lines = star.spark.range(200).select("id")
    star = SimpleNamespace(**vars(star), pos_sales_line=lines.where("id < 190"), quarantine_pos_sales_line=lines.where("id >= 190"))
    checks = quality.health_checks(star, date(2026, 9, 27))
    assert {r.check_name: (r.observed, r.passed) for r in checks.collect()} == {
        "sales_freshness_days": (0.0, True), "stock_freshness_days": (0.0, True), "last_week_lines": (4.0, True), "quarantine_pct": (5.0, False),
        "unknown_product_pct": (0.0, True), "unknown_store_pct": (0.0, True)}
    history = f"{tmp_path}/history"
    quality.record_checks(checks.where("passed"), history, "first", "prod")
    with pytest.raises(RuntimeError, match="quarantine_pct"):
        quality.record_checks(checks, history, "second", "prod")
    quality.record_checks(checks, history, "third", "dev", raise_on_failure=False)
    recorded = star.spark.read.parquet(history)
    assert recorded.count() == 5 + 6 + 6
    assert {(r.environment, r.run_id) for r in quality.latest_run(recorded).collect()} == {("prod", "second"), ("dev", "third")}


def test_readers_see_their_regions_and_no_personal_data(star):
    regions = lambda *groups: {r.region for r in governance.row_filter(star.fct_sales_line, groups).select("region").collect()}
    assert regions() == set() and regions("region_atlantic") == {"Atlantic"} and regions("all_regions") == {"Atlantic", "Pacific"}
    # A made-up member.
    member = star.spark.createDataFrame([("c1", "a@example.org", None, date(1990, 2, 3))], "customer_id string, email string, card string, born date")
    hidden = governance.mask_columns(member, ["email", "card", "born"], ["region_atlantic"])
    assert tuple(hidden.first()) == ("c1", "***", "***", "***")
    assert tuple(governance.mask_columns(member, ["email", "card", "born"], ["crm_admins"]).first()) == ("c1", "a@example.org", None, "1990-02-03")
    view = governance.business_view(star.fct_sales_line.withColumn("_ingested_at", F.current_timestamp()), "fct_sales_line")
    assert "sales_line_id" in view.columns and not {"region", "_ingested_at"} & set(view.columns)


def test_profiles_of_raw_till_rows(spark):
    """Made-up till rows with the faults that the profile counts."""
    columns = ["str_nbr", "reg_nbr", "trx_id", "ln_nbr", "trx_dt", "trx_tm", "trx_typ", "itm_id", "qty", "crncy_cd"]
    rows = [("00012", "01", "1", "1", "20260301", "900", "S", "0005", "1", "USD"), (" 00012", "01", "1", "1", "20260301", "900", "S", "5", "1", "usd"),
            ("12", "99", "2", "1", "20260230", "900", "R", " ", "-2", "USD"), ("12", "01", "3", "1", "20260301", "900", "V", "5", "5000", "USD")]
    till = spark.createDataFrame([(*r, "pos/a.csv", 4 - i, datetime(2026, 3, 2)) for i, r in enumerate(rows)],
                                 [*columns, "_source_file", "_row_number", "_ingested_at"])
    assert {r.measure: r.rows for r in quality.raw_pos_profile(till).collect()} == {
        "rows": 4, "duplicate_rows": 1, "zero_padded_store": 2, "bad_dates": 1, "returns": 1, "voids": 1, "test_lines": 1, "blank_item": 1,
        "big_quantity": 1, "lower_case_currency": 1}
    assert plain(quality.id_fix_before_after(till)) == sorted([
        ("00012", "0005", "12", "5", True), (" 00012", "5", "12", "5", True), ("12", " ", "12", None, True), ("12", "5", "12", "5", False)], key=str)
    assert [(r._row_number, r.trx_id) for r in landing.preview(till, 2, ["trx_id"]).collect()] == [(1, "3"), (2, "2")]


def test_costs_that_start_on_one_day(spark):
    rows = [("0007", "20260101", "1.5", 1), ("7", "20260101", "1.6", 2), ("7", "20260201", "1.7", 3), ("8", "20260101", "2", 4), ("8", "20260101", "2", 5)]
    costs = spark.createDataFrame([(*r, datetime(2026, 3, 2)) for r in rows], "matnr string, cost_eff_dt string, std_cost string, _row_number int, _ingested_at timestamp")
    assert plain(quality.overlapping_cost_periods(costs)) == [("7", 3, date(2026, 1, 1))]
