"""Named jobs over a folder of landed feed tables.

Each function takes a ``SparkSession`` and the folder holding the landed tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame.  The
silver and gold tables are planned from the landed tables inside the same plan,
so every job reads the raw data and its work grows with it.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import DEFAULT_AS_OF
from tillroll.plans import expectations, exports, finance, governance, loads, merchandising, quality, reports, runs, trace
from tillroll.session import new_run_dir, shared_dir
from tillroll.sources import landing
from tillroll.plans.star import Layers, StoredStar


def layers(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> Layers:
    return Layers(spark, raw_dir, as_of)


# ------------------------------------------------------------------ silver tables

def fiscal_calendar(spark: SparkSession, raw_dir: str) -> DataFrame:
    """4-5-4 fiscal calendar for FY2023-FY2027; fails if a till date falls outside it."""
    return layers(spark, raw_dir).fiscal_calendar


def calendar_from_finance_feed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fiscal calendar as the finance department sends it; fails if a kept label or any date can't be read."""
    return finance.delivered_calendar(layers(spark, raw_dir).raw["finance_calendar"])


def fx_rate_daily(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Daily CAD and USD rates to USD with gap days carried forward."""
    return layers(spark, raw_dir, as_of).fx_rate_daily


def store_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Type 2 store history derived from dated store master snapshots."""
    return layers(spark, raw_dir).store_history


def product(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One cleaned product per item number, US org first, hierarchy decoded."""
    return layers(spark, raw_dir).product


def product_cost(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Standard cost validity ranges per product."""
    return layers(spark, raw_dir).product_cost


def promotion(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One cleaned promotion per code."""
    return layers(spark, raw_dir).promotion


def promotion_item(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct (promotion, product) pairs."""
    return layers(spark, raw_dir).promotion_item


def loyalty_member(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Pseudonymous loyalty members with tier and age band."""
    return layers(spark, raw_dir, as_of).loyalty_member


def loyalty_member_restricted(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Personal member data, split off under the same pseudonymous id."""
    return layers(spark, raw_dir).loyalty_member_restricted


def pos_sales_line(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Clean, signed, USD-converted till lines (voids and test lines included)."""
    return layers(spark, raw_dir, as_of).pos_sales_line


def quarantine_pos_sales_line(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Rejected till lines with their first failing reason."""
    return layers(spark, raw_dir, as_of).quarantine_pos_sales_line


def online_sales_line(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Web order lines exploded from JSON in the till-line layout."""
    return layers(spark, raw_dir, as_of).online_sales_line


def inventory_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Closing stock per day, store and product, latest reading kept."""
    return layers(spark, raw_dir).inventory_daily


# ------------------------------------------------------------------ gold tables

def dim_date(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Date dimension with rolling period flags; fails if a till date falls outside it."""
    return layers(spark, raw_dir, as_of).checked_dim_date


def dim_store(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Current stores with status and like-for-like eligibility, plus UNKNOWN."""
    return layers(spark, raw_dir, as_of).dim_store


def dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product dimension with house-brand flag, plus UNKNOWN."""
    return layers(spark, raw_dir).dim_product


def dim_promotion(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Promotion dimension plus NO_PROMO."""
    return layers(spark, raw_dir).dim_promotion


def dim_customer(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Members, ANONYMOUS and late-arriving placeholders."""
    return layers(spark, raw_dir, as_of).dim_customer


def fct_sales_line(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Sales fact of kept till and web lines (a first load over empty state)."""
    return layers(spark, raw_dir, as_of).fct_sales_line


def fct_inventory_daily(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Daily stock fact valued at standard cost."""
    return layers(spark, raw_dir, as_of).fct_inventory_daily


# ------------------------------------------------------------------ reports

def sales_measures_by_store_week(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All standard sales measures per store and fiscal week."""
    return reports.sales_measures_by_store_week(layers(spark, raw_dir))


def inventory_measures_by_department_week(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Closing stock and out-of-stock measures per department and week."""
    return reports.inventory_measures_by_department_week(layers(spark, raw_dir))


def metric_view_query(spark: SparkSession, raw_dir: str, request: Mapping = reports.SALES_REQUEST) -> DataFrame:
    """Answer a request against the sales or stock metric view (default: trading by region and period, year to date)."""
    return reports.metric_request(layers(spark, raw_dir), request)


def stock_view_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The fresh categories that ran out most in the last four completed weeks, with their closing stock."""
    return metric_view_query(spark, raw_dir, reports.STOCK_REQUEST)


def metric_view_catalogue(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Fields and measures that a metric query can request, with the number of values of each field."""
    return reports.metric_catalogue(layers(spark, raw_dir, as_of))


def like_for_like_by_region(spark: SparkSession, raw_dir: str, year: int = 2026,
                            as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Like-for-like net sales growth by region."""
    return reports.like_for_like_by_region(layers(spark, raw_dir, as_of), year)


def comparable_sales_by_day_type(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Weekend against weekday trading of comparable stores, per region and fiscal year."""
    return reports.comparable_sales_by_day_type(layers(spark, raw_dir, as_of))


def promo_mechanics_this_quarter(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.promo_mechanics_this_quarter(layers(spark, raw_dir, as_of).during("is_current_fiscal_quarter"))


def subcategory_margin_ytd(spark: SparkSession, raw_dir: str, category: str = "Snacks",
                           as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.subcategory_margin_ytd(layers(spark, raw_dir, as_of).during("is_fiscal_ytd"), category)


def department_stock_last_week(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.department_stock_last_week(layers(spark, raw_dir, as_of).during("is_last_completed_fiscal_week"))


def region_net_sales_last_week(spark: SparkSession, raw_dir: str, region: str = "Atlantic",
                               as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.region_net_sales_last_week(layers(spark, raw_dir, as_of).during("is_last_completed_fiscal_week"), region)


def total_net_sales_last_week(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.total_net_sales_last_week(layers(spark, raw_dir, as_of).during("is_last_completed_fiscal_week"))


def ytd_vs_prior_ytd(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.ytd_vs_prior_ytd(layers(spark, raw_dir, as_of).during("is_fiscal_ytd", "is_prior_fiscal_ytd"))


def net_sales_ytd_vs_prior(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.net_sales_ytd_vs_prior(layers(spark, raw_dir, as_of).during("is_fiscal_ytd", "is_prior_fiscal_ytd"))


def department_return_rate_last4w(spark: SparkSession, raw_dir: str, department: str = "Produce",
                                  as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.department_return_rate_last4w(layers(spark, raw_dir, as_of).during("is_last_4_completed_fiscal_weeks"), department)


def store_sales_ytd(spark: SparkSession, raw_dir: str, store_name: str | None = None,
                    as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.store_sales_ytd(layers(spark, raw_dir, as_of).during("is_fiscal_ytd"), store_name)


def region_margin_ytd(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.region_margin_ytd(layers(spark, raw_dir, as_of).during("is_fiscal_ytd"))


def region_sales_margin_last_week(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.region_sales_margin_last_week(layers(spark, raw_dir, as_of).during("is_last_completed_fiscal_week"))


def category_promo_share_quarter(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.category_promo_share_quarter(layers(spark, raw_dir, as_of).during("is_current_fiscal_quarter"))


def top_out_of_stock_fresh(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.top_out_of_stock_fresh(layers(spark, raw_dir, as_of).during("is_last_4_completed_fiscal_weeks"))


def online_share_by_region_ytd(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.online_share_by_region_ytd(layers(spark, raw_dir, as_of).during("is_fiscal_ytd"))


def stores_opened_in_year(spark: SparkSession, raw_dir: str, year: int = 2025) -> DataFrame:
    return reports.stores_opened_in_year(layers(spark, raw_dir), year)


def tier_basket_ytd(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.tier_basket_ytd(layers(spark, raw_dir, as_of).during("is_fiscal_ytd"))


def product_search_by_region(spark: SparkSession, raw_dir: str, text: str = "water",
                             as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.product_search_by_region(layers(spark, raw_dir, as_of).during("is_last_4_completed_fiscal_weeks"), text)


def store_weekly_sales(spark: SparkSession, raw_dir: str, store_name: str | None = None,
                       year: int = 2026) -> DataFrame:
    return reports.store_weekly_sales(layers(spark, raw_dir), store_name, year)


def weekly_closing_stock(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.weekly_closing_stock(layers(spark, raw_dir))


def semi_additive_vs_naive(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.semi_additive_vs_naive(layers(spark, raw_dir, as_of).during("is_last_completed_fiscal_week"))


def trading_stores_by_region_week(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.trading_stores_by_region_week(layers(spark, raw_dir))


def approx_transactions_by_region_week(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.approx_transactions_by_region_week(layers(spark, raw_dir))


def fiscal_ytd_windows(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    return reports.fiscal_ytd_windows(layers(spark, raw_dir, as_of).checked_dim_date)


def promotion_uplift(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """What the products of each promotion sold while it ran, against the period before."""
    return merchandising.promotion_uplift(layers(spark, raw_dir, as_of))


def products_bought_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pairs of products in the same basket, and how much more often than by chance."""
    return merchandising.products_bought_together(layers(spark, raw_dir))


def stock_cover_by_store_product(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """How many days the closing stock of each product in each store will last."""
    return merchandising.stock_cover_by_store_product(layers(spark, raw_dir, as_of).during("is_last_4_completed_fiscal_weeks"))


def sales_by_format_at_sale(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales by the format that each store had at the time, next to its format today."""
    return merchandising.sales_by_format_at_sale(layers(spark, raw_dir))


def customers_by_tier(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.customers_by_tier(layers(spark, raw_dir))


# ------------------------------------------------------------------ quality and audit

def quality_rules(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Twelve data-quality rules; each violation count must be 0."""
    return quality.quality_rules(layers(spark, raw_dir, as_of))


def quality_findings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fourteen counts of problems the cleaning found and handled."""
    return quality.quality_findings(layers(spark, raw_dir))


def foreign_key_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orphan fact rows per foreign key."""
    return quality.foreign_key_check(layers(spark, raw_dir))


def contract_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gold tables checked against their contracts."""
    return quality.contract_violations(layers(spark, raw_dir))


def no_pii_in_gold(spark: SparkSession, raw_dir: str) -> DataFrame:
    """No personal-data column or card-shaped id in the business layer."""
    return quality.no_pii_in_gold(layers(spark, raw_dir))


def pos_row_accounting(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw till rows = kept + quarantined + removed copies."""
    return quality.pos_row_accounting(layers(spark, raw_dir))


def online_line_accounting(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lines inside order documents against cleaned online lines."""
    return quality.online_line_accounting(layers(spark, raw_dir))


def utc_shifted_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Web orders whose local business date differs from their UTC date."""
    return quality.utc_shifted_orders(layers(spark, raw_dir))


def step_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Checks after each cleaning step."""
    return quality.step_checks(layers(spark, raw_dir))


def raw_pos_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Labelled counts of the planted problems of the raw till feed."""
    return quality.raw_pos_profile(layers(spark, raw_dir).raw["pos_tlog"])


def id_fix_before_after(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw store and item ids next to their cleaned forms."""
    return quality.id_fix_before_after(layers(spark, raw_dir).raw["pos_tlog"])


def overlapping_cost_periods(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products whose cost versions share a start date."""
    return quality.overlapping_cost_periods(layers(spark, raw_dir).raw["cost_history"])


def raw_to_gold_reconciliation(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Net sales from raw feeds by a second route against the fact."""
    return quality.raw_to_gold_reconciliation(layers(spark, raw_dir, as_of))


def receipt_trace(spark: SparkSession, raw_dir: str, store_id: str | None = None,
                  transaction_id: str | None = None) -> DataFrame:
    """One receipt from raw rows to fact rows in words."""
    return trace.receipt_trace(layers(spark, raw_dir), store_id, transaction_id)


def silver_rows_by_channel_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned lines kept and excluded from the fact, by channel, type and test flag."""
    return reports.silver_rows_by_channel_type(layers(spark, raw_dir))


def data_dictionary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Data dictionary of the star schema with measured filled-value counts."""
    return trace.data_dictionary(layers(spark, raw_dir))


def result_comparison(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Region-by-week sales from the metric view compared cell by cell with a hand-written aggregate."""
    return reports.metric_view_against_direct(layers(spark, raw_dir))


def raw_feed_preview(spark: SparkSession, raw_dir: str, n: int = 5) -> DataFrame:
    """The first n landed till rows by file and row number."""
    return landing.preview(layers(spark, raw_dir).raw["pos_tlog"], n,
                           ["trx_id", "str_nbr", "trx_dt", "trx_tm", "itm_id", "qty", "trx_typ"])


# ------------------------------------------------------------------ governance

def sales_row_filter(spark: SparkSession, raw_dir: str, groups: tuple[str, ...] = ("region_atlantic",)) -> DataFrame:
    """Sales fact rows of the regions the reader's groups allow."""
    fct = layers(spark, raw_dir).fct_sales_line
    return governance.row_filter(fct, groups).select("sales_line_id", "region", "net_sales_amount_usd")


def member_pii_mask(spark: SparkSession, raw_dir: str, groups: tuple[str, ...] = ()) -> DataFrame:
    """Restricted member data, masked unless the reader administers member data."""
    restricted = layers(spark, raw_dir).loyalty_member_restricted
    return governance.mask_columns(restricted, ["card_number", "email", "date_of_birth"], groups)


def business_view_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Analysts' view of the sales fact."""
    view = governance.business_view(layers(spark, raw_dir).fct_sales_line, "fct_sales_line")
    return view.select("sales_line_id", "transaction_id", "sales_date", "store_id", "product_id", "customer_id",
                       "promotion_id", "sales_channel", "line_type", "net_sales_amount_usd")


# ------------------------------------------------------------------ runs and monitoring

def build_expectations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build three tables under rules that warn, drop rows or refuse the update; the counts of each rule."""
    return expectations.build_expectations(layers(spark, raw_dir), new_run_dir(spark, "checked"))


def full_refresh_run(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Rebuild every layer into a new output root; rows per table after the run."""
    root = new_run_dir(spark, "star")
    return runs.run_pipeline(spark, raw_dir, root, as_of)


def incremental_rerun(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Run twice over the same landing area and state; per gold table, whether the rerun changed it."""
    root = new_run_dir(spark, "star")
    runs.run_pipeline(spark, raw_dir, root, as_of)
    g = runs.GoldTables(spark, root, as_of)
    before = {n: runs.materialise(runs.table_fingerprint(getattr(g, n))) for n in runs.GOLD_ORDER}
    runs.run_pipeline(spark, raw_dir, root, as_of)
    parts = []
    for n in runs.GOLD_ORDER:
        after = runs.table_fingerprint(getattr(g, n))
        b = before[n].select(F.col("rows").alias("rows_first"), F.col("content").alias("c1"))
        parts.append(b.crossJoin(after).select(
            F.lit(n).alias("table_name"), "rows_first", F.col("rows").alias("rows_second"),
            ((F.col("rows_first") == F.col("rows")) & (F.col("c1") == F.col("content"))).alias("unchanged")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sales_fact_reprocess_since(spark: SparkSession, raw_dir: str, since: datetime = datetime(2026, 1, 1),
                               as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Load the fact, then recompute and upsert every kept line landed at or after ``since``."""
    root = new_run_dir(spark, "star")
    runs.run_pipeline(spark, raw_dir, root, as_of)
    runs.run_pipeline(spark, raw_dir, root, as_of, reprocess_since=since)
    return runs.GoldTables(spark, root, as_of).fct_sales_line.select(
        "sales_line_id", "product_id", "store_id", "net_sales_amount_usd", "cost_of_goods_usd")


def standard_report_pack(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Load new files into the star under ``root`` (a new one if not given), then write the standard reports from it."""
    root = root or new_run_dir(spark, "star")
    loads.load_new_files(layers(spark, raw_dir, as_of), root)
    return reports.write_standard_reports(StoredStar(spark, root, as_of), f"{root}/reports")


def incremental_load_changes(spark: SparkSession, raw_dir: str, since: datetime = datetime(2026, 8, 10),
                             as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """What the files that landed after ``since`` changed in a star loaded before, by table and month.

    Corrections of till lines, web orders and stock are further files of their feeds.
    """
    raw = layers(spark, raw_dir).raw
    feeds = {name: raw[name].unionByName(raw[more]) for name, more in (
        ("pos_tlog", "pos_corrections"), ("ecom_orders", "ecom_updates"), ("inv_snapshots", "inv_recounts"))}
    feeds |= {name: raw[name] for name in ("crm_members", "store_master")}
    root = new_run_dir(spark, "star")
    earlier = {name: rows.where(F.col("_ingested_at") <= F.lit(since)) for name, rows in feeds.items()}
    loads.load_new_files(layers(spark, raw_dir, as_of).over(**earlier), root)
    changes = loads.load_new_files(layers(spark, raw_dir, as_of).over(**feeds), root)
    reported = ["fct_sales_line", "fct_inventory_daily", "dim_store", "dim_customer"]
    return changes.where(F.col("table_name").isin(reported))


def health_checks(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF,
                  environment: str = "prod") -> DataFrame:
    """Six health checks, appended to a check history; raises after writing if one failed."""
    checks = quality.health_checks(layers(spark, raw_dir, as_of), as_of)
    history = f"{shared_dir(spark)}/check_history"
    rows = quality.record_checks(checks, history, uuid.uuid4().hex[:12], environment)
    return rows.select("check_name", "observed", "rule_min", "rule_max", "passed")


def latest_check_run(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Check history of a week of daily runs in two environments; the latest run of each."""
    history = new_run_dir(spark, "check-history")
    runs_of = {"dev": [date(2026, 9, 26), date(2026, 9, 27)], "prod": [date(2026, 9, 27)]}
    # Both environments read the same feeds, so the checks of a day are computed once.
    checks = {day: runs.materialise(quality.health_checks(layers(spark, raw_dir, day), day)) for day in runs_of["dev"]}
    for env, days in runs_of.items():
        for day in days:
            quality.record_checks(checks[day], history, f"{env}-{day.isoformat()}", env, raise_on_failure=False)
    return quality.latest_run(spark.read.parquet(history))


def export_sales_snapshot(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Sales fact of the last four completed weeks, written as CSV with a header; returns the rows."""
    star = layers(spark, raw_dir, as_of)
    target = new_run_dir(spark, "export") + "/fct_sales_line"
    snap = exports.sales_snapshot(star)
    exports.write_csv(snap, target)
    return snap


def export_layer_snapshots(spark: SparkSession, raw_dir: str, as_of: date = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Write all cleaned and star-schema tables as CSV under ``root`` (a new folder if not given); what was written."""
    return exports.export_layers(layers(spark, raw_dir, as_of), root or new_run_dir(spark, "export"))
