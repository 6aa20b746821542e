"""Business questions answered over the star schema.

Most reports are one metric-view request; a few (like-for-like growth, calendar
windows) need their own plan.  Every function takes a star (an object exposing the
gold tables as DataFrames, such as :class:`tillroll.plans.star.Layers` or
:class:`tillroll.plans.star.StoredStar`) and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import contains_text, ratio
from tillroll.plans.gold import UNKNOWN
from tillroll.plans.metrics import SALES_SYNONYMS, STOCK_SYNONYMS, MetricView, inventory_metrics, meant_by, sales_metrics

# The fresh departments of the chain.
FRESH_DEPARTMENTS = ["Produce", "Bakery", "Meat and Seafood", "Deli", "Dairy and Eggs"]


def sales_view(star) -> MetricView:
    return sales_metrics(star.fct_sales_line, star.dim_date, star.dim_store, star.dim_product, star.dim_customer,
                         star.dim_promotion)


def inventory_view(star) -> MetricView:
    return inventory_metrics(star.fct_inventory_daily, star.dim_date, star.dim_store, star.dim_product)


def metric_catalogue(star) -> DataFrame:
    """Every field and measure that the sales and stock views offer."""
    sales, stock = (view(star).catalogue().select(F.lit(name).alias("view_name"), "kind", "name", "label", "synonyms",
                                                  "distinct_values")
                    for name, view in (("sales", sales_view), ("stock", inventory_view)))
    return sales.unionByName(stock)


def _true(c):
    return c


# ------------------------------------------------------------------ measures by grain

SALES_MEASURES = ["net_sales", "gross_sales", "discount_amount", "units_sold", "transactions",
                  "average_basket_value", "units_per_transaction", "gross_margin", "gross_margin_pct",
                  "sales_before_returns", "return_amount", "return_rate", "promo_net_sales", "promo_sales_share",
                  "online_net_sales", "online_sales_share"]


def sales_measures_by_store_week(star) -> DataFrame:
    """Every standard sales measure per store and fiscal week with sales."""
    return sales_view(star).query(["store_id", "fiscal_year", "fiscal_week"], SALES_MEASURES)


def inventory_measures_by_department_week(star) -> DataFrame:
    """Closing stock (group's last day) and out-of-stock measures per department and week."""
    return inventory_view(star).query(
        ["department", "fiscal_year", "fiscal_week"],
        ["last_snapshot_date", "on_hand_units", "on_hand_value", "out_of_stock_days", "out_of_stock_rate"])


def trading_stores_by_region_week(star) -> DataFrame:
    return sales_view(star).query(["region", "fiscal_year", "fiscal_week"],
                                  ["trading_stores", "net_sales", "net_sales_per_store"])


def approx_transactions_by_region_week(star) -> DataFrame:
    """Distinct transactions and loyalty customers per region and week, estimated by sketches."""
    return sales_view(star).query(["region", "fiscal_year", "fiscal_week"],
                                  ["transactions_approx", "customers_approx"])


# Typical dashboard requests: trading by region and period, and the categories that run out most.
SALES_REQUEST = {
    "view": "sales",
    "fields": ["region", "fiscal_period_name"],
    "measures": ["net_sales", "gross_margin_pct", "transactions", "average_basket_value", "online_sales_share"],
    "filters": [("is_fiscal_ytd", "=", True)],
    "order_by": ["region", "fiscal_period_name"],
}
STOCK_REQUEST = {
    "view": "stock",
    "fields": ["department", "category"],
    "measures": ["on_hand_units", "on_hand_value", "out_of_stock_days", "out_of_stock_rate"],
    "filters": [("is_last_4_completed_fiscal_weeks", "=", True), ("department", "in", FRESH_DEPARTMENTS)],
    "order_by": [("out_of_stock_days", "desc"), "category"],
    "limit": 20,
}
FILTERS = {
    "=": lambda c, v: c.eqNullSafe(v),
    "!=": lambda c, v: ~c.eqNullSafe(v),
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "in": lambda c, v: c.isin(*v),
    "between": lambda c, v: c.between(*v),
    "contains": lambda c, v: contains_text(c, v),
}


def metric_request(star, request: Mapping) -> DataFrame:
    """Answer a request against the sales or stock metric view.

    ``view`` is "sales" or "stock"; ``fields`` and ``measures`` are names or synonyms from the catalogue or
    ``{alias: name}``; ``filters`` are (field, comparison, value), all of which must hold, with the
    comparisons of ``FILTERS``; ``order_by`` lists columns of the result or (column, "desc");
    ``limit`` is a number of rows.  Only the view is required.  Anything unknown is refused.
    """
    views = {"sales": (sales_view, SALES_SYNONYMS), "stock": (inventory_view, STOCK_SYNONYMS)}
    unknown = set(request) - {"view", "fields", "measures", "filters", "order_by", "limit"}
    if unknown or request.get("view") not in views:
        raise ValueError(f"unknown parts {sorted(unknown)} or view {request.get('view')!r} in the request")
    view_of, synonyms = views[request["view"]]
    fields, measures = ({alias: meant_by(name, synonyms) for alias, name in (named.items() if isinstance(named, Mapping) else zip(named, named))}
                        for named in (request.get("fields", ()), request.get("measures", ())))
    filters = [(meant_by(name, synonyms), how, value) for name, how, value in request.get("filters", ())]
    orders = [o if isinstance(o, str) else o[0] for o in request.get("order_by", ())]
    refused = [f"comparison {how!r}" for _, how, _ in filters if how not in FILTERS]
    refused += [f"order {name!r}" for name in orders if name not in [*fields, *measures]]
    if refused:
        raise ValueError("unknown " + ", ".join(refused))
    # A filter on days known beforehand spares reading all others.
    flags = [name for name, how, value in filters if name in star.dim_date.columns and how == "=" and value is True]
    view = view_of(star.during(flags[0]) if flags else star)
    conditions = {name: lambda c, name=name: reduce(Column.__and__, [FILTERS[how](c, v) for n, how, v in filters if n == name])
                  for name, _, _ in filters}
    return view.query(fields, measures, conditions, request.get("order_by", ()), request.get("limit"))


# ------------------------------------------------------------------ period questions

def promo_mechanics_this_quarter(star) -> DataFrame:
    q = sales_view(star).query(["promotion_mechanic"], ["net_sales"],
                               where={"is_promo_sale": _true, "is_current_fiscal_quarter": _true})
    # One row per mechanic: the ranking window sees a handful of rows.
    w = Window.orderBy(F.col("net_sales").desc_nulls_last())
    return q.select("*", F.rank().over(w).cast("int").alias("sales_rank"))


def subcategory_margin_ytd(star, category: str = "Snacks") -> DataFrame:
    return sales_view(star).query(["subcategory"], ["net_sales", "gross_margin", "gross_margin_pct"],
                                  where={"is_fiscal_ytd": _true, "category": category})


def department_stock_last_week(star) -> DataFrame:
    return inventory_view(star).query(["department"], ["on_hand_units", "on_hand_value"],
                                      where={"is_last_completed_fiscal_week": _true})


def region_net_sales_last_week(star, region: str = "Atlantic") -> DataFrame:
    q = sales_view(star).query([], ["net_sales"], where={"is_last_completed_fiscal_week": _true, "region": region})
    return q.select(F.lit(region).alias("region"), "net_sales")


def total_net_sales_last_week(star) -> DataFrame:
    week = star.dim_date.where("is_last_completed_fiscal_week").agg(
        F.min("calendar_date").alias("week_start"), F.max("calendar_date").alias("week_end"))
    net = sales_view(star).query([], ["net_sales"], where={"is_last_completed_fiscal_week": _true})
    return week.crossJoin(net)


def _two_periods(star, measures: list[str], labels=("YTD", "Prior YTD")) -> DataFrame:
    view = sales_view(star)
    parts = []
    for label, flag in zip(labels, ("is_fiscal_ytd", "is_prior_fiscal_ytd")):
        q = view.query([], measures, where={flag: _true})
        parts.append(q.select(F.lit(label).alias("period"), *measures))
    return parts[0].unionByName(parts[1])


def ytd_vs_prior_ytd(star) -> DataFrame:
    return _two_periods(star, ["net_sales", "transactions", "average_basket_value"])


def net_sales_ytd_vs_prior(star) -> DataFrame:
    view = sales_view(star)
    ytd = view.query([], {"net_sales_ytd": "net_sales"}, where={"is_fiscal_ytd": _true})
    prior = view.query([], {"net_sales_prior_ytd": "net_sales"}, where={"is_prior_fiscal_ytd": _true})
    both = ytd.crossJoin(prior)
    return both.select("*", (ratio("net_sales_ytd", "net_sales_prior_ytd") - 1).alias("growth"))


def department_return_rate_last4w(star, department: str = "Produce") -> DataFrame:
    q = sales_view(star).query([], ["return_amount", "sales_before_returns", "return_rate"],
                               where={"is_last_4_completed_fiscal_weeks": _true, "department": department})
    return q.select(F.lit(department).alias("department"), "*")


def store_name_of(star, store_id: str) -> str | None:
    """Name of one store (a single-row lookup on the store dimension)."""
    row = star.dim_store.where(F.col("store_id") == store_id).select("store_name").first()
    return None if row is None else row[0]


def _named(name: str | None):
    """Condition for one store name; without a name no store is meant."""
    return name if name is not None else lambda c: F.lit(False)


def store_sales_ytd(star, store_name: str | None = None) -> DataFrame:
    name = store_name if store_name is not None else store_name_of(star, "999")
    return sales_view(star).query(["store_id", "store_name"], ["net_sales", "gross_margin", "transactions"],
                                  where={"is_fiscal_ytd": _true, "store_name": _named(name)})


def region_margin_ytd(star) -> DataFrame:
    return sales_view(star).query(["region"], ["net_sales", "gross_margin", "gross_margin_pct"],
                                  where={"is_fiscal_ytd": _true})


def region_sales_margin_last_week(star) -> DataFrame:
    return sales_view(star).query(["region"], ["net_sales", "gross_margin", "gross_margin_pct"],
                                  where={"is_last_completed_fiscal_week": _true})


def category_promo_share_quarter(star) -> DataFrame:
    return sales_view(star).query(["category"], ["net_sales", "promo_net_sales", "promo_sales_share"],
                                  where={"is_current_fiscal_quarter": _true})


def top_out_of_stock_fresh(star, k: int = 10) -> DataFrame:
    """The k store-category pairs in fresh departments with the most out-of-stock days."""
    return inventory_view(star).query(
        ["store_name", "category"], ["out_of_stock_days", "out_of_stock_rate"],
        where={"is_last_4_completed_fiscal_weeks": _true, "department": FRESH_DEPARTMENTS},
        order_by=[("out_of_stock_days", "desc"), "store_name", "category"], limit=k)


def online_share_by_region_ytd(star) -> DataFrame:
    return sales_view(star).query(["region"], ["net_sales", "online_net_sales", "online_sales_share"],
                                  where={"is_fiscal_ytd": _true})


def stores_opened_in_year(star, year: int = 2025) -> DataFrame:
    return star.dim_store.where((F.col("store_id") != UNKNOWN) & (F.col("open_fiscal_year") == year)).select(
        "store_id", "store_name", "store_format", "region", "open_date")


def tier_basket_ytd(star) -> DataFrame:
    return sales_view(star).query(["loyalty_tier"], ["net_sales", "transactions", "average_basket_value"],
                                  where={"is_fiscal_ytd": _true, "loyalty_tier": ["Gold", "Silver"]})


def product_search_by_region(star, text: str = "water") -> DataFrame:
    """Sales by region of products whose name contains ``text`` (case-insensitive, literal)."""
    return sales_view(star).query(
        ["region", "product_name"], ["net_sales", "units_sold"],
        where={"is_last_4_completed_fiscal_weeks": _true, "product_name": lambda c: contains_text(c, text)})


def store_weekly_sales(star, store_name: str | None = None, year: int = 2026) -> DataFrame:
    name = store_name if store_name is not None else store_name_of(star, "999")
    return sales_view(star).query(["fiscal_week", "fiscal_week_start_date"],
                                  ["net_sales", "gross_margin", "transactions"],
                                  where={"store_name": _named(name), "fiscal_year": year})


def weekly_closing_stock(star) -> DataFrame:
    return inventory_view(star).query(
        ["fiscal_year", "fiscal_week"],
        {"closing_date": "last_snapshot_date", "on_hand_units": "on_hand_units", "on_hand_value": "on_hand_value",
         "out_of_stock_rate": "out_of_stock_rate"})


def semi_additive_vs_naive(star) -> DataFrame:
    return inventory_view(star).query(["department"], {"closing_units": "on_hand_units",
                                                       "seven_day_sum": "seven_day_sum_units"},
                                      where={"is_last_completed_fiscal_week": _true})


# ------------------------------------------------------------------ like for like

def like_for_like_by_region(star, year: int = 2026) -> DataFrame:
    """Like-for-like growth by region: comparable stores, same fiscal days, this year against last.

    cutoff = the last fiscal day of ``year`` with any fact line.  Comparable stores
    are Open with comparable_from_fiscal_year <= ``year``.
    """
    dd = F.broadcast(star.dim_date.select(F.col("calendar_date").alias("__d"), "fiscal_year", "fiscal_day_of_year"))
    stores = star.dim_store.where((F.col("store_status") == "Open")
                                  & (F.col("comparable_from_fiscal_year") <= year)).select(
        F.col("store_id").alias("__s"), F.col("region").alias("__region"))
    lines = (star.fct_sales_line.select("sales_date", "store_id", "net_sales_amount_usd")
             .join(dd, F.col("sales_date") == F.col("__d"))
             .where(F.col("fiscal_year").isin(year, year - 1)))
    cutoff = lines.where(F.col("fiscal_year") == year).agg(F.max("fiscal_day_of_year").alias("__cutoff"))
    comparable = (lines.join(stores, F.col("store_id") == F.col("__s"))
                  .crossJoin(F.broadcast(cutoff))
                  .where(F.col("fiscal_day_of_year") <= F.col("__cutoff")))
    this_year = F.col("fiscal_year") == year
    agg = comparable.groupBy(F.col("__region").alias("region")).agg(
        F.count(F.when(this_year, F.lit(1))).alias("__ty_lines"),
        F.count_distinct(F.when(this_year, F.col("store_id"))).alias("comparable_stores"),
        F.sum(F.when(this_year, F.col("net_sales_amount_usd"))).cast("decimal(38,2)").alias("net_sales_ty"),
        F.sum(F.when(~this_year, F.col("net_sales_amount_usd"))).cast("decimal(38,2)").alias("net_sales_ly"))
    return agg.where(F.col("__ty_lines") > 0).select(
        "region", "comparable_stores", "net_sales_ty", "net_sales_ly",
        (ratio("net_sales_ty", "net_sales_ly") - 1).alias("lfl_growth"))


def register_like_for_like(star) -> None:
    """Offer like-for-like growth in SQL as ``SELECT * FROM like_for_like_sales(2026)`` for the rest of the session."""
    for name in ("fct_sales_line", "dim_date", "dim_store"):
        getattr(star, name).createOrReplaceTempView(f"like_for_like_{name}")
    star.spark.sql(LIKE_FOR_LIKE_FUNCTION)


LIKE_FOR_LIKE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION like_for_like_sales(wanted_year INT)
RETURNS TABLE (region STRING, comparable_stores BIGINT, net_sales_ty DECIMAL(38,2), net_sales_ly DECIMAL(38,2), lfl_growth DOUBLE)
RETURN
  SELECT region, count(DISTINCT store_id) FILTER (WHERE this_year), sum(net) FILTER (WHERE this_year), sum(net) FILTER (WHERE NOT this_year),
         CAST(sum(net) FILTER (WHERE this_year) AS DOUBLE) / nullif(CAST(sum(net) FILTER (WHERE NOT this_year) AS DOUBLE), 0) - 1
  FROM (
    SELECT s.region, f.store_id, d.fiscal_year = wanted_year AS this_year, f.net_sales_amount_usd AS net
    FROM like_for_like_fct_sales_line f
    JOIN like_for_like_dim_date d ON d.calendar_date = f.sales_date
    JOIN like_for_like_dim_store s ON s.store_id = f.store_id
    CROSS JOIN (
      SELECT max(d.fiscal_day_of_year) AS last_day
      FROM like_for_like_fct_sales_line f JOIN like_for_like_dim_date d ON d.calendar_date = f.sales_date
      WHERE d.fiscal_year = wanted_year
    )
    WHERE d.fiscal_year IN (wanted_year, wanted_year - 1) AND d.fiscal_day_of_year <= last_day
      AND s.store_status = 'Open' AND s.comparable_from_fiscal_year <= wanted_year
  )
  GROUP BY region
  HAVING count_if(this_year) > 0
"""


def comparable_sales_by_day_type(star) -> DataFrame:
    """Weekend and weekday trading of the stores that count as comparable at the as-of date."""
    stores = star.dim_store.where("is_comparable_store_current_fy").select("store_id", F.col("region").alias("__region"))
    days = star.dim_date.select(F.col("calendar_date").alias("sales_date"), "fiscal_year")
    weekend = F.dayofweek("sales_date").isin(1, 7)
    lines = star.fct_sales_line.join(stores, "store_id").join(F.broadcast(days), "sales_date")
    groups = lines.groupBy(F.col("__region").alias("region"), "fiscal_year",
                           F.when(weekend, F.lit("Weekend")).otherwise(F.lit("Weekday")).alias("day_type"))
    totals = groups.agg(
        F.count_distinct("sales_date").alias("trading_days"),
        F.sum("net_sales_amount_usd").cast("decimal(38,2)").alias("net_sales"),
        F.count_distinct(F.when(F.col("line_type") == "Sale", F.col("transaction_id"))).alias("transactions"))
    return totals.withColumn("average_basket_value", ratio("net_sales", "transactions").cast("double"))


# ------------------------------------------------------------------ the standard pack

# The reports that management gets after each load, and the days whose facts they need.
STANDARD_REPORTS = {
    promo_mechanics_this_quarter: ["is_current_fiscal_quarter"],
    subcategory_margin_ytd: ["is_fiscal_ytd"],
    department_stock_last_week: ["is_last_completed_fiscal_week"],
    region_net_sales_last_week: ["is_last_completed_fiscal_week"],
    total_net_sales_last_week: ["is_last_completed_fiscal_week"],
    ytd_vs_prior_ytd: ["is_fiscal_ytd", "is_prior_fiscal_ytd"],
    department_return_rate_last4w: ["is_last_4_completed_fiscal_weeks"],
    like_for_like_by_region: ["fiscal_year IN (2025, 2026)"],
    store_sales_ytd: ["is_fiscal_ytd"],
    region_margin_ytd: ["is_fiscal_ytd"],
    region_sales_margin_last_week: ["is_last_completed_fiscal_week"],
    category_promo_share_quarter: ["is_current_fiscal_quarter"],
    top_out_of_stock_fresh: ["is_last_4_completed_fiscal_weeks"],
    net_sales_ytd_vs_prior: ["is_fiscal_ytd", "is_prior_fiscal_ytd"],
    online_share_by_region_ytd: ["is_fiscal_ytd"],
    stores_opened_in_year: ["false"],
    tier_basket_ytd: ["is_fiscal_ytd"],
}


def write_standard_reports(star, path: str) -> DataFrame:
    """Answer the standard reports from a stored star and write each as a table under ``path``.

    Each reads only the months of its period.  Returns ``report``, ``row_count`` and the sum
    of its ``net_sales``, null where it has none.
    """
    totals = []
    for report, days in STANDARD_REPORTS.items():
        table = f"{path}/{report.__name__}"
        rows = report(star.during(*days))
        rows.write.mode("overwrite").parquet(table)
        net = F.sum("net_sales") if "net_sales" in rows.columns else F.lit(None)
        written = star.spark.read.schema(rows.schema).parquet(table)
        totals.append(written.agg(F.count("*").alias("row_count"), net.cast("decimal(38,2)").alias("net_sales")).select(
            F.lit(report.__name__).alias("report"), "row_count", "net_sales"))
    return reduce(DataFrame.unionByName, totals)


# ------------------------------------------------------------------ calendar and dimension profiles

def fiscal_ytd_windows(d: DataFrame) -> DataFrame:
    """First and last day, length and first weekday of both year-to-date windows of a date dimension."""
    parts = []
    for label, flag in (("YTD", "is_fiscal_ytd"), ("Prior YTD", "is_prior_fiscal_ytd")):
        w = d.where(flag).agg(F.min("calendar_date").alias("first_day"), F.max("calendar_date").alias("last_day"),
                              F.count(F.lit(1)).alias("days"))
        parts.append(w.select(F.lit(label).alias("window"), "first_day", "last_day", "days",
                              F.date_format("first_day", "EEEE").alias("first_weekday")))
    return parts[0].unionByName(parts[1])


def customers_by_tier(star) -> DataFrame:
    return star.dim_customer.groupBy("loyalty_tier", "is_placeholder").agg(F.count(F.lit(1)).alias("customers"))


def silver_rows_by_channel_type(layers) -> DataFrame:
    """Cleaned lines of both channels by channel, line type and test flag, and whether they reach the fact."""
    both = layers.pos_sales_line.unionByName(layers.online_sales_line)
    g = both.groupBy("sales_channel", "line_type", "is_test_transaction").agg(F.count(F.lit(1)).alias("lines"))
    return g.select("*", (F.col("line_type").isin("Sale", "Return") & ~F.col("is_test_transaction")).alias("in_fact"))


def metric_view_against_direct(star) -> DataFrame:
    """The metric view's region-week net sales and margin against a direct aggregate of the fact."""
    from tillroll.plans.trace import compare_results
    keys = ["region", "fiscal_year", "fiscal_week"]
    via_view = sales_view(star).query(keys, ["net_sales", "gross_margin", "transactions"])
    dd = F.broadcast(star.dim_date.select(F.col("calendar_date").alias("sales_date"), "fiscal_year", "fiscal_week"))
    stores = star.dim_store.select("store_id", F.col("region").alias("__region"))
    direct = (star.fct_sales_line.join(dd, "sales_date", "left").join(stores, "store_id", "left")
              .groupBy(F.col("__region").alias("region"), "fiscal_year", "fiscal_week")
              .agg(F.sum("net_sales_amount_usd").alias("net_sales"), F.sum("gross_margin_usd").alias("gross_margin"),
                   F.count_distinct(F.when(F.col("line_type") == "Sale", F.col("transaction_id"))).alias(
                       "transactions")))
    return compare_results(direct, via_view, keys)
