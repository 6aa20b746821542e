"""Questions of the buying and planning teams: promotions, baskets, stock cover and store formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.gold import NO_PROMO, UNKNOWN
from tillroll.sources.tables import materialise

UNITS, MONEY = "decimal(38,3)", "decimal(38,2)"
FIRST_DAY = "0001-01-01"
# What makes up a basket of either channel.
BASKET = ["sales_channel", "store_id", "register_number", "sales_date", "transaction_id"]


def promotion_uplift(layers) -> DataFrame:
    """What the products of each promotion sold while it ran and in as many days before.

    Sales are first added up by product and day.  They meet the promotions of their product
    month by month, so that a product with a long history and many promotions compares only
    days near each other.
    """
    promotions = layers.dim_promotion.where(F.col("promotion_id") != NO_PROMO)
    days = F.when(F.col("end_date") >= F.col("start_date"), F.datediff("end_date", "start_date") + 1)
    promotions = promotions.select("promotion_id", "promotion_mechanic", "start_date", "end_date", days.alias("days"))
    items = layers.promotion_item.join(promotions, "promotion_id")

    daily = materialise(layers.fct_sales_line.groupBy("product_id", "sales_date").agg(
        F.sum("quantity_units").alias("units"), F.sum("net_sales_amount_usd").alias("net_sales"), F.sum("gross_margin_usd").alias("margin")))
    first_sale = daily.agg(F.min("sales_date").alias("first_sale"))
    baseline = F.date_sub("start_date", F.col("days"))
    months = F.sequence(F.trunc(baseline, "month"), F.trunc("end_date", "month"), F.expr("INTERVAL 1 MONTH"))
    spans = items.where("days IS NOT NULL").select("promotion_id", "product_id", "start_date", "end_date", baseline.alias("baseline"),
                                                   F.explode(months).alias("month"))
    sold = spans.join(daily.withColumn("month", F.trunc("sales_date", "month")), ["product_id", "month"])
    sold = sold.where(F.col("sales_date").between(F.col("baseline"), F.col("end_date")))
    running = F.col("sales_date") >= F.col("start_date")
    sums = {f"{period}_{name}": (F.sum(F.when(when, F.col(name))), kind) for period, when in (("promo", running), ("baseline", ~running))
            for name, kind in (("units", UNITS), ("net_sales", MONEY), ("margin", MONEY))}
    sold = sold.groupBy("promotion_id").agg(*[total.alias(name) for name, (total, _) in sums.items()])

    counts = items.groupBy("promotion_id").agg(F.count("*").alias("products"))
    known = promotions.join(counts, "promotion_id", "left").join(sold, "promotion_id", "left").crossJoin(F.broadcast(first_sale))
    known = known.withColumns({name: F.when(F.col("days").isNotNull(), F.coalesce(name, F.lit(0))).cast(kind) for name, (_, kind) in sums.items()})
    comparable = (F.col("baseline_units") > 0) & (F.col("end_date") < F.lit(layers.as_of)) & (baseline >= F.col("first_sale"))
    uplift = F.when(comparable, F.col("promo_units").cast("double") / F.col("baseline_units").cast("double") - 1)
    return known.select("promotion_id", "promotion_mechanic", "days", F.coalesce("products", F.lit(0).cast("bigint")).alias("products"),
                        *sums, uplift.alias("uplift"))


def products_bought_together(layers) -> DataFrame:
    """Pairs of products in the same basket, and how much more often than by chance (``lift``).

    A basket lists each known product once; its pairs are formed within its row and counted
    before they are shuffled.
    """
    lines = layers.pos_sales_line.unionByName(layers.online_sales_line).where("line_type = 'Sale' AND NOT is_test_transaction")
    lines = lines.join(layers.product.select("product_id"), "product_id", "left_semi")
    baskets = materialise(lines.groupBy(*BASKET).agg(F.sort_array(F.collect_set("product_id")).alias("products")).select("products"))
    total = baskets.agg(F.count("*").alias("all_baskets"))
    singles = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("baskets"))
    firsts = baskets.where(F.size("products") > 1).select("products", F.posexplode("products").alias("place", "product_a"))
    others = F.slice("products", F.col("place") + 2, F.size("products"))
    pairs = firsts.select("product_a", F.explode(others).alias("product_b")).groupBy("product_a", "product_b").agg(
        F.count("*").alias("baskets_together"))
    for side in ("a", "b"):
        pairs = pairs.join(singles.select(F.col("product").alias(f"product_{side}"), F.col("baskets").alias(f"baskets_{side}")), f"product_{side}")
    together, chance = F.col("baskets_together").cast("double"), F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pairs.crossJoin(F.broadcast(total)).select(
        "product_a", "product_b", "baskets_together", "baskets_a", "baskets_b", "all_baskets", (together * F.col("all_baskets") / chance).alias("lift"))


def stock_cover_by_store_product(star) -> DataFrame:
    """How many days the closing stock lasts at the rate of sale of the last four completed weeks."""
    days = F.broadcast(star.dim_date.where("is_last_4_completed_fiscal_weeks").select(F.col("calendar_date").alias("day")))
    keys = ["store_id", "product_id"]
    stock = star.fct_inventory_daily.withColumnRenamed("snapshot_date", "day").join(days, "day", "left_semi").groupBy(*keys).agg(
        F.max("day").alias("last_snapshot_date"), F.max_by("on_hand_units", "day").alias("on_hand_units"),
        F.max_by("on_hand_value_usd", "day").alias("on_hand_value_usd"), F.count_if("is_out_of_stock").alias("out_of_stock_days"))
    sold = star.fct_sales_line.withColumnRenamed("sales_date", "day").join(days, "day", "left_semi").groupBy(*keys).agg(
        F.sum("quantity_units").alias("sold"))
    units = F.coalesce("sold", F.lit(0)).cast(UNITS)
    cover = F.when(F.col("sold") > 0, F.col("on_hand_units").cast("double") / (F.col("sold").cast("double") / 28))
    return stock.join(sold, keys, "left").select(*keys, "last_snapshot_date", "on_hand_units", "on_hand_value_usd", "out_of_stock_days",
                                                 units.alias("units_sold"), cover.alias("days_of_cover"))


def sales_by_format_at_sale(layers) -> DataFrame:
    """Net sales and margin by the format of a store at the time of the sale and today.

    Lines are added up by store, day and receipt first; a store's first version also stands for
    the days before it.
    """
    first = F.row_number().over(Window.partitionBy("store_id").orderBy("valid_from")) == 1
    versions = layers.store_history.select(F.col("store_id").alias("version_of"), F.when(first, F.lit(FIRST_DAY).cast("date")).otherwise(F.col("valid_from")).alias("valid_from"),
                                           "valid_to", F.col("store_format").alias("format_then"))
    today = layers.dim_store.select("store_id", F.col("store_format").alias("format_today"))
    years = F.broadcast(layers.calendar.select(F.col("calendar_date").alias("sales_date"), "fiscal_year"))
    receipt = F.when(F.col("line_type") == "Sale", F.col("transaction_id")).alias("receipt")
    daily = layers.fct_sales_line.groupBy("store_id", "sales_date", receipt).agg(
        F.sum("net_sales_amount_usd").alias("net_sales"), F.sum("gross_margin_usd").alias("gross_margin"))
    valid = (F.col("store_id") == F.col("version_of")) & F.col("sales_date").between(F.col("valid_from"), F.col("valid_to"))
    dated = daily.join(versions, valid, "left").join(today, "store_id", "left").join(years, "sales_date", "left")
    then = F.when(F.col("store_id") == UNKNOWN, F.lit("Unknown")).otherwise(F.col("format_then"))
    return dated.groupBy("fiscal_year", then.alias("format_at_sale"), "format_today").agg(
        F.count_distinct("store_id").alias("stores"), F.sum("net_sales").cast(MONEY).alias("net_sales"),
        F.sum("gross_margin").cast(MONEY).alias("gross_margin"), F.count_distinct("receipt").alias("transactions"))
