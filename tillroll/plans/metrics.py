"""Metric views: reusable business measures over the star schema.

A :class:`MetricView` names a source fact, the dimensions it may join, the fields
(group-by and filter attributes) and the measures.  ``query`` answers a request of
fields, measures, filters, order and limit with one DataFrame plan:

* only the dimensions a request touches are joined (Catalyst keeps an unused left
  join, so pruning them here saves a join per unused dimension);
* filters apply to rows before aggregation;
* each base aggregate is computed once and composed measures (ratios) are
  expressions over the aggregates, so a ratio is always a ratio of sums;
* semi-additive measures (stock) take, per result group, only the rows of that
  group's last day: a per-(group, day) aggregate followed by ``max_by`` per group,
  joined back to the other measures with NULL-safe keys.

Inside measure and field definitions, ``src(name)`` is a column of the source fact,
even where a field of the same name exists, and ``dim(join, name)`` is a column of
a joined dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.columns import ratio
from tillroll.sources.tables import materialise


def src(name: str) -> Column:
    return F.col(f"__src_{name}")


def dim(join: str, name: str) -> Column:
    return F.col(f"__{join}__{name}")


@dataclass(frozen=True)
class DimJoin:
    table: DataFrame
    source_key: str
    dim_key: str
    bounded: bool = False  # True: size bounded by its domain (e.g. the calendar), broadcast by hint


@dataclass(frozen=True)
class Field:
    expr: Column
    joins: tuple[str, ...] = ()
    display_name: str = ""
    synonyms: tuple[str, ...] = ()
    listed: bool = True  # False: can be requested, but the catalogue leaves it out


@dataclass(frozen=True)
class Measure:
    """A base aggregate (``agg``) or a composition of other measures (``compose``)."""

    agg: Column | None = None
    compose: Callable[[Mapping[str, Column]], Column] | None = None
    uses: tuple[str, ...] = ()
    last_by: str | None = None  # semi-additive: take the group's last value of this field
    joins: tuple[str, ...] = ()
    display_name: str = ""
    comment: str = ""
    synonyms: tuple[str, ...] = ()
    listed: bool = True


MAX_COMPOSITION_DEPTH = 10


@dataclass
class MetricView:
    name: str
    source: DataFrame
    joins: dict[str, DimJoin]
    fields: dict[str, Field]
    measures: dict[str, Measure]
    comment: str = ""
    _checked: bool = field(default=False, repr=False)

    # ------------------------------------------------------------------ lookup
    def field(self, name: str) -> Field:
        if name not in self.fields:
            raise ValueError(f"unknown field {name!r} in metric view {self.name}")
        return self.fields[name]

    def measure(self, name: str) -> Measure:
        if name not in self.measures:
            raise ValueError(f"unknown measure {name!r} in metric view {self.name}")
        return self.measures[name]

    def _base_measures(self, name: str, depth: int = 0, seen: tuple[str, ...] = ()) -> list[str]:
        """Base aggregates a measure depends on; composition cycles and depth are checked."""
        if depth > MAX_COMPOSITION_DEPTH or name in seen:
            raise ValueError(f"measure {name!r} composes too deeply or in a cycle")
        m = self.measure(name)
        if m.compose is None:
            return [name]
        out: list[str] = []
        for u in m.uses:
            if self.measure(u).last_by is not None:
                raise ValueError(f"measure {name!r} composes semi-additive measure {u!r}")
            for b in self._base_measures(u, depth + 1, seen + (name,)):
                if b not in out:
                    out.append(b)
        return out

    def _compose(self, name: str, aggregated: Mapping[str, Column]) -> Column:
        m = self.measure(name)
        if m.compose is None:
            return aggregated[name]
        return m.compose({u: self._compose(u, aggregated) for u in m.uses})

    # ------------------------------------------------------------------ rows
    def rows(self, fields: Sequence[str], joins: Sequence[str]) -> DataFrame:
        """Source rows with the requested dimensions joined and fields computed."""
        df = self.source.select(*[F.col(c).alias(f"__src_{c}") for c in self.source.columns])
        for j in joins:
            spec = self.joins[j]
            d = spec.table.select(*[F.col(c).alias(f"__{j}__{c}") for c in spec.table.columns])
            if spec.bounded:
                d = F.broadcast(d)
            df = df.join(d, src(spec.source_key) == dim(j, spec.dim_key), "left")
        return df.select("*", *[self.field(f).expr.alias(f) for f in fields])

    # ------------------------------------------------------------------ query
    def query(self, dims: Sequence[str] | Mapping[str, str] = (),
              measures: Sequence[str] | Mapping[str, str] = (),
              where: Mapping[str, Any] | None = None,
              order_by: Sequence[str | tuple[str, str]] = (), limit: int | None = None) -> DataFrame:
        """Group by ``dims`` and compute ``measures``; output columns in request order.

        ``dims`` and ``measures`` are names or ``{alias: name}`` mappings.  ``where``
        maps a field to a value (equality), a list or tuple (membership) or a
        function from the field's column to a condition; it filters rows before
        aggregation.  ``order_by`` items are names or ``(name, "desc")``.
        """
        dim_items = list(dims.items()) if isinstance(dims, Mapping) else [(d, d) for d in dims]
        mea_items = list(measures.items()) if isinstance(measures, Mapping) else [(m, m) for m in measures]
        where = dict(where or {})
        for _, f in dim_items:
            self.field(f)
        for f in where:
            self.field(f)
        needed_fields = list(dict.fromkeys([f for _, f in dim_items] + list(where)))

        plain, windowed = [], []
        for _, m in mea_items:
            (windowed if self.measure(m).last_by else plain).append(m)
        base = []
        for m in plain:
            for b in self._base_measures(m):
                if b not in base:
                    base.append(b)
        for m in windowed:
            last_field = self.measure(m).last_by
            if last_field not in needed_fields:
                needed_fields.append(last_field)

        joins: list[str] = []
        for f in needed_fields:
            joins += [j for j in self.field(f).joins if j not in joins]
        for m in base + windowed:
            joins += [j for j in self.measure(m).joins if j not in joins]

        rows = self.rows(needed_fields, joins)
        for f, cond in where.items():
            rows = rows.where(_condition(F.col(f), cond))
        group = [f for _, f in dim_items]
        group_cols = list(dict.fromkeys(group))

        result = None
        if base or not windowed:
            agg_cols = [self.measure(b).agg.alias(b) for b in base] or [F.count(F.lit(1)).alias("__rows")]
            agg = rows.groupBy(*group_cols).agg(*agg_cols)
            composed = {b: F.col(b) for b in base}
            result = agg.select(*group_cols, *[self._compose(m, composed).alias(f"__m_{m}") for m in plain])
        for m in windowed:
            last = self._last_value(rows, group_cols, m)
            result = last if result is None else _join_null_safe(result, last, group_cols)

        out = result.select(*[F.col(f).alias(a) for a, f in dim_items],
                            *[_widen(result, f"__m_{m}").alias(a) for a, m in mea_items])
        if order_by:
            out = out.orderBy(*[_order(o) for o in order_by])
        if limit is not None:
            out = out.limit(limit)
        return out

    def _last_value(self, rows: DataFrame, group: list[str], name: str) -> DataFrame:
        m = self.measure(name)
        day = m.last_by
        per_day = rows.groupBy(*dict.fromkeys(group + [day])).agg(m.agg.alias("__v"))
        return per_day.groupBy(*group).agg(F.max_by("__v", F.col(day)).alias(f"__m_{name}"))

    # ------------------------------------------------------------------ metadata
    def catalogue(self) -> DataFrame:
        """What can be requested: name, kind, label, synonyms and, for fields, how many values the data holds.

        Values are counted over the distinct members that the facts refer to, not over the
        facts themselves; those are read once.
        """
        fields = {n: f for n, f in self.fields.items() if f.listed}
        own = [n for n, f in fields.items() if not f.joins]
        keys = {spec.source_key: src(spec.source_key) for spec in self.joins.values()}
        facts = materialise(self.rows(own, []).select(
            *[c.alias(n) for n, c in (keys | {n: F.col(n) for n in own}).items()]))
        counts = [_distinct_values(facts, own)]
        for name, spec in self.joins.items():
            members = replace(self, source=facts.select(spec.source_key).distinct())
            joined = [n for n, f in fields.items() if f.joins == (name,)]
            if joined:
                counts.append(_distinct_values(members.rows(joined, [name]), joined))
        offered = [(n, kind, item.display_name, list(item.synonyms))
                   for kind, items in (("field", fields), ("measure", self.measures))
                   for n, item in items.items() if item.listed]
        listed = self.source.sparkSession.createDataFrame(
            offered, "name string, kind string, label string, synonyms array<string>")
        return listed.join(reduce(DataFrame.unionByName, counts), "name", "left")


def _distinct_values(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    counted = [F.struct(F.lit(n).alias("name"), F.count_distinct(n).alias("distinct_values")) for n in names]
    return rows.select(*names).distinct().agg(F.array(*counted).alias("counts")).select(F.inline("counts"))


def _widen(df: DataFrame, name: str) -> Column:
    """Decimal aggregates are reported as DECIMAL(38, scale), whatever the input width."""
    dt = df.schema[name].dataType
    if isinstance(dt, DecimalType):
        return F.col(name).cast(DecimalType(38, dt.scale))
    return F.col(name)


def _condition(c: Column, cond: Any) -> Column:
    if callable(cond):
        return cond(c)
    if isinstance(cond, (list, tuple, set)):
        return c.isin(*cond)
    if cond is None:
        return c.isNull()
    return c == F.lit(cond)


def _order(o: str | tuple[str, str]) -> Column:
    if isinstance(o, tuple):
        name, direction = o
        return F.col(name).desc_nulls_last() if direction.lower() == "desc" else F.col(name).asc_nulls_last()
    return F.col(o).asc_nulls_last()


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    if not keys:
        return left.crossJoin(right)
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, "full").select(
        *[F.coalesce(F.col(k), F.col(f"__r_{k}")).alias(k) for k in keys],
        *[c for c in left.columns if c not in keys], *[c for c in right.columns if c not in keys])


# ---------------------------------------------------------------------- definitions

# Other names that people use for the fields and measures of the sales view.
SALES_SYNONYMS = {
    "sales_date": "date, day, business date",
    "day_of_week_name": "weekday, day of week",
    "fiscal_year": "FY, year",
    "fiscal_quarter": "quarter, FQ",
    "fiscal_period": "period, fiscal month, month",
    "fiscal_week": "week, wk",
    "is_last_completed_fiscal_week": "last week, previous week, latest week",
    "is_last_4_completed_fiscal_weeks": "last four weeks, last 4 weeks, recent four weeks",
    "is_current_fiscal_quarter": "this quarter, current quarter, QTD",
    "is_fiscal_ytd": "YTD, year to date, this year so far",
    "is_prior_fiscal_ytd": "LYTD, last year to date, same period last year",
    "store_name": "store, location, branch, shop",
    "store_format": "format, store type",
    "region": "operating region, area, market",
    "is_comparable_store": "comp store, like-for-like store, LFL store, same store",
    "category": "product category",
    "subcategory": "sub-category, segment",
    "product_name": "item, SKU, article",
    "is_private_label": "own brand, store brand, private label",
    "sales_channel": "channel, online or in-store",
    "loyalty_tier": "membership tier, rewards tier",
    "is_loyalty_sale": "member, loyalty customer, card holder",
    "promotion_name": "promo, deal, offer",
    "promotion_mechanic": "promo type, deal type",
    "is_promo_sale": "promoted, on deal",
    "net_sales": "sales, revenue, turnover, net revenue, takings",
    "gross_sales": "gross sales, sales before discount",
    "discount_amount": "discounts, promotional discount, promo spend",
    "units_sold": "units, volume, quantity, items sold",
    "transactions": "baskets, receipts, orders, transaction count",
    "average_basket_value": "basket size, basket value, AOV, average order value, ATV",
    "units_per_transaction": "UPT, items per basket",
    "gross_margin": "margin, GM, gross profit",
    "gross_margin_pct": "margin %, GM%, margin rate, margin percentage",
    "return_amount": "returns, refunds, returned sales",
    "return_rate": "returns rate, refund rate",
    "promo_net_sales": "promo sales, sales on promotion",
    "promo_sales_share": "promo share, promotional mix, promo penetration",
    "online_net_sales": "online sales, e-commerce sales, web sales",
    "online_sales_share": "online share, share of sales online, e-commerce share, online penetration, digital share, channel mix",
    "trading_stores": "store count, number of stores",
}
# The same for the stock view.
STOCK_SYNONYMS = {
    "snapshot_date": "date, stock date, count date",
    "fiscal_week": "week",
    "is_last_completed_fiscal_week": "last week",
    "is_last_4_completed_fiscal_weeks": "last 4 weeks, last four weeks",
    "store_name": "store, location",
    "product_name": "item, SKU",
    "on_hand_units": "stock, inventory, stock on hand, SOH, stock level",
    "on_hand_value": "inventory value, stock value, stock at cost",
    "out_of_stock_rate": "OOS rate, stockout rate, availability gap",
    "out_of_stock_days": "stockout days, OOS days",
}


def _plain(name: str) -> str:
    return name.lower().replace("_", " ").strip()


def meant_by(name: str, synonyms: Mapping[str, str]) -> str:
    """The field or measure that a name stands for, itself or one of its synonyms in any case; else the name as given."""
    known = {_plain(other): own for own, others in synonyms.items() for other in [*others.split(", "), own]}
    return known.get(_plain(name), name)


def _with_synonyms(items: Mapping, synonyms: Mapping[str, str]) -> dict:
    return {name: replace(item, synonyms=tuple(synonyms[name].split(", "))) if name in synonyms else item for name, item in items.items()}


def _sum_where(value: str, cond: Column) -> Column:
    return F.sum(F.when(cond, src(value)))


def sales_metrics(fct_sales_line: DataFrame, dim_date: DataFrame, dim_store: DataFrame, dim_product: DataFrame,
                  dim_customer: DataFrame, dim_promotion: DataFrame) -> MetricView:
    """Sales of the chain by calendar, store, product, customer and promotion."""
    joins = {
        "dt": DimJoin(dim_date, "sales_date", "calendar_date", bounded=True),
        "store": DimJoin(dim_store, "store_id", "store_id"),
        "product": DimJoin(dim_product, "product_id", "product_id"),
        "customer": DimJoin(dim_customer, "customer_id", "customer_id"),
        "promo": DimJoin(dim_promotion, "promotion_id", "promotion_id"),
    }
    fields = {"sales_date": Field(src("sales_date"), display_name="Sales Date"),
              "store_id": Field(src("store_id"), display_name="Store Number", listed=False),
              "product_id": Field(src("product_id"), display_name="Product Number", listed=False)}
    for c in ["day_of_week_name", "fiscal_year", "fiscal_quarter", "fiscal_period", "fiscal_period_name",
              "fiscal_week", "fiscal_week_start_date", "is_last_completed_fiscal_week",
              "is_last_4_completed_fiscal_weeks", "is_current_fiscal_quarter", "is_fiscal_ytd",
              "is_prior_fiscal_ytd"]:
        fields[c] = Field(dim("dt", c), ("dt",), c.replace("_", " ").title())
    for c in ["store_name", "store_format", "region", "country"]:
        fields[c] = Field(dim("store", c), ("store",), c.replace("_", " ").title())
    fields["is_comparable_store"] = Field(dim("store", "is_comparable_store_current_fy"), ("store",),
                                          "Comparable Store")
    for c in ["department", "category", "subcategory", "brand", "product_name", "is_private_label"]:
        fields[c] = Field(dim("product", c), ("product",), c.replace("_", " ").title())
    fields["sales_channel"] = Field(src("sales_channel"), display_name="Sales Channel")
    fields["loyalty_tier"] = Field(dim("customer", "loyalty_tier"), ("customer",), "Loyalty Tier")
    fields["is_loyalty_sale"] = Field(src("is_loyalty_sale"), display_name="Loyalty Sale")
    fields["promotion_name"] = Field(dim("promo", "promotion_name"), ("promo",), "Promotion")
    fields["promotion_mechanic"] = Field(dim("promo", "promotion_mechanic"), ("promo",), "Promotion Mechanic")
    fields["is_promo_sale"] = Field(src("is_promo_sale"), display_name="Promotional Sale")

    net = "net_sales_amount_usd"
    is_sale = src("line_type") == F.lit("Sale")
    measures = {
        "net_sales": Measure(F.sum(src(net)), display_name="Net Sales", comment="Sales after discounts, USD."),
        "gross_sales": Measure(F.sum(src("gross_sales_amount_usd")), display_name="Gross Sales"),
        "discount_amount": Measure(F.sum(src("discount_amount_usd")), display_name="Discount Amount"),
        "units_sold": Measure(F.sum(src("quantity_units")), display_name="Units Sold"),
        "transactions": Measure(F.count_distinct(F.when(is_sale, src("transaction_id"))),
                                display_name="Transactions",
                                comment="Counts a receipt or web order once if it sold anything; pure returns don't count."),
        "average_basket_value": Measure(compose=lambda m: ratio(m["net_sales"], m["transactions"]),
                                        uses=("net_sales", "transactions"), display_name="Average Basket Value"),
        "units_per_transaction": Measure(compose=lambda m: ratio(m["units_sold"], m["transactions"]),
                                         uses=("units_sold", "transactions"), display_name="Units per Transaction"),
        "gross_margin": Measure(F.sum(src("gross_margin_usd")), display_name="Gross Margin"),
        "gross_margin_pct": Measure(compose=lambda m: ratio(m["gross_margin"], m["net_sales"]),
                                    uses=("gross_margin", "net_sales"), display_name="Gross Margin %"),
        "sales_before_returns": Measure(_sum_where(net, is_sale), display_name="Sales Before Returns"),
        "return_amount": Measure(-F.coalesce(_sum_where(net, src("line_type") == F.lit("Return")),
                                             F.lit(0).cast("decimal(18,2)")), display_name="Return Amount"),
        "return_rate": Measure(compose=lambda m: ratio(m["return_amount"], m["sales_before_returns"]),
                               uses=("return_amount", "sales_before_returns"), display_name="Return Rate"),
        "promo_net_sales": Measure(F.coalesce(_sum_where(net, src("is_promo_sale")), F.lit(0).cast("decimal(18,2)")),
                                   display_name="Promotional Net Sales"),
        "promo_sales_share": Measure(compose=lambda m: ratio(m["promo_net_sales"], m["net_sales"]),
                                     uses=("promo_net_sales", "net_sales"), display_name="Promo Sales Share"),
        "online_net_sales": Measure(F.coalesce(_sum_where(net, src("sales_channel") == F.lit("Online")),
                                               F.lit(0).cast("decimal(18,2)")), display_name="Online Net Sales"),
        "online_sales_share": Measure(compose=lambda m: ratio(m["online_net_sales"], m["net_sales"]),
                                      uses=("online_net_sales", "net_sales"), display_name="Online Sales Share"),
        "trading_stores": Measure(F.count_distinct(src("store_id")), display_name="Trading Stores",
                                  comment="Distinct stores with any line; the UNKNOWN store counts as one."),
        "net_sales_per_store": Measure(compose=lambda m: ratio(m["net_sales"], m["trading_stores"]),
                                       uses=("net_sales", "trading_stores"), display_name="Net Sales per Store", listed=False),
        "transactions_approx": Measure(F.approx_count_distinct(F.when(is_sale, src("transaction_id")), 0.01),
                                       display_name="Transactions (approximate)",
                                       comment="HyperLogLog++ estimate, about 1 % relative standard error.", listed=False),
        "customers_approx": Measure(F.approx_count_distinct(
            F.when(src("customer_id") != F.lit("ANONYMOUS"), src("customer_id")), 0.01),
            display_name="Loyalty Customers (approximate)", listed=False),
    }
    return MetricView("sales_metrics", fct_sales_line, joins, _with_synonyms(fields, SALES_SYNONYMS), _with_synonyms(measures, SALES_SYNONYMS),
                      "Sales lines of stores and the web shop, USD, one row per receipt or order line.")


def inventory_metrics(fct_inventory_daily: DataFrame, dim_date: DataFrame, dim_store: DataFrame,
                      dim_product: DataFrame) -> MetricView:
    """Closing stock by calendar, store and product; stock adds up over stores, not days."""
    joins = {
        "dt": DimJoin(dim_date, "snapshot_date", "calendar_date", bounded=True),
        "store": DimJoin(dim_store, "store_id", "store_id"),
        "product": DimJoin(dim_product, "product_id", "product_id"),
    }
    fields = {"snapshot_date": Field(src("snapshot_date"), display_name="Stock Date")}
    for c in ["fiscal_year", "fiscal_week", "fiscal_week_start_date", "is_last_completed_fiscal_week",
              "is_last_4_completed_fiscal_weeks"]:
        fields[c] = Field(dim("dt", c), ("dt",), c.replace("_", " ").title(),
                          listed=c != "fiscal_week_start_date")
    for c in ["store_name", "store_format", "region"]:
        fields[c] = Field(dim("store", c), ("store",), c.replace("_", " ").title())
    for c in ["department", "category", "subcategory", "brand", "product_name"]:
        fields[c] = Field(dim("product", c), ("product",), c.replace("_", " ").title())
    oos = src("is_out_of_stock")
    measures = {
        "on_hand_units": Measure(F.sum(src("on_hand_units")), last_by="snapshot_date",
                                 display_name="Stock on Hand (Units)",
                                 comment="Closing units; over several days the latest day is taken."),
        "on_hand_value": Measure(F.sum(src("on_hand_value_usd")), last_by="snapshot_date",
                                 display_name="Stock Value", comment="Closing units times standard cost in USD, latest day only."),
        "out_of_stock_rate": Measure(F.avg(F.when(oos, F.lit(1.0)).otherwise(F.lit(0.0))),
                                     display_name="Out-of-Stock Rate"),
        "out_of_stock_days": Measure(F.count(F.when(oos, F.lit(1))), display_name="Out-of-Stock Days"),
        "stock_rows": Measure(F.count(F.lit(1)), display_name="Store-Product-Days", listed=False),
        "seven_day_sum_units": Measure(F.sum(src("on_hand_units")), display_name="Sum of Daily Stock (not stock)",
                                       comment="Daily stock summed over days; only to show why stock is not summed.", listed=False),
        "last_snapshot_date": Measure(F.max(src("snapshot_date")), display_name="Last Stock Date", listed=False),
    }
    return MetricView("inventory_metrics", fct_inventory_daily, joins, _with_synonyms(fields, STOCK_SYNONYMS), _with_synonyms(measures, STOCK_SYNONYMS),
                      "What each store holds of each product at closing time; never summed over days.")
