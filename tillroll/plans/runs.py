"""Stateful runs of the whole job: silver rebuilt, gold loaded by keyed writes.

Layout under an output root::

    silver/<table>            rebuilt in full on every run
    restricted/<table>        personal data, kept apart from the general tables
    gold/<table>              dimensions (upserted) and facts (partitioned by month)
    state/sales_watermark     one row per run: the highest landing time loaded
    state/runs                one row per run and table: rows after the run

Dimensions load before facts; foreign keys are checked at the end and the run
fails on any orphan.  A run that finds no new till or web lines changes nothing.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import DEFAULT_AS_OF
from tillroll.contracts import CONTRACTS, GOLD_ORDER
from tillroll.operators.load import after_watermark, insert_missing, max_value, require_unique_keys, upsert
from tillroll.plans import gold, quality
from tillroll.plans.star import Layers
from tillroll.sources.tables import (MONTH, append_table, by_month, materialise, month_of, read_table, table_path,
                                     write_months, write_table)

SILVER_TABLES = ["fiscal_calendar", "fx_rate_daily", "store_history", "product", "product_cost", "promotion",
                 "promotion_item", "loyalty_member", "pos_sales_line", "quarantine_pos_sales_line",
                 "online_sales_line", "inventory_daily"]
RESTRICTED_TABLES = ["loyalty_member_restricted"]
FACT_PARTITION = {"fct_sales_line": "sales_date", "fct_inventory_daily": "snapshot_date"}
GOLD_KEYS = {name: list(CONTRACTS[name].keys) for name in GOLD_ORDER}


class SilverTables:
    """Silver tables as written by a run (the lineage is cut at this layer)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        layer = "restricted" if name in RESTRICTED_TABLES else "silver"
        return self.spark.read.parquet(table_path(self.root, layer, name))


class GoldTables:
    """Gold tables of an output root, with the contract's columns (partition columns dropped)."""

    def __init__(self, spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF):
        self.spark, self.root, self.as_of = spark, root, as_of

    def __getattr__(self, name: str) -> DataFrame:
        if name not in CONTRACTS:
            raise AttributeError(name)
        df = self.spark.read.parquet(table_path(self.root, "gold", name))
        return df.select(*CONTRACTS[name].names)


# ------------------------------------------------------------------ keyed table loads

def load_dimension(spark: SparkSession, path: str, members: DataFrame, keys: list[str],
                   reserved: DataFrame | None = None, insert_only: DataFrame | None = None) -> None:
    """Upsert ``members``; add ``reserved`` and ``insert_only`` rows only where the key is absent."""
    existing = read_table(spark, path)
    merged = upsert(existing, members, keys)
    for extra in (reserved, insert_only):
        if extra is not None:
            merged = insert_missing(merged, extra.select(*merged.columns), keys)
    write_table(merged, path, reads_itself=existing is not None)


def load_fact(spark: SparkSession, path: str, rows: DataFrame, current: DataFrame, keys: list[str],
              date_col: str) -> int:
    """Upsert fact rows by key and remove those that ``current`` no longer has, rewriting only the months touched.

    ``current`` holds the keys of every line that counts today; a stored line without
    one was cancelled, corrected or rejected since it was loaded.  A first load is written
    as it comes; a later increment is stored once (it feeds both the month list and the merge).  Months touched are
    those of incoming rows and of stored rows they replace or withdraw; the list is
    bounded by the calendar, so collecting it is safe.  Returns the number of incoming rows.
    """
    incoming, existing = rows.withColumn(MONTH, month_of(date_col)), read_table(spark, path)
    if existing is None:
        require_unique_keys(incoming, keys)
        write_table(incoming, path, [MONTH])
        return read_table(spark, path, incoming.schema).count()
    incoming = materialise(incoming)
    require_unique_keys(incoming, keys)
    n = incoming.count()
    # A month whose stored rows all stay and that gets no new ones is left alone.
    stay = existing.select(*keys, MONTH).join(current.select(*keys), keys, "left_semi").join(incoming.select(*keys), keys, "left_anti")
    staying = dict(stay.groupBy(MONTH).count().collect())
    stored = dict(existing.groupBy(MONTH).count().collect())
    arriving = {r[0] for r in incoming.select(MONTH).distinct().collect()}
    months = sorted(arriving | {month for month, rows in stored.items() if staying.get(month, 0) < rows})
    mixed = [month for month in months if month in staying]
    if mixed:
        old = existing.where(F.col(MONTH).isin(mixed)).join(current.select(*keys), keys, "left_semi")
        old = old.join(incoming.select(*keys), keys, "left_anti").select(*incoming.columns)
        incoming = materialise(old.hint("rebalance", MONTH)).unionByName(incoming)
    if months:
        write_months(incoming, path, months)
    return n


def current_watermark(spark: SparkSession, root: str):
    state = read_table(spark, table_path(root, "state", "sales_watermark"))
    return None if state is None else max_value(state, "watermark")


# ------------------------------------------------------------------ the run

def run_pipeline(spark: SparkSession, raw_root: str, out_root: str, as_of: date = DEFAULT_AS_OF,
                 reprocess_since: datetime | None = None, run_id: str | None = None) -> DataFrame:
    """Build silver, load gold, check foreign keys; return rows per table after the run.

    Sales lines load when landed after the stored watermark; with
    ``reprocess_since``, every kept line landed at or after that time is computed
    again with the current dimensions and rates (the watermark never moves back).
    """
    run_id = run_id or uuid.uuid4().hex[:12]
    built = Layers(spark, raw_root, as_of)

    # silver: rebuilt in full, then read back so gold plans start from stored tables
    for name in SILVER_TABLES:
        rows = getattr(built, name)
        # Till lines stay as they landed, web orders were dealt out: their lines are arranged by month again.
        write_table(by_month(rows, "sales_date") if name == "online_sales_line" else rows, table_path(out_root, "silver", name))
    for name in RESTRICTED_TABLES:
        write_table(getattr(built, name), table_path(out_root, "restricted", name))
    s = SilverTables(spark, out_root)

    # dimensions first
    dims = {
        "dim_date": gold.dim_date(s.fiscal_calendar, as_of),
        "dim_store": gold.dim_store_members(s.store_history, as_of),
        "dim_product": gold.dim_product_members(s.product),
        "dim_promotion": s.promotion.select("promotion_id", "promotion_name", "promotion_mechanic", "start_date",
                                            "end_date"),
    }
    reserved = {
        "dim_store": gold.unknown_store(spark, dims["dim_store"].schema),
        "dim_product": gold.dim_product(s.product).where(F.col("product_id") == gold.UNKNOWN),
        "dim_promotion": gold.dim_promotion(s.promotion).where(F.col("promotion_id") == gold.NO_PROMO),
    }
    for name, members in dims.items():
        load_dimension(spark, table_path(out_root, "gold", name), members, GOLD_KEYS[name], reserved.get(name))

    watermark = current_watermark(spark, out_root)
    kept = gold.kept_sales_lines(s.pos_sales_line, s.online_sales_line)
    if reprocess_since is not None:
        increment = kept.where(F.col("_ingested_at") >= F.lit(reprocess_since))
    else:
        increment = after_watermark(kept, "_ingested_at", watermark)

    members = gold.dim_customer_members(s.loyalty_member)
    anonymous = gold.anonymous_customer(spark, members.schema)
    g = GoldTables(spark, out_root, as_of)
    known = members.select("customer_id").unionByName(anonymous.select("customer_id"))
    placeholders = gold.customer_placeholders(increment, known, members.schema)
    load_dimension(spark, table_path(out_root, "gold", "dim_customer"), members, ["customer_id"],
                   reserved=anonymous, insert_only=placeholders)

    # facts
    fact_rows = gold.fct_sales_line(increment, g.dim_store, g.dim_product, g.dim_promotion, s.product_cost)
    loaded = load_fact(spark, table_path(out_root, "gold", "fct_sales_line"), fact_rows, kept, ["sales_line_id"],
                       "sales_date")
    stock_rows = gold.fct_inventory_daily(built.stock_readings, g.dim_store, g.dim_product, s.product_cost)
    write_table(stock_rows.withColumn(MONTH, month_of("snapshot_date")).hint("rebalance", MONTH),
                table_path(out_root, "gold", "fct_inventory_daily"), [MONTH])
    if loaded:
        new_mark = max_value(increment, "_ingested_at")
        if watermark is not None and new_mark is not None and new_mark < watermark:
            new_mark = watermark
        append_table(spark.createDataFrame([(run_id, new_mark)], "run_id string, watermark timestamp"),
                     table_path(out_root, "state", "sales_watermark"))

    # checks at the end
    quality.assert_no_orphans(quality.foreign_key_check(g))
    return record_run(spark, out_root, run_id)


def record_run(spark: SparkSession, out_root: str, run_id: str) -> DataFrame:
    """Append and return the row counts of every table after the run."""
    g = GoldTables(spark, out_root)
    s = SilverTables(spark, out_root)
    parts = []
    for layer, names, src in (("silver", SILVER_TABLES + RESTRICTED_TABLES, s), ("gold", GOLD_ORDER, g)):
        for name in names:
            parts.append(getattr(src, name).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows"))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    stamp = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
    counts = materialise(counts.select(F.lit(run_id).alias("run_id"), F.lit(stamp).alias("finished_at"), "*"))
    append_table(counts, table_path(out_root, "state", "runs"))
    return counts


def table_fingerprint(df: DataFrame) -> DataFrame:
    """Row count and an order-independent content hash of a table (one aggregate)."""
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sum(h.cast("decimal(38,0)")).cast("string").alias("content"))
