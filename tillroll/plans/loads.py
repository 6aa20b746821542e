"""Bring a stored star schema up to date with the feed files that landed since its last load.

Layout under the root of a star::

    rows/<feed>         landed rows of the growing feeds, filed by load and by the month of their day
    gold/<table>        the star schema, facts in one folder per month
    state/customers     who bought in which month
    state/references    a hash of everything that facts take from dimensions, costs and rates
    state/files         the files loaded so far, written last

A load files the rows of new files and builds the months that they touch from all rows filed
there.  Months are built again as well if what they take from a dimension has changed, as
when a store moves to another region or an unknown product becomes known.  So the star equals
one built from all files at once, while a load reads and writes its own months only.  A month
that comes out as it was is not written.  A load that was stopped is simply run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.contracts import CONTRACTS, enforce
from tillroll.functions.columns import strict_date
from tillroll.plans import gold, quality, silver
from tillroll.plans.star import DAY_OF_FACT, Layers, StoredStar, stored_table
from tillroll.sources.tables import MONTH, append_table, by_month, materialise, month_of, read_table, replace_months, table_path, write_months, write_table
from tillroll.streaming.facts import KeptRows, filed_orders

# The fact that each growing feed ends in.
FACT_OF = {"pos_tlog": "fct_sales_line", "ecom_orders": "fct_sales_line", "inv_snapshots": "fct_inventory_daily"}
DAY_OF = {"pos_tlog": "trx_dt", "inv_snapshots": "snap_dt"}
# The member that stands for keys without a dimension row.
RESERVED = {"store_id": gold.UNKNOWN, "product_id": gold.UNKNOWN, "promotion_id": gold.NO_PROMO}


class _Load:
    """One load of the files in ``landed`` that the star under ``root`` doesn't have yet."""

    def __init__(self, landed: Layers, root: str):
        self.landed, self.root, self.spark = landed, root.rstrip("/"), landed.spark
        self.star = StoredStar(self.spark, root, landed.as_of)
        self.kept = {feed: KeptRows(self.spark, self.root, feed) for feed in FACT_OF}
        self.files = read_table(self.spark, self._state("files"))
        self.number = 0 if self.files is None else 1 + (self.files.agg(F.max("load")).first()[0] or 0)

    def _state(self, name: str) -> str:
        return table_path(self.root, "state", name)

    def _gold(self, name: str) -> str:
        return table_path(self.root, "gold", name)

    def new_files(self) -> DataFrame:
        """``feed``, ``file`` and ``landed_at`` of files not loaded before.

        Files land in the order of their landing times, so earlier files are not even listed.
        """
        found = []
        for feed in FACT_OF:
            rows = self.landed.raw[feed]
            if self.files is not None:
                last = self.files.where(F.col("feed") == feed).agg(F.max("landed_at")).first()[0]
                rows = rows if last is None else rows.where(F.col("_ingested_at") >= F.lit(last))
            found.append(rows.groupBy(F.lit(feed).alias("feed"), F.col("_source_file").alias("file")).agg(F.max("_ingested_at").alias("landed_at")))
        found = reduce(DataFrame.unionByName, found)
        if self.files is not None:
            found = found.join(self.files.select("feed", "file"), ["feed", "file"], "left_anti")
        return materialise(found.withColumn("load", F.lit(self.number)))

    def file_rows(self, files: DataFrame) -> dict[str, set[str]]:
        """File the rows of new files by month; the months of each fact that they touch."""
        touched = {fact: set() for fact in FACT_OF.values()}
        for feed, first in files.groupBy("feed").agg(F.min("landed_at")).collect():
            names = files.where(F.col("feed") == feed).select(F.col("file").alias("_source_file"))
            rows = self.landed.raw[feed].join(names, "_source_file", "left_semi")
            if self.files is not None:
                rows = rows.where(F.col("_ingested_at") >= F.lit(first))
            if feed in DAY_OF:
                rows = rows.withColumn(MONTH, month_of(strict_date(DAY_OF[feed], "yyyyMMdd")))
            else:
                rows = filed_orders(rows, self.kept[feed].read().where(F.col("batch") < self.number))
            touched[FACT_OF[feed]] |= set(self.kept[feed].add(rows, self.number))
        return touched

    def references(self) -> DataFrame:
        """``field``, ``id``, ``part`` and a ``hash`` of what facts take from each member of a dimension, cost and rate."""
        def part(rows: DataFrame, field: str, key, name: str, *taken: str) -> DataFrame:
            content = F.sum(F.xxhash64(*taken).cast("decimal(38,0)"))
            return rows.groupBy(key.alias("id")).agg(content.alias("hash")).select(F.lit(field).alias("field"), "id", F.lit(name).alias("part"), "hash")

        built = self.landed
        return materialise(reduce(DataFrame.unionByName, [
            part(built.dim_store, "store_id", F.col("store_id"), "member", "region"),
            part(built.dim_product, "product_id", F.col("product_id"), "member", "product_status"),
            part(built.product_cost, "product_id", F.col("product_id"), "cost", "valid_from", "valid_to", "unit_cost_usd"),
            part(built.dim_promotion, "promotion_id", F.col("promotion_id"), "member", "promotion_id"),
            part(built.fx_rate_daily, MONTH, month_of("rate_date"), "rate", "rate_date", "from_currency", "rate_to_usd")]))

    def months_restated(self, references: DataFrame, fact: str) -> set[str]:
        """Months of a stored fact with a key whose reference data are new, changed or gone."""
        before, rows = read_table(self.spark, self._state("references")), stored_table(self.spark, self.root, fact)
        if before is None or rows is None:
            return set()
        keys = ["field", "id", "part"]
        changed = references.join(before.withColumnRenamed("hash", "old"), keys, "full").where(~F.col("hash").eqNullSafe(F.col("old")))
        changed = materialise(changed.select("field", "id", F.col("old").isNull().alias("is_new")))
        if changed.isEmpty():
            return set()
        months = [changed.where(F.col("field") == MONTH).select(F.col("id").alias(MONTH))]
        for field in [f for f in RESERVED if f in rows.columns]:
            here = changed.where(F.col("field") == field)
            # Rows of a new member were filed under the reserved one so far.
            ids = here.select("id").union(here.where("is_new").select(F.lit(RESERVED[field]))).distinct()
            months.append(rows.select(MONTH, F.col(field).alias("id")).join(ids, "id", "left_semi").select(MONTH))
        return {r[0] for r in reduce(DataFrame.union, months).distinct().collect()}

    def replace_dimension(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a dimension unless it is as before; its changes."""
        rows, old = materialise(enforce(rows, CONTRACTS[name])), stored_table(self.spark, self.root, name)
        changes = materialise(differences(name, old, rows))
        if old is None or changes.where("rows_withdrawn + rows_new > 0").count():
            write_table(rows, self._gold(name))
        return changes

    def replace_fact(self, name: str, rows: DataFrame, months: list[str]) -> DataFrame:
        """Write those of ``months`` that come out otherwise than before; the changes of all months."""
        rows = materialise(enforce(rows, CONTRACTS[name]).withColumn(MONTH, month_of(DAY_OF_FACT[name])))
        old = stored_table(self.spark, self.root, name)
        # Rows are compared in the months where their hashes don't add up to the same.
        after = rows.groupBy(MONTH).agg(*_content(rows))
        before = after.limit(0) if old is None else old.where(F.col(MONTH).isin(months)).groupBy(MONTH).agg(*_content(rows))
        same = after.join(before, after.columns, "left_semi").select(MONTH)
        other = {r[0] for r in after.select(MONTH).union(before.select(MONTH)).join(same, MONTH, "left_anti").distinct().collect()}
        other = sorted(other)
        changed = F.col(MONTH).isin(other) if other else F.lit(False)
        changes = [differences(name, None if old is None else old.where(changed), rows.where(changed), MONTH)]
        if old is not None:
            still = old.where(~changed).groupBy(MONTH).agg(F.count("*").alias("n"))
            none, money = F.lit(0).cast("bigint"), F.lit(0 if "net_sales_amount_usd" in rows.columns else None).cast("decimal(38,2)")
            changes.append(still.select(F.lit(name), MONTH, "n", none, none, "n", money))
        changes = materialise(reduce(DataFrame.union, changes))
        if other or old is None:
            write_months(rows.where(changed), self._gold(name), other)
        return changes

    def run(self) -> DataFrame:
        files = self.new_files()
        touched = self.file_rows(files)
        references = self.references()
        restated = {fact: self.months_restated(references, fact) for fact in touched}
        months = {fact: sorted(touched[fact] | restated[fact]) for fact in touched}
        built, star = self.landed, self.star

        # Dimensions first; customers are also those of the lines to load.
        changes = [self.replace_dimension(name, getattr(built, name)) for name in ("dim_date", "dim_store", "dim_product", "dim_promotion")]
        till, web = (self.kept[feed].of(months["fct_sales_line"]) for feed in ("pos_tlog", "ecom_orders"))
        till, web = silver.pos_sales_line(silver.pos_checked(till, built.fx_rate_daily)), silver.online_sales_line(web, built.fx_rate_daily)
        # Till lines still lie by month, as their rows were filed.
        lines = materialise(gold.kept_sales_lines(till, by_month(web, "sales_date")))
        buyers = lines.select("customer_id", month_of("sales_date").alias(MONTH)).distinct()
        if months["fct_sales_line"] or self.files is None:
            replace_months(buyers, self._state("customers"), months["fct_sales_line"])
        buyers = read_table(self.spark, self._state("customers"), buyers.schema)
        changes.append(self.replace_dimension("dim_customer", gold.dim_customer(built.loyalty_member, buyers)))

        sales = gold.fct_sales_line(lines, star.dim_store, star.dim_product, star.dim_promotion, built.product_cost)
        readings = silver.stock_readings(self.kept["inv_snapshots"].of(months["fct_inventory_daily"]))
        stock = gold.fct_inventory_daily(readings, star.dim_store, star.dim_product, built.product_cost)
        stock = by_month(stock, "snapshot_date")
        changes.append(self.replace_fact("fct_sales_line", sales, months["fct_sales_line"]))
        changes.append(self.replace_fact("fct_inventory_daily", stock, months["fct_inventory_daily"]))

        # Keys of other months still have their members, or these months would have been built again.
        loaded = sorted({m for fact in months.values() for m in fact if m != "undated"})
        if loaded:
            quality.assert_no_orphans(quality.foreign_key_check(StoredStar(self.spark, self.root, built.as_of, (loaded[0], loaded[-1]))))
        write_table(references, self._state("references"))
        append_table(files, self._state("files"))
        return reduce(DataFrame.union, changes)


def _content(rows: DataFrame) -> list:
    return [F.count("*").alias("n"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("content")]


def differences(name: str, old: DataFrame | None, new: DataFrame, by: str | None = None) -> DataFrame:
    """Rows of a table before and after a load, those withdrawn and those new, for each value of ``by``.

    Equal rows pair off one to one.  Landing times are left out of the comparison.  Where nothing
    was stored before, rows are counted where they lie.
    """
    columns = [c for c in new.columns if c != by and not c.endswith("ingested_at")]
    group = F.lit(None).cast("string") if by is None else F.col(by)
    if old is None:
        rows, none = F.count("*"), F.lit(0).cast("bigint")
        money = F.coalesce(F.sum("net_sales_amount_usd"), F.lit(0)) if "net_sales_amount_usd" in columns else F.lit(None)
        return new.groupBy(group.alias(MONTH)).agg(
            none.alias("rows_before"), none.alias("rows_withdrawn"), rows.alias("rows_new"), rows.alias("rows_after"),
            money.cast("decimal(38,2)").alias("net_sales_change")).select(F.lit(name).alias("table_name"), "*")

    def side(rows: DataFrame, before: int) -> DataFrame:
        return rows.select(group.alias(MONTH), *columns, F.lit(before).alias("before"), F.lit(1 - before).alias("after"))

    both = side(old, 1).unionByName(side(new, 0))
    pairs = both.groupBy(MONTH, *columns).agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    more = F.col("after") - F.col("before")
    money = F.coalesce(F.sum(F.col("net_sales_amount_usd") * more), F.lit(0)) if "net_sales_amount_usd" in columns else F.lit(None)
    return pairs.groupBy(MONTH).agg(
        F.sum("before").alias("rows_before"), F.sum(F.greatest(-more, F.lit(0))).alias("rows_withdrawn"),
        F.sum(F.greatest(more, F.lit(0))).alias("rows_new"), F.sum("after").alias("rows_after"),
        money.cast("decimal(38,2)").alias("net_sales_change")).select(F.lit(name).alias("table_name"), "*")


def load_new_files(landed: Layers, root: str) -> DataFrame:
    """Load what landed since the last load into the star under ``root``; fails if a key has no dimension row.

    Returns one row per table and month (null for dimensions): ``rows_before``,
    ``rows_withdrawn``, ``rows_new``, ``rows_after`` and ``net_sales_change``.  The first load
    builds everything; with nothing new, nothing is written and all rows count as before.
    """
    changes = _Load(landed, root).run()
    return changes.withColumnRenamed(MONTH, "month").withColumn("month", F.concat("month", F.lit("-01")).cast("date"))
