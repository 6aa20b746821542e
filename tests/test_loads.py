"""Stars loaded in steps against stars built from all files at once."""

from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from tillroll import queries
from tillroll.contracts import GOLD_ORDER
from tillroll.plans import loads, reports
from tillroll.plans.star import Layers, StoredStar

MORE_FILES = {"pos_tlog": "pos_corrections", "ecom_orders": "ecom_updates", "inv_snapshots": "inv_recounts"}


def landed(spark, folder, until=None):
    """All feeds with their corrections, as far as they had landed at ``until``."""
    raw = Layers(spark, folder).raw
    feeds = {name: raw[name].unionByName(raw[more]) for name, more in MORE_FILES.items()}
    feeds |= {name: raw[name] for name in ("crm_members", "store_master")}
    return Layers(spark, folder).over(**{n: t if until is None else t.where(F.col("_ingested_at") <= until) for n, t in feeds.items()})


def same_rows(a, b):
    return Counter(a.collect()) == Counter(b.select(*a.columns).collect())


def files_of(table):
    return sorted(table.select("_metadata.file_path").distinct().toPandas()["file_path"])


def plain_changes(before, after, day, money):
    """Changes per month, reckoned by set difference of two full builds."""
    columns = [c for c in after.columns if not c.endswith("ingested_at")]
    found = {}
    before, after = Counter(before.select(*columns).collect()), Counter(after.select(*columns).collect())
    for i, rows in enumerate((before, before - after, after - before, after)):
        for row, n in rows.items():
            counts = found.setdefault(row[day].replace(day=1) if day else None, [0, 0, 0, 0, 0 if money else None])
            counts[i] += n
            if money and i in (0, 3):
                counts[4] += n * (row.net_sales_amount_usd or 0) * (1 if i else -1)
    return {month: tuple(counts) for month, counts in found.items()}


def test_changes_and_tables_equal_those_of_full_builds(spark, data_root):
    since = datetime(2026, 8, 10)
    folder, found = f"{data_root}/odd", {}
    for r in queries.incremental_load_changes(spark, folder, since).collect():
        found.setdefault(r.table_name, {})[r.month] = tuple(r)[2:]
    before, after = landed(spark, folder, since), landed(spark, folder)
    for name, day in (("fct_sales_line", "sales_date"), ("fct_inventory_daily", "snapshot_date"), ("dim_store", None), ("dim_customer", None)):
        expected = plain_changes(getattr(before, name), getattr(after, name), day, name == "fct_sales_line")
        assert found[name] == expected, name


def test_a_load_touches_its_months_only(spark, data_root, tmp_path):
    folder, root = f"{data_root}/sf0.001", f"{tmp_path}/star"
    loads.load_new_files(landed(spark, folder, datetime(2026, 9, 1)), root)
    early = StoredStar(spark, root).during("calendar_date < '2026-06-01'")
    files = files_of(early.fct_sales_line)
    loads.load_new_files(landed(spark, folder), root)
    star, full = StoredStar(spark, root), landed(spark, folder)
    assert len(files) > 10 and len(set(files) & set(files_of(star.fct_sales_line))) > 0.7 * len(files)
    for name in GOLD_ORDER:
        assert same_rows(getattr(star, name), getattr(full, name)), name

    files = {name: files_of(getattr(star, name)) for name in GOLD_ORDER}
    again = loads.load_new_files(landed(spark, folder), root)
    assert again.where("rows_withdrawn + rows_new > 0").count() == 0
    assert {name: files_of(getattr(star, name)) for name in GOLD_ORDER} == files


def test_changed_references_restate_earlier_months(spark, data_root, tmp_path):
    """A store moves to another region, a product costs more and another is no longer known."""
    folder, root = f"{data_root}/sf0.001", f"{tmp_path}/star"
    first = Layers(spark, folder)
    loads.load_new_files(first, root)
    product = first.fct_sales_line.groupBy("product_id").count().orderBy(F.desc("count"), "product_id").where("product_id != 'UNKNOWN'").limit(2).collect()
    moved = first.raw["store_master"].withColumn("rgn_cd", F.when(F.col("str_nbr").endswith("999"), F.lit("XX")).otherwise(F.col("rgn_cd")))
    dearer = F.when(F.col("matnr") == product[0][0], F.lit("1.2500")).otherwise(F.col("std_cost"))
    second = first.over(store_master=moved, cost_history=first.raw["cost_history"].withColumn("std_cost", dearer),
                        product_master=first.raw["product_master"].where(F.col("matnr") != product[1][0]))
    changes = loads.load_new_files(second, root)
    assert changes.where("table_name = 'fct_sales_line' AND rows_new > 0").count() > 10
    for name in ("fct_sales_line", "fct_inventory_daily"):
        assert same_rows(getattr(StoredStar(spark, root), name), getattr(second, name)), name


def test_reports_from_the_stored_star(spark, data_root, tmp_path):
    folder, root = f"{data_root}/sf0.001", f"{tmp_path}/star"
    rows = queries.standard_report_pack(spark, folder, root=root).collect()
    assert sorted(queries.standard_report_pack(spark, folder, root=root).collect()) == sorted(rows)
    layers = Layers(spark, folder)
    for report in reports.STANDARD_REPORTS:
        written, plain = spark.read.parquet(f"{root}/reports/{report.__name__}"), report(layers)
        found = next(r for r in rows if r.report == report.__name__)
        assert sorted(map(str, written.collect())) == sorted(map(str, plain.collect())), report.__name__
        assert found.row_count == written.count()
        assert found.net_sales == (written.agg(F.sum("net_sales")).first()[0] if "net_sales" in written.columns else None)
    week = StoredStar(spark, root).during("is_last_completed_fiscal_week")
    assert len({f.split("part_month=")[1][:7] for f in files_of(week.fct_sales_line)}) <= 2


def test_empty_feeds(spark, data_root, tmp_path):
    layers = Layers(spark, f"{data_root}/sf0.001")
    layers = layers.over(**{name: layers.raw[name].limit(0) for name in MORE_FILES})
    loads.load_new_files(layers, f"{tmp_path}/star")
    assert StoredStar(spark, f"{tmp_path}/star").fct_sales_line.count() == 0
    assert loads.load_new_files(layers, f"{tmp_path}/star").where("rows_new > 0").count() == 0
