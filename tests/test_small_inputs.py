"""Jobs over small made-up inputs, with expected results written out."""

from datetime import date, datetime

import pytest

from tillroll import queries
from tillroll.plans import finance, quality, reports
from tillroll.plans.star import Layers

FINANCE = "cal_dt string, fisc_yr string, fisc_qtr string, fisc_prd string, fisc_prd_nm string, fisc_wk string, " \
    "fisc_wk_start string, _source_file string, _row_number int, _ingested_at timestamp"


def delivered(day, period, name, row, when, year="FY2026", week="W01"):
    """A made-up row of the finance calendar."""
    return (day, year, "Q1", period, name, week, " 01/02/2026", "finance/a.csv", row, datetime(2026, 1, when))


def test_latest_delivery_of_a_day_counts(spark):
    rows = [delivered("01/02/2026", "P01", "Feb", 1, 5), delivered(" 02/02/2026 ", "P01", "Feb", 2, 5),
            delivered("02/02/2026", "P02", " Mar", 1, 6), delivered("02/02/2026", "P03", "Apr", 9, 5)]
    result = finance.delivered_calendar(spark.createDataFrame(rows, FINANCE)).orderBy("calendar_date").collect()
    assert [tuple(r) for r in result] == [
        (date(2026, 2, 1), 2026, 1, 1, "P01 Feb", 1, date(2026, 2, 1), 1, "Sunday"),
        (date(2026, 2, 2), 2026, 1, 2, "P02 Mar", 1, date(2026, 2, 1), 2, "Monday")]


def test_unreadable_deliveries_are_refused(spark):
    good = delivered("01/02/2026", "P01", "Feb", 1, 5)
    for bad in (delivered("2026-02-02", "P01", "Feb", 2, 5), delivered("30/02/2026", "P01", "Feb", 2, 5),
                delivered("02/02/2026", "P01", "Feb", 2, 5, year="2026"), delivered("02/02/2026", "P01", "Feb", 2, 5, week=None)):
        with pytest.raises(Exception, match="unreadable"):
            finance.delivered_calendar(spark.createDataFrame([good, bad], FINANCE)).collect()


def test_day_types_add_up_to_all_comparable_sales(spark, data_root):
    layers = Layers(spark, f"{data_root}/sf0.001")
    rows = reports.comparable_sales_by_day_type(layers).collect()
    stores = layers.dim_store.where("is_comparable_store_current_fy").select("store_id")
    total = layers.fct_sales_line.join(stores, "store_id", "left_semi").agg({"net_sales_amount_usd": "sum"}).first()[0]
    assert sum(r.net_sales for r in rows) == total
    assert {r.day_type for r in rows} == {"Weekday", "Weekend"}


def test_reports_read_only_their_days(spark, data_root):
    """A report over the days of its period gives what it gives over the whole history."""
    whole = Layers(spark, f"{data_root}/sf0.001")
    week = whole.during("is_last_completed_fiscal_week")
    assert 0 < week.raw["pos_tlog"].count() < whole.raw["pos_tlog"].count() / 10
    for report in (reports.region_sales_margin_last_week, reports.department_stock_last_week):
        assert sorted(map(str, report(week).collect())) == sorted(map(str, report(whole).collect()))


def test_a_store_without_a_name_has_no_report(spark, data_root):
    layers = Layers(spark, f"{data_root}/sf0.001")
    nameless = layers.over(store_master=layers.raw["store_master"].where("trim(str_nbr) NOT LIKE '%999'"))
    assert reports.store_sales_ytd(nameless).count() == 0


def test_an_order_without_status_counts_on_both_sides(spark, data_root):
    order = '{"orderId":"1","orderTs":"2026-03-01T22:10:05-05:00","fulfilmentStoreId":"12","currency":"USD",' \
        '"lines":[{"lineNo":"1","sku":"5","qty":"1","unitPrice":"4.00","lineTotal":"4.00","discount":"0.50"}]}'
    landed = spark.createDataFrame([(order, "ecommerce/a.ndjson", 1, datetime(2026, 3, 2))],
                                   "value string, _source_file string, _row_number int, _ingested_at timestamp")
    layers = Layers(spark, f"{data_root}/sf0.001")
    layers = layers.over(ecom_orders=landed, pos_tlog=layers.raw["pos_tlog"].limit(0))
    result = quality.raw_to_gold_reconciliation(layers).first()
    assert (float(result.raw_net), float(result.gold_net), result.passed) == (3.5, 3.5, True)


def test_receipt_trace_accounts_for_every_raw_row(spark, data_root):
    rows = queries.receipt_trace(spark, f"{data_root}/sf0.001").collect()
    assert rows and {r.stage_kept for r in rows} <= {"fact", "silver", "quarantine", "duplicate"}
    assert len({(r._source_file, r._row_number) for r in rows}) == len(rows)
