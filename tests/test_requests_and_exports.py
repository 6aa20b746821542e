"""Metric requests, the like-for-like table function, receipt traces and snapshots."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tillroll import queries
from tillroll.plans import exports, reports, trace
from tillroll.plans.star import Layers


@pytest.fixture(scope="module")
def layers(spark, data_root):
    return Layers(spark, f"{data_root}/sf0.001").keep("fct_sales_line", "fct_inventory_daily")


def test_sales_request(layers):
    request = {"view": "sales", "fields": {"where": "region"}, "measures": ["net_sales", "transactions"], "limit": 2,
               "filters": [("sales_date", "between", ("2026-01-01", "2026-03-31")), ("sales_date", "!=", "2026-02-01"), ("sales_channel", "=", "Online")],
               "order_by": [("net_sales", "desc")]}
    expected = {}
    for r in layers.fct_sales_line.where("sales_date BETWEEN '2026-01-01' AND '2026-03-31' AND sales_date <> '2026-02-01' AND sales_channel = 'Online'").collect():
        net, receipts = expected.setdefault(r.region, (0, set()))
        expected[r.region] = net + r.net_sales_amount_usd, receipts | ({r.transaction_id} if r.line_type == "Sale" else set())
    expected = sorted(((region, net, len(receipts)) for region, (net, receipts) in expected.items()), key=lambda r: -r[1])[:2]
    result = reports.metric_request(layers, request)
    assert result.columns == ["where", "net_sales", "transactions"]
    assert [tuple(r) for r in result.collect()] == expected


def test_stock_request_takes_the_last_day(layers):
    request = {"view": "stock", "measures": ["on_hand_units"], "filters": [("is_last_completed_fiscal_week", "=", True)]}
    last = layers.fct_inventory_daily.agg(F.max("snapshot_date")).first()[0]
    expected = layers.fct_inventory_daily.where(F.col("snapshot_date") == last).agg(F.sum("on_hand_units")).first()[0]
    assert last == datetime(2026, 9, 26).date()
    assert reports.metric_request(layers, request).first()[0] == expected
    top = queries.stock_view_query(layers.spark, layers.raw.root).collect()
    assert 0 < len(top) <= 20 and [r.out_of_stock_days for r in top] == sorted((r.out_of_stock_days for r in top), reverse=True)


def test_unknown_names_are_refused(layers):
    for wrong in ({"view": "staff"}, {"view": "sales", "columns": []}, {"view": "sales", "fields": ["colour"]}, {"view": "stock", "measures": ["net_sales"]},
                  {"view": "sales", "filters": [("region", "~", "x")]}, {"view": "sales", "measures": ["net_sales"], "order_by": ["region"]}):
        with pytest.raises(ValueError, match="unknown"):
            reports.metric_request(layers, wrong)


def test_like_for_like_in_sql(spark, layers):
    reports.register_like_for_like(layers)
    for year in (2025, 2026):
        job = reports.like_for_like_by_region(layers, year)
        result = spark.sql(f"SELECT * FROM like_for_like_sales({year})")
        assert result.columns == job.columns
        assert sorted(map(str, result.collect())) == sorted(map(str, job.collect()))


def test_a_line_number_used_on_two_registers(spark, layers):
    """Made-up till rows: one receipt number on two registers, one of its rows sent twice."""
    given = layers.raw["pos_tlog"].where("trx_typ = 'S' AND trim(str_nbr) LIKE '%999' AND qty < 100").limit(1)
    row = given.withColumns({"trx_id": F.lit("777"), "ln_nbr": F.lit("1"), "_source_file": F.lit("pos/made_up.csv")})
    rows = [row.withColumns({"reg_nbr": F.lit(register), "ext_amt": F.lit(amount), "_row_number": F.lit(n)})
            for n, register, amount in ((1, "01", "50.00"), (2, "02", "60.00"), (3, "02", "60.00"), (4, "99", "70.00"))]
    till = rows[0].union(rows[1]).union(rows[2]).union(rows[3])
    result = trace.receipt_trace(Layers(spark, layers.raw.root).over(pos_tlog=till), "999", "777").orderBy("_row_number").collect()
    assert [(r._row_number, r.stage_kept) for r in result] == [(1, "fact"), (2, "fact"), (3, "duplicate"), (4, "silver")]
    assert result[0].net_sales < result[1].net_sales and result[2].net_sales is None and result[3].product_name is None


def test_awkward_text_survives_a_snapshot(spark, tmp_path):
    texts = ['a,b', '"quoted"', 'say "hi", twice""', "two\nlines", "cr\r\nlf", "  outer  ", "\ttab\t", "back\\slash", '\\"', "#no comment", "née", None, ","]
    table = spark.createDataFrame([(i, t, datetime(2026, 1, 2), None) for i, t in enumerate(texts)], "n int, text string, _ingested_at timestamp, day date")
    path = f"{tmp_path}/out"
    for rows in (table, table.where("n > 2")):
        assert exports.write_snapshot(rows, path) == (rows.count(), 3)
        kept = rows.drop("_ingested_at")
        assert Counter(exports.read_snapshot(spark, path, kept.schema).collect()) == Counter(kept.collect())
    assert exports.write_snapshot(table.limit(0), path) == (0, 3)
    assert exports.read_snapshot(spark, path, kept.schema).count() == 0
    assert {r.value for r in spark.read.text(path).collect()} == {'"n","text","day"'}


def test_every_shared_table_is_exported(spark, layers, tmp_path):
    written = queries.export_layer_snapshots(spark, layers.raw.root, root=str(tmp_path)).collect()
    assert len(written) == 17
    for r in written:
        table = getattr(layers, r.table_name)
        table = table.drop(*[c for c in table.columns if c.endswith("ingested_at")])
        back = exports.read_snapshot(spark, f"{tmp_path}/{r.layer}/{r.table_name}", table.schema)
        assert (r.row_count, r.column_count) == (back.count(), len(back.columns))
        assert Counter(back.na.fill("").collect()) == Counter(table.na.fill("").collect()), r.table_name
