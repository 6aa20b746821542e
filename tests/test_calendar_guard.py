"""Till dates outside the fiscal calendar: the line is rejected, and the calendar jobs fail."""

import pytest

from tillroll.plans import reports
from tillroll.plans.star import Layers

POS_COLUMNS = ("trx_id", "str_nbr", "reg_nbr", "ln_nbr", "trx_dt", "trx_tm", "itm_id", "qty", "unit_prc",
               "ext_amt", "disc_amt", "tax_amt", "trx_typ", "lyl_card_nbr", "promo_cd", "crncy_cd", "tndr_cd")


@pytest.fixture
def layers_with(spark, data_root):
    """Layers over made-up till lines, one for each date; all other feeds are the test tables."""

    def make(*dates):
        rows = [(str(i), "0012", "01", "1", d, "93000", "000123", "1", "2.50", "2.50", "0.00", "0.00", "S", "",
                 "", "USD", "CASH", f"pos/pos_tlog_{d[:6]}.csv", 1, None) for i, d in enumerate(dates)]
        schema = ", ".join(f"{c} string" for c in POS_COLUMNS) + ", _source_file string, _row_number int, " \
            "_ingested_at timestamp"
        return Layers(spark, f"{data_root}/sf0.001", overrides={"pos_tlog": spark.createDataFrame(rows, schema)})

    return make


def test_a_date_without_a_rate_is_rejected_with_that_reason(layers_with):
    layers = layers_with("20240305", "20200105", "20250230")
    assert layers.pos_sales_line.count() == 1
    reasons = {r.raw_trx_dt: r.failure_reason for r in layers.quarantine_pos_sales_line.collect()}
    assert reasons == {"20200105": "no FX rate for USD", "20250230": "invalid transaction date: 20250230"}


def test_calendar_jobs_fail_on_a_date_outside(layers_with):
    inside, outside = layers_with("20240305"), layers_with("20240305", "20200105")
    assert inside.checked_dim_date.count() == inside.calendar.count()
    assert [r.window for r in reports.fiscal_ytd_windows(inside.checked_dim_date).collect()] == ["YTD", "Prior YTD"]
    for job in (outside.fiscal_calendar, outside.checked_dim_date, reports.fiscal_ytd_windows(outside.checked_dim_date)):
        with pytest.raises(Exception, match="outside the fiscal calendar"):
            job.collect()
