"""The fiscal calendar as the finance department delivers it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.guards import guard
from tillroll.sources.feeds import LATEST_DELIVERY


def calendar_day(column: str) -> Column:
    """Text such as 28/09/2026 as a date; anything else is NULL."""
    text = F.trim(column)
    return F.when(text.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(text, "dd/MM/yyyy"))


def _number(column: str, prefix: str) -> Column:
    """The number in a label such as FY2026 or W34; NULL if it is no such label."""
    text = F.trim(column)
    return F.when(text.rlike(rf"^{prefix}\d+$"), F.substr(text, F.lit(len(prefix) + 1)).try_cast("int"))


def calendar_days(feed: DataFrame) -> DataFrame:
    """One row per readable day of the feed, from the latest delivery that has it; unreadable labels are NULL."""
    dated = feed.withColumn("calendar_date", calendar_day("cal_dt")).where(F.col("calendar_date").isNotNull())
    labels = F.struct("fisc_yr", "fisc_qtr", "fisc_prd", "fisc_prd_nm", "fisc_wk", "fisc_wk_start")
    latest = dated.groupBy("calendar_date").agg(
        F.max_by(labels, F.struct(*LATEST_DELIVERY)).alias("label")).select("*", "label.*")
    days = latest.select(
        "calendar_date", _number("fisc_yr", "FY").alias("fiscal_year"), _number("fisc_qtr", "Q").alias("fiscal_quarter"),
        _number("fisc_prd", "P").alias("fiscal_period"),
        F.concat(F.trim("fisc_prd"), F.lit(" "), F.trim("fisc_prd_nm")).alias("fiscal_period_name"),
        _number("fisc_wk", "W").alias("fiscal_week"), calendar_day("fisc_wk_start").alias("fiscal_week_start_date"))
    first = F.min("calendar_date").over(Window.partitionBy("fiscal_year"))
    return days.withColumn("fiscal_day_of_year", F.datediff("calendar_date", first) + 1).withColumn(
        "day_of_week_name", F.date_format("calendar_date", "EEEE"))


def delivered_calendar(feed: DataFrame) -> DataFrame:
    """The days of the feed, if all of it can be read.

    The job fails on a date that can't be read anywhere in the feed, and on an
    unreadable label or week start in a row that counts.
    """
    days = calendar_days(guard(feed, calendar_day("cal_dt").isNotNull(),
                               F.concat(F.lit("unreadable calendar date: "), F.coalesce("cal_dt", F.lit("")))))
    readable = F.trim(F.substring_index("fiscal_period_name", " ", -1)) != ""
    for column in days.columns:
        readable = readable & F.col(column).isNotNull()
    return guard(days, readable,
                 F.concat(F.lit("unreadable fiscal label on "), F.col("calendar_date").cast("string")))
