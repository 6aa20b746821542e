"""4-5-4 retail fiscal calendar as column arithmetic.

A fiscal year ends on the Saturday nearest 31 January of the next calendar year and
is named for the calendar year it starts in.  Weeks run Sunday to Saturday from the
year start; periods hold 4, 5 and 4 weeks, repeated per quarter; a 53rd week belongs
to period 12.  Everything here is a ``Column`` expression, so any date column can be
placed in the calendar without a join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month names, January first, for period labels.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _nearest_saturday(d: Column) -> Column:
    # dayofweek: 1 = Sunday .. 7 = Saturday; offset to the nearest Saturday in [-3, 3].
    offset = ((F.lit(10) - F.dayofweek(d)) % 7) - 3
    return F.date_add(d, offset.cast("int"))


def fiscal_year_start(year: Column) -> Column:
    """First day (a Sunday) of fiscal year ``year``."""
    jan31 = F.make_date(year.cast("int"), F.lit(1), F.lit(31))
    return F.date_add(_nearest_saturday(jan31), 1)


def fiscal_year_of(d: Column) -> Column:
    """Fiscal year a date falls in."""
    y = F.year(d)
    return F.when(d >= fiscal_year_start(y), y).otherwise(y - 1).cast("int")


def fiscal_day_of_year(d: Column) -> Column:
    """1-based day number of a date inside its fiscal year."""
    return (F.datediff(d, fiscal_year_start(fiscal_year_of(d))) + 1).cast("int")


def fiscal_week_of(d: Column) -> Column:
    return (F.floor((fiscal_day_of_year(d) - 1) / 7) + 1).cast("int")


def fiscal_period_of_week(week: Column) -> Column:
    """Period 1-12 of a fiscal week; week 53 falls in period 12."""
    w = F.least(week, F.lit(52))
    quarter0 = F.floor((w - 1) / 13)
    in_quarter = (w - 1) % 13
    step = F.when(in_quarter < 4, 0).when(in_quarter < 9, 1).otherwise(2)
    return (quarter0 * 3 + step + 1).cast("int")


def fiscal_quarter_of_period(period: Column) -> Column:
    return (F.floor((period - 1) / 3) + 1).cast("int")


def period_name(period: Column) -> Column:
    """Label such as 'P01 Feb': period 1 is February, period 12 is January."""
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    month = F.element_at(months, ((period % 12) + 1).cast("int"))
    return F.concat(F.lit("P"), F.lpad(period.cast("string"), 2, "0"), F.lit(" "), month)


def fiscal_columns(d: Column) -> list[Column]:
    """All fiscal attributes of a date column, in calendar-table order."""
    fy = fiscal_year_of(d)
    doy = (F.datediff(d, fiscal_year_start(fy)) + 1).cast("int")
    week = (F.floor((doy - 1) / 7) + 1).cast("int")
    period = fiscal_period_of_week(week)
    return [
        d.alias("calendar_date"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        fy.alias("fiscal_year"),
        fiscal_quarter_of_period(period).alias("fiscal_quarter"),
        period.alias("fiscal_period"),
        period_name(period).alias("fiscal_period_name"),
        week.alias("fiscal_week"),
        F.date_add(fiscal_year_start(fy), ((week - 1) * 7).cast("int")).alias("fiscal_week_start_date"),
        doy.alias("fiscal_day_of_year"),
    ]
