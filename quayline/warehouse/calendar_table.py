"""The calendar dimension."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.functions.dates import date_from_key, iso_year, to_date_key, week_start

# Meteorological seasons of the northern hemisphere, starting with December.
SEASONS = ("Winter", "Spring", "Summer", "Autumn")


def order_calendar(orders: DataFrame) -> DataFrame:
    """Return one row per day of the years the orders span, flagging years they cover only partially."""
    order_date = date_from_key("order_date_key")
    day = F.col("calendar_date")
    dates_df = orders.agg(
        F.min(order_date).alias("first"), F.max(order_date).alias("last")
    ).withColumn(
        "calendar_date",
        F.expr(
            "explode(sequence(trunc(first, 'year'), make_date(year(last), 12, 31)))"
        ),
    )
    is_partial = "trunc(calendar_date, 'year') < first OR make_date(year(calendar_date), 12, 31) > last"
    return dates_df.select(
        to_date_key(day).alias("date_key"),
        day,
        F.year(day).alias("calendar_year"),
        F.quarter(day).alias("calendar_quarter"),
        F.month(day).alias("calendar_month"),
        F.dayofmonth(F.last_day(day)).alias("days_in_month"),
        iso_year(day).alias("iso_year"),
        F.weekofyear(day).alias("week_of_year"),
        week_start(day).alias("week_start_date"),
        (F.weekday(day) >= 5).alias("is_weekend"),
        (day == F.last_day(day)).alias("is_month_end"),
        F.expr(is_partial).alias("is_partial_year"),
    )


def with_reporting_attributes(
    calendar: DataFrame,
    fiscal_start_month: int = 1,
    holidays: Mapping[date, str] | None = None,
) -> DataFrame:
    """Add the labels, period ends, fiscal periods, seasons and holidays that dashboards slice by.

    A fiscal year is named for the calendar year in which it ends.
    """
    day = F.col("calendar_date")
    month = F.col("calendar_month")
    fiscal_date = F.add_months(day, (13 - fiscal_start_month) % 12)
    holiday_map = F.create_map(
        *(F.lit(value) for holiday in (holidays or {}).items() for value in holiday)
    )
    holiday = F.try_element_at(holiday_map.cast("map<date, string>"), day)
    return calendar.withColumns(
        {
            "day_start": day.cast("timestamp_ntz"),
            "month_name": F.date_format(day, "MMMM"),
            "month_short": F.monthname(day),
            "year_month": F.date_format(day, "yyyy-MM"),
            "year_month_number": F.col("calendar_year") * 100 + month,
            "year_quarter": F.concat_ws("-Q", "calendar_year", "calendar_quarter"),
            "week_end_date": F.date_add("week_start_date", 6),
            "day_of_month": F.dayofmonth(day),
            "day_of_year": F.dayofyear(day),
            "day_of_week": F.weekday(day) + 1,
            "day_name": F.date_format(day, "EEEE"),
            "day_short": F.dayname(day),
            "is_quarter_end": F.col("is_month_end") & (month % 3 == 0),
            "is_year_end": F.col("is_month_end") & (month == 12),
            "fiscal_year": F.year(fiscal_date),
            "fiscal_quarter": F.quarter(fiscal_date),
            "fiscal_month": F.month(fiscal_date),
            "season": F.get(F.lit(list(SEASONS)), (month % 12 / 3).cast("int")),
            "is_holiday": holiday.isNotNull(),
            "holiday_name": holiday,
        }
    )
